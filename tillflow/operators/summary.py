"""Compact per-product summaries of sale lines, shared by every cash question.

Every answer about margins, velocity, snapshots, reorders or clearance needs
only three reductions of the sale lines:

* ``sales``: per (merchant, product id, product name) counts and sums, plus
  the first and last sale day (see :func:`margins.product_sales`);
* ``receipts``: exact distinct receipts per merchant;
* ``prices``: line counts per (merchant, product id, unit price), for medians.

A :class:`LineSummary` holds them.  Operators accept either raw lines or a
summary; a job answering several questions summarizes the lines once (one
scan, partial aggregation before every shuffle), saves the summary, and
derives all answers from it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow import MERCHANT
from tillflow.operators.margins import merge_product_sales, product_sales
from tillflow.session import join_path


@dataclass(frozen=True)
class LineSummary:
    sales: DataFrame
    receipts: DataFrame
    prices: DataFrame

    @classmethod
    def of(cls, lines: DataFrame) -> "LineSummary":
        receipts = (lines.where(F.col("transaction_id").isNotNull())
                    .groupBy(MERCHANT).agg(F.countDistinct("transaction_id").alias("transactions")))
        prices = (lines.where(F.col("product_id").isNotNull() & F.col("unit_price").isNotNull())
                  .groupBy(MERCHANT, "product_id", "unit_price")
                  .agg(F.count(F.lit(1)).alias("n")))
        return cls(product_sales(lines), receipts, prices)

    def save(self, path: str) -> "LineSummary":
        """Write the three parts under ``path`` and return the summary read back."""
        spark = self.sales.sparkSession
        parts = {}
        for name in ("sales", "receipts", "prices"):
            target = join_path(path, name)
            getattr(self, name).write.mode("overwrite").parquet(target)
            parts[name] = spark.read.parquet(target)
        return LineSummary(**parts)

    def sales_by_product(self) -> DataFrame:
        """Sums per (merchant, product id), names merged."""
        return merge_product_sales(self.sales, by=("product_id",))

    def sellers(self) -> DataFrame:
        """Merchants with at least one sale line."""
        return self.sales.select(MERCHANT).distinct()

    def period(self) -> DataFrame:
        """First day, last day and calendar days of each merchant's sales."""
        return (self.sales.groupBy(MERCHANT)
                .agg(F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day"))
                .withColumn("days", (F.datediff("last_day", "first_day") + 1).cast("int")))


def summarize(lines: DataFrame | LineSummary) -> LineSummary:
    """A summary of raw lines (lazily), or the given summary unchanged."""
    return lines if isinstance(lines, LineSummary) else LineSummary.of(lines)
