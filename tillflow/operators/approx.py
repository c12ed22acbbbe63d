"""Approximate aggregates for dashboards over very large line tables.

Both use mergeable sketches (HyperLogLog++ and a quantile summary), so Spark
combines them map-side and a merchant with most of the lines costs no more
than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow import MERCHANT


def approx_distinct_receipts(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct receipts (relative standard error ``rsd``) and exact line count."""
    return lines.groupBy(MERCHANT).agg(
        F.approx_count_distinct("transaction_id", rsd).cast("bigint").alias("receipts_estimate"),
        F.count(F.lit(1)).cast("bigint").alias("lines"))


def approx_median_unit_price(lines: DataFrame, accuracy: int = 10000) -> DataFrame:
    """A selling price within 1/accuracy of the median rank, per (merchant, product id)."""
    return (lines.where(F.col("product_id").isNotNull() & F.col("unit_price").isNotNull())
            .groupBy(MERCHANT, "product_id")
            .agg(F.percentile_approx("unit_price", 0.5, accuracy).cast("decimal(18,2)").alias("price"),
                 F.count(F.lit(1)).cast("bigint").alias("n")))
