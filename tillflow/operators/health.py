"""What in a merchant's tables distorts its answers, with the rows and money affected.

Lines are reduced to sums per product, per payment type and per receipt
before they meet the catalog or the refunds.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow import MERCHANT
from tillflow.functions.money import money
from tillflow.operators.margins import catalog_match

KNOWN_PAYMENTS = ("CARD", "CASH", "OTHER")


def table_health_report(lines: DataFrame, products: DataFrame, refunds: DataFrame) -> DataFrame:
    """One row per merchant and issue that affects any row.

    * ``unknown cost``: lines without a catalog row that has a cost; their net sales.
    * ``product listed twice``: lines that a repeated catalog row counts more than
      once; the gross sales counted too much.
    * ``unclear payment type``: lines paid by none of the known types; their totals.
    * ``refund without receipt``: refunds of receipts that do not exist.
    * ``refund above receipt``: receipts refunded beyond their total with tips; the excess.
    """
    def issue(df: DataFrame, name: str, rows, amount) -> DataFrame:
        return df.groupBy(MERCHANT).agg(F.sum(rows).cast("bigint").alias("affected_rows"), F.sum(amount).alias("amount")).select(
            MERCHANT, F.lit(name).alias("issue"), "affected_rows",
            money(F.coalesce("amount", F.lit(0))).alias("amount"))

    count = F.count(F.lit(1))
    sold = (lines.groupBy(MERCHANT, "product_id").agg(count.alias("n"), F.sum("net_sales").alias("net"),
                                                      F.sum("gross_sales").alias("gross"))
            .join(catalog_match(products), [MERCHANT, "product_id"], "left"))
    paid = lines.groupBy(MERCHANT, "payment_type").agg(count.alias("n"), F.sum("line_total").alias("total"))
    receipts = (lines.groupBy(MERCHANT, "transaction_id")
                .agg((F.coalesce(F.sum("line_total"), F.lit(0)) + F.coalesce(F.sum("tip_amount"), F.lit(0))).alias("total")))
    refunded = (refunds.groupBy(MERCHANT, F.col("original_transaction_id").alias("transaction_id"))
                .agg(count.alias("n"), F.coalesce(F.sum("refund_amount"), F.lit(0)).alias("refund"))
                .join(receipts, [MERCHANT, "transaction_id"], "left"))
    unclear = F.col("payment_type").isNull() | ~F.col("payment_type").isin(*KNOWN_PAYMENTS)
    found = [
        issue(sold.where(F.coalesce("cat_costed", F.lit(0)) == 0), "unknown cost", F.col("n"), F.col("net")),
        issue(sold.where("cat_rows > 1"), "product listed twice", F.col("n"), F.col("gross") * (F.col("cat_rows") - 1)),
        issue(paid.where(unclear), "unclear payment type", F.col("n"), F.col("total")),
        issue(refunded.where("total IS NULL"), "refund without receipt", F.col("n"), F.col("refund")),
        issue(refunded.where("refund > total"), "refund above receipt", F.lit(1), F.col("refund") - F.col("total")),
    ]
    return reduce(DataFrame.union, found)
