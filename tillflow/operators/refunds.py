"""Which products get refunded: refunds spread over the lines of their receipts.

A refund points at a receipt, not at a product.  Each refund that matches a
receipt of its merchant is spread over that receipt's lines in proportion to
line total (evenly when the receipt totals zero), and the shares are summed
per product.  Refunds pointing at receipts that do not exist stay out.

The receipt-level work shuffles the line table once, projected to five
columns and keyed by (merchant, receipt); refunds are summed per receipt
first, so repeated refund rows of one receipt cost one join row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow import MERCHANT
from tillflow.functions.money import sum0


def refund_rate_by_product(lines: DataFrame, refunds: DataFrame) -> DataFrame:
    """Per (merchant, product id, product name): refunded amount, refunded receipts, rate."""
    per_receipt = (refunds.where(F.col("refund_amount").isNotNull())
                   .groupBy(MERCHANT, F.col("original_transaction_id").alias("transaction_id"))
                   .agg(F.sum("refund_amount").alias("refund")))
    receipt_lines = lines.select(MERCHANT, "transaction_id", "product_id", "product_name",
                                 "line_total")
    totals = receipt_lines.groupBy(MERCHANT, "transaction_id").agg(
        F.sum("line_total").alias("receipt_total"), F.count(F.lit(1)).alias("receipt_lines"))
    matched = (receipt_lines.join(per_receipt, [MERCHANT, "transaction_id"], "inner")
               .join(totals, [MERCHANT, "transaction_id"], "inner"))
    share = (F.when(F.col("receipt_total") != 0,
                    F.col("line_total").cast("double") / F.col("receipt_total").cast("double"))
             .otherwise(1.0 / F.col("receipt_lines")))
    refunded = (matched.where(F.col("product_id").isNotNull() & F.col("product_name").isNotNull())
                .groupBy(MERCHANT, "product_id", "product_name")
                .agg(F.sum(F.col("refund").cast("double") * share).alias("refunded"),
                     F.countDistinct("transaction_id").alias("refunded_receipts")))
    revenue = (lines.where(F.col("product_id").isNotNull() & F.col("product_name").isNotNull())
               .groupBy(MERCHANT, "product_id", "product_name")
               .agg(sum0("line_total").alias("revenue")))
    out = revenue.join(refunded, [MERCHANT, "product_id", "product_name"], "left")
    return out.select(
        MERCHANT, "product_id", "product_name", "revenue",
        F.coalesce("refunded", F.lit(0.0)).alias("refunded"),
        F.coalesce("refunded_receipts", F.lit(0)).cast("bigint").alias("refunded_receipts"),
        F.when(F.col("revenue") > 0,
               F.coalesce("refunded", F.lit(0.0)) / F.col("revenue").cast("double"))
        .alias("refund_rate"))
