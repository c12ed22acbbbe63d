"""Products that sell on the same receipt.

A receipt with n products has n (n - 1) / 2 pairs, so one long receipt could
keep a single task busy.  Its products are dealt into blocks, and every two
blocks meet in a group of their own: pairs are formed by many tasks, each
holding at most two small blocks, and counted before they are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow import MERCHANT

BLOCK_PRODUCTS = 128


def bought_together(lines: DataFrame, block: int = BLOCK_PRODUCTS) -> DataFrame:
    """Every two products that a receipt holds together, with their receipts and lift.

    A receipt holds a product when any of its lines names it, in whatever
    quantity.  ``lift`` above 1 means that the two sell together more often
    than their own popularity explains.
    """
    receipt = [MERCHANT, "transaction_id"]
    held = (lines.where(F.col("product_id").isNotNull() & F.col("transaction_id").isNotNull())
            .select(*receipt, "product_id").distinct())
    blocks = held.groupBy(*receipt).agg(
        F.count(F.lit(1)).alias("_products"),
        F.ceil(F.count(F.lit(1)) / block).cast("int").alias("_blocks"))
    dealt = (held.join(blocks.where("_products > 1"), receipt)
             .withColumn("_own", F.pmod(F.xxhash64("product_id"), F.col("_blocks")).cast("int"))
             .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))))
    met = dealt.groupBy(*receipt, F.least("_own", "_other").alias("_low"),
                        F.greatest("_own", "_other").alias("_high")).agg(
        F.collect_list(F.when(F.col("_own") <= F.col("_other"), F.col("product_id"))).alias("_first"),
        F.collect_list(F.when(F.col("_own") > F.col("_other"), F.col("product_id"))).alias("_second"))
    same = F.col("_low") == F.col("_high")
    partners = F.filter(F.when(same, F.col("_first")).otherwise(F.col("_second")),
                        lambda p: ~same | (p > F.col("_a")))
    pairs = (met.select(MERCHANT, "_low", "_high", "_first", "_second", F.explode("_first").alias("_a"))
             .select(MERCHANT, "_a", F.explode(partners).alias("_b"))
             .groupBy(MERCHANT, F.least("_a", "_b").alias("product_a"), F.greatest("_a", "_b").alias("product_b"))
             .agg(F.count(F.lit(1)).alias("receipts_both")))
    each = held.groupBy(MERCHANT, "product_id").agg(F.count(F.lit(1)).alias("_n"))
    totals = blocks.groupBy(MERCHANT).agg(F.count(F.lit(1)).alias("receipts"))
    for side in ("a", "b"):
        pairs = pairs.join(each.select(MERCHANT, F.col("product_id").alias(f"product_{side}"),
                                       F.col("_n").alias(f"receipts_{side}")), [MERCHANT, f"product_{side}"])
    lift = (F.col("receipts_both").cast("double") * F.col("receipts")
            / (F.col("receipts_a").cast("double") * F.col("receipts_b")))
    return pairs.join(totals, MERCHANT).select(
        MERCHANT, "product_a", "product_b", "receipts_both", "receipts_a", "receipts_b", "receipts",
        lift.alias("lift"))
