"""Stand-in refunds sampled from sale lines, in the refunds table's shape.

Both samplers number each merchant's lines with the distributed numbering of
:mod:`tillflow.functions.numbering`, so a merchant with most of the lines is
still sampled by all tasks.
"""

from __future__ import annotations

from decimal import Decimal
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow import MERCHANT
from tillflow.functions.money import div_half_even
from tillflow.functions.numbering import number_within

# Refund reasons handed out in turn to sampled lines.
REFUND_REASONS = ["Customer complaint", "Wrong item", "Duplicate charge"]

# Sampling stride and refund id prefix of each provider's stand-in refunds.
SAMPLE_STRIDES = {"square": (20, "sq_refund_"), "stripe": (50, "re_"),
                  "shopify": (33, "shopify_refund_"), "sumup": (40, "sumup_refund_")}

SYSTEMATIC_ORDER = ["date", "transaction_id", "line_no", "product_id", "quantity", "discount",
                    "tax", "line_total"]


def _refund_shape(sampled: DataFrame, prefix: str) -> DataFrame:
    reasons = F.array(*[F.lit(r) for r in REFUND_REASONS])
    return sampled.select(
        MERCHANT,
        F.concat(F.lit(prefix), F.col("i").cast("string")).alias("refund_id"),
        F.col("transaction_id").alias("original_transaction_id"),
        F.col("date").alias("refund_date"),
        F.col("line_total").alias("refund_amount"),
        F.element_at(reasons, (F.pmod(F.col("i"), F.lit(len(REFUND_REASONS))) + 1).cast("int"))
        .alias("reason"))


def systematic_refund_sample(lines: DataFrame, every: int = 20,
                             prefix: str = "sq_refund_") -> DataFrame:
    """Lines 0, k, 2k, ... of each merchant in a fixed order, as refunds."""
    numbered = number_within(lines, MERCHANT, SYSTEMATIC_ORDER[:2],
                             [F.col(c) for c in SYSTEMATIC_ORDER[2:]])
    kept = (numbered.where(F.pmod(F.col("n") - 1, F.lit(every)) == 0)
            .withColumn("i", ((F.col("n") - 1) / every).cast("bigint")))
    return _refund_shape(kept, prefix)


def fraction_refund_sample(lines: DataFrame, fraction: float = 0.05, seed: int = 42,
                           prefix: str = "RFD") -> DataFrame:
    """An exact-size sample without replacement of each merchant's lines, as refunds.

    Lines are ordered by a seeded hash of all their columns; the first
    round_half_even(fraction x n) of each merchant are kept, so the same seed
    always returns the same rows.  Identical repeated lines are distinct rows
    that hash alike; either may be taken.
    """
    frac = Fraction(Decimal(str(fraction)))
    hashed = lines.withColumn("_h", F.xxhash64(F.lit(seed), *[F.col(c) for c in lines.columns]))
    counts = lines.groupBy(MERCHANT).agg(F.count(F.lit(1)).alias("_n"))
    hashed = (hashed.withColumn("_range", F.shiftright("_h", 44))
              .withColumn("_part", F.shiftright("_h", 28)))
    numbered = number_within(hashed, MERCHANT, ["_range", "_part"],
                             [F.col("_h")] + [F.col(c) for c in SYSTEMATIC_ORDER])
    target = div_half_even(F.col("_n") * frac.numerator, F.lit(frac.denominator))
    kept = (numbered.join(counts, MERCHANT, "inner")
            .where(F.col("n") <= target)
            .withColumn("i", (F.col("n") - 1).cast("bigint")))
    return _refund_shape(kept, prefix)


def provider_refund_sample(lines: DataFrame, provider: str) -> DataFrame:
    """Stand-in refunds under a provider's preset stride and refund id prefix."""
    every, prefix = SAMPLE_STRIDES[provider]
    return systematic_refund_sample(lines, every=every, prefix=prefix)
