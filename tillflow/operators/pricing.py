"""Re-pricing sale lines: preset discounts and tax, VAT by category, VAT extraction.

All amounts are exact: each output is a rational multiple of integer cents,
rounded half to even once.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow import MERCHANT
from tillflow.functions.money import EXACT, cents, div_half_even, from_cents, round_money
from tillflow.functions.numbering import number_within


def _frac(x) -> Fraction:
    return Fraction(Decimal(str(x)))


def scale_cents(amount_c: Column, factor: Fraction) -> Column:
    """Cents times an exact factor, rounded half to even to whole cents.

    A factor of up to six decimals takes one exact product and one rounding.
    """
    if 10**6 % factor.denominator == 0:
        exact = Decimal(factor.numerator) / factor.denominator
        return F.bround(amount_c.cast(EXACT) * F.lit(exact), 0).cast(EXACT)
    return div_half_even(amount_c * factor.numerator, F.lit(factor.denominator))


@dataclass(frozen=True)
class PricingPreset:
    """Stand-in pricing: every ``every``-th line discounted, then taxed.

    ``every=None`` discounts a seeded random tenth of the lines instead, and
    ``round_steps`` rounds the discount and the tax to cents before they are
    used, as the generic sample shop does.
    """

    discount_rate: float
    every: int | None
    tax_rate: float | None
    round_steps: bool = False


# Discount rate, stride of discounted lines and tax rate of each provider's
# pricing preset (sumup takes its tax from category VAT instead).
PRICING_PRESETS = {
    "generic": PricingPreset(0.10, None, 0.10, round_steps=True),
    "square": PricingPreset(0.10, 10, 0.08),
    "stripe": PricingPreset(0.20, 12, 0.06),
    "shopify": PricingPreset(0.15, 8, 0.0875),
}

LINE_ORDER = ["date", "transaction_id", "line_no", "product_id", "quantity", "unit_price"]


def price_lines(lines: DataFrame, preset: str = "square", seed: int = 42) -> DataFrame:
    """Re-price every line under a preset: gross, discount, net, tax and total.

    Lines are numbered per merchant by date, receipt, line number, product,
    quantity and price (distributed numbering, no per-merchant task); every
    ``every``-th line gets the discount.  The generic preset instead picks a
    random tenth by a seeded hash of the line.
    """
    p = PRICING_PRESETS[preset]
    d = _frac(p.discount_rate)
    t = _frac(p.tax_rate)
    gross_c = (F.col("quantity") * cents(F.col("unit_price")))
    if p.every is None:
        numbered = lines
        discounted = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in lines.columns]),
                            F.lit(10)) == 0
    else:
        numbered = number_within(lines, MERCHANT, LINE_ORDER[:2],
                                 [F.col(c) for c in LINE_ORDER[2:]])
        discounted = F.pmod(F.col("n"), F.lit(p.every)) == 0
    if p.round_steps:
        disc_c = F.when(discounted, scale_cents(gross_c, d)).otherwise(F.lit(0))
        net_c = gross_c - disc_c
        tax_c = scale_cents(net_c, t)
        return numbered.select(
            MERCHANT, "transaction_id", "line_no", "product_id", "quantity", "unit_price",
            from_cents(gross_c).alias("gross_sales"), from_cents(disc_c).alias("discount"),
            from_cents(net_c).alias("net_sales"), from_cents(tax_c).alias("tax"),
            from_cents(net_c + tax_c).alias("line_total"))

    def pick(full: Fraction, plain: Fraction) -> Column:
        return F.when(discounted, scale_cents(gross_c, full)).otherwise(scale_cents(gross_c, plain))

    return numbered.select(
        MERCHANT, "transaction_id", "line_no", "product_id", "quantity", "unit_price",
        from_cents(scale_cents(gross_c, Fraction(1))).alias("gross_sales"),
        from_cents(pick(d, Fraction(0))).alias("discount"),
        from_cents(pick(1 - d, Fraction(1))).alias("net_sales"),
        from_cents(pick((1 - d) * t, t)).alias("tax"),
        from_cents(pick((1 - d) * (1 + t), 1 + t)).alias("line_total"))


def price_lines_sumup(lines: DataFrame) -> DataFrame:
    """Re-price lines with 5% off every fifteenth and VAT by category on top.

    Lines are numbered like those of :func:`price_lines`, category last.
    """
    order = [*LINE_ORDER[2:], "category"]
    numbered = number_within(lines, MERCHANT, LINE_ORDER[:2], [F.col(c) for c in order])
    numbered = numbered.withColumn("_gross_c", F.col("quantity") * cents(F.col("unit_price")))
    gross_c = F.col("_gross_c")
    low, high = Fraction(1, 10), Fraction(22, 100)
    reduced, off = F.coalesce(F.col("category").isin(*CATEGORY_VAT), F.lit(False)), Fraction(5, 100)
    discounted = F.pmod("n", F.lit(15)) == 0

    def amount(of_net: Callable[[Fraction], Fraction]) -> Column:
        def at(net: Fraction) -> Column:
            return F.when(reduced, scale_cents(gross_c, net * of_net(low))).otherwise(
                scale_cents(gross_c, net * of_net(high)))
        return from_cents(F.when(discounted, at(1 - off)).otherwise(at(Fraction(1))))

    return numbered.select(
        MERCHANT, "transaction_id", "line_no", "product_id", "category", "quantity", "unit_price",
        from_cents(gross_c).alias("gross_sales"),
        from_cents(F.when(discounted, scale_cents(gross_c, off)).otherwise(gross_c * 0)).alias("discount"),
        amount(lambda rate: Fraction(1)).alias("net_sales"),
        F.when(reduced, F.lit(float(low))).otherwise(F.lit(float(high))).alias("vat_rate"),
        amount(lambda rate: rate).alias("tax"), amount(lambda rate: 1 + rate).alias("line_total"))


# VAT rates by category for Italian shops: food and drinks at 10%, the rest at 22%.
CATEGORY_VAT = {"Cibo": 0.10, "Bevande": 0.10}
DEFAULT_VAT = 0.22


def category_vat(lines: DataFrame, rates: dict[str, float] | None = None,
                 default: float = DEFAULT_VAT) -> DataFrame:
    """VAT on top of net sales at a rate set by exact category name."""
    rates = CATEGORY_VAT if rates is None else rates
    rate_map = F.create_map(*[x for k, v in rates.items()
                              for x in (F.lit(k), F.lit(Decimal(str(v))))])
    rate = F.coalesce(F.try_element_at(rate_map, F.col("category")), F.lit(Decimal(str(default))))
    return lines.select(
        MERCHANT, "transaction_id", "line_no", "category", "net_sales",
        rate.cast("double").alias("vat_rate"),
        round_money(F.col("net_sales") * rate).alias("tax"),
    ).withColumn("line_total", F.col("net_sales") + F.col("tax")).withColumn(
        "line_total", F.col("line_total").cast("decimal(18,2)"))


def extract_vat(lines: DataFrame, rate: float = 0.22) -> DataFrame:
    """Split a tax-inclusive total into net and VAT: tax = total x rate / (1 + rate)."""
    r = _frac(rate)
    tax_c = scale_cents(cents(F.col("line_total")), r / (1 + r))
    return lines.select(
        MERCHANT, "transaction_id", "line_no", "line_total",
        from_cents(cents(F.col("line_total")) - tax_c).alias("net"),
        from_cents(tax_c).alias("tax"))
