"""Slow movers and the cash a short clearance of them would free.

Medians are computed from price counts: the lines are first reduced to one
row per (merchant, product, price) with a count, weighted by catalog matches,
and the median is read off a running count over those few distinct prices.
No group ever holds a product's individual lines.
"""

from __future__ import annotations

from decimal import Decimal
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow import MERCHANT
from tillflow.functions.money import cents, div_half_even, from_cents, money, sum0
from tillflow.operators.margins import catalog_match, weight_sales, weighted
from tillflow.operators.summary import summarize


def sku_unit_velocity(lines, products: DataFrame) -> DataFrame:
    """Units and units per day of every product sold, with or without a known cost."""
    summary = summarize(lines)
    sales = (weight_sales(summary.sales, products)
             .where(F.col("product_id").isNotNull() & F.col("product_name").isNotNull()))
    days = summary.period().select(MERCHANT, "days")
    return (sales.select(MERCHANT, "product_id", "product_name",
                         weighted("qty").cast("bigint").alias("qty"))
            .join(days, MERCHANT, "left")
            .withColumn("qty_per_day", F.col("qty").cast("double") / F.col("days"))
            .select(MERCHANT, "product_id", "product_name", "qty", "qty_per_day", "days"))


def median_price_parts(lines, products: DataFrame) -> DataFrame:
    """Per (merchant, product id): ``price2``, the exact sum of the two middle prices.

    Each line counts once per catalog row it matches; with an odd count the
    middle price is taken twice, so ``price2 / 2`` is the median either way.
    """
    counts = summarize(lines).prices
    match = catalog_match(products).select(MERCHANT, "product_id", "cat_rows")
    weighted_counts = (counts.join(match, [MERCHANT, "product_id"], "left")
                       .withColumn("w", F.col("n") * F.coalesce(F.col("cat_rows"), F.lit(1))))
    by_price = Window.partitionBy(MERCHANT, "product_id").orderBy("unit_price")
    product = Window.partitionBy(MERCHANT, "product_id")
    running = (weighted_counts
               .withColumn("cw", F.sum("w").over(
                   by_price.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
               .withColumn("total", F.sum("w").over(product)))
    k1 = F.expr("(total + 1) div 2")
    k2 = F.expr("total div 2 + 1")
    below = F.col("cw") - F.col("w")

    def at(k):
        return F.max(F.when((below < k) & (k <= F.col("cw")), F.col("unit_price")))

    return (running.groupBy(MERCHANT, "product_id")
            .agg(at(k1).alias("p1"), at(k2).alias("p2"))
            .select(MERCHANT, "product_id", (F.col("p1") + F.col("p2")).alias("price2")))


def median_unit_price(lines, products: DataFrame) -> DataFrame:
    """Exact median selling price per (merchant, product id), lines counted once each."""
    parts = median_price_parts(lines, products)
    return parts.select(MERCHANT, "product_id",
                        (F.col("price2").cast("double") / 2).alias("price"))


def slow_movers(lines, products: DataFrame, fraction: float = 0.2) -> DataFrame:
    """The slowest fifth (at least one) of each merchant's products by units per day."""
    velocity = sku_unit_velocity(lines, products)
    frac = Fraction(Decimal(str(fraction)))
    order = Window.partitionBy(MERCHANT).orderBy("qty_per_day", "product_id", "product_name")
    n = F.count(F.lit(1)).over(Window.partitionBy(MERCHANT))
    keep = F.greatest(F.lit(1).cast("bigint"),
                      F.floor(n * frac.numerator / F.lit(frac.denominator)).cast("bigint"))
    return (velocity.withColumn("rank", F.row_number().over(order))
            .withColumn("keep", keep)
            .where(F.col("rank") <= F.col("keep"))
            .select(MERCHANT, "rank", "product_id", "product_name", "qty", "qty_per_day", "days"))


def clearance_estimate(lines, products: DataFrame, discount_rate: float = 0.2,
                       assumed_lift: float = 1.5, horizon_days: int = 7) -> DataFrame:
    """Extra cash a markdown of each slow mover would bring in over the horizon.

    ``extra_units`` and ``discounted_price`` are exact rationals rounded half
    to even; the markdown on units that would sell anyway is not counted.
    """
    summary = summarize(lines)
    slow = slow_movers(summary, products)
    prices = median_price_parts(summary, products)
    lift = Fraction(Decimal(str(assumed_lift))) - 1
    keep = 1 - Fraction(Decimal(str(discount_rate)))
    extra_units = div_half_even(F.col("qty") * (horizon_days * lift.numerator),
                                F.col("days") * lift.denominator)
    discounted_c = div_half_even(cents(F.col("price2")) * keep.numerator,
                                 F.lit(2 * keep.denominator))
    joined = slow.join(prices, [MERCHANT, "product_id"], "left")
    return joined.select(
        MERCHANT, "rank", "product_id", "product_name", "qty_per_day",
        (F.col("price2").cast("double") / 2).alias("price"),
        F.lit(float(discount_rate)).alias("discount_rate"),
        F.lit(float(assumed_lift)).alias("assumed_lift"),
        extra_units.cast("bigint").alias("extra_units"),
        from_cents(discounted_c).alias("discounted_price"),
    ).withColumn("extra_cash_inflow", money(F.col("extra_units") * F.col("discounted_price")))


def clearance_total_from(estimate: DataFrame, sellers: DataFrame) -> DataFrame:
    """Total extra cash per merchant with sales; zero when nothing is estimated."""
    agg = estimate.groupBy(MERCHANT).agg(sum0("extra_cash_inflow").alias("total"),
                                         F.count(F.lit(1)).alias("products"))
    return (sellers.join(agg, MERCHANT, "left")
            .select(MERCHANT, money(F.coalesce(F.col("total"), F.lit(0))).alias("total"),
                    F.coalesce(F.col("products"), F.lit(0)).cast("bigint").alias("products")))


def clearance_total(lines, products: DataFrame) -> DataFrame:
    summary = summarize(lines)
    return clearance_total_from(clearance_estimate(summary, products), summary.sellers())


__all__ = ["sku_unit_velocity", "median_unit_price", "slow_movers", "clearance_estimate",
           "clearance_total", "weighted"]
