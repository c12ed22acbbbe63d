"""Unit costs, line margins and product margins.

A sale line joins its merchant's catalog on ``(merchant_id, product_id)``.  A
product listed twice repeats its lines, and a line without a catalog row stays
once with an unknown cost.  Reports never need those joined rows one by one,
only their sums, so they aggregate the lines per product *before* the join
(map-side partial aggregation, then a shuffle of one row per product and map
task) and weight each product's sums by the number of catalog rows it matches.
The result equals aggregating the joined rows, without shuffling every line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow import MERCHANT
from tillflow.functions.money import money, sum0

def attach_cogs(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Left join each line to its catalog rows, bringing only ``cogs``.

    Null product ids never match.  The join is left to the optimizer: the
    catalog is broadcast only when its measured size allows it.
    """
    catalog = products.where(F.col("product_id").isNotNull()).select(MERCHANT, "product_id", "cogs")
    joined = lines.join(catalog, on=[MERCHANT, "product_id"], how="left")
    return joined.select(*lines.columns, "cogs")


def line_margins(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Lines with ``cogs``, ``unit_margin`` and ``gross_profit``; null cost gives null margins."""
    joined = attach_cogs(lines, products)
    unit_margin = money(F.col("unit_price") - F.col("cogs"))
    return (joined
            .withColumn("unit_margin", unit_margin)
            .withColumn("gross_profit",
                        money(F.col("quantity") * F.col("unit_margin") - F.col("discount"))))


def catalog_match(products: DataFrame) -> DataFrame:
    """Per (merchant, product id): catalog rows, rows with a cost, and the sum of those costs."""
    return (products.where(F.col("product_id").isNotNull())
            .groupBy(MERCHANT, "product_id")
            .agg(F.count(F.lit(1)).alias("cat_rows"),
                 F.count("cogs").alias("cat_costed"),
                 F.sum("cogs").alias("cat_cogs_sum")))


def product_sales(lines: DataFrame, by: tuple[str, ...] = ("product_id", "product_name")) -> DataFrame:
    """Per-product sums of the lines, the inputs to every margin formula.

    ``qp_dn``, ``disc_dn`` and ``q_dn`` are summed over lines whose quantity,
    price and discount are all known, the only ones with a gross profit.
    """
    known = (F.col("discount").isNotNull() & F.col("quantity").isNotNull()
             & F.col("unit_price").isNotNull())
    pay = F.col("payment_type")
    return (lines.groupBy(MERCHANT, *by)
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.sum("quantity").alias("qty"),
                 F.sum("gross_sales").alias("gross"),
                 F.sum("discount").alias("disc"),
                 F.sum("net_sales").alias("net"),
                 F.sum("tax").alias("tax_sum"),
                 F.sum("tip_amount").alias("tips"),
                 F.sum(F.when(pay == "CARD", F.col("line_total"))).alias("card"),
                 F.sum(F.when(pay == "CASH", F.col("line_total"))).alias("cash"),
                 F.sum(F.when(known, F.col("quantity") * F.col("unit_price"))).alias("qp_dn"),
                 F.sum(F.when(known, F.col("quantity"))).alias("q_dn"),
                 F.sum(F.when(known, F.col("discount"))).alias("disc_dn"),
                 F.min("date").alias("first_day"),
                 F.max("date").alias("last_day")))


def costed_sales(lines: DataFrame, products: DataFrame,
                 by: tuple[str, ...] = ("product_id", "product_name")) -> DataFrame:
    """Product sums weighted by catalog matches.

    Adds ``mult`` (joined rows per line: catalog rows, or 1 without a match),
    ``costed`` (catalog rows with a cost) and ``gp`` (the sum of gross profit
    over the joined rows, skipping unknowns).
    """
    if "product_id" not in by:
        raise ValueError("costed_sales needs product_id among the grouping columns")
    return weight_sales(product_sales(lines, by), products)


SUM_COLUMNS = ["n_lines", "qty", "gross", "disc", "net", "tax_sum", "tips", "card", "cash",
               "qp_dn", "q_dn", "disc_dn"]


def merge_product_sales(parts: DataFrame, by: tuple[str, ...] = ("product_id",)) -> DataFrame:
    """Combine partial :func:`product_sales` rows (for example one per micro-batch)."""
    return parts.groupBy(MERCHANT, *by).agg(
        *[F.sum(c).alias(c) for c in SUM_COLUMNS],
        F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day"))


def weight_sales(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Weight per-product sums by catalog matches (see :func:`costed_sales`)."""
    joined = sales.join(catalog_match(products), on=[MERCHANT, "product_id"], how="left")
    mult = F.coalesce(F.col("cat_rows"), F.lit(1))
    costed = F.coalesce(F.col("cat_costed"), F.lit(0))
    cogs_sum = F.coalesce(F.col("cat_cogs_sum"), F.lit(0))
    qp_dn = F.coalesce(F.col("qp_dn"), F.lit(0))
    disc = F.coalesce(F.col("disc_dn"), F.lit(0))
    q_dn = F.coalesce(F.col("q_dn"), F.lit(0))
    gp = costed * (qp_dn - disc) - q_dn * cogs_sum
    return joined.select(
        *[F.col(c) for c in sales.columns],
        mult.alias("mult"), costed.alias("costed"), gp.alias("gp"))


def weighted(col: str) -> Column:
    """A product sum repeated once per joined catalog row."""
    return F.col(col) * F.col("mult")


def sku_margins(lines, products: DataFrame) -> DataFrame:
    """Revenue, gross profit and margin fraction per (merchant, product id, product name).

    ``lines`` is raw sale lines or a :class:`~tillflow.operators.summary.LineSummary`.
    """
    from tillflow.operators.summary import summarize
    sales = (weight_sales(summarize(lines).sales, products)
             .where(F.col("product_id").isNotNull() & F.col("product_name").isNotNull()))
    revenue = money(F.coalesce(weighted("net"), F.lit(0)))
    gp = money(F.col("gp"))
    return (sales.select(MERCHANT, "product_id", "product_name",
                         revenue.alias("revenue"), gp.alias("gp"))
            .withColumn("margin_pct",
                        F.when(F.col("revenue") > 0,
                               F.col("gp").cast("double") / F.col("revenue").cast("double"))
                        .otherwise(F.lit(0.0))))


def category_margin_mix(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue, gross profit, margin fraction and sale lines per merchant and category.

    Shows which categories carry a merchant's margin.  Lines are summed per
    (product id, category) before the catalog join, like every margin report.
    """
    sales = costed_sales(lines, products, by=("product_id", "category"))
    per = sales.groupBy(MERCHANT, "category").agg(
        money(F.coalesce(F.sum(weighted("net")), F.lit(0))).alias("revenue"),
        money(F.coalesce(F.sum("gp"), F.lit(0))).alias("gp"),
        F.sum(weighted("n_lines")).cast("bigint").alias("lines"))
    return per.select(
        MERCHANT, "category", "revenue", "gp",
        F.when(F.col("revenue") > 0,
               F.col("gp").cast("double") / F.col("revenue").cast("double"))
        .otherwise(F.lit(0.0)).alias("margin_pct"),
        "lines")


def lowest_margin_skus(lines, products: DataFrame, k: int = 5) -> DataFrame:
    """The k products with the smallest margin per merchant, ranked.

    A literal k lets Spark cut each partition to its top rows before the
    merchant shuffle, so a merchant with a huge catalog costs no more.
    """
    margins = sku_margins(lines, products)
    order = Window.partitionBy(MERCHANT).orderBy(
        "margin_pct", "revenue", "product_id", "product_name")
    ranked = margins.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(MERCHANT, "rank", "product_id", "product_name", "revenue", "gp",
                         "margin_pct")


__all__ = ["attach_cogs", "line_margins", "catalog_match", "product_sales", "costed_sales",
           "sku_margins", "lowest_margin_skus", "sum0"]
