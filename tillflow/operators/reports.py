"""Business snapshot, cash drains and the headline reports built from them.

All outputs have one row (or a few ranked rows) per merchant.  Refunds and
payouts are summed whole: they are never cut to the sales period or joined to
individual sales.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow import MERCHANT
from tillflow.functions.money import euros, money, sum0
from tillflow.operators.margins import lowest_margin_skus, weight_sales, weighted
from tillflow.operators.summary import summarize

SNAPSHOT_COLUMNS = ["merchant_id", "first_day", "last_day", "transactions", "items_sold",
                    "gross_sales", "discounts", "tax", "tips", "card_sales", "cash_sales",
                    "processor_fees", "refunds", "net_payouts"]


def refund_totals(refunds: DataFrame) -> DataFrame:
    return refunds.groupBy(MERCHANT).agg(sum0("refund_amount").alias("refunds"))


def payout_totals(payouts: DataFrame) -> DataFrame:
    return payouts.groupBy(MERCHANT).agg(sum0("processor_fees").alias("processor_fees"),
                                         sum0("net_payout_amount").alias("net_payouts"))


def distinct_receipts(lines: DataFrame) -> DataFrame:
    """Exact distinct receipts per merchant.

    Spark plans this as a shuffle on (merchant, receipt) followed by a count
    per merchant, so a merchant with most of the receipts is still spread.
    """
    return (lines.where(F.col("transaction_id").isNotNull())
            .groupBy(MERCHANT).agg(F.countDistinct("transaction_id").alias("transactions")))


def _zero(col: str) -> F.Column:
    return money(F.coalesce(F.col(col), F.lit(0)))


def snapshot_from_parts(sales: DataFrame, receipts: DataFrame, refunds: DataFrame,
                        payouts: DataFrame) -> DataFrame:
    """Assemble the snapshot from per-product weighted sums and per-merchant totals."""
    per_merchant = sales.groupBy(MERCHANT).agg(
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
        F.coalesce(F.sum(weighted("qty")), F.lit(0)).cast("bigint").alias("items_sold"),
        sum0(weighted("gross")).alias("gross_sales"),
        sum0(weighted("disc")).alias("discounts"),
        sum0(weighted("tax_sum")).alias("tax"),
        sum0(weighted("tips")).alias("tips"),
        sum0(weighted("card")).alias("card_sales"),
        sum0(weighted("cash")).alias("cash_sales"))
    out = (per_merchant
           .join(receipts, MERCHANT, "left")
           .join(refunds, MERCHANT, "left")
           .join(payouts, MERCHANT, "left"))
    return out.select(
        MERCHANT, "first_day", "last_day",
        F.coalesce(F.col("transactions"), F.lit(0)).cast("bigint").alias("transactions"),
        "items_sold", "gross_sales", "discounts", "tax", "tips", "card_sales", "cash_sales",
        _zero("processor_fees").alias("processor_fees"),
        _zero("refunds").alias("refunds"),
        _zero("net_payouts").alias("net_payouts"))


def executive_snapshot(lines, products: DataFrame, refunds: DataFrame,
                       payouts: DataFrame) -> DataFrame:
    """One snapshot row per merchant with sales lines (raw lines or a line summary)."""
    summary = summarize(lines)
    sales = weight_sales(summary.sales_by_product(), products)
    return snapshot_from_parts(sales, summary.receipts, refund_totals(refunds),
                               payout_totals(payouts))


def cash_drains(lines, products: DataFrame, refunds: DataFrame,
                payouts: DataFrame) -> DataFrame:
    """Discounts, refunds and processor fees per merchant, ranked by amount."""
    discounts = (weight_sales(summarize(lines).sales_by_product(), products)
                 .groupBy(MERCHANT).agg(sum0(weighted("disc")).alias("discounts")))
    totals = (discounts.join(refund_totals(refunds), MERCHANT, "left")
              .join(payout_totals(payouts), MERCHANT, "left")
              .select(MERCHANT, "discounts", _zero("refunds").alias("refunds"),
                      _zero("processor_fees").alias("fees")))
    long = totals.select(MERCHANT, F.expr(
        "stack(3, 'Discounts', discounts, 'Refunds', refunds, 'Processor fees', fees) "
        "as (category, amount)"))
    order = Window.partitionBy(MERCHANT).orderBy(F.col("amount").desc(), F.col("category"))
    return long.select(MERCHANT, "category", money(F.col("amount")).alias("amount"),
                       F.row_number().over(order).alias("rank"))


def cash_drain_report_from(drains: DataFrame, lowest: DataFrame) -> DataFrame:
    """Rule-based answer to 'what drains my cash', from ranked drains and margins."""
    top = drains.where(F.col("rank") == 1).select(
        MERCHANT, F.col("category").alias("top_drain"), F.col("amount").alias("top_drain_amount"))
    worst = lowest.where(F.col("rank") == 1).select(
        MERCHANT, F.col("product_id").alias("worst_product_id"),
        F.col("product_name").alias("worst_product_name"),
        F.col("margin_pct").alias("worst_margin_pct"))
    joined = top.join(worst, MERCHANT, "left")
    pct_text = F.format_string("%.1f", F.bround(F.col("worst_margin_pct") * 100, 1))
    return joined.select(
        MERCHANT, "top_drain", "top_drain_amount", "worst_product_id", "worst_product_name",
        "worst_margin_pct",
        F.concat(F.lit("Biggest cash drain: "), F.col("top_drain"), F.lit(" (€"),
                 euros(F.col("top_drain_amount")), F.lit(")")).alias("headline"),
        F.when(F.col("worst_product_id").isNotNull(),
               F.concat(F.lit("Review "), F.col("worst_product_name"),
                        F.lit(" pricing - only "), pct_text, F.lit("% margin"))
               ).alias("quick_win"),
        F.concat(F.lit("Focus on reducing "), F.lower(F.col("top_drain")),
                 F.lit(" to improve cash flow")).alias("action"))


def cash_drain_report(lines, products: DataFrame, refunds: DataFrame,
                      payouts: DataFrame) -> DataFrame:
    summary = summarize(lines)
    return cash_drain_report_from(cash_drains(summary, products, refunds, payouts),
                                  lowest_margin_skus(summary, products))


def sales_period(lines) -> DataFrame:
    """First and last sale day and the calendar days between them, per merchant."""
    if not isinstance(lines, DataFrame):
        return lines.period()
    return (lines.groupBy(MERCHANT)
            .agg(F.min("date").alias("first_day"), F.max("date").alias("last_day"))
            .withColumn("days", (F.datediff("last_day", "first_day") + 1).cast("int")))


def business_totals(lines: DataFrame, refunds: DataFrame, payouts: DataFrame) -> DataFrame:
    """Headline figures over the lines as stored, for the summary brief."""
    per_merchant = lines.groupBy(MERCHANT).agg(
        F.min("date").alias("first_day"), F.max("date").alias("last_day"),
        F.count(F.lit(1)).alias("line_count"),
        sum0("line_total").alias("revenue"),
        sum0("discount").alias("discounts"))
    out = (per_merchant.join(distinct_receipts(lines), MERCHANT, "left")
           .join(refund_totals(refunds), MERCHANT, "left")
           .join(payout_totals(payouts), MERCHANT, "left"))
    return out.select(
        MERCHANT, "first_day", "last_day",
        (F.datediff("last_day", "first_day") + 1).cast("int").alias("days"),
        F.col("line_count").cast("bigint").alias("line_count"),
        F.coalesce(F.col("transactions"), F.lit(0)).cast("bigint").alias("transactions"),
        "revenue", "discounts", _zero("refunds").alias("refunds"),
        _zero("processor_fees").alias("fees"))


def payment_breakdown(lines: DataFrame) -> DataFrame:
    """Sales per recorded payment type, spellings kept exact."""
    return (lines.where(F.col("payment_type").isNotNull())
            .groupBy(MERCHANT, "payment_type")
            .agg(sum0("line_total").alias("amount"), F.count(F.lit(1)).alias("lines")))


def top_products(lines: DataFrame, k: int = 3, order: str = "units") -> DataFrame:
    """The k best sellers by units per merchant, by exact product name.

    ``order="name"`` instead keeps the first k names alphabetically, with
    their units.
    """
    units = (lines.where(F.col("product_name").isNotNull())
             .groupBy(MERCHANT, "product_name").agg(F.sum("quantity").alias("units")))
    if order == "units":
        keys = [F.col("units").desc(), F.col("product_name")]
    elif order == "name":
        keys = [F.col("product_name")]
    else:
        raise ValueError("order must be 'units' or 'name'")
    order = Window.partitionBy(MERCHANT).orderBy(*keys)
    return (units.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select(MERCHANT, "rank", "product_name", F.col("units").cast("bigint")))


STATUS_TABLES = ("transactions", "refunds", "payouts", "products")


def status_from_counts(counts: DataFrame) -> DataFrame:
    """Adds ``missing`` and ``complete`` to per-merchant row counts of the four tables."""
    names = [F.when(F.col(f"{t}_rows") == 0, F.lit(t)) for t in STATUS_TABLES]
    return (counts.withColumn("missing", F.filter(F.array(*names), lambda x: x.isNotNull()))
            .withColumn("complete", F.size("missing") == 0))


def data_status(merchants: DataFrame, lines: DataFrame, refunds: DataFrame, payouts: DataFrame,
                products: DataFrame) -> DataFrame:
    """Row counts of the four tables for every merchant, and which are missing."""
    counts = merchants.select(MERCHANT)
    for name, table in zip(STATUS_TABLES, (lines, refunds, payouts, products)):
        per = table.groupBy(MERCHANT).agg(F.count(F.lit(1)).alias(f"{name}_rows"))
        counts = counts.join(per, MERCHANT, "left")
    counts = counts.select(MERCHANT, *[F.coalesce(F.col(f"{t}_rows"), F.lit(0)).cast("bigint")
                                       .alias(f"{t}_rows") for t in STATUS_TABLES])
    return status_from_counts(counts)
