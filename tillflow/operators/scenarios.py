"""What a fall in sales does to monthly cash, and the runway it leaves."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow import MERCHANT
from tillflow.operators.margins import weight_sales
from tillflow.operators.reports import payout_totals, refund_totals
from tillflow.operators.summary import summarize


def sales_drop_scenario(lines, products: DataFrame, refunds: DataFrame,
                        payouts: DataFrame, merchants: DataFrame | None = None,
                        drops: tuple[int, ...] = (10,)) -> DataFrame:
    """Monthly contribution before and after each sales drop, with burn and runway.

    contribution = gross profit - refunds - processor fees, scaled to 30 days
    by the sales period; runway = cash balance / (fixed costs - scenario
    contribution) when that burn is positive and both figures are known.
    Lines of unknown cost add no profit; their count is reported.
    """
    summary = summarize(lines)
    sales = weight_sales(summary.sales_by_product(), products)
    per_merchant = sales.groupBy(MERCHANT).agg(
        F.coalesce(F.sum("gp"), F.lit(0)).alias("gp"),
        F.sum(F.col("n_lines") * (F.col("mult") - F.col("costed"))).cast("bigint")
        .alias("unknown_cost_lines"))
    joined = (per_merchant
              .join(summary.period().select(MERCHANT, "days"), MERCHANT, "left")
              .join(refund_totals(refunds), MERCHANT, "left")
              .join(payout_totals(payouts).select(MERCHANT, "processor_fees"), MERCHANT, "left"))
    if merchants is not None:
        joined = joined.join(merchants.select(MERCHANT, "cash_balance", "monthly_fixed_costs"),
                             MERCHANT, "left")
    else:
        joined = (joined.withColumn("cash_balance", F.lit(None).cast("decimal(18,2)"))
                  .withColumn("monthly_fixed_costs", F.lit(None).cast("decimal(18,2)")))
    contribution = (F.col("gp") - F.coalesce(F.col("refunds"), F.lit(0))
                    - F.coalesce(F.col("processor_fees"), F.lit(0)))
    scen = joined.withColumn("contribution", contribution).withColumn(
        "drop_pct", F.explode(F.array(*[F.lit(int(d)) for d in drops])))
    monthly = F.col("contribution").cast("double") * 30 / F.col("days")
    scenario = F.col("monthly_contribution") * (1 - F.col("drop_pct") / 100.0)
    known = F.col("cash_balance").isNotNull() & F.col("monthly_fixed_costs").isNotNull()
    burn = F.when(known, F.col("monthly_fixed_costs").cast("double") - F.col("scenario_contribution"))
    return (scen.withColumn("monthly_contribution", monthly)
            .withColumn("scenario_contribution", scenario)
            .withColumn("monthly_burn", burn)
            .withColumn("runway_months",
                        F.when(F.col("monthly_burn") > 0,
                               F.col("cash_balance").cast("double") / F.col("monthly_burn")))
            .select(MERCHANT, F.col("drop_pct").cast("int"), F.col("days").cast("int"),
                    "monthly_contribution", "scenario_contribution", "monthly_burn",
                    "runway_months", F.coalesce("unknown_cost_lines", F.lit(0)).cast("bigint")
                    .alias("unknown_cost_lines")))
