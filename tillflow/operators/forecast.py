"""Daily sales forecasts from each merchant's own history.

Sales are laid on a calendar without gaps, where later days weigh more.  Days
far above the usual one (a catering order, say) are cut down to a multiple of
the weighted median.  The forecast for a weekday is that weekday's weighted
mean, drawn towards the mean of all days as long as it has been seen only a
few times.  Weights and sums are whole numbers, so reruns agree to the last
digit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow import MERCHANT
from tillflow.functions.money import EXACT, cents, sum0

HORIZON = 7          # days to forecast, and held back from learning
HALF_LIFE = 14       # days after which a sale weighs half as much
UNIT = 1 << 20       # weight of the last known day
USUAL_LIMIT = 3      # times the median, above which a day's sales are cut
PRIOR_DAYS = 5       # days of average sales that every weekday starts with


def daily_sales_forecast(lines: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Forecast and true sales of each merchant's last ``horizon`` days.

    The forecast learns only from the days before those.  Merchants without
    such days are left out, and so are lines without a date.
    """
    daily = lines.where(F.col("date").isNotNull()).groupBy(MERCHANT, "date").agg(sum0("line_total").alias("sales"))
    span = daily.groupBy(MERCHANT).agg(
        F.min("date").alias("first"), F.date_sub(F.max("date"), horizon).alias("origin")).where("first <= origin")

    def calendar(first, last) -> DataFrame:
        days = span.select(MERCHANT, "origin", F.explode(F.sequence(first, last)).alias("date"))
        return days.join(daily, [MERCHANT, "date"], "left").withColumn(
            "sales", F.coalesce("sales", F.lit(0).cast("decimal(18,2)")))

    age = F.datediff("origin", "date")
    past = calendar(F.col("first"), F.col("origin")).select(
        MERCHANT, "date", cents(F.col("sales")).alias("sold"), F.dayofweek("date").alias("weekday"),
        F.round(F.pow(F.lit(2.0), -age / HALF_LIFE) * UNIT).cast(EXACT).alias("weight"))
    # A merchant has one row for each day, however many lines it sells.
    upward = Window.partitionBy(MERCHANT).orderBy("sold", "date").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(MERCHANT)
    usual = F.min(F.when(F.col("below") * 2 >= F.col("all"), F.col("sold"))).over(whole)
    cut = (past.withColumn("below", F.sum("weight").over(upward)).withColumn("all", F.sum("weight").over(whole))
           .withColumn("usual", usual)
           .withColumn("sold", F.when((F.col("usual") > 0) & (F.col("sold") > F.col("usual") * USUAL_LIMIT),
                                      F.col("usual") * USUAL_LIMIT).otherwise(F.col("sold")).cast("decimal(20,0)")))
    by_weekday = cut.groupBy(MERCHANT, "weekday").agg(
        F.sum(F.col("weight").cast("decimal(10,0)") * F.col("sold")).cast("double").alias("sold"),
        F.sum("weight").cast("double").alias("weight"))
    means = cut.groupBy(MERCHANT).agg(
        (F.sum(F.col("weight").cast("decimal(10,0)") * F.col("sold")).cast("double")
         / F.sum("weight").cast("double")).alias("mean"))
    prior = float(PRIOR_DAYS * UNIT)
    forecast = ((F.coalesce("sold", F.lit(0.0)) + prior * F.col("mean"))
                / (F.coalesce("weight", F.lit(0.0)) + prior) / 100)
    ahead = calendar(F.date_add("origin", 1), F.date_add("origin", horizon))
    return (ahead.withColumn("weekday", F.dayofweek("date")).join(means, MERCHANT)
            .join(by_weekday, [MERCHANT, "weekday"], "left")
            .select(MERCHANT, F.col("date").alias("day"), forecast.alias("forecast_sales"),
                    F.col("sales").alias("actual_sales")))
