"""Money that reached and left each merchant, day by day."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow import MERCHANT
from tillflow.functions.money import money, sum0

MOVEMENTS = ("cash_sales", "payouts", "refunds")


def daily_cash_flow(lines: DataFrame, payouts: DataFrame, refunds: DataFrame) -> DataFrame:
    """Cash sales, payouts received and refunds per day, with a running balance from 0.

    Card payouts count on the day the money arrives.  Movements without a date
    share one row per merchant, which has no balance and enters no other.
    Lines are summed per day before anything else, so the balance runs over a
    merchant's days and never over its sales.
    """
    def movements(df: DataFrame, day: str, amount: str, name: str) -> DataFrame:
        return df.groupBy(MERCHANT, F.col(day).alias("day")).agg(sum0(amount).alias("_amount")).select(
            MERCHANT, "day", *[(F.col("_amount") if n == name else F.lit(0)).cast("decimal(18,2)").alias(n)
                               for n in MOVEMENTS])

    parts = [movements(lines.where(F.col("payment_type") == "CASH"), "date", "line_total", "cash_sales"),
             movements(payouts, "payout_date", "net_payout_amount", "payouts"),
             movements(refunds, "refund_date", "refund_amount", "refunds")]
    days = reduce(DataFrame.union, parts).groupBy(MERCHANT, "day").agg(*[sum0(n).alias(n) for n in MOVEMENTS])
    net = days.withColumn("net", money(F.col("cash_sales") + F.col("payouts") - F.col("refunds")))
    dated = F.col("day").isNotNull()
    so_far = (Window.partitionBy(MERCHANT, dated).orderBy("day")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return net.withColumn("balance", F.when(dated, money(F.sum("net").over(so_far))))
