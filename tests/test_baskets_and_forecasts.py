"""Long receipts, forecasts judged on held-back days, and the reorder walk on random catalogs."""

from __future__ import annotations

import datetime
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillflow.operators import baskets, forecast, reorder
from tillflow.sources.tables import read_table


def test_long_receipts_are_paired_in_blocks(spark):
    # made-up receipts: one of 300 products, repeated lines, a null product and a receipt of one product
    receipts = {("m", "long"): [f"p{i:03}" for i in range(300)], ("m", "short"): ["p001", "p002", "P001", "p001"],
                ("m", "one"): ["p002"], ("n", "long"): ["p001", "p002"], ("n", "none"): [None]}
    rows = [(*r, p) for r, held in receipts.items() for p in held]
    lines = spark.createDataFrame(rows, "merchant_id string, transaction_id string, product_id string")
    found = {(r.merchant_id, r.product_a, r.product_b): r for r in baskets.bought_together(lines, block=16).collect()}
    both = defaultdict(int)
    for (m, _), held in receipts.items():
        for a, b in combinations(sorted({p for p in held if p}), 2):
            both[m, a, b] += 1
    assert {k: r.receipts_both for k, r in found.items()} == both
    row = found["m", "p001", "p002"]
    assert (row.receipts_a, row.receipts_b, row.receipts) == (2, 3, 3) and row.lift == pytest.approx(1.0)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_forecasts_beat_the_plain_mean_and_learn_nothing_from_later_days(spark, request, which):
    lines = read_table(spark, request.getfixturevalue(which), "till_lines")
    found = forecast.daily_sales_forecast(lines).collect()
    daily = defaultdict(dict)
    for r in lines.where("date IS NOT NULL").groupBy("merchant_id", "date").agg(F.sum("line_total")).collect():
        daily[r[0]][r[1]] = float(r[2] or 0)
    plain = {}
    for m, days in daily.items():
        origin = max(days) - datetime.timedelta(days=7)
        if min(days) <= origin:
            plain[m] = sum(v for d, v in days.items() if d <= origin) / ((origin - min(days)).days + 1)
    assert len(found) == len({(r.merchant_id, r.day) for r in found}) == 7 * len(plain)
    assert all(float(r.actual_sales) == pytest.approx(daily[r.merchant_id].get(r.day, 0)) for r in found)
    error = sum(abs(r.forecast_sales - float(r.actual_sales)) for r in found)
    assert error < 0.95 * sum(abs(plain[r.merchant_id] - float(r.actual_sales)) for r in found)
    last = lines.groupBy("merchant_id").agg(F.max("date").alias("last"))
    changed = lines.join(last, "merchant_id").withColumn("line_total", F.when(
        F.col("date") > F.date_sub("last", 7), 9 * F.col("line_total")).otherwise(F.col("line_total")))
    again = {(r.merchant_id, r.day): r.forecast_sales for r in forecast.daily_sales_forecast(changed).collect()}
    assert again == {(r.merchant_id, r.day): r.forecast_sales for r in found}


def test_running_sums_buy_what_a_walk_would():
    rng = np.random.default_rng(4)
    for _ in range(3000):
        n = int(rng.integers(1, 40))
        costs = np.maximum(1, (10 ** rng.uniform(0, 5, n)).astype(np.int64))
        targets, left = rng.integers(1, 50, n), int(10 ** rng.uniform(0, 6))
        cut = int(rng.integers(0, n + 1))  # a batch may end anywhere in the walk
        first, rest = reorder.buy_along(costs[:cut], targets[:cut], left)
        second, rest = reorder.buy_along(costs[cut:], targets[cut:], rest)
        want = []
        for cost, target in zip(costs.tolist(), targets.tolist(), strict=True):
            want.append(min(target, left // cost))
            left -= want[-1] * cost
        assert [*first, *second] == want and rest == left


def test_a_long_catalog_is_bought_in_order(spark):
    n = 100_000
    ranked = spark.range(1, n + 1).select(
        F.lit("m").alias("merchant_id"), F.col("id").cast("int").alias("rank"), F.format_string("p%06d", "id").alias("product_id"),
        F.lit("x").alias("product_name"), (F.pmod(F.hash("id"), F.lit(900)) / 100 + 0.01).cast("decimal(18,2)").alias("cogs"),
        F.lit(1).cast("decimal(18,2)").alias("gp"), (F.col("id") % 9).alias("qty"), F.lit(10).alias("days"),
        F.lit(90_000).cast("decimal(18,2)").alias("budget"))
    left, want = 9_000_000, []
    for r in ranked.orderBy("rank").collect():
        cost = int(r.cogs * 100)
        units = min(max(1, -(-5 * r.qty // 10)), left // cost)
        left -= units * cost
        want += [(r.rank, units)] if units else []
    assert [(r["rank"], r.buy) for r in reorder.plan_purchases(ranked, ["merchant_id"]).orderBy("rank").collect()] == want
