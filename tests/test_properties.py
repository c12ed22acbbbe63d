"""Laws of the operators that no single SQL statement states."""

from __future__ import annotations

from collections import Counter, defaultdict
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tillflow.functions.numbering import number_within
from tillflow.operators import approx, reorder, sampling
from tillflow.operators.pricing import scale_cents
from tillflow.sources.tables import read_pos_tables, read_table


def _walk(rows, budget_c):
    """The reorder walk as a plain sequential loop in cents."""
    remaining = budget_c
    out = []
    for r in rows:
        cogs_c = int(r.cogs * 100)
        if cogs_c <= 0:
            continue
        if r.qty > 0 and r.days:
            target = max(1, -(-5 * r.qty // r.days))
        else:
            target = 1
        buy = min(target, remaining // cogs_c)
        if buy > 0:
            out.append((r.product_id, r.product_name, buy))
            remaining -= buy * cogs_c
    return out


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_reorder_plan_equals_sequential_walk(spark, request, which):
    root = request.getfixturevalue(which)
    t = read_pos_tables(spark, root)
    merchants = read_table(spark, root, "merchants")
    ranked = reorder.reorder_ranking(t.lines, t.products, keep_days=True).collect()
    budgets = {r.merchant_id: r.reorder_budget for r in merchants.collect()}
    by_merchant = defaultdict(list)
    for r in sorted(ranked, key=lambda r: (r.merchant_id, r.rank)):
        by_merchant[r.merchant_id].append(r)
    want = {}
    for m, rows in by_merchant.items():
        b = budgets.get(m)
        b = Decimal("500") if b is None else b
        want[m] = _walk(rows, int(b * 100))
    plan = reorder.reorder_plan(t.lines, t.products, merchants).collect()
    got = defaultdict(list)
    for r in sorted(plan, key=lambda r: (r.merchant_id, r.step)):
        got[r.merchant_id].append((r.product_id, r.product_name, r.suggested_qty))
    assert {m: v for m, v in want.items() if v} == dict(got)
    spend = Counter()
    for r in plan:
        spend[r.merchant_id] += r.budget_spend
    for m, s in spend.items():
        b = budgets.get(m)
        assert s <= (Decimal("500") if b is None else b)


def test_budget_sweep_never_overspends(spark, sf001):
    t = read_pos_tables(spark, sf001)
    rows = reorder.reorder_budget_sweep(t.lines, t.products).collect()
    assert rows and all(r.spent <= r.budget for r in rows)
    assert {r.budget for r in rows} == {Decimal(b) for b in reorder.BUDGET_LADDER}


def test_numbering_matches_window_row_number(spark, odd):
    from pyspark.sql import Window
    lines = read_table(spark, odd, "till_lines")
    keys = ["date", "transaction_id", "line_no", "product_id", "quantity", "discount", "tax",
            "line_total", "unit_price", "tip_amount", "payment_type", "product_name", "category",
            "gross_sales", "net_sales"]
    mine = number_within(lines, "merchant_id", keys[:2], [F.col(k) for k in keys[2:]])
    ref = lines.withColumn("n", F.row_number().over(
        Window.partitionBy("merchant_id").orderBy(*keys)))
    a = Counter(tuple(r) for r in mine.select("merchant_id", "n", *keys).collect())
    b = Counter(tuple(r) for r in ref.select("merchant_id", "n", *keys).collect())
    assert a == b


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_numbers_are_gapless_with_other_columns_carried(spark, sf001, reuse):
    lines = read_table(spark, sf001, "till_lines")
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        rows = number_within(lines, "merchant_id", ["date", "transaction_id"], [F.col("line_no")]).select(
            "merchant_id", "n", "tip_amount", "payment_type").collect()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    numbers = {}
    for r in rows:
        numbers.setdefault(r.merchant_id, []).append(r.n)
    assert len(rows) == lines.count()
    assert all(sorted(n) == list(range(1, len(n) + 1)) for n in numbers.values())


def test_fraction_sample_laws(spark, odd):
    lines = read_table(spark, odd, "till_lines")
    sample = sampling.fraction_refund_sample(lines).collect()
    again = sampling.fraction_refund_sample(lines).collect()
    assert Counter(tuple(r) for r in sample) == Counter(tuple(r) for r in again)
    n = Counter(r.merchant_id for r in lines.select("merchant_id").collect())
    per = Counter(r.merchant_id for r in sample)
    for m, count in n.items():
        want = int((Decimal(count) * Decimal("0.05")).quantize(Decimal(1), "ROUND_HALF_EVEN"))
        assert per.get(m, 0) == want
    available = Counter((r.merchant_id, r.transaction_id, r.date, r.line_total)
                        for r in lines.collect())
    taken = Counter((r.merchant_id, r.original_transaction_id, r.refund_date, r.refund_amount)
                    for r in sample)
    assert all(available[k] >= c for k, c in taken.items())
    ids = Counter((r.merchant_id, r.refund_id) for r in sample)
    assert max(ids.values()) == 1


def test_approx_distinct_within_five_percent(spark, sf001):
    lines = read_table(spark, sf001, "till_lines")
    exact = {r.merchant_id: r.c for r in lines.groupBy("merchant_id")
             .agg(F.countDistinct("transaction_id").alias("c")).collect()}
    for r in approx.approx_distinct_receipts(lines).collect():
        assert abs(r.receipts_estimate - exact[r.merchant_id]) <= 0.05 * exact[r.merchant_id]


def test_approx_median_rank_bound(spark, odd):
    lines = read_table(spark, odd, "till_lines").where(
        F.col("product_id").isNotNull() & F.col("unit_price").isNotNull())
    values = defaultdict(list)
    for r in lines.select("merchant_id", "product_id", "unit_price").collect():
        values[(r.merchant_id, r.product_id)].append(r.unit_price)
    for r in approx.approx_median_unit_price(lines).collect():
        v = values[(r.merchant_id, r.product_id)]
        assert r.n == len(v) and r.price in v
        assert sum(x <= r.price for x in v) >= 0.49 * len(v)
        assert sum(x >= r.price for x in v) >= 0.49 * len(v)


def test_numbering_joins_no_full_rows(spark, odd):
    lines = read_table(spark, odd, "till_lines")
    numbered = number_within(lines, "merchant_id", ["date", "transaction_id"], [F.col("line_no")])
    above, union, _ = numbered._jdf.queryExecution().executedPlan().toString().partition("Union")
    assert union and "Join" not in above


def test_scaled_cents_are_exact_and_round_half_to_even(spark):
    factors = [Fraction(1, 2), Fraction(924375, 10**6), Fraction(22, 122), Fraction(0), Fraction(1)]
    amounts = [-5, -3, -1, 0, 1, 3, 5, 800, 10**17 + 1, None]
    df = spark.createDataFrame([(a,) for a in amounts], "a long")
    for row in df.select("a", *[scale_cents(F.col("a"), f).alias(f"f{i}") for i, f in enumerate(factors)]).collect():
        assert list(row[1:]) == [None if row.a is None else round(row.a * f) for f in factors]
