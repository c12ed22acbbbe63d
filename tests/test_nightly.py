"""The nightly job: every overview value equals the matching single answer."""

from __future__ import annotations

from tillflow.operators import clearance, reorder, reports
from tillflow.plans.nightly import run_nightly
from tillflow.sources.tables import read_pos_tables, read_table


def test_overview_equals_single_answers_and_rerun_replaces(spark, odd, scratch):
    t = read_pos_tables(spark, odd)
    merchants = read_table(spark, odd, "merchants")
    first = {r.merchant_id: tuple(r) for r in
             run_nightly(t.lines, t.products, t.refunds, t.payouts, merchants, scratch).collect()}
    again = {r.merchant_id: tuple(r) for r in
             run_nightly(t.lines, t.products, t.refunds, t.payouts, merchants, scratch).collect()}
    assert first == again
    snap = {r.merchant_id: r for r in
            reports.executive_snapshot(t.lines, t.products, t.refunds, t.payouts).collect()}
    rep = {r.merchant_id: r for r in
           reports.cash_drain_report(t.lines, t.products, t.refunds, t.payouts).collect()}
    summ = {r.merchant_id: r for r in reorder.reorder_summary(t.lines, t.products, merchants).collect()}
    tot = {r.merchant_id: r for r in clearance.clearance_total(t.lines, t.products).collect()}
    assert set(first) == set(snap)
    for m, row in first.items():
        s, c, u = snap[m], rep[m], summ[m]
        assert row[1:] == (s.transactions, s.gross_sales, s.card_sales, s.cash_sales, s.refunds,
                           s.processor_fees, c.top_drain, c.top_drain_amount, u.budget, u.spent,
                           u.remaining, u.first_product, tot[m].total)
    plan = spark.read.parquet(f"{scratch}/reorder_plan").count()
    assert plan == reorder.reorder_plan(t.lines, t.products, merchants).count()


def test_overview_matches_reference_sql(spark, odd, scratch):
    from tillflow.operators import sql_reference
    from .oracle import assert_matches_sql
    t = read_pos_tables(spark, odd)
    overview = run_nightly(t.lines, t.products, t.refunds, t.payouts,
                           read_table(spark, odd, "merchants"), scratch)
    assert_matches_sql(overview, odd, sql_reference.load("merchant_overview"), tol=1e-7)
