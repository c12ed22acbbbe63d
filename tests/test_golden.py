"""A three-line shop worked by hand: snapshot, drains, margins, plans, clearance, settlement."""

from __future__ import annotations

import datetime
from decimal import Decimal as D

import pytest

from tillflow.operators import clearance, margins, reorder, reports
from tillflow.schemas import CARD_PAYOUTS, PRODUCT_MASTER, REFUND_LOG, TILL_LINES

DAY = datetime.date(2025, 1, 8)


@pytest.fixture(scope="module")
def shop(spark):
    def line(tx, no, pid, price, tax, total, pay, tip):
        return ("g", DAY, tx, no, pid, pid, "Cafe", 1, D(price), D(price), D("0.00"), D(price),
                D(tax), D(total), pay, D(tip))

    lines = spark.createDataFrame([
        line("2001", 1, "ESP", "2.00", "0.20", "2.20", "CARD", "0.50"),
        line("2001", 2, "CRS", "2.80", "0.28", "3.08", "CARD", "0.00"),
        line("2002", 1, "LAT", "3.50", "0.35", "3.85", "CASH", "0.00"),
    ], TILL_LINES)
    products = spark.createDataFrame([
        ("g", "ESP", "ESP", "Cafe", D("0.40"), D("2.00")),
        ("g", "LAT", "LAT", "Cafe", D("0.90"), D("3.50")),
        ("g", "MUF", "MUF", "Cafe", D("1.00"), D("2.50")),
        ("g", "TEA", "TEA", "Cafe", D("0.30"), D("1.80")),
    ], PRODUCT_MASTER)
    refunds = spark.createDataFrame([
        ("g", None, "2001", DAY, D(a), None) for a in ("6.93", "6.43", "7.15")], REFUND_LOG)
    payouts = spark.createDataFrame([
        ("g", DAY, D("124.75"), D("4.24"), D("120.51"), DAY),
        ("g", DAY, D("89.32"), D("3.12"), D("86.20"), DAY)], CARD_PAYOUTS)
    return lines, products, refunds, payouts


def test_snapshot(shop):
    row = reports.executive_snapshot(*shop).collect()[0]
    assert (row.transactions, row.items_sold) == (2, 3)
    assert (row.gross_sales, row.discounts, row.tax, row.tips) == (D("8.30"), 0, D("0.83"), D("0.50"))
    assert (row.card_sales, row.cash_sales) == (D("5.28"), D("3.85"))
    assert (row.processor_fees, row.refunds, row.net_payouts) == (D("7.36"), D("20.51"), D("206.71"))


def test_drains(shop):
    rows = reports.cash_drains(*shop).orderBy("rank").collect()
    assert [(r.category, r.amount) for r in rows] == [
        ("Refunds", D("20.51")), ("Processor fees", D("7.36")), ("Discounts", D("0.00"))]


def test_lowest_margins(shop):
    rows = margins.lowest_margin_skus(shop[0], shop[1]).orderBy("rank").collect()
    assert [r.product_id for r in rows] == ["CRS", "LAT", "ESP"]
    assert rows[0].margin_pct == 0
    assert rows[1].margin_pct == pytest.approx(0.742857, abs=1e-6)
    assert rows[2].margin_pct == pytest.approx(0.8)


@pytest.mark.parametrize("budget,want,left", [
    ("500", [("LAT", 5, "4.50", "13.00"), ("ESP", 5, "2.00", "8.00")], "493.50"),
    ("3.15", [("LAT", 3, "2.70", "7.80"), ("ESP", 1, "0.40", "1.60")], "0.05"),
    ("0.85", [("ESP", 2, "0.80", "3.20")], "0.05"),
    ("0", [], "0.00"),
    ("-5", [], "-5.00"),
])
def test_reorder_plan(shop, budget, want, left):
    lines, products = shop[0], shop[1]
    plan = reorder.reorder_plan(lines, products, budget=D(budget)).orderBy("step").collect()
    got = [(r.product_id, r.suggested_qty, str(r.budget_spend), str(r.est_gp_uplift_week))
           for r in plan]
    assert got == want
    summary = reorder.reorder_summary(lines, products, budget=D(budget)).collect()[0]
    assert summary.remaining == D(left)
    if D(budget) <= 0:
        assert summary.pct_used is None and summary.first_product is None


def test_clearance(shop):
    rows = clearance.clearance_estimate(shop[0], shop[1]).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.product_id, r.extra_units, r.discounted_price, r.extra_cash_inflow) == (
        "CRS", 4, D("2.24"), D("8.96"))
