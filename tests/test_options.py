"""Operator options beyond the defaults: briefs, name order, discount basis, generic pricing."""

from __future__ import annotations

from collections import defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from tillflow.operators import briefs, pricing, reports
from tillflow.operators import providers as pv
from tillflow.sources.tables import read_pos_tables, read_table


def test_briefs_one_per_merchant_in_its_language(spark, odd):
    t = read_pos_tables(spark, odd)
    merchants = read_table(spark, odd, "merchants")
    rows = briefs.merchant_briefs(t.lines, t.products, t.refunds, t.payouts, merchants).collect()
    sellers = {r.merchant_id for r in t.lines.select("merchant_id").distinct().collect()}
    assert {r.merchant_id for r in rows} == sellers and len(rows) == len(sellers)
    lang = {r.merchant_id: r.language for r in merchants.collect()}
    for r in rows:
        expected = lang.get(r.merchant_id) or "English"
        assert r.language == expected
        assert r.brief.startswith(briefs.LABELS[expected]["title"])
    again = briefs.merchant_briefs(t.lines, t.products, t.refunds, t.payouts, merchants).collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, again))
    totals = {r.merchant_id: r for r in reports.business_totals(t.lines, t.refunds, t.payouts).collect()}
    for r in rows:
        tot = totals[r.merchant_id]
        assert f"{tot.transactions:,}" in r.brief and f"€{tot.revenue:,.2f}" in r.brief
        assert f"€{tot.refunds:,.2f}" in r.brief and f"€{tot.fees:,.2f}" in r.brief


def test_provider_refund_samples_use_their_strides(spark, odd):
    from tillflow.operators import sampling
    lines = read_table(spark, odd, "till_lines")
    n = {r.merchant_id: r["count"] for r in lines.groupBy("merchant_id").count().collect()}
    for provider, (every, prefix) in sampling.SAMPLE_STRIDES.items():
        rows = sampling.provider_refund_sample(lines, provider).collect()
        per = defaultdict(int)
        for r in rows:
            assert r.refund_id.startswith(prefix)
            per[r.merchant_id] += 1
        assert dict(per) == {m: -(-c // every) for m, c in n.items()}


def test_top_products_by_name(spark, odd):
    lines = read_table(spark, odd, "till_lines")
    rows = reports.top_products(lines, order="name").collect()
    names = defaultdict(set)
    for r in lines.where(F.col("product_name").isNotNull()).select("merchant_id", "product_name").collect():
        names[r.merchant_id].add(r.product_name)
    got = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.merchant_id, r.rank)):
        got[r.merchant_id].append(r.product_name)
    assert dict(got) == {m: sorted(v)[:3] for m, v in names.items()}


def test_discount_shares_add_up_on_line_basis(spark, odd):
    pages = read_table(spark, odd, "provider_pages")
    alloc = pv.shopify_discount_allocation(pv.shopify_orders(pages), basis="lines")
    per_order = (alloc.groupBy("page_id", "position")
                 .agg(F.sum("discount").alias("shares"),
                      F.first(F.coalesce(F.col("r.total_discounts"), F.lit(0))).alias("disc"),
                      F.sum("line_gross").alias("gross")).collect())
    n_lines = {}
    for r in alloc.groupBy("page_id", "position").count().collect():
        n_lines[(r.page_id, r.position)] = r["count"]
    for r in per_order:
        if r.gross and r.gross > 0:
            slack = Decimal("0.005") * n_lines[(r.page_id, r.position)]
            assert abs(r.shares - r.disc) <= slack


def test_generic_preset_rounds_each_step(spark, odd):
    lines = read_table(spark, odd, "till_lines").where(F.col("unit_price").isNotNull())
    rows = pricing.price_lines(lines, preset="generic").collect()
    discounted = 0
    for r in rows:
        gross = r.quantity * r.unit_price
        assert r.gross_sales == gross
        if r.discount:
            discounted += 1
            assert r.discount == (gross * Decimal("0.1")).quantize(Decimal("0.01"), "ROUND_HALF_EVEN")
        assert r.net_sales == gross - r.discount
        assert r.tax == (r.net_sales * Decimal("0.1")).quantize(Decimal("0.01"), "ROUND_HALF_EVEN")
        assert r.line_total == r.net_sales + r.tax
    assert 0.05 * len(rows) < discounted < 0.15 * len(rows)
