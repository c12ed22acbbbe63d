"""Provider normalizers checked against a plain Python reading of the saved pages."""

from __future__ import annotations

import datetime
import json
import re
from collections import Counter
from decimal import ROUND_HALF_EVEN, Decimal

import pytest

from tillflow.plans import feeds

C = Decimal("0.01")


def _r(x):
    return Decimal(x).quantize(C, rounding=ROUND_HALF_EVEN)


def _day(text):
    if not isinstance(text, str) or not re.fullmatch(r"\d{4}-\d{2}-\d{2}", text[:10]):
        return None
    try:
        return datetime.date.fromisoformat(text[:10])
    except ValueError:
        return None


def _records(pages, provider, entity, key):
    for p in pages:
        if p.provider != provider or p.entity != entity:
            continue
        try:
            body = json.loads(p.body)
        except ValueError:
            continue
        arr = body if key is None else (body.get(key) if isinstance(body, dict) else None)
        if not isinstance(arr, list):
            continue
        for i, rec in enumerate(arr):
            yield p, i, rec


def _get(d, k, default=None):
    v = d.get(k) if isinstance(d, dict) else None
    return default if v is None else v


def _int(v, default):
    try:
        return int(str(v).strip())
    except (TypeError, ValueError):
        return default


def square_rows(pages):
    for p, i, o in _records(pages, "square", "orders", "orders"):
        oid = _get(o, "id", "")
        for j, li in enumerate(_get(o, "line_items", [])):
            q = _int(li.get("quantity"), 1) if li.get("quantity") is not None else 1
            unit = Decimal(_get(_get(li, "base_price_money", {}), "amount", 0)) / 100
            disc = Decimal(_get(_get(li, "total_discount_money", {}), "amount", 0)) / 100
            tax = Decimal(_get(_get(li, "total_tax_money", {}), "amount", 0)) / 100
            gross = unit * q
            yield (p.page_id, i, j, p.merchant_id, _day(o.get("created_at")), oid,
                   _get(li, "uid", f"{oid}_{j}"), _get(li, "name", "Unknown Item"),
                   _get(li, "category_name", "Unknown"), q, _r(unit), _r(gross), _r(disc),
                   _r(gross - disc), _r(tax), _r(gross - disc + tax), "CARD", _r(0))


def stripe_rows(pages):
    for p, i, c in _records(pages, "stripe", "charges", "data"):
        meta = _get(c, "metadata", {})
        gross = Decimal(_get(c, "amount", 0)) / 100
        q = _int(meta.get("quantity"), 1) if meta.get("quantity") is not None else 1
        unit = gross / q if q > 0 else gross
        created = _get(c, "created", 0)
        day = datetime.date(1970, 1, 1) + datetime.timedelta(days=created // 86400)
        method = _get(_get(c, "payment_method_details", {}), "type", "card")
        yield (p.page_id, i, 0, p.merchant_id, day, _get(c, "id", ""),
               _get(meta, "product_id", c.get("id")),
               _get(meta, "product_name", _get(c, "description", "Unknown Item")),
               _get(meta, "category", "Unknown"), q, _r(unit), _r(gross), _r(0), _r(gross),
               _r(gross * Decimal("0.08")), _r(gross * Decimal("1.08")),
               "CARD" if method == "card" else "OTHER", _r(0))


def shopify_rows(pages):
    for p, i, o in _records(pages, "shopify", "orders", "orders"):
        oid = _get(o, "id", "")
        items = _get(o, "line_items", [])
        grosses = [Decimal(str(_get(li, "price", 0))) * _get(li, "quantity", 1) for li in items]
        od = Decimal(str(_get(o, "total_discounts", 0)))
        for j, li in enumerate(items):
            g = grosses[j]
            sub = o.get("subtotal_price")
            if sub is None:
                subtotal = g
            elif Decimal(str(sub)) == 0:
                subtotal = sum(grosses, Decimal(0))
            else:
                subtotal = Decimal(str(sub))
            disc = _r(od * g / subtotal) if g > 0 else _r(0)
            tax = sum((Decimal(str(_get(t, "price", 0))) for t in _get(li, "tax_lines", [])),
                      Decimal(0))
            net = g - disc
            yield (p.page_id, i, j, p.merchant_id, _day(o.get("created_at")), oid,
                   _get(li, "product_id", f"{oid}_{_get(li, 'id', '')}"),
                   _get(li, "title", "Unknown Item"), _get(li, "vendor", "Unknown"),
                   _get(li, "quantity", 1), Decimal(str(_get(li, "price", 0))), _r(g), disc,
                   _r(net), _r(tax), _r(net + tax), "CARD", _r(0))


def sumup_rows(pages):
    for p, i, t in _records(pages, "sumup", "transactions", None):
        a = Decimal(str(_get(t, "amount", 0)))
        tax = a * Decimal("0.22") / Decimal("1.22")
        kind = str(_get(t, "payment_type", "CARD")).upper()
        tid = _get(t, "id", "")
        yield (p.page_id, i, 0, p.merchant_id, _day(t.get("timestamp")), tid, f"sumup_{tid}",
               _get(t, "product_summary", "Vendita POS"), "Vendita", 1, _r(a), _r(a), _r(0),
               _r(a - tax), _r(tax), _r(a), "CARD" if kind in ("CARD", "CONTACTLESS") else "CASH",
               Decimal(str(_get(t, "tip_amount", 0))))


CASES = {"square_transactions": square_rows, "stripe_transactions": stripe_rows,
         "shopify_transactions": shopify_rows, "sumup_transactions": sumup_rows}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_normalizer_matches_python(spark, request, which, name):
    root = request.getfixturevalue(which)
    pages = spark.read.parquet(f"{root}/provider_pages.parquet").collect()
    want = Counter(CASES[name](pages))
    got = Counter(tuple(r) for r in getattr(feeds, name)(spark, root).collect())
    assert got == want


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_feeds_keep_only_request_window(spark, request, which):
    root = request.getfixturevalue(which)
    kept = Counter((r.page_id, r.position) for r in feeds.filter_period(spark, root).collect())
    for name in ("stripe_feed_ingest", "sumup_feed_ingest", "shopify_feed_ingest"):
        lines = getattr(feeds, name)(spark, root).collect()
        assert all((r.page_id, r.position) in kept for r in lines)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_scan_counts_records(spark, request, which):
    root = request.getfixturevalue(which)
    pages = spark.read.parquet(f"{root}/provider_pages.parquet").collect()
    from tillflow.sources.provider_pages import ENVELOPES
    want = Counter()
    for (provider, entity), key in ENVELOPES.items():
        for p, i, rec in _records(pages, provider, entity, key):
            want[(p.page_id, i)] += 1
    got = Counter((r.page_id, r.position) for r in feeds.scan_provider_records(spark, root).collect())
    assert got == want


def _window_day(provider, rec):
    if provider == "stripe":
        created = rec.get("created") if isinstance(rec, dict) else None
        if created is None:
            return None
        return datetime.date(1970, 1, 1) + datetime.timedelta(days=created // 86400)
    field = "timestamp" if provider == "sumup" else "created_at"
    return _day(rec.get(field) if isinstance(rec, dict) else None)


SALES = {"square": ("orders", "orders"), "stripe": ("charges", "data"),
         "shopify": ("orders", "orders"), "sumup": ("transactions", None)}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_filter_period_matches_python(spark, request, which):
    root = request.getfixturevalue(which)
    pages = spark.read.parquet(f"{root}/provider_pages.parquet").collect()
    want = Counter()
    for provider, (entity, key) in SALES.items():
        for p, i, rec in _records(pages, provider, entity, key):
            day = _window_day(provider, rec)
            if day is not None and p.period_start <= day <= p.period_end:
                want[(p.page_id, i, p.merchant_id, provider, _get(rec, "id"), day)] += 1
    got = Counter(tuple(r) for r in feeds.filter_period(spark, root).collect())
    assert got == want


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_square_location_filter_matches_python(spark, request, which):
    root = request.getfixturevalue(which)
    pages = spark.read.parquet(f"{root}/provider_pages.parquet").collect()
    merchants = {r.merchant_id: r.square_location_id
                 for r in spark.read.parquet(f"{root}/merchants.parquet").collect()}
    first_pages = {}
    for p in pages:
        if p.provider == "square" and p.entity == "locations":
            if p.merchant_id not in first_pages or p.page_id < first_pages[p.merchant_id].page_id:
                first_pages[p.merchant_id] = p
    listed = {}
    for m, p in first_pages.items():
        for page, i, rec in _records([p], "square", "locations", "locations"):
            if i == 0:
                listed[m] = _get(rec, "id")
    want = Counter()
    for p, i, o in _records(pages, "square", "orders", "orders"):
        loc = merchants.get(p.merchant_id) or listed.get(p.merchant_id)
        source = _get(_get(o, "source", {}), "name")
        if loc is not None and o.get("location_id") == loc and source in (
                "SQUARE_POS", "EXTERNAL_API", "ECOMMERCE_API"):
            want[(p.page_id, i, p.merchant_id, o.get("id"), o.get("location_id"), source)] += 1
    got = Counter(tuple(r) for r in feeds.square_location_filter(spark, root).collect())
    assert got == want


def square_product_rows(pages):
    for p, i, o in _records(pages, "square", "objects", "objects"):
        if o.get("type") != "ITEM":
            continue
        data = _get(o, "item_data", {})
        variations = _get(data, "variations", [])
        amount = 0
        if variations:
            amount = _get(_get(_get(variations[0], "item_variation_data", {}), "price_money", {}),
                          "amount", 0)
        yield (p.merchant_id, p.page_id, i, o.get("id"), _get(data, "name", "Unknown"),
               _get(data, "category_name", "Unknown"), _r(0), _r(Decimal(amount) / 100))


def shopify_product_rows(pages):
    for p, i, prod in _records(pages, "shopify", "products", "products"):
        for j, v in enumerate(_get(prod, "variants", [])):
            yield (p.merchant_id, p.page_id, i, j, v.get("id"), _get(prod, "title", "Unknown"),
                   _get(prod, "product_type", "Unknown"), _r(0),
                   Decimal(str(_get(v, "price", 0))))


def stripe_catalog_rows(pages):
    prices = [(p.merchant_id, pr) for p, _, pr in _records(pages, "stripe", "prices", "data")]
    for p, i, prod in _records(pages, "stripe", "products", "data"):
        for m, pr in prices:
            if m == p.merchant_id and pr.get("product") is not None and pr.get("product") == prod.get("id"):
                yield (p.merchant_id, p.page_id, i, prod.get("id"), _get(prod, "name", "Unknown"),
                       _get(_get(prod, "metadata", {}), "category", "Unknown"), _r(0),
                       _r(Decimal(_get(pr, "unit_amount", 0)) / 100))


def stripe_fee_rows(pages):
    for p, i, c in _records(pages, "stripe", "charges", "data"):
        fee = c.get("application_fee_amount")
        if fee:
            value = _r(Decimal(fee) / 100)
        else:
            value = _r(Decimal(_get(c, "amount", 0)) / 100 * Decimal("0.029") + Decimal("0.30"))
        yield (p.page_id, i, p.merchant_id, c.get("id"), value)


def allocation_rows(pages):
    for p, i, o in _records(pages, "shopify", "orders", "orders"):
        items = _get(o, "line_items", [])
        grosses = [Decimal(str(_get(li, "price", 0))) * _get(li, "quantity", 1) for li in items]
        od = Decimal(str(_get(o, "total_discounts", 0)))
        for j, g in enumerate(grosses):
            sub = o.get("subtotal_price")
            if sub is None:
                subtotal = g
            elif Decimal(str(sub)) == 0:
                subtotal = sum(grosses, Decimal(0))
            else:
                subtotal = Decimal(str(sub))
            yield (p.page_id, i, j, p.merchant_id, o.get("id"), _r(g), _r(subtotal),
                   _r(od * g / subtotal) if g > 0 else _r(0))


MORE = {"square_products": square_product_rows, "shopify_products": shopify_product_rows,
        "stripe_catalog": stripe_catalog_rows, "stripe_charge_fees": stripe_fee_rows,
        "shopify_discount_allocation": allocation_rows}


@pytest.mark.parametrize("name", sorted(MORE))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_catalogs_fees_and_allocation_match_python(spark, request, which, name):
    root = request.getfixturevalue(which)
    pages = spark.read.parquet(f"{root}/provider_pages.parquet").collect()
    want = Counter(MORE[name](pages))
    got = Counter(tuple(r) for r in getattr(feeds, name)(spark, root).collect())
    assert got == want


SCHEDULES = {"square": ("0.029", "0.30", False, True, 1), "stripe": ("0.029", "0.30", False, False, 2),
             "shopify": ("0.029", "0.30", False, False, 1), "sumup": ("0.0195", "0.25", True, True, 1)}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_provider_settlement_matches_python(spark, request, which):
    root = request.getfixturevalue(which)
    lines = feeds.pv.provider_feed_lines(spark.read.parquet(f"{root}/provider_pages.parquet"),
                                         spark.read.parquet(f"{root}/merchants.parquet")).collect()
    days = {}
    for r in lines:
        if r.payment_type != "CARD" or r.date is None:
            continue
        key = (r.merchant_id, r.provider, r.date)
        vol, n = days.get(key, (Decimal(0), 0))
        tips = r.tip_amount if SCHEDULES[r.provider][3] else 0
        days[key] = (vol + r.line_total + tips, n + 1)
    want = Counter()
    for (m, provider, day), (vol, n) in days.items():
        rate, fixed, per_line, _, lag = SCHEDULES[provider]
        if vol <= 0:
            continue
        fee = vol * Decimal(rate) + Decimal(fixed) * (n if per_line else 1)
        want[(m, provider, day, _r(vol), _r(fee), _r(vol - fee),
              day + datetime.timedelta(days=lag))] += 1
    got = Counter(tuple(r) for r in feeds.provider_daily_settlement(spark, root).collect())
    assert got == want


def _kept_orders(pages, merchants_rows):
    """(page_id, position) of square orders passing the window and location rules."""
    merchants = {r.merchant_id: r.square_location_id for r in merchants_rows}
    first_pages = {}
    for p in pages:
        if p.provider == "square" and p.entity == "locations":
            if p.merchant_id not in first_pages or p.page_id < first_pages[p.merchant_id].page_id:
                first_pages[p.merchant_id] = p
    listed = {m: _get(rec, "id") for m, p in first_pages.items()
              for _, i, rec in _records([p], "square", "locations", "locations") if i == 0}
    kept = set()
    for p, i, o in _records(pages, "square", "orders", "orders"):
        day = _window_day("square", o)
        loc = merchants.get(p.merchant_id) or listed.get(p.merchant_id)
        source = _get(_get(o, "source", {}), "name")
        if (day is not None and p.period_start <= day <= p.period_end and loc is not None
                and o.get("location_id") == loc
                and source in ("SQUARE_POS", "EXTERNAL_API", "ECOMMERCE_API")):
            kept.add((p.page_id, i))
    return kept


def _in_window(pages, provider):
    entity, key = SALES[provider]
    return {(p.page_id, i) for p, i, rec in _records(pages, provider, entity, key)
            if (d := _window_day(provider, rec)) is not None and p.period_start <= d <= p.period_end}


@pytest.mark.parametrize("provider", ["square", "stripe", "shopify", "sumup"])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_feed_ingest_equals_filtered_normalized_lines(spark, request, which, provider):
    root = request.getfixturevalue(which)
    pages = spark.read.parquet(f"{root}/provider_pages.parquet").collect()
    if provider == "square":
        keep = _kept_orders(pages, spark.read.parquet(f"{root}/merchants.parquet").collect())
    else:
        keep = _in_window(pages, provider)
    want = Counter(r for r in CASES[f"{provider}_transactions"](pages) if (r[0], r[1]) in keep)
    got = Counter(tuple(r) for r in getattr(feeds, f"{provider}_feed_ingest")(spark, root).collect())
    assert got == want


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_provider_catalog_is_union_of_catalogs(spark, request, which):
    root = request.getfixturevalue(which)
    pages = spark.read.parquet(f"{root}/provider_pages.parquet").collect()
    want = Counter()
    for r in square_product_rows(pages):
        want[(r[0], "square") + r[3:]] += 1
    for r in stripe_catalog_rows(pages):
        want[(r[0], "stripe") + r[3:]] += 1
    for r in shopify_product_rows(pages):
        want[(r[0], "shopify") + r[4:]] += 1
    got = Counter(tuple(r) for r in feeds.provider_catalog_ingest(spark, root).collect())
    assert got == want


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_square_cost_gap_counts(spark, request, which):
    root = request.getfixturevalue(which)
    pages = spark.read.parquet(f"{root}/provider_pages.parquet").collect()
    ids = {(r.merchant_id, r.product_id) for r in
           spark.read.parquet(f"{root}/product_master.parquet").collect() if r.product_id is not None}
    lines, costed, items = Counter(), Counter(), Counter()
    for r in square_rows(pages):
        lines[r[3]] += 1
        costed[r[3]] += (r[3], r[6]) in ids
    for r in square_product_rows(pages):
        items[r[0]] += 1
    got = {r.merchant_id: r for r in feeds.square_products_cost_gap(spark, root).collect()}
    assert set(got) == set(lines)
    for m, r in got.items():
        assert (r.lines, r.costed_lines, r.catalog_items) == (lines[m], costed[m], items[m])
        if costed[m] == 0:
            assert r.plan_rows == 0
