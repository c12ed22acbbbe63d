"""CSV upload parsing checked against a plain Python reading of the same files."""

from __future__ import annotations

import csv
import re
from collections import Counter
from decimal import Decimal, InvalidOperation

import pytest
from tillflow.schemas import (DATE_COLUMNS, INTEGER_COLUMNS, KINDS, MONEY_COLUMNS,
                              REQUIRED_COLUMNS, kind_columns)
from tillflow.sources import csv_uploads as cu
from tillflow.sources.tables import read_table

NA = {"", "NA", "N/A", "null", "NaN"}


def _parse(content):
    if content.startswith("﻿"):
        content = content[1:]
    lines = re.split(r"\r?\n", content)
    header = next(csv.reader([lines[0]]))
    names = [h if h.strip() and "Unnamed:" not in h else None for h in header]
    rows = [next(csv.reader([line])) for line in lines[1:] if line != ""]
    return names, rows


def _bad(col, v):
    if col in DATE_COLUMNS:
        return not re.fullmatch(r"\d{4}-\d{2}-\d{2}", v) or not _valid_date(v)
    if col in MONEY_COLUMNS:
        try:
            d = Decimal(v)
        except InvalidOperation:
            return True
        return not d.is_finite() or d.as_tuple().exponent < -2 or "e" in v.lower() or v.strip() != v
    if col in INTEGER_COLUMNS:
        return not re.fullmatch(r"[+-]?\d+(\.0+)?", v)
    return False


def _valid_date(v):
    import datetime
    try:
        datetime.date.fromisoformat(v)
        return True
    except ValueError:
        return False


def _plain_reading(uploads):
    header_rows, bad_cells, status = [], [], {}
    accepted = {}
    for u in uploads:
        names, rows = _parse(u.content)
        kept = [n for n in names if n]
        req = REQUIRED_COLUMNS[u.kind]
        missing = sorted(set(req) - set(kept))
        extra = sorted(set(kept) - set(req))
        header_rows.append((u.upload_id, u.merchant_id, u.kind, missing, extra, not missing))
        cols = kind_columns(u.kind)
        n_bad_rows = 0
        for i, row in enumerate(rows, start=1):
            row_bad = False
            for c in cols:
                if c not in names:
                    continue
                j = names.index(c)
                v = row[j] if j < len(row) else None
                if v is None or v in NA:
                    continue
                if _bad(c, v):
                    row_bad = True
                    if not missing:
                        bad_cells.append((u.upload_id, i, c, v))
            n_bad_rows += row_bad
        status[u.upload_id] = [len(rows), n_bad_rows, "rejected" if missing else None]
        if not missing:
            accepted.setdefault((u.merchant_id, u.kind), []).append(u)
    for group in accepted.values():
        group.sort(key=lambda u: (u.uploaded_at, u.upload_id), reverse=True)
        for k, u in enumerate(group):
            status[u.upload_id][2] = "loaded" if k == 0 else "superseded"
    return header_rows, bad_cells, status


@pytest.fixture(scope="module", params=["odd", "sf0.1"])
def upload_root(request):
    import os
    from .conftest import data_root
    return os.path.join(data_root(), request.param)


def test_header_bad_cells_and_status_match_python_reading(spark, upload_root):
    uploads_df = read_table(spark, upload_root, "csv_uploads")
    header_rows, bad_cells, status = _plain_reading(uploads_df.collect())
    got_headers = [(r.upload_id, r.merchant_id, r.kind, list(r.missing), list(r.extra), r.accepted)
                   for r in cu.csv_header_check(uploads_df).collect()]
    assert sorted(got_headers) == sorted(header_rows)
    got_bad = Counter(tuple(r) for r in cu.csv_bad_rows(uploads_df).collect())
    assert got_bad == Counter(bad_cells)
    got_status = {r.upload_id: [r.rows, r.bad_rows, r.status]
                  for r in cu.upload_status(uploads_df).collect()}
    assert got_status == status


def test_bare_quotes_in_unquoted_cells_keep_every_row(spark):
    # a made-up upload: inch marks, a quoted cell over two lines, text after a closing quote,
    # and an opening quote that is never closed
    names = ['12" pizza', 'Tea', 'big, "hot"\nsoup', '9" pan', 'Large cake', 'a""b', '"Rye', 'Bun']
    cells = ['12" pizza', 'Tea', '"big, ""hot""\nsoup"', '9" pan', '"Large" cake', 'a""b', '"Rye', 'Bun']
    content = "product_id,product_name,category,cogs\r\n" + "".join(
        f"{i},{cell},Food,1.00\r\n" for i, cell in enumerate(cells))
    uploads = spark.createDataFrame(
        [("u1", "m1", "products", "p.csv", "2025-01-01", content)],
        "upload_id string, merchant_id string, kind string, file_name string, uploaded_at string, content string")
    rows = cu.typed_uploads(uploads).orderBy("row_number").collect()
    assert [(r.product_id, r.product_name, r.category) for r in rows] == [
        (str(i), name, "Food") for i, name in enumerate(names)]


def test_merchant_status_matches_python(spark, odd):
    uploads = read_table(spark, odd, "csv_uploads").collect()
    _, _, status = _plain_reading(uploads)
    want = {}
    for u in uploads:
        rec = want.setdefault(u.merchant_id, {"rows": {k: 0 for k in KINDS}, "loaded": set(),
                                             "rejected": 0})
        rows, _, st = status[u.upload_id]
        if st == "rejected":
            rec["rejected"] += 1
        if st == "loaded":
            rec["rows"][u.kind] = rows
            rec["loaded"].add(u.kind)
    got = {r.merchant_id: r for r in
           cu.merchant_upload_status(read_table(spark, odd, "csv_uploads")).collect()}
    assert set(got) == set(want)
    for m, rec in want.items():
        r = got[m]
        assert [r.transactions_rows, r.refunds_rows, r.payouts_rows, r.products_rows] == [
            rec["rows"][k] for k in KINDS]
        assert r.rejected_files == rec["rejected"]
        assert list(r.missing) == [k for k in KINDS if k not in rec["loaded"]]
        assert r.complete == (len(rec["loaded"]) == 4)
