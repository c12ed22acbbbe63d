"""Comparing a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime
import glob
import math
import os
from decimal import Decimal

import duckdb


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """An in-memory DuckDB with one view per Parquet table of the folder."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(root, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def run_sql(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck(root)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, Decimal):
        return ("d", v.normalize() if v == v else v)
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("d", Decimal(v).normalize())
    if isinstance(v, datetime.datetime):
        return ("t", v.replace(tzinfo=None))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, dict):
        return ("m", tuple(sorted((k, _norm(x)) for k, x in v.items())))
    return ("s", v)


def _key(row):
    out = []
    for kind, v in row:
        if kind == "f":
            out.append((0, ""))
        elif v is None:
            out.append((0, ""))
        else:
            out.append((1, repr(v)))
    return tuple(out)


def _same(a, b, tol):
    ka, va = a
    kb, vb = b
    if va is None or vb is None:
        return va is None and vb is None
    if ka == "f" or kb == "f":
        fa, fb = float(va), float(vb)
        if math.isnan(fa) and math.isnan(fb):
            return True
        return math.isclose(fa, fb, rel_tol=tol, abs_tol=tol)
    if ka == "l" and kb == "l":
        return len(va) == len(vb) and all(_same(x, y, tol) for x, y in zip(va, vb))
    return va == vb


def diff_rows(got: list[tuple], want: list[tuple], tol: float = 1e-9) -> list[str]:
    """Differences between two row multisets (empty when equal)."""
    g = sorted((tuple(_norm(v) for v in r) for r in got), key=_key)
    w = sorted((tuple(_norm(v) for v in r) for r in want), key=_key)
    problems = []
    if len(g) != len(w):
        problems.append(f"row count {len(g)} != {len(w)}")
    for i, (a, b) in enumerate(zip(g, w)):
        if not all(_same(x, y, tol) for x, y in zip(a, b)):
            problems.append(f"row {i}: got {a} want {b}")
            if len(problems) > 5:
                break
    return problems


def assert_matches_sql(df, root: str, sql: str, tol: float = 1e-9):
    cols, want = run_sql(root, sql)
    assert list(df.columns) == cols, f"columns {df.columns} != {cols}"
    got = [tuple(r) for r in df.collect()]
    problems = diff_rows(got, want, tol)
    assert not problems, "\n".join(problems)
