"""Reference SQL for the queries whose result a single SQL statement can state.

Each ``sql/<query>.sql`` file is standard SQL (DuckDB dialect) over the
stored tables registered as views under their names.  It spells out the
joined-row definition of each answer, so tests can check the Spark
operators, which aggregate before joining, against it.
"""

from __future__ import annotations

import os

_HERE = os.path.join(os.path.dirname(__file__), "sql")


def available() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(_HERE) if f.endswith(".sql"))


def load(name: str) -> str:
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()
