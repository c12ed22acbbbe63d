"""Reading a headered CSV file (or folder of files) as one of the four tables.

Columns are read as text and bound by header name, never by position, so a
file with reordered columns loads correctly.  Columns whose name is blank,
contains ``Unnamed:`` or is one of Spark's generated ``_cN`` names are
dropped; a missing required column is an error naming the missing and the
available columns.  Values are then converted by the same rules as uploaded
files (see :mod:`tillflow.sources.csv_uploads`): NA tokens are null and a
cell that does not convert losslessly is null, with a ``bad_columns`` list on
its row.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow import MERCHANT
from tillflow.schemas import KINDS, REQUIRED_COLUMNS, kind_columns
from tillflow.sources.csv_uploads import _is_na, _typed

_GENERATED = re.compile(r"^_c[0-9]+$")


class MissingColumnsError(ValueError):
    """A CSV file lacks required columns of its table."""


def usable_columns(names: list[str]) -> list[str]:
    return [n for n in names
            if n and n.strip() and "Unnamed:" not in n and not _GENERATED.match(n)]


def ingest_csv(spark: SparkSession, path: str, kind: str, merchant_id: str | None = None
               ) -> DataFrame:
    """Load a CSV upload of ``kind`` into that table's typed columns.

    ``merchant_id`` tags rows of a single-shop file; without it the file
    must carry a ``merchant_id`` column.
    """
    if kind not in KINDS:
        raise ValueError(f"unknown kind {kind!r}; use one of {', '.join(KINDS)}")
    reader = (spark.read.option("header", "true").option("multiLine", "true")
              .option("inferSchema", "false").option("quote", '"').option("escape", '"')
              .option("encoding", "UTF-8").option("nullValue", "\u0000"))
    # Files of one folder must agree in their headers; a blank name has none to compare.
    blank = any(_GENERATED.match(c) for c in reader.csv(path).columns)
    raw = reader.option("enforceSchema", str(blank).lower()).csv(path)
    raw = raw.toDF(*[c.lstrip("﻿") for c in raw.columns])
    available = usable_columns(raw.columns)
    missing = [c for c in REQUIRED_COLUMNS[kind] if c not in available]
    if missing:
        raise MissingColumnsError(
            f"{kind} file {path} is missing required columns {missing}; "
            f"available columns are {available}")
    typed, bad = [], []
    for c in kind_columns(kind):
        v = F.col(f"`{c}`") if c in available else F.lit(None).cast("string")
        value, is_bad = _typed(c, v)
        flag = ~_is_na(v) & is_bad
        typed.append(F.when(~_is_na(v) & ~is_bad, value).alias(c))
        bad.append(F.when(flag, F.lit(c)))
    merchant = (F.lit(merchant_id) if merchant_id is not None
                else F.col(MERCHANT) if MERCHANT in available else F.lit(None).cast("string"))
    return raw.select(merchant.alias(MERCHANT), *typed,
                      F.filter(F.array(*bad), lambda x: x.isNotNull()).alias("bad_columns"))
