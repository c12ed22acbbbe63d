"""Merchants' uploaded CSV files: header check, typed parsing, quarantine, load status.

``csv_uploads`` holds one row per landed file with the whole file in
``content``.  Parsing stays on the executors: each file is split into records
and each record into an array of as many cells as it has, which are bound to
table columns by header name.  A file is
one row, so its lines are expanded by one task; files are bounded by the
upload size limit.

Rules:

* the header is the first line, a leading byte-order mark removed; names
  that are blank or contain ``Unnamed:`` are dropped;
* a file is accepted when every required column of its kind is named;
* data rows are the non-empty lines after the header (LF or CRLF ends);
* ``NA``, ``N/A``, ``null``, ``NaN`` and empty cells are null, never bad;
* dates must read ``yyyy-mm-dd``, money a decimal with at most two places,
  quantity an integer optionally written with ``.0``; a cell that does not
  convert is null in the table and listed in the quarantine;
* among accepted files of one (merchant, kind) the latest ``uploaded_at``
  (then the larger ``upload_id``) is loaded and the others are superseded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow import MERCHANT
from tillflow.schemas import (DATE_COLUMNS, INTEGER_COLUMNS, KINDS, MONEY, MONEY_COLUMNS,
                              REQUIRED_COLUMNS, kind_columns)

NA_TOKENS = ["NA", "N/A", "null", "NaN"]

# A record is what stands between line feeds outside quoted cells, a cell what
# stands between commas; both patterns expect their separator in front.  A
# quote opens a quoted cell only as the cell's first character, and only if it
# is closed again: any other, as in 12" pizza, is plain text.
QUOTED = r'"(?:[^"]++|"")*+"'
RECORD = rf'\n((?:{QUOTED})?+[^,\n]*+(?:,(?:{QUOTED})?+[^,\n]*+)*+)'
CELL = rf',((?:{QUOTED})?+[^,]*+)'
QUOTED_AND_REST = r'(?s)^"((?:[^"]++|"")*+)"(.*)$'

DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
MONEY_PATTERN = r"^[+-]?([0-9]{1,16}(\.[0-9]{0,2})?|\.[0-9]{1,2})$"
QUANTITY_PATTERN = r"^[+-]?[0-9]+(\.0)?$"


def _cells(record: Column) -> Column:
    """The cells of one CSV record, however many, with quotes taken off."""
    found = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(CELL), F.lit(1))
    return F.transform(found, lambda c: F.when(
        c.startswith('"') & c.rlike(QUOTED_AND_REST),
        F.concat(F.replace(F.regexp_extract(c, QUOTED_AND_REST, 1), F.lit('""'), F.lit('"')),
                 F.regexp_extract(c, QUOTED_AND_REST, 2))).otherwise(c))


def _records(content: Column) -> Column:
    """The file's records, without a byte-order mark and with either line end."""
    no_bom = F.regexp_replace(content, "^\ufeff", "")
    found = F.regexp_extract_all(F.concat(F.lit("\n"), no_bom), F.lit(RECORD), F.lit(1))
    return F.transform(found, lambda r: F.regexp_replace(r, r"\r$", ""))


def _required(kind: Column, table: dict[str, list[str]]) -> Column:
    expr = None
    for k in KINDS:
        arr = F.array(*[F.lit(c) for c in table[k]]) if table[k] else F.array().cast("array<string>")
        expr = F.when(kind == k, arr) if expr is None else expr.when(kind == k, arr)
    return expr.otherwise(F.array().cast("array<string>"))


def parse_headers(uploads: DataFrame) -> DataFrame:
    """Per upload: bound column names (null where dropped), missing, extra, accepted."""
    split = uploads.select(
        "upload_id", MERCHANT, "kind", "file_name", "uploaded_at",
        _records(F.col("content")).alias("lines"))
    parsed = split.withColumn("_header", _cells(F.get("lines", F.lit(0))))
    kept = F.transform(F.col("_header"), lambda h: F.when(
        (F.trim(h) != "") & ~h.contains("Unnamed:"), h))
    out = parsed.select("upload_id", MERCHANT, "kind", "file_name", "uploaded_at",
                        kept.alias("names"), "lines")
    named = F.filter(F.col("names"), lambda h: h.isNotNull())
    required = _required(F.col("kind"), REQUIRED_COLUMNS)
    return (out
            .withColumn("missing", F.array_sort(F.array_except(required, named)))
            .withColumn("extra", F.array_sort(F.array_except(named, required)))
            .withColumn("accepted", F.size("missing") == 0))


def rejected_files(uploads: DataFrame) -> DataFrame:
    """Files missing a required column, with a message naming missing and available columns."""
    headers = parse_headers(uploads).where(~F.col("accepted"))
    available = F.filter(F.col("names"), lambda h: h.isNotNull())
    return headers.select(
        "upload_id", MERCHANT, "kind", "file_name", "missing", available.alias("available"),
        F.concat(F.lit("missing required columns: "), F.array_join("missing", ", "),
                 F.lit("; available columns: "), F.array_join(available, ", ")).alias("message"))


def csv_header_check(uploads: DataFrame) -> DataFrame:
    """One row per upload: required columns missing, extra columns, accepted."""
    return parse_headers(uploads).select("upload_id", MERCHANT, "kind", "missing", "extra",
                                         "accepted")


def _is_na(v: Column) -> Column:
    return v.isNull() | (v == "") | v.isin(*NA_TOKENS)


def _typed(col_name: str, v: Column) -> tuple[Column, Column]:
    """(typed value or null, is-bad flag) for one raw cell of one column."""
    if col_name in DATE_COLUMNS:
        ok = v.rlike(DATE_PATTERN) & F.try_to_date(v, "yyyy-MM-dd").isNotNull()
        return F.when(ok, F.try_to_date(v, "yyyy-MM-dd")), ~ok
    if col_name in MONEY_COLUMNS:
        ok = v.rlike(MONEY_PATTERN)
        return F.when(ok, v.try_cast(MONEY)), ~ok
    if col_name in INTEGER_COLUMNS:
        ok = v.rlike(QUANTITY_PATTERN)
        whole = F.regexp_replace(v, r"\.0$", "").try_cast("bigint")
        return F.when(ok, whole), ~ok | whole.isNull()
    return v, F.lit(False)


def parse_rows(headers: DataFrame) -> DataFrame:
    """One row per data line: upload, row_number, and raw cells of every table column.

    Adds ``raw_<col>`` for each column of any kind (null when the file lacks it).
    Each line is parsed exactly once inside ``transform`` (a lambda variable is
    evaluated once) and the rows are produced by ``posexplode``, which keeps
    the optimizer from copying the parser into every typed column.
    """
    data = F.filter(F.slice(F.col("lines"), 2, 1 << 30), lambda x: x != "")
    all_cols = sorted({c for k in KINDS for c in kind_columns(k)})
    parsed = F.transform(data, _cells)

    def bind(cells: Column) -> Column:
        fields = []
        for c in all_cols:
            idx = F.array_position(F.col("names"), c)
            fields.append(F.when(idx > 0, F.get(cells, idx.cast("int") - 1)).alias(f"raw_{c}"))
        return F.struct(*fields)

    exploded = headers.select("upload_id", MERCHANT, "kind", "accepted",
                              F.posexplode(F.transform(parsed, bind)).alias("pos", "raw"))
    return exploded.select("upload_id", MERCHANT, "kind", "accepted",
                           (F.col("pos") + 1).cast("bigint").alias("row_number"),
                           *[F.col(f"raw.raw_{c}").alias(f"raw_{c}") for c in all_cols])


ALL_COLUMNS = sorted({c for k in KINDS for c in kind_columns(k)})


HEADER_COLUMNS = ["upload_id", MERCHANT, "kind", "file_name", "uploaded_at", "names", "missing",
                  "extra", "accepted"]


def typed_uploads(uploads: DataFrame) -> DataFrame:
    """Every data row of every upload, parsed once and typed for its kind.

    Columns: upload_id, merchant_id, kind, accepted, row_number, a typed value
    for every column any kind has (null outside the row's kind), and
    ``bad_cells``, the (column_name, value) pairs of the row's kind columns
    that hold text but do not convert.

    Files are spread by upload id over the session's shuffle partitions, and
    over all cores at least, first (an explicit count, so
    adaptive execution does not fold a small table back into one task):
    parsing is the costly step and one file's lines stay together.
    """
    spark = uploads.sparkSession
    parts = max(spark.sparkContext.defaultParallelism,
                int(spark.conf.get("spark.sql.shuffle.partitions")))
    uploads = uploads.repartition(parts, "upload_id")
    rows = parse_rows(parse_headers(uploads))
    typed, bad_cells = [], []
    for c in ALL_COLUMNS:
        member = F.col("kind").isin(*[k for k in KINDS if c in kind_columns(k)])
        v = F.col(f"raw_{c}")
        value, bad = _typed(c, v)
        typed.append(F.when(member & ~_is_na(v) & ~bad, value).alias(c))
        bad_cells.append(F.when(member & ~_is_na(v) & bad,
                                F.struct(F.lit(c).alias("column_name"), v.alias("value"))))
    return rows.select("upload_id", MERCHANT, "kind", "accepted", "row_number", *typed,
                       F.filter(F.array(*bad_cells), lambda x: x.isNotNull()).alias("bad_cells"))


def csv_bad_rows(uploads: DataFrame, typed: DataFrame | None = None) -> DataFrame:
    """Quarantine: every cell of an accepted upload that does not convert to its type."""
    typed = typed_uploads(uploads) if typed is None else typed
    return (typed.where(F.col("accepted"))
            .select("upload_id", "row_number", F.explode("bad_cells").alias("b"))
            .select("upload_id", "row_number", "b.column_name", "b.value"))


def upload_status(uploads: DataFrame | None, typed: DataFrame | None = None,
                  headers: DataFrame | None = None) -> DataFrame:
    """Per upload: rejected, loaded or superseded, with data rows and rows holding a bad cell.

    ``typed`` and ``headers`` may be given already parsed (for example from a
    staging table); otherwise they are parsed from ``uploads``.
    """
    headers = parse_headers(uploads) if headers is None else headers
    typed = typed_uploads(uploads) if typed is None else typed
    counts = typed.groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.size("bad_cells") > 0, F.lit(1))).alias("bad_rows"))
    newest = Window.partitionBy(MERCHANT, "kind").orderBy(
        F.col("uploaded_at").desc(), F.col("upload_id").desc())
    accepted = headers.where(F.col("accepted")).select(
        "upload_id", F.row_number().over(newest).alias("_order"))
    out = (headers.select("upload_id", MERCHANT, "kind", "accepted")
           .join(accepted, "upload_id", "left")
           .join(counts, "upload_id", "left"))
    status = (F.when(~F.col("accepted"), F.lit("rejected"))
              .when(F.col("_order") == 1, F.lit("loaded"))
              .otherwise(F.lit("superseded")))
    return out.select("upload_id", MERCHANT, "kind", status.alias("status"),
                      F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
                      F.coalesce(F.col("bad_rows"), F.lit(0)).cast("bigint").alias("bad_rows"))


def loaded_tables(uploads: DataFrame, status: DataFrame | None = None,
                  typed: DataFrame | None = None) -> dict[str, DataFrame]:
    """The four tables as the loaded uploads define them, keyed by upload kind.

    Each merchant's table is exactly the rows of its loaded file for that kind.
    """
    typed = typed_uploads(uploads) if typed is None else typed
    status = upload_status(uploads, typed) if status is None else status
    loaded = status.where(F.col("status") == "loaded").select("upload_id")
    rows = typed.join(loaded, "upload_id", "left_semi")
    return {kind: rows.where(F.col("kind") == kind).select(MERCHANT, *kind_columns(kind))
            for kind in KINDS}


def merchant_upload_status(uploads: DataFrame, status: DataFrame | None = None) -> DataFrame:
    """Per merchant that uploads: rows of each loaded kind, rejected files, missing kinds."""
    status = upload_status(uploads) if status is None else status
    per = status.groupBy(MERCHANT).agg(
        F.count(F.when(F.col("status") == "rejected", F.lit(1))).alias("rejected_files"),
        *[F.max(F.when((F.col("status") == "loaded") & (F.col("kind") == k), F.col("rows")))
          .alias(f"{k}_rows") for k in KINDS],
        *[F.max(F.when((F.col("status") == "loaded") & (F.col("kind") == k), F.lit(1)))
          .alias(f"{k}_loaded") for k in KINDS])
    missing = F.filter(F.array(*[F.when(F.col(f"{k}_loaded").isNull(), F.lit(k)) for k in KINDS]),
                       lambda x: x.isNotNull())
    return per.select(
        MERCHANT,
        *[F.coalesce(F.col(f"{k}_rows"), F.lit(0)).cast("bigint").alias(f"{k}_rows")
          for k in KINDS],
        F.col("rejected_files").cast("bigint"),
        missing.alias("missing")).withColumn("complete", F.size("missing") == 0)


def replace_merchant_rows(current: DataFrame, upload: DataFrame,
                          merchants: DataFrame | None = None) -> DataFrame:
    """Every uploading merchant gets exactly its uploaded rows; others keep theirs.

    ``merchants`` lists the uploading merchants (by default those with rows in
    ``upload``; pass it so an empty upload still clears a merchant).  An anti
    join on them, then a union: the upload replaces, never appends, so
    applying it twice gives the same table.
    """
    if merchants is None:
        merchants = upload.select(MERCHANT)
    merchants = merchants.select(MERCHANT).distinct()
    kept = current.join(merchants, MERCHANT, "left_anti")
    return kept.select(*upload.columns).unionByName(upload)
