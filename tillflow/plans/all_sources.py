"""One run over every source: uploads, provider feeds and till tables.

For each merchant and each of the four tables, one source supplies all rows: the
merchant's loaded upload, even an empty one; else its provider feed; else the
stored table.  The merged tables are written first and every cash question is
answered from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow import MERCHANT
from tillflow.operators import providers, settlement
from tillflow.plans.nightly import OVERVIEW_COLUMNS, run_nightly
from tillflow.plans.uploads import stage_uploads
from tillflow.schemas import KINDS, TABLE_OF_KIND, TABLE_SCHEMAS
from tillflow.session import join_path, new_run_dir
from tillflow.sources import csv_uploads as cu
from tillflow.sources.tables import PosTables, read_pos_tables, read_table, table_path
from tillflow.sources.versions import current_folder, new_version


def choose_source(uploaders: DataFrame, upload: DataFrame, feed: DataFrame | None,
                  stored: DataFrame) -> DataFrame:
    """Rows of one source per merchant, with its name in ``supplied_by``.

    ``uploaders`` lists the merchants whose upload counts, with rows or without.
    Columns that a source lacks are null.
    """
    replaced = uploaders.select(MERCHANT).distinct()
    parts = [upload.withColumn("supplied_by", F.lit("upload"))]
    if feed is not None:
        parts.append(feed.join(replaced, MERCHANT, "left_anti").withColumn("supplied_by", F.lit("feed")))
        replaced = replaced.union(feed.select(MERCHANT)).distinct()
    parts.append(stored.join(replaced, MERCHANT, "left_anti").withColumn("supplied_by", F.lit("till")))
    merged = parts[0]
    for part in parts[1:]:
        merged = merged.unionByName(part, allowMissingColumns=True)
    return merged


def merge_sources(spark: SparkSession, root: str, out: str) -> PosTables:
    """Write the four merged tables and the merchants under ``out``, a new folder.

    The state of every upload, rejected files and quarantined cells are written
    to ``out``/uploads.  Files and provider pages are parsed once.
    """
    uploads, merchants = read_table(spark, root, "csv_uploads"), read_table(spark, root, "merchants")
    status, typed = stage_uploads(uploads, join_path(out, "uploads"))
    loaded = cu.loaded_tables(uploads, status, typed)
    feed_path = join_path(out, "feed_lines")
    providers.provider_feed_lines(read_table(spark, root, "provider_pages"), merchants).write.parquet(feed_path)
    lines = spark.read.parquet(feed_path)
    feeds = {"transactions": lines, "payouts": settlement.provider_settlement(lines)}
    for kind in KINDS:
        name = TABLE_OF_KIND[kind]
        uploaders = status.where((F.col("status") == "loaded") & (F.col("kind") == kind))
        merged = choose_source(uploaders, loaded[kind], feeds.get(kind), read_table(spark, root, name))
        merged.select(*[F.col(f.name).cast(f.dataType) for f in TABLE_SCHEMAS[name]],
                      "supplied_by").write.parquet(table_path(out, name))
    merchants.write.parquet(table_path(out, "merchants"))
    return read_pos_tables(spark, out)


def run_all_sources(spark: SparkSession, root: str, target: str) -> DataFrame:
    """Merge the sources of ``root`` and answer every question, as a new version of ``target``.

    Returns the published overview.  Each answer is a table under ``answers``
    in the version's folder.
    """
    with new_version(spark, target) as out:
        tables = merge_sources(spark, root, out)
        overview = run_nightly(tables.lines, tables.products, tables.refunds, tables.payouts,
                               read_table(spark, out, "merchants"), join_path(out, "answers"))
        origin = tables.lines.groupBy(MERCHANT).agg(F.first("supplied_by").alias("lines_from"))
        overview.join(origin, MERCHANT).select(MERCHANT, "lines_from", *OVERVIEW_COLUMNS[1:]).write.parquet(
            join_path(out, "answers", "all_sources_overview"))
    return spark.read.parquet(join_path(current_folder(spark, target), "answers", "all_sources_overview"))


def all_sources_overview(spark: SparkSession, root: str) -> DataFrame:
    """One overview row per merchant with sales in any source, written to a fresh folder."""
    return run_all_sources(spark, root, new_run_dir(spark, "all-sources"))
