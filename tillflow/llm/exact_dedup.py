"""Exact deduplication against a persistent digest index.

The index is a table of one row per distinct text seen so far (SHA-256 and
the id of the document that stays), bucketed and sorted by digest.  A new
batch is reduced to its distinct digests, those already indexed are removed
by a sort-merge anti-join that reads the index in place, and the rest is
appended.  Texts themselves are never shuffled.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm.common import keep_documents, save, text_digest
from tillflow.session import new_run_dir


def stored_buckets(spark: SparkSession, path: str, buckets: int) -> int:
    """The number of buckets of the index at ``path``; a new index gets ``buckets`` and keeps them."""
    beside = f"{path.rstrip('/')}-buckets"
    rows = spark.createDataFrame([(buckets,)], "buckets int")
    rows.write.mode("ignore").parquet(beside)
    return spark.read.schema("buckets int").parquet(beside).first().buckets


def open_index(spark: SparkSession, path: str, buckets: int) -> str:
    """Register the digest index stored at ``path`` (new or old); returns its table name.

    ``buckets`` must be those the index was made with; pick it so that one
    bucket's digests (40 bytes each) fit a task.
    """
    table = "digest_index_" + hashlib.sha256(path.encode()).hexdigest()[:16]
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} (digest BINARY, keep_id BIGINT) "
              f"USING parquet CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS "
              f"LOCATION '{path}'")
    return table


def find_copies(docs: DataFrame, index_path: str | None = None,
                buckets: int | None = None) -> DataFrame:
    """One row per document: doc_id, digest, keep_id, group_size, kept.

    Texts are equal when identical byte for byte; a null text counts as empty.
    Of equal texts in one batch the largest doc_id stays (a null id counts as
    the smallest); a text that an earlier batch indexed keeps that batch's
    document, so running a batch again changes nothing.  ``buckets`` (by default
    the session's shuffle partitions) only shapes a new index.  ``group_size`` counts
    the batch's rows with that text.  Rows repeating both doc_id and text are
    one document.  An empty table gives an empty result.  Without an
    ``index_path`` the batch is compared only with itself.
    """
    spark = docs.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    if index_path:
        buckets = stored_buckets(spark, index_path, buckets)
    table = open_index(spark, index_path or new_run_dir(spark, "digest-index"), buckets)
    hashed = save(docs.select(F.col("doc_id").cast("bigint"), text_digest().alias("digest"))
                  .groupBy("doc_id", "digest").agg(F.count(F.lit(1)).alias("rows")), "digests")
    groups = hashed.groupBy("digest").agg(F.max("doc_id").alias("keep_id"),
                                          F.sum("rows").alias("group_size"))
    fresh = groups.select("digest", "keep_id").join(
        spark.table(table).hint("merge"), "digest", "left_anti")
    fresh.repartition(buckets, "digest").write.insertInto(table)
    spark.catalog.refreshTable(table)
    # Saved, so that the join back to documents may split a much-copied text over tasks.
    decided = save(groups.drop("keep_id").join(spark.table(table).hint("merge"), "digest"),
                   "digest-groups")
    return hashed.join(decided, "digest").select(
        "doc_id", "digest", "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"))


def drop_copies(docs: DataFrame, index_path: str | None = None) -> DataFrame:
    """``docs`` without exact copies; all columns stay as they are."""
    return keep_documents(docs, find_copies(docs, index_path).where("kept"))
