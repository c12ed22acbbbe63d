"""Helpers the corpus operators share: saved intermediate tables and row selection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.session import new_run_dir

FILTER_BITS = 1 << 25  # 4 MB


def save(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back.

    Cuts lineage, so losing an executor never repeats the work before it, and
    gives the planner the table's true size.
    """
    path = new_run_dir(df.sparkSession, label)
    schema = df.schema
    df.write.parquet(path)
    return df.sparkSession.read.schema(schema).parquet(path)


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name), F.lit(""))


def text_digest() -> Column:
    """SHA-256 of the UTF-8 text as 32 bytes; a null text counts as empty."""
    return F.unhex(F.sha2(text_or_empty(), 256))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``df`` is called that."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def keep_likely(rows: DataFrame, wanted: DataFrame, names: list[str]) -> DataFrame:
    """The rows whose values in ``names`` stand in ``wanted``, and few others.

    Every task gets a table of bits, one for each hash of a wanted row, so that
    a join after this one need not shuffle most of the other rows.
    """
    place = F.pmod(F.xxhash64(*names), F.lit(FILTER_BITS)) + 1
    part, bits = free_name(rows, "_part"), free_name(rows, "_bits")
    held = (wanted.select(F.bitmap_bucket_number(place).alias(part), F.bitmap_bit_position(place).alias("bit"))
            .repartition(part).groupBy(part).agg(F.bitmap_construct_agg("bit").alias(bits)))
    bit = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring(bits, (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return (rows.withColumn(part, F.bitmap_bucket_number(place)).join(F.broadcast(held), part)
            .where(F.getbit(byte, (bit % 8).cast("int")) == 1).drop(part, bits))


def keep_documents(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose (doc_id, digest) stands in ``kept``, each once.

    Joins on plain columns, a null id having a value of its own, so that the
    texts are shuffled once for both steps.
    """
    known_id = F.coalesce(F.col("doc_id").cast("bigint").cast("string"), F.lit(""))
    key, digest = free_name(docs, "_key"), free_name(docs, "_digest")
    wanted = kept.select(known_id.alias(key), F.col("digest").alias(digest))
    return (docs.withColumn(digest, text_digest()).withColumn(key, known_id)
            .join(wanted, [key, digest], "left_semi")
            .dropDuplicates([key, digest]).drop(key, digest))
