"""Sharding a corpus with a k-d tree over document metadata.

The tree splits recursively along the metadata dimension in which a node's
documents spread widest, at the weighted median of their bytes, until every
leaf holds its share.  Shards are therefore near equal in bytes and each
holds documents that resemble one another in length, source and language.

Medians come from byte histograms: a node's coordinate in 4,096 steps, then
the one step that holds the median in finer steps of a document hash, which
also divides documents that share a coordinate.  Only the cuts, one per node,
reach Spark's driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.numbering import number_within
from tillflow.llm.common import save, text_or_empty

STEPS = 4096
HASH_STEPS = 1 << 16
ROW_OVERHEAD = 16  # bytes a document takes besides its text


def _name_place(name: str) -> Column:
    """A fixed place in [0, 1) for a name, so that equal names lie together."""
    return F.crc32(F.encode(F.coalesce(F.col(name), F.lit("")), "UTF-8")) / float(1 << 32)


def document_places() -> list[Column]:
    """The metadata dimensions of a document, each scaled to 0..1."""
    length = F.log1p(F.octet_length(text_or_empty()).cast("double")) / 22
    return [length, _name_place("source"), _name_place("lang")]


def _nearest(sums: DataFrame, step: str) -> DataFrame:
    """Per node, the running byte count after each ``step`` beside the node's goal."""
    upto = Window.partitionBy("node").orderBy(step).rowsBetween(Window.unboundedPreceding, 0)
    return sums.withColumn("upto", F.sum("bytes").over(upto))


def _cuts(placed: DataFrame, ranges: dict[int, int]) -> dict[int, tuple[int, int, int, int]]:
    """For each splittable node: dimension, step, hash step of the last row that stays left."""
    splits = {n: k for n, k in ranges.items() if k > 1}
    inner = placed.where(F.col("node").isin(list(splits)))
    dims = len(placed.schema["place"].dataType.names)
    spread = inner.groupBy("node").agg(
        F.sum("size").alias("bytes"),
        *[F.max(f"place.p{d}").alias(f"hi{d}") for d in range(dims)],
        *[F.min(f"place.p{d}").alias(f"lo{d}") for d in range(dims)]).collect()
    widest = {r.node: max(range(dims), key=lambda d: (r[f"hi{d}"] - r[f"lo{d}"], -d))
              for r in spread}
    goal = {r.node: r.bytes * (splits[r.node] // 2) / splits[r.node] for r in spread}
    if not goal:
        return {}

    def lookup(values: dict[int, float]) -> Column:
        table = F.array(*[F.lit(values.get(n, 0)) for n in range(max(values) + 1)])
        return F.get(table, F.col("node"))

    steps = inner.withColumn("step", F.get(
        F.array(*[F.col(f"place.p{d}") for d in range(dims)]), lookup(widest)))
    by_step = _nearest(steps.groupBy("node", "step").agg(F.sum("size").alias("bytes")), "step")
    middle = {r.node: r for r in by_step.withColumn("goal", lookup(goal)).where(
        "upto - bytes < goal AND goal <= upto").select(
        "node", "step", (F.col("upto") - F.col("bytes")).alias("before")).collect()}
    rest = {n: goal[n] - r.before for n, r in middle.items()}
    by_hash = _nearest(
        steps.where(F.col("step") == lookup({n: r.step for n, r in middle.items()}))
        .groupBy("node", "hash").agg(F.sum("size").alias("bytes")), "hash")
    # Rows stay left while the goal lies beyond their middle: the nearest cut.
    last = {r.node: r.hash for r in by_hash.withColumn("goal", lookup(rest)).where(
        "upto - bytes / 2 <= goal").groupBy("node").agg(F.max("hash").alias("hash")).collect()}
    return {n: (widest[n], r.step, last.get(n, -1), n + splits[n] // 2)
            for n, r in middle.items()}


def _descend(placed: DataFrame, cuts: dict[int, tuple[int, int, int, int]]) -> DataFrame:
    """Move every row to its child node."""
    dims = len(placed.schema["place"].dataType.names)
    size = max(cuts) + 1
    columns = [F.get(F.array(*[F.lit(cuts.get(n, (0, STEPS, 0, n))[i]) for n in range(size)]),
                     F.col("node")) for i in range(4)]
    own = F.get(F.array(*[F.col(f"place.p{d}") for d in range(dims)]), columns[0])
    right = (own > columns[1]) | ((own == columns[1]) & (F.col("hash") > columns[2]))
    return placed.withColumn("node", F.when(right, columns[3]).otherwise(F.col("node")))


def kd_shards(docs: DataFrame, shards: int | None = None, target_bytes: int = 512 << 20,
              places: list[Column] | None = None) -> DataFrame:
    """Put every document into a shard: doc_id, size, text_crc32, shard, slot.

    ``size`` is the text's UTF-8 bytes plus 16; a null text has none.  Shards
    number ``shards``, or as many as keep each near ``target_bytes``.  Shard
    sizes differ from their share by about one document at each level of the
    tree.  Slots count from 0 without gaps.  Null metadata counts as an empty
    name.  Rows that repeat a doc_id and text stay together; an empty table
    gives an empty result.
    """
    text = text_or_empty()
    places = document_places() if places is None else places
    sized = docs.select(
        F.col("doc_id"), (F.octet_length(text) + ROW_OVERHEAD).cast("bigint").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.struct(*[F.least(F.lit(STEPS - 1), F.floor(p * STEPS)).cast("int").alias(f"p{i}")
                   for i, p in enumerate(places)]).alias("place"))
    placed = save(sized.withColumn("hash", F.pmod(
        F.xxhash64("doc_id", "text_crc32"), F.lit(HASH_STEPS)).cast("int")), "shard-rows")
    if shards is None:
        total = placed.agg(F.sum("size").alias("bytes")).first().bytes or 0
        shards = max(1, -(-total // target_bytes))
    placed = placed.withColumn("node", F.lit(0))
    ranges = {0: shards}  # a node is named for its first shard and holds this many
    while any(k > 1 for k in ranges.values()):
        cuts = _cuts(placed, ranges)
        if cuts:
            placed = save(_descend(placed, cuts), "shard-level")
        ranges = {n: k for f, held in ranges.items() for n, k in (
            ((f, held // 2), (f + held // 2, held - held // 2)) if held > 1 else ((f, held),))}
    numbered = number_within(placed.withColumnRenamed("node", "shard")
                             .withColumn("part", F.pmod("hash", F.lit(256))),
                             "shard", ["part"], [F.col("doc_id")], "slot")
    return numbered.select("doc_id", "size", "text_crc32", "shard",
                           (F.col("slot") - 1).cast("bigint").alias("slot"))
