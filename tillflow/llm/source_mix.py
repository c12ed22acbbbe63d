"""Mixing sources to target weights by weighted sampling without replacement.

Every document draws an exponential key divided by its quality weight
(Efraimidis and Spirakis); taking the smallest keys first is a weighted
sample without replacement.  A source whose target exceeds its size is taken
whole as often as it fits, and only the remainder is selected by key.  Keys
are cut into ranges whose sizes are summed first, so finding where a source's
budget ends sorts one range of it, never the whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.numbering import join_null_safe, step_offsets
from tillflow.llm.common import free_name, save, text_or_empty

# Ranges of the drawn keys: this many for each factor of e.
RANGES_PER_E = 1024
WORD = r"[^\x20\x09-\x0D]+"


def text_quality() -> Column:
    """Quality weight of a text: its share of letters and spaces, from 0.05 to 1."""
    text = text_or_empty()
    plain = F.try_divide(F.length(F.regexp_replace(text, r"[^\p{L}\s]+", "")), F.length(text))
    return F.greatest(F.lit(0.05), F.coalesce(F.pow(plain, 4), F.lit(0.05)))


def _draws(quality: Column, seed: int) -> Column:
    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) + 0.5) / float(1 << 53)
    weight = F.when(quality > 0, quality).otherwise(F.lit(1e-6))
    return F.greatest(-F.log(uniform), F.lit(1e-18)) / weight


def source_targets(sizes: DataFrame, max_epochs: int) -> DataFrame:
    """Each source's word budget.  ``sizes``: one row per source with its size in words.

    Sources weigh 1, 2, 3, 1, ... in name order (null last) and share the total
    size.  A target stops at ``max_epochs`` times its source's size and the
    excess is shared again by weight.  That fixed point is one water level: a
    source gets weight x level or its cap.  Its windows hold one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_cap = Window.orderBy(F.col("_cap") / F.col("_weight"), F.col("source").asc_nulls_last())
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_cap.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = by_cap.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    capped = (sizes.withColumn("_weight", (F.row_number().over(by_name) - 1) % 3 + 1)
              .withColumn("_cap", F.col("source_size") * max_epochs))
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("_cap").over(before), F.lit(0))
    levels = capped.withColumn("_level", left / F.sum("_weight").over(onward))
    level = F.max("_level").over(everything)
    return levels.select("source", "source_size", F.least(
        F.col("_cap").cast("double"), F.col("_weight") * level).alias("target"))


def plan_mix(drawn: DataFrame, max_epochs: int) -> DataFrame:
    """Per source: its size, target, whole epochs and the key at which the last one ends."""
    ranged = drawn.withColumn("range", F.floor(F.log("key") * RANGES_PER_E).cast("int"))
    ranges = ranged.groupBy("source", "range").agg(F.sum("size").alias("words"))
    targets = source_targets(ranges.groupBy("source").agg(F.sum("words").alias("source_size")),
                             max_epochs)
    targets = save(
        targets.withColumn("epochs", F.coalesce(F.floor(F.try_divide(
            F.col("target"), F.col("source_size"))), F.lit(0)).cast("int"))
        .withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size")), "targets")
    placed = join_null_safe(
        join_null_safe(ranges, step_offsets(ranges, ["source", "range"], "words", "before"),
                       ["source", "range"]),
        targets.select("source", "rest"), ["source"])
    last = save(placed.where("before <= rest AND rest < before + words")
                .select("source", "range", "before", "rest"), "last-ranges")
    inside = Window.partitionBy("source", "range").orderBy("key", "doc_id", "size")
    # A document belongs to the sample when the budget reaches its middle: the
    # prefix whose size is nearest to the budget.
    middle = F.col("before") + F.sum("size").over(
        inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size") / 2
    cuts = (join_null_safe(ranged, last, ["source", "range"])
            .withColumn("_in", middle <= F.col("rest"))
            .groupBy("source", "range").agg(
                F.max(F.when(F.col("_in"), F.col("key"))).alias("cut")))
    # No document of the last range fits: the sample ends where that range starts.
    cuts = cuts.select("source", F.coalesce(
        "cut", F.exp(F.col("range") / RANGES_PER_E)).alias("cut"))
    return save(join_null_safe(targets, cuts, ["source"], "left")
                .withColumn("cut", F.coalesce("cut", F.lit(0.0))), "mix-plan")


def _epochs_taken(key: Column) -> Column:
    return F.col("epochs") + F.when(key <= F.col("cut"), 1).otherwise(0)


def mix_sources(docs: DataFrame, quality: Column | None = None, max_epochs: int = 3,
                seed: int = 17) -> DataFrame:
    """What the mix takes of each document: doc_id, size, source_size, target, taken.

    Sizes are counts of words between ASCII white space; null and empty texts
    have none and nothing is taken of them.  Documents are taken whole, up to
    ``max_epochs`` times.  A null source is a source of its own.  Missing or
    non-positive quality counts as almost nothing.  Keys depend on doc_id and
    ``seed`` alone, so reruns agree and rows repeating a doc_id are taken or
    left together.  An empty table gives an empty result.
    """
    drawn = save(docs.select(
        "doc_id", "source", F.regexp_count(text_or_empty(), F.lit(WORD)).cast("bigint").alias("size"),
        _draws(text_quality() if quality is None else quality, seed).alias("key")), "mix-draws")
    plan = plan_mix(drawn, max_epochs)
    return join_null_safe(drawn, plan, ["source"]).select(
        "doc_id", "size", "source_size", "target",
        (F.col("size") * _epochs_taken(F.col("key"))).cast("bigint").alias("taken"))


def mixed_documents(docs: DataFrame, quality: Column | None = None, max_epochs: int = 3,
                    seed: int = 17) -> DataFrame:
    """The mixed corpus itself: each document as many times as the mix takes it.

    See :func:`mix_sources` for odd rows; documents without words are left out.
    """
    quality = text_quality() if quality is None else quality
    drawn = save(docs.select(
        "doc_id", "source", F.regexp_count(text_or_empty(), F.lit(WORD)).cast("bigint").alias("size"),
        _draws(quality, seed).alias("key")), "mix-draws")
    plan = plan_mix(drawn, max_epochs).select("source", "epochs", "cut")
    key, times, planned = (free_name(docs, n) for n in ("_key", "_times", "_plan_source"))
    renamed = plan.select(F.col("source").alias(planned), F.struct("epochs", "cut").alias(times))
    taken = docs.withColumn(key, _draws(quality, seed)).join(
        renamed, F.col("source").eqNullSafe(F.col(planned)))
    count = F.col(times)["epochs"] + F.when(F.col(key) <= F.col(times)["cut"], 1).otherwise(0)
    return (taken.where((count > 0) & text_or_empty().rlike(WORD))
            .withColumn(times, F.explode(F.sequence(F.lit(1), count)))
            .select(*docs.columns))
