"""Row numbers within a group that stay parallel when one group is huge.

``row_number()`` over ``Window.partitionBy(group)`` sorts each group inside a
single task, so a merchant holding a third of all lines would be numbered by
one core.  Here the group is cut into ordered steps (say date, then receipt).
Rows are counted per step, the counts become running offsets, and only the
rows of one smallest step are sorted together.  Nothing is sampled, so the
numbers are exactly 1 to n whatever columns are carried along.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str],
                   how: str = "inner") -> DataFrame:
    """Equi-join in which a null key matches a null key; keys come once, from ``left``."""
    renamed = right.withColumnsRenamed({k: f"_right_{k}" for k in keys})
    on = reduce(lambda a, b: a & b, [left[k].eqNullSafe(renamed[f"_right_{k}"]) for k in keys])
    joined = left.join(renamed, on, how)
    return joined if how in ("left_semi", "left_anti") else joined.drop(
        *[f"_right_{k}" for k in keys])


def step_offsets(counts: DataFrame, keys: list[str], amount: str, name: str) -> DataFrame:
    """The sum of ``amount`` that stands before each step.

    ``counts`` has one row per combination of ``keys``: the group, then its
    steps from coarse to fine.  Each level is summed on its own, so no window
    holds more rows than one step has sub-steps.
    """
    offsets = None
    for depth in range(1, len(keys)):
        level = (counts.groupBy(*keys[:depth + 1]).agg(F.sum(amount).alias("_amount"))
                 if depth + 1 < len(keys) else counts.withColumnRenamed(amount, "_amount"))
        before = (Window.partitionBy(*keys[:depth]).orderBy(keys[depth])
                  .rowsBetween(Window.unboundedPreceding, -1))
        level = level.select(*keys[:depth + 1], F.coalesce(
            F.sum("_amount").over(before), F.lit(0)).alias("_here"))
        if offsets is None:
            offsets = level.withColumnRenamed("_here", name)
        else:
            offsets = (join_null_safe(level, offsets, keys[:depth])
                       .withColumn(name, F.col(name) + F.col("_here")).drop("_here"))
    return offsets


def number_within(df: DataFrame, group: str, steps: list[str], order: list[Column],
                  name: str = "n") -> DataFrame:
    """Adds ``name`` = 1, 2, ... per ``group``, ordered by ``steps`` and then ``order``.

    Ascending, nulls first.  ``steps`` should cut the largest group into
    pieces that one task can sort.  Rows that tie on every ordering column
    may swap numbers between runs.

    Each step's offset travels as one more row that sorts before the step's
    own rows, so the full rows are shuffled and sorted once, without a join.
    """
    keys = [group, *steps]
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    offsets = step_offsets(counts, keys, "_rows", "_before")
    both = (df.withColumn("_before", F.lit(None).cast("bigint"))
            .unionByName(offsets, allowMissingColumns=True))
    inside = Window.partitionBy(*keys).orderBy(F.col("_before").asc_nulls_last(), *order)
    before = F.first("_before").over(inside.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (both.withColumn(name, before + F.row_number().over(inside) - 1)
            .where(F.col("_before").isNull()).select(*[c for c in df.columns if c != name], name))
