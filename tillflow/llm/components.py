"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.common import save


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (smallest node it is linked with) for every node of ``edges`` (a, b).

    Alternating large-star and small-star steps (Kiveris and others, 2014) turn
    every component into a star around its smallest node.  Smallest neighbours
    are saved before they are joined back, so that adaptive execution may split
    a hub's edges over tasks.
    """
    def upward(pairs: DataFrame) -> DataFrame:
        return pairs.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                            F.least("a", "b").alias("b")).distinct()

    def is_stars(pairs: DataFrame) -> bool:
        """Whether every node has one edge to a smaller one, and that one has none."""
        ends = pairs.select(F.col("a").alias("node"), F.lit(1).alias("up")).union(pairs.select("b", F.lit(0)))
        return ends.groupBy("node").agg(F.sum("up").alias("up"), F.min("up").alias("low")).where(
            "up > 1 OR (up = 1 AND low = 0)").isEmpty()

    now = save(upward(edges), "edges")
    while not is_stars(now):
        both = now.union(now.select("b", "a"))
        least = save(both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m")), "least")
        large = save(upward(both.where("b > a").join(least, "a").select(F.col("b").alias("a"),
                                                                     F.col("m").alias("b"))), "edges")
        least = save(large.groupBy("a").agg(F.min("b").alias("m")), "least")
        now = save(upward(large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                          .union(least)), "edges")
    return now.select(F.col("a").alias("node"), F.col("b").alias("root")).union(now.select("b", "b").distinct())
