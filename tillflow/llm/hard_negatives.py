"""Hard negatives for contrastive training, by vertical scans of vector columns.

Vectors lie in blocks, column by column.  An anchor reads the columns in the
order of its own largest components.  What the unread columns can still add to
a score lies between sums of their smallest and largest products, so after
every few columns the candidates whose range misses the wanted one are dropped
(the BOND search of de Vries and others, 2002).  Scores are whole numbers and
exact.

A first pass finds every anchor's best rows of its own label; a second one the
best rows of other labels whose scores lie in a window below those.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.llm.common import save

SCALE = 256
LARGEST = 1 << 21        # scaled components below it keep scores exact in double precision
STEP = 8                 # columns read between two looks at the candidates
BLOCK_ROWS = 65_536
LEAST_ROWS = 8_192       # blocks are not made smaller to occupy more tasks
ANCHORS = 8_192          # anchors that meet a block in one task

# Given each candidate's least and largest possible score: those that may still count.
Rule = Callable[[np.ndarray, np.ndarray], np.ndarray]


class Columns:
    """One block of vectors, column by column, with every column's smallest and largest value."""

    def __init__(self, vectors: np.ndarray):
        self.values = np.ascontiguousarray(vectors.T, dtype=np.float64)
        self.low, self.high = self.values.min(axis=1), self.values.max(axis=1)

    def scan(self, anchor: np.ndarray, alive: np.ndarray, may_count: Rule) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of the rows among ``alive`` that the rule never drops."""
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = np.sort([anchor * self.low, anchor * self.high], axis=0)[:, order]
        # What all columns from each one onward can add, at least and at most.
        rest = np.append(np.cumsum(ends[:, ::-1], axis=1)[:, ::-1], [[0], [0]], axis=1)
        score = np.zeros(len(alive))
        for start in range(0, len(order), STEP):
            some = order[start:start + STEP]
            read = self.values[some] if len(alive) == self.values.shape[1] else self.values[np.ix_(some, alive)]
            score += anchor[some] @ read
            low, high = rest[:, min(start + STEP, len(order))]
            kept = may_count(score + low, score + high)
            alive, score = alive[kept], score[kept]
        return alive, score


def best_of(k: int) -> Rule:
    """The ``k`` largest scores, with all their ties."""
    def rule(least: np.ndarray, most: np.ndarray) -> np.ndarray:
        return most >= np.partition(least, -k)[-k] if len(least) > k else np.ones(len(least), bool)
    return rule


def best_in_windows(windows: np.ndarray, k: int) -> Rule:
    """The ``k`` largest scores within each window (lowest and highest score), with all their ties."""
    def rule(least: np.ndarray, most: np.ndarray) -> np.ndarray:
        kept = np.zeros(len(least), bool)
        for low, high in windows:
            inside = (most >= low) & (least <= high)
            surely = least[(least >= low) & (most <= high)]
            if len(surely) > k:
                inside &= most >= np.partition(surely, -k)[-k]
            kept |= inside
        return kept
    return rule


def usable_rows(vectors: DataFrame) -> DataFrame:
    """vec_id, label and whole-number vectors, each component being floor(256 * x).

    Left out are rows without id, label or vector, with null or non-finite
    components, or with components of 8192 and more, whose scores would not be
    exact.  Rows repeating a vec_id count once; vectors of another length than
    most have no product with the others and are left out too.
    """
    scaled = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.floor(x * SCALE))
    fine = F.forall(F.col("embedding").cast("array<double>"),
                    lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST / SCALE))
    each = (vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & fine)
            .select(F.col("vec_id").cast("bigint"), F.struct(
                F.col("label").cast("int").alias("label"), scaled.cast("array<int>").alias("vector")).alias("row"))
            .groupBy("vec_id").agg(F.max("row").alias("row")).select("vec_id", "row.*"))
    each = save(each, "scaled-vectors")
    usual = each.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return each.where(F.size("vector") == (usual.n if usual else 0))


def _meet(anchors: DataFrame, rows: DataFrame, search: Callable[[pd.DataFrame, Columns, pd.DataFrame], pd.DataFrame],
          schema: str) -> DataFrame:
    """``search`` for every group of anchors in every block of rows."""
    n, asked = rows.count(), anchors.count()
    tasks = rows.sparkSession.sparkContext.defaultParallelism
    blocks = max(1, -(-n // BLOCK_ROWS), min(tasks, n // LEAST_ROWS))
    groups = max(1, -(-asked // ANCHORS))

    def both(mine: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if not len(mine) or not len(block):
            return pd.DataFrame({c.split()[0]: [] for c in schema.split(", ")})
        return search(mine, Columns(np.stack(block.vector)), block)

    def dealt(df: DataFrame, own: int, others: int, names: tuple[str, str]) -> DataFrame:
        return df.withColumn(names[0], F.pmod(F.xxhash64("vec_id"), F.lit(own))).withColumn(
            names[1], F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(others - 1).cast("bigint"))))

    return (dealt(anchors, groups, blocks, ("group", "block")).groupBy("block", "group")
            .cogroup(dealt(rows, blocks, groups, ("block", "group")).groupBy("block", "group"))
            .applyInPandas(both, schema))


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                   nearest_share: int = 80) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    ``vectors`` has vec_id, label and embedding; ``is_anchor`` picks the anchors
    by vec_id.  An anchor's positives are its best other rows of the same label;
    its negatives for each of them are the best rows of other labels that score
    no more than the positive and at least ``nearest_share`` percent of it.
    Higher scores come first, ties go to the smaller vec_id.  See
    :func:`usable_rows` for rows that take no part; an empty table gives an
    empty result.
    """
    rows = usable_rows(vectors)
    anchors = rows.where(is_anchor)

    def find_positives(mine: pd.DataFrame, columns: Columns, block: pd.DataFrame) -> pd.DataFrame:
        ids, labels, found = block.vec_id.to_numpy(), block.label.to_numpy(), []
        for anchor in mine.itertuples():
            alive = np.flatnonzero((labels == anchor.label) & (ids != anchor.vec_id))
            at, score = columns.scan(anchor.vector.astype(float), alive, best_of(positives))
            order = np.lexsort((ids[at], -score))[:positives]
            found.append(pd.DataFrame({"anchor_id": anchor.vec_id, "positive_id": ids[at][order],
                                       "positive_score": score[order].astype(np.int64)}))
        return pd.concat(found)

    first = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    near = save(_meet(anchors, rows, find_positives, "anchor_id long, positive_id long, positive_score long")
                .withColumn("n", F.row_number().over(first)).where(F.col("n") <= positives).drop("n"), "positives")
    asking = save(anchors.join(near.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_set("positive_score").alias("scores")), "vec_id"), "anchors")

    def find_negatives(mine: pd.DataFrame, columns: Columns, block: pd.DataFrame) -> pd.DataFrame:
        ids, labels, found = block.vec_id.to_numpy(), block.label.to_numpy(), []
        for anchor in mine.itertuples():
            windows = np.array([(-(-nearest_share * s // 100), s) for s in anchor.scores.tolist()], float)
            at, score = columns.scan(anchor.vector.astype(float), np.flatnonzero(labels != anchor.label),
                                     best_in_windows(windows, negatives))
            order = np.lexsort((ids[at], -score))
            at, score = at[order], score[order]
            for low, high in windows:
                some = np.flatnonzero((score >= low) & (score <= high))[:negatives]
                found.append(pd.DataFrame({"anchor_id": anchor.vec_id, "positive_score": np.int64(high),
                                           "negative_id": ids[at[some]], "negative_score": score[some].astype(np.int64)}))
        return pd.concat(found)

    best = Window.partitionBy("anchor_id", "positive_score").orderBy(F.desc("negative_score"), "negative_id")
    hard = (_meet(asking, rows, find_negatives, "anchor_id long, positive_score long, negative_id long, negative_score long")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= negatives))
    return near.join(hard, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
