"""Nearest neighbours by inner product, through low-dimensional stable projections.

Every vector is projected on a few random Gaussian directions, in which
squared distances are the true ones times a chi-square variable.  A k-d tree
over the projections divides the vectors into cells.  A query first searches
its own cell; it then visits cells outward until a chi-square test says that a
vector nearer than the ones found would, with the chosen confidence, have been
projected closer (Sun and others, 2014).

An extra coordinate gives all vectors one length, so that the largest inner
product is the smallest distance.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.llm.common import save

DIRECTIONS = 8          # even, so that the chi-square law has a closed form
CELL_ROWS = 8192
SAMPLE_ROWS = 20_000    # vectors that place the tree's cuts
QUERY_ROWS = 8192       # queries compared with a cell at once


def chi_square_limit(confidence: float, freedom: int = DIRECTIONS) -> float:
    """The value a chi-square variable stays under with that probability (even freedom)."""
    low, high = 0.0, 1000.0
    for _ in range(80):
        x = (low + high) / 4
        under = 1 - math.exp(-x) * sum(x ** i / math.factorial(i) for i in range(freedom // 2))
        low, high = ((low + high) / 2, high) if under < confidence else (low, (low + high) / 2)
    return high


class Projection:
    """The directions, the common length and the tree's cuts: level by level, axis and place."""

    def __init__(self, sample: np.ndarray, length: float, cells: int, seed: int = 5):
        self.length = length
        self.directions = np.random.default_rng(seed).standard_normal((sample.shape[1] + 1, DIRECTIONS))
        self.cuts: list[tuple[np.ndarray, np.ndarray]] = []
        points, cell = self.of_rows(sample), np.zeros(len(sample), int)
        for level in range(max(0, math.ceil(math.log2(max(1, cells))))):
            axes, places = np.zeros(1 << level, int), np.zeros(1 << level)
            for c in range(1 << level):
                own = points[cell == c]
                if len(own):
                    axes[c] = np.argmax(own.max(0) - own.min(0))
                    places[c] = np.median(own[:, axes[c]])
            self.cuts.append((axes, places))
            cell = 2 * cell + (points[np.arange(len(points)), axes[cell]] > places[cell])

    def of_rows(self, vectors: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(0, self.length ** 2 - (vectors ** 2).sum(1)))
        return np.column_stack([vectors, rest]) @ self.directions

    def of_queries(self, vectors: np.ndarray) -> np.ndarray:
        return self.scaled(vectors) @ self.directions[:-1]

    def scaled(self, vectors: np.ndarray) -> np.ndarray:
        return vectors * (self.length / np.linalg.norm(vectors, axis=1, keepdims=True))

    def cells(self, points: np.ndarray) -> np.ndarray:
        cell = np.zeros(len(points), int)
        for axes, places in self.cuts:
            cell = 2 * cell + (points[np.arange(len(points)), axes[cell]] > places[cell])
        return cell


def _best(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
          least: np.ndarray, k: int) -> pd.DataFrame:
    """Each query's k best rows among ``vectors`` that reach its ``least`` score."""
    found = []
    for start in range(0, len(queries), 512):
        scores = queries[start:start + 512] @ vectors.T
        for i, row in enumerate(scores, start):
            row[ids == query_ids[i]] = -np.inf
            # Products of whole matrices differ in their last digits: leave room, then score exactly.
            floor = np.partition(row, -k)[-k] if len(row) > k else -np.inf
            at = np.flatnonzero((row >= max(floor, least[i]) - 1e-9 * (1 + abs(floor if floor > -np.inf else 0)))
                                & (row > -np.inf))
            exact = (vectors[at] * queries[i]).sum(axis=1)
            order = np.lexsort((ids[at], -exact))[:k]
            found.append(pd.DataFrame({"query_id": query_ids[i], "vec_id": ids[at][order], "score": exact[order]}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


FOUND = "query_id long, vec_id long, score double"


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id and embedding in double precision, without null, zero or non-finite vectors.

    Rows repeating a vec_id count once; vectors of another length than most
    have no inner product with the others and take no part either.
    """
    each = vectors.select(F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>")).where(
        F.col("vec_id").isNotNull()
        & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("embedding", lambda x: x != 0))
    each = save(each.groupBy("vec_id").agg(F.max("embedding").alias("embedding")), "vectors")
    usual = each.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return each.where(F.size("embedding") == (usual.n if usual else 0))


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, confidence: float = 0.99) -> DataFrame:
    """The ``k`` nearest rows of every query row: query_id, rank, vec_id, score.

    ``vectors`` has vec_id and embedding; ``is_query`` picks the queries by
    vec_id.  Score is the inner product in double precision; ties go to the
    smaller vec_id.  Each true neighbour is found with at least the given
    confidence.  See :func:`usable_vectors` for rows that take no part; an
    empty table gives an empty result.
    """
    spark = vectors.sparkSession
    rows = usable_vectors(vectors)
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x * x))
    known = rows.agg(F.count(F.lit(1)).alias("n"), F.max(norm).alias("length")).first()
    if not known.n:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sample = np.stack([r.embedding for r in rows.orderBy(F.xxhash64("vec_id")).limit(SAMPLE_ROWS).collect()])
    shared = spark.sparkContext.broadcast(
        Projection(sample, known.length, min(known.n // CELL_ROWS, len(sample) // 16)))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                points = shared.value.of_rows(np.stack(batch.embedding))
                yield batch.assign(cell=shared.value.cells(points), point=list(points))

    placed = save(rows.mapInPandas(place, "vec_id long, embedding array<double>, cell int, point array<double>"),
                  "projected")
    sides = [f(F.col("point")[i]).alias(f"{n}{i}") for n, f in (("lo", F.min), ("hi", F.max)) for i in range(DIRECTIONS)]
    cells = placed.groupBy("cell").agg(F.count(F.lit(1)).alias("n"), *sides).orderBy("cell").toPandas()
    # A cell full of equal vectors cannot be cut by the tree; it is dealt into parts.
    cells["parts"] = -(-cells.n // (2 * CELL_ROWS))
    parts = F.broadcast(spark.createDataFrame(cells[["cell", "parts"]]))  # one row per cell
    index = placed.drop("point").join(parts, "cell").withColumn(
        "part", F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int")).withColumn("asks", F.coalesce(is_query, F.lit(False)))

    def search_home(block: pd.DataFrame) -> pd.DataFrame:
        asks = block.asks.to_numpy(bool)
        matrix, ids = np.stack(block.embedding), block.vec_id.to_numpy()
        return _best(ids, matrix, ids[asks], matrix[asks], np.full(asks.sum(), -np.inf), k)

    home = save(index.groupBy("cell", "part").applyInPandas(search_home, FOUND), "found-at-home")
    reached = home.groupBy("query_id").agg(F.count(F.lit(1)).alias("n"), F.min("score").alias("least")).select(
        F.col("query_id").alias("vec_id"), F.when(F.col("n") >= k, F.col("least")).alias("least"))
    low, high = cells[[f"lo{i}" for i in range(DIRECTIONS)]].to_numpy(), cells[[f"hi{i}" for i in range(DIRECTIONS)]].to_numpy()
    boxes = spark.sparkContext.broadcast((cells.cell.to_numpy(), cells.parts.to_numpy(), low, high))
    limit = chi_square_limit(confidence)

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names, parts, low, high = boxes.value
        length = shared.value.length
        for batch in batches:
            if not len(batch):
                continue
            queries = np.stack(batch.embedding)
            points = shared.value.of_queries(queries)
            least = batch.least.astype(float).fillna(-np.inf).to_numpy()
            far = 2 * length ** 2 - 2 * least * length / np.linalg.norm(queries, axis=1)
            for i, point in enumerate(points):
                gap = np.maximum(0, np.maximum(low - point, point - high))
                near = np.flatnonzero((gap ** 2).sum(1) <= limit * far[i])
                cell = np.repeat(names[near], parts[near])
                part = np.concatenate([np.arange(p) for p in parts[near]]) if len(near) else near
                away = (cell != batch.cell.iloc[i]) | (part != batch.part.iloc[i])
                yield pd.DataFrame({"query_id": batch.vec_id.iloc[i], "least": least[i],
                                    "cell": cell[away], "part": part[away]})

    asked = index.where("asks").select("vec_id", "embedding", "cell", "part").join(reached, "vec_id", "left")
    visits = save(asked.mapInPandas(visit, "query_id long, least double, cell int, part int"), "visits")
    turns = visits.groupBy("cell", "part").agg(F.ceil(F.count(F.lit(1)) / QUERY_ROWS).cast("int").alias("turns"))
    queries = visits.join(turns, ["cell", "part"]).withColumn(
        "turn", F.pmod(F.xxhash64("query_id"), F.col("turns")).cast("int")).join(
        index.where("asks").select(F.col("vec_id").alias("query_id"),
                                    F.col("embedding").alias("question")), "query_id")
    blocks = index.select("vec_id", "embedding", "cell", "part").join(turns, ["cell", "part"]).select(
        "vec_id", "embedding", F.col("cell").alias("own_cell"), F.col("part").alias("own_part"),
        F.explode(F.sequence(F.lit(0), F.col("turns") - 1)).alias("own_turn"))

    def search_away(asked: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if not len(asked) or not len(block):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return _best(block.vec_id.to_numpy(), np.stack(block.embedding), asked.query_id.to_numpy(),
                     np.stack(asked.question), asked.least.to_numpy(), k)

    away = queries.select("query_id", "question", "least", "cell", "part", "turn").groupBy("cell", "part", "turn").cogroup(
        blocks.groupBy("own_cell", "own_part", "own_turn")).applyInPandas(search_away, FOUND)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return home.union(away).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
