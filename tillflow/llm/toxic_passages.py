"""Toxic passages found as maximum-scoring segments.

Labelled documents give every four-letter piece of a word a log-odds of
standing in toxic rather than clean documents, with a Dirichlet prior that
keeps rare pieces near zero.  A word scores as its most telling piece, less a
constant that makes ordinary text lose; a linear scan then finds every segment
that cannot be improved by growing or shrinking it.  How high the best segment
of a clean document of a given length gets follows an extreme-value law, which
turns segment scores into evidence comparable between short and long texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.text_codes import gram_buckets, is_letter, lower_codes

BITS = 19
PIECES = (4, 6)      # characters in a piece of a word
PRIOR = 0.05         # strength of the Dirichlet prior, as a share of all pieces counted
CAUTION = 2.0        # standard errors below which a piece's log-odds counts as nothing
BOUNDS = (-5.0, 20.0)  # evidence beyond these is not told apart
WORD_COST = 1.5      # what every word costs a segment


@dataclass
class ToxicModel:
    """Piece weights, the extreme-value law of clean texts and the final calibration."""

    weights: np.ndarray
    decay: float = 1.0
    scale: float = 1.0
    slope: float = 1.0
    intercept: float = 0.0

    def evidence(self, words: np.ndarray, segments: np.ndarray) -> np.ndarray:
        """Minus the log of how many segments this good a clean text would have."""
        return self.decay * segments - np.log(self.scale * np.maximum(words, 1))

    def probability(self, evidence: np.ndarray) -> np.ndarray:
        # Past any doubt, more evidence says nothing more.
        return 1 / (1 + np.exp(-np.clip(self.slope * np.clip(evidence, *BOUNDS) + self.intercept, -30, 30)))


def _pieces(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Pieces' buckets and first positions, and the starts and ends of words."""
    codes = lower_codes(text)
    letters = is_letter(codes)
    edges = np.flatnonzero(np.diff(np.concatenate([[False], letters, [False]]).astype(np.int8)))
    padded = np.concatenate([[0], np.where(letters, codes, 0), [0]]).astype(np.uint32)
    breaks = np.concatenate([[0], np.cumsum(padded == 0)])
    found = []
    for size in PIECES:
        buckets = gram_buckets(padded, size, BITS)
        # Only the first and last character of a piece may lie outside its word.
        at = np.arange(len(buckets))
        at = at[breaks[at + size - 1] == breaks[at + 1]]
        found.append((buckets[at], at))
    buckets, at = (np.concatenate(x) for x in zip(*found, strict=True))
    order = np.argsort(at, kind="stable")
    return buckets[order], at[order], edges[::2], edges[1::2]


def word_scores(text: str, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every word's score, start and end."""
    buckets, at, starts, ends = _pieces(text)
    scores = np.full(len(starts), -WORD_COST)
    if len(at):
        owner = np.searchsorted(starts, at + 1, side="right") - 1
        first = np.flatnonzero(np.diff(owner, prepend=-1))
        scores[owner[first]] += np.maximum.reduceat(weights[buckets], first)
    return scores, starts, ends


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (first, past the last, score), in linear time.

    Each candidate remembers the nearest earlier one that begins at a lower
    running sum, so no candidate is passed twice (Ruzzo and Tompa).
    """
    sums = np.concatenate([[0.0], np.cumsum(scores)])
    found: list[tuple[float, float, int, int, int]] = []
    for k in np.flatnonzero(scores > 0).tolist():
        low, high, first, link = sums[k], sums[k + 1], k, len(found) - 1
        while True:
            while link >= 0 and found[link][0] >= low:
                link = found[link][4]
            if link < 0 or found[link][1] >= high:
                found.append((low, high, first, k + 1, link))
                break
            low, _, first, _, before = found[link]
            del found[link:]
            link = before
    return [(first, last, float(high - low)) for low, high, first, last, _ in found]


def _learning_rows(docs: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    """Labelled documents; at most ``most`` labels, chosen by hash, so they may be broadcast."""
    chosen = (labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL")
              .select("doc_id", F.col("toxic").cast("int").alias("toxic")).dropDuplicates(["doc_id"])
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    return docs.select("doc_id", F.col("text").cast("string")).join(F.broadcast(chosen), "doc_id")


def learn_weights(learning: DataFrame) -> np.ndarray:
    """Log-odds of all pieces, from the number of toxic and clean documents that hold them."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((2, 1 << BITS), np.int64)
        for batch in batches:
            for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist(), strict=True):
                held[int(toxic > 0), np.unique(_pieces(text or "")[0])] += 1
        at = np.flatnonzero(held.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(at), *map(pa.array, held[:, at])],
                                         ["piece", "clean", "toxic"])

    sums = (learning.select("text", "toxic").mapInArrow(count, "piece long, clean long, toxic long")
            .groupBy("piece").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).toPandas())
    weights = np.zeros(1 << BITS)
    clean, toxic = sums.clean.to_numpy(float), sums.toxic.to_numpy(float)
    total = max(1.0, clean.sum() + toxic.sum())
    prior = PRIOR * (clean + toxic)

    def log_odds(n: np.ndarray) -> np.ndarray:
        return np.log((n + prior) / (n.sum() + PRIOR * total - n - prior))

    if len(sums):
        gap = log_odds(toxic) - log_odds(clean)
        certainty = gap ** 2 / (1 / (toxic + prior) + 1 / (clean + prior))
        weights[sums.piece.to_numpy(int)] = gap * np.maximum(
            0, 1 - CAUTION ** 2 / np.maximum(certainty, 1e-9))
    return weights


def _extreme_law(words: np.ndarray, best: np.ndarray) -> tuple[float, float]:
    """Maximum-likelihood decay and scale of P(best <= s) = exp(-scale * words * exp(-decay * s))."""
    low, high = 0.05, 20.0
    for _ in range(60):
        decay = (low + high) / 2
        share = words * np.exp(-decay * best)
        if best.mean() - (best * share).sum() / share.sum() < 1 / decay:
            low = decay
        else:
            high = decay
    return decay, len(best) / (words * np.exp(-decay * best)).sum()


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a lightly penalised logistic regression, by Newton's method."""
    design = np.stack([x, np.ones(len(x))], axis=1)
    beta = np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        curve = design.T * (p * (1 - p)) @ design + np.diag([1e-2, 1e-2])
        beta = beta + np.clip(np.linalg.solve(curve, design.T @ (y - p) - 1e-2 * beta), -5, 5)
    return float(beta[0]), float(beta[1])


def fit(docs: DataFrame, labels: DataFrame, most_labels: int = 60_000) -> ToxicModel:
    """Learn from labelled documents: ``labels`` has doc_id and toxic (0 or 1).

    At most ``most_labels`` are used.  Without any toxic or any clean
    document, every text scores as the share of toxic labels, or 0.
    """
    learning = _learning_rows(docs, labels, most_labels)
    model = ToxicModel(learn_weights(learning))
    rows = learning.select("doc_id", "text", "toxic").mapInArrow(
        _scan(docs, model, "toxic"), "doc_id long, words long, best double, total double, toxic int").toPandas()
    y = rows.toxic.to_numpy(float)
    if not len(y) or y.min() == y.max():
        model.slope, model.intercept = 0.0, 30.0 if len(y) and y.max() > 0 else -30.0
        return model
    words, best = np.maximum(rows.words.to_numpy(float), 1), rows.best.to_numpy(float)
    model.decay, model.scale = _extreme_law(words[y == 0], best[y == 0])
    model.slope, model.intercept = _logistic(
        np.clip(model.evidence(words, rows.total.to_numpy(float)), *BOUNDS), y)
    return model


def _scan(docs: DataFrame, model: ToxicModel, carried: str):
    """A task function: every text's word count, best segment and sum of telling segments."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = shared.value.weights
        for batch in batches:
            rows = []
            for text in batch["text"].to_pylist():
                scores, _, _ = word_scores(text or "", weights)
                found = [s for _, _, s in maximal_segments(scores)]
                best = max(found, default=0.0)
                rows.append((len(scores), best, sum(s for s in found if s >= best / 2)))
            columns = list(zip(*rows, strict=True)) or [[], [], []]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].cast(pa.int64()), pa.array(columns[0], pa.int64()),
                 pa.array(columns[1], pa.float64()), pa.array(columns[2], pa.float64()), batch[carried]],
                ["doc_id", "words", "best", "total", carried])

    return scan


PASSAGE = "array<struct<start: int, end: int, evidence: double>>"


def score_toxicity(docs: DataFrame, model: ToxicModel) -> DataFrame:
    """doc_id, score (0 to 1) and passages of every whole text.

    ``passages`` lists the segments a clean text of that length would rarely
    hold (fewer than one in a hundred texts), with code-point positions, ends
    exclusive.  Null and empty texts score as texts without any toxic word.
    Repeated rows are scored each; an empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("evidence", pa.float64())]))
        for batch in batches:
            scores, passages = [], []
            for text in batch["text"].to_pylist():
                words, starts, ends = word_scores(text or "", own.weights)
                found = maximal_segments(words)
                best = max((s for _, _, s in found), default=0.0)
                total = sum(s for _, _, s in found if s >= best / 2)
                scores.append(float(own.probability(own.evidence(np.float64(len(words)), total))))
                evidence = own.evidence(np.float64(len(words)), np.array([s for _, _, s in found]))
                passages.append([{"start": int(starts[a]), "end": int(ends[b - 1]), "evidence": float(e)}
                                 for (a, b, _), e in zip(found, evidence, strict=True) if e > np.log(100)])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(scores, pa.float64()), pa.array(passages, kind)],
                ["doc_id", "score", "passages"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        scan, f"doc_id bigint, score double, passages {PASSAGE}")
