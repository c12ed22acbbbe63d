"""A quality classifier learned without hand-made labels.

Several rough heuristics each call a document junk or stay silent.  They
overlap, so expectation-maximisation can estimate from their agreement alone
how often each is right, and gives every pattern of votes a posterior
probability of being good.  A linear scorer over hashed features is trained on
those posteriors; it also judges documents on which the heuristics are silent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.llm.common import save
from tillflow.llm.text_codes import codes_of, gram_buckets, is_letter, is_upper, word_hashes

BITS = 14
LEVELS = 16
COMMON_SIGNS = codes_of(".,;:'\"()-?\n\t ")

# Name, and the value from which the heuristic calls a document junk.
HEURISTICS = [
    ("signs", 0.06),         # share of characters that prose hardly uses
    ("capitals", 0.5),       # share of letters that are upper case
    ("signed words", 0.3),   # share of words with such a character
    ("bare signs", 0.2),     # share of words without any letter
    ("top word", 0.25),      # share of the most frequent word
    ("echoes", 0.3),         # share of words that repeat the word before
    ("repeats", 0.6),        # share of words met among the eight before
]
SPACES = codes_of(" \t\n\r\v\f")
LEAST_WORDS = 8
LEAST_SCORE = 0.2   # below it a document is dropped; clean ones matter more than the last junk


def measure(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The heuristics' values, and character trigrams' buckets."""
    codes = codes_of(text)
    letters, space = is_letter(codes), np.isin(codes, SPACES)
    odd = ~letters & ~np.isin(codes, COMMON_SIGNS) & ~space
    edges = np.flatnonzero(np.diff(np.concatenate([[True], space, [True]]).astype(np.int8)))
    starts = edges[::2]
    values = np.zeros(len(HEURISTICS))
    if len(starts):
        names = word_hashes(codes)
        near = np.zeros(len(names), bool)
        for back in range(1, 9):
            near[back:] |= names[back:] == names[:-back]
        values[:] = (odd.sum() / len(codes), is_upper(codes).sum() / max(1, letters.sum()),
                     (np.add.reduceat(odd, starts) > 0).mean(),
                     (np.add.reduceat(letters, starts) == 0).mean(),
                     np.unique(names, return_counts=True)[1].max() / len(names),
                     (names[1:] == names[:-1]).sum() / len(names), near.mean())
    if len(starts) < LEAST_WORDS:
        values[4:] = 0
    return values, gram_buckets(codes, 3, BITS)


def votes(values: np.ndarray) -> int:
    """The heuristics that call the document junk, one bit each."""
    return sum(1 << i for i, (value, (_, junk)) in enumerate(zip(values, HEURISTICS, strict=True))
               if value >= junk)


def features(text: str) -> tuple[np.ndarray, np.ndarray, int]:
    """Hashed features (index, weight) of unit length, and the votes."""
    values, grams = measure(text)
    at, times = np.unique(grams, return_counts=True)
    weight = np.sqrt(times)
    weight = weight / max(1.0, np.sqrt((weight ** 2).sum()))
    level = np.minimum(LEVELS - 1, np.floor(values * LEVELS)).astype(int)
    extra = (1 << BITS) + np.arange(len(values)) * LEVELS + level
    return (np.concatenate([at, extra]).astype(np.int32),
            np.concatenate([weight, np.full(len(extra), 0.5)]).astype(np.float32), votes(values))


def vote_posteriors(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Probability that documents with each vote pattern are good, by expectation-maximisation.

    Given its class, a document's votes are taken to be independent.  At first
    two votes make junk and a single one leaves it open.
    """
    cast = np.stack([(patterns >> k) & 1 for k in range(len(HEURISTICS))])
    good = np.choose(np.minimum(cast.sum(0), 2), [0.95, 0.5, 0.05])
    for _ in range(rounds):
        logs = []
        for share in (good, 1 - good):
            mass = share * counts
            rate = ((cast * mass).sum(1) + 0.1) / (mass.sum() + 1)
            logs.append(np.log(mass.sum() + 1) + np.log(np.where(cast == 1, rate[:, None], 1 - rate[:, None])).sum(0))
        good = 1 / (1 + np.exp(np.clip(logs[1] - logs[0], -30, 30)))
    return good


def _train(rows: list, good: dict[int, float]) -> np.ndarray:
    """Logistic regression on soft labels, full-batch with per-weight step sizes."""
    weights = np.zeros((1 << BITS) + len(HEURISTICS) * LEVELS + 1, np.float64)
    if not rows:
        return weights
    parts = []
    for start in range(0, len(rows), 512):  # small parts keep what is computed on them small
        own = rows[start:start + 512]
        parts.append((np.concatenate([np.frombuffer(r.at, np.int32) for r in own]),
                      np.concatenate([np.frombuffer(r.weight, np.float32) for r in own]),
                      np.repeat(np.arange(len(own), dtype=np.int32), [len(r.at) // 4 for r in own]),
                      np.array([good[r.votes] for r in own])))
    past = np.full(len(weights), 1e-8)
    for _ in range(150):
        slope = np.zeros(len(weights))
        for at, x, owner, y in parts:
            p = 1 / (1 + np.exp(-np.clip(np.bincount(owner, weights[at] * x, len(y)) + weights[-1], -30, 30)))
            slope += np.bincount(at, x * (p - y)[owner], len(weights))
            slope[-1] += (p - y).sum()
        slope /= len(rows)
        slope[:-1] += 1e-6 * weights[:-1]
        past += slope ** 2
        weights -= 0.3 * slope / np.sqrt(past)
    return weights


def fit(docs: DataFrame, most_rows: int = 6_000) -> np.ndarray:
    """Weights of the scorer.

    The votes of all documents are counted; the scorer itself is trained on at
    most about ``most_rows`` distinct texts, chosen by their hash, so that a
    much-copied text takes one place and not those of others.
    """
    key = F.xxhash64(F.col("text").cast("string"))
    share = min(1.0, most_rows / max(1, docs.agg(F.approx_count_distinct(key)).first()[0]))

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[int, int] = {}
        taken: set[int] = set()
        for batch in batches:
            rows = []
            for text, key, chosen in zip(*[batch[c].to_pylist() for c in ("text", "key", "chosen")], strict=True):
                if chosen and key not in taken:
                    taken.add(key)
                    at, weight, cast = features(text or "")
                    rows.append((cast, 1, key, at.tobytes(), weight.tobytes()))
                else:
                    cast = votes(measure(text or "")[0])
                    counts[cast] = counts.get(cast, 0) + 1
            yield _batch(rows)
        yield _batch([(v, n, None, None, None) for v, n in counts.items()])

    def _batch(rows: list) -> pa.RecordBatch:
        columns = list(zip(*rows, strict=True)) or [[], [], [], [], []]
        types = pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.binary()
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                          ["votes", "n", "key", "at", "weight"])

    chosen = F.pmod(key, F.lit(1 << 20)) < int(share * (1 << 20))
    seen = save(docs.select(F.col("text").cast("string"), key.alias("key"), chosen.alias("chosen")).mapInArrow(
        look, "votes long, n long, key long, at binary, weight binary"), "quality-votes")
    patterns = seen.groupBy("votes").agg(F.sum("n").alias("n")).toPandas()
    good = dict(zip(patterns.votes, vote_posteriors(patterns.votes.to_numpy(int), patterns.n.to_numpy(float)),
                    strict=True))
    sample = seen.where("at IS NOT NULL").dropDuplicates(["key"])
    return _train(sample.orderBy(F.xxhash64("at")).limit(2 * most_rows).collect(), good)


def quality(docs: DataFrame, weights: np.ndarray) -> Column:
    """A column of scores from 0 (junk) to 1 (good) for the column ``text``."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        own = shared.value
        out = []
        for text in texts.to_pylist():
            at, x, _ = features(text or "")
            out.append(1 / (1 + np.exp(-np.clip(own[at] @ x + own[-1], -30, 30))))
        return pa.array(out, pa.float64())

    return score(F.col("text").cast("string"))


def score_quality(docs: DataFrame, least: float = LEAST_SCORE) -> DataFrame:
    """doc_id, score and keep (score of at least ``least``) of every document.

    Null and empty texts carry no sign of junk and are kept or dropped by the
    scorer like others.  Repeated rows are scored each; an empty table gives
    an empty result.
    """
    return docs.select(F.col("doc_id").cast("bigint"), quality(docs, fit(docs)).alias("score")).withColumn(
        "keep", F.col("score") >= least)


def drop_junk(docs: DataFrame, least: float = LEAST_SCORE) -> DataFrame:
    """``docs`` without the documents that the scorer rejects; columns stay as they are."""
    return docs.where(quality(docs, fit(docs)) >= least)
