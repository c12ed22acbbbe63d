"""Language-model scores from a lattice of subwords.

A word can be spelled with the pieces of an existing vocabulary in many ways.
Its probability under a unigram piece model is the sum over all of them, which
a forward recursion in log space gives without listing any.  The vocabulary's
own scores weigh the pieces at first; one expectation step over every distinct
training word then fits them to the corpus.  Every training word is also a
piece of its own, weighted by its count, so subwords mostly spell what the
corpus lacks.  A text tends to repeat its words: each occurrence raises the
probability of the next one.

Tasks turn their documents into counts over a local word list, so what is
shuffled is each block's distinct words, not the running text.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.llm.common import save

VOCABULARY_FILE = "piece_bpe_32k.model"
BLOCK_WORDS = 400_000   # distinct words after which a task starts a new block
CORPUS_WEIGHT = 1000    # words of a text that would count as much as the whole corpus
BLOCK_ENTRIES = 1 << 24  # or so many (document, word) entries, 8 bytes each
CELLS = 1 << 18         # characters handled at once in a lattice
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Pieces:
    """Spelling pieces: sorted hashes of their characters and natural-log probabilities.

    The last two entries of ``logp`` are one raw byte (for characters the
    vocabulary lacks) and nothing.
    """

    keys: np.ndarray
    logp: np.ndarray
    longest: int


def _hash(codes: np.ndarray) -> np.ndarray:
    """Hashes of the rows of a matrix of character codes."""
    h = np.zeros(len(codes), np.uint64)
    for column in codes.T:
        h = (h + column.astype(np.uint64) + np.uint64(1)) * MULTIPLIER
        h ^= h >> np.uint64(29)
    return h


def read_pieces(path: str | None = None) -> Pieces:
    """Pieces of a sentencepiece vocabulary, weighted by their rank order (Zipf's law)."""
    model = sentencepiece.SentencePieceProcessor(
        model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    scores: dict[str, float] = {}
    for i in range(model.get_piece_size()):
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)):
            piece = model.id_to_piece(i).replace("▁", " ")
            if " " not in piece[1:]:
                scores[piece] = -np.log(100.0 - min(0.0, model.get_score(i)))
    keys = np.array([_hash(np.array([[ord(c) for c in p]]))[0] for p in scores], np.uint64)
    order = np.argsort(keys)
    weights = np.exp(np.array(list(scores.values())))[order]
    logp = np.log(np.append(weights, weights.mean()))
    return Pieces(keys[order], np.append(logp - np.log(np.exp(logp).sum()), -np.inf),
                  max(map(len, scores)))


def _endings(codes: np.ndarray, first: int, last: int, pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """The pieces that end after each character from ``first`` to ``last - 1``, one word per column of ``codes``.

    Two arrays over end, length - 1 and word: places in ``pieces.logp`` and
    log-probabilities, minus infinity where no piece fits.
    """
    start = max(0, first + 1 - pieces.longest)
    column = codes[start:last].astype(np.uint64) + np.uint64(1)
    at = np.full((last - first, pieces.longest, codes.shape[1]), len(pieces.keys), np.int32)
    logp = np.full(at.shape, -np.inf)
    h = np.zeros_like(column)
    for n in range(min(pieces.longest, len(column))):
        h = (h[:len(column) - n] + column[n:]) * MULTIPLIER
        h ^= h >> np.uint64(29)
        skip = max(0, first - start - n)
        wanted = h[skip:]
        place = np.minimum(np.searchsorted(pieces.keys, wanted), len(pieces.keys) - 1)
        known = pieces.keys[place] == wanted
        ends = slice(start + skip + n - first, None)
        at[ends, n] = np.where(known, place, len(pieces.keys))
        logp[ends, n] = np.where(known, pieces.logp[place], -np.inf)
    raw = at[:, 0] == len(pieces.keys)
    logp[:, 0][raw] = (_utf8_bytes(codes[first:last]) * pieces.logp[-2])[raw]
    return at, logp


def _utf8_bytes(codes: np.ndarray) -> np.ndarray:
    return 1 + (codes >= 128) + (codes >= 2048) + (codes >= 65536)


def _lattice(words: list[str], pieces: Pieces, expected: np.ndarray | None = None) -> np.ndarray:
    """Natural-log probability of each word (a leading space marks its start).

    The expected uses of every piece are added to ``expected``, if given.
    Words of similar length are handled together.  A very long one is handled
    in windows, whose pieces are looked up again on the way back, so it takes
    some 50 bytes of memory for each character.
    """
    sizes = np.array([len(w) + 1 for w in words], int)
    total = np.zeros(len(words))
    order = np.argsort(sizes, kind="stable")
    longest, start = pieces.longest, 0
    while start < len(order):
        least = int(sizes[order[start]])
        stop = min(start + max(1, CELLS // (2 * least)), int(np.searchsorted(sizes[order], 2 * least, "right")))
        rows = order[start:stop]
        start = stop
        last = sizes[rows]
        width, each = int(last.max()), np.arange(len(rows))
        text = "".join((" " + words[r]).ljust(width, "\0") for r in rows)
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).reshape(len(rows), width).T
        # Row ``longest + i`` is the place before character i; the rows above let every piece begin somewhere.
        forward = np.full((longest + width + 1, len(rows)), -np.inf)
        forward[longest] = 0
        windows = [(i, min(width, i + CELLS)) for i in range(0, width, CELLS)]
        for window in windows:
            at, logp = _endings(codes, *window, pieces)
            for end, here in enumerate(logp, window[0] + 1):
                paths = forward[end:end + longest][::-1] + here
                top = paths.max(axis=0)
                forward[longest + end] = top + np.log(np.exp(paths - top).sum(axis=0))
        total[rows] = whole = forward[longest + last, each]
        if expected is None:
            continue
        backward = np.full(forward.shape, -np.inf)
        backward[longest + last, each] = 0
        for window in reversed(windows):
            if window != windows[-1]:
                at, logp = _endings(codes, *window, pieces)
            for end in range(window[1], window[0], -1):
                begins, here = slice(end, end + longest), logp[end - window[0] - 1]
                here += backward[longest + end]
                backward[begins] = np.logaddexp(backward[begins], here[::-1])
                here += forward[begins][::-1] - whole
            uses = np.exp(logp, out=logp)
            uses[:, 0] *= np.where(at[:, 0] == len(pieces.keys), _utf8_bytes(codes[slice(*window)]), 1)
            expected += np.bincount(at.ravel(), uses.ravel(), len(expected))
    return total


def _count_blocks(docs: DataFrame, train: Column) -> DataFrame:
    """Documents and distinct words of each block, as one table.

    A document row holds the local numbers of its words and how often each
    occurs; a word row holds the word and its count in training documents.
    """
    schema = "block long, doc_id long, train boolean, words binary, times binary, word binary, n long"
    names = [c.split()[0] for c in schema.split(", ")]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 24
        local: dict[bytes, int] = {}
        seen, entries = np.zeros(BLOCK_WORDS, np.int64), 0

        def listing() -> pa.RecordBatch:
            n = len(local)
            return pa.RecordBatch.from_arrays(
                [pa.array(np.full(n, block)), pa.array(np.arange(n)), pa.nulls(n, pa.bool_()),
                 pa.nulls(n, pa.binary()), pa.nulls(n, pa.binary()),
                 pa.array(list(local), pa.binary()), pa.array(seen[:n])], names)

        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                rows = []
                for doc_id, text, train in zip(*[part[c].to_pylist() for c in ("doc_id", "text", "train")],
                                               strict=True):
                    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
                    ids, times = np.unique(np.array([local.setdefault(w, len(local)) for w in words],
                                                    np.int64), return_counts=True)
                    if len(local) > len(seen):
                        seen = np.append(seen, np.zeros(len(local), np.int64))
                    if train:
                        seen[ids] += times
                    entries += len(ids) + 1
                    rows.append((block, doc_id, train, ids.astype(np.int32).tobytes(),
                                 times.astype(np.int32).tobytes(), None, None))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (
                        pa.int64(), pa.int64(), pa.bool_(), pa.binary(), pa.binary(), pa.binary(),
                        pa.int64()), strict=True)], names)
                if len(local) >= BLOCK_WORDS or entries >= BLOCK_ENTRIES:
                    yield listing()
                    block, local, seen, entries = block + 1, {}, np.zeros(BLOCK_WORDS, np.int64), 0
        if local:
            yield listing()

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"),
                       F.coalesce(train, F.lit(False)).alias("train")).mapInArrow(count, schema)


def _strings(words: pa.Array) -> list[str]:
    return [w.decode("utf-8", "replace") for w in words.to_pylist()]


def fit_pieces(words: DataFrame, pieces: Pieces) -> Pieces:
    """One expectation-maximisation step over all distinct training words, each counted once.

    Unseen words resemble the many rare words, not the few frequent ones.  Tasks return sums over the fixed vocabulary, which are added up by piece.
    """
    shared = words.sparkSession.sparkContext.broadcast(pieces)

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        expected = np.zeros(len(model.logp))
        for batch in batches:
            _lattice(_strings(batch["word"]), model, expected)
        at = np.flatnonzero(expected)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(expected[at])], ["piece", "uses"])

    sums = (words.where("n > 0").select("word").mapInArrow(expect, "piece long, uses double")
            .groupBy("piece").agg(F.sum("uses").alias("uses")).toPandas())
    uses = np.full(len(pieces.logp) - 1, 0.1)
    uses[sums.piece.to_numpy(int)] += sums.uses.to_numpy()
    return Pieces(pieces.keys, np.append(np.log(uses / uses.sum()), -np.inf), pieces.longest)


def text_logp(logp: np.ndarray, times: np.ndarray, end: float) -> float:
    """Natural-log probability of a text from that of its distinct words and how often each occurs.

    A word follows with its share of the corpus and of the text so far; the
    order of the words makes no difference.
    """
    n = int(times.sum())
    earlier = np.arange(n) - np.repeat(np.cumsum(times) - times, times)
    with np.errstate(divide="ignore"):
        drawn = np.logaddexp(np.log(CORPUS_WEIGHT) + np.repeat(logp, times), np.log(earlier))
    return drawn.sum() - np.log(CORPUS_WEIGHT + np.arange(n)).sum() + n * np.log1p(-end) + np.log(end)


def score_documents(docs: DataFrame, train: Column, vocabulary: str | None = None) -> DataFrame:
    """Scores of every whole text by models learned from the rows where ``train`` holds.

    ASCII capitals are lowered; tokens are the words between ASCII white space
    and one end per text.  Returns doc_id, n_tokens, n_known (tokens seen in
    training), train_tokens, base_score (log10 probability under smoothed word
    counts) and score (log10 probability of the text, summed over all
    spellings of its words).  Null and empty texts consist of their end alone.  Repeated
    rows are scored each; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    blocks = save(_count_blocks(docs, train), "word-blocks")
    listed = blocks.where("word IS NOT NULL").select("block", F.col("doc_id").alias("place"), "word", "n")
    words = save(listed.groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    texts = blocks.where("word IS NULL AND train").count()
    known = words.where("n > 0").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"),
                                     F.count(F.lit(1)).alias("distinct"),
                                     F.count_if(F.col("n") == 1).alias("once")).first()
    n, distinct = known.n + texts, known.distinct + (texts > 0)
    pieces = spark.sparkContext.broadcast(fit_pieces(words, read_pieces(vocabulary)))
    floor = n + 0.5 * (distinct + 1)
    end = (texts + 0.5) / (n + 1)
    # As many words are new as were seen just once (Good and Turing's estimate).
    unseen = (known.once + 1) / (known.n + 1)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spelled = np.log(unseen) + _lattice(_strings(batch["word"]), pieces.value)
            with np.errstate(divide="ignore"):
                whole = np.log((1 - unseen) * batch["n"].to_numpy(zero_copy_only=False) / max(1, known.n))
            yield pa.RecordBatch.from_arrays(
                [batch["word"], batch["n"], pa.array(np.logaddexp(whole, spelled))], ["word", "n", "logp"])

    weighed = words.mapInArrow(weigh, "word binary, n long, logp double")
    answers = listed.drop("n").join(weighed, "word").select(
        F.col("block").alias("home"), "place", "n", "logp")

    def total(documents: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        counts, logp = np.zeros(len(found)), np.zeros(len(found))
        counts[found.place] = found.n
        logp[found.place] = found.logp
        base = np.log10((counts + 0.5) / floor)
        rows = []
        for doc_id, ids, times in zip(documents.doc_id, documents.words, documents.times, strict=True):
            ids, times = np.frombuffer(ids, np.int32), np.frombuffer(times, np.int32)
            rows.append((doc_id, times.sum() + 1, times[counts[ids] > 0].sum() + (texts > 0), n,
                         base[ids] @ times + np.log10((texts + 0.5) / floor),
                         text_logp(logp[ids], times, end) / np.log(10)))
        return pd.DataFrame(rows, columns=["doc_id", "n_tokens", "n_known", "train_tokens",
                                           "base_score", "score"]).astype({"doc_id": "Int64"})

    documents = blocks.where("word IS NULL").select("block", "doc_id", "words", "times")
    return documents.groupBy("block").cogroup(answers.groupBy("home")).applyInPandas(
        total, "doc_id long, n_tokens long, n_known long, train_tokens long, "
               "base_score double, score double")
