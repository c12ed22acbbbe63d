"""Language identification by a small byte-level convolutional network.

Filters of several widths slide over the UTF-8 bytes of fixed-length windows;
each filter's largest response goes to a softmax over the languages.  The
network is trained in numpy on a bounded sample of labelled texts.  A text's
language is decided by all of its windows, each weighing as many letters as it
holds.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WINDOW = 256          # bytes seen at once
WIDTHS = (2, 3, 4)
FILTERS = 16          # for each width
AT_ONCE = 256         # windows that fit the processor's cache
EPOCHS = 8
UNKNOWN = "und"
LETTER = re.compile(r"[^\W\d_]")
LETTER_BYTE = np.array([chr(b).isalpha() if b < 128 else True for b in range(256)])


@dataclass
class LanguageNet:
    """One table of responses for each place of a filter and byte, and the softmax layer."""

    names: list[str]
    filters: list[np.ndarray]   # width x 256 x FILTERS
    bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray

    @classmethod
    def untrained(cls, names: list[str], seed: int = 11) -> LanguageNet:
        rng = np.random.default_rng(seed)
        wide = FILTERS * len(WIDTHS)
        return cls(names, [rng.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS],
                   np.zeros(wide, np.float32), rng.normal(0, 0.1, (wide, len(names))).astype(np.float32),
                   np.zeros(len(names), np.float32))

    def responses(self, windows: np.ndarray) -> Iterator[np.ndarray]:
        """For each width, every filter's response at every place of every window."""
        for table in self.filters:
            places = WINDOW - len(table) + 1
            found = table[0].take(windows[:, :places], axis=0)
            for j in range(1, len(table)):
                found += table[j].take(windows[:, j:j + places], axis=0)
            yield found

    def softmax(self, pooled: np.ndarray) -> np.ndarray:
        raw = np.maximum(pooled + self.bias, 0) @ self.out + self.out_bias
        odds = np.exp(raw - raw.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Each window's probability of each language."""
        parts = [self.softmax(np.concatenate([r.max(axis=1) for r in self.responses(windows[i:i + AT_ONCE])], axis=1))
                 for i in range(0, len(windows), AT_ONCE)]
        return np.concatenate(parts) if parts else np.empty((0, len(self.names)))


def windows_of(text: str) -> np.ndarray:
    """The lower-cased text's bytes in windows; the last one is filled up with zeros."""
    held = np.frombuffer(text.lower().encode("utf-8", "replace"), np.uint8)
    padded = np.zeros(-(-len(held) // WINDOW) * WINDOW, np.uint8)
    padded[:len(held)] = held
    return padded.reshape(-1, WINDOW)


def train(windows: np.ndarray, labels: np.ndarray, names: list[str], batch: int = 64, rate: float = 0.05) -> LanguageNet:
    """Gradient descent with a step size for each weight; ``labels`` index ``names``."""
    net = LanguageNet.untrained(names)
    weights = [*net.filters, net.bias, net.out, net.out_bias]
    past = [np.full(w.shape, 1e-3, np.float32) for w in weights]
    rng = np.random.default_rng(3)
    columns = np.arange(FILTERS)
    for _ in range(EPOCHS):
        order = rng.permutation(len(windows))
        for start in range(0, len(order), batch):
            seen, wanted = windows[order[start:start + batch]], labels[order[start:start + batch]]
            rows = np.arange(len(seen))
            pooled, where = [], []
            for found in net.responses(seen):
                where.append(found.argmax(axis=1))
                pooled.append(np.take_along_axis(found, where[-1][:, None], axis=1)[:, 0])
            pooled = np.concatenate(pooled, axis=1)
            error = net.softmax(pooled)
            error[rows, wanted] -= 1
            error /= len(seen)
            lit = np.maximum(pooled + net.bias, 0)
            back = (error @ net.out.T) * (lit > 0)
            slopes = []
            # Only the place of the largest response passes a gradient to its filter.
            for k, (table, at) in enumerate(zip(net.filters, where, strict=True)):
                slope = np.zeros_like(table)
                for j in range(len(table)):
                    np.add.at(slope[j], (seen[rows[:, None], at + j], columns), back[:, k * FILTERS:(k + 1) * FILTERS])
                slopes.append(slope)
            for w, p, slope in zip(weights, past, [*slopes, back.sum(0), lit.T @ error, error.sum(0)], strict=True):
                p += slope ** 2
                w -= rate * slope / np.sqrt(p)
    return net


def fit(docs: DataFrame, most_texts: int = 1_000, windows_each: int = 3) -> LanguageNet:
    """Learn from the columns ``text`` and ``lang``, null languages left out.

    At most ``most_texts`` texts of each language are used, chosen by hash, and
    of each of them at most ``windows_each`` windows at equal distances.
    """
    text = F.col("text").cast("string")
    step = F.greatest(F.lit(WINDOW), F.floor(F.length(text) / windows_each)).cast("int")
    pieces = F.transform(F.sequence(F.lit(0), F.lit(windows_each - 1)), lambda i: F.substring(text, i * step + 1, F.lit(WINDOW)))
    order = Window.partitionBy("lang").orderBy("draw")
    sample = (docs.where(F.col("lang").isNotNull() & text.rlike(r"\p{L}"))
              .select(F.col("lang").cast("string"), F.xxhash64(text, "doc_id").alias("draw"), pieces.alias("pieces"))
              .withColumn("n", F.row_number().over(order)).where(F.col("n") <= most_texts)
              .orderBy("lang", "draw").select("lang", "pieces").toPandas())
    names = sorted(sample.lang.unique())
    found = [(windows_of(piece)[:1], names.index(lang)) for lang, pieces in zip(sample.lang, sample.pieces, strict=True)
             for piece in pieces if LETTER.search(piece)]
    if not found:
        return LanguageNet.untrained([])
    return train(np.concatenate([w for w, _ in found]), np.array([i for _, i in found]), names)


def identify(docs: DataFrame, net: LanguageNet) -> DataFrame:
    """doc_id, lang_pred and score (0 to 1) for every whole text.

    A null text, one without any letter, and every text when no language was
    learned get ``und`` and a score of 0.  Repeated rows are judged each; an
    empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(net)

    def judge(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        windows = [windows_of(t) for t in texts]
        first = np.cumsum([0] + [len(w) for w in windows[:-1]])
        together = np.concatenate(windows)
        letters = LETTER_BYTE[together].sum(axis=1) + 1e-9
        shares = np.add.reduceat(shared.value.probabilities(together) * letters[:, None], first)
        shares /= np.add.reduceat(letters, first)[:, None]
        return shares.argmax(axis=1), np.clip(shares.max(axis=1), 0, 1)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = shared.value.names
        for batch in batches:
            found, scores = np.full(batch.num_rows, UNKNOWN, object), np.zeros(batch.num_rows)
            texts = batch["text"].to_pylist()
            known = [i for i, t in enumerate(texts) if names and t and LETTER.search(t)]
            for start in range(0, len(known), 64):
                some = known[start:start + 64]
                best, scores[some] = judge([texts[i] for i in some])
                found[some] = [names[i] for i in best]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, pa.string()), pa.array(scores)],
                                             ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        scan, "doc_id long, lang_pred string, score double")
