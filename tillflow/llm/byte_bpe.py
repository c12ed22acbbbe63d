"""Byte-level BPE encoding and decoding with a given rank table.

A text is split by the vocabulary's pattern; each distinct word starts as its
single bytes and ranked merges are folded over it, lowest rank first, until no
neighbouring pair has a rank.  Decoding concatenates the tokens' bytes.  Tasks
keep the words they have folded, up to a fixed number, so the frequent ones
are folded once.  Spark only partitions the documents; nothing is shuffled.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

RANKS_FILE = "byte_bpe_50k.tiktoken"

# How the vocabulary splits a text before merging: English contractions,
# letters, digits, other signs and white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

KEPT_WORDS = 200_000
BATCH_TEXTS = 200   # texts whose ids are held as Python numbers at once
LONG_WORD = 48


def read_ranks(spark: SparkSession, path: str | None = None) -> dict[bytes, int]:
    """A rank file (base64 bytes, space, rank on each line) as a table of a fixed vocabulary."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    if "://" in path:
        lines = [r.value for r in spark.read.text(path).collect()]
    else:
        with open(path, encoding="ascii") as f:
            lines = f.read().splitlines()
    return {base64.b64decode(token): int(rank) for token, rank in map(str.split, filter(None, lines))}


def fold_merges(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one word: merge the lowest-ranked neighbours until none has a rank."""
    if word in ranks:
        return [ranks[word]]
    if len(word) > LONG_WORD:
        return _fold_long(word, ranks)
    none = len(ranks)
    parts = [word[i:i + 1] for i in range(len(word))]
    pairs = [ranks.get(word[i:i + 2], none) for i in range(len(word) - 1)]
    while pairs and (rank := min(pairs)) < none:
        at = pairs.index(rank)
        parts[at] += parts.pop(at + 1)
        del pairs[at]
        if at < len(pairs):
            pairs[at] = ranks.get(parts[at] + parts[at + 1], none)
        if at:
            pairs[at - 1] = ranks.get(parts[at - 1] + parts[at], none)
    return [ranks[p] for p in parts]


def _fold_long(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The same fold with a heap of pairs, for words too long to search again each time."""
    end = len(word)
    after = list(range(1, end + 1))  # where the part that starts here ends
    before = list(range(-1, end))    # where the part in front of this one starts
    alive = [True] * end

    def pair(i: int) -> tuple[int, int, int] | None:
        j = after[i]
        if j >= end:
            return None
        rank = ranks.get(word[i:after[j]])
        return None if rank is None else (rank, i, after[j])

    heap = [p for p in map(pair, range(end)) if p]
    heapq.heapify(heap)
    while heap:
        _, i, stop = heapq.heappop(heap)
        j = after[i] if alive[i] else end
        if j >= end or after[j] != stop:
            continue
        alive[j] = False
        after[i] = stop
        if stop < end:
            before[stop] = i
        for k in (before[i], i):
            if k >= 0 and (p := pair(k)):
                heapq.heappush(heap, p)
    return [ranks[word[i:after[i]]] for i in range(end) if alive[i]]


class WordEncoder:
    """Encodes texts with one rank table, remembering up to KEPT_WORDS distinct words."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.known: dict[str, list[int]] = {}
        self.pattern = regex.compile(SPLIT)

    def encode(self, text: str) -> list[int]:
        known, ids = self.known, []
        for word in self.pattern.findall(text):
            folded = known.get(word)
            if folded is None:
                folded = fold_merges(word.encode("utf-8"), self.ranks)
                if len(known) >= KEPT_WORDS:
                    known.clear()
                if len(word) <= LONG_WORD:
                    known[word] = folded
            ids += folded
        return ids


_ENCODERS: dict[int, WordEncoder] = {}


def _encoder(shared: Broadcast) -> WordEncoder:
    """This worker's encoder: later tasks find the words that earlier ones folded."""
    key = id(shared.value)
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = WordEncoder(shared.value)
    return _ENCODERS[key]


def encode_documents(docs: DataFrame, ranks: dict[bytes, int] | None = None) -> DataFrame:
    """``doc_id`` and ``ids``, the token ids of the whole text.

    Null and empty texts have no tokens.  Repeated rows are encoded each; an
    empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks or read_ranks(docs.sparkSession))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared)
        for batch in batches:
            for start in range(0, batch.num_rows, BATCH_TEXTS):
                part = batch.slice(start, BATCH_TEXTS)
                ids = [encoder.encode(t or "") for t in part["text"].to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(ids, pa.list_(pa.int32()))], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        encode, "doc_id bigint, ids array<int>")


def id_lists(column: pa.ListArray) -> list[list[int] | None]:
    """The token ids of each row, unpacked for the whole batch at once."""
    ends = column.offsets.to_pylist()
    ids = column.values.to_numpy(zero_copy_only=False)[ends[0]:ends[-1]].tolist()
    return [ids[a - ends[0]:b - ends[0]] if known else None
            for a, b, known in zip(ends, ends[1:], column.is_valid().to_pylist(), strict=False)]


def decode_documents(encoded: DataFrame, ranks: dict[bytes, int] | None = None) -> DataFrame:
    """Adds ``decoded``, the bytes that ``ids`` stand for; null ids decode to null."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks or read_ranks(encoded.sparkSession))
    schema = StructType([*encoded.schema.fields, StructField("decoded", BinaryType())])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = {rank: token for token, rank in shared.value.items()}
        for batch in batches:
            for start in range(0, batch.num_rows, BATCH_TEXTS):
                part = batch.slice(start, BATCH_TEXTS)
                texts = [None if ids is None else b"".join(map(pieces.__getitem__, ids))
                         for ids in id_lists(part["ids"])]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary())],
                                                 [*part.schema.names, "decoded"])

    return encoded.mapInArrow(decode, schema)
