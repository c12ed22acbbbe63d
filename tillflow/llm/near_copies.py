"""Near copies by a chosen-path similarity join on word n-grams.

Two texts are linked when the sets of their five-word shingles have a Jaccard
similarity of at least 0.8.  Every distinct set gets a sketch of minimum
hashes.  Starting from all sets, a bucket is split by the values of a few
randomly chosen sketch places; on average a set goes to 1 / similarity child
buckets, while others part.  Small buckets are compared by brute force.  Each
split may lose a linked pair, so independent runs repeat the descent until a
pair is found with the stated recall at the depth that was reached.

The candidates this finds form groups; within each group, sets are compared
exactly and every link is counted once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions.numbering import join_null_safe
from tillflow.llm.common import keep_documents, keep_likely, save, text_digest
from tillflow.llm.components import components
from tillflow.llm.text_codes import codes_of, mix, word_hashes

SHINGLE_WORDS = 5
SIMILARITY = 0.8
SKETCH = 128
RECALL = 0.9999        # chance that a pair at the threshold is found
FIRST_RUNS = 2
SMALL_BUCKET = 200
SPLIT_BUCKET = 2000    # after two splits; a third one would cost all sets of the bucket further runs
DEPTH = 6
SKETCH_SLACK = 0.15    # a pair at the threshold looks less similar once in some 20,000 times
BLOCK_SHINGLES = 2_000_000
SEEDS = mix(np.arange(1, SKETCH + 1, dtype=np.uint64)) | np.uint64(1)


def shingles(text: str) -> np.ndarray:
    """Sorted hashes of all runs of five words; a shorter text is one shingle, an empty one none."""
    words = word_hashes(codes_of(text))
    if not len(words):
        return words
    size = min(SHINGLE_WORDS, len(words))
    h = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        h = mix(h + words[i:i + len(h)])
    return np.unique(h)


def minimum_hashes(held: np.ndarray) -> np.ndarray:
    """The sketch of a set that is not empty: its smallest hash under each seed."""
    low = np.full(SKETCH, np.iinfo(np.uint64).max)
    for start in range(0, len(held), 512):
        low = np.minimum(low, (held[start:start + 512, None] * SEEDS).min(axis=0))
    return (low >> np.uint64(33)).astype(np.int32)


def _sketches(docs: DataFrame) -> DataFrame:
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch["text"].to_pylist():
                held = shingles(text or "")
                low = minimum_hashes(held) if len(held) else []
                rows.append((int(held.sum(dtype=np.uint64).view(np.int64)), len(held), low))
            columns = list(zip(*rows, strict=True)) or [[], [], []]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["digest"], pa.array(columns[0], pa.int64()),
                 pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.list_(pa.int32()))],
                ["doc_id", "digest", "content", "shingles", "sketch"])

    return docs.select(F.col("doc_id").cast("bigint"), text_digest().alias("digest"),
                       F.col("text").cast("string")).mapInArrow(
        sketch, "doc_id long, digest binary, content long, shingles long, sketch array<int>")


def runs_needed(splits: int) -> int:
    """Runs that find a pair at the threshold with a chance of RECALL after so many splits.

    Given the number of places in which its sketches agree, the buckets that
    hold both sets form a branching process, which may die out in each run.
    A bucket chooses among the places that its parents have not used.
    """
    agreeing = np.arange(SKETCH + 1)
    chance = np.array([comb(SKETCH, k) * SIMILARITY ** k * (1 - SIMILARITY) ** (SKETCH - k) for k in range(SKETCH + 1)])
    chance[agreeing < (SIMILARITY - SKETCH_SLACK) * SKETCH] = 0
    if chance.sum() <= RECALL:
        raise ValueError("SKETCH_SLACK is too small for RECALL")
    lost = np.zeros(SKETCH + 1)
    for used in reversed(range(splits)):
        lost = (1 - (1 - lost) / (SIMILARITY * SKETCH)) ** np.maximum(agreeing - used, 0)
    runs = 1
    while chance @ (1 - lost ** runs) < RECALL:
        runs += 1
    return runs


def _children(rows: DataFrame, first: int, last: int) -> DataFrame:
    """Every row's child buckets in runs ``first`` to ``last - 1``: hashes of the chosen sketch places and their values.

    A place in ``used`` is not chosen again: all sets of the bucket agree in it, so it would tell none apart.
    """
    chance = int((1 << 20) / (SIMILARITY * SKETCH))
    places = F.sequence(F.lit(SKETCH * first), F.lit(SKETCH * last - 1))
    chosen = F.filter(places, lambda i: (F.pmod(F.xxhash64("parent", i), F.lit(1 << 20)) < chance)
                      & ~F.array_contains("used", (i % SKETCH).cast("tinyint")))
    child = F.explode(F.transform(chosen, lambda i: F.struct(
        (i % SKETCH).cast("tinyint").alias("place"), F.xxhash64("parent", i, F.get("sketch", i % SKETCH)).alias("bucket"))))
    return rows.select("node", "root", "parent", "used", child.alias("child")).select(
        "node", "root", "parent", F.concat("used", F.array("child.place")).alias("used"), "child.bucket")


def _descend(sketched: DataFrame, rooted: DataFrame, first: int, last: int) -> tuple[DataFrame, int, DataFrame | None]:
    """Runs ``first`` to ``last - 1`` of the descent, over the columns node, root and sketch of ``rooted``.

    ``sketched`` has the sketches of all these nodes.  Buckets whose sets all
    have one root go no further.  Returns new links (a, b), the number of
    splits, and the sets whose buckets were split more than twice.
    """
    level = save(_children(rooted.withColumns({
        "parent": F.lit(0).cast("bigint"), "used": F.array().cast("array<tinyint>")}), first, last), "paths")
    small, pairs, above, crowded = [], [], None, None
    for depth in range(DEPTH):
        sizes = level.groupBy("bucket", "parent").agg(
            F.count(F.lit(1)).alias("held"), F.bit_xor(F.xxhash64("node")).alias("members"),
            F.min("node").alias("first_node"), F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").drop("low", "high")
        if above is not None:
            sizes = sizes.join(above, "parent")
        else:
            sizes = sizes.withColumn("parent_held", F.lit(None).cast("bigint"))
        # A bucket that hardly shrinks holds texts that are all alike.
        alike = F.coalesce(F.col("held") > 0.7 * F.col("parent_held"), F.lit(False)) | F.lit(depth == DEPTH - 1)
        small_enough = F.col("held") <= (SPLIT_BUCKET if depth else SMALL_BUCKET)
        sizes = save(sizes.withColumn("kind", F.when(small_enough, "small").when(alike, "alike").otherwise("split")),
                     "bucket-sizes")
        # Most linked pairs meet in many buckets; equal small buckets are compared once.
        kept = sizes.groupBy("kind", "held", "members", F.when(F.col("kind") == "split", F.col("bucket"))).agg(
            F.min("bucket").alias("bucket"), F.min("first_node").alias("first_node"))
        members = save(keep_likely(level, sizes, ["bucket"]).join(kept.select("bucket", "kind", "first_node"), "bucket")
                       .select("kind", "bucket", "node", "root", "used", "first_node"), "members")
        small.append(members.where("kind = 'small'").select("bucket", "node"))
        pairs.append(members.where("kind = 'alike'").select(F.col("node").alias("a"), F.col("first_node").alias("b")))
        above = sizes.where("kind = 'split'").select(F.col("bucket").alias("parent"), F.col("held").alias("parent_held"))
        if above.isEmpty():
            break
        split = members.where("kind = 'split'").select("node", "root", F.col("bucket").alias("parent"), "used")
        if depth == 1:
            crowded = split.select("node").distinct()
        level = save(_children(split.join(keep_likely(sketched, split, ["node"]), "node"), 0, 1), "paths")
    # A byte of each place tells sets apart well enough: places agree by chance once in 256 times.
    small = reduce(DataFrame.union, small)
    marks = keep_likely(sketched, small, ["node"]).select(
        "node", F.transform("sketch", lambda v: (v.bitwiseAND(255) - 128).cast("tinyint")).alias("marks"))
    compared = (small.join(marks, "node")
                .repartition("bucket").sortWithinPartitions("bucket")
                .mapInArrow(_compare_buckets, "a long, b long"))
    return save(reduce(DataFrame.union, pairs, compared), "links"), depth + 1, crowded


def _candidates(sets: DataFrame) -> DataFrame:
    """Pairs (a, b) of sets whose sketches look similar, as stars within each bucket."""
    sketched = sets.where("shingles > 0").select(F.col("content").alias("node"), "sketch")
    # Two runs link most of what is alike; the others only look at buckets that are not linked yet.
    found, splits, crowded = _descend(sketched, sketched.withColumn("root", F.col("node")), 0, FIRST_RUNS)
    linked = save(components(found), "linked")

    def with_roots(some: DataFrame) -> DataFrame:
        return some.join(linked, "node", "left").withColumn("root", F.coalesce("root", "node"))

    # The runs for two splits suffice unless buckets are split more often; then only their sets need others.
    done = runs_needed(2)
    more, reached, also = _descend(sketched, with_roots(sketched), FIRST_RUNS, done)
    links, splits = [linked.select(F.col("node").alias("a"), F.col("root").alias("b")), more], max(splits, reached)
    crowded = [c for c in (crowded, also) if c is not None]
    if crowded:
        some = reduce(DataFrame.union, crowded)
        rooted = save(with_roots(keep_likely(sketched, some, ["node"]).join(some, "node", "left_semi")), "crowded")
    while done < (runs := runs_needed(splits)):
        more, reached, _ = _descend(sketched, rooted, done, runs)
        links.append(more)
        done, splits = runs, max(splits, reached)
    return reduce(DataFrame.union, links)


def _stars(nodes: np.ndarray, linked: list[tuple[int, np.ndarray]]) -> list[tuple[int, int]]:
    """Edges from every node to the first of its component, given each node's links."""
    root = np.arange(len(nodes))
    for i, js in linked:
        together = np.unique(root[np.append(js, i)])
        if len(together) > 1:
            root[np.isin(root, together)] = together[0]
    moved = np.flatnonzero(root != np.arange(len(nodes)))
    return list(zip(nodes[moved].tolist(), nodes[root[moved]].tolist(), strict=True))


def _similar(nodes: np.ndarray, sketches: np.ndarray) -> list[tuple[int, int]]:
    """Links within one small bucket, as stars."""
    if len(nodes) < 2:
        return []
    linked = []
    for start in range(0, len(nodes), 50):
        alike = np.count_nonzero(sketches[start:start + 50, None] == sketches, axis=2) >= (SIMILARITY - SKETCH_SLACK) * SKETCH
        linked += [(i, np.flatnonzero(row)) for i, row in enumerate(alike, start) if row.sum() > 1]
    return _stars(nodes, linked)


def _compare_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within each bucket of rows sorted by bucket; one may go on in the next batch."""
    def edges(found: list[tuple[int, int]]) -> pa.RecordBatch:
        both = np.array(found, np.int64).reshape(-1, 2)
        return pa.RecordBatch.from_arrays([pa.array(both[:, 0]), pa.array(both[:, 1])], ["a", "b"])

    left = np.empty(0, np.int64), np.empty(0, np.int64), np.empty((0, SKETCH), np.int8)
    for batch in batches:
        rows = (batch["bucket"].to_numpy(), batch["node"].to_numpy(),
                batch["marks"].flatten().to_numpy().reshape(-1, SKETCH))
        buckets, nodes, sketches = (np.concatenate(c) for c in zip(left, rows, strict=True))
        starts = np.append(0, np.flatnonzero(np.diff(buckets)) + 1)
        yield edges([e for a, b in zip(starts[:-1], starts[1:], strict=True)
                     for e in _similar(nodes[a:b], sketches[a:b])])
        left = tuple(c[starts[-1]:].copy() for c in (buckets, nodes, sketches))
    yield edges(_similar(*left[1:]))


def _compare_sets(rows: pd.DataFrame) -> pd.DataFrame:
    """Exact links between the sets of one block, or of two different ones."""
    rows = rows.drop_duplicates("node").reset_index(drop=True)
    nodes, copies = rows.node.to_numpy(), rows.copies.to_numpy()
    own = rows.block.to_numpy() == rows.first_block.to_numpy()
    across = bool((rows.first_block != rows.second_block).iloc[0])
    sets = [np.frombuffer(s, np.uint64) for s in rows.held]
    sizes = np.array([len(s) for s in sets])
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    owners, values = np.repeat(np.arange(len(sets)), sizes)[order], values[order]
    links, linked = np.zeros(len(sets), np.int64), []
    for i in np.flatnonzero(own):
        low, high = np.searchsorted(values, sets[i]), np.searchsorted(values, sets[i], side="right")
        spans = high - low
        at = np.repeat(low - np.cumsum(spans) + spans, spans) + np.arange(spans.sum())
        shared = np.bincount(owners[at], minlength=len(sets))
        alike = shared >= SIMILARITY * (sizes + sizes[i] - shared) - 1e-9
        alike[i] = False
        js = np.flatnonzero(alike & ~own if across else alike)
        links[i] += copies[js].sum()
        if across:
            links[js] += copies[i]
        linked.append((i, js))
    edges = _stars(nodes, [x for x in linked if len(x[1])])
    return pd.concat([pd.DataFrame({"a": nodes, "b": nodes, "links": links}),
                      pd.DataFrame(edges, columns=["a", "b"]).assign(links=0)]).astype("int64")


def _exact_links(docs: DataFrame, sets: DataFrame, groups: DataFrame) -> DataFrame:
    """Edges (a, b) with no links, and per set (a = b) its number of linked documents."""
    members = sets.drop("sketch").join(groups.withColumnRenamed("node", "content"), "content")
    blocks = members.groupBy("root").agg(
        F.ceil(F.sum("shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    members = save(members.join(blocks, "root").withColumn(
        "block", F.pmod(F.xxhash64("content"), F.col("blocks")).cast("int")), "near-members")
    wanted = members.select("doc_id", "digest", "content", "copies", "root", "block", "blocks").hint("merge")
    texts = docs.select(F.col("doc_id").cast("bigint"), text_digest().alias("digest"), "text")
    texts = join_null_safe(keep_likely(texts, members, ["doc_id", "digest"]), wanted, ["doc_id", "digest"])

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch["content"], batch["copies"], batch["root"], batch["block"], batch["blocks"],
                 pa.array([shingles(t or "").tobytes() for t in batch["text"].to_pylist()], pa.binary())],
                ["node", "copies", "root", "block", "blocks", "held"])

    held = texts.select("content", "copies", "root", "block", "blocks", "text").mapInArrow(
        shingle, "node long, copies long, root long, block int, blocks int, held binary")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    return (held.withColumn("other", other)
            .withColumn("first_block", F.least("block", "other"))
            .withColumn("second_block", F.greatest("block", "other")).drop("other", "blocks")
            .groupBy("root", "first_block", "second_block")
            .applyInPandas(_compare_sets, "a long, b long, links long"))


def find_near_copies(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, digest, class_id, links.

    ``class_id`` is the smallest doc_id among the documents reached through
    links; ``links`` counts the other documents whose shingles are at least
    0.8 similar, exact copies included.  Texts of fewer than five words are
    one shingle; null and empty texts link with nothing.  Repeated rows count
    as copies; an empty table gives an empty result.
    """
    sketched = save(_sketches(docs), "sketches")
    sets = save(sketched.groupBy("content", "shingles").agg(
        F.min(F.struct("doc_id", "digest")).alias("first"), F.count(F.lit(1)).alias("copies"),
        F.max("sketch").alias("sketch")).select("content", "shingles", "first.*", "copies", "sketch"), "sets")
    exact = save(_exact_links(docs, sets, components(_candidates(sets))), "near-links")
    links = exact.where("a = b").groupBy("a").agg(F.sum("links").alias("links"))
    roots = components(exact.where("a <> b").select("a", "b"))
    placed = (sets.where("shingles > 0").select("content", "doc_id", "copies")
              .join(roots.withColumnRenamed("node", "content"), "content", "left")
              .join(links.withColumnRenamed("a", "content"), "content", "left")
              .withColumn("root", F.coalesce("root", "content")))
    names = placed.groupBy("root").agg(F.min("doc_id").alias("class_id"))
    # Saved, so that the join back may split a much-copied text over tasks.
    decided = save(placed.join(names, "root").select(
        "content", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")), "near-classes")
    full, empty = sketched.where("shingles > 0"), sketched.where("shingles = 0")
    return full.join(decided, "content").select("doc_id", "digest", "class_id", "links").union(
        empty.select("doc_id", "digest", "doc_id", F.lit(0).cast("bigint")))


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of near copies: the one with the smallest doc_id."""
    found = find_near_copies(docs)
    return keep_documents(docs, found.where(F.col("doc_id").eqNullSafe(F.col("class_id"))))
