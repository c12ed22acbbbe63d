"""How far the sources of a corpus differ in their wording, by chunk factorization.

Texts are cut at white space and the chunks counted per document.  A chunk such
as ``"House,`` is common to many documents, so each globally distinct chunk is
tokenized once; its terms are then joined back to the counts, which gives every
term's occurrences and documents without tokenizing a text.

Only terms in enough documents count.  Most are settled by one frequent chunk;
a chunk carries the documents that hold it only while they are too few to
settle anything, so no list grows with the corpus.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.llm.common import save

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
SCALE = 1_000_000_000
PRIOR = 5                # added to every count of a term
TERM_BLOCK = 4096        # terms compared over all sources at once


def _sums(keys: np.ndarray, amounts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and the sum of each one's amounts."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.diff(keys, prepend=keys[:1] - 1))
    return keys[first], np.add.reduceat(amounts[order], first) if len(first) else amounts[:0]


def _lists(values: np.ndarray, sizes: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pa.array(values, kind))


def _within(sizes: np.ndarray) -> np.ndarray:
    """0, 1, ... for each of the runs with these sizes."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


COUNTS = ("bucket int, first long, langs array<string>, sources array<string>, sizes array<int>, chunks string, "
          "times array<long>, held array<int>, docs array<int>")


def _count_chunks(buckets: int, least: int):
    """A task function: chunks of each batch of documents, one row for each bucket.

    A row lists languages and sources, the number of chunks of each, and then
    all chunks.  ``held`` is the number of documents with a chunk; ``docs``
    lists them, counted from row ``first``, if they are fewer than ``least``.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            chunks = pc.ascii_split_whitespace(batch["text"])
            doc = np.repeat(np.arange(batch.num_rows), chunks.value_lengths().to_numpy())
            coded = chunks.flatten().dictionary_encode()
            names, code = coded.dictionary, coded.indices.to_numpy().astype(np.int64)
            real = pc.not_equal(names, "").to_numpy(zero_copy_only=False)[code]
            pairs, times = np.unique(code[real] * batch.num_rows + doc[real], return_counts=True)
            code, doc = pairs // batch.num_rows, pairs % batch.num_rows
            groups = batch.select(["lang", "source"]).to_pandas()
            group = groups.groupby(["lang", "source"], sort=False).ngroup().to_numpy()
            bucket = (pd.util.hash_array(names.to_numpy(zero_copy_only=False), categorize=False)
                      % np.uint64(buckets)).astype(np.int64)
            order = np.lexsort((doc, code, group[doc], bucket[code]))
            code, doc, times = code[order], doc[order], times[order]
            row = bucket[code] * len(groups) + group[doc]
            first = np.flatnonzero((np.diff(row, prepend=-1) != 0) | (np.diff(code, prepend=-1) != 0))
            held = np.diff(np.append(first, len(code)))
            listed = np.repeat(held < least, held)
            # Chunks lie within groups, and groups within buckets.
            groups_at = np.flatnonzero(np.diff(row[first], prepend=-1))
            own = doc[first[groups_at]]
            buckets_at = np.flatnonzero(np.diff(bucket[code[first[groups_at]]], prepend=-1))
            chunks_at = np.append(groups_at, len(first))[np.append(buckets_at, len(groups_at))]
            per_group = np.diff(np.append(groups_at, len(first)))
            per_bucket, chunks_each = np.diff(np.append(buckets_at, len(groups_at))), np.diff(chunks_at)
            listed_before = np.append(0, np.cumsum(listed))[np.append(first, len(code))]
            joined = pc.binary_join(pa.ListArray.from_arrays(
                pa.array(chunks_at, pa.int32()), names.take(pa.array(code[first]))), " ")
            yield pa.RecordBatch.from_arrays([
                pa.array(bucket[code[first[groups_at[buckets_at]]]], pa.int32()),
                pa.array(np.full(len(buckets_at), batch["row"][0].as_py())),
                _lists(batch["lang"].take(pa.array(own)), per_bucket, pa.string()),
                _lists(batch["source"].take(pa.array(own)), per_bucket, pa.string()),
                _lists(per_group, per_bucket, pa.int32()), joined,
                _lists(np.add.reduceat(times, first) if len(first) else times, chunks_each, pa.int64()),
                _lists(held, chunks_each, pa.int32()), _lists(doc[listed], np.diff(listed_before[chunks_at]), pa.int32()),
            ], ["bucket", "first", "langs", "sources", "sizes", "chunks", "times", "held", "docs"])

    return count


TERMS = "lang string, source string, term string, n long, held long, docs array<long>"


def _join_terms(least: int):
    """A task function for one bucket: tokenizes its distinct chunks and joins the terms to the counts.

    Returns rows with ``n``, a term's occurrences in a source, and rows with
    ``held``, its documents in a language (``least`` when at least so many) and,
    if they are fewer, ``docs``.
    """
    def join(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        split = pc.split_pattern(table["chunks"].combine_chunks(), " ")
        coded = split.flatten().dictionary_encode()
        places: dict[str, int] = {}
        owner, term = [], []
        for i, chunk in enumerate(coded.dictionary.to_pylist()):
            for found in TERM.findall(chunk):
                owner.append(i)
                term.append(places.setdefault(found.translate(LOWER), len(places)))
        names = pa.array(list(places), pa.string())
        term = np.array(term, np.int64)
        per_chunk = np.bincount(np.array(owner, np.int64), minlength=len(coded.dictionary))
        before = np.cumsum(per_chunk) - per_chunk

        # One entry for each chunk of a row and each term in it.
        code = coded.indices.to_numpy()
        langs, sources = (table[c].combine_chunks().flatten() for c in ("langs", "sources"))
        per_group, times, held = (table[c].combine_chunks().flatten().to_numpy() for c in ("sizes", "times", "held"))
        first = np.repeat(table["first"].to_numpy(), table["langs"].combine_chunks().value_lengths().to_numpy())
        row = np.repeat(np.arange(len(langs)), per_group)
        sizes = per_chunk[code]
        entry = np.repeat(np.arange(len(code)), sizes)
        own = term[before[code[entry]] + _within(sizes)]
        groups = pa.table([langs, sources], ["lang", "source"]).to_pandas()
        by_source = groups.groupby(["lang", "source"], sort=False).ngroup().to_numpy()
        by_lang = groups.groupby("lang", sort=False).ngroup().to_numpy()
        key, n = _sums(by_source[row[entry]] * len(names) + own, times[entry])
        example = np.unique(by_source, return_index=True)[1]
        at = example[key // max(1, len(names))]
        counts = pa.table([langs.take(at), sources.take(at), names.take(key % max(1, len(names))),
                           pa.array(n), pa.nulls(len(n), pa.int64()), pa.nulls(len(n), pa.list_(pa.int64()))],
                          ["lang", "source", "term", "n", "held", "docs"])

        # Distinct documents of every language and term, unless one chunk has enough of them.
        place = by_lang[row[entry]] * len(names) + own
        known = np.unique(place[held[entry] >= least])
        listed = np.where(held < least, held, 0)
        docs = (table["docs"].combine_chunks().flatten().to_numpy()
                + np.repeat(first[row], listed))
        open_ = np.flatnonzero((held[entry] < least) & ~np.isin(place, known))
        spread = listed[entry[open_]]
        which = np.repeat(place[open_], spread)
        doc = docs[np.repeat((np.cumsum(listed) - listed)[entry[open_]], spread) + _within(spread)]
        order = np.lexsort((doc, which))
        which, doc = which[order], doc[order]
        new = (np.diff(which, prepend=-1) != 0) | (np.diff(doc, prepend=-1) != 0)
        which, doc = which[new], doc[new]
        key, distinct = np.unique(which, return_counts=True)
        few = distinct < least
        at = np.unique(by_lang, return_index=True)[1]
        both = np.append(key, known)
        lists = _lists(doc[np.repeat(few, distinct)], np.append(np.where(few, distinct, 0), np.zeros(len(known), int)), pa.int64())
        held_rows = pa.table([langs.take(at[both // max(1, len(names))]), pa.nulls(len(both), pa.string()),
                              names.take(both % max(1, len(names))), pa.nulls(len(both), pa.int64()),
                              pa.array(np.append(np.minimum(distinct, least), np.full(len(known), least))), lists],
                             ["lang", "source", "term", "n", "held", "docs"])
        return pa.concat_tables([counts, held_rows])

    return join


def count_terms(docs: DataFrame, least: int = 30) -> DataFrame:
    """lang, source, term and its occurrences ``n``, for terms in at least ``least`` documents of the language.

    Terms are runs of letters, among which all characters beyond ASCII count;
    only A to Z are lower-cased.  ``lang`` and ``source`` must not be null.
    """
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    numbered = docs.select("lang", "source", "text", F.monotonically_increasing_id().alias("row"))
    terms = save(numbered.mapInArrow(_count_chunks(buckets, least), COUNTS)
                 .groupBy("bucket").applyInArrow(_join_terms(least), TERMS), "terms")
    # The documents of a term are at most the sum over its chunks' buckets, and at least the largest.
    bounds = save(terms.where("held IS NOT NULL").groupBy("lang", "term").agg(
        F.sum("held").alias("most"), F.max("held").alias("surely")).where(F.col("most") >= least), "term-bounds")
    unsure = bounds.where(F.col("surely") < least).select("lang", "term")
    counted = (terms.where("docs IS NOT NULL").join(unsure, ["lang", "term"], "left_semi")
               .select("lang", "term", F.explode("docs").alias("doc")).distinct()
               .groupBy("lang", "term").count().where(F.col("count") >= least))
    kept = bounds.where(F.col("surely") >= least).select("lang", "term").union(counted.select("lang", "term"))
    return terms.where("n IS NOT NULL").join(save(kept, "kept-terms"), ["lang", "term"], "left_semi").groupBy(
        "lang", "source", "term").agg(F.sum("n").alias("n"))


def _share(count: Column, total: Column, terms: Column) -> Column:
    """The smoothed share of a term in billionths, plus 1, in exact arithmetic."""
    wide = "decimal(28,0)"
    parts = (count + PRIOR).cast(wide) * F.lit(SCALE).cast("decimal(10,0)")
    whole = (total + terms * PRIOR).cast(wide)
    return (F.lit(1) + F.call_function("div", parts, whole)).cast("bigint")


def _compare_sources(groups: pd.DataFrame, shares: pd.DataFrame) -> pd.DataFrame:
    """Sums of absolute differences between all sources of a language, over one block of terms."""
    if not len(shares):
        return pd.DataFrame({"lang": [], "source": [], "item": [], "value": []})
    groups = groups.sort_values("source")
    row, _ = pd.factorize(shares.term)
    table = np.tile(groups.absent.to_numpy(np.int64), (row.max() + 1, 1))
    table[row, pd.Index(groups.source).get_indexer(shares.source)] = shares.share
    names = groups.source.to_numpy(object)
    return pd.concat([pd.DataFrame({
        "lang": groups.lang.iloc[0], "source": names[i], "item": names,
        "value": np.abs(table - table[:, i:i + 1]).sum(axis=0)}).drop(index=i) for i in range(len(names))])


def audit_sources(docs: DataFrame, least: int = 30, top: int = 50) -> DataFrame:
    """lang, source, part, item, value, rank: how each source's wording differs from others.

    Part ``pair`` ranks the other sources of the language by the summed
    difference of their terms' shares; part ``term`` lists the ``top`` terms
    that a source uses more than its language does.  Shares are whole
    billionths, so results are exact.

    A null text, language or source counts as empty.  Every row is a document,
    so repeated rows count each time.  Sources without any counted term are
    compared too; a language with a single source has no pairs, and an empty
    table gives an empty result.
    """
    named = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts = save(count_terms(named, least), "term-counts")
    langs = counts.groupBy("lang").agg(F.countDistinct("term").alias("terms"), F.sum("n").alias("lang_total"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = save(named.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(
        langs, "lang", "left").na.fill(0, ["terms", "total", "lang_total"]), "sources")
    filled = groups.where("terms > 0")
    shares = save(counts.join(filled, ["lang", "source"]).select(
        "lang", "source", "term", "n", "terms", "lang_total",
        _share(F.col("n"), F.col("total"), F.col("terms")).alias("share")), "shares")

    blocks = F.ceil(F.col("terms") / TERM_BLOCK).cast("int")
    spread = filled.select("lang", "source", _share(F.lit(0), F.col("total"), F.col("terms")).alias("absent"),
                           F.explode(F.sequence(F.lit(0), blocks - 1)).alias("block"))
    dealt = shares.select("lang", "source", "term", "share", F.pmod(F.xxhash64("term"), blocks).cast("int").alias("block"))
    sums = (spread.groupBy("lang", "block").cogroup(dealt.groupBy("lang", "block"))
            .applyInPandas(_compare_sources, "lang string, source string, item string, value long")
            .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    others = groups.select("lang", F.col("source").alias("item"))
    pairs = groups.select("lang", "source").join(others, "lang").where("source <> item").join(
        sums, ["lang", "source", "item"], "left").select(
        "lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))

    usual = counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"))
    above = F.col("share") - _share(F.col("lang_n"), F.col("lang_total"), F.col("terms"))
    telling = shares.join(usual, ["lang", "term"]).select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), above.alias("value")).where("value > 0")
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return pairs.withColumn("rank", F.row_number().over(order)).union(
        telling.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top))
