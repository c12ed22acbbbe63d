"""Every corpus operator on small tables with odd rows, against plain computations.

The texts are made up for the tests; credentials in them are not real.
"""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from tillflow.llm import (
    byte_bpe,
    common,
    components,
    exact_dedup,
    kd_shards,
    near_copies,
    projected_search,
    secret_ledger,
    source_mix,
    subword_lm,
    toxic_passages,
    weak_quality,
)

# The extra columns bear names that the operators use inside.
SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, digest int, size string, kept int, _digest int, "
          "_plan_source int")


def words(seed: int, n: int) -> list[str]:
    rng = np.random.default_rng(seed)
    return ["".join(rng.choice(list("abcdeilmnorstu"), rng.integers(2, 8))) for _ in range(n)]


def odd_texts() -> list[str | None]:
    long = " ".join(words(1, 6000))
    near = words(2, 120)
    return [None, "", " \n\t ", "one", "one", "é ß 漢字 🎉 \u0085 x", long, long,
            " ".join(near), " ".join([*near[:60], "changed", *near[61:]]), " ".join(near[::-1]),
            'token = "abcdefghijkl0123" secret=ab token:zzzzzzzzzzzz', "AKIA" + "B" * 14 + " " + "0f" * 9,
            "!" * 300, "x" * 3000] + [" ".join(words(s, 40)) for s in range(3, 40)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 5 == 0 else "en", None if i % 7 == 0 else f"s{i % 3}", None, 1, "a", 0, 2, 3)
            for i, t in enumerate(odd_texts())]
    return spark.createDataFrame(rows + rows[4:6], SCHEMA)  # two rows repeat


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.where("false")


def test_exact_copies(docs, nothing, scratch):
    index = f"{scratch}/index"
    found = exact_dedup.find_copies(docs, index, 4).collect()
    texts = dict(enumerate(t or "" for t in odd_texts()))
    rows = Counter(texts[r.doc_id] for r in docs.select("doc_id").collect())
    assert len(found) == len(texts)
    for r in found:
        same = [i for i, t in texts.items() if t == texts[r.doc_id]]
        assert (r.keep_id, r.group_size, r.kept) == (max(same), rows[texts[r.doc_id]], r.doc_id == max(same))
        assert bytes(r.digest) == hashlib.sha256(texts[r.doc_id].encode()).digest()
    again = exact_dedup.find_copies(docs.withColumn("doc_id", F.col("doc_id") + F.when(F.col("doc_id") > 20, 100).otherwise(0)), index, 4)
    assert {r.doc_id for r in again.where("kept").collect()} == {r.doc_id for r in found if r.kept and r.doc_id <= 20}
    assert exact_dedup.find_copies(nothing).count() == 0
    left = exact_dedup.drop_copies(docs)
    assert left.columns == docs.columns and left.count() == len(set(texts.values()))


def test_an_index_keeps_its_buckets_in_later_sessions(spark, scratch):
    index = f"{scratch}/index"
    table = spark.range(200).select(F.col("id").alias("doc_id"), F.concat(F.lit("text "), "id").alias("text"))
    assert exact_dedup.find_copies(table, index, 4).where("kept").count() == 200
    name = "digest_index_" + hashlib.sha256(index.encode()).hexdigest()[:16]
    spark.sql(f"DROP TABLE {name}")  # another session has no such entry; the index itself stays
    later = exact_dedup.find_copies(table.withColumn("doc_id", F.col("doc_id") + 1000), index, 8)
    assert later.where("kept").count() == 0


def test_near_copies_match_brute_force(docs, nothing):
    def grams(text):
        w = re.findall(r"[^ \t-\r]+", text or "")
        return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    rows = docs.select("doc_id", "text").collect()
    sets = [grams(r.text) for r in rows]
    found = {r.doc_id: r for r in near_copies.find_near_copies(docs).collect()}
    for i, r in enumerate(rows):
        near = [rows[j].doc_id for j, s in enumerate(sets)
                if j != i and s and sets[i] and len(s & sets[i]) >= 0.8 * len(s | sets[i])]
        assert found[r.doc_id].links == len(near)
        assert all(found[n].class_id == found[r.doc_id].class_id for n in near)
    assert near_copies.find_near_copies(nothing).count() == 0


def test_near_copies_are_found_with_the_stated_recall():
    # Sketches of one pair in 10,000 at the threshold agree in fewer than 84 of 128 places.
    pair = np.zeros((2, near_copies.SKETCH), np.int32)
    pair[1, 84:] = 1
    assert near_copies._similar(np.array([1, 2]), pair) == [(2, 1)]
    # Simulated runs: each chosen place in which the sketches agree is a bucket that holds both.
    rng = np.random.default_rng(5)
    for splits in (2, 5):
        runs = near_copies.runs_needed(splits)
        agreeing = rng.binomial(near_copies.SKETCH, near_copies.SIMILARITY, 200_000)
        shared = np.full(len(agreeing), runs)
        for _ in range(splits):
            shared = rng.binomial(shared * agreeing, 1 / (near_copies.SIMILARITY * near_copies.SKETCH))
        assert np.mean(shared == 0) < 1.5e-4


def test_near_copies_in_crowded_buckets_are_found(spark):
    # Every place has one of three values, so that buckets of thousands of sets are split again and again.
    rng = np.random.default_rng(6)
    one = rng.integers(0, 3, (3000, near_copies.SKETCH))
    other = np.where(rng.random(one.shape).argsort(axis=1) < 26, (one + 1) % 3, one)
    rows = [(i, 9, s.tolist()) for i, s in enumerate(np.concatenate([one, other]))]
    sets = spark.createDataFrame(rows, "content long, shingles long, sketch array<int>")
    root = {r.node: r.root for r in components.components(near_copies._candidates(sets)).collect()}
    assert [i for i in range(3000) if i not in root or root[i] != root.get(i + 3000)] == []


def test_large_groups_of_near_copies_fill_few_buckets(spark, monkeypatch):
    # Sets that agree with one centre in 30% to all of the places: a group, and others around it.
    rng = np.random.default_rng(7)
    centre, own = rng.integers(0, 1 << 30, near_copies.SKETCH), rng.integers(0, 1 << 30, (2500, near_copies.SKETCH))
    own = np.where(rng.random(own.shape) < rng.uniform(0.3, 1, (len(own), 1)), centre, own)
    sets = spark.createDataFrame([(i, 9, s.tolist()) for i, s in enumerate(own)],
                                 "content long, shingles long, sketch array<int>")
    written, save = [], near_copies.save

    def counted(df, label):
        saved = save(df, label)
        written.append(saved.count() if label == "paths" else 0)
        return saved

    monkeypatch.setattr(near_copies, "save", counted)
    near_copies._candidates(sets)
    assert sum(written) < 50 * len(own)


def test_likely_rows_hold_all_wanted_ones(spark):
    rows = spark.range(-3000, 3000).select(F.when(F.col("id") != 7, F.col("id")).alias("id"), F.lit("x").alias("_bits"))
    wanted = rows.where("id IS NULL OR id % 10 = 0")
    kept = common.keep_likely(rows, wanted, ["id"])
    assert kept.columns == rows.columns
    assert wanted.exceptAll(kept).count() == 0
    assert kept.count() < 620


def test_components_of_a_chain(spark):
    edges = spark.range(40).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b")).where("a <> 20")
    roots = {r.node: r.root for r in components.components(edges).collect()}
    assert roots == {i: 0 if i <= 20 else 21 for i in range(41)}


def test_shards_are_near_equal_and_gapless(docs, nothing):
    rows = kd_shards.kd_shards(docs.where("doc_id NOT IN (6, 7, 14)"), 4).collect()
    texts = odd_texts()
    sizes, slots = Counter(), {}
    for r in rows:
        text = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(text) + 16, zlib.crc32(text))
        sizes[r.shard] += r.size
        slots.setdefault(r.shard, []).append(r.slot)
    assert max(sizes.values()) - min(sizes.values()) <= 2 * max(r.size for r in rows)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert kd_shards.kd_shards(nothing, 4).count() == 0


def test_secrets_match_plain_search_and_the_ledger_spares_known_texts(docs, nothing, scratch):
    path = f"{scratch}/ledger"
    found = {r.doc_id: r for r in secret_ledger.find_secrets(docs, path).collect()}
    for i, text in enumerate(odd_texts()):
        spans = []
        for rank, rule in enumerate(secret_ledger.RULES):
            spans += [(m.start(), rank, m.end(), rule.kind) for m in re.finditer(rule.pattern, text or "")
                      if len(m[rule.group]) >= rule.least]
        assert found[i].spans == ",".join(f"{k}:{a}:{b}" for a, _, b, k in sorted(spans))
    ledger = docs.sparkSession.read.parquet(path)
    before = ledger.count()
    secret_ledger.find_secrets(docs, path)
    assert docs.sparkSession.read.parquet(path).count() == before == 3 * len({t or "" for t in odd_texts()})
    assert secret_ledger.find_secrets(nothing).count() == 0


def test_mix_meets_its_targets(spark, nothing):
    texts = [(i, "w " * (i % 9 + 1), f"s{i * i % 4}" if i % 11 else None) for i in range(3000)] + [(9000, None, "empty")]
    rows = source_mix.mix_sources(spark.createDataFrame(texts, "doc_id long, text string, source string")).collect()
    source = {i: s for i, _, s in texts}
    taken, target = Counter(), {}
    for r in rows:
        assert r.taken <= 3 * r["size"] and (not r["size"] or r.taken % r["size"] == 0)
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
    assert all(abs(taken[s] - t) <= 9 for s, t in target.items())
    assert abs(sum(target.values()) - sum(r["size"] for r in rows)) < 1e-6
    assert source_mix.mix_sources(nothing).count() == 0


def test_tokens_equal_the_reference_encoder_and_decode_to_the_text(spark, docs, nothing):
    ranks = byte_bpe.read_ranks(spark)
    plain = tiktoken.Encoding("plain", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    texts = odd_texts()
    for r in byte_bpe.decode_documents(byte_bpe.encode_documents(docs, ranks), ranks).collect():
        assert r.ids == plain.encode_ordinary(texts[r.doc_id] or "")
        assert r.decoded.decode() == (texts[r.doc_id] or "")
    assert byte_bpe.encode_documents(nothing, ranks).count() == 0


def test_lattice_sums_over_all_spellings():
    pieces = subword_lm.read_pieces()
    known = dict(zip(pieces.keys.tolist(), pieces.logp.tolist(), strict=False))

    def logp(piece):
        return known.get(int(subword_lm._hash(np.array([[ord(c) for c in piece]]))[0]),
                         pieces.logp[-2] * len(piece.encode()) if len(piece) == 1 else -np.inf)

    def brute(text):
        return 1.0 if not text else sum(np.exp(logp(text[:i])) * brute(text[i:]) for i in range(1, len(text) + 1))

    for word in ("the", "nation", "漢a", "x"):
        assert np.isclose(subword_lm._lattice([word], pieces)[0], np.log(brute(" " + word)))


def test_long_words_are_handled_in_windows(monkeypatch):
    text = "abcd é "
    pieces = ["a", "b", "ab", "bc", "abc", "cda", "d", " a"]
    keys = np.array([subword_lm._hash(np.array([[ord(c) for c in p]]))[0] for p in pieces], np.uint64)
    weights = np.log(np.append(np.arange(1, 9) / 40, [0.01, 0.0001]))
    model = subword_lm.Pieces(np.sort(keys), weights, 3)
    words = [text.strip().replace(" ", "") * n for n in (1, 7, 40)] + ["", "x"]
    whole, windowed = np.zeros(len(weights)), np.zeros(len(weights))
    want = subword_lm._lattice(words, model, whole)
    monkeypatch.setattr(subword_lm, "CELLS", 5)
    assert np.allclose(subword_lm._lattice(words, model, windowed), want)
    assert np.allclose(windowed, whole) and whole.sum() > 0


def test_blocks_end_by_entries_too(spark, docs, monkeypatch):
    def scores():
        return {r.doc_id: (r.n_tokens, r.n_known, round(r.base_score, 6), round(r.score, 6))
                for r in subword_lm.score_documents(docs, F.col("doc_id") % 2 == 0).collect()}

    want = scores()
    monkeypatch.setattr(subword_lm, "BLOCK_ENTRIES", 1)
    assert scores() == want


def test_text_probability_word_by_word():
    share, end = np.array([0.2, 0.05, 1e-9]), 0.1
    want, seen = np.log(end), []
    for word in (1, 0, 1, 2, 1, 0):
        weight = subword_lm.CORPUS_WEIGHT
        want += np.log((1 - end) * (weight * share[word] + seen.count(word)) / (weight + len(seen)))
        seen.append(word)
    assert np.isclose(subword_lm.text_logp(np.log(share), np.array([2, 3, 1]), end), want)
    assert np.isclose(subword_lm.text_logp(np.array([]), np.array([], np.int32), end), np.log(end))


def test_known_words_are_likelier_than_new_ones(spark):
    texts = [(i, " ".join(words(i % 7, 30))) for i in range(60)] + [(99, " ".join(w[::-1] for w in words(1, 30)))]
    table = spark.createDataFrame(texts, "doc_id long, text string")
    score = {r.doc_id: r.score for r in subword_lm.score_documents(table, F.col("doc_id") < 50).collect()}
    assert score[57] > score[99] + 30


def test_base_score_of_word_counts(docs, nothing):
    train = F.col("doc_id") % 3 != 1
    tokens = {r.doc_id: [w.encode().lower() for w in re.findall(r"[^ \t-\r]+", r.text or "")] + [None]
              for r in docs.select("doc_id", "text").collect()}
    counts = Counter(t for r in docs.select("doc_id").collect() if r.doc_id % 3 != 1 for t in tokens[r.doc_id])
    n = sum(counts.values())
    for r in subword_lm.score_documents(docs, train).collect():
        own = tokens[r.doc_id]
        want = sum(np.log10((counts[t] + 0.5) / (n + 0.5 * (len(counts) + 1))) for t in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[t] > 0 for t in own), n)
        assert np.isclose(r.base_score, want) and r.score < 0
    assert subword_lm.score_documents(nothing, train).count() == 0


def test_maximal_segments_by_definition():
    rng = np.random.default_rng(3)
    for _ in range(50):
        scores = rng.normal(-0.3, 1, 14)

        def split(a, b):  # the best segment, then the same left and right of it
            best = max(((scores[i:j].sum(), -i, j) for i in range(a, b) for j in range(i + 1, b + 1)), default=(0, 0, 0))
            return [] if best[0] <= 0 else split(a, -best[1]) + [(-best[1], best[2])] + split(best[2], b)
        assert [(a, b) for a, b, _ in toxic_passages.maximal_segments(scores)] == split(0, 14)


def test_toxic_words_are_learned_and_found(spark, docs, nothing):
    rows = [(i, " ".join([*words(i, 60), *(["vilified"] if i % 4 == 0 else []), *words(i + 5000, 30)])) for i in range(600)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    labels = table.where("doc_id < 400").select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    model = toxic_passages.fit(table, labels)
    # Clean made-up words may share a piece with the toxic one, so accuracy is what counts.
    unseen = toxic_passages.score_toxicity(table, model).where("doc_id >= 400").collect()
    assert np.mean([(r.score >= 0.5) == (r.doc_id % 4 == 0) for r in unseen]) >= 0.97
    assert toxic_passages.score_toxicity(docs, model).where("score BETWEEN 0 AND 1").count() == docs.count()
    assert toxic_passages.fit(table, labels.where("false")).probability(np.zeros(1))[0] < 0.01
    assert toxic_passages.score_toxicity(nothing, model).count() == 0


def test_quality_without_labels_finds_junk(spark, docs, nothing):
    def spoil(i, own):
        return [own, [w + "%%%" for w in own], [w.upper() + "!!" for w in own], [own[0]] * 60][i % 4 if i % 3 == 0 else 0]
    rows = [(i, " ".join(spoil(i, words(i, 60)))) for i in range(800)]
    found = weak_quality.score_quality(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    right = [r.keep == (r.doc_id % 3 != 0 or r.doc_id % 4 == 0) for r in found]
    assert np.mean(right) > 0.98
    assert weak_quality.score_quality(docs).count() == docs.count()
    assert weak_quality.score_quality(nothing).count() == 0


def test_quality_learns_from_distinct_texts_and_counts_every_vote(spark, monkeypatch):
    seen = {}
    posteriors, train = weak_quality.vote_posteriors, weak_quality._train
    monkeypatch.setattr(weak_quality, "vote_posteriors", lambda p, n: seen.update(votes=n.sum()) or posteriors(p, n))
    monkeypatch.setattr(weak_quality, "_train", lambda rows, good: seen.update(rows=rows) or train(rows, good))
    texts = [" ".join(words(max(0, i - 300), 30)) for i in range(400)]  # the first 301 are equal
    weak_quality.fit(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4), 120)
    assert seen["votes"] == 400
    assert len(seen["rows"]) == len({bytes(r["at"]) + bytes(r["weight"]) for r in seen["rows"]}) == 100


def test_nearest_vectors_match_brute_force(spark):
    rng = np.random.default_rng(0)
    vectors = rng.standard_normal((1500, 12)).round(2) * rng.uniform(0.5, 2, (1500, 1))
    vectors[5:9] = vectors[5]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5001, []), (5002, [0.0] * 12), (5003, [float("nan")] * 12), (5004, [None] * 12), (5005, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = {}
    for r in projected_search.nearest(table, F.col("vec_id") % 50 == 5, k=10).collect():
        found.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    assert sorted(found) == list(range(5, 1500, 50))
    hits = 0
    for q, ranked in found.items():
        scores = (vectors * vectors[q]).sum(axis=1)
        want = [i for i in np.lexsort((np.arange(1500), -scores)) if i != q][:10]
        hits += len(set(want) & {v for v, _ in ranked.values()})
        assert all(np.isclose(s, scores[v]) for v, s in ranked.values())
    assert hits >= 0.9 * 10 * len(found)
    assert projected_search.nearest(table.where("vec_id >= 5000 AND vec_id < 5005"), F.lit(True)).count() == 0


def test_pipeline_keeps_columns_and_runs_on_odd_rows(spark, docs):
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, "")
        assert kept.columns == docs.columns
    rows = corpus_pipeline.STAGES[-1][1](spark, kept, "").collect()
    assert rows and {r.doc_id for r in rows} <= set(range(len(odd_texts())))
    assert os.path.isdir(os.environ["TOKENIZER_DIR"])
