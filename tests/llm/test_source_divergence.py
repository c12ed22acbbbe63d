"""The source audit against a plain computation, on made-up texts."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tillflow.llm import source_divergence

SCHEMA = "doc_id long, text string, lang string, source string, n long, term string, row int"


def plain_audit(rows, least, top):
    terms, held, groups = defaultdict(Counter), defaultdict(Counter), set()
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        groups.add((lang, source))
        found = [re.sub("[A-Z]", lambda m: m[0].lower(), t)
                 for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        terms[lang, source].update(found)
        held[lang].update(set(found))
    result = set()
    for lang in {g[0] for g in groups}:
        kept = [t for t, n in held[lang].items() if n >= least]
        sources = sorted(s for g, s in groups if g == lang)

        def shares(counts, kept=kept):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 5) // (total + 5 * len(kept)) for t in kept}
        p = {s: shares(terms[lang, s]) for s in sources}
        q = shares(sum((terms[lang, s] for s in sources), Counter()))
        for s in sources:
            pairs = sorted((-sum(abs(p[s][t] - p[o][t]) for t in kept), o.encode(), o) for o in sources if o != s)
            above = sorted((q[t] - p[s][t], t.encode(), t) for t in kept if terms[lang, s][t] and p[s][t] > q[t])[:top]
            for part, ranked in (("pair", pairs), ("term", above)):
                result |= {(lang, s, part, item, -v, i) for i, (v, _, item) in enumerate(ranked, 1)}
    return result


def texts(n):
    rng = np.random.default_rng(7)
    stems = ["Haus", "über", "cat", "CAT", "dog", "漢字", "x y", "été", "a1b", "don't", "Zug", "und"]
    signs = ["", ",", ".", "!?", '"', "--", "3"]
    for i in range(n):
        own = stems[: 4 + i % 9]
        yield (" ".join(rng.choice(signs) + rng.choice(own) + rng.choice(signs) for _ in range(rng.integers(0, 12))),
               [None, "", "en", "de"][i % 4], [None, "s1", "s2", "", "S1"][i * i % 5])


@pytest.mark.parametrize("least", [1, 30])
def test_audit_matches_a_plain_computation(spark, least):
    rows = [*texts(900), (None, "en", "s1"), ("\t\n ", "fr", "only"), ("12 !", "fr", "signs"), ("word " * 30_000, "en", "long")]
    rows += rows[:40]
    table = spark.createDataFrame([(i // 2, *r, 1, "a", 2) for i, r in enumerate(rows)], SCHEMA).repartition(5)
    found = source_divergence.audit_sources(table, least, 7).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == plain_audit(rows, least, 7)


def test_rare_spellings_of_a_term_add_up(spark):
    # No single chunk is in 30 documents, and two spellings in one document count once.
    rows = [(f"{'.' * (i % 9)}term {'!' * (i % 5)}term {'?' * (i % 7)}few" if i < 29 else f"{'-' * (i % 9)}term", "en", "a")
            for i in range(31)]
    table = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, text string, lang string, source string")
    kept = source_divergence.count_terms(table, 30).collect()
    assert [(r.term, r.n) for r in kept] == [("term", 60)]


def test_empty_table(spark):
    assert source_divergence.audit_sources(spark.createDataFrame([], SCHEMA)).count() == 0
