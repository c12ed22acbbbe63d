"""Language identification on made-up languages, judged on texts it has not learned from."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tillflow.llm import language_net

SYLLABLES = {"aa": ["the", "ing", "wh", "ou", "ly", "er"], "bb": ["sch", "ung", "ei", "ö", "er", "ge"],
             "cc": ["eau", "é", "que", "ou", "re", "ç"]}


def sentence(lang, seed, words=60):
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(SYLLABLES[lang], rng.integers(1, 4))) for _ in range(words))


def test_unseen_texts_and_odd_rows(spark):
    langs = list(SYLLABLES)
    rows = [(i, sentence(langs[i % 3], i, 1 + i % 80), langs[i % 3]) for i in range(900)]
    odd = [(1000, None, "aa"), (1001, "", "aa"), (1002, "12 -- 3 !", "bb"), (1003, sentence("bb", 1, 60_000).upper(), None),
           (1004, "漢字", None), (0, rows[0][1], "aa")]
    table = spark.createDataFrame([(*r, "x", 0.5, 1) for r in rows + odd],
                                  "doc_id long, text string, lang string, lang_pred string, score double, n int")
    net = language_net.fit(table.where("doc_id < 600 OR doc_id >= 1000"))
    assert net.names == langs
    found = language_net.identify(table.drop("lang"), net).collect()
    assert len(found) == len(rows + odd) and all(0 <= r.score <= 1 for r in found)
    unseen = [r for r in found if 600 <= r.doc_id < 900 and r.doc_id % 80 > 5]
    assert np.mean([r.lang_pred == langs[r.doc_id % 3] for r in unseen]) > 0.97
    by_id = {r.doc_id: r for r in found}
    assert [by_id[i].lang_pred for i in (1000, 1001, 1002)] == ["und"] * 3
    assert by_id[1003].lang_pred == "bb" and by_id[1004].lang_pred in langs
    assert language_net.identify(table.where("false"), net).count() == 0


def test_nothing_or_one_language_to_learn(spark):
    table = spark.createDataFrame([(1, "word", "aa"), (2, None, None)], "doc_id long, text string, lang string")
    none = language_net.fit(table.where("lang IS NULL"))
    assert [r.lang_pred for r in language_net.identify(table, none).collect()] == ["und"] * 2
    assert language_net.identify(table.where(F.col("doc_id") == 1), language_net.fit(table)).first().lang_pred == "aa"


def test_responses_equal_a_plain_convolution():
    net = language_net.LanguageNet.untrained(["aa", "bb"])
    window = language_net.windows_of("Zug über Nacht")
    for table, found in zip(net.filters, net.responses(window), strict=True):
        width = len(table)
        for place in (0, 5, language_net.WINDOW - width):
            assert np.allclose(found[0, place], sum(table[j, window[0, place + j]] for j in range(width)), atol=1e-5)
