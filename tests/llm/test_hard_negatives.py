"""Hard negatives against brute force, with ties, odd rows and small blocks."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tillflow.llm import hard_negatives


def plain_search(rows, anchors):
    found = set()
    for a in anchors:
        ranked = sorted((-int(rows[a][1] @ v), i, label) for i, (label, v) in rows.items() if i != a)
        same = [(i, -s) for s, i, label in ranked if label == rows[a][0]][:5]
        for p, ps in same:
            hard = [(i, -s) for s, i, label in ranked if label != rows[a][0] and 80 * ps <= -100 * s <= 100 * ps][:5]
            found |= {(a, p, n, i, ps, s) for n, (i, s) in enumerate(hard, 1)}
    return found


def test_negatives_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "LEAST_ROWS", 300)
    monkeypatch.setattr(hard_negatives, "ANCHORS", 40)
    rng = np.random.default_rng(2)
    labels = rng.integers(0, 6, 1500)
    vectors = (rng.normal(0, 0.3, (6, 20))[labels] * 0.5 + rng.normal(0, 0.15, (1500, 20))).round(3)
    vectors[100:180] = vectors[100]              # ties over several labels
    rows = [(i, v.tolist(), int(labels[i])) for i, v in enumerate(vectors)]
    odd = [(2000, None, 1), (2020, [0.1] * 20, None), (2040, [None] * 20, 1), (2060, [float("inf")] * 20, 1),
           (2080, [0.1], 1), (2100, [0.0] * 20, 1), (2120, [1e9] * 20, 1), (2140, [], 1), rows[3], rows[20]]
    table = spark.createDataFrame([(*r, 1, "x") for r in rows + odd],
                                  "vec_id long, embedding array<double>, label int, block int, vector string").repartition(4)
    whole = {i: (label, np.floor(256 * np.array(v)).astype(int)) for i, v, label in rows}
    whole[2100] = (1, np.zeros(20, int))
    found = hard_negatives.hard_negatives(table, F.col("vec_id") % 20 == 0).collect()
    want = plain_search(whole, [i for i in whole if i % 20 == 0])
    assert len(found) == len(set(found)) > 300 and {tuple(r) for r in found} == want
    assert hard_negatives.hard_negatives(table.where("false"), F.lit(True)).count() == 0


def test_scans_drop_candidates_early():
    rng = np.random.default_rng(1)
    vectors = rng.integers(-50, 50, (5000, 32)) * (np.arange(32) < 8) + rng.integers(-2, 3, (5000, 32))
    seen = []

    def rule(least, most):
        seen.append(len(least))
        return hard_negatives.best_of(5)(least, most)
    at, score = hard_negatives.Columns(vectors).scan(vectors[7].astype(float), np.arange(5000), rule)
    exact = vectors @ vectors[7]
    assert set(np.argsort(-exact)[:5]) <= set(at) and np.array_equal(exact[at], score)
    assert seen[0] == 5000 and seen[1] < 500
