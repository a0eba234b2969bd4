"""Hard negatives against a full comparison of small vectors made up for the test."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tunestar.llm import negatives

SCHEMA = "vec_id long, embedding array<float>, label int, id string, vector string, means int"  # with names that clash


def wanted(rows, every=5):
    own = {}
    for i, v, label, *_ in rows:
        if i is not None and v is not None and label is not None and all(x is not None and math.isfinite(x) for x in v):
            own[i] = ([math.floor(256 * float(np.float32(x))) for x in v], label)

    def ranked(a, others):
        scored = [(sum(x * y for x, y in zip(own[a][0], own[b][0])), b) for b in others if b != a]
        return sorted(scored, key=lambda s: (-s[0], s[1]))
    out = []
    for a in own:
        if a % every == 0:
            rest = ranked(a, [b for b in own if own[b][1] != own[a][1]])
            for score, p in ranked(a, [b for b in own if own[b][1] == own[a][1]])[:5]:
                out += [(a, p, k, n, score, s) for k, (s, n) in enumerate([r for r in rest if 50 * score <= 100 * r[0] <= 95 * score][:3], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(7)
    centres = [[rng.gauss(0, 1) for _ in range(20)] for _ in range(6)]
    some = [(i, [c + rng.gauss(0, 0.4) for c in centres[i % 6]], rng.choice([i % 6, i % 6, 1]), "clash", "x", 1) for i in range(400)]
    common = [(400 + i, centres[0], i % 2, None, None, None) for i in range(60)]  # equal vectors: ties
    odd = [None, [], [1.0], [1.0, None], [float("nan")], [float("inf")], [0.0] * 20, [1.0] * 25]
    return some + common + [(500 + i, v, 1, None, None, None) for i, v in enumerate(odd)] + [
        (None, [1.0], 1, None, None, None), (510, [1.0] * 20, None, None, None, None), some[5], some[6]]


@pytest.mark.parametrize("anchors,per_task", [(4096, 16384), (20, 100)])
def test_equals_a_full_comparison(spark, rows, monkeypatch, anchors, per_task):
    monkeypatch.setattr(negatives, "ANCHORS", anchors)
    monkeypatch.setattr(negatives, "ROWS", per_task)
    found = negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 5 == 0)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert sorted(map(tuple, found.collect())) == wanted(rows)


def test_bounds_rule_out_only_rows_that_cannot_win():
    """Vectors whose segments differ in their means: most rows go before exact scoring."""
    rng = np.random.default_rng(2)
    import pandas as pd
    x = np.repeat(rng.integers(-200, 200, (3000, 16)), 4, 1).astype(float) + rng.integers(-3, 3, (3000, 64))
    parts = x.reshape(len(x), 16, 4)
    packed = pd.DataFrame({"id": range(len(x)), "vector": [v.tobytes() for v in x.astype("<f4")],
                           "means": [v.tobytes() for v in parts.mean(2).astype("<f4")], "deviations": [v.tobytes() for v in parts.std(2).astype("<f4")]})
    rows, few = negatives.Vectors(packed), negatives.Vectors(packed[:10])
    free = np.full(10, np.inf)
    q, r, score = negatives.best_rows(few, rows, np.arange(10), -free, free, np.ones((10, len(x)), bool), 5)
    exact = x[:10] @ x.T
    assert (np.sort(exact, 1)[:, :-6:-1] == score.reshape(10, 5)).all() and (exact[q, r] == score).all()
    m, d = few.summary(16)
    rm, rd = rows.summary(16)
    assert (m @ rm.T + d @ rd.T >= exact - 1).all() and (m @ rm.T - d @ rd.T <= exact + 1).all()


def test_empty_table(spark):
    assert negatives.hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 5 == 0).collect() == []
