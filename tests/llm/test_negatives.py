"""Hard negatives against a walk over all scores, on small made-up vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest

from cumulus.llm import negatives

SCHEMA = "vec_id long, embedding array<double>, label int, score string"


def expected(rows, is_anchor):
    """Every anchor's negatives by plain loops over whole rows."""
    own = {}
    for vec_id, vector, label, _ in rows:
        if label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            own.setdefault(vec_id, ([math.floor(256 * x) for x in vector], label))
    score = lambda a, b: sum(x * y for x, y in zip(own[a][0], own[b][0], strict=False))
    out = set()
    for a in filter(is_anchor, own):
        ranked = sorted((-score(a, b), b) for b in own if b != a)
        for p, positive in [(-s, b) for s, b in ranked if own[b][1] == own[a][1]][:5]:
            near = [(-s, b) for s, b in ranked if own[b][1] != own[a][1] and 80 * p <= -100 * s <= 100 * p][:5]
            out |= {(a, positive, k + 1, b, p, s) for k, (s, b) in enumerate(near)}
    return out


def mined(spark, rows):
    return {tuple(r) for r in negatives.mine(spark.createDataFrame(rows, SCHEMA), "vec_id % 10 = 0").collect()}


def test_negatives_match_all_scores(spark, monkeypatch):
    monkeypatch.setattr(negatives, "ANCHORS", 8)
    monkeypatch.setattr(negatives, "CANDIDATES", 64)
    draw = np.random.default_rng(2)
    x = draw.normal(size=(500, 20)) + 0.8
    x[100:300] = x[100]  # a hot vector, whose scores all tie
    labels = np.where(draw.random(500) < 0.4, 1, draw.integers(0, 6, 500))
    rows = [(i, v.tolist(), int(k), "kept") for i, (v, k) in enumerate(zip(x, labels, strict=True))]
    rows += [(600, None, 1, ""), (610, [float("nan")] * 20, 1, ""), (620, [None] * 20, 1, ""), (630, [1.0] * 20, None, ""), (640, [], 2, ""), (650, [2.0] * 7, 1, ""), (660, [0.0] * 20, 1, ""), (670, [float("inf")], 1, ""), (680, [-1.0] * 20, 99, "")]
    rows.append(rows[0])
    found = mined(spark, rows)
    assert found == expected(rows, lambda i: i % 10 == 0) and len(found) > 500


def test_empty_table_and_anchors_without_positives(spark):
    assert mined(spark, []) == set()
    assert mined(spark, [(0, [1.0], 1, ""), (1, [1.0], 2, "")]) == set()


@pytest.mark.parametrize("shape", [(1, 1, 1), (17, 33, 50), (64, 64, 64), (100, 3, 90), (40, 129, 65)])
@pytest.mark.parametrize("size", [100, 2**27, 2**45])
def test_product_is_exact_up_to_64_bits(shape, size):
    draw = np.random.default_rng(1)
    a = draw.integers(-size, size, shape[:2])
    b = draw.integers(-9, 9, shape[1:]) if size > 2**30 else draw.integers(-size, size, shape[1:])
    assert (negatives.product(a, b) == a @ b).all()
