"""Vector operators against brute force on small made-up vectors, odd ones included."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cumulus.llm import cover_tree, curves
from cumulus.sources.tables import stage


@pytest.fixture(scope="module")
def vectors(spark):
    draw = np.random.default_rng(4)
    x = draw.normal(size=(600, 16))
    x[300:500] = x[:200] + draw.normal(size=(200, 16)) * draw.uniform(0, 0.6, (200, 1))
    x[500:540] = x[0]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    rows += [(700, None), (701, [0.0] * 16), (702, [float("nan")] * 16), (703, [None] * 16), (704, [1.0])]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>"), x


def test_links_match_all_pairs(vectors):
    table, x = vectors
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    near = unit @ unit.T >= 0.9
    label = np.arange(len(x))
    for _ in range(len(x)):
        label = np.where(near, label[None, :], len(x)).min(1)
    found = {r.vec_id: (r.n_links, r.component_id) for r in cover_tree.near_duplicates(table).collect()}
    assert found == {i: (int(near[i].sum()) - 1, int(label[i])) for i in range(len(x))} | {i: (0, i) for i in range(700, 705)}


def test_vectors_of_every_length_are_compared(spark):
    draw = np.random.default_rng(6)
    x, y = draw.normal(size=(40, 8)), draw.normal(size=(6, 5))
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(100 + i, v.tolist()) for i, v in enumerate(y)]
    rows += [(200 + i, (2 * v).tolist()) for i, v in enumerate(y)] + [(100, None), (None, [1.0])]
    found = cover_tree.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert len(found) == len(rows)
    assert {(r.vec_id, r.n_links, r.component_id, r.kept) for r in found if r.vec_id and r.vec_id >= 200} == {(200 + i, 1, 100 + i, False) for i in range(6)}
    assert sorted(r.n_links for r in found if r.vec_id == 100) == [0, 1]


def test_blocks_are_paired_without_copies_on_disk(spark):
    rows = [(i, [float(i), 0.0], 0.3) for i in range(5)]  # made-up centres, each near itself and the next alone
    blocks = stage(spark.createDataFrame(rows, "block long, centre array<double>, reach double"), "blocks")
    pairs = cover_tree.near_blocks(blocks)
    assert sorted((r.one_block, r.two_block) for r in pairs.collect()) == [(i, j) for i in range(5) for j in (i, i + 1) if j < 5]
    assert "Exchange" not in pairs._jdf.queryExecution().executedPlan().toString()


def test_nearest_match_a_full_sort(vectors):
    table, x = vectors
    found = {}
    for r in curves.nearest(table, "vec_id % 20 = 0").collect():
        found.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    assert sorted(found) == list(range(0, 600, 20))
    for q, own in found.items():
        scores = x @ x[q]
        scores[q] = -np.inf
        assert np.allclose([s for _, _, s in sorted(own)], np.sort(scores)[::-1][:20])


def test_copies_of_one_vector_are_searched_once(spark, monkeypatch):
    draw = np.random.default_rng(5)
    x = draw.integers(-3, 4, (900, 8)).astype(float)  # made-up whole numbers, so that many scores tie
    x[100:400] = x[0]
    x[np.abs(x).sum(1) == 0] = 1
    monkeypatch.setattr(curves, "BLOCK_VECTORS", 16)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    once = curves._distinct(table.withColumn("key", F.xxhash64("embedding")), "vec_id % 20 = 0").collect()
    assert len(once) == len(np.unique(x, axis=0)) and max(len(r.copies) for r in once) == curves.FOUND
    found = {}
    for r in curves.nearest(table, "vec_id % 20 = 0").collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id))
    expected = {q: sorted((i for i in range(900) if i != q), key=lambda i: (-(x[i] @ x[q]), i))[:20] for q in range(0, 900, 20)}
    assert {q: [i for _, i in sorted(own)] for q, own in found.items()} == expected


def test_ranges_of_one_key_share_its_vectors():
    dealt = curves.deal(np.array([3, 5, 5, 5, 9]), np.full(3000, 5), np.arange(3000))
    assert sorted(np.unique(dealt)) == [2, 3, 4] and np.bincount(dealt).max() < 1200


@pytest.mark.parametrize("spread", [0.05, 0.3, 5.0])
def test_tree_traversal_finds_every_similar_pair_once(spread):
    draw = np.random.default_rng(4)
    made_up = draw.normal(size=(8, 16))[draw.integers(0, 8, 1500)] + spread * draw.normal(size=(1500, 16))
    made_up /= np.linalg.norm(made_up, axis=1, keepdims=True)
    sides = []
    for part in (made_up[:400], made_up[400:]):
        order, tree = cover_tree.grow(part)
        sides += [part[order], tree.astype(float)]
    found = np.zeros((400, 1100), int)
    for a, b in cover_tree.traverse(*sides, 0.9):
        np.add.at(found, (a, b), 1)
    assert (found == (sides[0] @ sides[2].T >= 0.9)).all()
