"""Neighbours on the globe against all distances, at the poles and the date line too."""

from __future__ import annotations

import math
import random

import pytest

from cumulus.operators import sphere


def km(a, b):
    (p, q), (r, s) = [[math.radians(x) for x in point] for point in (a, b)]
    half = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
    return 2 * 6371.0 * math.asin(min(1, math.sqrt(half)))


@pytest.mark.parametrize("radius", [0, 50, 800, 12_000, 30_000])
def test_pairs_match_all_distances(spark, radius):
    draw = random.Random(4)
    points = [(90, 0), (90, 77), (-90, 5), (0, 180), (0, -180), (89.9, -170), (10, 179.9), (10, -179.9), (45, 45), (45, 45)]
    points += [(math.degrees(math.asin(draw.uniform(-1, 1))), draw.uniform(-180, 180)) for _ in range(150)]
    points += [(88 + draw.random() * 2, draw.uniform(-180, 180)) for _ in range(30)]
    rows = [(i, float(a), float(b)) for i, (a, b) in enumerate(points)] + [(900, None, 1.0), (901, 1.0, None)]
    table = spark.createDataFrame(rows, "id long, lat double, lon double")
    found = {(r.id, r.other): r.distance_km for r in sphere.within(table, table.toDF("other", "other_lat", "other_lon"), radius).collect()}
    expected = {(i, j): km(a, b) for i, a in enumerate(points) for j, b in enumerate(points)}
    # Distances within rounding of the radius may fall on either side.
    assert {k for k, d in expected.items() if d < radius - 1e-6 or (d == 0 and k[0] == k[1])} <= set(found)
    assert all(expected[k] <= radius + 1e-6 and abs(found[k] - expected[k]) < 1e-3 for k in found)


def test_plan_has_no_cross_join(spark):
    table = spark.range(10).selectExpr("id", "double(id) lat", "double(id) lon")
    plan = sphere.within(table, table.toDF("other", "other_lat", "other_lon"), 100)._jdf.queryExecution().executedPlan().toString()
    assert "Cartesian" not in plan and "NestedLoop" not in plan


@pytest.mark.parametrize("radius", [0, 500, 12_000, 30_000])
def test_neighbourhoods_hold_all_near_points_and_no_pairs(spark, radius):
    draw = random.Random(5)
    points = [(90, 0), (-90, 5), (0, 180), (0, -180), (45, 45), (45, 45)]
    points += [(math.degrees(math.asin(draw.uniform(-1, 1))), draw.uniform(-180, 180)) for _ in range(100)]
    points += [(50 + draw.random(), 10 + draw.random()) for _ in range(200)]  # made-up towns close together
    table = spark.createDataFrame([(i, float(a), float(b)) for i, (a, b) in enumerate(points)] + [(900, None, 1.0)], "id long, lat double, lon double")
    cubes, home = {}, {}
    sent = sphere.neighbourhoods(table, radius).collect()
    for r in sent:
        cubes.setdefault((r.x, r.y, r.z), set()).add(r.id)
        if r.home:
            assert r.id not in home
            home[r.id] = (r.x, r.y, r.z)
    assert sorted(home) == list(range(len(points))) and len(sent) <= 27 * len(points)
    for i, a in enumerate(points):
        assert {j for j, b in enumerate(points) if km(a, b) < radius - 1e-6} <= cubes[home[i]]
