"""Random shards: exact sizes, gapless slots, and counts that follow the right law."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cumulus.llm import sharding


@pytest.mark.parametrize(("good", "total", "drawn"), [(3, 10, 4), (1, 2, 1), (40, 100, 30), (900, 1000, 500), (5, 5000, 2500)])
def test_draws_follow_the_hypergeometric_law(spark, good, total, drawn):
    n = 20_000
    column = [F.lit(x).cast("bigint") for x in (good, total, drawn)]
    found = spark.range(n).select(sharding.hypergeometric(*column, F.col("id")).alias("k")).groupBy("k").count().collect()
    counts = {r["k"]: r["count"] for r in found}
    odds = lambda k: math.comb(good, k) * math.comb(total - good, drawn - k) / math.comb(total, drawn)
    possible = range(max(0, drawn + good - total), min(good, drawn) + 1)
    assert set(counts) <= set(possible)
    usual = [k for k in possible if odds(k) * n >= 10]
    chi = sum((counts.get(k, 0) - n * odds(k)) ** 2 / (n * odds(k)) for k in usual)
    assert chi < len(usual) + 5 * math.sqrt(2 * len(usual))


def test_large_draws_have_the_right_mean_and_spread(spark):
    good, total, drawn = 10**10, 8 * 10**10, 10**9
    column = [F.lit(x).cast("bigint") for x in (good, total, drawn)]
    row = spark.range(4000).select(sharding.hypergeometric(*column, F.col("id")).alias("k")).agg(F.avg("k"), F.stddev("k")).first()
    spread = math.sqrt(drawn / 8 * 7 / 8 * (1 - drawn / total))
    assert abs(row[0] - drawn / 8) < 5 * spread / math.sqrt(4000)
    assert abs(row[1] / spread - 1) < 0.06


def test_matrix_adds_up_over_many_blocks(spark):
    draw = np.random.default_rng(3)
    sizes = [int(x) for x in draw.integers(0, 50, 1200)]
    table = spark.createDataFrame(list(enumerate(sizes)), "part int, size long")
    lines = {r.part: r.sends for r in sharding.communication_matrix(table, sum(sizes), 7).collect()}
    assert [sum(lines[k]) for k in range(1200)] == sizes
    columns = np.array(list(lines.values())).sum(0)
    assert columns.sum() == sum(sizes) and columns.max() - columns.min() <= 1


@pytest.mark.parametrize("rows", [0, 1, 5, 1003])
def test_shards_are_even_and_keep_every_row(spark, rows):
    # Made-up rows: a third are copies without an id, and one column clashes with the result's.
    table = spark.range(rows).select(F.when(F.col("id") % 3 != 0, F.col("id")).alias("doc_id"), F.when(F.col("id") % 3 != 0, F.col("id").cast("string")).alias("text"), F.lit("old").alias("slot"))
    found = sharding.deal(table.repartition(5), 4)
    assert found.columns == ["doc_id", "text", "shard", "slot"]
    got = found.collect()
    assert sorted((r.doc_id or -1, r.text or "") for r in got) == sorted((r.doc_id or -1, r.text or "") for r in table.collect())
    slots = {s: sorted(r.slot for r in got if r.shard == s) for s in range(4)}
    assert all(own == list(range(len(own))) for own in slots.values())
    sizes = [len(own) for own in slots.values()]
    assert max(sizes) - min(sizes) <= 1


def test_new_places_do_not_follow_the_old_ones(spark):
    found = sharding.deal(spark.range(8000).repartition(3), 4).toPandas().sort_values("id")
    assert abs(np.corrcoef(found["id"], found["slot"])[0, 1]) < 0.05
    assert abs(np.corrcoef(found["slot"].to_numpy()[1:], found["slot"].to_numpy()[:-1])[0, 1]) < 0.05
    first_half = found["shard"].to_numpy()[:4000]
    assert (abs(np.bincount(first_half) - 1000) < 130).all()


def test_written_shards_read_back_in_order(spark, scratch):
    dealt = sharding.deal(spark.range(500), 4)
    sharding.write(dealt, scratch, 6)
    back = spark.read.parquet(scratch)
    assert {(r.id, r.shard, r.slot) for r in back.collect()} == {(r.id, r.shard, r.slot) for r in dealt.collect()}
