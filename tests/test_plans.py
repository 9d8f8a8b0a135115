"""Plan shape: pruning reaches the scan, hot keys aggregate map-side, ordered work splits by day."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from cumulus import jobs
from cumulus.operators.sequence import with_next, with_prev, with_trailing_stats
from cumulus.plans import analytics, gold, silver
from cumulus.schemas import HISTORY, SILVER
from cumulus.sources.tables import Warehouse


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_history_range_prunes_partitions_and_columns(spark, sf001, scratch):
    wh = Warehouse(spark, scratch)
    silver.load_silver(wh, jobs.weather_raw(spark, sf001))
    gold.load_history(wh, wh.read(SILVER))
    read = analytics.temperature_history_range(wh.read(HISTORY), [3300001], dt.date(2025, 4, 1), dt.date(2025, 4, 7))
    text = plan_text(read)
    assert "PartitionFilters: [isnotnull(observation_date" in text
    assert "EqualTo(city_id,3300001)" in text
    assert "ingestion_id" not in text


def test_latest_per_city_aggregates_before_the_shuffle(spark, sf001):
    text = plan_text(gold.latest_rows(silver.silver_rows(jobs.weather_raw(spark, sf001))))
    assert "partial_max_by" in text


def test_dedup_limits_rows_before_the_shuffle(spark, sf001):
    text = plan_text(silver.silver_rows(jobs.weather_raw(spark, sf001)))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_payload_is_parsed_once(spark, sf001):
    text = plan_text(silver.silver_rows(jobs.weather_raw(spark, sf001)))
    assert text.count("from_json") == 1


def test_models_do_not_parse_payloads_for_each_step(spark, sf001):
    for job in (jobs.city_climate_clusters, jobs.temperature_forecast_next_hour):
        assert "from_json" not in plan_text(job(spark, sf001))


def test_neighbours_match_a_sorted_walk(spark):
    # Made-up series: several entities over several days, one hot entity.
    rng = random.Random(3)
    rows = []
    for entity, n in ((1, 400), (2, 30), (3, 1), (None, 5)):
        stamps = sorted(rng.sample(range(0, 10 * 86400), n))
        rows += [(entity, dt.datetime(2025, 1, 1) + dt.timedelta(seconds=s), f"v{s % 7}") for s in stamps]
    df = spark.createDataFrame(rows, "e int, ts timestamp, v string").repartition(5)
    nxt = {(r.e, r.ts): (r.next_ts, r.next_v) for r in with_next(df, "e", "ts", ["v"]).collect()}
    prv = {(r.e, r.ts): (r.prev_ts, r.prev_v) for r in with_prev(df, "e", "ts", ["v"]).collect()}
    by_entity = {}
    for e, ts, v in rows:
        by_entity.setdefault(e, []).append((ts, v))
    for e, series in by_entity.items():
        series.sort()
        for i, (ts, _) in enumerate(series):
            after = series[i + 1] if i + 1 < len(series) else (None, None)
            before = series[i - 1] if i > 0 else (None, None)
            assert nxt[(e, ts)] == after
            assert prv[(e, ts)] == before


def test_trailing_stats_match_a_walk_over_the_rows(spark):
    start = dt.datetime(2025, 3, 1)
    hours = [0, 0.5, 23.9, 24, 24.5, 47, 48, 48, 72.5, 200]  # made-up times: whole spans apart, repeated and far apart
    rows = [(c, start + dt.timedelta(hours=h), float(i * 7 % 5 - c)) for c in (1, 2) for i, h in enumerate(hours)]
    found = with_trailing_stats(spark.createDataFrame(rows, "city int, at timestamp, v float"), "city", "at", "v", span_days=1)
    expected = []
    for c, at, v in rows:
        own = [w for d, t, w in rows if d == c and at - dt.timedelta(days=1) < t <= at]
        expected.append((c, v, len(own), sum(own), min(own), max(own)))
    assert sorted((r.city, r.v, r["_count"], r["_sum"], r["_min"], r["_max"]) for r in found.collect()) == sorted(expected)


def test_trailing_windows_are_running_totals(spark, sf001):
    # A frame that also moves its start is worked out anew for each row.
    plan = plan_text(jobs.rolling_24h_temperature(spark, sf001))
    assert "RangeFrame, unboundedpreceding" in plan and "RangeFrame, -" not in plan


def test_silver_ignores_input_order_and_partitioning(spark, sf001):
    raw = jobs.weather_raw(spark, sf001)
    a = silver.silver_rows(raw.repartition(3)).select("ingestion_id")
    b = silver.silver_rows(raw.orderBy(F.rand(7)).repartition(11)).select("ingestion_id")
    assert sorted(r[0] for r in a.collect()) == sorted(r[0] for r in b.collect())


def test_per_city_work_is_split_by_day(spark, sf001):
    for job in (jobs.rolling_24h_temperature, jobs.observation_gaps, jobs.weather_transitions):
        assert "_bucket" in plan_text(job(spark, sf001))


def test_small_summary_sides_are_broadcast(spark, sf001):
    assert "BroadcastHashJoin" in plan_text(jobs.temperature_anomalies(spark, sf001))
    assert "BroadcastHashJoin" in plan_text(jobs.coordinate_mismatch(spark, sf001))


def test_summary_side_over_the_bound_is_not_broadcast(spark):
    from cumulus.operators.keys import broadcast_if_small

    big = spark.range(1000).withColumnRenamed("id", "k")
    small = spark.range(10).withColumnRenamed("id", "k")
    assert "ResolvedHint" in broadcast_if_small(small)._jdf.queryExecution().analyzed().toString()
    over = broadcast_if_small(small, max_rows=5)
    assert "ResolvedHint" not in over._jdf.queryExecution().analyzed().toString()
    assert big.join(over, "k").count() == 10
