"""Audits, recorded-answer ingestion, approximations and models, checked by brute force."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import Counter, defaultdict

import duckdb
from pyspark.sql import functions as F

from cumulus import jobs
from cumulus.functions import jsontext
from cumulus.plans import analytics, audits, chain, models, silver
from cumulus.schemas import RAW, SILVER
from cumulus.sources import recorded
from cumulus.sources.tables import Warehouse

D = dt.datetime


def test_quarantine_sets_bad_rows_aside_and_another_copy_wins(spark, scratch):
    good = json.dumps({"dt": 1704103200, "id": 1, "main": {"temp": 1.5, "humidity": 60}})
    bad = json.dumps({"dt": 1704103200, "id": 1, "main": {"temp": 9.5, "humidity": "n/a"}})
    rows = [("old", D(2024, 1, 1, 10, 0), good), ("new", D(2024, 1, 1, 11, 0), bad)]
    wh = Warehouse(spark, scratch)
    raw = spark.createDataFrame(rows, RAW.schema)
    chain.load_silver_with_quarantine(wh, raw)
    chain.load_silver_with_quarantine(wh, raw)
    assert [r.ingestion_id for r in wh.read(SILVER).collect()] == ["old"]
    q = wh.read(chain.QUARANTINE).collect()
    assert [(r.ingestion_id, r.field, r.value_text) for r in q] == [("new", "$.main.humidity", "n/a")]


def test_ingest_is_idempotent_and_keeps_bodies(spark, sf01, scratch):
    responses = spark.read.parquet(f"{sf01}/api_responses.parquet")
    wh = Warehouse(spark, scratch)
    first = recorded.ingest(wh, responses)
    second = recorded.ingest(wh, responses)
    assert first > 0 and second == 0
    log = wh.read(recorded.INGEST_LOG)
    assert log.count() == first == log.select("ingestion_id").distinct().count()
    bodies = {r.request_id: r.body for r in responses.collect()}
    for r in log.limit(200).collect():
        assert json.loads(r.payload) == json.loads(bodies[r.request_id])
    failures = recorded.fetch_failures(responses).count()
    assert wh.count(recorded.QUARANTINE) == failures
    assert first + failures == responses.count()


def test_schema_drift_matches_a_python_walk(spark, sf001):
    path = f"{sf001}/weather_raw.parquet"
    expected = Counter()
    for ts, payload in duckdb.sql(f"SELECT ingestion_ts, payload FROM read_parquet('{path}')").fetchall():
        for p, kind in jsontext.document_paths(payload):
            expected[(ts.date(), p, kind)] += 1
    got = audits.schema_drift_report(jobs.weather_raw(spark, sf001)).collect()
    assert {(r.ingestion_date, r.path, r.json_type): r.payloads for r in got} == dict(expected)


def test_distinct_cities_estimate_within_five_percent(spark, sf01):
    silver_rows = silver.silver_rows(jobs.weather_raw(spark, sf01))
    exact = {
        r.d: r.n
        for r in silver_rows.where("city_id IS NOT NULL")
        .groupBy(F.to_date("source_observation_ts").alias("d"))
        .agg(F.countDistinct("city_id").alias("n"))
        .collect()
    }
    got = analytics.distinct_cities_per_day_approx(silver_rows).collect()
    assert len(got) == len(exact)
    for r in got:
        assert abs(r.approx_cities - exact[r.observation_date]) <= 0.05 * exact[r.observation_date]


def _rank_ok(values, p, v):
    n = len(values)
    exact = math.ceil(p * n)
    ranks = [i + 1 for i, x in enumerate(values) if x == v]
    return any(abs(k - exact) <= 0.01 * n for k in ranks)


def test_temperature_percentiles_within_rank_error(spark, sf01):
    silver_rows = silver.silver_rows(jobs.weather_raw(spark, sf01))
    groups = defaultdict(list)
    for r in silver_rows.where("temperature_celsius IS NOT NULL").select(
        "country_code", F.trunc(F.to_date("source_observation_ts"), "month").alias("m"), "temperature_celsius"
    ).collect():
        groups[(r.country_code, r.m)].append(r.temperature_celsius)
    for r in analytics.temperature_percentiles_approx(silver_rows).collect():
        values = sorted(groups[(r.country_code, r.month)])
        assert r.observations == len(values)
        for p, v in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            assert _rank_ok(values, p, v)


def test_latency_percentiles_within_rank_error(spark, sf01):
    responses = spark.read.parquet(f"{sf01}/api_responses.parquet")
    groups = defaultdict(list)
    for r in responses.where("latency_ms IS NOT NULL").select(F.to_date("requested_at").alias("d"), "latency_ms").collect():
        groups[r.d].append(r.latency_ms)
    for r in jobs.api_latency_percentiles_approx(spark, sf01).collect():
        values = sorted(groups[r.day])
        assert r.requests == len(values)
        for p, v in ((0.5, r.p50_ms), (0.95, r.p95_ms), (0.99, r.p99_ms)):
            assert _rank_ok(values, p, v)


def test_forecast_is_scored_on_held_out_hours(spark, sf01):
    out = jobs.temperature_forecast_next_hour(spark, sf01).collect()
    assert out
    for r in out:
        assert r.forecast_hour - r.last_hour == dt.timedelta(hours=1)
        if r.holdout_pairs:
            assert r.holdout_rmse is not None and r.holdout_rmse >= 0
    # Across cities the learned diurnal change beats plain persistence.
    scored = [r for r in out if r.holdout_pairs]
    model = sum(r.holdout_rmse ** 2 * r.holdout_pairs for r in scored)
    persistence = sum(r.persistence_rmse ** 2 * r.holdout_pairs for r in scored)
    assert model <= persistence


def test_forecast_scores_match_a_walk_over_the_hours(spark):
    # Made-up readings: one city every 50 minutes for six days, one with a gap, one seen once on the hour.
    start = dt.datetime(2025, 3, 1)
    rows = [(1, start + dt.timedelta(minutes=50 * i), float(i * i % 17)) for i in range(170)]
    rows += [(2, start + dt.timedelta(hours=h), float(h % 7)) for h in (0, 1, 2.5, 60, 61.2, 140)] + [(3, start, 4.0)]
    silver_rows = spark.createDataFrame(rows, "city_id int, source_observation_ts timestamp, temperature_celsius float")
    series = defaultdict(dict)
    for r in analytics.interpolated_hourly_temperature(silver_rows).collect():
        series[r.city_id][r.hour] = r.temperature_celsius
    hour = dt.timedelta(hours=1)
    pairs = [(c, h, own[h + hour] - own[h]) for c, own in series.items() for h in own if h + hour in own]
    times = [h for _, h, _ in pairs]
    split = min(times) + 0.8 * (max(times) - min(times))
    mean = lambda values: sum(values) / len(values) if values else 0.0
    for r in models.temperature_forecast_next_hour(silver_rows).collect():
        own = [(h, d) for c, h, d in pairs if c == r.city_id]
        late = [(d, mean([e for g, e in own if g < split and g.hour == h.hour])) for h, d in own if h >= split]
        last = max(series[r.city_id])
        assert (r.last_hour, r.train_pairs, r.holdout_pairs) == (last, len(own) - len(late), len(late))
        change = mean([d for h, d in own if h.hour == last.hour])
        assert math.isclose(r.forecast_temperature_celsius, series[r.city_id][last] + change, abs_tol=1e-9)
        if late:
            assert math.isclose(r.holdout_rmse, math.sqrt(mean([(d - e) ** 2 for d, e in late])), abs_tol=1e-9)
            assert math.isclose(r.persistence_rmse, math.sqrt(mean([d * d for d, _ in late])), abs_tol=1e-9)
        else:
            assert r.holdout_rmse is None and r.persistence_rmse is None


def test_clusters_assign_each_city_to_its_nearest_centre(spark, sf01):
    silver_rows = silver.silver_rows(jobs.weather_raw(spark, sf01))
    out = models.city_climate_clusters(silver_rows).collect()
    again = models.city_climate_clusters(silver_rows).collect()
    assert {r.city_id: r.cluster for r in out} == {r.city_id: r.cluster for r in again}
    assert len({r.cluster for r in out}) > 1
    # Nearest-centre property in the standardised space.
    cols = ["avg_temperature_celsius", "avg_daily_range_celsius", "avg_humidity_percent"]
    means = [sum(getattr(r, c) for r in out) / len(out) for c in cols]
    sds = [math.sqrt(sum((getattr(r, c) - m) ** 2 for r in out) / (len(out) - 1)) for c, m in zip(cols, means)]
    z = {r.city_id: [(getattr(r, c) - m) / s for c, m, s in zip(cols, means, sds)] for r in out}
    centres = defaultdict(list)
    for r in out:
        centres[r.cluster].append(z[r.city_id])
    centre = {k: [sum(v[i] for v in vs) / len(vs) for i in range(3)] for k, vs in centres.items()}
    for r in out:
        dists = {k: math.dist(z[r.city_id], c) for k, c in centre.items()}
        assert dists[r.cluster] <= min(dists.values()) + 1e-6


def test_core_plans_stay_in_the_jvm(spark, sf01):
    for job in (jobs.silver_load, jobs.daily_temperature_stats, jobs.rolling_24h_temperature, jobs.observation_gaps):
        plan = job(spark, sf01)._jdf.queryExecution().executedPlan().toString()
        assert "EvalPython" not in plan and "PythonUDF" not in plan
    for job in (jobs.rolling_24h_temperature, jobs.observation_gaps, jobs.city_name_history, jobs.daily_temperature_stats):
        plan = job(spark, sf01)._jdf.queryExecution().executedPlan().toString()
        assert "SinglePartition" not in plan
