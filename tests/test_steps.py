"""Single steps of the chain agree with the loads and with DuckDB."""

from __future__ import annotations

import json
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cumulus import jobs, steps
from cumulus.plans import chain, gold, silver
from cumulus.schemas import DAILY, GOLD_TABLES, RAW
from cumulus.sources.tables import Warehouse
from tests.oracle import assert_same_rows, duck_rows

CASES = {
    "cte_composition": (steps.cte_composition, silver.SILVER_LOAD_SQL),
    "dedup_keep_latest": (steps.dedup_keep_latest, silver.SILVER_LOAD_INSTANT_KEY_SQL),
    "history_projection": (steps.history_projection, gold.GOLD_HISTORY_LOAD_SQL),
    "latest_projection": (steps.latest_projection, gold.GOLD_LATEST_SNAPSHOT_SQL),
    "table_scan": (steps.table_scan, "SELECT ingestion_id, ingestion_ts, payload FROM weather_raw"),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_step_matches_reference_sql(spark, sf01, name):
    job, sql = CASES[name]
    cols, expected = duck_rows(sql, sf01)
    assert_same_rows(job(spark, sf01), cols, expected)


def test_anti_joins_give_what_the_second_load_adds(spark, sf01):
    first = silver.silver_rows(silver.raw_before(jobs.weather_raw(spark, sf01), jobs.SILVER_CUTOFF), ("source_observation_ts",))
    final = steps.dedup_keep_latest(spark, sf01)
    added = steps.anti_join_silver(spark, sf01)
    assert first.count() + added.count() == final.count()
    daily_added = steps.anti_join_daily(spark, sf01).select("observation_date", "city_id")
    assert daily_added.join(gold.daily_stats(first), ["observation_date", "city_id"], "left_semi").count() == 0


def test_aggregate_steps_make_up_daily_stats(spark, sf001):
    daily = {(r.observation_date, r.city_id, r.city_name, r.country_code): r for r in jobs.daily_temperature_stats(spark, sf001).collect()}
    for step, col in ((steps.agg_avg, "avg_temperature_celsius"), (steps.agg_min, "min_temperature_celsius"),
                      (steps.agg_max, "max_temperature_celsius"), (steps.agg_count, "observation_count")):
        got = {(r.observation_date, r.city_id, r.city_name, r.country_code): r[col] for r in step(spark, sf001).collect()}
        assert got == {k: v[col] for k, v in daily.items()}


def test_published_tables_are_queried_by_name(spark, sf001, scratch):
    wh = Warehouse(spark, scratch)
    wh.publish(DAILY)
    assert spark.table("gold_temperature_daily").isEmpty()
    chain.run_chain(wh, jobs.weather_raw(spark, sf001), jobs.LATEST_AS_OF)
    for spec in GOLD_TABLES:
        wh.publish(spec)
        named = spark.newSession().sql(f"SELECT * FROM {spec.name}")
        assert [(f.name, f.dataType) for f in named.schema] == [(f.name, f.dataType) for f in spec.schema]
        assert sorted(map(str, named.collect())) == sorted(map(str, wh.read(spec).collect()))


# Made up for the tests: a whole answer, one with odd members, one without an observation time.
PAYLOADS = {
    "full": '{"coord":{"lon":10.1234565,"lat":-3.5},"weather":[{"main":"Rain","description":"light rain"},{"main":"Fog"}],'
    '"main":{"temp":7.125,"humidity":65},"dt":1704103200,"sys":{"country":"AA"},"id":7,"name":"Alpha"}',
    "sparse": '{"dt":1704153599,"weather":[],"main":{"temp":null},"name":null,"extra":[1,"1"]}',
    "timeless": '{"dt":null,"id":8}',
}


@pytest.fixture(scope="module")
def small(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("small"))
    rows = [(name, datetime(2024, 1, 1, 12, i), text) for i, (name, text) in enumerate(PAYLOADS.items())]
    spark.createDataFrame(rows, RAW.schema).write.parquet(f"{folder}/weather_raw.parquet")
    return folder


EXPECTED = {
    "json_field_text": {"full": ("1704103200", "7", "Alpha"), "sparse": ("1704153599", None, None), "timeless": (None, "8", None)},
    "json_nested_field": {"full": ("AA", "10.1234565", "-3.5", "7.125", "65"), "sparse": (None,) * 5, "timeless": (None,) * 5},
    "json_array_first": {"full": ("Rain", "light rain"), "sparse": (None, None), "timeless": (None, None)},
    "json_validate": {name: (True, "object") for name in PAYLOADS},
    "cast_integer": {"full": (1704103200, 7, 65), "sparse": (1704153599, None, None)},
    "cast_decimal": {"full": (Decimal("10.123457"), Decimal("-3.5"), Decimal("7.13")), "sparse": (None, None, None)},
    "timestamp_to_date": {"full": (datetime(2024, 1, 1, 10), date(2024, 1, 1)), "sparse": (datetime(2024, 1, 1, 23, 59, 59), date(2024, 1, 1))},
}


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_step_values(spark, small, name):
    rows = getattr(steps, name)(spark, small)
    if name == "timestamp_to_date":  # compared as UTC wall times, whatever this machine's zone
        rows = rows.withColumn("source_observation_ts", F.col("source_observation_ts").cast("timestamp_ntz"))
    assert {r[0]: tuple(r)[1:] for r in rows.collect()} == EXPECTED[name]


def test_filters_and_projection_values(spark, small):
    ids = lambda rows: {r.ingestion_id for r in rows.collect()}
    assert ids(steps.filter_has_event_time(spark, small)) == {"full", "sparse"}
    assert ids(steps.filter_has_temperature(spark, small)) == {"full"}
    assert ids(steps.filter_has_city(spark, small)) == {"full"}
    assert ids(steps.typed_projection(spark, small)) == {"full", "sparse", "timeless"}
    written = {r.ingestion_id: json.loads(r.json) for r in steps.json_serialize(spark, small).collect()}
    assert written == {name: json.loads(text) for name, text in PAYLOADS.items()}


def test_ages_at_a_given_time(spark, small):
    as_of = datetime(2024, 1, 1, 10, 1, 30)
    only = lambda rows, column: {r.city_id: r[column] for r in rows.collect()}[7]
    assert only(steps.elapsed_seconds(spark, small, as_of), "elapsed_seconds") == 90
    assert only(steps.freshness_minutes(spark, small, as_of), "freshness_minutes") == 2
    loaded = steps.load_timestamp(spark, small, as_of).selectExpr("unix_seconds(gold_loaded_ts) AS s").distinct().collect()
    assert [r.s for r in loaded] == [1704103290]


def test_recency_ranks_whole_cities_across_days(spark, sf001):
    found = {}
    for r in steps.rank_by_recency(spark, sf001).collect():
        found.setdefault(r.city_id, []).append((r.rn, r.source_observation_ts))
    for rows in found.values():
        rows.sort()
        assert [n for n, _ in rows] == list(range(1, len(rows) + 1))
        assert [t for _, t in rows] == sorted((t for _, t in rows), reverse=True)


def test_rankings_number_from_one(spark, sf001):
    ranked = steps.rank_by_ingestion(spark, sf001)
    assert ranked.where("rn = 1").count() == steps.dedup_keep_latest(spark, sf001).count()
    recency = steps.rank_by_recency(spark, sf001)
    latest = steps.latest_per_city(spark, sf001)
    assert sorted(r.ingestion_id for r in recency.where("rn = 1 AND city_id IS NOT NULL").collect()) == sorted(
        r.ingestion_id for r in latest.collect()
    )
