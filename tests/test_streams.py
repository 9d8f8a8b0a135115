"""Streaming loads: stopped and restarted streams neither lose nor repeat rows."""

from __future__ import annotations

import time

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cumulus.plans import gold, silver
from cumulus.schemas import HISTORY, RAW, SILVER
from cumulus.sources import recorded
from cumulus.sources.tables import Warehouse
from cumulus.streaming import streams

KEY = ["city_id", "source_observation_ts"]


def split_into_files(spark, df, folder, parts, order_by):
    """Write ``df`` as ``parts`` files, oldest part first by file name."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_by)))
    for i in range(1, parts + 1):
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{folder}/part={i:03d}")
    return f"{folder}/part=*"


def run_then_stop(stream_fn, after_batches=1):
    query = stream_fn(available_now=False, processing_time="1 second")
    deadline = time.time() + 120
    while time.time() < deadline and len([p for p in query.recentProgress if p["numInputRows"] > 0]) < after_batches:
        time.sleep(0.5)
    query.stop()


def keys(df):
    return sorted((r.city_id, r.source_observation_ts) for r in df.select(*KEY).collect())


def test_silver_stream_resumes_without_loss_or_repeats(spark, sf01, scratch):
    raw = spark.read.parquet(f"{sf01}/weather_raw.parquet")
    source = split_into_files(spark, raw, f"{scratch}/raw_in", 4, "ingestion_ts")
    wh = Warehouse(spark, f"{scratch}/wh")
    ckpt = f"{scratch}/ckpt"

    def start(**kw):
        stream = spark.readStream.schema(RAW.schema).option("maxFilesPerTrigger", 1).parquet(source)
        return streams.silver_stream(wh, stream, ckpt, **kw)

    run_then_stop(start, after_batches=2)
    partial = wh.count(SILVER)
    start(available_now=True)
    stored = wh.read(SILVER)
    expected = silver.silver_rows(raw)
    assert 0 < partial <= stored.count()
    assert keys(stored) == keys(expected)
    assert stored.groupBy(*KEY).count().where("count > 1").count() == 0


def test_history_daily_latest_follow_a_silver_stream(spark, sf01, scratch):
    raw = spark.read.parquet(f"{sf01}/weather_raw.parquet")
    wh = Warehouse(spark, f"{scratch}/wh")
    # Silver arrives newest observations first, so late older rows come last.
    rows = silver.silver_rows(raw)
    source = split_into_files(spark, rows, f"{scratch}/silver_in", 3, F.col("source_observation_ts").desc())

    def silver_stream():
        return spark.readStream.schema(SILVER.schema).option("maxFilesPerTrigger", 1).parquet(source)

    streams.history_stream(wh, silver_stream(), f"{scratch}/c1")
    streams.latest_stream(wh, silver_stream(), f"{scratch}/c2")
    run_then_stop(lambda **kw: streams.daily_stream(wh, silver_stream(), f"{scratch}/c3", **kw), after_batches=1)
    streams.daily_stream(wh, silver_stream(), f"{scratch}/c3")

    assert wh.count(HISTORY) == gold.history_rows(rows).count()
    expected_latest = {r.city_id: r.source_observation_ts for r in gold.latest_rows(rows).collect()}
    got_latest = {r.city_id: r.source_observation_ts for r in wh.read(streams.LATEST_STREAM).collect()}
    assert got_latest == expected_latest
    cols = ["observation_date", "city_id", "city_name", "country_code", "observation_count", "min_temperature_celsius"]
    got = sorted(tuple(r) for r in wh.read(streams.DAILY_STREAM).select(*cols).collect())
    want = sorted(tuple(r) for r in gold.daily_stats(rows).select(*cols).collect())
    assert got == want


def test_api_ingest_stream_restart_appends_each_request_once(spark, sf01, scratch):
    responses = spark.read.parquet(f"{sf01}/api_responses.parquet")
    source = split_into_files(spark, responses, f"{scratch}/api_in", 3, "request_id")
    wh = Warehouse(spark, f"{scratch}/wh")

    def start(**kw):
        stream = spark.readStream.schema(streams.API_RESPONSES_SCHEMA).option("maxFilesPerTrigger", 1).parquet(source)
        return streams.api_ingest_stream(wh, stream, f"{scratch}/ckpt", **kw)

    run_then_stop(start, after_batches=1)
    start(available_now=True)
    log = wh.read(recorded.INGEST_LOG)
    usable = recorded.envelopes(responses).count()
    assert log.count() == usable == log.select("request_id").distinct().count()
    assert wh.count(RAW) == usable


@pytest.mark.parametrize("late_first", [True, False])
def test_api_health_counts_late_rows(spark, sf01, scratch, late_first):
    responses = spark.read.parquet(f"{sf01}/api_responses.parquet")
    order = F.col("requested_at").desc() if late_first else F.col("requested_at")
    source = split_into_files(spark, responses, f"{scratch}/api_in", 3, order)
    wh = Warehouse(spark, f"{scratch}/wh")
    stream = spark.readStream.schema(streams.API_RESPONSES_SCHEMA).option("maxFilesPerTrigger", 1).parquet(source)
    streams.api_health_stream(wh, stream, f"{scratch}/ckpt")
    got = wh.read(streams.API_HEALTH)
    assert got.agg(F.sum("requests")).first()[0] == responses.count()
    assert got.count() == responses.select(F.window("requested_at", "15 minutes")).distinct().count()


def test_untypable_value_stops_the_silver_stream_before_writing(spark, scratch):
    import datetime as dt
    import json

    # Made-up raw rows; the second carries a humidity that cannot be an integer.
    ok = json.dumps({"dt": 1704103200, "id": 1, "main": {"humidity": 60}})
    bad = json.dumps({"dt": 1704103300, "id": 1, "main": {"humidity": 65.5}})
    rows = [("a", dt.datetime(2024, 1, 1, 10), ok), ("b", dt.datetime(2024, 1, 1, 11), bad)]
    spark.createDataFrame(rows, RAW.schema).coalesce(1).write.parquet(f"{scratch}/raw_in/part=001")
    wh = Warehouse(spark, f"{scratch}/wh")
    stream = spark.readStream.schema(RAW.schema).parquet(f"{scratch}/raw_in/part=*")
    with pytest.raises(Exception):
        streams.silver_stream(wh, stream, f"{scratch}/ckpt")
    assert wh.count(SILVER) == 0
