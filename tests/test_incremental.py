"""Incremental loads: merges over several runs equal one load of everything."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from cumulus import jobs
from cumulus.operators.quality import ConstraintViolation
from cumulus.plans import chain, dimensions, gold, silver
from cumulus.schemas import DAILY, RAW, SILVER
from cumulus.sources.tables import Warehouse

CUTOFF = jobs.SILVER_CUTOFF


def test_city_table_upserted_run_by_run_equals_one_build(spark, sf01, scratch):
    raw = jobs.weather_raw(spark, sf01)
    wh = Warehouse(spark, scratch)
    whole = Warehouse(spark, f"{scratch}/whole")
    first = silver.load_silver(wh, silver.raw_before(raw, CUTOFF))
    dimensions.upsert_city_dimension(wh, wh.read(SILVER, dates=first.dates_written))
    second = silver.load_silver(wh, raw)
    changed = wh.read(SILVER, dates=second.dates_written)
    dimensions.upsert_city_dimension(wh, changed)
    dimensions.upsert_city_dimension(whole, wh.read(SILVER))
    want = sorted(tuple(r) for r in whole.read(dimensions.CITY_DIMENSION).collect())
    assert sum(r[-1] for r in want) == wh.read(SILVER).where("city_id is not null").count()
    assert sorted(tuple(r) for r in wh.read(dimensions.CITY_DIMENSION).collect()) == want
    dimensions.upsert_city_dimension(wh, changed)
    assert sorted(tuple(r) for r in wh.read(dimensions.CITY_DIMENSION).collect()) == want


def test_watermark_run_resumes_after_a_stop_before_the_mark(spark, sf01, scratch):
    raw = jobs.weather_raw(spark, sf01)
    wh = Warehouse(spark, scratch)
    chain.load_silver_since_mark(wh, raw, before=CUTOFF)
    # A second run that wrote silver but stopped before committing its mark.
    after_mark = raw.where(raw.ingestion_ts >= CUTOFF)
    silver.load_silver(wh, after_mark)
    chain.load_silver_since_mark(wh, raw)
    stored = wh.read(SILVER)
    assert stored.groupBy("city_id", "source_observation_ts").count().where("count > 1").count() == 0
    want = silver.incremental_silver(raw, CUTOFF)
    assert sorted(r.ingestion_id for r in stored.collect()) == sorted(r.ingestion_id for r in want.collect())
    marks = wh.read(chain.WATERMARKS).collect()
    assert len(marks) == 2


def test_failed_refresh_leaves_daily_unchanged(spark, scratch):
    # Made-up payloads: a city renamed within a day that refresh recomputes.
    def doc(ts, name):
        return json.dumps({"dt": ts, "id": 1, "name": name, "sys": {"country": "AA"}, "main": {"temp": 10.0}})

    rows = [("a", dt.datetime(2024, 1, 1, 10), doc(1704103200, "Alpha"))]
    late = [("b", dt.datetime(2024, 1, 2, 10), doc(1704106800, "Alpha New"))]
    wh = Warehouse(spark, scratch)
    silver.load_silver(wh, spark.createDataFrame(rows, RAW.schema))
    gold.load_daily(wh, wh.read(SILVER))
    before = sorted(tuple(r) for r in wh.read(DAILY).collect())
    second = silver.load_silver(wh, spark.createDataFrame(rows + late, RAW.schema), keep_new=True)
    touched = second.added.select(gold.observation_date().alias("observation_date")).distinct()
    with pytest.raises(ConstraintViolation):
        gold.refresh_daily(wh, wh.read(SILVER), touched)
    assert sorted(tuple(r) for r in wh.read(DAILY).collect()) == before


def test_refused_daily_load_reports_what_it_read(spark, scratch):
    # Made-up payloads: a city renamed within a day, and a reading without a temperature.
    docs = [{"name": "Alpha", "main": {"temp": 1.0}}, {"name": "Alpha New", "main": {"temp": 2.0}}, {"name": "Alpha"}]
    rows = [(str(i), dt.datetime(2024, 1, 1, 10), json.dumps({"dt": 1704103200 + i, "id": 1, **doc})) for i, doc in enumerate(docs)]
    outcome = chain.run_chain(Warehouse(spark, scratch), spark.createDataFrame(rows, RAW.schema), jobs.LATEST_AS_OF)["daily"]
    assert outcome.error
    assert (outcome.result.read, outcome.result.dropped, outcome.result.written) == (3, {"dropped_no_temperature": 1}, 0)


def test_incremental_chain_reads_only_touched_dates_and_matches_full_runs(spark, sf01, scratch):
    raw = jobs.weather_raw(spark, sf01)
    tables = {}
    for mode in (False, True):
        wh = Warehouse(spark, f"{scratch}/{mode}")
        first = chain.run_chain(wh, silver.raw_before(raw, CUTOFF), jobs.LATEST_AS_OF, incremental=mode)
        second = chain.run_chain(wh, raw, jobs.LATEST_AS_OF, incremental=mode)
        assert all(o.error is None for o in (*first.values(), *second.values()))
        if mode:
            touched = second["silver"].result.dates_written
            assert touched and len(touched) < wh.read(SILVER).select("source_observation_ts").distinct().count()
            assert second["history"].result.read < wh.count(SILVER)
        tables[mode] = {
            spec.name: sorted(tuple(r) for r in wh.read(spec).collect())
            for spec in (gold.HISTORY, gold.DAILY, gold.LATEST)
        }
    assert tables[False] == tables[True]
