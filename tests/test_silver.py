"""Silver typing, de-duplication and loads, checked against DuckDB and by hand."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from cumulus import jobs
from cumulus.plans import silver
from cumulus.plans.silver import SILVER_COLUMNS, SILVER_LOAD_SQL
from cumulus.schemas import RAW, SILVER
from cumulus.sources.tables import Warehouse
from tests.oracle import assert_same_rows, duck_rows


def raw_df(spark, rows):
    return spark.createDataFrame(rows, RAW.schema)


def payload(dt_value=1704103200, city=1, temp=20.0, humidity=60, **extra):
    doc = {"coord": {"lon": 12.5, "lat": -3.25}, "weather": [{"main": "Clouds", "description": "few clouds"}],
           "main": {"temp": temp, "humidity": humidity}, "dt": dt_value, "sys": {"country": "AA"},
           "id": city, "name": "Alpha"}
    doc.update(extra)
    return json.dumps({k: v for k, v in doc.items() if v is not ...})


def test_silver_load_matches_duckdb(spark, sf01):
    cols, expected = duck_rows(SILVER_LOAD_SQL, sf01)
    got = jobs.silver_load(spark, sf01)
    assert_same_rows(got, cols, expected)


def test_rerun_adds_nothing(spark, sf001, scratch):
    wh = Warehouse(spark, scratch)
    raw = jobs.weather_raw(spark, sf001)
    first = silver.load_silver(wh, raw)
    second = silver.load_silver(wh, raw)
    assert first.written > 0 and second.written == 0
    assert wh.count(SILVER) == first.written


def test_typing_rules(spark):
    t = dt.datetime(2024, 1, 1, 10, 1)
    rows = [
        ("a1", t, payload(temp=21.005, humidity="65")),
        ("a2", t + dt.timedelta(minutes=1), payload(dt_value=1704103260, temp=-21.005, humidity=150, weather=[])),
        ("a3", t, json.dumps({"dt": "1704103320"})),
        ("a4", t, payload(dt_value=None)),
        ("a5", t, json.dumps({"id": 1})),
        ("a6", t, payload(dt_value=1704103380, name="L'Île ", weather={"main": "x"})),
    ]
    out = {r.ingestion_id: r for r in silver.silver_rows(raw_df(spark, rows)).collect()}
    assert set(out) == {"a1", "a2", "a3", "a6"}
    assert out["a1"].temperature_celsius == pytest.approx(21.01) and out["a1"].humidity_percent == 65
    assert out["a2"].temperature_celsius == pytest.approx(-21.01) and out["a2"].humidity_percent == 150
    assert out["a2"].weather_main is None
    assert out["a3"].city_id is None and out["a3"].temperature_celsius is None
    assert out["a6"].city_name == "L'Île " and out["a6"].weather_main is None


@pytest.mark.parametrize("bad", [{"humidity": 65.5}, {"humidity": "n/a"}, {"humidity": 65.0}])
def test_untypable_value_fails_and_writes_nothing(spark, scratch, bad):
    t = dt.datetime(2024, 1, 1, 10, 1)
    rows = [("ok", t, payload()), ("bad", t, payload(dt_value=1704103300, **{"humidity": bad["humidity"]}))]
    wh = Warehouse(spark, scratch)
    with pytest.raises(Exception):
        silver.load_silver(wh, raw_df(spark, rows))
    assert wh.count(SILVER) == 0


def test_longitude_overflow_fails(spark, scratch):
    t = dt.datetime(2024, 1, 1, 10, 1)
    doc = json.loads(payload())
    doc["coord"]["lon"] = 12345.6
    wh = Warehouse(spark, scratch)
    with pytest.raises(Exception):
        silver.load_silver(wh, raw_df(spark, [("x", t, json.dumps(doc))]))


def test_newest_copy_wins_and_ties_go_to_greatest_id(spark):
    t = dt.datetime(2024, 1, 1, 10, 1)
    rows = [
        ("a", t, payload(temp=1.0)),
        ("c", t, payload(temp=3.0)),
        ("b", t, payload(temp=2.0)),
        ("n", t - dt.timedelta(minutes=1), payload(temp=9.0)),
        ("m", t + dt.timedelta(minutes=5), payload(dt_value=1704103999, temp=None)),
        ("k", t, payload(dt_value=1704103999, temp=5.0)),
    ]
    out = {r.source_observation_ts: r for r in silver.silver_rows(raw_df(spark, rows)).collect()}
    assert len(out) == 2
    assert {r.ingestion_id for r in out.values()} == {"c", "m"}
    # The newest copy wins even without a temperature: fields are never merged.
    assert [r.temperature_celsius for r in out.values() if r.ingestion_id == "m"] == [None]


def test_null_city_is_one_key_across_runs(spark, scratch):
    t = dt.datetime(2024, 1, 1, 10, 1)
    doc = json.loads(payload())
    del doc["id"]
    raw = raw_df(spark, [("x", t, json.dumps(doc)), ("y", t - dt.timedelta(seconds=1), json.dumps(doc))])
    wh = Warehouse(spark, scratch)
    assert silver.load_silver(wh, raw).written == 1
    assert silver.load_silver(wh, raw).written == 0


def test_columns_in_table_order(spark, sf001):
    assert jobs.silver_load(spark, sf001).columns == SILVER_COLUMNS
    assert [f.dataType.simpleString() for f in jobs.silver_load(spark, sf001).schema.fields] == [
        f.dataType.simpleString() for f in SILVER.schema.fields
    ]
