"""Two load runs over hand-made payloads, and the edge and failure cases of the loads.

All payloads here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest

from cumulus.operators.quality import ConstraintViolation
from cumulus.plans import gold, silver
from cumulus.plans.chain import two_run_daily
from cumulus.schemas import DAILY, HISTORY, INSTANT_KEY, LATEST, RAW, silver_spec
from cumulus.sources.tables import Warehouse

D = dt.datetime
MISSING = object()


def doc(dt_value, city, temp, humidity):
    names = {1: ("Alpha", "AA"), 2: ("Beta", "BB")}
    name, country = names.get(city, ("Gamma", "CC"))
    d = {"coord": {"lon": 12.5, "lat": -3.25}, "weather": [{"main": "Clouds", "description": "few clouds"}],
         "main": {"humidity": humidity}, "sys": {"country": country}, "id": city, "name": name}
    if temp is not MISSING:
        d["main"]["temp"] = temp
    if dt_value is not MISSING:
        d["dt"] = dt_value
    return json.dumps(d)


BATCH1 = [
    ("a1", D(2024, 1, 1, 10, 1), doc(1704103200, 1, 20.0, 60)),
    ("a2", D(2024, 1, 1, 10, 5), doc(1704103200, 1, 21.005, 61)),
    ("a3", D(2024, 1, 1, 11, 1), doc(1704106800, 1, 23.0, 62)),
    ("b1", D(2024, 1, 1, 11, 2), doc(1704106800, 2, -5.125, 80)),
    ("a4", D(2024, 1, 1, 12, 1), doc(1704110400, 1, MISSING, 63)),
    ("x1", D(2024, 1, 1, 12, 2), doc(MISSING, 1, 30.0, 50)),
    ("x2", D(2024, 1, 1, 12, 3), doc(None, 1, 30.0, 50)),
]
BATCH2 = [
    ("a5", D(2024, 1, 1, 13, 0), doc(1704103200, 1, 99.0, 10)),
    ("a6", D(2024, 1, 2, 0, 0, 30), doc(1704153599, 1, 25.0, 64)),
    ("a7", D(2024, 1, 2, 0, 1), doc(1704153600, 1, 18.5, 65)),
]
AS_OF_1 = D(2024, 1, 1, 12, 30, 30)
AS_OF_2 = D(2024, 1, 2, 0, 2, 30)


def raw(spark, rows):
    return spark.createDataFrame(rows, RAW.schema)


def run(wh, spark, rows, as_of, key=silver.OBSERVATION_KEY):
    silver.load_silver(wh, raw(spark, rows), key=key)
    stored = wh.read(silver_spec(key))
    gold.load_history(wh, stored)
    gold.load_daily(wh, stored)
    gold.load_latest(wh, stored, as_of)


def ids(df):
    return sorted(r.ingestion_id for r in df.collect()) if "ingestion_id" in df.columns else None


def daily_of(wh, day, city):
    rows = [r for r in wh.read(DAILY).collect() if r.observation_date == day and r.city_id == city]
    assert len(rows) == 1
    r = rows[0]
    return (r.avg_temperature_celsius, r.min_temperature_celsius, r.max_temperature_celsius, r.observation_count)


def latest_of(wh):
    return {r.city_id: (r.latest_temperature_celsius, r.latest_humidity_percent, r.freshness_minutes)
            for r in wh.read(LATEST).collect()}


def approx(values):
    return pytest.approx(values, rel=1e-5)


def test_two_runs_with_the_default_key(spark, scratch):
    wh = Warehouse(spark, scratch)
    run(wh, spark, BATCH1, AS_OF_1)
    spec = silver_spec()
    assert ids(wh.read(spec)) == ["a2", "a3", "a4", "b1"]
    assert sorted(r.temperature_celsius for r in wh.read(HISTORY).collect()) == approx([-5.13, 21.01, 23.0])
    assert daily_of(wh, dt.date(2024, 1, 1), 1) == approx((22.005, 21.01, 23.0, 2))
    assert daily_of(wh, dt.date(2024, 1, 1), 2) == approx((-5.13, -5.13, -5.13, 1))
    first = latest_of(wh)
    assert first[1] == (None, 63, 31)
    assert first[2][0] == pytest.approx(-5.13) and first[2][1:] == (80, 91)

    run(wh, spark, BATCH1 + BATCH2, AS_OF_2)
    assert ids(wh.read(spec)) == ["a2", "a3", "a4", "a6", "a7", "b1"]
    assert wh.read(HISTORY).count() == 5
    assert daily_of(wh, dt.date(2024, 1, 1), 1) == approx((22.005, 21.01, 23.0, 2))
    assert daily_of(wh, dt.date(2024, 1, 2), 1) == approx((18.5, 18.5, 18.5, 1))
    second = latest_of(wh)
    assert second[1][0] == pytest.approx(18.5) and second[1][1:] == (65, 3)
    assert second[2][1:] == (80, 783)

    # A third run on unchanged input adds nothing anywhere.
    before = {s.name: wh.count(s) for s in (spec, HISTORY, DAILY)}
    run(wh, spark, BATCH1 + BATCH2, AS_OF_2)
    assert {s.name: wh.count(s) for s in (spec, HISTORY, DAILY)} == before


def test_two_runs_with_the_instant_key(spark, scratch):
    wh = Warehouse(spark, scratch)
    run(wh, spark, BATCH1, AS_OF_1, key=INSTANT_KEY)
    assert ids(wh.read(silver_spec(INSTANT_KEY))) == ["a2", "a4", "b1"]
    assert daily_of(wh, dt.date(2024, 1, 1), 1) == approx((21.01, 21.01, 21.01, 1))
    run(wh, spark, BATCH1 + BATCH2, AS_OF_2, key=INSTANT_KEY)
    assert ids(wh.read(silver_spec(INSTANT_KEY))) == ["a2", "a4", "a6", "a7", "b1"]


def test_rebuild_from_both_batches(spark):
    both = raw(spark, BATCH1 + BATCH2)
    assert ids(silver.silver_rows(both)) == ["a3", "a4", "a5", "a6", "a7", "b1"]
    assert ids(silver.silver_rows(both, INSTANT_KEY)) == ["a4", "a5", "a6", "a7", "b1"]


def test_refresh_mode_recomputes_touched_dates(spark, scratch):
    wh = Warehouse(spark, scratch)
    two_run_daily(wh, raw(spark, BATCH1 + BATCH2), D(2024, 1, 1, 12, 30), refresh=True)
    # Run 1 sees a1..x2; run 2 adds a6 (Jan 1) and a7 (Jan 2), so Jan 1 is recomputed.
    assert daily_of(wh, dt.date(2024, 1, 1), 1) == approx((23.003334, 21.01, 25.0, 3))
    assert daily_of(wh, dt.date(2024, 1, 2), 1) == approx((18.5, 18.5, 18.5, 1))


def test_frozen_mode_keeps_first_values(spark, scratch):
    wh = Warehouse(spark, scratch)
    two_run_daily(wh, raw(spark, BATCH1 + BATCH2), D(2024, 1, 1, 12, 30), refresh=False)
    assert daily_of(wh, dt.date(2024, 1, 1), 1) == approx((22.005, 21.01, 23.0, 2))


@pytest.mark.parametrize(
    "age_seconds, minutes",
    [(29, 0), (29.5, 1), (30, 1), (89, 1), (90, 2), (150, 3), (-30, -1)],
)
def test_freshness_rounding(spark, age_seconds, minutes):
    ts = D(2024, 1, 1, 12, 0)
    as_of = ts + dt.timedelta(seconds=age_seconds)
    row = {"source_observation_ts": ts, "ingestion_ts": ts, "ingestion_id": "x", "city_id": 1, "city_name": "A",
           "country_code": "AA", "temperature_celsius": 1.0, "humidity_percent": 1}
    df = spark.createDataFrame([row], "source_observation_ts timestamp, ingestion_ts timestamp_ntz, ingestion_id string, "
                               "city_id int, city_name string, country_code string, temperature_celsius float, "
                               "humidity_percent int")
    assert gold.latest_rows(df, as_of).first().freshness_minutes == minutes


def test_missing_city_reaches_history_once_but_fails_daily(spark, scratch):
    d = json.loads(doc(1704103200, 1, 20.0, 60))
    del d["id"]
    rows = [("n1", D(2024, 1, 1, 10, 1), json.dumps(d))]
    wh = Warehouse(spark, scratch)
    for _ in range(2):
        silver.load_silver(wh, raw(spark, rows))
        stored = wh.read(silver_spec())
        gold.load_history(wh, stored)
    assert wh.count(HISTORY) == 1
    gold.load_latest(wh, stored, AS_OF_1)
    assert wh.count(LATEST) == 0
    with pytest.raises(ConstraintViolation):
        gold.load_daily(wh, stored)
    assert wh.count(DAILY) == 0


def test_name_change_within_a_new_day_fails_daily_and_writes_nothing(spark, scratch):
    renamed = json.loads(doc(1704106800, 1, 23.0, 62))
    renamed["name"] = "Alpha City"
    rows = [("a2", D(2024, 1, 1, 10, 5), doc(1704103200, 1, 21.0, 61)), ("a3", D(2024, 1, 1, 11, 1), json.dumps(renamed))]
    wh = Warehouse(spark, scratch)
    silver.load_silver(wh, raw(spark, rows))
    with pytest.raises(ConstraintViolation) as err:
        gold.load_daily(wh, wh.read(silver_spec()))
    assert "duplicate_key" in str(err.value)
    assert wh.count(DAILY) == 0


def test_empty_silver_keeps_history_and_daily_and_empties_latest(spark, scratch):
    wh = Warehouse(spark, scratch)
    run(wh, spark, BATCH1, AS_OF_1)
    empty = wh.read(silver_spec()).limit(0)
    before = (wh.count(HISTORY), wh.count(DAILY))
    gold.load_history(wh, empty)
    gold.load_daily(wh, empty)
    gold.load_latest(wh, empty, AS_OF_2)
    assert (wh.count(HISTORY), wh.count(DAILY)) == before
    assert wh.count(LATEST) == 0


def test_unknown_member_kept_in_raw_and_ignored_by_silver(spark):
    d = json.loads(doc(1704103200, 1, 20.0, 60))
    d["unexpected"] = {"deep": [1, 2]}
    out = silver.silver_rows(raw(spark, [("u", D(2024, 1, 1, 10, 1), json.dumps(d))])).collect()
    assert len(out) == 1 and out[0].temperature_celsius == pytest.approx(20.0)
