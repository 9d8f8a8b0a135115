"""From poll to gold in repeated runs, with loads that are refused and runs that stop."""

from __future__ import annotations

import datetime as dt
import json
import uuid

import pytest
from pyspark.sql import functions as F

from cumulus import configure, jobs
from cumulus.operators.quality import ConstraintViolation
from cumulus.plans import chain, gold, workflow
from cumulus.plans.loads import append_new
from cumulus.schemas import DAILY, HISTORY, LATEST, RAW, SILVER
from cumulus.sources.tables import Warehouse
from tests.oracle import assert_same_rows, duck_rows

AS_OF = dt.datetime(2025, 6, 10)


def fetched(spark, wh, *observations):
    """A stand-in for a poll: made-up answers (city, hours after midnight, temperature) appended to raw."""

    def fetch():
        rows = []
        for city, hour, temp in observations:
            payload = {"dt": 1748736000 + 3600 * hour, "id": city, "name": f"city {city}", "main": {"temp": temp}}
            rows.append((str(uuid.uuid4()), dt.datetime(2025, 6, 2), json.dumps(payload)))
        append_new(wh, RAW, spark.createDataFrame(rows, RAW.schema))

    return fetch


def latest(wh):
    return {r.city_id: r.latest_temperature_celsius for r in wh.read(LATEST).collect()}


def test_runs_add_what_is_new_and_repeat_nothing(spark, scratch):
    wh = Warehouse(spark, scratch)
    first = workflow.run(wh, fetched(spark, wh, (1, 5, 10.0), (2, 5, 20.0)), AS_OF)
    assert [first[k].result.written for k in ("silver", "history", "daily", "latest")] == [2, 2, 2, 2]
    second = workflow.run(wh, fetched(spark, wh, (1, 30, None), (2, 4, 21.0), (2, 5, 99.0)), AS_OF)
    assert [second[k].result.written for k in ("silver", "history", "daily")] == [2, 1, 0]
    assert latest(wh) == {1: None, 2: 20.0}
    before = {spec.name: sorted(wh.read(spec).collect(), key=str) for spec in (SILVER, HISTORY, DAILY, LATEST)}
    again = workflow.run(wh, fetched(spark, wh, (2, 5, 99.0)), AS_OF)
    assert not any(o.error for o in again.values()) and wh.count(RAW) == 6
    assert before == {spec.name: sorted(wh.read(spec).collect(), key=str) for spec in (SILVER, HISTORY, DAILY, LATEST)}


def test_a_refused_load_catches_up_later(spark, scratch, monkeypatch):
    wh = Warehouse(spark, scratch)
    workflow.run(wh, fetched(spark, wh, (1, 1, 10.0)), AS_OF)

    def refuse(*_):
        raise ConstraintViolation(DAILY.name, {"null_city_id": 1})

    with monkeypatch.context() as broken:
        broken.setattr(gold, "load_daily", refuse)
        failed = workflow.run(wh, fetched(spark, wh, (1, 30, 12.0)), AS_OF)
    assert failed["daily"].error and not failed["history"].error and latest(wh) == {1: 12.0}
    assert wh.count(DAILY) == 1 and wh.count(HISTORY) == 2
    # The next run has news of another day only, yet adds the day that was refused too.
    workflow.run(wh, fetched(spark, wh, (1, 60, 13.0)), AS_OF)
    assert sorted(str(r.observation_date) for r in wh.read(DAILY).collect()) == ["2025-06-01", "2025-06-02", "2025-06-03"]


def test_a_failed_fetch_loads_nothing(spark, scratch):
    wh = Warehouse(spark, scratch)

    def fail():
        raise RuntimeError("no key")

    with pytest.raises(RuntimeError, match="no key"):
        workflow.run(wh, fail, AS_OF)
    assert wh.count(SILVER) == 0


def test_run_on_recordings_shows_every_newer_observation(spark, sf001):
    found = {r.city_id: r for r in jobs.fetch_to_gold_run(spark, sf001).collect()}
    known = {r.city_id: r for r in jobs.gold_latest_snapshot(spark, sf001).collect()}
    answers = [json.loads(r.payload) for r in jobs.live_weather_fetch(spark, sf001).where("outcome = 'ok'").collect()]
    newest = {}
    for a in answers:
        if a.get("dt") is not None:
            newest[int(a["id"])] = max(int(a["dt"]), newest.get(int(a["id"]), 0))
    epoch = lambda r: r.source_observation_ts.timestamp()
    assert answers and set(found) == set(known) | set(newest)
    for city, row in found.items():
        assert epoch(row) == max(newest.get(city, 0), epoch(known[city]) if city in known else 0)
        if city in known and epoch(row) == epoch(known[city]):
            assert row == known[city]


def test_tables_are_queried_by_name_in_another_session(spark, scratch, sf001):
    name = "weather_" + uuid.uuid4().hex
    wh = Warehouse(spark, scratch, database=name)
    raw = jobs.weather_raw(spark, sf001)
    append_new(wh, RAW, raw)
    for turn in range(2):
        if turn:  # a new process knows nothing of the names given before
            wh = Warehouse(spark, scratch, database=name)
        chain.run_chain(wh, wh.read(RAW), AS_OF)
        other = configure(spark.newSession())
        other.sql(f"USE {name}")
        for spec in (RAW, SILVER, HISTORY, DAILY, LATEST):
            seen = other.sql(f"SELECT * FROM {spec.name}")
            assert [(f.name, f.dataType) for f in seen.schema] == [(f.name, f.dataType) for f in spec.schema]
            assert seen.count() == wh.count(spec) > 0
    with pytest.raises(ValueError, match="another table"):
        Warehouse(spark, scratch + "-other", database=name).create_if_absent(RAW)


def test_empty_tables_have_names_and_profiles(spark, scratch):
    from cumulus.plans.profile import column_profile

    wh = Warehouse(spark, scratch, database="weather_" + uuid.uuid4().hex)
    wh.create_if_absent(DAILY)
    found = column_profile({"daily": spark.table(f"{wh.database}.{DAILY.name}")}).collect()
    assert [r.column_name for r in found] == DAILY.columns and all(tuple(r)[4:] == (0, 0, 0) for r in found)


def test_profile_matches_reference_sql(spark, sf001):
    columns, expected = duck_rows(chain.NAMED_TABLE_PROFILE_SQL, sf001)
    assert_same_rows(jobs.named_table_profile(spark, sf001), columns, expected)


def test_long_and_special_values_are_counted_exactly(spark):
    from cumulus.plans.profile import column_profile

    rows = [("x" * 70, 0.0), ("x" * 71, -0.0), ("x" * 70, float("nan")), ("A", float("nan")), ("a", 1.0), ("a ", None), (None, None)]
    found = column_profile({"t": spark.createDataFrame(rows, "a string, b double")}).orderBy("position").collect()
    assert [tuple(r)[4:] for r in found] == [(7, 1, 5), (7, 2, 3)]
