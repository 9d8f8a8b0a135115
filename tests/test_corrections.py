"""Corrections of stored observations reach every table, and only once."""

from __future__ import annotations

import json
from datetime import datetime

import pytest

from cumulus import jobs
from cumulus.plans import chain, corrections
from cumulus.schemas import DAILY, HISTORY, LATEST, SILVER

AS_OF = datetime(2025, 6, 10)


def rows_of(wh, spec):
    return sorted((tuple(r) for r in wh.read(spec).collect()), key=str)


def test_tables_equal_a_load_of_everything(spark, sf001):
    wh, whole = jobs.warehouse(spark, "corrected"), jobs.warehouse(spark, "whole")
    raw = jobs.weather_raw(spark, sf001)
    cutoff = "ingestion_ts < timestamp_ntz'2025-04-15 00:00:00'"
    chain.run_chain(wh, raw.where(cutoff), AS_OF)
    chain.run_chain(whole, raw, AS_OF)
    changes, refused = corrections.apply_corrections(wh, raw.where(f"not {cutoff}"), AS_OF)
    assert not changes.isEmpty() and not refused
    for spec in (SILVER, HISTORY, DAILY, LATEST):
        assert rows_of(wh, spec) == rows_of(whole, spec), spec.name
    again, _ = corrections.apply_corrections(wh, raw.where(f"not {cutoff}"), AS_OF)
    assert again.isEmpty()


@pytest.fixture()
def reading(spark):
    """Made-up fetches of one city: (id, hour fetched, observation time, temperature, name)."""

    def table(*rows):
        made = [(i, datetime(2025, 4, 1, h), json.dumps({"dt": dt, "id": 7, "name": name, "main": {"temp": t}})) for i, h, dt, t, name in rows]
        return spark.createDataFrame(made, "ingestion_id string, ingestion_ts timestamp_ntz, payload string")

    return table


def test_a_withdrawn_temperature_leaves_history_and_daily(spark, reading):
    wh = jobs.warehouse(spark, "withdrawn")
    chain.run_chain(wh, reading(("a", 1, 1743465600, 5.0, "Old")), AS_OF)
    changes, _ = corrections.apply_corrections(wh, reading(("b", 2, 1743465600, None, "Old")), AS_OF)
    found = {r.table_name: (r.change, r.old_temperature, r.new_temperature) for r in changes.collect()}
    assert found == {SILVER.name: ("changed", 5.0, None), HISTORY.name: ("removed", 5.0, None), DAILY.name: ("removed", 5.0, None), LATEST.name: ("changed", 5.0, None)}
    assert wh.read(HISTORY).isEmpty() and wh.read(DAILY).isEmpty()


def test_a_refused_table_catches_up_later(spark, reading):
    wh = jobs.warehouse(spark, "refused")
    chain.run_chain(wh, reading(("a", 1, 1743465600, 5.0, "Old")), AS_OF)
    # Two names on one day give the daily table a repeated key.
    _, refused = corrections.apply_corrections(wh, reading(("b", 2, 1743469200, 6.0, "New")), AS_OF)
    assert list(refused) == [DAILY.name] and wh.read(DAILY).first().observation_count == 1 and wh.read(HISTORY).count() == 2
    changes, refused = corrections.apply_corrections(wh, reading(("c", 3, 1743469200, 6.0, "Old")), AS_OF)
    assert not refused and wh.read(DAILY).first().observation_count == 2
    assert DAILY.name in {r.table_name for r in changes.collect()}
