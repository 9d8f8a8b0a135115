"""Weekly forecast errors: counts and baseline against SQL, and no knowledge from later weeks."""

from __future__ import annotations

import json
from datetime import datetime, timedelta

import pytest

from cumulus import jobs
from cumulus.plans import backtest, training
from tests.oracle import assert_same_rows, duck_rows

BASELINE_SQL = f"""
WITH errors AS (
    SELECT CAST(date_trunc('week', source_observation_ts) AS DATE) AS week_start,
        abs(CAST(temperature_celsius AS DOUBLE) - CAST(last_temperature_celsius AS DOUBLE)) AS error
    FROM ({training.FORECAST_TRAINING_TABLE_SQL}) WHERE last_temperature_celsius IS NOT NULL)
SELECT week_start, count(*) AS forecasts, avg(error) AS baseline_error FROM errors
WHERE week_start > (SELECT min(week_start) FROM errors) GROUP BY week_start"""


def test_every_forecast_counts_and_the_model_beats_the_last_reading(spark, sf01):
    found = jobs.forecast_backtest(spark, sf01)
    columns, expected = duck_rows(BASELINE_SQL, sf01)
    assert_same_rows(found, columns, expected)
    rows = found.collect()
    assert sum(r.forecasts * r.model_error for r in rows) < sum(r.forecasts * r.baseline_error for r in rows)


def fetches(spark, temperature, weeks=4):
    """Made-up readings of one city every three hours from a Monday on, each fetched five minutes later."""
    start, rows = datetime(2025, 3, 3), []
    for k in range(weeks * 56):
        at = start + timedelta(hours=3 * k)
        payload = {"dt": int((at - datetime(1970, 1, 1)).total_seconds()), "id": 7, "main": {"temp": temperature(k)}}
        rows.append((f"{k:04}", at + timedelta(minutes=5), json.dumps(payload)))
    return spark.createDataFrame(rows, "ingestion_id string, ingestion_ts timestamp_ntz, payload string")


def errors(raw):
    return {r.week_start.day: (r.baseline_error, r.model_error) for r in backtest.forecast_backtest(raw).collect()}


def test_a_model_knows_earlier_weeks_only(spark):
    wave = lambda k: [4.0, 2.0, 5.0, 11.0, 17.0, 20.0, 15.0, 8.0][k % 8] + k // 8 % 3
    plain = errors(fetches(spark, wave))
    changed = errors(fetches(spark, lambda k: wave(k) * (-1 if 112 <= k < 168 else 1)))
    assert sorted(plain) == [10, 17, 24]
    assert changed[10] == pytest.approx(plain[10])  # the third week's readings are still to come
    assert changed[24][1] != plain[24][1]  # and are known to the fourth week's model
    assert all(model < baseline / 2 for baseline, model in plain.values())


def test_no_rows_give_no_weeks(spark):
    assert backtest.forecast_backtest(fetches(spark, float, weeks=0)).count() == 0
