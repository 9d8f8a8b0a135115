"""Training data for temperature forecasts, without knowledge from the future.

An observation has two clocks: when it was made and when it was fetched.  A forecast made at some
moment may use only what had happened on both.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cumulus.operators.sequence import with_running_max
from cumulus.plans.silver import SILVER_CTES, deduplicate, typed_observations
from cumulus.sources.tables import stage

TS = "source_observation_ts"
HORIZON, DAY = timedelta(hours=1), timedelta(days=1)


def _earlier(by: timedelta) -> Column:
    return F.timestamp_micros(F.unix_micros(TS) - F.lit(by // timedelta(microseconds=1)))


def _stored(typed: DataFrame) -> DataFrame:
    """The temperatures that silver stores."""
    return deduplicate(typed).where("temperature_celsius is not null").select("city_id", TS, "temperature_celsius")


def stored_and_first(typed: DataFrame) -> DataFrame:
    """Per observation, the stored temperature and the one fetched first, with the time since when that was known."""
    copy = F.struct("ingestion_ts", "ingestion_id", "temperature_celsius")
    copies = typed.groupBy("city_id", TS).agg(F.max(copy).alias("newest"), F.min(F.when(F.col("temperature_celsius").isNotNull(), copy)).alias("first"))
    return copies.where("first is not null").select(
        "city_id",
        TS,
        F.col("newest.temperature_celsius").alias("temperature_celsius"),
        F.col("first.temperature_celsius").alias("first_temperature"),
        _known("first.ingestion_ts").alias("first_known"),
    )


def _known(fetched: str) -> Column:
    return F.greatest(TS, F.col(fetched).cast("timestamp"))


def known_readings(raw: DataFrame, targets: Callable[[DataFrame], DataFrame], horizon: timedelta = HORIZON) -> DataFrame:
    """Each target with its city's newest readings known ``horizon`` and a day before it.

    ``targets`` picks rows of city, observation time and further columns from the typed observations.
    A reading is known once it was both made and fetched.  Readings and questions are put in one order of
    time; the answer to a question is then the greatest reading so far, the latest made first.  Days are
    handled side by side, so that no task holds all rows of a city.
    """
    columns = ["city_id", TS, "ingestion_id", "ingestion_ts", "temperature_celsius", "humidity_percent"]
    typed = stage(typed_observations(raw).where("city_id is not null").select(*columns), "observations")
    reading = F.struct(TS, "ingestion_ts", "ingestion_id", "temperature_celsius", "humidity_percent")
    readings = typed.where("temperature_celsius is not null").select("city_id", _known("ingestion_ts").alias("at"), F.lit(0).alias("question"), reading.alias("reading"))
    questions = F.array(*[F.struct(F.lit(k).alias("question"), _earlier(by).alias("at")) for k, by in ((1, horizon), (2, DAY))])
    wanted = targets(typed)
    target = F.struct(*[c for c in wanted.columns if c != "city_id"]).alias("target")
    asked = wanted.select("city_id", target, F.explode(questions).alias("q")).select("city_id", "target", "q.*")
    answers = with_running_max(readings.unionByName(asked, allowMissingColumns=True), "city_id", "at", "question", "reading", "found").where("question > 0")
    answer = lambda k: F.max(F.when(F.col("question") == k, F.col("found")))
    rows = answers.groupBy("city_id", "target").agg(answer(1).alias("last"), answer(2).alias("day"))
    parts = [
        F.col(f"{when}.{field}").alias(f"{when}_{name}")
        for when in ("last", "day")
        for field, name in ((TS, "observation_ts"), ("temperature_celsius", "temperature_celsius"), ("humidity_percent", "humidity_percent"))
    ]
    return rows.select("city_id", "target.*", *parts)


def forecast_training_table(raw: DataFrame, horizon: timedelta = HORIZON) -> DataFrame:
    """Each stored temperature with its city's newest readings known ``horizon`` and a day before it."""
    return known_readings(raw, _stored, horizon)


def _known_sql(name: str, before: str) -> str:
    """The newest reading known ``before`` each target, as a relation ``name``."""
    return f"""{name} AS (SELECT * FROM (
    SELECT t.city_id, t.source_observation_ts AS target_ts, r.source_observation_ts AS ts, r.temperature_celsius AS temp, r.humidity_percent AS humidity,
        row_number() OVER (PARTITION BY t.city_id, t.source_observation_ts
            ORDER BY r.source_observation_ts DESC, r.ingestion_ts DESC, r.ingestion_id DESC) AS rn
    FROM targets t JOIN typed r ON r.city_id = t.city_id AND r.temperature_celsius IS NOT NULL
        AND r.source_observation_ts <= t.source_observation_ts - {before}
        AND r.ingestion_ts <= CAST(t.source_observation_ts AS TIMESTAMP) - {before}) WHERE rn = 1)"""


# Reference SQL (DuckDB), with the default horizon.
FORECAST_TRAINING_TABLE_SQL = "WITH " + SILVER_CTES + """,
targets AS (SELECT * FROM silver WHERE city_id IS NOT NULL AND temperature_celsius IS NOT NULL),
""" + _known_sql("last", "INTERVAL 1 HOUR") + ",\n" + _known_sql("day", "INTERVAL 24 HOUR") + """
SELECT t.city_id, t.source_observation_ts, t.temperature_celsius,
    l.ts AS last_observation_ts, l.temp AS last_temperature_celsius, l.humidity AS last_humidity_percent,
    d.ts AS day_observation_ts, d.temp AS day_temperature_celsius, d.humidity AS day_humidity_percent
FROM targets t
LEFT JOIN last l ON l.city_id = t.city_id AND l.target_ts = t.source_observation_ts
LEFT JOIN day d ON d.city_id = t.city_id AND d.target_ts = t.source_observation_ts"""
