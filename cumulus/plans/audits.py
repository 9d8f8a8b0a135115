"""Audits of the raw layer and of the loads' run-history effects.

These answer operational questions: how many copies of an observation were
fetched and which one silver keeps, how late payloads arrive, whether raw
still satisfies its storage rules, which JSON paths and types payloads carry,
and what the freeze-on-first-load semantics of the incremental loads cost.
"""

from __future__ import annotations

from collections import Counter
from datetime import datetime

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cumulus.functions import jsontext
from cumulus.functions.jsontext import json_kind
from cumulus.functions.payload import parse_payload
from cumulus.functions.times import wall_time
from cumulus.operators.keys import anti_join, join_on_key, semi_join
from cumulus.plans import gold
from cumulus.plans import silver as silver_sql
from cumulus.plans.gold import daily_stats, history_rows, observation_date
from cumulus.plans.silver import SILVER_COLUMNS, deduplicate
from cumulus.schemas import OBSERVATION_KEY

TS = "source_observation_ts"
def _newest():
    return F.struct("ingestion_ts", "ingestion_id")
NULL_SAFE = ("city_id",)


def _utc_micros(ntz_col: str):
    """Microseconds since the epoch of a UTC wall-clock ``timestamp_ntz``."""
    return F.unix_micros(F.col(ntz_col).cast("timestamp"))


def observation_copies(typed: DataFrame) -> DataFrame:
    """Observations fetched more than once: copies, disagreement, and the kept copy."""
    return (
        typed.groupBy("city_id", TS)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.size(F.collect_set("temperature_celsius")).cast("long").alias("distinct_temperatures"),
            F.size(F.collect_set("humidity_percent")).cast("long").alias("distinct_humidities"),
            F.min("ingestion_ts").alias("first_ingestion_ts"),
            F.max("ingestion_ts").alias("last_ingestion_ts"),
            F.max_by("ingestion_id", _newest()).alias("kept_ingestion_id"),
        )
        .where(F.col("copies") >= 2)
    )


def raw_ingestion_lag(typed: DataFrame) -> DataFrame:
    """Per observation date: how long after the observation payloads were fetched."""
    lag = (_utc_micros("ingestion_ts") - F.unix_micros(F.col(TS))) / F.lit(1_000_000.0)
    return (
        typed.withColumn("_lag", lag)
        .withColumn("observation_date", observation_date())
        .groupBy("observation_date")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.avg("_lag").alias("mean_lag_seconds"),
            F.max("_lag").alias("max_lag_seconds"),
            F.count_if(F.col("_lag") > 3600).alias("late_rows"),
            F.count_if(F.col("_lag") < 0).alias("early_rows"),
        )
    )


def late_arrivals(typed: DataFrame, late_seconds: int = 3600) -> DataFrame:
    """Observations first fetched more than ``late_seconds`` after they were made."""
    firsts = typed.groupBy("city_id", TS).agg(F.min("ingestion_ts").alias("first_ingestion_ts"))
    lag_us = _utc_micros("first_ingestion_ts") - F.unix_micros(F.col(TS))
    return firsts.where(lag_us > F.lit(late_seconds * 1_000_000)).select(
        "city_id",
        TS,
        "first_ingestion_ts",
        F.floor(lag_us / F.lit(1_000_000.0)).cast("long").alias("lag_seconds"),
        observation_date().alias("observation_date"),
    )


RAW_RULES = ("id_null", "id_too_long", "id_repeated", "ts_null", "payload_null", "payload_invalid")


def raw_constraint_check(raw: DataFrame, max_id_length: int = 50) -> DataFrame:
    """Rows of the raw table breaking each storage rule; every rule is listed."""
    ident, payload = F.col("ingestion_id"), F.col("payload")
    counts = raw.agg(
        F.count_if(ident.isNull()).alias("id_null"),
        F.count_if(F.length(ident) > max_id_length).alias("id_too_long"),
        F.count_if(F.col("ingestion_ts").isNull()).alias("ts_null"),
        F.count_if(payload.isNull()).alias("payload_null"),
        F.count_if(payload.isNotNull() & json_kind(payload).isNull()).alias("payload_invalid"),
    )
    simple = [r for r in RAW_RULES if r != "id_repeated"]
    stacked = counts.select(
        F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.col(r).alias("violations")) for r in simple])).alias("s")
    ).select("s.rule", "s.violations")
    repeated = (
        raw.where(ident.isNotNull())
        .groupBy("ingestion_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("violations"))
        .select(F.lit("id_repeated").alias("rule"), "violations")
    )
    return stacked.unionByName(repeated)


_DRIFT_SCHEMA = T.StructType(
    [
        T.StructField("ingestion_date", T.DateType()),
        T.StructField("path", T.StringType()),
        T.StructField("json_type", T.StringType()),
        T.StructField("payloads", T.LongType()),
    ]
)


def _drift_counts(batches):
    for pdf in batches:
        counts: Counter = Counter()
        for day, text in zip(pdf["ingestion_date"], pdf["payload"]):
            for path, kind in jsontext.document_paths(text):
                counts[(day, path, kind)] += 1
        if counts:
            yield pd.DataFrame(
                [(d, p, k, n) for (d, p, k), n in counts.items()],
                columns=["ingestion_date", "path", "json_type", "payloads"],
            )


def schema_drift_report(raw: DataFrame) -> DataFrame:
    """Per ingestion date, every JSON path of the payloads with its type and payload count.

    Each Arrow batch is walked in Python and pre-counted; Spark then sums the
    per-batch counts, so only (date, path, type) tuples are shuffled.
    """
    per_batch = raw.select(F.to_date("ingestion_ts").alias("ingestion_date"), "payload").mapInPandas(
        _drift_counts, _DRIFT_SCHEMA
    )
    return per_batch.groupBy("ingestion_date", "path", "json_type").agg(F.sum("payloads").alias("payloads"))


# The payload fields silver types, with the JSON type each should have.
EXPECTED_TYPES = {
    "$.dt": (("dt",), "number"),
    "$.id": (("id",), "number"),
    "$.coord.lon": (("coord", "lon"), "number"),
    "$.coord.lat": (("coord", "lat"), "number"),
    "$.main.temp": (("main", "temp"), "number"),
    "$.main.humidity": (("main", "humidity"), "number"),
    "$.name": (("name",), "string"),
    "$.sys.country": (("sys", "country"), "string"),
    "$.weather[0].main": (("weather", 0, "main"), "string"),
    "$.weather[0].description": (("weather", 0, "description"), "string"),
}

_TYPE_CHANGE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("json_type", T.StringType()),
        T.StructField("ingestion_ts", T.TimestampNTZType()),
    ]
)


def _type_changes(batches):
    paths = {label: steps for label, (steps, _) in EXPECTED_TYPES.items()}
    for pdf in batches:
        out = []
        for ts, text in zip(pdf["ingestion_ts"], pdf["payload"]):
            found = jsontext.types_at(text, paths)
            if found is None or found["$.dt"] == "absent":
                continue
            for label, (_, expected) in EXPECTED_TYPES.items():
                kind = found[label]
                if kind not in ("absent", "null") and kind != expected:
                    out.append((label, kind, ts))
        if out:
            yield pd.DataFrame(out, columns=["path", "json_type", "ingestion_ts"])


def field_type_changes(raw: DataFrame) -> DataFrame:
    """Payload fields whose JSON type differs from what the silver columns expect."""
    changes = raw.select("ingestion_ts", "payload").mapInPandas(_type_changes, _TYPE_CHANGE_SCHEMA)
    return changes.groupBy("path", "json_type").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("ingestion_ts").alias("first_ingestion_ts"),
        F.max("ingestion_ts").alias("last_ingestion_ts"),
    )


def humidity_range_violations(silver: DataFrame) -> DataFrame:
    """Silver rows with a humidity below 0 or above 100 percent."""
    h = F.col("humidity_percent")
    return silver.where((h < 0) | (h > 100)).select("city_id", TS, "ingestion_id", "humidity_percent")


def instant_key_collisions(typed: DataFrame) -> DataFrame:
    """Instants at which more than one city reported (null counts as one city)."""
    return (
        typed.groupBy(TS)
        .agg(
            (F.countDistinct("city_id") + F.max(F.col("city_id").isNull().cast("long"))).alias("cities"),
            F.count(F.lit(1)).alias("rows"),
            F.max_by("city_id", _newest()).alias("kept_city_id"),
        )
        .where(F.col("cities") > 1)
    )


def duplicate_payload_fetches(raw: DataFrame) -> DataFrame:
    """Per city, answers fetched more than once byte for byte.

    Payloads are grouped by their SHA-256 digest and length, so only 40 bytes
    per row are shuffled instead of the whole text.
    """
    city = parse_payload(F.col("payload"))["id"].try_cast("int")
    groups = (
        raw.select(F.sha2(F.col("payload"), 256).alias("_digest"), F.length("payload").alias("_len"), city.alias("city_id"))
        .groupBy("_digest", "_len")
        .agg(F.count(F.lit(1)).alias("n"), F.first("city_id").alias("city_id"))
        .where("n >= 2")
    )
    return groups.groupBy("city_id").agg(
        F.count(F.lit(1)).alias("repeated_payloads"),
        F.sum(F.col("n") - 1).alias("extra_fetches"),
        F.max("n").alias("max_copies"),
    )


def late_corrections_ignored(typed: DataFrame, cutoff: datetime) -> DataFrame:
    """Keys stored by the first load whose later copies were ignored by the second."""
    cut = wall_time(cutoff)
    stored = deduplicate(typed.where(F.col("ingestion_ts") < cut))
    newest = deduplicate(typed)
    late_keys = typed.where(F.col("ingestion_ts") >= cut).select(*OBSERVATION_KEY)
    touched = semi_join(stored, late_keys, OBSERVATION_KEY, NULL_SAFE)
    left = touched.select(
        *OBSERVATION_KEY,
        F.col("ingestion_id").alias("stored_ingestion_id"),
        F.col("temperature_celsius").alias("stored_temperature_celsius"),
        F.col("humidity_percent").alias("_sh"),
    )
    right = newest.select(
        *OBSERVATION_KEY,
        F.col("ingestion_id").alias("newest_ingestion_id"),
        F.col("temperature_celsius").alias("newest_temperature_celsius"),
        F.col("humidity_percent").alias("_nh"),
    )
    joined = join_on_key(left, right, OBSERVATION_KEY, "inner", NULL_SAFE)
    same = F.col("stored_temperature_celsius").eqNullSafe(F.col("newest_temperature_celsius")) & F.col(
        "_sh"
    ).eqNullSafe(F.col("_nh"))
    return joined.select(
        *OBSERVATION_KEY,
        "stored_ingestion_id",
        "newest_ingestion_id",
        "stored_temperature_celsius",
        "newest_temperature_celsius",
        (~same).alias("values_differ"),
    )


def silver_rebuild_vs_incremental_diff(typed: DataFrame, cutoff: datetime) -> DataFrame:
    """Keys whose kept copy differs between a rebuild and the two incremental loads.

    Only keys of the first load can differ: the second load adds the
    rebuild's own rows for every other key.
    """
    cut = wall_time(cutoff)
    first = deduplicate(typed.where(F.col("ingestion_ts") < cut)).select(
        *OBSERVATION_KEY, F.col("ingestion_id").alias("incremental_ingestion_id"), F.col("temperature_celsius").alias("_it")
    )
    rebuilt = deduplicate(typed).select(
        *OBSERVATION_KEY, F.col("ingestion_id").alias("rebuilt_ingestion_id"), F.col("temperature_celsius").alias("_rt")
    )
    joined = join_on_key(rebuilt, first, OBSERVATION_KEY, "inner", NULL_SAFE)
    return joined.where(F.col("rebuilt_ingestion_id") != F.col("incremental_ingestion_id")).select(
        *OBSERVATION_KEY,
        "rebuilt_ingestion_id",
        "incremental_ingestion_id",
        (~F.col("_rt").eqNullSafe(F.col("_it"))).alias("temperature_changed"),
    )


def two_run_daily_tables(typed: DataFrame, cutoff: datetime) -> tuple[DataFrame, DataFrame]:
    """Daily tables after two runs around ``cutoff``: (frozen append mode, refresh mode)."""
    cut = wall_time(cutoff)
    s1 = deduplicate(typed.where(F.col("ingestion_ts") < cut)).select(*SILVER_COLUMNS)
    added = anti_join(deduplicate(typed).select(*SILVER_COLUMNS), s1, OBSERVATION_KEY, NULL_SAFE)
    s2 = s1.unionByName(added)
    d1 = daily_stats(s1)
    d2 = daily_stats(s2)
    key = ["observation_date", "city_id"]
    frozen = d1.unionByName(anti_join(d2, d1, key))
    touched = added.select(observation_date().alias("observation_date")).distinct()
    refreshed = d1.join(touched, "observation_date", "left_anti").unionByName(
        d2.join(touched, "observation_date", "left_semi")
    )
    return frozen, refreshed


def daily_frozen_vs_refresh_diff(typed: DataFrame, cutoff: datetime) -> DataFrame:
    """Day-city rows where the frozen daily table and the refreshed one differ."""
    frozen, refreshed = two_run_daily_tables(typed, cutoff)
    f = frozen.select(
        "observation_date", "city_id",
        F.col("observation_count").alias("frozen_count"), F.col("avg_temperature_celsius").alias("frozen_avg"),
        F.col("min_temperature_celsius").alias("_fmin"), F.col("max_temperature_celsius").alias("_fmax"),
        F.lit(True).alias("_f"),
    )
    r = refreshed.select(
        "observation_date", "city_id",
        F.col("observation_count").alias("refreshed_count"), F.col("avg_temperature_celsius").alias("refreshed_avg"),
        F.col("min_temperature_celsius").alias("_rmin"), F.col("max_temperature_celsius").alias("_rmax"),
        F.lit(True).alias("_r"),
    )
    both = join_on_key(f, r, ["observation_date", "city_id"], "full_outer")
    same = (
        F.col("_f").isNotNull() & F.col("_r").isNotNull()
        & (F.col("frozen_count") == F.col("refreshed_count"))
        & F.col("frozen_avg").eqNullSafe(F.col("refreshed_avg"))
        & F.col("_fmin").eqNullSafe(F.col("_rmin"))
        & F.col("_fmax").eqNullSafe(F.col("_rmax"))
    )
    return both.where(~same).select(
        "observation_date", "city_id", "frozen_count", "refreshed_count", "frozen_avg", "refreshed_avg"
    )


def daily_history_reconciliation(silver: DataFrame) -> DataFrame:
    """Day-city pairs whose history row count and daily observation count disagree."""
    key = ["observation_date", "city_id"]
    h = history_rows(silver).groupBy(*key).agg(F.count(F.lit(1)).alias("history_rows"))
    d = daily_stats(silver).groupBy(*key).agg(F.sum("observation_count").cast("long").alias("daily_count"))
    both = join_on_key(h, d, key, "full_outer", ("city_id",))
    both = both.fillna(0, ["history_rows", "daily_count"])
    return both.where(F.col("history_rows") != F.col("daily_count")).select(*key, "history_rows", "daily_count")



# Reference SQL (DuckDB) for the audits.
_TYPED = "WITH " + silver_sql.TYPED_CTE
OBSERVATION_COPIES_SQL = _TYPED + """
SELECT city_id, source_observation_ts, count(*) AS copies,
    count(DISTINCT temperature_celsius) AS distinct_temperatures,
    count(DISTINCT humidity_percent) AS distinct_humidities,
    min(ingestion_ts) AS first_ingestion_ts, max(ingestion_ts) AS last_ingestion_ts,
    arg_max(ingestion_id, ingestion_ts::VARCHAR || ingestion_id) AS kept_ingestion_id
FROM typed GROUP BY 1, 2 HAVING count(*) >= 2"""
RAW_INGESTION_LAG_SQL = _TYPED + """,
lagged AS (SELECT *, (epoch_us(CAST(ingestion_ts AS TIMESTAMP)) - epoch_us(source_observation_ts)) / 1000000.0 AS lag FROM typed)
SELECT CAST(source_observation_ts AS DATE) AS observation_date, count(*) AS rows,
    avg(lag) AS mean_lag_seconds, max(lag) AS max_lag_seconds,
    count(*) FILTER (WHERE lag > 3600) AS late_rows, count(*) FILTER (WHERE lag < 0) AS early_rows
FROM lagged GROUP BY 1"""
LATE_ARRIVALS_SQL = _TYPED + """,
firsts AS (SELECT city_id, source_observation_ts, min(ingestion_ts) AS first_ingestion_ts FROM typed GROUP BY 1, 2)
SELECT city_id, source_observation_ts, first_ingestion_ts,
    CAST(floor((epoch_us(CAST(first_ingestion_ts AS TIMESTAMP)) - epoch_us(source_observation_ts)) / 1000000.0) AS BIGINT) AS lag_seconds,
    CAST(source_observation_ts AS DATE) AS observation_date
FROM firsts
WHERE epoch_us(CAST(first_ingestion_ts AS TIMESTAMP)) - epoch_us(source_observation_ts) > 3600000000"""
RAW_CONSTRAINT_CHECK_SQL = """
SELECT 'id_null' AS rule, count(*) FILTER (WHERE ingestion_id IS NULL) AS violations FROM weather_raw
UNION ALL SELECT 'id_too_long', count(*) FILTER (WHERE length(ingestion_id) > 50) FROM weather_raw
UNION ALL SELECT 'id_repeated', coalesce(sum(n), 0) FROM (
    SELECT count(*) AS n FROM weather_raw WHERE ingestion_id IS NOT NULL GROUP BY ingestion_id HAVING count(*) > 1)
UNION ALL SELECT 'ts_null', count(*) FILTER (WHERE ingestion_ts IS NULL) FROM weather_raw
UNION ALL SELECT 'payload_null', count(*) FILTER (WHERE payload IS NULL) FROM weather_raw
UNION ALL SELECT 'payload_invalid', count(*) FILTER (WHERE payload IS NOT NULL AND NOT json_valid(payload)) FROM weather_raw"""


def _json_kind_sql(expr: str) -> str:
    return f"""CASE json_type({expr})
        WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
        WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END"""


def _found_sql(path: str, expected: str) -> str:
    kind = _json_kind_sql(f"payload, '{path}'")
    return (
        f"SELECT '{path}' AS path, '{expected}' AS expected, {kind} AS json_type, ingestion_ts "
        f"FROM with_dt WHERE json_exists(payload, '{path}')"
    )


FIELD_TYPE_CHANGES_SQL = (
    "WITH with_dt AS (SELECT * FROM weather_raw WHERE json_valid(payload) AND json_exists(payload, '$.dt')),\n"
    + "found AS (\n"
    + "\nUNION ALL\n".join(_found_sql(path, expected) for path, (_, expected) in EXPECTED_TYPES.items())
    + """)
SELECT path, json_type, count(*) AS rows, min(ingestion_ts) AS first_ingestion_ts, max(ingestion_ts) AS last_ingestion_ts
FROM found WHERE json_type <> 'null' AND json_type <> expected GROUP BY 1, 2"""
)
HUMIDITY_RANGE_VIOLATIONS_SQL = "WITH " + silver_sql.SILVER_CTES + """
SELECT city_id, source_observation_ts, ingestion_id, humidity_percent FROM silver
WHERE humidity_percent < 0 OR humidity_percent > 100"""
INSTANT_KEY_COLLISIONS_SQL = _TYPED + """,
ranked AS (SELECT *, row_number() OVER (PARTITION BY source_observation_ts
    ORDER BY ingestion_ts DESC, ingestion_id DESC) AS rn FROM typed)
SELECT source_observation_ts,
    count(DISTINCT city_id) + max(CASE WHEN city_id IS NULL THEN 1 ELSE 0 END) AS cities,
    count(*) AS rows,
    max(CASE WHEN rn = 1 THEN city_id END) AS kept_city_id
FROM ranked GROUP BY 1
HAVING count(DISTINCT city_id) + max(CASE WHEN city_id IS NULL THEN 1 ELSE 0 END) > 1"""
DUPLICATE_PAYLOAD_FETCHES_SQL = """
WITH groups AS (
    SELECT payload, count(*) AS n, TRY_CAST(json_extract_string(any_value(payload), '$.id') AS INTEGER) AS city_id
    FROM weather_raw GROUP BY payload HAVING count(*) >= 2)
SELECT city_id, count(*) AS repeated_payloads, sum(n - 1) AS extra_fetches, max(n) AS max_copies
FROM groups GROUP BY 1"""
LATE_CORRECTIONS_IGNORED_SQL = "WITH " + silver_sql.TWO_LOAD_CTES + """
SELECT f.city_id, f.source_observation_ts,
    f.ingestion_id AS stored_ingestion_id, s.ingestion_id AS newest_ingestion_id,
    f.temperature_celsius AS stored_temperature_celsius, s.temperature_celsius AS newest_temperature_celsius,
    (f.temperature_celsius IS DISTINCT FROM s.temperature_celsius
        OR f.humidity_percent IS DISTINCT FROM s.humidity_percent) AS values_differ
FROM first_load f
JOIN silver s ON s.city_id IS NOT DISTINCT FROM f.city_id AND s.source_observation_ts = f.source_observation_ts
WHERE EXISTS (SELECT 1 FROM typed t WHERE t.city_id IS NOT DISTINCT FROM f.city_id
    AND t.source_observation_ts = f.source_observation_ts AND t.ingestion_ts >= TIMESTAMP '2025-04-15 00:00:00')"""
SILVER_REBUILD_VS_INCREMENTAL_DIFF_SQL = "WITH " + silver_sql.TWO_LOAD_CTES + """
SELECT r.city_id, r.source_observation_ts, r.ingestion_id AS rebuilt_ingestion_id,
    i.ingestion_id AS incremental_ingestion_id,
    r.temperature_celsius IS DISTINCT FROM i.temperature_celsius AS temperature_changed
FROM silver r JOIN silver_two_loads i
    ON i.city_id IS NOT DISTINCT FROM r.city_id AND i.source_observation_ts = r.source_observation_ts
WHERE r.ingestion_id <> i.ingestion_id"""
DAILY_FROZEN_VS_REFRESH_DIFF_SQL = "WITH " + gold.TWO_RUN_DAILY_CTES + """
SELECT coalesce(f.observation_date, r.observation_date) AS observation_date,
    coalesce(f.city_id, r.city_id) AS city_id,
    f.observation_count AS frozen_count, r.observation_count AS refreshed_count,
    f.avg_temperature_celsius AS frozen_avg, r.avg_temperature_celsius AS refreshed_avg
FROM frozen f FULL OUTER JOIN refreshed r ON f.observation_date = r.observation_date AND f.city_id = r.city_id
WHERE f.observation_date IS NULL OR r.observation_date IS NULL
    OR f.observation_count <> r.observation_count
    OR f.avg_temperature_celsius IS DISTINCT FROM r.avg_temperature_celsius
    OR f.min_temperature_celsius IS DISTINCT FROM r.min_temperature_celsius
    OR f.max_temperature_celsius IS DISTINCT FROM r.max_temperature_celsius"""
DAILY_HISTORY_RECONCILIATION_SQL = "WITH " + silver_sql.SILVER_CTES + """,
h AS (SELECT CAST(source_observation_ts AS DATE) AS observation_date, city_id, count(*) AS history_rows
    FROM silver WHERE temperature_celsius IS NOT NULL GROUP BY 1, 2),
d AS (SELECT observation_date, city_id, sum(observation_count) AS daily_count FROM (""" + gold.daily_sql("silver") + """) GROUP BY 1, 2)
SELECT coalesce(h.observation_date, d.observation_date) AS observation_date, coalesce(h.city_id, d.city_id) AS city_id,
    coalesce(h.history_rows, 0) AS history_rows, coalesce(d.daily_count, 0) AS daily_count
FROM h FULL OUTER JOIN d ON h.observation_date = d.observation_date AND h.city_id IS NOT DISTINCT FROM d.city_id
WHERE coalesce(h.history_rows, 0) <> coalesce(d.daily_count, 0)"""
