"""The whole chain as stored loads, and its incremental and audit variants.

``run_chain`` loads silver from raw and then history, daily and latest from
the stored silver, validating each table's rows before its write.  A failing
step leaves its own table unchanged; earlier steps keep their writes.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cumulus.functions import payload as pl
from cumulus.functions.times import instant, wall_time
from cumulus.operators.quality import ConstraintViolation
from cumulus.plans import gold
from cumulus.plans import silver as silver_sql
from cumulus.plans.loads import LoadResult, insert_if_absent
from cumulus.plans.silver import load_silver, parsed, raw_before, raw_until, silver_rows, typed_from_parsed, with_event_time
from cumulus.schemas import DAILY, HISTORY, LATEST, RAW, SILVER, TableSpec
from cumulus.sources.tables import Warehouse, stage


@dataclass
class StepOutcome:
    result: LoadResult
    error: str | None = None


def attempt(table: str, step) -> StepOutcome:
    try:
        return StepOutcome(step())
    except (ConstraintViolation, PySparkException) as err:
        # A refused load still tells what it read and dropped.
        result = getattr(err, "result", None) or LoadResult(table)
        return StepOutcome(result, error=str(err).splitlines()[0])


def run_chain(
    wh: Warehouse, raw: DataFrame, as_of: datetime | None = None, incremental: bool = False
) -> dict[str, StepOutcome]:
    """Raw to silver, then history, daily and latest over the stored silver.

    With ``incremental`` history and daily read only the silver date
    partitions this run's silver load wrote to.  That equals reading all of
    silver as long as every earlier run completed; the default reads all.
    """
    out = {"silver": attempt(SILVER.name, lambda: load_silver(wh, raw))}
    wh.create_if_absent(SILVER)
    stored = wh.read(SILVER)
    touched = out["silver"].result.dates_written if incremental and out["silver"].error is None else None
    gold_input = wh.read(SILVER, dates=touched) if touched is not None else stored
    out["history"] = attempt(HISTORY.name, lambda: gold.load_history(wh, gold_input))
    out["daily"] = attempt(DAILY.name, lambda: gold.load_daily(wh, gold_input))
    latest_input = stored
    if touched is not None:
        wh.create_if_absent(LATEST)
        latest_input = gold_input.unionByName(stored_latest_as_silver(wh.read(LATEST)))
    out["latest"] = attempt(LATEST.name, lambda: gold.load_latest(wh, latest_input, as_of))
    return out


def stored_latest_as_silver(latest: DataFrame) -> DataFrame:
    """The stored snapshot's rows shaped as silver rows, to merge with new silver.

    Silver holds one row per city and instant, so a stored reading never ties
    with a new one and its ingestion columns are not needed for ordering.
    """
    return latest.select(
        "source_observation_ts",
        F.lit(None).cast("string").alias("ingestion_id"),
        F.lit(None).cast("timestamp_ntz").alias("ingestion_ts"),
        "city_name",
        "city_id",
        "country_code",
        F.lit(None).cast("float").alias("city_longitude"),
        F.lit(None).cast("float").alias("city_latitude"),
        F.col("latest_temperature_celsius").alias("temperature_celsius"),
        F.col("latest_humidity_percent").alias("humidity_percent"),
        F.lit(None).cast("string").alias("weather_main"),
        F.lit(None).cast("string").alias("weather_description"),
    )


CHAIN_TABLES = {"silver": SILVER, "history": HISTORY, "daily": DAILY, "latest": LATEST}


def chain_report(spark: SparkSession, wh: Warehouse, outcomes: dict[str, StepOutcome]) -> DataFrame:
    """One row per table: rows after the run and rows this run wrote."""
    rows = []
    for step, spec in CHAIN_TABLES.items():
        wh.create_if_absent(spec)
        rows.append((spec.name, wh.count(spec), outcomes[step].result.written))
    return spark.createDataFrame(rows, "table_name string, rows_after bigint, rows_added bigint")


def load_metrics(spark: SparkSession, outcomes: dict[str, StepOutcome]) -> DataFrame:
    """Rows read, dropped per filter and written, per load of one chain run."""
    rows = []
    for step, outcome in outcomes.items():
        res = outcome.result
        rows.append((step, "read", res.read))
        rows.extend((step, name, n) for name, n in res.dropped.items())
        rows.append((step, "written", res.written))
    return spark.createDataFrame(rows, "load_name string, metric string, value bigint")


def latest_as_of(raw: DataFrame, t: datetime) -> DataFrame:
    """Each city's latest reading as known at ``t``: raw ingested at or before ``t``."""
    return gold.latest_rows(silver_rows(raw_until(raw, t)), as_of=t)


def freshness_alerts(latest: DataFrame, threshold_minutes: int = 1440) -> DataFrame:
    """Cities whose newest observation was older than the threshold at load time."""
    return latest.where(F.col("freshness_minutes") > threshold_minutes).select(
        "city_id", "city_name", "source_observation_ts", "freshness_minutes"
    )


def two_run_daily(wh: Warehouse, raw: DataFrame, cutoff: datetime, refresh: bool) -> None:
    """Silver and daily loaded twice around ``cutoff``, in append or refresh mode."""
    load_silver(wh, raw_before(raw, cutoff))
    gold.load_daily(wh, wh.read(SILVER))
    second = load_silver(wh, raw, keep_new=refresh)
    if refresh:
        touched = second.added.select(gold.observation_date().alias("observation_date")).distinct()
        gold.refresh_daily(wh, wh.read(SILVER), touched)
    else:
        gold.load_daily(wh, wh.read(SILVER))


WATERMARKS = TableSpec(
    name="silver_watermarks",
    schema=T.StructType(
        [
            T.StructField("high_water_mark", T.TimestampNTZType(), False),
            T.StructField("committed_at", T.TimestampType(), False),
            T.StructField("rows_written", T.LongType(), False),
        ]
    ),
    key=("high_water_mark",),
    required=("high_water_mark", "committed_at"),
)


def load_silver_since_mark(wh: Warehouse, raw: DataFrame, before: datetime | None = None) -> LoadResult:
    """Load only raw rows ingested after the stored high-water mark.

    The mark, the largest ingestion time read, is committed after the silver
    write.  A run that stops in between is simply repeated: the same rows are
    read again and the anti join drops the keys already stored.
    """
    wh.create_if_absent(WATERMARKS)
    mark = wh.read(WATERMARKS).agg(F.max("high_water_mark")).first()[0]
    rows = raw
    if mark is not None:
        rows = rows.where(F.col("ingestion_ts") > wall_time(mark))
        if RAW.partition_by in raw.columns:
            # A stored raw table is partitioned by ingestion date: skip older dates.
            rows = rows.where(F.col(RAW.partition_by) >= F.lit(mark.date()))
    if before is not None:
        rows = rows.where(F.col("ingestion_ts") < wall_time(before))
    result = load_silver(wh, rows)
    if result.high_water_mark is not None:
        commit = wh.spark.createDataFrame(
            [(result.high_water_mark, datetime.now(timezone.utc), result.written)], WATERMARKS.schema
        )
        insert_if_absent(wh, WATERMARKS, commit, key_unique=True)
    return result


QUARANTINE = TableSpec(
    name="silver_quarantine",
    schema=T.StructType(
        [
            T.StructField("ingestion_id", T.StringType(), False),
            T.StructField("field", T.StringType(), False),
            T.StructField("value_text", T.StringType()),
            T.StructField("quarantined_at", T.TimestampType(), False),
        ]
    ),
    key=("ingestion_id", "field"),
    required=("ingestion_id", "field", "quarantined_at"),
)


def load_silver_with_quarantine(wh: Warehouse, raw: DataFrame, now: datetime | None = None, keep_new: bool = False) -> LoadResult:
    """Silver load that sets rows with untypable values aside instead of failing.

    A quarantined row takes no part in de-duplication, so another copy of its
    key may win.  The payload is parsed once for both outcomes.
    """
    p = F.col(pl.PARSED)
    rows = with_event_time(parsed(raw))
    checks = [
        F.when(pl.cast_fails(pl.field_text(p, n), t), F.struct(F.lit(path).alias("field"), pl.field_text(p, n).alias("value_text")))
        for n, (path, t) in pl.SILVER_FIELDS.items()
    ]
    flagged = stage(rows.withColumn("_bad", F.array_compact(F.array(*checks))), "flagged")
    loaded_at = instant(now) if now is not None else F.current_timestamp()
    bad = flagged.where(F.size("_bad") > 0).select(
        "ingestion_id", F.explode("_bad").alias("_v"), loaded_at.alias("quarantined_at")
    ).select("ingestion_id", "_v.field", "_v.value_text", "quarantined_at")
    insert_if_absent(wh, QUARANTINE, bad, key_unique=True)
    good = typed_from_parsed(flagged.where(F.size("_bad") == 0))
    return load_silver(wh, raw, typed=good, keep_new=keep_new)


# Reference SQL (DuckDB) for one chain run into empty tables and its audits.
_CHAIN_CTES = (
    silver_sql.SILVER_CTES
    + ",\nhistory AS (SELECT * FROM silver WHERE temperature_celsius IS NOT NULL),\ndaily AS ("
    + gold.daily_sql("silver")
    + "),\nlatest AS ("
    + gold.latest_sql("silver", "2025-06-10 00:00:00")
    + ")"
)
RAW_TO_GOLD_RUN_SQL = "WITH " + _CHAIN_CTES + """
SELECT 'silver_current_weather' AS table_name, count(*) AS rows_after, count(*) AS rows_added FROM silver
UNION ALL SELECT 'gold_temperature_history', count(*), count(*) FROM history
UNION ALL SELECT 'gold_temperature_daily', count(*), count(*) FROM daily
UNION ALL SELECT 'gold_weather_latest', count(*), count(*) FROM latest"""
LOAD_METRICS_SQL = "WITH " + _CHAIN_CTES + """
SELECT 'silver' AS load_name, 'read' AS metric, (SELECT count(*) FROM weather_raw) AS value
UNION ALL SELECT 'silver', 'dropped_no_event_time', (SELECT count(*) FROM weather_raw) - (SELECT count(*) FROM typed)
UNION ALL SELECT 'silver', 'dropped_duplicate', (SELECT count(*) FROM typed) - (SELECT count(*) FROM silver)
UNION ALL SELECT 'silver', 'written', (SELECT count(*) FROM silver)
UNION ALL SELECT 'history', 'read', (SELECT count(*) FROM silver)
UNION ALL SELECT 'history', 'dropped_no_temperature', (SELECT count(*) FROM silver WHERE temperature_celsius IS NULL)
UNION ALL SELECT 'history', 'written', (SELECT count(*) FROM history)
UNION ALL SELECT 'daily', 'read', (SELECT count(*) FROM silver)
UNION ALL SELECT 'daily', 'dropped_no_temperature', (SELECT count(*) FROM silver WHERE temperature_celsius IS NULL)
UNION ALL SELECT 'daily', 'written', (SELECT count(*) FROM daily)
UNION ALL SELECT 'latest', 'read', (SELECT count(*) FROM silver)
UNION ALL SELECT 'latest', 'dropped_no_city', (SELECT count(*) FROM silver WHERE city_id IS NULL)
UNION ALL SELECT 'latest', 'written', (SELECT count(*) FROM latest)"""
# The profile of each column of the five tables, as relations of the common table expressions above.
NAMED_TABLE_PROFILE_SQL = "WITH " + _CHAIN_CTES.replace("history AS (SELECT *", "history AS (SELECT *, CAST(source_observation_ts AS DATE) AS observation_date") + "\n" + "\nUNION ALL ".join(
    f"""SELECT '{spec.name}' AS table_name, '{field.name}' AS column_name, {position} AS position, '{field.dataType.simpleString()}' AS data_type,
    count(*) AS row_count, count(*) FILTER ({field.name} IS NULL) AS null_count, count(DISTINCT {field.name}) AS distinct_count FROM {relation}"""
    for relation, spec in (("weather_raw", RAW), ("silver", SILVER), ("history", HISTORY), ("daily", DAILY), ("latest", LATEST))
    for position, field in enumerate(spec.schema.fields, 1)
)
LATEST_AS_OF_SQL = (
    "WITH "
    + silver_sql.TYPED_CTE.replace(
        "WHERE json_extract_string(payload, '$.dt') IS NOT NULL",
        "WHERE json_extract_string(payload, '$.dt') IS NOT NULL AND ingestion_ts <= TIMESTAMP '2025-04-15 00:00:00'",
    )
    + ",\nsilver AS ("
    + silver_sql.dedup_sql("typed")
    + ")\n"
    + gold.latest_sql("silver", "2025-04-15 00:00:00")
)
FRESHNESS_ALERTS_SQL = (
    "WITH " + silver_sql.SILVER_CTES + ",\nlatest AS (" + gold.latest_sql("silver", "2025-06-10 00:00:00") + """)
SELECT city_id, city_name, source_observation_ts, freshness_minutes FROM latest WHERE freshness_minutes > 1440"""
)
