"""Streaming loads: raw to silver, silver to the gold tables, API answers to raw."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cumulus.operators.keys import anti_join
from cumulus.plans import api as recorded_sql
from cumulus.plans import gold
from cumulus.plans.loads import insert_if_absent, replace_all, replace_dates
from cumulus.plans.silver import load_silver
from cumulus.schemas import DAILY, HISTORY, RAW, SILVER, TableSpec
from cumulus.sources import recorded
from cumulus.sources.tables import MAX_PRUNED_DATES, Warehouse, stage

API_RESPONSES_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("round_id", T.LongType()),
        T.StructField("location_id", T.LongType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("latency_ms", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)


def file_stream(spark: SparkSession, path: str, schema: T.StructType, max_files: int | None = None) -> DataFrame:
    """Parquet files under ``path`` (a folder or a single file) as a stream."""
    reader = spark.readStream.schema(schema)
    if path.endswith(".parquet"):
        # The file source treats a plain path as a folder; a glob that matches
        # just this file lets it stream a single file.
        path = path[:-1] + "[t]"
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def run(
    stream: DataFrame,
    handle: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "append",
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start ``handle`` on every micro-batch; with ``available_now`` wait until all input is done."""
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(handle).option("checkpointLocation", checkpoint)
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.trigger(processingTime=processing_time or "1 second").start()


def silver_stream(wh: Warehouse, raw_stream: DataFrame, checkpoint: str, **kw) -> StreamingQuery:
    """Raw to silver: each micro-batch is typed, de-duplicated and adds only new keys.

    An untypable value fails its micro-batch before it writes, which stops
    the stream; the batch is retried from the checkpoint after a fix.
    """
    wh.create_if_absent(SILVER)
    return run(raw_stream.select(*RAW.columns), lambda df, _: load_silver(wh, df), checkpoint, **kw)


def silver_table_stream(wh: Warehouse, max_files: int | None = None) -> DataFrame:
    """The stored silver table read as a stream of its new files."""
    wh.create_if_absent(SILVER)
    schema = Warehouse.stored_schema(SILVER)
    return file_stream(wh.spark, wh.path(SILVER), schema, max_files).select(*SILVER.columns)


def history_stream(wh: Warehouse, silver: DataFrame, checkpoint: str, **kw) -> StreamingQuery:
    """Silver to history: every micro-batch adds rows whose key history lacks."""
    wh.create_if_absent(HISTORY)

    def handle(df: DataFrame, _: int) -> None:
        insert_if_absent(wh, HISTORY, gold.history_rows(df), key_unique=True)

    return run(silver, handle, checkpoint, **kw)


LATEST_STREAM = TableSpec(
    name="gold_weather_latest_stream",
    schema=T.StructType(
        [
            T.StructField("city_id", T.IntegerType(), False),
            T.StructField("city_name", T.StringType()),
            T.StructField("country_code", T.StringType()),
            T.StructField("source_observation_ts", T.TimestampType(), False),
            T.StructField("latest_temperature_celsius", T.FloatType()),
            T.StructField("latest_humidity_percent", T.IntegerType()),
            T.StructField("ingestion_ts", T.TimestampNTZType(), False),
        ]
    ),
    key=("city_id",),
    required=("city_id", "source_observation_ts", "ingestion_ts"),
)

_LATEST_VALUES = ["city_name", "country_code", "latest_temperature_celsius", "latest_humidity_percent"]


def latest_stream(wh: Warehouse, silver: DataFrame, checkpoint: str, **kw) -> StreamingQuery:
    """Upsert each city's newest reading; an older late row never replaces a newer one."""
    wh.create_if_absent(LATEST_STREAM)

    def handle(df: DataFrame, _: int) -> None:
        batch = df.where(F.col("city_id").isNotNull()).select(
            "city_id",
            "city_name",
            "country_code",
            "source_observation_ts",
            F.col("temperature_celsius").alias("latest_temperature_celsius"),
            F.col("humidity_percent").alias("latest_humidity_percent"),
            "ingestion_ts",
        )
        both = wh.read(LATEST_STREAM).unionByName(batch)
        order = F.struct("source_observation_ts", "ingestion_ts")
        newest = both.groupBy("city_id").agg(
            F.max_by(F.struct(*_LATEST_VALUES, "source_observation_ts", "ingestion_ts"), order).alias("_r")
        )
        rows = newest.select("city_id", *[F.col("_r")[c].alias(c) for c in LATEST_STREAM.columns if c != "city_id"])
        replace_all(wh, LATEST_STREAM, rows, key_unique=True)

    return run(silver, handle, checkpoint, **kw)


DAILY_STREAM = TableSpec(
    name="gold_temperature_daily_stream",
    # As the daily table, except that a null city is kept as its own group.
    schema=T.StructType([T.StructField("city_id", T.IntegerType()) if f.name == "city_id" else f for f in DAILY.schema.fields]),
    key=("observation_date", "city_id", "city_name", "country_code"),
    required=("observation_date",),
    partition_by="observation_date",
    null_safe_key=("city_id", "city_name", "country_code"),
)


def daily_stream(wh: Warehouse, silver: DataFrame, checkpoint: str, **kw) -> StreamingQuery:
    """Daily statistics kept current as observations arrive, however late.

    Spark's streaming aggregation holds each group's running state in its
    state store (no watermark, so nothing is dropped) and emits the groups a
    micro-batch changed; those rows replace their stored versions, date by
    date.
    """
    wh.create_if_absent(DAILY_STREAM)
    groups = (
        gold.with_temperature(silver)
        .withColumn("observation_date", gold.observation_date())
        .groupBy(*gold.DAILY_GROUP)
        .agg(*gold.daily_aggregates())
    )

    def handle(df: DataFrame, _: int) -> None:
        changed = stage(df, "daily_changed")
        # The dates one micro-batch changed: bounded by the calendar; past the
        # bound the stored rows of every date are read instead.
        found = changed.select("observation_date").distinct().limit(MAX_PRUNED_DATES + 1).collect()
        if not found:
            return
        dates = [r[0] for r in found] if len(found) <= MAX_PRUNED_DATES else None
        kept = anti_join(wh.read(DAILY_STREAM, dates=dates), changed, DAILY_STREAM.key, DAILY_STREAM.null_safe_key)
        replace_dates(wh, DAILY_STREAM, kept.unionByName(changed.select(*DAILY_STREAM.columns)))

    return run(groups, handle, checkpoint, output_mode="update", **kw)


def api_ingest_stream(wh: Warehouse, responses: DataFrame, checkpoint: str, **kw) -> StreamingQuery:
    """Recorded API answers to raw as they arrive; unusable ones go to quarantine."""
    return run(responses, lambda df, _: recorded.ingest(wh, df), checkpoint, **kw)


API_HEALTH = TableSpec(
    name="api_health_15min",
    schema=T.StructType(
        [
            T.StructField("window_start", T.TimestampType(), False),
            T.StructField("requests", T.LongType()),
            T.StructField("failed", T.LongType()),
            T.StructField("no_response", T.LongType()),
            T.StructField("max_latency_ms", T.IntegerType()),
        ]
    ),
    key=("window_start",),
    required=("window_start",),
)


def api_health_stream(wh: Warehouse, responses: DataFrame, checkpoint: str, **kw) -> StreamingQuery:
    """Requests, failures, timeouts and slowest answer per 15-minute window, late rows included."""
    wh.create_if_absent(API_HEALTH)
    windows = (
        recorded.classified(responses)
        .groupBy(F.window("requested_at", "15 minutes").alias("w"))
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count_if(~F.col("usable")).alias("failed"),
            F.count_if(F.col("status_code").isNull()).alias("no_response"),
            F.max("latency_ms").alias("max_latency_ms"),
        )
        .select(F.col("w.start").alias("window_start"), "requests", "failed", "no_response", "max_latency_ms")
    )

    def handle(df: DataFrame, _: int) -> None:
        changed = stage(df, "health_changed")
        kept = anti_join(wh.read(API_HEALTH), changed, API_HEALTH.key)
        replace_all(wh, API_HEALTH, kept.unionByName(changed))

    return run(windows, handle, checkpoint, output_mode="update", **kw)


# Reference SQL (DuckDB) for the final state of the API health windows.
API_HEALTH_STREAM_SQL = "WITH " + recorded_sql.CLASSIFIED_CTE + """
SELECT time_bucket(INTERVAL 15 MINUTE, requested_at) AS window_start, count(*) AS requests,
    count(*) FILTER (WHERE NOT usable) AS failed, count(*) FILTER (WHERE status_code IS NULL) AS no_response,
    max(latency_ms) AS max_latency_ms
FROM classified GROUP BY 1"""
