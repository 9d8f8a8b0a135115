"""The building blocks of the loads, each runnable on its own over the input tables.

Each function takes a SparkSession and the input folder and returns the
output of one step of the raw-to-gold chain, computed over the whole tables
with the same library code the loads use.  They make every step inspectable
and testable in isolation.  Steps that compare a new batch with stored rows
use two loads around ``SILVER_CUTOFF`` (rows ingested before it form the
stored tables) and the single-city key, the instant alone.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cumulus.functions import payload as pl
from cumulus.functions.jsontext import json_kind
from cumulus.functions.times import instant
from cumulus.jobs import LATEST_AS_OF, SILVER_CUTOFF, read_input, warehouse, weather_raw
from cumulus.operators.keys import anti_join
from cumulus.operators.quality import duplicate_keys, row_rule_counts
from cumulus.operators.ranking import newest_per_group
from cumulus.plans.loads import append_new
from cumulus.plans import gold, silver
from cumulus.schemas import INSTANT_KEY, RAW, SILVER
from cumulus.sources import envelopes, recorded
from cumulus.sources.tables import stage

TS = "source_observation_ts"


def _silver(spark, data_dir, key=silver.OBSERVATION_KEY):
    return silver.silver_rows(weather_raw(spark, data_dir), key)


def _first_and_final(spark, data_dir, key=INSTANT_KEY):
    raw = weather_raw(spark, data_dir)
    first = silver.silver_rows(silver.raw_before(raw, SILVER_CUTOFF), key)
    final = silver.silver_rows(raw, key)
    return first, final


# --- sources and sinks -------------------------------------------------------------------


def ingestion_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable recorded answers wrapped as raw rows: random UUID, UTC request time, payload."""
    wrapped = recorded.envelopes(read_input(spark, data_dir, "api_responses"))
    return wrapped.select(F.expr("uuid()").alias("ingestion_id"), "ingestion_ts", "payload")


def raw_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw table after appending every weather_raw row to an empty one, validated first."""
    wh = warehouse(spark, "raw_append")
    append_new(wh, RAW, weather_raw(spark, data_dir))
    return wh.read(RAW)


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole raw table read with its declared schema, no inference."""
    return spark.read.schema(RAW.schema).parquet(f"{data_dir.rstrip('/')}/weather_raw.parquet")


def constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the silver candidates breaking each storage rule of the silver table."""
    cand = _silver(spark, data_dir)
    counts = row_rule_counts(cand, SILVER)
    counts["duplicate_key"] = duplicate_keys(cand, SILVER.key).count()
    return spark.createDataFrame(sorted(counts.items()), "rule string, violations bigint")


# --- projections and filters -----------------------------------------------------------------


def typed_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw payload flattened into the ten silver columns plus lineage, before any filter."""
    return silver.typed_from_parsed(silver.parsed(weather_raw(spark, data_dir))).select(*silver.SILVER_COLUMNS)


def filter_has_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows whose payload has an observation time (dt present and not null)."""
    return silver.with_event_time(silver.parsed(weather_raw(spark, data_dir))).select(*RAW.columns)


def filter_has_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows with a temperature, the input of history and daily."""
    return gold.with_temperature(_silver(spark, data_dir))


def filter_has_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows with a city, the input of the latest snapshot."""
    return _silver(spark, data_dir).where(F.col("city_id").isNotNull())


def history_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """History rows: five silver columns and the UTC date."""
    return gold.history_rows(_silver(spark, data_dir))


def latest_projection(spark: SparkSession, data_dir: str, as_of: datetime = LATEST_AS_OF) -> DataFrame:
    """Latest rows with renamed measures, load time and freshness."""
    return gold.latest_rows(_silver(spark, data_dir), as_of)


def cte_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver written as one SQL statement of chained common table expressions."""
    view = f"weather_raw_{abs(hash(data_dir)) % 10**8}"
    weather_raw(spark, data_dir).createOrReplaceTempView(view)
    schema = pl.PAYLOAD_SCHEMA.simpleString()
    return spark.sql(
        f"""
        WITH parsed AS (
            SELECT ingestion_id, ingestion_ts, from_json(payload, '{schema}') AS p FROM {view}
        ), typed AS (
            SELECT timestamp_seconds(CAST(p.dt AS BIGINT)) AS source_observation_ts, ingestion_id, ingestion_ts,
                p.name AS city_name, CAST(p.id AS INT) AS city_id, p.sys.country AS country_code,
                CAST(CAST(p.coord.lon AS DECIMAL(10,6)) AS FLOAT) AS city_longitude,
                CAST(CAST(p.coord.lat AS DECIMAL(10,6)) AS FLOAT) AS city_latitude,
                CAST(CAST(p.main.temp AS DECIMAL(10,2)) AS FLOAT) AS temperature_celsius,
                CAST(p.main.humidity AS INT) AS humidity_percent,
                get(p.weather, 0).main AS weather_main, get(p.weather, 0).description AS weather_description
            FROM parsed WHERE p.dt IS NOT NULL
        ), ranked AS (
            SELECT *, row_number() OVER (PARTITION BY city_id, source_observation_ts
                ORDER BY ingestion_ts DESC, ingestion_id DESC) AS rn
            FROM typed
        )
        SELECT * EXCEPT (rn) FROM ranked WHERE rn = 1
        """
    )


# --- joins -----------------------------------------------------------------------------------


def anti_join_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """De-duplicated observations whose instant the first load's silver does not hold."""
    first, final = _first_and_final(spark, data_dir)
    return anti_join(final, first, INSTANT_KEY)


def anti_join_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final silver rows with a temperature whose instant the first load's history lacks."""
    first, final = _first_and_final(spark, data_dir)
    return anti_join(gold.history_rows(final), gold.history_rows(first), INSTANT_KEY)


def anti_join_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final daily groups whose (date, city) the first load's daily table lacks."""
    first, final = _first_and_final(spark, data_dir)
    return anti_join(gold.daily_stats(final), gold.daily_stats(first), ["observation_date", "city_id"])


# --- aggregations ----------------------------------------------------------------------------


def _groups(spark, data_dir):
    return gold.with_temperature(_silver(spark, data_dir)).withColumn("observation_date", gold.observation_date())


def group_by_day_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily groups: UTC date, city, name and country, text compared exactly."""
    return _groups(spark, data_dir).select(*gold.DAILY_GROUP).distinct()


def agg_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean temperature per daily group, taken in double and narrowed to float."""
    t = F.col("temperature_celsius")
    return _groups(spark, data_dir).groupBy(*gold.DAILY_GROUP).agg(
        F.avg(t.cast("double")).cast("float").alias("avg_temperature_celsius")
    )


def agg_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest temperature per daily group."""
    return _groups(spark, data_dir).groupBy(*gold.DAILY_GROUP).agg(F.min("temperature_celsius").alias("min_temperature_celsius"))


def agg_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest temperature per daily group."""
    return _groups(spark, data_dir).groupBy(*gold.DAILY_GROUP).agg(F.max("temperature_celsius").alias("max_temperature_celsius"))


def agg_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations per daily group, narrowed to int."""
    return _groups(spark, data_dir).groupBy(*gold.DAILY_GROUP).agg(F.count(F.lit(1)).cast("int").alias("observation_count"))


# --- windows and top-1 --------------------------------------------------------------------


def rank_by_ingestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows numbered per instant, newest ingestion first (ties: greatest id)."""
    typed = silver.typed_observations(weather_raw(spark, data_dir))
    w = Window.partitionBy(*INSTANT_KEY).orderBy(*silver.newest_first())
    return typed.select(*silver.SILVER_COLUMNS, F.row_number().over(w).alias("rn"))


def rank_by_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows numbered per city, newest observation first, then newest ingestion.

    Rows are numbered within each city's day, and the rows of its later days are
    added, so that no task sorts a whole city.
    """
    rows = stage(_silver(spark, data_dir).withColumn("_day", gold.observation_date()), "silver")
    days = rows.groupBy("city_id", "_day").agg(F.count(F.lit(1)).alias("_n"))
    later = Window.partitionBy("city_id").orderBy(F.col("_day").desc()).rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(F.col("city_id").alias("_city"), F.col("_day").alias("_date"), F.coalesce(F.sum("_n").over(later), F.lit(0)).alias("_later"))
    in_day = Window.partitionBy("city_id", "_day").orderBy(F.col(TS).desc(), F.col("ingestion_ts").desc())
    ranked = rows.withColumn("rn", F.row_number().over(in_day))
    ranked = ranked.join(days, F.col("city_id").eqNullSafe(F.col("_city")) & (F.col("_day") == F.col("_date")))
    return ranked.select(*silver.SILVER_COLUMNS, (F.col("rn") + F.col("_later")).alias("rn"))


def dedup_keep_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest whole copy per instant (the single-city key)."""
    return _silver(spark, data_dir, INSTANT_KEY)


def latest_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each city's newest silver row, all columns, aggregated map-side before the shuffle."""
    rows = _silver(spark, data_dir)
    values = [c for c in silver.SILVER_COLUMNS if c != "city_id"]
    return newest_per_group(
        rows.where(F.col("city_id").isNotNull()), ["city_id"], [TS, "ingestion_ts", "ingestion_id"], values
    ).select(*silver.SILVER_COLUMNS)


# --- scalar functions ----------------------------------------------------------------------


def _parsed(spark, data_dir):
    return silver.parsed(weather_raw(spark, data_dir))


def json_field_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-level fields as text: dt, id and name (null when missing or JSON null)."""
    p = F.col(pl.PARSED)
    return _parsed(spark, data_dir).select("ingestion_id", p["dt"].alias("dt"), p["id"].alias("id"), p["name"].alias("name"))


def json_nested_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nested fields as text; a missing parent gives null."""
    p = F.col(pl.PARSED)
    return _parsed(spark, data_dir).select(
        "ingestion_id",
        p["sys"]["country"].alias("country"),
        p["coord"]["lon"].alias("lon"),
        p["coord"]["lat"].alias("lat"),
        p["main"]["temp"].alias("temp"),
        p["main"]["humidity"].alias("humidity"),
    )


def json_array_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members of the first weather element; null for an empty or absent array."""
    p = F.col(pl.PARSED)
    return _parsed(spark, data_dir).select(
        "ingestion_id", pl.first_weather(p, "main").alias("weather_main"), pl.first_weather(p, "description").alias("weather_description")
    )


def json_serialize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw payload as a JSON document written anew, all members and their types kept; null if it is not JSON."""
    return weather_raw(spark, data_dir).select("ingestion_id", F.to_json(F.try_parse_json("payload")).alias("json"))


def json_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw payload with whether it is one valid JSON value, and its root type."""
    kind = json_kind(F.col("payload"))
    return weather_raw(spark, data_dir).select("ingestion_id", kind.isNotNull().alias("valid"), kind.alias("json_type"))


def cast_integer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact integer casts of dt (bigint), id and humidity (int); text like 65.5 fails."""
    p = F.col(pl.PARSED)
    return silver.with_event_time(_parsed(spark, data_dir)).select(
        "ingestion_id",
        p["dt"].cast("bigint").alias("dt"),
        p["id"].cast("int").alias("city_id"),
        p["main"]["humidity"].cast("int").alias("humidity_percent"),
    )


def cast_decimal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coordinates to decimal(10,6) and temperature to decimal(10,2), half away from zero."""
    p = F.col(pl.PARSED)
    return silver.with_event_time(_parsed(spark, data_dir)).select(
        "ingestion_id",
        p["coord"]["lon"].cast("decimal(10,6)").alias("lon"),
        p["coord"]["lat"].cast("decimal(10,6)").alias("lat"),
        p["main"]["temp"].cast("decimal(10,2)").alias("temp"),
    )


def cast_on_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """The decimals narrowed to the stored 32-bit floats."""
    return cast_decimal(spark, data_dir).select(
        "ingestion_id", *[F.col(c).cast("float").alias(c) for c in ("lon", "lat", "temp")]
    )


def epoch_to_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observation time: epoch seconds to an instant."""
    p = F.col(pl.PARSED)
    return silver.with_event_time(_parsed(spark, data_dir)).select(
        "ingestion_id", p["dt"].alias("dt"), pl.epoch_seconds_to_ts(p["dt"]).alias(TS)
    )


def timestamp_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """UTC calendar date of each silver observation."""
    return _silver(spark, data_dir).select("ingestion_id", TS, gold.observation_date().alias("observation_date"))


def iso_to_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Envelope timestamps: ISO-8601 text to wall time with the offset discarded."""
    env = read_input(spark, data_dir, "fetch_envelopes")
    return env.select("batch_id", "ingestion_id", "ingestion_ts", envelopes.wall_time(F.col("ingestion_ts")).alias("wall_time"))


def load_timestamp(spark: SparkSession, data_dir: str, as_of: datetime | None = LATEST_AS_OF) -> DataFrame:
    """One load time for every row of a snapshot: ``as_of``, or now when None."""
    loaded = instant(as_of) if as_of is not None else F.current_timestamp()
    return _silver(spark, data_dir).select("city_id", TS, loaded.alias("gold_loaded_ts"))


def elapsed_seconds(spark: SparkSession, data_dir: str, as_of: datetime = LATEST_AS_OF) -> DataFrame:
    """Seconds from each observation to ``as_of``, rounded half to even."""
    loaded = instant(as_of)
    seconds = F.bround((F.unix_micros(loaded) - F.unix_micros(F.col(TS))) / F.lit(1_000_000.0), 0).cast("long")
    return _silver(spark, data_dir).select("city_id", TS, seconds.alias("elapsed_seconds"))


def freshness_minutes(spark: SparkSession, data_dir: str, as_of: datetime = LATEST_AS_OF) -> DataFrame:
    """Age of each observation at ``as_of`` in whole minutes, rounded twice."""
    loaded = instant(as_of)
    return _silver(spark, data_dir).select("city_id", TS, gold.freshness_minutes(loaded, F.col(TS)).alias("freshness_minutes"))


def ingestion_uuid(spark: SparkSession, data_dir: str) -> DataFrame:
    """A random version-4 UUID per usable recorded answer."""
    return ingestion_envelope(spark, data_dir).select("ingestion_id", "ingestion_ts")
