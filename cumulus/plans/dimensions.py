"""City-level views derived from silver: extended fields, name versions, the city table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cumulus.operators.sequence import with_prev
from cumulus.plans import silver as silver_sql
from cumulus.plans.loads import replace_all, replace_dates
from cumulus.plans.silver import deduplicate, typed_observations
from cumulus.schemas import TableSpec
from cumulus.sources.tables import Warehouse

TS = "source_observation_ts"

EXTENDED_COLUMNS = [
    "city_id", TS, "ingestion_id", "pressure_hpa", "feels_like_celsius", "wind_speed", "wind_gust",
    "wind_deg", "clouds_percent", "visibility_m", "rain_1h_mm", "sunrise", "sunset", "timezone_offset_s",
]


def kept_with_extended(raw: DataFrame) -> DataFrame:
    """Silver rows plus the payload fields silver leaves out, from the kept copy.

    Both come from the same parse and the same de-duplication, so no join back
    to raw is needed.
    """
    return deduplicate(typed_observations(raw, extended=True))


def extended_observation_fields(raw: DataFrame) -> DataFrame:
    """Pressure, feels-like, wind, clouds, visibility, rain, sun times and offset per kept observation."""
    return kept_with_extended(raw).select(*EXTENDED_COLUMNS)


def city_name_versions(silver: DataFrame) -> DataFrame:
    """Each city's (name, country) as versions: maximal runs of equal values in time order.

    A row starts a version when it differs from the city's previous row (null
    equal to null).  Runs are first summarised per (city, day) piece and the
    pieces are then stitched per city, so no task holds a whole city's rows.
    """
    obs = silver.where(F.col("city_id").isNotNull()).select("city_id", TS, "city_name", "country_code")
    p = with_prev(obs, "city_id", TS, ["city_name", "country_code"])
    same = F.col("city_name").eqNullSafe(F.col("prev_city_name")) & F.col("country_code").eqNullSafe(
        F.col("prev_country_code")
    )
    starts = p.withColumn("_start", (F.col(f"prev_{TS}").isNull() | ~same).cast("int")).withColumn(
        "_day", F.to_date(F.col(TS))
    )
    in_day = Window.partitionBy("city_id", "_day").orderBy(TS).rowsBetween(Window.unboundedPreceding, 0)
    pieces = (
        starts.withColumn("_local", F.sum("_start").over(in_day))
        .groupBy("city_id", "_day", "_local")
        .agg(
            F.min(TS).alias("_piece_start"),
            F.count(F.lit(1)).alias("_n"),
            F.min_by(F.struct("city_name", "country_code"), F.col(TS)).alias("_v"),
        )
    )
    # A piece starts a version when its first row does; a day's piece 0
    # continues the version running at the end of the previous piece.
    across = Window.partitionBy("city_id").orderBy("_piece_start").rowsBetween(Window.unboundedPreceding, 0)
    pieces = pieces.withColumn(
        "_version", F.sum(F.when(F.col("_local") > 0, 1).otherwise(0)).over(across)
    )
    versions = pieces.groupBy("city_id", "_version").agg(
        F.min("_piece_start").alias("valid_from"),
        F.sum("_n").alias("observations"),
        F.min_by(F.col("_v"), F.col("_piece_start")).alias("_v"),
    )
    nxt = F.lead("valid_from").over(Window.partitionBy("city_id").orderBy("valid_from"))
    return versions.select(
        "city_id",
        "valid_from",
        F.col("_v")["city_name"].alias("city_name"),
        F.col("_v")["country_code"].alias("country_code"),
        nxt.alias("valid_to"),
        F.col("observations").cast("long").alias("observations"),
    ).withColumn("is_current", F.col("valid_to").isNull())


CITY_VERSIONS = TableSpec(
    name="city_name_history",
    schema=T.StructType(
        [
            T.StructField("city_id", T.IntegerType(), False),
            T.StructField("valid_from", T.TimestampType(), False),
            T.StructField("city_name", T.StringType()),
            T.StructField("country_code", T.StringType()),
            T.StructField("valid_to", T.TimestampType()),
            T.StructField("observations", T.LongType()),
            T.StructField("is_current", T.BooleanType()),
        ]
    ),
    key=("city_id", "valid_from"),
    required=("city_id", "valid_from"),
)


def merge_city_versions(wh: Warehouse, silver: DataFrame) -> int:
    """Bring the stored version table in line with silver.

    Versions depend on every observation's place in time (a late row can
    split a run), so the table is recomputed from silver and replaced after
    validation; a rerun leaves it identical.
    """
    return replace_all(wh, CITY_VERSIONS, city_name_versions(silver), key_unique=True)


CITY_DIMENSION = TableSpec(
    name="city_dimension",
    schema=T.StructType(
        [
            T.StructField("city_id", T.IntegerType(), False),
            T.StructField("city_name", T.StringType()),
            T.StructField("country_code", T.StringType()),
            T.StructField("city_longitude", T.FloatType()),
            T.StructField("city_latitude", T.FloatType()),
            T.StructField("first_seen", T.TimestampType()),
            T.StructField("last_seen", T.TimestampType()),
            T.StructField("observations", T.LongType()),
        ]
    ),
    key=("city_id",),
    required=("city_id",),
)

_ATTRS = ["city_name", "country_code", "city_longitude", "city_latitude"]


CITY_DAYS = TableSpec(
    name="city_days",
    schema=T.StructType([T.StructField("observation_date", T.DateType(), False), *CITY_DIMENSION.schema.fields]),
    key=("observation_date", "city_id"),
    required=("observation_date", "city_id"),
    partition_by="observation_date",
)


def upsert_city_dimension(wh: Warehouse, silver: DataFrame) -> int:
    """Bring the stored city table in line with the days that ``silver`` covers.

    The table is summed from one stored row per city and day.  ``silver`` holds
    all rows of each day that changed; they replace what was stored for that day,
    so repeating a run changes nothing.
    """
    newest = F.max_by(F.struct(*_ATTRS), F.struct(TS, "ingestion_ts", "ingestion_id"))
    per_day = silver.where("city_id is not null").groupBy(F.to_date(TS).alias("observation_date"), "city_id").agg(
        newest.alias("_a"), F.min(TS).alias("first_seen"), F.max(TS).alias("last_seen"), F.count(F.lit(1)).alias("observations")
    )
    replace_dates(wh, CITY_DAYS, per_day.select("observation_date", "city_id", "_a.*", "first_seen", "last_seen", "observations"))
    totals = wh.read(CITY_DAYS).groupBy("city_id").agg(
        F.max_by(F.struct(*_ATTRS), "last_seen").alias("_a"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("observations").alias("observations"),
    )
    return replace_all(wh, CITY_DIMENSION, totals.select("city_id", "_a.*", "first_seen", "last_seen", "observations"), key_unique=True)


# Reference SQL (DuckDB) for the city views, over silver after one load.
EXTENDED_OBSERVATION_FIELDS_SQL = "WITH " + silver_sql.SILVER_CTES + """
SELECT s.city_id, s.source_observation_ts, s.ingestion_id,
    CAST(json_extract_string(r.payload, '$.main.pressure') AS INTEGER) AS pressure_hpa,
    CAST(CAST(json_extract_string(r.payload, '$.main.feels_like') AS DECIMAL(10,2)) AS FLOAT) AS feels_like_celsius,
    CAST(json_extract_string(r.payload, '$.wind.speed') AS FLOAT) AS wind_speed,
    CAST(json_extract_string(r.payload, '$.wind.gust') AS FLOAT) AS wind_gust,
    CAST(json_extract_string(r.payload, '$.wind.deg') AS INTEGER) AS wind_deg,
    CAST(json_extract_string(r.payload, '$.clouds.all') AS INTEGER) AS clouds_percent,
    CAST(json_extract_string(r.payload, '$.visibility') AS INTEGER) AS visibility_m,
    CAST(json_extract_string(r.payload, '$.rain."1h"') AS FLOAT) AS rain_1h_mm,
    to_timestamp(CAST(json_extract_string(r.payload, '$.sys.sunrise') AS BIGINT)) AS sunrise,
    to_timestamp(CAST(json_extract_string(r.payload, '$.sys.sunset') AS BIGINT)) AS sunset,
    CAST(json_extract_string(r.payload, '$.timezone') AS INTEGER) AS timezone_offset_s
FROM silver s JOIN weather_raw r ON r.ingestion_id = s.ingestion_id"""
CITY_NAME_HISTORY_SQL = "WITH " + silver_sql.SILVER_CTES + """,
o AS (SELECT city_id, source_observation_ts, city_name, country_code,
    lag(source_observation_ts) OVER w AS prev_ts, lag(city_name) OVER w AS prev_name, lag(country_code) OVER w AS prev_country
    FROM silver WHERE city_id IS NOT NULL WINDOW w AS (PARTITION BY city_id ORDER BY source_observation_ts)),
s AS (SELECT *, CASE WHEN prev_ts IS NULL OR city_name IS DISTINCT FROM prev_name
    OR country_code IS DISTINCT FROM prev_country THEN 1 ELSE 0 END AS start FROM o),
r AS (SELECT *, sum(start) OVER (PARTITION BY city_id ORDER BY source_observation_ts
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM s),
v AS (SELECT city_id, run, min(source_observation_ts) AS valid_from, count(*) AS observations,
    arg_min(city_name, source_observation_ts) AS city_name, arg_min(country_code, source_observation_ts) AS country_code
    FROM r GROUP BY 1, 2)
SELECT city_id, valid_from, city_name, country_code,
    lead(valid_from) OVER (PARTITION BY city_id ORDER BY valid_from) AS valid_to, observations,
    lead(valid_from) OVER (PARTITION BY city_id ORDER BY valid_from) IS NULL AS is_current
FROM v"""
CITY_DIMENSION_SQL = "WITH " + silver_sql.SILVER_CTES + """,
ranked AS (SELECT *, row_number() OVER (PARTITION BY city_id
    ORDER BY source_observation_ts DESC, ingestion_ts DESC, ingestion_id DESC) AS rn,
    min(source_observation_ts) OVER (PARTITION BY city_id) AS first_seen,
    max(source_observation_ts) OVER (PARTITION BY city_id) AS last_seen,
    count(*) OVER (PARTITION BY city_id) AS observations
    FROM silver WHERE city_id IS NOT NULL)
SELECT city_id, city_name, country_code, city_longitude, city_latitude, first_seen, last_seen, observations
FROM ranked WHERE rn = 1"""
