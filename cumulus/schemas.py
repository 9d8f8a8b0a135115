"""Table schemas, keys and the declared payload schema.

The payload is read with a declared schema whose leaves are all strings: a
number is then kept as its text and cast exactly afterwards, so ``"65"`` types
as 65 while ``65.5`` or ``"n/a"`` makes the cast fail instead of silently
becoming null or 65.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

S = T.StringType()

# Everything the jobs read from an API answer; unknown members are ignored.
PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("coord", T.StructType([T.StructField("lon", S), T.StructField("lat", S)])),
        T.StructField(
            "weather",
            T.ArrayType(T.StructType([T.StructField("main", S), T.StructField("description", S)])),
        ),
        T.StructField(
            "main",
            T.StructType(
                [
                    T.StructField("temp", S),
                    T.StructField("feels_like", S),
                    T.StructField("pressure", S),
                    T.StructField("humidity", S),
                ]
            ),
        ),
        T.StructField("visibility", S),
        T.StructField(
            "wind",
            T.StructType([T.StructField("speed", S), T.StructField("deg", S), T.StructField("gust", S)]),
        ),
        T.StructField("rain", T.StructType([T.StructField("1h", S)])),
        T.StructField("clouds", T.StructType([T.StructField("all", S)])),
        T.StructField("dt", S),
        T.StructField(
            "sys",
            T.StructType(
                [T.StructField("country", S), T.StructField("sunrise", S), T.StructField("sunset", S)]
            ),
        ),
        T.StructField("timezone", S),
        T.StructField("id", S),
        T.StructField("name", S),
    ]
)


@dataclass(frozen=True)
class TableSpec:
    """A stored table: its columns, primary key, required columns and layout."""

    name: str
    schema: T.StructType
    key: tuple[str, ...]
    required: tuple[str, ...]
    partition_by: str | None = None
    # How the partition column is derived when it is not one of the columns.
    partition_expr: str | None = None
    max_length: dict[str, int] = field(default_factory=dict)
    null_safe_key: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


RAW = TableSpec(
    name="raw_current_weather",
    schema=T.StructType(
        [
            T.StructField("ingestion_id", S, False),
            T.StructField("ingestion_ts", T.TimestampNTZType(), False),
            T.StructField("payload", S, False),
        ]
    ),
    key=("ingestion_id",),
    required=("ingestion_id", "ingestion_ts", "payload"),
    partition_by="ingestion_date",
    partition_expr="to_date(ingestion_ts)",
    max_length={"ingestion_id": 50},
)

SILVER_SCHEMA = T.StructType(
    [
        T.StructField("source_observation_ts", T.TimestampType(), False),
        T.StructField("ingestion_id", S, False),
        T.StructField("ingestion_ts", T.TimestampNTZType(), False),
        T.StructField("city_name", S),
        T.StructField("city_id", T.IntegerType()),
        T.StructField("country_code", S),
        T.StructField("city_longitude", T.FloatType()),
        T.StructField("city_latitude", T.FloatType()),
        T.StructField("temperature_celsius", T.FloatType()),
        T.StructField("humidity_percent", T.IntegerType()),
        T.StructField("weather_main", S),
        T.StructField("weather_description", S),
    ]
)

# The observation key: one row per city and instant.  ``city_id`` may be null
# and a null city equals another null city.
OBSERVATION_KEY = ("city_id", "source_observation_ts")
# The single-city key, under which all cities reporting in one second collapse.
INSTANT_KEY = ("source_observation_ts",)


def silver_spec(key: tuple[str, ...] = OBSERVATION_KEY) -> TableSpec:
    return TableSpec(
        name="silver_current_weather",
        schema=SILVER_SCHEMA,
        key=key,
        required=("source_observation_ts", "ingestion_id", "ingestion_ts"),
        partition_by="observation_date",
        partition_expr="to_date(source_observation_ts)",
        max_length={"ingestion_id": 50},
        null_safe_key=("city_id",),
    )


SILVER = silver_spec()

HISTORY = TableSpec(
    name="gold_temperature_history",
    schema=T.StructType(
        [
            T.StructField("source_observation_ts", T.TimestampType(), False),
            T.StructField("observation_date", T.DateType(), False),
            T.StructField("city_id", T.IntegerType()),
            T.StructField("city_name", S),
            T.StructField("country_code", S),
            T.StructField("temperature_celsius", T.FloatType()),
        ]
    ),
    key=OBSERVATION_KEY,
    required=("source_observation_ts", "observation_date"),
    partition_by="observation_date",
    null_safe_key=("city_id",),
)

DAILY = TableSpec(
    name="gold_temperature_daily",
    schema=T.StructType(
        [
            T.StructField("observation_date", T.DateType(), False),
            T.StructField("city_id", T.IntegerType(), False),
            T.StructField("city_name", S),
            T.StructField("country_code", S),
            T.StructField("avg_temperature_celsius", T.FloatType()),
            T.StructField("min_temperature_celsius", T.FloatType()),
            T.StructField("max_temperature_celsius", T.FloatType()),
            T.StructField("observation_count", T.IntegerType()),
        ]
    ),
    key=("observation_date", "city_id"),
    required=("observation_date", "city_id"),
    partition_by="observation_date",
)

LATEST = TableSpec(
    name="gold_weather_latest",
    schema=T.StructType(
        [
            T.StructField("city_id", T.IntegerType(), False),
            T.StructField("city_name", S),
            T.StructField("country_code", S),
            T.StructField("source_observation_ts", T.TimestampType(), False),
            T.StructField("latest_temperature_celsius", T.FloatType()),
            T.StructField("latest_humidity_percent", T.IntegerType()),
            T.StructField("gold_loaded_ts", T.TimestampType(), False),
            T.StructField("freshness_minutes", T.IntegerType()),
        ]
    ),
    key=("city_id",),
    required=("city_id", "source_observation_ts", "gold_loaded_ts"),
)

GOLD_TABLES = (HISTORY, DAILY, LATEST)
