"""Silver to the three published tables: history, daily statistics, latest snapshot.

History and daily need a temperature and allow a null city; latest needs a
city and keeps the newest row even when its temperature is null, without
falling back to an older reading.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from cumulus.functions.times import instant
from cumulus.operators.quality import ConstraintViolation
from cumulus.operators.ranking import newest_per_group
from cumulus.plans.loads import LoadResult, insert_if_absent, observed, replace_all, replace_dates
from cumulus.plans.silver import SILVER_CTES, TWO_LOAD_CTES
from cumulus.schemas import DAILY, HISTORY, LATEST
from cumulus.sources.tables import Warehouse

DAILY_GROUP = ["observation_date", "city_id", "city_name", "country_code"]


def observation_date(ts: str = "source_observation_ts") -> Column:
    """UTC calendar date of an instant (the session time zone is UTC)."""
    return F.to_date(F.col(ts))


def with_temperature(silver: DataFrame) -> DataFrame:
    return silver.where(F.col("temperature_celsius").isNotNull())


def history_rows(silver: DataFrame) -> DataFrame:
    """The temperature time series: one row per silver row with a temperature."""
    return with_temperature(silver).select(
        "source_observation_ts",
        observation_date().alias("observation_date"),
        "city_id",
        "city_name",
        "country_code",
        "temperature_celsius",
    )


def daily_stats(silver: DataFrame) -> DataFrame:
    """Mean, minimum, maximum and count of temperatures per date, city, name and country.

    The mean is taken over the float values in double precision and narrowed
    back to float; partial aggregates are combined map-side before the shuffle.
    """
    return (
        with_temperature(silver)
        .withColumn("observation_date", observation_date())
        .groupBy(*DAILY_GROUP)
        .agg(*daily_aggregates())
    )


def daily_aggregates() -> list[Column]:
    """The daily measures, shared by the batch loads and the streaming aggregation."""
    t = F.col("temperature_celsius")
    return [
        F.avg(t.cast("double")).cast("float").alias("avg_temperature_celsius"),
        F.min(t).alias("min_temperature_celsius"),
        F.max(t).alias("max_temperature_celsius"),
        F.count(F.lit(1)).cast("int").alias("observation_count"),
    ]


def freshness_minutes(as_of: Column, ts: Column) -> Column:
    """Age in whole minutes: seconds rounded half to even, then minutes half away from zero."""
    seconds = F.bround((F.unix_micros(as_of) - F.unix_micros(ts)) / F.lit(1_000_000.0), 0)
    return F.round(seconds / F.lit(60.0), 0).cast("int")


def latest_rows(silver: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Each city's newest observation with its age at ``as_of`` (default: now).

    Newest means the latest observation time, ties to the latest ingestion.
    One load time serves every row.
    """
    loaded = instant(as_of) if as_of is not None else F.current_timestamp()
    newest = newest_per_group(
        silver.where(F.col("city_id").isNotNull()),
        keys=["city_id"],
        order=["source_observation_ts", "ingestion_ts", "ingestion_id"],
        values=["city_name", "country_code", "source_observation_ts", "temperature_celsius", "humidity_percent"],
    )
    return newest.select(
        "city_id",
        "city_name",
        "country_code",
        "source_observation_ts",
        F.col("temperature_celsius").alias("latest_temperature_celsius"),
        F.col("humidity_percent").alias("latest_humidity_percent"),
        loaded.alias("gold_loaded_ts"),
        freshness_minutes(loaded, F.col("source_observation_ts")).alias("freshness_minutes"),
    )


def _observed_input(silver: DataFrame, label: str, dropped: str, cond: Column) -> tuple[DataFrame, Observation]:
    """Count rows read and rows a filter will drop, during the load's own pass."""
    obs = Observation(label)
    return silver.observe(obs, F.count(F.lit(1)).alias("read"), F.count_if(cond).alias(dropped)), obs


def _result(table: str, obs: Observation, written: int) -> LoadResult:
    m = observed(obs)
    read = int(m.pop("read", 0) or 0)
    return LoadResult(table, read, {k: int(v or 0) for k, v in m.items()}, written)


def load_history(wh: Warehouse, silver: DataFrame) -> LoadResult:
    """Add history rows for silver keys not yet in history."""
    src, obs = _observed_input(
        silver, "history_input", "dropped_no_temperature", F.col("temperature_celsius").isNull()
    )
    out = insert_if_absent(wh, HISTORY, history_rows(src), key_unique=True)
    return _result(HISTORY.name, obs, out.written)


def load_daily(wh: Warehouse, silver: DataFrame) -> LoadResult:
    """Add daily rows whose (date, city) is absent; stored rows never change.

    Groups about to be added must have a city and a key of their own; a name
    or country change within a day not yet loaded fails the load.
    """
    src, obs = _observed_input(
        silver, "daily_input", "dropped_no_temperature", F.col("temperature_celsius").isNull()
    )
    try:
        out = insert_if_absent(wh, DAILY, daily_stats(src), check_new_only=True)
    except ConstraintViolation as refused:
        refused.result = _result(DAILY.name, obs, 0)
        raise
    return _result(DAILY.name, obs, out.written)


def refresh_daily(wh: Warehouse, silver: DataFrame, dates: DataFrame) -> int:
    """Recompute whole dates, for every city of each date, and replace them.

    ``dates`` holds one ``observation_date`` column: the dates touched by
    newly added silver rows.  Only those dates of silver are read and replaced.
    """
    touched = silver.withColumn("observation_date", observation_date()).join(
        dates.select("observation_date").distinct(), "observation_date", "left_semi"
    )
    return replace_dates(wh, DAILY, daily_stats(touched.drop("observation_date")))


def load_latest(wh: Warehouse, silver: DataFrame, as_of: datetime | None = None) -> LoadResult:
    """Replace the latest snapshot; an empty silver leaves it empty."""
    src, obs = _observed_input(silver, "latest_input", "dropped_no_city", F.col("city_id").isNull())
    written = replace_all(wh, LATEST, latest_rows(src, as_of), key_unique=True)
    return _result(LATEST.name, obs, written)


def daily_key_problems(groups: DataFrame) -> DataFrame:
    """Daily candidate keys that would repeat or lack a city; empty means the load may go ahead."""
    per_key = groups.groupBy("observation_date", "city_id").agg(F.count(F.lit(1)).alias("groups"))
    rules = F.array(
        F.when(F.col("city_id").isNull(), F.lit("null_city")),
        F.when(F.col("groups") > 1, F.lit("duplicate_key")),
    )
    return (
        per_key.withColumn("rule", F.explode(rules))
        .where(F.col("rule").isNotNull())
        .select("observation_date", "city_id", "rule", "groups")
    )


# Reference SQL (DuckDB) for the gold tables after one load into empty tables.
def daily_sql(source: str) -> str:
    """Daily statistics of a silver-shaped relation."""
    return f"""SELECT
    CAST(source_observation_ts AS DATE) AS observation_date,
    city_id, city_name, country_code,
    CAST(avg(CAST(temperature_celsius AS DOUBLE)) AS FLOAT) AS avg_temperature_celsius,
    min(temperature_celsius) AS min_temperature_celsius,
    max(temperature_celsius) AS max_temperature_celsius,
    CAST(count(*) AS INTEGER) AS observation_count
FROM {source}
WHERE temperature_celsius IS NOT NULL
GROUP BY 1, 2, 3, 4"""


def latest_sql(source: str, as_of: str) -> str:
    """Latest snapshot of a silver-shaped relation at the UTC instant ``as_of``."""
    return f"""SELECT city_id, city_name, country_code, source_observation_ts,
    temperature_celsius AS latest_temperature_celsius,
    humidity_percent AS latest_humidity_percent,
    TIMESTAMPTZ '{as_of}+00' AS gold_loaded_ts,
    CAST(round(round_even((epoch_us(TIMESTAMPTZ '{as_of}+00') - epoch_us(source_observation_ts)) / 1000000.0, 0) / 60.0) AS INTEGER)
        AS freshness_minutes
FROM (
    SELECT *, row_number() OVER (PARTITION BY city_id
        ORDER BY source_observation_ts DESC, ingestion_ts DESC) AS rn
    FROM {source} WHERE city_id IS NOT NULL
) WHERE rn = 1"""


GOLD_HISTORY_LOAD_SQL = "WITH " + SILVER_CTES + """
SELECT source_observation_ts, CAST(source_observation_ts AS DATE) AS observation_date,
    city_id, city_name, country_code, temperature_celsius
FROM silver WHERE temperature_celsius IS NOT NULL"""
DAILY_TEMPERATURE_STATS_SQL = "WITH " + SILVER_CTES + "\n" + daily_sql("silver")
GOLD_DAILY_LOAD_SQL = DAILY_TEMPERATURE_STATS_SQL
GOLD_LATEST_SNAPSHOT_SQL = "WITH " + SILVER_CTES + "\n" + latest_sql("silver", "2025-06-10 00:00:00")
DAILY_CONSTRAINT_CHECK_SQL = "WITH " + SILVER_CTES + """,
groups AS (""" + daily_sql("silver") + """),
per_key AS (SELECT observation_date, city_id, count(*) AS groups FROM groups GROUP BY 1, 2)
SELECT observation_date, city_id, 'null_city' AS rule, groups FROM per_key WHERE city_id IS NULL
UNION ALL
SELECT observation_date, city_id, 'duplicate_key' AS rule, groups FROM per_key WHERE groups > 1"""

TWO_RUN_DAILY_CTES = TWO_LOAD_CTES + """,
daily_first AS (""" + daily_sql("first_load") + """),
daily_final AS (""" + daily_sql("silver_two_loads") + """),
touched AS (SELECT DISTINCT CAST(source_observation_ts AS DATE) AS observation_date FROM second_adds),
frozen AS (
    SELECT * FROM daily_first
    UNION ALL
    SELECT d.* FROM daily_final d WHERE NOT EXISTS (
        SELECT 1 FROM daily_first f WHERE f.observation_date = d.observation_date AND f.city_id = d.city_id)
),
refreshed AS (
    SELECT * FROM daily_first WHERE observation_date NOT IN (SELECT observation_date FROM touched)
    UNION ALL
    SELECT * FROM daily_final WHERE observation_date IN (SELECT observation_date FROM touched)
)"""
GOLD_DAILY_INCREMENTAL_FROZEN_SQL = "WITH " + TWO_RUN_DAILY_CTES + "\nSELECT * FROM frozen"
GOLD_DAILY_REFRESH_SQL = "WITH " + TWO_RUN_DAILY_CTES + "\nSELECT * FROM refreshed"
