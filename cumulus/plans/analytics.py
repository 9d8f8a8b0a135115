"""Analytics over silver observations: calendars, resampling, windows, rankings.

All of these take the silver table (or the daily statistics derived from it)
and return a DataFrame.  Groupings aggregate map-side before shuffling.
Per-city time-ordered work (neighbours, trailing windows) is split into
(city, day) pieces so that no city's whole series lands in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cumulus.operators.keys import broadcast_if_small
from cumulus.operators.ranking import keep_first
from cumulus.operators.sequence import with_next, with_prev, with_trailing_stats
from cumulus.plans import gold
from cumulus.plans import silver as silver_sql
from cumulus.plans.gold import history_rows, observation_date

TS = "source_observation_ts"
TEMP = "temperature_celsius"
HOUR_US = 3_600_000_000


def _with_temp_and_city(silver: DataFrame) -> DataFrame:
    return silver.where(F.col(TEMP).isNotNull() & F.col("city_id").isNotNull())


def _month(ts: str = TS):
    return F.trunc(F.to_date(F.col(ts)), "month")


def monthly_temperature_stats(silver: DataFrame) -> DataFrame:
    """Per city and UTC calendar month: counts, distinct days, mean, min and max."""
    t = F.col(TEMP)
    return (
        _with_temp_and_city(silver)
        .withColumn("month", _month())
        .groupBy("city_id", "month")
        .agg(
            F.count(F.lit(1)).alias("observations"),
            F.countDistinct(observation_date()).alias("days_observed"),
            F.avg(t.cast("double")).alias("avg_temperature_celsius"),
            F.min(t).alias("min_temperature_celsius"),
            F.max(t).alias("max_temperature_celsius"),
        )
    )


def country_daily_stats(silver: DataFrame) -> DataFrame:
    """Per UTC date and country: distinct cities, observations, mean, min and max."""
    t = F.col(TEMP)
    return (
        silver.where(t.isNotNull())
        .withColumn("observation_date", observation_date())
        .groupBy("observation_date", "country_code")
        .agg(
            F.countDistinct("city_id").alias("cities"),
            F.count(F.lit(1)).alias("observations"),
            F.avg(t.cast("double")).alias("avg_temperature_celsius"),
            F.min(t).alias("min_temperature_celsius"),
            F.max(t).alias("max_temperature_celsius"),
        )
    )


def hourly_temperature_series(silver: DataFrame) -> DataFrame:
    """Hourly mean temperature per city; hours without observations have no row."""
    return (
        _with_temp_and_city(silver)
        .withColumn("hour", F.date_trunc("hour", F.col(TS)))
        .groupBy("city_id", "hour")
        .agg(
            F.count(F.lit(1)).alias("observations"),
            F.avg(F.col(TEMP).cast("double")).alias("avg_temperature_celsius"),
        )
    )


def interpolated_hourly_temperature(silver: DataFrame, ahead: bool = False) -> DataFrame:
    """Every whole UTC hour of each city's observed span, linearly interpolated.

    Each pair of consecutive observations (a, b) yields the hours h with
    a <= h < b; the last observation yields its own instant when it lies on
    the hour.  An observation exactly at h gives its value (observed = true).
    ``ahead`` adds next_temperature_celsius, the value one hour later (null for the
    last hour), and leaves the rows dealt by city.
    """
    obs = _with_temp_and_city(silver).select("city_id", TS, F.col(TEMP).cast("double").alias("v"))
    pairs = with_next(obs, "city_id", TS, ["v"])
    us = F.unix_micros(F.col(TS))
    nus = F.unix_micros(F.col(f"next_{TS}"))
    first_hour = F.ceil(us / F.lit(HOUR_US)).cast("long") * HOUR_US
    last_hour = F.when(
        nus.isNull(), F.when(us % HOUR_US == 0, us)
    ).otherwise(F.floor((nus - 1) / F.lit(HOUR_US)).cast("long") * HOUR_US)
    spans = pairs.select("city_id", us.alias("_us"), nus.alias("_nus"), "v", "next_v", first_hour.alias("_first"), last_hour.alias("_last"))

    def value(at: Column) -> Column:
        between = F.col("v") + (F.col("next_v") - F.col("v")) * ((at - F.col("_us")) / (F.col("_nus") - F.col("_us")))
        return F.when(at == F.col("_us"), F.col("v")).otherwise(between)

    h = F.col("_h")
    later = []
    if ahead:
        # Pairs that hold a whole hour: at most one for each hour, however often a city is observed.
        following = F.lead(value(F.col("_first"))).over(Window.partitionBy("city_id").orderBy("_first"))
        spans = spans.where("_first <= _last").withColumn("_following", following)
        later = [F.when(h < F.col("_last"), value(h + HOUR_US)).otherwise(F.col("_following")).alias("next_temperature_celsius")]
    hours = F.when(F.col("_first") <= F.col("_last"), F.sequence("_first", "_last", F.lit(HOUR_US)))
    return spans.withColumn("_h", F.explode(hours)).select(
        "city_id",
        F.timestamp_micros(h).alias("hour"),
        value(h).alias("temperature_celsius"),
        (h == F.col("_us")).alias("observed"),
        *later,
    )


def rolling_24h_temperature(silver: DataFrame) -> DataFrame:
    """Each observation with its city's trailing 24-hour mean, minimum and maximum.

    The window holds the city's rows after t - 24 h and at or before t.
    """
    obs = _with_temp_and_city(silver).select("city_id", TS, TEMP)
    rolled = with_trailing_stats(obs, "city_id", TS, TEMP, span_days=1)
    return rolled.select(
        "city_id",
        TS,
        TEMP,
        F.col("_count").alias("window_rows"),
        (F.col("_sum") / F.col("_count")).alias("avg_24h"),
        F.col("_min").alias("min_24h"),
        F.col("_max").alias("max_24h"),
    )


def observation_gaps(silver: DataFrame, hours: float = 3.0) -> DataFrame:
    """Consecutive observations of a city more than ``hours`` apart."""
    obs = silver.where(F.col("city_id").isNotNull()).select("city_id", TS)
    pairs = with_next(obs, "city_id", TS, [])
    gap_us = F.unix_micros(F.col(f"next_{TS}")) - F.unix_micros(F.col(TS))
    return pairs.where(gap_us > F.lit(int(hours * HOUR_US))).select(
        "city_id",
        F.col(TS).alias("gap_start"),
        F.col(f"next_{TS}").alias("gap_end"),
        (gap_us / F.lit(60_000_000.0)).alias("gap_minutes"),
    )


def weather_condition_frequency(silver: DataFrame) -> DataFrame:
    """Observations per city, month and weather condition, with each one's share."""
    counts = (
        silver.where(F.col("city_id").isNotNull())
        .withColumn("month", _month())
        .groupBy("city_id", "month", "weather_main")
        .agg(F.count(F.lit(1)).alias("observations"))
    )
    total = F.sum("observations").over(Window.partitionBy("city_id", "month"))
    return counts.withColumn("share", F.col("observations") / total.cast("double"))


def hottest_cities_daily_top10(daily: DataFrame, top: int = 10) -> DataFrame:
    """Each day's cities ranked by their highest maximum temperature; rank <= ``top``.

    Ties share a rank, so a day may list more than ``top`` cities.
    """
    per_city = keep_first(
        daily.where(F.col("city_id").isNotNull()),
        ["observation_date", "city_id"],
        [F.col("max_temperature_celsius").desc(), F.col("city_name").asc()],
    )
    w = Window.partitionBy("observation_date").orderBy(F.col("max_temperature_celsius").desc())
    ranked = per_city.withColumn("rank", F.rank().over(w).cast("int"))
    return ranked.where(F.col("rank") <= top).select(
        "observation_date", "city_id", "rank", "city_name", "country_code", "max_temperature_celsius"
    )


def temperature_anomalies(silver: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Observations more than ``threshold`` population standard deviations from their city's mean."""
    obs = _with_temp_and_city(silver).select("city_id", TS, TEMP)
    stats = obs.groupBy("city_id").agg(
        F.avg(F.col(TEMP).cast("double")).alias("city_mean"),
        F.stddev_pop(F.col(TEMP).cast("double")).alias("city_stddev"),
    )
    z = (F.col(TEMP).cast("double") - F.col("city_mean")) / F.col("city_stddev")
    return (
        # One row per city: broadcast after a size check, so the hot city's
        # rows are never funnelled into one join task.
        obs.join(broadcast_if_small(stats.where(F.col("city_stddev") > 0)), "city_id")
        .withColumn("z", z)
        .where(F.abs(F.col("z")) > threshold)
        .select("city_id", TS, TEMP, "city_mean", "city_stddev", "z")
    )


def heat_wave_runs(daily: DataFrame, hot_celsius: float = 30.0, min_days: int = 3) -> DataFrame:
    """Runs of at least ``min_days`` consecutive dates with a daily maximum >= ``hot_celsius``."""
    per_day = (
        daily.where(F.col("city_id").isNotNull())
        .groupBy("city_id", "observation_date")
        .agg(F.max("max_temperature_celsius").alias("peak"))
        .where(F.col("peak") >= hot_celsius)
    )
    # Consecutive dates share date - row_number; one row per hot city-day.
    w = Window.partitionBy("city_id").orderBy("observation_date")
    grouped = per_day.withColumn("_run", F.date_sub(F.col("observation_date"), F.row_number().over(w)))
    runs = grouped.groupBy("city_id", "_run").agg(
        F.min("observation_date").alias("start_date"),
        F.max("observation_date").alias("end_date"),
        F.count(F.lit(1)).cast("int").alias("days"),
        F.max("peak").alias("peak_celsius"),
    )
    return runs.where(F.col("days") >= min_days).select("city_id", "start_date", "end_date", "days", "peak_celsius")


def _local_time(offset: str = "timezone_offset_s"):
    return F.timestamp_seconds(F.unix_seconds(F.col(TS)) + F.col(offset).cast("long"))


def diurnal_profile(observations: DataFrame) -> DataFrame:
    """Mean temperature per city by local hour of day (UTC offset from each payload).

    ``observations`` are silver rows with ``timezone_offset_s`` attached.
    """
    return (
        _with_temp_and_city(observations)
        .where(F.col("timezone_offset_s").isNotNull())
        .withColumn("local_hour", F.hour(_local_time()))
        .groupBy("city_id", "local_hour")
        .agg(
            F.count(F.lit(1)).alias("observations"),
            F.avg(F.col(TEMP).cast("double")).alias("avg_temperature_celsius"),
        )
    )


def local_day_stats(observations: DataFrame) -> DataFrame:
    """Daily statistics per city by local calendar date."""
    t = F.col(TEMP)
    return (
        _with_temp_and_city(observations)
        .where(F.col("timezone_offset_s").isNotNull())
        .withColumn("local_date", F.to_date(_local_time()))
        .groupBy("city_id", "local_date")
        .agg(
            F.count(F.lit(1)).alias("observations"),
            F.avg(t.cast("double")).alias("avg_temperature_celsius"),
            F.min(t).alias("min_temperature_celsius"),
            F.max(t).alias("max_temperature_celsius"),
            F.countDistinct("city_name").alias("names"),
        )
    )


def wind_daily_stats(extended: DataFrame) -> DataFrame:
    """Per city and UTC date: mean and maximum wind speed, strongest gust, calm rows."""
    speed = F.col("wind_speed")
    return (
        extended.where(F.col("city_id").isNotNull())
        .withColumn("observation_date", observation_date())
        .groupBy("city_id", "observation_date")
        .agg(
            F.count(F.lit(1)).alias("observations"),
            F.avg(speed.cast("double")).alias("avg_wind_speed"),
            F.max(speed).alias("max_wind_speed"),
            F.max("wind_gust").alias("max_gust"),
            F.count_if(speed == 0).alias("calm_observations"),
        )
    )


def temperature_histogram(silver: DataFrame) -> DataFrame:
    """Observations per country in one-degree buckets (floor of the temperature)."""
    return (
        silver.where(F.col(TEMP).isNotNull())
        .withColumn("bucket", F.floor(F.col(TEMP)).cast("int"))
        .groupBy("country_code", "bucket")
        .agg(F.count(F.lit(1)).alias("observations"))
    )


def temperature_history_range(history: DataFrame, city_ids: Sequence[int], from_date: date, to_date: date) -> DataFrame:
    """History rows of the chosen cities between two dates, inclusive.

    On a stored history table the date condition prunes partitions.
    """
    return history.where(
        F.col("city_id").isin(list(city_ids))
        & F.col("observation_date").between(F.lit(from_date), F.lit(to_date))
    )


def history_range_from_silver(silver: DataFrame, city_ids, from_date, to_date) -> DataFrame:
    return temperature_history_range(history_rows(silver), city_ids, from_date, to_date)


def weather_transitions(silver: DataFrame) -> DataFrame:
    """How often each city's condition changes from one kind to another, repeats included."""
    obs = silver.where(F.col("city_id").isNotNull() & F.col("weather_main").isNotNull()).select(
        "city_id", TS, "weather_main"
    )
    pairs = with_next(obs, "city_id", TS, ["weather_main"])
    return (
        pairs.where(F.col(f"next_{TS}").isNotNull())
        .groupBy("city_id", F.col("weather_main").alias("from_main"), F.col("next_weather_main").alias("to_main"))
        .agg(F.count(F.lit(1)).alias("transitions"))
    )


def data_completeness_by_day(silver: DataFrame) -> DataFrame:
    """Per city and UTC date: how many of the 24 hours have an observation."""
    return (
        silver.where(F.col("city_id").isNotNull())
        .withColumn("observation_date", observation_date())
        .groupBy("city_id", "observation_date")
        .agg(
            F.count(F.lit(1)).alias("observations"),
            F.countDistinct(F.hour(F.col(TS))).cast("int").alias("hours_covered"),
            F.count_if(F.col(TEMP).isNotNull()).alias("with_temperature"),
        )
        .withColumn("completeness", F.col("hours_covered") / F.lit(24.0))
        .select("city_id", "observation_date", "observations", "hours_covered", "completeness", "with_temperature")
    )


def distinct_cities_per_day_approx(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct cities per UTC date (HyperLogLog++), with the exact row count."""
    return (
        silver.where(F.col("city_id").isNotNull())
        .withColumn("observation_date", observation_date())
        .groupBy("observation_date")
        .agg(
            F.approx_count_distinct("city_id", rsd).cast("double").alias("approx_cities"),
            F.count(F.lit(1)).alias("observations"),
        )
    )


def temperature_percentiles_approx(silver: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th temperature percentiles per country and month."""
    q = F.percentile_approx(F.col(TEMP), [0.1, 0.5, 0.9], accuracy)
    return (
        silver.where(F.col(TEMP).isNotNull())
        .withColumn("month", _month())
        .groupBy("country_code", "month")
        .agg(F.count(F.lit(1)).alias("observations"), q.alias("_q"))
        .select(
            "country_code",
            "month",
            "observations",
            F.col("_q")[0].alias("p10"),
            F.col("_q")[1].alias("p50"),
            F.col("_q")[2].alias("p90"),
        )
    )


def daily_rainfall(extended: DataFrame) -> DataFrame:
    """Rain per city and UTC date, each moment counted once.

    An observation tells the rain of the hour before it.  It stands for that hour, or for the time since the city's
    previous observation if that is shorter; what crosses midnight is divided between the dates.
    """
    placed = extended.where("city_id <> 0").select("city_id", TS, "rain_1h_mm")
    us = F.unix_micros
    rows = with_prev(placed, "city_id", TS, [])
    start = F.greatest(us(TS) - HOUR_US, F.coalesce(us(f"prev_{TS}"), us(TS) - HOUR_US))
    midnight = us(F.date_trunc("day", TS))
    parts = F.array(
        F.struct(F.date_sub(F.to_date(TS), 1).alias("date"), F.greatest(F.lit(0), midnight - start).alias("covered")),
        F.struct(F.to_date(TS).alias("date"), (us(TS) - F.greatest(start, midnight)).alias("covered")),
    )
    hours = F.col("part.covered") / F.lit(float(HOUR_US))
    return (
        rows.select("city_id", F.coalesce(F.col("rain_1h_mm").cast("double"), F.lit(0.0)).alias("rain"), F.explode(parts).alias("part"))
        .where("part.covered > 0")
        .groupBy("city_id", F.col("part.date").alias("observation_date"))
        .agg(F.sum(F.col("rain") * hours).alias("rain_mm"), F.sum(hours).alias("covered_hours"))
    )


# Reference SQL (DuckDB) for the analytics, over silver after one load.
def _with_silver(body: str) -> str:
    return "WITH " + silver_sql.SILVER_CTES + ",\n" + body


_OBS = "obs AS (SELECT * FROM silver WHERE temperature_celsius IS NOT NULL AND city_id IS NOT NULL)"
_KEPT_PAYLOAD = """kept AS (
    SELECT s.*, TRY_CAST(json_extract_string(r.payload, '$.timezone') AS INTEGER) AS timezone_offset_s
    FROM silver s JOIN weather_raw r ON r.ingestion_id = s.ingestion_id)"""

MONTHLY_TEMPERATURE_STATS_SQL = _with_silver(_OBS + """
SELECT city_id, CAST(date_trunc('month', CAST(source_observation_ts AS DATE)) AS DATE) AS month,
    count(*) AS observations, count(DISTINCT CAST(source_observation_ts AS DATE)) AS days_observed,
    avg(CAST(temperature_celsius AS DOUBLE)) AS avg_temperature_celsius,
    min(temperature_celsius) AS min_temperature_celsius, max(temperature_celsius) AS max_temperature_celsius
FROM obs GROUP BY 1, 2""")
COUNTRY_DAILY_STATS_SQL = _with_silver("""t AS (SELECT * FROM silver WHERE temperature_celsius IS NOT NULL)
SELECT CAST(source_observation_ts AS DATE) AS observation_date, country_code,
    count(DISTINCT city_id) AS cities, count(*) AS observations,
    avg(CAST(temperature_celsius AS DOUBLE)) AS avg_temperature_celsius,
    min(temperature_celsius) AS min_temperature_celsius, max(temperature_celsius) AS max_temperature_celsius
FROM t GROUP BY 1, 2""")
HOURLY_TEMPERATURE_SERIES_SQL = _with_silver(_OBS + """
SELECT city_id, date_trunc('hour', source_observation_ts) AS hour, count(*) AS observations,
    avg(CAST(temperature_celsius AS DOUBLE)) AS avg_temperature_celsius
FROM obs GROUP BY 1, 2""")
INTERPOLATED_HOURLY_TEMPERATURE_SQL = _with_silver(_OBS + """,
pts AS (SELECT city_id, epoch_us(source_observation_ts) AS us, CAST(temperature_celsius AS DOUBLE) AS v FROM obs),
pairs AS (SELECT *, lead(us) OVER w AS nus, lead(v) OVER w AS nv FROM pts
    WINDOW w AS (PARTITION BY city_id ORDER BY us)),
hours AS (
    SELECT city_id, us, v, nus, nv, unnest(generate_series(
        ((us + 3599999999) // 3600000000) * 3600000000,
        CASE WHEN nus IS NULL THEN (CASE WHEN us % 3600000000 = 0 THEN us ELSE -1 END)
             ELSE ((nus - 1) // 3600000000) * 3600000000 END,
        3600000000)) AS h
    FROM pairs)
SELECT city_id, make_timestamp(h) AS hour,
    CASE WHEN h = us THEN v ELSE v + (nv - v) * CAST(h - us AS DOUBLE) / CAST(nus - us AS DOUBLE) END AS temperature_celsius,
    h = us AS observed
FROM hours""")
ROLLING_24H_TEMPERATURE_SQL = _with_silver(_OBS + """,
pts AS (SELECT *, epoch_us(source_observation_ts) AS us FROM obs)
SELECT city_id, source_observation_ts, temperature_celsius,
    count(*) OVER w AS window_rows, avg(CAST(temperature_celsius AS DOUBLE)) OVER w AS avg_24h,
    min(temperature_celsius) OVER w AS min_24h, max(temperature_celsius) OVER w AS max_24h
FROM pts WINDOW w AS (PARTITION BY city_id ORDER BY us RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW)""")
OBSERVATION_GAPS_SQL = _with_silver("""c AS (SELECT city_id, source_observation_ts,
    lead(source_observation_ts) OVER (PARTITION BY city_id ORDER BY source_observation_ts) AS nxt
    FROM silver WHERE city_id IS NOT NULL)
SELECT city_id, source_observation_ts AS gap_start, nxt AS gap_end,
    (epoch_us(nxt) - epoch_us(source_observation_ts)) / 60000000.0 AS gap_minutes
FROM c WHERE epoch_us(nxt) - epoch_us(source_observation_ts) > 10800000000""")
WEATHER_CONDITION_FREQUENCY_SQL = _with_silver("""c AS (
    SELECT city_id, CAST(date_trunc('month', CAST(source_observation_ts AS DATE)) AS DATE) AS month, weather_main,
        count(*) AS observations
    FROM silver WHERE city_id IS NOT NULL GROUP BY 1, 2, 3)
SELECT *, observations / CAST(sum(observations) OVER (PARTITION BY city_id, month) AS DOUBLE) AS share FROM c""")
_DAILY = "daily AS (" + gold.daily_sql("silver") + ")"
HOTTEST_CITIES_DAILY_TOP10_SQL = _with_silver(_DAILY + """,
per_city AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY observation_date, city_id
    ORDER BY max_temperature_celsius DESC, city_name ASC NULLS FIRST) AS rn FROM daily WHERE city_id IS NOT NULL) WHERE rn = 1),
ranked AS (SELECT *, CAST(rank() OVER (PARTITION BY observation_date ORDER BY max_temperature_celsius DESC) AS INTEGER) AS rank
    FROM per_city)
SELECT observation_date, city_id, rank, city_name, country_code, max_temperature_celsius FROM ranked WHERE rank <= 10""")
TEMPERATURE_ANOMALIES_SQL = _with_silver(_OBS + """,
stats AS (SELECT city_id, avg(CAST(temperature_celsius AS DOUBLE)) AS city_mean,
    stddev_pop(CAST(temperature_celsius AS DOUBLE)) AS city_stddev FROM obs GROUP BY 1),
z AS (SELECT o.city_id, o.source_observation_ts, o.temperature_celsius, s.city_mean, s.city_stddev,
    (CAST(o.temperature_celsius AS DOUBLE) - s.city_mean) / s.city_stddev AS z
    FROM obs o JOIN stats s USING (city_id) WHERE s.city_stddev > 0)
SELECT * FROM z WHERE abs(z) > 3""")
HEAT_WAVE_RUNS_SQL = _with_silver(_DAILY + """,
hot AS (SELECT city_id, observation_date, max(max_temperature_celsius) AS peak FROM daily
    WHERE city_id IS NOT NULL GROUP BY 1, 2 HAVING max(max_temperature_celsius) >= 30.0),
g AS (SELECT *, observation_date - CAST(row_number() OVER (PARTITION BY city_id ORDER BY observation_date) AS INTEGER) AS grp FROM hot)
SELECT city_id, min(observation_date) AS start_date, max(observation_date) AS end_date,
    CAST(count(*) AS INTEGER) AS days, max(peak) AS peak_celsius
FROM g GROUP BY city_id, grp HAVING count(*) >= 3""")
DIURNAL_PROFILE_SQL = _with_silver(_KEPT_PAYLOAD + """
SELECT city_id, CAST(hour(to_timestamp(epoch(source_observation_ts) + timezone_offset_s)) AS INTEGER) AS local_hour,
    count(*) AS observations, avg(CAST(temperature_celsius AS DOUBLE)) AS avg_temperature_celsius
FROM kept WHERE temperature_celsius IS NOT NULL AND city_id IS NOT NULL AND timezone_offset_s IS NOT NULL
GROUP BY 1, 2""")
LOCAL_DAY_STATS_SQL = _with_silver(_KEPT_PAYLOAD + """
SELECT city_id, CAST(to_timestamp(epoch(source_observation_ts) + timezone_offset_s) AS DATE) AS local_date,
    count(*) AS observations, avg(CAST(temperature_celsius AS DOUBLE)) AS avg_temperature_celsius,
    min(temperature_celsius) AS min_temperature_celsius, max(temperature_celsius) AS max_temperature_celsius,
    count(DISTINCT city_name) AS names
FROM kept WHERE temperature_celsius IS NOT NULL AND city_id IS NOT NULL AND timezone_offset_s IS NOT NULL
GROUP BY 1, 2""")
WIND_DAILY_STATS_SQL = _with_silver("""w AS (
    SELECT s.city_id, s.source_observation_ts,
        CAST(json_extract_string(r.payload, '$.wind.speed') AS FLOAT) AS wind_speed,
        CAST(json_extract_string(r.payload, '$.wind.gust') AS FLOAT) AS wind_gust
    FROM silver s JOIN weather_raw r ON r.ingestion_id = s.ingestion_id WHERE s.city_id IS NOT NULL)
SELECT city_id, CAST(source_observation_ts AS DATE) AS observation_date, count(*) AS observations,
    avg(CAST(wind_speed AS DOUBLE)) AS avg_wind_speed, max(wind_speed) AS max_wind_speed, max(wind_gust) AS max_gust,
    count(*) FILTER (WHERE wind_speed = 0) AS calm_observations
FROM w GROUP BY 1, 2""")
TEMPERATURE_HISTOGRAM_SQL = _with_silver("""t AS (SELECT * FROM silver WHERE temperature_celsius IS NOT NULL)
SELECT country_code, CAST(floor(temperature_celsius) AS INTEGER) AS bucket, count(*) AS observations FROM t GROUP BY 1, 2""")
TEMPERATURE_HISTORY_RANGE_SQL = _with_silver("""h AS (SELECT source_observation_ts, CAST(source_observation_ts AS DATE) AS observation_date,
    city_id, city_name, country_code, temperature_celsius FROM silver WHERE temperature_celsius IS NOT NULL)
SELECT * FROM h WHERE city_id IN (3300001) AND observation_date BETWEEN DATE '2025-04-01' AND DATE '2025-04-07'""")
WEATHER_TRANSITIONS_SQL = _with_silver("""c AS (SELECT city_id, weather_main AS from_main,
    lead(weather_main) OVER (PARTITION BY city_id ORDER BY source_observation_ts) AS to_main,
    lead(source_observation_ts) OVER (PARTITION BY city_id ORDER BY source_observation_ts) AS nxt
    FROM silver WHERE city_id IS NOT NULL AND weather_main IS NOT NULL)
SELECT city_id, from_main, to_main, count(*) AS transitions FROM c WHERE nxt IS NOT NULL GROUP BY 1, 2, 3""")
DATA_COMPLETENESS_BY_DAY_SQL = _with_silver("""c AS (
    SELECT city_id, CAST(source_observation_ts AS DATE) AS observation_date, count(*) AS observations,
        CAST(count(DISTINCT hour(source_observation_ts)) AS INTEGER) AS hours_covered,
        count(temperature_celsius) AS with_temperature
    FROM silver WHERE city_id IS NOT NULL GROUP BY 1, 2)
SELECT city_id, observation_date, observations, hours_covered, hours_covered / 24.0 AS completeness, with_temperature FROM c""")

DAILY_RAINFALL_SQL = _with_silver("""o AS (
    SELECT s.city_id, epoch_us(s.source_observation_ts) AS us, epoch_us(date_trunc('day', s.source_observation_ts)) AS midnight,
        coalesce(CAST(CAST(json_extract_string(r.payload, '$.rain."1h"') AS FLOAT) AS DOUBLE), 0) AS rain
    FROM silver s JOIN weather_raw r ON r.ingestion_id = s.ingestion_id WHERE s.city_id <> 0),
c AS (SELECT *, greatest(us - 3600000000, coalesce(lag(us) OVER (PARTITION BY city_id ORDER BY us), 0)) AS start FROM o),
parts AS (
    SELECT city_id, rain, midnight - 1 AS moment, greatest(0, midnight - start) / 3.6e9 AS hours FROM c
    UNION ALL SELECT city_id, rain, midnight, (us - greatest(start, midnight)) / 3.6e9 FROM c)
SELECT city_id, CAST(make_timestamp(moment) AS DATE) AS observation_date, sum(rain * hours) AS rain_mm, sum(hours) AS covered_hours
FROM parts WHERE hours > 0 GROUP BY 1, 2""")
