"""How published daily statistics change while late and corrected observations come in."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cumulus.plans.gold import observation_date
from cumulus.plans.silver import TYPED_CTE, typed_observations
from cumulus.sources.tables import stage

TS = "source_observation_ts"
MEASURES = ["avg_temperature_celsius", "min_temperature_celsius", "max_temperature_celsius", "observation_count"]


def daily_stats_revisions(raw: DataFrame) -> DataFrame:
    """Every state of each city's daily statistics, with the dates between which it was the known one.

    What is known at the end of a date are the newest copies fetched until then.  A copy counts from
    its own date to the next date that brings another copy of its observation.  Statistics are taken
    only on dates on which the city's day received copies, since nothing changes in between, so the work
    grows with the copies and not with all dates.  A day that loses its last temperature to
    corrections has a count of 0 and no statistics.
    """
    t = F.col("temperature_celsius")
    newest = F.max_by(t, F.struct("ingestion_ts", "ingestion_id")).alias("temperature_celsius")
    copies = typed_observations(raw).groupBy("city_id", TS, F.to_date("ingestion_ts").alias("known_from")).agg(newest)
    copies = stage(copies.withColumn("observation_date", observation_date()), "copies").where("city_id is not null")

    day = ["observation_date", "city_id"]
    of_key = Window.partitionBy("city_id", TS).orderBy("known_from")
    copies = copies.withColumn("replaced", F.lead("known_from").over(of_key))
    # At most one entry per calendar date.
    changes = copies.groupBy(*day).agg(F.collect_set("known_from").alias("changes"))
    valid = F.filter("changes", lambda d: (d >= F.col("known_from")) & (F.col("replaced").isNull() | (d < F.col("replaced"))))
    states = copies.join(changes, day).select(*day, F.explode(valid).alias("known_from"), "temperature_celsius")
    states = states.groupBy(*day, "known_from").agg(
        F.avg(t.cast("double")).cast("float").alias(MEASURES[0]), F.min(t).alias(MEASURES[1]), F.max(t).alias(MEASURES[2]), F.count(t).cast("int").alias(MEASURES[3])
    )

    of_day = Window.partitionBy(*day).orderBy("known_from")
    state = F.struct(*MEASURES)
    states = states.withColumn("before", F.lag(state).over(of_day))
    changed = F.when(F.col("before").isNull(), F.col("observation_count") > 0).otherwise(~state.eqNullSafe(F.col("before")))
    return states.where(changed).select(*day, "known_from", F.lead("known_from").over(of_day).alias("known_to"), *MEASURES)


# Reference SQL (DuckDB): silver anew for every date, then the differences.
DAILY_STATS_REVISIONS_SQL = "WITH " + TYPED_CTE + """,
dates AS (SELECT DISTINCT CAST(ingestion_ts AS DATE) AS known_from FROM weather_raw),
known AS (
    SELECT d.known_from, t.*, row_number() OVER (
        PARTITION BY d.known_from, city_id, source_observation_ts ORDER BY ingestion_ts DESC, ingestion_id DESC) AS rn
    FROM dates d JOIN typed t ON CAST(t.ingestion_ts AS DATE) <= d.known_from
    WHERE city_id IS NOT NULL
),
states AS (
    SELECT CAST(source_observation_ts AS DATE) AS observation_date, city_id, known_from,
        CAST(avg(CAST(temperature_celsius AS DOUBLE)) AS FLOAT) AS a, min(temperature_celsius) AS b,
        max(temperature_celsius) AS c, CAST(count(temperature_celsius) AS INTEGER) AS n
    FROM known WHERE rn = 1 GROUP BY 1, 2, 3
),
compared AS (
    SELECT *, lag(n, 1, 0) OVER w AS n0, lag(a) OVER w AS a0, lag(b) OVER w AS b0, lag(c) OVER w AS c0
    FROM states WINDOW w AS (PARTITION BY observation_date, city_id ORDER BY known_from)
)
SELECT observation_date, city_id, known_from,
    lead(known_from) OVER (PARTITION BY observation_date, city_id ORDER BY known_from) AS known_to,
    a AS avg_temperature_celsius, b AS min_temperature_celsius, c AS max_temperature_celsius, n AS observation_count
FROM compared
WHERE n <> n0 OR a IS DISTINCT FROM a0 OR b IS DISTINCT FROM b0 OR c IS DISTINCT FROM c0"""
