"""What became of each fetched row on its way through the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumulus.functions import payload as pl
from cumulus.operators.keys import join_on_key
from cumulus.plans.silver import SILVER_CTES, parsed
from cumulus.sources.tables import stage

TS = "source_observation_ts"


def raw_row_fates(raw: DataFrame) -> DataFrame:
    """One row per raw row: dropped, superseded by another copy or stored, and whether history and latest use it.

    Follows one run of all loads into empty tables without running them: payloads are parsed
    once, and the kept copy of each observation and the newest observation of each city are found by
    grouping keys, so that many copies of one observation never meet in one task.
    """
    p = F.col(pl.PARSED)
    typed = pl.typed_columns(p)
    seen = F.struct(
        pl.checked(p, typed["city_id"]).alias("city_id"), typed[TS].alias(TS), typed["temperature_celsius"].isNotNull().alias("has_temperature")
    )
    # A generator keeps the optimizer from parsing each payload again for every field.
    rows = parsed(raw).select("ingestion_id", "ingestion_ts", F.explode(F.array(F.when(p["dt"].isNotNull(), seen))).alias("seen"))
    rows = stage(rows.select("ingestion_id", "ingestion_ts", "seen.*"), "row-keys")
    timed = F.col(TS).isNotNull()
    kept = F.max(F.struct("ingestion_ts", "ingestion_id"))["ingestion_id"]
    keys = rows.where(timed).groupBy("city_id", TS).agg(kept.alias("kept_ingestion_id"))
    newest = keys.where("city_id is not null").groupBy("city_id").agg(F.max(TS).alias("newest"))
    found = join_on_key(rows, keys.join(newest, "city_id", "left"), ["city_id", TS], "left", null_safe=("city_id",))
    stored = F.coalesce(F.col("kept_ingestion_id") == F.col("ingestion_id"), F.lit(False))
    return found.select(
        "ingestion_id",
        F.when(~timed, "no_event_time").when(stored, "stored").otherwise("superseded").alias("fate"),
        "kept_ingestion_id",
        (stored & F.coalesce("has_temperature", F.lit(False))).alias("in_history"),
        (stored & F.coalesce(F.col("newest") == F.col(TS), F.lit(False))).alias("in_latest"),
    )


# Reference SQL (DuckDB).
RAW_ROW_FATES_SQL = "WITH " + SILVER_CTES + """,
newest AS (SELECT city_id, max(source_observation_ts) AS ts FROM silver WHERE city_id IS NOT NULL GROUP BY 1)
SELECT r.ingestion_id,
    CASE WHEN t.ingestion_id IS NULL THEN 'no_event_time' WHEN s.ingestion_id = r.ingestion_id THEN 'stored' ELSE 'superseded' END AS fate,
    s.ingestion_id AS kept_ingestion_id,
    coalesce(s.ingestion_id = r.ingestion_id AND s.temperature_celsius IS NOT NULL, false) AS in_history,
    coalesce(s.ingestion_id = r.ingestion_id AND n.ts = s.source_observation_ts, false) AS in_latest
FROM weather_raw r
LEFT JOIN typed t ON t.ingestion_id = r.ingestion_id
LEFT JOIN silver s ON s.city_id IS NOT DISTINCT FROM t.city_id AND s.source_observation_ts = t.source_observation_ts
LEFT JOIN newest n ON n.city_id = s.city_id"""
