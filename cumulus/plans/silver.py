"""Raw payloads to silver observations: filter, type, de-duplicate, load new keys.

The silver key defaults to (city_id, source_observation_ts) with null cities
equal to each other.  The single-city key (the instant alone) stays available
because a one-location deployment used it; with many cities it collapses all
cities reporting in one second into one row.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from cumulus.functions import payload as pl
from cumulus.functions.times import wall_time
from cumulus.operators.keys import anti_join
from cumulus.operators.ranking import keep_first
from cumulus.plans.loads import LoadResult, insert_if_absent, observed
from cumulus.schemas import OBSERVATION_KEY, SILVER_SCHEMA, silver_spec
from cumulus.sources.tables import Warehouse

SILVER_COLUMNS = [f.name for f in SILVER_SCHEMA.fields]
LINEAGE = ["ingestion_id", "ingestion_ts"]


def parsed(raw: DataFrame) -> DataFrame:
    """Raw rows plus the parsed payload struct ``_p``."""
    return raw.withColumn(pl.PARSED, pl.parse_payload(F.col("payload")))


def with_event_time(parsed_raw: DataFrame) -> DataFrame:
    """Keep payloads whose ``dt`` is present and not JSON null.

    Written as a generator over the parsed struct rather than a filter: the
    optimizer would push a filter below the parse and parse every payload a
    second time just to find ``dt``.
    """
    keep = F.when(F.col(pl.PARSED)["dt"].isNotNull(), F.array(F.lit(True)))
    return parsed_raw.select("*", F.explode(keep).alias("_has_dt")).drop("_has_dt")


def typed_observations(raw: DataFrame, extended: bool = False) -> DataFrame:
    """One typed row per raw payload that has an observation time, all copies kept.

    Casts are exact: an untypable value fails the job.  With ``extended`` the
    payload fields silver ignores (wind, pressure, offset, ...) are added.
    """
    return typed_from_parsed(with_event_time(parsed(raw)), extended)


def typed_from_parsed(rows: DataFrame, extended: bool = False) -> DataFrame:
    """Typed columns from rows that carry the parsed payload ``_p``."""
    p = F.col(pl.PARSED)
    cols = pl.typed_columns(p)
    out = [cols["source_observation_ts"].alias("source_observation_ts"), *[F.col(c) for c in LINEAGE]]
    out += [cols[c].alias(c) for c in SILVER_COLUMNS if c not in ("source_observation_ts", *LINEAGE)]
    if extended:
        out += [c.alias(n) for n, c in pl.extended_columns(p).items()]
    return rows.select(*out)


def newest_first():
    """Copies of one observation: latest ingestion first, ties to the greatest id."""
    return [F.col("ingestion_ts").desc(), F.col("ingestion_id").desc()]


def deduplicate(typed: DataFrame, key=OBSERVATION_KEY) -> DataFrame:
    """Keep the whole newest copy per key; fields are never merged across copies."""
    return keep_first(typed, key, newest_first())


def silver_rows(raw: DataFrame, key=OBSERVATION_KEY) -> DataFrame:
    """Silver as it would be after one load of ``raw`` into an empty table."""
    return deduplicate(typed_observations(raw), key).select(*SILVER_COLUMNS)


def load_silver(
    wh: Warehouse, raw: DataFrame, key=OBSERVATION_KEY, keep_new: bool = False, typed: DataFrame | None = None
) -> LoadResult:
    """Type and de-duplicate ``raw`` and append the keys silver does not hold yet.

    A rerun on unchanged raw adds nothing.  An untypable value fails the load
    before anything is written.  ``typed`` replaces the typing step when the
    caller has already typed (and filtered) the rows; ``keep_new`` returns the
    added rows, materialised, in ``LoadResult.added``.
    """
    spec = silver_spec(tuple(key))
    seen = Observation("silver_input")
    source = raw.observe(seen, F.count(F.lit(1)).alias("read"), F.max("ingestion_ts").alias("max_ts"))
    typed_seen = Observation("silver_typed")
    rows = typed_observations(source) if typed is None else typed
    rows = rows.observe(typed_seen, F.count(F.lit(1)).alias("typed"))
    out = insert_if_absent(wh, spec, deduplicate(rows, key), key_unique=True, keep_new=keep_new)
    metrics = observed(seen) if typed is None else {"read": raw.count(), "max_ts": None}
    read = int(metrics.get("read", 0))
    n_typed = int(observed(typed_seen).get("typed", 0) or 0)
    return LoadResult(
        table=spec.name,
        read=read,
        dropped={"dropped_no_event_time": read - n_typed, "dropped_duplicate": n_typed - out.candidates},
        written=out.written,
        added=out.added,
        high_water_mark=metrics.get("max_ts"),
        dates_written=out.dates_written,
    )


def raw_before(raw: DataFrame, cutoff: datetime) -> DataFrame:
    """Raw rows ingested before ``cutoff``; prunes date partitions of a stored raw table."""
    rows = raw.where(F.col("ingestion_ts") < wall_time(cutoff))
    if "ingestion_date" in raw.columns:
        rows = rows.where(F.col("ingestion_date") <= F.lit(cutoff.date()))
    return rows


def raw_until(raw: DataFrame, t: datetime) -> DataFrame:
    """Raw rows ingested at or before ``t``; prunes date partitions of a stored raw table."""
    rows = raw.where(F.col("ingestion_ts") <= wall_time(t))
    if "ingestion_date" in raw.columns:
        rows = rows.where(F.col("ingestion_date") <= F.lit(t.date()))
    return rows


def incremental_silver(raw: DataFrame, cutoff: datetime, key=OBSERVATION_KEY) -> DataFrame:
    """Silver after two loads: raw ingested before ``cutoff``, then all of raw.

    The first load's rows stay; the second adds only absent keys, so a later
    correction of a stored key is ignored while a late new key is added.
    """
    first = silver_rows(raw_before(raw, cutoff), key)
    everything = silver_rows(raw, key)
    null_safe = ("city_id",) if "city_id" in key else ()
    return first.unionByName(anti_join(everything, first, key, null_safe))


# Reference SQL (DuckDB).  TYPED_CTE types every raw payload that has an
# observation time; SILVER_CTES adds ``silver``, the newest copy per key.
TYPED_CTE = """typed AS (
    SELECT
        to_timestamp(CAST(json_extract_string(payload, '$.dt') AS BIGINT)) AS source_observation_ts,
        ingestion_id,
        ingestion_ts,
        json_extract_string(payload, '$.name') AS city_name,
        CAST(json_extract_string(payload, '$.id') AS INTEGER) AS city_id,
        json_extract_string(payload, '$.sys.country') AS country_code,
        CAST(CAST(json_extract_string(payload, '$.coord.lon') AS DECIMAL(10,6)) AS FLOAT) AS city_longitude,
        CAST(CAST(json_extract_string(payload, '$.coord.lat') AS DECIMAL(10,6)) AS FLOAT) AS city_latitude,
        CAST(CAST(json_extract_string(payload, '$.main.temp') AS DECIMAL(10,2)) AS FLOAT) AS temperature_celsius,
        CAST(json_extract_string(payload, '$.main.humidity') AS INTEGER) AS humidity_percent,
        json_extract_string(payload, '$.weather[0].main') AS weather_main,
        json_extract_string(payload, '$.weather[0].description') AS weather_description
    FROM weather_raw
    WHERE json_extract_string(payload, '$.dt') IS NOT NULL
)"""


def dedup_sql(source: str, partition: str = "city_id, source_observation_ts") -> str:
    """SQL keeping the newest copy per key of the relation ``source``."""
    return f"""SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
        PARTITION BY {partition} ORDER BY ingestion_ts DESC, ingestion_id DESC) AS rn
    FROM {source}
) WHERE rn = 1"""


SILVER_CTES = TYPED_CTE + ",\nsilver AS (" + dedup_sql("typed") + ")"
RAW_TYPED_OBSERVATIONS_SQL = "WITH " + TYPED_CTE + "\nSELECT * FROM typed"
SILVER_LOAD_SQL = "WITH " + SILVER_CTES + "\nSELECT * FROM silver"
SILVER_LOAD_INSTANT_KEY_SQL = "WITH " + TYPED_CTE + "\n" + dedup_sql("typed", "source_observation_ts")

# Two loads around the cutoff 2025-04-15: first-loaded rows stay, the second
# load adds absent keys only.
TWO_LOAD_CTES = (
    SILVER_CTES
    + """,
first_load AS ("""
    + dedup_sql("(SELECT * FROM typed WHERE ingestion_ts < TIMESTAMP '2025-04-15 00:00:00')")
    + """),
second_adds AS (
    SELECT s.* FROM silver s
    WHERE NOT EXISTS (SELECT 1 FROM first_load f
        WHERE f.city_id IS NOT DISTINCT FROM s.city_id AND f.source_observation_ts = s.source_observation_ts)
),
silver_two_loads AS (SELECT * FROM first_load UNION ALL SELECT * FROM second_adds)"""
)
SILVER_INCREMENTAL_LOAD_SQL = "WITH " + TWO_LOAD_CTES + "\nSELECT * FROM silver_two_loads"
