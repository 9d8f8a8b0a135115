"""Bring stored tables up to date with newly fetched rows, corrections included.

The plain loads only add keys, so a corrected copy of a stored observation is ignored.  Here
the newer copy replaces the stored one, and every table built on it follows.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumulus.operators.quality import ConstraintViolation
from cumulus.plans import gold
from cumulus.plans.chain import stored_latest_as_silver
from cumulus.plans.loads import differences, replace_all, update_dates
from cumulus.plans.silver import SILVER_COLUMNS, TWO_LOAD_CTES, deduplicate, typed_observations
from cumulus.schemas import DAILY, HISTORY, LATEST, SILVER
from cumulus.sources.tables import Warehouse, stage

# What a load of the snapshot renews even where the weather is the same.
LOAD_COLUMNS = ("gold_loaded_ts", "freshness_minutes")


def apply_corrections(wh: Warehouse, fetched: DataFrame, as_of: datetime | None = None) -> tuple[DataFrame, dict[str, str]]:
    """Update silver, history, daily and latest with the raw rows ``fetched``.

    Returns one row per table and key that changed, and the message of each gold load that was refused.
    Only the dates that ``fetched`` has observations of are read and compared, and
    nothing is written without a difference.  A refused load leaves its table as it was.  The gold tables are compared
    with silver itself, not with what this run changed in it, so running again with the same rows
    makes up for a load that was refused or stopped.  Otherwise a second run changes nothing.
    """
    newest = stage(deduplicate(typed_observations(fetched)).select(*SILVER_COLUMNS), "fetched")
    # At most one entry per calendar date.
    dates = [r[0] for r in newest.select(gold.observation_date()).distinct().collect()]
    wh.create_if_absent(SILVER)
    merged = deduplicate(wh.read(SILVER, dates=dates).unionByName(newest))
    found = update_dates(wh, SILVER, merged, dates, "temperature_celsius")

    silver = wh.read(SILVER, dates=dates)
    steps = [
        (HISTORY, lambda: update_dates(wh, HISTORY, gold.history_rows(silver), dates, "temperature_celsius")),
        (DAILY, lambda: update_dates(wh, DAILY, gold.daily_stats(silver), dates, "avg_temperature_celsius")),
        (LATEST, lambda: _update_latest(wh, silver, as_of)),
    ]
    changes, refused = [_report(SILVER.name, found)], {}
    for spec, step in steps:
        try:
            changes.append(_report(spec.name, step()))
        except ConstraintViolation as violation:
            refused[spec.name] = str(violation)
    return reduce(DataFrame.union, changes), refused


def _update_latest(wh: Warehouse, silver: DataFrame, as_of: datetime | None) -> DataFrame:
    """Take newer or corrected readings over into the snapshot; returns the differences."""
    wh.create_if_absent(LATEST)
    stored = wh.read(LATEST)
    # A stored reading has no ingestion time here, so silver's copy of the same observation wins.
    rows = stage(gold.latest_rows(silver.unionByName(stored_latest_as_silver(stored)), as_of), "latest")
    found = stage(differences(LATEST, stored, rows, "latest_temperature_celsius", LOAD_COLUMNS), "latest_differences")
    if not found.isEmpty():
        replace_all(wh, LATEST, rows, key_unique=True)
    return found


def _report(table: str, found: DataFrame) -> DataFrame:
    key = {"city_id": "int", "source_observation_ts": "timestamp", "observation_date": "date"}
    columns = [F.col(c) if c in found.columns else F.lit(None).cast(kind).alias(c) for c, kind in key.items()]
    return found.select(F.lit(table).alias("table_name"), *columns, "change", "old_temperature", "new_temperature")


# Reference SQL (DuckDB): every table before and after the run, compared in full.
def _differences_sql(table: str, old: str, new: str, key: tuple[str, ...], temperature: str, ignored: tuple[str, ...] = ()) -> str:
    columns = "*" + (f" EXCLUDE ({', '.join(ignored)})" if ignored else "")
    names = {"city_id": "INTEGER", "source_observation_ts": "TIMESTAMPTZ", "observation_date": "DATE"}
    picked = ", ".join(f"coalesce(o.{c}, n.{c}) AS {c}" if c in key else f"CAST(NULL AS {kind}) AS {c}" for c, kind in names.items())
    return f"""SELECT '{table}' AS table_name, {picked},
    CASE WHEN o.present IS NULL THEN 'added' WHEN n.present IS NULL THEN 'removed' ELSE 'changed' END AS change,
    o.{temperature} AS old_temperature, n.{temperature} AS new_temperature
FROM (SELECT *, true AS present FROM (SELECT {columns} FROM ({old}) EXCEPT SELECT {columns} FROM ({new}))) o
FULL JOIN (SELECT *, true AS present FROM (SELECT {columns} FROM ({new}) EXCEPT SELECT {columns} FROM ({old}))) n
    ON {" AND ".join(f"o.{c} IS NOT DISTINCT FROM n.{c}" for c in key)}"""


_AS_OF = "2025-06-10 00:00:00"
_HISTORY = "SELECT source_observation_ts, city_id, city_name, country_code, temperature_celsius FROM {} WHERE temperature_celsius IS NOT NULL"
LATE_CORRECTIONS_RUN_SQL = "WITH " + TWO_LOAD_CTES + "\n" + "\nUNION ALL ".join([
    _differences_sql(SILVER.name, "FROM first_load", "FROM silver", SILVER.key, "temperature_celsius"),
    _differences_sql(HISTORY.name, _HISTORY.format("first_load"), _HISTORY.format("silver"), HISTORY.key, "temperature_celsius"),
    _differences_sql(DAILY.name, gold.daily_sql("first_load"), gold.daily_sql("silver"), DAILY.key, "avg_temperature_celsius"),
    _differences_sql(LATEST.name, gold.latest_sql("first_load", _AS_OF), gold.latest_sql("silver", _AS_OF), LATEST.key, "latest_temperature_celsius", LOAD_COLUMNS),
])
