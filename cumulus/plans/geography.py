"""Temperatures compared and spread over space: cities against their neighbours, and daily maps."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumulus.operators.sphere import EARTH_KM, neighbourhoods, within
from cumulus.plans.analytics import hourly_temperature_series
from cumulus.plans.silver import SILVER_CTES
from cumulus.sources.tables import stage

TS = "source_observation_ts"
NEIGHBOUR_KM, MAP_KM = 500.0, 300.0
# Stations nearer than this to a point of the map weigh alike.
LEAST_KM = 1.0


def city_points(silver: DataFrame) -> DataFrame:
    """id, lat and lon of each city's newest observation; open water (city 0) has no fixed place and is left out."""
    newest = F.max_by(F.struct(F.col("city_latitude").cast("double").alias("lat"), F.col("city_longitude").cast("double").alias("lon")), F.struct(TS, "ingestion_ts", "ingestion_id"))
    found = silver.where("city_id <> 0").groupBy(F.col("city_id").alias("id")).agg(newest.alias("at")).select("id", "at.*")
    return found.where("lat is not null and lon is not null")


def _stored(silver: DataFrame) -> DataFrame:
    """The columns that this module reads, computed once."""
    return stage(silver.where("city_id is not null").select("city_id", TS, "ingestion_ts", "ingestion_id", "city_latitude", "city_longitude", "temperature_celsius"), "observations")


def _series(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Where each city's hours start and end, all hours (numbered from 0) and their values."""
    end = np.cumsum(pc.list_value_length(table["hours"]).to_numpy())
    hours, values = (np.concatenate([c.flatten().to_numpy(zero_copy_only=False) for c in table[name].chunks]) for name in ("hours", "values"))
    return np.append(0, end[:-1]), end, np.unique(hours, return_inverse=True)[1], values


def _differences(table: pa.Table, radius_km: float) -> pa.Table:
    """Each home city of a neighbourhood compared with the cities near it."""
    ids, home = table["id"].to_numpy(), table["home"].to_numpy()
    lat, lon = np.radians(table["lat"].to_numpy()), np.radians(table["lon"].to_numpy())
    found = []
    if home.any():
        start, end, hours, values = _series(table)
        known = np.zeros(hours.max() + 1, bool)
    for i in np.flatnonzero(home):
        half = np.sin((lat - lat[i]) / 2) ** 2 + np.cos(lat[i]) * np.cos(lat) * np.sin((lon - lon[i]) / 2) ** 2
        near = np.flatnonzero((2 * EARTH_KM * np.arcsin(np.sqrt(np.minimum(half, 1))) <= radius_km) & (ids != ids[i]))
        if not len(near):
            continue
        size = end[near] - start[near]
        first = np.cumsum(size) - size
        rows = np.repeat(start[near] - first, size) + np.arange(size.sum())
        at, own = hours[rows], hours[start[i] : end[i]]
        known[own] = True
        met = np.logical_or.reduceat(known[at], first).sum()
        known[own] = False
        if met:
            count, total = np.bincount(at, minlength=len(known))[own], np.bincount(at, values[rows], len(known))[own]
            shared = count > 0
            difference = values[start[i] : end[i]][shared] - total[shared] / count[shared]
            found.append((ids[i], met, len(difference), difference.mean(), np.abs(difference).max()))
    columns = zip(*found, strict=True) if found else [[]] * 5
    kinds = {"city_id": pa.int32(), "neighbours": pa.int64(), "hours": pa.int64(), "mean_difference": pa.float64(), "max_abs_difference": pa.float64()}
    return pa.table({name: pa.array(column, kind) for (name, kind), column in zip(kinds.items(), columns, strict=True)})


def station_neighbour_bias(silver: DataFrame, radius_km: float = NEIGHBOUR_KM) -> DataFrame:
    """Per city, how far its hourly temperatures lie from the mean of the cities around it in the same hours.

    Cities travel with all their hours to the neighbourhoods that they belong to, so what is
    shuffled grows with the hours and not with the pairs of cities.
    """
    silver = _stored(silver)
    hour = F.struct(F.floor(F.unix_seconds("hour") / 3600).cast("int").alias("hour"), F.col("avg_temperature_celsius").alias("value"))
    hours = hourly_temperature_series(silver).groupBy(F.col("city_id").alias("id")).agg(F.collect_list(hour).alias("series"))
    cities = city_points(silver).join(hours, "id").select("id", "lat", "lon", F.col("series.hour").alias("hours"), F.col("series.value").alias("values"))
    # The rows are grouped by place, so that a task takes one neighbourhood at a time.
    around = neighbourhoods(stage(cities, "cities"), radius_km).groupBy("x", "y", "z")
    compare = lambda table: _differences(table, radius_km)
    return around.applyInArrow(compare, "city_id int, neighbours long, hours long, mean_difference double, max_abs_difference double")


def temperature_map_daily(silver: DataFrame, radius_km: float = MAP_KM) -> DataFrame:
    """Daily temperatures on a grid of one-degree cells: nearby cities' means, weighted by inverse squared distance.

    Which cities lie near which cells is worked out once for all days.
    """
    silver = _stored(silver)
    points = city_points(silver).where("lat between -90 and 90 and lon between -180 and 180")
    cells = silver.sparkSession.range(180 * 360).select(
        F.col("id").alias("other"), (F.floor(F.col("id") / 360) - 89.5).alias("other_lat"), (F.col("id") % 360 - 179.5).alias("other_lon")
    )
    near = stage(within(points, cells, radius_km), "cells")
    weight = 1 / F.pow(F.greatest("distance_km", F.lit(LEAST_KM)), F.lit(2.0))
    days = silver.where("temperature_celsius is not null").groupBy(F.to_date(TS).alias("observation_date"), F.col("city_id").alias("id")).agg(F.avg(F.col("temperature_celsius").cast("double")).alias("value"))
    spread = days.join(near, "id").groupBy("observation_date", "other").agg(F.count("*").alias("cities"), (F.sum(F.col("value") * weight) / F.sum(weight)).alias("temperature_celsius"))
    south, west = F.floor(F.col("other") / 360) - 90, F.col("other") % 360 - 180
    return spread.select("observation_date", south.cast("int").alias("cell_lat"), west.cast("int").alias("cell_lon"), "cities", "temperature_celsius")


# Reference SQL (DuckDB), with the default radii.
def _distance_sql(a: str, b: str) -> str:
    return f"""2 * {EARTH_KM} * asin(sqrt(least(1.0, pow(sin(radians({b}.lat - {a}.lat) / 2), 2)
        + cos(radians({a}.lat)) * cos(radians({b}.lat)) * pow(sin(radians({b}.lon - {a}.lon) / 2), 2))))"""


_POINTS = SILVER_CTES + """,
points AS (SELECT * FROM (
    SELECT city_id, arg_max(struct_pack(lat := CAST(city_latitude AS DOUBLE), lon := CAST(city_longitude AS DOUBLE)), source_observation_ts) AS p
    FROM silver WHERE city_id <> 0 GROUP BY 1) WHERE p.lat IS NOT NULL AND p.lon IS NOT NULL),
places AS (SELECT city_id, p.lat AS lat, p.lon AS lon FROM points)"""
STATION_NEIGHBOUR_BIAS_SQL = "WITH " + _POINTS + f""",
hours AS (SELECT city_id, date_trunc('hour', source_observation_ts) AS hour, avg(CAST(temperature_celsius AS DOUBLE)) AS v
    FROM silver WHERE city_id IS NOT NULL AND temperature_celsius IS NOT NULL GROUP BY 1, 2),
met AS (SELECT a.city_id, b.city_id AS other, h.hour, h.v AS own, o.v
    FROM places a JOIN places b ON a.city_id <> b.city_id AND {_distance_sql("a", "b")} <= {NEIGHBOUR_KM}
    JOIN hours h ON h.city_id = a.city_id JOIN hours o ON o.city_id = b.city_id AND o.hour = h.hour),
differences AS (SELECT city_id, hour, max(own) - avg(v) AS d FROM met GROUP BY 1, 2)
SELECT d.city_id, n.neighbours, count(*) AS hours, avg(d.d) AS mean_difference, max(abs(d.d)) AS max_abs_difference
FROM differences d JOIN (SELECT city_id, count(DISTINCT other) AS neighbours FROM met GROUP BY 1) n ON n.city_id = d.city_id GROUP BY 1, 2"""
TEMPERATURE_MAP_DAILY_SQL = "WITH " + _POINTS + f""",
cells AS (SELECT y AS cell_lat, x AS cell_lon, y + 0.5 AS lat, x + 0.5 AS lon
    FROM (SELECT unnest(range(-90, 90)) AS y) CROSS JOIN (SELECT unnest(range(-180, 180)) AS x)),
near AS (SELECT p.city_id, c.cell_lat, c.cell_lon, greatest({LEAST_KM}, {_distance_sql("p", "c")}) AS km
    FROM places p JOIN cells c ON {_distance_sql("p", "c")} <= {MAP_KM} WHERE p.lat BETWEEN -90 AND 90 AND p.lon BETWEEN -180 AND 180),
days AS (SELECT CAST(source_observation_ts AS DATE) AS observation_date, city_id, avg(CAST(temperature_celsius AS DOUBLE)) AS v
    FROM silver WHERE temperature_celsius IS NOT NULL GROUP BY 1, 2)
SELECT observation_date, CAST(cell_lat AS INTEGER) AS cell_lat, CAST(cell_lon AS INTEGER) AS cell_lon, count(*) AS cities, sum(v / (km * km)) / sum(1 / (km * km)) AS temperature_celsius
FROM days JOIN near USING (city_id) GROUP BY 1, 2, 3"""
