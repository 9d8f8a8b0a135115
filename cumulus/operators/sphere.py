"""Points on the globe that lie near each other, found through cells in space.

Degrees shrink towards the poles and jump at the date line.  So points are placed on a ball in
space and sorted into cubes as wide as the search radius: whatever is near a point lies in
its own cube or one of the 26 around it, wherever on the globe it is.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_KM = 6371.0


def distance_km(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """Great-circle distance of two points given in degrees."""
    rise, turn = F.radians(other_lat - lat) / 2, F.radians(other_lon - lon) / 2
    half = F.pow(F.sin(rise), 2) + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * F.pow(F.sin(turn), 2)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def _cube(lat: Column, lon: Column, side: float) -> list[Column]:
    flat = F.cos(F.radians(lat))
    place = flat * F.cos(F.radians(lon)), flat * F.sin(F.radians(lon)), F.sin(F.radians(lat))
    return [F.floor(c / side) for c in place]


def _side(radius_km: float) -> float:
    """Width of the cubes: a straight line through the ball, a little longer for the sake of rounding."""
    return 2 * math.sin(min(radius_km / (2 * EARTH_KM), math.pi / 2)) * (1 + 1e-9) + 1e-9


def neighbourhoods(points: DataFrame, radius_km: float) -> DataFrame:
    """``points`` (lat, lon, ...) once for each cube (x, y, z) that may hold a point at most ``radius_km`` away.

    ``home`` marks a point's own cube.  So the rows of a cube are its own points and all that are
    near any of them, and however close together points lie, none is sent to more than 27 cubes.
    """
    side = _side(radius_km)
    step = F.array(*[F.lit(k) for k in (-1, 0, 1)])
    sent = points.where("lat is not null and lon is not null").withColumn("home", F.lit(True))
    for axis, at in zip("xyz", _cube(F.col("lat"), F.col("lon"), side), strict=True):
        sent = sent.withColumn(axis, at)
    for axis in "xyz":
        sent = sent.withColumn("step", F.explode(step)).withColumn(axis, F.col(axis) + F.col("step"))
        sent = sent.withColumn("home", F.col("home") & (F.col("step") == 0)).drop("step")
    # Cubes that lie wholly inside the ball or outside it hold no points.
    ends = [(F.col(axis) * side, (F.col(axis) + 1) * side) for axis in "xyz"]
    nearest = sum(F.pow(F.greatest(low, -high, F.lit(0.0)), F.lit(2.0)) for low, high in ends)
    furthest = sum(F.pow(F.greatest(-low, high), F.lit(2.0)) for low, high in ends)
    return sent.where(F.col("home") | ((nearest <= 1 + 1e-9) & (furthest >= 1 - 1e-9)))


def within(points: DataFrame, others: DataFrame, radius_km: float) -> DataFrame:
    """Pairs of ``points`` (id, lat, lon) and ``others`` (other, other_lat, other_lon) at most ``radius_km`` apart.

    Returns id, other and distance_km.  Points without a coordinate are near nothing.
    """
    side = _side(radius_km)
    step = F.array(*[F.lit(k) for k in (-1, 0, 1)])
    asking = points.where("lat is not null and lon is not null")
    for axis, at in zip("xyz", _cube(F.col("lat"), F.col("lon"), side), strict=True):
        asking = asking.withColumn(axis, at)
    for axis in "xyz":
        asking = asking.withColumn("step", F.explode(step)).withColumn(axis, F.col(axis) + F.col("step")).drop("step")
    held = others.where("other_lat is not null and other_lon is not null")
    for axis, at in zip("xyz", _cube(F.col("other_lat"), F.col("other_lon"), side), strict=True):
        held = held.withColumn(axis, at)
    apart = distance_km(F.col("lat"), F.col("lon"), F.col("other_lat"), F.col("other_lon"))
    return asking.join(held, ["x", "y", "z"]).select("id", "other", apart.alias("distance_km")).where(F.col("distance_km") <= radius_km)
