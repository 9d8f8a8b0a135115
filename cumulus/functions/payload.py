"""Reading API answers: one declared ``from_json`` feeds every extracted field.

Fields are extracted as text and cast afterwards with exact casts.  Under ANSI
mode a malformed value (``65.5`` or ``"n/a"`` for an integer, a longitude that
overflows ``decimal(10,6)``) raises and fails the job, like the database the
pipeline was designed for.  ``try_`` variants of the same casts find such values
without failing, for audits and quarantine.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from cumulus.schemas import PAYLOAD_SCHEMA

PARSED = "_p"

# The silver columns that come from the payload: (JSON path, target type).
# Rounding casts go through a decimal first, then narrow to float.
SILVER_FIELDS = {
    "dt": ("$.dt", "bigint"),
    "id": ("$.id", "int"),
    "humidity": ("$.main.humidity", "int"),
    "lon": ("$.coord.lon", "decimal(10,6)"),
    "lat": ("$.coord.lat", "decimal(10,6)"),
    "temp": ("$.main.temp", "decimal(10,2)"),
}


def parse_payload(payload: Column) -> Column:
    """Parse the payload text once into a struct of string leaves."""
    return F.from_json(payload, PAYLOAD_SCHEMA)


def field_text(p: Column, name: str) -> Column:
    """The text of one payload field, by short name (see ``SILVER_FIELDS``)."""
    return {
        "dt": p["dt"],
        "id": p["id"],
        "humidity": p["main"]["humidity"],
        "lon": p["coord"]["lon"],
        "lat": p["coord"]["lat"],
        "temp": p["main"]["temp"],
    }[name]


def epoch_seconds_to_ts(text: Column) -> Column:
    return F.timestamp_seconds(text.cast("bigint"))


def rounded_float(text: Column, decimal_type: str) -> Column:
    """Round half away from zero to the decimal's scale, then narrow to float."""
    return text.cast(decimal_type).cast("float")


def first_weather(p: Column, member: str) -> Column:
    """A member of the first ``weather`` element; null for an empty array."""
    return F.get(p["weather"], 0)[member]


def typed_columns(p: Column) -> dict[str, Column]:
    """The ten typed silver columns of a parsed payload."""
    return {
        "source_observation_ts": epoch_seconds_to_ts(p["dt"]),
        "city_name": p["name"],
        "city_id": p["id"].cast("int"),
        "country_code": p["sys"]["country"],
        "city_longitude": rounded_float(p["coord"]["lon"], "decimal(10,6)"),
        "city_latitude": rounded_float(p["coord"]["lat"], "decimal(10,6)"),
        "temperature_celsius": rounded_float(p["main"]["temp"], "decimal(10,2)"),
        "humidity_percent": p["main"]["humidity"].cast("int"),
        "weather_main": first_weather(p, "main"),
        "weather_description": first_weather(p, "description"),
    }


def extended_columns(p: Column) -> dict[str, Column]:
    """Payload fields the silver table leaves out, typed exactly."""
    return {
        "pressure_hpa": p["main"]["pressure"].cast("int"),
        "feels_like_celsius": rounded_float(p["main"]["feels_like"], "decimal(10,2)"),
        "wind_speed": p["wind"]["speed"].cast("float"),
        "wind_gust": p["wind"]["gust"].cast("float"),
        "wind_deg": p["wind"]["deg"].cast("int"),
        "clouds_percent": p["clouds"]["all"].cast("int"),
        "visibility_m": p["visibility"].cast("int"),
        "rain_1h_mm": p["rain"]["1h"].cast("float"),
        "sunrise": epoch_seconds_to_ts(p["sys"]["sunrise"]),
        "sunset": epoch_seconds_to_ts(p["sys"]["sunset"]),
        "timezone_offset_s": p["timezone"].cast("int"),
    }


def cast_fails(text: Column, target: str) -> Column:
    """True when a present, non-null value is not an exact literal of ``target``."""
    return text.isNotNull() & text.try_cast(target).isNull()


def checked(p: Column, value: Column) -> Column:
    """``value``, or an error if any payload field that silver types is not an exact literal.

    Spark leaves out casts whose result nobody reads, so a job that types a few fields only
    would pass over values at which the silver load fails.
    """
    wrong = [cast_fails(field_text(p, name), target) for name, (_, target) in SILVER_FIELDS.items()]
    return F.when(reduce(or_, wrong), F.raise_error(F.lit("a payload field cannot be typed"))).otherwise(value)
