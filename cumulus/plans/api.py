"""Monitoring of the weather API and of the location table it is polled for."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumulus.functions.payload import PARSED, checked, parse_payload, typed_columns
from cumulus.operators.keys import broadcast_if_small
from cumulus.plans.silver import with_event_time
from cumulus.sources.recorded import classified, with_retry_flags

EARTH_RADIUS_KM = 6371.0
# Decimal text with a dot, optional sign and fraction.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def api_error_breakdown(responses: DataFrame) -> DataFrame:
    """Requests and distinct locations per UTC hour and outcome."""
    return (
        classified(responses)
        .withColumn("hour", F.date_trunc("hour", F.col("requested_at")))
        .groupBy("hour", "outcome")
        .agg(F.count(F.lit(1)).alias("requests"), F.countDistinct("location_id").alias("locations"))
    )


def fetch_success_rate(responses: DataFrame) -> DataFrame:
    """Per location and UTC day: requests, first attempts, usable answers, rate and recoveries."""
    flagged = with_retry_flags(classified(responses))
    first = F.col("attempt") == 1
    return (
        flagged.withColumn("day", F.to_date(F.col("requested_at")))
        .groupBy("location_id", "day")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count_if(first).alias("first_attempts"),
            F.count_if(F.col("usable")).alias("usable"),
            F.count_if(first & ~F.col("usable") & F.col("recovered")).alias("recovered"),
        )
        .withColumn("success_rate", F.col("usable") / F.col("requests").cast("double"))
        .select("location_id", "day", "requests", "first_attempts", "usable", "success_rate", "recovered")
    )


def _coordinate(text_col: str, limit: float):
    t = F.trim(F.col(text_col))
    value = F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))
    return F.when(F.abs(value) <= limit, value)


def parsed_locations(locations: DataFrame) -> DataFrame:
    """Locations with numeric ``lat_value``/``lon_value``; null where the text is unusable."""
    return locations.withColumn("lat_value", _coordinate("lat", 90.0)).withColumn(
        "lon_value", _coordinate("lon", 180.0)
    )


def locations_validation(locations: DataFrame) -> DataFrame:
    """Locations with unusable coordinates or sharing another location's coordinates."""
    parsed = parsed_locations(locations)
    place = F.struct(F.trim(F.col("lat")).alias("a"), F.trim(F.col("lon")).alias("b"))
    shared = (
        parsed.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
        .groupBy(place.alias("_place"))
        .agg(F.count(F.lit(1)).alias("_n"))
        .where("_n > 1")
    )
    dup = parsed.withColumn("_place", place).join(shared, "_place", "left_semi").select(
        "location_id", F.lit("duplicate_place").alias("problem"), "active"
    )
    lat_bad = parsed.where(F.col("lat_value").isNull()).select(
        "location_id", F.lit("lat_invalid").alias("problem"), "active"
    )
    lon_bad = parsed.where(F.col("lon_value").isNull()).select(
        "location_id", F.lit("lon_invalid").alias("problem"), "active"
    )
    return lat_bad.unionByName(lon_bad).unionByName(dup)


def _haversine_km(lat1, lon1, lat2, lon2):
    r1, r2 = F.radians(lat1), F.radians(lat2)
    dlat = F.radians(lat2 - lat1)
    dlon = F.radians(lon2 - lon1)
    a = F.sin(dlat / 2) ** 2 + F.cos(r1) * F.cos(r2) * F.sin(dlon / 2) ** 2
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def coordinate_mismatch(responses: DataFrame, locations: DataFrame, max_km: float = 50.0) -> DataFrame:
    """Locations whose usable answers report a place more than ``max_km`` from the request."""
    good = parsed_locations(locations).where(F.col("lat_value").isNotNull() & F.col("lon_value").isNotNull())
    p = parse_payload(F.col("body"))
    answers = classified(responses).where("usable").select(
        "location_id",
        p["coord"]["lat"].try_cast("double").alias("a_lat"),
        p["coord"]["lon"].try_cast("double").alias("a_lon"),
        p["id"].try_cast("int").alias("a_id"),
    ).where(F.col("a_lat").isNotNull() & F.col("a_lon").isNotNull())
    # One row per location: broadcast after a size check.
    joined = answers.join(broadcast_if_small(good.select("location_id", "lat_value", "lon_value")), "location_id")
    dist = _haversine_km(F.col("lat_value"), F.col("lon_value"), F.col("a_lat"), F.col("a_lon"))
    per_location = joined.withColumn("_d", dist).groupBy("location_id").agg(
        F.count(F.lit(1)).alias("answers"),
        F.max("_d").alias("max_distance_km"),
        F.array_sort(F.collect_set("a_id")).alias("answered_city_ids"),
    )
    return per_location.where(F.col("max_distance_km") > max_km)


def locations_never_answered(locations: DataFrame, responses: DataFrame) -> DataFrame:
    """Active locations without any usable answer, with request count and last status."""
    per_location = classified(responses).groupBy("location_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.max(F.col("usable").cast("int")).alias("_any_usable"),
        F.max_by("status_code", F.struct("requested_at", "request_id")).alias("last_status"),
    )
    active = locations.where(F.col("active")).select("location_id")
    return (
        active.join(per_location, "location_id", "left")
        .where(F.coalesce(F.col("_any_usable"), F.lit(0)) == 0)
        .select("location_id", F.coalesce(F.col("requests"), F.lit(0)).alias("requests"), "last_status")
    )


def api_latency_percentiles_approx(responses: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 95th and 99th percentile latency per UTC day."""
    q = F.percentile_approx(F.col("latency_ms"), [0.5, 0.95, 0.99], accuracy)
    return (
        responses.where(F.col("latency_ms").isNotNull())
        .groupBy(F.to_date(F.col("requested_at")).alias("day"))
        .agg(F.count(F.lit(1)).alias("requests"), q.alias("_q"))
        .select(
            "day",
            "requests",
            F.col("_q")[0].cast("int").alias("p50_ms"),
            F.col("_q")[1].cast("int").alias("p95_ms"),
            F.col("_q")[2].cast("int").alias("p99_ms"),
        )
    )


def location_current_weather(responses: DataFrame, locations: DataFrame) -> DataFrame:
    """The newest usable answer of every active location, typed like silver; nulls where there is none.

    Newest means the latest observation, then the latest request.  Missing values are not filled from older answers.
    """
    answers = classified(responses).where("usable").withColumn(PARSED, parse_payload(F.col("body")))
    typed = typed_columns(F.col(PARSED)) | {"city_id": checked(F.col(PARSED), typed_columns(F.col(PARSED))["city_id"])}
    shown = ["city_id", "source_observation_ts", "temperature_celsius", "humidity_percent", "weather_main", "weather_description"]
    rows = with_event_time(answers).select("location_id", "requested_at", "request_id", *[typed[c].alias(c) for c in shown])
    newest = F.max_by(F.struct("requested_at", *shown), F.struct("source_observation_ts", "requested_at", "request_id"))
    latest = rows.groupBy("location_id").agg(newest.alias("answer"))
    return locations.where("active").select("location_id", "label").join(latest, "location_id", "left").select("location_id", "label", "answer.*")


# Reference SQL (DuckDB) for API monitoring.  A usable answer has status 200
# and a body that is one JSON object.
CLASSIFIED_CTE = """classified AS (
    SELECT *,
        coalesce(status_code = 200 AND CASE WHEN json_valid(body) THEN json_type(body) END = 'OBJECT', false) AS usable,
        CASE WHEN coalesce(status_code = 200 AND CASE WHEN json_valid(body) THEN json_type(body) END = 'OBJECT', false) THEN 'ok'
             WHEN status_code IS NULL THEN 'no_response'
             WHEN status_code <> 200 THEN 'http_' || CAST(status_code AS VARCHAR)
             ELSE 'invalid_body' END AS outcome
    FROM api_responses),
flagged AS (
    SELECT *,
        coalesce(max(attempt) OVER g > attempt, false) AS retried,
        coalesce(max(CASE WHEN usable THEN attempt END) OVER g > attempt, false) AS recovered
    FROM classified WINDOW g AS (PARTITION BY location_id, round_id))"""
FETCH_FAILURES_SQL = "WITH " + CLASSIFIED_CTE + """
SELECT request_id, location_id, attempt, requested_at, outcome AS reason, retried, recovered
FROM flagged WHERE NOT usable"""
API_ERROR_BREAKDOWN_SQL = "WITH " + CLASSIFIED_CTE + """
SELECT date_trunc('hour', requested_at) AS hour, outcome, count(*) AS requests, count(DISTINCT location_id) AS locations
FROM classified GROUP BY 1, 2"""
FETCH_SUCCESS_RATE_SQL = "WITH " + CLASSIFIED_CTE + """
SELECT location_id, CAST(requested_at AS DATE) AS day, count(*) AS requests,
    count(*) FILTER (WHERE attempt = 1) AS first_attempts, count(*) FILTER (WHERE usable) AS usable,
    count(*) FILTER (WHERE usable) / CAST(count(*) AS DOUBLE) AS success_rate,
    count(*) FILTER (WHERE attempt = 1 AND NOT usable AND recovered) AS recovered
FROM flagged GROUP BY 1, 2"""
PARSED_LOCATIONS_CTE = r"""parsed_locations AS (
    SELECT *,
        CASE WHEN regexp_full_match(trim(lat), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
             AND abs(CAST(trim(lat) AS DOUBLE)) <= 90 THEN CAST(trim(lat) AS DOUBLE) END AS lat_value,
        CASE WHEN regexp_full_match(trim(lon), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
             AND abs(CAST(trim(lon) AS DOUBLE)) <= 180 THEN CAST(trim(lon) AS DOUBLE) END AS lon_value
    FROM locations)"""
COORDINATE_MISMATCH_SQL = "WITH " + CLASSIFIED_CTE + ",\n" + PARSED_LOCATIONS_CTE + """,
answers AS (
    SELECT location_id,
        TRY_CAST(json_extract_string(CASE WHEN usable THEN body END, '$.coord.lat') AS DOUBLE) AS a_lat,
        TRY_CAST(json_extract_string(CASE WHEN usable THEN body END, '$.coord.lon') AS DOUBLE) AS a_lon,
        TRY_CAST(json_extract_string(CASE WHEN usable THEN body END, '$.id') AS INTEGER) AS a_id
    FROM classified WHERE usable),
d AS (
    SELECT a.location_id, a.a_id,
        2 * 6371.0 * asin(least(1.0, sqrt(
            sin(radians(a.a_lat - l.lat_value) / 2) ^ 2
            + cos(radians(l.lat_value)) * cos(radians(a.a_lat)) * sin(radians(a.a_lon - l.lon_value) / 2) ^ 2))) AS km
    FROM answers a JOIN parsed_locations l USING (location_id)
    WHERE a.a_lat IS NOT NULL AND a.a_lon IS NOT NULL AND l.lat_value IS NOT NULL AND l.lon_value IS NOT NULL)
SELECT location_id, count(*) AS answers, max(km) AS max_distance_km,
    list_sort(list(DISTINCT a_id) FILTER (WHERE a_id IS NOT NULL)) AS answered_city_ids
FROM d GROUP BY 1 HAVING max(km) > 50"""
LOCATIONS_VALIDATION_SQL = "WITH " + PARSED_LOCATIONS_CTE + """
SELECT location_id, 'lat_invalid' AS problem, active FROM parsed_locations WHERE lat_value IS NULL
UNION ALL SELECT location_id, 'lon_invalid', active FROM parsed_locations WHERE lon_value IS NULL
UNION ALL SELECT location_id, 'duplicate_place', active FROM parsed_locations p
WHERE lat IS NOT NULL AND lon IS NOT NULL AND (
    SELECT count(*) FROM parsed_locations q WHERE trim(q.lat) = trim(p.lat) AND trim(q.lon) = trim(p.lon)) > 1"""
LOCATIONS_NEVER_ANSWERED_SQL = "WITH " + CLASSIFIED_CTE + """,
per AS (SELECT location_id, count(*) AS requests, bool_or(usable) AS any_usable,
    arg_max(status_code, (epoch_us(requested_at), request_id)) AS last_status FROM classified GROUP BY 1)
SELECT l.location_id, coalesce(p.requests, 0) AS requests, p.last_status
FROM locations l LEFT JOIN per p USING (location_id)
WHERE l.active AND NOT coalesce(p.any_usable, false)"""

LOCATION_CURRENT_WEATHER_SQL = "WITH " + CLASSIFIED_CTE + """,
answers AS (SELECT location_id, request_id, requested_at, CASE WHEN usable THEN body END AS body FROM classified WHERE usable),
typed AS (SELECT location_id, request_id, requested_at,
    to_timestamp(CAST(json_extract_string(body, '$.dt') AS BIGINT)) AS source_observation_ts,
    CAST(json_extract_string(body, '$.id') AS INTEGER) AS city_id,
    CAST(CAST(json_extract_string(body, '$.main.temp') AS DECIMAL(10,2)) AS FLOAT) AS temperature_celsius,
    CAST(json_extract_string(body, '$.main.humidity') AS INTEGER) AS humidity_percent,
    json_extract_string(body, '$.weather[0].main') AS weather_main, json_extract_string(body, '$.weather[0].description') AS weather_description
    FROM answers WHERE json_extract_string(body, '$.dt') IS NOT NULL),
newest AS (SELECT *, row_number() OVER (PARTITION BY location_id ORDER BY source_observation_ts DESC, requested_at DESC, request_id DESC) AS rn FROM typed)
SELECT l.location_id, l.label, n.requested_at, n.city_id, n.source_observation_ts, n.temperature_celsius, n.humidity_percent, n.weather_main, n.weather_description
FROM locations l LEFT JOIN newest n ON n.location_id = l.location_id AND n.rn = 1 WHERE l.active"""
