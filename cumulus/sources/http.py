"""The live source: fetch current weather for every location, on executors.

Locations are spread over ``partitions`` tasks, and each task calls the API for its
rows from a few threads, so answers never pass through the driver and a slow location
holds up no other.  Each request carries ``lat``, ``lon``, ``appid``, ``units=metric`` and
``lang=en`` with a 30 second timeout.

A poll asks every active location once and stores what came back; then it waits and asks
those that gave no usable answer once more.  What still has none is set aside with the reason.
A missing key fails the poll before any request.  The key never appears in rows or error messages.

The transport is a plain function of the request, so that tests need no network.  Instead of calling
it, a poll can replay recorded answers, a table of request parameters and what the API returned.
"""

from __future__ import annotations

import os
import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from cumulus.functions.jsontext import json_kind_of
from cumulus.plans.loads import append_new, insert_if_absent
from cumulus.schemas import RAW, TableSpec
from cumulus.sources.tables import Warehouse, stage

TIMEOUT_SECONDS = 30
# A location without a usable answer is asked once more after this long.
RETRY_SECONDS = 300
# Requests that one task has under way at a time.
THREADS = 8
# What every request asks for, besides the place.
ASKED = {"units": "metric", "lang": "en"}
KEY_VARIABLE = "WEATHER_API_KEY"


def key_from_environment() -> str:
    """The API key from the environment (``WEATHER_API_KEY``), which the driver and all executors need."""
    return os.environ.get(KEY_VARIABLE, "")


@dataclass(frozen=True)
class Answer:
    status: int | None
    body: str | None


# A transport takes (url, params, timeout) and returns an Answer.
Transport = Callable[[str, dict, float], Answer]


def urllib_transport(url: str, params: dict, timeout: float) -> Answer:
    """Real HTTP GET with the standard library."""
    from urllib.error import HTTPError
    from urllib.parse import urlencode
    from urllib.request import urlopen

    try:
        with urlopen(f"{url}?{urlencode(params)}", timeout=timeout) as resp:
            return Answer(resp.status, resp.read().decode("utf-8"))
    except HTTPError as err:
        return Answer(err.code, None)


class FetchError(RuntimeError):
    """A poll failed; the message names the location, never the key."""


# What one request gave: ``outcome`` is 'ok' or why there is no payload, ``reason`` says it in words.
FETCHED_SCHEMA = T.StructType(
    [
        T.StructField("location_id", T.LongType()),
        T.StructField("attempts", T.IntegerType()),
        T.StructField("outcome", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("payload", T.StringType()),
    ]
)

# Locations that gave no answer, with the reason, by poll.
FAILED = TableSpec(
    name="failed_fetches",
    schema=T.StructType([f for f in FETCHED_SCHEMA.fields if f.name != "payload"]),
    key=("location_id", "fetched_at"),
    required=("location_id", "fetched_at", "outcome"),
)


def _ask(url: str, transport: Transport, params: dict) -> tuple[str, str | None, str | None]:
    """Outcome, reason and payload of one request."""
    try:
        answer = transport(url, params, TIMEOUT_SECONDS)
    except Exception as err:
        return "no_response", f"request failed ({type(err).__name__})", None
    if answer.status is None:
        return "no_response", "no response", None
    if answer.status != 200:
        return f"http_{answer.status}", f"HTTP status {answer.status}", None
    if json_kind_of(answer.body) != "object":
        return "invalid_body", "answer is not a JSON object", None
    return "ok", None, answer.body.strip(" \t\r\n")


def _replay(recorded: dict | None) -> Transport:
    """A transport that returns one recorded answer; one that took too long counts as none."""

    def answer(url: str, params: dict, timeout: float) -> Answer:
        if recorded is None or (recorded["latency_ms"] or 0) > 1000 * timeout:
            raise TimeoutError
        return Answer(recorded["status_code"], recorded["body"])

    return answer


def _fetcher(
    url: str, transport: Transport, key_source: Callable[[], str], attempt: int
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    schema = to_arrow_schema(FETCHED_SCHEMA)

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = key_source()
        if not key:
            raise FetchError("API key missing on the executor")

        def one(place: dict) -> dict:
            if place["lat"] is None or place["lon"] is None:
                found = 0, "no_coordinates", "no coordinates", None
            else:
                by = _replay(place["recorded"]) if "recorded" in place else transport
                found = attempt, *_ask(url, by, {"lat": place["lat"], "lon": place["lon"], "appid": key, **ASKED})
            now = datetime.now(timezone.utc).replace(tzinfo=None)
            return {"location_id": place["location_id"], "fetched_at": now} | dict(zip(("attempts", "outcome", "reason", "payload"), found, strict=True))

        with ThreadPoolExecutor(THREADS) as pool:
            for batch in batches:
                yield pa.RecordBatch.from_pylist(list(pool.map(one, batch.to_pylist())), schema)

    return fetch


def with_recorded(places: DataFrame, recordings: DataFrame, attempt: int) -> DataFrame:
    """``places`` with ``recorded``, the answer to the request that each would send at this attempt.

    ``recordings`` has lat, lon, units, lang and attempt of each request, and status_code, latency_ms and body
    of its answer; of several to one request, that with the smallest recording_id counts.
    """
    same = recordings.where((F.col("attempt") == attempt) & (F.col("units") == ASKED["units"]) & (F.col("lang") == ASKED["lang"]))
    answer = F.min_by(F.struct("status_code", "latency_ms", "body"), "recording_id")
    return places.join(same.groupBy("lat", "lon").agg(answer.alias("recorded")), ["lat", "lon"], "left")


def fetch_current_weather(
    locations: DataFrame,
    url: str,
    transport: Transport = urllib_transport,
    partitions: int = 8,
    key_source: Callable[[], str] = key_from_environment,
    attempt: int = 1,
    recordings: DataFrame | None = None,
) -> DataFrame:
    """Ask once for every active location: one row each, with the answer's JSON text or why there is none.

    ``url`` is the current-weather endpoint; ``key_source`` runs on the executors and returns the API key.
    Places without coordinates are not asked.
    """
    todo = locations.where(F.col("active")).select("location_id", F.trim("lat").alias("lat"), F.trim("lon").alias("lon"))
    if recordings is not None:
        todo = with_recorded(todo, recordings, attempt)
    return todo.repartition(partitions).mapInArrow(_fetcher(url, transport, key_source, attempt), FETCHED_SCHEMA)


def poll(
    wh: Warehouse,
    locations: DataFrame,
    url: str,
    transport: Transport = urllib_transport,
    partitions: int = 8,
    key_source: Callable[[], str] = key_from_environment,
    recordings: DataFrame | None = None,
    retry_seconds: float = RETRY_SECONDS,
) -> DataFrame:
    """Fetch every active location, append the answers to raw and set the others aside in ``FAILED``.

    Returns one row per active location: location_id, attempts, outcome ('ok' or the reason of the last
    attempt) and the raw row's ingestion_id, ingestion_ts and payload.  Each attempt's rows are stored
    once before anything reads them, so that no later step repeats a request, and answers reach raw before
    the wait for second attempts.
    """
    if not key_source():
        raise FetchError("API key missing")

    def attempt(places: DataFrame, number: int) -> DataFrame:
        asked = fetch_current_weather(places, url, transport, partitions, key_source, number, recordings)
        rows = stage(asked.withColumn("ingestion_id", F.when(F.col("outcome") == "ok", F.expr("uuid()"))), f"attempt-{number}")
        append_new(wh, RAW, envelope(rows.where("outcome = 'ok'")))
        return rows

    first = attempt(locations, 1)
    again = first.where("outcome <> 'ok' and attempts > 0")
    found = first
    if last := again.agg(F.max("fetched_at")).first()[0]:
        time.sleep(max(0.0, retry_seconds - (datetime.now(timezone.utc).replace(tzinfo=None) - last).total_seconds()))
        second = attempt(locations.join(again, "location_id", "left_semi"), 2)
        found = first.join(second, "location_id", "left_anti").unionByName(second)
    insert_if_absent(wh, FAILED, found.where("outcome <> 'ok'"))
    stored = F.when(F.col("outcome") == "ok", F.col("fetched_at"))
    return found.select("location_id", "attempts", "outcome", "ingestion_id", stored.alias("ingestion_ts"), "payload")


def envelope(fetched: DataFrame) -> DataFrame:
    """Fetched payloads as raw rows: their id, UTC fetch time and JSON text."""
    return fetched.select("ingestion_id", F.col("fetched_at").alias("ingestion_ts"), "payload")


def fetch_into_raw(
    wh: Warehouse,
    locations: DataFrame,
    url: str,
    transport: Transport = urllib_transport,
    partitions: int = 8,
    key_source: Callable[[], str] = key_from_environment,
    retry_seconds: float = RETRY_SECONDS,
) -> int:
    """``poll``, but fail if no location answers at all.  Returns the number of answers."""
    found = poll(wh, locations, url, transport, partitions, key_source, retry_seconds=retry_seconds)
    answers = found.where("outcome = 'ok'").count()
    if not answers and (first := wh.read(FAILED).orderBy(F.desc("fetched_at")).first()):
        raise FetchError(f"no location answered; location {first.location_id}: {first.reason}")
    return answers
