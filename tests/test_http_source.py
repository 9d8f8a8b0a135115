"""The live fetcher with an in-process transport: no network, no server."""

from __future__ import annotations

import json
import re

import pytest

from cumulus.plans import silver
from cumulus.schemas import RAW, SILVER
from cumulus.sources import http
from cumulus.sources.tables import Warehouse

URL = "http://weather.invalid/current"
# Made up for the test; it must never show up in rows or errors.
FAKE_KEY = "made-up-key-0000"
UUID4 = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$")


def locations(spark):
    rows = [(1, " 10.5 ", "20.25", "a", True), (2, "-3.0", "7", "b", True), (3, "1", "1", "c", False)]
    return spark.createDataFrame(rows, "location_id long, lat string, lon string, label string, active boolean")


def make_echo_transport():
    """A fake API answering each request with its own coordinates.

    Built inside a function so that it is shipped to tasks by value.
    """
    expected_url, expected_key = URL, FAKE_KEY

    def echo(url, params, timeout):
        assert url == expected_url and timeout == 30
        assert params["units"] == "metric" and params["lang"] == "en" and params["appid"] == expected_key
        doc = {"dt": 1704103200, "id": int(float(params["lat"])), "coord": {"lat": params["lat"], "lon": params["lon"]}}
        return http.Answer(200, json.dumps(doc))

    return echo


def test_one_raw_row_per_active_location(spark, scratch):
    wh = Warehouse(spark, scratch)
    written = http.fetch_into_raw(wh, locations(spark), URL, make_echo_transport(), 2, lambda: FAKE_KEY, 0)
    assert written == 2
    rows = wh.read(RAW).collect()
    assert len({r.ingestion_id for r in rows}) == 2
    assert all(UUID4.match(r.ingestion_id) for r in rows), [r.ingestion_id for r in rows]
    assert all(FAKE_KEY not in r.payload for r in rows)
    assert {json.loads(r.payload)["coord"]["lat"] for r in rows} == {"10.5", "-3.0"}


def test_same_observation_twice_gives_two_raw_rows_one_silver_row(spark, scratch):
    wh = Warehouse(spark, scratch)
    for _ in range(2):
        http.fetch_into_raw(wh, locations(spark).where("location_id = 1"), URL, make_echo_transport(), 1, lambda: FAKE_KEY, 0)
    assert wh.count(RAW) == 2
    silver.load_silver(wh, wh.read(RAW))
    assert wh.count(SILVER) == 1


def test_a_failing_location_does_not_hold_up_the_others(spark, scratch):
    echo = make_echo_transport()

    def partly(url, params, timeout):
        return http.Answer(404, None) if params["lat"] == "-3.0" else echo(url, params, timeout)

    wh = Warehouse(spark, scratch)
    assert http.fetch_into_raw(wh, locations(spark), URL, partly, 2, lambda: FAKE_KEY, 0) == 1
    assert json.loads(wh.read(RAW).first().payload)["coord"]["lat"] == "10.5"
    assert [(r.location_id, r.reason) for r in wh.read(http.FAILED).collect()] == [(2, "HTTP status 404")]


def test_missing_key_fails_before_any_request(spark, scratch):
    calls = []

    def recording(url, params, timeout):
        calls.append(params)
        return http.Answer(200, "{}")

    with pytest.raises(Exception, match="API key missing"):
        http.fetch_current_weather(locations(spark), URL, recording, 1, lambda: "").collect()
    assert calls == []


@pytest.mark.parametrize(
    "answer",
    [http.Answer(401, None), http.Answer(429, "slow down"), http.Answer(500, None), http.Answer(200, "<html>oops</html>")],
)
def test_failed_request_appends_nothing_and_hides_the_key(spark, scratch, answer):
    wh = Warehouse(spark, scratch)
    with pytest.raises(Exception) as err:
        http.fetch_into_raw(wh, locations(spark), URL, lambda u, p, t: answer, 1, lambda: FAKE_KEY, 0)
    assert FAKE_KEY not in str(err.value)
    assert wh.count(RAW) == 0


def test_timeout_fails(spark, scratch):
    def timing_out(url, params, timeout):
        raise TimeoutError("timed out")

    wh = Warehouse(spark, scratch)
    with pytest.raises(Exception) as err:
        http.fetch_into_raw(wh, locations(spark), URL, timing_out, 1, lambda: FAKE_KEY, 0)
    assert "TimeoutError" in str(err.value) and FAKE_KEY not in str(err.value)


# Made-up recorded answers of a poll, by request and attempt.
RECORDED = "recording_id long, lat string, lon string, units string, lang string, attempt int, status_code int, latency_ms int, body string"
RECORDINGS = [
    (1, "10.5", "20.25", "imperial", "en", 1, 200, 50, '{"dt": 1}'),
    (2, "10.5", "20.25", "metric", "de", 1, 200, 50, '{"dt": 2}'),
    (4, "10.5", "20.25", "metric", "en", 1, 200, 50, '{"dt": 4}'),
    (3, "10.5", "20.25", "metric", "en", 1, 200, 30000, ' {"dt": 3, "x": 1.50}\n'),
    (5, "10.5", "20.25", "metric", "en", 2, 200, 50, '{"dt": 5}'),
    (6, "-3.0", "7", "metric", "en", 1, 200, 30001, '{"dt": 6}'),
    (7, "-3.0", "7", "metric", "en", 2, 200, 9, '{"dt": 7}'),
    (8, "5", "5", "metric", "en", 1, 200, 9, '[{"dt": 8}]'),
    (9, "6", "6", "metric", "en", 1, 500, 9, None),
    (10, "6", "6", "metric", "en", 2, 404, 9, "no such place"),
    (11, "7", "7", "metric", "en", 1, None, None, None),
    (12, "7", "7", "metric", "en", 2, 200, 9, "<html>"),
]


def test_replayed_poll_repeats_what_failed_once(spark, scratch):
    places = [(1, " 10.5 ", "20.25", True), (2, "-3.0", "7", True), (3, "5", "5", True), (4, "6", "6", True), (5, "7", "7", True), (6, "5", None, True), (7, "9", "9", True), (8, "5", "5", False)]
    places = spark.createDataFrame([(i, a, b, "x", on) for i, a, b, on in places], "location_id long, lat string, lon string, label string, active boolean")
    wh = Warehouse(spark, scratch)
    found = http.poll(wh, places, URL, key_source=lambda: FAKE_KEY, recordings=spark.createDataFrame(RECORDINGS, RECORDED), retry_seconds=0)
    rows = {r.location_id: r for r in found.collect()}
    assert {i: (r.attempts, r.outcome, r.payload) for i, r in rows.items()} == {
        1: (1, "ok", '{"dt": 3, "x": 1.50}'),
        2: (2, "ok", '{"dt": 7}'),
        3: (2, "no_response", None),
        4: (2, "http_404", None),
        5: (2, "invalid_body", None),
        6: (0, "no_coordinates", None),
        7: (2, "no_response", None),
    }
    stored = {(r.ingestion_id, r.ingestion_ts, r.payload) for r in wh.read(RAW).collect()}
    assert stored == {(r.ingestion_id, r.ingestion_ts, r.payload) for r in rows.values() if r.outcome == "ok"}
    assert all((r.ingestion_ts is None) == (r.outcome != "ok") for r in rows.values())
    assert {(r.location_id, r.outcome) for r in wh.read(http.FAILED).collect()} == {(i, r.outcome) for i, r in rows.items() if r.outcome != "ok"}


def test_poll_without_a_key_sends_nothing(spark, scratch):
    wh = Warehouse(spark, scratch)
    with pytest.raises(http.FetchError, match="API key missing"):
        http.poll(wh, locations(spark), URL, make_echo_transport(), key_source=lambda: "", retry_seconds=0)
    assert not wh.exists(RAW)


def test_slow_locations_are_asked_side_by_side(spark, scratch):
    def slow(url, params, timeout):
        import time

        time.sleep(0.5)
        return http.Answer(200, "{}")

    import time

    many = spark.range(16).selectExpr("id location_id", "'1' lat", "'2' lon", "true active")
    start = time.monotonic()
    assert http.fetch_current_weather(many, URL, slow, 1, lambda: FAKE_KEY).count() == 16
    assert time.monotonic() - start < 6
