"""Typing properties on generated payloads: rounding, narrowing and exact integers."""

from __future__ import annotations

import datetime as dt
import json
import struct
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cumulus.plans import silver
from cumulus.schemas import RAW

# Temperatures and coordinates as JSON number text with up to 7 decimals.
numbers = st.decimals(min_value=Decimal("-999.9999999"), max_value=Decimal("999.9999999"), places=7, allow_nan=False)
humidities = st.one_of(st.integers(min_value=-5, max_value=300), st.integers(min_value=0, max_value=100).map(str))


def as_float32(value: Decimal) -> float:
    return struct.unpack("f", struct.pack("f", float(value)))[0]


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(numbers, numbers, humidities), min_size=1, max_size=60))
def test_rounding_and_integers_follow_decimal_rules(spark, rows):
    raw = []
    for i, (temp, lon, humidity) in enumerate(rows):
        payload = '{"dt": %d, "id": %d, "coord": {"lon": %s, "lat": 0}, "main": {"temp": %s, "humidity": %s}}' % (
            1704103200 + i, i, format(lon, "f"), format(temp, "f"), json.dumps(humidity))
        raw.append((f"r{i}", dt.datetime(2024, 1, 1), payload))
    out = {r.ingestion_id: r for r in silver.silver_rows(spark.createDataFrame(raw, RAW.schema)).collect()}
    for i, (temp, lon, humidity) in enumerate(rows):
        r = out[f"r{i}"]
        assert r.temperature_celsius == as_float32(temp.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))
        assert r.city_longitude == as_float32(lon.quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP))
        assert r.humidity_percent == int(humidity)
