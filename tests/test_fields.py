"""Payload fields as rows, against a walk over Python's decoded documents."""

from __future__ import annotations

import json
from datetime import datetime

from cumulus import jobs
from cumulus.plans.fields import payload_field_values

# Made-up payloads with fields that no table has a column for.
PAYLOADS = [
    '{"dt":1,"id":5,"name":"","New Field":{"deep":[[1,{"x":true}],"65",65,-0.5,1e3,12345678901234567890123]},"none":null,"e":{},"l":[]}',
    '{"dt":2,"id":5,"a":1,"a":"last","\\u00e9":"\\u0416\\n\\"","":false,"main":{"temp":3.10}}',
    '{"dt":2,"name":"older copy"}',
    '{"name":"no time"}',
]


def walk(value, path="$"):
    if isinstance(value, dict | list):
        steps = [(f".{k}", v) for k, v in value.items()] if isinstance(value, dict) else [(f"[{i}]", v) for i, v in enumerate(value)]
        return [found for step, inner in steps for found in walk(inner, path + step)]
    if value is None:
        return []
    text, flag = isinstance(value, str), isinstance(value, bool)
    return [(path, value if text else None, None if text or flag else float(value), value if flag else None)]


def test_made_up_payloads(spark):
    rows = [(f"i{k}", datetime(2025, 4, 1), text) for k, text in enumerate(PAYLOADS)]
    found = payload_field_values(spark.createDataFrame(rows, "ingestion_id string, ingestion_ts timestamp_ntz, payload string")).collect()
    expected = [(v, i) for text, i in zip(PAYLOADS[:3], (5, 5, None), strict=True) for v in walk(json.loads(text))]
    assert sorted(((tuple(r[2:]), r.city_id) for r in found), key=str) == sorted(expected, key=str)


def test_stored_payloads(spark, sf001):
    payloads = {r.ingestion_id: r.payload for r in jobs.weather_raw(spark, sf001).collect()}
    expected = [v for r in jobs.silver_load(spark, sf001).collect() for v in walk(json.loads(payloads[r.ingestion_id]))]
    assert sorted((tuple(r[2:]) for r in jobs.payload_field_values(spark, sf001).collect()), key=str) == sorted(expected, key=str)
