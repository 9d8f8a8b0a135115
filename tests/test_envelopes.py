"""Envelope batches: Spark results against a row-by-row Python walk of the same rules."""

from __future__ import annotations

import datetime as dt
import json
import random
import re
from collections import Counter, defaultdict

import duckdb
import pytest

ISO = re.compile(r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(?::\d{2}(?:\.(\d+))?)?)(Z|[+-]\d{2}(?::?\d{2})?)?$")


def _no_constants(name):
    raise ValueError(name)


def wall_time(text):
    if text is None:
        return None
    m = ISO.match(text)
    if not m:
        return None
    body = m.group(1)
    frac = m.group(2)
    if frac and len(frac) > 6:
        body = body[: len(body) - len(frac) + 6]
    try:
        return dt.datetime.fromisoformat(body)
    except ValueError:
        return None


def valid_json(text):
    if text is None:
        return False
    try:
        json.loads(text, parse_constant=_no_constants, parse_int=str, parse_float=str)
        return True
    except ValueError:
        return False


def walk(rows):
    """Batches in order; returns (stored rows, violations per (batch, rule))."""
    by_batch = defaultdict(list)
    for r in rows:
        by_batch[r[0]].append(r)
    stored_ids, stored_rows, owner = set(), [], {}
    row_rules = {}
    for b in sorted(by_batch):
        batch = by_batch[b]
        counts = Counter(r[1] for r in batch if r[1] is not None)
        broken = False
        for i, (_, ident, ts, payload) in enumerate(batch):
            rules = []
            if ident is None:
                rules.append("id_null")
            if ident is not None and len(ident) > 50:
                rules.append("id_too_long")
            if ident is not None and counts[ident] > 1:
                rules.append("id_repeated")
            if wall_time(ts) is None:
                rules.append("ts_invalid")
            if not valid_json(payload):
                rules.append("payload_invalid")
            row_rules[(b, i)] = rules
            broken = broken or bool(rules)
        if broken or any(r[1] in stored_ids for r in batch):
            continue
        for _, ident, ts, payload in batch:
            stored_ids.add(ident)
            owner[ident] = b
            stored_rows.append((b, ident, wall_time(ts), payload))
    violations = Counter()
    for b in sorted(by_batch):
        for i, (_, ident, _, _) in enumerate(by_batch[b]):
            rules = list(row_rules[(b, i)])
            if ident is not None and ident in owner and owner[ident] < b:
                rules.append("id_already_stored")
            for rule in rules:
                violations[(b, rule)] += 1
    return stored_rows, violations


def load_rows(path):
    return duckdb.sql(
        f"SELECT batch_id, ingestion_id, ingestion_ts, payload_json FROM read_parquet('{path}')"
    ).fetchall()


@pytest.fixture(params=["sf0.01", "odd"])
def envelope_path(request):
    from tests.conftest import data_root

    return str(data_root() / request.param / "fetch_envelopes.parquet")


def made_up_envelopes(spark, batches):
    rows = [(b, i, "2025-03-30T12:00:00Z", "{}") for b, ids in enumerate(batches) for i in ids]
    return spark.createDataFrame(rows, "batch_id long, ingestion_id string, ingestion_ts string, payload_json string")


def test_backfill_adds_only_absent_observations(spark, sf01):
    from cumulus import jobs

    added = {(r.city_id, r.source_observation_ts): r for r in jobs.envelope_backfill_run(spark, sf01).collect()}
    known = {(r.city_id, r.source_observation_ts) for r in jobs.silver_load_quarantine(spark, sf01).select("city_id", "source_observation_ts").collect()}
    raw_ids = {r.ingestion_id for r in jobs.weather_raw(spark, sf01).select("ingestion_id").collect()}
    rows = load_rows(f"{sf01}/fetch_envelopes.parquet")
    taken = {b for b, i, _, _ in rows if i in raw_ids}
    stored, _ = walk([r for r in rows if r[0] not in taken])
    newest = {}
    for _, ident, ts, payload in stored:
        p = json.loads(payload)
        try:
            key = (None if p.get("id") is None else int(str(p["id"])), dt.datetime.fromtimestamp(int(str(p["dt"]))))
            for value in (p["main"].get("humidity"), *(x for x in [p.get("id")] if x is not None)):
                assert value is None or -(2**31) <= int(str(value)) < 2**31
            assert all(abs(float(p["coord"][c])) < 10_000 for c in ("lon", "lat"))
            float(p["main"].get("temp") or 0)
        except (ValueError, AssertionError, KeyError, TypeError):
            continue
        if key not in known:
            newest[key] = max(newest.get(key, (ts, ident)), (ts, ident))
    assert {k: (r.ingestion_ts, r.ingestion_id) for k, r in added.items()} == newest and newest
