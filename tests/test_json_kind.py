"""JSON types found by Spark's expressions against Python's strict decoder."""

from __future__ import annotations

import random

import pytest

from cumulus.functions.jsontext import json_kind, json_kind_of

# Made-up texts, most of them deliberately broken.
TEXTS = """{"a":1,"a":2}|1 2|{} x|1] [2|1} {"value":2| {"a":[1,2]} ||NaN|1e400|[1,2|01|null|1,2|-|1.|.5|"\\\\ud800"|tru|{"a":NaN}|{"a":1,}|/*c*/1|'a'|-0|[]|true""".split("|")


def test_kinds_match_a_strict_decoder(spark):
    draw = random.Random(7)
    texts = [*TEXTS, None, "\\t\\n1\\r", "\\x0c1", "\\xa01", '{"a":1}\\x00', '"a\\tb"', "9" * 60]
    texts += ["".join(draw.choices(['{', '}', '[', ']', '"a"', ':', ',', '1', ' ', 'null'], k=draw.randrange(1, 9))) for _ in range(3000)]
    table = spark.createDataFrame([(t,) for t in texts], "text string")
    found = table.select("text", json_kind(table["text"]).alias("kind"))
    assert "Python" not in found._jdf.queryExecution().executedPlan().toString()
    assert [(r.text, r.kind) for r in found.collect()] == [(t, json_kind_of(t)) for t in texts]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize(("table", "column"), [("api_responses", "body"), ("fetch_envelopes", "payload_json"), ("api_recordings", "body")])
def test_kinds_of_stored_texts(spark, folder, table, column):
    from tests.conftest import data_root

    texts = spark.read.parquet(f"{data_root() / folder / table}.parquet")
    for r in texts.select(column, json_kind(texts[column]).alias("kind")).collect():
        assert r.kind == json_kind_of(r[column])
