"""Storage guarantees of loads: keys, named violations, versions, and independence of the machine's zone."""

from __future__ import annotations

import datetime as dt
import os
import subprocess
import sys
from datetime import datetime
from pathlib import Path

import pytest

from cumulus.operators.quality import ConstraintViolation, validate
from cumulus.plans.loads import append_new, insert_if_absent, replace_all, replace_dates
from cumulus.schemas import DAILY, LATEST, RAW
from cumulus.sources.tables import VERSION, Warehouse


def raw_rows(spark, *rows):
    return spark.createDataFrame(list(rows), RAW.schema)


@pytest.mark.parametrize("day", [1, 2])
def test_a_stored_raw_id_refuses_the_batch(spark, scratch, day):
    wh = Warehouse(spark, scratch)
    assert append_new(wh, RAW, raw_rows(spark, ("a", datetime(2025, 3, 1), "{}"))) == 1
    again = raw_rows(spark, ("a", datetime(2025, 3, day), '{"id":1}'), ("b", datetime(2025, 3, day), "{}"))
    with pytest.raises(ConstraintViolation) as refused:
        append_new(wh, RAW, again)
    assert refused.value.violations == {"stored_key": 1}
    assert [tuple(r) for r in wh.read(RAW).collect()] == [("a", datetime(2025, 3, 1), "{}")]


def test_every_offending_key_is_named(spark):
    columns = DAILY.columns
    empty = spark.createDataFrame([], DAILY.schema)
    city, day = (columns.index(c) for c in ("city_id", "observation_date"))

    def row(city_id, n):
        out = [None] * len(columns)
        out[city], out[day] = city_id, datetime(2025, 3, 1 + n % 28).date()
        return tuple(out)

    rows = [row(n, n) for n in range(30)] * 2 + [row(None, 1)]
    schema = type(empty.schema)([type(f)(f.name, f.dataType, True) for f in empty.schema])
    with pytest.raises(ConstraintViolation) as refused:
        validate(spark.createDataFrame(rows, schema), DAILY)
    named = {r["city_id"] for r in refused.value.keys.collect()}
    assert named == set(range(30)) | {None}


def test_a_stopped_replacement_leaves_the_table_as_it_was(spark, scratch):
    wh = Warehouse(spark, scratch)
    one = spark.createDataFrame([], LATEST.schema)
    replace_all(wh, LATEST, one)
    before = wh.current(LATEST)
    # A version without its completion mark is what a stopped write leaves.
    half = f"{wh.path(LATEST)}/{VERSION}00000002"
    one.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(half)
    assert wh.current(LATEST) == before
    replace_all(wh, LATEST, one)
    assert wh.current(LATEST).endswith("00000003")


PROGRAM = """
import sys
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
spark = SparkSession.builder.master("local[4]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "4").getOrCreate()
from cumulus import jobs
for job in (jobs.silver_incremental_watermark, jobs.latest_as_of, jobs.gold_latest_snapshot):
    rows = job(spark, sys.argv[1])
    print("RESULT", rows.count(), rows.select(F.sum(F.xxhash64(*[F.col(c).cast("string") for c in rows.columns]).cast("decimal(38,0)"))).first()[0])
"""


def test_results_do_not_depend_on_the_machines_zone(sf001):
    found = []
    for zone in ("UTC", "America/New_York"):
        env = os.environ | {"TZ": zone, "PYTHONPATH": str(Path(__file__).resolve().parents[1])}
        run = subprocess.run([sys.executable, "-c", PROGRAM, sf001], env=env, capture_output=True, text=True, check=True)
        found.append([line for line in run.stdout.splitlines() if line.startswith("RESULT")])
    assert len(found[0]) == 3
    assert found[0] == found[1]


def test_dates_replaced_by_a_stopped_load_keep_their_rows(spark, scratch):
    from pyspark.errors import PySparkException
    from pyspark.sql import functions as F

    wh = Warehouse(spark, scratch)
    day = lambda d, city, t: (dt.date(2025, 3, d), city, "x", "y", t, t, t, 1)
    table = lambda *rows: spark.createDataFrame(list(rows), DAILY.schema)
    insert_if_absent(wh, DAILY, table(day(1, 1, 1.0), day(1, 2, 2.0), day(2, 1, 3.0), day(3, 1, 4.0)))
    shown = lambda: sorted((r.observation_date.day, r.city_id, r.avg_temperature_celsius) for r in wh.read(DAILY).collect())
    before = shown()
    late = F.when(F.col("city_id") == 9, F.raise_error(F.lit("stopped"))).otherwise(F.col("city_name"))
    with pytest.raises(PySparkException, match="stopped"):
        wh.replace_partitions(DAILY, table(day(1, 1, 7.0), day(2, 9, 8.0)).repartition(2).withColumn("city_name", late), [dt.date(2025, 3, 1), dt.date(2025, 3, 2)])
    # What a process that died while it stored the files leaves behind.
    table(day(1, 1, 99.0)).write.partitionBy("observation_date").parquet(f"{wh.path(DAILY)}/{VERSION}00000005/part")
    assert shown() == before
    for turn in range(5):
        assert replace_dates(wh, DAILY, table(day(1, 1, 7.0 + turn), day(4, 1, 8.0))) == 2
        assert shown() == [(1, 1, 7.0 + turn), (2, 1, 3.0), (3, 1, 4.0), (4, 1, 8.0)]
    insert_if_absent(wh, DAILY, table(day(1, 2, 5.0), day(2, 1, 6.0)))
    assert shown() == [(1, 1, 11.0), (1, 2, 5.0), (2, 1, 3.0), (3, 1, 4.0), (4, 1, 8.0)]
    assert len([v for v in wh._versions(DAILY, complete=True)]) == 3
