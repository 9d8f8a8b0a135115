"""Recorded API answers as the transport: usable answers become raw-layer rows.

Each ``api_responses`` row is one HTTP request and what came back.  An answer
is usable when the status is 200 and the body is one JSON object.  Usable
answers are wrapped in an ingestion envelope (fresh version-4 UUID, UTC wall
time of the request) and appended to raw; the others are quarantined with
their reason.  A log of ingested request ids makes a rerun append nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cumulus.functions.jsontext import json_kind
from cumulus.plans.loads import append_new, insert_if_absent
from cumulus.schemas import RAW, TableSpec
from cumulus.sources.tables import Warehouse, stage


def usable(status: Column, body: Column) -> Column:
    """True for a 200 answer whose body is one JSON object (white space around it allowed)."""
    return F.coalesce((status == 200) & (json_kind(body) == F.lit("object")), F.lit(False))


def failure_reason(status: Column, body: Column) -> Column:
    """Why a request gave no raw row: no_response, http_<code> or invalid_body."""
    return (
        F.when(status.isNull(), F.lit("no_response"))
        .when(status != 200, F.concat(F.lit("http_"), status.cast("string")))
        .otherwise(F.lit("invalid_body"))
    )


def classified(responses: DataFrame) -> DataFrame:
    """Requests with ``usable`` and ``outcome`` ('ok' or the failure reason)."""
    ok = usable(F.col("status_code"), F.col("body"))
    return responses.withColumn("usable", ok).withColumn(
        "outcome", F.when(F.col("usable"), F.lit("ok")).otherwise(failure_reason(F.col("status_code"), F.col("body")))
    )


def with_retry_flags(requests: DataFrame) -> DataFrame:
    """Add ``retried`` and ``recovered``: a later attempt of the same location and round exists / was usable.

    A (location, round) holds one request and its retry, so the window
    partitions are tiny even when one location takes many requests.
    """
    w = Window.partitionBy("location_id", "round_id")
    later_attempt = F.max("attempt").over(w)
    later_usable = F.max(F.when(F.col("usable"), F.col("attempt"))).over(w)
    return requests.withColumn("retried", F.coalesce(later_attempt > F.col("attempt"), F.lit(False))).withColumn(
        "recovered", F.coalesce(later_usable > F.col("attempt"), F.lit(False))
    )


def fetch_failures(responses: DataFrame) -> DataFrame:
    """Every request that produced no raw row, with its reason and whether a retry recovered it."""
    flagged = with_retry_flags(classified(responses))
    return flagged.where(~F.col("usable")).select(
        "request_id", "location_id", "attempt", "requested_at",
        F.col("outcome").alias("reason"), "retried", "recovered",
    )


def envelopes(responses: DataFrame) -> DataFrame:
    """Usable answers wrapped for the raw layer (ids not yet assigned)."""
    return classified(responses).where("usable").select(
        "request_id",
        "location_id",
        F.col("requested_at").cast("timestamp_ntz").alias("ingestion_ts"),
        F.trim(F.col("body"), F.lit(" \t\n\r")).alias("payload"),
    )


INGEST_LOG = TableSpec(
    name="api_ingest_log",
    schema=T.StructType(
        [
            T.StructField("request_id", T.LongType(), False),
            T.StructField("location_id", T.LongType()),
            T.StructField("ingestion_id", T.StringType(), False),
            T.StructField("ingestion_ts", T.TimestampNTZType(), False),
            T.StructField("payload", T.StringType(), False),
        ]
    ),
    key=("request_id",),
    required=("request_id", "ingestion_id", "ingestion_ts", "payload"),
    max_length={"ingestion_id": 50},
)

QUARANTINE = TableSpec(
    name="api_quarantine",
    schema=T.StructType(
        [
            T.StructField("request_id", T.LongType(), False),
            T.StructField("location_id", T.LongType()),
            T.StructField("attempt", T.IntegerType()),
            T.StructField("requested_at", T.TimestampType()),
            T.StructField("reason", T.StringType()),
            T.StructField("retried", T.BooleanType()),
            T.StructField("recovered", T.BooleanType()),
        ]
    ),
    key=("request_id",),
    required=("request_id",),
)


def ingest(wh: Warehouse, responses: DataFrame) -> int:
    """Append usable answers to raw and quarantine the rest; a rerun appends nothing.

    Ids come from ``uuid()``, which differs on every evaluation, so the new
    rows are materialised once (``stage``) before anything reads them
    twice.  An id that happens to equal a stored raw id is drawn again.
    """
    for spec in (RAW, INGEST_LOG, QUARANTINE):
        wh.create_if_absent(spec)
    done = wh.read(INGEST_LOG).select("request_id")
    fresh = envelopes(responses).join(done, "request_id", "left_anti")
    stamped = stage(fresh.withColumn("ingestion_id", F.expr("uuid()")), "stamped")
    taken = wh.read(RAW).select("ingestion_id").unionByName(wh.read(INGEST_LOG).select("ingestion_id"))

    def clashes(batch: DataFrame) -> DataFrame:
        # Stored ids probe the new batch (the small, broadcastable side), so
        # the stored ids are scanned once and never shuffled.
        return taken.join(batch.select("ingestion_id"), "ingestion_id", "left_semi").distinct()

    found = clashes(stamped)
    while found.limit(1).count():
        clash = stamped.join(found, "ingestion_id", "left_semi").withColumn("ingestion_id", F.expr("uuid()"))
        stamped = stage(stamped.join(found, "ingestion_id", "left_anti").unionByName(clash), "stamped")
        found = clashes(stamped)
    # The log is written first: if a run stops between the two writes, the
    # next run appends the logged rows that raw is still missing.
    insert_if_absent(wh, INGEST_LOG, stamped.select(*INGEST_LOG.columns), key_unique=False)
    pending = wh.read(INGEST_LOG).join(wh.read(RAW).select("ingestion_id"), "ingestion_id", "left_anti")
    written = append_new(wh, RAW, pending.select(*RAW.columns))
    insert_if_absent(wh, QUARANTINE, fetch_failures(responses))
    return written
