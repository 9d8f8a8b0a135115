"""Neighbouring rows in time order per entity, without one task per entity.

A window partitioned by entity alone sends all of an entity's rows to one task;
one city may hold a third of all rows, so that task would hold a third of the
data.  These operators split each entity's series into day buckets instead.
Neighbours inside a bucket come from a window over (entity, bucket); the
neighbour across a bucket boundary comes from a per-bucket summary (one row per
entity and day), which is small and joined back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_bucket"


def _bucketed(df: DataFrame, ts: str) -> DataFrame:
    return df.withColumn(BUCKET, F.to_date(F.col(ts)))


def with_next(df: DataFrame, entity: str, ts: str, cols: Sequence[str], prefix: str = "next_") -> DataFrame:
    """Add ``next_<ts>`` and ``next_<col>`` from the entity's following row.

    The ordering column must be unique within an entity.  The last row of an
    entity gets nulls.
    """
    return _neighbour(df, entity, ts, cols, prefix, forward=True)


def with_prev(df: DataFrame, entity: str, ts: str, cols: Sequence[str], prefix: str = "prev_") -> DataFrame:
    """Add ``prev_<ts>`` and ``prev_<col>`` from the entity's preceding row."""
    return _neighbour(df, entity, ts, cols, prefix, forward=False)


def _neighbour(df, entity, ts, cols, prefix, forward):
    fields = [ts, *cols]
    b = _bucketed(df, ts)
    inner = Window.partitionBy(entity, BUCKET).orderBy(F.col(ts))
    shift = F.lead if forward else F.lag
    for c in fields:
        b = b.withColumn(f"{prefix}{c}", shift(F.col(c)).over(inner))

    # The edge row of each bucket: its first row when looking forward (the
    # last row of the previous bucket continues there), its last row when
    # looking back.
    edge_order = F.col(ts)
    edge_value = F.struct(*[F.col(c) for c in fields])
    edge = (F.min_by if forward else F.max_by)(edge_value, edge_order)
    edges = df.select(entity, *fields).withColumn(BUCKET, F.to_date(F.col(ts)))
    edges = edges.groupBy(entity, BUCKET).agg(edge.alias("_edge"))
    # Link each bucket to its neighbouring bucket's edge row; one row per
    # entity and day, so a per-entity window here is cheap.
    across = Window.partitionBy(entity).orderBy(F.col(BUCKET))
    link = (F.lead if forward else F.lag)(F.col("_edge")).over(across)
    edges = edges.select(F.col(entity).alias("_entity"), F.col(BUCKET).alias("_edge_bucket"), link.alias("_link"))

    # A null entity is one series of its own, so the entity compares null-safe.
    on = b[entity].eqNullSafe(edges["_entity"]) & (b[BUCKET] == edges["_edge_bucket"])
    joined = b.join(edges, on, "left").drop("_entity", "_edge_bucket")
    # The in-bucket neighbour exists exactly when its timestamp is not null.
    has_inner = F.col(f"{prefix}{ts}").isNotNull()
    for c in cols:
        joined = joined.withColumn(
            f"{prefix}{c}", F.when(has_inner, F.col(f"{prefix}{c}")).otherwise(F.col("_link")[c])
        )
    joined = joined.withColumn(f"{prefix}{ts}", F.coalesce(F.col(f"{prefix}{ts}"), F.col("_link")[ts]))
    return joined.drop("_link", BUCKET)


def with_trailing_stats(df: DataFrame, entity: str, ts: str, value: str, span_days: int = 1) -> DataFrame:
    """Add count, sum (double), min and max of ``value`` over the entity's rows of the trailing ``span_days``.

    The window of a row at t holds the rows after t - span and at or before t; the new
    columns are ``_count``, ``_sum``, ``_min`` and ``_max``.  Time is cut into buckets as long as the
    span, so a window is the start of its row's own bucket and the end of the one before.
    Both are running totals, one forwards and one backwards, so a window costs the same
    however many rows it holds.  Each row is copied into the next bucket for that.
    """
    span = span_days * 24 * 3_600_000_000
    us = F.unix_micros(F.col(ts))
    rows = df.withColumn("_own", F.explode(F.array(F.lit(True), F.lit(False))))
    # A copy counts for the rows of the next bucket up to a whole span later, that moment left out.
    rows = rows.withColumn("_us", F.when(F.col("_own"), us).otherwise(us + F.lit(span - 1)))
    rows = rows.withColumn(BUCKET, F.floor(us / F.lit(span)) + F.when(F.col("_own"), 0).otherwise(1))
    bucket = Window.partitionBy(entity, BUCKET)
    upto = bucket.orderBy(F.col("_us")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    onward = bucket.orderBy(F.col("_us").desc()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    own, copied = F.when(F.col("_own"), F.col(value)), F.when(~F.col("_own"), F.col(value))
    total = lambda f: (f(own).over(upto), f(copied).over(onward))
    add = lambda parts: F.coalesce(parts[0], F.lit(0)) + F.coalesce(parts[1], F.lit(0))
    found = rows.select(
        *df.columns,
        "_own",
        add(total(F.count)).alias("_count"),
        add(total(lambda v: F.sum(v.cast("double")))).alias("_sum"),
        F.least(*total(F.min)).alias("_min"),
        F.greatest(*total(F.max)).alias("_max"),
    )
    return found.where("_own").drop("_own")


def with_running_max(df: DataFrame, entity: str, at: str, then: str, value: str, name: str) -> DataFrame:
    """Add ``name``: the greatest ``value`` of the entity's rows up to and including this one.

    Rows are ordered by the time ``at``, ties by ``then``; null values don't count.  Each day is ordered on
    its own and starts from the greatest value of the days before it.
    """
    upto = Window.partitionBy(entity, BUCKET).orderBy(at, then).rowsBetween(Window.unboundedPreceding, 0)
    days = df.groupBy(F.col(entity).alias("_entity"), F.to_date(at).alias("_day")).agg(F.max(value).alias("_most"))
    earlier = Window.partitionBy("_entity").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("_entity", "_day", F.max("_most").over(earlier).alias("_before"))
    rows = _bucketed(df, at).withColumn("_within", F.max(value).over(upto))
    rows = rows.join(days, (F.col(entity) == F.col("_entity")) & (F.col(BUCKET) == F.col("_day")))
    return rows.withColumn(name, F.greatest("_within", "_before")).drop("_within", "_before", "_entity", "_day", BUCKET)
