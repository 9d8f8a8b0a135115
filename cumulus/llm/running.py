"""Running totals within groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows of one group that one window task takes, about.
ROWS_PER_SLICE = 50_000
LEAST_SLICES = 64


def running_total(df: DataFrame, group: str, order: list[str], value: Column, rows: int, name: str = "before") -> DataFrame:
    """Add ``name``: the sum of ``value`` over the group's rows that come earlier.

    Rows of a group are ordered by a hash of the ``order`` columns, then by those
    columns.  The hash range is cut into slices; totals of whole slices are
    added up first, so that no task ever takes a whole large group.  ``df`` is
    read twice, so it should be stored.  ``rows`` is its row count.
    """
    slices = max(LEAST_SLICES, -(-rows // ROWS_PER_SLICE))
    hashed = F.xxhash64(*order)
    # As a struct the group is a key that is never null, so rows without a group meet as well.
    df = df.withColumn("_group", F.struct(group)).withColumn("_hash", hashed).withColumn("_slice", F.pmod(F.shiftrightunsigned("_hash", 8), F.lit(slices)))
    totals = df.groupBy("_group", "_slice").agg(F.sum(value).alias("_sum"))
    earlier = Window.partitionBy("_group").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.withColumn("_base", F.coalesce(F.sum("_sum").over(earlier), F.lit(0))).drop("_sum")
    # The totals join rows that already lie by slice, so that whole rows are shuffled once.
    within = Window.partitionBy("_group", "_slice").orderBy("_hash", *order).rowsBetween(Window.unboundedPreceding, -1)
    df = df.withColumn("_within", F.coalesce(F.sum(value).over(within), F.lit(0))).join(totals, ["_group", "_slice"])
    return df.withColumn(name, F.col("_base") + F.col("_within")).drop("_hash", "_slice", "_group", "_base", "_within")
