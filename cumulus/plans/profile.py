"""Profile tables column by column: rows, nulls and exact numbers of distinct values."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Longer texts are told apart by a digest of this many characters.
DIGEST = 64


def _value(name: str, kind: T.DataType) -> Column:
    """A short value that is equal for equal values of a column only."""
    column = F.col(f"`{name}`")
    if isinstance(kind, T.StringType):
        return F.when(F.length(column) < DIGEST, column).otherwise(F.sha2(column, 256))
    return column


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table and column: table_name, column_name, position, data_type, row_count, null_count, distinct_count.

    Each column is read on its own, and its values are counted in two steps of fixed size
    per task: occurrences of each value, combined before the shuffle, then the values.
    Text is compared exactly.  Columns of empty tables have counts of 0.
    """
    rows = []
    for table, df in tables.items():
        for position, field in enumerate(df.schema.fields, 1):
            values = df.select(_value(field.name, field.dataType).alias("value")).groupBy("value").agg(F.count("*").alias("n"))
            count = lambda n: F.coalesce(F.sum(n), F.lit(0)).cast("bigint")
            rows.append(
                values.agg(count("n").alias("row_count"), count(F.when(F.col("value").isNull(), F.col("n"))).alias("null_count"), F.count("value").alias("distinct_count")).select(
                    F.lit(table).alias("table_name"), F.lit(field.name).alias("column_name"), F.lit(position).alias("position"),
                    F.lit(field.dataType.simpleString()).alias("data_type"), "row_count", "null_count", "distinct_count",
                )
            )
    return reduce(DataFrame.unionByName, rows)
