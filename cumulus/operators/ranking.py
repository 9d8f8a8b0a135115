"""Top-1 per key.

``keep_first`` numbers rows with ``row_number`` and keeps number one; Spark
plans it with a partial ``WindowGroupLimit`` before the shuffle, so each map task
sends at most one row per key.  ``newest_per_group`` uses a grouped
``max_by`` instead, which aggregates map-side too and suits groups that may
hold a large share of all rows (one city can).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep, per key, the whole row that sorts first under ``order``.

    Null key values form one group, so a null city equals another null city.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def newest_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Per group, the ``values`` of the row with the greatest ``order`` tuple."""
    ordering = F.struct(*[F.col(c) for c in order])
    payload = F.struct(*[F.col(c) for c in values])
    picked = df.groupBy(*keys).agg(F.max_by(payload, ordering).alias("_row"))
    return picked.select(*keys, *[F.col("_row")[c].alias(c) for c in values])
