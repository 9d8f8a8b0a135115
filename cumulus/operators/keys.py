"""Key joins that treat null key values as equal where a key allows nulls."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cumulus.sources.tables import stage


def key_condition(left: DataFrame, right: DataFrame, keys: Sequence[str], null_safe: Sequence[str] = ()) -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k]) if k in null_safe else left[k] == right[k]
        cond = c if cond is None else cond & c
    return cond


def anti_join(new: DataFrame, old: DataFrame, keys: Sequence[str], null_safe: Sequence[str] = ()) -> DataFrame:
    """Rows of ``new`` whose key is absent from ``old`` (NOT EXISTS)."""
    old_keys = old.select(*keys)
    if not null_safe:
        return new.join(old_keys, list(keys), "left_anti")
    return new.join(old_keys, key_condition(new, old_keys, keys, null_safe), "left_anti")


def semi_join(new: DataFrame, old: DataFrame, keys: Sequence[str], null_safe: Sequence[str] = ()) -> DataFrame:
    """Rows of ``new`` whose key is present in ``old`` (EXISTS)."""
    old_keys = old.select(*keys)
    if not null_safe:
        return new.join(old_keys, list(keys), "left_semi")
    return new.join(old_keys, key_condition(new, old_keys, keys, null_safe), "left_semi")


def join_on_key(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str, null_safe: Sequence[str] = ()) -> DataFrame:
    """Join on ``keys`` and keep one copy of each key column."""
    r = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_r_{k}"]) if k in null_safe else left[k] == r[f"_r_{k}"]
        cond = c if cond is None else cond & c
    joined = left.join(r, cond, how)
    if how in ("left", "inner", "left_outer"):
        merged = [left[k] for k in keys]
    else:
        merged = [F.coalesce(left[k], r[f"_r_{k}"]).alias(k) for k in keys]
    rest = [c for c in joined.columns if c not in keys and not c.startswith("_r_")]
    out = joined.select(*merged, *[F.col(c) for c in rest])
    return out


# Largest row count of a side that is broadcast to every task.
BROADCAST_MAX_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Materialise a summary side once and mark it for broadcast when it is small.

    The row count is checked after staging (no recomputation); above
    ``max_rows`` the side is left to the planner, whose adaptive execution
    picks a shuffled join and splits skewed partitions.
    """
    staged = stage(df, "join_side")
    return F.broadcast(staged) if staged.count() <= max_rows else staged
