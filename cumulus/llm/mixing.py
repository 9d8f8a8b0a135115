"""Mix sources to target sizes along a curriculum.

Every source has a weight, which sets its share of the mixed words, and a
schedule that says how that share is spread over training.  Schedules are
integrated, and each word offset in a source's stream is mapped back through
the integral to the training position at which it is due.  Documents sorted by
position are the training order.

A source is read over and over until its target is met, at most ``most`` times.
Documents are taken whole: the last one that a source gives is taken if that
brings the source nearer to its target.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumulus.llm.running import running_total
from cumulus.llm.words import text_steps, words_of
from cumulus.sources.tables import stage

MOST = 3
# Relative rate of a source in each quarter of training, by its weight's place
# among the weights: the heaviest sources come late, the lightest early.
EARLY, EVEN, LATE = (1.5, 1.2, 0.8, 0.5), (1.0, 1.0, 1.0, 1.0), (0.5, 0.8, 1.2, 1.5)
WEIGHTS = (1.0, 2.0, 3.0)
SCHEDULES = (EARLY, EVEN, LATE)


def count_words(texts: pa.Array) -> pa.Array:
    """Words of each text; null and empty texts have none."""
    counts = [words_of(part).counts for part in text_steps(texts)]
    return pa.array(np.concatenate([*counts, np.zeros(0, np.int64)]).astype(np.int64))


def share_out(sizes: Sequence[int], weights: Sequence[float], most: float = MOST) -> np.ndarray:
    """Targets that share the total size by weight, none above ``most`` times its source's size."""
    size, weight = np.asarray(sizes, float), np.asarray(weights, float)
    target, open_ = np.zeros(len(size)), size > 0
    left = size.sum()
    while open_.any():
        offer = np.where(open_, left * weight / weight[open_].sum(), 0)
        full = open_ & (offer >= most * size)
        if not full.any():
            return np.where(open_, offer, target)
        target[full] = most * size[full]
        left = size.sum() - target.sum()
        open_ &= ~full
    return target


def integrate(targets: np.ndarray, schedules: np.ndarray) -> np.ndarray:
    """Cumulative words due from each source at the phase ends (source x phase + 1).

    Rates are balanced so that every phase is equally long in words and every
    source still meets its target.
    """
    rates = np.maximum(schedules, 1e-9) * targets[:, None]
    for _ in range(50):
        rates *= targets.sum() / rates.shape[1] / np.maximum(rates.sum(0, keepdims=True), 1e-300)
        rates *= (targets / np.maximum(rates.sum(1), 1e-300))[:, None]
    return np.concatenate([np.zeros((len(targets), 1)), np.cumsum(rates, 1)], 1)


def schedule(docs: DataFrame, order: Sequence[str] = ("doc_id", "size"), weights: Sequence[float] = WEIGHTS, schedules: Sequence[Sequence[float]] = SCHEDULES, most: int = MOST) -> DataFrame:
    """Plan the mix for ``docs`` (source, size and the ``order`` columns), which should be stored.

    A source gives its documents in the order of a hash of ``order``.
    Sources take the weights and schedules in turn, by code point order of their
    names, null last.  Without documents the plan is empty.  Adds source_size, target (of the source) and takes: an
    array of (words, position) for each time the document is used, empty if it
    is not.  Position runs from 0 to 1.  All rows are kept; rows that are
    alike in the ``order`` columns may swap their takes.  One row per source reaches the
    driver.
    """
    found = docs.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("rows")).collect()
    found.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    if not found:
        return docs.withColumns({"source_size": F.lit(None).cast("long"), "target": F.lit(None).cast("double"), "takes": F.lit(None).cast("array<struct<words:bigint,position:double>>")})
    sizes = [r["size"] for r in found]
    targets = share_out(sizes, [weights[i % len(weights)] for i in range(len(found))], most)
    due = integrate(targets, np.array([schedules[i % len(schedules)] for i in range(len(found))], float).reshape(len(found), -1))
    plan = docs.sparkSession.createDataFrame(
        [(r["source"], int(s), float(t), [float(x) for x in d]) for r, s, t, d in zip(found, sizes, targets, due, strict=True)],
        "_source string, source_size long, target double, _due array<double>",
    )
    rows = running_total(docs, "source", list(order), F.col("size"), sum(r["rows"] for r in found))
    rows = rows.join(plan, F.col("source").eqNullSafe(F.col("_source")))

    def position(offset: pa.Array, knots: pa.Array) -> pa.Array:
        at = np.stack(knots.to_numpy(zero_copy_only=False)) if len(knots) else np.zeros((0, 2))
        x, phases = offset.to_numpy(zero_copy_only=False), at.shape[1] - 1
        k = np.clip((at <= x[:, None]).sum(1) - 1, 0, phases - 1)
        lo, hi = at[np.arange(len(x)), k], at[np.arange(len(x)), k + 1]
        return pa.array(np.clip((k + (x - lo) / np.maximum(hi - lo, 1e-9)) / phases, 0, 1))

    place = F.arrow_udf(position, "double")
    takes = []
    for turn in range(most):
        start = F.col("before") + turn * F.col("source_size")
        words = F.when(start + F.col("size") / 2 <= F.col("target"), F.col("size")).otherwise(0)
        rows = rows.withColumn(f"_at{turn}", place(start.cast("double"), F.col("_due")))
        takes.append(F.struct(words.alias("words"), F.col(f"_at{turn}").alias("position")))
    rows = rows.withColumn("takes", F.filter(F.array(*takes), lambda t: t["words"] > 0))
    return rows.select(*docs.columns, "source_size", "target", "takes")


def sized(docs: DataFrame) -> DataFrame:
    """``docs`` with ``size``, the number of words of its text."""
    return docs.withColumn("size", F.arrow_udf(count_words, "long")(F.col("text")))


def mix(docs: DataFrame) -> DataFrame:
    """The documents of the mix in training order, with the columns of ``docs``.

    A document used several times is repeated.  Documents without words are never taken.
    """
    whole = F.struct(*docs.columns).alias("doc")
    rows = stage(docs.select(whole, F.xxhash64("doc_id", "text").alias("key"), "source", F.col("text")).transform(sized).drop("text"), "sized")
    taken = schedule(rows, order=["key"]).select("doc", F.explode("takes").alias("take"))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = taken.repartitionByRange(parts, "take.position").sortWithinPartitions("take.position")
    return ordered.select(*[F.col("doc")[c].alias(c) for c in docs.columns])
