"""Nearest neighbours by inner product along shifted space-filling curves.

Vectors are projected to a few dimensions and ordered along several Hilbert
curves, each with its own projection and shift.  Spark deals every order into
key ranges; a query is compared with its own range and the two beside it on each
curve, and the results are merged.  That gives every query a good twentieth
neighbour, and with it a bound: ranges of the first curve whose vectors all lie
too far off to beat it are skipped, the others are compared too.  The result is
therefore exact.  How many ranges are skipped depends on how clustered the vectors are.

Equal vectors are searched once.  Their representative carries the smallest ids,
which are all that can be among the nearest, since ties go to the smaller id.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cumulus.llm.vectors import BLOCK_VECTORS, matrix, sample, usable
from cumulus.llm.words import mix
from cumulus.sources.tables import stage

CURVES = 4
DIMENSIONS, BITS = 8, 7
NEIGHBOURS = 20
# A vector is found among its own nearest, and left out at the end.
FOUND = NEIGHBOURS + 1
# Vectors that the key ranges are read from.
SAMPLE_VECTORS = 8192
QUERIES_AT_ONCE = 512


def hilbert(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Position on the Hilbert curve of grid cells (rows of coordinates below 2 ** bits)."""
    x = cells.T.astype(np.int64).copy()
    for level in range(bits - 1, 0, -1):  # undo the turns of each coarser cell
        bit, low = 1 << level, (1 << level) - 1
        for i in range(len(x)):
            on = (x[i] & bit) > 0
            swap = np.where(on, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(on, low, swap)
            x[i] ^= swap
    for i in range(1, len(x)):  # Gray code
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] & (1 << level), (1 << level) - 1, 0)
    x ^= turn
    key = np.zeros(x.shape[1], np.int64)
    for level in range(bits - 1, -1, -1):
        for row in x:
            key = key << 1 | row >> level & 1
    return key


class Curve:
    """One projection, shift and scale, and the key ranges of about equal size."""

    def __init__(self, seed: int, vectors: np.ndarray, ranges: int):
        draw = np.random.default_rng(seed)
        self.axes = np.linalg.qr(draw.normal(size=(vectors.shape[1], min(DIMENSIONS, vectors.shape[1]))))[0]
        flat = vectors @ self.axes
        self.low = flat.min(0)
        self.width = 2 * np.maximum(np.ptp(flat, axis=0), 1e-12)
        self.shift = draw.random(flat.shape[1]) / 2
        self.cuts = np.quantile(self.keys(vectors), np.arange(1, ranges) / ranges, method="nearest") if ranges > 1 else np.zeros(0)

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        at = (vectors @ self.axes - self.low) / self.width + self.shift
        return hilbert(np.clip(at * (1 << BITS), 0, (1 << BITS) - 1))


def deal(cuts: np.ndarray, keys: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Range of each key.  Where one key takes up several ranges, its vectors are dealt over them by id."""
    low, high = np.searchsorted(cuts, keys, "left"), np.searchsorted(cuts, keys, "right")
    shared = high - low
    return np.where(shared > 1, low + 1 + (mix(ids.astype(np.uint64)) % np.maximum(shared, 1).astype(np.uint64)).astype(np.int64), high)


def _first(query: np.ndarray, ids: np.ndarray, score: np.ndarray) -> np.ndarray:
    """Places of the FOUND best of each query, by score and then id."""
    order = np.lexsort((ids, -score, query))
    start = np.flatnonzero(np.diff(query[order], prepend=-1))
    return order[np.arange(len(order)) - np.repeat(start, np.diff(start, append=len(order))) < FOUND]


def _search(table: pa.Table) -> pa.Table:
    """Compare the queries with the candidates of one block; keep what can be among the nearest."""
    asks = table["asks"].to_numpy(zero_copy_only=False)
    x, ids, floor = matrix(table["embedding"]), table["vec_id"].to_numpy(), table["floor"].to_numpy()
    q, target = np.flatnonzero(asks), np.flatnonzero(~asks)
    copies = table["copies"].combine_chunks().take(pa.array(target))
    count, copies = copies.value_lengths().to_numpy(zero_copy_only=False), copies.flatten().to_numpy()
    begin = np.cumsum(count) - count
    out = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    if len(q) and len(target):
        centre = x[target].mean(0)
        reach = np.sqrt(((x[target] - centre) ** 2).sum(1).max())
        most = x[q] @ centre + reach * np.sqrt((x[q] ** 2).sum(1))
        q = q[most + 1e-9 * (1 + np.abs(most)) >= floor[q]]
    for i in range(0, len(q), QUERIES_AT_ONCE) if len(target) else ():
        own = q[i : i + QUERIES_AT_ONCE]
        scores = x[own] @ x[target].T
        least = floor[own]
        if len(target) > FOUND:
            least = np.maximum(least, np.partition(scores, -FOUND, axis=1)[:, -FOUND])
        # Products of matrices may round differently from the exact scores below.
        row, column = np.nonzero(scores >= (least - 1e-9 * (1 + np.abs(np.nan_to_num(least, neginf=0))))[:, None])
        exact = np.einsum("ij,ij->i", x[own[row]], x[target[column]])
        best = _first(row, ids[target[column]], exact)
        row, column, exact = row[best], column[best], exact[best]
        n = count[column]
        within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        row, found, exact = np.repeat(row, n), copies[np.repeat(begin[column], n) + within], np.repeat(exact, n)
        best = _first(row, found, exact)
        out.append((ids[own[row[best]]], found[best], exact[best]))
    query, found, score = (np.concatenate(c) for c in zip(*out, strict=True))
    return pa.table({"query_id": query, "vec_id": found, "score": score})


def _nearest(found: DataFrame) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    once = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    return once.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= FOUND)


def _distinct(rows: DataFrame, queries: str) -> DataFrame:
    """Each vector once: vec_id (its smallest), copies (its FOUND smallest ids), key, embedding and whether a query has it."""
    same = Window.partitionBy("key", "embedding").orderBy("vec_id")
    # Only the smallest ids of each task are shuffled, however many copies there are.
    few = rows.withColumn("_n", F.row_number().over(same)).where(F.col("_n") <= FOUND)
    once = few.groupBy("key", "embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("copies"))
    asked = rows.where(queries).select("key", "embedding").distinct().withColumn("asked", F.lit(True))
    once = once.join(asked, ["key", "embedding"], "left").withColumn("asked", F.col("asked").isNotNull())
    return once.withColumn("vec_id", F.col("copies")[0])


def nearest(embeddings: DataFrame, queries: str) -> DataFrame:
    """The NEIGHBOURS nearest other vectors of each vector that the condition ``queries`` selects.

    Returns query_id, rank (from 1), vec_id and score, the inner product; ties go to
    the smaller vec_id.  Vectors that cannot be compared (see ``usable``) take no part,
    and rows that repeat a vec_id count once.
    """
    spark = embeddings.sparkSession
    given = usable(embeddings).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    given = stage(given.withColumn("key", F.xxhash64("embedding")), "vectors")
    rows = stage(_distinct(given, queries), "distinct")
    ranges = max(1, -(-rows.count() // BLOCK_VECTORS))
    seen = sample(rows, SAMPLE_VECTORS)
    if not len(seen):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    curves = spark.sparkContext.broadcast([Curve(k, seen, 4 * ranges) for k in range(CURVES)])

    def ranged(vectors: pa.Array, ids: pa.Array) -> pa.Array:
        x = matrix(vectors)
        found = np.stack([deal(c.cuts, c.keys(x), ids.to_numpy()) for c in curves.value], 1)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1, dtype=np.int32) * CURVES), pa.array(found.ravel()))

    rows = stage(rows.withColumn("ranges", F.arrow_udf(ranged, "array<long>")("embedding", "vec_id")), "ranged")
    asking = rows.where("asked")
    kept = "query_id long, vec_id long, score double"
    low, none = F.lit(float("-inf")), F.array().cast("array<long>").alias("copies")

    # Windows: a query goes to its own range and both neighbours, on every curve.
    beside = asking.select("vec_id", "embedding", F.posexplode("ranges").alias("curve", "own"))
    beside = beside.select("*", F.explode(F.sequence(F.col("own") - 1, F.col("own") + 1)).alias("block"))
    held = rows.select("vec_id", "embedding", "copies", F.posexplode("ranges").alias("curve", "block"))
    windows = beside.select("curve", "block", F.lit(True).alias("asks"), "vec_id", "embedding", none, low.alias("floor")).union(
        held.select("curve", "block", F.lit(False), "vec_id", "embedding", "copies", low)
    )
    first = stage(_nearest(windows.groupBy("curve", "block").applyInArrow(_search, kept)), "first")

    # Bound: every range of the first curve that may hold something nearer.  Queries come in blocks too.
    floor = first.where(F.col("rank") == FOUND).select(F.col("query_id").alias("of"), F.col("score").alias("floor"))
    asked = asking.join(floor, F.col("vec_id") == F.col("of"), "left").withColumn("floor", F.coalesce("floor", low))
    parts = max(1, -(-asking.count() // BLOCK_VECTORS))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    part = F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int").alias("part")
    rest = asked.select(part, every(ranges).alias("block"), F.lit(True).alias("asks"), "vec_id", "embedding", none, "floor").union(
        rows.select(every(parts), F.floor(F.col("ranges")[0] / 4), F.lit(False), "vec_id", "embedding", "copies", low)
    )
    more = rest.groupBy("part", "block").applyInArrow(_search, kept)
    best = _nearest(first.select("query_id", "vec_id", "score").union(more)).groupBy("query_id")
    best = best.agg(F.sort_array(F.collect_list(F.struct("rank", "vec_id", "score"))).alias("best"))

    # Every query takes what its vector found, without itself.
    best = asking.select("key", "embedding", F.col("vec_id").alias("query_id")).join(best, "query_id").drop("query_id")
    asked = given.where(queries).withColumnRenamed("vec_id", "query_id").join(best, ["key", "embedding"])
    others = F.slice(F.filter("best", lambda b: b["vec_id"] != F.col("query_id")), 1, NEIGHBOURS)
    found = asked.select("query_id", F.posexplode(others).alias("at", "near"))
    return found.select("query_id", (F.col("at") + 1).alias("rank"), "near.vec_id", "near.score")
