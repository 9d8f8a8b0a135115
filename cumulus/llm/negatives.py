"""Hard negatives for contrastive training: near rows of other labels, per anchor and positive.

Vectors are compared by exact integer inner products.  Anchors and candidates are cut
into blocks, and each pair of blocks is one task's matrix product, which Strassen's
recursion computes from seven smaller products instead of eight.  A first pass finds the
best positives of every anchor within its own label; a second one finds, for each of
them, the best rows of other labels whose score lies just below the positive's.  Both keep
the best few of every block and merge these lists, so no task ever holds all scores of an anchor.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cumulus.sources.tables import stage

POSITIVES = NEGATIVES = 5
# A negative scores at most as much as the positive, and less by at most this fraction of it.
FRACTION = 5
# Whole steps into which a component's unit is cut.
STEPS = 256
# Rows of an anchor block and of a candidate block, about; their product takes 8 bytes a pair.
ANCHORS, CANDIDATES = 1024, 4096
# Products with a side of at most this length are not split further.
LEAF = 16
# Whole numbers below this are exact in double precision.
EXACT = 2**53
LEAST = np.iinfo(np.int64).min


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Product of int64 matrices by Strassen's recursion, exact wherever the result fits 64 bits.

    Odd sides are filled up with zeros.  Sums on the way may wrap around; they come
    back, since every step adds, subtracts or multiplies.
    """
    if min(*a.shape, b.shape[1]) <= LEAF:
        most = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
        # Doubles are multiplied far faster and give the same result up to here.
        return (a.astype(float) @ b.astype(float)).astype(np.int64) if 0 <= most < EXACT else a @ b
    p = np.pad(a, [(0, n % 2) for n in a.shape])
    q = np.pad(b, [(0, n % 2) for n in b.shape])
    r, i, c = p.shape[0] // 2, p.shape[1] // 2, q.shape[1] // 2
    p11, p12, p21, p22 = p[:r, :i], p[:r, i:], p[r:, :i], p[r:, i:]
    q11, q12, q21, q22 = q[:i, :c], q[:i, c:], q[i:, :c], q[i:, c:]
    both = product(p11 + p22, q11 + q22)
    lower = product(p21 + p22, q11)
    right = product(p11, q12 - q22)
    left = product(p22, q21 - q11)
    upper = product(p11 + p12, q22)
    out = np.empty((2 * r, 2 * c), np.int64)
    out[:r, :c] = both + left - upper + product(p12 - p22, q21 + q22)
    out[:r, c:] = right + upper
    out[r:, :c] = lower + left
    out[r:, c:] = both - lower + right + product(p21 - p11, q11 + q12)
    return out[: a.shape[0], : b.shape[1]]


def best(scores: np.ndarray, allowed: np.ndarray, ids: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of each row's ``most`` greatest allowed scores, ties to the smaller id."""
    if scores.shape[1] > most:
        ranked = np.where(allowed, scores, LEAST)
        allowed = allowed & (scores >= np.partition(ranked, -most, axis=1)[:, -most, None])
    row, column = np.nonzero(allowed)
    order = np.lexsort((ids[column], -scores[row, column], row))
    row, column = row[order], column[order]
    keep = np.arange(len(row)) - np.searchsorted(row, row) < most
    return row[keep], column[keep]


def usable(embeddings: DataFrame) -> DataFrame:
    """vec_id, label and vector (whole numbers) of the rows that take part.

    Left out are rows without id or label, without a vector, and with a component that is null,
    not finite or too large for 64 bits after scaling.  Of rows that repeat a vec_id, the
    one with the least label and vector counts.
    """
    fit = "vec_id is not null and label is not null and forall(embedding, x -> coalesce(abs(double(x)) < 9e15, false))"
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * STEPS))
    rows = embeddings.where(fit).select(F.col("vec_id").cast("long").alias("vec_id"), "label", whole.alias("vector"))
    return rows.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*")


def _matrix(lists: pa.ChunkedArray, width: int, fill: int = 0) -> np.ndarray:
    """Lists of whole numbers as rows of a matrix, shorter ones filled up."""
    out = np.full((len(lists), width), fill, np.int64)
    sizes = np.fromiter((len(x) for x in lists), np.int64, len(lists))
    out[np.arange(width) < sizes[:, None]] = np.concatenate([np.zeros(0, np.int64), *(c.flatten().to_numpy() for c in lists.chunks)])
    return out


def _compare(anchors: DataFrame, candidates: DataFrame, group: str, choose: Callable[[pa.Table, pa.Table, np.ndarray], dict], schema: str) -> DataFrame:
    """What ``choose`` keeps of the products of all blocks that share a ``group``.

    Each group is counted and cut by a hash of the ids, so that it may hold any share of the rows.
    """
    counts = anchors.groupBy(group).agg(F.ceil(F.count("*") / ANCHORS).alias("rows"))
    counts = counts.join(candidates.groupBy(group).agg(F.ceil(F.count("*") / CANDIDATES).alias("columns")), group)
    sides = []
    for table, own, other in ((anchors, "rows", "columns"), (candidates, "columns", "rows")):
        # Columns are named anew, since Spark can't tell the sides apart where both come from one table.
        sent = table.select(*[F.col(c).alias(c) for c in table.columns]).join(counts, group)
        sent = sent.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.col(own)))
        # Each block goes to all blocks of the other side.
        sides.append(sent.withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1))).groupBy(group, "rows", "columns"))
    names = [field.split()[0] for field in schema.split(", ")]

    def tile(a: pa.Table, b: pa.Table) -> pa.Table:
        width = max((len(x) for side in (a, b) for x in side["vector"]), default=0)
        found = choose(a, b, product(_matrix(a["vector"], width), _matrix(b["vector"], width).T))
        return pa.table({name: pa.array(found[name], pa.int64()) for name in names})

    return sides[0].cogroup(sides[1]).applyInArrow(tile, schema)


def _first(found: DataFrame, most: int, *of: str) -> DataFrame:
    """Merge the blocks' lists: the ``most`` best rows, numbered by ``rank``."""
    order = Window.partitionBy(*of).orderBy(F.desc("score"), "other_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def mine(embeddings: DataFrame, anchors: str) -> DataFrame:
    """Hard negatives for the rows of ``embeddings`` (vec_id, embedding, label) that the condition ``anchors`` picks.

    Components are cut down to whole steps, and shorter vectors count as filled up with zeros.  An
    anchor's positives are the best other rows of its label; each comes with its best negatives.
    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and
    negative_score.  Anchors without positives, and positives without a negative near them, give no row.
    """
    # The second pass has one group; its key is stored, since joins on a constant become cross joins.
    rows = stage(usable(embeddings).withColumn("all", F.lit(0)), "vectors")
    chosen = rows.where(anchors)

    def positives(a: pa.Table, b: pa.Table, scores: np.ndarray) -> dict:
        own, other = a["vec_id"].to_numpy(), b["vec_id"].to_numpy()
        row, column = best(scores, own[:, None] != other, other, POSITIVES)
        return {"anchor_id": own[row], "other_id": other[column], "score": scores[row, column]}

    found = _first(_compare(chosen, rows, "label", positives, "anchor_id long, other_id long, score long"), POSITIVES, "anchor_id")
    held = found.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("rank", "other_id", "score"))).alias("held"))
    held = stage(held.select("anchor_id", "held.other_id", "held.score"), "positives")

    def negatives(a: pa.Table, b: pa.Table, scores: np.ndarray) -> dict:
        other, unlike = b["vec_id"].to_numpy(), a["label"].to_numpy()[:, None] != b["label"].to_numpy()
        ids, limits = _matrix(a["other_id"], POSITIVES), _matrix(a["score"], POSITIVES, LEAST)
        parts = []
        for k in range(POSITIVES):
            high = limits[:, k, None]
            row, column = best(scores, unlike & (scores <= high) & (scores >= high - high // FRACTION) & (high != LEAST), other, NEGATIVES)
            parts.append((a["vec_id"].to_numpy()[row], ids[row, k], limits[row, k], other[column], scores[row, column]))
        return dict(zip(("anchor_id", "positive_id", "positive_score", "other_id", "score"), map(np.concatenate, zip(*parts, strict=True)), strict=True))

    asking = chosen.join(held, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id")
    schema = "anchor_id long, positive_id long, positive_score long, other_id long, score long"
    found = _first(_compare(asking, rows, "all", negatives, schema), NEGATIVES, "anchor_id", "positive_id")
    return found.select("anchor_id", "positive_id", "rank", F.col("other_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
