"""Near-duplicate vectors by dual traversal of cover trees.

Unit vectors are compared by distance: a cosine of at least c is a distance of at most
sqrt(2 - 2c).  Vectors are dealt to cells around sampled centres, and cells are
packed into blocks.  Every block is a cover tree: nested levels of nodes whose
radii halve, each node within its covering radius of its centre.  Two trees are
traversed together; a pair of nodes is dropped when its centres are further apart
than the threshold plus both covering radii, so the pairs found are exact.

Vectors spread evenly in many dimensions have no near groups to prune; then every
pair of blocks is compared, as matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumulus.llm.graph import components
from cumulus.llm.vectors import BLOCK_VECTORS, COMPARABLE, comparable, matrix, pieces_of, read, sample
from cumulus.sources.tables import stage

SIMILAR = 0.9
MOST_CELLS = 4096
# Nodes of fewer vectors, or of a smaller radius, are not divided further.
LEAF_VECTORS, LEAF_RADIUS = 256, 0.05
SLACK = 1e-7
# Nodes of fewer vectors are compared together.
SMALL_NODE = 32
_ROWS = 1024


def _unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(1, keepdims=True)  # no overflow in the squares
    return x / np.sqrt((x * x).sum(1, keepdims=True))


def grow(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A cover tree over unit vectors: their order, and nodes as rows of
    (from, to, first child, last child + 1, covering radius).

    A node's vectors are the range of the order, the first being its centre.
    Nodes without children are leaves.  The root is node 0.
    """
    order = np.arange(len(x))
    nodes: list[list[float]] = [[0, len(x), 0, 0, 2.0]]
    queue = [(0, 1.0)]
    while queue:
        node, radius = queue.pop()
        a, b = int(nodes[node][0]), int(nodes[node][1])
        if b - a <= LEAF_VECTORS or radius < LEAF_RADIUS:
            continue
        own = order[a:b]
        near = (x[own].astype(np.float32) @ x[own].astype(np.float32).T) >= 1 - radius * radius / 2
        label = np.full(b - a, -1)
        centres = 0
        for i in range(b - a):  # in turn, whatever no centre covers yet is a centre
            if label[i] < 0:
                label[near[i] & (label < 0)] = centres
                label[i] = centres
                centres += 1
        by = np.argsort(label, kind="stable")
        order[a:b] = own[by]
        start = np.append(np.searchsorted(label[by], np.arange(centres)), b - a) + a
        nodes[node][2:4] = len(nodes), len(nodes) + centres
        centre = np.repeat(order[start[:-1]], np.diff(start))
        away = np.sqrt(np.maximum(0, ((x[order[a:b]] - x[centre]) ** 2).sum(1)))
        reach = np.maximum.reduceat(away, start[:-1] - a) + SLACK * (np.diff(start) > 1)
        for k in range(centres):
            if start[k + 1] - start[k] > 1:
                queue.append((len(nodes), radius / 2))
            nodes.append([start[k], start[k + 1], 0, 0, reach[k]])
    return order, np.array(nodes)


def _spans(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The numbers of all ranges, one range after the other."""
    size = end - start
    return np.repeat(end - np.cumsum(size), size) + np.arange(size.sum())


def _below(tree: np.ndarray, nodes: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Centres, radii and node numbers (-1: a single vector) of the children or vectors of ``nodes``, and of ``vectors``."""
    a, b, first, last = tree[nodes, :4].astype(np.int64).T
    leaf = last <= first
    child = _spans(first[~leaf], last[~leaf])
    alone = tree[child, 1] - tree[child, 0] == 1
    vectors = np.concatenate([_spans(a[leaf], b[leaf]), vectors])
    return (
        np.concatenate([tree[child, 0].astype(np.int64), vectors]),
        np.concatenate([tree[child, 4], np.zeros(len(vectors))]),
        np.concatenate([np.where(alone, -1, child), np.full(len(vectors), -1)]),
    )


def traverse(x: np.ndarray, tree: np.ndarray, y: np.ndarray, other: np.ndarray, similar: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of rows of ``x`` and ``y`` (in tree order) with a cosine of at least ``similar``, in portions.

    Every step takes nodes of one tree with all nodes of the other that are near
    enough, so that their children are compared as one matrix product.
    """
    far = np.sqrt(2 - 2 * similar) + SLACK
    root, none = np.zeros(1, np.int64), np.zeros(0, np.int64)
    queue = [(root, none, root, none)]  # nodes and single vectors of either tree
    while queue:
        nodes, vectors, partners, others = queue.pop()
        centres, radii, numbers = _below(tree, nodes, vectors)
        to, extent, partner = _below(other, partners, others)
        target, single = y[to].T, partner < 0
        for i in range(0, len(centres), _ROWS):
            at, reach, node = (v[i : i + _ROWS] for v in (centres, radii, numbers))
            cosine = x[at] @ target
            most = far + reach[:, None] + extent[None, :]
            near = cosine >= np.minimum(similar, 1 - most * most / 2)
            p, q = np.nonzero((cosine >= similar) & (node < 0)[:, None] & single)
            if len(p):
                yield at[p], to[q]
            # Single vectors are done with each other and go on together, as do small nodes.
            size = np.where(node < 0, 0, tree[node, 1] - tree[node, 0])
            with_nodes = near & ~single
            alone = np.flatnonzero((size == 0) & with_nodes.any(1))
            if len(alone):
                queue.append((none, at[alone], partner[with_nodes[alone].any(0)], none))
            small = np.flatnonzero((size > 0) & (size < SMALL_NODE))
            for own in [small, *np.flatnonzero(size >= SMALL_NODE)[:, None]]:
                met = near[own].any(0)
                if met.any():
                    queue.append((node[own], none, partner[met & ~single], to[met & single]))


def _forest(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` vertices the least vertex that the edges connect it with."""
    label = np.arange(n)
    while len(a):
        least = np.minimum(label[a], label[b])
        np.minimum.at(label, label[a], least)
        np.minimum.at(label, label[b], least)
        label = label[label]
        apart = label[a] != label[b]
        a, b = a[apart], b[apart]
    while (label[label] != label).any():
        label = label[label]
    return label


def _block(batch: pa.RecordBatch, row: int, side: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Ids, counts of copies, vectors and tree of one side's block."""
    ids, copies, vectors, tree = (batch[f"{side}_{c}"][row] for c in ("ids", "copies", "vectors", "tree"))
    ids = read(ids, np.int64)
    return ids, read(copies, np.int64), read(vectors, np.float64).reshape(len(ids), -1), read(tree, np.float64, 5)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between the two blocks of each pair (or within one), as counts and a spanning forest."""
    for batch in batches:
        for row in range(batch.num_rows):
            same = batch["one_block"][row] == batch["two_block"][row]
            one = _block(batch, row, "one")
            two = one if same else _block(batch, row, "two")
            ids = one[0] if same else np.concatenate([one[0], two[0]])
            shift = 0 if same else len(one[0])
            links, every = np.zeros(len(ids)), np.arange(len(ids))
            root = every
            for p, q in traverse(one[2], one[3], two[2], two[3], SIMILAR):
                if same:
                    p, q = p[p != q], q[p != q]
                links += np.bincount(p, two[1][q], minlength=len(ids))
                if not same:
                    links += np.bincount(q + shift, one[1][p], minlength=len(ids))
                root = _forest(np.concatenate([p, every]), np.concatenate([q + shift, root]), len(ids))
            seen = np.flatnonzero(links)
            yield pa.RecordBatch.from_pydict({"vec_id": ids[seen], "links": links[seen].astype(np.int64), "root": ids[root[seen]]})


def near_blocks(blocks: DataFrame) -> DataFrame:
    """Pairs of stored blocks, each also with itself, that may hold similar vectors; columns start with one_ and two_.

    Every task reads the blocks that it pairs from the stored table.  A shuffle would
    write each block once for every block near it.
    """
    one, two = (blocks.select(*[F.col(c).alias(f"{side}_{c}") for c in blocks.columns]) for side in ("one", "two"))
    square = F.aggregate(F.zip_with("one_centre", "two_centre", lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda s, v: s + v)
    far = np.sqrt(2 - 2 * SIMILAR) + SLACK
    near = F.sqrt(square) <= F.lit(float(far)) + F.col("one_reach") + F.col("two_reach")
    return one.join(two.hint("shuffle_replicate_nl"), (F.col("one_block") <= F.col("two_block")) & near)


def near_duplicates(embeddings: DataFrame) -> DataFrame:
    """Per row of ``embeddings``: vec_id, n_links, component_id and kept.

    n_links counts the other vectors with a cosine of at least SIMILAR, component_id
    is the smallest vec_id that links lead to, and kept marks that vector.
    Vectors that cannot be compared (see ``COMPARABLE``) have no links, and those of
    different lengths none with each other.  Rows that share a vec_id are linked as
    copies if their vectors are similar, and one result is returned for each.
    """
    keys = (F.xxhash64("embedding").alias("key0"), F.xxhash64(F.lit(1), "embedding").alias("key1"))
    rows = stage(comparable(embeddings).select("vec_id", "embedding", F.size("embedding").alias("n"), *keys), "vectors")
    alone = embeddings.where(~F.coalesce(F.expr(COMPARABLE), F.lit(False))).select(F.col("vec_id").cast("long").alias("vec_id"))
    result = alone.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    for r in rows.select("n").distinct().orderBy("n").collect():
        result = result.union(_linked(rows.where(F.col("n") == r["n"])))
    return result.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def _linked(rows: DataFrame) -> DataFrame:
    """vec_id, n_links and component_id of stored vectors of one length."""
    spark = rows.sparkSession
    # Copies of a vector are one vector with a count.
    unique = rows.groupBy("key0", "key1").agg(F.min(F.struct("vec_id", "embedding")).alias("first"), F.count("*").alias("copies"))
    unique = stage(unique.select("key0", "key1", "first.*", "copies"), "unique")

    cells = min(MOST_CELLS, -(-unique.count() // BLOCK_VECTORS))
    picked = sample(unique, cells)
    centres = spark.sparkContext.broadcast(_unit(picked) if len(picked) else picked)

    def nearest(vectors: pa.Array) -> pa.Array:
        x = _unit(matrix(vectors))
        cosine = x @ centres.value.T
        cell = cosine.argmax(1)
        away = np.sqrt(np.maximum(0, 2 - 2 * cosine[np.arange(len(x)), cell]))
        return pa.StructArray.from_arrays([pa.array(cell), pa.array(away)], ["cell", "away"])

    dealt = unique.withColumn("at", F.arrow_udf(nearest, "cell long, away double")("embedding"))
    dealt = stage(dealt.select("vec_id", "embedding", "copies", "at.*"), "dealt")
    pieces = dealt.groupBy("cell").agg(pieces_of(F.count("*")).alias("pieces"))

    def plant(key: tuple, table: pa.Table) -> pa.Table:
        x = _unit(matrix(table["embedding"]))
        order, tree = grow(x)
        ids, copies = (table[c].to_numpy()[order].tobytes() for c in ("vec_id", "copies"))
        cell, part = (k.as_py() for k in key)
        reach = table["away"].to_numpy().max()
        return pa.table({"block": [cell << 32 | part], "centre": [centres.value[cell]], "reach": [reach], "ids": [ids], "copies": [copies], "vectors": [x[order].tobytes()], "tree": [tree.astype(float).tobytes()]})

    dealt = dealt.join(pieces, "cell").withColumn("part", F.pmod(F.xxhash64("vec_id"), F.col("pieces")))
    blocks = stage(dealt.groupBy("cell", "part").applyInArrow(plant, "block long, centre array<double>, reach double, ids binary, copies binary, vectors binary, tree binary"), "blocks")
    found = near_blocks(blocks).mapInArrow(_compare, "vec_id long, links long, root long")
    found = stage(found, "found")

    label = components(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    of_copies = unique.join(links, "vec_id", "left").join(label, F.col("vec_id") == F.col("node"), "left")
    of_copies = of_copies.select("key0", "key1", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
    return rows.select("vec_id", "key0", "key1").join(of_copies, ["key0", "key1"]).select("vec_id", "n_links", "component_id")
