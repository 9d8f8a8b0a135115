"""Near-duplicate texts by min-max hashing of their word shingles.

A text's set is its distinct five-word shingles, in lower case.  Every hash
function gives two signature values, the least and the greatest hash of the
set, so a signature takes half the hash evaluations of plain min-hashing.  Bands of
the signature put similar sets into common buckets.

Within a bucket pairs are not listed.  Equal sets are one node from the start.
A set that shares too few shingles with all other candidates to be similar to any is set
aside, which is exact.  The others are compared with their bucket's first set,
and only sets that this does not connect are compared with the rest of their
bucket.  Every link is confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumulus.llm.graph import components
from cumulus.llm.shared import Entries, buckets_for, held_by_others, places_of, with_own_ids
from cumulus.llm.words import mix, rolling, steps, whole_runs, words_of
from cumulus.sources.tables import stage

SHINGLE = 5
# Sets are linked if 100 * shared >= SIMILAR * (size of their union).
SIMILAR = 75
BANDS = 24
ROWS = 3
# Text bytes sketched at a time, and bytes of shingle names in one bucket; both
# bound a task's memory.
STEP_BYTES = 2 * 1024 * 1024
BUCKET_BYTES = 4 * 1024 * 1024
# Stands for a missing id, after all others.
NO_ID = 2**63 - 1
_HASHES = BANDS * ROWS // 2
_SEEDS = np.random.default_rng(3).integers(1, 2**63, (2, _HASHES), dtype=np.uint64)
_FACTORS = _SEEDS[1] | np.uint64(1)


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle names of each text end to end, and where each text's begin (rows + 1)."""
    w = words_of(texts, lower=True)
    counts = w.counts
    at = whole_runs(w, SHINGLE)
    names, row = rolling(w.name, SHINGLE)[at], w.row[at]
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE))
    if len(short):  # the whole text is the one shingle
        whole = np.zeros(len(short), np.uint64)
        for k in range(SHINGLE - 1):
            more = counts[short] > k
            whole[more] = mix(whole[more] + w.name[w.first[short[more]] + k])
        row = np.concatenate([row, short])
        order = np.argsort(row, kind="stable")
        names, row = np.concatenate([names, whole])[order], row[order]
    first = np.searchsorted(row, np.arange(len(texts) + 1))
    for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        names[a:b].sort()
    new = np.ones(len(names), bool)
    new[1:] = (names[1:] != names[:-1]) | (row[1:] != row[:-1])
    return names[new], np.concatenate([[0], np.cumsum(new)])[first]


def signatures(names: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Band keys (set x BANDS) and signature bits (set x 4) of non-empty sets.

    Each hash function gives two signature values, the least and the greatest
    hash of the set, so a signature takes half as many hash functions.
    """
    lo = first[:-1]
    signature = np.empty((2 * _HASHES, len(lo)), np.uint64)
    for k in range(_HASHES):
        hashed = (names ^ _SEEDS[0, k]) * _FACTORS[k]
        signature[k] = np.minimum.reduceat(hashed, lo)
        signature[_HASHES + k] = np.maximum.reduceat(hashed, lo)
    bands = np.empty((len(lo), BANDS), np.uint64)
    for k in range(BANDS):  # values of different hash functions
        key = np.full(len(lo), np.uint64(k + 1))
        for r in range(ROWS):
            key = mix(key * np.uint64(0x9E3779B97F4A7C15) + signature[k + r * BANDS])
        bands[:, k] = key
    bits = np.zeros((len(lo), 4), np.uint64)
    for k in range(64):  # four bits of 64 values
        bits[:, k // 16] = bits[:, k // 16] << np.uint64(4) | mix(signature[k]) & np.uint64(15)
    return bands, bits


# Of the 256 signature bits, pairs at the threshold differ in 32 on average, with a
# standard deviation of 8; pairs that differ in more than this are not compared.
MOST_BITS_APART = 72
# Buckets of up to so many sets are compared pair by pair, larger ones in blocks
# within a task, which returns links only.
SMALL_BUCKET = 16
BLOCK_SETS = 1024
ASKING_AT_ONCE = 128


def sketches(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (id, tag, text): id, tag, n_shingles, and of non-empty sets a 128-bit key, bands and bits."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in steps(batches, size=STEP_BYTES):
            names, first = shingle_sets(part.column("text"))
            size = np.diff(first)
            full = np.flatnonzero(size)
            keys = np.zeros((len(size), 2), np.uint64)
            bands, bits = np.zeros((len(size), BANDS), np.uint64), np.zeros((len(size), 4), np.uint64)
            if len(full):
                starts = first[full]
                bands[full], bits[full] = signatures(names, np.append(starts, len(names)))
                for k in range(2):
                    keys[full, k] = np.add.reduceat(mix(names + np.uint64(k + 1)), starts)
            lists = [pa.FixedSizeListArray.from_arrays(pa.array(x.ravel().view(np.int64)), x.shape[1]).cast(pa.list_(pa.int64())) for x in (bands, bits)]
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), part.column("tag"), pa.array(size), *(pa.array(keys[:, k].view(np.int64)) for k in range(2)), *lists],
                ["id", "tag", "n_shingles", "key0", "key1", "bands", "bits"],
            )

    return docs.mapInArrow(sketch, "id long, tag long, n_shingles long, key0 long, key1 long, bands array<long>, bits array<long>")


def _full_sets(rows: DataFrame) -> DataFrame:
    """node and shingles (packed, sorted) for rows of node and text."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in steps(batches, size=STEP_BYTES):
            names, first = shingle_sets(part.column("text"))
            packed = [names[a:b].tobytes() for a, b in zip(first[:-1], first[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([part.column("node"), pa.array(packed, pa.binary())], ["node", "shingles"])

    return rows.select("node", "text").mapInArrow(sets, "node long, shingles binary")


def _set_entries(part: pa.RecordBatch) -> Entries:
    sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in part.column("shingles")]
    size = [len(x) for x in sets]
    return np.concatenate(sets), np.repeat(part.column("node").to_numpy(), size), np.concatenate([np.arange(n) for n in size])


def _similar(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The ``pairs`` (a, b) whose full sets are similar."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            links = []
            for x, y in zip(part.column("left"), part.column("right"), strict=True):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = np.concatenate([x, y])
                both.sort(kind="stable")  # merges two sorted runs
                shared = int((both[1:] == both[:-1]).sum())
                links.append(100 * shared >= SIMILAR * (len(both) - shared))
            yield part.select(["a", "b"]).filter(pa.array(links, pa.bool_()))

    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("right"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right").mapInArrow(compare, "a long, b long")


def _links_in(table: pa.Table) -> pa.Table:
    """Links of the asking sets with the other sets of one block, found by counting shared shingles."""
    asks = table["asks"].to_numpy(zero_copy_only=False)
    node, component = table["node"].to_numpy(), table["component"].to_numpy()
    sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in table["shingles"]]
    size = np.array([len(x) for x in sets])
    asking, held = np.flatnonzero(asks), np.flatnonzero(~asks)
    a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for i in range(0, len(asking), ASKING_AT_ONCE) if len(held) else ():
        own = asking[i : i + ASKING_AT_ONCE]
        names, column = np.unique(np.concatenate([sets[k] for k in own]), return_inverse=True)
        has = np.zeros((len(own), len(names)), np.float32)
        has[np.repeat(np.arange(len(own)), size[own]), column] = 1
        shared = np.empty((len(held), len(own)))
        for j, k in enumerate(held):
            at = np.minimum(np.searchsorted(names, sets[k]), len(names) - 1)
            shared[j] = has[:, at[names[at] == sets[k]]].sum(1)
        union = size[held][:, None] + size[own][None, :] - shared
        y, x = np.nonzero((100 * shared >= SIMILAR * union) & (component[held][:, None] != component[own][None, :]))
        a.append(node[own[x]])
        b.append(node[held[y]])
    found = np.stack([np.concatenate(a), np.concatenate(b)], 1)
    # One link for each set and component is enough to connect them.
    group = dict(zip(node.tolist(), component.tolist(), strict=True))
    keys = np.array([[x, group[y]] for x, y in found.tolist()], np.int64).reshape(-1, 2)
    found = found[np.unique(keys, axis=0, return_index=True)[1]]
    return pa.table({"a": found[:, 0], "b": found[:, 1]})


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, tag, n_shingles, component_id and kept.

    component_id is the smallest doc_id that links lead to, kept marks that
    document.  Texts without words are linked with nothing.  Rows without an id
    never name a component and are kept only where no document with an id is
    linked.  ``tag`` is the hash of the row's text.
    """
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"), F.xxhash64("text").alias("tag"), "text")
    rough = stage(sketches(rows), "sketches")
    # One node for all copies of a set, represented by its first document.
    first = F.min(F.struct("id", "tag", "n_shingles", "bands", "bits")).alias("first")
    nodes = rough.where("n_shingles > 0").groupBy("key0", "key1").agg(first)
    nodes = stage(nodes.select("key0", "key1", "first.*", F.monotonically_increasing_id().alias("node")), "nodes")

    def buckets(of: DataFrame) -> DataFrame:
        """(band, node, centre) of buckets with several nodes; the centre is the first."""
        members = of.select(F.explode("bands").alias("band"), "node")
        several = members.groupBy("band").agg(F.min("node").alias("centre"), F.max("node").alias("last"), F.count("*").alias("size")).where("centre < last")
        return members.join(several.drop("last"), "band")

    near = buckets(nodes).select("node").distinct()
    texts = nodes.join(near, "node").select("node", "id", "tag").join(rows, ["id", "tag"])
    sets = stage(_full_sets(texts), "sets")
    common = held_by_others(sets, _set_entries, buckets_for(sets, "shingles", BUCKET_BYTES), smaller=False, text="shingles")
    held = F.arrow_udf(lambda parts: pa.array([len(np.unique(places_of(x))) for x in parts], pa.int64()), "long")("places")
    common = common.select(F.col("owner").alias("node"), held.alias("held"))
    able = nodes.join(common, "node").where(F.col("held") * 100 >= F.col("n_shingles") * SIMILAR)
    able = stage(able.select("node", "n_shingles", "bands", "bits"), "able")
    members = stage(buckets(able), "members")

    facts = able.select("node", "n_shingles", "bits")
    alike = (F.col("x.n_shingles") * 100 >= F.col("y.n_shingles") * SIMILAR) & (F.col("y.n_shingles") * 100 >= F.col("x.n_shingles") * SIMILAR)
    alike &= sum(F.bit_count(F.col("x.bits")[k].bitwiseXOR(F.col("y.bits")[k])) for k in range(4)) <= MOST_BITS_APART
    spokes = members.where("node <> centre").select(F.col("centre").alias("a"), F.col("node").alias("b")).distinct()
    spokes = spokes.join(facts.alias("x"), F.col("a") == F.col("x.node")).join(facts.alias("y"), F.col("b") == F.col("y.node")).where(alike)
    links = stage(_similar(spokes.select("a", "b"), sets), "links")

    # What the centres do not connect is compared with the rest of its bucket.
    label = components(links)
    placed = members.join(label, "node", "left").withColumn("component", F.coalesce("component", "node"))
    centre = label.select(F.col("node").alias("centre"), F.col("component").alias("main"))
    placed = placed.join(centre, "centre", "left").withColumn("main", F.coalesce("main", "centre"))
    placed = stage(placed.join(facts, "node"), "placed")
    outside = placed.where("component <> main")
    apart = (F.col("x.band") == F.col("y.band")) & (F.col("x.component") != F.col("y.component")) & alike
    # Two outsiders meet once, an outsider and a member of the main component always.
    apart &= (F.col("y.component") == F.col("y.main")) | (F.col("x.node") < F.col("y.node"))
    small = F.col("size") <= SMALL_BUCKET
    rest = outside.where(small).alias("x").join(placed.where(small).alias("y"), apart).select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct()
    blocks = F.ceil(F.col("size") / BLOCK_SETS).cast("int")
    held = placed.where(~small).select("band", F.pmod(F.xxhash64("node"), blocks).cast("int").alias("block"), F.lit(False).alias("asks"), "node", "component")
    asking = outside.where(~small).select("band", F.explode(F.sequence(F.lit(0), blocks - 1)), F.lit(True), "node", "component")
    asked = asking.select("band").distinct()
    large = held.join(asked, "band", "left_semi").union(asking).join(sets.dropDuplicates(["node"]), "node")
    found = large.groupBy("band", "block").applyInArrow(_links_in, "a long, b long")
    label = components(links.union(_similar(rest, sets)).union(found))

    joined = nodes.select("key0", "key1", "id", "node").join(label, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = joined.groupBy("component").agg(F.min("id").alias("component_id"))
    joined = joined.join(smallest, "component").select("key0", "key1", "component_id")
    found = rough.select("id", "tag", "n_shingles", "key0", "key1").join(joined, ["key0", "key1"], "left")
    least = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id"))
    known = lambda c: F.when(c != NO_ID, c)
    return found.select(known(F.col("id")).alias("doc_id"), "tag", "n_shingles", known(least).alias("component_id"), (F.col("id") == least).alias("kept"))


def one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with exactly one document of each component, also where ids are missing or repeated."""
    rows = with_own_ids(docs, "_own")
    dropped = near_duplicates(rows.select(F.col("_own").alias("doc_id"), "text")).where("not kept").select(F.col("doc_id").alias("_own"))
    return rows.join(dropped, "_own", "left_anti").select(*docs.columns)
