"""Find names that several owners hold, for more names than rows can carry.

Texts give billions of hashed names (word windows, shingles, symbols).  One row
per name would cost far more than the names, so every task packs its names into
a few binary rows, one per bucket of the hash range; Spark shuffles the buckets,
and one task per bucket sorts its names and answers to the owners.  Each batch
settles first what it can see itself and sends a name once for all its owners,
so a name that a third of all texts hold is no larger for its bucket than
the number of batches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumulus.llm.words import mix, steps
from cumulus.sources.tables import stage

# Bytes of text whose names make one bucket, about.
BYTES_PER_BUCKET = 8 * 1024 * 1024

Entries = tuple[np.ndarray, np.ndarray, np.ndarray]  # names, owners, places


# Numbers for rows without an id of their own go down from here, after all usual ids.
LAST_OWN = 2**63 - 2


def with_own_ids(docs: DataFrame, name: str) -> DataFrame:
    """``docs`` (doc_id, text, ...) with ``name``, a number that no two rows share.

    It is the doc_id where that is given and not taken; of rows that repeat an id, the
    first by text hash keeps it.  All others get numbers after the usual ids, which
    are stored with the table so that they stay the same each time it is read.
    """
    own = F.col("doc_id").cast("long")
    if docs.groupBy(own.alias("id")).count().where("id is null or count > 1").isEmpty():
        return docs.withColumn(name, own)
    rows = stage(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")
    first = rows.where(own.isNotNull()).groupBy(own.alias("id")).agg(F.min(F.struct(F.xxhash64("text"), "_row"))["_row"].alias("_first"))
    rows = rows.join(first.select("_first"), F.col("_row") == F.col("_first"), "left")
    return rows.withColumn(name, F.when(F.col("_first").isNotNull(), own).otherwise(LAST_OWN - F.col("_row"))).drop("_row", "_first")


def buckets_for(df: DataFrame, text: str = "text", each: int = BYTES_PER_BUCKET) -> int:
    """Buckets for the names of the column ``text``, one for each ``each`` bytes that it holds."""
    size = df.agg(F.sum(F.octet_length(text).cast("long"))).first()[0] or 0
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // each))


def _groups(names: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest owner of each entry's name."""
    if not len(names):
        return owners, owners
    order = np.argsort(names)
    ordered = names[order]
    start = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    size = np.diff(start, append=len(names))
    least, most = np.empty_like(owners), np.empty_like(owners)
    least[order] = np.repeat(np.minimum.reduceat(owners[order], start), size)
    most[order] = np.repeat(np.maximum.reduceat(owners[order], start), size)
    return least, most


def _pack(values: np.ndarray) -> bytes:
    """Differences compress far better than the values."""
    return np.diff(values, prepend=0).tobytes()


def _unpack(data: pa.Scalar) -> np.ndarray:
    return np.cumsum(np.frombuffer(data.as_buffer(), np.int64))


def held_by_others(df: DataFrame, entries: Callable[[pa.RecordBatch], Entries], buckets: int, smaller: bool, text: str = "text") -> DataFrame:
    """Per owner, the places whose name another owner holds too.

    ``entries`` turns rows of ``df`` into names (uint64), owners (int64) and places
    (int64, not negative).  With ``smaller`` only names held by a smaller owner
    count.  Returns owner and its packed places (``places_of``).
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in steps(batches, text):
            names, owners, places = entries(part)
            if not len(names):
                continue
            least, most = _groups(names, owners)
            known = owners > least if smaller else most > least
            asks = ~known
            if not smaller:  # the least owner still tells other batches that the name is here
                tells = known & (owners == least)
                order = np.flatnonzero(tells)
                order = order[np.unique(names[order], return_index=True)[1]]
                asks[order] = True
                places = np.where(known & asks, -1 - places, places)
            at = np.flatnonzero(asks)
            bucket = ((names[at] >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            at, bucket = at[order], bucket[order]
            start = np.flatnonzero(np.diff(bucket, prepend=-1))
            split = np.split(at, start[1:])[: len(start)]
            rows = [(b, names[own].tobytes(), _pack(owners[own]), _pack(places[own])) for b, own in zip(bucket[start].tolist(), split, strict=True)]
            done = np.flatnonzero(known)
            if len(done):
                told = np.where(places[done] < 0, -1 - places[done], places[done])
                rows.append((int(names[0] % np.uint64(buckets)), b"", _pack(owners[done]), _pack(told)))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int64(), pa.binary(), pa.binary(), pa.binary()), strict=True)], ["bucket", "names", "owners", "places"])

    def answer(table: pa.Table) -> pa.Table:
        names = np.concatenate([np.frombuffer(x.as_buffer(), np.uint64) for x in table["names"]])
        asked = [len(x.as_buffer()) > 0 for x in table["names"]]
        owners, places = ([_unpack(x) for x in table[c]] for c in ("owners", "places"))
        settled = [np.concatenate([np.zeros(0, np.int64), *(v for v, a in zip(x, asked, strict=True) if not a)]) for x in (owners, places)]
        owner, place = (np.concatenate([np.zeros(0, np.int64), *(v for v, a in zip(x, asked, strict=True) if a)]) for x in (owners, places))
        del owners, places
        least, most = _groups(names, owner)
        hit = (owner > least if smaller else most > least) & (place >= 0)
        owner, place = np.concatenate([settled[0], owner[hit]]), np.concatenate([settled[1], place[hit]])
        group = (mix(owner.view(np.uint64)) % np.uint64(buckets)).astype(np.int64)
        order = np.lexsort((place, owner, group))
        group, owner, place = group[order], owner[order], place[order]
        start = np.flatnonzero(np.diff(group, prepend=-1))
        parts = [[_pack(own) for own in np.split(x, start[1:])][: len(start)] for x in (owner, place)]
        return pa.table({"group": pa.array(group[start], pa.int64()), "owners": pa.array(parts[0], pa.binary()), "places": pa.array(parts[1], pa.binary())})

    def collate(table: pa.Table) -> pa.Table:
        owner, place = (np.concatenate([np.zeros(0, np.int64), *(_unpack(x) for x in table[c])]) for c in ("owners", "places"))
        order = np.lexsort((place, owner))
        owner, place = owner[order], place[order]
        start = np.flatnonzero(np.append(True, owner[1:] != owner[:-1])[: len(owner)])
        parts = [_pack(own) for own in np.split(place, start[1:])][: len(start)]
        return pa.table({"owner": pa.array(owner[start], pa.int64()), "places": pa.array(parts, pa.binary())})

    sent = df.mapInArrow(send, "bucket long, names binary, owners binary, places binary")
    # Replies travel packed as well, by groups of owners.
    found = sent.groupBy("bucket").applyInArrow(answer, "group long, owners binary, places binary")
    return found.groupBy("group").applyInArrow(collate, "owner long, places binary")


def places_of(packed: pa.Scalar) -> np.ndarray:
    """Unpack one owner's places, in ascending order."""
    return _unpack(packed) if packed.is_valid else np.zeros(0, np.int64)
