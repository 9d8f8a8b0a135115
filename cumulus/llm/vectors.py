"""Vectors of an embedding table, packed into blocks that tasks compare as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Vectors of a block, about: a pair of blocks is one comparison task's work.
BLOCK_VECTORS = 4096


# Vectors with an id, without null or non-finite components, and not zero.
COMPARABLE = "vec_id is not null and forall(embedding, x -> x is not null and abs(x) < double('infinity')) and exists(embedding, x -> x <> 0)"


def comparable(embeddings: DataFrame) -> DataFrame:
    """vec_id and embedding (doubles) of the COMPARABLE vectors, whatever their length."""
    return embeddings.where(COMPARABLE).select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))


def usable(embeddings: DataFrame) -> DataFrame:
    """The comparable vectors of the most frequent length."""
    rows = comparable(embeddings)
    usual = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("embedding") == (usual["n"] if usual else 0))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of a list column as rows of a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks)
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def sample(vectors: DataFrame, most: int) -> np.ndarray:
    """At most ``most`` vectors, chosen by a hash of their id."""
    found = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(most).select("embedding").toArrow()
    return matrix(found["embedding"]) if found.num_rows else np.zeros((0, 1))


def read(scalar: pa.Scalar, kind: type, width: int | None = None) -> np.ndarray:
    """Array stored in a binary value."""
    out = np.frombuffer(scalar.as_buffer(), kind)
    return out if width is None else out.reshape(-1, width)


def pieces_of(count: Column) -> Column:
    """Blocks into which a cell of ``count`` vectors is split."""
    return F.ceil(count / BLOCK_VECTORS).cast("int")
