"""Words of Arrow text columns as numpy arrays.

A word is a run of characters other than the space and the control characters
tab to carriage return.  Those separators are single bytes in UTF-8, so words
are found and named on the column's byte buffer without making a Python string
per row or per word.  A word's name is a 64-bit hash, equal on every executor.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text bytes that one step of a task works on; bounds its memory.  A single
# longer text is a step of its own.
STEP_BYTES = 2 * 1024 * 1024
_HASH_BYTES = 256 * 1024

_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True
_ASCII_LETTER = np.zeros(256, bool)
_ASCII_LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

_BASE = 0x9E3779B97F4A7C15
_TABLE = np.random.default_rng(20250301).integers(1, 2**63, 256, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, np.uint64(base), np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP = _powers(_BASE, _HASH_BYTES + 1)
_DOWN = _powers(pow(_BASE, -1, 2**64), _HASH_BYTES + 1)


@dataclass
class Words:
    """The words of some texts: byte range, row and name of each, in order."""

    data: np.ndarray  # bytes of all texts
    start: np.ndarray
    end: np.ndarray
    row: np.ndarray  # index of the text a word belongs to
    first: np.ndarray  # per text and one more: index of its first word
    name: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def _buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets (rows + 1) and bytes of a text column; null reads as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if len(texts) == 0:
        return np.zeros(1, np.int64), np.zeros(0, np.uint8)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None else np.zeros(0, np.uint8)
    return at - at[0], raw


def _names(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of each byte range, from running sums of position-weighted bytes."""
    out = np.empty(len(start), np.uint64)
    i = 0
    while i < len(start):
        lo = start[i]
        j = int(np.searchsorted(end, lo + _HASH_BYTES, "right"))
        if j <= i:  # one word longer than the block: fold it piece by piece
            total = np.zeros(1, np.uint64)
            for k in range(int(lo), int(end[i]), _HASH_BYTES):
                piece = _TABLE[data[k : min(k + _HASH_BYTES, end[i])]]
                total = mix(total + np.sum(piece * _UP[: len(piece)], dtype=np.uint64, keepdims=True))
            out[i] = total[0]
            i += 1
            continue
        sums = np.zeros(int(end[j - 1] - lo) + 1, np.uint64)
        np.cumsum(_TABLE[data[lo : end[j - 1]]] * _UP[: len(sums) - 1], out=sums[1:])
        s = start[i:j] - lo
        out[i:j] = (sums[end[i:j] - lo] - sums[s]) * _DOWN[s]
        i = j
    return mix(out ^ (end - start).astype(np.uint64))


def words_of(texts: pa.Array, lower: bool = False, apart: np.ndarray | None = None) -> Words:
    """All words of a text column; ``lower`` names them as if A-Z were a-z.

    ``apart`` (a flag per byte value) also cuts words between a flagged
    character and an ASCII letter.
    """
    at, data = _buffer(texts)
    rows = len(at) - 1
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~_SEPARATOR[data]
    edge = np.zeros(len(data) + 1, bool)  # a text starts or ends before this byte
    edge[at] = True
    if apart is not None:
        mark, letter = apart[data], _ASCII_LETTER[data]
        edge[1:-1] |= (mark[1:] & letter[:-1]) | (letter[1:] & mark[:-1])
    start = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    end = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    first = np.searchsorted(start, at)
    return Words(data, start, end, np.repeat(np.arange(rows), np.diff(first)), first, _names(LOWER[data] if lower else data, start, end))


def release_memory() -> None:
    """Give freed memory back to the system, since a worker process lives on between tasks."""
    pa.default_memory_pool().release_unused()
    # Linux keeps small freed arrays with the process until told otherwise.
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def steps(batches: Iterator[pa.RecordBatch], text: str = "text", size: int = STEP_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices of at most ``size`` bytes of text, one row at least."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        i = 0
        while i < batch.num_rows:
            before = ends[i - 1] if i else 0
            j = max(i + 1, int(np.searchsorted(ends, before + size, "right")))
            yield batch.slice(i, j - i)
            i = j
    release_memory()


def rolling(names: np.ndarray, n: int) -> np.ndarray:
    """Name of every run of ``n`` consecutive entries (len - n + 1 of them)."""
    size = max(0, len(names) - n + 1)
    out = np.zeros(size, np.uint64)
    for k in range(n):
        out *= np.uint64(0xD6E8FEB86659FD93)
        out += names[k : k + size]
    return mix(out)


def whole_runs(words: Words, n: int) -> np.ndarray:
    """Indices of the words at which a run of ``n`` words of one text starts."""
    size = max(0, len(words.row) - n + 1)
    return np.flatnonzero(words.row[:size] == words.row[n - 1 : n - 1 + size])


def text_steps(texts: pa.Array) -> Iterator[pa.Array]:
    """``steps`` for a single text column."""
    for part in steps(iter([pa.RecordBatch.from_arrays([texts], ["text"])])):
        yield part.column("text")


def joined(column: pa.ChunkedArray) -> pa.Array:
    """A collected text column as one array, whatever its size."""
    return pa.concat_arrays([pa.array([], pa.large_string()), *(c.cast(pa.large_string()) for c in column.chunks)])
