"""Remove word passages that an earlier document already holds.

A passage repeats if a window of ``WINDOW`` words does.  Comparing every window
with every other would move a hash per word, so documents are recompressed first:
round by round, runs of one symbol and then pairs of neighbouring symbols get a
new name, which depends on their content alone.  Equal passages therefore hold
equal symbols, except near their ends, where the surroundings take part.  Each
symbol knows the span of words that decided it.  If a window contains the whole
deciding span of a symbol that no other document holds, the window cannot
repeat.  The windows that are left, few in a mostly original corpus, are
verified exactly, each by the name of its full word sequence.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumulus.llm.shared import Entries, buckets_for, held_by_others, places_of, with_own_ids
from cumulus.llm.words import Words, mix, rolling, steps, whole_runs, words_of

WINDOW = 13
ROUNDS = 6
# Words that a symbol must span to be looked up; shorter ones occur everywhere.
LEAST_WORDS = 3
# Documents without an id come after all others.
NO_ID = np.iinfo(np.int64).max


@dataclass
class Symbols:
    """Named word spans: where each starts, and the first and last word that decided it."""

    name: np.ndarray
    first: np.ndarray
    decided_from: np.ndarray
    decided_to: np.ndarray


def recompress(w: Words, window: int = WINDOW, rounds: int = ROUNDS) -> Symbols:
    """Symbols of the texts that some window of ``window`` words can contain, sorted by place."""
    at = np.arange(len(w.name), dtype=np.int32)  # a step has far fewer words
    name, row, lo, hi, left, right = w.name, w.row.astype(np.int32), at, at, at, at
    found = []

    def merge(start: np.ndarray, seen_before: np.ndarray, seen_after: np.ndarray) -> np.ndarray:
        """Join symbols into groups beginning at ``start``; the flags say which groups looked at a neighbour."""
        nonlocal row, lo, hi, left, right
        end = np.append(start[1:], len(row)) - 1
        before, after = np.maximum(start - 1, 0), np.minimum(end + 1, len(row) - 1)
        # Where the text ends instead, no window shows what decided it.
        first, last = (before == start) | (row[before] != row[start]), (after == end) | (row[after] != row[end])
        from_ = np.where(seen_before, np.where(first, left[start] - window, left[before]), left[start])
        to = np.where(seen_after, np.where(last, right[end] + window, right[after]), right[end])
        row, lo, hi, left, right = row[start], lo[start], hi[end], from_, to
        return end

    for k in range(rounds):
        if len(name) < 2:
            break
        if k == 0:  # runs: both neighbours had to differ
            start = np.flatnonzero(np.append(True, (name[1:] != name[:-1]) | (row[1:] != row[:-1])))
            always = np.ones(len(start), bool)
            size = (merge(start, always, always) - start + 1).astype(np.uint64)
            name = np.where(size > 1, mix(name[start] + size), name[start])
        # pairs: symbols of one half of all names join those of the other half
        opens = (mix(name + np.uint64(k + 1)) & np.uint64(1)).astype(bool)
        joins = opens[:-1] & ~opens[1:] & (row[1:] == row[:-1])
        start = np.flatnonzero(np.append(True, ~joins))
        pair = np.append(joins, False)[start]
        end = merge(start, ~pair & ~opens[start], ~pair & opens[start])
        name = np.where(pair, mix(name[start] * np.uint64(0x9E3779B97F4A7C15) + name[end]), name[start])
        kept = pair & (hi - lo + 1 >= LEAST_WORDS) & (right - left < window)
        found.append((name[kept], lo[kept], left[kept], right[kept]))
    if not found:
        return Symbols(*(np.zeros(0, t) for t in (np.uint64, np.int64, np.int64, np.int64)))
    columns = [np.concatenate(c) for c in zip(*found, strict=True)]
    order = np.argsort(columns[1], kind="stable")
    return Symbols(*(c[order] for c in columns))


def _tagged(part: pa.RecordBatch, row: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Owner (document id) and place of entries; the place also tells apart texts that share an id."""
    owner = part.column("owner").to_numpy()
    return owner[row], (part.column("tag").to_numpy()[row] << 32) | place


def _symbol_entries(part: pa.RecordBatch) -> Entries:
    w = words_of(part.column("text"))
    s = recompress(w)
    row = w.row[s.first]
    before = np.searchsorted(s.first, w.first)  # symbols of earlier texts
    return s.name, *_tagged(part, row, np.arange(len(row)) - before[row])


def _own_places(part: pa.RecordBatch, first: np.ndarray, column: str) -> np.ndarray:
    """Marked places of all texts, counted over the batch; ``first`` is where each text's begin."""
    marks = part.column(column)
    out = [np.zeros(0, np.int64)]
    tags = part.column("tag").to_numpy()
    for i in np.flatnonzero(marks.is_valid().to_numpy(zero_copy_only=False)):
        places = places_of(marks[int(i)])
        out.append((places[places >> 32 == tags[i]] & 0xFFFFFFFF) + first[i])
    return np.concatenate(out)


def _window_entries(part: pa.RecordBatch) -> Entries:
    w = words_of(part.column("text"))
    s = recompress(w)
    alone = np.ones(len(s.name), bool)
    alone[_own_places(part, np.searchsorted(s.first, w.first), "places")] = False
    # Windows from decided_to - WINDOW + 1 to decided_from contain the deciding span.
    edges = np.zeros(len(w.name) + 1, np.int64)
    edges += np.bincount(np.maximum(s.decided_to[alone] - WINDOW + 1, 0), minlength=len(edges))
    edges -= np.bincount(s.decided_from[alone] + 1, minlength=len(edges))
    at = whole_runs(w, WINDOW)
    at = at[np.cumsum(edges)[at] == 0]
    return rolling(w.name, WINDOW)[at], *_tagged(part, w.row[at], at - w.first[w.row[at]])


def remove_repeats(docs: DataFrame, separator: str | None = None, owner: str = "doc_id") -> DataFrame:
    """Cut every word of a 13-word window that also starts in a document with a smaller id.

    Returns, for each row of ``docs`` (doc_id, text, ...), doc (a struct of its
    columns but the text), n_words, n_removed and kept_text.  Windows are judged on the texts as given, and the first document to hold a passage
    keeps it.  With ``separator`` the kept words are joined by it; without, the
    text between kept words stays as it was, and a text that loses nothing is
    unchanged.  A null text has no words and stays null.  Rows with a null id
    yield to all others; repeated rows keep their passages together.  ``owner`` names
    another column to take as the id.
    """
    rows = docs.select(
        F.struct(*[c for c in docs.columns if c != "text"]).alias("doc"),
        F.coalesce(F.col(owner).cast("long"), F.lit(int(NO_ID))).alias("owner"),
        F.shiftrightunsigned(F.xxhash64("text"), 33).alias("tag"),
        "text",
    )
    buckets = buckets_for(docs)
    symbols = held_by_others(rows.select("owner", "tag", "text"), _symbol_entries, buckets, smaller=False)
    # Both joins take the same rows whole, so that Spark shuffles the texts once.
    windows = held_by_others(rows.join(symbols, "owner", "left"), _window_entries, buckets, smaller=True)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in steps(batches):
            w = words_of(part.column("text"))
            edges = np.zeros(len(w.name) + WINDOW + 1, np.int64)
            at = _own_places(part, w.first, "places")
            np.add.at(edges, at, 1)
            np.add.at(edges, at + WINDOW, -1)
            kept = np.cumsum(edges)[: len(w.name)] == 0
            removed = w.counts - np.diff(np.concatenate([[0], np.cumsum(kept)])[w.first])
            texts = []
            for i, text in enumerate(part.column("text")):
                a, b = w.first[i], w.first[i + 1]
                own = np.flatnonzero(kept[a:b]) + a
                if separator is not None:
                    data = w.data.data
                    texts.append(separator.encode().join([data[s:e] for s, e in zip(w.start[own].tolist(), w.end[own].tolist(), strict=True)]) if text.is_valid else None)
                elif not removed[i]:
                    texts.append(text.as_buffer().to_pybytes() if text.is_valid else None)
                else:  # each kept word with the white space after it
                    after = np.append(w.start[a + 1 : b], w.end[b - 1])
                    texts.append(b"".join([w.data.data[s:e] for s, e in zip(w.start[own].tolist(), after[own - a].tolist(), strict=True)]))
            out = [part.column("doc"), pa.array(w.counts), pa.array(removed), pa.array(texts, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays(out, ["doc", "n_words", "n_removed", "kept_text"])

    schema = f"doc {rows.schema['doc'].dataType.simpleString()}, n_words long, n_removed long, kept_text string"
    return rows.join(windows, "owner", "left").mapInArrow(cut, schema)


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut from ``text`` and n_chars, if there is one, brought up to date.

    Rows left without a word by the cut are dropped; all others are kept.  Rows with a
    missing or repeated id count as documents of their own.
    """
    found = remove_repeats(with_own_ids(docs, "_own"), owner="_own").where("n_removed = 0 or n_removed < n_words")
    columns = {c: F.col("doc")[c] for c in docs.columns if c != "text"} | {"text": F.col("kept_text")}
    if "n_chars" in columns:
        chars = F.length("kept_text").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = F.when(F.col("n_removed") > 0, chars).otherwise(columns["n_chars"])
    return found.select(*[columns[c].alias(c) for c in docs.columns])
