"""Pack tokenised documents into fixed-length sequences.

Which lengths share a sequence is decided on the histogram of piece lengths
alone, by the configuration linear program: choose how often to use each
combination of lengths that fits a sequence, covering every piece with as few
sequences as possible.  The program is solved by multiplicative weights, whose
pricing step is a knapsack solved by dynamic programming; the solution is
rounded down, and what is left is packed by best fit.  The histogram has at
most one entry per possible length, so this part is small at any input size.
Spark then numbers the pieces of each length and looks up their places.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumulus.llm.running import running_total
from cumulus.llm.words import steps, words_of
from cumulus.sources.tables import stage

SEQUENCE_TOKENS = 2048
END_OF_TEXT = 0
ROUNDS = 400
# Shares of the program's solution that rounding tries, the whole first.  Where most
# lengths occur once or twice, less of it can leave more freedom to the best fit.
ROUNDED = (1.0, 0.5, 0.0)
# A smaller share has to save more than one in so many sequences.
WORTH_LESS = 1000
# Distinct words whose ids a Python worker remembers between batches.
REMEMBERED = 1_000_000
# Words that the tokenizer encodes at a time; what it returns takes far more memory than their ids.
ENCODED = 4096

# Punctuation at which the tokenizer always ends a word, so that the parts can be
# encoded on their own.  Apostrophes (contractions) and the characters of
# special tokens are left out.
_APART = np.zeros(256, bool)
_APART[[ord(c) for c in "!\"#$%&()*+,-./:;=?@[\\]^_`{}~"]] = True


class WordEncoder:
    """Token ids of texts, encoding every distinct word once.

    For tokenizers that drop white space and never join words across it.
    """

    mark: tuple[int, str] | None = None  # id and text of a special token that may stand between words

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        plain = lambda t: t.special and not (t.single_word or t.lstrip or t.rstrip or t.normalized)
        marks = [(i, t.content) for i, t in self.tokenizer.get_added_tokens_decoder().items() if plain(t)]
        self.mark = max(marks, default=None)
        self._forget()

    def _forget(self) -> None:
        self.names = np.zeros(0, np.uint64)
        self.place = np.zeros(0, np.int64)  # of each name among the entries below
        self.sizes = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def ids_of(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """How many ids each word has, and all ids end to end.

        The words are encoded as one text with a special token between them, at which
        the tokenizer starts afresh; that takes half the time of as many texts.
        """
        if self.mark is not None:
            mark, between = self.mark
            ids = np.array(self.tokenizer.encode_batch_fast([between.join(words)], add_special_tokens=False)[0].ids, np.uint32)
            at = np.flatnonzero(ids == mark)
            if len(at) == len(words) - 1:
                return np.diff(at, prepend=-1, append=len(ids)) - 1, ids[ids != mark]
        # There is no such token, or a word holds it itself.
        found = [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        return np.fromiter(map(len, found), np.int64, len(found)), np.concatenate(found)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and where each text's ids start (rows + 1)."""
        w = words_of(texts, apart=_APART)
        names, first, inverse = np.unique(w.name, return_index=True, return_inverse=True)
        if len(self.names) > REMEMBERED:
            self._forget()
        at = np.minimum(np.searchsorted(self.names, names), max(0, len(self.names) - 1))
        new = self.names[at] != names if len(self.names) else np.ones(len(names), bool)
        if new.any():
            sizes, known, data = [self.sizes], [self.ids], w.data.tobytes()
            for at in range(0, int(new.sum()), ENCODED):
                own = first[new][at : at + ENCODED]
                size, ids = self.ids_of([data[a:b].decode() for a, b in zip(w.start[own].tolist(), w.end[own].tolist(), strict=True)])
                sizes.append(size)
                known.append(ids)
            place = np.arange(len(self.sizes), len(self.sizes) + int(new.sum()))
            self.sizes, self.ids = np.concatenate(sizes), np.concatenate(known)
            merged = np.concatenate([self.names, names[new]])
            order = np.argsort(merged, kind="stable")
            self.names, self.place = merged[order], np.concatenate([self.place, place])[order]
            at = np.searchsorted(self.names, names)
        starts = np.cumsum(self.sizes) - self.sizes
        entry = self.place[at][inverse] if len(names) else np.zeros(0, np.int64)
        size = self.sizes[entry]
        ends = np.cumsum(size)
        ids = self.ids[np.repeat(starts[entry] - (ends - size), size) + np.arange(size.sum())]
        return ids, np.concatenate([[0], ends])[w.first]


_ENCODERS: dict[str, WordEncoder] = {}


def pieces(docs: DataFrame, tokenizer: str, length: int = SEQUENCE_TOKENS, keep_ids: bool = False) -> DataFrame:
    """Tokenise ``docs`` (doc_id, text) and cut what is longer than a sequence.

    A document is the ids of its text followed by END_OF_TEXT; null and empty
    texts are that one id.  One row per piece: doc_id, piece (from 0), start (ids
    before it), length, ids_crc32 and, with ``keep_ids``, the ids themselves.
    ``tokenizer`` is the path of the vocabulary file, readable on every executor.
    """
    fields = [("doc_id", docs.schema["doc_id"].dataType.simpleString()), ("piece", "int"), ("start", "long"), ("length", "long"), ("ids_crc32", "long")]
    if keep_ids:
        fields.append(("ids", "array<int>"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        if tokenizer not in _ENCODERS:
            _ENCODERS[tokenizer] = WordEncoder(tokenizer)
        for part in steps(batches):
            ids, first = _ENCODERS[tokenizer].encode(part.column("text"))
            ids = np.insert(ids, first[1:], END_OF_TEXT).astype("<u4")
            first = first + np.arange(len(first))
            sizes = np.diff(first)
            count = -(-sizes // length)
            row = np.repeat(np.arange(len(sizes)), count)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
            start = piece * length
            size = np.minimum(length, sizes[row] - start)
            lo = first[row] + start
            crc = [zlib.crc32(ids[a : a + n]) for a, n in zip(lo.tolist(), size.tolist(), strict=True)]
            out = [part.column("doc_id").take(pa.array(row)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(size), pa.array(crc, pa.int64())]
            if keep_ids:
                out.append(pa.ListArray.from_arrays(pa.array(np.append(lo, len(ids)).astype(np.int32)), pa.array(ids.astype(np.int32))))
            yield pa.RecordBatch.from_arrays(out, [name for name, _ in fields])

    return docs.select("doc_id", "text").mapInArrow(cut, ", ".join(f"{n} {t}" for n, t in fields))


@dataclass
class Patterns:
    """Combinations of piece lengths, and how many sequences use each."""

    counts: list[np.ndarray]  # pieces by index into the lengths
    uses: list[int]


def best_pattern(lengths: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """The most valuable combination of lengths that fits (knapsack, any number of each)."""
    best = np.zeros(capacity + 1)
    choice = np.full(capacity + 1, -1)
    upto = np.searchsorted(lengths, np.arange(capacity + 1), "right")
    for room in range(int(lengths[0]), capacity + 1):
        value = best[room - lengths[: upto[room]]] + prices[: upto[room]]
        k = int(value.argmax())
        best[room], choice[room] = value[k], k
    counts = np.zeros(len(lengths), np.int64)
    room = capacity
    while room > 0 and choice[room] >= 0:
        counts[choice[room]] += 1
        room -= int(lengths[choice[room]])
    return counts


def solve(lengths: np.ndarray, demand: np.ndarray, capacity: int = SEQUENCE_TOKENS, rounds: int = ROUNDS) -> Patterns:
    """Patterns that pack ``demand`` pieces of each of the ascending ``lengths``, exactly.

    Multiplicative weights raise the price of lengths that the patterns chosen so
    far cover least.  Shares of the averaged solution are rounded down and the rest
    packed by best fit.  The largest share is kept that needs hardly more sequences
    than the best one.
    """
    if not len(lengths):
        return Patterns([], [])
    bound = max(1.0, float(lengths @ demand) / capacity)
    covered = np.zeros(len(lengths))
    chosen: dict[bytes, int] = {}
    for _ in range(rounds):
        # Prices near length / capacity make full patterns best; the weights tilt them.
        behind = covered / demand - covered @ lengths / (demand @ lengths)
        prices = lengths / capacity * np.exp(-0.5 * np.clip(behind, -1, 1) * rounds / (1 + rounds / 20))
        pattern = best_pattern(lengths, prices, capacity)
        chosen[pattern.tobytes()] = chosen.get(pattern.tobytes(), 0) + 1
        covered += pattern * bound / rounds
    ranked = sorted(chosen.items(), key=lambda kv: (-kv[1], kv[0]))
    tried = []
    for share in ROUNDED:
        left, found = demand.astype(np.int64).copy(), Patterns([], [])
        for key, n in ranked:
            pattern = np.frombuffer(key, np.int64)
            used = pattern > 0
            uses = min(int(share * n * bound / rounds), int((left[used] // pattern[used]).min()))
            if uses > 0 and pattern @ lengths > 0.98 * capacity:
                left -= uses * pattern
                found.counts.append(pattern)
                found.uses.append(uses)
        _best_fit(lengths, left, capacity, found)
        tried.append(found)
    least = min(sum(found.uses) for found in tried)
    return next(found for found in tried if sum(found.uses) <= least + max(1, least // WORTH_LESS))


def _best_fit(lengths: np.ndarray, left: np.ndarray, capacity: int, out: Patterns) -> None:
    """Pack the remaining pieces longest first, each where least room stays; like sequences are kept as one."""
    groups: dict[int, list[tuple[dict[int, int], int]]] = {}  # room -> [(pattern, sequences)]
    for k in range(len(lengths) - 1, -1, -1):
        size, n = int(lengths[k]), int(left[k])
        for room in sorted(r for r in groups if r >= size):
            if not n:
                break
            fit, kept = room // size, []
            for pattern, uses in groups.pop(room):
                full = min(uses, n // fit)
                n -= full * fit
                rest = uses - full
                if full:
                    groups.setdefault(room - fit * size, []).append((pattern | {k: fit}, full))
                if rest and n:
                    groups.setdefault(room - n * size, []).append((pattern | {k: n}, 1))
                    n, rest = 0, rest - 1
                if rest:
                    kept.append((pattern, rest))
            if kept:
                groups.setdefault(room, []).extend(kept)
        fit = capacity // size
        if n // fit:
            groups.setdefault(capacity - fit * size, []).append(({k: fit}, n // fit))
        if n % fit:
            groups.setdefault(capacity - n % fit * size, []).append(({k: n % fit}, 1))
    for group in groups.values():
        for pattern, uses in group:
            counts = np.zeros(len(lengths), np.int64)
            counts[list(pattern)] = list(pattern.values())
            out.counts.append(counts)
            out.uses.append(uses)


def _places(lengths: np.ndarray, found: Patterns) -> dict[int, np.ndarray]:
    """Per length, the runs of places for its pieces: rows of (first piece, per sequence, first sequence, offset)."""
    rows: dict[int, list[tuple[int, int, int, int]]] = {}
    before = np.zeros(len(lengths), np.int64)
    sequence = 0
    for counts, uses in zip(found.counts, found.uses, strict=True):
        offset = 0
        for k in np.flatnonzero(counts)[::-1]:
            rows.setdefault(int(lengths[k]), []).append((int(before[k]), int(counts[k]), sequence, offset))
            before[k] += counts[k] * uses
            offset += int(counts[k] * lengths[k])
        sequence += uses
    return {size: np.array(r, np.int64) for size, r in rows.items()}


def pack(parts: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add sequence_id and offset to stored ``parts`` (doc_id, piece, length up to ``capacity``, ids_crc32, ...).

    Sequences are filled without gaps from offset 0.  Every row gets a place,
    repeated rows too.
    """
    histogram = parts.groupBy("length").count().toPandas().sort_values("length")
    lengths, demand = histogram["length"].to_numpy(np.int64), histogram["count"].to_numpy(np.int64)
    places = parts.sparkSession.sparkContext.broadcast(_places(lengths, solve(lengths, demand, capacity)))
    numbered = running_total(parts, "length", ["doc_id", "piece", "ids_crc32"], F.lit(1), int(demand.sum()), "number")

    def placed(length: pa.Array, number: pa.Array) -> pa.Array:
        sizes, numbers = length.to_numpy(), number.to_numpy()
        sequence, offset = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
        order = np.argsort(sizes, kind="stable")
        for own in np.split(order, np.flatnonzero(np.diff(sizes[order])) + 1):
            if not len(own):
                continue
            runs, n, size = places.value[int(sizes[own[0]])], numbers[own], int(sizes[own[0]])
            run = runs[np.searchsorted(runs[:, 0], n, "right") - 1]
            sequence[own] = run[:, 2] + (n - run[:, 0]) // run[:, 1]
            offset[own] = run[:, 3] + (n - run[:, 0]) % run[:, 1] * size
        return pa.StructArray.from_arrays([pa.array(sequence), pa.array(offset)], ["sequence_id", "offset"])

    place = F.arrow_udf(placed, "sequence_id long, offset long")(F.col("length"), F.col("number"))
    return numbered.withColumn("_place", place).select(*parts.columns, "_place.sequence_id", "_place.offset")


def pack_documents(docs: DataFrame, tokenizer: str, keep_ids: bool = False) -> DataFrame:
    """Tokenise, cut and pack ``docs``; one row per piece with its place."""
    return pack(stage(pieces(docs, tokenizer, keep_ids=keep_ids), "pieces"))
