"""Group the spelling variants of words: each word points to a far more frequent one that is one letter away.

One edit changes the counts of a word's letters by little: a replaced letter takes one
away and adds another, an inserted one only adds.  So words near each other lie
close together in the space of letter counts.  A k-d tree cuts that space
into boxes; a word visits only the boxes that one edit can reach, first to
find the tasks that hold its neighbours, then within each task.  What is left is
compared letter by letter.  Words of one length and those of the next are searched together.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumulus.llm.words import steps
from cumulus.sources.tables import stage

# Code points that words are made of; all fit one byte in Latin-1.
LETTERS = "A-Za-zÀ-ÿ"
SHORTEST, LEAST_USES = 7, 2
# A word's form is at least so many times as frequent.
FACTOR = 10
# Distinct words that a task counts before it hands them on.
COUNTED = 200_000
# Words of which the tree over all tasks is grown, and words that one task holds, about.
SAMPLE, TASK_WORDS = 50_000, 50_000
LEAF = 64
# Pairs of words whose letters are compared at a time.
PAIRS = 1 << 18

_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
# The bit of each letter: a-z have their own, the others share six.
_BIT = np.uint64(1) << np.array([(c - 97 if 97 <= c <= 122 else 26 + c % 6) for c in range(256)], np.uint64)


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """word and n, its uses in the texts of ``docs``, for long enough words used often enough.

    Words are whole runs of letters with A-Z in lower case; null and empty texts have none.
    """
    run = re.compile(f"[{LETTERS}]{{{SHORTEST},}}")

    def table(counts: Counter) -> pa.RecordBatch:
        words = [word.translate(_LOWER) for word in counts]
        return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for part in steps(batches, "text"):
            for value in part.column("text"):
                counts.update(run.findall(value.as_py() or ""))
                if len(counts) > COUNTED:
                    yield table(counts)
                    counts.clear()
        yield table(counts)

    found = docs.select(F.col(text).alias("text")).mapInArrow(count, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_USES)


def letters_of(words: list[str]) -> np.ndarray:
    """Letters of words of one length, a row for each."""
    return np.frombuffer("".join(words).encode("latin-1"), np.uint8).reshape(len(words), -1)


def counts_of(letters: np.ndarray) -> np.ndarray:
    """Letter counts up to two, in unary: one bit for a letter that occurs, another if it does so again.

    Unlike bits are then the distance between two such vectors.
    """
    once = twice = np.zeros(len(letters), np.uint64)
    for column in letters.T:
        twice = twice | once & _BIT[column]
        once = once | _BIT[column]
    return once | twice << np.uint64(32)


@dataclass
class Node:
    """A box of the tree.  Inner nodes cut it at one letter count, that is at one bit; leaves hold rows."""

    bit: np.uint64 = np.uint64(0)
    without: Node | None = None
    having: Node | None = None
    rows: np.ndarray | None = None
    number: int = 0


def grow(counts: np.ndarray, most: int) -> Node:
    """The root of a k-d tree whose leaves hold at most ``most`` rows, unless these are alike."""
    root, number = Node(), 0
    open_ = [(root, np.arange(len(counts)))]
    while open_:
        node, rows = open_.pop()
        node.number, node.rows = number, rows
        number += 1
        if len(rows) > most:
            some = counts[rows[:: -(-len(rows) // 4096)]]
            held = np.unpackbits(some.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0)
            bit = np.uint64(1) << np.uint64(np.abs(2 * held.astype(int) - len(some)).argmin())
            has = counts[rows] & bit != 0
            if has.any() and not has.all():
                node.bit, node.rows, node.without, node.having = bit, None, Node(), Node()
                open_ += [(node.without, rows[~has]), (node.having, rows[has])]
    return root


def visit(root: Node, counts: np.ndarray, gained: int, lost: int) -> Iterator[tuple[Node, np.ndarray]]:
    """Leaves that words reach by gaining and losing at most so many letters, each with the words that reach it."""
    open_ = [(root, np.arange(len(counts)), np.zeros(len(counts), np.int8), np.zeros(len(counts), np.int8))]
    while open_:
        node, rows, added, taken = open_.pop()
        if not len(rows):
            continue
        if node.rows is not None:
            yield node, rows
            continue
        has = counts[rows] & node.bit != 0
        for child, more, less in ((node.having, added + ~has, taken), (node.without, added, taken + has)):
            fits = (more <= gained) & (less <= lost)
            open_.append((child, rows[fits], more[fits], less[fits]))


def one_edit_apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether each row of letters ``a`` becomes that of ``b`` by one replaced or one inserted letter."""
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(1) == 1
    before = np.logical_and.accumulate(a == b[:, :-1], axis=1).sum(1)
    after = np.logical_and.accumulate((a == b[:, 1:])[:, ::-1], axis=1).sum(1)
    return before + after >= a.shape[1]


def near_pairs(words: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of ``words`` and ``others`` (letters, as long or one longer) that are one edit apart."""
    lost = 1 if words.shape[1] == others.shape[1] else 0
    left, right = counts_of(words), counts_of(others)
    found = [np.zeros((2, 0), np.int64)]
    for leaf, rows in visit(grow(right, LEAF), left, 1, lost):
        for start in range(0, len(rows), max(1, PAIRS // len(leaf.rows))):
            some = rows[start : start + max(1, PAIRS // len(leaf.rows))]
            i, j = np.nonzero(np.bitwise_count(left[some][:, None] ^ right[leaf.rows]) <= 1 + lost)
            i, j = some[i], leaf.rows[j]
            found.append(np.stack([i, j])[:, one_edit_apart(words[i], others[j])])
    return tuple(np.concatenate(found, axis=1))


def near_words(vocabulary: DataFrame) -> DataFrame:
    """word, n_near (words one edit away) and best (their greatest n and the first word that has it), if there are any.

    ``vocabulary`` (word, n) holds each word once and should be stored.
    """
    size = vocabulary.count()
    sample = vocabulary.orderBy(F.xxhash64("word"), "word").limit(SAMPLE).select("word").toArrow()["word"].to_pylist()
    share = max(1, TASK_WORDS * len(sample) // max(1, size))
    trees = {}
    for length in set(map(len, sample)):
        trees[length] = grow(counts_of(letters_of([w for w in sample if len(w) == length])), share)
    whole = Node(rows=np.zeros(0, np.int64))  # for lengths that the sample lacks

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column("word").to_pylist()
            sizes = np.fromiter(map(len, words), np.int64, len(words))
            for length in np.unique(sizes):
                own = np.flatnonzero(sizes == length)
                counts = counts_of(letters_of([words[k] for k in own]))
                home = np.full(len(own), -1)
                for box, rows in visit(trees.get(length, whole), counts, 0, 0):
                    home[rows] = box.number
                for of, lost in ((length, 1), (length + 1, 0)):
                    for box, rows in visit(trees.get(of, whole), counts, 1, lost):
                        at = pa.array(own[rows])
                        held = home[rows] == box.number if of == length else np.zeros(len(rows), bool)
                        keys = [pa.array(np.full(len(rows), k), pa.int64()) for k in (of, box.number)]
                        yield pa.RecordBatch.from_arrays([*keys, pa.array(held), *(batch.column(c).take(at) for c in ("word", "n"))], ["length", "box", "held", "word", "n"])

    names = ["word", "near", "n"]

    def search(table: pa.Table) -> pa.Table:
        held = table.filter(table["held"])
        found = [table.slice(0, 0).select(["word", "word", "n"])]
        for shorter in ((0, 1) if held.num_rows else ()):
            asking = table.filter(pc.equal(pc.utf8_length(table["word"]), table["length"][0].as_py() - shorter))
            if not asking.num_rows:
                continue
            i, j = near_pairs(letters_of(asking["word"].to_pylist()), letters_of(held["word"].to_pylist()))
            asked, near = asking.take(i), held.take(j)
            found.append(pa.table([asked["word"], near["word"], near["n"]], names))
            if shorter:  # longer words don't ask for shorter ones
                found.append(pa.table([near["word"], asked["word"], asked["n"]], names))
        return pa.concat_tables([t.rename_columns(names) for t in found])

    sent = vocabulary.select("word", "n").mapInArrow(send, "length long, box long, held boolean, word string, n long")
    pairs = sent.groupBy("length", "box").applyInArrow(search, "word string, near string, n long")
    first = F.min(F.struct((-F.col("n")).alias("n"), F.col("near").alias("word")))
    return pairs.groupBy("word").agg(F.count("*").alias("n_near"), first.alias("best"))


def variants(docs: DataFrame, text: str = "text") -> DataFrame:
    """Every word of the texts with its form, the near word that it is likely a variant of.

    Returns word, form, root (the last word reached by following forms), n, n_near
    and form_n.  The form is the most frequent near word (ties: the first by code
    points) if it is far more frequent than the word, else null; such a word is its own root.
    """
    vocabulary = stage(count_words(docs, text), "vocabulary")
    near = near_words(vocabulary)
    form_n = -F.col("best.n")
    frequent = form_n >= FACTOR * F.col("n")
    words = vocabulary.join(near, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(frequent, F.col("best.word")).alias("form"), F.when(frequent, form_n).alias("form_n"))
    words = stage(words, "forms")
    # Each step doubles how far a word looks ahead; forms grow tenfold, so few steps are needed.
    ahead = words.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        ahead = stage(ahead, "roots")
        further = ahead.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if ahead.join(further, "root", "left_semi").isEmpty():
            break
        ahead = ahead.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return words.join(ahead, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
