"""Text quality: hashed word n-gram logistic regression, trained online.

Every word gives two tokens: the lower-cased word itself, and its form (case of
the first letters, closing punctuation, digits, whether it repeats the word
before).  Features are the hashed words, and the hashed one-, two- and
three-word sequences of forms, each weighted by its share of the text.  Weights are
learned with follow-the-regularised-leader updates, which keep most of them at
exactly zero, and a text's score is one sparse dot product.

A null, empty or all-blank text has no features and gets the score of the bias.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumulus.llm.words import Words, joined, mix, rolling, steps, text_steps, whole_runs, words_of

BITS = 18
# Labelled rows that training reads at most; beyond it a hash-ordered sample.
TRAINING_ROWS = 4_000
EPOCHS = 4
# Features are shares of the text times this, so that steps are of use.
SCALE = 8.0
THRESHOLD = 0.3

_KIND = np.zeros(256, np.uint8)  # 0 punctuation, 1 lower case, 2 upper case, 3 digit
_KIND[ord("a") : ord("z") + 1] = 1
_KIND[0x80:] = 1
_KIND[ord("A") : ord("Z") + 1] = 2
_KIND[ord("0") : ord("9") + 1] = 3


@dataclass
class Model:
    """Weights by feature hash, and the bias."""

    weights: np.ndarray
    bias: float


def _forms(w: Words) -> np.ndarray:
    """A small code for how each word is written."""
    last = w.end - 1
    second = np.minimum(w.start + 1, last)
    before = np.maximum(last - 1, w.start)
    closing = np.where(_KIND[w.data[last]] == 0, w.data[last], 0).astype(np.uint64)
    double = (closing > 0) & (w.data[before] == w.data[last]) & (before < last)
    repeats = np.zeros(len(w.name), bool)
    repeats[1:] = (w.name[1:] == w.name[:-1]) & (w.row[1:] == w.row[:-1])
    code = closing
    for part, size in ((_KIND[w.data[w.start]], 4), (_KIND[w.data[second]], 4), (double, 2), (repeats, 2)):
        code = code * np.uint64(size) + part.astype(np.uint64)
    return code


def features(texts: pa.Array, bits: int = BITS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, feature hash) of every n-gram of the texts, and the words of each text."""
    w = words_of(texts, lower=True)
    forms = mix(_forms(w) + np.uint64(1))
    rows, hashes = [w.row], [w.name]
    for n in (1, 2, 3):
        at = whole_runs(w, n)
        rows.append(w.row[at])
        hashes.append(rolling(forms, n)[at] + np.uint64(n))
    mask = np.uint64((1 << bits) - 1)
    return np.concatenate(rows), (mix(np.concatenate(hashes)) & mask).astype(np.int64), w.counts


def _shares(texts: pa.Array, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (row, feature) pairs with the feature's scaled share of the text."""
    rows, hashes, counts = features(texts, bits)
    keys, n = np.unique((rows.astype(np.int64) << bits) | hashes, return_counts=True)
    row = keys >> bits
    return row, keys & ((1 << bits) - 1), SCALE * n / counts[row]


class Leader:
    """Follow-the-regularised-leader updates for logistic loss, one example at a time."""

    def __init__(self, bits: int, alpha: float = 0.5, beta: float = 1.0, l1: float = 0.5, l2: float = 0.1):
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2
        self.z = np.zeros((1 << bits) + 1)  # the last entry is the bias
        self.n = np.zeros((1 << bits) + 1)

    def weights(self, at: np.ndarray | slice) -> np.ndarray:
        z = self.z[at]
        w = -np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return w / ((self.beta + np.sqrt(self.n[at])) / self.alpha + self.l2)

    def learn(self, at: np.ndarray, x: np.ndarray, label: int) -> None:
        w = self.weights(at)
        g = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - label) * x
        more = self.n[at] + g * g
        self.z[at] += g - (np.sqrt(more) - np.sqrt(self.n[at])) / self.alpha * w
        self.n[at] = more


def fit(texts: pa.Array, labels: np.ndarray, bits: int = BITS, epochs: int = EPOCHS) -> Model:
    """Train on the given texts and 0/1 labels.  Without rows every score is 0.5."""
    examples: list[tuple[np.ndarray, np.ndarray, int]] = []
    batch = pa.RecordBatch.from_arrays([texts, pa.array(labels)], ["text", "label"])
    for part in steps(iter([batch])):
        row, feature, share = _shares(part.column("text"), bits)
        ends = np.searchsorted(row, np.arange(part.num_rows + 1))
        for i, label in enumerate(part.column("label").to_pylist()):
            own = slice(ends[i], ends[i + 1])
            at = np.append(feature[own], 1 << bits).astype(np.int32)
            examples.append((at, np.append(share[own], 1.0).astype(np.float32), label))
    leader = Leader(bits)
    order = np.random.default_rng(7)
    for _ in range(epochs):
        for i in order.permutation(len(examples)):
            leader.learn(*examples[i])
    learned = leader.weights(slice(None))
    return Model(learned[:-1], float(learned[-1]))


def scores(texts: pa.Array, model: Model) -> np.ndarray:
    """Probability of label 1 for each text."""
    bits = len(model.weights).bit_length() - 1
    rows, hashes, counts = features(texts, bits)
    total = np.bincount(rows, model.weights[hashes], minlength=len(texts))
    return 1 / (1 + np.exp(-np.clip(model.bias + SCALE * total / np.maximum(counts, 1), -30, 30)))


def train(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> Model:
    """Fit on the documents that ``labels`` (doc_id, quality) marks 0 or 1.

    At most ``max_rows`` labelled rows are read, the first by a hash of their
    id; they are the only rows that reach the driver.  Rows with a null id,
    text or label teach nothing.
    """
    marked = labels.where("quality in (0, 1)").select("doc_id", F.col("quality").cast("int").alias("quality"))
    marked = marked.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(max_rows)
    rows = docs.where("text is not null").select("doc_id", "text").join(F.broadcast(marked), "doc_id")
    table = rows.select("doc_id", "text", "quality").toArrow().sort_by([("doc_id", "ascending"), ("quality", "ascending")])
    return fit(joined(table.column("text")), table.column("quality").to_numpy())


def score(docs: DataFrame, model: Model, column: str = "quality_score") -> DataFrame:
    """``docs`` with the score of each row's ``text`` as a further column.

    A column of that name is replaced.  Every row is kept, repeated rows too.
    """
    shared = docs.sparkSession.sparkContext.broadcast((np.asarray(model.weights, np.float32), model.bias))

    def scored(texts: pa.Array) -> pa.Array:
        known = Model(*shared.value)
        found = [scores(part, known) for part in text_steps(texts)]
        return pa.array(np.concatenate([*found, np.zeros(0)]), pa.float64())

    return docs.withColumn(column, F.arrow_udf(scored, "double")(F.col("text")))
