"""Language of a text by error-correcting output codes.

Every learned language has a codeword of bits.  One logistic classifier per bit
predicts it from the text's letter sequences (hashed one- to three-byte n-grams
of the lower-cased letters, words kept apart), and the language whose codeword
has the least loss, each bit weighted by how well its classifier does, wins.
Wrong bits are outvoted as long as codewords differ in many places.  A text
whose two best languages are close is flagged as ambiguous.

Texts that are null or have no letter are ``und`` with score 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumulus.llm.words import joined, text_steps

UNKNOWN = "und"
CODE_BITS = 15
HASH_BITS = 14
# Labelled rows that training reads at most; beyond it a hash-ordered sample.
TRAINING_ROWS = 3_000
EPOCHS = 3
# A text is ambiguous if the best language's probability is below this.
CLEAR = 0.6
_TEXTS = 32

_LETTER = np.zeros(256, np.uint8)  # letters and bytes of longer characters; all else is an edge
_LETTER[0x80:] = np.arange(0x80, 0x100)
_LETTER[ord("a") : ord("z") + 1] = np.arange(ord("a"), ord("z") + 1)
_LETTER[ord("A") : ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)


@dataclass
class Model:
    """Languages, their codewords (+1/-1), and one linear classifier per code bit."""

    languages: list[str]
    codes: np.ndarray  # language x bit
    weights: np.ndarray  # n-gram hash x bit
    bias: np.ndarray
    trust: np.ndarray  # weight of each bit in decoding


def codewords(n: int, bits: int = CODE_BITS) -> np.ndarray:
    """``n`` codewords of +1/-1, chosen one by one to lie far from those before."""
    bits = max(bits, 4 * max(1, n - 1).bit_length())
    pool = np.random.default_rng(11).choice([-1.0, 1.0], (max(4096, 4 * n), bits))
    chosen = [0]
    nearest = np.full(len(pool), np.inf)
    for _ in range(n - 1):
        nearest = np.minimum(nearest, (pool != pool[chosen[-1]]).sum(1))
        chosen.append(int(nearest.argmax()))
    return pool[chosen[:n]]


def ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the one-, two- and three-byte sequences from each byte, which bytes are letters, and byte offsets."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if len(texts) == 0:
        return np.zeros((3, 0), np.int32), np.zeros(0, bool), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None else np.zeros(0, np.uint8)
    a = _LETTER[raw].astype(np.uint32)
    b, c = np.roll(a, -1), np.roll(a, -2)
    at = at - at[0]
    ends = at[1:][np.diff(at) > 0]
    b[ends - 1] = 0
    c[ends - 1] = 0
    c[np.maximum(ends - 2, 0)] = 0
    out = np.empty((3, len(a)), np.int32)
    for k, code in enumerate((a, a << 8 | b, a << 16 | b << 8 | c)):
        out[k] = (code * np.uint32(2654435761) + np.uint32(k * 0x1E3779B9)) >> np.uint32(32 - HASH_BITS)
    return out, a > 0, at


def profiles(texts: pa.Array) -> Iterator[np.ndarray]:
    """For each text the share of every n-gram hash, a few dozen texts at a time."""
    for part in text_steps(texts):
        grams, letters, at = ngrams(part)
        for i in range(0, len(part), _TEXTS):
            ends = at[i : i + _TEXTS + 1]
            own = slice(ends[0], ends[-1])
            base = np.repeat(np.arange(len(ends) - 1, dtype=np.int32) << HASH_BITS, np.diff(ends))[letters[own]]
            size = (len(ends) - 1) << HASH_BITS
            found = sum(np.bincount(base + g[own][letters[own]], minlength=size) for g in grams)
            found = found.reshape(-1, 1 << HASH_BITS).astype(np.float32)
            yield 3 * found / np.maximum(found.sum(1, keepdims=True), 1)


def fit(texts: pa.Array, languages: list[str], epochs: int = EPOCHS) -> Model:
    """Train the bit classifiers on texts of known language."""
    known = sorted(set(languages))
    codes = codewords(len(known))
    target = codes[[known.index(x) for x in languages]] if languages else np.zeros((0, codes.shape[1]))
    examples = []
    for block in profiles(texts):
        for shares in block:
            at = np.flatnonzero(shares)
            examples.append((at, shares[at]))
    weights = np.zeros((1 << HASH_BITS, codes.shape[1]))
    seen = np.full_like(weights, 1e-6)
    bias = np.zeros(codes.shape[1])
    order = np.random.default_rng(5)
    for _ in range(epochs):
        for i in order.permutation(len(examples)):
            at, x = examples[i]
            pull = target[i] / (1 + np.exp(target[i] * np.clip(x @ weights[at] + bias, -30, 30)))
            step = np.outer(x, pull)
            seen[at] += step * step
            weights[at] += step / np.sqrt(seen[at])
            bias += 0.01 * pull
    right = [np.sign(x @ weights[at] + bias) == target[i] for i, (at, x) in enumerate(examples)]
    trust = np.clip(2 * np.mean(right, 0) - 1, 0.01, 1) if right else np.ones(codes.shape[1])
    return Model(known, codes, weights.astype(np.float32), bias, trust)


def decode(texts: pa.Array, model: Model) -> tuple[np.ndarray, np.ndarray]:
    """Best language (index) and its probability for each text."""
    found = [block @ model.weights for block in profiles(texts)]
    margins = np.concatenate([*found, np.zeros((0, model.codes.shape[1]))]) + model.bias
    loss = np.stack([np.logaddexp(0, -margins * code) @ model.trust for code in model.codes], 1)
    odds = np.exp(loss.min(1, keepdims=True) - loss)
    return loss.argmin(1), 1 / odds.sum(1)


def train(docs: DataFrame, max_rows: int = TRAINING_ROWS) -> Model:
    """Fit on at most ``max_rows`` documents with a text and a ``lang``, chosen by a hash of their id."""
    rows = docs.where("lang is not null and text is not null and doc_id is not null")
    chosen = rows.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows).distinct()
    table = rows.join(F.broadcast(chosen), "doc_id").select("doc_id", "lang", "text").toArrow()
    table = table.sort_by([("doc_id", "ascending"), ("lang", "ascending")])
    return fit(joined(table.column("text")), table.column("lang").to_pylist())


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with a struct column ``language``: lang, score and ambiguous.

    Every row is kept; a column of that name is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predicted(texts: pa.Array) -> pa.Array:
        known = shared.value
        if not known.languages:
            return pa.array([{"lang": UNKNOWN, "score": 0.0}] * len(texts), pa.struct({"lang": pa.string(), "score": pa.float64()}))
        best, score = decode(texts, known)
        return pa.StructArray.from_arrays([pa.array(known.languages, pa.string()).take(pa.array(best)), pa.array(score)], ["lang", "score"])

    found = F.arrow_udf(predicted, "lang string, score double")(F.col("text"))
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return docs.withColumn("language", found).withColumn(
        "language",
        F.struct(
            F.when(lettered, F.col("language.lang")).otherwise(UNKNOWN).alias("lang"),
            F.when(lettered, F.col("language.score")).otherwise(0.0).alias("score"),
            (~lettered | (F.col("language.score") < CLEAR)).alias("ambiguous"),
        ),
    )
