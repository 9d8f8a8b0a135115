"""Spelling variants against a comparison of all words, on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from cumulus.llm import spelling

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def expected(texts):
    n = Counter(w.translate(LOWER) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or "") if len(w) >= 7)
    n = {w: k for w, k in n.items() if k >= 2}
    near = {w: [v for v in n if apart(w, v)] for w in n}
    form = {}
    for w, others in near.items():
        first = min(others, key=lambda v: (-n[v], v), default=None)
        form[w] = first if first is not None and n[first] >= 10 * n[w] else None
    out = set()
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        out.add((w, form[w], root, n[w], len(near[w]), n.get(form[w])))
    return out


def made_up_texts():
    draw = random.Random(5)
    letters = "abcdeéÉ÷"
    words = ["".join(draw.choices(letters, k=draw.choice([7, 7, 8, 8, 9]))) for _ in range(150)]
    words += ["".join(draw.sample("aabbccdd", 8)) for _ in range(120)]  # anagrams have the same counts
    texts = []
    for k in range(400):
        word = list(words[min(int(draw.expovariate(0.05)), len(words) - 1)])
        if k % 3 == 0:
            at = draw.randrange(len(word))
            word[at : at + 1] = draw.choice([[], [draw.choice(letters)], [word[at], draw.choice(letters)]])
        texts.append(" ".join(["".join(word), "".join(word).upper() if k % 50 == 0 else "the"] * draw.choice([1, 1, 2, 30])))
    # A chain of forms: each word is one letter from one ten times as frequent.
    texts += ["xxxxxxxx " * 2, "xxxxxxxy, " * 20, "xxxxxxyy-" * 200, "xxxxxyyy\n" * 2000]
    return texts + ["", None, " .. ", "z" * 300_000, "z" * 300_000, "z" * 300_001 + " " + "z" * 300_001, texts[0]]


@pytest.mark.parametrize("task_words", [50_000, 20])
def test_variants_match_all_pairs(spark, monkeypatch, task_words):
    monkeypatch.setattr(spelling, "TASK_WORDS", task_words)
    monkeypatch.setattr(spelling, "LEAF", 4)
    texts = made_up_texts()
    table = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, word string")
    found = {tuple(r) for r in spelling.variants(table).collect()}
    assert found == expected(texts)
    assert ("xxxxxxxx", "xxxxxxxy", "xxxxxyyy", 2, 1, 20) in found


def test_no_words_give_an_empty_table(spark):
    found = spelling.variants(spark.createDataFrame([(None,), ("",), ("once upon",)], "text string"))
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"] and found.isEmpty()
    assert spelling.variants(spark.createDataFrame([], "text string")).isEmpty()
