"""Text operators against brute force on small made-up rows, odd ones included."""

from __future__ import annotations

import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cumulus.llm import html_text, jobs, language, licences, mixing, near_text, packing, quality, shared, substring
from cumulus.llm.running import running_total
from cumulus.sources.tables import stage

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, n_words string"


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents: random words, edited copies, shared passages, nulls, ties and repeated rows."""
    draw = random.Random(1)
    words = [f"w{i}" for i in range(300)] + ["The", "the"]
    texts = [" ".join(draw.choices(words, k=draw.choice([3, 12, 13, 60, 200]))) for _ in range(60)]
    for i in range(40):
        base = texts[i].split(" ")
        for _ in range(i % 4):
            base[draw.randrange(len(base))] = draw.choice(words)
        texts.append("\n".join(base))
    texts += [texts[5] + " tail " + texts[6], "same " * 40, "same " * 60, "", "  \t", None, texts[7], "x" * 300_000]
    rows = [(i * 3 % 101 if i < 101 else i, t, draw.choice(["a", "b", None]), "kept") for i, t in enumerate(texts)]
    rows += [rows[0], (None, texts[5], "a", "kept")]
    return spark.createDataFrame(rows, SCHEMA)


def test_repeated_passages_match_a_walk_over_all_windows(docs):
    rows = docs.collect()
    late = lambda i: (i is None, i or 0)
    first = {}
    for r in rows:
        w = WORD.findall(r.text or "")
        for k in range(len(w) - 12):
            key = tuple(w[k : k + 13])
            first[key] = min(first.get(key, (True, 1)), late(r.doc_id))
    expected = []
    for r in rows:
        w = WORD.findall(r.text or "")
        kept = [True] * len(w)
        for k in range(len(w) - 12):
            if first[tuple(w[k : k + 13])] < late(r.doc_id):
                kept[k : k + 13] = [False] * 13
        text = " ".join(x for x, keep in zip(w, kept, strict=True) if keep)
        expected.append((late(r.doc_id), len(w), len(w) - sum(kept), None if r.text is None else text))
    found = [(late(r.doc.doc_id), r.n_words, r.n_removed, r.kept_text) for r in substring.remove_repeats(docs, " ").collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_texts_without_repeats_stay_as_they_were(docs):
    found = {(r.doc_id, r.text) for r in substring.without_repeats(docs).collect()}
    assert (102, "same " * 60) not in found
    assert {(r.doc_id, r.text) for r in docs.collect() if r.text is None or not r.text.strip()} <= found


def test_near_duplicates_match_all_pairs(docs):
    rows = [r for r in docs.collect()]
    sets = []
    for r in rows:
        w = WORD.findall((r.text or "").lower())
        sets.append({tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    least = {}
    for r, g in zip(rows, group, strict=True):
        least[g] = min(least.get(g, 10**9), 10**9 if r.doc_id is None else r.doc_id)
    expected = [(r.doc_id, len(s), least[g]) for r, s, g in zip(rows, sets, group, strict=True)]
    found = [(r.doc_id, r.n_shingles, r.component_id) for r in near_text.near_duplicates(docs).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_one_copy_stays_where_ids_are_missing_or_repeated(spark):
    draw = random.Random(6)
    texts = [" ".join(f"w{draw.randrange(5000)}" for _ in range(60)) for _ in range(5)]
    rows = [(None, texts[0])] * 4 + [(None, texts[0] + " end")] + [(7, texts[1])] * 3 + [(7, texts[2]), (None, texts[1]), (8, texts[3]), (9, texts[3]), (None, None), (None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    kept = [(r.doc_id, r.text) for r in near_text.one_of_each(table).collect()]
    assert len(kept) == 6 and {(7, texts[1]), (7, texts[2]), (8, texts[3])} <= set(kept)
    assert sum((t or "").startswith(texts[0]) for _, t in kept) == 1
    # Too unlike to be near-duplicates, but with a passage in common.
    passage = " ".join(texts[4].split()[:20])
    rows = [(i, f"{passage} {t}") for i, t in zip((None, None, 7, 7), texts, strict=False)]
    cut = substring.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(cut) == 4 and sum(passage in r.text for r in cut) == 1


def test_mix_nears_targets_with_whole_documents(docs):
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    words = lambda r: len(WORD.findall(r.text or ""))
    before, after = docs.collect(), mixed.collect()
    uses = {r: after.count(r) for r in set(after)}
    assert all(n <= 3 * before.count(r) for r, n in uses.items())
    sources = ("a", "b", None)
    targets = mixing.share_out([sum(words(r) for r in before if r.source == s) for s in sources], [1, 2, 3])
    for s, target in zip(sources, targets, strict=True):
        assert abs(sum(words(r) for r in after if r.source == s) - target) <= max(words(r) for r in before if r.source == s) / 2


def test_source_mix_comes_in_training_order(spark, sf001):
    found = jobs.source_mix(spark, sf001).collect()
    first = [2 if r.first_position is None else r.first_position for r in found]
    assert first == sorted(first) and max(len(r.positions) for r in found) > 1
    assert all(r.first_position == (r.positions[0] if r.positions else None) for r in found)


def test_targets_stop_at_three_times_a_source():
    assert mixing.share_out([10, 1000, 0], [1, 1, 1]).tolist() == [30, 980, 0]


@pytest.mark.parametrize("seed", range(3))
def test_patterns_use_every_piece_once(seed):
    draw = np.random.default_rng(seed)
    lengths, demand = np.unique(draw.integers(1, 2049, 4000), return_counts=True)
    found = packing.solve(lengths, demand)
    assert (sum(c * u for c, u in zip(found.counts, found.uses, strict=True)) == demand).all()
    assert max(c @ lengths for c in found.counts) <= 2048
    # No packing needs fewer sequences than tokens fill, or than there are pieces over half a sequence.
    assert sum(found.uses) <= 1.01 * max(lengths @ demand / 2048, demand[lengths > 1024].sum()) + 1


def test_packed_pieces_fill_sequences_without_gaps(spark):
    pieces = spark.range(500).selectExpr("id doc_id", "0 piece", "1 + pmod(id * id, 900) length", "id ids_crc32")
    places = {}
    for r in packing.pack(pieces).collect():
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for own in places.values():
        own.sort()
        assert [o for o, _ in own] == [sum(n for _, n in own[:k]) for k in range(len(own))]
        assert sum(n for _, n in own) <= 2048


def test_classifiers_learn_on_held_out_texts():
    draw = random.Random(2)
    good = [" ".join(draw.choices(["plain", "words", "here", "and", "there"], k=30)) for _ in range(80)]
    junk = [" ".join(w + "!!!" for w in g.upper().split()) for g in good]
    model = quality.fit(pa.array(good[:60] + junk[:60]), np.array([1] * 60 + [0] * 60))
    assert (quality.scores(pa.array(good[60:]), model) > 0.5).all()
    assert (quality.scores(pa.array(junk[60:]), model) < 0.3).all()
    assert np.isfinite(quality.scores(pa.array([None, ""]), model)).all()
    tongues = {"en": ["the", "with", "which", "that"], "de": ["der", "nicht", "schon", "und"], "fr": ["les", "dans", "avec", "une"]}
    texts = [(k, " ".join(draw.choices(v, k=12))) for k, v in tongues.items() for _ in range(30)]
    known = language.fit(pa.array([t for _, t in texts[::2]]), [k for k, _ in texts[::2]])
    best, _ = language.decode(pa.array([t for _, t in texts[1::2]]), known)
    assert [known.languages[i] for i in best] == [k for k, _ in texts[1::2]]


def test_main_text_leaves_out_what_is_around_the_article():
    body = "The people of the town came to the market and it was the day for which they had been waiting."
    page = f"<nav><a href=/>Home</a></nav><div class='cookie-notice'>{body}</div><h2>A &amp; B</h2><p>{body}</p><p>Short.</p><p>{body}</p><div id=comments>{body}</div><footer>{body}</footer>"
    assert html_text.main_text(page) == f"A & B {body} Short. {body}"
    assert html_text.main_text(None) == html_text.main_text("") == ""


def test_article_elements_do_not_settle_what_is_the_main_text():
    body = "The people of the town came to the market and it was the day for which they had been waiting. " * 5
    teaser = "<article><h2><a href=/x>Another story of the day</a></h2><p>It is about the town and what was said to the people in it.</p></article>"
    text = body.strip()
    assert html_text.main_text(f"<div><h1>Market day</h1><p>{body}</p></div>{teaser}{teaser}") == f"Market day {text}"
    links = "<ul><li><a href=/a>First other story</a><li><a href=/b>Second other story</a></ul>"
    page = f"<article><h1>Market day</h1><p>{body}</p>{links}<p class=advert>Buy the best of it in the town<p>{body}</p></article>"
    assert html_text.main_text(page) == f"Market day {text} {text}"
    assert html_text.main_text(f"<article><p>{'Ludzie przyszli rano ' * 20}</p></article>") == ("Ludzie przyszli rano " * 20).strip()


def test_paragraphs_of_links_and_pages_in_other_languages_keep_their_text():
    body = "The people of the town came to the market and it was the day for which they had been waiting."
    link = "<a href=/x>the whole report on the market was written by the people of the town</a> today"
    for tag in ("article", "main"):
        found = html_text.main_text(f"<{tag}><p>{body}</p><p>{link}</p><p>{body}</p></{tag}>")
        assert found == f"{body} the whole report on the market was written by the people of the town today {body}"
    menu = "<ul><li><a href=/a>Start</a><li><a href=/b>Kontakt</a></ul>"
    polish = "Ludzie przyszli rano i czekali przed bramami miasta, bo tego dnia otwierano wielki targ. " * 3
    chinese = "今天早上人们来到城里的市场，因为这是他们等待已久的日子。" * 6
    for text in (polish.strip(), chinese):
        assert html_text.main_text(f"<div>{menu}</div><div><h1>{text[:20]}</h1><p>{text}</p></div><footer>{text}</footer>") == f"{text[:20].strip()} {text}"


def test_malformed_pages_are_read_to_the_end():
    draw = random.Random(3)
    parts = ["<![x y]>", "<![CDATA[", "]]>", "<!", "<!--", "-->", "<?", "</", "<", ">", "&#x110000;", "&", "<p", "<li>", "</div>", "<article>", "</article>", "<a href='", "text ", "<script>", "\x00", "<nav>", "<table><td>", "\"", "=", "<!DOCTYPE [", "<svg/>"]
    for _ in range(3000):
        html_text.main_text("".join(draw.choices(parts, k=draw.randrange(1, 15))))
    assert html_text.main_text("<article><![x y]><p>The day of the market has come.</p></article>") == "The day of the market has come."


@pytest.mark.parametrize("tag", ["<nav>x", "<div class=menu>x", "<li>x", "<div>x</p>", "<table><td>x", "<article>x</section>"])
def test_unclosed_tags_take_time_in_proportion(tag):
    start = time.process_time()
    html_text.main_text(tag * 40_000)
    assert time.process_time() - start < 4


def test_words_encoded_together_get_their_own_ids(tmp_path):
    from tokenizers import Tokenizer, models

    tokenizer = Tokenizer(models.BPE(vocab={"a": 0, "b": 1, "ab": 2, "ba": 3}, merges=[("a", "b"), ("b", "a")]))
    tokenizer.add_special_tokens(["<|end|>"])
    tokenizer.save(str(tmp_path / "made_up.json"))
    encoder = packing.WordEncoder(str(tmp_path / "made_up.json"))
    calls = []
    encode = encoder.tokenizer.encode_batch_fast
    encoder.tokenizer = type("Counted", (), {"encode_batch_fast": lambda _, texts, **how: calls.append(len(texts)) or encode(texts, **how)})()
    for words, texts in ((["ab", "x", "b", "abba"], [1]), (["a"], [1]), (["b", "a<|end|>b", "ab"], [1, 3])):
        calls.clear()
        sizes, ids = encoder.ids_of(words)
        own = [e.ids for e in encode(words, add_special_tokens=False)]
        assert sizes.tolist() == [len(x) for x in own] and ids.tolist() == sum(own, []) and calls == texts


def test_running_totals_shuffle_whole_rows_once(spark):
    rows = [(i % 3 or None, i, i % 5, f"text {i}") for i in range(300)]
    table = stage(spark.createDataFrame(rows, "kind int, id int, size int, text string"), "rows")
    found = running_total(table, "kind", ["id"], F.col("size"), 300)
    got = {}
    for r in found.collect():
        got.setdefault(r.kind, []).append((r.before, r.size))
    assert sorted(map(len, got.values())) == [100] * 3 and found.columns == [*table.columns, "before"]
    for own in got.values():
        own.sort()
        assert sum(size for _, size in own) == own[-1][0] + own[-1][1]
        assert all(b + s == c for (b, s), (c, _) in zip(own, own[1:], strict=False))
    # As with totals too large to be sent to every task.
    most = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = running_total(table, "kind", ["id"], F.col("size"), 300)._jdf.queryExecution().executedPlan().toString().splitlines()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", most)
    assert sum("Exchange hash" in line and "text#" in below for line, below in zip(plan, plan[1:], strict=False)) == 1


def test_packing_keeps_a_bounded_memory(spark):
    """What a worker remembers of words never seen before does not grow without end."""
    from tokenizers import Tokenizer, models

    encoder = packing.WordEncoder.__new__(packing.WordEncoder)
    encoder.tokenizer = Tokenizer(models.BPE(vocab={"a": 0, "b": 1, "c": 2}, merges=[]))
    encoder._forget()
    limit, packing.REMEMBERED = packing.REMEMBERED, 1000
    try:
        for k in range(20):
            encoder.encode(pa.array([" ".join("".join("abc"[int(d)] for d in np.base_repr(k * 500 + j, 3)) for j in range(500))]))
            assert len(encoder.names) <= 1500
    finally:
        packing.REMEMBERED = limit


@pytest.mark.parametrize("wrapper", ["div class='elementor-widget-container'", "div class='content has-sidebar'", "div class='no-sidebar'", "form action=/"])
def test_names_of_wrappers_do_not_hide_the_article(wrapper):
    body = "The people of the town came to the market and it was the day for which they had been waiting."
    comments = f"<div id=comments><article class=comment-body>{body * 9}</article></div>"
    end = wrapper.split()[0]
    for tag in ("article", "div"):
        aside = f"<div class=sidebar>{body}</div>"
        assert html_text.main_text(f"<{wrapper}><{tag}><p>{body}</p><p>{body}</p></{tag}>{aside}</{end}>") == f"{body} {body}"
    assert html_text.main_text(f"<{wrapper}><article><p>{body}</p></article></{end}>{comments}") == body


def test_licences_are_inherited_from_the_nearest_directory(spark):
    rows = [("a/LICENSE", "Released under the MIT License."), ("a/b/c/x.txt", "text"), ("a/d/COPYING", "Licensed under the Apache License, Version 2.0."),
            ("a/d/y.txt", None), ("a/d/z.txt", "Some words.\nLicensed under CC BY-NC 4.0."), ("e/f.txt", "a licence to drive"), (None, "")]
    found = {r.path: (r.licence, r.licensed_by) for r in licences.scan(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert found == {"a/LICENSE": ("MIT", None), "a/b/c/x.txt": ("MIT", "a"), "a/d/COPYING": ("Apache-2.0", None), "a/d/y.txt": ("Apache-2.0", "a/d"),
                     "a/d/z.txt": ("CC-BY-NC-4.0", None), "e/f.txt": (None, None), None: (None, None)}


def test_licence_texts_and_headers_are_named(spark):
    whole = dict(licences.licence_texts())
    gpl2 = "This program is free software; you can redistribute it and/or modify\n * it under the terms of the GNU General Public License as published by\n * the Free Software Foundation; either version 2 of the License, or\n * (at your option) any later version.\n *\n * This program is distributed in the hope that it will be useful,\n * but WITHOUT ANY WARRANTY; without even the implied warranty of\n * MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the\n * GNU General Public License for more details."
    rows = [(name, "Copyright 2001 Some One\n\n" + text) for name, text in whole.items()]
    rows += [(name, f"// SPDX-License-Identifier: {name}\nint x;") for name in ("MIT", "Apache-2.0", "GPL-2.0-only", "LGPL-2.1-or-later")]
    rows += [("GPL-2.0", f"/* A tool.\n *\n * {gpl2}\n */\n" + "int some_code(void);\n" * 50), (None, "SPDX-License-Identifier: Other-1.0"), (None, "You need a licence to drive in the town.")]
    table = spark.createDataFrame([(str(k), text) for k, (_, text) in enumerate(rows)], "path string, text string")
    found = {int(r.path): r.own_licence for r in licences.scan(table).collect()}
    expected = [name and name.removesuffix("-only").removesuffix("-or-later") for name, _ in rows]
    assert [found[k] for k in range(len(rows))] == expected


def test_buckets_follow_the_bytes_of_the_texts(spark, docs):
    size = sum(len(r.text.encode()) for r in docs.collect() if r.text)
    again = docs.join(docs.select("doc_id").distinct(), "doc_id")
    assert shared.buckets_for(docs, each=1000) == -(-size // 1000)
    assert shared.buckets_for(again.union(docs.where("doc_id is null")), each=1000) == -(-size // 1000)
