"""Licences of files: stated in the file itself, or inherited from a directory above.

A text is compared with known licences by the cosine of TF-IDF vectors over its
distinct terms.  The whole text, its opening comment and its paragraphs are compared
with full licence texts and the usual file headers; if none is clear, sentences that
speak of a licence are compared with one-line statements and SPDX identifiers.  The
templates are the reference collection for the term weights, so a file is judged by
itself and no text moves.  A file that states no licence takes that of the nearest
directory above it that holds a licence file.
"""

from __future__ import annotations

import json
import math
import re
import zlib
from collections import Counter
from collections.abc import Sequence
from importlib.resources import files as packaged

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST_COSINE = 0.6
# Licence texts share much of their wording, so whole texts have to come closer.
LEAST_TEXT_COSINE = 0.8
# File names that licence a whole directory.
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|unlicense|notice)([.-][a-z0-9.-]*)?$"
CUE = r"(?i)licen[cs]|permission is hereby granted|permission to use, copy|redistribution and use|spdx"

# Opening lines and usual notices of common licences, by SPDX identifier.
STATEMENTS = (
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    ("MIT", "Permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("Apache-2.0", "Licensed under the Apache License Version 2.0"),
    ("Apache-2.0", "Apache License Version 2.0 January 2004"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License version 3"),
    ("GPL-3.0", "GNU General Public License Version 3 29 June 2007"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License version 2"),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License version 3"),
    ("AGPL-3.0", "Licensed under the GNU Affero General Public License version 3"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms with or without modification are permitted"),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License version 2.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC0-1.0", "Released under CC0 1.0 Universal"),
)
_FREE = "This {0} is free software you can redistribute it and/or modify it under the terms of the GNU {1} as published by the Free Software Foundation either version {2} of the License or at your option any later version. This {0} is distributed in the hope that it will be useful but WITHOUT ANY WARRANTY without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {1} for more details. You should have received a copy of the GNU {1} along with this {0}."
_WEB, _POST = " If not, see https www.gnu.org licenses", " if not write to the Free Software Foundation Inc. 51 Franklin Street Fifth Floor Boston MA 02110-1301 USA"
# Usual notices at the head of source files.
HEADERS = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License. You may obtain a copy of the License at http www.apache.org licenses license-2.0 Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an AS IS BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations under the License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at http mozilla.org mpl 2.0"),
    *((name, _FREE.format(work, title, version) + end) for name, work, title, version in (
        ("GPL-2.0", "program", "General Public License", "2"),
        ("GPL-3.0", "program", "General Public License", "3"),
        ("LGPL-2.1", "library", "Lesser General Public License", "2.1"),
        ("LGPL-3.0", "library", "Lesser General Public License", "3"),
        ("AGPL-3.0", "program", "Affero General Public License", "3"),
    ) for end in (_WEB, _POST)),
)
_TERM = r"[a-z0-9]+(?:[.-][a-z0-9]+)*"
_SLOTS = 1024
# SPDX names of GNU licences also say whether later versions will do.
_LATER = r"\b([al]?gpl-[0-9.]+|gfdl-[0-9.]+)-(?:only|or-later)\b"
# The first line that is no comment, and a comment in brackets at the start of a text.
_CODE = r"(?m)^(?![ \t]*(?:#|//|/?\*|--|;|%|\r?$))"
_BLOCK_COMMENT = r"^\s*(?:/\*|<!--|\"\"\"|''')[\s\S]*?(?:\*/|-->|\"\"\"|''')"


def licence_texts() -> list[tuple[str, str]]:
    """Full texts by SPDX name.

    AGPL-3.0 and the CC-BY texts other than CC-BY-SA-4.0 are put together from their
    relatives and what sets them apart; they serve for comparison, not for quoting.
    """
    folder = packaged("cumulus.llm") / "licence_texts"
    return sorted((f.name.removesuffix(".txt"), f.read_text(encoding="utf-8")) for f in folder.iterdir())


def compared(units: Column, templates: Sequence[tuple[str, str]]) -> Column:
    """For each of the texts ``units``, (cosine, licence) of the closest of at most 63 templates."""
    bags = [(name, set(re.findall(_TERM, text.lower()))) for name, text in templates]
    # The templates that hold a term, as bits; how many they are gives the term's weight.
    held = {term: sum(1 << k for k, (_, bag) in enumerate(bags) if term in bag) for term in set().union(*(bag for _, bag in bags))}
    weight = [(math.log((1 + len(bags)) / (1 + n)) + 1) ** 2 for n in range(len(bags) + 1)]
    # Dealt over slots, since maps are searched from end to end.
    slots: list[dict[str, int]] = [{} for _ in range(_SLOTS)]
    for term in sorted(held):
        slots[zlib.crc32(term.encode()) % _SLOTS][term] = held[term]
    known = F.from_json(F.lit(json.dumps(slots)), "array<map<string,bigint>>")
    weights = F.array(*map(F.lit, weight))
    lengths = [math.sqrt(sum(weight[held[t].bit_count()] for t in bag)) for _, bag in bags]
    against = F.array(*[F.struct(F.lit(k).alias("bit"), F.lit(n).alias("length"), F.lit(name).alias("name")) for k, (n, (name, _)) in enumerate(zip(lengths, bags, strict=True))])

    def weighed(unit: Column) -> Column:
        plain = F.regexp_replace(F.lower(unit), _LATER, "$1")
        terms = F.array_distinct(F.regexp_extract_all(plain, F.lit(f"({_TERM})"), F.lit(1)))
        masks = F.transform(terms, lambda t: F.coalesce(F.get(known, (F.crc32(t.cast("binary")) % _SLOTS).cast("int"))[t], F.lit(0).cast("long")))
        return F.transform(masks, lambda m: F.struct(m.alias("mask"), F.get(weights, F.bit_count(m)).alias("weight")))

    def total(terms: Column, bit: Column | None = None) -> Column:
        part = lambda x: x["weight"] if bit is None else F.when(F.getbit(x["mask"], bit) == 1, x["weight"]).otherwise(0.0)
        return F.aggregate(terms, F.lit(0.0), lambda a, x: a + part(x))

    def closest(unit: Column) -> Column:
        known_terms, length = unit["known"], unit["length"]
        return F.array_max(F.transform(against, lambda t: F.struct((total(known_terms, t["bit"]) / t["length"] / length).alias("cosine"), t["name"].alias("licence"))))

    # Each step names its result, so that none is computed once per template.
    measured = F.transform(F.transform(units, weighed), lambda x: F.struct(F.filter(x, lambda t: t["mask"] != 0).alias("known"), F.greatest(F.sqrt(total(x)), F.lit(1e-9)).alias("length")))
    return F.transform(measured, closest)


def stated(text: Column) -> Column:
    """(cosine, licence) of the clearest statement in the text; null if nothing in it speaks of a licence."""
    full = licence_texts()
    text = F.when(text.rlike(CUE), text)
    speaks = lambda x: x.rlike(CUE)
    opening = F.coalesce(F.nullif(F.regexp_extract(text, _BLOCK_COMMENT, 0), F.lit("")), F.split(text, _CODE, 2)[0])
    paragraphs = F.filter(F.split(text, r"\n[ \t\r]*\n"), speaks)
    wide = compared(F.concat(F.array(text, opening), paragraphs), [*full, *HEADERS])
    # The wider unit decides: a licence's own text names other licences too.
    clear = F.get(F.filter(wide, lambda x: x["cosine"] >= LEAST_TEXT_COSINE), F.lit(0))
    sentences = F.filter(F.split(text, r"\n|(?<=[.;!?])\s+"), speaks)
    identifiers = [(name, f"SPDX-License-Identifier: {name}") for name, _ in full]
    return F.coalesce(clear, F.array_max(compared(sentences, [*STATEMENTS, *identifiers])))


def scan(files: DataFrame) -> DataFrame:
    """``files`` (path, text, ...) with own_licence, cosine, licence and licensed_by.

    licence is the file's own or the inherited one, licensed_by the directory it
    comes from (null for the file's own).  Paths use ``/``.  Rows with a null path
    inherit nothing, null and empty texts state nothing, and of several licence files
    in a directory the clearest counts, ties going to the greater name.
    """
    row = F.struct(*files.columns).alias("file")
    judged = files.select(row, F.regexp_replace("path", "/?[^/]*$", "").alias("dir"), stated(F.col("text")).alias("best"))
    clear = F.col("best.cosine") >= LEAST_COSINE
    judged = judged.select("file", "dir", "best.cosine", F.when(clear, F.col("best.licence")).alias("own_licence"))

    named = F.regexp_extract("file.path", "[^/]*$", 0).rlike(LICENCE_FILE)
    licensed = judged.where(named & F.col("own_licence").isNotNull())
    licensed = licensed.groupBy(F.col("dir").alias("above")).agg(F.max(F.struct("cosine", "own_licence"))["own_licence"].alias("inherited"))
    # Each directory once, with all directories above it; the longest match is the nearest.
    steps = F.split("dir", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda n: F.array_join(F.slice(steps, 1, n), "/"))
    directories = judged.where("dir is not null").select("dir").distinct().select("dir", F.explode(F.array_distinct(above)).alias("above"))
    nearest = directories.join(licensed, "above").groupBy("dir").agg(F.max(F.struct(F.length("above").alias("depth"), "above", "inherited")).alias("by"))

    found = judged.join(nearest, "dir", "left")
    own = F.col("own_licence").isNotNull()
    return found.select(
        "file.*",
        "own_licence",
        "cosine",
        F.coalesce("own_licence", "by.inherited").alias("licence"),
        F.when(~own, F.col("by.above")).alias("licensed_by"),
    )
