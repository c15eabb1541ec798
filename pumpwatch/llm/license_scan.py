"""License notices found by conditional compression.

A block that repeats a license notice compresses to almost nothing once the compressor
has read that notice. Every candidate block is compressed alone and then with each
template as a zstandard dictionary; the template that saves most wins. The winner counts
only if the saving is a good part of the template's own size, and its wording is there: word by word, the differences must leave all of its
distinguishing words (names and version numbers) in place.
"""

from __future__ import annotations

import re
from difflib import SequenceMatcher
from functools import lru_cache

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Short notices as they stand at the head or foot of published texts, by SPDX identifier.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "MIT": "Released under the MIT License.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3.",
    "AGPL-3.0": "This work is licensed under the GNU Affero General Public License, version 3.",
    "MPL-2.0": "This work is subject to the terms of the Mozilla Public License, v. 2.0.",
    "BSD-3-Clause": "Released under the BSD 3-Clause License.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-ND-4.0": "Licensed under CC BY-ND 4.0.",
    "CC-BY-NC-SA-4.0": "Licensed under CC BY-NC-SA 4.0.",
    "CC-BY-NC-ND-4.0": "Licensed under CC BY-NC-ND 4.0.",
    "CC0-1.0": "Dedicated to the public domain under CC0 1.0.",
}
# Words any notice may have; all other words of a template distinguish it.
COMMON = set("a and are dedicated domain is license licensed of public released subject terms the this to under v version work".split())

_GNU = (
    "This {what} is free software; you can redistribute it and/or modify it under the terms of the GNU {name} General Public License as published "
    "by the Free Software Foundation; either version {version} of the License, or (at your option) any later version."
)
_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "
    "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
    "documentation and/or other materials provided with the distribution."
)
# Headings, standard file headers and license texts, with the words that distinguish them.
TEXTS = [
    ("MIT", "MIT License", "mit"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "
     '"Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, '
     "distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
     "following conditions: The above copyright notice and this permission notice shall be included in all copies or substantial portions of the "
     "Software.", "permission granted charge merge sublicense sell"),
    ("BSD-2-Clause", "BSD 2-Clause License", "bsd 2-clause"),
    ("BSD-2-Clause", _BSD, "redistribution source binary retain reproduce"),
    ("BSD-3-Clause", "BSD 3-Clause License", "bsd 3-clause"),
    ("BSD-3-Clause", _BSD + " 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
     "derived from this software without specific prior written permission.", "redistribution source binary retain reproduce neither endorse"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004", "apache 2.0"),
    *((f"CC-{kind}-{version}", text, f"{words} {version}")
      for kind, name in (("BY", ""), ("BY-SA", "-ShareAlike"), ("BY-NC", "-NonCommercial"), ("BY-ND", "-NoDerivatives"),
                         ("BY-NC-SA", "-NonCommercial-ShareAlike"), ("BY-NC-ND", "-NonCommercial-NoDerivatives"))
      for version, region in (("4.0", "International"), ("3.0", "Unported"))
      for text, words in ((f"License: CC {kind} {version}", f"cc {kind.lower()}"), (f"Lizenziert unter CC {kind} {version}.", f"cc {kind.lower()}"),
                          (f"Creative Commons Attribution{name} {version} {region} License", f"creative commons attribution{name.lower()}"))),
    ("ISC", "ISC License", "isc"),
    ("Unlicense", "This is free and unencumbered software released into the public domain.", "unencumbered"),
    ("GFDL-1.3", "GNU Free Documentation License, Version 1.3", "gnu free documentation 1.3"),
    ("GPL-3.0", "Licensed under GPLv3.", "gplv3"),
    ("GPL-2.0", "Licensed under GPLv2.", "gplv2"),
    *((name, f"SPDX-License-Identifier: {name}", f"spdx-license-identifier {name.lower()}")
      for name in ("MIT", "ISC", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "MPL-2.0", "Unlicense")),
    ("MPL-2.0", "Mozilla Public License Version 2.0", "mozilla 2.0"),
    *((f"{short}GPL-{version}.0".replace("2.1.0", "2.1"), text.format(what=what, name=name, version=version).replace("  ", " "), f"gnu {name.lower()} general {version}")
      for short, what, name, version in (("", "program", "", "2"), ("", "program", "", "3"), ("L", "library", "Lesser", "2.1"), ("L", "library", "Lesser", "3"), ("A", "program", "Affero", "3"))
      for text in (_GNU, "GNU {name} General Public License Version {version}")),
]
# These make another license of the GNU General Public License.
VARIANTS = {"lesser", "affero"}

# Every template holds one of these, so a block without them is no candidate.
ANCHOR = r"(?i)licen[sc]e|public domain|\bgplv[23]\b|redistribution\s+and\s+use|CC[ -](?:BY|0)"

# Bytes saved, as a share of the template compressed alone, that make a template a winner.
SAVING = 0.3
LEVEL = 3

WORDS = re.compile(r"[a-z0-9]+(?:[.-][a-z0-9]+)*").findall


@lru_cache(maxsize=1)
def _templates() -> tuple[zstandard.ZstdCompressor, list[tuple]]:
    """A plain compressor and, per template, its license, words, distinguishing words, size and compressor."""
    plain = zstandard.ZstdCompressor(level=LEVEL)
    known = [(name, text, set(WORDS(text.lower())) - COMMON) for name, text in TEMPLATES.items()] + [(n, t, set(w.split())) for n, t, w in TEXTS]
    frame, out = len(plain.compress(b"")), []
    for name, text, needed in known:
        data = text.lower().encode()
        primed = zstandard.ZstdCompressor(level=LEVEL, dict_data=zstandard.ZstdCompressionDict(data, dict_type=zstandard.DICT_TYPE_RAWCONTENT))
        out.append((name, WORDS(text.lower()), needed, len(plain.compress(data)) - frame, primed))
    return plain, out


def _missing_words(template: list[str], block: list[str]) -> set[str]:
    matcher = SequenceMatcher(None, template, block, autojunk=False)
    return {w for tag, a, b, _, _ in matcher.get_opcodes() if tag != "equal" for w in template[a:b]}


def identify(block: str) -> tuple[str, float] | None:
    """The license a block names and the share of its template that the block repeats; None if it names none."""
    data = " ".join(block.lower().split()).encode()
    plain, templates = _templates()
    alone, words = len(plain.compress(data)), WORDS(data.decode())
    there = set(words)
    # the dearer wording check is for templates whose distinguishing words are there at all
    likely = [(len(primed.compress(data)), name, wording, needed, size) for name, wording, needed, size, primed in templates if needed <= there]
    for length, name, wording, needed, size in sorted(likely, key=lambda t: t[:2]):
        saved = min(1.0, (alone - length) / size)
        if saved < SAVING or "general" in needed and VARIANTS & there - needed:
            continue
        if "mit" in needed and not re.search(r"\bMIT\b|\bthe mit\b", block):
            continue  # a German word
        if not _missing_words(wording, words) & needed:
            return name, saved
    return None


SENTENCE_END = re.compile(r"(?<=[.!?])\s+(?=[^\W\d_a-z])")
LINE_END = re.compile(r"\n")
# List items belong to the paragraph before them.
PARAGRAPH_END = re.compile(r"\n[ \t\r]*\n(?!\s*(?:\d+[.)]|[*•-]|\(\w\)|Neither)\s)")


def _spans(text: str, end: re.Pattern, spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The parts of ``spans`` between matches of ``end`` that hold an anchor."""
    out = []
    for start, stop in spans:
        for cut in end.finditer(text, start, stop):
            out.append((start, cut.start()))
            start = cut.end()
        out.append((start, stop))
    return [(a, b) for a, b in out if re.search(ANCHOR, text[a:b])]


def notices(text: str) -> list[tuple[int, str, float, str]]:
    """(line, license, saved, notice) of one text: sentences of single lines first, then wrapped ones, then whole paragraphs."""
    paragraphs = _spans(text, PARAGRAPH_END, [(0, len(text))])
    found: list[tuple[int, int, str, float]] = []
    for blocks in (_spans(text, SENTENCE_END, _spans(text, LINE_END, paragraphs)), _spans(text, SENTENCE_END, paragraphs), paragraphs):
        for a, b in dict.fromkeys(blocks):
            if not any(a < end and start < b for start, end, _, _ in found) and (named := identify(text[a:b])):
                found.append((a + len(text[a:b]) - len(text[a:b].lstrip()), b, *named))
    return [(text.count("\n", 0, a) + 1, name, saved, text[a:b].strip()) for a, b, name, saved in sorted(found)]


def license_notices(docs: DataFrame) -> DataFrame:
    """(doc_id, line, license, saved, notice) for every license notice in ``docs`` (doc_id, text).

    ``line`` is where the notice starts, from 1; of a wrapped notice whose license one line
    names, that line is reported. Repeated rows report their notices each;
    NULL and empty texts have none.
    """
    def run(batches):
        for batch in batches:
            rows = [(i, *n) for i, text in enumerate(batch.column("text").to_pylist()) for n in notices(text)]
            at, line, name, saved, notice = zip(*rows) if rows else [()] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(at, pa.int64())), pa.array(line, pa.int32()), pa.array(name, pa.string()), pa.array(saved, pa.float64()), pa.array(notice, pa.string())],
                ["doc_id", "line", "license", "saved", "notice"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").filter(F.col("text").rlike(ANCHOR)).mapInArrow(run, f"doc_id {kind}, line int, license string, saved double, notice string")
