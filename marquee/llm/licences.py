"""Licence notices in documents, found by patience alignment with templates.

A place where two neighbouring template words stand together suggests where
a copy of the template may begin.  There the text is aligned with the
template: words that occur once in both are anchors, the longest run of
anchors in the same order is kept, and the gaps between them are aligned the
same way.  Coverage is the share of template words that found their place.

Notices of different licences share most of their words, so a copy counts only
if it names the same licence: same name, version and conditions.
"""

from __future__ import annotations

import re
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from marquee.sources.tables import read_feed

COVERAGE = 0.8

_FREE = ("This {work} is free software: you can redistribute it and/or modify it under the terms of the {name} as "
         "published by the Free Software Foundation, either version {version} of the License, or (at your option) "
         "any later version.")
_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, "
        "this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the "
        "above copyright notice, this list of conditions and the following disclaimer in the documentation and/or "
        "other materials provided with the distribution.")
_GNU = {"GPL": ("program", "GNU General Public License", ["1.0", "2.0", "3.0"]),
        "LGPL": ("library", "GNU Lesser General Public License", ["2.1", "3.0"]),
        "AGPL": ("program", "GNU Affero General Public License", ["3.0"])}
_CC = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
       "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
       "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}

# Notices by which texts state their licence, by SPDX identifier.  A notice without a
# version (or number of clauses) has an identifier without one.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
            "including without limitation the rights to use, copy, modify, merge, publish, distribute, "
            "sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is "
            "furnished to do so, subject to the following conditions"),
    ("ISC", "Released under the ISC License."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("BSD", "Released under the BSD License."),
    ("BSD-2-Clause", "Released under the BSD 2-Clause License."),
    ("BSD-2-Clause", _BSD),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License."),
    ("BSD-3-Clause", _BSD + " 3. Neither the name of the copyright holder nor the names of its contributors may be used "
                     "to endorse or promote products derived from this software without specific prior written "
                     "permission."),
    ("CC0-1.0", "Licensed under CC0."),
    ("CC0-1.0", "Released under CC0."),
    ("CC0-1.0", "Licensed under CC0 1.0."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring "
                "rights to this work."),
    ("Apache", "Licensed under the Apache License."),
    *((f"Apache-{v}", f"Licensed under the Apache License, Version {v}.") for v in ("1.0", "1.1", "2.0")),
    *((f"MPL-{v}", f"This Source Code Form is subject to the terms of the Mozilla Public License, v. {v}.")
      for v in ("1.0", "1.1", "2.0")),
    *((f"MPL-{v}", f"Licensed under the Mozilla Public License, Version {v}.") for v in ("1.0", "1.1", "2.0")),
    *((short, f"This work is licensed under the {name}.") for short, (_, name, _) in _GNU.items()),
    *((f"{short}-{v}", notice.format(work=work, name=name, version=v.removesuffix(".0")))
      for short, (work, name, versions) in _GNU.items() for v in versions
      for notice in ("This work is licensed under the {name}, version {version}.", _FREE)),
    *((f"CC-{short}", f"Licensed under CC {short}.") for short in _CC),
    *((f"CC-{short}-{v}", notice.format(short=short, name=name, v=v, area="International" if v == "4.0" else "Unported"))
      for short, name in _CC.items() for v in ("1.0", "2.0", "2.5", "3.0", "4.0")
      for notice in ("Licensed under CC {short} {v}.",
                     "This work is licensed under a Creative Commons {name} {v} {area} License.")),
]
# Further licences of a choice follow the first one: "under the MIT License or the Apache License".
TEMPLATES += [(name, "or " + notice.split(" under ", 1)[1]) for name, notice in TEMPLATES
              if notice.startswith(("Licensed under the", "Released under the"))]
# Words that tell licences apart.  "MIT-style" and "BSD-like" terms are other licences.
_NAMES = frozenset("mit isc bsd style like apache mozilla gnu general lesser library affero cc cc0 nc nd sa commons "
                   "attribution noncommercial sharealike noderivatives".split())
_BEFORE_VERSION = _NAMES | {"version", "v", "license", "licence"}
_VERSION = re.compile(r"v?(\d(?:\.\d)?)")
_PART = re.compile(r"v?\d+(?:\.\d+)*|[^\W_]+")
# What may follow the last aligned word and still belongs to the name.
_NAME_END = re.compile(r"(?:\.\d+)*(?:[\s,(]*\b(?:version|v)[\s.]*\d(?:\.\d)?\b|[ ,(-]+(?:nc|nd|sa|\d(?:\.\d)?)\b)*", re.I)
_SPLIT_NAMES = [(re.compile(r"\bnon[\s-]+commercial\b"), "noncommercial"),
                (re.compile(r"\bshare[\s-]+alike\b"), "sharealike"),
                (re.compile(r"\bno[\s-]*deriv(?:ative)?s?(?:[\s-]+works)?\b"), "noderivatives")]
_WORD = re.compile(r"[^\W_]+")


def longest_rising(values: list[int]) -> list[int]:
    """Positions of a longest strictly increasing subsequence."""
    tails: list[int] = []
    ends: list[int] = []
    before = [-1] * len(values)
    for i, value in enumerate(values):
        at = bisect_left(tails, value)
        before[i] = ends[at - 1] if at else -1
        tails[at:at + 1] = [value]
        ends[at:at + 1] = [i]
    path, i = [], ends[-1] if ends else -1
    while i >= 0:
        path.append(i)
        i = before[i]
    return path[::-1]


def patience_pairs(a: list[str], b: list[str]) -> list[tuple[int, int]]:
    """Positions ``(i, j)`` of equal words of ``a`` and ``b`` in a patience alignment."""
    pairs, gaps = [], [(0, len(a), 0, len(b))]
    while gaps:
        i, i_end, j, j_end = gaps.pop()
        while i < i_end and j < j_end and a[i] == b[j]:
            pairs.append((i, j))
            i, j = i + 1, j + 1
        while i < i_end and j < j_end and a[i_end - 1] == b[j_end - 1]:
            i_end, j_end = i_end - 1, j_end - 1
            pairs.append((i_end, j_end))
        if i == i_end or j == j_end:
            continue
        in_a, in_b = Counter(a[i:i_end]), Counter(b[j:j_end])
        where = {w: k for k, w in enumerate(b[j:j_end], j) if in_b[w] == 1 and in_a.get(w) == 1}
        shared = [(k, where[w]) for k, w in enumerate(a[i:i_end], i) if w in where]
        anchors = [shared[k] for k in longest_rising([y for _, y in shared])]
        if anchors:
            pairs += anchors
            edges = [(i - 1, j - 1), *anchors, (i_end, j_end)]
            gaps += [(p + 1, r, q + 1, s) for (p, q), (r, s) in zip(edges, edges[1:])]
    return sorted(pairs)


def telling_words(text: str) -> frozenset[str]:
    """The words of a notice that name its licence, version and conditions; 2.0 is version 2."""
    text = text.lower()
    for pattern, name in _SPLIT_NAMES:
        text = pattern.sub(name, text)
    words = ["", *_PART.findall(text), ""]
    told = set()
    for before, word, after in zip(words, words[1:], words[2:]):
        version = _VERSION.fullmatch(word)
        if word in _NAMES or (before, word) == ("cc", "by"):
            told.add(word)
        elif version and (before in _BEFORE_VERSION or before == "by" or after == "clause" or word[0] == "v"):
            told.add(version[1].removesuffix(".0"))
    return frozenset(told)


class LicenceScanner:
    """Finds templates in texts."""

    def __init__(self, templates: list[tuple[str, str]], coverage: float = COVERAGE):
        self._coverage = coverage
        self._templates = []
        for name, text in templates:
            words = _WORD.findall(text.lower())
            if len(words) > 1:
                after: dict[tuple[str, str], int] = {}
                for k, pair in enumerate(zip(words, words[1:])):
                    after.setdefault(pair, k)
                self._templates.append((name, words, frozenset(words), after, telling_words(text)))

    def scan(self, text: str | None) -> list[tuple[str, float, int, int, int]]:
        """``(licence, coverage, matched words, start, end)`` of each notice, in text order.

        Of notices that overlap, the one with more matched words counts, then
        the one that is covered better.
        """
        lower = (text or "").lower()
        vocabulary = set(_WORD.findall(lower))
        # With more template words missing than coverage allows, a template cannot match.
        likely = [t for t in self._templates if len(t[1]) - len(t[2] - vocabulary) >= self._coverage * len(t[1])]
        if not likely:
            return []
        # Positions must be those of the original text, which lower-casing can lengthen.
        spans = [m.span() for m in _WORD.finditer(text)]
        words = [text[a:b].lower() for a, b in spans]
        found = []
        for name, template, _, after, told in likely:
            size = len(template)
            enough, slack = self._coverage * size, size // 4 + 1
            free, widened = 0, None     # where the last copy ends; the last start with a wide window
            for start in sorted({i - after[pair] for i, pair in enumerate(zip(words, words[1:])) if pair in after}):
                if start < free - slack:
                    continue
                # Word for word first: a wider window would take in the neighbours of a copy among copies.
                low = max(start, free)
                window = words[low:start + size]
                if sum(map(str.__eq__, window, template[low - start:])) < enough:
                    if widened is not None and start - widened <= slack:
                        continue
                    widened, low = start, max(free, start - slack)
                    window = words[low:start + size + 2 * slack]
                pairs = patience_pairs(window, template)
                if len(pairs) < enough:
                    continue
                first, end = low + pairs[0][0], low + pairs[-1][0]
                if telling_words(text[spans[first][0]:_NAME_END.match(text, spans[end][1]).end()]) == told:
                    found.append((name, len(pairs) / size, len(pairs), first, end))
                    free = end + 1
        kept: list[tuple] = []          # notices that do not overlap, by (first, end, ...)
        for name, share, n, first, end in sorted(found, key=lambda m: (-m[2], -m[1], m[0], m[3])):
            at = bisect_left(kept, (first,))
            if (at == 0 or kept[at - 1][1] < first) and (at == len(kept) or kept[at][0] > end):
                insort(kept, (first, end, name, share, n))
        return [(name, share, n, spans[a][0], spans[b][1]) for a, b, name, share, n in kept]


def scan_licences(docs: DataFrame, templates: list[tuple[str, str]] | None = None,
                  coverage: float = COVERAGE) -> DataFrame:
    """One row per licence notice: ``(doc_id, licence, coverage, matched_words, start_char, end_char)``.

    ``start_char`` counts from 0 and ``end_char`` is exclusive.  Null and
    empty texts have no notices; repeated documents repeat theirs.
    """
    templates = TEMPLATES if templates is None else templates

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = LicenceScanner(templates, coverage)
        for batch in batches:
            rows = [(doc, *notice) for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
                    for notice in scanner.scan(text)]
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in rows], schema=schema)

    schema = pa.schema([("doc_id", pa.int64()), ("licence", pa.string()), ("coverage", pa.float64()),
                        ("matched_words", pa.int32()), ("start_char", pa.int32()), ("end_char", pa.int32())])
    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id bigint, licence string, coverage double, matched_words int, start_char int, end_char int")


def licences_query(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice in the documents."""
    return scan_licences(read_feed(spark, folder, "documents"))
