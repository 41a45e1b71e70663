"""Finds license statements in texts by patience alignment with known templates.

Words that occur once in the template and once in a stretch of text are anchors.
The longest run of anchors in the same order is kept, and the gaps between them are
aligned the same way, down to gaps without anchors.  The share of template words
matched is the coverage, so a statement is found with words changed or missing.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from fareflow.llm.text import ALPHANUMERIC, with_results, word_hashes

COVERAGE = 0.8

#: Statements as licensors ask for them, and as they are commonly put.
TEMPLATES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0"],
    "GPL-3.0": ["licensed under the GNU General Public License, version 3",
                "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                "General Public License as published by the Free Software Foundation, either version 3 of the License, "
                "or (at your option) any later version."],
    "MIT": ["Released under the MIT License", "Licensed under the MIT License",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
            "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
            "copies of the Software, and to permit persons to whom the Software is furnished to do so"],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
}

WORD = re.compile(r"[0-9a-z\x80-\U0010ffff]+")


def align(text: list[str], template: list[str]) -> list[tuple[int, int]]:
    """Pairs of equal words, rising in both: patience alignment of two word lists."""
    matched, open_gaps = [], [(0, len(text), 0, len(template))]
    while open_gaps:
        a, b, c, d = open_gaps.pop()
        while a < b and c < d and text[a] == template[c]:
            matched.append((a, c))
            a, c = a + 1, c + 1
        once = {w for w, n in Counter(template[c:d]).items() if n == 1}
        here = Counter(w for w in text[a:b] if w in once)
        place = {w: i for i, w in enumerate(template[c:d], c)}
        anchors = longest_rising([(i, place[w]) for i, w in enumerate(text[a:b], a) if here[w] == 1])
        if anchors:
            for (i, j), (k, m) in zip([(a - 1, c - 1), *anchors], [*anchors, (b, d)], strict=True):
                open_gaps.append((i + 1, k, j + 1, m))
            matched += anchors
    return sorted(matched)


def longest_rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest choice of pairs, given by rising first value, whose second values rise too (patience sorting)."""
    tops: list[int] = []
    chosen: list[int] = []
    links = []
    for k, (_, value) in enumerate(pairs):
        pile = bisect_left(tops, value)
        links.append(chosen[pile - 1] if pile else -1)
        tops[pile:pile + 1], chosen[pile:pile + 1] = [value], [k]
    at, result = chosen[-1] if chosen else -1, []
    while at >= 0:
        result.append(pairs[at])
        at = links[at]
    return result[::-1]


def find_statements(text: list[str], templates: list[tuple[str, list[str]]]) -> list[tuple[str, int, int, float]]:
    """License, first and last word (exclusive) and coverage of each statement; of overlapping ones the longest match.

    Stretches to align start where a word of the template would put its beginning, so
    that each of several equal statements is found.
    """
    found = []
    for name, template in templates:
        rare = {w: i for i, w in enumerate(template) if len(w) > 4 and template.count(w) == 1}
        rare = rare or {w: i for i, w in enumerate(template)}
        slack, done = 1 + len(template) // 8, -1
        begins = Counter((i - rare[w]) // slack for i, w in enumerate(text) if w in rare)
        for step in sorted(begins):
            begin = max(0, step * slack - slack, done)
            if begins[step] + begins[step + 1] < len(rare) / 3:
                continue
            pairs = align(text[begin:(step + 2) * slack + len(template)], template)
            if len(pairs) >= COVERAGE * len(template):
                done = begin + pairs[-1][0] + 1
                found.append((len(pairs), name, begin + pairs[0][0], done, len(pairs) / len(template)))
    kept: list[tuple[str, int, int, float]] = []
    for _, *match in sorted(found, key=lambda f: (-f[0], f[1:])):
        if all(match[2] <= k[1] or match[1] >= k[2] for k in kept):
            kept.append(tuple(match))
    return sorted(kept, key=lambda k: k[1:])


def scan_licenses(docs: DataFrame, templates: dict[str, list[str]] | None = None) -> DataFrame:
    """``doc_id`` and ``licenses``, the statements in each text: license, first and last word (exclusive), coverage.

    Words are letters and digits in lower case.  A null text has no statements.
    """
    known = [(name, WORD.findall(text.lower())) for name, texts in (templates or TEMPLATES).items() for text in texts]
    encoded = [np.frombuffer(" ".join(words).encode(), np.uint8) for _, words in known]
    hashed = [word_hashes(text, np.array([0, len(text)]), ALPHANUMERIC)[0] for text in encoded]
    signs = np.unique(np.concatenate(hashed))
    times = np.array([np.bincount(np.searchsorted(signs, words), minlength=len(signs)) for words in hashed])
    least = COVERAGE * times.sum(axis=1)

    def scanned(data, offsets):
        words, starts, ends, firsts = word_hashes(data, offsets, ALPHANUMERIC)
        at = np.flatnonzero(np.isin(words, signs))
        present = np.zeros((len(offsets) - 1, len(signs)), np.int64)
        present[np.searchsorted(firsts, at, "right") - 1, np.searchsorted(signs, words[at])] = 1
        result: list[list] = [[] for _ in range(len(offsets) - 1)]
        # The others lack so many words of every template that no alignment could cover enough of it.
        for row in np.flatnonzero((present @ times.T >= least).any(axis=1)).tolist():
            text = data[offsets[row]:offsets[row + 1]].tobytes().decode()
            own = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
            result[row] = [dict(zip(("license", "first_word", "end_word", "coverage"), s, strict=True))
                           for s in find_statements(own, known)]
        return [result]

    return with_results(docs, "licenses array<struct<license:string,first_word:int,end_word:int,coverage:double>>",
                        scanned, ["doc_id"])


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License statements in every document."""
    return scan_licenses(spark.read.parquet(f"{data_dir}/documents.parquet"))
