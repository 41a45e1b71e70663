"""License statements by alignment: changed, repeated and missing ones."""

from __future__ import annotations

import re
from itertools import combinations

from helpers import documents, words

from fareflow.llm import licenses


def test_longest_rising_equals_brute_force():
    for seed in range(40):
        pairs = list(enumerate(int(w[1:]) for w in dict.fromkeys(words(seed, 9, 30))))
        best = max(len(c) for n in range(len(pairs) + 1) for c in combinations(pairs, n)
                   if all(a[1] < b[1] for a, b in zip(c, c[1:])))
        found = licenses.longest_rising(pairs)
        assert len(found) == best and found == sorted(found, key=lambda p: p[1])


def test_alignment_pairs_equal_words_in_order():
    text, template = "a b x the c d the e".split(), "a b the c the d e".split()
    pairs = licenses.align(text, template)
    assert all(text[i] == template[j] for i, j in pairs) and pairs == sorted(pairs)
    assert len(pairs) >= 6


def test_statements_in_documents(spark):
    prose = " ".join(words(1, 200))
    mit = licenses.TEMPLATES["MIT"][2]
    texts = [None, "", prose, f"{prose} Licensed under the Apache License, Version 2.0. {prose}",
             "Released under the MIT License.\nReleased under the MIT License.",
             mit.replace("hereby ", "").replace("merge", "mix"), "Licensed under CC BY-NC 4.0.", "a license under the bed"]
    docs = documents(spark, texts).withColumnRenamed("source", "Licenses")
    got = [[m.license for m in r.licenses] for r in licenses.scan_licenses(docs).orderBy("doc_id").collect()]
    assert got == [[], [], [], ["Apache-2.0"], ["MIT", "MIT"], ["MIT"], ["CC-BY-NC-4.0"], []]


def test_statements_without_their_longest_word(spark):
    known = [(name, text) for name, texts in licenses.TEMPLATES.items() for text in texts]
    changed = []
    for _, text in known:
        longest = max(licenses.WORD.findall(text.lower()), key=lambda w: (len(w), w))
        changed.append(re.sub(rf"\b{longest}\b", "other", text, flags=re.IGNORECASE))
    found = licenses.scan_licenses(documents(spark, changed)).orderBy("doc_id").collect()
    assert [[m.license for m in r.licenses] for r in found] == [[name] for name, _ in known]
