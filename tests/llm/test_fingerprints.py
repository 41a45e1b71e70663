"""Fingerprints: sums of paragraphs, and neighbours across ranges against a plain loop."""

from __future__ import annotations

import hashlib

import numpy as np
from helpers import documents, words

from fareflow.llm import fingerprints as fp


def fingerprint(*texts):
    raw = [t.encode() for t in texts]
    return fp.fingerprint_vectors(np.frombuffer(b"".join(raw), np.uint8), np.cumsum([0, *map(len, raw)]))


def test_paragraphs_add_up_in_any_order():
    a, b, both, turned = (v.tobytes() for v in fingerprint("one two", "three\nfour é", "one two\nthree\nfour é", "four é\n\none two\nthree"))
    assert both == turned == fp.combine(a, b)
    assert fp.combine(both, b, -1) == a
    assert len({a, b, both, *(v.tobytes() for v in fingerprint("One two", "two one", ""))}) == 6


def test_one_word_repeated_very_often_still_counts():
    vectors = fingerprint("again " * 48_000, "again " * 32_000 + " ".join(words(1, 16_000, 5000)))
    assert fp.likeness(vectors[:1], vectors[1:])[0] > 0.8


def test_every_text_is_compared_with_the_next(spark):
    texts = [None, "", "ab", "é" * 7] + [" ".join(words(i, 5 + 17 * i % 300, 5000)) for i in range(60)]
    got = {r.doc_id: r for r in fp.compared_with_edits(documents(spark, texts, first_id=3)).collect()}
    assert len(got) == len(texts)
    plain = [t or "" for t in texts]
    for i, text in enumerate(plain):
        after, count = plain[i - 1], len(text) // 3
        edited = text[:len(text) - count] + after[:count]
        row = got[i + 3]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert row.fingerprint == fingerprint(text)[0].tobytes().hex()
        assert row.edited_fingerprint == fingerprint(edited)[0].tobytes().hex()
        if len(text) > 300:
            assert row.near_edited > 0.4 > row.near_next


def test_few_repeated_and_missing_rows(spark):
    one = fp.compared_with_edits(documents(spark, ["abcdef"])).collect()
    assert [(r.n_chars, r.near_next) for r in one] == [(6, 1.0)]
    rows = spark.createDataFrame([(None, "x y z"), (2, "b"), (2, "a"), (2, "a"), (1, None)], "doc_id long, text string")
    assert fp.compared_with_edits(rows).count() == 5
    assert fp.compared_with_edits(rows.limit(0)).count() == 0
