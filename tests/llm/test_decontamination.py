"""Test-set passages against a word-by-word search."""

from __future__ import annotations

import random
import re

import numpy as np
from helpers import documents, words

from fareflow.llm import decontamination as dc

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def tokens(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(texts, items, size):
    windows = {}
    for item, text in items:
        own = tokens(text) if item is not None else []
        for i in range(max(1, len(own) - size + 1) if own else 0):
            windows.setdefault(tuple(own[i:i + size]), set()).add(item)
    rows = []
    for doc, text in enumerate(texts):
        own, hit, found = tokens(text), set(), set()
        for i in range(len(own)):
            for n in range(1, size + 1):
                if (at := tuple(own[i:i + n])) in windows and len(at) == n:
                    hit |= set(range(i, i + n))
                    found |= windows[at]
        rows.append((doc, len(own), len(hit), sorted(found)))
    return rows


def example():
    """Made-up items and texts that quote them: whole, in part, overlapping, and across texts."""
    rng = random.Random(3)
    items = [(i, " ".join(words(50 + i, 25, 60))) for i in range(8)]
    items += [(90, "Seven, short words!"), (91, None), (92, "..."), (None, "w1 w2"), (3, "w5 w6 w7"), (4, items[2][1])]
    texts = [None, "", "?!", "seven short", "words seven", "SEVEN-SHORT words seven short words"]
    for i in range(40):
        own = words(i, rng.choice([3, 40, 200]), 60)
        quoted = (items[rng.randrange(8)][1]).split()
        a = rng.randrange(20)
        own[len(own) // 2:len(own) // 2] = quoted[a:a + rng.randrange(25)]
        texts.append(rng.choice([" ", "\n", ", "]).join(own))
    return items, texts + [items[0][1]] * 3 + ["été " + items[1][1] + "é"]


def test_counts_and_items_equal_a_plain_search(spark, monkeypatch):
    items, texts = example()
    table = spark.createDataFrame(items, "item_id long, text string")
    for limit in (dc.PHRASE_BYTES, 300):  # all phrases at once, and a few at a time
        monkeypatch.setattr(dc, "PHRASE_BYTES", limit)
        got = dc.passages(documents(spark, texts), table, 5).collect()
        assert sorted((r.doc_id, r.n_words, r.n_hit, sorted(r["items"])) for r in got) == expected(texts, items, 5)


def test_removal_cuts_spans_and_keeps_the_rest(spark):
    table = spark.createDataFrame([(1, "alpha beta gamma delta")], "item_id long, text string")
    texts = ["One. Alpha beta; gamma delta beta gamma two", "alpha beta", None, "é alpha beta gamma é"]
    docs = documents(spark, texts).withColumnRenamed("source", "n_hit")
    got = dc.remove_passages(docs, table, 3)
    assert got.columns == docs.columns
    assert [r.text for r in got.orderBy("doc_id").collect()] == ["One.  beta gamma two", "alpha beta", "", "é  é"]
    assert dc.passages(docs, table.limit(0)).where("n_hit > 0").count() == 0
    assert dc.passages(docs.limit(0), table).count() == 0


def test_suffix_order_is_that_of_sorted_suffixes():
    rng = np.random.default_rng(1)
    for high in (2, 3, 30):
        symbols = np.append(rng.integers(0, high, 300), 0)
        key = [(0, i) if s == 0 else (1, int(s)) for i, s in enumerate(symbols)]
        assert dc.suffix_order(symbols).tolist() == sorted(range(len(symbols)), key=lambda i: key[i:])
