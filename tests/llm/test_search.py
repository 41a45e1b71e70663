"""Ranked search against scoring every document for every item."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
from helpers import documents, words

from fareflow.llm import search

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def best_by_hand(docs, items, k):
    """Item, rank, document and score, from every pair of a document and an item."""
    counts = [(d, Counter(terms(t))) for d, t in docs]
    number, length = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    holders = Counter(t for _, c in counts for t in c)
    rows = []
    for item, text in items:
        scores = []
        for d, c in counts:
            damping = 75 + 25 * sum(c.values()) * number // max(1, length)
            score = sum(math.floor(1000 * math.log((2 * number + 2) / (2 * holders[t] + 1)))
                        * (1_000_000_000 * c[t] // (1000 * c[t] + 12 * damping)) for t in terms(text) if c[t])
            if score > 0 and d is not None:
                scores.append((-score, d))
        rows += [(item, rank, d, -s) for rank, (s, d) in enumerate(sorted(scores)[:k], 1)]
    return sorted(rows)


def searched(spark, texts, queries, k):
    docs = documents(spark, texts).withColumnRenamed("lang", "row").withColumnRenamed("source", "TERMS")
    items = spark.createDataFrame(queries, "item_id long, text string, score string")
    return sorted(tuple(r) for r in search.ranked_search(docs, items, k).collect())


def test_ranks_equal_a_search_of_every_pair(spark, monkeypatch):
    monkeypatch.setattr(search, "BLOCK_TERMS", 20)  # several blocks of queries
    monkeypatch.setattr(search, "CELLS", 40)
    texts = [" ".join(words(i, 3 + 11 * (i % 9), 60)) for i in range(150)]
    texts += [texts[3]] * 30 + [None, "", "...", "Ärger Über-all w1W2", "w1 " * 70_000, "w5 " * 9]
    queries = [(i, " ".join(words(500 + i, 1 + i, 90)), "") for i in range(12)]
    queries += [(50, texts[3] + " " + texts[3], ""), (51, None, ""), (52, "unseen", ""), (53, "ÜBER-ALL", ""), (54, "w1 W1", "")]
    got = searched(spark, texts, queries, 7)
    assert got == best_by_hand(list(enumerate(texts)), [q[:2] for q in queries], 7)
    assert [r[2] for r in got if r[0] == 50][:4] == [3, 150, 151, 152]  # copies tie, the smallest ids win


def test_no_documents_items_or_ids(spark):
    assert searched(spark, [], [(1, "a", "")], 5) == []
    assert searched(spark, ["a b"], [], 5) == []
    queries = [(None, "a", ""), (2, "B", ""), (2, "B", ""), (2, "c", "")]
    assert searched(spark, ["a b", "c", "d"], queries, 5) == best_by_hand([(0, "a b"), (1, "c"), (2, "d")], [(2, "b c")], 5)


def test_bounds_are_never_below_the_scores():
    rng = np.random.default_rng(3)
    terms_of = [np.unique(rng.integers(-2**63, 2**63 - 1, 40) // 2**47 * 2**47 + rng.integers(0, 9, 40)) for _ in range(20)]
    entries, sizes = [], []
    for own in terms_of:
        coordinates = np.unique(own.view(np.uint64) >> np.uint64(48))
        entries.append((coordinates << np.uint64(16) | np.uint64(2)).astype(np.uint32).view(np.int32))
        sizes.append(len(coordinates))
    shard = {"rows": np.arange(20), "ids": np.arange(20)[::-1].copy(), "dampings": np.full(20, 90), "sizes": np.array(sizes),
             "entries": np.concatenate(entries)}
    asked = np.zeros(60, search.QUERY)
    asked["item_id"], asked["term"] = np.repeat([7, 8], 30), np.concatenate([terms_of[4][:30], terms_of[9][:30]])
    asked["weight"], asked["last"] = rng.integers(1, 9000, 60), -2**63
    found = {(i, r): b for i, r, _, b in zip(*search.upper_bounds(shard, asked, None), strict=True)}
    for item in (7, 8):
        own = asked[asked["item_id"] == item]
        for row, held in enumerate(terms_of):
            score = int((own["weight"] * search.impact(2, 90))[np.isin(own["term"], held)].sum())
            assert found.get((item, row), 0) >= score
