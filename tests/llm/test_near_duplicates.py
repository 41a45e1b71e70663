"""Near-duplicate groups against all pairs compared one by one."""

from __future__ import annotations

import random
import re

import pytest
from helpers import documents, words

from fareflow.llm import near_duplicates as nd


def shingle_set(text, size):
    tokens = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not tokens:
        return set()
    return {tuple(tokens[i:i + size]) for i in range(max(1, len(tokens) - size + 1))}


def expected(texts, size, percent):
    sets = [shingle_set(t, size) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return [(i, len(s), g) for i, (s, g) in enumerate(zip(sets, group))]


def varied_texts():
    """Made-up texts: copies with a few words changed, exact copies, and odd ones."""
    rng = random.Random(7)
    texts = []
    for seed in range(12):
        base = words(seed, rng.choice([4, 30, 120, 300]))
        for _ in range(rng.choice([1, 3, 12])):
            copy = list(base)
            for _ in range(rng.randrange(0, 1 + len(base) // 25)):
                copy[rng.randrange(len(copy))] = f"x{rng.randrange(10**6)}"
            texts.append(" ".join(copy))
    texts += [texts[0].upper(), None, "", " \n\t", "one", "One", "one two", "é É", texts[3], texts[3] + " \x0b"]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("size,percent", [(3, 85), (5, 80)])
def test_groups_equal_those_of_all_pairs(spark, size, percent):
    texts = varied_texts()
    got = nd.near_duplicate_groups(documents(spark, texts), size, percent)
    assert sorted(map(tuple, got.collect())) == expected(texts, size, percent)


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(nd, "BLOCK_SHINGLES", 300)
    texts = varied_texts()
    got = nd.near_duplicate_groups(documents(spark, texts), 3, 85)
    assert sorted(map(tuple, got.collect())) == expected(texts, 3, 85)


def test_rows_without_id_and_an_empty_table(spark):
    rows = spark.createDataFrame([(None, "a b c d"), (5, "a b c d"), (5, "a b c d"), (3, "a b c d")],
                                 "doc_id long, text string")
    assert sorted(nd.near_duplicate_groups(rows).collect(), key=str) == [(3, 1, 3), (5, 1, 3), (5, 1, 3), (None, 1, None)]
    assert nd.near_duplicate_groups(rows.limit(0)).count() == 0
