"""Repeated passages against a word-by-word comparison of all runs of sentences."""

from __future__ import annotations

import random

from helpers import documents, words

from fareflow.llm import sentences


def prose(seed, count):
    """Made-up sentences of 3 to 12 words."""
    rng = random.Random(seed)
    return [" ".join(words(rng.random(), rng.randrange(3, 13), 3000)).capitalize() + "." for _ in range(count)]


def test_later_copies_of_a_passage_go(spark):
    passage = " ".join(prose("p", 9))
    texts = [" ".join(prose(i, 8)) for i in range(12)]
    expected = list(texts)
    for i in (3, 5, 9):
        head, tail = " ".join(prose(f"h{i}", 3)), " ".join(prose(f"t{i}", 3))
        texts[i] = f"{head} {passage.upper() if i == 9 else passage} {tail}"
        expected[i] = texts[i] if i == 3 else f"{head} {tail}"
    texts += [f"{passage}\n{passage}", None, "", "?"]
    expected += ["", "", "", "?"]
    got = sentences.remove_repeated_passages(documents(spark, texts).withColumnRenamed("source", "N_removed"))
    assert [r.text for r in got.orderBy("doc_id").collect()] == expected


def test_a_text_keeps_one_of_its_own_passages(spark):
    passage = " ".join(prose("q", 6))
    rows = spark.createDataFrame([(None, f"{passage} {passage}"), (1, passage), (1, passage)], "doc_id long, text string")
    got = sentences.remove_repeated_passages(rows).collect()
    assert [r.text.strip() for r in got] == [passage] * 3
    assert sentences.remove_repeated_passages(rows.limit(0)).count() == 0


def test_fifty_shared_words_are_found_in_any_text(spark):
    """Passages without full stops in the middle of other text, on lines of their own, and stock phrases."""
    texts, shared = [], []
    for i in range(150):
        passage = words(f"p{i}", 30 if i % 3 == 2 else 50, 10**9)
        between = "\n" if i % 3 == 1 else " "
        shared.append(passage)
        texts += [between.join(" ".join(part) for part in (words(f"{i}{n}a", 40, 10**9), passage, words(f"{i}{n}b", 40, 10**9)))
                  for n in range(2)]
    got = [r.text.split() for r in sentences.remove_repeated_passages(documents(spark, texts)).orderBy("doc_id").collect()]
    for i, passage in enumerate(shared):
        first, later = texts[2 * i].split(), texts[2 * i + 1].split()
        assert got[2 * i] == first
        assert [w for w in got[2 * i + 1] if w not in passage] == later[:40] + later[-40:]
        left = len(got[2 * i + 1]) - 80
        assert left <= 12 if i % 3 == 0 else left == (0 if i % 3 == 1 else 30)
