"""Packing into sequences: every token once, no gaps, few sequences; tokens as the tokenizers library gives them."""

from __future__ import annotations

import random
import zlib
from bisect import bisect_left, insort
from collections import Counter

import numpy as np
import pytest
from helpers import documents, words
from tokenizers import Tokenizer

from fareflow.llm import packing
from fareflow.llm import words as words_module
from fareflow.llm.text import default_tokenizer
from fareflow.llm.words import ByteLevel, Words

PATH = default_tokenizer("byte_bpe_50k.json")


def test_word_by_word_encoding_equals_that_of_whole_texts(monkeypatch):
    monkeypatch.setattr(words_module, "REMEMBERED", 300)
    rng, library = random.Random(1), Tokenizer.from_file(PATH)
    parts = ["a", "b", "the ", " ", "  ", "\n", "\t", "é", "à", " ", "　", " ", "—", "1", "23", "'s", "'ll ", ".",
             "<|endoftext|>", "<|endof", "text|>", "漢", "\x85", "😀", "\x00", "\x1c", "​"]
    machine = ByteLevel(PATH)
    known = Words(machine.encode)
    for _ in range(60):
        texts = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(40)]
        data = np.frombuffer("".join(texts).encode(), np.uint8)
        offsets = np.cumsum([0, *(len(t.encode()) for t in texts)])
        starts = machine.cuts(data, offsets)
        ids, at = known.values(0, known.look_up(data, starts))
        edges = at[np.searchsorted(starts, offsets)]
        for text, a, b in zip(texts, edges[:-1], edges[1:], strict=True):
            assert ids[a:b].tolist() == library.encode(text, add_special_tokens=False).ids, text


def best_fit(counts, limit):
    """Sequences that best fit needs: each piece, longest first, goes where the least room stays."""
    rooms, needed = [], 0
    for n in reversed(range(len(counts))):
        for _ in range(counts[n]):
            at = bisect_left(rooms, n)
            room = rooms.pop(at) if at < len(rooms) else limit
            needed += room == limit
            insort(rooms, room - n)
    return needed


@pytest.mark.parametrize("limit", [64, 1024])
def test_a_plan_uses_every_piece_and_few_sequences(limit):
    rng = np.random.default_rng(limit)
    for counts in (rng.integers(0, 90, limit + 1), rng.integers(0, 2, limit + 1), np.zeros(limit + 1, int),
                   np.eye(limit + 1, dtype=int)[limit] * 7, np.eye(limit + 1, dtype=int)[limit // 2 + 1] * 7):
        counts[0] = 0
        plan, used = packing.packing_plan(counts, limit), Counter()
        for times, pattern in plan:
            assert times > 0 and sum(pattern) <= limit
            used.update({n: times * c for n, c in Counter(pattern).items()})
        assert used == {n: c for n, c in enumerate(counts.tolist()) if c}
        assert sum(times for times, _ in plan) <= 1.01 * best_fit(counts.tolist(), limit) + 2


def test_documents_fill_sequences_without_gaps(spark):
    texts = [" ".join(words(i, 5 + 37 * (i % 40))) for i in range(160)]
    texts += [None, "", "<|endoftext|>", "x", "x", " " * 200_000, "é" * 5000, " ".join(words(3, 30_000))]
    docs = documents(spark, texts).withColumnRenamed("source", "piece").withColumnRenamed("lang", "Sequence_ID").repartition(5)
    packed = packing.pack_documents(docs, PATH, limit=256).cache()
    library, pieces = Tokenizer.from_file(PATH), sorted(packed.collect(), key=lambda r: (r.doc_id, r.piece))
    expected = {d: [*library.encode(t or "", add_special_tokens=False).ids, 2] for d, t in enumerate(texts)}
    joined = {d: [] for d in expected}
    for r in pieces:
        assert (r.start, r.length) == (len(joined[r.doc_id]), len(r.ids))
        assert r.length == 256 or r.piece == 0
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        joined[r.doc_id] += r.ids
    assert joined == expected
    sequences = {r.sequence_id: r.ids for r in packing.training_sequences(packed).collect()}
    for r in pieces:
        assert sequences[r.sequence_id][r.offset:r.offset + r.length] == r.ids
    total = sum(map(len, expected.values()))
    assert sum(map(len, sequences.values())) == total and max(map(len, sequences.values())) <= 256
    assert len(sequences) <= 1.03 * total / 256 + 1


def test_no_documents(spark):
    assert packing.pack_documents(documents(spark, []), PATH).collect() == []
