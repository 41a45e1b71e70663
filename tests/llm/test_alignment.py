"""Token alignment against both libraries and a plain count of all links."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
from helpers import documents, words
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from fareflow.llm import alignment
from fareflow.llm.bpe import byte_characters
from fareflow.llm.text import default_tokenizer

PATHS = default_tokenizer("byte_bpe_50k.json"), default_tokenizer("piece_bpe_32k.model")


def aligned_by_hand(texts):
    """For each text its tokens, groups as text and links, with whole texts encoded."""
    first, second, as_bytes = Tokenizer.from_file(PATHS[0]), SentencePieceProcessor(model_file=PATHS[1]), byte_characters()
    first.encode_special_tokens = True
    for text in texts:
        a = first.encode(" " + (text or ""), add_special_tokens=False)
        b = second.encode(text or "")
        a_bytes = [bytes(as_bytes[c] for c in t) for t in a.tokens]
        b_bytes = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()
                   for i, p in zip(b, map(second.id_to_piece, b), strict=True)]
        if not text or b"".join(a_bytes) != (" " + text).encode() or b"".join(b_bytes) != (" " + text).encode():
            yield 0, 0, "", []
            continue
        a_ends, b_ends = (np.cumsum([*map(len, t)]).tolist() for t in (a_bytes, b_bytes))
        groups, links, i, j = [], [], 0, 0
        for end in sorted({*a_ends} & {*b_ends}):
            k, m = a_ends.index(end, i) + 1, b_ends.index(end, j) + 1
            groups.append(",".join(map(str, a.ids[i:k])) + "|" + ",".join(map(str, b[j:m])))
            links.append((a.ids[k - 1], b[m - 1]))
            i, j = k, m
        yield len(a.ids), len(b), ";".join(groups), links


def test_alignment_equals_one_of_whole_texts(spark, monkeypatch):
    monkeypatch.setattr(alignment, "PART", 40)  # several parts of the hash function
    rng = random.Random(4)
    parts = ["the ", "isn't ", "Ünï", "code ", "  ", "\n", "\t ", "1234 ", "漢字", "😀 ", "<s>", "<|endoftext|>", "a", " ", ".", "\x00"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(120)]
    texts += [None, "", " ", "with ▁ sign", "<0x41>", "same text", "same text", "x" * 3000, " ".join(words(1, 5_000)), "é " * 9]
    docs = documents(spark, texts).withColumnRenamed("lang", "row").withColumnRenamed("source", "Pairs").repartition(4)
    got = {r.doc_id: r for r in alignment.aligned_tokens(docs, *PATHS).collect()}
    expected = [*aligned_by_hand(texts)]
    counts = Counter(link for *_, links in expected for link in links)
    best = Counter()
    for (_, b), count in counts.items():
        best[b] = max(best[b], count)
    for i, (n_a, n_b, groups, links) in enumerate(expected):
        digest = hashlib.sha256(groups.encode()).hexdigest() if groups else ""
        totals = sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links)
        assert tuple(got[i]) == (i, n_a, n_b, len(links), len(links), *totals, digest), texts[i]
    texts = alignment.align_texts(docs, *PATHS, with_groups=True)
    assert {r.doc_id: r.groups for r in texts.collect()} == {i: e[2] for i, e in enumerate(expected)}
    table = alignment.table_rows(alignment.pair_counts(texts)[0])
    assert {(r.a_id, r.b_id): r["count"] for r in table.collect()} == counts


def test_hash_numbers_are_a_permutation():
    for size in (0, 1, 2, 5000):
        keys = np.random.default_rng(size).choice(10**9, size, replace=False)
        numbers = alignment.hash_numbers(keys, *alignment.perfect_hash(keys))
        assert sorted(numbers) == [*range(size)]


def test_no_documents(spark):
    assert alignment.aligned_tokens(documents(spark, []), *PATHS).collect() == []
