"""Encoding and decoding against the tokenizers library."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from helpers import documents
from tokenizers import Tokenizer

from fareflow.llm import bpe

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(PATH), reason="TOKENIZER_DIR has no vocabulary file")


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


def made_up_texts():
    """Random strings of letters, spaces, quotes and other signs, and a few fixed odd ones."""
    rng = random.Random(11)
    parts = ["the", " and", "ing", "'s", "'ll", "'", "''re", "'S", " ", "  ", "\n", "\t", "é", "ß", "中文", "😀", "12", "½",
             "!", "...", "<|endoftext|>", "<|endof", " ", "\x1c", " ", "x", "er", "un", "0", "-", "á"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(1, 40))) for _ in range(3000)]
    return texts + ["", " ", "a" * 3000, " " * 700 + "x", "=" * 999, "ab" * 900, "\n" * 300, "don't we've she'll I'm he'd 'tis 'sx"]


def test_ids_equal_the_library(library):
    texts = made_up_texts()
    raw = [t.encode() for t in texts]
    offsets = np.concatenate([[0], np.cumsum([len(r) for r in raw])])
    machine = bpe.Transducer(PATH)
    got = bpe.encode_texts(machine, np.frombuffer(b"".join(raw), np.uint8), offsets)
    for text, ids in zip(texts, got, strict=True):
        assert ids == library.encode(text, add_special_tokens=False).ids, repr(text[:80])
        assert "".join(machine.decode(ids)) == text


def test_long_pieces_stream_in_constant_memory(library):
    machine = bpe.Transducer(PATH)
    rng = random.Random(2)
    for letters in ("a", "ab", "thiner", "abcdefghijklmnopqrstuvwxyz"):
        text = "".join(rng.choice(letters) for _ in range(6000))
        chunks = [text[i:i + 100].encode() for i in range(0, 6000, 100)]
        parts = list(machine.stream(chunks))
        assert sum(parts, []) == library.encode(text, add_special_tokens=False).ids
        assert len(parts) > 10


def test_every_token_encodes_to_itself():
    machine = bpe.Transducer(PATH)
    assert all(machine.pieces[piece] == (i,) for piece, i in machine.ids.items())


def test_rows_without_text(spark):
    docs = documents(spark, [None, "", "It's"]).withColumnRenamed("source", "IDS")
    rows = bpe.encode_and_decode(docs, PATH).orderBy("doc_id").collect()
    assert [(r.ids, r.decoded) for r in rows] == [([], ""), ([], ""), ([1026, 338], "It's")]
    assert bpe.encode_and_decode(docs.limit(0), PATH).count() == 0


def test_tokenized_documents_keep_their_columns(spark, library):
    docs = documents(spark, ["two words", None, "é"]).withColumnRenamed("source", "decoded")
    got = bpe.tokenize_documents(spark, docs, "")
    assert got.columns == [*docs.columns, "ids"]
    for r in got.collect():
        assert r.ids == library.encode(r.text or "", add_special_tokens=False).ids and r.decoded == "s0"
