"""Document fingerprints that add up: homomorphic multiset hashes of a text's paragraphs.

Each paragraph is hashed to a wide vector, and a fingerprint is the sum of its
paragraphs' vectors, each lane modulo a power of two.  So the order of paragraphs
does not count, and a fingerprint follows an edit by adding or subtracting vectors.
The first lanes (modulo 2**64) tell whether two texts have the same paragraphs.
The others (modulo 2**32) get +1 or -1 for each word and the one before it; their
products estimate how much two texts have in common.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.llm.text import BYTE_VALUES, SPACED, byte_values, each_text, mix, range_hashes, runs, text_blocks

EXACT_LANES = 4
LANES = 256

_CASED = byte_values(lower=False)


def fingerprint_vectors(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A fingerprint per text as bytes: ``EXACT_LANES`` of 64 bits, then ``LANES`` of 32 bits."""
    texts = len(offsets) - 1
    starts, ends = runs(data != 10, offsets)
    hashes = range_hashes(_CASED[data], starts, ends)
    sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes + np.uint64(k)))]) for k in range(EXACT_LANES)]
    edges = np.searchsorted(starts, offsets)
    exact = np.column_stack([s[edges[1:]] - s[edges[:-1]] for s in sums])
    first, last = runs(SPACED[data], offsets)
    words = range_hashes(BYTE_VALUES[data], first, last)
    paragraph = np.searchsorted(starts, first, "right")
    before = np.where(paragraph[1:] == paragraph[:-1], words[:-1], 0) if len(words) else words
    pairs = mix(words * np.uint64(3) + np.concatenate([np.zeros(min(1, len(words)), np.uint64), before]))
    cell = (np.searchsorted(offsets, first, "right") - 1) * LANES + (pairs % np.uint64(LANES)).astype(np.int64)
    signs = np.where(pairs >> np.uint64(63), 1.0, -1.0)
    near = np.bincount(cell, signs, texts * LANES).astype(np.int64).astype(np.uint32).reshape(texts, LANES)
    return np.hstack([exact.view(np.uint8), near.view(np.uint8)])


def combine(a: bytes, b: bytes, sign: int = 1) -> bytes:
    """The fingerprint of all paragraphs of two texts, or (``sign`` -1) of the first without those of the second."""
    parts = []
    for kind, part in ((np.uint64, slice(0, 8 * EXACT_LANES)), (np.uint32, slice(8 * EXACT_LANES, None))):
        x, y = (np.frombuffer(v[part], kind) for v in (a, b))
        parts.append((x + y if sign > 0 else x - y).tobytes())
    return b"".join(parts)


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How alike the texts of two rows of fingerprints are, from 0 to 1: 1 if equal, about 0 if unrelated."""
    same = (a == b).all(1)
    x, y = (v[:, 8 * EXACT_LANES:].copy().view(np.int32).astype(float) for v in (a, b))
    size = (x * x).sum(1) + (y * y).sum(1)
    return np.where(same, 1.0, np.clip(2 * (x * y).sum(1) / np.maximum(size, 1), 0, 1))


def with_successors(docs: DataFrame, parts: int) -> DataFrame:
    """``doc_id, text, slot`` in ``parts`` ranges, each sorted by falling ``doc_id`` and followed by the row after it.

    ``slot`` is twice the number of the range, and one more for the row that only
    follows.  Each text moves once; only the first rows of ranges are doubled.  The
    first row of all follows the last.  Equal ids are sorted by text, null ids come last.
    """
    lowest = -(1 << 63)
    keyed = docs.select("doc_id", "text", F.coalesce("doc_id", F.lit(lowest)).alias("key"))
    cuts = keyed.stat.approxQuantile("key", [k / parts for k in range(1, parts)], 0.2 / parts)
    cuts = np.array(sorted({int(c) for c in cuts}), dtype=np.float64)

    @F.pandas_udf("int")
    def ranged(key: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, key.to_numpy().astype(np.float64), "right"))

    heads = {r["part"]: r["head"] for r in keyed.select("key", ranged("key").alias("part")).groupBy("part").agg(
        F.max("key").alias("head")).collect()}
    order = sorted(heads, reverse=True)
    follows = {heads[part]: order[i - 1] for i, part in enumerate(order)}  # the head's row also ends the range before

    @F.pandas_udf("array<int>")
    def slots(key: pd.Series) -> pd.Series:
        own = np.searchsorted(cuts, key.to_numpy().astype(np.float64), "right")
        return pd.Series([[2 * p, 2 * follows[k] + 1] if k in follows else [2 * p]
                          for k, p in zip(key.tolist(), own.tolist(), strict=True)])

    dealt = keyed.withColumn("slot", F.explode(slots("key")))
    return dealt.repartition(parts, F.shiftright("slot", 1)).sortWithinPartitions(
        "slot", F.desc("key"), "text").select("doc_id", "text", "slot")


def _edited(text: str, after: str) -> str:
    count = len(text) // 3
    return text[:len(text) - count] + after[:count]


def compared_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of each text and of the same text with its end overwritten by the start of the next one.

    The last third of the characters gives way to as many of the next document's
    first, or all it has.  Documents follow each other by falling ``doc_id``, the first
    after the last; a null text is empty.  Returns ``doc_id, n_chars, edited_sha256,
    fingerprint, edited_fingerprint, near_edited, near_next``.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def compared(batches):
        held = None
        for block, _, _ in text_blocks(batches):
            rows = pa.Table.from_batches([block] if held is None else [held, block]).combine_chunks().to_batches()[0]
            held = rows.slice(rows.num_rows - 1)
            if rows.num_rows > 1:
                yield _compare(rows)

    return with_successors(docs, parts).mapInArrow(
        compared, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double")


def _compare(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Results for all rows but the last, and without those that only follow others."""
    (_, data, offsets), = text_blocks(iter([rows]), 1 << 62)
    texts = list(each_text(data, offsets))
    edited = [_edited(a, b) for a, b in zip(texts[:-1], texts[1:], strict=True)]
    raw = [e.encode() for e in edited]
    own = fingerprint_vectors(data, offsets)
    new = fingerprint_vectors(np.frombuffer(b"".join(raw), np.uint8), np.concatenate([[0], np.cumsum([len(r) for r in raw])]))
    result = pa.RecordBatch.from_arrays(
        [rows.column("doc_id").slice(0, len(raw)), pa.array([len(t) for t in texts[:-1]], pa.int64()),
         pa.array([hashlib.sha256(r).hexdigest() for r in raw]), pa.array([v.tobytes().hex() for v in own[:-1]]),
         pa.array([v.tobytes().hex() for v in new]), pa.array(likeness(own[:-1], new)), pa.array(likeness(own[:-1], own[1:]))],
        ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])
    return result.filter(pa.array(np.asarray(rows.column("slot"))[:-1] % 2 == 0))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts."""
    return compared_with_edits(spark.read.parquet(f"{data_dir}/documents.parquet"))
