"""Aligns the tokens of two tokenizers over a corpus, and counts which of them end together.

1. A first pass encodes each text with both tokenizers, cuts it where tokens of both end,
   and notes the pairs of tokens that end there.
2. The distinct pairs get numbers from a minimal perfect hash function, built part by part:
   each level places the pairs that have a slot to themselves and leaves the others to the next.
3. Tasks count pairs in dense vectors indexed by that number; the vectors are added up in a tree.
4. A second pass looks the counts up for the pairs of each text.  The pairs are stored with
   their numbers, so that a pair that the function does not know is noticed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from fareflow.llm.tables import stored
from fareflow.llm.text import default_tokenizer, mix, with_results
from fareflow.llm.words import ByteLevel, Words, spread, word_starts

#: Words whose alignment a task remembers; each takes some 200 bytes.
REMEMBERED = 300_000
#: Distinct pairs in one part of the hash function.
PART = 1 << 16
#: Vectors that one task adds up.
FAN_IN = 256
#: Texts that are encoded, and whose pairs are looked up, together.
TEXTS = 1000
#: A pair is one number: the first token's id times this, plus the second's.
SHIFT = 1 << 24


def flat_bytes(pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte strings end to end, where each starts, and how long it is."""
    sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
    return np.frombuffer(b"".join(pieces), np.uint8), np.cumsum(sizes) - sizes, sizes


class Aligner:
    """Encodes words with a byte-level BPE file and a SentencePiece model, and aligns their tokens."""

    def __init__(self, byte_path: str, piece_path: str) -> None:
        self.first = ByteLevel(byte_path, special=False)
        self.second = SentencePieceProcessor(model_file=piece_path)
        ids = range(self.second.get_piece_size())
        self.bytes, self.starts, self.sizes = flat_bytes([
            bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace("▁", " ").encode()
            for i, p in zip(ids, map(self.second.id_to_piece, ids), strict=True)])
        self.digits = flat_bytes([b"%d," % i for i in range(max(len(self.first.sizes), len(ids)))])
        self.space = [self.second.piece_to_id("▁")]
        self.words = Words(self.align, REMEMBERED)

    def align(self, words: list[bytes]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each word, which starts with a space: its groups as text, its pairs, and three numbers.

        These are the tokens of both kinds, and 1 if the second tokenizer changes the word, else 0.
        """
        (a, a_counts), = self.first.encode(words)
        # The model adds the first space itself, but not to an empty text.
        lists = [ids or self.space for ids in self.second.encode([w[1:].decode() for w in words], num_threads=1)]
        b_counts = np.fromiter(map(len, lists), np.int64, len(lists))
        b = np.fromiter(chain.from_iterable(lists), np.int64, b_counts.sum())
        text, _, sizes = flat_bytes(words)
        lengths = np.bincount(np.repeat(np.arange(len(words)), b_counts), self.sizes[b], len(words)).astype(np.int64)
        same = lengths == sizes
        written = self.bytes[spread(self.starts[b], self.sizes[b])]
        inside = np.repeat(same, lengths)
        wrong = written[inside] != text[np.repeat(same, sizes)]
        same[np.repeat(np.arange(len(words)), np.where(same, sizes, 0))[wrong]] = False
        a, b = a[np.repeat(same, a_counts)].astype(np.int64), b[np.repeat(same, b_counts)]
        a_counts, b_counts = a_counts * same, b_counts * same

        a_ends, b_ends = np.cumsum(self.first.sizes[a]), np.cumsum(self.sizes[b])
        a_last, b_last = np.isin(a_ends, b_ends), np.isin(b_ends, a_ends)
        pairs = a[a_last] * SHIFT + b[b_last]
        owners = [np.repeat(np.arange(len(words)), c) for c in (a_counts, b_counts)]
        groups = np.bincount(owners[0][a_last], minlength=len(words))

        # Tokens in the order of the groups, those of the first kind before those of the second.
        order = np.argsort(np.concatenate([2 * (np.cumsum(a_last) - a_last), 2 * (np.cumsum(b_last) - b_last) + 1]), kind="stable")
        ids, closing = np.concatenate([a, b])[order], np.concatenate([a_last, 2 * b_last])[order]
        shown, starts, widths = self.digits
        written = shown[spread(starts[ids], widths[ids])]
        written[np.cumsum(widths[ids]) - 1] = np.frombuffer(b",|;", np.uint8)[closing]
        letters = np.bincount(np.concatenate(owners)[order], widths[ids], len(words)).astype(np.int64)
        numbers = np.stack([a_counts, b_counts, ~same], axis=1).astype(np.int64)
        return [(written, letters), (pairs, groups), (numbers.ravel(), np.full(len(words), 3))]


@lru_cache(maxsize=1)
def aligner(byte_path: str, piece_path: str) -> Aligner:
    """One aligner per Python process and pair of files."""
    return Aligner(byte_path, piece_path)


def align_texts(docs: DataFrame, byte_path: str, piece_path: str, with_groups: bool = False) -> DataFrame:
    """``doc_id, row, n_a, n_b, n_groups, groups_sha256, pairs, times`` for every text with a space before it.

    ``pairs`` are the distinct pairs of tokens that end together, ``times`` how often they do.
    ``with_groups`` adds ``groups``, the alignment as text: the ids of both tokenizers between
    common ends, as in ``a1,a2|b1;a3|b2,b3``.  A text that is null or empty, or that the second
    tokenizer does not give back, has no tokens.
    """

    def aligned(data, offsets):
        machine = aligner(byte_path, piece_path)
        empty = np.diff(offsets) == 0
        data, offsets = np.insert(data, offsets[:-1], 32), offsets + np.arange(len(offsets))
        starts = word_starts(data, offsets)
        entries, texts = machine.words.look_up(data, starts), np.searchsorted(starts, offsets)
        numbers = machine.words.values(2, entries)[0].reshape(-1, 3)
        numbers = np.diff(np.concatenate([np.zeros((1, 3), np.int64), np.cumsum(numbers, axis=0)])[texts], axis=0)
        none = empty | (numbers[:, 2] > 0)
        # Text by text, as the written ids are several times as long as the block.
        groups = [b"" if skip else machine.words.values(0, entries[a:b])[0].tobytes()[:-1]
                  for skip, a, b in zip(none, texts[:-1].tolist(), texts[1:].tolist(), strict=True)]
        pairs, at = machine.words.values(1, entries)
        counts = np.diff(at[texts])
        owners = np.repeat(np.arange(len(none)), counts)
        kept = ~none[owners]
        order = np.lexsort((pairs[kept], owners[kept]))
        pairs, owners = pairs[kept][order], owners[kept][order]
        new = np.ones(len(pairs) + 1, bool)
        new[1:-1] = (pairs[1:] != pairs[:-1]) | (owners[1:] != owners[:-1])
        first = np.flatnonzero(new)
        edges = pa.array(np.searchsorted(owners[first[:-1]], np.arange(len(none) + 1)), pa.int32())
        result = [np.where(none, 0, numbers[:, 0]), np.where(none, 0, numbers[:, 1]), np.where(none, 0, counts),
                  [hashlib.sha256(g).hexdigest() if g else "" for g in groups],
                  pa.ListArray.from_arrays(edges, pa.array(pairs[first[:-1]])),
                  pa.ListArray.from_arrays(edges, pa.array(np.diff(first).astype(np.int32)))]
        return result + [[g.decode() for g in groups]] * with_groups

    fields = "n_a long, n_b long, n_groups long, groups_sha256 string, pairs array<long>, times array<int>"
    return with_results(docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row")),
                        fields + ", groups string" * with_groups, aligned, ["doc_id", "row"])


def slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(keys.view(np.uint64) ^ mix(np.full(1, level + 1, np.uint64))) % np.uint64(size)).astype(np.int64)


def perfect_hash(keys: np.ndarray) -> tuple[list[int], np.ndarray]:
    """A minimal perfect hash function of distinct keys: the size of each level, and which slots hold a key."""
    sizes, filled = [], [np.zeros(0, bool)]
    while len(keys):
        sizes.append(2 * len(keys))
        at = slots(keys, len(sizes) - 1, sizes[-1])
        filled.append(np.bincount(at, minlength=sizes[-1]) == 1)
        keys = keys[~filled[-1][at]]
    return sizes, np.concatenate(filled)


def hash_numbers(keys: np.ndarray, sizes: list[int], filled: np.ndarray) -> np.ndarray:
    """Each key's number, below the number of keys of the function; -1, or any number, for a key that it does not have."""
    numbers, left, base, ranks = np.full(len(keys), -1), np.arange(len(keys)), 0, np.cumsum(filled) - 1
    for level, size in enumerate(sizes):
        at = base + slots(keys[left], level, size)
        hit = filled[at]
        numbers[left[hit]] = ranks[at[hit]]
        left, base = left[~hit], base + size
    return numbers


def _hashed(part: tuple, table: pa.Table) -> pa.Table:
    keys = table.column("pair").to_numpy()
    sizes, filled = perfect_hash(keys)
    ordered = np.empty_like(keys)
    ordered[hash_numbers(keys, sizes, filled)] = keys
    return pa.table({"part": pa.array([part[0].as_py()], pa.int64()), "sizes": pa.array([sizes], pa.list_(pa.int32())),
                     "filled": pa.array([np.packbits(filled).tobytes()]), "keys": pa.array([ordered.tobytes()])})


def _added(key: tuple, table: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(v, np.int64) for v in table.column("counts").to_pylist())
    return pa.table({"part": table.column("part")[:1], "task": table.column("task")[:1], "counts": pa.array([total.tobytes()])})


def pair_counts(links: DataFrame) -> tuple[DataFrame, int]:
    """The distinct pairs of ``links``: a hash function, and the pairs and their counts by number; and in how many parts."""
    pairs = stored(links.select(F.explode("pairs").alias("pair")).distinct())
    parts = 1 + pairs.count() // PART
    functions = stored(pairs.groupBy((F.col("pair") % parts).alias("part")).applyInArrow(
        _hashed, "part long, sizes array<int>, filled binary, keys binary"))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors = {}
        for batch in batches:
            for part, numbers, times, keys in _numbered(batch):
                vector = vectors.setdefault(part, np.zeros(len(keys), np.int64))
                vector += np.bincount(numbers, times, len(keys)).astype(np.int64)
        task = TaskContext.get().partitionId()
        for part, vector in vectors.items():
            yield pa.RecordBatch.from_arrays([pa.array([part]), pa.array([task], pa.int64()), pa.array([vector.tobytes()])], names)

    names, vector = ["part", "task", "counts"], "part long, task long, counts binary"
    vectors = _dealt(links, parts, by_text=False).join(functions, "part").mapInArrow(counted, vector)
    vectors = vectors.groupBy("part", F.floor(F.col("task") / FAN_IN)).applyInArrow(_added, vector)
    vectors = vectors.groupBy("part").applyInArrow(_added, vector)
    return stored(functions.join(vectors.drop("task"), "part")), parts


def _dealt(links: DataFrame, parts: int, by_text: bool) -> DataFrame:
    """The pairs of ``links`` by part of the hash function, a list for each part and ``TEXTS`` texts.

    ``by_text`` keeps the texts apart, with their ``rows`` and how many ``pairs`` each has;
    else equal pairs are added up, which leaves little to move.
    """

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner.cache_clear()  # a process that encoded texts before gives that memory back
        for batch in batches:
            for start in range(0, len(batch), TEXTS):
                texts = batch.slice(start, TEXTS)
                pairs, times = (np.asarray(texts.column(c).flatten()) for c in ("pairs", "times"))
                rows = np.asarray(texts.column("row"))
                owners = np.repeat(np.arange(len(rows), dtype=np.int32), np.asarray(texts.column("pairs").value_lengths()))
                if not by_text:
                    pairs, which = np.unique(pairs, return_inverse=True)
                    times, rows, owners = np.bincount(which, times, len(pairs)).astype(np.int64), rows[:0], owners[:0]
                part = pairs % parts
                for p in np.unique(part).tolist():
                    own = part == p
                    sizes = np.bincount(owners[own], minlength=len(rows)) if by_text else owners
                    lists = [pa.array(c) for c in (rows[sizes > 0], sizes[sizes > 0].astype(np.int32), pairs[own], times[own].astype(np.int64))]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([p]), *(pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c) for c in lists)],
                        ["part", "rows", "row_sizes", "pairs", "times"])

    return links.select("row", "pairs", "times").mapInArrow(
        listed, "part long, rows array<long>, row_sizes array<int>, pairs array<long>, times array<long>")


def _numbered(batch: pa.RecordBatch) -> Iterator[tuple]:
    """For each list of pairs with its part of the table: part, numbers, times and the part's pairs."""
    aligner.cache_clear()
    for k in range(len(batch)):
        pairs, times, sizes = (np.asarray(batch.column(c)[k].values) for c in ("pairs", "times", "sizes"))
        filled = np.unpackbits(np.frombuffer(batch.column("filled")[k].as_buffer(), np.uint8), count=int(sizes.sum())).astype(bool)
        keys = np.frombuffer(batch.column("keys")[k].as_buffer(), np.int64)
        numbers = hash_numbers(pairs, sizes.tolist(), filled)
        if (numbers < 0).any() or (keys[numbers] != pairs).any():
            raise ValueError("a pair of tokens is missing from the hash function")
        yield batch.column("part")[k].as_py(), numbers, times, keys


def table_rows(table: DataFrame) -> DataFrame:
    """The counted pairs as rows: ``a_id, b_id, count``."""

    def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, counts in zip(batch.column("keys").to_pylist(), batch.column("counts").to_pylist(), strict=True):
                keys = np.frombuffer(keys, np.int64)
                columns = keys // SHIFT, keys % SHIFT, np.frombuffer(counts, np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["a_id", "b_id", "count"])

    return table.select("keys", "counts").mapInArrow(unpacked, "a_id long, b_id long, count long")


def link_totals(links: DataFrame, table: DataFrame, parts: int) -> DataFrame:
    """``row, n_best, count_sum``: how many links of a text are the most frequent ones of their second token, and all links' counts."""
    best = table_rows(table).groupBy("b_id").agg(F.max("count")).collect()  # at most the second vocabulary
    most = np.zeros(1 + max((b for b, _ in best), default=0), np.int64)
    for b, count in best:
        most[b] = count

    def looked_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, (_, numbers, times, keys) in enumerate(_numbered(batch)):
                counts = np.frombuffer(batch.column("counts")[k].as_buffer(), np.int64)[numbers]
                rows, sizes = (np.asarray(batch.column(c)[k].values) for c in ("rows", "row_sizes"))
                first = np.cumsum(sizes) - sizes
                sums = [np.add.reduceat(v, first) for v in (times * (counts == most[keys[numbers] % SHIFT]), times * counts)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in (rows, *sums)], ["row", "n_best", "count_sum"])

    found = _dealt(links, parts, by_text=True).join(table, "part").mapInArrow(looked_up, "row long, n_best long, count_sum long")
    return found.groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))


@contextmanager
def small_batches(spark: SparkSession, rows: int) -> Iterator[None]:
    """Inside, Python tasks planned by ``spark`` get at most ``rows`` rows at a time.

    Spark and Python both hold a batch of whole texts, beside the encoders.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = int(spark.conf.get(name))
    spark.conf.set(name, min(before, rows) if before > 0 else rows)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def aligned_tokens(docs: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """Each text's alignment in numbers: ``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256``.

    A link is a place where a token of either kind ends; its count is the number of links of
    the same two tokens in all texts.  Rows without ``doc_id`` and repeated rows count like others.
    """
    with small_batches(docs.sparkSession, TEXTS):
        links = stored(align_texts(docs, byte_path, piece_path))
    totals = link_totals(links, *pair_counts(links))
    return links.drop("pairs", "times").join(totals, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"),
        *(F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")), "groups_sha256")


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, aligned between a byte-level and a SentencePiece vocabulary."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return aligned_tokens(docs, *map(default_tokenizer, ("byte_bpe_50k.json", "piece_bpe_32k.model")))
