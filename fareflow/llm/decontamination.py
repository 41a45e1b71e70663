"""Finds and removes test-set passages in training texts, with an FM-index over each shard of texts.

A shard is a few megabytes of texts inside a task.  Its words become symbols (a
word that no phrase has is a separator), its suffixes are sorted, and phrases are
looked up by backward search: from the last word to the first, the range of
matching suffixes narrows by rank queries on a wavelet matrix.  Sampled suffix
positions then tell where the phrases stand.  The phrases travel to the tasks in
blocks of bounded size, however long the test set is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.llm.text import ALPHANUMERIC, text_blocks, with_results, word_hashes

WINDOW = 10
#: Bytes of phrases that a task holds at a time.
PHRASE_BYTES = 2_000_000
#: Every so many symbols of a shard have their position stored.
SAMPLED = 8


@dataclass(frozen=True)
class Phrases:
    """Distinct windows of test items as symbols (1 and up), right-aligned after zeros.

    ``vocabulary``: the sorted word hashes behind the symbols; ``owners`` and
    ``items``: pairs of a window and an item that has it.
    """

    vocabulary: np.ndarray
    windows: np.ndarray
    owners: np.ndarray
    items: np.ndarray


def phrase_blocks(items: DataFrame, window: int = WINDOW) -> Iterator[Phrases]:
    """The windows of ``items`` (``item_id, text``), a block of items at a time."""
    schema = pa.schema([("item_id", pa.int64()), ("text", pa.string())])
    rows, held = [], 0
    for row in items.where("item_id IS NOT NULL AND text IS NOT NULL").select("item_id", "text").toLocalIterator():
        rows.append(row.asDict())
        held += 4 * len(row["text"])
        if held > PHRASE_BYTES:
            yield _phrases(pa.RecordBatch.from_pylist(rows, schema), window)
            rows, held = [], 0
    if rows:
        yield _phrases(pa.RecordBatch.from_pylist(rows, schema), window)


def _phrases(items: pa.RecordBatch, window: int) -> Phrases:
    (_, data, offsets), = text_blocks(iter([items]), limit=1 << 62)
    words, _, _, firsts = word_hashes(data, offsets, ALPHANUMERIC)
    vocabulary, symbols = np.unique(words, return_inverse=True)
    found, owners = [np.zeros((0, window), np.int64)], []
    for row, (a, b) in enumerate(zip(firsts[:-1], firsts[1:], strict=True)):
        own = np.concatenate([np.zeros(max(0, window - (b - a)), np.int64), symbols[a:b] + 1])
        if b > a:
            found.append(np.lib.stride_tricks.sliding_window_view(own, window))
            owners += [row] * len(found[-1])
    windows, which = np.unique(np.concatenate(found), axis=0, return_inverse=True)
    return Phrases(vocabulary, windows, which.reshape(-1), np.asarray(items.column("item_id"))[owners])


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order; ``symbols`` ends with 0, and zeros are ordered by position.

    Prefix doubling: suffixes are ranked by their first symbol, then by 2, 4, 8 and
    so on, and only those that still tie are sorted again.
    """
    zeros = symbols == 0
    rank = np.where(zeros, np.cumsum(zeros), symbols + len(symbols))
    order = np.argsort(rank, kind="stable")
    slots, keys, reach = np.arange(len(order)), rank[order], 1
    while True:
        new = np.ones(len(slots) + 1, bool)
        new[1:-1] = keys[1:] != keys[:-1]
        rank[order[slots]] = slots[np.maximum.accumulate(np.where(new[:-1], np.arange(len(slots)), 0))]
        slots = slots[~(new[:-1] & new[1:])]
        if not len(slots):
            return order
        tied = order[slots]
        keys = rank[tied] * len(order) + rank[tied + reach]
        sort = np.argsort(keys, kind="stable")
        order[slots], keys = tied[sort], keys[sort]
        reach *= 2


class ShardIndex:
    """FM-index of a symbol sequence that ends with 0; zeros separate and never match."""

    def __init__(self, symbols: np.ndarray) -> None:
        order = suffix_order(symbols)
        self.before = symbols[order - 1]
        self.less = np.concatenate([[0], np.cumsum(np.bincount(symbols))])
        known = (order % SAMPLED == 0) | (self.before == 0)
        self.known, self.stored, self.positions = known, np.cumsum(known) - 1, order[known]
        self.levels, row = [], self.before
        for bit in reversed(range(int(symbols.max()).bit_length())):
            ones = (row >> bit & 1).astype(bool)
            counts = np.zeros(len(row) + 1, np.int32)
            np.cumsum(ones, out=counts[1:])
            self.levels.append((bit, len(row) - int(counts[-1]), counts))
            row = np.concatenate([row[~ones], row[ones]])

    def step(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Where suffixes that ``symbols`` extend to the left begin: smaller symbols, and equal ones before ``rows``."""
        start, end = np.zeros_like(rows), rows
        for bit, zeros, ones in self.levels:
            one = (symbols >> bit & 1).astype(bool)
            start = np.where(one, zeros + ones[start], start - ones[start])
            end = np.where(one, zeros + ones[end], end - ones[end])
        return self.less[symbols] + end - start

    def search(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All occurrences: the index of the window and the position where it starts."""
        which = np.arange(len(windows))
        low, high = np.zeros(len(which), np.int64), np.full(len(which), len(self.before))
        done = []
        for column in reversed(range(windows.shape[1])):
            symbols = windows[which, column]
            whole, here = symbols == 0, (symbols > 0) & (symbols < len(self.less) - 1)
            done.append((which[whole], low[whole], high[whole]))
            which, low, high, symbols = (x[here] for x in (which, low, high, symbols))
            low, high = self.step(symbols, low), self.step(symbols, high)
            which, low, high = (x[low < high] for x in (which, low, high))
        done.append((which, low, high))
        which, low, high = (np.concatenate(x) for x in zip(*done, strict=True))
        counts = high - low
        rows = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        return np.repeat(which, counts), self.locate(rows)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Positions of suffixes: walk to the left until one is stored."""
        positions, walking, steps = np.zeros(len(rows), np.int64), np.arange(len(rows)), 0
        while len(walking):
            here = self.known[rows]
            positions[walking[here]] = self.positions[self.stored[rows[here]]] + steps
            walking, rows, steps = walking[~here], rows[~here], steps + 1
            rows = self.step(self.before[rows], rows)
        return positions


def occurrences(words: np.ndarray, firsts: np.ndarray, phrases: Phrases) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last word (exclusive) of all occurrences in a shard, and the window of each."""
    at = np.minimum(np.searchsorted(phrases.vocabulary, words), len(phrases.vocabulary) - 1)
    symbols = np.where(phrases.vocabulary[at] == words, at + 1, 0)
    symbols = np.insert(symbols, firsts[1:], 0)  # texts end with a separator
    places = np.insert(np.arange(len(words)), firsts[1:], -1)
    kept = np.ones(len(symbols), bool)
    kept[:-1] = (symbols[:-1] > 0) | (symbols[1:] > 0)
    symbols, places = symbols[kept], places[kept]
    if not symbols.any():
        return (np.zeros(0, np.int64),) * 3
    which, positions = ShardIndex(symbols).search(phrases.windows)
    starts = places[positions]
    return starts, starts + np.count_nonzero(phrases.windows, axis=1)[which], which


def find_passages(data: np.ndarray, offsets: np.ndarray, blocks: list) -> tuple:
    """Which words of a shard stand in an occurrence, where words start and end, their rows, and items by row."""
    words, starts, ends, firsts = word_hashes(data, offsets, ALPHANUMERIC)
    change, pairs = np.zeros(len(words) + 1, np.int64), [np.zeros((0, 2), np.int64)]
    for block in blocks:
        phrases = block.value
        first, last, which = occurrences(words, firsts, phrases)
        np.add.at(change, first, 1)
        np.add.at(change, last, -1)
        seen = np.unique(np.stack([np.searchsorted(firsts, first, "right") - 1, which], 1), axis=0)
        order = np.argsort(phrases.owners, kind="stable")
        low, high = (np.searchsorted(phrases.owners[order], seen[:, 1], side) for side in ("left", "right"))
        counts = high - low
        at = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        pairs.append(np.stack([np.repeat(seen[:, 0], counts), phrases.items[order[at]]], 1))
        if len(blocks) > 1:
            vars(block).pop("_value", None)  # makes room for the next block; it is read again for the next shard
    return np.cumsum(change)[:-1] > 0, starts, ends, firsts, np.unique(np.concatenate(pairs), axis=0)


def passages(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id, n_words, n_hit, items``: how many words of each text stand in a passage of the test items, and whose.

    A passage is ``window`` consecutive words of an item (``item_id, text``), or all
    of a shorter one, compared in lower case without punctuation.  A null text has
    no words; an item without an id, or without words, has no passages.
    """
    blocks = [docs.sparkSession.sparkContext.broadcast(b) for b in phrase_blocks(items, window)]

    def counted(data, offsets):
        hit, _, _, firsts, pairs = find_passages(data, offsets, blocks)
        total = np.concatenate([[0], np.cumsum(hit)])
        owned = np.split(pairs[:, 1], np.searchsorted(pairs[:, 0], np.arange(1, len(offsets) - 1)))
        return [np.diff(firsts), total[firsts[1:]] - total[firsts[:-1]], owned]

    return with_results(docs, "n_words long, n_hit long, items array<long>", counted, ["doc_id"])


def remove_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` with the passages of the test items cut from ``text``; overlapping ones are cut as one span."""
    blocks = [docs.sparkSession.sparkContext.broadcast(b) for b in phrase_blocks(items, window)]

    def cut(data, offsets):
        hit, starts, ends, firsts, _ = find_passages(data, offsets, blocks)
        joined = hit[1:] & hit[:-1]
        joined[firsts[1:-1][(firsts[1:-1] > 0) & (firsts[1:-1] < len(hit))] - 1] = False
        first, last = hit.copy(), hit.copy()
        first[1:] &= ~joined
        last[:-1] &= ~joined
        change = np.zeros(len(data) + 1, np.int8)
        change[starts[first]] += 1
        change[ends[last]] -= 1
        kept = np.cumsum(change[:-1], dtype=np.int8) == 0
        edges = np.concatenate([[0], np.cumsum(kept)])[offsets]
        text = data[kept].tobytes()
        return [[text[a:b].decode() for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True)]]

    return with_results(docs, "text string", cut).select(*docs.columns)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents against ``benchmark``: ``doc_id, n_words, n_hit, n_items, items_sha256, contaminated``."""
    docs, items = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    names = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return passages(docs, items).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(names.cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def remove_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents without the passages that they share with ``benchmark``."""
    return remove_passages(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
