"""Packs documents into training sequences of equal length, by patterns of lengths that fill a sequence.

1. Texts become tokens, and long documents are cut into pieces.  Only the number of
   pieces of each length matters from here on, a table as long as a sequence.
2. Patterns of up to three pieces that fill a sequence, or nearly, are listed, and how
   often to use each is fitted to that table by non-negative least squares.
3. The fitted numbers are rounded, and the few pieces left over are packed best fit.
4. The pieces of each length are numbered throughout the corpus; their numbers give
   them a place in the plan, task by task.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareflow.llm.tables import stored
from fareflow.llm.text import default_tokenizer, text_blocks
from fareflow.llm.words import ByteLevel, Words, spread

SEQUENCE = 1024
#: The token that ends a document.
SEPARATOR = 2
#: Steps of the least-squares fit; after so many its error is below one piece in a hundred.
STEPS = 400
#: How much room left in sequences counts in that fit against pieces left over; the better plan is taken.
ROOM_WEIGHTS = (0.001, 0.1)


@lru_cache(maxsize=1)
def encoder(path: str) -> tuple[ByteLevel, Words]:
    """One encoder per Python process and file."""
    machine = ByteLevel(path)
    return machine, Words(machine.encode)


def token_arrays(data: np.ndarray, offsets: np.ndarray, path: str) -> tuple[np.ndarray, np.ndarray]:
    """The tokens of all texts of a block, a separator after each, and where each text's tokens begin (and the end)."""
    machine, words = encoder(path)
    starts = machine.cuts(data, offsets)
    ids, at = words.values(0, words.look_up(data, starts))
    ends = at[np.searchsorted(starts, offsets)]
    return np.insert(ids, ends[1:], SEPARATOR), ends + np.arange(len(offsets))


def token_pieces(docs: DataFrame, path: str, limit: int = SEQUENCE, with_ids: bool = True) -> DataFrame:
    """Documents as pieces of at most ``limit`` tokens: ``doc_id, piece, start, length, ids_crc32``, and ``ids``.

    The first piece of a document takes what is left over by whole ones.  ``task`` and
    ``nth`` number the pieces of each length in a task.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen = TaskContext.get().partitionId(), np.zeros(limit + 1, np.int64)
        for block, data, offsets in text_blocks(batches):
            ids, edges = token_arrays(data, offsets, path)
            sizes = np.diff(edges)
            counts = -(-sizes // limit)
            rows, piece = np.repeat(np.arange(len(sizes)), counts), spread(np.zeros_like(counts), counts)
            ends = sizes[rows] - (counts[rows] - 1 - piece) * limit
            starts = np.maximum(ends - limit, 0)
            lengths, at = ends - starts, edges[rows] + starts
            order = np.argsort(lengths, kind="stable")
            _, first, equal = np.unique(lengths[order], return_index=True, return_counts=True)
            nth = np.empty_like(lengths)
            nth[order] = np.arange(len(order)) - np.repeat(first, equal)
            nth += seen[lengths]
            seen += np.bincount(lengths, minlength=limit + 1)
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(at.tolist(), (at + lengths).tolist(), strict=True)]
            columns = [block.column("doc_id").take(pa.array(rows)), piece.astype(np.int32), starts, lengths, sums,
                       np.full(len(rows), task, np.int32), nth]
            if with_ids:
                columns.append(pa.ListArray.from_arrays(pa.array(np.append(at, len(ids)), pa.int32()), pa.array(ids.view(np.int32))))
            yield pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, (list, np.ndarray)) else c for c in columns], names)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    fields = f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long, task int, nth long" + ", ids array<int>" * with_ids
    names = [f.split()[0] for f in fields.split(", ")]
    return docs.select("doc_id", "text").mapInArrow(cut, fields)


def filling_patterns(limit: int) -> np.ndarray:
    """Lengths of up to three pieces for one sequence, a row for each pattern; 0 stands for no piece.

    Three pieces fill the sequence.  Two leave at most 1/128 of it free, so that long pieces
    find a partner where none has just the right length.  A piece of over half a sequence may stand alone.
    In sequences of over 1,024 tokens the shortest of three pieces takes only every so many lengths.
    """
    short = np.arange(1, limit // 2 + 1)
    least, middle = np.meshgrid(np.arange(1, limit // 3 + 1, max(1, limit // 1024)), short, indexing="ij")
    longest = limit - least - middle
    patterns = [np.stack([longest, middle, least], axis=2)[(least <= middle) & (middle <= longest)]]
    for free in range(limit // 128 + 1):
        pairs = np.stack([limit - free - short, short, np.zeros_like(short)], axis=1)
        patterns.append(pairs[pairs[:, 0] >= short])
    alone = np.arange(limit // 2 + 1, limit)
    return np.concatenate([*patterns, np.stack([alone, np.zeros_like(alone), np.zeros_like(alone)], axis=1)])


def fitted_repeats(patterns: np.ndarray, counts: np.ndarray, room_weight: float) -> np.ndarray:
    """How often to use each pattern so that the pieces used come close to ``counts``: non-negative least squares.

    Room left in sequences is one more number to bring close to 0.  Each step multiplies
    every repeat count by the ratio of the two sides of its normal equation, which keeps it
    from falling below 0 and never makes the error larger.
    """
    limit = len(counts) - 1
    free = (limit - patterns.sum(axis=1)).astype(float)
    target = counts.astype(float)
    target[0] = 0
    repeats, wanted = np.ones(len(patterns)), target[patterns].sum(axis=1)
    for _ in range(STEPS):
        used = np.bincount(patterns.ravel(), np.repeat(repeats, patterns.shape[1]), limit + 1)
        used[0] = 0
        now = used[patterns].sum(axis=1) + room_weight / limit * free * (free @ repeats)
        repeats *= wanted / np.maximum(now, 1e-300)
    return repeats


def packing_plan(counts: np.ndarray, limit: int) -> list[tuple[int, list[int]]]:
    """Patterns of lengths and how often each is used; together they use ``counts[n]`` pieces of length n."""
    patterns = filling_patterns(limit)
    plans = [_rounded_plan(patterns, fitted_repeats(patterns, counts, weight), counts, limit) for weight in ROOM_WEIGHTS]
    return min(plans, key=lambda plan: sum(times for times, _ in plan))


def _rounded_plan(patterns: np.ndarray, repeats: np.ndarray, counts: np.ndarray, limit: int) -> list[tuple[int, list[int]]]:
    """The plan with whole numbers of repeats, and with best fit for the pieces that this leaves over."""
    # Rounding the running total passes on what one pattern loses to the next.
    repeats = np.diff(np.floor(np.cumsum(repeats) + 0.5), prepend=0).astype(np.int64)
    left, plan = counts.tolist(), []
    chosen = np.flatnonzero(repeats)
    for times, pattern in zip(repeats[chosen].tolist(), patterns[chosen].tolist(), strict=True):
        _use(left, [n for n in pattern if n], plan, times)
    lengths = [n for n, count in enumerate(left) if count]
    while lengths:
        room, pattern = limit, []
        while at := bisect_right(lengths, room):
            fits = next((n for n in reversed(lengths[:at]) if left[n] > pattern.count(n)), None)
            if fits is None:
                break
            pattern.append(fits)
            room -= fits
        _use(left, pattern, plan)
        lengths = [n for n in lengths if left[n]]
    return plan


def _use(left: list[int], pattern: list[int], plan: list[tuple[int, list[int]]], times: int | None = None) -> None:
    """Adds the pattern to the plan, ``times`` times or as often as the pieces that are left allow."""
    able = min(left[n] // count for n, count in Counter(pattern).items())
    able = able if times is None else min(able, times)
    if able:
        for n in pattern:
            left[n] -= able
        plan.append((able, pattern))


def places(plan: list[tuple[int, list[int]]], before: np.ndarray) -> np.ndarray:
    """The plan as rows of piece number, sequence and offset, each valid up to the next row's piece number.

    Pieces are numbered by length; ``before[n]`` pieces are shorter than n.
    """
    rows, taken, sequence = [], before.tolist(), 0
    for times, pattern in plan:
        offset = 0
        for n in pattern:
            rows.append((taken[n], sequence, offset))
            taken[n] += times
            offset += n
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 3)


def pack_documents(docs: DataFrame, path: str, limit: int = SEQUENCE, with_ids: bool = True) -> DataFrame:
    """Every piece of every document with its place: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.

    ``path`` is a byte-level BPE file that every worker can read.  ``with_ids`` adds the
    tokens as ``ids``.  A null or empty text is a lone separator.  Rows without ``doc_id``
    and repeated rows are packed like others.
    """
    pieces = stored(token_pieces(docs, path, limit, with_ids))
    counted = stored(pieces.groupBy("length", "task").count())
    counts = np.zeros(limit + 1, np.int64)
    for length, count in counted.groupBy("length").agg(F.sum("count")).collect():  # at most ``limit`` rows
        counts[length] = count
    before = np.cumsum(counts) - counts
    plan = places(packing_plan(counts, limit), before)
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    counted = stored(counted.select("length", "task", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("earlier")))

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, earlier, nth = (np.asarray(batch.column(c)) for c in ("length", "earlier", "nth"))
            number = before[length] + earlier + nth
            start, sequence, offset = plan[np.searchsorted(plan[:, 0], number, "right") - 1].T
            result = batch.drop_columns(["earlier", "nth"])
            yield result.append_column("sequence_id", pa.array(sequence + number - start)).append_column("offset", pa.array(offset))

    kept = [f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema if f.name not in ("task", "nth")]
    joined = pieces.join(counted, ["length", "task"]).select(*(k.split()[0] for k in kept), "earlier", "nth")
    return joined.mapInArrow(placed, ", ".join([*kept, "sequence_id long", "offset long"]))


def training_sequences(packed: DataFrame) -> DataFrame:
    """``sequence_id`` and its tokens ``ids``, from packed documents with their tokens."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(pieces["ids"]).alias("ids"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return pack_documents(docs, default_tokenizer("byte_bpe_50k.json"), with_ids=False)
