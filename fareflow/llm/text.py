"""Text columns as flat byte arrays, and words as 64-bit hashes, for operators that run in Arrow batches.

The operators of this package read whole texts inside Spark tasks.  They look at
a batch as one array of UTF-8 bytes plus row offsets, so that splitting and
hashing words costs a few array passes instead of a Python object per word.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

BLOCK_BYTES = 1_000_000

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def default_tokenizer(name: str) -> str:
    """Path of a vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection), so that any of their bits can serve as a hash."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_values(lower: bool = True) -> np.ndarray:
    """A 64-bit value for each byte; ``lower`` gives A-Z the values of a-z."""
    values = mix(np.arange(1, 257, dtype=np.uint64))
    if lower:
        values[65:91] = values[97:123]
    return values


BYTE_VALUES = byte_values()
#: Words between white space, and words of letters and digits only; a byte above 127 belongs to a letter.
SPACED = np.array([b != 32 and not 9 <= b <= 13 for b in range(256)])
ALPHANUMERIC = np.array([b > 127 or chr(b).isalnum() for b in range(256)])


def text_blocks(batches: Iterator[pa.RecordBatch], limit: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of the batches with at most ``limit`` bytes of text each, or a single longer row.

    Yields the slice, the UTF-8 bytes of its texts end to end, and the offsets of
    its rows in them.  A null text is empty.
    """
    for batch in batches:
        texts = pc.fill_null(batch.column("text"), "").cast(pa.large_string())
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
        at = 0
        while at < len(texts):
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
            yield batch.slice(at, to - at), data[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at]
            at = to


def each_text(data: np.ndarray, offsets: np.ndarray) -> Iterator[str]:
    """The texts of a block one by one."""
    joined = data.tobytes()
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        yield joined[start:end].decode("utf-8", "replace")


def runs(member: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the longest runs of ``member`` positions; no run crosses a row offset."""
    edges = np.zeros(len(member) + 1, bool)
    edges[offsets] = True
    starts, ends = member.copy(), member.copy()
    starts[1:] &= ~member[:-1] | edges[1:-1]
    ends[:-1] &= ~member[1:] | edges[1:-1]
    return np.flatnonzero(starts), np.flatnonzero(ends) + 1


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of ranges of 64-bit values, equal for equal values wherever they stand."""
    global _powers
    if len(_powers[0]) < len(values) + 1:
        ones = np.ones(max(BLOCK_BYTES, len(values)) + 1, np.uint64)
        up, down = ones * np.uint64(_BASE), ones * np.uint64(_INVERSE)
        up[0] = down[0] = 1
        _powers = np.cumprod(up), np.cumprod(down)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers[0][:len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers[1][starts])


def word_hashes(data: np.ndarray, offsets: np.ndarray, member: np.ndarray,
                ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lower-cased words as hashes, their starts and ends, and the index of each row's first word."""
    starts, ends = runs(member[data], offsets)
    return range_hashes(BYTE_VALUES[data], starts, ends), starts, ends, np.searchsorted(starts, offsets)


def shingles(words: np.ndarray, firsts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words within a row, and the row of each.

    A row with fewer words, but not none, has its whole word sequence as its one shingle.
    """
    counts = np.diff(firsts)
    rows = np.repeat(np.arange(len(counts)), counts)
    at = np.arange(len(words)) - firsts[:-1][rows]
    total = np.zeros(len(words), np.uint64)
    for k in range(size):
        inside = at + k < counts[rows]
        turned = np.roll(words, -k)
        total = np.where(inside, total * np.uint64(_BASE) + turned, total)
    keep = (at + size <= counts[rows]) | (at == 0)
    return mix(total[keep] ^ np.uint64(size)), rows[keep]


def with_results(docs: DataFrame, fields: str, compute: Callable, keep: list[str] | None = None,
                 also: tuple[str, ...] = ()) -> DataFrame:
    """The ``keep`` columns of ``docs`` (default: all) and those that ``compute`` gives for its texts.

    ``compute(data, offsets)`` gets a block of texts as :func:`text_blocks` yields
    it, then the columns ``also``, and returns one array per column of ``fields`` (a
    DDL string).  A column of
    ``docs`` that has the name of a result, in any case, gives way to the result.
    """
    added = T.StructType.fromDDL(fields)
    taken = {f.name.lower() for f in added}
    kept = [f for f in docs.schema if (keep is None or f.name in keep) and f.name.lower() not in taken]
    names = [f.name for f in kept]
    types = to_arrow_schema(added).types

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, data, offsets in text_blocks(batches):
            found = compute(data, offsets, *(block.column(c) for c in also))
            results = [pa.array(r, t) for r, t in zip(found, types, strict=True)]
            yield pa.RecordBatch.from_arrays([block.column(n) for n in names] + results, [*names, *added.names])

    return docs.select(*dict.fromkeys([*names, *also, "text"])).mapInArrow(run, T.StructType([*kept, *added]))


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``docs`` has it in any case."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name


def held_out(divisor: int, remainder: int, key: str = "doc_id") -> Column:
    """Whether a row is kept back from learning: crc32 of its key as text leaves ``remainder``."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % divisor == remainder, F.lit(False))


def _folding() -> np.ndarray:
    """For each code point below 65,536 its lower-case form, or a space if it is no letter or digit."""
    table = np.full(1 << 16, 32, np.uint32)
    for code in range(1 << 16):
        lower = chr(code).lower()
        if lower.isalnum():
            table[code] = ord(lower) if len(lower) == 1 else code
    return table


_folded: list[np.ndarray] = []


def folded_characters(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code points in lower case, with a space for all but letters and digits, and the row of each."""
    if not _folded:
        _folded.append(_folding())
    codes = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    codes = np.where(codes < 1 << 16, _folded[0][codes & 0xFFFF], codes)
    before = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
    return codes, np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(before))


def ngram_hashes(codes: np.ndarray, rows: np.ndarray, size: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """``bits``-bit hashes of all n-grams of ``size`` characters within a row, and the row of each."""
    n = max(0, len(codes) - size + 1)
    total = np.full(n, size, np.uint32)
    for k in range(size):
        total = total * np.uint32(0x01000193) + codes[k:k + n]
    total = (total ^ (total >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
    total = (total ^ (total >> np.uint32(12))) * np.uint32(0x297A2D39)
    inside = rows[:n] == rows[len(rows) - n:]
    return (total >> np.uint32(32 - bits))[inside], rows[:n][inside]
