"""Removes passages that repeat: runs of sentences or of words are hashed and compared with all others.

The hashes meet in one shuffle, and of equal runs the one in the document with the
smallest ``doc_id`` stays.  Words that any other repeated run covers are cut from
their text.

A run is a few whole sentences, or ``WORDS`` words where those would be longer.  Runs of
words begin or end with a sentence, and also begin inside long sentences, at the pair of
words with the smallest hash of every ``WINDOW`` pairs.  That choice depends on no other
words, so two texts that share ``WORDS + WINDOW`` words share a run, whatever stands
around it and with or without full stops.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.llm.graph import split_join
from fareflow.llm.text import ALPHANUMERIC, mix, range_hashes, with_results, word_hashes

#: A run is so many sentences, and more until it has so many words, so that stock phrases stay.
RUN = 3
LEAST_WORDS = 10
#: Words of a run that is not whole sentences, and pairs of words of which one begins such a run: together 50 words.
WORDS = 38
WINDOW = 12

ENDS = np.array([chr(b) in ".!?\n" for b in range(256)])


def sliding(choose: np.ufunc, values: np.ndarray, size: int) -> np.ndarray:
    """``choose`` (minimum or maximum) over every ``size`` neighbours."""
    width = 1
    while 2 * width <= size:
        values = choose(values[:-width], values[width:])
        width *= 2
    return choose(values[:width - size], values[size - width:]) if width < size else values


def inner_starts(words: np.ndarray, new: np.ndarray) -> np.ndarray:
    """Where runs begin inside sentences: the smallest of any ``WINDOW`` pairs of words without a sentence's end."""
    pairs = np.zeros(len(new) + 2 * (WINDOW - 1), np.uint64)
    inside = pairs[WINDOW - 1:len(pairs) - WINDOW + 1]
    inside[1:-1] = mix(words[:-1] * np.uint64(3) + words[1:]) | np.uint64(1)
    inside[new] = 0
    return (inside > 0) & (sliding(np.maximum, sliding(np.minimum, pairs, WINDOW), WINDOW) == inside)


def passages(data: np.ndarray, offsets: np.ndarray) -> tuple:
    """Word hashes and starts, each text's first word, the first word of each sentence (and the end), and the runs.

    A sentence is the words up to a full stop, question or exclamation mark or line
    break.  The runs are given by first word and end (exclusive), by rising first word.
    """
    words, starts, ends, firsts = word_hashes(data, offsets, ALPHANUMERIC)
    marks = np.concatenate([[0], np.cumsum(ENDS[data])])
    new = np.zeros(len(words) + 1, bool)
    new[firsts] = True
    new[1:-1] |= marks[starts[1:]] > marks[ends[:-1]]
    first = np.flatnonzero(new)
    begin, end = first[:-1], first[1:]
    text_start, text_end = (np.repeat(f, np.diff(firsts)) for f in (firsts[:-1], firsts[1:]))

    last = np.maximum(np.arange(len(begin)) + RUN, np.searchsorted(first, begin + LEAST_WORDS))
    stop = np.append(first, len(words) + WORDS + 1)[np.minimum(last, len(first))]
    whole = stop <= np.minimum(text_end[begin], begin + WORDS)
    closed = np.zeros(len(new), bool)
    closed[stop[whole]] = True
    at = inner_starts(words, new)[:-1] if len(words) else new[:0]
    at[begin[~whole]] = True
    at[(end - WORDS)[~closed[end] & (end - WORDS >= text_start[begin])]] = True
    at = np.flatnonzero(at & (np.arange(len(words)) + WORDS <= text_end))

    run_starts, run_ends = np.concatenate([begin[whole], at]), np.concatenate([stop[whole], at + WORDS])
    order = np.argsort(run_starts, kind="stable")
    return words, starts, firsts, first, run_starts[order], run_ends[order]


def _runs(data: np.ndarray, offsets: np.ndarray) -> list:
    """Hashes of each text's runs (null: the text had the run before), and the numbers of those it had before."""
    words, _, firsts, _, begin, end = passages(data, offsets)
    texts = np.searchsorted(begin, firsts)
    rows = np.repeat(np.arange(len(offsets) - 1), np.diff(texts))
    hashes = range_hashes(words, begin, end)
    _, earliest = np.unique(mix(hashes ^ mix(rows.astype(np.uint64))), return_index=True)
    again = np.ones(len(rows), bool)
    again[earliest] = False
    repeated = np.flatnonzero(again)
    own = np.searchsorted(repeated, texts)
    return [pa.ListArray.from_arrays(pa.array(texts, pa.int32()), pa.array(hashes.view(np.int64), mask=again)),
            pa.ListArray.from_arrays(pa.array(own, pa.int32()), pa.array((repeated - texts[rows[repeated]]).astype(np.int32)))]


def _cut(data: np.ndarray, offsets: np.ndarray, repeated: pa.Array) -> list:
    """Texts without the words of the repeated runs, how many sentences there were, and how many lost words."""
    words, starts, firsts, first, begin, end = passages(data, offsets)
    listed = pc.fill_null(pc.list_value_length(repeated), 0).to_numpy(zero_copy_only=False)
    at = np.asarray(pc.list_flatten(repeated), np.int64) + np.repeat(np.searchsorted(begin, firsts)[:-1], listed)
    cover = np.zeros(len(words) + 1, np.int64)
    np.add.at(cover, begin[at], 1)
    np.add.at(cover, end[at], -1)
    gone = np.cumsum(cover[:-1]) > 0
    which = np.flatnonzero(gone)
    row_ends = np.repeat(offsets[1:], np.diff(firsts))
    change = np.zeros(len(data) + 1, np.int32)
    np.add.at(change, starts[which], 1)
    np.add.at(change, np.minimum(np.append(starts, len(data))[which + 1], row_ends[which]), -1)
    kept = np.cumsum(change[:-1]) == 0
    edges = np.concatenate([[0], np.cumsum(kept)])[offsets].tolist()
    text, removed = data[kept].tobytes(), np.concatenate([[0], np.cumsum(gone)])[first]
    texts, touched = np.searchsorted(first, firsts), np.concatenate([[0], np.cumsum(np.diff(removed) > 0)])
    return [[text[a:b].decode() for a, b in zip(edges[:-1], edges[1:], strict=True)], np.diff(texts), np.diff(touched[texts])]


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``, and the columns ``n_sentences`` and ``n_removed``.

    A passage is ``RUN`` consecutive sentences or more with ``LEAST_WORDS`` words or more,
    or any ``WORDS + WINDOW`` words; case, and punctuation inside sentences, do not count.
    One that begins or ends inside a sentence may keep fewer than ``WINDOW`` words there.
    The document with the smallest ``doc_id`` keeps it, once.  ``n_removed`` counts the
    sentences that lost words.  A null text becomes empty; a row without ``doc_id``
    loses only what it repeats itself.
    """
    docs = docs.withColumn("version_", F.xxhash64("text"))
    runs = with_results(docs, "runs array<long>, own array<int>", _runs, ["doc_id", "version_"])
    spans = runs.where("doc_id IS NOT NULL").select("doc_id", "version_", F.posexplode("runs").alias("at", "run")).where("run IS NOT NULL")
    first = spans.groupBy("run").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
    later = split_join(spans, first.where("first_id < last_id"), ["run"]).where("doc_id > first_id")
    own = runs.select("doc_id", "version_", F.explode("own").alias("at"))
    listed = later.select("doc_id", "version_", "at").union(own).groupBy("doc_id", "version_").agg(
        F.collect_set("at").alias("repeated_"))
    same = (docs["version_"] == listed["version_"]) & docs["doc_id"].eqNullSafe(listed["doc_id"])
    joined = docs.join(listed, same, "left").select(*(docs[c] for c in docs.columns), "repeated_")
    return with_results(joined, "text string, n_sentences long, n_removed long", _cut, also=("repeated_",)).drop(
        "version_", "repeated_")


def unique_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without repeated passages: ``doc_id, n_sentences, n_removed, text``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_passages(docs).select("doc_id", "n_sentences", "n_removed", "text")
