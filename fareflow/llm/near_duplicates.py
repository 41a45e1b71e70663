"""Near-duplicate groups: fast similarity sketches, banding, and a check on the full shingle sets.

1. A text becomes the set of its word shingles, and the set a sketch of up to 128
   coordinates.  Round after round every shingle goes to one hashed bin and an
   empty bin keeps the smallest; rounds in the second half visit each bin once, so
   every coordinate fills, for short texts too.
2. Texts with equal sets form one class, and only its smallest ``doc_id`` goes on.
   Sets that agree in a band of coordinates become candidates, as links to the
   band's smallest member: their number is linear in the texts, not in the pairs.
3. The texts of each connected group of candidates meet in blocks of bounded size,
   every two blocks in one task, where the full sets decide.  A task returns only
   the links that join something new, which keeps the groups and not all pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.llm.graph import connected_components, split_join
from fareflow.llm.text import SPACED, mix, shingles, text_blocks, with_results, word_hashes
from fareflow.session import checkpoint_dir

COORDINATES = 127
#: Chance that a pair just at the threshold shares no band.
MISSED = 1e-4
#: Shingles in a block of texts that one task compares with another block.
BLOCK_SHINGLES = 400_000


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text in ascending order, and the index of each text's first."""
    words, _, _, firsts = word_hashes(data, offsets, SPACED)
    found, rows = shingles(words, firsts, size)
    edges = np.searchsorted(rows, np.arange(len(offsets)))
    for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
        found[a:b].sort()
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (rows[1:] != rows[:-1])
    return found[new], np.searchsorted(rows[new], np.arange(len(offsets)))


def sketches(sets: np.ndarray, edges: np.ndarray, coordinates: int = COORDINATES) -> np.ndarray:
    """One row of ``coordinates`` values per set; the share of equal ones estimates the Jaccard similarity.

    A value holds its round in the upper 8 bits, so the earliest round that fills a
    bin wins.  The row of an empty set stays at the largest value.
    """
    counts = np.diff(edges)
    rows = np.repeat(np.arange(len(counts)), counts)
    filled = np.full(len(counts) * coordinates, np.uint64(2**64 - 1))
    for turn in range(2 * coordinates):
        hashes = mix(sets ^ mix(np.full(1, turn + 1, np.uint64)))
        bins = (hashes % np.uint64(coordinates)).astype(np.int64) if turn < coordinates else turn - coordinates
        np.minimum.at(filled, rows * coordinates + bins, np.uint64(turn << 56) | hashes >> np.uint64(8))
        short = (filled.reshape(-1, coordinates) == np.uint64(2**64 - 1)).any(1)[rows]
        sets, rows = sets[short], rows[short]
        if not len(sets):
            break
    return filled.reshape(-1, coordinates)


def band_width(threshold: float) -> int:
    """The most coordinates in a band with which a pair at the threshold still shares one, but for ``MISSED``."""
    return max(r for r in range(1, 17) if r == 1 or (1 - threshold ** r) ** (COORDINATES // r) <= MISSED)


def signatures(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """``doc_id, n_shingles, set_a, set_b`` (two sums that identify the set) and ``bands``, a hash for each band."""
    width = band_width(percent / 100)
    count = COORDINATES // width

    def signed(data, offsets):
        sets, edges = shingle_sets(data, offsets, size)
        sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(sets ^ np.uint64(k)))]) for k in (1, 2)]
        values = sketches(sets, edges)[:, :count * width].reshape(-1, count, width)
        bands = np.zeros(values.shape[:2], np.uint64) + np.arange(count, dtype=np.uint64)
        for k in range(width):
            bands = mix(bands ^ values[:, :, k])
        return [np.diff(edges), *((s[edges[1:]] - s[edges[:-1]]).view(np.int64) for s in sums),
                list(bands.view(np.int64))]

    return with_results(docs, "n_shingles long, set_a long, set_b long, bands array<long>", signed, ["doc_id"])


def linked(texts: pa.Table, size: int, percent: int) -> pa.Table:
    """Links between the texts of two blocks (or within one) whose sets are similar enough.

    The texts come with ``doc_id``, ``part`` (their block) and ``x``, ``y`` (the two
    blocks to compare).  Common shingles are counted with an index from shingle to
    texts; a link is returned only if it connects texts that no earlier one did.
    """
    ids, parts, found, counts, pair = [], [], [], [], (0, 0)
    for block, data, offsets in text_blocks(texts.to_batches()):
        sets, edges = shingle_sets(data, offsets, size)
        ids.append(np.asarray(block.column("doc_id")))
        parts.append(np.asarray(block.column("part")))
        found.append(sets)
        counts.append(np.diff(edges))
        pair = block.column("x")[0].as_py(), block.column("y")[0].as_py()
    ids, parts, counts = np.concatenate(ids), np.concatenate(parts), np.concatenate(counts)
    edges = np.concatenate([[0], np.cumsum(counts)])
    values, terms = np.unique(np.concatenate(found), return_inverse=True)
    owners = np.repeat(np.arange(len(ids)), counts)
    target = parts[owners] == pair[1]
    order = np.flatnonzero(target)[np.argsort(terms[target], kind="stable")]
    holders, starts = owners[order], np.searchsorted(terms[order], np.arange(len(values) + 1))
    group, links = np.arange(len(ids)), []
    for i in np.flatnonzero(parts == pair[0]):
        own = terms[edges[i]:edges[i + 1]]
        lengths = starts[own + 1] - starts[own]
        at = np.repeat(starts[own] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        common = np.bincount(holders[at], minlength=len(ids))
        near = 100 * common >= percent * (counts[i] + counts - common)
        joined = np.unique(np.append(group[near & (common > 0)], group[i]))
        if len(joined) > 1:
            links += [(ids[joined[0]], ids[j]) for j in joined[1:]]
            group[np.isin(group, joined)] = joined[0]
    a, b = np.array(links, np.int64).reshape(-1, 2).T
    return pa.Table.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])


def near_duplicate_groups(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs`` (``doc_id, text``).

    Two texts are linked if their sets of ``size``-word shingles have a Jaccard
    similarity of ``percent`` / 100 or more; ``component_id`` is the smallest
    ``doc_id`` that links lead to, the row's own included.  A text with fewer words
    has its whole word sequence as its one shingle; a null text or one without words
    is linked with nothing, and so is a row without a ``doc_id``, whose component is
    null.  Where rows repeat a ``doc_id`` with another text, each goes by its own text.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    docs = docs.select("doc_id", "text")
    signed = signatures(docs, size, percent).checkpoint()
    classes = signed.where("n_shingles > 0").groupBy("set_a", "set_b", "n_shingles").agg(
        F.min("doc_id").alias("first_id"), F.min("bands").alias("bands")).where("first_id IS NOT NULL")
    banded = classes.select("first_id", F.explode("bands").alias("band"))
    leaders = banded.groupBy("band").agg(F.min("first_id").alias("a"), F.max("first_id").alias("z")).where("a < z")
    groups = connected_components(split_join(banded, leaders.select("band", "a"), ["band"])
                                  .select("a", F.col("first_id").alias("b")))
    pairs = compared(docs, groups, signed).groupBy("component", "x", "y")
    links = pairs.applyInArrow(lambda texts: linked(texts, size, percent), "a long, b long")
    return members(signed, connected_components(links))


def compared(docs: DataFrame, groups: DataFrame, signed: DataFrame) -> DataFrame:
    """The texts of candidate groups, once for each two blocks that are to be compared with each other.

    A group is dealt into blocks of about ``BLOCK_SHINGLES``; most groups are one block.
    """
    everyone = groups.union(groups.select("component", "component").distinct()).toDF("doc_id", "component")
    sized = everyone.join(signed.groupBy("doc_id").agg(F.max("n_shingles").alias("n")), "doc_id")
    blocks = sized.groupBy("component").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    dealt = split_join(sized, blocks, ["component"]).withColumn("part", F.expr("pmod(xxhash64(doc_id), blocks)"))
    return docs.join(dealt, "doc_id").withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)"))).select(
        "doc_id", "text", "component", "part", F.least("part", "other").alias("x"),
        F.greatest("part", "other").cast("long").alias("y"))


def members(signed: DataFrame, found: DataFrame) -> DataFrame:
    """The component of every document, from the components of the first of each class of equal sets."""
    same = ["set_a", "set_b", "n_shingles"]
    first = signed.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("node"))
    known = first.join(found, "node", "left").select(*same, F.coalesce("component", "node").alias("found"))
    return split_join(signed.drop("bands"), known, same, "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("found", "doc_id")).alias("component_id"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85% of their 3-word shingles: ``doc_id, n_shingles, component_id, kept``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return near_duplicate_groups(docs, 3, 85).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group (5-word shingles, 80% similar), the one with the smallest ``doc_id``.

    Rows without a ``doc_id`` stay.  Of rows that repeat both ``doc_id`` and text one stays.
    """
    keep = F.bool_or(F.col("doc_id") == F.col("component_id"))
    copies = near_duplicate_groups(docs).where("doc_id IS NOT NULL").groupBy("doc_id").agg(keep.alias("keep"))
    return docs.join(copies.where("NOT keep"), "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(*docs.columns)
