"""Ranked search: for each query the documents that score highest, by bounds from small sketches.

1. Each document is indexed by its terms and by a sketch: every term falls on one of
   65,536 hashed coordinates, and a coordinate keeps the largest number of times that
   one of its terms occurs.  As a term's impact rises with that number, the sketch
   holds coordinatewise maxima of the document's impacts.
2. Queries are looked up in blocks: the impacts at a query's coordinates, weighted and
   added up, cannot be less than the document's score.
3. The documents with the highest bounds are scored exactly.  The last of the ``k``
   best scores is a threshold: only documents whose bound reaches it are scored too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareflow.llm.tables import stored
from fareflow.llm.text import ALPHANUMERIC, with_results, word_hashes

#: Pairs of a query and a term in a block of queries.
BLOCK_TERMS = 4000
#: Cells of the matrix of documents and coordinates that a task fills at a time.
CELLS = 4_000_000
#: Times that a sketch can count; a term with as many has the largest impact there is.
MANY = 0xFFFF


def term_index(docs: DataFrame) -> DataFrame:
    """``row, doc_id, n_terms, terms, times, sketch`` for every row of ``docs`` (``doc_id, text``).

    ``terms`` are the distinct terms as hashes and ``times`` their numbers.  A value of
    ``sketch`` has a coordinate in its upper 16 bits and its maximum in the lower ones.
    """

    def indexed(data, offsets):
        words, _, _, firsts = word_hashes(data, offsets, ALPHANUMERIC)
        for a, b in zip(firsts[:-1].tolist(), firsts[1:].tolist(), strict=True):
            words[a:b].sort()
        new = np.zeros(len(words) + 1, bool)
        new[firsts] = True
        new[1:-1] |= words[1:] != words[:-1]
        first = np.flatnonzero(new)
        terms, times, edges = words[first[:-1]], np.diff(first), np.searchsorted(first, firsts)
        apart = np.zeros(len(first), bool)  # terms are in order, so those of a coordinate stand together
        apart[edges] = True
        apart[1:-1] |= terms[1:] >> np.uint64(48) != terms[:-1] >> np.uint64(48)
        heads = np.flatnonzero(apart[:-1])
        maxima = np.minimum(np.maximum.reduceat(times, heads), MANY) if len(heads) else times
        sketch = (terms[heads] >> np.uint64(48) << np.uint64(16) | maxima.astype(np.uint64)).astype(np.uint32)
        lists = [(edges, terms.view(np.int64)), (edges, times.astype(np.int32)), (np.searchsorted(heads, edges), sketch.view(np.int32))]
        return [np.diff(firsts), *(pa.ListArray.from_arrays(pa.array(e, pa.int32()), pa.array(v)) for e, v in lists)]

    return with_results(docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row")),
                        "n_terms long, terms array<long>, times array<int>, sketch array<int>", indexed, ["doc_id", "row"])


def impact(times, damping):
    """What ``times`` occurrences are worth, as 64-bit integers; ``damping`` grows with the document's length."""
    return 1_000_000_000 * times // (1000 * times + 12 * damping)


def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each batch of sketches as one row of lists."""
    for batch in batches:
        if len(batch):
            sketch = batch.column("sketch")
            lists = [*batch.drop_columns("sketch").columns, sketch.value_lengths(), sketch.flatten()]
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(pa.array([0, len(v)], pa.int32()), v) for v in lists],
                ["rows", "ids", "dampings", "sizes", "entries"])


def upper_bounds(sketches: dict[str, np.ndarray], queries: np.ndarray, best: int | None) -> tuple[np.ndarray, ...]:
    """Item, row, document and bound of the documents that may be among the best for an item.

    ``queries`` has a record for each term of each item: ``item_id, term, weight``, and the
    score ``least`` and document ``last`` that an answer has to reach.  With ``best``, at
    most so many documents are returned for each item, those with the highest bounds.
    """
    items, at, item = np.unique(queries["item_id"], return_index=True, return_inverse=True)
    coordinates, place = np.unique(queries["term"].view(np.uint64) >> np.uint64(48), return_inverse=True)
    weights = np.zeros((len(coordinates), len(items)))
    np.add.at(weights, (place, item), queries["weight"])
    least, last = queries["least"][at], queries["last"][at]

    order = np.argsort(sketches["ids"], kind="stable")
    turn = np.empty_like(order)
    turn[order] = np.arange(len(order))
    owners = np.repeat(turn, sketches["sizes"])
    entries = sketches["entries"].view(np.uint32)
    column = np.full(1 << 16, -1)
    column[coordinates.astype(np.int64)] = np.arange(len(coordinates))
    column = column[entries >> np.uint32(16)]
    asked = column >= 0
    owners, column, times = owners[asked], column[asked], (entries[asked] & np.uint32(MANY)).astype(np.int64)
    impacts = np.where(times == MANY, 1_000_000, impact(times, sketches["dampings"][order][owners]))
    by_owner = np.argsort(owners, kind="stable")
    owners, column, impacts = owners[by_owner], column[by_owner], impacts[by_owner]

    ids, rows = sketches["ids"][order], sketches["rows"][order]
    bounds = np.empty((len(ids), len(items)))
    step = max(1, CELLS // max(1, len(coordinates)))
    for start in range(0, len(ids), step):
        end = min(start + step, len(ids))
        a, b = np.searchsorted(owners, (start, end))
        cells = np.zeros((end - start, len(coordinates)))
        cells[owners[a:b] - start, column[a:b]] = impacts[a:b]
        bounds[start:end] = cells @ weights  # whole numbers below 2**53, so the sums are exact
    able = (bounds > least) | (bounds == least) & (ids[:, None] <= last)
    if best is not None and best < len(ids):
        top = np.argsort(-bounds, axis=0, kind="stable")[:best]
        chosen = np.zeros_like(able)
        np.put_along_axis(chosen, top, True, axis=0)
        able &= chosen
    document, found = np.nonzero(able)
    return items[found], rows[document], ids[document], bounds[document, found].astype(np.int64)


QUERY = np.dtype([(name, np.int64) for name in ("item_id", "term", "weight", "least", "last")])


def candidates(index: DataFrame, weights: DataFrame, blocks: int, best: int | None = None) -> DataFrame:
    """``item_id, row, doc_id, bound`` of the documents whose bounds reach ``least`` and ``last`` of an item's ``weights``."""
    queries = weights.groupBy(F.expr(f"pmod(xxhash64(item_id), {blocks})").alias("block")).agg(
        F.collect_list(F.struct(*QUERY.names)).alias("asked"))
    queries = stored(queries.select(*(F.col("asked")[name].alias(name) for name in QUERY.names)))
    lists = "rows array<long>, ids array<long>, dampings array<long>, sizes array<int>, entries array<int>"
    sketches = index.where("doc_id IS NOT NULL AND n_terms > 0").select("row", "doc_id", "damping", "sketch").mapInArrow(packed, lists)

    def bounded(batches):
        for batch in batches:
            for k in range(len(batch)):
                shard = {name: np.asarray(batch.column(name)[k].values) for name in batch.schema.names}
                asked = np.empty(len(shard["item_id"]), QUERY)
                for name in QUERY.names:
                    asked[name] = shard[name]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in upper_bounds(shard, asked, best)],
                                                 ["item_id", "row", "doc_id", "bound"])

    # Every block of sketches meets every block of queries; both are few rows of bounded size.
    return sketches.crossJoin(queries).mapInArrow(bounded, "item_id long, row long, doc_id long, bound long")


def highest(scores: DataFrame, k: int, by: str) -> DataFrame:
    """The ``k`` rows of each item with the highest ``by``, numbered in ``rank``; equal ones by rising ``doc_id``."""
    order = Window.partitionBy("item_id").orderBy(F.desc(by), "doc_id", "row")
    return scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def exact_scores(index: DataFrame, weights: DataFrame, found: DataFrame) -> DataFrame:
    """``item_id, row, doc_id, score`` of the candidates ``found`` with a score above 0."""
    terms = found.select("item_id", "row").join(index, "row").select(
        "item_id", "row", "doc_id", "damping", F.explode(F.arrays_zip("terms", "times")).alias("t"))
    terms = terms.select("item_id", "row", "doc_id", "damping", F.col("t.terms").alias("term"), F.col("t.times").cast("long").alias("n"))
    return terms.join(weights.select("item_id", "term", "weight"), ["item_id", "term"]).groupBy("item_id", "row", "doc_id").agg(
        F.sum(F.expr("weight * ((1000000000 * n) div (1000 * n + 12 * damping))")).alias("score"))


def ranked_search(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` best documents for each item: ``item_id, rank, doc_id, score``.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``.  Terms are
    letters and digits, A-Z in lower case.  A term weighs more the fewer documents have it,
    and counts for less the longer a document is.  Scores are whole numbers above 0; equal
    ones are ranked by rising ``doc_id``.  Null texts have no terms.  Rows without an id are
    not ranked, though the terms of documents without one count in the statistics.  Rows that
    repeat a ``doc_id`` are ranked each by its own text; those that repeat an ``item_id`` with
    other texts are one query.
    """
    index = stored(term_index(docs))
    documents, length = index.where("n_terms > 0").agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    index = index.withColumn("damping", F.expr(f"75L + (25L * n_terms * {documents}L) div {max(1, length)}L"))

    items = term_index(items.where("item_id IS NOT NULL").select(F.col("item_id").alias("doc_id"), "text"))
    asked = items.groupBy(F.col("doc_id").alias("item_id")).agg(F.collect_set(F.arrays_zip("terms", "times")).alias("texts"))
    asked = asked.select("item_id", F.explode(F.flatten("texts")).alias("t"))
    asked = stored(asked.select("item_id", F.col("t.terms").alias("term"), F.col("t.times").cast("long").alias("n")))
    holders = index.select(F.explode("terms").alias("term")).join(asked.select("term"), "term", "left_semi").groupBy("term").count()
    weight = F.floor(1000 * F.log(F.lit(2.0 * documents + 2) / (2 * F.col("count") + 1)))
    weights = stored(asked.join(holders, "term").select("item_id", "term", (F.col("n") * weight).alias("weight")).where("weight > 0"))

    blocks = 1 + weights.count() // BLOCK_TERMS
    start = weights.withColumns({"least": F.lit(0), "last": F.lit(-2**63)})
    first = stored(highest(candidates(index, start, blocks, 2 * k), 2 * k, "bound"))
    threshold = highest(exact_scores(index, weights, first), k, "score").where(F.col("rank") == k).select(
        "item_id", F.col("score").alias("least"), F.col("doc_id").alias("last"))
    reach = weights.join(threshold, "item_id", "left").fillna({"least": 0, "last": -2**63})
    rest = stored(candidates(index, reach, blocks))
    return highest(exact_scores(index, weights, rest), k, "score").select("item_id", "rank", "doc_id", "score")


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best documents for each item of ``benchmark``."""
    docs, items = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    return ranked_search(docs, items)
