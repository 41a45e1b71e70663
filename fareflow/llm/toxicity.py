"""Toxicity scores from a linear model over character n-grams, scaled by naive Bayes log-count ratios.

Abusive words come in families (stems with many endings, compounds), so the model
looks at character n-grams, not words.  Each n-gram that tells the classes apart
is a feature; a text that contains it has the n-gram's naive Bayes log-count
ratio as the feature's value.  A logistic regression over these values gives the
score.  Counting n-grams and scoring run on Spark; only the features of a bounded
sample of labelled texts reach the driver, for the regression.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.llm.text import folded_characters, free_name, held_out, ngram_hashes, text_blocks, with_results

SIZES = (4, 5, 6)
BITS = 20
#: At most so many labelled texts of each class are learned from.
PER_CLASS = 6_000
#: At most so many n-grams become features.
FEATURES = 4_096
THRESHOLD = 0.7


@dataclass(frozen=True)
class ToxicityModel:
    """``features``: hashes of the n-grams used; ``weights``: what each adds to the log-odds."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def present(data: np.ndarray, offsets: np.ndarray, slots: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of each text, as rows and hashes, or as rows and slots where ``slots`` has them."""
    codes, rows = folded_characters(data, offsets)
    found = []
    for size in SIZES:
        hashes, at = ngram_hashes(codes, rows, size, BITS)
        hashes = hashes.astype(np.int64)
        if slots is not None:
            hashes = slots[hashes]
            at, hashes = at[hashes >= 0], hashes[hashes >= 0]
        found.append(at.astype(np.int64) << BITS | hashes)
    pairs = np.unique(np.concatenate(found))
    return pairs >> BITS, pairs & ((1 << BITS) - 1)


def slot_table(features: np.ndarray) -> np.ndarray:
    """For each possible hash the place of its feature, or -1."""
    slots = np.full(1 << BITS, -1, np.int32)
    slots[features] = np.arange(len(features))
    return slots


def labelled_sample(docs: DataFrame, labels: DataFrame, per_class: int = PER_CLASS) -> DataFrame:
    """``text`` and ``label`` of at most ``per_class`` labelled texts of each class, the same on every run.

    The sample's keys have a fixed bound, so they are broadcast and the texts stay where they are.
    """
    known = labels.where(F.col("label").isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", "label").distinct()
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    chosen = known.where("label = 0").orderBy(*order).limit(per_class).union(
        known.where("label = 1").orderBy(*order).limit(per_class))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")


def fit(docs: DataFrame, labels: DataFrame, per_class: int = PER_CLASS) -> ToxicityModel:
    """Learn from ``docs`` (doc_id, text) and ``labels`` (doc_id, label 0 or 1).

    Without texts of both classes the model has no features and scores every text
    by the share of toxic ones among those known (0 if none is).
    """
    sample = labelled_sample(docs, labels, per_class).repartition(8).cache()
    try:
        sizes = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
        clean, toxic = sizes.get(0, 0), sizes.get(1, 0)
        if not clean or not toxic:
            return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), -30.0 if not toxic else 30.0)
        features, ratios = informative_ngrams(sample, clean, toxic)
        slots = slot_table(features)

        def hits(data, offsets):
            rows, found = present(data, offsets, slots)
            return [np.split(found.astype(np.int32), np.searchsorted(rows, np.arange(1, len(offsets) - 1)))]

        rows = with_results(sample, "hits array<int>", hits, ["label"]).collect()
    finally:
        sample.unpersist()
    weights, bias = logistic_regression([r["hits"] for r in rows], np.array([r["label"] for r in rows]), ratios)
    return ToxicityModel(features, weights * ratios, bias)


def informative_ngrams(sample: DataFrame, clean: int, toxic: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and log-count ratios of the n-grams whose document counts differ most between the classes."""

    def counts(batches):
        seen = np.zeros((2, 1 << BITS), np.int64)
        for block, data, offsets in text_blocks(batches):
            rows, found = present(data, offsets)
            label = np.asarray(block.column("label"))[rows]
            for k in (0, 1):
                seen[k] += np.bincount(found[label == k], minlength=1 << BITS)
        at = np.flatnonzero(seen.any(0))
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (at, seen[0, at], seen[1, at])], ["ngram", "n0", "n1"])

    totals = sample.mapInArrow(counts, "ngram long, n0 long, n1 long").groupBy("ngram").agg(
        F.sum("n0").alias("n0"), F.sum("n1").alias("n1"))
    p, q = F.col("n1") / toxic, F.col("n0") / clean
    pooled = (F.col("n0") + F.col("n1")) / (clean + toxic)
    score = F.abs(p - q) / F.sqrt(pooled * (1.0001 - pooled) * (1 / clean + 1 / toxic))
    rows = (totals.withColumn("z", score).where("z > 4")
            .orderBy(F.desc("z"), "ngram").limit(FEATURES).select("ngram", "n0", "n1").collect())
    found = np.array([[r["ngram"], r["n0"], r["n1"]] for r in rows], np.int64).reshape(-1, 3)
    return found[:, 0], np.log((found[:, 2] + 1) / (toxic + 2)) - np.log((found[:, 1] + 1) / (clean + 2))


def logistic_regression(hits: list, labels: np.ndarray, ratios: np.ndarray, penalty: float = 1e-4,
                        steps: int = 1500) -> tuple[np.ndarray, float]:
    """Weights and bias for values ``ratios[hits]``, by accelerated gradient descent; classes count equally."""
    rows = np.repeat(np.arange(len(hits)), [len(h) for h in hits])
    found = np.concatenate([np.asarray(h, np.int64) for h in hits]) if len(rows) else np.zeros(0, np.int64)
    share = np.where(labels == 1, 0.5 / max(1, (labels == 1).sum()), 0.5 / max(1, (labels == 0).sum()))
    values = ratios[found]
    reach = np.bincount(rows, values ** 2, len(hits)).max(initial=1.0) + 1
    rate = 4 / reach
    w = ahead = np.zeros(len(ratios) + 1)
    for step in range(steps):
        odds = np.bincount(rows, values * ahead[found], len(hits)) + ahead[-1]
        error = share * (1 / (1 + np.exp(-odds)) - labels)
        slope = np.append(np.bincount(found, values * error[rows], len(ratios)) + penalty * ahead[:-1], error.sum())
        new = ahead - rate * slope
        ahead, w = new + step / (step + 3) * (new - w), new
    return w[:-1], float(w[-1])


def score(docs: DataFrame, model: ToxicityModel, keep: list[str] | None = None, name: str = "score") -> DataFrame:
    """Add the column ``name`` (a score from 0 to 1) to every row; a null or empty text has the score of a text without any n-gram."""

    def scores(data, offsets):
        rows, found = present(data, offsets, slot_table(model.features))
        odds = np.bincount(rows, model.weights[found], len(offsets) - 1) + model.bias
        return [1 / (1 + np.exp(-np.clip(odds, -30, 30)))]

    return with_results(docs, f"{name} double", scores, keep)


def training_labels(labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``label`` of the toxicity labels that may be learned from."""
    return labels.where(~held_out(3, 1)).select("doc_id", F.col("toxic").alias("label"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity: ``doc_id, held_out, score, predicted``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    model = fit(docs, training_labels(spark.read.parquet(f"{data_dir}/labels.parquet")))
    return score(docs, model, ["doc_id"]).select(
        "doc_id", held_out(3, 1).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that score below the threshold, unchanged."""
    model = fit(docs, training_labels(spark.read.parquet(f"{data_dir}/labels.parquet")))
    name = free_name(docs, "toxicity")
    return score(docs, model, name=name).where(F.col(name) < THRESHOLD).select(*docs.columns)
