"""Quality scores of texts: kernel ridge regression on document statistics, with calibrated results.

Random Fourier features turn a Gaussian kernel over a text's statistics into a
linear model.  Its normal equations are sums over texts, so each task sums its own
and Spark adds them up; the driver solves a system of fixed size.  Isotonic
regression then maps the raw result to the share of good texts that have it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.llm.text import held_out, range_hashes, runs, with_results
from fareflow.session import checkpoint_dir

STATISTICS = ("length", "words", "word_length", "upper", "digit", "space", "sign", "accented",
              "ends", "lines", "line_length", "different_words", "different_lines", "signs_in_words")
FEATURES = 200
WIDTH = 3.0
RIDGE = 1e-3
STEPS = 1_000

UPPER, LOWER, DIGIT, BLANK, BREAK, STOP, SIGN, ABOVE = range(8)
BYTE_KINDS = np.array([ABOVE if b > 127 else UPPER if chr(b).isupper() else LOWER if chr(b).islower() else
                       DIGIT if chr(b).isdigit() else BREAK if b == 10 else BLANK if b <= 32 else
                       STOP if chr(b) in ".,;:?'" else SIGN for b in range(256)])


def _different(data: np.ndarray, offsets: np.ndarray, member: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many runs of ``member`` bytes each text has, and how many different ones."""
    starts, ends = runs(member, offsets)
    edges = np.searchsorted(starts, offsets)
    hashes = range_hashes(data.astype(np.uint64) + np.uint64(1), starts, ends)
    different = [len(np.unique(hashes[a:b])) for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True)]
    return np.diff(edges), np.array(different)


def statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of ``STATISTICS`` per text; an empty text has zeros."""
    texts = len(offsets) - 1
    rows, kinds = np.repeat(np.arange(texts), np.diff(offsets)), BYTE_KINDS[data]
    counts = np.bincount(rows * 8 + kinds, minlength=texts * 8).reshape(texts, 8)
    length = np.maximum(1, counts.sum(1))
    words, different_words = _different(data, offsets, (kinds != BLANK) & (kinds != BREAK))
    lines, different_lines = _different(data, offsets, kinds != BREAK)
    share = counts / length[:, None]
    some_words, some_lines = np.maximum(1, words), np.maximum(1, lines)
    return np.column_stack([
        np.log1p(counts.sum(1)), np.log1p(words), np.log1p(counts.sum(1) / some_words), share[:, UPPER], share[:, DIGIT],
        share[:, BLANK], share[:, SIGN], share[:, ABOVE], share[:, STOP], np.log1p(lines),
        np.log1p(counts.sum(1) / some_lines), different_words / some_words, different_lines / some_lines,
        counts[:, SIGN] / some_words])


@dataclass(frozen=True)
class QualityModel:
    """Scaling, random directions and weights of the linear model, and the points of its calibration."""

    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    raw: np.ndarray
    calibrated: np.ndarray

    def features(self, values: np.ndarray) -> np.ndarray:
        scaled = np.clip((values - self.mean) / self.scale, -8, 8)
        waves = np.sqrt(2 / FEATURES) * np.cos(scaled @ self.directions + self.phases)
        return np.column_stack([waves, np.ones(len(values))])

    def score(self, values: np.ndarray) -> np.ndarray:
        return np.interp(self.features(values) @ self.weights, self.raw, self.calibrated)


def described(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``stats``, a text's statistics, for every row."""
    return with_results(docs, "stats array<double>", lambda data, offsets: [list(statistics(data, offsets))], ["doc_id"])


def _matrix(column: pa.Array) -> np.ndarray:
    return np.asarray(column.flatten()).reshape(len(column), -1)


def fit(stats: DataFrame) -> QualityModel:
    """Learn from all rows of ``stats`` (``stats, label``, 0 or 1); without any, every score is 0.5."""
    columns = [F.col("stats")[k] for k in range(len(STATISTICS))]
    moments = stats.agg(*(F.avg(c) for c in columns), *(F.stddev_pop(c) for c in columns)).first()
    rng, size = np.random.default_rng(0), len(STATISTICS)
    mean, scale = (np.array([x or 0.0 for x in moments[a:a + size]]) for a in (0, size))
    plain = QualityModel(mean, np.maximum(scale, 1e-6), rng.normal(0, 1 / WIDTH, (size, FEATURES)),
                         rng.uniform(0, 2 * np.pi, FEATURES), np.zeros(FEATURES + 1), np.zeros(1), np.full(1, 0.5))

    def sums(batches):
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            if batch.num_rows:
                x = plain.features(_matrix(batch.column("stats")))
                total += x.T @ np.column_stack([x, np.asarray(batch.column("label"))])
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total.ravel()[cells])], ["cell", "value"])

    cells = stats.mapInArrow(sums, "cell long, value double").groupBy("cell").agg(F.sum("value")).collect()
    if not cells:
        return plain
    total = np.zeros((FEATURES + 1) * (FEATURES + 2))
    total[[c[0] for c in cells]] = [c[1] for c in cells]
    total = total.reshape(FEATURES + 1, -1)
    penalty = RIDGE * total[-1, -2] * np.diag(np.append(np.ones(FEATURES), 1e-9))
    linear = QualityModel(*list(vars(plain).values())[:4], np.linalg.solve(total[:, :-1] + penalty, total[:, -1]),
                          np.array([-1.0, 2.0]), np.array([-1.0, 2.0]))
    step = F.round(F.col("score") * STEPS).alias("step")
    steps = scored(stats, linear, ["label"]).groupBy(step).agg(F.count("*"), F.sum("label")).orderBy("step").collect()
    raw, share = isotonic(*np.array([tuple(r) for r in steps], float).T)
    return QualityModel(*list(vars(linear).values())[:5], raw / STEPS, share)


def isotonic(at: np.ndarray, counts: np.ndarray, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rising step function closest to the means ``sums / counts`` at the points ``at``, as points to join.

    Neighbouring groups that fall are pooled until none does.  Every group counts half
    a good and half a bad text more, so that no score is exactly 0 or 1.
    """
    pools: list[list[float]] = []
    for x, n, s in zip(at, counts, sums, strict=True):
        pools.append([x, x, n, s])
        while len(pools) > 1 and pools[-2][3] * pools[-1][2] >= pools[-1][3] * pools[-2][2]:
            _, last, n, s = pools.pop()
            pools[-1] = [pools[-1][0], last, pools[-1][2] + n, pools[-1][3] + s]
    share = np.maximum.accumulate([(s + 0.5) / (n + 1) for _, _, n, s in pools])
    return np.array([x for p in pools for x in p[:2]]), np.repeat(share, 2)


def scored(stats: DataFrame, model: QualityModel, keep: list[str]) -> DataFrame:
    """The columns ``keep`` and ``score``, from 0 to 1, for each row of ``stats``."""

    def run(batches):
        for batch in batches:
            if batch.num_rows:
                score = pa.array(model.score(_matrix(batch.column("stats"))))
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), score], [*keep, "score"])

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in stats.schema if f.name in keep)
    return stats.mapInArrow(run, f"{schema}, score double")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality: ``doc_id, held_out, score, predicted``.

    A null or empty text is scored like any other, by its statistics (zeros).
    """
    checkpoint_dir(spark)
    stats = described(spark.read.parquet(f"{data_dir}/documents.parquet")).checkpoint()
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out(3, 1) & F.col("quality").isin(0, 1))
    known = labels.select("doc_id", F.col("quality").cast("double").alias("label")).distinct()
    model = fit(stats.join(known, "doc_id").select("stats", "label"))
    return scored(stats, model, ["doc_id"]).select(
        "doc_id", held_out(3, 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
