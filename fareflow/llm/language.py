"""Language of a text, from n-gram filters that answer for all languages at once.

The frequent n-grams of each language go into Bloom filters that share their hash
functions and lie bit by bit side by side: a slot holds one bit per language.
Looking up an n-gram intersects its slots and gives the set of languages that have
it.  Per language these are counted, corrected for the filter's false positives,
and the highest count decides.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareflow.llm.text import each_text, folded_characters, held_out, ngram_hashes, text_blocks, with_results

SIZE = 4
#: Blanks before and after each text, as between sentences.
PADDING = 2
SLOT_BITS = 16
#: Odd multipliers of the filter's hash functions.
HASHES = (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D)
#: N-grams that each language puts into the filter, and about how many of its texts they are counted in.
PROFILE = 3_000
TEXTS = 3_000
UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageFilter:
    """``slots``: a row of bytes per slot with a bit per language; ``wrong``: each language's false positive rate."""

    languages: list[str]
    slots: np.ndarray
    wrong: np.ndarray


def _places(hashes: np.ndarray) -> list[np.ndarray]:
    return [(hashes * np.uint32(m)) >> np.uint32(32 - SLOT_BITS) for m in HASHES]


def ngrams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's n-grams, and the row of each; blanks at both ends give even a single letter some."""
    codes, rows = folded_characters(data, offsets)
    texts = len(offsets) - 1
    padded = np.full(len(codes) + 2 * PADDING * texts, 32, codes.dtype)
    padded[np.arange(len(codes)) + PADDING * (2 * rows.astype(np.int64) + 1)] = codes
    lengths = np.bincount(rows, minlength=texts) + 2 * PADDING
    return ngram_hashes(padded, np.repeat(np.arange(texts, dtype=np.int32), lengths), SIZE, 32)


def build_filter(profiles: dict[str, np.ndarray]) -> LanguageFilter:
    """The filter of languages with these n-gram hashes."""
    languages = sorted(profiles)
    bits = np.zeros((1 << SLOT_BITS, max(1, len(languages))), bool)
    for k, name in enumerate(languages):
        for places in _places(profiles[name].astype(np.uint32)):
            bits[places, k] = True
    return LanguageFilter(languages, np.packbits(bits, axis=1, bitorder="little"), bits.mean(0) ** len(HASHES))


def learn(docs: DataFrame, texts: int = TEXTS) -> LanguageFilter:
    """Learn from ``docs`` (``doc_id, text, lang``), about ``texts`` of each language, chosen by a hash of ``doc_id``."""
    known = docs.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "text", "lang")
    sizes = known.groupBy("lang").count()  # a row per language
    chosen = known.join(F.broadcast(sizes), "lang").where(
        F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) * F.col("count") < 1_000_000 * texts)

    def counted(batches):
        for block, data, offsets in text_blocks(batches, 2_000_000):
            hashes, rows = ngrams(data, offsets)
            names, which = np.unique(np.asarray(block.column("lang")).astype(str), return_inverse=True)
            pairs, counts = np.unique(which[rows].astype(np.int64) << 32 | hashes, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(names[pairs >> 32].tolist(), pa.string()),
                                              pa.array(pairs & 0xFFFFFFFF), pa.array(counts)], ["lang", "ngram", "n"])

    totals = chosen.select("text", "lang").mapInArrow(counted, "lang string, ngram long, n long").groupBy(
        "lang", "ngram").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "ngram"))
    top = totals.withColumn("rank", rank).where(F.col("rank") <= PROFILE).groupBy("lang").agg(F.collect_list("ngram").alias("ngrams"))
    return build_filter({r["lang"]: np.array(r["ngrams"], np.int64) for r in top.collect()})


def identify(docs: DataFrame, model: LanguageFilter) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row; ``score`` is the language's share of all corrected counts.

    A null text, or one without a letter, is ``und`` with score 0.  A text whose
    n-grams no language has gets the first language, with score 0.
    """
    count = len(model.languages)

    def found(data, offsets):
        hashes, rows = ngrams(data, offsets)
        texts = len(offsets) - 1
        places, total = _places(hashes), np.maximum(1, np.bincount(rows, minlength=texts))
        hits = []
        for part in range(model.slots.shape[1]):
            masks = np.bitwise_and.reduce([model.slots[p, part] for p in places])
            seen = np.bincount(rows * 256 + masks, minlength=texts * 256).reshape(texts, 256)
            hits.append(seen @ np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"))
        share = np.hstack(hits)[:, :max(1, count)] / total[:, None]
        share = np.maximum(0, share - model.wrong) / (1 - model.wrong)
        best = share.argmax(1)
        score = share.max(1) / np.maximum(share.sum(1), 1e-12)
        lettered = [count > 0 and any(map(str.isalpha, text)) for text in each_text(data, offsets)]
        return [[model.languages[b] if known else UNKNOWN for b, known in zip(best, lettered, strict=True)],
                np.where(lettered, score, 0.0)]

    return with_results(docs, "lang_pred string, score double", found, ["doc_id"])


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language: ``doc_id, held_out, lang_pred, score``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = learn(docs.where(~held_out(4, 2)))
    return identify(docs, model).select("doc_id", held_out(4, 2).alias("held_out"), "lang_pred", "score")
