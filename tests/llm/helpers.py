"""Small tables for tests of the text operators."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, first_id=0, langs=None):
    """A documents table with one row per text; ids count up from ``first_id``."""
    langs = langs or [None] * len(texts)
    rows = [(first_id + i, t, g, "s0", None if t is None else len(t)) for i, (t, g) in enumerate(zip(texts, langs))]
    return spark.createDataFrame(rows, SCHEMA)


def words(seed: int, count: int, vocabulary: int = 400) -> list[str]:
    """Made-up words, the same for the same seed."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]
