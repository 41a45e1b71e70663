"""A training corpus from raw documents, stage by stage.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents it keeps,
changed where that is its job; all but the last return the columns they got, and
the last adds the token ids.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from fareflow.llm import bpe, decontamination, near_duplicates, pii, toxicity
from fareflow.session import checkpoint_dir

STAGES = [
    ("toxicity", toxicity.drop_toxic),
    ("near duplicates", near_duplicates.drop_near_duplicates),
    ("benchmark passages", decontamination.remove_benchmark),
    ("personal data", pii.redact_documents),
    ("tokens", bpe.tokenize_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``.

    Each stage's result is stored in the shared checkpoint folder and read again, so a
    lost executor never costs more than the stage at work.
    """
    folder = f"{checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
