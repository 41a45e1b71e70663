"""Intermediate tables of the text operators."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from fareflow.session import checkpoint_dir


def stored(table: DataFrame) -> DataFrame:
    """``table`` written to the shared checkpoint folder and read again.

    A lost executor then costs no earlier step, and Spark plans the next one by the
    size that the table really has.
    """
    spark = table.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/table-{uuid.uuid4().hex}"
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)
