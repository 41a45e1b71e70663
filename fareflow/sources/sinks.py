"""Writers and the store-or-reuse helper.

Writes are distributed (each task writes its own part files); the driver
never collects rows.  A completed write is recognised by Spark's ``_SUCCESS``
marker, so a job stopped half-way is rebuilt on the next run instead of being
read back incomplete.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fareflow.sources import fs

# Spark's CSV writer trims leading and trailing spaces unless told otherwise;
# place names differ only by such spaces, so both trims are switched off.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
}


def sink_parquet(df: DataFrame, path: str, mode: str = "overwrite",
                 partition_by: list[str] | None = None) -> None:
    """Snappy Parquet, replacing earlier output by default."""
    writer = df.write.mode(mode).option("compression", "snappy")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def sink_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Headered CSV folder of part files, replacing earlier output by default."""
    df.write.mode(mode).options(**CSV_OPTIONS).csv(path)


def export_csv(df: DataFrame, path: str) -> None:
    """Write the stored table ``df`` as CSV to ``path``, unless a complete export is there."""
    if not fs.is_committed(df.sparkSession, path):
        sink_csv(df, path)


def read_csv_output(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read back a folder written by :func:`sink_csv` with its known schema."""
    return spark.read.options(**CSV_OPTIONS).schema(schema).csv(path)


def stored_parquet(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path`` if a complete write exists there, else None."""
    if fs.is_committed(spark, path):
        return spark.read.parquet(path)
    return None


def reuse_or_build(spark: SparkSession, path: str, build: Callable[[], DataFrame]) -> DataFrame:
    """Read the stored table at ``path`` if complete; else build it, store it and read it back.

    Reading back cuts the lineage: later jobs scan the stored columns instead of
    recomputing the plan that produced them.
    """
    existing = stored_parquet(spark, path)
    if existing is not None:
        return existing
    sink_parquet(build(), path)
    return spark.read.parquet(path)


def materialize(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` (overwrite) and return the stored copy."""
    sink_parquet(df, path)
    return spark.read.parquet(path)
