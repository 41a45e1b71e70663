"""Structured Streaming versions of the trip ingest and counts.

Sources are file streams over a folder (or a single file) of trip files,
read with the declared schema.  Every query keeps a checkpoint, so a stopped
query resumes where it left off:

* ingest writes each micro-batch to its own folder with ``overwrite``; a
  batch replayed after a failure rewrites the same folder, so no row is lost
  or written twice, and typed rows and quarantine come from one pass;
* de-duplication keeps every key seen in the state store (RocksDB when the
  session does not name another provider) and appends new keys to a Parquet
  file sink, which is exactly-once through its metadata log;
* running counts and hourly windows run in complete mode without a
  watermark, so late rows always count; each batch overwrites the small
  result table.
"""

from __future__ import annotations

import os
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareflow import schemas
from fareflow.operators.relational import normalize_columns
from fareflow.plans.green import ingest_rows, ingest_stored_schema
from fareflow.session import dataset_store
from fareflow.sources import fs

STATE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def file_stream(spark: SparkSession, path: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files under ``path`` (a folder, or one file)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fs.is_file(spark, path):
        folder, name = os.path.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _run(query_writer, stop_after_batches: int | None = None):
    """Start a query and wait until all available input is processed (or a batch limit)."""
    if stop_after_batches:
        q = query_writer.trigger(processingTime="0 seconds").start()
        try:
            while True:
                q.awaitTermination(0.5)
                progress = q.recentProgress
                done = [p for p in progress if p.get("numInputRows", 0) > 0]
                if len(done) >= stop_after_batches or q.exception() is not None:
                    break
        finally:
            q.stop()
        return q
    q = query_writer.trigger(availableNow=True).start()
    q.awaitTermination()
    return q


@contextmanager
def _rocksdb_state(spark: SparkSession):
    """Use the RocksDB state store for queries started inside, unless the session names one.

    A query records its provider in its checkpoint when it starts, so the
    session setting is put back as soon as the query is running.
    """
    if spark.conf.get(STATE_PROVIDER_CONF, None):
        yield
        return
    spark.conf.set(STATE_PROVIDER_CONF, ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        spark.conf.unset(STATE_PROVIDER_CONF)


# ---------------------------------------------------------------- ingest

def ingest_stream(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                  max_files_per_trigger: int | None = None,
                  stop_after_batches: int | None = None) -> None:
    """Stream raw green files into typed Parquet with a quarantine, exactly once."""
    staged = ingest_rows(file_stream(spark, source, schemas.GREEN_RAW_SCHEMA, max_files_per_trigger))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (batch.write.mode("overwrite").option("compression", "snappy").partitionBy("status")
         .parquet(f"{out_dir}/batch={batch_id}"))

    _run(staged.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint),
         stop_after_batches)


def read_ingest_output(spark: SparkSession, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Typed rows and quarantined rows written by :func:`ingest_stream`."""
    stored_schema = T.StructType(ingest_stored_schema().fields + [T.StructField("batch", T.LongType())])
    if not fs.path_exists(spark, out_dir):
        stored = spark.createDataFrame([], stored_schema)
    else:
        # The schema is given, so batches that wrote no rows (no data files) read as empty.
        stored = spark.read.schema(stored_schema).option("basePath", out_dir).parquet(out_dir)
    typed = stored.where(F.col("status") == "typed").select(*schemas.GREEN_COLUMNS)
    quarantine = stored.where(F.col("status") == "quarantine").select(*[
        F.col(f"raw_{c}").alias(c) if c in schemas.GREEN_TIMES else F.col(c)
        for c in schemas.GREEN_COLUMNS])
    return typed, quarantine


# ---------------------------------------------------------------- yellow streams

def yellow_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return file_stream(spark, source, schemas.YELLOW_RAW_SCHEMA, max_files_per_trigger)


def dedup_stream(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                 max_files_per_trigger: int | None = None, stop_after_batches: int | None = None) -> None:
    """Keep the first row to arrive for each trip key; no key is dropped for being late."""
    trips = normalize_columns(yellow_stream(spark, source, max_files_per_trigger))
    deduped = trips.dropDuplicates(schemas.YELLOW_TRIP_KEY)
    writer = (deduped.writeStream.format("parquet").outputMode("append")
              .option("path", out_dir).option("checkpointLocation", checkpoint))
    with _rocksdb_state(spark):
        _run(writer, stop_after_batches)


def complete_table_stream(spark: SparkSession, aggregated: DataFrame, out_dir: str,
                          checkpoint: str, stop_after_batches: int | None = None) -> None:
    """Run an aggregate in complete mode; every batch overwrites the stored result."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out_dir)

    writer = (aggregated.writeStream.outputMode("complete").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    with _rocksdb_state(spark):
        _run(writer, stop_after_batches)


def pickups_per_hour_counts(trips: DataFrame) -> DataFrame:
    return (trips.where(F.col("tpep_pickup_datetime").isNotNull())
            .groupBy(F.hour("tpep_pickup_datetime").cast("int").alias("pickup_hour"))
            .agg(F.count(F.lit(1)).alias("trips")))


def hourly_windows(trips: DataFrame) -> DataFrame:
    w = F.window("tpep_pickup_datetime", "1 hour")
    return (trips.where(F.col("tpep_pickup_datetime").isNotNull()).groupBy(w.alias("w"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.avg("Fare_Amount").alias("average_fare_amount"),
                 F.avg("Tip_Amount").alias("average_tip_amount"))
            .select(F.col("w.start").cast("timestamp_ntz").alias("window_start"),
                    F.col("w.end").cast("timestamp_ntz").alias("window_end"),
                    "trips", "average_fare_amount", "average_tip_amount"))


def payment_counts(trips: DataFrame) -> DataFrame:
    return trips.groupBy(F.col("Payment_Type").alias("payment_type")) \
        .agg(F.count(F.lit(1)).alias("trips"))


# ---------------------------------------------------------------- jobs (spark, data_dir)

def _stream_dirs(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    base = f"{dataset_store(spark, data_dir)}/streams/{name}"
    return f"{base}/output", f"{base}/checkpoint"


def _green_source(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/green_trip_records.parquet"


def _yellow_source(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/yellow_trip_records.parquet"


def stream_green_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ckpt = _stream_dirs(spark, data_dir, "green_ingest")
    ingest_stream(spark, _green_source(data_dir), out, ckpt)
    return read_ingest_output(spark, out)[0]


def stream_yellow_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ckpt = _stream_dirs(spark, data_dir, "yellow_dedup")
    dedup_stream(spark, _yellow_source(data_dir), out, ckpt)
    return spark.read.schema(_lower_yellow_schema()).parquet(out)


def _lower_yellow_schema() -> T.StructType:
    return T.StructType([T.StructField(f.name.lower(), f.dataType) for f in schemas.YELLOW_RAW_SCHEMA])


def _complete_job(spark: SparkSession, data_dir: str, name: str, build) -> DataFrame:
    out, ckpt = _stream_dirs(spark, data_dir, name)
    complete_table_stream(spark, build(yellow_stream(spark, _yellow_source(data_dir))), out, ckpt)
    return spark.read.parquet(out)


def stream_pickups_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return _complete_job(spark, data_dir, "pickups_per_hour", pickups_per_hour_counts)


def stream_hourly_trip_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return _complete_job(spark, data_dir, "hourly_trip_windows", hourly_windows)


def stream_payment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _complete_job(spark, data_dir, "payment_counts", payment_counts)
