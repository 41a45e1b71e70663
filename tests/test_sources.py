"""Readers, writers, the store-or-reuse helper and the command-line runner."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from conftest import rows_of
from fareflow import schemas
from fareflow.plans import green
from fareflow.sources import fs, sinks
from fareflow.sources.readers import TripTables


def test_green_csv_input_cleans_like_parquet(spark, sf0001):
    work = tempfile.mkdtemp(prefix="csv-input-")
    raw = TripTables(spark, sf0001).green_raw()
    # The header is written with spaces, as monthly trip files spell it.
    spaced = raw.toDF(*[c.replace("_", " ") for c in raw.columns])
    spaced.coalesce(1).write.options(**sinks.CSV_OPTIONS).csv(f"{work}/green_trip_records.csv")
    from_csv = TripTables(spark, work, suffix=".csv").green_raw()
    assert from_csv.count() == raw.count()
    a = green.clean_green(spark, from_csv, TripTables(spark, sf0001).gazetteer()).trips
    b = green.clean_green(spark, raw, TripTables(spark, sf0001).gazetteer()).trips
    assert rows_of(a.toPandas()) == rows_of(b.toPandas())


def test_csv_sink_round_trip_keeps_values(spark, sf0001):
    out = tempfile.mkdtemp(prefix="csv-sink-") + "/trips"
    clean = green.green_clean_stored(spark, sf0001).trips
    sinks.sink_csv(clean, out)
    back = sinks.read_csv_output(spark, out, clean.schema)
    assert rows_of(back.toPandas()) == rows_of(clean.toPandas())


def test_reuse_or_build_builds_once(spark):
    path = tempfile.mkdtemp(prefix="reuse-") + "/table"
    calls = []

    def build():
        calls.append(1)
        return spark.range(5).withColumn("x", F.col("id") * 2)

    first = sinks.reuse_or_build(spark, path, build)
    second = sinks.reuse_or_build(spark, path, build)
    assert len(calls) == 1 and first.count() == second.count() == 5
    assert fs.is_committed(spark, path)


def test_ingest_writes_typed_and_quarantine(spark, sf0001):
    out = tempfile.mkdtemp(prefix="ingest-") + "/ingest"
    raw = TripTables(spark, sf0001).green_raw()
    # A row with a made-up malformed time, for the quarantine.
    bad = raw.limit(1).withColumn("lpep_dropoff_datetime", F.lit("2018-13-45 99:00:00"))
    typed, quarantine = green.ingest_green(spark, raw.unionByName(bad), out)
    assert typed.columns == schemas.GREEN_COLUMNS
    assert dict(typed.dtypes)["pickup_datetime"] == "timestamp_ntz"
    assert dict(typed.dtypes)["ehail_fee"] == "double"
    assert typed.count() == raw.count() and quarantine.count() == 1
    assert quarantine.first().dropoff_datetime == "2018-13-45 99:00:00"
    assert sorted(n for n in os.listdir(out) if not n.startswith(".")) == \
        ["_SUCCESS", "status=quarantine", "status=typed"]


def test_unparseable_pickups_count_under_a_null_month(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="months-")
    tables = TripTables(spark, sf0001)
    raw = tables.green_raw()
    # Two rows with made-up malformed pickup text.
    bad = raw.limit(2).withColumn("lpep_pickup_datetime", F.lit("31/08/2018 10:00"))
    raw.unionByName(bad).coalesce(1).write.parquet(f"{folder}/green_trip_records.parquet")
    from fareflow.plans import green_profile
    months = {r.pickup_month: r.trips for r in green_profile.green_pickup_month_counts(spark, folder).collect()}
    assert months[None] == 2
    assert sum(months.values()) == raw.count() + 2
    assert all(m is None or (len(m) == 7 and m[4] == "-") for m in months)
