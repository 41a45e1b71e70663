"""Job-level behaviour: streams that stop and resume, database loads, staged resume, laws."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, rows_of
from fareflow import schemas
from fareflow.plans import green, green_profile, yellow
from fareflow.sources.readers import TripTables
from fareflow.streaming import trips as streams


def split_into_files(spark, df, folder, parts=4):
    """Write ``df`` as ``parts`` Parquet files so a file stream sees several arrivals."""
    df.repartition(parts).write.mode("overwrite").parquet(folder)
    return folder


def test_stream_ingest_resumes_without_loss_or_repeats(spark, sf0001):
    work = tempfile.mkdtemp(prefix="stream-ingest-")
    raw = TripTables(spark, sf0001).green_raw()
    # Rows with unparseable times, made up for the test, must go to the quarantine.
    bad = raw.limit(3).withColumn("lpep_pickup_datetime", F.lit("not a time"))
    source = split_into_files(spark, raw.unionByName(bad), f"{work}/source")
    out, ckpt = f"{work}/out", f"{work}/checkpoint"
    streams.ingest_stream(spark, source, out, ckpt, max_files_per_trigger=1, stop_after_batches=1)
    partial, _ = streams.read_ingest_output(spark, out)
    assert 0 < partial.count() < raw.count()
    streams.ingest_stream(spark, source, out, ckpt, max_files_per_trigger=1)
    typed, quarantine = streams.read_ingest_output(spark, out)
    expected, expected_q = green.ingest_green(spark, raw.unionByName(bad), f"{work}/batch")
    assert rows_of(typed.toPandas()) == rows_of(expected.toPandas())
    assert quarantine.count() == 3 == expected_q.count()
    assert typed.count() + quarantine.count() == raw.count() + 3
    # A further run finds nothing new and changes nothing.
    streams.ingest_stream(spark, source, out, ckpt, max_files_per_trigger=1)
    assert streams.read_ingest_output(spark, out)[0].count() == typed.count()


def test_stream_dedup_keeps_one_row_per_key_across_restart(spark, sf0001):
    work = tempfile.mkdtemp(prefix="stream-dedup-")
    raw = TripTables(spark, sf0001).yellow_raw()
    source = split_into_files(spark, raw, f"{work}/source")
    out, ckpt = f"{work}/out", f"{work}/checkpoint"
    streams.dedup_stream(spark, source, out, ckpt, max_files_per_trigger=1, stop_after_batches=1)
    streams.dedup_stream(spark, source, out, ckpt, max_files_per_trigger=1)
    result = spark.read.parquet(out)
    keys = schemas.YELLOW_TRIP_KEY
    distinct_keys = yellow.normalize_yellow(raw).select(*keys).distinct().count()
    assert result.count() == distinct_keys
    assert result.groupBy(*keys).count().where("count > 1").count() == 0


def test_stream_counts_equal_batch_counts(spark, sf0001):
    work = tempfile.mkdtemp(prefix="stream-counts-")
    raw = TripTables(spark, sf0001).yellow_raw()
    source = split_into_files(spark, raw, f"{work}/source")
    out, ckpt = f"{work}/out", f"{work}/checkpoint"
    agg = streams.pickups_per_hour_counts(streams.yellow_stream(spark, source, 1))
    streams.complete_table_stream(spark, agg, out, ckpt, stop_after_batches=1)
    streams.complete_table_stream(spark, streams.pickups_per_hour_counts(
        streams.yellow_stream(spark, source, 1)), out, ckpt)
    got = spark.read.parquet(out)
    expected = (raw.groupBy(F.hour("tpep_pickup_datetime").cast("int").alias("pickup_hour"))
                .agg(F.count(F.lit(1)).alias("trips")))
    assert_same_rows(got.select("pickup_hour", "trips"), expected.toPandas())


def test_stream_windows_count_every_row(spark, sf0001):
    windows = streams.stream_hourly_trip_windows(spark, sf0001)
    raw = TripTables(spark, sf0001).yellow_raw()
    assert windows.agg(F.sum("trips")).first()[0] == raw.count()
    payments = streams.stream_payment_counts(spark, sf0001)
    assert payments.agg(F.sum("trips")).first()[0] == raw.count()


def _derby(tmp):
    return f"jdbc:derby:{tmp}/db;create=true", {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def test_approximate_profiles_stay_within_bounds(spark, sf001):
    exact = {r.column_name: r.distinct_values for r in green_profile.trip_distinct_counts(spark, sf001).collect()}
    approx = {r.column_name: r.distinct_estimate for r in green_profile.approx_distinct_counts(spark, sf001).collect()}
    for c, n in exact.items():
        assert abs(approx[c] - n) <= 0.05 * n, (c, n, approx[c])
    raw = green_profile.raw_green(spark, sf001)
    answers = green_profile.approx_quantiles(spark, sf001).collect()
    checks = []
    for i, r in enumerate(answers):
        x = F.col(r.column_name)
        checks += [F.count(x).alias(f"n{i}"), F.count_if(x < r.value).alias(f"b{i}"),
                   F.count_if(x <= r.value).alias(f"a{i}")]
    got = raw.agg(*checks).first()
    for i, r in enumerate(answers):
        n, below, at_most = got[f"n{i}"], got[f"b{i}"], got[f"a{i}"]
        assert below <= r.quantile * n + 0.001 * n and at_most >= r.quantile * n - 0.001 * n, r


def test_clean_audit_laws(spark, sf001):
    audit = {r.column_name: r for r in green.green_clean_audit(spark, sf001).collect()}
    assert len(audit) == 20
    for c in ("passenger_count", "store_and_fwd", "extra", "ehail_fee", "congestion_surcharge"):
        assert audit[c].nulls_after == 0
    for c in ("vendor", "pu_location", "do_location", "trip_distance"):
        assert audit[c].changed == 0
    for c in schemas.GREEN_CODED:
        assert audit[c].changed is None


def test_yellow_null_fractions_law(spark, sf001):
    rows = {r.stage: r.asDict() for r in yellow.yellow_null_fractions(spark, sf001).collect()}
    for c in ["passenger_count"] + schemas.YELLOW_TEXT:
        assert rows["after"][c] == 0.0
    for c in ("trip_distance", "tip_amount", "extra"):
        assert rows["after"][c] == rows["before"][c]


def test_weekend_route_is_top_of_route_counts(spark, sf001):
    counts = yellow.yellow_route_counts(spark, sf001).where("is_weekend = 1")
    best = counts.orderBy(F.col("trips").desc(), "route").first().route
    assert yellow.yellow_weekend_route(spark, sf001).first().route == best


def test_standardized_has_zero_mean_unit_deviation(spark, sf001):
    std = green.green_standardized(spark, sf001)
    stats = std.agg(*[F.avg(c).alias(f"m_{c}") for c in std.columns],
                    *[F.stddev_pop(c).alias(f"s_{c}") for c in std.columns]).first().asDict()
    for c in std.columns:
        assert abs(stats[f"m_{c}"]) < 1e-9
        assert stats[f"s_{c}"] == pytest.approx(1.0)


def test_quality_report_agrees_with_profiles(spark, sf001):
    report = {(r.check, r.subject): r.value for r in green_profile.green_quality_report(spark, sf001).collect()}
    overview = green_profile.trip_table_overview(spark, sf001).collect()
    assert report[("row_count", "*")] == overview[0].row_count
    for r in overview:
        assert report[("nulls", r.column_name)] == r.row_count - r.non_null
    for r in green_profile.trip_distinct_counts(spark, sf001).collect():
        assert report[("distinct", r.column_name)] == r.distinct_values
    dup = {(r.table_name, r.rule): r.surplus_rows for r in yellow.trip_duplicate_counts(spark, sf001).collect()}
    assert report[("surplus_copies", "*")] == dup[("green_trip_records", "whole_row")]
    assert dup[("yellow_trip_records", "trip_key")] >= dup[("yellow_trip_records", "whole_row")]


def test_earliest_latest_trips(spark, sf001):
    rows = green_profile.earliest_latest_trips(spark, sf001).collect()
    assert [r.position for r in rows].count("head") == 5 == [r.position for r in rows].count("tail")
    heads = sorted(r.pickup_datetime for r in rows if r.position == "head")
    raw_min = green_profile.raw_green(spark, sf001).agg(F.min("pickup_datetime")).first()[0]
    assert heads[0] == raw_min
