"""The green cleaning pipeline against its DuckDB statement, and its invariants."""

from __future__ import annotations

from pyspark.sql import functions as F

from conftest import assert_same_rows, duck
from fareflow import schemas
from fareflow.plans import green


def test_clean_trips_match_sql(spark, sf001):
    clean = green.green_clean_stored(spark, sf001)
    assert clean.trips.columns == schemas.GREEN_CLEAN_COLUMNS
    assert_same_rows(clean.trips, duck(sf001, green.GREEN_CLEAN_SQL))


def test_lookup_matches_sql(spark, sf001):
    clean = green.green_clean_stored(spark, sf001)
    assert_same_rows(clean.lookup, duck(sf001, green.GREEN_LOOKUP_SQL))


def test_location_dimension_matches_sql(spark, sf001):
    dim = green.green_location_dimension_stored(spark, sf001)
    assert_same_rows(dim, duck(sf001, green.GREEN_LOCATION_DIMENSION_SQL))


def test_clean_keeps_every_row_and_fills(spark, sf001):
    clean = green.green_clean_stored(spark, sf001)
    raw = spark.read.parquet(f"{sf001}/green_trip_records.parquet")
    assert clean.trips.count() == raw.count()
    nulls = clean.trips.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in
                              ("passenger_count", "store_and_fwd", "extra", "ehail_fee",
                               "congestion_surcharge", "payment_type")]).first().asDict()
    assert all(v == 0 for v in nulls.values()), nulls


def test_second_run_reuses_store(spark, sf001):
    first = green.green_clean_stored(spark, sf001)
    second = green.green_clean_stored(spark, sf001)
    assert first.trips.inputFiles() == second.trips.inputFiles()
