"""Stored results follow their input files, operators take any number of levels, and profiles of small tables."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F

from conftest import close_rows, rows_of
from fareflow import schemas
from fareflow.operators import encoding, profiling
from fareflow.plans import green, green_profile
from fareflow.sources import fs
from fareflow.streaming import trips as streams


@pytest.fixture
def half_data(spark, sf0001, tmp_path):
    """A data folder whose trip tables have a first part only, and a function that adds the second."""
    for name in ("zone_gazetteer", "location_cache"):
        shutil.copy(f"{sf0001}/{name}.parquet", tmp_path / f"{name}.parquet")
    halves = {name: spark.read.parquet(f"{sf0001}/{name}.parquet").randomSplit([0.4, 0.6], 1)
              for name in ("green_trip_records", "yellow_trip_records")}

    def add(part: int) -> None:
        for name, parts in halves.items():
            parts[part].coalesce(1).write.mode("append").parquet(f"{tmp_path}/{name}.parquet")

    add(0)
    return str(tmp_path), lambda: add(1)


def test_new_files_are_fitted_without_reading_the_others(spark, sf0001, tmp_path, fresh_store):
    folder = tmp_path / "trips of 100%25"  # names that a URI writes differently
    table = folder / "green_trip_records.parquet"
    trips = spark.read.parquet(f"{sf0001}/green_trip_records.parquet")
    parts = [p.coalesce(1) for p in trips.randomSplit([0.3, 0.3, 0.4], 1)]

    def fitted():
        return rows_of(green.file_fits(spark, str(folder)).toPandas())

    def fitted_at_once(*which):
        rows = parts[which[0]]
        for i in which[1:]:
            rows = rows.unionByName(parts[i])
        return rows_of(green.fitting_pass(green.normalize_green(rows)).toPandas())

    parts[0].write.parquet(str(table))
    parts[1].write.mode("append").parquet(str(table))
    assert close_rows(fitted(), fitted_at_once(0, 1))
    old = {p: (p.read_bytes(), p.stat()) for p in table.glob("*.parquet")}
    parts[2].write.mode("append").parquet(str(table))
    for p, (content, stat) in old.items():  # made unreadable for this test: only a run that leaves them alone succeeds
        p.write_bytes(bytes(len(content)))
        os.utime(p, ns=(stat.st_atime_ns, stat.st_mtime_ns))
        (table / f".{p.name}.crc").unlink(missing_ok=True)
    assert close_rows(fitted(), fitted_at_once(0, 1, 2))
    for p, (content, _stat) in old.items():
        p.write_bytes(content)
    next(p for p in table.glob("*.parquet") if p not in old).unlink()  # a removed file no longer counts
    assert close_rows(fitted(), fitted_at_once(0, 1))


def test_streams_take_all_waiting_files_at_once(spark, sf0001, tmp_path):
    trips = spark.read.parquet(f"{sf0001}/green_trip_records.parquet")
    trips.repartition(5).write.parquet(f"{tmp_path}/in")
    streams.ingest_stream(spark, f"{tmp_path}/in", f"{tmp_path}/out", f"{tmp_path}/checkpoint")
    stored = spark.read.parquet(f"{tmp_path}/out")
    assert (stored.count(), stored.select("batch").distinct().count()) == (trips.count(), 1)


def test_any_number_of_categories_and_levels(spark):
    df = spark.range(10_001).select(F.concat(F.lit("v"), "id").alias("a"), F.lit("x").alias("b"))
    assert profiling.contingency_table(df, "b", "a").agg(F.count("*"), F.sum("trips")).first() == (10_001, 10_001)
    assert len(encoding.one_hot_encode(df.limit(1001), "a").columns) == 1002


def test_contingency_has_levels_seen_only_beside_nulls(spark):
    df = spark.createDataFrame([("x", "p"), ("x", "q"), ("y", None), (None, "r")], "a string, b string")
    cells = {(r.a, r.b): r.trips for r in profiling.contingency_table(df, "a", "b").collect()}
    assert cells == {(a, b): int((a, b) in {("x", "p"), ("x", "q")}) for a in "xy" for b in "pqr"}


def test_correlation_with_a_constant_column_is_null(spark):
    df = spark.range(5000).select((F.rand(1) * 7).alias("x"), F.lit(0.3).alias("c"),
                                  F.when(F.col("id") % 3 == 0, F.lit(0.3)).otherwise(None).alias("n"))
    r = {(row.column_a, row.column_b): row.r for row in profiling.correlation_matrix(df, ["x", "c", "n"]).collect()}
    assert r["x", "x"] == pytest.approx(1) and {v for k, v in r.items() if k != ("x", "x")} == {None}


def green_rows(spark, folder, rows):
    """A green trip table of these partial rows; columns not given are null."""
    names = schemas.GREEN_RAW_SCHEMA.fieldNames()
    spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schemas.GREEN_RAW_SCHEMA).write.parquet(
        f"{folder}/green_trip_records.parquet")
    return str(folder)


def trip(**values):
    return {"lpep_pickup_datetime": "2018-08-02 10:00:00", "lpep_dropoff_datetime": "2018-08-02 10:09:00"} | values


def test_card_tips_and_passengers_by_payment(spark, tmp_path):
    card = "Credit card"
    rows = [trip(payment_type=card, tip_amount=float(t), passenger_count=1.0) for t in (1, 2, 4, 10)]
    rows += [trip(payment_type="Cash", tip_amount=50.0), trip(payment_type=card), trip(payment_type="credit card", tip_amount=9.0),
             trip(passenger_count=5.0), rows[0]]
    folder = green_rows(spark, tmp_path, rows[:-1])
    tips = green_profile.card_tip_profile(spark, folder).first()
    assert (tips["count"], tips.mean, tips.q50, tips.max) == (4, 4.25, 3.0, 10.0) and tips.q85 == pytest.approx(7.3)
    cells = {(r.passenger_count, r.payment_type): r.trips for r in green_profile.passenger_payment_table(spark, folder).collect()}
    assert cells == {(1.0, card): 5, (1.0, "Cash"): 1, (1.0, "credit card"): 1,
                     (5.0, card): 0, (5.0, "Cash"): 0, (5.0, "credit card"): 0}


def test_late_rows_carry_the_weight_of_their_month(spark, tmp_path):
    times = ["2018-08-01 00:00:00", "2018-07-31 23:59:59", "2018-07-31 20:00:00", "2019-08-05 01:00:00", "soon"]
    folder = green_rows(spark, tmp_path, [trip(lpep_pickup_datetime=t) for t in times])
    rows = green_profile.green_late_rows(spark, folder).orderBy("pickup_datetime").collect()
    assert [(r.pickup_month, r.month_trips, r.month_share) for r in rows] == [
        ("2018-07", 2, 0.5), ("2018-07", 2, 0.5), ("2019-08", 1, 0.25)]
    assert rows[0].pickup_datetime == dt.datetime(2018, 7, 31, 20)


def test_late_rows_are_not_gathered_by_month(spark, tmp_path):
    folder = green_rows(spark, tmp_path, [trip(lpep_pickup_datetime=f"2018-0{7 + i % 2}-05 10:00:00") for i in range(20)])
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables of any size
    try:
        late = green_profile.green_late_rows(spark, folder)
        assert {(r.pickup_month, r.month_trips, r.month_share) for r in late.collect()} == {("2018-07", 10, 0.5)}
        assert "Exchange hashpartitioning" not in late._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_clean_profile_agrees_with_the_raw_summaries(spark, sf0001):
    rows = green_profile.green_clean_profile(spark, sf0001).collect()
    raw = {r.column_name: r for r in rows if r.stage == "raw"}
    assert len(rows) == 22 and len(raw) == 11
    for r in green_profile.trip_numeric_summary(spark, sf0001).collect():
        assert (raw[r.column_name]["count"], raw[r.column_name].q50) == (r["count"], r.q50)
    clean = [r for r in rows if r.stage == "clean"]
    assert len({r.nulls + r["count"] for r in clean}) == 1
    assert sum(r.nulls for r in clean) < sum(r.nulls for r in raw.values())


def exports(spark, store):
    """The CSV folders of every dataset in ``store``."""
    return {f"{part}/{name}" for data in fs.folders(spark, store) for part in fs.folders(spark, f"{store}/{data}")
            for name in fs.folders(spark, f"{store}/{data}/{part}") if name.endswith("_csv")}


@pytest.mark.parametrize("job", [green_profile.green_clean_profile,
                                 green.green_standardized])
def test_clean_trips_are_read_without_csv_exports(spark, sf0001, fresh_store, job):
    assert job(spark, sf0001).count() and exports(spark, fresh_store) == set()
    files = green.green_clean_tables(spark, sf0001).trips.inputFiles()
    assert green.green_clean(spark, sf0001).inputFiles() == files  # exported later from the same stored trips
    assert exports(spark, fresh_store) == {f"green_clean/{t}_csv" for t in ("lookup", "locations", "trips")}
