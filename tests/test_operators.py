"""Operators on tiny frames with hand-worked answers."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareflow.functions import time as tf
from fareflow.operators import (chart_data, cleaning, encoding, joins, locations, profiling,
                                relational)
from fareflow.plans import green, yellow


def one_col(spark, values, dtype="double", name="x"):
    return spark.createDataFrame([(v,) for v in values], f"{name} {dtype}")


def col_values(df, name):
    return [r[0] for r in df.select(name).collect()]


def test_fill_by_type_only_fills_32_bit_ints_and_text(spark):
    df = spark.createDataFrame([(None, None, None, None)], "i int, l long, d double, s string")
    row = cleaning.fill_by_type(df).first()
    assert (row.i, row.l, row.d, row.s) == (0, None, None, "Unknown")
    row = cleaning.fill_by_type(df, all_numeric=True).first()
    assert (row.i, row.l, row.d) == (0, 0, 0.0)


def test_median_imputation_interpolates(spark):
    df = one_col(spark, [1.0, 2.0, 4.0, 10.0, None])
    assert sorted(col_values(cleaning.impute_median(df, "x"), "x")) == [1.0, 2.0, 3.0, 4.0, 10.0]


def test_conditional_imputation_overwrites_non_matching_rows(spark):
    df = spark.createDataFrame([(0, None, "Dispatch"), (1, "Y", "Dispatch"), (2, "N", "Street-hail"),
                                (3, "N", None)], "k int, flag string, kind string")
    out = cleaning.impute_conditional(df, "flag", "kind", "N", "Y", "Dispatch").orderBy("k")
    assert col_values(out, "flag") == ["N", "Y", "Y", "Y"]
    kept = cleaning.impute_conditional(df, "flag", "kind", "N", "Y", "Dispatch", nulls_only=True)
    assert col_values(kept.orderBy("k"), "flag") == ["N", "Y", "N", "N"]


def test_payment_rules_after_absolute_values(spark):
    df = spark.createDataFrame([(0, -2.0, "Cash"), (1, 0.0, None), (2, 0.0, "Uknown"), (3, None, "Cash")],
                               "k int, tip_amount double, payment_type string")
    df = cleaning.absolute_values(df, ["tip_amount"])
    df = cleaning.override_when(df, "payment_type", F.col("tip_amount") > 0, "Credit card")
    df = cleaning.unify_unknowns(df, "payment_type")
    assert col_values(df.orderBy("k"), "payment_type") == ["Credit card", "Unknown", "Unknown", "Cash"]


def test_sigma_outliers_use_positive_values_only(spark):
    df = one_col(spark, [1.0] * 19 + [101.0, 0.0, None])
    stats = cleaning.fit_statistics(df, cleaning.positive_moment_stats(["x"]))
    assert stats["x__pos_mean"] == pytest.approx(6.0)
    assert stats["x__pos_std"] == pytest.approx(22.3607, abs=1e-4)
    out = col_values(cleaning.replace_sigma_outliers(df, ["x"], stats), "x")
    assert out.count(6.0) == 1 and 101.0 not in out and 0.0 in out and None in out


def test_sigma_outliers_replace_zero_when_lower_bound_is_positive(spark):
    out = col_values(cleaning.replace_sigma_outliers(one_col(spark, [9.0, 10.0, 11.0, 0.0]), ["x"]), "x")
    assert sorted(out) == [9.0, 10.0, 10.0, 11.0]


def test_sigma_outliers_leave_column_without_deviation(spark):
    df = one_col(spark, [5.0, 0.0, None])
    assert sorted(col_values(cleaning.replace_sigma_outliers(df, ["x"]), "x"),
                  key=lambda v: (v is None, v)) == [0.0, 5.0, None]


def test_winsorize_clamps_to_interpolated_quantiles(spark):
    out = col_values(cleaning.winsorize(one_col(spark, [1.0, 2.0, 4.0, 10.0, None]), "x", 0.05, 0.95), "x")
    got = sorted(v for v in out if v is not None)
    assert got == pytest.approx([1.15, 2.0, 4.0, 9.1]) and None in out


def test_clip_keeps_null(spark):
    out = col_values(cleaning.clip_values(one_col(spark, [25.0, 3.0, None]), "x", 19.0), "x")
    assert sorted(out, key=lambda v: (v is None, v)) == [3.0, 19.0, None]


def test_week_features(spark):
    df = spark.createDataFrame([(dt.datetime(2018, 12, 31, 10, 0),)], "t timestamp_ntz")
    row = df.select(tf.iso_week("t").alias("w"), tf.week_range("t").alias("r")).first()
    assert (row.w, row.r) == (1, "2018-12-31/2019-01-06")


def test_duration_truncates_toward_zero(spark):
    start = dt.datetime(2018, 8, 1, 12, 0, 0)
    df = spark.createDataFrame([(start, start + dt.timedelta(seconds=80)),
                                (start, start - dt.timedelta(seconds=80))], "a timestamp_ntz, b timestamp_ntz")
    assert col_values(df.select(tf.duration_minutes("a", "b").alias("m")), "m") == [1, -1]
    text = df.select(tf.duration_text("a", "b").alias("d")).first().d
    assert text == "INTERVAL '0 00:01:20' DAY TO SECOND"


def test_weekend_flags_differ_between_feeds(spark):
    df = spark.createDataFrame([(dt.datetime(2018, 8, 3, 9),), (dt.datetime(2018, 8, 5, 9),)],
                               "t timestamp_ntz")
    green_flags = col_values(df.select(tf.weekend_flag("t").alias("f")), "f")
    yellow_flags = col_values(df.select(tf.day_flag(tf.day_of_week("t"), yellow.YELLOW_WEEKEND_DAYS)
                                        .alias("f")), "f")
    assert green_flags == [0, 1] and yellow_flags == [1, 0]


def test_week_bucket(spark):
    df = spark.createDataFrame([(dt.datetime(2018, 8, 3),), (dt.datetime(2018, 8, 31),)], "t timestamp_ntz")
    assert col_values(df.select(tf.week_bucket("t").alias("w")), "w") == [8, 9]


def test_route_is_null_when_a_side_is_null(spark):
    df = spark.createDataFrame([("A", "B"), ("A", None)], "a string, b string")
    assert col_values(df.select(tf.route_key("a", "b").alias("r")), "r") == ["A+B", None]


def test_label_encoding_code_point_order_null_last(spark):
    df = spark.createDataFrame([("b",), ("b",), ("c",), ("a",), ("Z",), (None,)], "v string")
    encoded, lookup = encoding.label_encode(df, ["v"])
    codes = {r.old_value: r.new_value for r in lookup.collect()}
    assert codes == {"Z": 0, "a": 1, "b": 2, "c": 3, None: 4}
    assert sorted(col_values(encoded, "v")) == [0, 1, 2, 2, 3, 4]
    decoded = encoding.decode_labels(encoded, lookup, ["v"])
    assert sorted(col_values(decoded, "v"), key=lambda v: (v is None, v)) == ["Z", "a", "b", "b", "c", None]


def test_frequency_encoding_ties_by_value(spark):
    df = spark.createDataFrame([("b",), ("b",), ("c",), ("a",), ("Z",)], "v string")
    encoded, labels = encoding.frequency_encode(df, ["v"])
    got = {r.value: r.label for r in labels.collect()}
    assert got == {"b": 0.0, "Z": 1.0, "a": 2.0, "c": 3.0}
    assert encoded.columns == ["v_label"]


def test_one_hot_null_gives_zeros(spark):
    df = spark.createDataFrame([("N",), ("Y",), (None,)], "f string")
    rows = encoding.one_hot_encode(df, "f").collect()
    assert sorted(tuple(r) for r in rows) == [(0, 0), (0, 1), (1, 0)]


def test_standardize(spark):
    stats = cleaning.fit_statistics(one_col(spark, [1.0, 2.0, 4.0, 10.0]), cleaning.standardize_stats(["x"]))
    assert stats["x__mean"] == pytest.approx(4.25)
    assert stats["x__std_pop"] == pytest.approx(3.491060, abs=1e-6)
    out = col_values(cleaning.standardize(one_col(spark, [3.0, 3.0]), ["x"]), "x")
    assert out == [0.0, 0.0]


def test_quantiles_and_skewness(spark):
    df = one_col(spark, [1.0, 2.0, 4.0, 10.0])
    q = {r.quantile: r.value for r in profiling.quantiles(df, ["x"]).collect()}
    assert q[0.85] == pytest.approx(7.3) and q[0.0] == 1.0 and q[1.0] == 10.0
    skew = profiling.skewness(df, ["x"]).first()
    assert skew.skewness == pytest.approx(1.469335, abs=1e-6)
    const = profiling.skewness(one_col(spark, [2.0, 2.0, 2.0]), ["x"]).first()
    assert const.skewness == 0.0
    short = profiling.skewness(one_col(spark, [1.0, 2.0]), ["x"]).first()
    assert short.skewness is None


@pytest.mark.parametrize("sorted_values", [0, 10**6])
def test_quantiles_of_large_tables_are_exact(spark, monkeypatch, sorted_values):
    """Sketched brackets leave the answer as it is, with heavy ties, few values and none; checked by sorting."""
    monkeypatch.setattr(profiling, "SKETCHED_ROWS", 1000)
    monkeypatch.setattr(profiling, "SKETCH_ACCURACY", 200)
    monkeypatch.setattr(profiling, "SORTED_VALUES", sorted_values)
    rows = [(math.sin(i) * 1e6, float(i % 7 == 0) * i, float(i % 3), None, -5.0 if i < 3990 else None) for i in range(4001)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double, e double").repartition(5)
    probs = [0.5, 0.0, 0.01, 0.25, 0.252, 0.999, 1.0]
    found = profiling.fit_quantiles(df, df.columns, probs)
    assert found.pop("d") is None
    for name, answers in found.items():
        values = sorted(v for v in (r["abcde".index(name)] for r in rows) if v is not None)
        for p, answer in zip(probs, answers, strict=True):
            at = p * (len(values) - 1)
            low, high = values[math.floor(at)], values[math.ceil(at)]
            assert answer == pytest.approx(low + (at - math.floor(at)) * (high - low), rel=1e-12), (name, p)
    narrow = profiling.around_quantiles(df, ["a"], [0.5], 200)
    assert narrow.distinct().count() < 200  # of 4,001 distinct values


def test_correlation_is_null_for_constant_and_symmetric(spark):
    df = spark.createDataFrame([(1.0, 2.0, 5.0), (2.0, 4.1, 5.0), (3.0, 5.9, 5.0), (None, 1.0, 5.0)],
                               "a double, b double, c double")
    r = {(x.column_a, x.column_b): x.r for x in profiling.correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert len(r) == 9
    assert r[("a", "b")] == r[("b", "a")] and r[("a", "b")] > 0.99
    assert r[("a", "c")] is None and r[("c", "c")] is None and r[("a", "a")] == pytest.approx(1.0)


def test_chi_square_with_yates(spark):
    rows = [("x", "p")] * 10 + [("x", "q")] * 20 + [("y", "p")] * 30 + [("y", "q")] * 15
    df = spark.createDataFrame(rows, "a string, b string")
    cells = profiling.contingency_table(df, "a", "b")
    res = profiling.chi_square(cells, "a", "b").first()
    assert res.statistic == pytest.approx(6.752232, abs=1e-6)
    assert res.p_value == pytest.approx(0.009363, abs=1e-6)
    assert res.dof == 1


def test_chi_square_without_degrees_of_freedom(spark):
    df = spark.createDataFrame([("x", "p"), ("x", "p")], "a string, b string")
    res = profiling.chi_square(profiling.contingency_table(df, "a", "b"), "a", "b").first()
    assert (res.statistic, res.p_value, res.dof) == (0.0, 1.0, 0)


def test_contingency_fills_empty_cells(spark):
    df = spark.createDataFrame([("x", "p"), ("y", "q"), (None, "q"), ("x", None)], "a string, b string")
    cells = {(r.a, r.b): r.trips for r in profiling.contingency_table(df, "a", "b").collect()}
    assert cells == {("x", "p"): 1, ("x", "q"): 0, ("y", "p"): 0, ("y", "q"): 1}


def test_histogram_puts_maximum_in_last_bin(spark):
    df = one_col(spark, [0.0, 1.0, 5.0, 10.0, None])
    bins = {r.bin: r.trips for r in chart_data.histogram(df, ["x"]).collect()}
    assert bins == {0: 1, 1: 1, 5: 1, 9: 1}
    const = chart_data.histogram(one_col(spark, [3.0, 3.0]), ["x"]).collect()
    assert [(r.bin, r.lower, r.upper, r.trips) for r in const] == [(0, 3.0, 3.0, 2)]


def test_density_curve_equals_the_full_sum_over_far_values(spark):
    """One value far outside leaves grid points that no kernel reaches."""
    values = [math.sin(i) for i in range(3000)] + [1e7]
    rows = sorted(tuple(r) for r in chart_data.density_curve(one_col(spark, [*values, None]), "x", 40).collect())
    mean = sum(values) / len(values)
    h = math.sqrt(sum((v - mean) ** 2 for v in values) / (len(values) - 1)) * len(values) ** -0.2
    start = min(values) - 3 * h
    step = (max(values) + 3 * h - start) / 39
    assert [r[0] for r in rows] == [*range(40)]
    for point, x, density in rows:
        full = sum(math.exp(-((x - v) / h) ** 2 / 2) for v in values) / (len(values) * h * math.sqrt(2 * math.pi))
        assert x == pytest.approx(start + point * step) and density == pytest.approx(full, rel=1e-9, abs=1e-300)
    assert 0.0 in [r[2] for r in rows]


def test_box_summary_whiskers(spark):
    df = one_col(spark, [1.0, 2.0, 3.0, 4.0, 100.0])
    row = chart_data.box_summary(df, ["x"]).first()
    assert (row.q1, row.median, row.q3) == (2.0, 3.0, 4.0)
    assert (row.lower_whisker, row.upper_whisker, row.outliers) == (1.0, 4.0, 1)


def test_density_integrates_to_about_one(spark):
    df = one_col(spark, [1.0, 2.0, 2.5, 4.0, 10.0])
    rows = sorted(chart_data.density_curve(df, "x").collect(), key=lambda r: r.point)
    assert len(rows) == 200
    step = rows[1].x - rows[0].x
    assert sum(r.density for r in rows) * step == pytest.approx(1.0, abs=0.02)
    assert chart_data.density_curve(one_col(spark, [2.0, 2.0]), "x").count() == 0


def test_consistent_totals_exact_and_tolerant(spark):
    df = spark.createDataFrame([(3.0, 1.0, 2.0), (3.1, 1.0, 2.0), (3.0, None, 3.0)],
                               "total double, a double, b double")
    assert relational.consistent_totals(df, "total", ["a", "b"]).count() == 1
    assert relational.consistent_totals(df, "total", ["a", "b"], tol=0.2).count() == 2


def test_dedup_by_key_keeps_least_order_then_nulls_first(spark):
    df = spark.createDataFrame([(1, 5.0, "b"), (1, 5.0, None), (1, 7.0, "a"), (None, 1.0, "x"),
                                (None, 1.0, "y")], "k int, total double, other string")
    out = {(r.k, r.total, r.other) for r in relational.dedup_by_key(df, ["k"], order=["total"]).collect()}
    assert out == {(1, 5.0, None), (None, 1.0, "x")}


def test_normalize_columns_rejects_collisions(spark):
    df = spark.createDataFrame([(1, 2)], "`A b` int, `a_b` int")
    with pytest.raises(ValueError):
        relational.normalize_columns(df)


def test_salted_join_matches_broadcast_join(spark):
    fact = spark.createDataFrame([("hot",)] * 50 + [("cold",), (None,), ("none",)], "loc string")
    dim = spark.createDataFrame([("hot", 1.0), ("cold", 2.0)], "location string, lat double")
    a = joins.lookup_join(fact, dim, "loc", "location", small=True)
    b = joins.lookup_join(fact, dim, "loc", "location", small=False, salt_buckets=8)
    rows = lambda d: sorted((r.loc or "", r.lat or 0.0) for r in d.collect())
    assert rows(a) == rows(b) and a.count() == fact.count()


def test_resolve_locations_exact_then_borough(spark):
    gaz = spark.createDataFrame([(1, "A,Z1", 1.0, 2.0), (2, "B", 3.0, 4.0), (3, "C,Z9", 5.0, 6.0)],
                                "location_id long, location string, latitude double, longitude double")
    locs = spark.createDataFrame([("A,Z1",), ("B,Z2",), ("C,Z3",), ("B",), ("D",)], "location string")
    got = {r.location: (r.latitude, r.longitude)
           for r in locations.resolve_locations(locs, gaz).collect()}
    assert got == {"A,Z1": (1.0, 2.0), "B,Z2": (3.0, 4.0), "C,Z3": (None, None), "B": (3.0, 4.0),
                   "D": (None, None)}


def test_cache_refresh_keeps_rows_and_adds_exact_hits_once(spark):
    cache = spark.createDataFrame([("A,Z1", 9.0, 9.0, dt.datetime(2020, 1, 1)),
                                   ("A,Z1", 8.0, 8.0, dt.datetime(2019, 1, 1))],
                                  "location string, latitude double, longitude double, cached_at timestamp_ntz")
    gaz = spark.createDataFrame([(1, "A,Z1", 1.0, 2.0), (2, "B,Z2", 3.0, 4.0), (3, "C", 5.0, 6.0)],
                                "location_id long, location string, latitude double, longitude double")
    locs = spark.createDataFrame([("A,Z1",), ("B,Z2",), ("C,Z3",)], "location string")
    once = locations.refresh_location_cache(cache, locs, gaz)
    assert once.count() == 3
    twice = locations.refresh_location_cache(once, locs, gaz)
    assert twice.count() == 3
    in_use = {r.location: r.latitude for r in locations.cache_coordinates(once).collect()}
    assert in_use == {"A,Z1": 8.0, "B,Z2": 3.0}


def test_imputation_log_rows_are_fixed(spark):
    rows = encoding.lookup_rows(spark, green.IMPUTATION_LOG_ROWS).collect()
    assert [tuple(r) for r in rows] == [("passenger_count", "111", 1), ("extra", "Null", 0),
                                        ("congestion_surcharge", "Null", 0), ("ehaul_fee", "Null", 0)]


def test_nan_in_csv_becomes_null(spark, tmp_path):
    path = tmp_path / "t.csv"
    path.write_text("a,b\nNaN,x\n1.5,\n")
    from fareflow.sources.readers import scan_csv
    df = scan_csv(spark, str(path), T.StructType([T.StructField("a", T.DoubleType()),
                                                  T.StructField("b", T.StringType())]))
    rows = df.collect()
    assert rows[0].a is None and rows[1].a == 1.5 and rows[1].b is None
    assert not any(isinstance(r.a, float) and math.isnan(r.a) for r in rows)


def test_time_features_ignore_the_session_time_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # A wall-clock time inside the spring-forward gap, and a trip across it.
        df = spark.createDataFrame([("2018-03-11 02:30:00", "2018-03-11 04:30:00"),
                                    ("2018-03-11 01:30:00", "2018-03-11 03:30:00")], "s string, e string")
        rows = df.select(tf.parse_time("s").alias("p"),
                         tf.duration_minutes(tf.parse_time("s"), tf.parse_time("e")).alias("m"),
                         tf.year_month(tf.parse_time("s")).alias("ym"),
                         tf.truncate_seconds(F.expr("cast('2018-03-11 02:30:07.25' as timestamp_ntz)")).alias("t")).collect()
        assert rows[0].t == dt.datetime(2018, 3, 11, 2, 30, 7)
        assert rows[0].p == dt.datetime(2018, 3, 11, 2, 30)
        assert [r.m for r in rows] == [120, 120] and rows[0].ym == "2018-03"
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_parse_time_is_strict(spark):
    df = spark.createDataFrame([("2018-08-01 05:03:02",), ("2018-8-1 5:03:02",), ("2018-02-30 10:00:00",),
                                ("2018-08-01",), (None,)], "s string")
    assert [r[0] for r in df.select(tf.parse_time("s")).collect()] == \
        [dt.datetime(2018, 8, 1, 5, 3, 2), None, None, None, None]


def test_pearson_column_matches_the_matrix(spark):
    from fareflow.functions.stats import pearson
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 4.1), (3.0, 5.9), (None, 1.0)], "a double, b double")
    single = df.agg(pearson("a", "b").alias("r")).first().r
    matrix = {(x.column_a, x.column_b): x.r for x in profiling.correlation_matrix(df, ["a", "b"]).collect()}
    assert single == pytest.approx(matrix[("a", "b")])
    assert spark.createDataFrame([(1.0, 5.0), (2.0, 5.0)], "a double, b double") \
        .agg(pearson("a", "b").alias("r")).first().r is None


def test_replaced_values_and_integers_keep_nulls_and_types(spark):
    df = spark.createDataFrame([(111.0, 0.2), (2.9, 0.02), (-2.9, 0.5), (None, None)], "n double, extra double")
    out = cleaning.replace_values(cleaning.cast_integer(df, "n"), "n", {111: 1})
    out = cleaning.replace_values(out, "extra", {0.2: 0.0, 0.02: 0.0})
    assert [tuple(r) for r in out.collect()] == [(1, 0.0), (2, 0.0), (-2, 0.5), (None, None)]
    assert out.dtypes == [("n", "bigint"), ("extra", "double")]


@pytest.mark.parametrize("most", [2_000_000, 1])
def test_repeated_rows_are_found_by_hash_and_told_apart_by_value(spark, monkeypatch, most):
    monkeypatch.setattr(relational, "MOST_REPEATED_HASHES", most)
    rows = [(1, "a", 0.0), (1, "a", -0.0), (2, None, 1.0), (2, None, 1.0), (2, None, 1.0), (None, "2", 1.0),
            (3, "b", float("nan")), (3, "b", float("nan")), (4, "c", None), (5, "c", None)]
    df = spark.createDataFrame(rows, "k int, t string, x double").repartition(4)
    # Hashes that collide for different rows must not merge or lose any of them.
    for row_hash in (None, F.lit(7), F.col("k") % 2):
        kept = relational.dedup_rows(df, row_hash)
        assert sorted(str(r.k) for r in kept.collect()) == ["1", "2", "3", "4", "5", "None"]
        assert profiling.duplicate_count(df, row_hash=row_hash).first().surplus_rows == 4
    assert profiling.duplicate_count(df, ["t"]).first().surplus_rows == 5
    assert profiling.duplicate_count(df.limit(0)).first().surplus_rows == 0
    assert relational.dedup_rows(df.limit(0)).count() == 0


def test_unique_rows_are_not_shuffled(spark, tmp_path):
    spark.range(20_000).selectExpr("id", "repeat(uuid(), 4) AS wide").write.parquet(f"{tmp_path}/t")
    df = spark.read.parquet(f"{tmp_path}/t")
    kept = relational.dedup_rows(df.unionAll(df.where("id < 10")))
    assert kept.count() == 20_000
    plan = kept._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftAnti" in plan and plan.count("Aggregate") == 1  # only rows with a shared hash are grouped
