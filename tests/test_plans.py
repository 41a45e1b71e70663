"""Plan shape: no Python in the hot path, broadcast lookups, pruned single scans;
and properties that must hold for any input."""

from __future__ import annotations

import math

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import rows_of
from fareflow.operators import chart_data, encoding, profiling, relational
from fareflow.operators.ranking import rank_descending, running_total
from fareflow.plans import green
from fareflow.sources.readers import TripTables

PROPERTY = settings(max_examples=15, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_clean_plan_has_no_python_and_broadcasts_lookups(spark, sf0001):
    tables = TripTables(spark, sf0001)
    trips = green.clean_green(spark, tables.green_raw(), tables.gazetteer()).trips
    plan = physical_plan(trips)
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert plan.count("BroadcastHashJoin") >= 5
    assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan
    # The trips are scanned once in the final pass; other scans read small stored tables.
    assert plan.count("green_trip_records") == 1


def test_fitting_pass_prunes_columns(spark, sf0001):
    raw = TripTables(spark, sf0001).green_raw()
    plan = physical_plan(green.fitting_pass(green.normalize_green(raw)))
    read = plan[plan.index("ReadSchema"):]
    assert "vendor" not in read and "ehail_fee" not in read and "mta_tax" not in read


def test_clean_is_unchanged_by_input_partitioning(spark, sf0001):
    tables = TripTables(spark, sf0001)
    raw = tables.green_raw()
    a = green.clean_green(spark, raw, tables.gazetteer())
    b = green.clean_green(spark, raw.repartition(7), tables.gazetteer())
    assert rows_of(a.trips.toPandas()) == rows_of(b.trips.toPandas())
    assert rows_of(a.lookup.toPandas()) == rows_of(b.lookup.toPandas())


small_floats = st.one_of(st.none(), st.integers(-500, 500).map(lambda c: c / 10))
small_texts = st.one_of(st.none(), st.sampled_from(["a", "b", "B", "b ", "c,d", "é"]))


@PROPERTY
@given(st.lists(st.tuples(small_texts, small_floats), min_size=1, max_size=40))
def test_dedup_by_key_keeps_one_row_per_key(spark, rows):
    df = spark.createDataFrame(rows, "k string, v double")
    out = relational.dedup_by_key(df, ["k"], order=["v"]).collect()
    assert len(out) == len({r[0] for r in rows})
    for r in out:
        candidates = [v for k, v in rows if k == r.k]
        non_null = [v for v in candidates if v is not None]
        assert r.v == (None if None in candidates else min(non_null))


@PROPERTY
@given(st.lists(small_texts, min_size=1, max_size=40))
def test_label_codes_round_trip(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    encoded, lookup = encoding.label_encode(df, ["v"])
    codes = sorted(r.new_value for r in lookup.collect())
    assert codes == list(range(len(set(values))))
    decoded = sorted(r.v for r in encoding.decode_labels(encoded, lookup, ["v"]).collect() if r.v is not None)
    assert decoded == sorted(v for v in values if v is not None)


@PROPERTY
@given(st.lists(small_floats, min_size=1, max_size=60))
def test_exact_quantiles_match_linear_interpolation(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    present = sorted(v for v in values if v is not None)
    got = {r.quantile: r.value for r in profiling.quantiles(df, ["x"]).collect()}
    if not present:
        assert got == {}
        return
    for q in profiling.PROFILE_QUANTILES:
        pos = q * (len(present) - 1)
        lo, hi = math.floor(pos), math.ceil(pos)
        expected = present[lo] + (present[hi] - present[lo]) * (pos - lo)
        assert math.isclose(got[q], expected, rel_tol=1e-9, abs_tol=1e-9)


@PROPERTY
@given(st.lists(small_floats, min_size=1, max_size=60))
def test_histogram_counts_every_value_once(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    rows = chart_data.histogram(df, ["x"]).collect()
    assert sum(r.trips for r in rows) == sum(v is not None for v in values)
    assert all(0 <= r.bin <= 9 for r in rows)


@PROPERTY
@given(st.lists(st.tuples(small_texts, small_texts), min_size=1, max_size=40))
def test_contingency_cells_sum_to_complete_pairs(spark, rows):
    df = spark.createDataFrame(rows, "a string, b string")
    cells = profiling.contingency_table(df, "a", "b").collect()
    a_levels = {a for a, _b in rows if a is not None}
    b_levels = {b for _a, b in rows if b is not None}
    complete = sum(1 for a, b in rows if a is not None and b is not None)
    assert sum(r.trips for r in cells) == complete
    assert len(cells) == len(a_levels) * len(b_levels)


@PROPERTY
@given(st.lists(small_texts, min_size=1, max_size=40))
def test_distinct_counts_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = profiling.distinct_counts(df).first().distinct_values
    assert got == len({v for v in values if v is not None})
    assert df.where(F.col("v").isNotNull()).count() == sum(v is not None for v in values)


def test_clean_is_unchanged_when_lookups_take_the_salted_path(spark, sf0001):
    tables = TripTables(spark, sf0001)
    raw = tables.green_raw()
    expected = green.clean_green(spark, raw, tables.gazetteer()).trips
    expected_rows = rows_of(expected.toPandas())
    spark.conf.set("fareflow.broadcast.maxBytes", "0")
    try:
        salted = green.clean_green(spark, raw, tables.gazetteer()).trips
        plan = physical_plan(salted)
        assert "xxhash64" in plan
        assert rows_of(salted.toPandas()) == expected_rows
    finally:
        spark.conf.unset("fareflow.broadcast.maxBytes")


ROWS = st.lists(st.tuples(st.sampled_from(["f1", "f2", None]), st.integers(0, 6),
                          st.one_of(st.none(), st.sampled_from(["a", "b", "c", "d"]))), min_size=1, max_size=60)


@pytest.fixture
def many_slices(spark):
    """Keep small shuffle partitions apart, as they are on large tables."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@PROPERTY
@given(ROWS)
def test_running_totals_over_slices_equal_one_window(spark, many_slices, rows):
    df = spark.createDataFrame(rows, "g string, n int, v string").distinct()
    order = [F.col("n").desc(), F.col("v").asc_nulls_last()]
    for within in ([], ["g"]):
        own = [*order, F.col("g").asc_nulls_first()]
        window = Window.partitionBy(*within).orderBy(*own).rowsBetween(Window.unboundedPreceding, 0)
        expected = df.withColumn("r", F.count("*").over(window)).withColumn("s", F.sum("n").over(window))
        got = running_total(running_total(df, own, "r", within=within), own, "s", "n", within)
        assert rows_of(got.toPandas()) == rows_of(expected.toPandas())


@PROPERTY
@given(ROWS)
def test_ranks_over_slices_equal_one_window(spark, many_slices, rows):
    df = spark.createDataFrame(rows, "g string, n int, v string")
    for by in ("n", "v"):
        expected = df.withColumn("r", F.rank().over(Window.orderBy(F.col(by).desc_nulls_last())))
        assert rows_of(rank_descending(df, by, "r").toPandas()) == rows_of(expected.toPandas())


def test_quantiles_over_slices(spark, many_slices):
    values = [(float(i * i % 997), None if i % 3 else 7.5) for i in range(2_000)]
    df = spark.createDataFrame(values, "x double, y double")
    probs = [0.0, 0.05, 0.333, 0.5, 0.85, 1.0]
    expected = df.agg(*(F.percentile(c, F.array(*map(F.lit, probs))).alias(c) for c in ("x", "y"))).first()
    assert profiling.fit_quantiles(df, ["x", "y"], probs) == expected.asDict()


def test_dictionaries_are_unchanged_over_slices(spark, sf0001):
    tables = TripTables(spark, sf0001)
    raw = tables.green_raw()
    expected = rows_of(green.clean_green(spark, raw, tables.gazetteer()).lookup.toPandas())
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = rows_of(green.clean_green(spark, raw, tables.gazetteer()).lookup.toPandas())
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert got == expected
