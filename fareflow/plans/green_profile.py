"""Data-quality profile of the raw green trips.

Every job reads the raw trips with names normalised and values raw (times
stay text), so the profile describes the data as delivered.  Jobs take
``(spark, data_dir)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow import schemas
from fareflow.functions.time import parse_time, year_month
from fareflow.operators import chart_data, cleaning, locations, profiling, relational
from fareflow.operators.joins import lookup_join
from fareflow.operators.ranking import frequency_quantiles
from fareflow.plans.green import (GREEN_CLEAN_CTES, green_clean_tables, green_location_dimension_stored,
                                  normalize_green, typed_rows, with_parsed_times)
from fareflow.session import checkpoint_dir, dataset_store
from fareflow.sources import sinks
from fareflow.sources.readers import TripTables


def raw_green(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw green trips with normalised names and raw values."""
    return normalize_green(TripTables(spark, data_dir).green_raw())


def passenger_text(col: str = "passenger_count") -> Column:
    """Passenger count as text without a trailing ``.0`` (``1``, ``111``)."""
    c = F.col(col)
    return F.when(c == F.floor(c), F.floor(c).cast("long").cast("string")).otherwise(c.cast("string"))


def quality_rules(df: DataFrame) -> dict[str, Column]:
    """The rules the cleaning is based on; ``df`` must carry ``pu_latitude``/``do_latitude``."""
    amounts = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
               "improvement_surcharge", "total_amount"]
    any_negative = None
    for a in amounts:
        cond = F.coalesce(F.col(a) < 0, F.lit(False))
        any_negative = cond if any_negative is None else any_negative | cond
    pay = F.col("payment_type")
    return {
        "negative_fare": F.col("fare_amount") < 0,
        "zero_fare": F.col("fare_amount") == 0,
        "negative_total": F.col("total_amount") < 0,
        "zero_total": F.col("total_amount") == 0,
        "zero_distance": F.col("trip_distance") == 0,
        "any_negative_amount": any_negative,
        "large_tip": F.col("tip_amount") >= 50,
        "high_tolls": F.col("tolls_amount") > 10,
        "tipped_unknown_payment": (F.col("tip_amount") > 0)
        & (pay.isNull() | pay.isin("Unknown", "Uknown")),
        "missing_pickup_coordinates": F.col("pu_location").isNotNull() & F.col("pu_latitude").isNull(),
        "missing_dropoff_coordinates": F.col("do_location").isNotNull() & F.col("do_latitude").isNull(),
    }


def quality_rule_counts(raw: DataFrame, dimension: DataFrame) -> DataFrame:
    with_coords = locations.attach_coordinates(
        raw, dimension.select("location", "latitude", F.lit(None).cast("double").alias("longitude")),
        [("pu_location", "pu"), ("do_location", "do")])
    return profiling.conditional_counts(with_coords, quality_rules(with_coords))


def residuals(raw: DataFrame) -> DataFrame:
    parts = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge"]
    return raw.select((F.col("total_amount") - relational.parts_sum(parts)).alias("residual"))


# ---------------------------------------------------------------- jobs

def trip_table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.table_overview(raw_green(spark, data_dir))


def trip_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.distinct_counts(raw_green(spark, data_dir))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.distinct_counts(raw_green(spark, data_dir), approx=True, lg_k=14)


def trip_key_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.key_candidates(raw_green(spark, data_dir))


def trip_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.describe_numeric(raw_green(spark, data_dir), schemas.GREEN_DOUBLES)


def trip_null_percentages(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.null_percentages(raw_green(spark, data_dir))


def trip_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = ["vendor", "store_and_fwd", "rate_type", "pu_location", "do_location",
            "payment_type", "trip_type", "passenger_count"]
    return profiling.value_counts(raw_green(spark, data_dir), cols,
                                  text={"passenger_count": passenger_text()})


def trip_quality_rule_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality_rule_counts(raw_green(spark, data_dir),
                               green_location_dimension_stored(spark, data_dir))


def trip_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.quantiles(raw_green(spark, data_dir), schemas.GREEN_DOUBLES)


def approx_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.quantiles(raw_green(spark, data_dir), schemas.GREEN_DOUBLES, approx=True,
                               accuracy=10_000)


def trip_skewness(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.skewness(raw_green(spark, data_dir), schemas.GREEN_DOUBLES)


def trip_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.correlation_matrix(raw_green(spark, data_dir), schemas.GREEN_DOUBLES)


def typed_green(spark: SparkSession, data_dir: str) -> DataFrame:
    """The green trips whose times parse, typed, as the ingest delivers them."""
    return typed_rows(with_parsed_times(raw_green(spark, data_dir)))


def green_clean_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls, summary and skewness of every numeric column, raw and clean: what the cleaning achieved."""
    stages = {"raw": raw_green(spark, data_dir), "clean": green_clean_tables(spark, data_dir).trips}
    raw, clean = (profiling.numeric_profile(df, schemas.GREEN_DOUBLES).withColumn("stage", F.lit(stage))
                  for stage, df in stages.items())
    return raw.unionByName(clean).select("column_name", "stage", "nulls", "count", "mean", "stddev", "min", "q25", "q50",
                                         "q75", "max", "skewness", "positive_skewness")


def card_tip_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary of the tips of trips paid by card, the payments whose tips are meant to be recorded."""
    cards = raw_green(spark, data_dir).where(F.col("payment_type") == "Credit card")
    return profiling.describe_numeric(cards, ["tip_amount"], [0.25, 0.5, 0.75, 0.85]).drop("column_name")


def passenger_payment_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per passenger count and payment type, each distinct trip once, to see whether one can fill gaps in the other.

    Missing passenger counts are read as the median.  All steps after the first count
    work on one row per pair of values.
    """
    checkpoint_dir(spark)
    pair = ["passenger_count", "payment_type"]
    counts = relational.dedup_rows(typed_green(spark, data_dir)).groupBy(*pair).agg(F.count("*").alias("n")).checkpoint()
    known = counts.where("passenger_count IS NOT NULL").groupBy("passenger_count").agg(F.sum("n").alias("n"))
    median = frequency_quantiles(known.withColumn("k", F.lit(0)), "k", "passenger_count", "n", [0.5]).first()
    filled = cleaning.impute_with(counts, "passenger_count", median["q"][0] if median else None)
    return profiling.complete_cells(filled.groupBy(*pair).agg(F.sum("n").alias("trips")), *pair)


def green_late_rows(spark: SparkSession, data_dir: str, month: str = "2018-08") -> DataFrame:
    """Trips picked up outside the file's month, with the trips and the share of all trips that their month has."""
    typed = typed_green(spark, data_dir).withColumn("pickup_month", year_month("pickup_datetime"))
    checkpoint_dir(spark)
    months = typed.groupBy("pickup_month").agg(F.count("*").alias("month_trips")).checkpoint()
    total = months.agg(F.sum("month_trips")).first()[0]
    shares = months.withColumn("month_share", F.col("month_trips") / F.lit(total or 1))
    # Most trips share one month: a join that shuffles them by month would put them in one task.
    late = lookup_join(typed.where(F.col("pickup_month") != month), shares, "pickup_month", how="inner")
    return late.select(*schemas.GREEN_COLUMNS, "pickup_month", "month_trips", "month_share")


def trip_contingency_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.contingency_table(raw_green(spark, data_dir), "store_and_fwd", "trip_type")


def trip_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    cells = trip_contingency_table(spark, data_dir)
    return profiling.chi_square(cells, "store_and_fwd", "trip_type")


def trip_group_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.group_means(raw_green(spark, data_dir),
                                 ["trip_type", "store_and_fwd", "vendor", "payment_type"],
                                 "total_amount", "average_total_amount")


def total_residual_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    summary = profiling.describe_numeric(residuals(raw_green(spark, data_dir)), ["residual"])
    return summary.drop("column_name")


def consistent_total_trips(spark: SparkSession, data_dir: str, tol: float = 0.0,
                           negative_only: bool = False) -> DataFrame:
    return relational.consistent_totals(raw_green(spark, data_dir), "total_amount",
                                        schemas.TOTAL_PARTS, tol=tol, negative_only=negative_only)


def earliest_latest_trips(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    raw = raw_green(spark, data_dir).withColumn("__t", parse_time("pickup_datetime"))
    both = relational.head_tail(raw, n, ["__t"])
    return both.select("position", *schemas.GREEN_COLUMNS)


def green_pickup_month_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = raw_green(spark, data_dir)
    parsed = parse_time("pickup_datetime")
    month = F.when(parsed.isNotNull(), year_month(parsed))
    return raw.groupBy(month.alias("pickup_month")).agg(F.count(F.lit(1)).alias("trips"))


def fare_density_curve(spark: SparkSession, data_dir: str, column: str = "fare_amount") -> DataFrame:
    return chart_data.density_curve(raw_green(spark, data_dir), column)


def fare_box_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return chart_data.box_summary(raw_green(spark, data_dir), ["fare_amount", "tip_amount"])


def approx_box_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return chart_data.box_summary(raw_green(spark, data_dir), ["fare_amount", "tip_amount"],
                                  approx=True)


def green_unresolved_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locations without coordinates, with their pickup and dropoff trip counts."""
    dim = green_location_dimension_stored(spark, data_dir)
    unresolved = dim.where(F.col("latitude").isNull()).select("location")
    raw = raw_green(spark, data_dir)
    roles = raw.select(F.explode(F.array(
        F.struct(F.lit("pu").alias("role"), F.col("pu_location").alias("location")),
        F.struct(F.lit("do").alias("role"), F.col("do_location").alias("location")),
    )).alias("r")).select("r.*")
    counts = (roles.where(F.col("location").isNotNull()).groupBy("location")
              .agg(F.count_if(F.col("role") == "pu").alias("pickup_trips"),
                   F.count_if(F.col("role") == "do").alias("dropoff_trips")))
    out = unresolved.join(counts, "location", "left")
    return out.select("location", F.coalesce("pickup_trips", F.lit(0)).cast("long").alias("pickup_trips"),
                      F.coalesce("dropoff_trips", F.lit(0)).cast("long").alias("dropoff_trips"))


def green_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, surplus copies, nulls and distinct values per column, and rule counts; stored."""
    raw = raw_green(spark, data_dir)
    # Size, nulls per column and every rule count come from one aggregate.
    dimension = green_location_dimension_stored(spark, data_dir)
    with_coords = locations.attach_coordinates(
        raw, dimension.select("location", "latitude", F.lit(None).cast("double").alias("longitude")),
        [("pu_location", "pu"), ("do_location", "do")])
    checks = {("row_count", "*"): F.lit(True)}
    checks.update({("nulls", c): F.col(c).isNull() for c in schemas.GREEN_COLUMNS})
    checks.update({("rule", name): cond for name, cond in quality_rules(with_coords).items()})
    counted = with_coords.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(f"c{i}")
                                for i, cond in enumerate(checks.values())])
    single_pass = counted.select(F.explode(F.array(*[
        F.struct(F.lit(check).alias("check"), F.lit(subject).alias("subject"),
                 F.col(f"c{i}").cast("long").alias("value"))
        for i, (check, subject) in enumerate(checks)])).alias("e")).select("e.*")
    surplus = profiling.duplicate_count(raw).select(
        F.lit("surplus_copies").alias("check"), F.lit("*").alias("subject"),
        F.col("surplus_rows").alias("value"))
    distinct = profiling.distinct_counts(raw).select(
        F.lit("distinct").alias("check"), F.col("column_name").alias("subject"),
        F.col("distinct_values").alias("value"))
    report = single_pass.unionByName(surplus).unionByName(distinct)
    return sinks.materialize(spark, report.select("check", "subject", F.col("value").cast("long")),
                             f"{dataset_store(spark, data_dir)}/green_quality_report")


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the raw tables stating what each profile returns,
# written independently of the DataFrame code above; tests compare the two.

_RAW_NAMES = {"pickup_datetime": "lpep_pickup_datetime", "dropoff_datetime": "lpep_dropoff_datetime",
              "store_and_fwd": "store_and_fwd_flag"}
_RAW = "raw AS (SELECT " + ", ".join(
    f"{_RAW_NAMES.get(c, c)} AS {c}" for c in schemas.GREEN_COLUMNS) + " FROM green_trip_records)"


def _types(c: str) -> str:
    return "double" if c in schemas.GREEN_DOUBLES else "string"


def _union(parts: list[str]) -> str:
    return "\nUNION ALL ".join(parts)


TABLE_OVERVIEW_SQL = f"WITH {_RAW} " + _union([
    f"SELECT '{c}' AS column_name, '{_types(c)}' AS data_type, count({c}) AS non_null, "
    f"count(*) AS row_count FROM raw" for c in schemas.GREEN_COLUMNS])

_DISTINCT_EXPR = {c: (f"({c} + 0.0)" if c in schemas.GREEN_DOUBLES else c) for c in schemas.GREEN_COLUMNS}

DISTINCT_COUNTS_SQL = f"WITH {_RAW} " + _union([
    f"SELECT '{c}' AS column_name, count(DISTINCT {_DISTINCT_EXPR[c]}) AS distinct_values FROM raw"
    for c in schemas.GREEN_COLUMNS])

KEY_CANDIDATES_SQL = f"WITH {_RAW} " + _union([
    f"SELECT '{c}' AS column_name, count(*) - count(DISTINCT {_DISTINCT_EXPR[c]}) AS surplus FROM raw"
    for c in schemas.GREEN_COLUMNS])

NUMERIC_SUMMARY_SQL = f"WITH {_RAW} " + _union([
    f"SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS stddev, "
    f"min({c}) AS min, quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50, "
    f"quantile_cont({c}, 0.75) AS q75, max({c}) AS max FROM raw" for c in schemas.GREEN_DOUBLES])

NULL_PERCENTAGES_SQL = f"WITH {_RAW}, p AS (" + _union([
    f"SELECT '{c}' AS column_name, 100.0 * count(*) FILTER (WHERE {c} IS NULL) / count(*) AS null_percent "
    f"FROM raw" for c in schemas.GREEN_COLUMNS]) + ") SELECT * FROM p WHERE null_percent > 0"

_VALUE_TEXT = {c: c for c in schemas.GREEN_TEXT}
_VALUE_TEXT["passenger_count"] = ("CASE WHEN passenger_count = floor(passenger_count) "
                                  "THEN CAST(CAST(passenger_count AS BIGINT) AS VARCHAR) "
                                  "ELSE CAST(passenger_count AS VARCHAR) END")
VALUE_COUNTS_SQL = f"WITH {_RAW} " + _union([
    f"SELECT '{c}' AS column_name, {e} AS value, count(*) AS trips FROM raw WHERE {c} IS NOT NULL "
    f"GROUP BY {e}" for c, e in _VALUE_TEXT.items()])

QUANTILE_PROBS = [0.0, 0.05, 0.25, 0.5, 0.75, 0.85, 0.95, 0.99, 1.0]
QUANTILES_SQL = f"WITH {_RAW}, q AS (" + _union([
    f"SELECT '{c}' AS column_name, CAST({p} AS DOUBLE) AS quantile, quantile_cont({c}, {p}) AS value FROM raw"
    for c in schemas.GREEN_DOUBLES for p in QUANTILE_PROBS]) + ") SELECT * FROM q WHERE value IS NOT NULL"


def _skew(expr: str) -> str:
    return (f"CASE WHEN count({expr}) < 3 THEN NULL WHEN stddev_pop({expr}) = 0 THEN 0.0 "
            f"ELSE skewness({expr}) END")


SKEWNESS_SQL = f"WITH {_RAW} " + _union([
    f"SELECT '{c}' AS column_name, {_skew(c)} AS skewness, "
    f"{_skew(f'CASE WHEN {c} > 0 THEN {c} END')} AS positive_skewness FROM raw"
    for c in schemas.GREEN_DOUBLES])

CORRELATION_MATRIX_SQL = f"WITH {_RAW} " + _union([
    f"SELECT '{a}' AS column_a, '{b}' AS column_b, "
    f"CASE WHEN count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) < 2 "
    f"OR isnan(corr({a}, {b})) THEN NULL ELSE corr({a}, {b}) END AS r FROM raw"
    for a in schemas.GREEN_DOUBLES for b in schemas.GREEN_DOUBLES])

CONTINGENCY_TABLE_SQL = f"""WITH {_RAW},
s AS (SELECT DISTINCT store_and_fwd FROM raw WHERE store_and_fwd IS NOT NULL),
t AS (SELECT DISTINCT trip_type FROM raw WHERE trip_type IS NOT NULL),
n AS (SELECT store_and_fwd, trip_type, count(*) AS trips FROM raw
      WHERE store_and_fwd IS NOT NULL AND trip_type IS NOT NULL GROUP BY ALL)
SELECT s.store_and_fwd, t.trip_type, coalesce(n.trips, 0) AS trips
FROM s CROSS JOIN t LEFT JOIN n ON n.store_and_fwd = s.store_and_fwd AND n.trip_type = t.trip_type"""

GROUP_MEANS_SQL = f"WITH {_RAW} " + _union([
    f"SELECT '{k}' AS group_column, {k} AS group_value, avg(total_amount) AS average_total_amount "
    f"FROM raw WHERE {k} IS NOT NULL GROUP BY {k}"
    for k in ("trip_type", "store_and_fwd", "vendor", "payment_type")])

TOTAL_RESIDUAL_SUMMARY_SQL = f"""WITH {_RAW},
r AS (SELECT total_amount - (fare_amount + extra + mta_tax + tip_amount + tolls_amount
                             + improvement_surcharge) AS x FROM raw)
SELECT count(x) AS count, avg(x) AS mean, stddev_samp(x) AS stddev, min(x) AS min,
       quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75,
       max(x) AS max FROM r"""

CONSISTENT_TOTAL_TRIPS_SQL = f"""WITH {_RAW}
SELECT * FROM raw WHERE abs(total_amount - (extra + fare_amount + improvement_surcharge
  + tolls_amount + tip_amount + mta_tax)) <= 0"""

PICKUP_MONTH_COUNTS_SQL = f"""WITH {_RAW}
SELECT strftime(try_strptime(pickup_datetime, '%Y-%m-%d %H:%M:%S'), '%Y-%m') AS pickup_month,
       count(*) AS trips FROM raw GROUP BY 1"""

FARE_BOX_SUMMARY_SQL = f"""WITH {_RAW},
v AS (SELECT 'fare_amount' AS column_name, fare_amount AS x FROM raw
      UNION ALL SELECT 'tip_amount', tip_amount FROM raw),
q AS (SELECT column_name, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
             quantile_cont(x, 0.75) AS q3 FROM v WHERE x IS NOT NULL GROUP BY column_name),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.column_name, f.q1, f.median, f.q3,
       min(v.x) FILTER (WHERE v.x >= f.lo) AS lower_whisker,
       max(v.x) FILTER (WHERE v.x <= f.hi) AS upper_whisker,
       count(*) FILTER (WHERE v.x < f.lo OR v.x > f.hi) AS outliers
FROM f JOIN v ON v.column_name = f.column_name GROUP BY ALL"""

FARE_DENSITY_CURVE_SQL = f"""WITH {_RAW},
v AS (SELECT fare_amount AS x FROM raw WHERE fare_amount IS NOT NULL),
s AS (SELECT count(*) AS n, stddev_samp(x) AS sd, min(x) AS lo, max(x) AS hi FROM v),
p AS (SELECT n, sd * pow(n, -0.2) AS h, lo - 3 * sd * pow(n, -0.2) AS a,
             hi + 3 * sd * pow(n, -0.2) AS b FROM s WHERE n >= 2 AND sd > 0),
g AS (SELECT CAST(i AS INTEGER) AS point, a + i * (b - a) / 199 AS gx, h, n FROM p, range(200) t(i))
SELECT point, gx AS x, sum(exp(-pow((gx - v.x) / h, 2) / 2)) / (n * h * sqrt(2 * pi())) AS density
FROM g, v GROUP BY point, gx, h, n"""

UNRESOLVED_LOCATIONS_SQL = "WITH " + GREEN_CLEAN_CTES + """
SELECT d.location,
       (SELECT count(*) FROM green_trip_records g WHERE g.pu_location = d.location) AS pickup_trips,
       (SELECT count(*) FROM green_trip_records g WHERE g.do_location = d.location) AS dropoff_trips
FROM dim d WHERE d.latitude IS NULL"""

QUALITY_RULE_COUNTS_SQL = "WITH " + GREEN_CLEAN_CTES + """,
r AS (SELECT g.*, dp.latitude AS pu_lat, dd.latitude AS do_lat FROM green_trip_records g
      LEFT JOIN dim dp ON dp.location = g.pu_location LEFT JOIN dim dd ON dd.location = g.do_location)
SELECT rule, trips FROM (SELECT
  count(*) FILTER (WHERE fare_amount < 0) AS negative_fare,
  count(*) FILTER (WHERE fare_amount = 0) AS zero_fare,
  count(*) FILTER (WHERE total_amount < 0) AS negative_total,
  count(*) FILTER (WHERE total_amount = 0) AS zero_total,
  count(*) FILTER (WHERE trip_distance = 0) AS zero_distance,
  count(*) FILTER (WHERE fare_amount < 0 OR extra < 0 OR mta_tax < 0 OR tip_amount < 0
                   OR tolls_amount < 0 OR improvement_surcharge < 0 OR total_amount < 0) AS any_negative_amount,
  count(*) FILTER (WHERE tip_amount >= 50) AS large_tip,
  count(*) FILTER (WHERE tolls_amount > 10) AS high_tolls,
  count(*) FILTER (WHERE tip_amount > 0 AND (payment_type IS NULL OR payment_type IN ('Unknown', 'Uknown')))
    AS tipped_unknown_payment,
  count(*) FILTER (WHERE pu_location IS NOT NULL AND pu_lat IS NULL) AS missing_pickup_coordinates,
  count(*) FILTER (WHERE do_location IS NOT NULL AND do_lat IS NULL) AS missing_dropoff_coordinates
FROM r) UNPIVOT (trips FOR rule IN (negative_fare, zero_fare, negative_total, zero_total,
  zero_distance, any_negative_amount, large_tip, high_tolls, tipped_unknown_payment,
  missing_pickup_coordinates, missing_dropoff_coordinates))"""
