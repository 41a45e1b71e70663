"""Yellow-trip job and questions.

The yellow job lower-cases the names, removes re-sent trips by trip key,
fills nulls by type (32-bit ints to 0, text to ``Unknown``), adds time
features and the route, and frequency-encodes the raw text columns.  The
de-duplicated trips are stored once and every later step reads them, so the
de-duplication shuffle runs once per dataset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow import schemas
from fareflow.functions import time as tf
from fareflow.operators import cleaning, encoding, profiling, relational
from fareflow.operators.ranking import rank_descending
from fareflow.session import dataset_store
from fareflow.sources import fs, sinks
from fareflow.sources.readers import TripTables

# The job's weekend: Friday (6) and Saturday (7) in Spark's Sunday-1 numbering.
YELLOW_WEEKEND_DAYS = (6, 7)


def normalize_yellow(raw: DataFrame) -> DataFrame:
    return relational.normalize_columns(raw)


def dedup_yellow(normalized: DataFrame) -> DataFrame:
    """One row per trip key; the survivor has the least total, then least other columns."""
    return relational.dedup_by_key(normalized, schemas.YELLOW_TRIP_KEY, order=["total_amount"])


def fill_yellow(deduped: DataFrame, all_numeric: bool = False) -> DataFrame:
    """Null 32-bit ints become 0 and null text ``Unknown``; wider numbers and times stay null."""
    return cleaning.fill_by_type(deduped, 0, "Unknown", all_numeric=all_numeric)


def add_yellow_features(df: DataFrame, weekend_days=YELLOW_WEEKEND_DAYS) -> DataFrame:
    pickup, dropoff = "tpep_pickup_datetime", "tpep_dropoff_datetime"
    df = df.withColumns({
        "pickup_timestamp": tf.truncate_seconds(pickup),
        "dropoff_timestamp": tf.truncate_seconds(dropoff),
    })
    df = df.withColumn("trip_duration", tf.duration_text(pickup, dropoff))
    df = df.withColumn("day_of_week", tf.day_of_week(pickup))
    df = df.withColumn("is_weekend", tf.day_flag("day_of_week", weekend_days))
    df = df.withColumn("week_number", tf.week_bucket(pickup))
    df = df.withColumn("day_of_month", F.dayofmonth(pickup))
    return df.withColumn("route", tf.route_key("pu_location", "do_location"))


def yellow_store(spark: SparkSession, data_dir: str) -> str:
    return f"{dataset_store(spark, data_dir, 'yellow_trip_records')}/yellow"


def yellow_dedup_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """The de-duplicated yellow trips, stored for the later steps."""
    def build() -> DataFrame:
        return dedup_yellow(normalize_yellow(TripTables(spark, data_dir).yellow_raw(spread=True)))
    return sinks.reuse_or_build(spark, f"{yellow_store(spark, data_dir)}/dedup", build)


def yellow_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """De-duplicated, filled trips with features, before encoding."""
    return add_yellow_features(fill_yellow(yellow_dedup_stored(spark, data_dir)))


YELLOW_CLEAN_COLUMNS = [
    "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count", "trip_distance",
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge",
    "total_amount", "pickup_timestamp", "dropoff_timestamp", "trip_duration", "day_of_week",
    "is_weekend", "week_number", "day_of_month", "route",
] + [f"{c}_label" for c in schemas.YELLOW_TEXT]


def yellow_clean_stored(spark: SparkSession, data_dir: str,
                        rebuild: bool = False) -> tuple[DataFrame, DataFrame]:
    """Encoded yellow trips (Parquet) and the wide lookup (CSV and Parquet).

    Reuses a complete earlier run unless ``rebuild``; a rebuild replaces it.
    """
    out = yellow_store(spark, data_dir)
    if not rebuild and fs.is_committed(spark, f"{out}/lookup_csv"):
        return spark.read.parquet(f"{out}/clean"), spark.read.parquet(f"{out}/lookup")
    features = yellow_features(spark, data_dir)
    labels = encoding.frequency_dictionary(encoding.value_counts_long(features, schemas.YELLOW_TEXT))
    labels = sinks.materialize(spark, labels, f"{out}/labels")
    encoded = encoding.apply_codes(features, labels, schemas.YELLOW_TEXT, code_col="label",
                                   value_col="value", suffix="_label")
    clean = sinks.materialize(spark, encoded.select(*YELLOW_CLEAN_COLUMNS), f"{out}/clean")
    lookup = sinks.materialize(spark, encoding.wide_lookup(labels, schemas.YELLOW_TEXT),
                               f"{out}/lookup")
    sinks.sink_csv(lookup, f"{out}/lookup_csv")
    return clean, lookup


# ---------------------------------------------------------------- questions

def fare_by_payment(trips: DataFrame) -> DataFrame:
    return trips.groupBy("payment_type").agg(F.avg("fare_amount").alias("avg_fare"))


def distance_by_weekend(trips: DataFrame) -> DataFrame:
    return trips.groupBy("is_weekend").agg(F.avg("trip_distance").alias("avg_trip_distance"))


def busiest_day(trips: DataFrame) -> DataFrame:
    counts = trips.groupBy("day_of_month").agg(F.count(F.lit(1)).alias("count"))
    return counts.orderBy(F.col("count").desc(), F.col("day_of_month").asc_nulls_last()).limit(1)


def group_total(trips: DataFrame, min_passengers: int = 2) -> DataFrame:
    return trips.where(F.col("passenger_count") > min_passengers) \
        .agg(F.avg("total_amount").alias("avg_total_amount"))


def tip_by_party_size(trips: DataFrame) -> DataFrame:
    pc, tip = F.col("passenger_count"), F.col("tip_amount")
    return trips.agg(F.avg(F.when(pc == 1, tip)).alias("single_average_tip_amount"),
                     F.avg(F.when(pc > 1, tip)).alias("multi_average_tip_amount"))


def route_counts(trips: DataFrame) -> DataFrame:
    return trips.groupBy("route", "is_weekend").agg(F.count(F.lit(1)).alias("trips"))


def weekend_route(trips: DataFrame) -> DataFrame:
    counts = trips.where(F.col("is_weekend") == 1).groupBy("route").agg(F.count(F.lit(1)).alias("n"))
    return counts.orderBy(F.col("n").desc(), F.col("route").asc_nulls_last()).limit(1).select("route")


def weekend_route_ranking(trips: DataFrame) -> DataFrame:
    """Every weekend route with its trips and rank (1 + routes with more trips; ties share).

    The ranking runs over one row per distinct route, never over trips.
    """
    counts = (trips.where(F.col("is_weekend") == 1).groupBy("route")
              .agg(F.count(F.lit(1)).alias("trips")))
    return rank_descending(counts, "trips", "route_rank").select("route", "trips", "route_rank")


# ---------------------------------------------------------------- jobs (spark, data_dir)

def yellow_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return yellow_dedup_stored(spark, data_dir)


def yellow_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the yellow job, writing the encoded trips and the lookup (replacing earlier output)."""
    return yellow_clean_stored(spark, data_dir, rebuild=True)[0]


def yellow_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return yellow_clean_stored(spark, data_dir)[1]


def yellow_null_fractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null fractions per column after de-duplication and again after the fill."""
    deduped = yellow_dedup_stored(spark, data_dir)
    before = profiling.null_fraction_row(deduped).select(F.lit("before").alias("stage"), "*")
    after = profiling.null_fraction_row(fill_yellow(deduped)).select(F.lit("after").alias("stage"), "*")
    return before.unionByName(after)


def yellow_fare_by_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    return fare_by_payment(yellow_features(spark, data_dir))


def yellow_distance_by_weekend(spark: SparkSession, data_dir: str) -> DataFrame:
    return distance_by_weekend(yellow_features(spark, data_dir))


def yellow_busiest_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return busiest_day(yellow_features(spark, data_dir))


def yellow_group_total(spark: SparkSession, data_dir: str) -> DataFrame:
    return group_total(yellow_features(spark, data_dir))


def yellow_tip_by_party_size(spark: SparkSession, data_dir: str) -> DataFrame:
    return tip_by_party_size(yellow_features(spark, data_dir))


def yellow_route_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return route_counts(yellow_features(spark, data_dir))


def yellow_route_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekend_route_ranking(yellow_features(spark, data_dir))


def yellow_weekend_route(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekend_route(yellow_features(spark, data_dir))


def trip_duplicate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surplus copies: whole-row repeats in both feeds and re-sent yellow trips by key."""
    tables = TripTables(spark, data_dir)
    green = relational.normalize_columns(tables.green_raw())
    yellow = normalize_yellow(tables.yellow_raw())

    def surplus(df: DataFrame, table: str, rule: str, keys: list[str] | None = None) -> DataFrame:
        return profiling.duplicate_count(df, keys).select(
            F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), "surplus_rows")

    return (surplus(green, "green_trip_records", "whole_row")
            .unionByName(surplus(yellow, "yellow_trip_records", "whole_row"))
            .unionByName(surplus(yellow, "yellow_trip_records", "trip_key", schemas.YELLOW_TRIP_KEY)))


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the raw tables stating what the yellow job and its
# questions return, written independently of the DataFrame code above.

_RAW_YELLOW = "y AS (SELECT " + ", ".join(
    f'"{f.name}" AS {f.name.lower()}' for f in schemas.YELLOW_RAW_SCHEMA.fields) + " FROM yellow_trip_records)"
_SURVIVOR_ORDER = ", ".join(
    ["total_amount NULLS FIRST"] + [f"{c} NULLS FIRST" for c in schemas.YELLOW_COLUMNS
                                    if c not in schemas.YELLOW_TRIP_KEY and c != "total_amount"])
_FILLED = ", ".join(
    f"coalesce({c}, 'Unknown') AS {c}" if c in schemas.YELLOW_TEXT else
    ("coalesce(passenger_count, 0) AS passenger_count" if c == "passenger_count" else c)
    for c in schemas.YELLOW_COLUMNS)
YELLOW_CTES = f"""{_RAW_YELLOW},
dedup AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY {", ".join(schemas.YELLOW_TRIP_KEY)}
                               ORDER BY {_SURVIVOR_ORDER}) AS rn FROM y) WHERE rn = 1),
filled AS (SELECT {_FILLED} FROM dedup),
feat AS (SELECT *, CAST(dayofweek(tpep_pickup_datetime) + 1 AS INTEGER) AS day_of_week,
                CAST(CASE WHEN dayofweek(tpep_pickup_datetime) IN (5, 6) THEN 1 ELSE 0 END AS INTEGER) AS is_weekend,
                CAST(day(tpep_pickup_datetime) AS INTEGER) AS day_of_month,
                pu_location || '+' || do_location AS route FROM filled)
"""
_W = "WITH " + YELLOW_CTES

YELLOW_DEDUP_SQL = _W + "SELECT * FROM dedup"
YELLOW_FARE_BY_PAYMENT_SQL = _W + "SELECT payment_type, avg(fare_amount) AS avg_fare FROM feat GROUP BY 1"
YELLOW_DISTANCE_BY_WEEKEND_SQL = _W + \
    "SELECT is_weekend, avg(trip_distance) AS avg_trip_distance FROM feat GROUP BY 1"
YELLOW_BUSIEST_DAY_SQL = _W + """SELECT day_of_month, count(*) AS count FROM feat GROUP BY 1
ORDER BY count DESC, day_of_month LIMIT 1"""
YELLOW_GROUP_TOTAL_SQL = _W + \
    "SELECT avg(total_amount) AS avg_total_amount FROM feat WHERE passenger_count > 2"
YELLOW_TIP_BY_PARTY_SIZE_SQL = _W + """SELECT
  avg(tip_amount) FILTER (WHERE passenger_count = 1) AS single_average_tip_amount,
  avg(tip_amount) FILTER (WHERE passenger_count > 1) AS multi_average_tip_amount FROM feat"""
YELLOW_ROUTE_COUNTS_SQL = _W + "SELECT route, is_weekend, count(*) AS trips FROM feat GROUP BY ALL"
YELLOW_WEEKEND_ROUTE_SQL = _W + """SELECT route FROM feat WHERE is_weekend = 1 GROUP BY route
ORDER BY count(*) DESC, route LIMIT 1"""
YELLOW_NULL_FRACTIONS_SQL = _W + " UNION ALL ".join(
    f"SELECT '{stage}' AS stage, " + ", ".join(
        f"avg(CASE WHEN {c} IS NULL THEN 1.0 ELSE 0.0 END) AS {c}" for c in schemas.YELLOW_COLUMNS)
    + f" FROM {table}" for stage, table in (("before", "dedup"), ("after", "filled")))
_LABEL_COUNTS = " UNION ALL ".join(
    f"SELECT '{c}' AS feature_name, {c} AS value, count(*) AS n FROM feat GROUP BY 2"
    for c in schemas.YELLOW_TEXT)
YELLOW_LOOKUP_SQL = _W + f""", counts AS ({_LABEL_COUNTS}),
labels AS (SELECT feature_name, value,
                  CAST(row_number() OVER (PARTITION BY feature_name ORDER BY n DESC, value) - 1 AS DOUBLE) AS label
           FROM counts)
SELECT feature_name, """ + ", ".join(
    f"CASE WHEN feature_name = '{c}' THEN value END AS {c}, "
    f"CASE WHEN feature_name = '{c}' THEN label END AS {c}_label" for c in schemas.YELLOW_TEXT) + " FROM labels"

_GREEN_RAW_DISTINCT = "SELECT DISTINCT * FROM green_trip_records"
DUPLICATE_COUNTS_SQL = _W + f"""SELECT 'green_trip_records' AS table_name, 'whole_row' AS rule,
  (SELECT count(*) FROM green_trip_records) - (SELECT count(*) FROM ({_GREEN_RAW_DISTINCT})) AS surplus_rows
UNION ALL SELECT 'yellow_trip_records', 'whole_row',
  (SELECT count(*) FROM y) - (SELECT count(*) FROM (SELECT DISTINCT * FROM y))
UNION ALL SELECT 'yellow_trip_records', 'trip_key',
  (SELECT count(*) FROM y) - (SELECT count(*) FROM (SELECT DISTINCT {", ".join(schemas.YELLOW_TRIP_KEY)} FROM y))"""
YELLOW_ROUTE_RANKING_SQL = _W + """SELECT route, count(*) AS trips,
  CAST(rank() OVER (ORDER BY count(*) DESC) AS INTEGER) AS route_rank
FROM feat WHERE is_weekend = 1 GROUP BY route"""
