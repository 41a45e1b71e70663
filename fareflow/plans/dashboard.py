"""The tables behind the trip dashboard, over the staged clean trips with coordinates.

Each chart gets its own small aggregate; :func:`dashboard_tables` computes
and stores all of them in one job so that a dashboard server only reads
small stored tables and never scans the trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.operators import chart_data
from fareflow.plans.green import GREEN_CLEAN_CTES
from fareflow.plans.staged import staged_trips
from fareflow.session import dataset_store
from fareflow.sources import sinks

HISTOGRAM_COLUMNS = ["fare_amount", "trip_distance", "passenger_count"]
SCATTER_PLOTS = {"distance_fare": ("trip_distance", "fare_amount"),
                 "total_tip": ("total_amount", "tip_amount")}


def histograms(trips: DataFrame) -> DataFrame:
    return chart_data.histogram(trips, HISTOGRAM_COLUMNS, bins=10)


def scatter(trips: DataFrame) -> DataFrame:
    return chart_data.scatter_points(trips, SCATTER_PLOTS)


def pickups_per_hour_of(trips: DataFrame) -> DataFrame:
    return chart_data.counts_by_hour(trips, "pickup_datetime")


def payment_distribution(trips: DataFrame) -> DataFrame:
    return chart_data.counts_by(trips, "payment_type")


def fare_by_payment_code_of(trips: DataFrame) -> DataFrame:
    return chart_data.mean_by(trips, "payment_type", "fare_amount", "average_fare_amount")


# ---------------------------------------------------------------- jobs (spark, data_dir)

def trip_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    return histograms(staged_trips(spark, data_dir, csv=False))


def distance_fare_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    return scatter(staged_trips(spark, data_dir, csv=False))


def pickups_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return pickups_per_hour_of(staged_trips(spark, data_dir, csv=False))


def payment_code_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return payment_distribution(staged_trips(spark, data_dir, csv=False))


def fare_by_payment_code(spark: SparkSession, data_dir: str) -> DataFrame:
    return fare_by_payment_code_of(staged_trips(spark, data_dir, csv=False))


def dashboard_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every dashboard table; returns ``(table_name, rows, path)`` for each."""
    trips = staged_trips(spark, data_dir, csv=False)
    out = f"{dataset_store(spark, data_dir)}/dashboard"
    tables = {
        "trip_histograms": histograms(trips),
        "distance_fare_scatter": scatter(trips),
        "pickups_per_hour": pickups_per_hour_of(trips),
        "payment_code_distribution": payment_distribution(trips),
        "fare_by_payment_code": fare_by_payment_code_of(trips),
    }
    summary = None
    for name, df in tables.items():
        stored = sinks.materialize(spark, df, f"{out}/{name}")
        row = stored.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows", F.lit(f"{out}/{name}").alias("path"))
        summary = row if summary is None else summary.unionByName(row)
    return summary


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the raw tables for the dashboard tables.  The charted
# columns of the staged trips equal those of the clean trips, so the
# statements build on the cleaning statement.

_W = "WITH " + GREEN_CLEAN_CTES + ", "

TRIP_HISTOGRAMS_SQL = _W + """
v AS (SELECT 'fare_amount' AS column_name, fare_amount AS x FROM clean
      UNION ALL SELECT 'trip_distance', trip_distance FROM clean
      UNION ALL SELECT 'passenger_count', passenger_count FROM clean),
s AS (SELECT column_name, min(x) AS lo, (max(x) - min(x)) / 10 AS w FROM v WHERE x IS NOT NULL GROUP BY 1),
b AS (SELECT v.column_name, s.lo, s.w,
             CASE WHEN s.w = 0 THEN 0 ELSE least(CAST(floor((v.x - s.lo) / s.w) AS INTEGER), 9) END AS bin
      FROM v JOIN s ON s.column_name = v.column_name WHERE v.x IS NOT NULL)
SELECT column_name, CAST(bin AS INTEGER) AS bin, lo + bin * w AS lower, lo + bin * w + w AS upper,
       count(*) AS trips FROM b GROUP BY column_name, bin, lo, w"""
DISTANCE_FARE_SCATTER_SQL = _W + """
p AS (SELECT 'distance_fare' AS plot, trip_distance AS x, fare_amount AS y FROM clean
      UNION ALL SELECT 'total_tip', total_amount, tip_amount FROM clean)
SELECT plot, x, y, count(*) AS trips FROM p WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY ALL"""
PICKUPS_PER_HOUR_SQL = _W + """p AS (SELECT 1)
SELECT CAST(hour(pickup_datetime) AS INTEGER) AS pickup_hour, count(*) AS trips FROM clean GROUP BY 1"""
PAYMENT_CODE_DISTRIBUTION_SQL = _W + """p AS (SELECT 1)
SELECT payment_type, count(*) AS trips FROM clean GROUP BY 1"""
FARE_BY_PAYMENT_CODE_SQL = _W + """p AS (SELECT 1)
SELECT payment_type, avg(fare_amount) AS average_fare_amount FROM clean GROUP BY 1"""
