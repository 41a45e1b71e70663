"""Readers for trip files and side tables.

CSV is read with a declared schema (never inferred) and ``NaN`` text turned
into null, because Spark reads ``NaN`` as a real NaN and ``NaN > 0`` is true.
Parquet scans keep Spark's predicate pushdown and column pruning: every job
selects only the columns it needs, so later projections reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareflow import schemas


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN by null in every floating-point column."""
    fixes = {
        f.name: F.nanvl(F.col(f.name), F.lit(None).cast(f.dataType))
        for f in df.schema.fields
        if isinstance(f.dataType, (T.DoubleType, T.FloatType))
    }
    return df.withColumns(fixes) if fixes else df


def scan_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             **options) -> DataFrame:
    """Headered CSV; an empty field is null. Types come from ``schema`` when given."""
    reader = (spark.read.option("header", True).option("escape", '"').option("mode", "PERMISSIVE")
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    for key, value in options.items():
        reader = reader.option(key, value)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    return nan_to_null(reader.csv(path))


def scan_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def scan_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a trip file by its extension: ``.csv`` as CSV, anything else as Parquet."""
    if path.rstrip("/").lower().endswith(".csv"):
        return scan_csv(spark, path, schema)
    return scan_parquet(spark, path, schema)


def spread_small_input(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer tasks than half the cores over all cores.

    A file with few row groups cannot be split further, so its scan runs in a
    handful of tasks however many cores there are.  A round-robin repartition
    then lets the per-row work use every core; column pruning and filters still
    reach the scan below it.  Large inputs already split into many tasks and
    are left as they are.  Worth it for multi-stage pipelines with heavy
    per-row work (cleaning, encoding, writing), not for single aggregates,
    whose partial aggregation is already cheap per task.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    parts = df.rdd.getNumPartitions()
    if parts * 2 < cores:
        return df.repartition(cores)
    return df


class TripTables:
    """The four input tables of one dataset folder.

    ``data_dir`` holds ``green_trip_records``, ``yellow_trip_records``,
    ``zone_gazetteer`` and ``location_cache`` (``.parquet`` files or folders).
    """

    def __init__(self, spark: SparkSession, data_dir: str, suffix: str = ".parquet"):
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")
        self.suffix = suffix

    def path(self, name: str) -> str:
        return f"{self.data_dir}/{name}{self.suffix}"

    def green_raw(self, spread: bool = False) -> DataFrame:
        """Raw green trips; ``spread`` for jobs with heavy per-row work (see :func:`spread_small_input`)."""
        df = scan_table(self.spark, self.path("green_trip_records"), schemas.GREEN_RAW_SCHEMA)
        return spread_small_input(df) if spread else df

    def yellow_raw(self, spread: bool = False) -> DataFrame:
        df = scan_table(self.spark, self.path("yellow_trip_records"), schemas.YELLOW_RAW_SCHEMA)
        return spread_small_input(df) if spread else df

    def gazetteer(self) -> DataFrame:
        return scan_table(self.spark, self.path("zone_gazetteer"), schemas.GAZETTEER_SCHEMA)

    def location_cache(self) -> DataFrame:
        return scan_table(self.spark, self.path("location_cache"), schemas.LOCATION_CACHE_SCHEMA)
