"""Green-trip jobs: ingest, the canonical cleaning pipeline and its extended form.

The cleaning pipeline reads the raw trips twice, each scan pruned to the
columns it needs:

1. one grouped fitting pass collects every value to be encoded, every
   location text, the frequency tables of the quantile columns and the
   sums of the positive amounts (map-side combined, so only distinct values
   shuffle); stored jobs keep it per input file, so that new data costs a scan
   of the new files only;
2. the final pass applies row rules, fitted literals, broadcast dictionaries
   and broadcast coordinates, and is written out.

The small fitted results (fitting table, dictionary, location dimension) are
stored, which also cuts their lineage, before they are joined back.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareflow import schemas
from fareflow.functions import time as tf
from fareflow.operators import cleaning, encoding, locations, relational
from fareflow.operators.ranking import frequency_quantiles
from fareflow.session import checkpoint_dir, dataset_store
from fareflow.sources import fs, sinks
from fareflow.sources.file_aggregates import FILE, aggregate_files
from fareflow.sources.readers import TripTables, spread_small_input

# Fixed rows that the lookup table logs for the arbitrary imputations of the
# cleaning: (feature_name, old_value, new_value).  The last feature name keeps
# the spelling downstream consumers of the lookup table expect.
IMPUTATION_LOG_ROWS = [
    ("passenger_count", "111", 1),
    ("extra", "Null", 0),
    ("congestion_surcharge", "Null", 0),
    ("ehaul_fee", "Null", 0),
]

OK = "__times_ok"
_PARSED = {"pickup_datetime": "__pickup", "dropoff_datetime": "__dropoff"}


# ---------------------------------------------------------------- ingest

def normalize_green(raw: DataFrame) -> DataFrame:
    """Lower-case names, spaces to ``_``, and the green renames (times lose ``lpep_``)."""
    return relational.normalize_columns(raw, schemas.GREEN_RENAMES)


def with_parsed_times(normalized: DataFrame) -> DataFrame:
    """Adds ``__pickup``/``__dropoff`` timestamps and the flag ``__times_ok`` (both parse)."""
    return (normalized
            .withColumn("__pickup", tf.parse_time("pickup_datetime"))
            .withColumn("__dropoff", tf.parse_time("dropoff_datetime"))
            .withColumn(OK, F.col("__pickup").isNotNull() & F.col("__dropoff").isNotNull()))


def typed_rows(parsed: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Rows whose times parse, with the times typed; every other value unchanged."""
    return (parsed.where(F.col(OK))
            .withColumn("pickup_datetime", F.col("__pickup"))
            .withColumn("dropoff_datetime", F.col("__dropoff"))
            .select(*schemas.GREEN_COLUMNS, *(carry or [])))


def quarantined_rows(parsed: DataFrame) -> DataFrame:
    """Rows whose times do not parse, unchanged."""
    return parsed.where(~F.col(OK)).select(*schemas.GREEN_COLUMNS)


def green_typed(raw: DataFrame) -> DataFrame:
    return typed_rows(with_parsed_times(normalize_green(raw)))


def ingest_green(spark: SparkSession, raw: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write typed trips and quarantined rows in **one** pass over the raw rows.

    The rows are written once, partitioned by ``status`` (``typed`` or
    ``quarantine``); each kind keeps its own columns (typed times, or the
    original text times) and leaves the other's null.  Returns the typed rows
    and the quarantine as read back from storage.
    """
    sinks.sink_parquet(ingest_rows(raw), out_dir, partition_by=["status"])
    return read_ingested(spark, out_dir)


def ingest_rows(raw: DataFrame) -> DataFrame:
    """Raw rows as the ingest stores them: typed times where both parse (``status`` typed),
    else the original text times in ``raw_*`` columns (``status`` quarantine)."""
    parsed = with_parsed_times(normalize_green(raw))
    ok = F.col(OK)
    return parsed.select(
        *[F.when(ok, F.col(_PARSED[c])).alias(c) if c in _PARSED else F.col(c)
          for c in schemas.GREEN_COLUMNS],
        F.when(~ok, F.col("pickup_datetime")).alias("raw_pickup_datetime"),
        F.when(~ok, F.col("dropoff_datetime")).alias("raw_dropoff_datetime"),
        F.when(ok, F.lit("typed")).otherwise(F.lit("quarantine")).alias("status"),
    )


def ingest_stored_schema() -> T.StructType:
    """Columns of the stored ingest output: typed trips, the raw text times, and ``status``."""
    typed = [T.StructField(c, schemas.TS if c in schemas.GREEN_TIMES else f.dataType)
             for c, f in zip(schemas.GREEN_COLUMNS, schemas.GREEN_RAW_SCHEMA.fields)]
    return T.StructType(typed + [T.StructField("raw_pickup_datetime", T.StringType()),
                                 T.StructField("raw_dropoff_datetime", T.StringType()),
                                 T.StructField("status", T.StringType())])


def read_ingested(spark: SparkSession, out_dir: str) -> tuple[DataFrame, DataFrame]:
    # The schema is given, so an ingest that stored no rows reads as empty.
    stored = spark.read.schema(ingest_stored_schema()).parquet(out_dir)
    typed = stored.where(F.col("status") == "typed").select(*schemas.GREEN_COLUMNS)
    quarantine = stored.where(F.col("status") == "quarantine").select(*[
        F.col(f"raw_{c}").alias(c) if c in schemas.GREEN_TIMES else F.col(c)
        for c in schemas.GREEN_COLUMNS
    ])
    return typed, quarantine


# ---------------------------------------------------------------- cleaning

def apply_row_rules(typed: DataFrame, nulls_only_flag: bool = False) -> DataFrame:
    """The cleaning steps that need no fitted statistic, in pipeline order.

    Absolute amounts; zero for null ehail fee, extra and congestion surcharge;
    store-and-forward kept (``N`` if null) on dispatched trips and set to ``Y``
    elsewhere; payment set to ``Credit card`` wherever a tip was paid; null and
    misspelled payments unified to ``Unknown``.
    """
    df = cleaning.absolute_values(typed, schemas.GREEN_SIGNED_AMOUNTS)
    df = cleaning.fill_zero(df, schemas.GREEN_ZERO_FILL)
    df = cleaning.impute_conditional(df, "store_and_fwd", "trip_type", "N", "Y", "Dispatch",
                                     nulls_only=nulls_only_flag)
    df = cleaning.override_when(df, "payment_type", F.col("tip_amount") > 0, "Credit card")
    return cleaning.unify_unknowns(df, "payment_type", aliases=("Uknown",), value="Unknown")


def apply_statistics(df: DataFrame, stats: dict) -> DataFrame:
    """Median fill of passenger count, sigma outliers of the amounts, clamp of extra."""
    df = cleaning.impute_with(df, "passenger_count", stats["passenger_count__median"])
    df = cleaning.replace_sigma_outliers(df, schemas.GREEN_OUTLIER_AMOUNTS, stats)
    if stats["extra__bounds"] is None:
        return df
    return cleaning.winsorize(df, "extra", 0.05, 0.95, bounds=stats["extra__bounds"])


def add_time_features(df: DataFrame) -> DataFrame:
    return df.withColumns({
        "week_number": tf.iso_week("pickup_datetime"),
        "date_range": tf.week_range("pickup_datetime"),
    })


def add_trip_features(df: DataFrame) -> DataFrame:
    return df.withColumns({
        "trip_duration": tf.duration_minutes("pickup_datetime", "dropoff_datetime"),
        "is_morning_trip": tf.morning_flag("pickup_datetime"),
        "is_weekend_trip": tf.weekend_flag("pickup_datetime"),
    })


# Feature ids of the fitting pass, in the order its entries are generated.
FIT_CODED = {c: i for i, c in enumerate(schemas.GREEN_CODED)}
FIT_LOCATION = len(FIT_CODED)
FIT_QUANTILES = {"passenger_count": (FIT_LOCATION + 1, [0.5]), "extra": (FIT_LOCATION + 2, [0.05, 0.95])}
FIT_MOMENTS = FIT_LOCATION + 3


# Part of the folder name of stored fits: raise it when the fitting pass or the row rules before it change.
FIT_VERSION = 1
_SUMS = ("n", "sum", "squares")


def fitting_pass(normalized: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Everything the cleaning fits, in **one** grouped pass over the raw rows.

    Each row is unpivoted into ``(f, value, num)`` entries: the coded columns
    after the payment rules and the numeric columns with quantiles (rows that
    will be cleaned only), every location text (all rows), and one entry
    carrying the positive amounts.  Grouping by entry counts each distinct
    value (``n``, a frequency table for exact quantiles) and adds up the positive
    amounts and their squares on the moments entry.  All of these are sums, so
    tables of several inputs add up to that of all (:func:`merged_fits`); ``by``
    names columns of ``normalized`` to keep apart for that.
    Partial aggregation shrinks every task's output to its distinct entries
    before the shuffle; the result is small (distinct values, not trips).
    """
    ruled = apply_row_rules(with_parsed_times(normalized))
    ok = F.col(OK)
    amounts = schemas.GREEN_OUTLIER_AMOUNTS
    # Entry ids and positive amounts are projected first, so the generator below
    # only references columns and stays in whole-stage codegen.
    fid = {c: F.when(ok, F.lit(i)).alias(f"fid_{c}") for c, i in FIT_CODED.items()}
    fid.update({c: F.when(ok & F.col(c).isNotNull(), F.lit(i)).alias(f"fid_{c}")
                for c, (i, _p) in FIT_QUANTILES.items()})
    by = list(by or [])
    prepared = ruled.select(
        *by, *schemas.GREEN_CODED, "pu_location", "do_location", *FIT_QUANTILES,
        *fid.values(), F.when(ok, F.lit(FIT_MOMENTS)).alias("fid_moments"),
        *[F.when(F.col(a) > 0, F.col(a)).alias(f"pos_{a}") for a in amounts])
    none_s, none_d = F.lit(None).cast("string"), F.lit(None).cast("double")

    def entry(f, value=none_s, num=none_d, moments=False):
        return F.struct(f.alias("f"), value.alias("value"), num.alias("num"),
                        *[(F.col(f"pos_{a}") if moments else none_d).alias(f"m_{a}") for a in amounts])

    entries = [entry(F.col(f"fid_{c}"), value=F.col(c)) for c in FIT_CODED]
    entries += [entry(F.lit(FIT_LOCATION), value=F.col(c)) for c in ("pu_location", "do_location")]
    entries += [entry(F.col(f"fid_{c}"), num=F.col(c).cast("double")) for c in FIT_QUANTILES]
    entries.append(entry(F.col("fid_moments"), moments=True))
    long = prepared.select(*by, F.explode(F.array(*entries)).alias("e")).select(*by, "e.*").where(F.col("f").isNotNull())
    aggs = [F.count(F.lit(1)).alias("n")]
    for a in amounts:
        m = F.col(f"m_{a}")
        aggs += [F.count(m).alias(f"{a}__n"), F.sum(m).alias(f"{a}__sum"), F.sum(m * m).alias(f"{a}__squares")]
    return long.groupBy(*by, "f", "value", "num").agg(*aggs)


def merged_fits(parts: DataFrame) -> DataFrame:
    """One fitting table from those of separate inputs, equal to a fitting pass over all of them."""
    sums = ["n", *[f"{a}__{s}" for a in schemas.GREEN_OUTLIER_AMOUNTS for s in _SUMS]]
    return parts.groupBy("f", "value", "num").agg(*[F.sum(c).alias(c) for c in sums])


def fitted_statistics(fitted: DataFrame) -> dict:
    """Median, quantile bounds and positive moments from the (small) fitting-pass table."""
    f = F.col("f")
    probs = sorted({p for _, wanted in FIT_QUANTILES.values() for p in wanted})
    numbers = fitted.where(f.isin([i for i, _ in FIT_QUANTILES.values()])).select("f", "num", "n")
    found = {r["f"]: dict(zip(probs, r["q"])) for r in frequency_quantiles(numbers, "f", "num", "n", probs).collect()}
    median, bounds = ([found[i][p] for p in wanted] if i in found else None
                      for i, wanted in (FIT_QUANTILES["passenger_count"], FIT_QUANTILES["extra"]))
    aggs = []
    for a in schemas.GREEN_OUTLIER_AMOUNTS:
        aggs += [F.max(F.when(f == FIT_MOMENTS, F.col(f"{a}__{s}"))).alias(f"{a}__{s}") for s in _SUMS]
    sums, row = fitted.agg(*aggs).first(), {}
    for a in schemas.GREEN_OUTLIER_AMOUNTS:
        n, total, squares = (sums[f"{a}__{s}"] for s in _SUMS)
        row[f"{a}__pos_mean"] = total / n if n else None
        row[f"{a}__pos_std"] = math.sqrt(max(squares - total * total / n, 0.0) / (n - 1)) if n and n > 1 else None
    row["passenger_count__median"] = median[0] if median else None
    row["extra__bounds"] = bounds
    return row


def coded_values(fitted: DataFrame) -> DataFrame:
    """``(feature_name, value)``: the distinct values of each coded column."""
    name = F.element_at(F.create_map(*[x for c, i in FIT_CODED.items() for x in (F.lit(i), F.lit(c))]),
                        F.col("f"))
    return (fitted.where(F.col("f").isin(list(FIT_CODED.values())))
            .select(name.alias("feature_name"), "value"))


def location_texts(fitted: DataFrame) -> DataFrame:
    return (fitted.where((F.col("f") == FIT_LOCATION) & F.col("value").isNotNull())
            .select(F.col("value").alias("location")).distinct())


@dataclass
class GreenClean:
    """Outputs of the green cleaning: trips (29 columns), long lookup, location dimension."""
    trips: DataFrame
    lookup: DataFrame
    locations: DataFrame


def fit_cleaning(spark: SparkSession, fitted: DataFrame, work_dir: str | None):
    """Store a fitting table (or checkpoint it) and derive the fitted parts."""
    if work_dir:
        fitted = sinks.materialize(spark, fitted, f"{work_dir}/_fitted")
    else:
        checkpoint_dir(spark)
        fitted = fitted.checkpoint()
    dictionary = encoding.label_dictionary(coded_values(fitted))
    if work_dir:
        dictionary = sinks.materialize(spark, dictionary, f"{work_dir}/_dictionary")
    return fitted, dictionary, fitted_statistics(fitted)


def stored_fit(spark: SparkSession, work_dir: str):
    """A fit stored by an earlier run in ``work_dir`` (fitting table, dictionary, statistics), or None."""
    fitted = sinks.stored_parquet(spark, f"{work_dir}/_fitted")
    dictionary = sinks.stored_parquet(spark, f"{work_dir}/_dictionary")
    if fitted is None or dictionary is None:
        return None
    return fitted, dictionary, fitted_statistics(fitted)


def clean_green(spark: SparkSession, raw: DataFrame, gazetteer: DataFrame,
                coordinates: bool = True, work_dir: str | None = None,
                carry: list[str] | None = None, fit=None) -> GreenClean:
    """The canonical cleaning recipe over raw green trips (see module docstring).

    ``coordinates=False`` leaves out the four coordinate columns (the staged
    load adds them later from the location cache).  ``work_dir`` stores the
    small fitted tables; without it they are checkpointed.  ``carry`` names
    extra input columns passed through unchanged after the trip columns.
    ``fit`` reuses an earlier fit of the same raw trips (see :func:`stored_fit`).
    """
    normalized = normalize_green(raw)
    fitted, dictionary, stats = fit if fit is not None else fit_cleaning(spark, fitting_pass(normalized), work_dir)
    lookup = encoding.append_lookup(dictionary, encoding.lookup_rows(spark, IMPUTATION_LOG_ROWS))

    typed = typed_rows(with_parsed_times(normalized), carry)
    df = apply_statistics(apply_row_rules(typed), stats)
    df = add_time_features(df)

    dim = locations.resolve_locations(location_texts(fitted), gazetteer, fallback=True)
    if work_dir:
        dim = sinks.materialize(spark, dim, f"{work_dir}/locations")
    if coordinates:
        df = locations.attach_coordinates(df, dim, [("pu_location", "pu"), ("do_location", "do")])

    df = encoding.apply_codes(df, dictionary, schemas.GREEN_CODED)
    df = add_trip_features(df)
    cols = schemas.GREEN_CLEAN_COLUMNS if coordinates else [
        c for c in schemas.GREEN_CLEAN_COLUMNS if c not in schemas.COORDINATE_COLUMNS]
    return GreenClean(df.select(*cols, *(carry or [])), lookup, dim)


# ---------------------------------------------------------------- stored jobs

#: The tables that the stored green outputs are built from.
GREEN_INPUTS = ("green_trip_records", "zone_gazetteer")


def clean_store(spark: SparkSession, data_dir: str) -> str:
    return f"{dataset_store(spark, data_dir, *GREEN_INPUTS)}/green_clean"


def file_fits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fitting table of a dataset's raw trips; only files that no earlier run has fitted are read."""
    tables = TripTables(spark, data_dir)
    return merged_fits(aggregate_files(
        tables.green_raw(), tables.path("green_trip_records"),
        f"{dataset_store(spark, data_dir)}/green_fits-{FIT_VERSION}",
        lambda rows: fitting_pass(normalize_green(spread_small_input(rows)), [FILE])))


def green_clean_is_stored(spark: SparkSession, data_dir: str) -> bool:
    return fs.is_committed(spark, f"{clean_store(spark, data_dir)}/trips")


def green_clean_stored(spark: SparkSession, data_dir: str) -> GreenClean:
    """The stored clean tables (:func:`green_clean_tables`), each exported as CSV too.

    An export is written from the stored Parquet, not by recomputing, and kept on later runs.
    """
    clean, out = green_clean_tables(spark, data_dir), clean_store(spark, data_dir)
    for name, table in (("lookup", clean.lookup), ("locations", clean.locations), ("trips", clean.trips)):
        sinks.export_csv(table, f"{out}/{name}_csv")
    return clean


def green_clean_tables(spark: SparkSession, data_dir: str) -> GreenClean:
    """The stored clean tables if a complete run exists, else build, store and read them.

    Trips, lookup and location dimension are stored as Snappy Parquet, the trips
    last, so their ``_SUCCESS`` marker means that the whole set is complete.  Jobs
    that only read the clean trips use this: a CSV export of all trips is many
    times larger than the table.
    """
    out = clean_store(spark, data_dir)
    if green_clean_is_stored(spark, data_dir):
        return GreenClean(spark.read.parquet(f"{out}/trips"), spark.read.parquet(f"{out}/lookup"),
                          spark.read.parquet(f"{out}/locations"))
    tables = TripTables(spark, data_dir)
    fit = fit_cleaning(spark, file_fits(spark, data_dir), out)
    result = clean_green(spark, tables.green_raw(spread=True), tables.gazetteer(), work_dir=out, fit=fit)
    lookup = sinks.materialize(spark, result.lookup, f"{out}/lookup")
    trips = sinks.materialize(spark, result.trips, f"{out}/trips")
    return GreenClean(trips, lookup, result.locations)


def green_location_dimension_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """The location dimension stored for reuse: read it if stored, else build and store it."""
    path = f"{dataset_store(spark, data_dir, *GREEN_INPUTS)}/location_dimension"

    def build() -> DataFrame:
        tables = TripTables(spark, data_dir)
        raw = normalize_green(tables.green_raw())
        locs = locations.distinct_locations(raw, ["pu_location", "do_location"])
        return locations.resolve_locations(locs, tables.gazetteer(), fallback=True)

    return sinks.reuse_or_build(spark, path, build)


# ---------------------------------------------------------------- extended recipe

def clean_green_extended(spark: SparkSession, raw: DataFrame, gazetteer: DataFrame,
                         work_dir: str | None = None) -> DataFrame:
    """The extended cleaning recipe: the canonical one plus whole-row de-duplication first,
    integer passenger counts, 111 passengers read as 1, stray extra values 0.2 and 0.02
    read as 0, distance capped at 19 miles, and one-hot vendor and store-and-forward flags.

    The distinct rows are stored (under ``work_dir`` or as a checkpoint), so fitting and
    cleaning share one shuffle of the trips.
    """
    normalized = relational.dedup_rows(normalize_green(raw))
    if work_dir:
        normalized = sinks.materialize(spark, normalized, f"{work_dir}/distinct")
    else:
        checkpoint_dir(spark)
        normalized = normalized.checkpoint()
    fitted, dictionary, stats = fit_cleaning(spark, fitting_pass(normalized), None)
    ruled = apply_row_rules(typed_rows(with_parsed_times(normalized)))
    df = cleaning.impute_with(ruled, "passenger_count", stats["passenger_count__median"])
    df = cleaning.cast_integer(df, "passenger_count")
    df = cleaning.replace_sigma_outliers(df, schemas.GREEN_OUTLIER_AMOUNTS, stats)
    df = cleaning.replace_values(df, "passenger_count", {111: 1})
    if stats["extra__bounds"] is not None:
        df = cleaning.winsorize(df, "extra", 0.05, 0.95, bounds=stats["extra__bounds"])
    df = cleaning.replace_values(df, "extra", {0.2: 0.0, 0.02: 0.0})
    df = cleaning.clip_values(df, "trip_distance", 19.0)
    df = add_time_features(df)
    dim = locations.resolve_locations(location_texts(fitted), gazetteer, fallback=True)
    df = locations.attach_coordinates(df, dim, [("pu_location", "pu"), ("do_location", "do")])
    df = encoding.apply_codes(df, dictionary, schemas.GREEN_CODED)
    df = add_trip_features(df)
    df = df.select(*schemas.GREEN_CLEAN_COLUMNS)
    df = encoding.one_hot_encode(df, "vendor")
    return encoding.one_hot_encode(df, "store_and_fwd")


STANDARDIZED = ["trip_duration", "trip_distance", "fare_amount", "total_amount"]


def standardized_features(extended: DataFrame) -> DataFrame:
    """Duration, distance, fare and total scaled to mean 0 and population deviation 1."""
    return cleaning.standardize(extended.select(*STANDARDIZED), STANDARDIZED)


# ---------------------------------------------------------------- audit

def clean_audit(spark: SparkSession, raw: DataFrame, gazetteer: DataFrame, fit=None) -> DataFrame:
    """Per raw column: nulls before and after cleaning and how many values changed.

    Each trip is paired with its own clean row by carrying the raw values
    through the pipeline (there is no trip key to join on).  Times are
    compared after parsing; coded columns change type, so their change count is null.
    """
    carried = [f"__raw_{c}" for c in schemas.GREEN_COLUMNS]
    normalized = normalize_green(raw)
    with_raw = normalized.withColumns({f"__raw_{c}": F.col(c) for c in schemas.GREEN_COLUMNS})
    paired = clean_green(spark, with_raw, gazetteer, coordinates=False, carry=carried, fit=fit).trips
    aggs = []
    for i, c in enumerate(schemas.GREEN_COLUMNS):
        before = F.col(f"__raw_{c}")
        if c in schemas.GREEN_TIMES:
            before_cmp = tf.parse_time(before)
        else:
            before_cmp = before
        aggs += [F.count_if(before.isNull()).alias(f"b{i}"), F.count_if(F.col(c).isNull()).alias(f"a{i}")]
        if c in schemas.GREEN_CODED:
            aggs.append(F.lit(None).cast("long").alias(f"c{i}"))
        else:
            aggs.append(F.count_if(~before_cmp.eqNullSafe(F.col(c))).alias(f"c{i}"))
    row = paired.agg(*aggs)
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(f"b{i}").cast("long").alias("nulls_before"),
                        F.col(f"a{i}").cast("long").alias("nulls_after"),
                        F.col(f"c{i}").cast("long").alias("changed"))
               for i, c in enumerate(schemas.GREEN_COLUMNS)]
    return row.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


# ---------------------------------------------------------------- jobs (spark, data_dir)

def green_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed trips written as Parquet (replacing earlier output), quarantine beside them."""
    out = f"{dataset_store(spark, data_dir)}/green_ingest"
    typed, _quarantine = ingest_green(spark, TripTables(spark, data_dir).green_raw(), out)
    return typed


def green_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return green_clean_stored(spark, data_dir).trips


def green_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return green_clean_tables(spark, data_dir).lookup


def green_location_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return green_location_dimension_stored(spark, data_dir)


def green_clean_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaning audit, stored beside the clean table."""
    tables = TripTables(spark, data_dir)
    fit = stored_fit(spark, clean_store(spark, data_dir)) if green_clean_is_stored(spark, data_dir) else None
    audit = clean_audit(spark, tables.green_raw(spread=True), tables.gazetteer(), fit=fit)
    return sinks.materialize(spark, audit, f"{dataset_store(spark, data_dir, *GREEN_INPUTS)}/green_clean_audit")


def extended_store(spark: SparkSession, data_dir: str) -> str:
    return f"{dataset_store(spark, data_dir, *GREEN_INPUTS)}/green_clean_extended"


def green_extended_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The extended recipe's table, stored as Parquet and reused on later runs."""
    out, tables = extended_store(spark, data_dir), TripTables(spark, data_dir)
    return sinks.reuse_or_build(spark, f"{out}/trips", lambda: clean_green_extended(
        spark, tables.green_raw(spread=True), tables.gazetteer(), out))


def green_clean_extended(spark: SparkSession, data_dir: str) -> DataFrame:
    """The extended recipe's table, stored as Parquet and CSV and reused on later runs."""
    trips = green_extended_table(spark, data_dir)
    sinks.export_csv(trips, f"{extended_store(spark, data_dir)}/trips_csv")
    return trips


def green_standardized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardized duration, distance, fare and total of the stored extended table (not saved)."""
    return standardized_features(green_extended_table(spark, data_dir))


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL over the raw tables (registered as views under their names) that
# states what the cleaning returns, written independently of the DataFrame
# code above.  Tests compare the two.  ``GREEN_CLEAN_CTES`` defines the CTEs
# ``clean`` (29 columns) and ``lookup`` for the question queries to build on.

GREEN_CLEAN_CTES = """
raw AS (
  SELECT vendor, lpep_pickup_datetime AS pickup_text, lpep_dropoff_datetime AS dropoff_text,
         store_and_fwd_flag AS store_and_fwd, rate_type, pu_location, do_location,
         passenger_count, trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
         ehail_fee, improvement_surcharge, total_amount, payment_type, trip_type,
         congestion_surcharge,
         CAST(try_strptime(lpep_pickup_datetime, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS pickup_datetime,
         CAST(try_strptime(lpep_dropoff_datetime, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS dropoff_datetime
  FROM green_trip_records
),
ruled AS (
  SELECT vendor, pickup_datetime, dropoff_datetime,
         CASE WHEN trip_type = 'Dispatch' THEN coalesce(store_and_fwd, 'N') ELSE 'Y' END AS store_and_fwd,
         rate_type, pu_location, do_location, passenger_count, trip_distance,
         abs(fare_amount) AS fare_amount, coalesce(abs(extra), 0) AS extra, abs(mta_tax) AS mta_tax,
         abs(tip_amount) AS tip_amount, abs(tolls_amount) AS tolls_amount,
         coalesce(ehail_fee, 0) AS ehail_fee, abs(improvement_surcharge) AS improvement_surcharge,
         abs(total_amount) AS total_amount,
         CASE WHEN abs(tip_amount) > 0 THEN 'Credit card'
              WHEN payment_type IS NULL OR payment_type = 'Uknown' THEN 'Unknown'
              ELSE payment_type END AS payment_type,
         trip_type, coalesce(congestion_surcharge, 0) AS congestion_surcharge
  FROM raw WHERE pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL
),
st AS (
  SELECT quantile_cont(passenger_count, 0.5) AS pc_med,
         avg(tolls_amount) FILTER (WHERE tolls_amount > 0) AS to_mu,
         stddev_samp(tolls_amount) FILTER (WHERE tolls_amount > 0) AS to_sd,
         avg(tip_amount) FILTER (WHERE tip_amount > 0) AS ti_mu,
         stddev_samp(tip_amount) FILTER (WHERE tip_amount > 0) AS ti_sd,
         avg(fare_amount) FILTER (WHERE fare_amount > 0) AS fa_mu,
         stddev_samp(fare_amount) FILTER (WHERE fare_amount > 0) AS fa_sd,
         avg(total_amount) FILTER (WHERE total_amount > 0) AS tt_mu,
         stddev_samp(total_amount) FILTER (WHERE total_amount > 0) AS tt_sd,
         quantile_cont(extra, 0.05) AS ex_lo, quantile_cont(extra, 0.95) AS ex_hi
  FROM ruled
),
codes AS (
  SELECT feature_name, value AS old_value,
         CAST(row_number() OVER (PARTITION BY feature_name ORDER BY value ASC NULLS LAST) - 1 AS BIGINT) AS new_value
  FROM (SELECT DISTINCT 'trip_type' AS feature_name, trip_type AS value FROM ruled
        UNION SELECT DISTINCT 'payment_type', payment_type FROM ruled
        UNION SELECT DISTINCT 'rate_type', rate_type FROM ruled)
),
lookup AS (
  SELECT feature_name, old_value, new_value FROM codes
  UNION ALL SELECT 'passenger_count', '111', 1
  UNION ALL SELECT 'extra', 'Null', 0
  UNION ALL SELECT 'congestion_surcharge', 'Null', 0
  UNION ALL SELECT 'ehaul_fee', 'Null', 0
),
places AS (
  SELECT DISTINCT loc AS location FROM (
    SELECT pu_location AS loc FROM green_trip_records UNION ALL
    SELECT do_location FROM green_trip_records) WHERE loc IS NOT NULL
),
dim AS (
  SELECT p.location,
         CASE WHEN e.location IS NOT NULL THEN e.latitude ELSE b.latitude END AS latitude,
         CASE WHEN e.location IS NOT NULL THEN e.longitude ELSE b.longitude END AS longitude
  FROM places p
  LEFT JOIN zone_gazetteer e ON e.location = p.location
  LEFT JOIN zone_gazetteer b ON b.location = split_part(p.location, ',', 1)
),
fitted AS (
  SELECT r.vendor, r.pickup_datetime, r.dropoff_datetime, r.store_and_fwd, r.rate_type,
         r.pu_location, r.do_location,
         coalesce(r.passenger_count, st.pc_med) AS passenger_count, r.trip_distance,
         CASE WHEN st.fa_sd IS NOT NULL AND (r.fare_amount < st.fa_mu - 3 * st.fa_sd OR r.fare_amount > st.fa_mu + 3 * st.fa_sd) THEN st.fa_mu ELSE r.fare_amount END AS fare_amount,
         CASE WHEN r.extra < st.ex_lo THEN st.ex_lo WHEN r.extra > st.ex_hi THEN st.ex_hi ELSE r.extra END AS extra,
         r.mta_tax,
         CASE WHEN st.ti_sd IS NOT NULL AND (r.tip_amount < st.ti_mu - 3 * st.ti_sd OR r.tip_amount > st.ti_mu + 3 * st.ti_sd) THEN st.ti_mu ELSE r.tip_amount END AS tip_amount,
         CASE WHEN st.to_sd IS NOT NULL AND (r.tolls_amount < st.to_mu - 3 * st.to_sd OR r.tolls_amount > st.to_mu + 3 * st.to_sd) THEN st.to_mu ELSE r.tolls_amount END AS tolls_amount,
         r.ehail_fee, r.improvement_surcharge,
         CASE WHEN st.tt_sd IS NOT NULL AND (r.total_amount < st.tt_mu - 3 * st.tt_sd OR r.total_amount > st.tt_mu + 3 * st.tt_sd) THEN st.tt_mu ELSE r.total_amount END AS total_amount,
         r.payment_type, r.trip_type, r.congestion_surcharge
  FROM ruled r CROSS JOIN st
),
clean AS (
  SELECT f.vendor, f.pickup_datetime, f.dropoff_datetime, f.store_and_fwd,
         cr.new_value AS rate_type, f.pu_location, f.do_location, f.passenger_count,
         f.trip_distance, f.fare_amount, f.extra, f.mta_tax, f.tip_amount, f.tolls_amount,
         f.ehail_fee, f.improvement_surcharge, f.total_amount, cp.new_value AS payment_type,
         ct.new_value AS trip_type, f.congestion_surcharge,
         CAST(weekofyear(f.pickup_datetime) AS BIGINT) AS week_number,
         strftime(date_trunc('week', f.pickup_datetime), '%Y-%m-%d') || '/' ||
           strftime(date_trunc('week', f.pickup_datetime) + INTERVAL 6 DAY, '%Y-%m-%d') AS date_range,
         dp.latitude AS pu_latitude, dp.longitude AS pu_longitude,
         dd.latitude AS do_latitude, dd.longitude AS do_longitude,
         CAST(trunc((epoch_us(f.dropoff_datetime) - epoch_us(f.pickup_datetime)) / 60000000.0) AS BIGINT) AS trip_duration,
         CAST(hour(f.pickup_datetime) < 12 AS BIGINT) AS is_morning_trip,
         CAST(isodow(f.pickup_datetime) >= 6 AS BIGINT) AS is_weekend_trip
  FROM fitted f
  JOIN codes cr ON cr.feature_name = 'rate_type' AND cr.old_value IS NOT DISTINCT FROM f.rate_type
  JOIN codes cp ON cp.feature_name = 'payment_type' AND cp.old_value IS NOT DISTINCT FROM f.payment_type
  JOIN codes ct ON ct.feature_name = 'trip_type' AND ct.old_value IS NOT DISTINCT FROM f.trip_type
  LEFT JOIN dim dp ON dp.location = f.pu_location
  LEFT JOIN dim dd ON dd.location = f.do_location
)
"""

GREEN_CLEAN_SQL = "WITH " + GREEN_CLEAN_CTES + "SELECT * FROM clean"
GREEN_LOOKUP_SQL = "WITH " + GREEN_CLEAN_CTES + "SELECT * FROM lookup"
GREEN_LOCATION_DIMENSION_SQL = "WITH " + GREEN_CLEAN_CTES + "SELECT * FROM dim"
