"""Categorical encoding, scaling and lookup tables.

Dictionaries are fitted on **distinct values**, never on trips: the columns
are unpivoted into ``(feature_name, value)`` pairs and de-duplicated with a
partial aggregate, so only the set of distinct values reaches the ranking
step (:func:`fareflow.operators.ranking.running_total`, which stays distributed
when that set is large).  Codes are applied back to the rows with size-checked
broadcast joins, one per feature, without shuffling the trips.

Long lookup: ``(feature_name, old_value, new_value)``, one row per code.
Wide lookup: ``feature_name`` plus a ``<col>``/``<col>_label`` pair per feature.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.operators.joins import broadcastable, lookup_join
from fareflow.operators.ranking import running_total
from fareflow.schemas import LOOKUP_SCHEMA


def distinct_values(df: DataFrame, cols: list[str]) -> DataFrame:
    """Distinct ``(feature_name, value)`` pairs of ``cols`` as text; null is a value."""
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature_name"), F.col(c).cast("string").alias("value"))
        for c in cols
    ])).alias("p")
    return df.select(pairs).select("p.*").distinct()


def value_counts_long(df: DataFrame, cols: list[str]) -> DataFrame:
    """Row count per ``(feature_name, value)`` of ``cols``; null is a value."""
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature_name"), F.col(c).cast("string").alias("value"))
        for c in cols
    ])).alias("p")
    return df.select(pairs).select("p.*").groupBy("feature_name", "value").count()


def label_dictionary(values: DataFrame) -> DataFrame:
    """Long lookup from distinct ``(feature_name, value)`` pairs.

    Each value gets its 0-based rank among its feature's distinct values in
    code-point order, null last.
    """
    positions = running_total(values.select("feature_name", "value"), [F.col("value").asc_nulls_last()],
                              "__pos", within=["feature_name"])
    return positions.select("feature_name", F.col("value").alias("old_value"),
                            (F.col("__pos") - 1).cast("long").alias("new_value"))


def frequency_dictionary(counts: DataFrame) -> DataFrame:
    """Labels from ``(feature_name, value, count)``: most frequent 0, ties by value (code-point order)."""
    positions = running_total(counts, [F.col("count").desc(), F.col("value").asc_nulls_first()], "__pos",
                              within=["feature_name"])
    return positions.select("feature_name", "value", (F.col("__pos") - 1).cast("double").alias("label"))


def apply_codes(df: DataFrame, dictionary: DataFrame, cols: list[str],
                code_col: str = "new_value", value_col: str = "old_value",
                suffix: str | None = None, small: bool | None = None) -> DataFrame:
    """Replace each column's values by their codes (or add ``<col><suffix>`` when given).

    One null-safe lookup join per feature.  The dictionary's size is checked
    once; small dictionaries are broadcast.
    """
    if small is None:
        small = broadcastable(dictionary)
    out = df
    order = list(df.columns)
    for c in cols:
        dim = (dictionary.filter(F.col("feature_name") == F.lit(c))
               .select(F.col(value_col).alias("__value"), F.col(code_col).alias("__code")))
        out = lookup_join(out, dim, c, "__value", how="left", null_safe=True, small=small)
        target = c if suffix is None else f"{c}{suffix}"
        out = out.withColumn(target, F.col("__code")).drop("__code")
        if suffix is not None:
            order.append(target)
    return out.select(*order)


def label_encode(df: DataFrame, cols: list[str]) -> tuple[DataFrame, DataFrame]:
    """Dense codes by sorted order (null last); returns the encoded table and its long lookup."""
    dictionary = label_dictionary(distinct_values(df, cols))
    return apply_codes(df, dictionary, cols), dictionary


def frequency_encode(df: DataFrame, cols: list[str]) -> tuple[DataFrame, DataFrame]:
    """Adds double ``<col>_label`` (most frequent 0) and drops each original column.

    Returns the encoded table and the fitted ``(feature_name, value, label)`` dictionary.
    """
    labels = frequency_dictionary(value_counts_long(df, cols))
    encoded = apply_codes(df, labels, cols, code_col="label", value_col="value", suffix="_label")
    return encoded.drop(*cols), labels


def wide_lookup(labels: DataFrame, cols: list[str]) -> DataFrame:
    """Wide lookup: for each feature its own value/label column pair, null elsewhere."""
    parts = [
        labels.filter(F.col("feature_name") == F.lit(c))
        .select("feature_name", F.col("value").alias(c), F.col("label").alias(f"{c}_label"))
        for c in cols
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    ordered = ["feature_name"] + [x for c in cols for x in (c, f"{c}_label")]
    return out.select(*ordered)


def lookup_rows(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Fixed ``(feature_name, old_value, new_value)`` rows as a long lookup."""
    return spark.createDataFrame(rows, LOOKUP_SCHEMA)


def append_lookup(lookup: DataFrame, extra: DataFrame) -> DataFrame:
    """UNION ALL of two long lookups."""
    return lookup.unionByName(extra)


def decode_labels(df: DataFrame, lookup: DataFrame, cols: list[str]) -> DataFrame:
    """Turn codes back into text: inner join per feature, dropping rows whose code is unknown.

    The lookup is de-duplicated first, so a table appended to several times
    decodes each row once.
    """
    dictionary = lookup.select("feature_name", "old_value", "new_value").distinct()
    small = broadcastable(dictionary)
    out = df
    for c in cols:
        dim = (dictionary.filter(F.col("feature_name") == F.lit(c))
               .select(F.col("new_value").alias("__code"), F.col("old_value").alias("__text")))
        out = lookup_join(out, dim, c, "__code", how="inner", small=small)
        out = out.withColumn(c, F.col("__text")).drop("__text")
    return out.select(*df.columns)


def one_hot_encode(df: DataFrame, col: str, categories: list | None = None) -> DataFrame:
    """Replace ``col`` with one 0/1 column ``<col>_<value>`` per category; null gives all zeros.

    Categories are taken from the data (sorted) unless given.  They become column
    names, so they pass through the driver.
    """
    if categories is None:
        categories = sorted(r[0] for r in df.select(col).where(F.col(col).isNotNull()).distinct().collect())
    flags = {f"{col}_{v}": F.col(col).eqNullSafe(F.lit(v)).cast("long") for v in categories}
    return df.withColumns(flags).drop(col)
