"""Profiling aggregates, returned as long-form DataFrames.

Every profile is one (or two) aggregate passes over the table, however many
columns it covers: the per-column expressions are evaluated together in a
single ``agg`` and the one-row result is unpivoted into one row per column.
Per-value profiles (distinct counts, value counts) explode ``(column, value)``
pairs and group them, so partial aggregation de-duplicates map-side before
any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareflow.functions.stats import approx_quantiles, chi_square_upper_tail, corrected_skewness
from fareflow.operators.ranking import around_quantiles, frequency_quantiles
from fareflow.operators.relational import repeated_hashes
from fareflow.session import checkpoint_dir


def _unpivot_struct(row_df: DataFrame, entries: list[Column]) -> DataFrame:
    return row_df.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def _as_value_text(df: DataFrame, col: str) -> Column:
    """The value of ``col`` as comparable text; -0.0 and 0.0 are one value."""
    dtype = df.schema[col].dataType
    c = F.col(col)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        c = c + F.lit(0.0)
    return c.cast("string")


#: Rows from which a sketch narrows the values down first, and its accuracy.
SKETCHED_ROWS = 2_000_000
SKETCH_ACCURACY = 10_000
#: Distinct values of a column that one task may sort.
SORTED_VALUES = 2_000_000


def quantile_table(df: DataFrame, cols: list[str], probs: list[float]) -> DataFrame:
    """Exact interpolated quantiles of each column: ``(column_name, q)`` with ``q`` in ``probs`` order.

    Values are counted per ``(column, value)`` (combined map-side), and running totals
    over that frequency table tell which values stand around each position.  Of large
    tables a first scan brackets the positions, so that the second one counts only the
    values inside the brackets one by one, however many distinct ones there are.  A
    column without values gets a null ``q``.
    """
    rows = apart = df.count()
    if rows > SKETCHED_ROWS:
        df = around_quantiles(df, cols, probs, SKETCH_ACCURACY)
        apart = 6 * rows * len(probs) // SKETCH_ACCURACY  # brackets, their margins and the sketch's own error
    long = (df.select(F.posexplode(F.array(*[F.col(c).cast("double") for c in cols])).alias("k", "v"))
            .where(F.col("v").isNotNull()))
    freq = long.groupBy("k", "v").agg(F.count(F.lit(1)).alias("n"))
    q = frequency_quantiles(freq, "k", "v", "n", probs, few=apart <= SORTED_VALUES)
    names = df.sparkSession.createDataFrame([(i, c) for i, c in enumerate(cols)],
                                            "k int, column_name string")
    return names.join(F.broadcast(q), "k", "left").select("k", "column_name", "q")


def fit_quantiles(df: DataFrame, cols: list[str], probs: list[float]) -> dict:
    """``{column: [quantiles...] or None}`` from :func:`quantile_table` (one small row per column)."""
    return {r.column_name: (list(r.q) if r.q is not None else None)
            for r in quantile_table(df, cols, probs).collect()}


def table_overview(df: DataFrame) -> DataFrame:
    """Per column: type name, non-null count, and the table's row count."""
    aggs = [F.count(F.lit(1)).alias("__rows")] + [F.count(F.col(c)).alias(f"__n{i}")
                                                   for i, c in enumerate(df.columns)]
    row = df.agg(*aggs)
    entries = [F.struct(F.lit(c).alias("column_name"),
                        F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
                        F.col(f"__n{i}").alias("non_null"),
                        F.col("__rows").alias("row_count"))
               for i, c in enumerate(df.columns)]
    return _unpivot_struct(row, entries)


def value_pairs(df: DataFrame, cols: list[str], keep_nulls: bool = False,
                text: dict[str, Column] | None = None) -> DataFrame:
    """``(k, value)`` text pairs for ``cols``, one per row and column (k = column position).

    Integer keys keep the generated rows narrow; :func:`_named` attaches the
    column names to the small aggregated result.  ``text`` overrides how a
    column's values are written as text.
    """
    text = text or {}
    # Texts are projected first so that the generator only references columns.
    texts = df.select(*[(text[c] if c in text else _as_value_text(df, c)).alias(f"t{i}")
                        for i, c in enumerate(cols)])
    pairs = texts.select(F.posexplode(F.array(*[F.col(f"t{i}") for i in range(len(cols))]))
                         .alias("k", "value"))
    return pairs if keep_nulls else pairs.where(F.col("value").isNotNull())


def _named(df: DataFrame, result: DataFrame, cols: list[str], how: str = "left") -> DataFrame:
    """Attach ``column_name`` to a result keyed by column position ``k``.

    ``left`` keeps every column and is used for per-column results (one row per
    column, so broadcasting them is bounded); ``inner`` broadcasts the name list
    itself, for results that grow with the number of distinct values.
    """
    names = df.sparkSession.createDataFrame([(i, c) for i, c in enumerate(cols)],
                                            "k int, column_name string")
    if how == "inner":
        return result.join(F.broadcast(names), "k", "inner")
    return names.join(F.broadcast(result), "k", how)


def distinct_counts(df: DataFrame, cols: list[str] | None = None, approx: bool = False,
                    lg_k: int = 14) -> DataFrame:
    """Distinct non-null values per column.

    Exact: ``(column, value)`` pairs de-duplicated map-side, then counted.
    ``approx``: one HyperLogLog sketch per column (``hll_sketch_agg``, relative
    error about 1.04 / sqrt(2^lg_k), exact while a column has few values), so
    memory stays fixed however many distinct values there are.
    """
    cols = cols or df.columns
    if approx:
        row = df.agg(*[F.hll_sketch_estimate(F.hll_sketch_agg(_as_value_text(df, c), lg_k))
                       .alias(f"__d{i}") for i, c in enumerate(cols)])
        entries = [F.struct(F.lit(c).alias("column_name"),
                            F.coalesce(F.col(f"__d{i}"), F.lit(0)).cast("double").alias("distinct_estimate"))
                   for i, c in enumerate(cols)]
        return _unpivot_struct(row, entries)
    seen = value_pairs(df, cols).distinct()
    counts = seen.groupBy("k").agg(F.count(F.lit(1)).alias("distinct_values"))
    return (_named(df, counts, cols).orderBy("k")
            .select("column_name", F.coalesce("distinct_values", F.lit(0)).cast("long")
                    .alias("distinct_values")))


def key_candidates(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Per column: rows minus distinct non-null values (0 means the column identifies rows)."""
    cols = cols or df.columns
    rows = df.count()
    return distinct_counts(df, cols).select(
        "column_name", (F.lit(rows) - F.col("distinct_values")).cast("long").alias("surplus"))


QUARTILES = [0.25, 0.5, 0.75]


def describe_numeric(df: DataFrame, cols: list[str], probs: list[float] = QUARTILES) -> DataFrame:
    """count, mean, sample stddev, min, exact quantiles (``q25`` for 0.25) and max per column.

    Moments come from one aggregate, quartiles from :func:`quantile_table`.
    """
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c)
        aggs += [F.count(x).alias(f"n{i}"), F.avg(x).alias(f"m{i}"), F.stddev_samp(x).alias(f"s{i}"),
                 F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}")]
    row = df.agg(*aggs)
    entries = [F.struct(F.lit(i).alias("k"), F.col(f"n{i}").alias("count"),
                        F.col(f"m{i}").cast("double").alias("mean"),
                        F.col(f"s{i}").cast("double").alias("stddev"),
                        F.col(f"lo{i}").cast("double").alias("min"),
                        F.col(f"hi{i}").cast("double").alias("max"))
               for i, c in enumerate(cols)]
    moments = _unpivot_struct(row, entries)
    quarts = quantile_table(df, cols, probs)
    out = quarts.join(F.broadcast(moments), "k")
    return out.orderBy("k").select("column_name", "count", "mean", "stddev", "min",
                                   *(F.col("q")[i].alias(f"q{round(100 * p)}") for i, p in enumerate(probs)), "max")


def numeric_profile(df: DataFrame, cols: list[str]) -> DataFrame:
    """Nulls, summary and skewness per column: :func:`describe_numeric` and :func:`skewness` side by side."""
    rows = df.count()
    return (describe_numeric(df, cols).withColumn("nulls", F.lit(rows) - F.col("count"))
            .join(F.broadcast(skewness(df, cols)), "column_name"))


def null_fraction_row(df: DataFrame, scale: float = 1.0, lower_names: bool = True) -> DataFrame:
    """One wide row: nulls / rows per column, times ``scale``."""
    return df.agg(*[(F.avg(F.col(c).isNull().cast("double")) * F.lit(scale))
                    .alias(c.lower() if lower_names else c) for c in df.columns])


def null_percentages(df: DataFrame) -> DataFrame:
    """Percent missing (0-100) for the columns that have any nulls."""
    row = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"__z{i}") for i, c in enumerate(df.columns)],
                 F.count(F.lit(1)).alias("__rows"))
    entries = [F.struct(F.lit(c).alias("column_name"),
                        F.try_divide(F.lit(100.0) * F.col(f"__z{i}"), F.col("__rows")).alias("null_percent"),
                        F.col(f"__z{i}").alias("__nulls"))
               for i, c in enumerate(df.columns)]
    return _unpivot_struct(row, entries).where(F.col("__nulls") > 0).drop("__nulls")


def duplicate_count(df: DataFrame, keys: list[str] | None = None, row_hash: Column | None = None) -> DataFrame:
    """One row: rows minus distinct groups of ``keys`` (whole rows by default); nulls equal.

    Rows that share their hash with no other add nothing and are not shuffled,
    unless very many do share one.
    """
    keys = keys or df.columns
    row_hash, shared = repeated_hashes(df, keys, row_hash)
    if shared is not None:
        df = (df.select(*keys).withColumn("__hash", row_hash)
              .join(F.broadcast(shared.select("__hash")), "__hash", "left_semi"))
    groups = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))
    return groups.agg((F.sum("__n") - F.count(F.lit(1))).cast("long").alias("surplus_rows")) \
        .select(F.coalesce("surplus_rows", F.lit(0).cast("long")).alias("surplus_rows"))


def value_counts(df: DataFrame, cols: list[str], text: dict[str, Column] | None = None) -> DataFrame:
    """Rows per non-null value of each column, as ``(column_name, value, trips)``.

    ``text`` overrides how a column's values are written as text.  The value
    lists are only as long as the number of distinct values, so naming them
    after the aggregate is a join against a handful of rows.
    """
    counts = value_pairs(df, cols, text=text).groupBy("k", "value").agg(F.count(F.lit(1)).alias("trips"))
    return _named(df, counts, cols, how="inner").select("column_name", "value", "trips")


def conditional_counts(df: DataFrame, rules: dict[str, Column], name: str = "rule",
                       value: str = "trips") -> DataFrame:
    """Rows satisfying each rule (a null rule counts as not satisfied), in one pass."""
    row = df.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(f"__r{i}")
                   for i, cond in enumerate(rules.values())])
    entries = [F.struct(F.lit(r).alias(name), F.col(f"__r{i}").cast("long").alias(value))
               for i, r in enumerate(rules)]
    return _unpivot_struct(row, entries)


PROFILE_QUANTILES = [0.0, 0.05, 0.25, 0.5, 0.75, 0.85, 0.95, 0.99, 1.0]


def quantiles(df: DataFrame, cols: list[str], probs: list[float] | None = None,
              approx: bool = False, accuracy: int = 10_000) -> DataFrame:
    """``(column_name, quantile, value)`` for columns with any value.

    Exact uses linear interpolation at q*(n-1); ``approx`` returns actual values
    within a rank error of about n/accuracy.
    """
    probs = probs or PROFILE_QUANTILES
    if approx:
        row = df.agg(*[approx_quantiles(c, probs, accuracy).alias(f"__q{i}") for i, c in enumerate(cols)])
        entries = [F.struct(F.lit(c).alias("column_name"), F.lit(float(p)).alias("quantile"),
                            F.col(f"__q{i}")[j].cast("double").alias("value"))
                   for i, c in enumerate(cols) for j, p in enumerate(probs)]
        return _unpivot_struct(row, entries).where(F.col("value").isNotNull())
    table = quantile_table(df, cols, probs).where(F.col("q").isNotNull())
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("quantile"), F.col("q").alias("value"))
    return (table.select("column_name", F.explode(pairs).alias("e"))
            .select("column_name", F.col("e.quantile").alias("quantile"),
                    F.col("e.value").cast("double").alias("value")))


def _keyed_long(df: DataFrame, entries: list[Column]) -> DataFrame:
    """One row per (input row, entry): ``k`` is the entry's position, then its fields.

    Integer keys keep the generated rows narrow; names are attached to the
    small aggregated result afterwards.
    """
    return df.select(F.posexplode(F.array(*entries)).alias("k", "e")).select("k", "e.*")


def skewness(df: DataFrame, cols: list[str]) -> DataFrame:
    """Bias-corrected skewness over all values and over positive values only.

    The columns are unpivoted into ``(k, value)`` rows (k = column and subset)
    and grouped, so the plan holds three aggregate functions whatever the
    column count.
    """
    entries = []
    for c in cols:
        x = F.col(c).cast("double")
        entries.append(F.struct(x.alias("v")))
        entries.append(F.struct(F.when(x > 0, x).alias("v")))
    stats = (_keyed_long(df, entries).where(F.col("v").isNotNull())
             .groupBy("k").agg(corrected_skewness("v").alias("g")))
    spark = df.sparkSession
    keys = spark.createDataFrame([(i, 2 * i, 2 * i + 1, c) for i, c in enumerate(cols)],
                                 "i int, ka int, kp int, column_name string")
    all_ = stats.select(F.col("k").alias("ka"), F.col("g").alias("skewness"))
    pos = stats.select(F.col("k").alias("kp"), F.col("g").alias("positive_skewness"))
    return (keys.join(F.broadcast(all_), "ka", "left").join(F.broadcast(pos), "kp", "left")
            .orderBy("i").select("column_name", "skewness", "positive_skewness"))


def correlation_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson r for every ordered pair (both orders and the diagonal).

    Each row is unpivoted into one ``(pair, x, y)`` row per unordered pair with
    both values present, then grouped by pair into six plain sums: a handful of
    aggregate functions in the plan however many columns, and partial
    aggregation keeps the shuffle to one small row per pair and task.  A
    column that is constant over a pair's rows gives null.
    """
    pairs = [(i, j) for i in range(len(cols)) for j in range(i, len(cols))]
    # Shift every column by its mean first: Pearson r does not change, and the
    # sums of squares below then stay accurate on large inputs.
    means = df.agg(*[F.avg(F.col(c)).alias(c) for c in cols]).first().asDict()
    # The shift is its own projection: inside the generator's array it would
    # push the stage out of whole-stage codegen.
    centred = df.select(*[(F.col(c).cast("double") - F.lit(means[c] or 0.0)).alias(f"c{i}")
                          for i, c in enumerate(cols)])
    long = _keyed_long(centred, [F.struct(F.col(f"c{i}").alias("x"), F.col(f"c{j}").alias("y"))
                                 for i, j in pairs])
    x, y = F.col("x"), F.col("y")
    sums = (long.where(x.isNotNull() & y.isNotNull())
            .groupBy("k").agg(F.count(F.lit(1)).alias("n"), F.sum(x).alias("sx"), F.sum(y).alias("sy"),
                              F.sum(x * y).alias("sxy"), F.sum(x * x).alias("sxx"),
                              F.sum(y * y).alias("syy"),
                              ((F.min(x) < F.max(x)) & (F.min(y) < F.max(y))).alias("varies")))
    n = F.col("n").cast("double")
    cxy = F.col("sxy") - F.col("sx") * F.col("sy") / n
    cxx = F.col("sxx") - F.col("sx") * F.col("sx") / n
    cyy = F.col("syy") - F.col("sy") * F.col("sy") / n
    r = sums.select("k", F.when(F.col("varies") & (cxx > 0) & (cyy > 0),
                                F.least(F.lit(1.0), F.greatest(F.lit(-1.0), cxy / F.sqrt(cxx * cyy))))
                    .alias("r"))
    index = {p: k for k, p in enumerate(pairs)}
    grid = df.sparkSession.createDataFrame(
        [(a, b, index[(min(i, j), max(i, j))]) for i, a in enumerate(cols) for j, b in enumerate(cols)],
        "column_a string, column_b string, k int")
    return grid.join(F.broadcast(r), "k", "left").select("column_a", "column_b", "r")


def contingency_table(df: DataFrame, a: str, b: str) -> DataFrame:
    """Counts per pair of a non-null value of ``a`` and one of ``b``, empty cells as 0 (long form).

    The rows are counted once, nulls included; levels and cells come from that small stored table.
    """
    checkpoint_dir(df.sparkSession)
    return complete_cells(df.groupBy(a, b).agg(F.count(F.lit(1)).alias("trips")).checkpoint(), a, b)


def complete_cells(counts: DataFrame, a: str, b: str) -> DataFrame:
    """``trips`` for every pair of non-null levels, 0 where ``counts`` (a row per pair at most) has none.

    The result is the product of both lists of levels, hence the cross join.
    """
    levels = [counts.select(c).where(F.col(c).isNotNull()).distinct() for c in (a, b)]
    return (levels[0].crossJoin(levels[1]).join(counts, [a, b], "left")
            .select(a, b, F.coalesce("trips", F.lit(0)).cast("long").alias("trips")))


def chi_square(cells: DataFrame, a: str, b: str, count: str = "trips") -> DataFrame:
    """Chi-square independence test over contingency cells (empty cells included).

    A level without any counted row says nothing about independence and is left out.
    Yates' correction at 1 degree of freedom; statistic 0 and p-value 1 at 0.
    """
    rows = cells.groupBy(a).agg(F.sum(count).alias("__rt")).where("__rt > 0")
    colt = cells.groupBy(b).agg(F.sum(count).alias("__ct")).where("__ct > 0")
    dims = cells.join(rows, a, "left_semi").join(colt, b, "left_semi").agg(F.count_distinct(a).alias("ra"), F.count_distinct(b).alias("cb"),
                     F.sum(count).alias("n")).first()
    dof = (dims["ra"] - 1) * (dims["cb"] - 1) if dims["ra"] else 0
    expected = (cells.join(rows, a).join(colt, b)
                .withColumn("__e", F.col("__rt") * F.col("__ct") / F.lit(dims["n"] or 1))
                .withColumn("__dof", F.lit(dof).cast("long")))
    diff = F.abs(F.col(count) - F.col("__e"))
    diff = F.when(F.col("__dof") == 1, diff - F.least(F.lit(0.5), diff)).otherwise(diff)
    stat = expected.agg(F.sum(F.when(F.col("__e") > 0, diff * diff / F.col("__e")).otherwise(0.0))
                        .alias("statistic"))
    stat = stat.select(F.when(F.lit(dof) > 0, F.coalesce(F.col("statistic"), F.lit(0.0)))
                       .otherwise(F.lit(0.0)).alias("statistic"),
                       F.lit(dof).cast("long").alias("dof"))
    return stat.select("statistic", chi_square_upper_tail(F.col("statistic"), F.col("dof"))
                       .alias("p_value"), "dof")


def group_means(df: DataFrame, keys: list[str], value: str, name: str) -> DataFrame:
    """Mean of ``value`` per non-null value of each key, as ``(group_column, group_value, name)``."""
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(k).alias("group_column"), F.col(k).cast("string").alias("group_value"),
                 F.col(value).alias("__v")) for k in keys
    ])).alias("p")).select("p.*").where(F.col("group_value").isNotNull())
    return pairs.groupBy("group_column", "group_value").agg(F.avg("__v").alias(name))
