"""Cleaning, imputation and outlier operators.

Fitted operators come in two halves: the fit (``*_stats`` aggregate
expressions, or exact quantiles from a frequency table) and the apply half,
which takes the fitted values.  A pipeline fits all its steps together (see
:func:`fit_statistics` and the green cleaning's single fitting pass), so the
data is scanned once for every statistic instead of once per step, and the
values come back to the rows as literals (a handful of scalars, never rows).
Called without fitted values, each operator fits its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareflow.functions.time import parse_time
from fareflow.operators.profiling import fit_quantiles
from fareflow.operators.relational import columns_of_type


def fit_statistics(df: DataFrame, exprs: dict[str, Column]) -> dict:
    """Evaluate all ``exprs`` in a single aggregate and return them by name."""
    if not exprs:
        return {}
    row = df.agg(*[e.alias(name) for name, e in exprs.items()]).first()
    return row.asDict() if row is not None else {name: None for name in exprs}


# ---------------------------------------------------------------- row rules

def absolute_values(df: DataFrame, cols: list[str]) -> DataFrame:
    """Absolute value of each column; null stays null."""
    return df.withColumns({c: F.abs(F.col(c)) for c in cols})


def fill_zero(df: DataFrame, cols: list[str]) -> DataFrame:
    """Null becomes 0 in each column."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(0).cast(df.schema[c].dataType))
                           for c in cols})


def fill_by_type(df: DataFrame, int_value: int = 0, string_value: str = "Unknown",
                 all_numeric: bool = False) -> DataFrame:
    """Null becomes ``int_value`` in 32-bit int columns and ``string_value`` in text.

    With ``all_numeric`` every numeric column is filled, not only 32-bit ints.
    """
    numeric = columns_of_type(df, "numeric" if all_numeric else "int")
    text = columns_of_type(df, "string")
    fills = {c: F.coalesce(F.col(c), F.lit(int_value).cast(df.schema[c].dataType)) for c in numeric}
    fills.update({c: F.coalesce(F.col(c), F.lit(string_value)) for c in text})
    return df.withColumns(fills) if fills else df


def impute_with(df: DataFrame, col: str, value) -> DataFrame:
    """Null becomes ``value`` (a fitted statistic); nothing changes if ``value`` is None."""
    if value is None:
        return df
    return df.withColumn(col, F.coalesce(F.col(col), F.lit(value).cast(df.schema[col].dataType)))


def impute_median(df: DataFrame, col: str, median: float | None = None) -> DataFrame:
    """Null becomes the exact interpolated median of the non-null values (fitted if not given)."""
    if median is None:
        q = fit_quantiles(df, [col], [0.5])[col]
        median = q[0] if q else None
    return impute_with(df, col, median)


def impute_conditional(df: DataFrame, target: str, cond_col: str, main_value, other_value,
                       cond_value, nulls_only: bool = False) -> DataFrame:
    """Where ``cond_col == cond_value`` fill nulls of ``target`` with ``main_value``.

    Every other row (a null ``cond_col`` included) becomes ``other_value``; with
    ``nulls_only`` those rows only have their nulls replaced.
    """
    t = F.col(target)
    other = F.coalesce(t, F.lit(other_value)) if nulls_only else F.lit(other_value)
    return df.withColumn(target, F.when(F.col(cond_col) == F.lit(cond_value),
                                        F.coalesce(t, F.lit(main_value))).otherwise(other))


def override_when(df: DataFrame, target: str, condition: Column, value) -> DataFrame:
    """``target`` becomes ``value`` wherever ``condition`` holds (null condition: unchanged)."""
    return df.withColumn(target, F.when(condition, F.lit(value)).otherwise(F.col(target)))


def unify_unknowns(df: DataFrame, col: str, aliases=("Uknown",), value: str = "Unknown") -> DataFrame:
    """Null and each alias become ``value``."""
    c = F.col(col)
    return df.withColumn(col, F.when(c.isNull() | c.isin(list(aliases)), F.lit(value)).otherwise(c))


def replace_values(df: DataFrame, col: str, mapping: dict) -> DataFrame:
    """Replace exact values of ``col`` by ``mapping``; other values and nulls stay."""
    c = F.col(col)
    expr = None
    for old, new in mapping.items():
        expr = (F.when(c == F.lit(old), F.lit(new)) if expr is None
                else expr.when(c == F.lit(old), F.lit(new)))
    if expr is None:
        return df
    return df.withColumn(col, expr.otherwise(c).cast(df.schema[col].dataType))


def cast_integer(df: DataFrame, col: str) -> DataFrame:
    """Truncate toward zero into a long column; nulls stay null."""
    return df.withColumn(col, F.col(col).cast("long"))


def parse_timestamps(df: DataFrame, cols: list[str], fmt: str | None = None) -> DataFrame:
    """Text columns to zone-less timestamps; text that does not parse becomes null."""
    if fmt is None:
        return df.withColumns({c: F.col(c).try_cast("timestamp_ntz") for c in cols})
    return df.withColumns({c: parse_time(c, fmt) for c in cols})


# ---------------------------------------------------------------- outliers

def positive_moment_stats(cols: list[str]) -> dict[str, Column]:
    """Mean and sample deviation of the strictly positive values of each column."""
    out = {}
    for c in cols:
        pos = F.when(F.col(c) > 0, F.col(c))
        out[f"{c}__pos_mean"] = F.avg(pos)
        out[f"{c}__pos_std"] = F.stddev_samp(pos)
    return out


def replace_sigma_outliers(df: DataFrame, cols: list[str], stats: dict | None = None,
                           k: float = 3.0) -> DataFrame:
    """Values strictly outside mean +- k sample deviations (of the positive values) become the mean.

    The bounds come from positive values but apply to every value, so a zero
    is replaced when the lower bound is above 0.  A column with a null
    deviation (under two positive values) is left unchanged.
    """
    stats = stats if stats is not None else fit_statistics(df, positive_moment_stats(cols))
    updates = {}
    for c in cols:
        mu, sigma = stats[f"{c}__pos_mean"], stats[f"{c}__pos_std"]
        if mu is None or sigma is None:
            continue
        lo, hi = mu - k * sigma, mu + k * sigma
        x = F.col(c)
        updates[c] = F.when((x < F.lit(lo)) | (x > F.lit(hi)), F.lit(mu)).otherwise(x)
    return df.withColumns(updates) if updates else df


def winsorize(df: DataFrame, col: str, floor: float = 0.05, cap: float = 0.95,
              bounds: list[float] | None = None) -> DataFrame:
    """Clamp ``col`` to its exact ``floor`` and ``cap`` quantiles, both taken first; null stays."""
    if bounds is None:
        bounds = fit_quantiles(df, [col], [floor, cap])[col]
    if bounds is None:
        return df
    lo, hi = bounds
    x = F.col(col)
    return df.withColumn(col, F.when(x < F.lit(lo), F.lit(lo)).when(x > F.lit(hi), F.lit(hi))
                         .otherwise(x))


def clip_values(df: DataFrame, col: str, upper: float) -> DataFrame:
    """Cap ``col`` at a constant; null stays null."""
    x = F.col(col)
    return df.withColumn(col, F.when(x > F.lit(upper), F.lit(upper).cast(df.schema[col].dataType))
                         .otherwise(x))


# ---------------------------------------------------------------- scaling

def standardize_stats(cols: list[str]) -> dict[str, Column]:
    out = {}
    for c in cols:
        out[f"{c}__mean"] = F.avg(F.col(c))
        out[f"{c}__std_pop"] = F.stddev_pop(F.col(c))
    return out


def standardize(df: DataFrame, cols: list[str], stats: dict | None = None) -> DataFrame:
    """(x - mean) / population deviation per column, as doubles; a constant column gives 0."""
    stats = stats if stats is not None else fit_statistics(df, standardize_stats(cols))
    updates = {}
    for c in cols:
        mean, sd = stats[f"{c}__mean"], stats[f"{c}__std_pop"]
        x = F.col(c).cast("double")
        if mean is None:
            updates[c] = x
        elif not sd:
            updates[c] = F.when(x.isNotNull(), F.lit(0.0))
        else:
            updates[c] = (x - F.lit(mean)) / F.lit(sd)
    return df.withColumns(updates)
