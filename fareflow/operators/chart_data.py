"""The tables behind charts: Spark computes the numbers and draws nothing.

Histograms, box plots and density curves need one or two fitted scalars
(minimum, maximum, quartiles, deviation), computed in a single aggregate and
applied as literals; the binning or summing is then one more aggregate.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareflow.functions.stats import approx_quantiles
from fareflow.operators.cleaning import fit_statistics
from fareflow.operators.profiling import fit_quantiles


def histogram(df: DataFrame, cols: list[str], bins: int = 10) -> DataFrame:
    """Equal-width bins from min to max per column (max in the last bin; zero width: bin 0).

    ``(column_name, bin, lower, upper, trips)``, empty bins absent.
    """
    stats = fit_statistics(df, {f"{c}__{k}": fn(F.col(c)) for c in cols
                                for k, fn in (("lo", F.min), ("hi", F.max))})
    entries = []
    for c in cols:
        lo, hi = stats[f"{c}__lo"], stats[f"{c}__hi"]
        if lo is None:
            continue
        lo, hi = float(lo), float(hi)
        width = (hi - lo) / bins
        x = F.col(c).cast("double")
        if width == 0:
            b = F.lit(0)
        else:
            b = F.least(F.floor((x - F.lit(lo)) / F.lit(width)), F.lit(bins - 1)).cast("int")
        entries.append(F.struct(F.lit(c).alias("column_name"),
                                F.when(x.isNotNull(), b).cast("int").alias("bin"),
                                F.lit(lo).alias("__lo"), F.lit(width).alias("__w")))
    if not entries:
        return df.sparkSession.createDataFrame(
            [], "column_name string, bin int, lower double, upper double, trips long")
    binned = (df.select(F.explode(F.array(*entries)).alias("e")).select("e.*")
              .where(F.col("bin").isNotNull()))
    counts = binned.groupBy("column_name", "bin").agg(F.count(F.lit(1)).alias("trips"),
                                                      F.first("__lo").alias("__lo"),
                                                      F.first("__w").alias("__w"))
    lower = F.col("__lo") + F.col("bin") * F.col("__w")
    return counts.select("column_name", "bin", lower.alias("lower"),
                         (lower + F.col("__w")).alias("upper"), "trips")


#: Bandwidths beyond which a Gaussian kernel is 0 in double precision.
KERNEL_REACH = 39


def density_curve(df: DataFrame, col: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density on ``points`` evenly spaced x values, Scott-style bandwidth.

    h = s * n^(-1/5) with s the sample deviation; x runs from min - 3h to
    max + 3h.  Values are first reduced to ``(value, weight)`` pairs (a
    partial aggregate), and the kernel is evaluated once per distinct value and
    grid point within ``KERNEL_REACH`` bandwidths.  No rows when n < 2 or s = 0.
    """
    x = F.col(col)
    st = fit_statistics(df, {"n": F.count(x), "s": F.stddev_samp(x), "lo": F.min(x), "hi": F.max(x)})
    n, s = st["n"], st["s"]
    if not n or n < 2 or not s:
        return df.sparkSession.createDataFrame([], "point int, x double, density double")
    h = s * n ** (-0.2)
    start, stop = st["lo"] - 3 * h, st["hi"] + 3 * h
    weights = df.where(x.isNotNull()).groupBy(x.cast("double").alias("__v")) \
        .agg(F.count(F.lit(1)).alias("__w"))
    norm = 1.0 / (n * h * math.sqrt(2 * math.pi))
    step = (stop - start) / (points - 1)
    # The nearest grid points on either side, so that each value has at least one.
    first, last = (F.least(F.lit(points - 1), F.greatest(F.lit(0), edge)).cast("int") for edge in (
        F.floor((F.col("__v") - F.lit(KERNEL_REACH * h + start)) / F.lit(step)),
        F.ceil((F.col("__v") + F.lit(KERNEL_REACH * h - start)) / F.lit(step))))
    near = weights.withColumns({"__first": first, "__last": last})
    spread = near.select("__w", "__v", F.explode(F.sequence("__first", "__last")).alias("point"))
    gx = F.lit(start) + F.col("point") * F.lit(step)
    contrib = F.col("__w") * F.exp(-F.pow((gx - F.col("__v")) / F.lit(h), 2) / 2)
    sums = spread.groupBy("point").agg(F.sum(contrib).alias("__s"))
    grid = df.sparkSession.range(points).select(F.col("id").cast("int").alias("point"))
    return grid.join(F.broadcast(sums), "point", "left").select(
        "point", (F.lit(start) + F.col("point") * F.lit(step)).alias("x"),
        (F.coalesce("__s", F.lit(0.0)) * F.lit(norm)).alias("density"))


def box_summary(df: DataFrame, cols: list[str], approx: bool = False,
                accuracy: int = 10_000) -> DataFrame:
    """Quartiles, whiskers (furthest values within 1.5 IQR of the box) and outlier counts."""
    probs = [0.25, 0.5, 0.75]
    if approx:
        q = fit_statistics(df, {c: approx_quantiles(c, probs, accuracy) for c in cols})
    else:
        q = fit_quantiles(df, cols, probs)
    aggs, rows = [], []
    for i, c in enumerate(cols):
        if q[c] is None:
            continue
        q1, med, q3 = (float(v) for v in q[c])
        iqr = q3 - q1
        lo_fence, hi_fence = q1 - 1.5 * iqr, q3 + 1.5 * iqr
        x = F.col(c)
        lw = F.min(F.when(x >= F.lit(lo_fence), x))
        uw = F.max(F.when(x <= F.lit(hi_fence), x))
        aggs += [lw.alias(f"lw{i}"), uw.alias(f"uw{i}")]
        rows.append((i, c, q1, med, q3, lo_fence, hi_fence))
    if not rows:
        return df.sparkSession.createDataFrame(
            [], "column_name string, q1 double, median double, q3 double, lower_whisker double, "
                "upper_whisker double, outliers long")
    # Values outside the fences are exactly those outside the whiskers.
    for i, c, *_rest, lo_fence, hi_fence in rows:
        x = F.col(c)
        aggs.append(F.count_if((x < F.lit(lo_fence)) | (x > F.lit(hi_fence))).alias(f"o{i}"))
    agg_row = df.agg(*aggs)
    entries = [F.struct(F.lit(c).alias("column_name"), F.lit(q1).alias("q1"),
                        F.lit(med).alias("median"), F.lit(q3).alias("q3"),
                        F.col(f"lw{i}").cast("double").alias("lower_whisker"),
                        F.col(f"uw{i}").cast("double").alias("upper_whisker"),
                        F.col(f"o{i}").cast("long").alias("outliers"))
               for i, c, q1, med, q3, _lo, _hi in rows]
    return agg_row.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def scatter_points(df: DataFrame, plots: dict[str, tuple[str, str]]) -> DataFrame:
    """Distinct ``(x, y)`` pairs per plot with their multiplicity, over rows where both exist."""
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("plot"), F.col(xc).cast("double").alias("x"),
                 F.col(yc).cast("double").alias("y"))
        for name, (xc, yc) in plots.items()
    ])).alias("p")).select("p.*").where(F.col("x").isNotNull() & F.col("y").isNotNull())
    return pairs.groupBy("plot", "x", "y").agg(F.count(F.lit(1)).alias("trips"))


def counts_by_hour(df: DataFrame, ts: str, name: str = "pickup_hour") -> DataFrame:
    """Rows per hour of day of ``ts`` (hours without rows absent)."""
    return (df.where(F.col(ts).isNotNull()).groupBy(F.hour(ts).cast("int").alias(name))
            .agg(F.count(F.lit(1)).alias("trips")))


def counts_by(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("trips"))


def mean_by(df: DataFrame, key: str, value: str, name: str) -> DataFrame:
    return df.groupBy(key).agg(F.avg(value).alias(name))
