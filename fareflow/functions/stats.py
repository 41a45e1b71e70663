"""Aggregate expressions for statistics that Spark's built-ins compute differently.

* skewness: Spark's ``skewness`` is the population form; the profile reports
  the bias-corrected sample form G1 = g1 * sqrt(n(n-1)) / (n-2).
* correlation: ``corr`` raises on a constant column under ANSI mode; the
  ``regr_*`` form returns null instead.
* chi-square upper tail through the regularized incomplete gamma function of
  Commons Math, which ships with Spark.

Each helper returns a Column usable inside one ``agg`` so that several
statistics share a single pass over the data.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def corrected_skewness(col) -> Column:
    """Adjusted Fisher-Pearson skewness; null when n < 3, 0 when all values are equal."""
    x = _c(col)
    n = F.count(x).cast("double")
    g1 = F.skewness(x)
    return (
        F.when(n < 3, F.lit(None).cast("double"))
        .when(F.stddev_pop(x) == 0, F.lit(0.0))
        .otherwise(g1 * F.sqrt(n * (n - 1)) / (n - 2))
    )


def pearson(a, b) -> Column:
    """Pearson r over rows where both are non-null; null if under two rows or either is constant."""
    x, y = _c(a), _c(b)
    sxx = F.regr_sxx(y, x)
    syy = F.regr_syy(y, x)
    sxy = F.regr_sxy(y, x)
    return F.when((F.regr_count(y, x) >= 2) & (sxx > 0) & (syy > 0),
                  sxy / F.sqrt(sxx * syy))


def chi_square_upper_tail(stat: Column, dof: Column) -> Column:
    """P(X >= stat) for X chi-square with ``dof`` degrees; 1 at 0 degrees."""
    q = F.call_function(
        "reflect",
        F.lit("org.apache.commons.math3.special.Gamma"),
        F.lit("regularizedGammaQ"),
        (dof / 2).cast("double"),
        (stat / 2).cast("double"),
    ).cast("double")
    return F.when(dof <= 0, F.lit(1.0)).otherwise(q)


def approx_quantiles(col, probs: list[float], accuracy: int = 10_000) -> Column:
    """Quantile sketch with rank error about 1/accuracy of the row count."""
    return F.percentile_approx(_c(col), [float(p) for p in probs], accuracy)
