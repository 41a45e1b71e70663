"""Projections, row filters, de-duplication and top-k.

De-duplication by key with a chosen survivor uses an aggregate (``min`` of a
struct ordered by the tie-break columns) rather than a window: the aggregate
combines rows map-side before the shuffle, so a key holding a large share of
all rows never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareflow.session import checkpoint_dir


def normalize_columns(df: DataFrame, renames: dict[str, str] | None = None) -> DataFrame:
    """Lower-case every name and turn spaces into ``_``, then apply ``renames``.

    Raises if two columns end up with the same name.
    """
    names = [c.lower().replace(" ", "_") for c in df.columns]
    names = [(renames or {}).get(n, n) for n in names]
    if len(set(names)) != len(names):
        dupes = sorted({n for n in names if names.count(n) > 1})
        raise ValueError(f"column names collide after normalisation: {dupes}")
    return df.toDF(*names)


def project_columns(df: DataFrame, keep: list[str] | None = None,
                    drop: list[str] | None = None) -> DataFrame:
    if keep is not None:
        df = df.select(*keep)
    if drop:
        df = df.drop(*drop)
    return df


_KINDS = {
    "int": lambda t: isinstance(t, T.IntegerType),
    "non_int": lambda t: not isinstance(t, T.IntegerType),
    "string": lambda t: isinstance(t, T.StringType),
    "double": lambda t: isinstance(t, (T.DoubleType, T.FloatType)),
    "numeric": lambda t: isinstance(t, T.NumericType),
}


def columns_of_type(df: DataFrame, kind: str) -> list[str]:
    """Names of the columns of one kind: int (32-bit only), non_int, string, double or numeric."""
    test = _KINDS[kind]
    return [f.name for f in df.schema.fields if test(f.dataType)]


def select_by_type(df: DataFrame, kind: str) -> DataFrame:
    return df.select(*columns_of_type(df, kind))


def not_equal(col: str, value) -> Column:
    """``col != value`` that is true on null, as in pandas."""
    return ~F.col(col).eqNullSafe(F.lit(value))


def filter_rows(df: DataFrame, condition: Column) -> DataFrame:
    return df.filter(condition)


def parts_sum(parts: list[str]) -> Column:
    """Sum of ``parts`` added left to right; null if any is null."""
    total = F.col(parts[0])
    for p in parts[1:]:
        total = total + F.col(p)
    return total


def consistent_totals(df: DataFrame, total: str, parts: list[str], tol: float = 0.0,
                      negative_only: bool = False) -> DataFrame:
    """Rows whose ``total`` equals the sum of ``parts`` within ``tol`` (exact by default).

    A row with any null part is not returned. ``negative_only`` also requires total < 0.
    """
    cond = F.abs(F.col(total) - parts_sum(parts)) <= F.lit(float(tol))
    if negative_only:
        cond = cond & (F.col(total) < 0)
    return df.filter(cond)


#: Hashes that a task may hold to tell repeated rows apart: some 100 MB.
MOST_REPEATED_HASHES = 2_000_000


def repeated_hashes(df: DataFrame, keys: list[str], row_hash: Column | None = None) -> tuple[Column, DataFrame | None]:
    """A hash of ``keys``, and the hashes that several rows of ``df`` share, in a column ``__hash``.

    Only hashes are shuffled.  Equal rows have equal hashes, so a row whose hash is
    not among them has no copy; the others may or may not have one.  None stands for
    more than ``MOST_REPEATED_HASHES``: then most of what this saves is lost.
    """
    row_hash = F.xxhash64(*keys) if row_hash is None else row_hash
    checkpoint_dir(df.sparkSession)
    shared = (df.select(row_hash.alias("__hash")).groupBy("__hash").agg(F.count(F.lit(1)).alias("__n"))
              .where(F.col("__n") > 1).checkpoint())
    return row_hash, shared if shared.count() <= MOST_REPEATED_HASHES else None


def dedup_rows(df: DataFrame, row_hash: Column | None = None) -> DataFrame:
    """One copy of each identical row; nulls compare equal.

    Only rows that share their hash with another are shuffled whole, unless very
    many do.  ``df`` is read three times, so it should be a scan or stored.
    """
    row_hash, shared = repeated_hashes(df, df.columns, row_hash)
    if shared is None:
        return df.distinct()
    hashed, shared = df.withColumn("__hash", row_hash), F.broadcast(shared.select("__hash"))
    alone = hashed.join(shared, "__hash", "left_anti").select(*df.columns)
    return alone.unionAll(hashed.join(shared, "__hash", "left_semi").select(*df.columns).distinct())


def dedup_by_key(df: DataFrame, keys: list[str], order: list[str] | None = None) -> DataFrame:
    """One row per distinct ``keys``; nulls compare equal.

    The survivor is the row with the least ``order`` values (nulls first), then
    the least values of the remaining columns in schema order, so the result is
    deterministic.  Runs as a partial-then-final aggregate.
    """
    order = list(order or [])
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c).alias(f"_{i}") for i, c in enumerate(order + rest)])
    picked = df.groupBy(*keys).agg(F.min(packed).alias("__row"))
    out = picked.select(*keys, *[F.col(f"__row._{i}").alias(c) for i, c in enumerate(order + rest)])
    return out.select(*df.columns)


def top_k(df: DataFrame, k: int, order: list[Column]) -> DataFrame:
    """The first ``k`` rows by ``order`` (Spark plans this as a bounded per-task top-k)."""
    return df.orderBy(*order).limit(k)


def head_tail(df: DataFrame, n: int, keys: list[str], label: str = "position") -> DataFrame:
    """The first and last ``n`` rows by ``keys``, tagged ``head`` and ``tail``."""
    head = df.orderBy(*[F.col(k).asc_nulls_last() for k in keys]).limit(n)
    tail = df.orderBy(*[F.col(k).desc_nulls_last() for k in keys]).limit(n)
    return (head.select(F.lit("head").alias(label), *df.columns)
            .unionByName(tail.select(F.lit("tail").alias(label), *df.columns)))
