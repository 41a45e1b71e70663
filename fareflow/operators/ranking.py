"""Running totals, ranks and exact quantiles in a sort order, with no task that holds every row.

A window ordered over a whole table runs in a single task.  Here the rows are
range-partitioned by the sort order instead, so each task holds a contiguous
slice; it adds up its own rows, and the total of all earlier slices comes from a
small table with one row per slice.  Adaptive execution merges small slices, so a
table of a few rows is one slice.  A checkpoint fixes the slices before they are
used twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareflow.session import checkpoint_dir


def running_total(df: DataFrame, order: list[Column], name: str, amount: str | None = None,
                  within: list[str] | None = None) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over all rows up to this one in ``order``.

    Without ``amount`` every row counts 1, which numbers the rows.  The total
    restarts for each combination of the ``within`` columns.  ``df`` should hold
    distinct values or aggregates: rows that tie in ``order`` share a slice.
    """
    within = list(within or [])
    checkpoint_dir(df.sparkSession)
    sliced = (df.withColumn("__amount", F.col(amount) if amount else F.lit(1))
              .repartitionByRange(*[F.col(c).asc_nulls_first() for c in within], *order)
              .withColumn("__slice", F.spark_partition_id())
              .checkpoint())
    here = Window.partitionBy("__slice", *within).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*within).orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    # One row per slice and group: as many rows as tasks and groups together, so it is broadcast.
    offsets = sliced.groupBy("__slice", *within).agg(F.sum("__amount").alias("__sum")).select(
        F.col("__slice").alias("__o_slice"), *[F.col(c).alias(f"__o_{c}") for c in within],
        F.coalesce(F.sum("__sum").over(earlier), F.lit(0)).alias("__before"))
    same = F.col("__slice") == F.col("__o_slice")
    for c in within:
        same = same & F.col(c).eqNullSafe(F.col(f"__o_{c}"))
    total = F.col("__before") + F.sum("__amount").over(here)
    return (sliced.join(F.broadcast(offsets), same).withColumn(name, total)
            .select(*df.columns, name))


def rank_descending(df: DataFrame, by: str, name: str) -> DataFrame:
    """Add ``name``: 1 + the number of rows with a greater ``by``; rows that tie share a rank, nulls come last.

    Rows are counted per distinct value first, so any number of ties costs one row.
    """
    checkpoint_dir(df.sparkSession)
    df = df.checkpoint()
    ties = df.groupBy(F.col(by).alias("__value")).agg(F.count(F.lit(1)).alias("__ties"))
    ranks = running_total(ties, [F.col("__value").desc_nulls_last()], "__upto", "__ties").select(
        "__value", (F.col("__upto") - F.col("__ties") + 1).cast("int").alias(name))
    return df.join(ranks, F.col(by).eqNullSafe(F.col("__value"))).drop("__value")


def frequency_quantiles(counts: DataFrame, key: str, value: str, n: str, probs: list[float],
                        few: bool = False) -> DataFrame:
    """``(key, q)``: exact quantiles of each key's values, interpolated at p * (rows - 1), in ``probs`` order.

    ``counts`` has one row per key and distinct non-null value, which occurred ``n`` times.
    With ``few``, the caller knows that a task can hold the values of a key.
    """
    if few:
        order = Window.partitionBy(key).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
        upto = counts.withColumn("__upto", F.sum(n).over(order))
    else:
        upto = running_total(counts, [F.col(value)], "__upto", n, within=[key])
    rows = upto.groupBy(F.col(key).alias("__key")).agg(F.max("__upto").alias("__rows"))
    placed = upto.join(F.broadcast(rows), F.col(key).eqNullSafe(F.col("__key")))

    def position(p: float) -> Column:
        return (F.col("__rows") - 1) * F.lit(float(p))

    # The value at a 0-based position is the least one whose running total exceeds it.
    found = [F.min(F.when(F.col("__upto") > near(position(p)), F.col(value))).alias(f"__{side}{i}")
             for i, p in enumerate(probs) for side, near in (("low", F.floor), ("high", F.ceil))]
    quantiles = []
    for i, p in enumerate(probs):
        low, high, at = F.col(f"__low{i}"), F.col(f"__high{i}"), position(p)
        quantiles.append(F.when(low == high, low).otherwise((F.ceil(at) - at) * low + (at - F.floor(at)) * high))
    return placed.groupBy(key, "__rows").agg(*found).select(key, F.array(*quantiles).alias("q"))


def around_quantiles(df: DataFrame, cols: list[str], probs: list[float], accuracy: int) -> DataFrame:
    """``df`` with only those values of ``cols`` left apart that can stand at a quantile of ``probs``.

    A quantile sketch brackets each position; its rank error is at most rows / ``accuracy``,
    and the brackets are twice as wide on either side, so ``df`` should have many times
    ``accuracy`` rows.  Values between two brackets become the upper end of the lower one,
    which changes no running total before a position, so the exact quantiles stay the same
    while all other values share a few groups.
    """
    margin = 2 / accuracy
    edges = [p + side for p in sorted(probs) for side in (-margin, margin)]
    asked = [min(max(e, 0.0), 1.0) for e in edges]
    sketched = df.agg(*[F.percentile_approx(F.col(c).cast("double"), asked, accuracy).alias(f"b{i}")
                        for i, c in enumerate(cols)]).first()
    narrowed = {}
    for c, found in zip(cols, sketched, strict=True):
        if found is None:
            continue
        brackets: list[list] = []
        for k in range(0, len(edges), 2):
            low = found[k] if edges[k] > 0 else None
            high = found[k + 1] if edges[k + 1] < 1 else None
            if brackets and (low is None or brackets[-1][1] is None or low <= brackets[-1][1]):
                brackets[-1][1] = high
            else:
                brackets.append([low, high])
        x, value, below = F.col(c).cast("double"), None, brackets[0][0]
        for low, high in brackets:
            if low is not None:
                gap = x < F.lit(low)
                value = F.when(gap, F.lit(below)) if value is None else value.when(gap, F.lit(below))
            inside = F.lit(True) if high is None else x <= F.lit(high)
            value = F.when(inside, x) if value is None else value.when(inside, x)
            below = high
        narrowed[c] = F.when(x.isNotNull(), value.otherwise(F.lit(below)))
    return df.select(*[narrowed.get(c, F.col(c).cast("double")).alias(c) for c in cols])
