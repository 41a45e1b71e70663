"""Connected components and joins that stand hot keys, for tables of links between documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareflow.session import checkpoint_dir


def split_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on the long columns ``keys`` so that Spark can split a hot key among tasks.

    After a ``groupBy`` on the keys Spark keeps its partitioning for the join, and
    then cannot divide a large partition.  Computed copies of the keys make it
    shuffle both sides anew, which adaptive execution can split.
    """
    copies = {f"{k}_copy": F.bitwise_not(k) for k in keys}
    return left.withColumns(copies).join(right.withColumns(copies).drop(*keys), list(copies), how).drop(*copies)


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is linked with, directly or not.

    ``links`` has two long columns ``a`` and ``b``.  Each pass hangs every node's
    neighbours on its smallest neighbour, first the larger ones, then the smaller;
    the trees grow flat in a number of passes about the logarithm of their size.
    Every pass is checkpointed to the shared folder, so a lost executor costs one
    pass.  Nodes without a link to another node are not returned.
    """
    checkpoint_dir(links.sparkSession)
    pairs = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("near")).where("node > near")
    pairs, before = pairs.distinct().checkpoint(), None
    while True:
        pairs = _hang_smaller(_hang_larger(pairs)).distinct().checkpoint()
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("node", "near").cast("decimal(38,0)"))).first()
        if now == before:
            return pairs.withColumnRenamed("near", "component")
        before = now


def _hang_larger(pairs: DataFrame) -> DataFrame:
    both = pairs.union(pairs.select("near", "node")).toDF("node", "near")
    least = both.groupBy("node").agg(F.min("near").alias("least"))
    return (split_join(both, least, ["node"]).where("near > node")
            .select(F.col("near").alias("node"), F.least("least", "node").alias("near")))


def _hang_smaller(pairs: DataFrame) -> DataFrame:
    least = pairs.groupBy("node").agg(F.min("near").alias("least"))
    moved = split_join(pairs, least, ["node"]).select(F.col("near").alias("node"), F.col("least").alias("near"))
    return moved.where("node > near").union(least)
