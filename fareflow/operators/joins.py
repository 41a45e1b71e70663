"""Lookup joins whose strategy is chosen from a checked size.

A dimension is broadcast only after adding up its bytes: within the bound
every task gets a copy and the fact side is never shuffled, so hot keys (one
pickup zone can hold a large share of all trips) cost nothing.  Above the
bound the join falls back to a salted shuffle join: fact rows get a
deterministic salt from a hash of their values, and each dimension row is
replicated once per salt, so a hot key is spread over ``salt_buckets`` tasks.
The salt is a pure function of the row, so a re-executed task after an
executor loss sends every row to the same place again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_BROADCAST_BYTES = 64 << 20
# Session setting that overrides the bound for broadcasting a dimension.
MAX_BROADCAST_BYTES_CONF = "fareflow.broadcast.maxBytes"
DEFAULT_SALT_BUCKETS = 64
_SALT = "__salt"


def broadcastable(dim: DataFrame) -> bool:
    """Whether the rows of ``dim``, written out as text, stay within the bound for broadcasts.

    The bound is the session setting ``fareflow.broadcast.maxBytes``, else 64 MiB.
    """
    bound = int(dim.sparkSession.conf.get(MAX_BROADCAST_BYTES_CONF, str(DEFAULT_MAX_BROADCAST_BYTES)))
    size = dim.agg(F.sum(F.octet_length(F.to_json(F.struct(*dim.columns))))).first()[0]
    return (size or 0) <= bound


def lookup_join(fact: DataFrame, dim: DataFrame, left_on, right_on=None, how: str = "left",
                null_safe: bool = False,
                salt_buckets: int = DEFAULT_SALT_BUCKETS,
                small: bool | None = None) -> DataFrame:
    """Join ``fact`` to dimension ``dim``; ``how`` is left, inner or left_anti.

    ``left_on``/``right_on`` are column names (``right_on`` defaults to
    ``left_on``).  The dimension's key columns are dropped from the result, so
    it holds the fact columns followed by the other dimension columns.  With
    ``null_safe`` a null key matches a null key.  ``small`` skips the size
    check when the caller already knows the answer.
    """
    lkeys = [left_on] if isinstance(left_on, str) else list(left_on)
    rkeys = lkeys if right_on is None else ([right_on] if isinstance(right_on, str) else list(right_on))
    renamed = {r: f"__dim_key{i}" for i, r in enumerate(rkeys)}
    d = dim.withColumnsRenamed(renamed)
    cond = None
    for lk, rk in zip(lkeys, rkeys):
        eq = (fact[lk].eqNullSafe(d[renamed[rk]]) if null_safe else fact[lk] == d[renamed[rk]])
        cond = eq if cond is None else cond & eq
    if small is None:
        small = broadcastable(dim)
    if small:
        joined = fact.join(F.broadcast(d), cond, how)
    else:
        salted_fact = fact.withColumn(_SALT, F.pmod(F.xxhash64(*[fact[c] for c in fact.columns]),
                                                    F.lit(salt_buckets)))
        salted_dim = d.withColumn(_SALT, F.explode(F.sequence(F.lit(0).cast("long"),
                                                              F.lit(salt_buckets - 1).cast("long"))))
        cond = cond & (salted_fact[_SALT] == salted_dim[_SALT])
        joined = salted_fact.join(salted_dim, cond, how).drop(salted_fact[_SALT])
        if how not in ("left_anti", "left_semi"):
            joined = joined.drop(salted_dim[_SALT])
    if how in ("left_anti", "left_semi"):
        return joined
    return joined.drop(*renamed.values())
