"""Equi-joins that stay balanced when a few keys are hot.

In the wallet tables one account (the administrator) carries a large share
of the transactions, insert lines and login attempts.  A shuffle join sends
all rows of a key to one task, so :func:`hot_key_join` deals the left rows of
hot keys into shares and gives each share its own copy of the matching right
rows.  Rows with a NULL key match nothing and skip the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakescope.staging import stage

# A key is hot when it has more left rows than one task should take.
HOT_ROWS = 1_000_000
# Tasks that share one hot key.
SHARES = 32
# Up to this number of hot keys only their rows are dealt out; beyond it all rows are.
MAX_HOT_KEYS = 100_000


def hot_keys(left: DataFrame, on: str, hot_rows: int = HOT_ROWS) -> DataFrame:
    """Keys of ``left`` with more than ``hot_rows`` rows (NULL is never hot).

    The count is a partial aggregate, so finding them shuffles one row per
    key and task, not the rows themselves.
    """
    counts = left.where(F.col(on).isNotNull()).groupBy(on).agg(F.count(F.lit(1)).alias("_n"))
    return counts.where(F.col("_n") > hot_rows).select(on)


def hot_key_join(
    left: DataFrame, right: DataFrame, on: str, how: str = "inner",
    hot_rows: int = HOT_ROWS,
) -> DataFrame:
    """``left.join(right, on, how)`` with hot keys of ``left`` kept local.

    ``how`` is one of inner, left, left_semi or left_anti: joins that can be
    evaluated key by key, so splitting the keys gives the same rows.
    """
    if how not in ("inner", "left", "left_outer", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type {how!r}")
    keyed = left.where(F.col(on).isNotNull())
    hot = stage(hot_keys(left, on, hot_rows), "hot-keys")
    n_hot = hot.count()
    if n_hot == 0:
        joined = keyed.join(right, on, how)
    else:
        every = F.sequence(F.lit(0), F.lit(SHARES - 1))
        share = F.pmod(F.xxhash64(*left.columns), F.lit(SHARES)).cast("int")
        if n_hot <= MAX_HOT_KEYS:
            marked = F.broadcast(hot.withColumn("_hot", F.lit(True)))
            keyed, right = keyed.join(marked, on, "left"), right.join(marked, on, "left")
            share, every = F.when(F.col("_hot"), share).otherwise(0), F.when(F.col("_hot"), every).otherwise(F.array(F.lit(0)))
        dealt = keyed.withColumn("_share", share).drop("_hot")
        copies = right.withColumn("_share", F.explode(every)).drop("_hot")
        joined = dealt.join(copies, [on, "_share"], how).drop("_share")
    if how in ("inner", "left_semi"):
        return joined
    return joined.unionByName(left.where(F.col(on).isNull()), allowMissingColumns=True)


# A key set up to this many rows is broadcast for a semi- or anti-join.
MAX_BROADCAST_KEYS = 2_000_000


def filter_by_keys(left: DataFrame, keys: DataFrame, on: str, how: str = "left_semi") -> DataFrame:
    """Keep (``left_semi``) or drop (``left_anti``) rows of ``left`` by ``keys``.

    ``keys`` is written once and counted: a set within
    :data:`MAX_BROADCAST_KEYS` is broadcast, so ``left`` is not shuffled at
    all; a larger one goes through :func:`hot_key_join`.
    """
    if how not in ("left_semi", "left_anti"):
        raise ValueError(f"unsupported filter join {how!r}")
    fixed = stage(keys.select(on).distinct(), "key-set")
    if fixed.count() <= MAX_BROADCAST_KEYS:
        return left.join(F.broadcast(fixed), on, how)
    return hot_key_join(left, fixed, on, how)
