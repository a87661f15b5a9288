"""Per-user trailing averages that stay balanced under a hot user.

Nearly all users have few enough transactions for one task, so a window over each
user's rows does, with a single shuffle.  Users with more than
:data:`HEAVY_ROWS` rows are spread out instead:

1. Range-partition their rows on the full order ``(user_id, transaction_date,
   id)``.  The boundaries may fall inside a user, so a hot user is spread
   over many ordered buckets of similar size.
2. Inside each ``(bucket, user)`` group compute the trailing sum and count of
   the previous ``lookback`` rows, the row's position and the group size.
3. Buckets are contiguous in the order, so only the first user of a bucket
   can have rows in earlier buckets.  Its first ``lookback`` rows, with the
   last ``lookback`` rows of every bucket's last user, are at most
   ``2 * lookback`` rows per bucket; a second window over just those rows,
   per user, gives the first rows their true predecessors.

Step 2's result is written once to the shared checkpoint folder, because the
bucket index is only stable within one execution and both step 3 and the
final union read it.

Copies of a transaction sort next to each other within their user and are dropped
in the same pass, so no separate shuffle on ``id`` is needed.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stakescope.operators import dedup
from stakescope.staging import stage

# Users with more rows are spread over several tasks.  There is at most one for every so many rows of the
# ledger, which bounds the list of them that goes to every task.
HEAVY_ROWS = 4_000_000


def _order() -> list[Column]:
    return [
        F.col("user_id").asc_nulls_first(),
        F.col("transaction_date").asc_nulls_first(),
        F.col("id").asc(),
    ]


def _within_user() -> list[Column]:
    return [F.col("transaction_date").asc_nulls_first(), F.col("id").asc()]


def heavy_users(tx: DataFrame) -> tuple[list[int | None], int]:
    """Users (NULL may be one) with more than :data:`HEAVY_ROWS` rows, and the number of all rows, by a partial aggregate."""
    counts = tx.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    heavy = F.collect_list(F.when(F.col("n") > HEAVY_ROWS, F.struct("user_id")))
    users, total = counts.agg(heavy, F.coalesce(F.sum("n"), F.lit(0))).first()
    return [u["user_id"] for u in users], total


def split_heavy(tx: DataFrame) -> tuple[DataFrame, DataFrame | None, int]:
    """The rows of users that fit one task, those of :func:`heavy_users` if there are any, and the number of all rows."""
    heavy, total = heavy_users(tx)
    if not heavy:
        return tx, None, total
    named = F.broadcast(tx.sparkSession.createDataFrame([(u,) for u in heavy], "_heavy bigint"))
    is_heavy = F.col("user_id").eqNullSafe(F.col("_heavy"))
    return tx.join(named, is_heavy, "left_anti"), tx.join(named, is_heavy, "left_semi"), total


def trailing_sums(
    tx: DataFrame, lookback: int = 3, unique: bool = False, carry: tuple[str, ...] = ()
) -> DataFrame:
    """Every distinct transaction with ``_s`` and ``_c``.

    ``_s`` is the exact decimal sum and ``_c`` the count of the non-null
    amounts among the ``lookback`` rows just before the row, in the order of
    its user (``transaction_date`` with NULL first, then ``id``; NULL
    ``user_id`` rows form one group).  ``carry`` names extra columns to keep.
    """
    if lookback < 1:
        raise ValueError("lookback must be at least 1")
    ordinary, heavy, total = split_heavy(tx.select("id", "user_id", "amount", "transaction_date", *carry))
    if total > dedup.TASK_ROWS:
        # Many short sorts are faster than a few long ones, and a task's memory does not grow with the ledger.
        least = int(tx.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        ordinary = ordinary.repartition(max(least, total // dedup.TASK_ROWS + 1), "user_id")
    sums = _whole_users(ordinary, lookback, unique)
    return sums if heavy is None else sums.unionByName(_spread_users(heavy, lookback, unique))


def without_copies(rows: DataFrame, group: WindowSpec) -> DataFrame:
    """``rows`` without those that repeat the row before them in ``group``."""
    copy = F.coalesce(F.lag("id").over(group) == F.col("id"), F.lit(False))
    return rows.withColumn("_copy", copy).where(~F.col("_copy")).drop("_copy")


def _whole_users(rows: DataFrame, lookback: int, unique: bool) -> DataFrame:
    """The sums of users that each fit one task."""
    group = Window.partitionBy("user_id").orderBy(*_within_user())
    rows = rows if unique else without_copies(rows, group)
    frame = group.rowsBetween(-lookback, -1)
    return rows.select("*", F.sum("amount").over(frame).alias("_s"), F.count("amount").over(frame).alias("_c"))


def _spread_users(rows: DataFrame, lookback: int, unique: bool) -> DataFrame:
    """The sums of users whose rows are spread over range buckets."""
    keep = rows.columns
    ranged = rows.repartitionByRange(*_order()).withColumn("_b", F.spark_partition_id())
    group = Window.partitionBy("_b", "user_id").orderBy(*_within_user())
    ranged = ranged if unique else without_copies(ranged, group)
    frame = group.rowsBetween(-lookback, -1)
    whole = Window.partitionBy("_b", "user_id")
    within = ranged.select(
        *keep,
        "_b",
        F.sum("amount").over(frame).alias("_s"),
        F.count("amount").over(frame).alias("_c"),
        F.row_number().over(group).alias("_rn"),
        F.count(F.lit(1)).over(whole).alias("_n"),
    )
    fixed = stage(within, "trailing")

    # Range buckets are contiguous in the full order, so only the first user
    # of a bucket can have rows in earlier buckets, and only the last user of
    # a bucket can continue into later ones.  One row per bucket names them.
    bounds = fixed.groupBy("_b").agg(
        F.max(F.col("user_id").isNull().cast("int")).alias("_has_null"),
        F.min("user_id").alias("_lo"),
        F.max("user_id").alias("_hi"),
    ).select(
        "_b",
        F.when(F.col("_has_null") == 1, F.lit(None)).otherwise(F.col("_lo")).alias("_first"),
        F.col("_hi").alias("_last"),
    )
    marked = fixed.join(F.broadcast(bounds), "_b")
    head = F.col("user_id").eqNullSafe(F.col("_first")) & (F.col("_rn") <= lookback)
    tail = F.col("user_id").eqNullSafe(F.col("_last")) & (F.col("_n") - F.col("_rn") < lookback)
    body = marked.where(~head).select(*keep, "_s", "_c")
    # At most 2 * lookback rows per bucket: a tiny per-user window.
    edges = marked.where(head | tail).withColumn("_head", head)
    per_user = Window.partitionBy("user_id").orderBy(*_within_user()).rowsBetween(-lookback, -1)
    heads = edges.select(
        *keep,
        F.sum("amount").over(per_user).alias("_s"),
        F.count("amount").over(per_user).alias("_c"),
        "_head",
    ).where(F.col("_head")).drop("_head")
    return body.unionByName(heads)


def average_of(s: Column, c: Column) -> Column:
    """Mean from an exact sum and a count; NULL when the count is 0."""
    return F.when(c > 0, s.cast("double") / c)


def trailing_average(
    tx: DataFrame, lookback: int = 3, unique: bool = False, carry: tuple[str, ...] = ()
) -> DataFrame:
    """Every distinct transaction with ``avg_last_3``, the trailing mean.

    A NULL amount takes a place among the previous rows but adds nothing to
    the mean; a user's first row has NULL.
    """
    sums = trailing_sums(tx, lookback, unique, carry)
    return sums.select(
        "id", "user_id", "amount", "transaction_date", *carry,
        average_of(F.col("_s"), F.col("_c")).alias("avg_last_3"),
    )


def spike_test(amount: Column, s: Column, c: Column, factor) -> Column:
    """``amount > factor * mean`` compared exactly as ``amount * c > factor * s``.

    NULL amount or an empty history is never a spike.  Only products too close for
    doubles to tell apart need the slower decimals.
    """
    f = F.lit(Decimal(str(factor)))
    left, right = amount.cast("double") * c, f.cast("double") * s.cast("double")
    clear = F.abs(left - right) > 1e-9 * (F.abs(left) + F.abs(right))
    return F.coalesce((c > 0) & F.when(clear, left > right).otherwise(amount * c > f * s), F.lit(False))


def spikes(
    tx: DataFrame, factor=5, lookback: int = 3, unique: bool = False,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """Every spike: ``id``, ``user_id``, ``amount``, ``avg_last_3``, ``transaction_date``.

    An earlier spike stays in later baselines, as in the trailing mean.
    """
    sums = trailing_sums(tx, lookback, unique, carry)
    hits = sums.where(spike_test(F.col("amount"), F.col("_s"), F.col("_c"), factor))
    return hits.select(
        "id", "user_id", "amount",
        average_of(F.col("_s"), F.col("_c")).alias("avg_last_3"),
        "transaction_date", *carry,
    )


def spike_count(tx: DataFrame, cap: int = 100, factor=5, lookback: int = 3, unique: bool = False) -> DataFrame:
    """One row: ``total`` spikes and ``shown``, the smaller of total and ``cap``."""
    total = spikes(tx, factor, lookback, unique).agg(F.count(F.lit(1)).alias("total"))
    return total.select("total", F.least(F.col("total"), F.lit(cap).cast("bigint")).alias("shown"))
