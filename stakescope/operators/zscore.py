"""Global amount statistics and z-score outliers.

The mean and sample deviation are taken over every distinct transaction with
an amount, outliers included.  They form a one-row frame that is broadcast
to the rows being scored, so the scores stay one lazy plan instead of
literals pulled through the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from stakescope.operators.dedup import distinct_transactions


def amount_stats(tx: DataFrame, unique: bool = False) -> DataFrame:
    """One row: ``n_amounts``, ``mean`` and sample ``std`` of ``amount``.

    ``mean`` is NULL without amounts and ``std`` is NULL with fewer than two.
    The sum is exact in decimal before the division.
    """
    amounts = distinct_transactions(tx.select("id", "amount"), unique)
    n = F.count("amount")
    return amounts.agg(
        n.alias("n_amounts"),
        F.try_divide(F.sum("amount").cast("double"), n).alias("mean"),
        F.stddev_samp(F.col("amount").cast("double")).alias("std"),
    )


def amount_sums(tx: DataFrame, unique: bool = False) -> DataFrame:
    """One row of exact sums: ``n`` amounts, their ``total`` in cents and the sum of their ``squares``.

    Sums of separate loads add up, so a growing ledger need not be read again.
    """
    cents = (F.col("amount") * 100).cast("decimal(12,0)")
    return distinct_transactions(tx.select("id", "amount"), unique).agg(
        F.count(cents).alias("n"), F.sum(cents).alias("total"), F.sum((cents * cents).cast("decimal(22,0)")).alias("squares")
    )


def stats_of_sums(spark: SparkSession, sums: Iterable[Row]) -> DataFrame:
    """The ``mean`` and ``std`` of :func:`amount_stats` from the :func:`amount_sums` of all loads."""
    n, total, squares = (sum(int(x or 0) for x in column) for column in zip(*sums))
    mean = total / n / 100 if n else None
    std = math.sqrt((n * squares - total * total) / (n * (n - 1))) / 100 if n > 1 else None
    return spark.createDataFrame([(mean, std)], "mean double, std double")


def zscore(amount: Column, mean: Column, std: Column) -> Column:
    """``|amount - mean| / std``; NULL for a NULL amount or a NULL or zero std."""
    return F.when(
        std != 0, F.try_divide(F.abs(amount.cast("double") - mean), std)
    )


def with_global_stats(tx: DataFrame, stats: DataFrame) -> DataFrame:
    """Attach the one-row ``stats`` (``mean``, ``std``) to every row of ``tx``."""
    one_row = stats.select("mean", "std")
    return tx.crossJoin(F.broadcast(one_row))


def zscore_scores(tx: DataFrame, unique: bool = False) -> DataFrame:
    """Every distinct transaction with ``mean``, ``std`` and ``z_score``."""
    rows = distinct_transactions(tx.select("id", "amount"), unique)
    scored = with_global_stats(rows, amount_stats(rows, unique=True))
    return scored.select(
        "id", "amount", "mean", "std",
        zscore(F.col("amount"), F.col("mean"), F.col("std")).alias("z_score"),
    )


def zscore_outliers(
    tx: DataFrame, cutoff: float = 3.0, unique: bool = False,
    columns: tuple[str, ...] = ("id", "user_id", "amount", "transaction_date"), stats: DataFrame | None = None,
) -> DataFrame:
    """Transactions whose z-score is strictly above ``cutoff``, in either tail.

    ``stats`` has the mean and deviation, if they are known already.

    The score is a row-local test once the statistics are known, and copies
    of a transaction score alike, so rows are filtered before copies are
    dropped: only outliers reach the shuffle on ``id``.
    """
    scored = with_global_stats(tx.select(*columns), amount_stats(tx, unique) if stats is None else stats).withColumn(
        "z_score", zscore(F.col("amount"), F.col("mean"), F.col("std"))
    )
    hits = scored.where(F.col("z_score") > F.lit(float(cutoff)))
    return distinct_transactions(hits, unique).select(*columns, "z_score")


def zscore_outlier_count(tx: DataFrame, cutoff: float = 3.0, unique: bool = False) -> DataFrame:
    """One row, ``n_outliers``: all outliers, before any display limit."""
    hits = zscore_outliers(tx, cutoff, unique, columns=("id", "amount"))
    return hits.agg(F.count(F.lit(1)).alias("n_outliers"))
