"""Segments of players by how often, how high and how unevenly they play."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stakescope.operators.dedup import distinct_transactions
from stakescope.operators.segments import assemble_features
from stakescope.staging import stage

FIGURES = ("n_amounts", "avg_amount", "std_dev")


def player_figures(tx: DataFrame, unique: bool = False) -> DataFrame:
    """Number, mean and sample deviation (0 for one) of each user's amounts."""
    rows = distinct_transactions(tx.select("id", "user_id", "amount"), unique).dropna()
    return rows.groupBy("user_id").agg(
        F.count("amount").alias("n_amounts"),
        (F.sum("amount").cast("double") / F.count("amount")).alias("avg_amount"),
        F.coalesce(F.stddev_samp(F.col("amount").cast("double")), F.lit(0.0)).alias("std_dev"),
    )


def scaled_figures(players: DataFrame) -> DataFrame:
    """``players`` with each figure on a log scale, moved to mean 0 and deviation 1, as ``x_<figure>``.

    A figure that is the same for all players becomes 0.
    """

    def size(name: str) -> Column:
        return F.signum(F.col(name).cast("double")) * F.log1p(F.abs(F.col(name)))

    scales = players.agg(*[
        F.struct(F.avg(size(c)).alias("mean"), F.stddev_samp(size(c)).alias("std"), (F.min(c) < F.max(c)).alias("varies")).alias(f"of_{c}")
        for c in FIGURES
    ])
    both = players.crossJoin(F.broadcast(scales))
    return both.select(*players.columns, *[
        F.when(F.col(f"of_{c}.varies"), F.try_divide(size(c) - F.col(f"of_{c}.mean"), F.col(f"of_{c}.std"))).otherwise(0.0).alias(f"x_{c}")
        for c in FIGURES
    ])


def player_segments(tx: DataFrame, k: int = 3, seed: int = 1, unique: bool = False) -> DataFrame:
    """Every player's figures and ``segment``, numbered from 0 by rising mean of ``avg_amount``.

    Raises ``ValueError`` without any player.
    """
    scaled = scaled_figures(stage(player_figures(tx, unique), "players"))
    points = assemble_features(scaled, [f"x_{c}" for c in FIGURES]).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if points.isEmpty():
            raise ValueError("segments need at least one player with an amount")
        # The block solver fails when there are fewer distinct players than segments.
        model = KMeans(k=k, seed=seed, maxIter=100, solver="row").fit(points)
        found = stage(model.transform(points).select("user_id", *FIGURES, "prediction"), "player-segments")
    finally:
        points.unpersist()
    # One row per segment.
    means = found.groupBy("prediction").agg(F.avg("avg_amount").alias("mean"))
    order = means.select("prediction", (F.row_number().over(Window.orderBy("mean", "prediction")) - 1).alias("segment"))
    return found.join(F.broadcast(order), "prediction").select("user_id", *FIGURES, "segment")
