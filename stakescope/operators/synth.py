"""Reproducible random transactions for the administrator account.

Each amount is drawn from a 64-bit hash of ``(seed, position)``, not from a
random-number stream, so the rows depend on the seed alone and not on how
``spark.range`` is split into partitions.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakescope.functions.amounts import amount_above
from stakescope.operators.metrics import FRAUD_RULE_THRESHOLD
from stakescope.schema import AMOUNT_TYPE


def synthetic_transactions(
    spark: SparkSession,
    n: int = 100_000,
    base: DataFrame | None = None,
    lo: Decimal = Decimal("10.00"),
    hi: Decimal = Decimal("5000.00"),
    seed: int = 42,
    load_time: dt.datetime | None = None,
    user_id: int = 1,
    fraud_threshold: Decimal = FRAUD_RULE_THRESHOLD,
) -> DataFrame:
    """``n`` rows with the ledger's five columns.

    ``id`` follows ``base.max_id`` (a one-row frame; 0 when omitted).  Amounts
    are uniform over the cent values ``lo`` to ``hi`` inclusive, ``is_fraud``
    is ``amount > fraud_threshold`` and every row carries ``load_time``.
    """
    if n < 0:
        raise ValueError("n must not be negative")
    lo_c, hi_c = int(Decimal(lo) * 100), int(Decimal(hi) * 100)
    if hi_c < lo_c:
        raise ValueError("hi must not be below lo")
    span = hi_c - lo_c + 1
    when = load_time or dt.datetime.now().replace(microsecond=0)
    if base is None:
        base = spark.range(1).select(F.lit(0).cast("bigint").alias("max_id"))
    pos = spark.range(1, n + 1).withColumnRenamed("id", "_pos")
    cents = F.lit(lo_c) + F.pmod(F.xxhash64(F.lit(seed), F.col("_pos")), F.lit(span))
    amount = (cents.cast("decimal(20,0)") / F.lit(100)).cast(AMOUNT_TYPE)
    rows = pos.crossJoin(F.broadcast(base.select("max_id"))).select(
        (F.col("max_id") + F.col("_pos")).alias("id"),
        F.lit(user_id).cast("bigint").alias("user_id"),
        amount.alias("amount"),
        F.lit(when.isoformat(sep=" ")).cast("timestamp_ntz").alias("transaction_date"),
    )
    return rows.withColumn(
        "is_fraud", F.coalesce(amount_above(F.col("amount"), fraud_threshold), F.lit(False))
    )
