"""Monthly statements of every account's money."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stakescope.operators.dedup import task_count

MONEY = "decimal(20,2)"


def monthly_statements(tx: DataFrame, rate: Decimal = Decimal("0.19"), unique: bool = False) -> DataFrame:
    """Opening and closing balance, money in and out, and tax per ``user_id`` and month.

    A user's months run without gaps from its first transaction to the latest month
    of the whole ledger.  Transactions that lack a user, an amount or a date are left
    out.  Each task first sums up its own transactions, so a user with very many
    costs no more than others, and tasks grow in number with the ledger, not in size.
    """
    dated = tx.select("id", "user_id", "amount", "transaction_date").dropna()
    tasks = task_count(tx)
    rows = dated.withColumn("_part", F.pmod(F.xxhash64("id"), F.lit(tasks))).repartition(tasks, "_part")
    # Grouping by part needs no further shuffle.
    rows = rows if unique else rows.dropDuplicates(["_part", "id"])
    amount = F.col("amount")
    parts = rows.groupBy("_part", "user_id", F.trunc("transaction_date", "month").alias("active")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.greatest(amount, F.lit(0))).alias("paid_in"),
        F.sum(F.least(amount, F.lit(0))).alias("paid_out"),
    )
    sums = parts.repartition(tasks, "user_id").groupBy("user_id", "active").agg(
        F.sum("n").alias("n"), *[F.sum(c).cast(MONEY).alias(c) for c in ("paid_in", "paid_out")]
    )
    months = Window.partitionBy("user_id").orderBy("active")
    moved = F.col("paid_in") + F.col("paid_out")
    balances = sums.crossJoin(F.broadcast(dated.agg(F.trunc(F.max("transaction_date"), "month").alias("latest")))).select(
        "*",
        F.sum(moved).over(months).cast(MONEY).alias("closing"),
        F.coalesce(F.add_months(F.lead("active").over(months), -1), "latest").alias("until"),
    )
    # Each active month also stands for the quiet ones after it.
    every = balances.select("*", F.explode(F.expr("sequence(active, until, interval 1 month)")).alias("month"))
    active = F.col("month") == F.col("active")
    every = every.withColumns({c: F.when(active, F.col(c)).otherwise(0).cast(MONEY) for c in ("paid_in", "paid_out")})
    return every.select(
        "user_id", "month",
        F.when(active, F.col("n")).otherwise(0).alias("n_transactions"),
        (F.col("closing") - moved).cast(MONEY).alias("opening"),
        F.col("paid_in").alias("money_in"),
        F.col("paid_out").alias("money_out"),
        "closing",
        (moved * F.lit(rate)).cast("decimal(22,4)").alias("tax"),
    )
