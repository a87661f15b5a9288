"""Large sums that an account moves in many small transactions.

Time is cut into blocks as long as the span that is looked at, so whatever
counts for a transaction lies in its own block or the next one, and a task holds one
block of a user, not all of its transactions.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stakescope.functions.times import block_start, micros, span_micros
from stakescope.operators.dedup import distinct_transactions
from stakescope.operators.metrics import FRAUD_RULE_THRESHOLD


def _beside(moments: DataFrame, length: int, shift: int) -> DataFrame:
    """``moments`` in their own block and again, not ``own``, in the one ``shift`` further."""
    block = block_start(F.col("at"), length)
    places = F.array(F.struct(block.alias("block"), F.lit(True).alias("own")), F.struct((block + shift).alias("block"), F.lit(False).alias("own")))
    return moments.select("*", F.inline(places))


def split_payments(tx: DataFrame, limit=FRAUD_RULE_THRESHOLD, span: dt.timedelta = dt.timedelta(hours=24), unique: bool = False) -> DataFrame:
    """Episodes in which transactions of at most ``limit`` add up to more within ``span``.

    Spans of a user that share a transaction make one episode, directly or through
    others.  Returns its first and last time, number and sum of its transactions, and
    ``peak_amount``, the largest sum of a single span.
    """
    length, most = span_micros(span), F.lit(Decimal(str(limit)))
    small = tx.where((F.col("amount") > 0) & (F.col("amount") <= most)).select("id", "user_id", "amount", "transaction_date").dropna()
    moments = distinct_transactions(small, unique).groupBy("user_id", "transaction_date").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("total")
    ).withColumn("at", micros(F.col("transaction_date")))
    group = Window.partitionBy("user_id", "block").orderBy("at")

    # The fullest spans begin at a transaction.
    ahead = _beside(moments, length, -length).withColumn("sum", F.sum("total").over(group.rangeBetween(0, length)))
    judged = ahead.where("own").select(*moments.columns, F.when(F.col("sum") > most, F.col("sum")).alias("peak"))

    start = F.when(F.col("peak").isNotNull(), F.col("at"))
    marked = _beside(judged, length, length).withColumns({
        "covered": F.max(start).over(group.rangeBetween(-length, 0)).isNotNull(),
        "continued": F.max(start).over(group.rangeBetween(-length, -1)).isNotNull(),
    }).where("own and covered")
    opened = F.when(F.col("peak").isNotNull() & ~F.col("continued"), F.col("transaction_date"))
    parts = marked.withColumn("first_at", F.max(opened).over(group.rangeBetween(Window.unboundedPreceding, 0)))

    # A block has few episodes; those open since an earlier block get their beginning from there.
    def summed(rows: DataFrame, *keys: str) -> DataFrame:
        return rows.groupBy(*keys).agg(
            F.max("transaction_date").alias("transaction_date"), F.sum("n").alias("n"), F.sum("total").alias("total"), F.max("peak").alias("peak")
        )

    blocks = Window.partitionBy("user_id").orderBy("block", F.col("first_at").asc_nulls_first())
    whole = summed(parts, "user_id", "block", "first_at").withColumn("first_at", F.last("first_at", ignorenulls=True).over(blocks))
    return summed(whole, "user_id", "first_at").select(
        "user_id", "first_at", F.col("transaction_date").alias("last_at"), F.col("n").alias("n_transactions"),
        F.col("total").cast("decimal(20,2)").alias("total_amount"), F.col("peak").cast("decimal(20,2)").alias("peak_amount"),
    )
