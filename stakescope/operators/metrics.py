"""Threshold, fraud-rule, tax and volatility figures of the ledger."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stakescope.functions.amounts import amount_above, tax
from stakescope.operators.dedup import distinct_transactions
from stakescope.operators.ordering import number_rows
from stakescope.schema import LEDGER_COLUMNS

DEFAULT_THRESHOLD = Decimal("4000.00")
FRAUD_RULE_THRESHOLD = Decimal("4500.00")
TAX_RATE = 0.19


def threshold_rows(tx: DataFrame, threshold=DEFAULT_THRESHOLD, unique: bool = False) -> DataFrame:
    """Transactions with ``amount`` strictly above ``threshold``, all columns.

    The comparison is pushed to the scan and copies are dropped afterwards,
    so the shuffle only carries matching rows.
    """
    hits = tx.select(*LEDGER_COLUMNS).where(amount_above(F.col("amount"), threshold))
    return distinct_transactions(hits, unique)


def threshold_count(tx: DataFrame, threshold=DEFAULT_THRESHOLD, unique: bool = False) -> DataFrame:
    """One row, ``n_above``: transactions strictly above ``threshold``."""
    hits = tx.select("id", "amount").where(amount_above(F.col("amount"), threshold))
    return distinct_transactions(hits, unique).agg(F.count(F.lit(1)).alias("n_above"))


def fraud_rule_label(tx: DataFrame, threshold=FRAUD_RULE_THRESHOLD, unique: bool = False) -> DataFrame:
    """``id``, ``amount``, stored ``is_fraud`` and ``rule_fraud = amount > threshold``.

    A NULL amount gives ``rule_fraud`` false, the column default.
    """
    rows = distinct_transactions(tx.select("id", "amount", "is_fraud"), unique)
    rule = F.coalesce(amount_above(F.col("amount"), threshold), F.lit(False))
    return rows.select("id", "amount", "is_fraud", rule.alias("rule_fraud"))


def tax_rows(tx: DataFrame, rate: float = TAX_RATE, unique: bool = False) -> DataFrame:
    """``id``, ``amount`` and ``tax = amount * rate`` as double."""
    rows = distinct_transactions(tx.select("id", "amount"), unique)
    return rows.select("id", "amount", tax(F.col("amount"), rate).alias("tax"))


def tax_summary(tx: DataFrame, rate: float = TAX_RATE, unique: bool = False) -> DataFrame:
    """One row: ``avg_tax`` (the figure the dashboard shows), ``total_tax``, ``n_rows``."""
    taxed = tax_rows(tx, rate, unique)
    return taxed.agg(
        F.avg("tax").alias("avg_tax"),
        F.sum("tax").alias("total_tax"),
        F.count("tax").alias("n_rows"),
    )


def user_volatility(tx: DataFrame, unique: bool = False) -> DataFrame:
    """Per ``user_id`` (NULL included): ``n_amounts`` and sample ``std``.

    Grouping is partial on the map side, so a hot user costs one partial
    row per task rather than one task holding all of its rows.
    """
    rows = distinct_transactions(tx.select("id", "user_id", "amount"), unique)
    return rows.groupBy("user_id").agg(
        F.count("amount").alias("n_amounts"),
        F.stddev_samp(F.col("amount").cast("double")).alias("std"),
    )


def _variance_order(sums: DataFrame) -> tuple[DataFrame, list[Column]]:
    """``sums`` with its columns ``n``, ``total`` and ``squares`` turned into an exact order by falling variance.

    The variance ``(n * squares - total ** 2) / (n * (n - 1))`` of whole numbers is
    written out as a whole part and 36 decimal places by long division, so equal
    variances have equal digits.  Sums are first moved near zero, which leaves the
    variance as it is; then no step needs over 38 digits up to 10^16 amounts.
    """
    whole = "decimal(38,0)"
    centre = F.round(F.try_divide("total", "n")).cast("decimal(12,0)")
    near = sums.withColumn("centre", centre).withColumns({
        "total": (F.col("total") - F.col("n") * F.col("centre")).cast(whole),
        "squares": (F.col("squares") - F.col("centre") * (2 * F.col("total") - F.col("n") * F.col("centre"))).cast(whole),
        "fewer": F.when(F.col("n") > 1, F.col("n") - 1).cast("decimal(18,0)"),
    })
    rest = F.col("squares") % F.col("fewer")
    digits = near.withColumns({
        "whole": ((F.col("squares") - rest) / F.col("fewer")).cast(whole),
        "below": (F.col("n") * F.col("fewer")).cast(whole),
        "above": (F.col("n") * rest - F.col("total") * F.col("total")).cast(whole),
    })
    # The rest can be negative by less than one whole.
    digits = digits.withColumns({
        "whole": F.when(F.col("above") < 0, F.col("whole") - 1).otherwise(F.col("whole")).cast(whole),
        "above": F.when(F.col("above") < 0, F.col("above") + F.col("below")).otherwise(F.col("above")).cast(whole),
    })
    places = []
    for k in range(6):
        more = (F.col("above") * 1_000_000).cast(whole)
        digits = digits.withColumn("more", more).withColumn("above", (F.col("more") % F.col("below")).cast(whole))
        digits = digits.withColumn(f"places_{k}", ((F.col("more") - F.col("above")) / F.col("below")).cast("int"))
        places.append(F.col(f"places_{k}").desc_nulls_last())
    return digits, [F.col("whole").desc_nulls_last(), *places]


def user_volatility_ranked(tx: DataFrame, unique: bool = False) -> DataFrame:
    """Every user with ``std`` and a distinct 1-based ``rank``.

    Most volatile first; NULL std last; ties by ``user_id`` with NULL last.
    Users are ordered by their variance from exact sums of cents, so equal
    deviations tie whatever order their amounts were added in.
    """
    rows = distinct_transactions(tx.select("id", "user_id", "amount"), unique)
    cents = (F.col("amount") * 100).cast("decimal(12,0)")
    sums = rows.groupBy("user_id").agg(
        F.count("amount").cast("decimal(18,0)").alias("n"),
        F.sum(cents).cast("decimal(28,0)").alias("total"),
        F.sum((cents * cents).cast("decimal(22,0)")).cast("decimal(38,0)").alias("squares"),
        F.stddev_samp(F.col("amount").cast("double")).alias("std"),
    )
    digits, falling = _variance_order(sums)
    ranked = number_rows(digits, [*falling, F.col("user_id").asc_nulls_last()], "rank")
    return ranked.select("user_id", "std", "rank")
