"""Values at the edge of a rule, and stores that a failed or earlier load left behind."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from frames import accounts, amounts_ledger, ledger
from pyspark.sql import functions as F

from stakescope.functions.amounts import amount_text_valid, nearest_centre
from stakescope.operators.integrity import constraint_audit
from stakescope.operators.metrics import _variance_order, user_volatility_ranked
from stakescope.operators.synth import synthetic_transactions
from stakescope.plans.jobs import generate_and_load
from stakescope.schema import INSERTS_SCHEMA
from stakescope.sources.tables import read_parquet_table


def test_amounts_with_a_line_break_are_invalid(spark):
    texts = spark.createDataFrame([("12.50\n",), ("5\r",), (" 5 ",)], "t string")
    assert [r[0] for r in texts.select(amount_text_valid(F.col("t"))).collect()] == [False, False, True]


def test_a_tie_between_fractional_centres_goes_to_the_lower(spark):
    rows = spark.createDataFrame([(Decimal("0.40"),), (Decimal("0.41"),)], "a decimal(10,2)")
    assert [r[0] for r in rows.select(nearest_centre(F.col("a"), [0.7, 0.1])).collect()] == [0, 1]


def test_equal_deviations_tie_by_user(spark):
    when = dt.datetime(2025, 1, 1)
    amounts = {7: (0.1, 0.2, 0.4), 3: (1000.1, 1000.2, 1000.4), 5: (0.4, 0.1, 0.2)}
    rows = [(10 * u + k, u, a, when, False) for u, own in amounts.items() for k, a in enumerate(own)]
    assert [r["user_id"] for r in user_volatility_ranked(ledger(spark, rows)).orderBy("rank").collect()] == [3, 5, 7]


def test_equal_deviations_of_different_counts_and_huge_sums_tie(spark):
    when = dt.datetime(2025, 1, 1)
    amounts = {9: (-1, 1), 2: (-2, 0, 0, 0, 2), 4: (0, 0, 0.01), 6: (99999999.99, 99999997.99)}
    rows = [(10 * u + k, u, a, when, False) for u, own in amounts.items() for k, a in enumerate(own)]
    assert [r["user_id"] for r in user_volatility_ranked(ledger(spark, rows)).orderBy("rank").collect()] == [2, 6, 9, 4]
    # Half of n amounts are low, half high: the variance is n / (n - 1) * gap ** 2 / 4.
    n, gap = 10**15, 10**10 - 2
    sums = [(1, n, n // 2 * gap, n // 2 * gap**2), (2, n, -n // 2 * gap, n // 2 * gap**2), (3, n - 2, (n // 2 - 1) * gap, (n // 2 - 1) * gap**2), (4, 1, 5, 25), (5, 0, None, None)]
    digits, order = _variance_order(spark.createDataFrame(
        [(u, *(None if x is None else Decimal(x) for x in own)) for u, *own in sums],
        "user_id long, n decimal(18,0), total decimal(28,0), squares decimal(38,0)",
    ))
    assert [r["user_id"] for r in digits.orderBy(*order, "user_id").collect()] == [3, 1, 2, 4, 5]


def test_audit_counts_are_zero_on_empty_tables(spark):
    report = constraint_audit(ledger(spark, []), accounts(spark, []), spark.createDataFrame([], INSERTS_SCHEMA))
    assert {r["violations"] for r in report.collect()} == {0}


def test_load_time_does_not_follow_the_session_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        when = dt.datetime(2026, 1, 1, 12)
        assert synthetic_transactions(spark, 1, load_time=when).first()["transaction_date"] == when
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_a_load_keeps_the_rows_beside_it(spark, work):
    store = f"{work}/ledger"
    amounts_ledger(spark, [1, 2, 3]).write.parquet(store)
    generate_and_load(spark, [store], store, n=5)
    assert read_parquet_table(spark, store, "ledger").count() == 8


def test_a_folder_left_by_a_failed_first_load_is_empty(spark, work):
    os.makedirs(f"{work}/ledger/_temporary/0")
    assert read_parquet_table(spark, f"{work}/ledger", "ledger").count() == 0
