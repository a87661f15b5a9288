"""Per-user windows stay exact when one user spans many range buckets."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pandas as pd
import pytest

from frames import ledger
from stakescope.operators import dedup, trailing


def _brute_force(rows, lookback=3):
    """Trailing sums by plain Python, per user in (date NULL first, id) order."""
    df = pd.DataFrame(rows, columns=["id", "user_id", "amount", "transaction_date", "is_fraud"]).drop_duplicates("id")
    out = {}
    for _, g in df.groupby(df["user_id"].fillna(-(10**18)), sort=False):
        g = g.assign(_d=g["transaction_date"].isna()).sort_values(["_d", "transaction_date", "id"], ascending=[False, True, True])
        prev = []
        for _, r in g.iterrows():
            window = [a for a in prev[-lookback:] if a is not None]
            out[r["id"]] = (sum(window) / len(window)) if window else None
            prev.append(None if pd.isna(r["amount"]) else r["amount"])
    return out


def _rows(seed=3, n=2500):
    rng = random.Random(seed)
    t0 = dt.datetime(2025, 1, 1)
    rows = []
    for i in range(1, n + 1):
        user = 1 if rng.random() < 0.4 else rng.choice([2, 3, None, 5])  # user 1 is hot
        when = None if rng.random() < 0.02 else t0 + dt.timedelta(minutes=rng.randrange(200))
        amount = None if rng.random() < 0.05 else Decimal(rng.randrange(-500, 20000)) / 100
        rows.append((i, user, amount, when, False))
    return rows + rows[:40]  # exact copies


@pytest.mark.parametrize("partitions", ["1", "8", "37"])
def test_trailing_average_matches_brute_force(spark, monkeypatch, partitions):
    rows = _rows()
    monkeypatch.setattr(trailing, "HEAVY_ROWS", 500)
    expected = _brute_force(rows)
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        got = {r.id: r.avg_last_3 for r in trailing.trailing_average(ledger(spark, rows)).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert got.keys() == expected.keys()
    for k, v in expected.items():
        assert (got[k] is None and v is None) or got[k] == pytest.approx(float(v), rel=1e-12)


def test_hot_user_is_split_over_buckets(spark):
    rows = _rows()
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    try:
        tx = ledger(spark, rows).repartitionByRange(16, "user_id", "transaction_date", "id")
        from pyspark.sql import functions as F

        buckets = tx.where(F.col("user_id") == 1).select(F.spark_partition_id().alias("b")).distinct().count()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert buckets > 4


@pytest.mark.parametrize("heavy_rows", [0, 30, 900])
def test_heavy_users_are_spread_without_changing_the_averages(spark, monkeypatch, heavy_rows):
    rows = _rows(seed=4, n=1500)
    monkeypatch.setattr(trailing, "HEAVY_ROWS", heavy_rows)
    got = {r.id: r.avg_last_3 for r in trailing.trailing_average(ledger(spark, rows)).collect()}
    expected = _brute_force(rows)
    assert got.keys() == expected.keys()
    assert all((got[k] is None and v is None) or got[k] == pytest.approx(float(v), rel=1e-12) for k, v in expected.items())


def test_ordinary_users_need_one_shuffle(spark):
    plan = trailing.trailing_average(ledger(spark, _rows(n=50)))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1


def test_tasks_for_ordinary_users_grow_in_number_with_the_ledger(spark, monkeypatch):
    monkeypatch.setattr(dedup, "TASK_ROWS", 100)
    rows = _rows(seed=5, n=1500)
    averages = trailing.trailing_average(ledger(spark, rows))
    assert averages.rdd.getNumPartitions() == len(rows) // 100 + 1
    assert averages.count() == 1500


def test_nearly_equal_amounts_are_compared_exactly(spark):
    start = dt.datetime(2025, 1, 1)
    pairs = {1: ("19999999.99", "99999999.95"), 2: ("19999999.98", "99999999.91")}  # exactly five times, and a cent more
    rows = [(10 * user + i, user, Decimal(a), start, False) for user, pair in pairs.items() for i, a in enumerate(pair)]
    assert [r.id for r in trailing.spikes(ledger(spark, rows)).collect()] == [21]
