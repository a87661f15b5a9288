"""Split payments, histories, statements and player segments against plain versions."""

from __future__ import annotations

import datetime as dt
import random
import statistics
from decimal import Decimal

import pytest

from frames import T0, ledger
from stakescope.operators import dedup, joins, recent, trailing
from stakescope.operators.episodes import split_payments
from stakescope.operators.players import FIGURES, player_figures, player_segments, scaled_figures
from stakescope.operators.recent import with_past, with_recent
from stakescope.operators.statements import monthly_statements
from stakescope.plans import investigations
from stakescope.sources.tables import read_table

DAY = dt.timedelta(hours=24)


def made_up(seed, n=300, days=40):
    """Transactions of three users and of none, many at equal or exactly a day distant times."""
    pick = random.Random(seed)
    return [
        (i, pick.choice([1, 1, 1, 2, 3, None]), pick.choice([None, -50, 0, 300, 900, 1500.5, 2600, 4500, 4500.01]),
         pick.choice([None, *[T0 + dt.timedelta(hours=6 * pick.randrange(4 * days), microseconds=pick.choice([0, 0, 1]))] * 9]), False)
        for i in range(n)
    ]


def plain_episodes(rows):
    found = []
    for user in {r[1] for r in rows} - {None}:
        small = sorted((r[3], Decimal(str(r[2]))) for r in rows if r[1] == user and r[3] and r[2] and 0 < r[2] <= 4500)
        spans = [[k for k, (at, _) in enumerate(small) if start <= at <= start + DAY] for start in sorted({at for at, _ in small})]
        groups = []
        for span in (s for s in spans if sum(small[k][1] for k in s) > 4500):
            peak = sum(small[k][1] for k in span)
            if groups and groups[-1][0] & set(span):
                groups[-1] = (groups[-1][0] | set(span), max(groups[-1][1], peak))
            else:
                groups.append((set(span), peak))
        for members, peak in groups:
            times = [small[k][0] for k in members]
            found.append((user, min(times), max(times), len(members), sum(small[k][1] for k in members), peak))
    return sorted(found)


@pytest.mark.parametrize("seed", range(4))
def test_split_payments_match_all_spans(spark, seed):
    rows = made_up(seed, days=40 if seed % 2 else 150)
    found = split_payments(ledger(spark, rows + rows[:20])).collect()
    expected = plain_episodes(rows)
    assert sorted(map(tuple, found)) == expected and len(expected) > 3


def test_recent_events_are_counted_before_each_row_only(spark):
    rows = made_up(5)
    tx = ledger(spark, rows)
    events = tx.selectExpr("user_id", "transaction_date AS happened_at", "amount AS value")
    found = {r["id"]: (r["n"], r["total"]) for r in with_recent(tx, events, "user_id", "transaction_date", DAY, "n", "total").collect()}
    for i, user, _, at, _ in rows:
        seen = [r[2] or 0 for r in rows if at and r[3] and r[1] == user and at - DAY <= r[3] < at]
        assert found[i] == (len(seen), Decimal(str(sum(seen))))


@pytest.mark.parametrize("heavy", [10**6, 60])
def test_pasts_match_a_plain_version(spark, monkeypatch, heavy):
    """Also when users with over 60 transactions are spread over several tasks."""
    monkeypatch.setattr(trailing, "HEAVY_ROWS", heavy)
    rows = made_up(6)
    users = spark.createDataFrame([(1, "one"), (3, "three"), (9, "nine")], "user_id bigint, username string")
    found = {r["id"]: r for r in with_past(ledger(spark, rows + rows[:20]), users).collect()}
    assert len(found) == len(rows)
    for i, user, _, at, _ in rows:
        past = [r for r in rows if at and r[3] and r[1] == user and r[3] < at]
        amounts, day = [r[2] for r in past if r[2] is not None], [r for r in past if r[3] >= at - DAY]
        got = found[i]
        assert (got["username"], got["n_before"], got["n_day"]) == ({1: "one", 3: "three"}.get(user), len(past), len(day))
        assert got["sum_day"] == sum(Decimal(str(r[2] or 0)) for r in day)
        assert got["avg_before"] == (pytest.approx(statistics.mean(amounts)) if amounts else None)
        assert got["std_before"] == (pytest.approx(statistics.stdev(amounts)) if len(amounts) > 1 else None)
        assert got["gap_seconds"] == (pytest.approx((at - max(r[3] for r in past)).total_seconds()) if past else None)


def test_training_features_write_no_copy_of_the_ledger(spark, data_dir, monkeypatch):
    """Whole copies of the ledger between the steps would take several times its size on disk."""
    written = []
    for module in (investigations, recent, joins):
        if hasattr(module, "stage"):
            monkeypatch.setattr(module, "stage", lambda df, label, keep=module.stage: written.append(label) or keep(df, label))
    assert investigations.fraud_training_features(spark, f"{data_dir}/sf0.001").count() > 0
    assert written == []


def test_each_month_opens_as_the_last_one_closed(spark, data_dir):
    rows = monthly_statements(read_table(spark, f"{data_dir}/odd", "ledger")).orderBy("user_id", "month").collect()
    for a, b in zip(rows, rows[1:]):
        if a["user_id"] == b["user_id"]:
            assert (b["month"].year * 12 + b["month"].month) - (a["month"].year * 12 + a["month"].month) == 1
            assert b["opening"] == a["closing"]
        else:
            assert b["opening"] == 0
    assert monthly_statements(ledger(spark, [])).count() == 0


def test_statements_take_more_tasks_for_more_transactions(spark, monkeypatch):
    """Else the memory of a task would grow with the ledger."""
    tx = ledger(spark, made_up(7))
    few = monthly_statements(tx)
    monkeypatch.setattr(dedup, "TASK_ROWS", 20)
    many = monthly_statements(tx)
    assert many.rdd.getNumPartitions() == 16 > few.rdd.getNumPartitions()
    assert sorted(map(str, few.collect())) == sorted(map(str, many.collect())) != []


def test_players_are_in_their_nearest_segment(spark, data_dir):
    tx = read_table(spark, f"{data_dir}/odd", "ledger")
    names = [f"x_{c}" for c in FIGURES]
    found = player_segments(tx).select("user_id", "segment").join(scaled_figures(player_figures(tx)), "user_id").toPandas()
    means = found.groupby("segment")[names].mean()
    distances = [((found[names] - means.loc[s]) ** 2).sum(axis=1) for s in means.index]
    own = sum(d.where(found.segment == s, 0) for s, d in zip(means.index, distances))
    nearest = distances[0].combine(distances[1], min).combine(distances[2], min)
    assert (own <= nearest + 1e-9).mean() >= 0.95
    assert found.groupby("segment").avg_amount.mean().is_monotonic_increasing


def test_few_or_no_players(spark):
    same = ledger(spark, [(1, 1, 5, T0, False), (2, 2, 5, T0, False), (3, None, 5, T0, False)])
    assert {r["segment"] for r in player_segments(same).collect()} == {0}
    with pytest.raises(ValueError):
        player_segments(ledger(spark, [(1, None, 5, T0, False), (2, 1, None, T0, False)]))
