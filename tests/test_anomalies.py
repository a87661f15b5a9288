"""Edge cases of the z-score and spike detectors on small made-up ledgers."""

from __future__ import annotations

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from frames import amounts_ledger, ledger, T0
from stakescope.operators import trailing, zscore
from stakescope.plans import reports


def _scores(spark, amounts):
    return {r.id: r.z_score for r in zscore.zscore_scores(amounts_ledger(spark, amounts)).collect()}


def test_seed_rows_never_flag(spark):
    tx = amounts_ledger(spark, [100.00, 50000.00, 25.50])
    stats = zscore.amount_stats(tx).first()
    assert stats.mean == pytest.approx(16708.5)
    assert stats.std == pytest.approx(28831.308794, rel=1e-9)
    assert max(_scores(spark, [100.00, 50000.00, 25.50]).values()) == pytest.approx(1.154700, rel=1e-6)
    assert zscore.zscore_outlier_count(tx).first().n_outliers == 0


def test_eleventh_row_flags_in_both_tails(spark):
    high = zscore.zscore_outliers(amounts_ledger(spark, [10] * 10 + [1000])).collect()
    low = zscore.zscore_outliers(amounts_ledger(spark, [1000] * 10 + [10])).collect()
    assert [r.id for r in high] == [11] and [r.id for r in low] == [11]
    assert high[0].z_score == pytest.approx(3.015113, rel=1e-6)


def test_ten_rows_cannot_flag(spark):
    assert max(_scores(spark, [10] * 9 + [1000]).values()) == pytest.approx(2.846050, rel=1e-6)
    assert zscore.zscore_outlier_count(amounts_ledger(spark, [10] * 9 + [1000])).first().n_outliers == 0


@pytest.mark.parametrize("amounts", [[5, 5], [7]])
def test_constant_or_single_amount_gives_null_scores(spark, amounts):
    assert set(_scores(spark, amounts).values()) == {None}


def test_empty_ledger_statistics(spark):
    tx = amounts_ledger(spark, []).where(F.lit(False))
    row = zscore.amount_stats(tx).first()
    assert (row.n_amounts, row.mean, row.std) == (0, None, None)
    assert zscore.zscore_outlier_count(tx).first().n_outliers == 0


def _spike_ids(spark, amounts, **kw):
    return sorted(r.id for r in trailing.spikes(amounts_ledger(spark, amounts, **kw)).collect())


@pytest.mark.parametrize(
    "amounts, expected",
    [
        ([10, 10, 10, 50, 200], [5]),      # exactly five times does not flag
        ([10, 51], [2]),                   # one row of history is enough
        ([10, None, None, 60], [4]),       # NULLs take a place but add nothing
        ([10, None, None, None, 60], []),  # the only amount has left the frame
        ([0, 0.01], [2]),                  # zero baseline
        ([1000, 1, 1, 1, 6], [5]),         # the 1000 has left the frame
        ([-10, -20], [2]),                 # negative baseline
    ],
)
def test_spike_rules(spark, amounts, expected):
    assert _spike_ids(spark, amounts) == expected


def test_spike_baseline_values(spark):
    rows = {r.id: r.avg_last_3 for r in trailing.trailing_average(amounts_ledger(spark, [10, 10, 10, 50, 200])).collect()}
    assert rows[1] is None
    assert rows[5] == pytest.approx(23.333333, rel=1e-6)


def test_tied_dates_break_by_id(spark):
    tx = amounts_ledger(spark, [100.00, 50000.00, 25.50], same_time=True)
    hits = trailing.spikes(tx).collect()
    assert [(r.id, r.avg_last_3) for r in hits] == [(2, 100.0)]


def test_null_user_and_null_dates_form_ordered_groups(spark):
    tx = ledger(spark, [
        (1, None, 10, T0, False), (2, None, 100, None, False), (3, None, 600, T0, False),
        (4, 7, 1, None, None), (5, 7, 30, T0, None),
    ])
    got = {r.id: r.avg_last_3 for r in trailing.trailing_average(tx).collect()}
    # NULL dates sort first inside their user.
    assert got == {2: None, 1: 100.0, 3: 55.0, 4: None, 5: 1.0}
    assert sorted(r.id for r in trailing.spikes(tx).collect()) == [3, 5]


def test_copies_count_once(spark):
    base = [(1, 1, 10, T0, False), (2, 1, 10, T0.replace(hour=13), False), (3, 1, 100, T0.replace(hour=14), False)]
    tx = ledger(spark, base + [base[1], base[1], base[2]])
    assert [r.id for r in trailing.spikes(tx).collect()] == [3]
    assert zscore.amount_stats(tx).first().n_amounts == 3
    assert trailing.trailing_average(tx).count() == 3


def test_reports_keep_totals_before_limits(spark):
    tx = amounts_ledger(spark, [1, 1, 1, 100] * 120)
    totals = Observation()
    assert len(reports.spike_anomaly_report(tx, k=100, totals=totals).collect()) == 100
    assert totals.get == {"total": 120, "shown": 100}


def test_outlier_report_counts_before_its_limit(spark, data_dir):
    totals = Observation()
    tx = spark.read.parquet(f"{data_dir}/sf0.01/ledger.parquet")
    assert len(reports.zscore_anomaly_report(tx, k=10, totals=totals).collect()) == 10
    assert totals.get["n_outliers"] == zscore.zscore_outlier_count(tx).first()[0] > 10
