"""Thresholds, tax, volatility ranks and pages on small made-up tables."""

from __future__ import annotations

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from frames import amounts_ledger, ledger, T0
from stakescope.operators import metrics, paging


def test_threshold_is_strict_and_skips_null(spark):
    tx = amounts_ledger(spark, [4000.00, 4000.01, 4500.00, 4500.01, None])
    assert metrics.threshold_count(tx).first().n_above == 3
    labels = {r.id: r.rule_fraud for r in metrics.fraud_rule_label(tx).collect()}
    assert labels == {1: False, 2: False, 3: False, 4: True, 5: False}


def test_threshold_filter_reaches_the_scan(spark, data_dir):
    from stakescope.sources.tables import read_table

    plan = metrics.threshold_rows(read_table(spark, f"{data_dir}/sf0.001", "ledger"))._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(amount), GreaterThan(amount,4000.00)]" in plan


def test_tax_mean_and_total(spark):
    row = metrics.tax_summary(amounts_ledger(spark, [100.00, 50000.00, 25.50])).first()
    assert row.avg_tax == pytest.approx(3174.615)
    assert row.total_tax == pytest.approx(9523.845)
    assert row.n_rows == 3


def test_volatility_ranks_null_last(spark):
    rows = [(1, 1, 10), (2, 1, 20), (3, 1, 30), (4, 2, 5), (5, 2, 5), (6, 3, 99), (7, None, 1), (8, None, 3), (9, 4, None)]
    tx = ledger(spark, [(i, u, a, T0, False) for i, u, a in rows])
    got = [(r.user_id, None if r.std is None else round(r.std, 6), r.rank)
           for r in metrics.user_volatility_ranked(tx).orderBy("rank").collect()]
    assert got == [(1, 10.0, 1), (None, 1.414214, 2), (2, 0.0, 3), (3, None, 4), (4, None, 5)]


def test_ranks_do_not_depend_on_partitioning(spark):
    # Squares keep every user's deviation distinct, so no tie rests on the last bit.
    tx = amounts_ledger(spark, [(i * i) % 1009 for i in range(300)]).withColumn("user_id", F.col("id") % 37)
    one = metrics.user_volatility_ranked(tx.coalesce(1)).orderBy("rank").collect()
    many = metrics.user_volatility_ranked(tx.repartition(7)).orderBy("rank").collect()
    assert [r.user_id for r in one] == [r.user_id for r in many]
    assert [r.rank for r in one] == list(range(1, 38))
    assert all(a.std == pytest.approx(b.std, rel=1e-12) for a, b in zip(one, many))


def test_pages_cover_the_table_once(spark):
    tx = amounts_ledger(spark, [1] * 53)
    tx = tx.unionByName(tx.where(F.col("id") < 4))  # copies count once
    info = paging.page_info(tx, page=3, size=25).first()
    assert (info.total_rows, info.total_pages, info.start_idx, info.end_idx) == (53, 3, 51, 53)
    assert [r.id for r in paging.page_rows(tx, 3, 25).collect()] == [51, 52, 53]
    assert paging.page_rows(tx, 4, 25).count() == 0
    seen, after = [], None
    while True:
        page = [r.id for r in paging.keyset_page(tx, after, 25).collect()]
        if not page:
            break
        seen += page
        after = page[-1]
    assert seen == list(range(1, 54))
    with pytest.raises(ValueError):
        paging.page_rows(tx, 0, 25)


def test_page_view_reports_its_range(spark):
    from stakescope.plans import reports

    totals = Observation()
    page = reports.ledger_page_view(amounts_ledger(spark, [1] * 53), page=3, size=25, totals=totals)
    assert [r.id for r in page.collect()] == [51, 52, 53]
    assert totals.get == {"total_rows": 53, "total_pages": 3, "start_idx": 51, "end_idx": 53}


def test_sparse_keys_are_paged_and_found_by_position(spark):
    # Made-up ids with gaps far wider than a page.
    ids = [-5, 0, 3, 10**6, 10**6 + 1, 10**12, 9 * 10**15]
    tx = spark.createDataFrame([(i,) for i in ids * 2], "id long")
    assert [paging.key_at(tx, n + 1) for n in range(8)] == [*ids, None]
    assert [r.id for r in paging.keyset_page(tx, 3, 3).collect()] == ids[3:6]
    assert [r.id for r in paging.page_rows(tx, 3, 3).collect()] == ids[6:]
    assert paging.keyset_page(tx, ids[-1], 3).count() == 0
    assert paging.page_rows(tx.limit(0), 2, 3).count() == 0
    pages = paging.page_directory(tx, 3).orderBy("page").collect()
    assert [tuple(p) for p in pages] == [(1, None, -5, 3, 3), (2, 3, 10**6, 10**12, 3), (3, 10**12, ids[-1], ids[-1], 1)]
