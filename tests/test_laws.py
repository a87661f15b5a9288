"""Laws of the queries whose exact output is not fixed, on the smallest tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from compare import compare
from stakescope.operators import metrics, trailing, zscore
from stakescope.plans import jobs, reports, streams, warehouse
from stakescope.sources.tables import read_table


def test_segment_report_laws(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    tx = read_table(spark, root, "ledger")
    profile = reports.amount_segment_report(tx).collect()
    n_amounts = zscore.amount_stats(tx).first().n_amounts
    assert sum(r.n_rows for r in profile) == n_amounts
    assert [r.cluster for r in profile] == list(range(len(profile)))
    assert all(a.avg_amount < b.avg_amount for a, b in zip(profile, profile[1:]))
    centres = [r.center for r in warehouse.kmeans_centers(spark, root).orderBy("cluster").collect()]
    assert centres == sorted(set(centres))
    # Each centre lies within 1% of the mean of the amounts nearest to it.
    for centre, row in zip(centres, profile):
        assert abs(centre - row.avg_amount) <= 0.01 * abs(row.avg_amount) + 1e-9


def test_clean_table_gives_the_same_figures(spark, data_dir, work):
    root = f"{data_dir}/sf0.001"
    raw = read_table(spark, root, "ledger")
    clean = jobs.write_clean_ledger(spark, f"{root}/ledger.parquet", f"{work}/clean")
    assert clean.count() == clean.select("id").distinct().count() == raw.select("id").distinct().count()
    for build in (
        lambda t, u: zscore.amount_stats(t, unique=u),
        lambda t, u: metrics.user_volatility(t, unique=u),
        lambda t, u: trailing.spikes(t, unique=u),
        lambda t, u: metrics.tax_summary(t, unique=u),
    ):
        a, b = build(raw, False), build(clean, True)
        assert compare(a.collect(), a.columns, b.columns, b.collect()) == []


def test_stream_ingest_equals_batch_ingest(spark, data_dir, work):
    root = f"{data_dir}/sf0.001"
    batch = warehouse.ingest_ledger_inserts(spark, root, work=f"{work}/batch")
    stream = streams.stream_ingest_ledger_inserts(spark, root, work=f"{work}/stream")
    key = ["batch_id", "line_no"]
    cols = ["user_id", "amount", "transaction_date", "is_fraud"]
    a = batch.select(*key, *cols).collect()
    b = stream.select(*key, *cols).collect()
    assert compare(a, key + cols, key + cols, b) == []
    assert stream.select("id").distinct().count() == stream.count()
    floor = read_table(spark, root, "ledger").agg(F.max("id")).first()[0]
    assert stream.agg(F.min("id")).first()[0] > floor
