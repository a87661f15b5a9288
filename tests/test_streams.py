"""Streaming analyses end equal to the batch ones and survive restarts."""

from __future__ import annotations

import datetime as dt
import os

from compare import compare
from frames import T0, ledger
from stakescope.operators import metrics, trailing, zscore
from stakescope.streaming import ledger_streams as ls


def _feed(spark, folder, parts):
    """Write the ledger as several files so the stream sees several batches."""
    rows = [
        (i, i % 5 if i % 11 else None, None if i % 17 == 0 else (i * 37) % 900 + (9000 if i % 97 == 0 else 0), T0, False)
        for i in range(1, 601)
    ]
    rows += rows[:30]  # repeated rows arrive again
    df = ledger(spark, rows)
    for p in range(parts):
        df.where(f"id % {parts} = {p}").write.mode("append").parquet(folder)
    return df


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_threshold_alerts_equal_batch_and_resume(spark, work):
    tx = _feed(spark, f"{work}/in", 4)
    stream = ls.ledger_stream(spark, f"{work}/in", files_per_trigger=1)
    sink, ckpt = f"{work}/alerts", f"{work}/ckpt"
    ls.run_available(ls.file_sink_writer(ls.threshold_alerts(stream, 800), sink).option("checkpointLocation", ckpt))
    # A restart with nothing new adds nothing.
    ls.run_available(ls.file_sink_writer(ls.threshold_alerts(ls.ledger_stream(spark, f"{work}/in"), 800), sink).option("checkpointLocation", ckpt))
    got = spark.read.parquet(sink)
    want = metrics.threshold_rows(tx, 800).drop("is_fraud")
    assert compare(_rows(got), got.columns, want.columns, _rows(want)) == []


def test_running_stats_and_volatility_equal_batch(spark, work):
    tx = _feed(spark, f"{work}/in", 3)
    stream = ls.ledger_stream(spark, f"{work}/in", files_per_trigger=1)
    ls.run_available(ls.epoch_writer(ls.running_amount_stats(stream), f"{work}/stats", "complete", []).option("checkpointLocation", f"{work}/c1"))
    got = ls.latest_rows(spark, f"{work}/stats", []).select("n_amounts", "mean", "std")
    want = zscore.amount_stats(tx)
    assert compare(_rows(got), got.columns, want.columns, _rows(want)) == []
    stream = ls.ledger_stream(spark, f"{work}/in", files_per_trigger=1)
    ls.run_available(ls.epoch_writer(ls.running_user_volatility(stream), f"{work}/vol", "update", ["user_id"]).option("checkpointLocation", f"{work}/c2"))
    got = ls.latest_rows(spark, f"{work}/vol", ["user_id"]).select("user_id", "n_amounts", "std")
    want = metrics.user_volatility(tx).select("user_id", "n_amounts", "std")
    assert compare(_rows(got), got.columns, want.columns, _rows(want)) == []


def test_merged_epochs_are_not_opened_again(spark, work, monkeypatch):
    tx = _feed(spark, f"{work}/in", 5)
    monkeypatch.setattr(ls, "MERGE_EVERY", 2)
    stream, out = ls.ledger_stream(spark, f"{work}/in", files_per_trigger=1), f"{work}/vol"
    ls.run_available(ls.epoch_writer(ls.running_user_volatility(stream), out, "update", ["user_id"]).option("checkpointLocation", f"{work}/c"))
    got = ls.latest_rows(spark, out, ["user_id"]).select("user_id", "n_amounts", "std")
    opened = {f.split("/epoch=")[1].split("/")[0] for f in got.inputFiles() if "-merged" not in f}
    assert max(ls._epochs(spark, out)) > 3 and len(opened) < 2
    want = metrics.user_volatility(tx).select("user_id", "n_amounts", "std")
    assert compare(_rows(got), got.columns, want.columns, _rows(want)) == []


def test_spikes_over_several_batches_equal_one_batch(spark, work):
    """Files that arrive in the order of their dates give the same alerts as all rows at once."""
    rows = [(i, i % 3 or None, (i * 7919) % 400 + (9000 if i % 41 == 0 else 0), T0 + dt.timedelta(minutes=i), False) for i in range(1, 401)]
    for k in range(4):
        ledger(spark, rows[100 * k : 100 * k + 100]).coalesce(1).write.mode("append").parquet(f"{work}/in")
    alerts = ls.spike_alerts(ls.ledger_stream(spark, f"{work}/in", bytes_per_trigger=1))
    ls.run_available(ls.file_sink_writer(alerts, f"{work}/spikes").option("checkpointLocation", f"{work}/c"))
    got, want = spark.read.parquet(f"{work}/spikes"), trailing.spikes(ledger(spark, rows))
    assert len([n for n in os.listdir(f"{work}/c/commits") if n.isdigit()]) >= 4
    assert compare(_rows(got), got.columns, want.columns, _rows(want)) == []


def test_spike_state_is_kept_for_groups_of_users(spark, work, monkeypatch):
    """Python would take far too long if it ran once for every user."""
    monkeypatch.setattr(ls, "USER_GROUPS", 2)
    rows = [(i, i % 100 or None, 9000 if i % 41 == 0 else i % 7, T0 + dt.timedelta(minutes=i), False) for i in range(1, 401)]
    ledger(spark, rows).write.parquet(f"{work}/in")
    alerts = ls.spike_alerts(ls.ledger_stream(spark, f"{work}/in"))
    query = ls.file_sink_writer(alerts, f"{work}/spikes").option("checkpointLocation", f"{work}/c").trigger(availableNow=True).start()
    query.awaitTermination()
    assert min(state["numRowsTotal"] for state in query.recentProgress[0]["stateOperators"]) <= 2
    got, want = spark.read.parquet(f"{work}/spikes"), trailing.spikes(ledger(spark, rows))
    assert compare(_rows(got), got.columns, want.columns, _rows(want)) == []


def test_spike_alerts_in_one_batch_equal_batch_spikes(spark, work):
    tx = _feed(spark, f"{work}/in", 1)
    alerts = ls.spike_alerts(ls.ledger_stream(spark, f"{work}/in"))
    ls.run_available(ls.file_sink_writer(alerts, f"{work}/spikes").option("checkpointLocation", f"{work}/c"))
    got = spark.read.parquet(f"{work}/spikes")
    want = trailing.spikes(tx)
    assert compare(_rows(got), got.columns, want.columns, _rows(want)) == []


def test_zscore_alerts_score_against_running_stats(spark, work):
    tx = _feed(spark, f"{work}/in", 1)
    writer = ls.zscore_alerts_writer(ls.ledger_stream(spark, f"{work}/in"), f"{work}/state", f"{work}/alerts", 3.0)
    ls.run_available(writer.option("checkpointLocation", f"{work}/c"))
    got = spark.read.parquet(f"{work}/alerts").drop("epoch")
    want = zscore.zscore_outliers(tx)
    assert compare(_rows(got), got.columns, want.columns, _rows(want)) == []


def test_stream_ingest_restart_appends_nothing_twice(spark, work, data_dir):
    from stakescope.plans import streams
    from stakescope.plans.jobs import read_ledger_store

    root = f"{data_dir}/sf0.001"
    first = streams.stream_ingest_ledger_inserts(spark, root, work=f"{work}/job").count()
    again = streams.stream_ingest_ledger_inserts(spark, root, work=f"{work}/job").count()
    store = read_ledger_store(spark, [f"{root}/ledger.parquet", f"{work}/job/ledger"])
    base = spark.read.parquet(f"{root}/ledger.parquet").count()
    assert first == again
    assert store.count() == base + first


def test_volatility_resumes_when_new_files_arrive(spark, work):
    rows = [(i, i % 4, (i * 53) % 700, T0, False) for i in range(1, 301)]
    first, later = ledger(spark, rows[:200]), ledger(spark, rows[150:])  # overlap repeats rows
    first.write.parquet(f"{work}/in/part=1")
    ckpt, out = f"{work}/ckpt", f"{work}/vol"

    def run():
        stream = ls.ledger_stream(spark, f"{work}/in/*")
        ls.run_available(ls.epoch_writer(ls.running_user_volatility(stream), out, "update", ["user_id"]).option("checkpointLocation", ckpt))

    run()
    later.write.parquet(f"{work}/in/part=2")
    run()
    got = ls.latest_rows(spark, out, ["user_id"]).select("user_id", "n_amounts", "std")
    want = metrics.user_volatility(first.unionByName(later)).select("user_id", "n_amounts", "std")
    assert compare(_rows(got), got.columns, want.columns, _rows(want)) == []
