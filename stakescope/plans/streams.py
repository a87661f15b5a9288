"""Streaming analyses over a warehouse folder, run until the feed is drained.

Each function streams a table of the warehouse folder, keeps its checkpoint
and outputs under ``work`` (by default a fresh folder under the cluster's
``spark.checkpoint.dir``) and returns the final result read back from the
sink.  Calling it again with the same ``work`` resumes from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stakescope.plans.jobs import LedgerIngest
from stakescope.plans.warehouse import DEFAULT_CENTRES
from stakescope.operators.ingest import LINE_KEY, first_arrivals
from stakescope.operators.metrics import DEFAULT_THRESHOLD
from stakescope.schema import ARRIVALS_SCHEMA
from stakescope.sources.tables import read_table, table_path
from stakescope.staging import scratch_path
from stakescope.streaming import ledger_streams as ls


def _work(spark: SparkSession, work: str | None, label: str) -> str:
    return (work or scratch_path(spark, label)).rstrip("/")


def stream_threshold_alerts(spark: SparkSession, root: str, threshold=DEFAULT_THRESHOLD, work: str | None = None) -> DataFrame:
    """Alerts for transactions above ``threshold``, written exactly once."""
    base = _work(spark, work, "stream-threshold")
    alerts = ls.threshold_alerts(ls.ledger_stream(spark, table_path(root, "ledger")), threshold)
    ls.run_available(
        ls.file_sink_writer(alerts, f"{base}/alerts").option("checkpointLocation", f"{base}/checkpoint")
    )
    return spark.read.parquet(f"{base}/alerts")


def stream_segment_assign(spark: SparkSession, root: str, centres=DEFAULT_CENTRES, work: str | None = None) -> DataFrame:
    """Nearest-centre cluster of every distinct arriving transaction."""
    base = _work(spark, work, "stream-segments")
    rows = ls.segment_assignments(ls.ledger_stream(spark, table_path(root, "ledger")), centres)
    ls.run_available(
        ls.file_sink_writer(rows, f"{base}/assigned").option("checkpointLocation", f"{base}/checkpoint")
    )
    return spark.read.parquet(f"{base}/assigned")


def stream_amount_stats(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Running count, mean and sample deviation; the latest figures."""
    base = _work(spark, work, "stream-stats")
    stats = ls.running_amount_stats(ls.ledger_stream(spark, table_path(root, "ledger")))
    ls.run_available(
        ls.epoch_writer(stats, f"{base}/stats", "complete", []).option("checkpointLocation", f"{base}/checkpoint")
    )
    return ls.latest_rows(spark, f"{base}/stats", []).select("n_amounts", "mean", "std")


def stream_user_volatility(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Running per-user count and sample deviation; each user's latest figures."""
    base = _work(spark, work, "stream-volatility")
    vol = ls.running_user_volatility(ls.ledger_stream(spark, table_path(root, "ledger")))
    ls.run_available(
        ls.epoch_writer(vol, f"{base}/users", "update", ["user_id"]).option("checkpointLocation", f"{base}/checkpoint")
    )
    return ls.latest_rows(spark, f"{base}/users", ["user_id"]).select("user_id", "n_amounts", "std")


def stream_spike_alerts(spark: SparkSession, root: str, factor: int = 5, lookback: int = 3, work: str | None = None) -> DataFrame:
    """Alerts for amounts above ``factor`` times the user's trailing mean.

    A micro-batch takes up to a gigabyte of files, which bounds what a task holds.
    """
    base = _work(spark, work, "stream-spikes")
    arriving = ls.ledger_stream(spark, table_path(root, "ledger"), bytes_per_trigger=1 << 30)
    alerts = ls.spike_alerts(arriving, factor, lookback)
    ls.run_available(
        ls.file_sink_writer(alerts, f"{base}/alerts").option("checkpointLocation", f"{base}/checkpoint")
    )
    return spark.read.parquet(f"{base}/alerts")


def stream_zscore_alerts(spark: SparkSession, root: str, cutoff: float = 3.0, work: str | None = None) -> DataFrame:
    """Alerts for z-scores above ``cutoff`` against the running statistics."""
    base = _work(spark, work, "stream-zscore")
    writer = ls.zscore_alerts_writer(
        ls.ledger_stream(spark, table_path(root, "ledger")), f"{base}/state", f"{base}/alerts", cutoff
    )
    ls.run_available(writer.option("checkpointLocation", f"{base}/checkpoint"))
    # A micro-batch run again after a crash may have written its alerts twice.
    return spark.read.parquet(f"{base}/alerts").drop("epoch").dropDuplicates(["id"])


def stream_ingest_ledger_inserts(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Load the insert feed continuously; the accepted lines over all batches.

    The ledger is the warehouse's extract plus the appends under ``work``.
    """
    base = _work(spark, work, "stream-ingest")
    job = LedgerIngest(
        spark, [table_path(root, "ledger")], f"{base}/ledger", table_path(root, "accounts"),
        f"{base}/registry", f"{base}/quarantine",
    )
    writer = ls.ingest_writer(ls.inserts_stream(spark, table_path(root, "ledger_inserts")), job)
    ls.run_available(writer.option("checkpointLocation", f"{base}/checkpoint"))
    return job.loaded()


def stream_ingest_late_copies(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Load a feed of three files, one after the other; the accepted lines with their ``file_no``.

    Only the first arrival of a line counts: later copies, also in later files,
    change nothing.
    """
    base = _work(spark, work, "late-copies")
    job = LedgerIngest(
        spark, [table_path(root, "ledger")], f"{base}/ledger", table_path(root, "accounts"),
        f"{base}/registry", f"{base}/quarantine",
    )
    names = [f"insert_file_{n}" for n in (1, 2, 3)]
    for name in names:
        arriving = ls.file_stream(spark, table_path(root, name), ARRIVALS_SCHEMA)
        writer = ls.ingest_writer(arriving, job, lambda batch: first_arrivals([batch]))
        ls.run_available(writer.option("checkpointLocation", f"{base}/checkpoint/{name}"))
    arrived = first_arrivals([read_table(spark, root, name) for name in names]).select(*LINE_KEY, "file_no")
    return job.loaded().join(arrived, list(LINE_KEY)).select(
        *LINE_KEY, "file_no", "id", "user_id", "amount", "transaction_date", "is_fraud"
    )
