"""Ready-made analyses over a warehouse folder.

A warehouse folder holds one Parquet table per name (``ledger.parquet``,
``accounts.parquet``, ``ledger_inserts.parquet``, ``password_resets.parquet``,
``login_attempts.parquet``).  Each function here takes the session and that
folder, reads what it needs with the declared types and returns the result
as a lazy DataFrame.  Parameters keep the dashboard's defaults.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from stakescope.operators import accounts as acct
from stakescope.operators import ingest, integrity, metrics, paging, segments, trailing, zscore
from stakescope.plans import jobs, reports
from stakescope.schema import ACCOUNTS_COLUMNS, LEDGER_COLUMNS
from stakescope.sources.tables import read_table, table_path
from stakescope.staging import scratch_path, temporary_tables

T = TypeVar("T")

# Segment centres used when no fitted model is given: small, medium, large.
DEFAULT_CENTRES = (50.0, 500.0, 5000.0)

# The dashboard's query for the per-user benchmark, against the store's table.
LEDGER_USER_AMOUNT_SQL = "SELECT user_id, amount FROM transactions"


def _ledger(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ledger")


def ledger_scan(spark: SparkSession, root: str) -> DataFrame:
    """The whole ledger as stored, repeats included, with declared types."""
    return _ledger(spark, root)


def accounts_scan(spark: SparkSession, root: str) -> DataFrame:
    """The whole account table as stored, with declared types."""
    return read_table(spark, root, "accounts")


def ledger_query_scan(spark: SparkSession, root: str, query: str = LEDGER_USER_AMOUNT_SQL) -> DataFrame:
    """The result of ``query`` run by Spark SQL against the ledger as ``transactions``."""
    _ledger(spark, root).createOrReplaceTempView("transactions")
    return spark.sql(query)


def amount_stats(spark: SparkSession, root: str) -> DataFrame:
    return zscore.amount_stats(_ledger(spark, root))


def zscore_scores(spark: SparkSession, root: str) -> DataFrame:
    return zscore.zscore_scores(_ledger(spark, root))


def zscore_outliers(spark: SparkSession, root: str, cutoff: float = 3.0) -> DataFrame:
    return zscore.zscore_outliers(_ledger(spark, root), cutoff)


def zscore_outlier_count(spark: SparkSession, root: str, cutoff: float = 3.0) -> DataFrame:
    return zscore.zscore_outlier_count(_ledger(spark, root), cutoff)


def zscore_anomaly_report(spark: SparkSession, root: str, totals: Observation | None = None) -> DataFrame:
    return reports.zscore_anomaly_report(_ledger(spark, root), totals=totals)


def trailing_average(spark: SparkSession, root: str, lookback: int = 3) -> DataFrame:
    return trailing.trailing_average(_ledger(spark, root), lookback)


def spike_rows(spark: SparkSession, root: str, factor=5, lookback: int = 3) -> DataFrame:
    return trailing.spikes(_ledger(spark, root), factor, lookback)


def spike_count(spark: SparkSession, root: str) -> DataFrame:
    return trailing.spike_count(_ledger(spark, root))


def spike_anomaly_report(spark: SparkSession, root: str, totals: Observation | None = None) -> DataFrame:
    return reports.spike_anomaly_report(_ledger(spark, root), totals=totals)


def combined_anomaly_flags(spark: SparkSession, root: str) -> DataFrame:
    return reports.combined_anomaly_flags(_ledger(spark, root))


def ledger_dashboard_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.ledger_dashboard_summary(_ledger(spark, root))


def threshold_rows(spark: SparkSession, root: str, threshold=metrics.DEFAULT_THRESHOLD) -> DataFrame:
    return metrics.threshold_rows(_ledger(spark, root), threshold)


def threshold_count(spark: SparkSession, root: str, threshold=metrics.DEFAULT_THRESHOLD) -> DataFrame:
    return metrics.threshold_count(_ledger(spark, root), threshold)


def fraud_rule_label(spark: SparkSession, root: str, threshold=metrics.FRAUD_RULE_THRESHOLD) -> DataFrame:
    return metrics.fraud_rule_label(_ledger(spark, root), threshold)


def tax_rows(spark: SparkSession, root: str, rate: float = metrics.TAX_RATE) -> DataFrame:
    return metrics.tax_rows(_ledger(spark, root), rate)


def tax_summary(spark: SparkSession, root: str, rate: float = metrics.TAX_RATE) -> DataFrame:
    return metrics.tax_summary(_ledger(spark, root), rate)


def user_volatility_ranked(spark: SparkSession, root: str) -> DataFrame:
    return metrics.user_volatility_ranked(_ledger(spark, root))


def kmeans_centers(spark: SparkSession, root: str, k: int = 3, seed: int = 1) -> DataFrame:
    centres = segments.fit_centres(_ledger(spark, root), k=k, seed=seed)
    return segments.kmeans_centers(spark, centres)


def amount_segment_report(spark: SparkSession, root: str, k: int = 3, seed: int = 1) -> DataFrame:
    return reports.amount_segment_report(_ledger(spark, root), k=k, seed=seed)


def kmeans_assign(spark: SparkSession, root: str, centres=DEFAULT_CENTRES) -> DataFrame:
    return segments.kmeans_assign(_ledger(spark, root), centres)


def kmeans_tiers(spark: SparkSession, root: str, centres=DEFAULT_CENTRES) -> DataFrame:
    return segments.kmeans_tiers(_ledger(spark, root), centres)


def cluster_profile_fixed(spark: SparkSession, root: str, centres=DEFAULT_CENTRES) -> DataFrame:
    return segments.cluster_profile_fixed(_ledger(spark, root), centres)


def page_info(spark: SparkSession, root: str, page: int = 1, size: int = 25) -> DataFrame:
    return paging.page_info(_ledger(spark, root), page, size)


def ledger_page_view(
    spark: SparkSession, root: str, page: int = 1, size: int = 25, totals: Observation | None = None, directory: str | None = None
) -> DataFrame:
    """One page of the ledger; ``directory`` is a path written by :func:`stakescope.plans.jobs.write_page_directory`."""
    pages = spark.read.parquet(directory) if directory else None
    return reports.ledger_page_view(_ledger(spark, root), page, size, totals=totals, directory=pages)


def ledger_keyset_page(spark: SparkSession, root: str, after_id=None, size: int = 25) -> DataFrame:
    return paging.keyset_page(_ledger(spark, root), after_id, size).select(*LEDGER_COLUMNS)


def ledger_keyset_page_after(spark: SparkSession, root: str, after_id: int | None = None, size: int = 25) -> DataFrame:
    """The page after ``after_id``, by default after the middle one of all ids."""
    tx = _ledger(spark, root)
    if after_id is None:
        total = paging.page_info(tx).first()["total_rows"]
        after_id = paging.key_at(tx, (total + 1) // 2)
    return paging.keyset_page(tx, after_id, size).select(*LEDGER_COLUMNS)


def ledger_page_directory(spark: SparkSession, root: str, size: int = 25) -> DataFrame:
    return paging.page_directory(_ledger(spark, root), size)


def accounts_page_view(spark: SparkSession, root: str, page: int = 1, size: int = 20) -> DataFrame:
    rows = paging.page_rows(read_table(spark, root, "accounts"), page, size, unique=True)
    return rows.select(*ACCOUNTS_COLUMNS)


def orphan_transactions(spark: SparkSession, root: str) -> DataFrame:
    return integrity.orphan_transactions(_ledger(spark, root), read_table(spark, root, "accounts"))


def constraint_audit(spark: SparkSession, root: str) -> DataFrame:
    return integrity.constraint_audit(
        _ledger(spark, root), read_table(spark, root, "accounts"), read_table(spark, root, "ledger_inserts")
    )


def login_account_lookup(spark: SparkSession, root: str) -> DataFrame:
    return acct.login_account_lookup(read_table(spark, root, "login_attempts"), read_table(spark, root, "accounts"))


def password_reset_merge(spark: SparkSession, root: str) -> DataFrame:
    """Write the updated account table as a new version and return it."""
    return jobs.write_account_version(
        spark, table_path(root, "accounts"), table_path(root, "password_resets"),
        scratch_path(spark, "accounts-version"),
    )


def apply_defaults(spark: SparkSession, root: str) -> DataFrame:
    return ingest.apply_defaults(read_table(spark, root, "ledger_inserts"))


def assign_ids(spark: SparkSession, root: str) -> DataFrame:
    return ingest.line_ids(read_table(spark, root, "ledger_inserts"), _ledger(spark, root))


def quarantined_inserts(spark: SparkSession, root: str) -> DataFrame:
    return ingest.quarantined_lines(read_table(spark, root, "ledger_inserts"), read_table(spark, root, "accounts"))


def ledger_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Write the clean transaction table and return it read back."""
    return jobs.write_clean_ledger(spark, table_path(root, "ledger"), scratch_path(spark, "clean-ledger"))


def ledger_dedup_unique_reports(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Write the ledger once with unique ids and compute all dashboard views from that table.

    Beside the views' entries, which are returned, ``work`` gets the table itself
    (``ledger``), the amount segments (``segments``) and one row of ``figures``: the totals
    before any limit, the seconds that writing took, and the seconds that the totals take
    from the clean table and from the extract, where every view removes repeats.
    """
    base = (work or scratch_path(spark, "clean-views")).rstrip("/")
    took = {}

    def timed(name: str, job: Callable[[], T]) -> T:
        begin = time.monotonic()
        found = job()
        took[name] = time.monotonic() - begin
        return found

    table = f"clean_ledger_{uuid.uuid4().hex}"
    clean = timed("seconds_to_write", lambda: jobs.write_bucketed_ledger(spark, table_path(root, "ledger"), table, f"{base}/ledger"))
    reports.amount_segment_report(clean, unique=True).write.parquet(f"{base}/segments")
    with temporary_tables(spark) as keep:
        # The totals and the views need the same spikes, which cost more than all else.
        begin = time.monotonic()
        spikes = keep(trailing.spikes(clean, unique=True))
        figures = reports.ledger_dashboard_summary(clean, unique=True, spikes=spikes).first()
        took["seconds_clean"] = time.monotonic() - begin
        timed("seconds_with_repeats", lambda: reports.ledger_dashboard_summary(_ledger(spark, root)).first())
    spark.createDataFrame([figures.asDict() | took]).write.parquet(f"{base}/figures")
    return reports.all_views(clean, unique=True, spikes=spikes)


def ingest_ledger_inserts(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Validate and load the insert feed exactly once; the accepted lines.

    The ledger is the warehouse's extract plus appends under ``work``; the
    registry of processed lines and the quarantine table live there too.
    """
    base = (work or scratch_path(spark, "ingest")).rstrip("/")
    job = jobs.LedgerIngest(
        spark, [table_path(root, "ledger")], f"{base}/ledger", table_path(root, "accounts"),
        f"{base}/registry", f"{base}/quarantine",
    )
    return job.run(read_table(spark, root, "ledger_inserts"))


def generate_and_load_ledger(
    spark: SparkSession, root: str, n: int = 100_000, seed: int = 42, load_time=None,
    work: str | None = None,
) -> DataFrame:
    """Generate ``n`` administrator transactions and append them after the ledger."""
    base = (work or scratch_path(spark, "generated")).rstrip("/")
    when = load_time or _default_load_time()
    return jobs.generate_and_load(
        spark, [table_path(root, "ledger"), f"{base}/ledger"], f"{base}/ledger",
        n=n, seed=seed, load_time=when,
    )


def _default_load_time():
    import datetime as dt

    return dt.datetime.now().replace(microsecond=0)
