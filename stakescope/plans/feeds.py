"""Bookkeeping on received transaction lines after their first load.

Each function takes the session, a warehouse folder and ``work``, the folder of the
job's own tables (by default a fresh one under ``spark.checkpoint.dir``).  Running
a job again with the same ``work`` adds nothing twice.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from stakescope.functions.amounts import amount_above, clear_amount
from stakescope.operators import ingest, trailing, zscore
from stakescope.operators.joins import filter_by_keys
from stakescope.operators.metrics import DEFAULT_THRESHOLD
from stakescope.plans.jobs import read_ledger_store
from stakescope.sources.tables import names_in, read_table, table_path, write_marker
from stakescope.staging import scratch_path, stage, temporary_tables

FILES = ("insert_file_1", "insert_file_2", "insert_file_3")
LINE_KEY = list(ingest.LINE_KEY)


def finished_parts(spark: SparkSession, table: str) -> list[str]:
    """Folders of ``table`` whose writing was completed, the oldest name first."""
    return [f"{table}/{n.removeprefix('_finished-')}" for n in names_in(spark, table) if n.startswith("_finished-")]


def write_part(rows: DataFrame, table: str, name: str) -> str:
    """Add ``rows`` to ``table`` as the part ``name`` and return its folder.

    Readers see the part once it is complete, so a failed attempt leaves no rows.
    """
    part = f"{name}-{uuid.uuid4().hex}"
    rows.write.parquet(f"{table}/{part}")
    write_marker(rows.sparkSession, f"{table}/_finished-{part}")
    return f"{table}/{part}"


def part_once(spark: SparkSession, table: str, name: str, make: Callable[[], DataFrame]) -> str:
    """Folder of the part ``name`` of ``table``, made only if no earlier run completed it."""
    done = [p for p in finished_parts(spark, table) if p.startswith(f"{table}/{name}-")]
    return done[0] if done else write_part(make(), table, name)


def rescued_inserts(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Load quarantined lines whose amount is clear but spelt differently; return all lines rescued so far.

    Rescued lines are appended to ``work``/ledger, which keeps their line key and
    original text beside the ledger's columns.  The newest part of ``work``/quarantine
    lists what is left in quarantine.
    """
    base = (work or scratch_path(spark, "rescued")).rstrip("/")
    accounts, store = read_table(spark, root, "accounts"), f"{base}/ledger"
    with temporary_tables(spark):
        lines = ingest.distinct_lines(read_table(spark, root, "ledger_inserts"))
        refused = stage(ingest.validate_lines(lines, accounts).where("reason is not null"), "refused")
        clear = refused.where(F.col("reason") == ingest.BAD_AMOUNT).withColumn("amount", clear_amount(F.col("amount_text"))).drop("reason")
        clear = ingest.mark_unknown_users(clear.where("amount is not null"), accounts).where("not unknown").drop("unknown")
        old = finished_parts(spark, store)
        if old:
            clear = clear.join(spark.read.parquet(*old).select(*LINE_KEY), LINE_KEY, "left_anti")
        rows = ingest.apply_defaults(stage(clear, "clear-lines"), ("amount",))
        if not rows.isEmpty() or not old:
            ledger = read_ledger_store(spark, [table_path(root, "ledger"), *old])
            numbered = ingest.assign_ids(rows, ingest.largest_id(ledger))
            write_part(numbered.select(
                *LINE_KEY, "id", "user_id", "amount_text", "amount", "transaction_date", "is_fraud"
            ), store, "load")
        # Each load has its version of the quarantine; one that a failed run left out is written now.
        loads, versions = finished_parts(spark, store), finished_parts(spark, f"{base}/quarantine")
        if len(versions) < len(loads):
            left = refused.join(spark.read.parquet(*loads).select(*LINE_KEY), LINE_KEY, "left_anti")
            write_part(left.select(*LINE_KEY, "user_id", "amount_text", "received_at", "reason"), f"{base}/quarantine", f"version={len(loads):06d}")
    return spark.read.parquet(*finished_parts(spark, store))


def feed_corrections(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Make the ledger follow the latest delivery of each line; return all entries booked so far.

    A line delivered again with another user or amount is reversed as the ledger
    holds it and booked anew.  Deliveries without a valid amount or with an unknown user change
    nothing.  Entries are appended to ``work``/ledger, which also tells later runs what
    each line stands at.
    """
    base = (work or scratch_path(spark, "corrections")).rstrip("/")
    store = f"{base}/ledger"
    with temporary_tables(spark):
        files = [read_table(spark, root, name) for name in FILES]
        latest = ingest.first_and_last_deliveries(files, read_table(spark, root, "accounts"))
        old = finished_parts(spark, store)
        if old:
            booked = spark.read.parquet(*old).where("entry = 'booking'").groupBy(*LINE_KEY)
            stands = booked.agg(F.max_by(F.struct("user_id", "amount"), "id").alias("booked"))
            latest = latest.join(stands, LINE_KEY, "left").withColumn("held", F.coalesce("booked", "held"))
        entries = stage(ingest.correcting_entries(latest), "entries")
        if not entries.isEmpty() or not old:
            ledger = read_ledger_store(spark, [table_path(root, "ledger"), *old])
            numbered = ingest.assign_ids(entries, ingest.largest_id(ledger), (*LINE_KEY, "entry"))
            write_part(numbered.select(
                *LINE_KEY, "entry", "id", "user_id", "amount", "transaction_date", F.lit(False).alias("is_fraud")
            ), store, "load")
    return spark.read.parquet(*finished_parts(spark, store)).drop("is_fraud")


def _night_alerts(ledger: DataFrame, new: DataFrame) -> DataFrame:
    """The ``new`` transactions that a detector finds, judged against the whole ``ledger``.

    ``new`` has the ``mean`` and ``std`` of the ledger's amounts beside its own columns.
    """
    users = new.where("user_id is not null")
    related = filter_by_keys(ledger.where("user_id is not null"), users, "user_id")
    if users.count() < new.count():
        related = related.unionByName(ledger.where("user_id is null"))
    sums = trailing.trailing_sums(related).select("id", "_s", "_c")
    rows = new.join(sums, "id")
    amount = F.col("amount")
    tests = {
        "zscore": zscore.zscore(amount, F.col("mean"), F.col("std")) > 3,
        "spike": trailing.spike_test(amount, F.col("_s"), F.col("_c"), 5),
        "high": amount_above(amount, DEFAULT_THRESHOLD),
    }
    judged = rows.withColumns({name: F.coalesce(test, F.lit(False)) for name, test in tests.items()})
    return judged.where("zscore or spike or high").select("id", *LINE_KEY, "user_id", "amount", "transaction_date", *tests)


def nightly_alert_run(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Load one feed file a night and raise alerts on its new transactions; return all nights' alerts.

    Each night adds one part to the tables ``quarantine``, ``ledger`` and ``alerts``
    under ``work``.  Parts that are complete are not made again, so a failed night
    goes on where it stopped, and later nights change no earlier alert.
    """
    base = (work or scratch_path(spark, "nightly")).rstrip("/")
    accounts = read_table(spark, root, "accounts")
    known: list[DataFrame] = []
    loads = [table_path(root, "ledger")]
    alerts = []
    sums: dict[str, Row] = {}

    def stats() -> DataFrame:
        """Mean and deviation of all amounts so far; each load is read once for all nights."""
        for path in loads:
            if path not in sums:
                # Only the extract repeats rows.
                sums[path] = zscore.amount_sums(read_ledger_store(spark, [path]), unique=path != loads[0]).first()
        return zscore.stats_of_sums(spark, sums.values())

    for night, name in enumerate(FILES, 1):
        part = f"night={night}"

        def received() -> DataFrame:
            lines = ingest.first_arrivals([read_table(spark, root, name)])
            for keys in known:
                lines = lines.join(keys, LINE_KEY, "left_anti")
            return ingest.validate_lines(stage(lines, "arrivals"), accounts)

        def rejected() -> DataFrame:
            return received().where("reason is not null").select(*LINE_KEY, "user_id", "amount_text", "received_at", "reason")

        def accepted() -> DataFrame:
            base_id = ingest.largest_id(read_ledger_store(spark, loads))
            return ingest.accepted_rows(received(), base_id, ("arrival_id", *LINE_KEY))

        with temporary_tables(spark):
            refused = spark.read.parquet(part_once(spark, f"{base}/quarantine", part, rejected))
            loads.append(added := part_once(spark, f"{base}/ledger", part, accepted))
            new = spark.read.parquet(added)
            known += [refused.select(*LINE_KEY), new.select(*LINE_KEY)]
            found = part_once(spark, f"{base}/alerts", part, lambda: _night_alerts(
                read_ledger_store(spark, loads), zscore.with_global_stats(new, stats())
            ))
        alerts.append(spark.read.parquet(found).select(F.lit(night).alias("night"), "*"))
    return reduce(DataFrame.unionByName, alerts)
