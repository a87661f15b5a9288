"""Jobs that write: the clean ledger, loads, ingestion and account versions.

Every job takes its input and output locations as arguments and returns the
written result read back, so a caller sees what the store holds.
"""

from __future__ import annotations

import datetime as dt
import uuid
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stakescope.operators import accounts as acct
from stakescope.operators import ingest, paging
from stakescope.operators.dedup import distinct_in_parts, distinct_transactions
from stakescope.operators.synth import synthetic_transactions
from stakescope.schema import LEDGER_COLUMNS, PASSWORD_HASH_MAX, ROLE_MAX, SCHEMAS, USERNAME_MAX
from stakescope.sources.sinks import append_parquet
from stakescope.sources.tables import TableNotFound, names_in, path_exists, read_parquet_table, write_marker
from stakescope.staging import stage, temporary_tables


def write_clean_ledger(spark: SparkSession, ledger_path: str, out_path: str) -> DataFrame:
    """Write one row per transaction id to ``out_path`` and return it read back.

    The clean table is sorted by id within its files, so later readers can
    skip row groups by id and use ``unique=True`` on every operator.
    """
    tx = read_parquet_table(spark, ledger_path, "ledger")
    clean = distinct_transactions(tx).sortWithinPartitions("id")
    clean.write.mode("errorifexists").parquet(out_path)
    return read_parquet_table(spark, out_path, "ledger")


def write_bucketed_ledger(spark: SparkSession, ledger_path: str, table: str, path: str, buckets: int | None = None) -> DataFrame:
    """Write one row per transaction id as the catalog table ``table`` at ``path``, bucketed by id.

    Readers need no shuffle on id any more: not to drop repeats, and not to
    match a later load with the table.  ``buckets`` is the session's number of shuffle
    partitions unless given.
    """
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    clean = distinct_transactions(read_parquet_table(spark, ledger_path, "ledger").repartition(buckets, "id"))
    clean.write.bucketBy(buckets, "id").sortBy("id").option("path", path).saveAsTable(table)
    return spark.table(table)


def write_page_directory(tx: DataFrame, path: str, size: int = 25, unique: bool = False) -> DataFrame:
    """Write the key range of every page to ``path``, sorted, so that a reader opens only the part with its page."""
    with temporary_tables(tx.sparkSession):
        paging.page_directory(tx, size, unique=unique).repartitionByRange("page").sortWithinPartitions("page").write.parquet(path)
    return tx.sparkSession.read.parquet(path)


def read_ledger_store(spark: SparkSession, paths: list[str]) -> DataFrame:
    """The ledger held in several Parquet locations (a base extract and appends)."""
    frames = [read_parquet_table(spark, p, "ledger") for p in paths if path_exists(spark, p)]
    if not frames:
        raise TableNotFound(f"no ledger found at any of {paths}")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def generate_and_load(
    spark: SparkSession, ledger_paths: list[str], target: str, n: int = 100_000,
    lo: Decimal = Decimal("10.00"), hi: Decimal = Decimal("5000.00"), seed: int = 42,
    load_time: dt.datetime | None = None,
) -> DataFrame:
    """Generate ``n`` administrator transactions after the largest id and append them.

    Returns the appended rows as written.  Each run appends again.
    """
    ledger = read_ledger_store(spark, ledger_paths)
    base = ingest.largest_id(ledger)
    rows = synthetic_transactions(spark, n, base, lo, hi, seed, load_time)
    run = f"{target.rstrip('/')}/load={uuid.uuid4().hex}"
    append_parquet(rows, run)
    return read_parquet_table(spark, run, "ledger")


def write_account_version(spark: SparkSession, accounts_path: str, resets_path: str, out_path: str) -> DataFrame:
    """Apply the resets and write the account table as a new version at ``out_path``."""
    accounts = read_parquet_table(spark, accounts_path, "accounts")
    resets = read_parquet_table(spark, resets_path, "password_resets")
    with temporary_tables(spark):
        acct.password_reset_merge(accounts, resets).write.mode("errorifexists").parquet(out_path)
    return read_parquet_table(spark, out_path, "accounts")


OUTCOME_SCHEMA = (
    "batch_id bigint, line_no int, id bigint, user_id bigint, amount decimal(10,2), transaction_date timestamp_ntz, "
    "is_fraud boolean, amount_text string, received_at timestamp_ntz, reason string"
)


def _read_outcomes(spark: SparkSession, path: str) -> DataFrame:
    """Registered or quarantined lines below ``path``; a folder that a failed write left empty has none."""
    return spark.read.schema(OUTCOME_SCHEMA).option("recursiveFileLookup", "true").parquet(path)


# Neighbouring batches whose keys share a folder.
BATCH_GROUP = 1000


def _batch_group() -> Column:
    return F.floor(F.col("batch_id") / BATCH_GROUP)


class LedgerIngest:
    """Exactly-once loading of insert lines into a Parquet ledger.

    State lives in ``registry``: for every processed line, its outcome (new
    id and ledger columns, or the rejection reason) under one folder per run.
    A run registers its lines *before* touching the ledger and quarantine, and
    leaves a marker once both are written.  Later runs first complete runs
    without a marker (their rows are looked up by id and line key), so a run that
    failed half way is finished without loss or duplicates, and finished runs
    are not looked at again.

    Lines seen before are never loaded twice.  Their keys are kept in folders of
    :data:`BATCH_GROUP` neighbouring batches beside the registry, and a run opens
    only the folders that its own lines belong to, however long the history is.
    """

    def __init__(self, spark: SparkSession, ledger_paths: list[str], target: str,
                 accounts_path: str, registry: str, quarantine: str):
        self.spark = spark
        self.ledger_paths = list(ledger_paths)
        self.target = target.rstrip("/")
        self.accounts_path = accounts_path
        self.registry = registry.rstrip("/")
        self.quarantine = quarantine.rstrip("/")
        self.keys = f"{self.registry}-keys"

    def _ledger(self) -> DataFrame:
        return read_ledger_store(self.spark, [*self.ledger_paths, self.target])

    def _registered(self) -> DataFrame | None:
        if not path_exists(self.spark, self.registry):
            return None
        return _read_outcomes(self.spark, self.registry)

    def _file_keys(self, outcome: DataFrame) -> None:
        """Add the keys of processed lines to their folders; keys filed twice do no harm."""
        filed = outcome.select(*ingest.LINE_KEY, _batch_group().alias("batches"))
        filed.repartition("batches").write.mode("append").partitionBy("batches").parquet(self.keys)

    def _known_keys(self, lines: DataFrame) -> DataFrame | None:
        """Keys of processed lines, from the folders that ``lines`` belong to."""
        groups = [r[0] for r in lines.select(_batch_group()).distinct().collect()]
        paths = [p for g in groups if path_exists(self.spark, p := f"{self.keys}/batches={g}")]
        return self.spark.read.schema("batch_id bigint, line_no int").parquet(*paths) if paths else None

    def _resume(self) -> None:
        """Complete the runs that stopped after registering their lines."""
        if path_exists(self.spark, self.registry) and not path_exists(self.spark, self.keys):
            self._file_keys(self._registered())
        names = set(names_in(self.spark, self.registry))
        for run in sorted(n for n in names if n.startswith("run=") and f"_finished-{n}" not in names):
            outcome = _read_outcomes(self.spark, f"{self.registry}/{run}")
            low = outcome.agg(F.min("id")).first()[0]
            accepted, rejected = outcome.where("reason is null"), outcome.where("reason is not null")
            if low is not None:
                accepted = accepted.join(self._ledger().where(F.col("id") >= low).select("id"), "id", "left_anti")
            if path_exists(self.spark, self.quarantine):
                rejected = rejected.join(_read_outcomes(self.spark, self.quarantine), list(ingest.LINE_KEY), "left_anti")
            self._write(run, accepted, rejected)

    def _write(self, run: str, accepted: DataFrame, rejected: DataFrame) -> None:
        """Bring the outcome of ``run`` to the ledger and the quarantine, then mark it finished."""
        self._file_keys(_read_outcomes(self.spark, f"{self.registry}/{run}"))
        if not accepted.isEmpty():
            append_parquet(accepted.select(*LEDGER_COLUMNS), f"{self.target}/load={uuid.uuid4().hex}")
        if not rejected.isEmpty():
            rejected.select(
                *ingest.LINE_KEY, "user_id", "amount_text", "received_at", "reason"
            ).write.mode("append").parquet(self.quarantine)
        write_marker(self.spark, f"{self.registry}/_finished-{run}")

    def run(self, lines: DataFrame) -> DataFrame:
        """Process ``lines``; return the accepted rows registered by this run."""
        with temporary_tables(self.spark):
            return self._run(lines)

    def _run(self, lines: DataFrame) -> DataFrame:
        self._resume()
        accounts = read_parquet_table(self.spark, self.accounts_path, "accounts")
        distinct = stage(ingest.distinct_lines(lines), "received-lines")
        known = self._known_keys(distinct)
        if known is not None:
            distinct = stage(distinct.join(known, list(ingest.LINE_KEY), "left_anti"), "new-lines")
        checked = stage(ingest.validate_lines(distinct, accounts), "checked-lines")
        # All earlier runs are finished by now, so the ledger holds every id that was given.
        accepted = ingest.accepted_rows(checked, ingest.largest_id(self._ledger()))
        rejected = checked.where("reason is not null")
        outcome = accepted.unionByName(rejected, allowMissingColumns=True)
        run = f"run={uuid.uuid4().hex}"
        outcome.select(*[f.split()[0] for f in OUTCOME_SCHEMA.split(", ")]).write.parquet(f"{self.registry}/{run}")
        outcome = _read_outcomes(self.spark, f"{self.registry}/{run}")
        self._write(run, outcome.where("reason is null"), outcome.where("reason is not null"))
        return _loaded(outcome)

    def loaded(self) -> DataFrame:
        """Every accepted line registered so far, over all runs."""
        registered = self._registered()
        if registered is None:
            raise TableNotFound(f"nothing registered at {self.registry}")
        return _loaded(registered)


def _loaded(outcome: DataFrame) -> DataFrame:
    return outcome.where("reason is null").select(*ingest.LINE_KEY, *LEDGER_COLUMNS)


def load_arrivals(files: list[DataFrame], accounts: DataFrame, ledger: DataFrame, target: str) -> DataFrame:
    """Load lines that arrived in several files after ``ledger``; return the new transactions.

    Ids follow the largest ledger id in the order of arrival.  Writes
    ``target``/ledger and ``target``/quarantine, which must not exist yet.
    """
    with temporary_tables(ledger.sparkSession):
        lines = stage(ingest.first_arrivals(files), "arrivals")
        checked = stage(ingest.validate_lines(lines, accounts), "checked-lines")
        checked.where("reason is not null").write.parquet(f"{target}/quarantine")
        rows = ingest.accepted_rows(checked, ingest.largest_id(ledger), ("file_no", "arrival_id", *ingest.LINE_KEY))
        append_parquet(rows, f"{target}/ledger")
    return read_parquet_table(ledger.sparkSession, f"{target}/ledger", "ledger")


def append_rows(spark: SparkSession, ledger_paths: list[str], target: str, rows: DataFrame) -> DataFrame:
    """Append ``rows`` below ``target`` as one load; return the whole ledger read back."""
    append_parquet(rows, f"{target.rstrip('/')}/load={uuid.uuid4().hex}")
    return read_ledger_store(spark, [*ledger_paths, target])


def load_store(spark: SparkSession, accounts_path: str, ledger_path: str, store: str) -> DataFrame:
    """Load accounts, then transactions, into the two-table store at ``store``.

    Rows that break a declared rule are set aside with their ``reason``; a
    refused account takes its transactions with it.  Each load has a folder of its
    own with the tables ``accounts`` and ``ledger``, split into ``refused=false``
    and ``refused=true``.  A load counts once it has its marker, so a failed one
    leaves nothing behind that readers see.  Rows whose id was dealt with before
    are not loaded again.

    Returns ``source``, ``id`` and ``reason`` of all rows in the store.
    """
    schemas = {t: f"{', '.join(f'{c.name} {c.dataType.simpleString()}' for c in SCHEMAS[t])}, reason string, refused boolean" for t in ("accounts", "ledger")}
    names = set(names_in(spark, store))
    done = [f"{store}/{n}" for n in sorted(names) if f"_finished-{n}" in names]

    def held(table: str, loads: list[str]) -> DataFrame:
        frames = [spark.read.schema(schemas[table]).parquet(f"{path}/{table}") for path in loads]
        return reduce(DataFrame.unionByName, frames, spark.createDataFrame([], schemas[table]))

    load = f"load={uuid.uuid4().hex}"
    reason = F.when(F.col("username").isNull(), "username_null")
    for column, most in (("username", USERNAME_MAX), ("password_hash", PASSWORD_HASH_MAX), ("role", ROLE_MAX)):
        reason = reason.when(F.char_length(column) > most, f"{column}_long")
    accounts = read_parquet_table(spark, accounts_path, "accounts").join(held("accounts", done).select("id"), "id", "left_anti")
    accounts = accounts.withColumn("reason", reason).withColumn("refused", F.col("reason").isNotNull())
    accounts.write.partitionBy("refused").parquet(f"{store}/{load}/accounts")

    known = held("accounts", [*done, f"{store}/{load}"]).where("not refused")
    rows = distinct_in_parts(read_parquet_table(spark, ledger_path, "ledger"))
    rows = rows.join(held("ledger", done).select("id"), "id", "left_anti")
    with temporary_tables(spark):
        rows = ingest.mark_unknown_users(stage(rows, "new-rows"), known).withColumnRenamed("unknown", "refused")
        rows = rows.withColumn("reason", F.when(F.col("refused"), "user_unknown"))
        rows.write.partitionBy("refused").parquet(f"{store}/{load}/ledger")
    write_marker(spark, f"{store}/_finished-{load}")
    done.append(f"{store}/{load}")
    return reduce(DataFrame.unionByName, [
        held(table, done).select(F.lit(table).alias("source"), "id", "reason") for table in schemas
    ])
