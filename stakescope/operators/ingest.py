"""Validating and preparing received transaction lines.

A line of the insert feed is named by ``(batch_id, line_no)``.  Lines can
arrive more than once (exact copies, or whole batches sent again later);
every copy counts once and takes the earliest ``received_at``.  A NULL in
``transaction_date`` or ``is_fraud`` means the sender left the column out,
so the table default applies: the insert time and false.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stakescope.functions.amounts import amount_text_valid, parse_amount_text
from stakescope.operators.joins import MAX_BROADCAST_KEYS, hot_key_join
from stakescope.operators.ordering import number_rows
from stakescope.schema import AMOUNT_TYPE, DEFAULT_IS_FRAUD
from stakescope.staging import stage

LINE_KEY = ("batch_id", "line_no")
LINE_ORDER = ("received_at", "batch_id", "line_no")

BAD_AMOUNT = "bad_amount"
UNKNOWN_USER = "unknown_user"


def apply_defaults(lines: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Fill omitted ``transaction_date`` (with ``received_at``) and ``is_fraud`` (false).

    ``carry`` names extra columns to keep.
    """
    return lines.select(
        "batch_id", "line_no", "user_id", "amount_text",
        F.coalesce(F.col("is_fraud"), F.lit(DEFAULT_IS_FRAUD)).alias("is_fraud"),
        F.coalesce(F.col("transaction_date"), F.col("received_at")).alias("transaction_date"),
        "received_at", *carry,
    )


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per line: the copy received first, with its ``received_at``.

    The minimum of a struct led by ``received_at`` picks the earliest copy
    (ties by content), as a partial aggregate on the line key.
    """
    first = F.min(
        F.struct("received_at", "user_id", "amount_text", "is_fraud", "transaction_date")
    ).alias("_f")
    return lines.groupBy(*LINE_KEY).agg(first).select(
        *LINE_KEY, "_f.user_id", "_f.amount_text", "_f.is_fraud", "_f.transaction_date", "_f.received_at"
    )


def _arrivals(files: list[DataFrame]) -> DataFrame:
    """All rows of ``files``, with their ``file_no`` from 1."""
    return reduce(DataFrame.unionByName, [f.withColumn("file_no", F.lit(n)) for n, f in enumerate(files, 1)])


def first_arrivals(files: list[DataFrame]) -> DataFrame:
    """One row per line of several files: its copy that arrived first.

    That is the copy in the earliest file, there with the lowest ``arrival_id``.
    Adds ``file_no``, counted from 1.
    """
    rows = _arrivals(files)
    values = ["file_no", "arrival_id", "user_id", "amount_text", "is_fraud", "transaction_date", "received_at"]
    return rows.groupBy(*LINE_KEY).agg(F.min(F.struct(*values)).alias("_f")).select(*LINE_KEY, "_f.*")


def unknown_users(lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """Distinct non-null ``user_id`` of ``lines`` that are no account id."""
    users = lines.where(F.col("user_id").isNotNull()).select("user_id").distinct()
    ids = accounts.select(F.col("id").alias("user_id")).where(F.col("user_id").isNotNull())
    return users.join(ids, "user_id", "left_anti")


def mark_unknown_users(lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """``lines`` with ``unknown``: true where a non-null user is no account id.

    Unknown users are found on distinct ids and joined back by
    broadcast when few, so a hot account is never shuffled to one task.
    """
    missing = stage(unknown_users(lines, accounts), "unknown-users").withColumn("unknown", F.lit(True))
    if missing.count() <= MAX_BROADCAST_KEYS:
        flagged = lines.join(F.broadcast(missing), "user_id", "left")
    else:
        flagged = hot_key_join(lines, missing, "user_id", "left")
    return flagged.withColumn("unknown", F.coalesce(F.col("unknown"), F.lit(False)))


def validate_lines(lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """``lines`` with ``reason``: NULL when accepted, else why it is rejected.

    ``bad_amount`` takes precedence over ``unknown_user``; a NULL user is no
    reason.
    """
    reason = (
        F.when(~amount_text_valid(F.col("amount_text")), F.lit(BAD_AMOUNT))
        .when(F.col("unknown"), F.lit(UNKNOWN_USER))
    )
    return mark_unknown_users(lines, accounts).withColumn("reason", reason).drop("unknown")


def quarantined_lines(lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """Rejected distinct lines with ``reason``, ``amount_text`` as received."""
    checked = validate_lines(distinct_lines(lines), accounts)
    return checked.where(F.col("reason").isNotNull()).select(
        "batch_id", "line_no", "user_id", "amount_text", "received_at", "reason"
    )


def largest_id(ledger: DataFrame) -> DataFrame:
    """One row, ``max_id``: the largest ledger id, 0 for an empty ledger."""
    return ledger.agg(F.coalesce(F.max("id"), F.lit(0)).cast("bigint").alias("max_id"))


def assign_ids(lines: DataFrame, base: DataFrame, order=LINE_ORDER) -> DataFrame:
    """``lines`` plus ``id = max_id + position``, positions from 1 in ``order``.

    ``base`` is a one-row frame with ``max_id``; it is broadcast.  Positions
    come from :func:`stakescope.operators.ordering.number_rows`, so they do
    not depend on how the rows are spread and need no single task.
    """
    numbered = number_rows(lines, [F.col(c).asc() for c in order], "_position")
    return numbered.crossJoin(F.broadcast(base.select("max_id"))).withColumn(
        "id", F.col("max_id") + F.col("_position")
    ).drop("max_id", "_position")


def line_ids(lines: DataFrame, ledger: DataFrame) -> DataFrame:
    """Every distinct line with a new dense id after the ledger's largest id."""
    numbered = assign_ids(distinct_lines(lines).select(*LINE_KEY, "received_at"), largest_id(ledger))
    return numbered.select(*LINE_KEY, "id")


def accepted_rows(checked: DataFrame, base: DataFrame, order=LINE_ORDER) -> DataFrame:
    """The accepted lines of :func:`validate_lines`, ready for the ledger.

    Defaults are filled in, amounts parsed, and ids follow ``base`` (one row with
    ``max_id``) in ``order``.
    """
    carry = tuple(c for c in order if c not in LINE_ORDER)
    good = apply_defaults(checked.where(F.col("reason").isNull()), carry)
    numbered = assign_ids(good.withColumn("amount", parse_amount_text(F.col("amount_text"))), base, order)
    return numbered.select(
        *LINE_KEY, "id", "user_id", "amount", "transaction_date", "is_fraud", "amount_text", "received_at"
    )


def first_and_last_deliveries(files: list[DataFrame], accounts: DataFrame) -> DataFrame:
    """What the first and the last valid delivery of each line say, as ``held`` and ``latest``.

    Deliveries are ordered by file, then ``arrival_id``.  One without a valid amount or with
    an unknown user does not count: ``held`` is NULL if the very first one is such.
    """
    rows = mark_unknown_users(_arrivals(files), accounts).withColumn("amount", parse_amount_text(F.col("amount_text")))
    counts = F.col("amount").isNotNull() & ~F.col("unknown")
    place = F.struct("file_no", "arrival_id")
    return rows.groupBy(*LINE_KEY).agg(
        F.min_by(F.when(counts, F.struct("user_id", "amount")), place).alias("held"),
        F.max_by(F.struct("user_id", "amount", "received_at"), F.when(counts, place)).alias("latest"),
    )


def correcting_entries(lines: DataFrame) -> DataFrame:
    """The entries that turn what is ``held`` of each line into its ``latest`` delivery.

    A ``reversal`` takes back the held amount from its user, and a ``booking`` enters the
    latest one.  Lines that stand as delivered have none; lines of which nothing
    is held have no reversal.
    """
    held, latest = F.col("held"), F.col("latest")
    same = held.isNotNull() & held["user_id"].eqNullSafe(latest["user_id"]) & (held["amount"] == latest["amount"])

    def entry(kind: str, user: Column, amount: Column) -> Column:
        return F.struct(
            F.lit(kind).alias("entry"), user.alias("user_id"), amount.cast(AMOUNT_TYPE).alias("amount"),
            latest["received_at"].alias("transaction_date"),
        )

    entries = F.array(
        F.when(held.isNotNull(), entry("reversal", held["user_id"], -held["amount"])),
        entry("booking", latest["user_id"], latest["amount"]),
    )
    changed = lines.where(latest.isNotNull() & ~F.coalesce(same, F.lit(False)))
    return changed.select(*LINE_KEY, F.explode(F.array_compact(entries)).alias("e")).select(*LINE_KEY, "e.*")
