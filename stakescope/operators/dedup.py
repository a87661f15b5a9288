"""One row per transaction id.

The ledger extract repeats some rows: copies share the id and every other
column.  Each operator counts a transaction once, so it either drops the
copies itself or is told that its input is already unique (``unique=True``,
for example after :func:`stakescope.plans.jobs.write_clean_ledger`).

Dropping copies is a shuffle on ``id``.  Because copies are identical, a
row-local filter gives the same rows before or after it; operators that keep
few rows therefore filter first and shuffle only the survivors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def distinct_transactions(tx: DataFrame, unique: bool = False, key: str = "id") -> DataFrame:
    """``tx`` with one row per ``key``; a no-op when ``unique`` is true."""
    if unique:
        return tx
    return tx.dropDuplicates([key])


# Rows that a task of a large job takes at most, about.
TASK_ROWS = 250_000


def task_count(rows: DataFrame) -> int:
    """The number of tasks that bounds each one's share of ``rows``, however many there are."""
    return rows.count() // TASK_ROWS + 1


def distinct_in_parts(tx: DataFrame, key: str = "id") -> DataFrame:
    """:func:`distinct_transactions` of a stored table, in tasks whose memory does not grow with it."""
    return tx.repartition(task_count(tx), key).dropDuplicates([key])
