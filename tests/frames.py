"""Small ledgers built by the tests; all values are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from stakescope.schema import ACCOUNTS_SCHEMA, INSERTS_SCHEMA, LEDGER_SCHEMA

T0 = dt.datetime(2025, 1, 1, 12, 0, 0)


def amounts_ledger(spark, amounts, user_id=1, same_time=False):
    """One user's transactions with ids from 1 and rising (or equal) dates."""
    rows = []
    for i, a in enumerate(amounts, start=1):
        when = T0 if same_time else T0 + dt.timedelta(minutes=i)
        rows.append((i, user_id, None if a is None else Decimal(str(a)), when, False))
    return spark.createDataFrame(rows, LEDGER_SCHEMA)


def ledger(spark, rows):
    return spark.createDataFrame(
        [(r[0], r[1], None if r[2] is None else Decimal(str(r[2])), r[3], r[4]) for r in rows], LEDGER_SCHEMA
    )


def accounts(spark, rows):
    return spark.createDataFrame(rows, ACCOUNTS_SCHEMA)


def inserts(spark, rows):
    return spark.createDataFrame(rows, INSERTS_SCHEMA)
