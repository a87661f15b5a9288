"""Column expressions on timestamps without time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def micros(at: Column) -> Column:
    """Microseconds from the start of 1970 to ``at``, whatever the session's time zone."""
    days = F.datediff(F.to_date(at), F.lit("1970-01-01").cast("date")).cast("bigint")
    minutes = (days * 24 + F.hour(at)) * 60 + F.minute(at)
    return minutes * 60_000_000 + (F.extract(F.lit("SECOND"), at) * 1_000_000).cast("bigint")


def span_micros(span: dt.timedelta) -> int:
    """Length of ``span`` in microseconds."""
    return span // dt.timedelta(microseconds=1)


def block_start(at: Column, length: int) -> Column:
    """Start of the block of ``length`` that holds the whole number ``at``."""
    return at - F.pmod(at, F.lit(length))
