"""What happened to a key before each of its rows.

Most accounts fit one task, so :func:`with_past` takes them whole, with a single shuffle.
For a very active account time is cut into blocks, and a task holds one block of a
key: what happened within the last ``span`` lies in a row's own block or the one before
it, and longer histories come in as one summary per earlier day.

Figures on the last ``span`` are differences of two running figures, so a row costs the same however
much happened before it.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stakescope.functions.times import block_start, micros, span_micros
from stakescope.operators.dedup import distinct_transactions
from stakescope.operators.trailing import split_heavy, without_copies
from stakescope.staging import stage

DAY = span_micros(dt.timedelta(days=1))


def _within(figure: Column, order: WindowSpec, length: int) -> Column:
    """``figure``, a count or an exact sum, over what lies at most ``length`` before a row and not at its time."""
    past, older = (F.coalesce(figure.over(order.rangeBetween(Window.unboundedPreceding, -k)), F.lit(0)) for k in (1, length + 1))
    return past - older


def _with_figures(rows: DataFrame, events: DataFrame, on: str, at: str, length: int, figures: dict[str, tuple[Column, int]]) -> DataFrame:
    """``rows`` with ``figures`` on earlier ``events`` of their key, each within its own length of at most ``length``."""
    asked = rows.withColumn("_at", micros(F.col(at))).withColumn("_asked", F.lit(True))
    told = events.where("happened_at is not null").withColumn("_at", micros(F.col("happened_at"))).drop("happened_at")
    own = block_start(F.col("_at"), length)
    both = asked.withColumn("_block", own).unionByName(
        told.withColumn("_block", F.explode(F.array(own, own + length))), allowMissingColumns=True
    )
    order = Window.partitionBy(on, "_block").orderBy("_at")
    found = both.withColumns({name: _within(figure, order, span) for name, (figure, span) in figures.items()})
    return found.where("_asked").select(*rows.columns, *figures)


def with_recent(rows: DataFrame, events: DataFrame, on: str, at: str, span: dt.timedelta, count: str, total: str | None = None) -> DataFrame:
    """``rows`` with the number of ``events`` of their key at most ``span`` before them.

    Events at the very time of a row come too late for it.  ``rows`` and ``events`` both have
    the key ``on`` (NULL is a key like others); rows have their time in ``at``.  Events have
    ``happened_at`` and, if ``total`` names a column for their sum, ``value``.  Both
    figures are 0 for rows without a time.
    """
    length = span_micros(span)
    figures = {count: (F.count_if(F.col("_asked").isNull()), length)}
    if total:
        figures[total] = (F.sum("value"), length)
    return _with_figures(rows, events, on, at, length, figures)


def with_recent_kinds(rows: DataFrame, kinds: dict[str, tuple[DataFrame, dt.timedelta]], on: str, at: str) -> DataFrame:
    """:func:`with_recent` for several kinds of events, with a single shuffle of ``rows``.

    ``kinds`` has the events and the span of each column to add.
    """
    told = [events.select(on, "happened_at", F.lit(name).alias("_kind")) for name, (events, _) in kinds.items()]
    spans = {name: span_micros(span) for name, (_, span) in kinds.items()}
    figures = {name: (F.count_if(F.col("_kind") == name), span) for name, span in spans.items()}
    return _with_figures(rows, reduce(DataFrame.unionByName, told), on, at, max(spans.values()), figures)


def _deviation(n: Column, total: Column, squares: Column) -> Column:
    """Sample deviation from whole sums, exact but for the last steps unless 38 digits are exceeded."""
    whole = "decimal(38,0)"
    exact = F.try_subtract(F.try_multiply(n.cast("decimal(18,0)"), squares.cast(whole)), F.try_multiply(total.cast(whole), total.cast(whole)))
    rough = F.greatest(n * squares.cast("double") - F.pow(total.cast("double"), F.lit(2)), F.lit(0.0))
    return F.when(n > 1, F.sqrt(F.coalesce(exact.cast("double"), rough) / (n.cast("double") * (n - 1))))


def _parts() -> dict[str, Column]:
    """What a history is summed up by; transactions whose ``_at`` is NULL are in none."""
    cents = F.when(F.col("_at").isNotNull(), (F.col("amount") * 100).cast("decimal(12,0)"))
    return {
        "rows": F.count("_at"), "n": F.count(cents), "total": F.sum(cents),
        "squares": F.sum((cents * cents).cast("decimal(22,0)")), "last": F.max("_at"),
    }


def _history(rows: Column, n: Column, total: Column, squares: Column, last: Column) -> list[Column]:
    return [
        rows.alias("n_before"),
        F.when(n > 0, total.cast("double") / n / 100).alias("avg_before"),
        (_deviation(n, total, squares) / 100).alias("std_before"),
        ((F.col("_at") - last) / 1_000_000).alias("gap_seconds"),
    ]


def with_history(tx: DataFrame) -> DataFrame:
    """Distinct transactions with figures on all earlier ones of their user.

    Adds ``n_before``, ``avg_before`` and ``std_before`` (of the non-null amounts) and
    ``gap_seconds`` since the latest one.  Transactions at the same time do not
    see each other; one without a date has no history and is in none.  Users that are
    NULL count as one.
    """
    dated = tx.where("transaction_date is not null").withColumn("_at", micros(F.col("transaction_date")))
    dated = dated.withColumn("_day", block_start(F.col("_at"), DAY))
    parts = _parts()
    today = Window.partitionBy("user_id", "_day").orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)
    seen = dated.select("*", *[part.over(today).alias(f"_{name}") for name, part in parts.items()])
    earlier = Window.partitionBy("user_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = dated.groupBy("user_id", "_day").agg(*[part.alias(name) for name, part in parts.items()]).select(
        F.col("user_id").alias("_user"), F.col("_day").alias("_on"),
        *[(F.max(name) if name == "last" else F.sum(name)).over(earlier).alias(name) for name in parts],
    )
    joined = seen.join(days, F.col("user_id").eqNullSafe(F.col("_user")) & (F.col("_day") == F.col("_on")))

    def both(name: str) -> Column:
        return F.coalesce(name, F.lit(0)) + F.coalesce(f"_{name}", F.lit(0))

    figures = _history(*map(both, ("rows", "n", "total", "squares")), F.coalesce("_last", "last"))
    found = joined.select(*tx.columns, *figures)
    return found.unionByName(tx.where("transaction_date is null").withColumn("n_before", F.lit(0)), allowMissingColumns=True)


def with_past(tx: DataFrame, users: DataFrame) -> DataFrame:
    """Every distinct transaction with its :func:`with_history`, and ``n_day`` and ``sum_day`` of the last 24 hours.

    ``users`` has at most one row per ``user_id``; its other columns are added where there is one.
    """
    ordinary, heavy, _ = split_heavy(tx)
    # Both sides are dealt by user_id already, so this moves users only.
    found = _whole_users(ordinary).join(users, "user_id", "left")
    if heavy is None:
        return found
    rows = stage(distinct_transactions(heavy), "heavy-users")
    paid = rows.select("user_id", F.col("transaction_date").alias("happened_at"), F.col("amount").alias("value"))
    spread = with_recent(with_history(rows), paid, "user_id", "transaction_date", dt.timedelta(days=1), "n_day", "sum_day")
    few = users.join(F.broadcast(rows.select("user_id").distinct()), "user_id", "left_semi")
    spread = spread.withColumn("sum_day", F.col("sum_day").cast("decimal(20,2)")).join(F.broadcast(few), "user_id", "left")
    return found.unionByName(spread)


def _whole_users(tx: DataFrame) -> DataFrame:
    """:func:`with_past` of users that each fit one task."""
    rows = tx.repartition("user_id").withColumn("_at", micros(F.col("transaction_date")))
    by_time = Window.partitionBy("user_id").orderBy(F.col("_at").asc_nulls_first())
    rows = without_copies(rows, Window.partitionBy("user_id").orderBy(F.col("_at").asc_nulls_first(), "id"))
    parts = _parts()
    before = by_time.rangeBetween(Window.unboundedPreceding, -1)
    seen = rows.select(
        *tx.columns, "_at", *[part.over(before).alias(f"_{name}") for name, part in parts.items()],
        _within(parts["rows"], by_time, DAY).alias("n_day"), _within(parts["total"], by_time, DAY).alias("_paid"),
    )
    return seen.select(
        *tx.columns, *_history(*[F.col(f"_{name}") for name in parts]),
        "n_day", (F.col("_paid") / 100).cast("decimal(20,2)").alias("sum_day"),
    )
