"""The latest event at or before a moment, per key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_event(rows: DataFrame, events: DataFrame, on: str) -> DataFrame:
    """For each row, the latest event of its key at or before the row's time.

    ``rows`` has ``id``, ``on`` and ``at``; ``events`` has ``event_id``, ``on``
    and ``at``.  Returns ``id``, ``event_id`` and ``event_at`` for rows with such
    an event; of events at the same time, the highest ``event_id`` counts.  Rows
    and events with a NULL key or time match nothing.

    One task holds at most one day of a key: a key's earlier days come in as one
    event each.
    """
    event = F.struct(F.col("at"), F.col("event_id"))
    asked = rows.select(on, "at", "id", F.lit(None).cast(events.select(event.alias("e")).schema["e"].dataType).alias("event"))
    told = events.select(on, "at", F.lit(None).cast("bigint").alias("id"), event.alias("event"))
    both = asked.unionByName(told).where(F.col(on).isNotNull() & F.col("at").isNotNull()).withColumn("day", F.to_date("at"))
    # Rows at the same time as an event see it: the default frame takes in equal times.
    so_far = Window.partitionBy(on, "day").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    today = both.withColumn("today", F.max("event").over(so_far)).where(F.col("id").isNotNull()).select(on, "day", "id", "today")
    earlier = Window.partitionBy(on).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = both.groupBy(on, "day").agg(F.max("event").alias("last")).select(on, "day", F.max("last").over(earlier).alias("before"))
    found = today.join(days, [on, "day"]).withColumn("found", F.coalesce("today", "before")).where(F.col("found").isNotNull())
    return found.select("id", F.col("found.event_id").alias("event_id"), F.col("found.at").alias("event_at"))
