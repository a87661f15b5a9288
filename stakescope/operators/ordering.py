"""Dense 1-based positions in a global order, without a single task.

``row_number()`` over an unpartitioned window moves every row to one task.
Here the rows are range-partitioned on the full order instead, numbered
inside each partition, and shifted by the sizes of the partitions before
them.  The partition sizes form a table with one row per partition, so it is
bounded by the shuffle partition count and safe to broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stakescope.staging import stage

# monotonically_increasing_id() keeps the partition index above bit 33.
_PARTITION_SHIFT = 33


def number_rows(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add ``name``: 1, 2, 3, ... following ``order``.

    ``order`` must be a total order (end it with a unique key); otherwise
    tied rows are numbered in an unspecified but consistent way.
    """
    ranged = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_pos", F.monotonically_increasing_id())
    )
    # The range boundaries are sampled per execution; staging fixes them so
    # that the size table and the rows below agree.
    fixed = stage(ranged, "positions")
    part = F.shiftright(F.col("_pos"), _PARTITION_SHIFT)
    sizes = fixed.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset")
    )
    local = F.col("_pos") - F.shiftleft(F.col("_part"), _PARTITION_SHIFT)
    return (
        fixed.withColumn("_part", part)
        .join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_offset") + local + F.lit(1))
        .drop("_part", "_offset", "_pos")
    )
