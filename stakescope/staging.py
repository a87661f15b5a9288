"""Cutting lineage through the shared checkpoint folder.

Some operators need the same intermediate result twice, with a value that is
only stable inside one execution (a range-partition index, for example).  They
write it once as a Parquet table under the cluster's ``spark.checkpoint.dir``
and read it back, so a lost executor can never make the two uses disagree.

Results may read such tables later than the function that made them returns.  So
whoever uses the results says when that is over: everything staged within a
:func:`temporary_tables` block is deleted when the block ends.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# The paths made in each open block of this thread, the innermost last.
_open = threading.local()


def _blocks() -> list[list[str]]:
    if not hasattr(_open, "blocks"):
        _open.blocks = []
    return _open.blocks


def scratch_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises a clear error when the session names none: a machine-local
    default would break as soon as the job runs on more than one host.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; stakescope writes intermediate "
            "tables there and needs a folder that every executor can reach"
        )
    return root.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unused path under the shared folder for this application."""
    app = spark.sparkContext.applicationId
    path = f"{scratch_root(spark)}/stakescope/{app}/{label}-{uuid.uuid4().hex}"
    if _blocks():
        _blocks()[-1].append(path)
    return path


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the shared folder and return it read back.

    The result no longer depends on the lineage of ``df``: every later use
    sees the same rows, even after executors are lost.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete all that this thread stages within the block once the block ends.

    The block gets a function that writes a result down for use after it; that
    table belongs to the block around this one, if there is any::

        with temporary_tables(spark) as keep:
            found = keep(some_job(spark, root))
    """
    own: list[str] = []
    _blocks().append(own)

    def keep(df: DataFrame) -> DataFrame:
        depth = next(n for n, block in enumerate(_blocks()) if block is own)
        inner = _blocks()[depth:]
        del _blocks()[depth:]
        try:
            return stage(df, "kept")
        finally:
            _blocks().extend(inner)

    try:
        yield keep
    finally:
        _blocks().pop()
        for path in own:
            place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(place, True)
