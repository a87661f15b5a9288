"""Reading and loading tables through JDBC.

Reads are split into parallel range scans when a numeric partition column
and bounds are given; otherwise the database returns the table through one
connection.  Types are pinned with ``customSchema`` and timestamps are read
without zone, so nothing is shifted by the session time zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from stakescope.sources.tables import TableNotFound, conform
from stakescope.schema import SCHEMAS


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString().upper()}" for f in schema.fields)


def _reader(spark: SparkSession, url: str, properties: dict | None):
    reader = spark.read.format("jdbc").option("url", url).option("preferTimestampNTZ", "true")
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader


def jdbc_scan(
    spark: SparkSession, url: str, table: str, layout: str | None = None,
    properties: dict | None = None, partition_column: str | None = None,
    lower_bound: int | None = None, upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read a whole table; ``layout`` names a declared schema to conform to."""
    reader = _reader(spark, url, properties).option("dbtable", table)
    if layout is not None:
        reader = reader.option("customSchema", _ddl(SCHEMAS[layout]))
    if partition_column is not None:
        if lower_bound is None or upper_bound is None or num_partitions is None:
            raise ValueError("a partition column needs bounds and a partition count")
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    try:
        df = reader.load()
    except Exception as exc:
        raise TableNotFound(f"table {table!r} cannot be read from {url}: {exc}") from exc
    return conform(df, SCHEMAS[layout], f"{table} at {url}") if layout else df


def jdbc_query_scan(
    spark: SparkSession, url: str, query: str, properties: dict | None = None,
    partition_column: str | None = None, lower_bound: int | None = None,
    upper_bound: int | None = None, num_partitions: int | None = None,
) -> DataFrame:
    """Read the result of ``query``, run by the database, with its column types.

    With a partition column the query is wrapped as a derived table so that
    Spark can add one range predicate per partition.
    """
    if partition_column is None:
        reader = _reader(spark, url, properties).option("query", query)
        return reader.load()
    return jdbc_scan(
        spark, url, f"({query}) q", None, properties, partition_column,
        lower_bound, upper_bound, num_partitions,
    )
