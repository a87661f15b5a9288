"""Appending rows to the transaction store as one load.

Two stores are supported: a Parquet folder and a JDBC table.  A Parquet
append goes through Spark's job commit, so a failed job adds no files.  A
JDBC append first writes a staging table in parallel and then moves it with
one ``INSERT ... SELECT`` statement, so a failed load adds no rows either.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from stakescope.sources.tables import conform
from stakescope.schema import SCHEMAS


def append_parquet(rows: DataFrame, path: str, layout: str = "ledger") -> None:
    """Append ``rows``, conformed to ``layout``, to the Parquet folder ``path``."""
    conform(rows, SCHEMAS[layout], "rows to append").write.mode("append").parquet(path)


def _execute(spark: SparkSession, url: str, properties: dict | None, statements: list[str]) -> None:
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in (properties or {}).items():
        if k != "driver":
            props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        for sql in statements:
            stmt.execute(sql)
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()


def append_jdbc(
    rows: DataFrame, url: str, table: str, layout: str = "ledger",
    properties: dict | None = None, batch_size: int = 10_000,
) -> None:
    """Append ``rows`` to ``table`` atomically through a staging table."""
    spark = rows.sparkSession
    staging = f"{table}_load_{uuid.uuid4().hex[:12]}".upper()
    # Spark creates the staging table with quoted lower-case column names.
    cols = ", ".join(f'"{f.name}"' for f in SCHEMAS[layout].fields)
    writer = (
        conform(rows, SCHEMAS[layout], "rows to append").write.format("jdbc")
        .option("url", url).option("dbtable", staging).option("batchsize", str(batch_size))
    )
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.mode("errorifexists").save()
    try:
        _execute(spark, url, properties, [f"INSERT INTO {table} ({cols}) SELECT {cols} FROM {staging}"])
    finally:
        _execute(spark, url, properties, [f"DROP TABLE {staging}"])
