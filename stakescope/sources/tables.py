"""Reading the wallet tables from Parquet with their declared types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from stakescope.schema import SCHEMAS


class TableNotFound(FileNotFoundError):
    """The store or the table asked for does not exist."""


def _compatible(stored: T.DataType, declared: T.DataType) -> bool:
    if stored == declared:
        return True
    integral = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
    if isinstance(declared, T.LongType) and isinstance(stored, integral):
        return True
    if isinstance(declared, T.IntegerType) and isinstance(stored, (T.ByteType, T.ShortType)):
        return True
    if isinstance(declared, T.DecimalType) and isinstance(stored, T.DecimalType):
        # Widening only: same scale and no fewer integer digits.
        return (
            stored.scale == declared.scale
            and stored.precision - stored.scale <= declared.precision - declared.scale
        )
    if isinstance(declared, T.StringType) and isinstance(stored, T.StringType):
        return True
    return False


def conform(df: DataFrame, schema: T.StructType, source: str) -> DataFrame:
    """Project ``df`` onto ``schema``: same names, declared types.

    Only lossless widenings are applied (int to bigint, a narrower decimal of
    the same scale).  A missing column or a type that would need rounding,
    truncation or a time-zone shift is an error rather than a silent change.
    """
    stored = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for field in schema.fields:
        if field.name not in stored:
            raise ValueError(f"{source}: column {field.name!r} is missing")
        kind = stored[field.name]
        if not _compatible(kind, field.dataType):
            raise TypeError(
                f"{source}: column {field.name!r} is {kind.simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
        c = F.col(field.name)
        if kind != field.dataType:
            c = c.cast(field.dataType)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def _located(spark: SparkSession, path: str) -> tuple:
    """The file system that holds ``path``, and the path in its terms."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on the file system the session reaches."""
    fs, hpath = _located(spark, path)
    return fs.exists(hpath)


def names_in(spark: SparkSession, path: str) -> list[str]:
    """Sorted names of the files and folders in ``path``; none if it is missing."""
    fs, hpath = _located(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath)) if fs.exists(hpath) else []


def write_marker(spark: SparkSession, path: str) -> None:
    """Create an empty file; a name that starts with ``_`` is no data to Spark's readers."""
    fs, hpath = _located(spark, path)
    fs.create(hpath, True).close()


def read_parquet_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read one declared table from a Parquet file or folder.

    ``table`` names the declared layout, a key of :data:`stakescope.schema.SCHEMAS`.
    """
    if table not in SCHEMAS:
        raise KeyError(f"unknown table {table!r}; known: {sorted(SCHEMAS)}")
    if not path_exists(spark, path):
        raise TableNotFound(f"table {table!r} not found at {path}")
    try:
        # Loads lie in folders of their own beside plain files.
        df = spark.read.option("recursiveFileLookup", "true").parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            # A first load that failed leaves a folder without data files.
            return spark.createDataFrame([], SCHEMAS[table])
        raise TableNotFound(f"table {table!r} at {path} cannot be read: {exc}") from exc
    return conform(df, SCHEMAS[table], f"{table} at {path}")


def table_path(root: str, table: str) -> str:
    """Location of ``table`` in a warehouse folder holding ``<table>.parquet``."""
    return f"{root.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read ``table`` from a warehouse folder laid out as ``<table>.parquet``."""
    return read_parquet_table(spark, table_path(root, table), table)
