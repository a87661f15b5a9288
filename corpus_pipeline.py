"""From raw documents to packed training sequences, in five stages.

Every stage gets what the one before kept, written down as Parquet.  All but
the last return the columns of the documents table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakescope.llm import decontaminate, near_dedup, packing, quality, substring_dedup
from stakescope.llm.tokens import tokenizer_path
from stakescope.staging import stage, temporary_tables


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass every quality rule."""
    return quality.good_documents(docs)


def keyed(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` as ``row``, each with a ``key`` of its own.

    That is its id, if all rows have one of their own.  Otherwise rows are numbered,
    and the numbers are written down, since another run may deal them anew.
    """
    rows, ids = docs.agg(F.count("*"), F.countDistinct("doc_id")).first()
    if rows == ids:
        return docs.select(F.col("doc_id").cast("long").alias("key"), F.struct("*").alias("row"))
    return stage(docs.select(F.monotonically_increasing_id().alias("key"), F.struct("*").alias("row")), "numbered")


def texts(rows: DataFrame) -> DataFrame:
    """What the operators look at: every row's key and text."""
    return rows.select(F.col("key").alias("doc_id"), F.col("row.text").alias("text"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id.

    Rows that share an id are compared by their texts like any others.  Rows
    without an id are compared with nothing and stay, as do texts without words.
    """
    rows = keyed(docs)
    with temporary_tables(spark) as keep:
        groups = near_dedup.near_duplicates(texts(rows.where("row.doc_id is not null"))).select(F.col("doc_id").alias("key"), "component_id")
        # The text settles which of several rows with the smallest id stays.
        ids = rows.select("key", F.col("row.doc_id").alias("own"), F.xxhash64("row.text").alias("digest"))
        first = ids.join(groups, "key").groupBy("component_id").agg(F.min(F.struct("own", "digest", "key")).alias("first"))
        kept = keep(first.select("first.key").union(rows.where("row.doc_id is null").select("key")))
    return rows.join(kept, "key", "left_semi").select("row.*")


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without passages of 50 words that occur more than once.

    Texts without such passages stay as they are.  Documents of which nothing is
    left go.
    """
    rows = keyed(docs)
    with temporary_tables(spark) as keep:
        found = substring_dedup.remove_repeats(texts(rows), window=50).where("n_removed > 0")
        cut = keep(found.select(F.col("doc_id").alias("key"), "kept"))
    joined = rows.join(cut, "key", "left").where("kept is null or kept <> ''")
    changed = {"text": F.coalesce("kept", "row.text"), "n_chars": F.when(F.col("kept").isNull(), F.col("row")["n_chars"]).otherwise(F.length("kept"))}
    return joined.select(*(changed[c].alias(c) if c in changed else F.col("row")[c].alias(c) for c in docs.columns))


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    rows = keyed(docs)
    with temporary_tables(spark) as keep:
        leaks = decontaminate.benchmark_leaks(texts(rows), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
        leaked = keep(leaks.select(F.col("doc_id").alias("key")).distinct())
    return rows.join(leaked, "key", "left_anti").select("row.*")


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document's pieces in training sequences."""
    return packing.pack_documents(docs, tokenizer_path("byte_bpe_50k.json"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", good_quality),
    ("near duplicates", one_of_each_group),
    ("repeated passages", without_repeats),
    ("benchmark passages", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; returns the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    with temporary_tables(spark) as keep:
        for name, work in STAGES:
            docs = stage(work(spark, docs, sf_dir), name.replace(" ", "-"))
        return keep(docs)
