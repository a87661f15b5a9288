"""Training-data jobs over a folder of Parquet tables.

The folder holds ``documents.parquet``, ``pages.parquet`` and
``benchmark.parquet``.  Each function takes the session and that folder and
runs one operator of this package over a whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stakescope.llm import (
    decontaminate, language_model, near_dedup, packing, periodic, quality, simhash, substring_dedup, token_store, url_filter, warc,
)
from stakescope.llm.tokens import tokenizer_path
from stakescope.staging import scratch_path

URL_RULES = (
    ("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "net/fr/"),
)


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def judged_urls(spark: SparkSession, root: str) -> DataFrame:
    """Every page's host and path with the longest rule that fits and its verdict."""
    return url_filter.judge_urls(_table(spark, root, "pages").select("page_id", "url"), URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """All pages written as web archives and assembled again from the files."""
    path = scratch_path(spark, "archives")
    warc.write_archives(_table(spark, root, "pages"), path)
    captures = warc.assemble_captures(warc.read_records(spark, path, payloads=False))

    def page(urn: str) -> Column:
        return F.regexp_extract(urn, r"^<urn:capture:(-?\d+):", 1).try_cast("long")

    return captures.select(
        page("record_id").alias("page_id"), "response.payload_bytes", "response.payload_digest", "response.record_type",
        page("response.refers_to").alias("refers_to"), F.col("request").isNotNull().alias("has_request"),
        F.col("metadata").isNotNull().alias("has_metadata"),
    )


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a benchmark passage, with the passage."""
    return decontaminate.benchmark_leaks(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The place of every document's pieces in training sequences of 2048 tokens."""
    return packing.pack_documents(_table(spark, root, "documents"), tokenizer_path("byte_bpe_50k.json"))


def scored_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's log probability under a model of the training documents."""
    return language_model.score_documents(_table(spark, root, "documents"))


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Every document's measures and whether the quality rules keep it."""
    found = quality.judge_quality(_table(spark, root, "documents"), measures=quality.MEASURES)
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return found.select(
        "doc_id", *quality.MEASURES, base_failed.alias("base_failed"), F.col("rejected_by").isNull().alias("kept"), "rejected_by"
    )


def token_file_index(spark: SparkSession, root: str) -> DataFrame:
    """All documents written as compressed token files, and what the files say about each."""
    path = scratch_path(spark, "tokens")
    token_store.write_token_files(_table(spark, root, "documents"), path, tokenizer_path("word_bpe_49k.json"))
    return token_store.read_token_files(spark, path)


def repeats_removed(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document lie in passages that occur elsewhere, and a digest of the rest."""
    found = substring_dedup.remove_repeats(_table(spark, root, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document's group of near duplicates, by shingles of three words and a similarity of 0.85."""
    return near_dedup.near_duplicates(_table(spark, root, "documents"), words=3, percent=85)


def fingerprint_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document's SimHash fingerprint and its group of those that differ in at most 4 bits."""
    found = simhash.near_duplicates(_table(spark, root, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def run_digests(docs: DataFrame) -> DataFrame:
    """For every text the number of its runs, the one with the most periods, and digests.

    ``runs_sha256`` is over a line ``start,length,period`` for each run,
    ``collapsed_sha256`` over the text with one period left of each.
    """
    # Fractions are compared without rounding.
    ahead = lambda a, b: a["length"] * b["period"] - b["length"] * a["period"]
    strongest = F.get(
        F.array_sort(
            "runs",
            lambda a, b: F.when(ahead(a, b) != 0, -F.signum(ahead(a, b))).otherwise(F.signum((a["start"] - b["start"]).cast("double"))).cast("int"),
        ), F.lit(0),
    )
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = periodic.collapse_runs(docs).withColumn("best", strongest)
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), *(F.col(f"best.{c}").alias(c) for c in ("start", "length", "period")),
        F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.concat_ws("", lines), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
