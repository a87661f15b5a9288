"""Pipeline stages on made-up documents whose ids are missing or shared."""

from __future__ import annotations

import random

import corpus_pipeline
from pyspark.sql import functions as F

DOCS = "doc_id long, text string, n_chars int"


def prose(seed: int, n: int = 120) -> str:
    source = random.Random(seed)
    return " ".join(f"w{source.randrange(5000)}" for _ in range(n))


def table(spark, rows):
    return spark.createDataFrame([(i, t, len(t)) for i, t in rows], DOCS).repartition(3)


def outcome(docs):
    return sorted(((r["doc_id"], r["text"]) for r in docs.collect()), key=str)


def test_near_duplicates_go_by_row(spark):
    a, b, c, d = map(prose, range(4))
    rows = [(None, a), (None, a), (7, b), (7, c), (7, c), (5, c + " end"), (9, d), (8, d)]
    found = corpus_pipeline.one_of_each_group(spark, table(spark, rows), "")
    assert found.columns == ["doc_id", "text", "n_chars"]
    assert outcome(found) == sorted([(None, a), (None, a), (7, b), (5, c + " end"), (8, d)], key=str)


def test_repeats_and_benchmarks_go_by_row(spark, work):
    a, b, c, shared = prose(4), prose(5), prose(6), prose(7, 60)
    docs = table(spark, [(None, f"{a} {shared}"), (3, f"{shared} {b}"), (3, c)])
    assert outcome(corpus_pipeline.without_repeats(spark, docs, "")) == sorted([(None, a), (3, b), (3, c)], key=str)
    spark.createDataFrame([(1, shared)], "item_id long, text string").write.parquet(f"{work}/benchmark.parquet")
    assert outcome(corpus_pipeline.without_benchmarks(spark, docs, work)) == [(3, c)]


def test_stages_take_empty_tables_and_clashing_columns(spark, work):
    a, b, shared = prose(8), prose(9), prose(10, 60)
    spark.createDataFrame([(1, prose(11, 60))], "item_id long, text string").write.parquet(f"{work}/benchmark.parquet")
    schema = DOCS + ", kept string, own_id int, key int, row string"
    docs = spark.createDataFrame([(1, f"{a} {shared}", 0, "k", 1, 2, "r"), (2, f"{shared} {b}", 0, "k", 1, 2, "r"), (3, None, None, None, None, None, None)], schema)
    for name, stage in corpus_pipeline.STAGES[:4]:
        assert stage(spark, docs.where("false"), work).isEmpty(), name
        assert stage(spark, docs, work).columns == docs.columns, name
    cut = {r["doc_id"]: r for r in corpus_pipeline.without_repeats(spark, docs, work).collect()}
    assert (cut[1]["text"], cut[1]["n_chars"], cut[1]["kept"], cut[1]["row"]) == (a, len(a), "k", "r")
    assert cut[3]["text"] is None


def test_the_whole_pipeline(spark, data_dir):
    pieces = corpus_pipeline.run(spark, f"{data_dir}/sf0.001")
    used = pieces.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert not pieces.isEmpty() and used.where("n > 2048 or n <> end").isEmpty()
    assert pieces.where("doc_id is null").isEmpty()
