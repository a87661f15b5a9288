"""Loads that are repeated and the fraud model's ranking."""

from __future__ import annotations

from pyspark.sql import functions as F

from stakescope.operators import dedup
from stakescope.plans import investigations, jobs, streams


def test_loading_the_same_extracts_again_adds_nothing(spark, data_dir, work):
    first = investigations.store_load(spark, f"{data_dir}/odd", work).collect()
    again = investigations.store_load(spark, f"{data_dir}/odd", work).collect()
    assert sorted(map(str, first)) == sorted(map(str, again))


def test_a_load_takes_more_tasks_for_more_transactions(spark, data_dir, work, monkeypatch):
    """Else the memory of a task would grow with the ledger."""
    monkeypatch.setattr(dedup, "TASK_ROWS", 300)
    parts = []
    keep = jobs.stage
    monkeypatch.setattr(jobs, "stage", lambda df, label: parts.append(df.rdd.getNumPartitions()) or keep(df, label))
    loaded = investigations.store_load(spark, f"{data_dir}/sf0.001", work).where("source = 'ledger'")
    ledger = spark.read.parquet(f"{data_dir}/sf0.001/ledger.parquet")
    assert parts == [ledger.count() // 300 + 1]
    assert loaded.count() == ledger.select("id").distinct().count()


def test_only_first_arrivals_are_loaded(spark, data_dir, work):
    root = f"{data_dir}/odd"
    rows = streams.stream_ingest_late_copies(spark, root, work)
    again = streams.stream_ingest_late_copies(spark, root, work)
    assert rows.exceptAll(again).isEmpty() and again.exceptAll(rows).isEmpty()
    old = spark.read.parquet(f"{root}/ledger.parquet").agg(F.max("id")).first()[0]
    n, ids, low, keys = rows.agg(
        F.count("*"), F.countDistinct("id"), F.min("id"), F.countDistinct("batch_id", "line_no")
    ).first()
    assert n == ids == keys > 0 and low > old
    assert spark.read.option("recursiveFileLookup", "true").parquet(f"{work}/ledger").count() == n
    assert {r[0] for r in rows.select("file_no").distinct().collect()} <= {1, 2, 3}


def test_fraud_scores_rank_held_out_rows_at_least_like_the_amount(spark, data_dir):
    rows = investigations.fraud_model_scores(spark, f"{data_dir}/sf0.01")
    amounts = spark.read.parquet(f"{data_dir}/sf0.01/ledger.parquet").dropDuplicates(["id"]).select("id", "amount")
    held = rows.where("held_out and is_fraud is not null").join(amounts, "id").toPandas()
    assert rows.where("score is null or score < 0 or score > 1").isEmpty()

    def area(values):
        ranks, fraud = values.rank(), held.is_fraud.astype(bool)
        n = fraud.sum()
        return (ranks[fraud].sum() - n * (n + 1) / 2) / (n * (len(held) - n))

    by_amount = held.amount.astype(float).fillna(float("-inf"))
    assert area(held.score) >= area(by_amount) - 0.02
