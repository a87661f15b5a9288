"""Staged tables belong to the block that uses them, and clean tables need no shuffle on id."""

from __future__ import annotations

import os

import pytest

from frames import amounts_ledger
from stakescope.operators import trailing
from stakescope.operators.metrics import user_volatility_ranked
from stakescope.plans import jobs, warehouse
from stakescope.staging import scratch_root, stage, temporary_tables


def staged_files(spark) -> set[str]:
    return {f"{folder}/{name}" for folder, _, names in os.walk(scratch_root(spark).removeprefix("file:")) for name in names}


def test_a_finished_job_leaves_nothing_behind(spark):
    tx, before = amounts_ledger(spark, [10, 10, 10, 500]), staged_files(spark)
    with temporary_tables(spark):
        assert user_volatility_ranked(tx).count() == 1
        assert staged_files(spark) > before
    assert staged_files(spark) == before


def test_kept_tables_belong_to_the_block_around(spark):
    before = staged_files(spark)
    with temporary_tables(spark):
        with pytest.raises(ValueError), temporary_tables(spark) as keep:
            lost, kept = stage(spark.range(3), "three"), keep(spark.range(5))
            raise ValueError
        assert kept.count() == 5
        with pytest.raises(Exception, match="FAILED_READ_FILE|does not exist"):
            lost.collect()
    assert staged_files(spark) == before


def test_clean_table_needs_no_shuffle_on_id(spark, data_dir, work):
    clean = jobs.write_bucketed_ledger(spark, f"{data_dir}/odd/ledger.parquet", "clean_for_test", f"{work}/clean", buckets=4)
    again = clean.dropDuplicates(["id"])
    assert "Exchange" not in again._jdf.queryExecution().executedPlan().toString()
    assert clean.count() == again.count()


def test_clean_views_look_for_spikes_once(spark, data_dir, work, monkeypatch):
    sought = []
    monkeypatch.setattr(trailing, "trailing_sums", lambda tx, *args, sums=trailing.trailing_sums: sought.append(tx) or sums(tx, *args))
    warehouse.ledger_dedup_unique_reports(spark, f"{data_dir}/sf0.001", work)
    assert len(sought) == 2  # in the clean table, and in the extract to compare the times


def test_clean_views_report_totals_segments_and_times(spark, data_dir, work):
    warehouse.ledger_dedup_unique_reports(spark, f"{data_dir}/sf0.001", work)
    figures = spark.read.parquet(f"{work}/figures").first().asDict()
    summary = warehouse.ledger_dashboard_summary(spark, f"{data_dir}/sf0.001").first().asDict()
    assert all(figures[k] == pytest.approx(v) for k, v in summary.items())
    assert min(figures[k] for k in ("seconds_to_write", "seconds_clean", "seconds_with_repeats")) > 0
    assert spark.read.parquet(f"{work}/segments").count() == 3
