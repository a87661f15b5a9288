"""Jobs on received lines: repeated runs, failed nights and other spellings of amounts."""

from __future__ import annotations

import shutil
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stakescope.functions.amounts import clear_amount
from stakescope.operators import zscore
from stakescope.plans import feeds


def rows(df):
    return sorted(map(str, df.collect()))


@pytest.mark.parametrize("job, table", [
    (feeds.rescued_inserts, "ledger"), (feeds.feed_corrections, "ledger"), (feeds.nightly_alert_run, "alerts"),
])
def test_running_a_job_again_adds_nothing(spark, data_dir, work, job, table):
    first = rows(job(spark, f"{data_dir}/sf0.001", work))
    parts = feeds.finished_parts(spark, f"{work}/{table}")
    assert rows(job(spark, f"{data_dir}/sf0.001", work)) == first != []
    assert feeds.finished_parts(spark, f"{work}/{table}") == parts


def test_rescued_lines_leave_the_quarantine(spark, data_dir, work):
    rescued = feeds.rescued_inserts(spark, f"{data_dir}/sf0.001", work)
    left = spark.read.parquet(feeds.finished_parts(spark, f"{work}/quarantine")[-1])
    assert left.count() > 0 and left.join(rescued, ["batch_id", "line_no"]).isEmpty()


def test_a_failed_rescue_still_clears_the_quarantine(spark, data_dir, work, monkeypatch):
    write = feeds.write_part

    def failing(rows, table, name):
        if table.endswith("quarantine"):
            raise RuntimeError("made up for this test")
        return write(rows, table, name)

    monkeypatch.setattr(feeds, "write_part", failing)
    with pytest.raises(RuntimeError):
        feeds.rescued_inserts(spark, f"{data_dir}/sf0.001", work)
    monkeypatch.setattr(feeds, "write_part", write)
    rescued = feeds.rescued_inserts(spark, f"{data_dir}/sf0.001", work)
    left = spark.read.parquet(feeds.finished_parts(spark, f"{work}/quarantine")[-1])
    assert rescued.count() == rescued.select("batch_id", "line_no").distinct().count() > 0
    assert left.join(rescued, ["batch_id", "line_no"]).isEmpty()


def test_a_failed_night_goes_on_where_it_stopped(spark, data_dir, work, monkeypatch):
    root = f"{data_dir}/sf0.001"
    judge = feeds._night_alerts

    def failing(ledger, new):
        raise RuntimeError("made up for this test")

    monkeypatch.setattr(feeds, "_night_alerts", failing)
    with pytest.raises(RuntimeError):
        feeds.nightly_alert_run(spark, root, work)
    monkeypatch.setattr(feeds, "_night_alerts", judge)
    resumed = feeds.nightly_alert_run(spark, root, work)
    assert rows(resumed) == rows(feeds.nightly_alert_run(spark, root))
    loads = spark.read.parquet(*feeds.finished_parts(spark, f"{work}/ledger"))
    assert loads.count() == loads.select("batch_id", "line_no").distinct().count()


def test_nights_share_the_sums_of_the_extract(spark, data_dir, monkeypatch):
    """Dropping the copies of the whole ledger again each night would take most of the time."""
    sums, whole = zscore.amount_sums, []
    monkeypatch.setattr(zscore, "amount_sums", lambda tx, unique=False: whole.append(unique) or sums(tx, unique))
    assert not feeds.nightly_alert_run(spark, f"{data_dir}/sf0.001").isEmpty()
    assert whole == [False, True, True, True]


def test_corrections_follow_later_deliveries(spark, data_dir, work):
    """A second run over a feed that has gone on since reverses what the first one booked."""
    for table in ("ledger", "accounts", *feeds.FILES):
        shutil.copy(f"{data_dir}/sf0.001/{table}.parquet", f"{work}/{table}.parquet")
    before = feeds.feed_corrections(spark, work, f"{work}/job")
    line = before.where("entry = 'booking' and user_id is not null").orderBy("id").first()
    last = spark.read.parquet(f"{work}/insert_file_3.parquet")
    again = last.limit(1).withColumns({
        "arrival_id": F.lit(10**9).cast("bigint"), "batch_id": F.lit(line["batch_id"]), "line_no": F.lit(line["line_no"]),
        "user_id": F.lit(line["user_id"]), "amount_text": F.lit(" 1.50 "),
    })
    later = f"{work}/later"
    last.unionByName(again.select(*last.columns)).write.parquet(f"{later}/insert_file_3.parquet")
    for table in ("ledger", "accounts", *feeds.FILES[:2]):
        shutil.copy(f"{work}/{table}.parquet", f"{later}/{table}.parquet")
    after = feeds.feed_corrections(spark, later, f"{work}/job")
    new = {r["entry"]: r for r in after.where(F.col("id") > before.agg(F.max("id")).first()[0]).collect()}
    assert new["reversal"]["amount"] == -line["amount"] and new["booking"]["amount"] == Decimal("1.50")
    assert len(new) == 2


@pytest.mark.parametrize("text, amount", [
    ("12,50", "12.50"), ("PLN 12.00", "12.00"), ("12.00pln", "12.00"), (" 7,5　", "7.50"), ("１２,３０", "12.30"),
    ("1.234,50", "1234.50"), ("1,234,567.8", "1234567.80"), ("-1 234,50 PLN", "-1234.50"), ("1 234.5", "1234.50"),
    ("0000000000012,5", "12.50"), ("12,500", None), ("1 234", None), ("1,234 567.00", None), ("1.234.50", None), ("12,34,567.00", None),
    ("PLN 5 PLN", None), ("EUR 5", None), ("100000000,00", None), ("1e3", None), ("", None), ("PLN", None), ("12,", None), (None, None),
])
def test_only_clear_amounts_are_read(spark, text, amount):
    found = spark.createDataFrame([(text,)], "t string").select(clear_amount(F.col("t"))).first()[0]
    assert found == (None if amount is None else Decimal(amount))
