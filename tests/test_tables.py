"""Table rules, lookups, resets, ingestion and the generator on made-up rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from frames import T0, accounts, inserts, ledger
from stakescope.functions.amounts import amount_text_valid, parse_amount_text
from stakescope.operators import accounts as acct
from stakescope.operators import ingest, integrity
from stakescope.operators.synth import synthetic_transactions


def test_constraint_audit_counts_each_rule(spark):
    acc = accounts(spark, [
        (1, "admin", "h", "admin"), (1, "dup", "h", "user"), (2, None, "h", "user"),
        (3, "x" * 51, "h" * 101, "r" * 21), (4, "ok", None, None),
    ])
    led = ledger(spark, [(1, 1, 5, T0, False), (1, 1, 5, T0, False), (2, 99, 5, T0, False), (3, None, 5, T0, False)])
    ins = inserts(spark, [(1, 1, 1, "12,50", None, None, T0), (1, 2, 77, "1.00", None, None, T0), (1, 3, None, None, None, None, T0)])
    got = dict(integrity.constraint_audit(led, acc, ins).collect())
    assert got == {
        "ledger_id_null": 0, "ledger_id_repeat": 1, "ledger_user_unknown": 1,
        "accounts_id_null": 0, "accounts_id_repeat": 1, "accounts_username_null": 1,
        "accounts_username_long": 1, "accounts_password_hash_null": 1, "accounts_password_hash_long": 1,
        "accounts_role_long": 1, "inserts_amount_invalid": 1, "inserts_user_unknown": 1,
    }
    assert [r.id for r in integrity.orphan_transactions(led, acc).collect()] == [2]


@pytest.mark.parametrize(
    "text, valid, value",
    [
        ("123.45", True, "123.45"), ("  -7.5 ", True, "-7.50"), ("0042", True, "42.00"),
        ("99999999.99", True, "99999999.99"), ("100000000.00", False, None), ("12,50", False, None),
        ("1,234.50", False, None), ("1.234", False, None), ("PLN 12.00", False, None),
        ("１２.５０", False, None), ("1e3", False, None), ("NaN", False, None), ("", False, None),
        ("-", False, None), (".5", False, None), ("5.", False, None), ("\t5", False, None), (None, True, None),
    ],
)
def test_amount_text_rule(spark, text, valid, value):
    row = spark.createDataFrame([(text,)], "t string").select(
        amount_text_valid(F.col("t")).alias("ok"), parse_amount_text(F.col("t")).alias("v")
    ).first()
    assert row.ok is valid
    assert row.v == (None if value is None else Decimal(value))


def test_login_lookup_is_exact_and_keeps_every_match(spark):
    acc = accounts(spark, [(1, "admin", "h", "admin"), (2, "Kada", "h", "user"), (3, "Kada", "h", "vip"), (4, "", "h", "user")])
    att = spark.createDataFrame(
        [(1, "admin", T0), (2, "Kada", T0), (3, "kada", T0), (4, "Kada ", T0), (5, None, T0), (6, "", T0)],
        "attempt_id bigint, username string, attempted_at timestamp_ntz",
    )
    got = sorted((r.attempt_id, r.account_id) for r in acct.login_account_lookup(att, acc, hot_rows=1).collect())
    assert got == sorted([(1, 1), (2, 2), (2, 3), (3, None), (4, None), (5, None), (6, 4)])


def test_reset_merge_takes_latest_and_is_idempotent(spark):
    acc = accounts(spark, [(1, "admin", "old", "admin"), (2, "ann", "a0", "user"), (3, "ann", "a1", "user"), (4, None, "n", None)])
    resets = spark.createDataFrame(
        [(1, "admin", "h1", T0), (2, "admin", "h2", T0), (3, "ann", "late", T0.replace(hour=13)),
         (4, "ann", "early", T0), (5, "Admin", "no", T0)],
        "reset_id bigint, username string, new_hash string, requested_at timestamp_ntz",
    )
    once = acct.password_reset_merge(acc, resets)
    got = {r.id: r.password_hash for r in once.collect()}
    assert got == {1: "h2", 2: "late", 3: "late", 4: "n"}
    assert sorted(acct.password_reset_merge(once, resets).collect()) == sorted(once.collect())


def _feed(spark):
    late = T0 + dt.timedelta(days=1)
    rows = [
        (1, 1, 1, "10.00", None, None, T0), (1, 2, 2, "bad", None, None, T0), (1, 3, 9, "5", True, T0, T0),
        (2, 1, None, None, None, T0 - dt.timedelta(days=3), T0 + dt.timedelta(hours=1)),
    ]
    # Batch 1 arrives again a day later, and one line twice.
    return inserts(spark, rows + [r[:6] + (late,) for r in rows[:3]] + [rows[0]])


def test_ingest_ids_defaults_and_quarantine(spark):
    acc = accounts(spark, [(1, "a", "h", "user"), (2, "b", "h", "user")])
    led = ledger(spark, [(41, 1, 1, T0, False)])
    checked = ingest.validate_lines(ingest.distinct_lines(_feed(spark)), acc)
    rows = ingest.accepted_rows(checked, ingest.largest_id(led)).drop("amount_text", "received_at")
    got = sorted(tuple(r) for r in rows.collect())
    assert got == [
        (1, 1, 42, 1, Decimal("10.00"), T0, False),
        (2, 1, 43, None, None, T0 - dt.timedelta(days=3), False),
    ]
    bad = {(r.batch_id, r.line_no): r.reason for r in ingest.quarantined_lines(_feed(spark), acc).collect()}
    assert bad == {(1, 2): "bad_amount", (1, 3): "unknown_user"}


def test_ingest_job_is_exactly_once(spark, work):
    from stakescope.plans.jobs import LedgerIngest, read_ledger_store

    base = f"{work}/base"
    ledger(spark, [(41, 1, 1, T0, False)]).write.parquet(base)
    acc_path = f"{work}/accounts"
    accounts(spark, [(1, "a", "h", "user"), (2, "b", "h", "user")]).write.parquet(acc_path)
    job = LedgerIngest(spark, [base], f"{work}/ledger", acc_path, f"{work}/registry", f"{work}/quarantine")
    first = job.run(_feed(spark)).count()
    again = job.run(_feed(spark)).count()
    store = read_ledger_store(spark, [base, f"{work}/ledger"])
    assert (first, again, store.count(), store.select("id").distinct().count()) == (2, 0, 3, 3)
    assert spark.read.parquet(f"{work}/quarantine").count() == 2


@pytest.mark.parametrize("stop_at", ["ledger", "quarantine", "marker"])
def test_ingest_resumes_a_run_that_stopped(spark, work, monkeypatch, stop_at):
    from stakescope.plans import jobs

    base, acc_path = f"{work}/base", f"{work}/accounts"
    ledger(spark, [(41, 1, 1, T0, False)]).write.parquet(base)
    accounts(spark, [(1, "a", "h", "user")]).write.parquet(acc_path)
    job = jobs.LedgerIngest(spark, [base], f"{work}/ledger", acc_path, f"{work}/registry", f"{work}/quarantine")

    def stop(*args):
        raise RuntimeError("stopped for the test")

    with monkeypatch.context() as patch:
        if stop_at == "quarantine":
            job.quarantine = "nowhere://quarantine"
        else:
            patch.setattr(jobs, "append_parquet" if stop_at == "ledger" else "write_marker", stop)
        with pytest.raises(Exception):
            job.run(_feed(spark))
    job.quarantine = f"{work}/quarantine"
    assert job.run(_feed(spark)).count() == 0
    store = jobs.read_ledger_store(spark, [base, f"{work}/ledger"])
    assert sorted(r.id for r in store.collect()) == [41, 42, 43]
    assert spark.read.parquet(f"{work}/quarantine").count() == 2
    # Finished runs are not looked at again.
    monkeypatch.setattr(job, "_write", stop)
    job._resume()


def test_generator_is_reproducible_and_uniform(spark):
    base = spark.range(1).select(F.lit(7).cast("bigint").alias("max_id"))
    when = dt.datetime(2026, 1, 1)
    one = synthetic_transactions(spark, 100_000, base, seed=5, load_time=when)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    other = synthetic_transactions(spark, 100_000, base, seed=5, load_time=when).repartition(5)
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert one.exceptAll(other).count() == 0
    s = one.agg(F.min("id"), F.max("id"), F.min("amount"), F.max("amount"), F.avg("amount"),
                F.avg(F.col("is_fraud").cast("double")), F.count_if(F.col("is_fraud") != (F.col("amount") > 4500))).first()
    assert (s[0], s[1]) == (8, 100_007)
    assert Decimal("10.00") <= s[2] and s[3] <= Decimal("5000.00")
    assert abs(float(s[4]) - 2505.0) < 25.0
    assert abs(s[5] - 0.1002) < 0.005
    assert s[6] == 0


def test_ingest_opens_only_the_keys_of_its_own_batches(spark, work, monkeypatch):
    from stakescope.plans import jobs

    monkeypatch.setattr(jobs, "BATCH_GROUP", 10)
    ledger(spark, [(1, 1, 5, T0, False)]).write.parquet(f"{work}/base")
    accounts(spark, [(1, "a", "h", "user")]).write.parquet(f"{work}/accounts")
    job = jobs.LedgerIngest(spark, [f"{work}/base"], f"{work}/ledger", f"{work}/accounts", f"{work}/registry", f"{work}/quarantine")
    lines = {b: inserts(spark, [(b, n, 1, "1.00", None, None, T0) for n in (1, 2)]) for b in (3, 7, 25, -4)}
    assert [job.run(rows).count() for rows in lines.values()] == [2, 2, 2, 2]
    assert job.run(lines[3].union(lines[25])).count() == 0
    assert {f.split("batches=")[1].split("/")[0] for f in job._known_keys(lines[7]).inputFiles()} == {"0"}
    assert job._known_keys(inserts(spark, [(99, 1, 1, "1.00", None, None, T0)])) is None
    assert job.loaded().select("id").distinct().count() == 8


def test_pages_from_a_stored_directory(spark, work):
    from stakescope.operators import paging
    from stakescope.plans import jobs

    tx = ledger(spark, [(i * i, 1, 5, T0, False) for i in range(1, 58)] * 2)
    directory = jobs.write_page_directory(tx, f"{work}/pages", size=10)
    for page in (1, 2, 6, 7):
        got, want = paging.listed_page(tx, directory, page), paging.page_rows(tx, page, 10)
        assert [r["id"] for r in got.collect()] == [r["id"] for r in want.collect()]
        assert paging.listed_info(directory, page, 10).first() == paging.page_info(tx, page, 10).first()
    empty = jobs.write_page_directory(tx.where("false"), f"{work}/none", size=10)
    assert paging.listed_page(tx, empty, 1).isEmpty() and paging.listed_info(empty, 1, 10).first()[:2] == (0, 0)
