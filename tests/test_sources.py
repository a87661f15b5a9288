"""Reading with declared types, JDBC round trips and atomic appends."""

from __future__ import annotations

import uuid

import pytest

from frames import T0, ledger
from stakescope.schema import LEDGER_SCHEMA
from stakescope.sources import jdbc, sinks
from stakescope.sources.tables import TableNotFound, read_parquet_table, read_table


def test_missing_table_fails_clearly(spark, work):
    with pytest.raises(TableNotFound):
        read_parquet_table(spark, f"{work}/nothing", "ledger")


def test_declared_types(spark, data_dir):
    for name in ("ledger", "accounts", "ledger_inserts", "password_resets", "login_attempts"):
        df = read_table(spark, f"{data_dir}/sf0.001", name)
        assert df.columns
    assert read_table(spark, f"{data_dir}/sf0.001", "ledger").schema == LEDGER_SCHEMA


def test_narrower_types_are_widened_but_lossy_ones_refused(spark, work):
    spark.createDataFrame([(1, 2, "1.5", T0, True)], "id int, user_id int, amount string, transaction_date timestamp_ntz, is_fraud boolean").write.parquet(f"{work}/t")
    with pytest.raises(TypeError):
        read_parquet_table(spark, f"{work}/t", "ledger")


def test_jdbc_round_trip_and_atomic_append(spark):
    url = f"jdbc:derby:memory:ledger{uuid.uuid4().hex[:8]};create=true"
    props = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    rows = ledger(spark, [(1, 1, 10.5, T0, False), (2, None, None, None, None), (3, 2, -99999999.99, T0, True)])
    rows.write.format("jdbc").option("url", url).option("dbtable", "TRANSACTIONS").options(**props).save()
    back = jdbc.jdbc_scan(spark, url, "TRANSACTIONS", "ledger", props, "id", 1, 4, 2)
    assert back.schema.simpleString() == LEDGER_SCHEMA.simpleString()
    assert sorted(back.collect()) == sorted(rows.collect())
    q = jdbc.jdbc_query_scan(spark, url, 'SELECT "user_id", "amount" FROM TRANSACTIONS', props)
    assert q.count() == 3
    sinks.append_jdbc(ledger(spark, [(4, 1, 1, T0, False)]), url, "TRANSACTIONS", properties=props)
    assert jdbc.jdbc_scan(spark, url, "TRANSACTIONS", "ledger", props).count() == 4
    with pytest.raises(Exception):
        # A duplicate staging name cannot happen; a bad target table fails before any row moves.
        sinks.append_jdbc(ledger(spark, [(5, 1, 1, T0, False)]), url, "NO_SUCH_TABLE", properties=props)
    assert jdbc.jdbc_scan(spark, url, "TRANSACTIONS", "ledger", props).count() == 4
