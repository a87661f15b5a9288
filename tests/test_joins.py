"""Hot-key joins give the same rows as plain joins on every branch."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from stakescope.operators import joins


def _sides(spark):
    # Key 1 is hot on the left; key 3 has no match; NULL never matches.
    left = spark.range(0, 400).select(
        F.col("id").alias("row"),
        F.when(F.col("id") % 4 != 0, F.lit(1)).when(F.col("id") % 8 == 0, F.lit(None)).otherwise(F.col("id") % 3 + 1).cast("bigint").alias("k"),
    )
    right = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c")], "k bigint, v string")
    return left, right


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_hot_key_join_equals_plain_join(spark, how):
    left, right = _sides(spark)
    want = sorted(left.join(right, "k", how).collect(), key=str)
    assert sorted(joins.hot_key_join(left, right, "k", how, hot_rows=10).collect(), key=str) == want


def test_many_hot_keys_and_large_key_sets_equal_plain_join(spark, monkeypatch):
    left, right = _sides(spark)
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", 0)
    for how in ("inner", "left", "left_semi", "left_anti"):
        want = sorted(left.join(right, "k", how).collect(), key=str)
        assert sorted(joins.hot_key_join(left, right, "k", how, hot_rows=10).collect(), key=str) == want
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 0)
    keys = right.select("k")
    assert sorted(joins.filter_by_keys(left, keys, "k").collect(), key=str) == sorted(left.join(keys.distinct(), "k", "left_semi").collect(), key=str)
