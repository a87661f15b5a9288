"""Every query with reference SQL returns what the SQL returns."""

from __future__ import annotations

import pytest

from compare import compare, duck_rows
from stakescope.plans import feeds, investigations, streams, warehouse
from stakescope.plans.oracle import oracle_queries

SQL = oracle_queries()


def _query(name):
    return next(getattr(m, name) for m in (warehouse, streams, investigations, feeds) if hasattr(m, name))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, data_dir, name, scale):
    root = f"{data_dir}/{scale}"
    df = _query(name)(spark, root)
    cols, rows = duck_rows(root, SQL[name])
    assert compare(df.collect(), df.columns, cols, rows) == []
