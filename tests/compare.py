"""Order-insensitive comparison of a Spark result with DuckDB SQL."""

from __future__ import annotations

import math
from decimal import Decimal

import duckdb

TABLES = ("ledger", "accounts", "ledger_inserts", "password_resets", "login_attempts", "insert_file_1", "insert_file_2", "insert_file_3")


def duck_rows(root: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, Decimal):
        return ("n", float(v))
    if isinstance(v, float):
        return ("n", v)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("n", float(v))
    if v is None:
        return ("z", None)
    return ("s", str(v))


def _key(row):
    out = []
    for v in row:
        kind, x = _norm(v)
        if kind == "n":
            # Round so that values equal within tolerance sort together.
            out.append((kind, round(x, 4) if math.isfinite(x) else x))
        else:
            out.append((kind, "" if x is None else x))
    return tuple(out)


def same_value(a, b, rel=1e-6) -> bool:
    ka, xa = _norm(a)
    kb, xb = _norm(b)
    if ka == "z" or kb == "z":
        return ka == kb
    if ka == "n" and kb == "n":
        return math.isclose(xa, xb, rel_tol=rel, abs_tol=1e-9)
    return xa == xb


def compare(spark_rows, spark_cols, duck_cols, duck_result, rel=1e-6):
    """Return a list of problems (empty when the results agree)."""
    problems = []
    if list(spark_cols) != list(duck_cols):
        problems.append(f"columns differ: {spark_cols} vs {duck_cols}")
        return problems
    if len(spark_rows) != len(duck_result):
        problems.append(f"row counts differ: {len(spark_rows)} vs {len(duck_result)}")
        return problems
    left = sorted((tuple(r) for r in spark_rows), key=_key)
    right = sorted((tuple(r) for r in duck_result), key=_key)
    for a, b in zip(left, right):
        if not all(same_value(x, y, rel) for x, y in zip(a, b)):
            problems.append(f"row differs: {a} vs {b}")
            if len(problems) > 5:
                break
    return problems
