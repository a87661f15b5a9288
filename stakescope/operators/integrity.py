"""Checks of the declared table rules, which Parquet does not enforce.

The store declares primary keys, NOT NULL columns, VARCHAR lengths, a
DECIMAL(10,2) amount and a foreign key from transactions to accounts.  The
extracts arrive without any of these guarantees, so the rules are counted as
an audit instead of rejecting rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakescope.functions.amounts import amount_text_valid
from stakescope.operators.dedup import distinct_transactions
from stakescope.operators.joins import filter_by_keys
from stakescope.schema import PASSWORD_HASH_MAX, ROLE_MAX, USERNAME_MAX

# The audit's rules, in report order.
AUDIT_RULES = (
    "ledger_id_null",
    "ledger_id_repeat",
    "ledger_user_unknown",
    "accounts_id_null",
    "accounts_id_repeat",
    "accounts_username_null",
    "accounts_username_long",
    "accounts_password_hash_null",
    "accounts_password_hash_long",
    "accounts_role_long",
    "inserts_amount_invalid",
    "inserts_user_unknown",
)


def _count_if(cond) -> F.Column:
    return F.count_if(cond)


def _too_long(c: str, limit: int) -> F.Column:
    # Spark's length() counts Unicode code points; NULL is never too long.
    return F.coalesce(F.length(F.col(c)) > limit, F.lit(False))


def _repeats(df: DataFrame, key: str) -> DataFrame:
    """One row, ``n``: rows beyond the first for each non-null ``key``."""
    per_key = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_k"))
    return per_key.agg(F.coalesce(F.sum(F.col("_k") - 1), F.lit(0)).cast("bigint").alias("n"))


def unknown_reference_rows(rows: DataFrame, key: str, parents: DataFrame, parent_key: str = "id") -> DataFrame:
    """One row, ``n``: rows whose non-null ``key`` is no ``parent_key``.

    Rows are first counted per key (a partial aggregate, so a hot key costs
    one row per task) and only the per-key counts are joined.
    """
    per_key = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_k"))
    ids = parents.select(F.col(parent_key).alias(key)).where(F.col(key).isNotNull())
    missing = per_key.join(ids, key, "left_anti")
    return missing.agg(F.coalesce(F.sum("_k"), F.lit(0)).cast("bigint").alias("n"))


def _one(df: DataFrame, rule: str) -> DataFrame:
    return df.select(F.lit(rule).alias("rule"), F.col("n").alias("violations"))


def constraint_audit(ledger: DataFrame, accounts: DataFrame, inserts: DataFrame) -> DataFrame:
    """One row per rule of :data:`AUDIT_RULES` with its violation count.

    Counts run over rows as stored, copies included.
    """
    led = ledger.agg(_count_if(F.col("id").isNull()).alias("n"))
    acc = accounts.agg(
        _count_if(F.col("id").isNull()).alias("id_null"),
        _count_if(F.col("username").isNull()).alias("username_null"),
        _count_if(_too_long("username", USERNAME_MAX)).alias("username_long"),
        _count_if(F.col("password_hash").isNull()).alias("hash_null"),
        _count_if(_too_long("password_hash", PASSWORD_HASH_MAX)).alias("hash_long"),
        _count_if(_too_long("role", ROLE_MAX)).alias("role_long"),
    )
    acc_rules = acc.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(rule).alias("rule"), F.col(c).alias("violations"))
                    for rule, c in [
                        ("accounts_id_null", "id_null"),
                        ("accounts_username_null", "username_null"),
                        ("accounts_username_long", "username_long"),
                        ("accounts_password_hash_null", "hash_null"),
                        ("accounts_password_hash_long", "hash_long"),
                        ("accounts_role_long", "role_long"),
                    ]
                ]
            )
        ).alias("r")
    ).select("r.rule", "r.violations")
    bad_amount = inserts.agg(
        _count_if(F.col("amount_text").isNotNull() & ~amount_text_valid(F.col("amount_text"))).alias("n")
    )
    parts = [
        _one(led, "ledger_id_null"),
        _one(_repeats(ledger, "id"), "ledger_id_repeat"),
        _one(unknown_reference_rows(ledger, "user_id", accounts), "ledger_user_unknown"),
        _one(_repeats(accounts, "id"), "accounts_id_repeat"),
        acc_rules,
        _one(bad_amount, "inserts_amount_invalid"),
        _one(unknown_reference_rows(inserts, "user_id", accounts), "inserts_user_unknown"),
    ]
    report = reduce(DataFrame.unionByName, parts)
    order = F.array_position(F.array(*[F.lit(r) for r in AUDIT_RULES]), F.col("rule"))
    return report.orderBy(order).select("rule", F.col("violations").cast("bigint"))


def orphan_transactions(ledger: DataFrame, accounts: DataFrame, unique: bool = False) -> DataFrame:
    """Distinct transactions whose non-null ``user_id`` is no account id.

    The anti-join runs on distinct user ids; the ledger is then matched
    against the (few) orphan ids and only those rows are de-duplicated.
    """
    users = ledger.where(F.col("user_id").isNotNull()).select("user_id").distinct()
    ids = accounts.select(F.col("id").alias("user_id")).where(F.col("user_id").isNotNull())
    orphans = users.join(ids, "user_id", "left_anti")
    rows = filter_by_keys(ledger, orphans, "user_id", "left_semi")
    return distinct_transactions(rows, unique).select("id", "user_id", "amount", "transaction_date", "is_fraud")
