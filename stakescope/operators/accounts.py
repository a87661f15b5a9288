"""Account lookups by username and password-reset merges.

Usernames are compared as stored text: case, outer spaces and Unicode form
all count and nothing is normalised.  Usernames are not unique, so a lookup
returns every matching account and a reset updates all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakescope.operators.joins import HOT_ROWS, hot_key_join


def login_account_lookup(attempts: DataFrame, accounts: DataFrame, hot_rows: int = HOT_ROWS) -> DataFrame:
    """Per attempt and matching account: ``attempt_id``, ``account_id``, ``role``.

    An attempt without a match (NULL username included) gives one row with
    NULL account and role.  A username typed very often (the administrator)
    is joined locally against a broadcast of its accounts.
    """
    typed = attempts.select("attempt_id", "username")
    known = accounts.where(F.col("username").isNotNull()).select(
        "username", F.col("id").alias("account_id"), "role"
    )
    matched = hot_key_join(typed, known, "username", "left", hot_rows)
    return matched.select("attempt_id", "account_id", "role")


def latest_resets(resets: DataFrame) -> DataFrame:
    """Per username, the ``new_hash`` of its latest request.

    Latest means the greatest ``requested_at``, ties by the highest
    ``reset_id``.  ``max_by`` is a partial aggregate: a username with many
    requests costs one row per task.
    """
    order = F.struct(F.col("requested_at"), F.col("reset_id"))
    return resets.groupBy("username").agg(F.max_by("new_hash", order).alias("new_hash"))


def password_reset_merge(accounts: DataFrame, resets: DataFrame) -> DataFrame:
    """Every account, with the hash of its latest matching reset applied.

    Unmatched accounts keep their hash; resets for no account change
    nothing; applying the same resets again gives the same table.  Accounts
    without a username match nothing and skip the join.
    """
    latest = latest_resets(resets).where(F.col("username").isNotNull())
    merged = hot_key_join(accounts, latest, "username", "left")
    return merged.select(
        "id", "username",
        F.coalesce(F.col("new_hash"), F.col("password_hash")).alias("password_hash"),
        "role",
    )
