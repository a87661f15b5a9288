"""Declared table layouts of the wallet store.

The transaction table and the account table are declared with SQL types in
the store (``DECIMAL(10,2)``, ``TIMESTAMP`` without zone, ``VARCHAR(n)``).
Spark has no length-checked string type, so the declared lengths live here
as plain numbers and are checked by :mod:`stakescope.operators.integrity`.
"""

from __future__ import annotations

from pyspark.sql import types as T

AMOUNT_TYPE = T.DecimalType(10, 2)

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType(), True),
        T.StructField("user_id", T.LongType(), True),
        T.StructField("amount", AMOUNT_TYPE, True),
        T.StructField("transaction_date", T.TimestampNTZType(), True),
        T.StructField("is_fraud", T.BooleanType(), True),
    ]
)

ACCOUNTS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType(), True),
        T.StructField("username", T.StringType(), True),
        T.StructField("password_hash", T.StringType(), True),
        T.StructField("role", T.StringType(), True),
    ]
)

INSERTS_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType(), True),
        T.StructField("line_no", T.IntegerType(), True),
        T.StructField("user_id", T.LongType(), True),
        T.StructField("amount_text", T.StringType(), True),
        T.StructField("is_fraud", T.BooleanType(), True),
        T.StructField("transaction_date", T.TimestampNTZType(), True),
        T.StructField("received_at", T.TimestampNTZType(), True),
    ]
)

# The same lines as files that arrive one after the other.
ARRIVALS_SCHEMA = T.StructType([T.StructField("arrival_id", T.LongType(), True), *INSERTS_SCHEMA.fields])

RESETS_SCHEMA = T.StructType(
    [
        T.StructField("reset_id", T.LongType(), True),
        T.StructField("username", T.StringType(), True),
        T.StructField("new_hash", T.StringType(), True),
        T.StructField("requested_at", T.TimestampNTZType(), True),
    ]
)

LOGINS_SCHEMA = T.StructType(
    [
        T.StructField("attempt_id", T.LongType(), True),
        T.StructField("username", T.StringType(), True),
        T.StructField("attempted_at", T.TimestampNTZType(), True),
    ]
)

SCHEMAS = {
    "ledger": LEDGER_SCHEMA,
    "accounts": ACCOUNTS_SCHEMA,
    "ledger_inserts": INSERTS_SCHEMA,
    "insert_file_1": ARRIVALS_SCHEMA,
    "insert_file_2": ARRIVALS_SCHEMA,
    "insert_file_3": ARRIVALS_SCHEMA,
    "password_resets": RESETS_SCHEMA,
    "login_attempts": LOGINS_SCHEMA,
}

LEDGER_COLUMNS = [f.name for f in LEDGER_SCHEMA.fields]
ACCOUNTS_COLUMNS = [f.name for f in ACCOUNTS_SCHEMA.fields]

# Declared VARCHAR lengths of the account table.
USERNAME_MAX = 50
PASSWORD_HASH_MAX = 100
ROLE_MAX = 20

# Column default of the transaction table.
DEFAULT_IS_FRAUD = False
