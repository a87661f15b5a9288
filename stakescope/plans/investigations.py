"""Questions that analysts ask about the detectors' findings.

Each function takes the session and a warehouse folder, like those of
:mod:`stakescope.plans.warehouse`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakescope.functions.amounts import amount_above
from stakescope.operators import episodes, players, recent, statements, trailing
from stakescope.operators.asof import latest_event
from stakescope.operators.joins import filter_by_keys, hot_key_join
from stakescope.operators.metrics import FRAUD_RULE_THRESHOLD
from stakescope.operators.ordering import number_rows
from stakescope.plans import jobs, reports
from stakescope.sources.tables import read_table, table_path
from stakescope.staging import scratch_path, stage, temporary_tables


def detector_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """How each detector's findings agree with the stored fraud flag.

    One row per detector (``zscore``, ``spike``, ``rule``) with the four counts,
    ``precision`` and ``recall``; a share of nothing is NULL.  Transactions
    without a flag are not counted.
    """
    flags = reports.combined_anomaly_flags(read_table(spark, root, "ledger")).where("is_fraud is not null")
    found = {
        "zscore": F.col("z_outlier"),
        "spike": F.col("spike"),
        "rule": F.coalesce(amount_above(F.col("amount"), FRAUD_RULE_THRESHOLD), F.lit(False)),
    }
    fraud = F.col("is_fraud")
    counts = flags.agg(F.array(*[
        F.struct(
            F.lit(name).alias("detector"),
            F.count_if(hit & fraud).alias("true_positives"),
            F.count_if(hit & ~fraud).alias("false_positives"),
            F.count_if(~hit & fraud).alias("false_negatives"),
            F.count_if(~hit & ~fraud).alias("true_negatives"),
        )
        for name, hit in found.items()
    ]).alias("all"))
    hits = F.col("true_positives")
    return counts.select(F.inline("all")).select(
        "*",
        F.try_divide(hits, hits + F.col("false_positives")).alias("precision"),
        F.try_divide(hits, hits + F.col("false_negatives")).alias("recall"),
    )


def account_risk_report(spark: SparkSession, root: str) -> DataFrame:
    """All accounts, and users without one, ranked by their number of anomalies.

    A transaction that both detectors find is one anomaly.  Ties are ranked by
    ``user_id``.
    """
    flags = reports.combined_anomaly_flags(read_table(spark, root, "ledger")).where("user_id is not null")
    per_user = flags.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_transactions"),
        F.sum("amount").cast("decimal(20,2)").alias("total_amount"),
        F.count_if("z_outlier").alias("n_outliers"),
        F.count_if("spike").alias("n_spikes"),
        F.count_if(F.col("z_outlier") | F.col("spike")).alias("n_anomalies"),
        F.count_if("is_fraud").alias("n_flagged"),
    )
    accounts = read_table(spark, root, "accounts").select(F.col("id").alias("user_id"), "username", "role")
    everyone = accounts.join(per_user, "user_id", "full").fillna(0, per_user.columns[1:])
    everyone = everyone.withColumn("total_amount", F.coalesce("total_amount", F.lit(0)).cast("decimal(20,2)"))
    ranked = number_rows(everyone, [F.col("n_anomalies").desc(), F.col("user_id").asc()], "rank")
    return ranked.select("user_id", "username", "role", *per_user.columns[1:], "rank")


def account_theft_trace(spark: SparkSession, root: str) -> DataFrame:
    """Every spike with the last login attempt and password reset before it.

    Both are matched by the username of the spike's account, exactly as stored.
    """
    spikes = stage(trailing.spikes(read_table(spark, root, "ledger")).drop("avg_last_3"), "spikes")
    accounts = read_table(spark, root, "accounts").select(F.col("id").alias("user_id"), "username")
    named = hot_key_join(spikes.select("id", "user_id", F.col("transaction_date").alias("at")), accounts, "user_id")
    named = stage(named.where("username is not null"), "named-spikes")
    found = spikes
    for table, event, when in (("login_attempts", "attempt_id", "attempted_at"), ("password_resets", "reset_id", "requested_at")):
        events = read_table(spark, root, table).select("username", F.col(event).alias("event_id"), F.col(when).alias("at"))
        last = latest_event(named, filter_by_keys(events, named, "username"), "username")
        found = found.join(last.toDF("id", event, when), "id", "left")
    return found.select(
        "id", "user_id", "amount", "transaction_date", "attempt_id", "attempted_at", "reset_id", "requested_at"
    )


def spike_changes_after_load(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Spikes that appear (``new``) or disappear (``gone``) when received lines are loaded.

    A backdated line becomes part of the baseline of later transactions.  The
    loaded lines and the rejected ones are kept under ``work``.
    """
    old = read_table(spark, root, "ledger")
    files = [read_table(spark, root, f"insert_file_{n}") for n in (1, 2, 3)]
    added = jobs.load_arrivals(files, read_table(spark, root, "accounts"), old, work or scratch_path(spark, "arrivals"))

    def judged(tx: DataFrame, average: str) -> DataFrame:
        s, c = F.col("_s"), F.col("_c")
        spike = trailing.spike_test(F.col("amount"), s, c, 5).alias("spike")
        rows = trailing.trailing_sums(tx).select(
            "id", "user_id", "amount", "transaction_date", spike, trailing.average_of(s, c).alias(average)
        )
        return stage(rows, "judged")

    before, after = judged(old, "avg_before"), judged(old.unionByName(added), "avg_after")
    was = before.where("spike").select("id", F.lit("gone").alias("gone"))
    now = after.where("spike").select("id", F.lit("new").alias("new"))
    changed = was.join(now, "id", "full").where("gone is null or new is null")
    changed = stage(changed.select("id", F.coalesce("new", "gone").alias("change")), "changed-spikes")
    return after.join(changed, "id").join(before.select("id", "avg_before"), "id", "left").select(
        "id", "user_id", "amount", "transaction_date", "change", "avg_before", "avg_after"
    )


def store_load(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Load both extracts into the store; ``source``, ``id`` and ``reason`` of every row.

    ``reason`` is NULL for a loaded row.
    """
    return jobs.load_store(
        spark, table_path(root, "accounts"), table_path(root, "ledger"), store or scratch_path(spark, "store")
    )


def fraud_model_scores(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Every transaction with a fraud score from 0 to 1, learnt from the stored flags.

    A logistic regression looks at the amount (on a log scale, since a few are huge),
    whether there is one, and how it compares with the user's previous three.  Ids that are multiples of 5 are held
    out of training.  The model is saved as ``work``/model and its ranking quality
    on the held-out rows as ``work``/quality.  Training rows without both flags
    raise ``ValueError``.
    """
    base = work or scratch_path(spark, "fraud-model")
    sums = trailing.trailing_sums(read_table(spark, root, "ledger"), carry=("is_fraud",))
    amount = F.coalesce(F.col("amount").cast("double"), F.lit(0.0))
    average = F.coalesce(trailing.average_of(F.col("_s"), F.col("_c")), amount)
    size = F.signum(amount) * F.log1p(F.abs(amount))
    inputs = sums.select(
        "id", "is_fraud", (F.col("id") % 5 == 0).alias("held_out"), F.col("is_fraud").cast("double").alias("label"),
        size.alias("x_size"), F.col("amount").isNull().cast("double").alias("x_missing"),
        (size - F.signum(average) * F.log1p(F.abs(average))).alias("x_change"),
    )
    names = [c for c in inputs.columns if c.startswith("x_")]
    rows = VectorAssembler(inputCols=names, outputCol="features").transform(stage(inputs, "model-inputs"))
    known = rows.where("label is not null")
    training = known.where("not held_out")
    if training.select("label").distinct().count() < 2:
        raise ValueError("training needs transactions with and without the fraud flag")
    model = LogisticRegression(regParam=1e-4).fit(training)
    model.save(f"{base}/model")
    scored = model.transform(rows)
    if not known.where("held_out").isEmpty():
        area = BinaryClassificationEvaluator().evaluate(scored.where("held_out and label is not null"))
        spark.createDataFrame([(float(area),)], "area_under_roc double").write.parquet(f"{base}/quality")
    return scored.select("id", "is_fraud", "held_out", vector_to_array("probability")[1].alias("score"))


def split_payment_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Episodes in which an account moves over 4500 within a day, in transactions that each stay under that rule."""
    return episodes.split_payments(read_table(spark, root, "ledger"))


def player_segments(spark: SparkSession, root: str) -> DataFrame:
    """Occasional players, regulars and high rollers, by number, mean and deviation of their amounts."""
    return players.player_segments(read_table(spark, root, "ledger"))


def account_statements(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Every account's monthly statement, written to ``work`` and sorted by account within its files."""
    path = work or scratch_path(spark, "statements")
    found = statements.monthly_statements(read_table(spark, root, "ledger"))
    found.sortWithinPartitions("user_id", "month").write.parquet(path)
    return spark.read.parquet(path)


def fraud_training_features(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Every transaction with what its account did before it, written to ``work`` for later training.

    Nothing at or after a transaction's own time enters its figures.  Logins and
    password resets are matched by the account's username, exactly as stored.
    """
    path = work or scratch_path(spark, "training-features")
    accounts = read_table(spark, root, "accounts").select(F.col("id").alias("user_id"), "username")
    day, week = dt.timedelta(days=1), dt.timedelta(days=7)
    kinds = {"n_logins": ("login_attempts", "attempted_at", day), "n_resets": ("password_resets", "requested_at", week)}
    with temporary_tables(spark):
        rows = recent.with_past(read_table(spark, root, "ledger"), accounts)
        rows = recent.with_recent_kinds(rows, {
            name: (read_table(spark, root, table).where("username is not null").select("username", F.col(when).alias("happened_at")), span)
            for name, (table, when, span) in kinds.items()
        }, "username", "transaction_date")
        # Accounts without a username share no events with each other.
        counts = [F.when(F.col("username").isNull(), 0).otherwise(F.col(c)).alias(c) for c in ("n_logins", "n_resets")]
        rows.select(
            "id", "amount", "is_fraud", F.hour("transaction_date").alias("hour"), "n_before", "avg_before", "std_before",
            "gap_seconds", "n_day", "sum_day", *counts,
        ).write.parquet(path)
    return spark.read.parquet(path)
