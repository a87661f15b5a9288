"""Continuous versions of the analyses, on Structured Streaming.

The ledger (or the insert feed) is read as a file stream.  Repeated rows of
a transaction arrive again and are dropped by Spark's streaming
de-duplication on ``id``.  Every query keeps its progress in a checkpoint
folder, so stopping and restarting it at any point gives the same result:

* row outputs (threshold alerts, segment assignments, spike alerts) go to a
  Parquet file sink, whose commit log makes them exactly-once;
* running figures (global statistics, per-user volatility) are Spark
  streaming aggregations; each micro-batch writes its changed rows to its
  own ``epoch=N`` folder, and the current value of a key is its row in the
  latest epoch (:func:`latest_rows`).  Now and then the current values are
  merged into one folder, so that readers open only that and the epochs since.

:func:`run_available` processes everything available and stops, which is how
a scheduled job consumes a feed; with another trigger the same queries run
continuously.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from stakescope.functions.amounts import amount_above, nearest_centre
from stakescope.operators.metrics import DEFAULT_THRESHOLD
from stakescope.operators.zscore import zscore
from stakescope.schema import INSERTS_SCHEMA, LEDGER_SCHEMA
from stakescope.sources.tables import names_in, path_exists


# Epochs between two merges of the current values.
MERGE_EVERY = 50


def file_stream(
    spark: SparkSession, path: str, schema, files_per_trigger: int | None = None, bytes_per_trigger: int | None = None
) -> DataFrame:
    """Parquet files at ``path`` as a stream with a fixed ``schema``.

    A micro-batch takes up to ``files_per_trigger`` files or whole files of
    ``bytes_per_trigger`` together, one file at least.

    A file stream watches a folder; a single-file table is streamed from its
    folder with a filter on its file name.
    """
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", bytes_per_trigger)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        reader = reader.option("pathGlobFilter", hpath.getName())
        path = hpath.getParent().toString()
    return reader.parquet(path)


def ledger_stream(
    spark: SparkSession, path: str, files_per_trigger: int | None = None, bytes_per_trigger: int | None = None
) -> DataFrame:
    """The ledger at ``path`` (a Parquet file or folder) as a stream."""
    return file_stream(spark, path, LEDGER_SCHEMA, files_per_trigger, bytes_per_trigger)


def inserts_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """The insert feed at ``path`` as a stream, in arrival order."""
    return file_stream(spark, path, INSERTS_SCHEMA, files_per_trigger)


def run_available(writer) -> None:
    """Start ``writer`` with an available-now trigger and wait until it is done."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _epochs(spark: SparkSession, root: str, after: int = -1) -> list[int]:
    """Rising numbers of the epochs in ``root`` that follow ``after``."""
    named = (int(n.removeprefix("epoch=")) for n in names_in(spark, root) if n.startswith("epoch="))
    return sorted(n for n in named if n > after)


def _last_written(spark: SparkSession, root: str, before: float = float("inf")) -> int | None:
    """The latest epoch in ``root`` before ``before`` that was written completely."""
    earlier = (n for n in reversed(_epochs(spark, root)) if n < before)
    return next((n for n in earlier if path_exists(spark, f"{root}/epoch={n}/_SUCCESS")), None)


def _epoch_writer(root: str, key: list[str]):
    """``foreachBatch`` body writing each micro-batch to ``root/epoch=N``.

    A replayed epoch whose folder was already committed is skipped, so the
    folder holds each epoch's rows once.
    """
    def write(batch: DataFrame, epoch_id: int) -> None:
        spark, path = batch.sparkSession, f"{root}/epoch={epoch_id}"
        if not path_exists(spark, f"{path}/_SUCCESS"):
            batch.write.mode("append").parquet(path)
        if epoch_id % MERGE_EVERY == MERGE_EVERY - 1 and not path_exists(spark, f"{root}-merged/epoch={epoch_id}"):
            latest_rows(spark, root, key).write.parquet(f"{root}-merged/epoch={epoch_id}")
    return write


def latest_rows(spark: SparkSession, root: str, key: list[str]) -> DataFrame:
    """Per ``key``, the row written by the latest epoch under ``root``.

    Epochs before the last merge are not opened.
    """
    merged = _last_written(spark, f"{root}-merged")
    later = _epochs(spark, root) if merged is None else _epochs(spark, root, merged)
    later = [f"{root}/epoch={n}" for n in later if path_exists(spark, f"{root}/epoch={n}/_SUCCESS")]
    frames = [spark.read.option("basePath", root).parquet(*later)] if later else []
    if merged is not None:
        frames.append(spark.read.parquet(f"{root}-merged/epoch={merged}").withColumn("epoch", F.lit(merged)))
    rows = reduce(DataFrame.unionByName, frames)
    value_cols = [c for c in rows.columns if c not in key and c != "epoch"]
    # One row per key, also where a replayed epoch wrote its rows again.
    latest = rows.groupBy(*key).agg(
        F.max_by(F.struct(*value_cols), F.col("epoch")).alias("_v")
    )
    if not key:
        latest = latest.where(F.col("_v").isNotNull())
    return latest.select(*key, *[F.col(f"_v.{c}").alias(c) for c in value_cols])


def threshold_alerts(stream: DataFrame, threshold=DEFAULT_THRESHOLD) -> DataFrame:
    """Alerts for amounts strictly above ``threshold``, one per transaction id.

    The filter runs first, so the de-duplication state holds alerting ids only.
    """
    hits = stream.where(amount_above(F.col("amount"), threshold))
    return hits.dropDuplicates(["id"]).select("id", "user_id", "amount", "transaction_date")


def segment_assignments(stream: DataFrame, centres) -> DataFrame:
    """``id``, ``amount`` and nearest-centre ``cluster`` per distinct transaction."""
    rows = stream.select("id", "amount").dropDuplicates(["id"])
    return rows.select("id", "amount", nearest_centre(F.col("amount"), centres).alias("cluster"))


def running_amount_stats(stream: DataFrame) -> DataFrame:
    """Streaming aggregate: ``n_amounts``, ``mean`` and sample ``std``."""
    rows = stream.select("id", "amount").dropDuplicates(["id"])
    n = F.count("amount")
    return rows.agg(
        n.alias("n_amounts"),
        F.try_divide(F.sum("amount").cast("double"), n).alias("mean"),
        F.stddev_samp(F.col("amount").cast("double")).alias("std"),
    )


def running_user_volatility(stream: DataFrame) -> DataFrame:
    """Streaming aggregate per ``user_id``: ``n_amounts`` and sample ``std``."""
    rows = stream.select("id", "user_id", "amount").dropDuplicates(["id"])
    return rows.groupBy("user_id").agg(
        F.count("amount").alias("n_amounts"),
        F.stddev_samp(F.col("amount").cast("double")).alias("std"),
    )


SPIKE_OUTPUT = "id bigint, no_user boolean, user_id bigint, cents bigint, avg_last_3 double, transaction_date timestamp_ntz"
SPIKE_STATE = "no_user array<boolean>, user_id array<bigint>, known array<boolean>, cents array<bigint>"
# Python runs once for a group of users and a micro-batch, however many users there are.
USER_GROUPS = 1024


def _spike_step(factor: int, lookback: int):
    """Per group of users and micro-batch: alerts against each user's last amounts.

    State is the last ``lookback`` amounts of every user, in cents (an unknown one keeps its
    place).  The batch's rows are taken in ``(transaction_date, id)`` order
    after the stored ones; sums are exact integers of cents.
    """
    held = ("no_user", "user_id", "known", "cents")
    kinds = (bool, np.int64, bool, np.int64)

    def step(key, batches, state):
        rows = pd.concat(list(batches), ignore_index=True)
        old = [np.array(v, k) for v, k in zip(state.get if state.exists else [[]] * 4, kinds)]
        n_old = len(old[0])
        # A missing date is the smallest number, so it comes first.
        dates = rows["transaction_date"].to_numpy("datetime64[us]").view(np.int64)
        values = [np.concatenate([o, rows[c].to_numpy(k)]) for o, c, k in zip(old, held, kinds)]
        place = np.concatenate([np.arange(n_old), rows["id"].to_numpy(np.int64)])
        when = np.concatenate([np.zeros(n_old, np.int64), dates])
        new = np.arange(len(place)) >= n_old
        order = np.lexsort((place, when, new, values[1], values[0]))
        no_user, user, known, cents = (v[order] for v in values)

        def same_user(back: int) -> np.ndarray:
            """For all rows but the first ``back``: whether the row so far before is of the same user."""
            return (user[back:] == user[:-back]) & (no_user[back:] == no_user[:-back])

        s, c = np.zeros(len(order), np.int64), np.zeros(len(order), np.int64)
        for back in range(1, lookback + 1):
            counts = same_user(back) & known[:-back]
            s[back:] += np.where(counts, cents[:-back], 0)
            c[back:] += counts
        last = np.ones(len(order), bool)
        last[:-lookback] = ~same_user(lookback)
        state.update(tuple(v[last].tolist() for v in (no_user, user, known, cents)))
        hit = np.flatnonzero(new[order] & (c > 0) & known & (cents * c > factor * s))
        if len(hit):
            out = rows.iloc[order[hit] - n_old][["id", "no_user", "user_id", "cents", "transaction_date"]]
            out.insert(4, "avg_last_3", s[hit] / c[hit] / 100.0)
            yield out
    return step


def spike_alerts(stream: DataFrame, factor: int = 5, lookback: int = 3) -> DataFrame:
    """Alerts for amounts above ``factor`` times the user's trailing mean.

    Each user's last ``lookback`` amounts are kept as streaming state; a
    micro-batch's rows follow all earlier micro-batches of that user.  A task
    holds one of :data:`USER_GROUPS` groups of users in one micro-batch, so the stream
    should bound the bytes of a trigger.
    """
    rows = stream.select("id", "user_id", "amount", "transaction_date").dropDuplicates(["id"])
    user, cents = F.col("user_id"), (F.col("amount") * 100).cast("bigint")
    rows = rows.select(
        F.pmod(F.xxhash64("user_id"), F.lit(USER_GROUPS)).alias("users"), "id", user.isNull().alias("no_user"),
        F.coalesce(user, F.lit(0)).alias("user_id"), cents.isNotNull().alias("known"),
        F.coalesce(cents, F.lit(0)).alias("cents"), "transaction_date",
    )
    found = rows.groupBy("users").applyInPandasWithState(
        _spike_step(int(factor), lookback), SPIKE_OUTPUT, SPIKE_STATE, "append",
        GroupStateTimeout.NoTimeout,
    )
    return found.select(
        "id", F.when(~F.col("no_user"), F.col("user_id")).alias("user_id"),
        (F.col("cents").cast("decimal(12,0)") / 100).cast("decimal(10,2)").alias("amount"), "avg_last_3", "transaction_date",
    )


def _zscore_step(state_root: str, alerts_root: str, cutoff: float):
    """``foreachBatch`` body scoring a micro-batch against the running stats.

    The running count, mean and M2 are merged with the batch's own (Chan's
    formula on two one-row aggregates), stored per epoch, and the batch's
    rows are scored against the merged figures.
    """
    def step(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        alerts_path = f"{alerts_root}/epoch={epoch_id}"
        state_path = f"{state_root}/epoch={epoch_id}"
        counted = path_exists(spark, f"{state_path}/_SUCCESS")
        if counted and path_exists(spark, f"{alerts_path}/_SUCCESS"):
            return
        prev = (0, 0.0, 0.0)
        last = _last_written(spark, state_root, epoch_id)
        if last is not None:
            prev = tuple(spark.read.parquet(f"{state_root}/epoch={last}").select("n", "mean", "m2").first())
        x = F.col("amount").cast("double")
        agg = batch.agg(
            F.count(x).alias("n"), F.avg(x).alias("mean"),
            (F.var_pop(x) * F.count(x)).alias("m2"),
        ).first()
        n_b, mean_b, m2_b = agg["n"], agg["mean"] or 0.0, agg["m2"] or 0.0
        n_a, mean_a, m2_a = prev
        n = n_a + n_b
        if n:
            delta = mean_b - mean_a
            mean = mean_a + delta * n_b / n
            m2 = m2_a + m2_b + delta * delta * n_a * n_b / n
        else:
            mean, m2 = 0.0, 0.0
        std = (m2 / (n - 1)) ** 0.5 if n > 1 else None
        scored = batch.select(
            "id", "user_id", "amount", "transaction_date",
            zscore(F.col("amount"), F.lit(mean if n else None).cast("double"),
                   F.lit(std).cast("double")).alias("z_score"),
        ).where(F.col("z_score") > F.lit(float(cutoff)))
        # The figures come first: a replay after a crash then finds them, and only adds the alerts.
        if not counted:
            spark.createDataFrame([(n, float(mean), float(m2))], "n bigint, mean double, m2 double").write.mode("append").parquet(state_path)
        scored.write.mode("append").parquet(alerts_path)
    return step


def zscore_alerts_writer(stream: DataFrame, state_root: str, alerts_root: str, cutoff: float = 3.0):
    """A stream writer raising z-score alerts against running global statistics."""
    rows = stream.select("id", "user_id", "amount", "transaction_date").dropDuplicates(["id"])
    return rows.writeStream.foreachBatch(_zscore_step(state_root, alerts_root, cutoff))


def epoch_writer(df: DataFrame, root: str, mode: str, key: list[str]):
    """A stream writer sending each micro-batch of ``df``, whose rows have a ``key`` each, to ``root/epoch=N``."""
    return df.writeStream.outputMode(mode).foreachBatch(_epoch_writer(root, key))


def file_sink_writer(df: DataFrame, path: str):
    """An exactly-once Parquet file sink for row outputs."""
    return df.writeStream.format("parquet").option("path", path)


def ingest_writer(stream: DataFrame, job, prepare=lambda batch: batch) -> object:
    """A stream writer loading each micro-batch of insert lines with ``job``.

    ``prepare`` may first choose among a micro-batch's copies of a line.

    ``job`` is a :class:`stakescope.plans.jobs.LedgerIngest`; its registry of
    processed lines makes a replayed micro-batch append nothing twice.
    """
    def step(batch: DataFrame, epoch_id: int) -> None:
        job.run(prepare(batch))
    return stream.writeStream.foreachBatch(step)
