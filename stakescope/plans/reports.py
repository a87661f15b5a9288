"""The dashboard's analyses, each as one plan over the transaction table.

Where a view shows a limited list and totals, it returns the list; a
``pyspark.sql.Observation`` given as ``totals`` gets the totals, counted before
the limit in the same run that produces the list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from stakescope.functions.amounts import amount_above, tax
from stakescope.operators import metrics, paging, segments, trailing, zscore
from stakescope.operators.dedup import distinct_transactions
from stakescope.operators.metrics import DEFAULT_THRESHOLD, TAX_RATE
from stakescope.schema import LEDGER_COLUMNS
from stakescope.staging import stage


def _observed(rows: DataFrame, totals: Observation | None, **figures: Column) -> DataFrame:
    """``rows``, with ``figures`` sent to ``totals`` when they are computed."""
    return rows if totals is None else rows.observe(totals, *[c.alias(name) for name, c in figures.items()])


def zscore_anomaly_report(
    tx: DataFrame, k: int = 50, cutoff: float = 3.0, unique: bool = False, totals: Observation | None = None
) -> DataFrame:
    """The ``k`` highest z-scores: ``id``, ``amount``, ``z_score``.

    ``totals`` gets ``n_outliers``.
    """
    hits = zscore.zscore_outliers(tx, cutoff, unique, columns=("id", "amount"))
    hits = _observed(hits, totals, n_outliers=F.count(F.lit(1)))
    return hits.orderBy(F.desc("z_score"), F.asc("id")).limit(k).select("id", "amount", "z_score")


def spike_anomaly_report(
    tx: DataFrame, k: int = 100, factor=5, lookback: int = 3, unique: bool = False, totals: Observation | None = None
) -> DataFrame:
    """The ``k`` largest spikes by amount.  ``totals`` gets ``total`` and ``shown``."""
    hits = trailing.spikes(tx, factor, lookback, unique)
    n = F.count(F.lit(1))
    hits = _observed(hits, totals, total=n, shown=F.least(n, F.lit(k).cast("bigint")))
    return hits.orderBy(F.desc("amount"), F.asc("id")).limit(k).select(
        "id", "user_id", "amount", "avg_last_3", "transaction_date"
    )


def amount_segment_report(tx: DataFrame, k: int = 3, seed: int = 1, unique: bool = False) -> DataFrame:
    """Fit K-Means on the amount and profile each cluster, by rising mean.

    Columns: ``cluster``, ``n_rows``, ``avg_amount``, ``std_dev``.
    """
    rows = distinct_transactions(tx.select("id", "amount"), unique)
    centres = segments.fit_centres(rows, k=k, seed=seed, unique=True)
    return segments.cluster_profile_fixed(rows, centres, unique=True)


def combined_anomaly_flags(tx: DataFrame, cutoff: float = 3.0, factor=5, lookback: int = 3, unique: bool = False) -> DataFrame:
    """Every transaction flagged by both detectors beside the stored flag.

    Columns: ``id``, ``user_id``, ``amount``, ``z_score``, ``z_outlier``,
    ``avg_last_3``, ``spike``, ``is_fraud``.
    """
    sums = trailing.trailing_sums(tx, lookback, unique, carry=("is_fraud",))
    scored = zscore.with_global_stats(sums, zscore.amount_stats(tx, unique))
    z = zscore.zscore(F.col("amount"), F.col("mean"), F.col("std"))
    return scored.select(
        "id", "user_id", "amount",
        z.alias("z_score"),
        F.coalesce(z > F.lit(float(cutoff)), F.lit(False)).alias("z_outlier"),
        trailing.average_of(F.col("_s"), F.col("_c")).alias("avg_last_3"),
        trailing.spike_test(F.col("amount"), F.col("_s"), F.col("_c"), factor).alias("spike"),
        "is_fraud",
    )


def ledger_dashboard_summary(
    tx: DataFrame, page_size: int = 25, threshold=DEFAULT_THRESHOLD, rate: float = TAX_RATE,
    cutoff: float = 3.0, factor=5, lookback: int = 3, unique: bool = False, spikes: DataFrame | None = None,
) -> DataFrame:
    """Every headline figure in one row.

    ``spikes`` has all spikes of ``tx``, if they are known already.

    Columns: ``total_rows``, ``n_amounts``, ``mean``, ``std``, ``n_outliers``,
    ``n_spikes``, ``n_above``, ``avg_tax``, ``total_tax``, ``total_pages``.
    """
    amount = F.col("amount")
    if spikes is None:
        rows = trailing.trailing_sums(tx, lookback, unique)
        n_spikes = F.count_if(trailing.spike_test(amount, F.col("_s"), F.col("_c"), factor))
    else:
        rows, n_spikes = distinct_transactions(tx.select("id", "amount"), unique), F.lit(spikes.count())
    head = rows.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count("amount").alias("n_amounts"),
        F.try_divide(F.sum("amount").cast("double"), F.count("amount")).alias("mean"),
        F.stddev_samp(amount.cast("double")).alias("std"),
        n_spikes.alias("n_spikes"),
        F.count_if(F.coalesce(amount_above(amount, threshold), F.lit(False))).alias("n_above"),
        F.avg(tax(amount, rate)).alias("avg_tax"),
        F.sum(tax(amount, rate)).alias("total_tax"),
    )
    # Both the outlier count and the result need this row.
    head = stage(head, "headline")
    outliers = zscore.zscore_outliers(tx, cutoff, unique, ("id", "amount"), head).agg(F.count(F.lit(1)).alias("n_outliers"))
    return head.crossJoin(outliers).select(
        "total_rows", "n_amounts", "mean", "std",
        F.col("n_outliers").cast("bigint"), F.col("n_spikes").cast("bigint"),
        F.col("n_above").cast("bigint"), "avg_tax", "total_tax",
        F.ceil(F.col("total_rows") / F.lit(page_size)).cast("bigint").alias("total_pages"),
    )


def ledger_page_view(
    tx: DataFrame, page: int = 1, size: int = 25, unique: bool = False, totals: Observation | None = None,
    directory: DataFrame | None = None,
) -> DataFrame:
    """Rows ``(page-1)*size+1 .. page*size`` in id order.

    ``totals`` gets ``total_rows``, ``total_pages``, ``start_idx`` and ``end_idx``.
    With a stored ``directory`` of pages of the same ``size``, only the page itself is
    read, wherever it lies.
    """
    if directory is None:
        rows = paging.page_rows(tx, page, size, unique=unique)
    else:
        rows = paging.listed_page(tx, directory, page, unique=unique)
    rows = rows.select(*LEDGER_COLUMNS)
    if totals is None:
        return rows
    info = paging.page_info(tx, page, size, unique=unique) if directory is None else paging.listed_info(directory, page, size)
    info = info.first().asDict()
    return _observed(rows, totals, **{name: F.coalesce(F.max(F.lit(v)), F.lit(v)) for name, v in info.items()})


def all_views(tx: DataFrame, unique: bool = False, spikes: DataFrame | None = None) -> DataFrame:
    """The entries of the dashboard's four lists in one table.

    ``view`` is ``outliers``, ``spikes``, ``volatility`` or ``page``; ``position``
    counts from 1 in each.  ``value`` is the z-score, the mean before the spike or the
    deviation.  Entries that are no transactions have no ``id`` and ``amount``.  ``spikes``
    has all spikes of ``tx``, if they are known already.
    """
    columns = ["id", "user_id", "amount", "value"]
    outliers = zscore.zscore_outliers(tx, unique=unique, columns=("id", "user_id", "amount")).withColumnRenamed("z_score", "value")
    spikes = (trailing.spikes(tx, unique=unique) if spikes is None else spikes).withColumnRenamed("avg_last_3", "value")
    page = paging.keyset_page(tx, unique=unique).withColumn("value", F.lit(None).cast("double"))
    lists = {
        "outliers": (outliers, 50, [F.desc("value"), F.asc("id")]),
        "spikes": (spikes, 100, [F.desc("amount"), F.asc("id")]),
        "page": (page, 25, [F.asc("id")]),
    }
    ranked = metrics.user_volatility_ranked(tx, unique)
    found = ranked.select(
        F.lit("volatility").alias("view"), F.col("rank").alias("position"), F.lit(None).cast("bigint").alias("id"), "user_id",
        F.lit(None).cast("decimal(10,2)").alias("amount"), F.col("std").alias("value"),
    )
    for view, (rows, most, order) in lists.items():
        # So few rows may be numbered in one task.
        place = F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("position")
        found = found.union(rows.orderBy(*order).limit(most).select(F.lit(view).alias("view"), place, *columns))
    return found
