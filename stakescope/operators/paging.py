"""Pages of a table in the order of an integer key.

* Key-set pages (``after_id``, ``size``) look at a short range of keys above
  ``after_id`` and widen it until the page is full.  The range reaches the
  Parquet reader, so a page costs the same wherever it lies.
* Offset pages (``page``, ``size``) first find the key that ends the page before:
  keys are counted per range, and only the range holding the position is looked
  at again in finer ranges.  From there they are key-set pages.

* A stored directory (:func:`page_directory`, written down sorted by page) answers
  for every page: its entry names the range of keys, and nothing is counted.

Rows without a key are on no page.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakescope.operators.dedup import distinct_transactions
from stakescope.operators.ordering import number_rows

# Ranges that one pass counts keys in; so many counts at most come to the driver.
RANGES = 1000
LARGEST_KEY = 2**63 - 1


def _check_page(page: int, size: int) -> None:
    if page < 1:
        raise ValueError(f"page must be at least 1, got {page}")
    if size < 1:
        raise ValueError(f"size must be at least 1, got {size}")


def page_info(tx: DataFrame, page: int = 1, size: int = 25, key: str = "id", unique: bool = False) -> DataFrame:
    """One row: ``total_rows``, ``total_pages``, ``start_idx``, ``end_idx``.

    ``start_idx`` and ``end_idx`` are 1-based; past the end, start exceeds end.
    """
    _check_page(page, size)
    keys = distinct_transactions(tx.select(key), unique, key)
    total = keys.agg(F.count(F.lit(1)).alias("total_rows"))
    return total.select(
        "total_rows",
        F.ceil(F.col("total_rows") / F.lit(size)).cast("bigint").alias("total_pages"),
        F.lit((page - 1) * size + 1).cast("bigint").alias("start_idx"),
        F.least(F.lit(page * size).cast("bigint"), F.col("total_rows")).alias("end_idx"),
    )


def key_at(df: DataFrame, position: int, key: str = "id", unique: bool = False) -> int | None:
    """The key at a 1-based ``position`` among the distinct keys; None past the end."""
    keys = df.select(key)
    low, high = keys.agg(F.min(key), F.max(key)).first()
    while low is not None:
        step = -(-(high - low + 1) // RANGES)
        near = distinct_transactions(keys.where(F.col(key).between(low, high)), unique, key)
        slot = F.floor((F.col(key) - F.lit(low)).cast("decimal(20,0)") / F.lit(step)).cast("bigint")
        counts = near.groupBy(slot.alias("slot")).count().orderBy("slot").collect()
        for slot, n in counts:
            if position <= n:
                break
            position -= n
        else:
            return None
        low, high = low + slot * step, min(high, low + slot * step + step - 1)
        if step == 1:
            return low
    return None


def page_rows(
    df: DataFrame, page: int = 1, size: int = 25, key: str = "id", unique: bool = False
) -> DataFrame:
    """Rows at positions ``(page-1)*size + 1 .. page*size`` in ``key`` order.

    The last page may be short and a page past the end is empty.
    """
    _check_page(page, size)
    if page == 1:
        return keyset_page(df, None, size, key, unique)
    before = key_at(df, (page - 1) * size, key, unique)
    return df.where(F.lit(False)) if before is None else keyset_page(df, before, size, key, unique)


def keyset_page(
    df: DataFrame, after_id: int | None = None, size: int = 25, key: str = "id", unique: bool = False
) -> DataFrame:
    """The ``size`` rows with the smallest keys strictly above ``after_id``.

    ``after_id=None`` starts below every key.  Passing the largest key of a
    page as the next ``after_id`` visits every row exactly once.
    """
    _check_page(1, size)
    low = df.agg(F.min(key)).first()[0] if after_id is None else after_id + 1
    last = None if low is None else _page_end(df, low, size, key)
    if last is None:
        return df.where(F.lit(False))
    return distinct_transactions(df.where(F.col(key).between(low, last)), unique, key).orderBy(key)


def _page_end(df: DataFrame, low: int, size: int, key: str) -> int | None:
    """The last key of the page that starts at ``low``; None if no key follows."""
    width, top = 16 * size, None
    while True:
        high = min(low + width, LARGEST_KEY)
        near = df.where(F.col(key).between(low, high)).select(key).distinct().orderBy(key).limit(size)
        n, last = near.agg(F.count(key), F.max(key)).first()
        if n == size:
            return last
        if top is None:
            top = df.where(F.col(key) >= low).agg(F.max(key)).first()[0]
        if top is None or high >= top:
            return last
        width *= 16


def page_directory(df: DataFrame, size: int = 25, key: str = "id", unique: bool = False) -> DataFrame:
    """The key range of every page.

    Columns: ``page``, ``after_id`` (the last key of the page before, NULL for
    the first), ``first_id``, ``last_id`` and ``n_rows``.
    """
    _check_page(1, size)
    placed = number_rows(distinct_transactions(df.select(key), unique, key), [F.col(key).asc()])
    page = F.ceil(F.col("position") / F.lit(size)).cast("bigint").alias("page")
    pages = placed.groupBy(page).agg(F.min(key).alias("first_id"), F.max(key).alias("last_id"), F.count(key).alias("n_rows"))
    before = pages.select((F.col("page") + 1).alias("page"), F.col("last_id").alias("after_id"))
    return pages.join(before, "page", "left").select("page", "after_id", "first_id", "last_id", "n_rows")


def listed_page(df: DataFrame, directory: DataFrame, page: int, key: str = "id", unique: bool = False) -> DataFrame:
    """The rows of a page whose key range stands in ``directory``; none past the end."""
    _check_page(page, 1)
    entry = directory.where(F.col("page") == page).select("first_id", "last_id").first()
    if entry is None:
        return df.where(F.lit(False))
    return distinct_transactions(df.where(F.col(key).between(*entry)), unique, key).orderBy(key)


def listed_info(directory: DataFrame, page: int, size: int) -> DataFrame:
    """:func:`page_info` from the last entry of a ``directory`` with pages of ``size`` rows."""
    _check_page(page, size)
    last = directory.agg(F.max(F.struct("page", "n_rows")).alias("last")).select(F.coalesce("last.page", F.lit(0)).alias("pages"), "last.n_rows")
    total = F.greatest(F.lit(0), (F.col("pages") - 1) * size) + F.coalesce("n_rows", F.lit(0))
    return last.select(
        total.cast("bigint").alias("total_rows"), F.col("pages").cast("bigint").alias("total_pages"),
        F.lit((page - 1) * size + 1).cast("bigint").alias("start_idx"), F.least(F.lit(page * size), total).cast("bigint").alias("end_idx"),
    )
