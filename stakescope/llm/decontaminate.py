"""Finding benchmark passages in training documents, altered ones included.

A spaced seed is a fixed mask over neighbouring words: it hashes some positions
and ignores the rest, so a hit survives a replaced word at an ignored position.
Seeds of both sides meet in a join.  Each hit says how document and passage
line up; there they are compared word by word.  All of this is built-in Spark
functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stakescope.staging import stage

# Positions that each mask looks at.  However a fifth of the words in a window of 8 to 13 is replaced, one mask
# fits between the replacements; two masks of five words can't achieve that.
MASKS = ((0, 1, 2, 5, 6), (0, 1, 3, 5, 7), (0, 3, 4, 6, 7))
# Passages with fewer words match nothing.
LEAST_WORDS = 8
# Seeds of a benchmark up to this number (16 bytes each) go to every executor; more are joined by a shuffle.
BROADCAST_SEEDS = 1_000_000


def normal_words(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def seeds(texts: DataFrame, key: str, place: str) -> DataFrame:
    """``seed, key, place``: every masked hash with the position where its mask begins."""
    hashed = texts.select(key, F.transform(normal_words(F.col("text")), lambda w: F.xxhash64(w)).alias("words"))
    shortest = min(mask[-1] for mask in MASKS)
    hashed = hashed.withColumn("n", F.size("words") - shortest)

    def masked(number: int, mask: tuple[int, ...]) -> Column:
        starts = F.sequence(F.lit(0), F.col("n") - 1)
        # Where a longer mask would pass the last word there is no seed.
        fits = F.col("n") - (mask[-1] - shortest)
        return F.transform(starts, lambda i: F.when(i < fits, F.xxhash64(F.lit(number), *(F.get("words", i + F.lit(at)) for at in mask))))

    masks = F.when(F.col("n") > 0, F.concat(*(masked(k, m) for k, m in enumerate(MASKS))))
    # The outer form keeps Spark from testing for empty arrays first, which would hash every word again for each seed.
    every = hashed.select(key, "n", masks.alias("seeds")).select(key, "n", F.posexplode_outer("seeds").alias("at", "seed"))
    return every.select("seed", key, (F.col("at") % F.col("n")).alias(place))


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, window: int = 13, percent: int = 80) -> DataFrame:
    """Documents that hold ``window`` neighbouring words of a benchmark passage.

    At least ``percent`` of the words in the window must be equal, each at its
    place; passages shorter than the window count as a whole.  ``docs`` has
    ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``; other
    columns are ignored.  Returns one row per document and passage: ``doc_id,
    item_id, start`` (the word where the passage would begin) and ``n_equal``,
    its equal words.  Null texts and passages under eight words match nothing.
    Repeated rows count once.  With a longer ``window`` or a lower ``percent``
    than the defaults, the replaced words can lie so that no seed is left, and
    such a passage can be missed.
    """
    items = benchmark.select("item_id", "text").distinct().where(F.size(normal_words(F.col("text"))) >= LEAST_WORDS)
    wanted = stage(seeds(items, "item_id", "item_at").where("seed is not null").distinct(), "benchmark-seeds")
    if wanted.count() <= BROADCAST_SEEDS:
        wanted = F.broadcast(wanted)
    hits = seeds(docs.select("doc_id", "text"), "doc_id", "doc_at").join(wanted, "seed")
    lines = stage(hits.select("doc_id", "item_id", (F.col("doc_at") - F.col("item_at")).alias("start")).distinct(), "alignments")

    passages = items.select("item_id", normal_words(F.col("text")).alias("item_words"))
    aligned = docs.select("doc_id", "text").join(lines, "doc_id").select("doc_id", "item_id", "start", normal_words(F.col("text")).alias("words"))
    places = F.sequence(F.lit(0), F.size("item_words") - 1)
    # A document may begin or end within the passage; there nothing is equal.
    same = F.transform(
        places,
        lambda i: F.when((F.col("start") + i >= 0) & (F.get("words", F.col("start") + i) == F.get("item_words", i)), 1).otherwise(0),
    )
    compared = aligned.join(passages, "item_id").select("doc_id", "item_id", "start", same.alias("same"))
    length = F.least(F.lit(window), F.size("same"))
    total = F.aggregate("same", F.lit(0), lambda a, b: a + b)
    close = F.exists(
        F.sequence(F.lit(1), F.size("same") - length + 1),
        lambda i: F.aggregate(F.slice("same", i, length), F.lit(0), lambda a, b: a + b) * 100 >= length * percent,
    )
    found = compared.where(close).groupBy("doc_id", "item_id").agg(F.max(F.struct(total.alias("n_equal"), (-F.col("start")).alias("back"))).alias("best"))
    return found.select("doc_id", "item_id", (-F.col("best.back")).alias("start"), F.col("best.n_equal").alias("n_equal"))


def clean_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, that hold no benchmark passage."""
    return docs.join(benchmark_leaks(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)
