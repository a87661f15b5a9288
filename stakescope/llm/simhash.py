"""Near-duplicate documents by SimHash fingerprints of 64 bits.

A bit of a document's fingerprint is what most of its shingles have there, so
alike documents have alike fingerprints.  Two fingerprints that differ in at most
``bits`` bits share at least ``8 - bits`` of their eight bytes, each at its own
position.  An inverted index over positions and bytes finds such pairs: its
lists are kept for ``8 - bits`` bytes at once, since a list for one byte would hold
every 256th fingerprint.  Of the pairs that meet in a list, those that share
enough bytes are tallied once and verified bit by bit.

A list with very many fingerprints isn't paired up.  Any two fingerprints that
differ in at most ``bits`` bits have a *midpoint*, at most half as many bits away from
both; and all fingerprints around one midpoint are linked.  So each fingerprint of
a crowded list names every point around it, and a link to one other fingerprint at
each point is enough.  That takes some thousand rows for each such fingerprint,
however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stakescope.llm.components import connected_components
from stakescope.llm.words import column
from stakescope.staging import stage, temporary_tables

SEED = 42
# Longer lists are resolved by midpoints, which cost about as much as so many comparisons.
CROWDED = 1000
# Shingles hashed at a time, which bounds the working memory.
SLICE = 1 << 18
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def fingerprint(text: str | None, words: int) -> int:
    """The fingerprint of a text as an unsigned number; 0 without words."""
    found = (text or "").encode().translate(LOWER).split()
    if not found:
        return 0
    size = min(words, len(found))
    joined = b" ".join(found)
    stops = np.cumsum([len(w) + 1 for w in found]) - 1
    begins, ends = [0, *(stops[: len(found) - size] + 1).tolist()], stops[size - 1 :].tolist()
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, len(ends), SLICE):
        hashes = [digest(joined[a:b], SEED) for a, b in zip(begins[at : at + SLICE], ends[at : at + SLICE])]
        ones += np.unpackbits(np.array(hashes, np.uint64).view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(ends)).view(np.uint64)[0])


def fingerprints(docs: DataFrame, words: int = 4) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (64 bits in a signed number) of every document."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), words) for t in column(batch, "text")], np.uint64)
            yield pa.RecordBatch.from_arrays([column(batch, "doc_id"), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(work, "doc_id long, fingerprint long")


def _first_shared(a: Column, b: Column, least: int) -> Column:
    """A mask of the first ``least`` bytes that ``a`` and ``b`` share; -1 if they share fewer."""
    tally, mask = F.lit(0), F.lit(0).cast("long")
    for k in range(8):
        byte = (0xFF << 8 * k) - (1 << 64 if k == 7 else 0)
        same = a.bitwiseXOR(b).bitwiseAND(F.lit(byte).cast("long")) == 0
        mask = mask.bitwiseOR(F.when(same & (tally < least), F.lit(byte).cast("long")).otherwise(F.lit(0).cast("long")))
        tally = tally + same.cast("int")
    return F.when(tally >= least, mask).otherwise(-1)


def _around(prints: DataFrame, radius: int) -> DataFrame:
    """Every ``point`` at most ``radius`` bits away from each ``fingerprint``."""
    found = prints.select("rep", F.col("fingerprint").alias("point"), F.lit(0).alias("bit"))
    for _ in range(radius):
        # Bits are turned in rising order; the 64th stands for none.
        found = found.select("rep", "point", F.explode(F.sequence("bit", F.lit(64))).alias("bit"))
        turned = F.when(F.col("bit") < 64, F.expr("shiftleft(1L, bit)")).otherwise(F.lit(0).cast("long"))
        found = found.select("rep", F.col("point").bitwiseXOR(turned).alias("point"), F.least(F.col("bit") + 1, F.lit(64)).alias("bit"))
    return found.select("rep", "point")


def links(prints: DataFrame, bits: int, crowded: int = CROWDED) -> DataFrame:
    """Pairs ``a, b`` that join all fingerprints differing in at most ``bits`` bits.

    ``prints`` has distinct values of ``fingerprint``, each with the document
    ``rep`` that stands for it.
    """
    least = 8 - bits
    masks = [sum(0xFF << 8 * k for k in chosen) for chosen in combinations(range(8), least)]
    keys = F.array(*(F.col("fingerprint").bitwiseAND(F.lit(m - (1 << 64) * (m >> 63)).cast("long")) for m in masks))
    entries = prints.select("rep", "fingerprint", F.explode(F.array_distinct(keys)).alias("key"))
    lists = stage(entries.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"), "lists")

    short = stage(entries.join(lists.where(F.col("n") <= crowded).select("key"), "key"), "entries")
    a, b = short.toDF("key", "a", "print_a"), short.toDF("key", "b", "print_b")
    mask = _first_shared(F.col("print_a"), F.col("print_b"), least)
    # A pair meets in several lists and counts in that of its first shared bytes.
    once = (F.col("a") < F.col("b")) & (mask != -1) & (F.col("key") == F.col("print_a").bitwiseAND(mask))
    close = F.bit_count(F.col("print_a").bitwiseXOR(F.col("print_b"))) <= bits
    pairs = a.join(b, "key").where(once & close).select("a", "b")

    long = entries.join(lists.where(F.col("n") > crowded).select("key"), "key", "left_semi")
    points = _around(long.select("rep", "fingerprint").distinct(), bits // 2)
    centres = points.groupBy("point").agg(F.min("rep").alias("centre"), F.count("*").alias("n")).where("n > 1")
    stars = points.join(centres, "point").where("rep > centre").select(F.col("centre").alias("a"), F.col("rep").alias("b"))
    return pairs.union(stars).distinct()


def near_duplicates(docs: DataFrame, words: int = 4, bits: int = 4) -> DataFrame:
    """Group documents linked by fingerprints that differ in at most ``bits`` bits (2, 4 or 6).

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  A-Z count
    as a-z, and shingles of ``words`` words count as often as they occur; a shorter
    text is one shingle.  Returns ``doc_id, fingerprint, component_id``: the
    smallest ``doc_id`` that links reach.  Null and empty texts have fingerprint
    0 and are linked like any others.  Repeated rows each have a row; a null
    ``doc_id`` names no group, but its row is told the one it belongs to.
    """
    if bits not in (2, 4, 6):
        raise ValueError(f"bits must be 2, 4 or 6, got {bits}")
    with temporary_tables(docs.sparkSession) as keep:
        known = stage(fingerprints(docs, words), "fingerprints")
        prints = known.groupBy("fingerprint").agg(F.min("doc_id").alias("rep")).where("rep is not null")
        prints = stage(prints, "distinct-fingerprints")
        groups = connected_components(links(prints, bits)).toDF("rep", "parent")
        named = prints.join(groups, "rep", "left").select("fingerprint", F.coalesce("parent", "rep").alias("component_id"))
        return keep(known.join(named, "fingerprint", "left").select("doc_id", "fingerprint", "component_id"))
