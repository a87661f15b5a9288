"""Near-duplicate documents by one-permutation MinHash.

A document is the set of its word shingles.  One hash deals the shingles into
bins and keeps the smallest of each bin; empty bins borrow from filled ones in
an order that is fixed for each bin, so that two sets borrow alike.  Bands of
bins are bucket keys.

Within a bucket every document is compared only with the bucket's smallest
document, its centre, which keeps the comparisons in proportion to the documents.
Such stars can miss a link between two documents that are both unlike the centre.
So once the links found have made groups, the documents around a centre that are
still of several groups are described by what they add to a reference set, the
shingles that most of a few of them hold, and by what they lack of it:

* Documents near enough to the reference are all linked to the nearest one, so
  one more star joins them.
* A link to any other document needs a common addition or, if there is none, that
  one of the two lacks little else than the other.  Only documents that share such
  a shingle meet, so copies that were each edited in their own way don't.

The choice of the reference changes only how many documents meet.  Every link is
confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stakescope.llm.components import connected_components
from stakescope.llm.words import column, hash_words, mixed, window_hashes
from stakescope.staging import stage, temporary_tables

BINS, ROWS = 128, 4
# Where an empty bin looks for a value: the other bins in an order of its own.
BORROW = np.argsort(mixed(np.arange(BINS * BINS, dtype=np.uint64)).reshape(BINS, BINS), axis=1)
SKETCH_DDL = "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"
# Bands that a pair must share; even pairs at a similarity of 0.8 have fewer once in a million.
LEAST_BANDS = 2
# Documents that choose a reference set.
VOTERS = 33
OFFSETS_DDL = "centre long, rep long, group long, budget long, far long, n_lacked long, added array<long>, lacked array<long>"


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of every text.

    A text with fewer words than a shingle has one shingle, all its words; a
    text without words has none.
    """
    starts, hashes = hash_words(texts, lower=True)
    shingles = window_hashes(hashes, words)
    for a, b in zip(starts.tolist(), starts[1:].tolist()):
        yield np.unique(shingles[a : b - words + 1]) if b - a >= words else window_hashes(hashes[a:b], b - a) if a < b else hashes[:0]


def sketch(shingles: np.ndarray) -> np.ndarray:
    """Band keys of a sorted set of shingle hashes."""
    if not len(shingles):
        return shingles
    bins = (shingles >> np.uint64(57)).astype(np.int64)
    # The set is sorted, so each bin's first value is its smallest.
    first = np.flatnonzero(np.diff(bins, prepend=-1))
    values, filled = np.zeros(BINS, np.uint64), np.zeros(BINS, bool)
    values[bins[first]], filled[bins[first]] = shingles[first], True
    empty = np.flatnonzero(~filled)
    values[empty] = values[BORROW[empty, filled[BORROW[empty]].argmax(axis=1)]]
    return window_hashes(values, ROWS)[::ROWS] + np.arange(BINS // ROWS, dtype=np.uint64)


def sketches(docs: DataFrame, words: int) -> DataFrame:
    """Size, fingerprint and band keys of every document's set."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(column(batch, "text"), words))
            sums = [[int(f(s).sum(dtype=np.uint64).view(np.int64)) for s in sets] for f in (lambda s: s, lambda s: mixed(s ^ np.uint64(BINS)))]
            bands = pa.array([sketch(s).view(np.int64) for s in sets], pa.list_(pa.int64()))
            columns = [column(batch, "doc_id"), pa.array(map(len, sets), pa.int64()), *(pa.array(x, pa.int64()) for x in sums), bands]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_a", "set_b", "bands"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(work, SKETCH_DDL)


def confirmed(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose full sets are similar enough."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alike = []
            for x, y in zip(*(shingle_sets(column(batch, c), words) for c in ("text_a", "text_b"))):
                shared = len(np.intersect1d(x, y, assume_unique=True))
                alike.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(alike, pa.bool_()))

    both = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
    return both.select("a", "b", "text_a", "text_b").mapInArrow(check, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least ``percent`` / 100.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  A-Z count
    as a-z.  Returns ``doc_id, n_shingles, component_id, kept``: the smallest
    ``doc_id`` that links reach, and whether it is the document's own.  Null and
    empty texts have an empty set, link to nothing and are kept.  Repeated rows
    each have a row.
    """
    with temporary_tables(docs.sparkSession) as keep:
        return keep(_grouped(docs, words, percent))


def _grouped(docs: DataFrame, words: int, percent: int) -> DataFrame:
    known = stage(sketches(docs, words), "sketches")
    some = known.where("n_shingles > 0")
    # Equal sets share one representative, however many copies there are.
    sets = stage(some.groupBy("set_a", "set_b", "n_shingles").agg(F.min("doc_id").alias("rep")), "sets")
    bands = some.join(sets.select(F.col("rep").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    members = bands.select(F.col("doc_id").alias("rep"), F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(F.min("rep").alias("centre"), F.count("*").alias("n")).where("n > 1")
    buckets = stage(members.join(shared.select("band", "centre"), "band"), "buckets")

    # Of the centres that a document meets, the one met most often is its likeliest original.
    met = buckets.where("rep > centre").groupBy("rep", "centre").agg(F.count("*").alias("n")).where(F.col("n") >= LEAST_BANDS)
    stars = met.groupBy(F.col("rep").alias("a")).agg(F.max(F.struct("n", -F.col("centre"))).alias("best"))
    stars = stars.select("a", (-F.col("best.col2")).alias("b"))
    suspects = buckets.select(F.col("rep").alias("doc_id")).distinct()
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(suspects, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    texts = stage(texts, "texts")
    links = stage(confirmed(stars, texts, words, percent), "stars")
    missed = _missed(buckets, connected_components(links), texts, words, percent)
    links = links.union(confirmed(missed, texts, words, percent))

    groups = connected_components(links).select(F.col("node").alias("rep"), F.col("parent").alias("group"))
    named = sets.join(groups, "rep", "left").select("set_a", "set_b", "n_shingles", F.coalesce("group", "rep").alias("group"))
    found = known.drop("bands").join(named, ["set_a", "set_b", "n_shingles"], "left")
    group = F.coalesce("group", "doc_id")
    return found.select("doc_id", "n_shingles", group.alias("component_id"), (F.col("doc_id") == group).alias("kept"))


def references(voters: DataFrame, words: int) -> DataFrame:
    """For each ``centre``, the shingles that most of its ``texts`` hold (``common``) and those of at least two others (``known``)."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            common, known = [], []
            for row in column(batch, "texts"):
                held, times = np.unique(np.concatenate(list(shingle_sets(row.values, words))), return_counts=True)
                common.append(held[2 * times > len(row)].view(np.int64))
                known.append(held[(times > 1) & (2 * times <= len(row))].view(np.int64))
            lists = [pa.array(x, pa.list_(pa.int64())) for x in (common, known)]
            yield pa.RecordBatch.from_arrays([column(batch, "centre"), *lists], ["centre", "common", "known"])

    return voters.mapInArrow(work, "centre long, common array<long>, known array<long>")


def offsets(rows: DataFrame, words: int, percent: int) -> DataFrame:
    """What each row's ``text`` adds to the ``common`` shingles and lacks of them.

    Two texts without a common addition are linked exactly if the number of
    shingles that both lack is at least ``(far + far - budget) / (100 + percent)``.
    Of its additions, a linked text can miss only so many; ``added`` holds one more,
    ``known`` ones last, since many texts may have them.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for own, *lists in zip(shingle_sets(column(batch, "text"), words), column(batch, "common"), column(batch, "known")):
                common, known = (x.values.to_numpy(zero_copy_only=False).view(np.uint64) for x in lists)
                added, lacked = np.setdiff1d(own, common, assume_unique=True), np.setdiff1d(common, own, assume_unique=True)
                far = percent * len(added) + 100 * len(lacked)
                begun = added[np.argsort(np.isin(added, known), kind="stable")][: (100 - percent) * len(own) // 100 + 1]
                found.append(((100 - percent) * len(common), far, len(lacked), begun.view(np.int64), lacked.view(np.int64)))
            kinds = [*[pa.int64()] * 3, *[pa.list_(pa.int64())] * 2]
            told = [pa.array([f[k] for f in found], kind) for k, kind in enumerate(kinds)]
            names = ["centre", "rep", "group"]
            yield pa.RecordBatch.from_arrays(
                [*(column(batch, c) for c in names), *told], [*names, "budget", "far", "n_lacked", "added", "lacked"]
            )

    return rows.select("centre", "rep", "group", "text", "common", "known").mapInArrow(work, OFFSETS_DDL)


def _missed(buckets: DataFrame, groups: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Pairs ``a, b`` of different groups around one centre that may be linked."""
    around = buckets.select("centre", "rep").distinct().join(groups.toDF("rep", "parent"), "rep", "left")
    around = around.select("centre", "rep", F.coalesce("parent", "rep").alias("group"))
    several = around.groupBy("centre").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
    around = stage(around.join(several.select("centre"), "centre", "left_semi"), "around")

    texts = texts.toDF("rep", "text")
    voters = around.groupBy("centre", F.pmod(F.xxhash64("rep"), F.lit(VOTERS)).alias("seat")).agg(F.min("rep").alias("rep"))
    common = stage(references(voters.join(texts, "rep").groupBy("centre").agg(F.collect_list("text").alias("texts")), words), "references")
    placed = stage(offsets(around.join(common, "centre").join(texts, "rep"), words, percent), "offsets")

    nearest = placed.groupBy("centre").agg(F.min(F.struct("far", "rep", "group")).alias("nearest"))
    placed = placed.join(nearest, "centre").withColumn("sure", F.col("far") + F.col("nearest.far") <= F.col("budget"))
    stars = placed.where("sure and group <> nearest.group").select(F.col("rep").alias("a"), F.col("nearest.rep").alias("b"))
    # Two sure documents are in one group by now, so one of any other pair is not sure.
    unsure = placed.where("not sure")
    placed = placed.join(unsure.groupBy("centre").agg(F.min("far").alias("least_far")), "centre")

    def lacked(partner_far: Column) -> Column:
        """As many of the lacked shingles as must hold a common one, if the partner is at least so far."""
        both = F.ceil((F.col("far") + partner_far - F.col("budget")) / (100 + percent))
        return F.slice("lacked", F.lit(1), F.greatest(F.lit(0), F.col("n_lacked") - both + 1).cast("int"))

    def meet(left: Column, right: Column, most_shared: str) -> DataFrame:
        """Pairs with a common shingle, if it can be the first of enough: both hold so many from its place on."""
        n_added = f"cast((far - 100 * n_lacked) / {percent} AS int) AS n_added"
        a = unsure.selectExpr("*", n_added).select("centre", F.posexplode(left).alias("at_a", "shingle"), *(F.col(c).alias(f"{c}_a") for c in ("rep", "group", "far", "n_added", "n_lacked")))
        b = placed.selectExpr("*", n_added).select("centre", F.posexplode(right).alias("at", "shingle"), "rep", "group", "far", "n_added", "n_lacked", "budget", "sure")
        enough = f"far_a + far - budget <= {100 + percent} * ({most_shared})"
        met = a.join(b, ["centre", "shingle"]).where("group_a <> group and (sure or rep_a > rep)").where(enough)
        return met.select(F.col("rep_a").alias("a"), F.col("rep").alias("b"))

    added = meet(F.col("added"), F.col("added"), "least(n_added_a - at_a, n_added - at) + least(n_lacked_a, n_lacked)")
    # These have no common addition.
    fewer = meet(lacked(F.col("nearest.far")), lacked(F.col("least_far")), "least(n_lacked_a - at_a, n_lacked - at)")
    return stars.union(added).union(fewer).distinct()
