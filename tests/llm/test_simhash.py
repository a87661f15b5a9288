"""Fingerprints and their groups against a comparison of all pairs."""

from __future__ import annotations

import random

import pytest
import xxhash
from pyspark.sql import functions as F

from stakescope.llm import simhash

# "key" and "rep" are names that the operator uses itself.
DOCS = "doc_id long, text string, key string, rep int"


def edited_copies() -> list[str | None]:
    """Made-up texts: a few originals, copies with some words replaced, and odd ones."""
    source = random.Random(3)
    originals = [[f"w{source.randrange(900)}" for _ in range(n)] for n in (300, 150, 60, 4)]
    texts: list[str | None] = [None, "", " \t\n", "One", "one", "a b", "x " * 50, "  odd\x1c text  "]
    for _ in range(150):
        words = list(source.choice(originals))
        for _ in range(source.randrange(6)):
            words[source.randrange(len(words))] = f"W{source.randrange(10**6)}"
        texts.append(" ".join(words))
    return texts


def plain_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def grouped(prints: list[int], bits: int) -> list[int]:
    group = list(range(len(prints)))
    for a in range(len(prints)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= bits and group[a] != group[b]:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    return group


@pytest.mark.parametrize("bits", [2, 4, 6])
def test_groups_match_all_pairs(spark, bits):
    texts = edited_copies()
    docs = spark.createDataFrame([(i, t, "k", 1) for i, t in enumerate(texts)], DOCS).repartition(3)
    prints = [plain_fingerprint(t) for t in texts]
    found = {r["doc_id"]: r for r in simhash.near_duplicates(docs, bits=bits).collect()}
    assert [found[i]["fingerprint"] % 2**64 for i in range(len(texts))] == prints
    assert [found[i]["component_id"] for i in range(len(texts))] == grouped(prints, bits)


@pytest.mark.parametrize("crowded", [1, 3, 1000])
def test_crowded_lists_lose_no_link(spark, crowded):
    source = random.Random(4)
    prints = {0, 255}
    while len(prints) < 120:
        prints.add(source.choice(sorted(prints)) ^ sum(1 << source.randrange(64) for _ in range(source.randrange(3, 8))) % 2**64)
    prints = sorted(prints)
    rows = spark.createDataFrame([(i, p - (p >> 63 << 64)) for i, p in enumerate(prints)], "rep long, fingerprint long")
    pairs = simhash.links(rows, 4, crowded).collect()
    assert all((prints[r["a"]] ^ prints[r["b"]]).bit_count() <= 4 for r in pairs)
    group = list(range(len(prints)))
    for a, b in pairs:
        old, new = max(group[a], group[b]), min(group[a], group[b])
        group = [new if g == old else g for g in group]
    assert group == grouped(prints, 4) and 1 < len(set(group)) < len(group)


def test_rows_without_an_id_and_repeated_rows(spark):
    rows = [(None, "a b c d e"), (3, "a b c d e"), (3, "a b c d e"), (None, "on its own")]
    found = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(found.select("doc_id", "component_id").collect(), key=str) == [(3, 3), (3, 3), (None, 3), (None, None)]
    assert simhash.near_duplicates(spark.createDataFrame([], DOCS)).isEmpty()
    assert found.where(F.col("fingerprint").isNull()).isEmpty()
