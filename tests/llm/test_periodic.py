"""Runs against a search at every distance."""

from __future__ import annotations

import random

import numpy as np

from stakescope.llm import periodic
from stakescope.llm.words import mixed


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    """``(start, stop, period)`` of all maximal runs of 24 words and 3 periods."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        for at in range(len(words) - period + 1):
            if at == len(words) - period or words[at] != words[at + period]:
                if at + period - start >= max(24, 3 * period) and at > start:
                    found.setdefault((start, at + period), period)
                start = at + 1
    return sorted(((a, b, p) for (a, b), p in found.items()), key=lambda r: (r[0], r[2]))


def repetitive(source: random.Random) -> list[int]:
    words: list[int] = []
    for _ in range(source.randrange(1, 7)):
        part = [source.randrange(source.choice([1, 2, 3, 60])) for _ in range(source.randrange(1, 60))]
        words += (part * source.randrange(1, 9))[: source.randrange(1, 250)]
    return words


def test_runs_match_a_search_at_every_distance():
    source = random.Random(1)
    fibonacci, thue = [[0], [0, 1]], [0]
    while len(thue) < 200:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
        thue += [1 - x for x in thue]
    cases = [repetitive(source) for _ in range(150)] + [[7] * 400, [7] * 100 + [8] + [7] * 150, fibonacci[-1], fibonacci[9] * 4, thue * 3]
    for words in cases:
        found = periodic.find_runs(mixed(np.array(words, np.uint64) + np.uint64(5)), len(words), 24, 3)
        assert [tuple(r) for r in found.tolist()] == plain_runs(words)


def test_collapsed_texts(spark):
    source = random.Random(2)
    texts = [None, "", " \n", "a", "no no " * 40, *(" ".join(f"w{w} " for w in repetitive(source)) for _ in range(40))]
    # "runs" is also the name of a column of the result.
    rows = spark.createDataFrame([(i, t, "r") for i, t in enumerate(texts)], "doc_id long, text string, runs string").repartition(3)
    found = {r["doc_id"]: r for r in periodic.collapse_runs(rows).collect()}
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        runs = plain_runs(words)
        gone = {k for a, b, p in runs for k in range(a + p, b)}
        assert [(r["start"], r["start"] + r["length"], r["period"]) for r in found[i]["runs"]] == runs
        assert found[i]["collapsed"].encode() == b" ".join(w for k, w in enumerate(words) if k not in gone)
    assert found[4]["collapsed"] == "no"
    assert periodic.collapse_runs(rows.where("false")).isEmpty()


def test_rows_without_an_id_and_repeated_rows(spark):
    rows = spark.createDataFrame([(None, "z " * 30), (1, "z " * 30), (1, "z " * 30)], "doc_id long, text string")
    assert sorted((r["doc_id"] or 0, r["collapsed"]) for r in periodic.collapse_runs(rows).collect()) == [(0, "z"), (1, "z"), (1, "z")]
