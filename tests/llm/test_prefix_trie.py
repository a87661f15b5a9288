"""The trie of conversations against one built in a dictionary."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from stakescope.llm import prefix_trie

# "path" and "shard" are names that the operator uses itself.
CONVERSATIONS = "conv_id long, turns array<struct<role string, text string, mood string>>, path string, shard string"


def made_up() -> dict[int, list[tuple[str | None, str | None]]]:
    """Made-up conversations over few turns, so that many begin alike; a third are copies of one."""
    source = random.Random(6)
    turns = [("user", "hi"), ("assistant", "hi"), ("user", None), (None, "hé"), ("user", ""), ("userh", "i"), ("user", "x" * 300)]
    found = {i: [source.choice(turns) for _ in range(source.randrange(5))] for i in range(-5, 120)}
    return found | {i: [turns[0], turns[1], turns[3]] * 3 for i in range(200, 260)} | {300: [], 301: [turns[0]] * 60}


def plain_trie(conversations: dict) -> list[tuple]:
    clean = {i: tuple((r or "", t or "") for r, t in turns) for i, turns in conversations.items()}
    members = defaultdict(list)
    for i, turns in sorted(clean.items()):
        for k in range(len(turns) + 1):
            members[turns[:k]].append(i)
    children = defaultdict(int)
    leaves, saved = defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node in members:
        for k in range(len(node) + 1):
            leaves[node[:k]] += not children[node]
            saved[node[:k]] += (len(members[node]) - 1) * len(node[-1][1]) if node else 0
    return sorted(
        (min(m), len(n), min(members[n[:-1]]) if n else None, len(m), children[n], leaves[n], saved[n],
         hashlib.sha256(",".join(str(i) for i in m if clean[i] == n).encode()).hexdigest())
        for n, m in members.items()
    )


@pytest.mark.parametrize("shard_bytes", [1 << 20, 300])
def test_nodes_match_a_plain_trie(spark, shard_bytes):
    found = made_up()
    rows = [(i, [(r, t, "m") for r, t in turns], "p", "s") for i, turns in found.items()]
    rows[5] = (rows[5][0], None, None, None)
    found[rows[5][0]] = []
    rows.append((None, [("user", "hi", "m")], "p", "s"))
    nodes = prefix_trie.prefix_trie(spark.createDataFrame(rows, CONVERSATIONS).repartition(4), shard_bytes)
    assert sorted(map(tuple, nodes.collect())) == plain_trie(found)


def test_no_conversations_and_one(spark):
    empty = spark.createDataFrame([], CONVERSATIONS)
    assert prefix_trie.prefix_trie(empty).isEmpty()
    one = spark.createDataFrame([(4, [], None, None)], CONVERSATIONS)
    assert [tuple(r)[:7] for r in prefix_trie.prefix_trie(one).collect()] == [(4, 0, None, 1, 0, 1, 0)]
