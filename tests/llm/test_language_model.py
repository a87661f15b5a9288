"""How much memory a shard of the language model takes."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa

from stakescope.llm import language_model


def test_a_shard_takes_few_bytes_for_each_token():
    source = np.random.default_rng(3)
    texts = [" ".join(map(str, source.integers(0, 20_000, 1_000))) for _ in range(1_000)]
    table = pa.table({"doc_id": pa.array(range(1_000), pa.int64()), "text": texts})
    tracemalloc.start()
    shard = language_model.Shard(table, 10)
    counts = shard.count(shard.state_of, len(shard.states))
    pairs = np.full(len(shard.tokens), 2)
    tracemalloc.reset_peak()
    shard.word_arcs(counts)
    shard.pair_arcs(pairs)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 90 * len(shard.tokens)
