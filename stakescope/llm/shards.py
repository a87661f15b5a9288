"""Questions of many shards about keys that they share.

Some operators must know how often a word sequence occurs in the whole corpus.
Sending every occurrence with its coordinates would move far more than the
corpus itself.  Instead documents are dealt into *shards* of bounded size.  Each
shard sends its distinct keys with their weights, packed by key range; the
ranges add up the weights of all shards; and the answers come back to the shard
in the order in which it asked.  A key is sent once per shard, however common
it is, and no task holds more than one shard or one key range.

Every shard writes to every range.  Beyond some thousand shards they therefore grow with
the corpus, by its square root, so that the number of messages grows in proportion.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakescope.llm.words import column
from stakescope.staging import stage

SHARD_BYTES = 8 << 20
# Bytes of text for each message at least, on average.
MESSAGE_BYTES = 1 << 10
REQUEST = pa.schema([("shard", pa.int32()), ("range", pa.int32()), ("keys", pa.binary()), ("weights", pa.binary())])
REQUEST_DDL = "shard int, range int, keys binary, weights binary"
ANSWER = pa.schema([("shard", pa.int32()), ("range", pa.int32()), ("answers", pa.binary()), ("facts", pa.list_(pa.int64()))])
ANSWER_DDL = "shard int, range int, answers binary, facts array<long>"


def deal(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> tuple[DataFrame, int]:
    """``doc_id, text, shard`` and the number of shards, which follows the size of all texts."""
    count = shard_count(docs.agg(F.sum(F.octet_length("text")).alias("n")).first()["n"] or 0, shard_bytes)
    return docs.select("doc_id", "text", F.pmod(F.xxhash64("doc_id", "text"), F.lit(count)).cast("int").alias("shard")), count


def shard_count(total: int, shard_bytes: int = SHARD_BYTES) -> int:
    """Shards, and as many key ranges, for ``total`` bytes of text."""
    return min(total // shard_bytes, math.isqrt(total // MESSAGE_BYTES)) + 1


def packed(values: np.ndarray) -> bytes:
    """The values' first bytes, then their second ones, and so on: bytes that are alike lie together and compress well."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def unpacked(blob: bytes, kind: type) -> np.ndarray:
    """What :func:`packed` was given, at least one value of type ``kind``."""
    return np.ascontiguousarray(np.frombuffer(blob, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def request(shard: int, keys: np.ndarray, weights: np.ndarray, ranges: int) -> pa.Table:
    """Rows that ask about distinct rising ``keys``, one row for each key range; the keys are sent as their distances."""
    edges = [-(-(r << 64) // ranges) for r in range(1, ranges)]
    cuts = [0, *np.searchsorted(keys, np.array(edges, np.uint64)).tolist(), len(keys)]
    rows = [(r, a, b) for r, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
    sent = [packed(np.diff(keys[a:b], prepend=np.uint64(0))) for _, a, b in rows]
    columns = [[shard] * len(rows), [r for r, _, _ in rows], sent, [packed(weights[a:b].astype(np.uint32)) for _, a, b in rows]]
    return pa.table([pa.array(c, f.type) for c, f in zip(columns, REQUEST)], schema=REQUEST)


def answered(requests: DataFrame, answer: Callable[[np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, list[int]]], label: str) -> DataFrame:
    """Answer every request and write the answers down.

    ``answer`` gets the sums of all weights by distinct key, for each asked key
    the number of its distinct key, and the distinct keys.  It returns one value
    for each asked key and a few facts about the range, which stand on one row.
    """

    def settle(table: pa.Table) -> pa.Table:
        blobs = column(table, "keys").to_pylist()
        keys = np.concatenate([unpacked(b, np.uint64).cumsum(dtype=np.uint64) for b in blobs])
        weights = np.concatenate([unpacked(b, np.uint32) for b in column(table, "weights").to_pylist()])
        distinct, which = np.unique(keys, return_inverse=True)
        values, facts = answer(np.bincount(which, weights).astype(np.int64), which, distinct)
        ends = np.cumsum([len(b) // 8 for b in blobs])
        parts = [packed(v) for v in np.split(values, ends[:-1])]
        told = [facts, *[None] * (len(blobs) - 1)]
        return pa.table([column(table, "shard"), column(table, "range"), pa.array(parts, pa.binary()), pa.array(told, pa.list_(pa.int64()))], schema=ANSWER)

    return stage(requests.groupBy("range").applyInArrow(settle, ANSWER_DDL), label)


def read_answers(table: pa.Table, kind: type) -> np.ndarray:
    """A shard's answers, in the order of the keys that it sent."""
    order = np.argsort(column(table, "range").to_numpy())
    blobs = column(table, "answers").to_pylist()
    return np.concatenate([np.zeros(0, kind), *(unpacked(blobs[k], kind) for k in order)])


def with_answers(docs: DataFrame, answers: DataFrame, work: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """Run ``work`` on every shard's documents and the answers to its requests."""
    return docs.groupBy("shard").cogroup(answers.select("shard", "range", "answers").groupBy("shard")).applyInArrow(work, schema)
