"""Token files: documents as ids, compressed by a Re-Pair grammar.

A token file is a Parquet folder whose rows are blocks of consecutive
documents in rising ``doc_id`` order:

* ``part, block``: the block's place; blocks follow each other in this order.
* ``doc_ids, doc_lengths``: the documents and their numbers of ids.
* ``base``: the first nonterminal; smaller symbols are token ids.
* ``rules``: pairs of symbols; pair ``k`` is what nonterminal ``base + k`` stands for.
* ``expansions``: the number of ids that each nonterminal stands for.
* ``symbols``: the ids of the block after compression.

Binary columns hold little-endian unsigned 32-bit integers.  Expansion lengths
tell where a document begins among the symbols, so one document can be decoded
without the rest of its block (:func:`read_ids`).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stakescope.llm.tokens import encode, ids_crc32
from stakescope.llm.words import column

BLOCKS = pa.schema(
    [
        ("part", pa.int64()), ("block", pa.int64()), ("n_ids", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
        ("doc_lengths", pa.list_(pa.int64())), ("base", pa.int64()), ("rules", pa.binary()),
        ("expansions", pa.binary()), ("symbols", pa.binary()),
    ]
)
BLOCKS_DDL = (
    "part long, block long, n_ids long, doc_ids array<long>, doc_lengths array<long>, base long, "
    "rules binary, expansions binary, symbols binary"
)
BLOCK_IDS = 1_000_000
HASH_BITS = 22


@dataclass
class Grammar:
    base: int
    rules: np.ndarray
    expansions: np.ndarray
    symbols: np.ndarray


def compress(ids: np.ndarray, least_uses: int = 8, least_gain: float = 0.03) -> Grammar:
    """Replace frequent neighbouring pairs by nonterminals until little is gained.

    Each pass replaces every pair that is frequent and more frequent than the
    pairs it overlaps, which stands for many passes that replace one pair each.
    """
    base = int(ids.max()) + 1 if len(ids) else 0
    rules, expansions = [np.zeros((0, 2), np.int64)], [np.ones(base, np.int64)]
    symbols, following = ids.astype(np.int64), base
    while len(symbols) > 1:
        pairs = (symbols[:-1] << 32) | symbols[1:]
        slots = (pairs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - HASH_BITS)
        # Frequency first; the slot settles ties, so that equal pairs win or lose alike.
        uses = np.bincount(slots.astype(np.int64), minlength=1 << HASH_BITS)[slots] << HASH_BITS | slots.astype(np.int64)
        chosen = uses >= least_uses << HASH_BITS
        chosen[1:] &= uses[1:] > uses[:-1]
        chosen[:-1] &= uses[:-1] >= uses[1:]
        at = np.flatnonzero(chosen)
        if len(at) < least_gain * len(symbols):
            break
        found, which = np.unique(pairs[at], return_inverse=True)
        new = np.stack([found >> 32, found & 0xFFFFFFFF], axis=1)
        rules.append(new)
        known = np.concatenate(expansions)
        expansions.append(known[new[:, 0]] + known[new[:, 1]])
        symbols[at] = following + which
        symbols = np.delete(symbols, at + 1)
        following += len(found)
    return Grammar(base, np.concatenate(rules), np.concatenate(expansions)[base:], symbols)


def expand(grammar: Grammar, symbols: np.ndarray) -> np.ndarray:
    """The ids that ``symbols`` stand for."""
    while len(at := np.flatnonzero(symbols >= grammar.base)):
        wide = np.ones(len(symbols), np.int64)
        wide[at] = 2
        place = np.cumsum(wide) - wide
        pairs = grammar.rules[symbols[at] - grammar.base]
        out = np.repeat(symbols, wide)
        out[place[at]], out[place[at] + 1] = pairs[:, 0], pairs[:, 1]
        symbols = out
    return symbols


def read_ids(grammar: Grammar, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop - 1`` of a block, decoding only the symbols that hold them."""
    lengths = np.ones(len(grammar.symbols), np.int64)
    composed = grammar.symbols >= grammar.base
    lengths[composed] = grammar.expansions[grammar.symbols[composed] - grammar.base]
    ends = np.cumsum(lengths)
    first, last = np.searchsorted(ends, start, side="right"), np.searchsorted(ends, stop)
    skipped = start - (ends[first] - lengths[first]) if start < stop else 0
    return expand(grammar, grammar.symbols[first : last + 1])[skipped : skipped + stop - start]


def block_grammar(row: dict) -> Grammar:
    """The grammar of a row of a token file."""
    rules, expansions, symbols = (np.frombuffer(row[k], "<u4").astype(np.int64) for k in ("rules", "expansions", "symbols"))
    return Grammar(row["base"], rules.reshape(-1, 2), expansions, symbols)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 1) -> None:
    """Write the ids of all documents, each followed by ``end_id``, to the new folder ``path``.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  A null
    text counts as empty.  Rows with equal or null ids all stay, nulls first.
    Without documents the folder holds no block.
    """

    def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, block, names, parts, held = TaskContext.get().partitionId(), 0, [], [], 0

        def finished() -> pa.RecordBatch:
            g = compress(np.concatenate(parts))
            binary = [x.astype("<u4").tobytes() for x in (g.rules, g.expansions, g.symbols)]
            row = [part, block, held, names, [len(x) for x in parts], g.base, *binary]
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, BLOCKS)], schema=BLOCKS)

        for batch in batches:
            for doc, ids in zip(column(batch, "doc_id").to_pylist(), encode(column(batch, "text"), tokenizer, end_id)):
                names.append(doc)
                parts.append(ids)
                held += len(ids)
                if held >= BLOCK_IDS:
                    yield finished()
                    block, names, parts, held = block + 1, [], [], 0
        if parts:
            yield finished()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(to_blocks, BLOCKS_DDL).write.parquet(path, mode="errorifexists")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: ``doc_id, start, n_tokens, ids_crc32``, decoded from the files.

    ``start`` is the number of ids in all documents before it.
    """
    blocks = spark.read.parquet(path)
    totals = blocks.groupBy("part").agg(F.sum("n_ids").alias("n"))
    # One row for each written partition.
    parts = totals.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("part_start"))
    placed = blocks.select("part", "block", (F.sum("n_ids").over(Window.partitionBy("part").orderBy("block")) - F.col("n_ids")).alias("in_part"))
    starts = placed.join(parts, "part").select("part", "block", (F.col("part_start") + F.col("in_part")).alias("block_start"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1).to_pylist()[0]
                grammar = block_grammar(row)
                ids = expand(grammar, grammar.symbols)
                lengths = np.array(row["doc_lengths"], np.int64)
                ends = np.cumsum(lengths)
                sums = [ids_crc32(ids[e - n : e]) for e, n in zip(ends.tolist(), lengths.tolist())]
                columns = [row["doc_ids"], row["block_start"] + ends - lengths, lengths, sums]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return blocks.join(starts, ["part", "block"]).mapInArrow(decode, "doc_id long, start long, n_tokens long, ids_crc32 long")
