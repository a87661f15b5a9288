"""Packing tokenized documents into as few fixed-length sequences as possible.

Lengths repeat, so the plan needs only the histogram of piece lengths, which
has at most ``size`` rows whatever the corpus holds.  A *configuration* is a
set of lengths that fits one sequence.  The linear program "cover all lengths
with the fewest configurations" is solved by multiplicative weights: lengths
that are still poorly covered gain weight, and knapsack dynamic programming
finds the configurations that are worth most at the present weights.  Whole
uses of each configuration are kept; best fit decreasing places what is left.

The plan is a short list of runs.  A run says: pieces number ``rank`` to
``rank + count - 1`` of one length lie at one offset in consecutive sequences.
Every piece then finds its place from its length and number alone.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stakescope.llm.tokens import encode, ids_crc32
from stakescope.llm.words import column
from stakescope.staging import stage

POWER = 1.25
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, part long, number long"
PLACED = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"


def best_fillings(lengths: np.ndarray, worth: np.ndarray, size: int) -> np.ndarray:
    """For each room up to ``size``, the length to put in first for the most valuable filling; -1 to leave one place free."""
    value, chosen = np.zeros(size + 1), np.full(size + 1, -1)
    for room in range(1, size + 1):
        fits = np.searchsorted(lengths, room, side="right")
        value[room] = value[room - 1]
        if fits:
            offers = worth[:fits] + value[room - lengths[:fits]]
            top = int(offers.argmax())
            if offers[top] > value[room]:
                value[room], chosen[room] = offers[top], top
    return chosen


def configuration_with(k: int, lengths: np.ndarray, chosen: np.ndarray, size: int) -> dict[int, int]:
    """How often each length occurs in the most valuable configuration that holds length number ``k``."""
    uses, room = {k: 1}, size - int(lengths[k])
    while room > 0:
        top = int(chosen[room])
        if top < 0:
            room -= 1
        else:
            uses[top] = uses.get(top, 0) + 1
            room -= int(lengths[top])
    return uses


def solve_configurations(lengths: np.ndarray, counts: np.ndarray, size: int, step: float) -> list[tuple[dict[int, int], float]]:
    """Configurations and how often to use each, by multiplicative weights.

    A round prices all rooms at the present weights.  Then each length that needs it, from
    the longest on, gets a ``step`` of its pieces placed by the best configuration that
    holds it, unless the round has used up what that is filled with.  Lengths lose
    weight as they are covered.  Rounds end once every length is covered.
    """
    # Long pieces are the hardest to place, so they start with more than their share.
    base, covered, found = (lengths / size) ** POWER, np.zeros(len(lengths)), {}
    while covered.min() < 1:
        chosen = best_fillings(lengths, base * np.exp(-covered), size)
        low = covered.min()
        level = low + step
        limit = np.maximum(covered, level) + step
        for k in range(len(lengths) - 1, -1, -1):
            if covered[k] >= level:
                continue
            uses = configuration_with(k, lengths, chosen, size)
            amount = min([step * counts[k] / uses[k], *((limit[j] - covered[j]) * counts[j] / n for j, n in uses.items())])
            # The least covered length always moves on, so that rounds come to an end.
            if amount * uses[k] < 0.1 * step * counts[k] and covered[k] > low:
                continue
            amount = max(amount, 0.1 * step * counts[k] / uses[k])
            for j, n in uses.items():
                covered[j] += amount * n / counts[j]
            key = tuple(sorted(uses.items()))
            found[key] = found.get(key, 0.0) + amount
    return [(dict(uses), amount) for uses, amount in sorted(found.items(), key=lambda kv: -kv[1])]


def plan_runs(histogram: dict[int, int], size: int, step: float = 0.25) -> np.ndarray:
    """Runs ``(length, rank, count, sequence, offset)`` that place every piece once."""
    lengths = np.array(sorted(histogram), np.int64)
    left = np.array([histogram[n] for n in lengths.tolist()], np.int64)
    placed, runs, sequences = np.zeros(len(lengths), np.int64), [], 0

    def place(k: int, count: int, sequence: int, offset: int) -> None:
        runs.append((lengths[k], placed[k], count, sequence, offset))
        placed[k] += count
        left[k] -= count

    for uses, amount in solve_configurations(lengths, left.copy(), size, step) if len(lengths) else []:
        # Amounts are rounded up, as long as the pieces last.
        times = min(math.ceil(amount), *(int(left[k]) // n for k, n in uses.items()))
        if times > 0 and sum(int(lengths[k]) * n for k, n in uses.items()) >= size:
            offset = 0
            for k in sorted(uses, reverse=True):
                for _ in range(uses[k]):
                    place(k, times, sequences, offset)
                    offset += int(lengths[k])
            sequences += times
    # Best fit decreasing on whole groups of sequences with equal room: [room, first sequence, count].
    open_groups: list[tuple[int, int, int]] = []
    for k in range(len(lengths) - 1, -1, -1):
        length = int(lengths[k])
        while left[k]:
            at = bisect_left(open_groups, (length, -1, -1))
            if at < len(open_groups):
                room, first, count = open_groups.pop(at)
                used = min(count, int(left[k]))
                if used < count:
                    insort(open_groups, (room, first + used, count - used))
            else:
                fitting = size // length
                used = max(1, int(left[k]) // fitting)
                room, first = size, sequences
                sequences += used
            place(k, used, first, size - room)
            insort(open_groups, (room - length, first, used))
    return np.array(runs, np.int64).reshape(-1, 5)


def cut_pieces(batches: Iterator[pa.RecordBatch], path: str, end_id: int, size: int, part: int) -> Iterator[pa.RecordBatch]:
    """Pieces of every document; a piece's number counts equal lengths within the partition."""
    numbers = np.zeros(size + 1, np.int64)
    for batch in batches:
        rows = []
        for doc, ids in zip(column(batch, "doc_id").to_pylist(), encode(column(batch, "text"), path, end_id)):
            cuts = [*range(len(ids) % size or size, len(ids) + 1, size)]
            for piece, (start, stop) in enumerate(zip([0, *cuts], cuts)):
                rows.append((doc, piece, start, stop - start, ids_crc32(ids[start:stop]), part, int(numbers[stop - start])))
                numbers[stop - start] += 1
        names = [c.split()[0] for c in PIECES.split(", ")]
        kinds = [pa.int64(), pa.int32(), *[pa.int64()] * 5]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [[]] * 7, kinds)], names)


def pack_documents(docs: DataFrame, tokenizer: str, size: int = 2048, end_id: int = 0) -> DataFrame:
    """Place every piece of every document in a sequence of at most ``size`` tokens.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  ``end_id``
    follows each document, so an empty or null text is one piece of one token,
    and repeated rows are packed separately.  Only documents longer than
    ``size`` are cut; their first piece takes the remainder.  Returns one row
    for each piece: ``doc_id, piece, start, length, ids_crc32, sequence_id,
    offset``.  No documents give no rows.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        return cut_pieces(batches, tokenizer, end_id, size, TaskContext.get().partitionId())

    # Numbers within a partition hold only for one run of its task, so they are written down.
    pieces = stage(docs.select("doc_id", "text").mapInArrow(cut, PIECES), "pieces")
    per_part = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    per_part = per_part.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    # At most ``size`` rows.
    histogram = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    runs = plan_runs(histogram, size)
    runs = runs[np.lexsort((runs[:, 1], runs[:, 0]))]
    shared = docs.sparkSession.sparkContext.broadcast(runs)

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length, rank, _, sequence, offset = shared.value.T
        # Length and rank in one sorted key; ranks stay far below 2^50.
        keys = (length << 50) + rank
        for batch in batches:
            sizes, ranks = column(batch, "length").to_numpy(), column(batch, "rank").to_numpy()
            run = np.searchsorted(keys, (sizes << 50) + ranks, side="right") - 1
            where = [pa.array(sequence[run] + ranks - rank[run]), pa.array(offset[run])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], *where], [c.split()[0] for c in PLACED.split(", ")])

    ranked = pieces.join(per_part, ["length", "part"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("number")).alias("rank")
    )
    return ranked.mapInArrow(locate, PLACED)
