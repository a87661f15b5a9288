"""Finding and collapsing text that repeats itself at once.

A *run* is a stretch of words with a period: words that far apart are equal.  The
search goes through the words once, from left to right.  Completed blocks of
8, 16, 32, ... words each have a catcher.  With every word that is appended, the
text's suffixes of these lengths are compared with the blocks two and three
places back, so a block that comes again is caught at a distance of two to four
times its length; blocks of 8 words also catch all shorter distances.  When blocks in
a row come again at one distance until they span more than it, the text holds a square.
Its blocks merge into a run, which is then followed to both ends word by word.

Comparisons use hashes, and numpy makes them for all words of a batch at once:
words are separate only in what they are compared with, not in time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakescope.llm.words import HALF_FACTORS, column, hash_words, mixed

BLOCK = 8
# Words compared at a time when runs are followed to their ends.
SLICE = 1 << 22
RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
COLLAPSED_DDL = "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed string"


def _equal_ahead(words: np.ndarray, at: np.ndarray, period: np.ndarray, step: int, size: int) -> np.ndarray:
    """How many words from ``at`` on (``step`` 1 or -1) equal those a period later, looking at ``size`` at a time."""
    found, going = np.zeros(len(at), np.int64), np.arange(len(at))
    while len(going):
        more = []
        for some in np.array_split(going, len(going) * size // SLICE + 1):
            here = (at + step * found)[some, None] + step * np.arange(size)
            there = here + period[some, None]
            inside = (here >= 0) & (there < len(words))
            same = inside & (words[np.where(inside, here, 0)] == words[np.where(inside, there, 0)])
            whole = same.all(axis=1)
            found[some] += np.where(whole, size, same.argmin(axis=1))
            more.append(some[whole])
        going = np.concatenate(more)
    return found


def _caught(hashes: np.ndarray, size: int, back: range) -> tuple[np.ndarray, np.ndarray]:
    """Blocks of ``size`` words that come again, by number, and at what distance."""
    rows = len(hashes) // size
    suffixes = hashes[: rows * size].reshape(rows, size)
    blocks, distances = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for places in back:
        if places < rows:
            block, ahead = np.nonzero(suffixes[places:] == suffixes[: rows - places, :1])
            blocks.append(block[places + ahead > 0])
            distances.append((places * size + ahead)[places + ahead > 0])
    return np.concatenate(blocks), np.concatenate(distances)


def find_runs(words: np.ndarray, longest: int, least_length: int, least_periods: int) -> np.ndarray:
    """Rows ``(start, stop, period)`` of all maximal runs, by start and period.

    ``words`` holds hashes; ``longest`` bounds the length of a run.
    """
    runs = np.zeros((0, 3), np.int64)
    # The run that each word belongs to, so that multiples of its period are left out.
    owner = np.full(len(words), -1, np.int64)
    hashes, length, level = words, 1, 0
    size = BLOCK
    while (2 * size if size > BLOCK else 1) * least_periods <= longest and len(words) >= 2 * size:
        while length < size:
            hashes = hashes[:-length] * np.uint64(HALF_FACTORS[level]) + hashes[length:]
            length, level = 2 * length, level + 1
        # Suffixes near the end are shorter than a block; hashes of single numbers match nothing.
        padded = np.concatenate([hashes, mixed(np.arange(len(words) + 1, len(words) + 2 * size, dtype=np.uint64))])
        block, period = _caught(padded, size, range(2, 4) if size > BLOCK else range(4))
        if len(runs):
            known = runs[owner[block * size]]
            block, period = (x[(owner[block * size] < 0) | (known[:, 1] < (block + 1) * size + period) | (period % known[:, 2] > 0)] for x in (block, period))
        order = np.lexsort((block, period))
        block, period = block[order], period[order]
        first = np.flatnonzero((np.diff(period, prepend=-1) != 0) | (np.diff(block, prepend=-2) != 1))
        count = np.diff(np.append(first, len(block)))
        block, period = block[first], period[first]
        # A run is at least so long without its last period, and holds nearly as many blocks.
        overlap = np.maximum(least_length - period, (least_periods - 1) * period)
        enough = count >= np.maximum(1, (overlap + 1) // size - 1)
        block, period, count = block[enough], period[enough], count[enough]
        start = block * size - _equal_ahead(words, block * size - 1, period, -1, size)
        stop = (block + count) * size
        stop = stop + _equal_ahead(words, stop, period, 1, size) + period
        long = stop - start >= np.maximum(least_length, least_periods * period)
        found = np.stack([start[long], stop[long], period[long]], axis=1)
        # Equal stretches have one run, that with the smallest period.
        found = found[np.lexsort((found[:, 2], found[:, 1], found[:, 0]))]
        found = found[(np.diff(found[:, :2], axis=0, prepend=-1) != 0).any(axis=1)]
        for k, (a, b, _) in enumerate(found.tolist(), len(runs)):
            owner[a:b] = k
        runs = np.concatenate([runs, found])
        size *= 2
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    runs = runs[(np.diff(runs[:, :2], axis=0, prepend=-1) != 0).any(axis=1)]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def collapse_runs(docs: DataFrame, least_length: int = 24, least_periods: int = 3) -> DataFrame:
    """The runs of every text, and the text with one period left of each.

    A run has at least ``least_length`` words (22 or more) and ``least_periods``
    periods (3 or more), and no word beside it continues it.  ``docs`` has
    ``doc_id`` and ``text``; other columns are ignored.  Returns ``doc_id``,
    ``runs`` (``start`` in words from 0, ``length``, smallest ``period``; by start,
    then period) and ``collapsed``: the words that lie in no run after its first
    period, joined by one space.  Null and empty texts have no runs and an empty
    ``collapsed``.  Repeated rows each have a row.
    """
    if least_length < 22 or least_periods < 3:
        raise ValueError("runs need at least 22 words and 3 periods")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = column(batch, "text")
            starts, words = hash_words(texts)
            lengths = np.diff(starts)
            # A number of its own after each text keeps runs apart.
            apart = np.insert(words, starts[1:], mixed(np.arange(len(texts), dtype=np.uint64)))
            begins = starts[:-1] + np.arange(len(texts))
            runs = find_runs(apart, int(lengths.max(initial=0)), least_length, least_periods)
            gone = np.zeros(len(apart) + 1, np.int64)
            np.add.at(gone, runs[:, 0] + runs[:, 2], 1)
            np.add.at(gone, runs[:, 1], -1)
            gone = np.cumsum(gone) > 0
            cuts = np.searchsorted(runs[:, 0], np.append(begins, len(apart))).tolist()
            found, left = [], []
            for text, begin, length, a, b in zip(texts, begins.tolist(), lengths.tolist(), cuts, cuts[1:]):
                own = (text.as_py() or "").encode().split()
                if a < b:
                    own = [own[k] for k in np.flatnonzero(~gone[begin : begin + length])]
                left.append(b" ".join(own).decode())
                found.append([{"start": s - begin, "length": e - s, "period": p} for s, e, p in runs[a:b].tolist()])
            columns = [column(batch, "doc_id"), pa.array(found, RUNS), pa.array(left, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "runs", "collapsed"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(work, COLLAPSED_DDL)
