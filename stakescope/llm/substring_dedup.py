"""Removing long word sequences that the corpus holds more than once.

Every run of ``window`` words is an edge of a De Bruijn graph.  Nearly all
edges are unique, and those that repeat lie in long passages, so the graph is
compacted before its edges are counted.  Neighbouring windows whose smallest
``anchor``-word hash is the same form one *path*.  Shards first exchange only
anchors and whole paths:

* an anchor that occurs once rules out that any window of its path repeats;
* a path that occurs elsewhere as a whole settles all its windows;
* at the remaining paths copies begin, end or differ, which is where the graph
  branches, and only there single windows are exchanged.  One shard also sends
  the windows of each path that repeats, for partial copies to meet.

The answers return to the documents, where each window's coordinates mark the
words to remove.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stakescope.llm.shards import REQUEST_DDL, answered, deal, read_answers, request, with_answers
from stakescope.llm.words import column, hash_words, mixed, window_hashes

ANCHOR = 12
SPANS = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.string()), ("removed_spans", pa.list_(pa.list_(pa.int64())))])
SPANS_DDL = "doc_id long, n_words long, n_removed long, kept string, removed_spans array<array<long>>"


@dataclass
class Paths:
    """The windows of a shard's documents, and the paths that they form."""

    starts: np.ndarray  # words before each document
    at: np.ndarray  # position of each window's first word
    windows: np.ndarray  # hash of each window
    first: np.ndarray  # number of each path's first window
    anchors: np.ndarray  # anchor of each path
    wholes: np.ndarray  # hash of each whole path

    def spread(self, values: np.ndarray) -> np.ndarray:
        """A value of each path, for every window."""
        return np.repeat(values, np.diff(np.append(self.first, len(self.at))))


def find_paths(texts: pa.Array, window: int) -> Paths:
    starts, words = hash_words(texts)
    hashes, anchors, span = window_hashes(words, window), window_hashes(words, min(ANCHOR, window)), 1
    while span < (need := window - min(ANCHOR, window) + 1):
        step = min(span, need - span)
        anchors, span = np.minimum(anchors[:-step], anchors[step:]), span + step
    # Windows that lie within one document.
    inside = np.zeros(len(words) + 1, np.int64)
    full = np.diff(starts) >= window
    np.add.at(inside, starts[:-1][full], 1)
    np.add.at(inside, starts[1:][full] - window + 1, -1)
    at = np.flatnonzero(np.cumsum(inside))
    hashes, anchors = hashes[at], anchors[at]
    breaks = np.ones(len(at), bool)
    breaks[1:] = (anchors[1:] != anchors[:-1]) | (np.diff(at) > 1)
    # Windows that touch across two documents are apart.
    breaks[np.searchsorted(at, starts[:-1][full])] = True
    first = np.flatnonzero(breaks)
    place = np.arange(len(at)) - np.repeat(first, np.diff(np.append(first, len(at))))
    wholes = np.add.reduceat(mixed(hashes + place.astype(np.uint64)), first) if len(first) else hashes
    return Paths(starts, at, hashes, first, mixed(anchors[first]), mixed(wholes))


def _summed(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    distinct, which = np.unique(keys, return_inverse=True)
    return distinct, np.bincount(which, weights, len(distinct)).astype(np.int64), which


def _path_request(paths: Paths) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchors and whole paths, how often they occur, and which key each one is."""
    weights = np.ones(len(paths.first), np.int64)
    # Where a text repeats itself at once, windows of one path are equal: its anchor counts twice.
    order = np.lexsort((paths.windows, path := paths.spread(np.arange(len(paths.first)))))
    equal = (np.diff(paths.windows[order].view(np.int64)) == 0) & (np.diff(path[order]) == 0)
    weights[path[order[1:]][equal]] = 2
    return _summed(np.concatenate([paths.anchors, paths.wholes]), np.concatenate([weights, np.ones(len(weights), np.int64)]))


def _first_asks(sums: np.ndarray, which: np.ndarray, _: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """0 for keys that occur once, 1 for others, 2 for others where this shard is the first to ask."""
    first = np.zeros(len(which), bool)
    first[np.unique(which, return_index=True)[1]] = True
    return ((sums[which] > 1) * (1 + first)).astype(np.uint8), []


def _open_windows(paths: Paths, answers: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray, tuple]:
    """Settled windows, windows to ask about, and their request."""
    anchor, whole = np.split(answers[which], 2)
    settled = paths.spread(whole > 0)
    asked = paths.spread((anchor > 0) & (whole != 1))
    return settled, asked, _summed(paths.windows[asked], 1 + settled[asked])


def remove_repeats(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove every word that lies in a run of ``window`` words occurring anywhere else.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Occurrences
    in the same document count too, overlapping ones included, and all are
    judged on the texts as given.  Returns ``doc_id, n_words, n_removed, kept``
    (the words left, joined by one space) and ``removed_spans`` (word positions
    ``[start, stop)``).  Null and empty texts have no words and an empty
    ``kept``.  Repeated rows are copies of each other.
    """
    dealt, count = deal(docs)

    def ask_paths(table: pa.Table) -> pa.Table:
        keys, weights, _ = _path_request(find_paths(column(table, "text"), window))
        return request(column(table, "shard")[0].as_py(), keys, weights, count)

    def ask_windows(table: pa.Table, told: pa.Table) -> pa.Table:
        if not table.num_rows:
            return request(0, np.zeros(0, np.uint64), np.zeros(0), count)
        paths = find_paths(column(table, "text"), window)
        _, _, (keys, weights, _) = _open_windows(paths, read_answers(told, np.uint8), _path_request(paths)[2])
        return request(column(table, "shard")[0].as_py(), keys, weights, count)

    def remove(table: pa.Table, told: pa.Table) -> pa.Table:
        texts = column(table, "text")
        paths = find_paths(texts, window)
        # Answers about windows follow those about paths, by their negative range.
        ranges = column(told, "range").to_numpy()
        about_paths, about_windows = (told.filter(pa.array(m)) for m in (ranges >= 0, ranges < 0))
        repeated, asked, (_, _, which) = _open_windows(paths, read_answers(about_paths, np.uint8), _path_request(paths)[2])
        repeated[asked] |= read_answers(about_windows, np.uint8)[which] > 0
        marks = np.zeros(paths.starts[-1] + 1, np.int64)
        np.add.at(marks, paths.at[repeated], 1)
        np.add.at(marks, paths.at[repeated] + window, -1)
        removed = np.cumsum(marks)[:-1] > 0
        rows = []
        for text, a, b in zip(texts, paths.starts.tolist(), paths.starts[1:].tolist()):
            words, gone = (text.as_py() or "").encode().split(), removed[a:b]
            edges = np.flatnonzero(np.diff(np.concatenate([[0], gone.view(np.int8), [0]])))
            spans = edges.reshape(-1, 2).tolist()
            left = [w for p, q in zip([0, *edges[1::2].tolist()], [*edges[::2].tolist(), b - a]) for w in words[p:q]] if spans else words
            rows.append((b - a, len(words) - len(left), b" ".join(left).decode(), spans))
        made = [pa.array(c, f.type) for c, f in zip(list(zip(*rows)) or [[]] * 4, list(SPANS)[1:])]
        return pa.table([column(table, "doc_id").cast(pa.int64()), *made], schema=SPANS)

    about_paths = answered(dealt.groupBy("shard").applyInArrow(ask_paths, REQUEST_DDL), _first_asks, "paths")
    about_windows = answered(with_answers(dealt, about_paths, ask_windows, REQUEST_DDL), _first_asks, "windows")
    told = about_paths.unionByName(about_windows.selectExpr("shard", "range - 2147483647 AS range", "answers", "facts"))
    return with_answers(dealt, told, remove, SPANS_DDL)

