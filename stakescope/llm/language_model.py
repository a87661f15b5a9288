"""Scoring documents with a backoff language model of the corpus.

The model is a weighted automaton.  Every word seen in training is a state, and so
is every pair of neighbouring words seen at least :data:`SUPPORT` times.  Each word seen
after a state is an arc with its own probability.  Any other word leaves by the
state's failure arc, which costs a penalty: from two words to the last of them,
and from one word to the root, where every word has an arc and unknown words share
one.  Reading a text from left to right carries the state along and adds up the
logarithms of the arcs taken.  The state after a word is known from it and the
word before, so numpy walks whole shards.

The automaton grows with the corpus and never lies in one place: a shard asks
for the counts of just the states and arcs that its own texts pass.

Counts are mixed with those of the state that the failure arc leads to, by the
novelty of the state: the chance that an arc is new, taken over all states that are
about as frequent.  So arcs and failure arc of a state always add up to one.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakescope.llm.shards import REQUEST_DDL, answered, deal, read_answers, request, with_answers
from stakescope.llm.words import column, hash_words, mixed

END = np.uint64(0xE0D)
# States are told apart by the binary digits of their count, in the low bits of an arc's key.
CLASS_BITS = np.uint64(6)
CLASSES = 64
# Two words seen less often in training are no state of their own.
SUPPORT = 2
# Larger shards send a common word pair less often.
SHARD_BYTES = 12 << 20
# Tokens whose keys or weights are worked out at a time.
SLICE_TOKENS = 1 << 17
# Answers of later rounds have their ranges moved by so much.
ROUND = 1 << 28
SCORES_DDL = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
)


def held_out(doc_id: int | None, folds: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % folds == 0


class Shard:
    """The tokens of a shard's documents, each document closed by an end token."""

    def __init__(self, table: pa.Table, folds: int):
        starts, words = hash_words(column(table, "text"), lower=True)
        self.ends = starts[1:] + np.arange(len(starts) - 1)
        self.tokens = np.insert(words, starts[1:], END)
        self.lengths = np.diff(starts) + 1
        self.ids = column(table, "doc_id")
        self.held_out = np.array([held_out(d, folds) for d in self.ids.to_pylist()], bool)
        self.trains = np.repeat(~self.held_out, self.lengths)
        self.states, self.state_of = distinct(self.tokens)
        # A document begins in the state of the end before it.
        self.before = np.roll(self.state_of, 1)
        self.before[self.ends - self.lengths + 1] = np.searchsorted(self.states, END)

    def count(self, which: np.ndarray, n: int, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        """How often training tokens have each number of ``which``, which is about the tokens ``at``."""
        return np.bincount(which[self.trains[at]], minlength=n)

    def word_arcs(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distinct keys of all word pairs, and the pair of every token."""
        keys = np.empty(len(self.tokens), np.uint64)
        for part in slices(len(keys)):
            before = self.before[part]
            keys[part] = _arcs(self.states[before], self.tokens[part], counts[before])
        return distinct(keys)

    def pair_arcs(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Tokens read in a state of two words, the distinct keys of their arcs, and the arc of each.

        ``pairs`` has the count of every token with the word before it.
        """
        within = np.roll(pairs >= SUPPORT, 1)
        within[self.ends - self.lengths + 1] = False
        at = np.flatnonzero(within)
        keys = np.empty(len(at), np.uint64)
        for part in slices(len(keys)):
            last = at[part] - 1
            before = mixed(self.states[self.before[last]] * np.uint64(5) + mixed(self.tokens[last]))
            keys[part] = _arcs(before, self.tokens[last + 1], pairs[last])
        return at, *distinct(keys)


def slices(n: int) -> Iterator[slice]:
    """Parts of ``n`` values, so that what is derived from them on the way takes little memory."""
    return (slice(a, a + SLICE_TOKENS) for a in range(0, n, SLICE_TOKENS))


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values, rising, and the number of each value among them; needs half the memory of numpy's own."""
    order = np.argsort(values)
    ordered = values[order]
    first = np.ones(len(values), bool)
    first[1:] = ordered[1:] != ordered[:-1]
    found = ordered[first]
    del ordered
    which = np.empty(len(values), np.int32)
    which[order] = np.cumsum(first, dtype=np.int32) - 1
    return found, which


def _arcs(states: np.ndarray, tokens: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Keys of the arcs from ``states`` by ``tokens``."""
    keys = mixed(states * np.uint64(3) + mixed(tokens))
    return keys >> CLASS_BITS << CLASS_BITS | classes(counts)


def classes(counts: np.ndarray) -> np.ndarray:
    """The number of binary digits of each count."""
    return np.frexp(counts.astype(np.float64))[1].astype(np.uint64)


def _counts(sums: np.ndarray, which: np.ndarray, _: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """Counts of words; as facts the training tokens and distinct words."""
    return sums[which], [int(sums.sum()), int((sums > 0).sum())]


def _arc_counts(sums: np.ndarray, which: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """Counts of arcs; as facts, for each class, those seen once and all."""
    kind = (keys & np.uint64(CLASSES - 1)).astype(np.int64)
    once, every = (np.bincount(kind, w, CLASSES).astype(np.int64) for w in (sums == 1, sums))
    return sums[which], [*once.tolist(), *every.tolist()]


def _total_facts(answers: DataFrame, n: int) -> list[int]:
    found = answers.where("facts is not null").agg(*(F.sum(F.get("facts", F.lit(k))) for k in range(n))).first()
    return [x or 0 for x in found]


def _novelty(arcs: DataFrame) -> np.ndarray:
    """For each class of states, the chance that an arc is new."""
    once, every = np.split(np.array(_total_facts(arcs, 2 * CLASSES), np.float64), 2)
    return (once + 0.5) / (every + 1)


def _together(*rounds: DataFrame) -> DataFrame:
    moved = [r.withColumn("range", (F.col("range") + F.lit(k * ROUND)).cast("int")) for k, r in enumerate(rounds)]
    return reduce(DataFrame.unionByName, moved)


def _answers(told: pa.Table, k: int) -> np.ndarray:
    """The counts that round ``k`` told a shard."""
    return read_answers(told.filter(pa.array(column(told, "range").to_numpy() // ROUND == k)), np.int64)


def score_documents(docs: DataFrame, folds: int = 10, floor: float = 0.1) -> DataFrame:
    """Log10 probability of every text under the model of the training texts.

    A document is held out if the CRC-32 of its ``doc_id`` as text is divisible
    by ``folds``; all others train.  ``docs`` has ``doc_id`` and ``text``; other
    columns are ignored.  Tokens are words with A-Z as a-z, then one end.
    ``base_score`` uses single words only, with ``floor`` added to every count.
    A null or empty text is just its end.  Repeated rows train and score each.
    """
    dealt, ranges = deal(docs, SHARD_BYTES)

    def ask_words(table: pa.Table) -> pa.Table:
        shard = Shard(table, folds)
        return request(column(table, "shard")[0].as_py(), shard.states, shard.count(shard.state_of, len(shard.states)), ranges)

    def ask_word_arcs(table: pa.Table, told: pa.Table) -> pa.Table:
        shard = Shard(table, folds)
        keys, which = shard.word_arcs(_answers(told, 0))
        return request(column(table, "shard")[0].as_py(), keys, shard.count(which, len(keys)), ranges)

    def ask_pair_arcs(table: pa.Table, told: pa.Table) -> pa.Table:
        shard = Shard(table, folds)
        pairs = _answers(told, 1)[shard.word_arcs(_answers(told, 0))[1]]
        at, keys, which = shard.pair_arcs(pairs)
        return request(column(table, "shard")[0].as_py(), keys, shard.count(which, len(keys), at), ranges)

    words = answered(dealt.groupBy("shard").applyInArrow(ask_words, REQUEST_DDL), _counts, "words")
    word_arcs = answered(with_answers(dealt, words, ask_word_arcs, REQUEST_DDL), _arc_counts, "word-arcs")
    pair_arcs = answered(with_answers(dealt, _together(words, word_arcs), ask_pair_arcs, REQUEST_DDL), _arc_counts, "pair-arcs")
    total, distinct_words = _total_facts(words, 2)
    word_novelty, pair_novelty = _novelty(word_arcs), _novelty(pair_arcs)

    def score(table: pa.Table, told: pa.Table) -> pa.Table:
        shard = Shard(table, folds)
        counts = _answers(told, 0)
        pairs = _answers(told, 1)[shard.word_arcs(counts)[1]]
        root = (counts + floor) / (total + floor * (distinct_words + 1))
        weight = np.empty(len(shard.tokens))
        for part in slices(len(weight)):
            left = counts[shard.before[part]]
            # A state that training never reached has no arcs of its own: its failure arc is free.
            fail = np.where(left > 0, word_novelty[classes(left).astype(np.int64)], 1.0)
            weight[part] = (1 - fail) * pairs[part] / np.maximum(left, 1) + fail * root[shard.state_of[part]]
        at, _, which = shard.pair_arcs(pairs)
        arcs = _answers(told, 2)
        for part in slices(len(at)):
            here, left = at[part], pairs[at[part] - 1]
            fail = pair_novelty[classes(left).astype(np.int64)]
            weight[here] = (1 - fail) * arcs[which[part]] / left + fail * weight[here]
        first = shard.ends - shard.lengths + 1
        known = (counts > 0).astype(np.int64)
        sums = [np.add.reduceat(x, first) for x in (known[shard.state_of], np.log10(root)[shard.state_of], np.log10(weight, out=weight))]
        columns = [shard.ids.cast(pa.int64()), shard.held_out, shard.lengths, sums[0], np.full(len(first), total), sums[1], sums[2]]
        return pa.table([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], [c.split()[0] for c in SCORES_DDL.split(", ")])

    return with_answers(dealt, _together(words, word_arcs, pair_arcs), score, SCORES_DDL)
