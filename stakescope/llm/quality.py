"""Quality rules for documents, run as a short-circuit cascade.

Each rule rejects a document or passes it on, and a rejected document meets no
further rule.  The order decides only the cost: on a bounded sample every rule
is timed and its rejections counted, and rules that reject most per second run
first.  The verdict is the same in any order, and so is the rule that a rejection is
put down to: the first one as listed.
"""

from __future__ import annotations

import time
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakescope.llm.words import column

SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = b"#*$%&|<>"


class Measures:
    """What rules look at.  Every measure is computed when first asked for, and once."""

    def __init__(self, text: str | None):
        self.text = text or ""

    @cached_property
    def raw(self) -> bytes:
        return self.text.encode()

    @cached_property
    def words(self) -> list[bytes]:
        return self.raw.split()

    @property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """Code points in words."""
        return len(b"".join(self.words).decode())

    @cached_property
    def n_symbols(self) -> int:
        return len(self.raw) - len(self.raw.translate(None, SYMBOLS))

    @cached_property
    def lines(self) -> list[str]:
        """Lines that hold a word."""
        return [line for line in self.text.split("\n") if line.strip(SPACE)]

    @cached_property
    def n_dup_lines(self) -> int:
        """Lines equal to an earlier line."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words in runs of three words that the text has twice or more."""
        windows = list(zip(self.words, self.words[1:], self.words[2:]))
        if len(set(windows)) == len(windows):
            return 0
        uses, covered, end = Counter(windows), 0, 0
        for at, window in enumerate(windows):
            if uses[window] > 1:
                covered += at + 3 - max(at, end)
                end = at + 3
        return covered


@dataclass(frozen=True)
class Rule:
    name: str
    rejects: Callable[[Measures], bool]


BASE_RULES = (
    Rule("few_words", lambda m: m.n_words < 50),
    Rule("repeated_words", lambda m: 100 * m.n_repeat_words > 50 * m.n_words),
)
RULES = (
    *BASE_RULES,
    Rule("word_length", lambda m: not 2 * m.n_words <= m.word_chars <= 20 * m.n_words),
    Rule("symbols", lambda m: m.n_symbols > m.n_words),
    Rule("repeated_lines", lambda m: 2 * m.n_dup_lines > len(m.lines)),
)
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def order_rules(texts: list[str | None], rules: tuple[Rule, ...]) -> tuple[Rule, ...]:
    """Rules by rejections per second on ``texts``, best first."""
    worth = {}
    for rule in rules:
        measures = [Measures(t) for t in texts]
        began = time.perf_counter()
        rejected = sum(rule.rejects(m) for m in measures)
        worth[rule.name] = rejected / (time.perf_counter() - began + 1e-9)
    return tuple(sorted(rules, key=lambda r: -worth[r.name]))


def judge_quality(docs: DataFrame, rules: tuple[Rule, ...] = RULES, measures: tuple[str, ...] = (), sample: int = 200) -> DataFrame:
    """``doc_id`` and ``rejected_by``, the first of ``rules`` that rejects a document.

    ``rejected_by`` is null for documents that pass all rules.  ``measures``
    names measures to add as columns; those are computed for every document,
    rejected or not.  At most ``sample`` documents are read to order the rules.
    A null text has no words.  Repeated rows are judged one by one.
    """
    probe = docs.select("text").where(F.octet_length("text") < 100_000).limit(sample)
    ordered = order_rules([r["text"] for r in probe.collect()], rules)
    schema = pa.schema([("doc_id", pa.int64()), ("rejected_by", pa.string()), *[(m, pa.int64()) for m in measures]])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns: list[list] = [[] for _ in range(1 + len(measures))]
            for text in column(batch, "text"):
                found = Measures(text.as_py())
                rejected = any(r.rejects(found) for r in ordered)
                columns[0].append(next(r.name for r in rules if r.rejects(found)) if rejected else None)
                for values, name in zip(columns[1:], measures):
                    values.append(getattr(found, name))
            arrays = [pa.array(c, f.type) for c, f in zip(columns, list(schema)[1:])]
            yield pa.RecordBatch.from_arrays([column(batch, "doc_id"), *arrays], schema=schema)

    ddl = ", ".join(["doc_id long", "rejected_by string", *(f"{m} long" for m in measures)])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(judge, ddl)


def good_documents(docs: DataFrame, rules: tuple[Rule, ...] = RULES, sample: int = 200) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text passes every rule."""
    probe = docs.select("text").where(F.octet_length("text") < 100_000).limit(sample)
    ordered = order_rules([r["text"] for r in probe.collect()], rules)
    place = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passed = [not any(r.rejects(m) for r in ordered) for m in (Measures(t.as_py()) for t in batch.column(place))]
            yield batch.filter(pa.array(passed, pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
