"""Allow and block lists for web addresses, matched by a trie.

A rule names a host and the beginning of a path, written ``example.com/en/``.
It holds for the host and all its subdomains.  The trie's levels are host
labels from the last to the first and then path segments; a walk down the
labels and segments of an address meets every rule that fits, and the longest
of them counts.  Of two rules of equal length the one with more host labels does.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The trie goes to every executor, so the list must stay small beside their memory.
MAX_RULES = 1_000_000
VERDICT = "host string, path string, rule string, verdict string"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def build_trie(rules: Iterable[tuple[str, str]]) -> dict:
    """The trie of ``(verdict, "host/path")`` rules.

    A node has its children by host label; under the key ``None`` it has the
    root of its path segments.  A path node has its children by segment with
    the closing slash, and under ``None`` its rules by unfinished last segment.
    A rule given twice keeps its last verdict.
    """
    root: dict = {}
    for count, (verdict, rule) in enumerate(rules, start=1):
        if count > MAX_RULES:
            raise ValueError(f"more than {MAX_RULES} rules; the trie would not fit every executor")
        host, _, path = rule.partition("/")
        node = root
        for label in reversed(host.translate(str.maketrans(UPPER, LOWER)).split(".")):
            node = node.setdefault(label, {})
        node = node.setdefault(None, {})
        *whole, rest = ("/" + path).split("/")
        for segment in whole:
            node = node.setdefault(segment + "/", {})
        node.setdefault(None, {})[rest] = (rule, verdict)
    return root


def longest_rule(trie: dict, host: str, path: str) -> tuple[str | None, str | None]:
    """The longest rule that fits, with its verdict; two nulls without one."""
    best, node = (None, None), trie
    *whole, rest = path.split("/")
    segments = [*(s + "/" for s in whole), rest]
    for label in reversed(host.split(".")):
        node = node.get(label)
        if node is None:
            break
        inner, found = node.get(None), None
        for segment in segments:
            if inner is None:
                break
            # The text up to the next slash may complete a rule's unfinished last segment.
            ends = inner.get(None, {})
            found = next((ends[segment[:n]] for n in range(len(segment), -1, -1) if segment[:n] in ends), found) if ends else found
            inner = inner.get(segment)
        if found and len(found[0]) >= len(best[0] or ""):
            best = found
    return best


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str]], default: str = "allow", url: str = "url") -> DataFrame:
    """Add ``host, path, rule, verdict`` for every row's address.

    The host lies between the first ``://`` and the next ``/``, ``?`` or
    ``#``, with A-Z in lower case; the path runs up to ``?`` or ``#``.  A null
    address, or one without ``://``, has an empty host and path.  Where no rule
    fits, ``rule`` is null and the verdict is ``default``.  Columns of ``pages``
    with these four names are replaced.
    """
    shared = pages.sparkSession.sparkContext.broadcast(build_trie(rules))

    @F.pandas_udf(VERDICT)
    def judged(hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        found = [longest_rule(shared.value, h, p) for h, p in zip(hosts, paths)]
        rule, verdict = zip(*found) if found else ((), ())
        return pd.DataFrame({"host": hosts, "path": paths, "rule": rule, "verdict": [v or default for v in verdict]})

    # (?s): an address may hold line breaks.
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    address = F.coalesce(F.col(url), F.lit(""))
    host = F.translate(F.regexp_extract(address, parts, 1), UPPER, LOWER)
    answer = judged(host, F.regexp_extract(address, parts, 2))
    kept = [c for c in pages.columns if c.lower() not in ("host", "path", "rule", "verdict", "judged__")]
    return pages.select(*[F.col(f"`{c}`") for c in kept], answer.alias("judged__")).select(*[f"`{c}`" for c in kept], "judged__.*")
