"""Words of whole batches of texts, as 64-bit hashes.

A word is a maximal run of characters other than space, tab, line feed,
vertical tab, form feed and carriage return.  The functions take one Arrow
column of texts and return flat numpy arrays, so that the operators of this
package work on a batch at a time without a Python loop over its words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Odd 64-bit multipliers: one spreads bytes within a word, the others tell the
# halves of a window apart, one for each doubling of its length.
BYTE_FACTOR = 0x9E3779B97F4A7C15
HALF_FACTORS = [(BYTE_FACTOR * (2 * k + 3) ** 5 | 1) % 2**64 for k in range(40)]
SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
LOWERED = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256)).astype(np.uint64)
PLAIN = np.arange(256, dtype=np.uint64)
# Bytes hashed at a time, which bounds the working memory.
SLICE = 1 << 18


def column(table: pa.Table | pa.RecordBatch, name: str) -> pa.Array:
    """One column as a single array."""
    values = table[name]
    return values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _hash_slice(data: np.ndarray, first: np.ndarray, lower: bool) -> np.ndarray:
    """Hashes of the words that begin at the positions ``first`` of ``data``."""
    solid = ~SPACES[data]
    offset = np.arange(len(data)) - np.repeat(first, np.diff(np.append(first, len(data))))
    powers = np.full(int(offset.max()) + 1, BYTE_FACTOR, np.uint64).cumprod(dtype=np.uint64)
    values = ((LOWERED if lower else PLAIN)[data] + np.uint64(1)) * powers[offset]
    values[~solid] = 0
    return mixed(np.add.reduceat(values, first))


def hash_words(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words: text ``i`` owns ``hashes[starts[i]:starts[i + 1]]``.

    A null text has no words.  ``lower`` turns A-Z into a-z first.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if not len(texts):
        return np.zeros(1, np.int64), np.zeros(0, np.uint64)
    _, offsets, buffer = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    begins = ~SPACES[data]
    begins[1:] &= SPACES[data[:-1]]
    # A text's first character begins a word whatever the text before ended with.
    heads = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[heads] = ~SPACES[data[heads]]
    first = np.flatnonzero(begins)
    parts, at = [np.zeros(0, np.uint64)], 0
    while at < len(first):
        # Whole words only: a slice ends where a word begins.
        stop = max(at + 1, int(np.searchsorted(first, first[at] + SLICE)))
        end = first[stop] if stop < len(first) else len(data)
        parts.append(_hash_slice(data[first[at] : end], first[at:stop] - first[at], lower))
        at = stop
    return np.searchsorted(first, offsets), np.concatenate(parts)


def window_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` consecutive values; entry ``i`` starts at position ``i``.

    Windows double in length: each is made of two shorter ones, so a long
    window costs a few passes over the data.
    """
    if len(values) < size:
        return np.zeros(0, np.uint64)
    hashes, length, level = values, 1, 0
    while length < size:
        step = min(length, size - length)
        hashes = hashes[:-step] * np.uint64(HALF_FACTORS[level]) + hashes[step:]
        length, level = length + step, level + 1
    return mixed(hashes + np.uint64(size))
