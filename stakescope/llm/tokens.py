"""Token ids of whole batches of texts, from a public tokenizer's file.

Words repeat, and many tokenizers never join a blank or a mark to the word before it.  So texts
are cut there and each distinct stretch is encoded once; texts take over the ids of their
stretches.  The settings of a tokenizer tell whether it is one of these; others encode whole texts.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from stakescope.llm.words import SPACES

# Encodings hold far more than ids, so only this many characters are encoded at a time.
SLICE_CHARS = 1_000_000
# Bytes of text that are cut at a time, and of stretches whose ids are remembered.
TEXT_BYTES = 16 << 20
KNOWN_BYTES = 32 << 20

# No match of these patterns goes on from a letter to another character, or from any character to a blank.
CUTTING_PATTERNS = {r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"}
# Nor do these steps look past such a place.
LOCAL_NORMALIZERS = {"NFC", "NFD", "NFKC", "NFKD", "Lowercase"}
# Kinds of bytes.  Whether the control characters 1C to 1F are blanks depends on whom one asks.
BLANK, LETTER, MARK, CONTROL, WIDE = range(5)
KINDS = np.full(256, MARK, np.uint8)
KINDS[[*range(65, 91), *range(97, 123)]] = LETTER
KINDS[SPACES], KINDS[0x1C:0x20], KINDS[0x80:] = BLANK, CONTROL, WIDE
# Blanks outside ASCII, by their bytes.
WIDE_BLANKS = np.array([int.from_bytes(chr(c).encode()) for c in (0x85, 0xA0, 0x1680, 0x180E, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)])


def tokenizer_path(name: str) -> str:
    """The file ``name`` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=4)
def load_tokenizer(path: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Tokenizer.from_file(path)


def _steps(part: dict | None, inner: str) -> list[dict]:
    return [] if part is None else part[inner] if part["type"] == "Sequence" else [part]


def cuts_after_words(settings: dict) -> bool:
    """Whether a text's ids are those of its stretches, cut after words and before blanks."""
    first, *rest = _steps(settings["pre_tokenizer"], "pretokenizers") or [{"type": None}]
    if first["type"] == "ByteLevel":
        splits = first["use_regex"] and not first["add_prefix_space"]
    else:
        splits = first["type"] == "Split" and first["pattern"].get("Regex") in CUTTING_PATTERNS
    return bool(
        splits
        and all(s["type"] == "ByteLevel" and not s["add_prefix_space"] for s in rest)
        and all(
            s["type"] in LOCAL_NORMALIZERS or s["type"] == "Replace" and (s["pattern"], s["content"]) == ({"Regex": r"\s+"}, " ")
            for s in _steps(settings["normalizer"], "normalizers")
        )
        and not any(t["lstrip"] or t["rstrip"] or t["single_word"] or len(t["content"].split()) != 1 for t in settings["added_tokens"])
        and not settings["truncation"] and not settings["padding"] and not settings["model"].get("dropout")
    )


class Encoder:
    """Encodes texts with the tokenizer at ``path`` and remembers the ids of stretches."""

    def __init__(self, path: str):
        self.tokenizer = load_tokenizer(path)
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        self.cuts = cuts_after_words(settings)
        # Such names count as one token, whatever they are made of.
        self.names = [t["content"] for t in settings["added_tokens"]]
        # A plain word is one piece for the model, with or without a sign for the blank before it.
        self.lower, self.blank = False, " "
        self.plain = self.cuts and not any(name.isalpha() for name in self.names)
        if self.plain:
            normal = self.tokenizer.normalizer.normalize_str if self.tokenizer.normalizer else str
            self.lower = normal("A") == "a"
            self.blank = self.tokenizer.pre_tokenizer.pre_tokenize_str(normal(" a"))[0][0][:-1]
        self.forget()

    def forget(self) -> None:
        self.known, self.ids, self.ends = pa.array([], pa.large_string()), np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def learn(self, stretches: pa.Array) -> None:
        """Encode ``stretches``, which are distinct and new."""
        texts = stretches.to_pylist()
        found: list[list[int]] = [[]] * len(texts)
        plain = pc.match_substring_regex(stretches, "^ ?[A-Za-z]+$").to_numpy(zero_copy_only=False) & self.plain
        at = np.flatnonzero(plain)
        words = pc.replace_substring(stretches.take(pa.array(at)), " ", self.blank)
        for k, word in zip(at.tolist(), (pc.ascii_lower(words) if self.lower else words).to_pylist()):
            found[k] = [t.id for t in self.tokenizer.model.tokenize(word)]
        waiting, chars, rest = [], 0, np.flatnonzero(~plain).tolist()
        for k in rest:
            waiting.append(k)
            chars += len(texts[k])
            if chars >= SLICE_CHARS or k == rest[-1]:
                for n, e in zip(waiting, self.tokenizer.encode_batch_fast([texts[n] for n in waiting], add_special_tokens=False)):
                    found[n] = e.ids
                waiting, chars = [], 0
        self.known = pa.concat_arrays([self.known, stretches])
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.uint32)])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum([len(f) for f in found], dtype=np.int64)])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``texts``, which hold no null, and where each text's begin and the last's end."""
        _, offsets, buffer = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        whole = np.zeros(len(texts), bool)
        for name in self.names:
            whole |= pc.match_substring(texts, name).to_numpy(zero_copy_only=False)
        starts = stretch_starts(np.frombuffer(buffer or b"", np.uint8), offsets, self.cuts, whole)
        bounds = pa.py_buffer(np.append(starts, offsets[-1]))
        stretches = pa.LargeStringArray.from_buffers(len(starts), bounds, buffer).dictionary_encode()
        if self.known.nbytes > KNOWN_BYTES:
            self.forget()
        words = stretches.dictionary
        places = pc.index_in(words, value_set=self.known)
        new, places = places.is_null().to_numpy(zero_copy_only=False), pc.fill_null(places, 0).to_numpy(zero_copy_only=False).astype(np.int64)
        if new.any():
            places[new] = len(self.known) + np.arange(new.sum())
            self.learn(words.filter(pa.array(new)))
        which = places[stretches.indices.to_numpy()]
        counts = np.diff(self.ends)[which]
        ends = np.append(0, np.cumsum(counts))
        ids = self.ids[np.arange(ends[-1]) + np.repeat(self.ends[which] - ends[:-1], counts)]
        return ids, ends[np.searchsorted(starts, offsets)]


def stretch_starts(data: np.ndarray, offsets: np.ndarray, cuts: bool, whole: np.ndarray) -> np.ndarray:
    """Where stretches begin: at every text that is not empty and, if ``cuts``, where words and marks end.

    Texts that are ``whole`` are cut at blanks only.
    """
    heads = offsets[:-1][offsets[:-1] < offsets[1:]]
    if not cuts or not len(heads):
        return heads
    first = offsets[0]
    kinds = KINDS[data[first : offsets[-1]]]
    begins, before, here = np.zeros(len(kinds), bool), kinds[:-1], kinds[1:]
    begins[1:] = (before == LETTER) & (here != LETTER) & (here != WIDE)
    for k in np.flatnonzero(whole).tolist():
        begins[offsets[k] - first : offsets[k + 1] - first] = False
    blank = here == BLANK
    begins[1:] |= blank & ((before == LETTER) | (before == MARK))
    wide = np.flatnonzero(blank & (before == WIDE)) + first
    last = [data[np.maximum(wide - k, 0)].astype(np.int64) for k in range(3)]
    two = last[1] << 8 | last[0]
    begins[wide + 1 - first] = ~(np.isin(two, WIDE_BLANKS) | np.isin(last[2] << 16 | two, WIDE_BLANKS))
    begins[heads - first] = True
    return np.flatnonzero(begins) + first


@lru_cache(maxsize=4)
def _encoder(path: str) -> Encoder:
    return Encoder(path)


def encode(texts: pa.Array, path: str, end_id: int) -> Iterator[np.ndarray]:
    """Yield the ids of each text with ``end_id`` after them; a null text has only the end."""
    encoder, texts, at = _encoder(path), pc.fill_null(texts, "").cast(pa.large_string()), 0
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    while at < len(texts):
        stop = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + TEXT_BYTES, side="right")))
        ids, bounds = encoder.encode(texts.slice(at, stop - at))
        for a, b in zip(bounds.tolist(), bounds[1:].tolist()):
            yield np.append(ids[a:b], np.uint32(end_id))
        at = stop


def ids_crc32(ids: np.ndarray) -> int:
    """Checksum of ids written as little-endian unsigned 32-bit integers."""
    return zlib.crc32(ids.astype("<u4").tobytes())
