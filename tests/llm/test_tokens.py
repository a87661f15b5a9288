"""Token ids of stretches put together against whole texts given to the tokenizers library."""

from __future__ import annotations

import json
import random

import numpy as np
import pyarrow as pa
import pytest

from stakescope.llm import tokens

FILES = ("byte_bpe_50k.json", "word_bpe_49k.json")
# Made up: blanks of all kinds, marks, contractions and names of special tokens.
PARTS = [
    "a", "The", "ing", "é", "é", "́", "Σ", "İ", "中", "1", "²", "'", "'s", "'ll", "!", "--", " ", " ", "   ", "\n", "\t", "\r\n", "\x0b",
    "\x1c", "\x1f", "\x85", "\xa0", " ", " ", "　", "​", "<|endoftext|>", "<|startoftext|>", "<|end", "🙂", "\x00",
]


def made_up_texts(n: int) -> list[str | None]:
    source = random.Random(5)
    return [None, "", " ", "a ", *("".join(source.choices(PARTS, k=source.randrange(30))) for _ in range(n))]


def whole(texts: list[str | None], path: str) -> list[list[int]]:
    return [[*tokens.load_tokenizer(path).encode(t or "", add_special_tokens=False).ids, 7] for t in texts]


@pytest.mark.parametrize("name", FILES)
def test_ids_are_those_of_whole_texts(name, monkeypatch):
    monkeypatch.setattr(tokens, "TEXT_BYTES", 5_000)
    monkeypatch.setattr(tokens, "KNOWN_BYTES", 20_000)
    texts, path = made_up_texts(4_000), tokens.tokenizer_path(name)
    found = tokens.encode(pa.array(["left out", *texts]).slice(1), path, 7)
    assert [ids.tolist() for ids in found] == whole(texts, path)
    assert list(tokens.encode(pa.array([], pa.string()), path, 7)) == []


@pytest.mark.parametrize("name", FILES)
def test_a_word_is_encoded_once(name):
    encoder = tokens.Encoder(tokens.tokenizer_path(name))
    ids, bounds = encoder.encode(pa.array([" again and again," * 500] * 3, pa.large_string()))
    assert encoder.known.to_pylist() == [" again", " and", ","]
    assert np.diff(bounds).tolist() == [len(ids) // 3] * 3


def test_tokenizers_that_join_words_get_whole_texts(tmp_path):
    with open(tokens.tokenizer_path(FILES[0]), encoding="utf-8") as file:
        settings = json.load(file)
    joining = {"type": "Split", "pattern": {"Regex": r"\w+ \w+|\s+|\S"}, "behavior": "Isolated", "invert": False}
    settings["pre_tokenizer"] = {"type": "Sequence", "pretokenizers": [joining, settings["pre_tokenizer"] | {"use_regex": False}]}
    path = tmp_path / "joining.json"
    path.write_text(json.dumps(settings), encoding="utf-8")
    texts = made_up_texts(300)
    assert not tokens.cuts_after_words(settings)
    assert [ids.tolist() for ids in tokens.encode(pa.array(texts), str(path), 7)] == whole(texts, str(path))
