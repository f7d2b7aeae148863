"""Tests for text tokenization."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from cartferry.llm.tokens import (
    CAPITALISED,
    DIGITS,
    LOWER,
    SIGN,
    UPPER,
    tokenize,
    hash_tokens,
)


def test_tokenizes_words_numbers_symbols_and_ideographs():
    invalid_utf8 = "日本 %".encode() + b"\xff"
    tokens = tokenize(["Éva paid $1,250.50—“ÉVA”, 3km.".encode(), b"", invalid_utf8])
    expected = ["éva", "paid", "$", "1,250.50", "éva", "3", "km", "日", "本", "%"]
    assert tokens.value.tolist() == hash_tokens(expected).tolist()
    assert tokens.shape.tolist()[:5] == [CAPITALISED, LOWER, SIGN, DIGITS, UPPER]
    assert tokens.row.tolist() == [0] * 7 + [2] * 3
    assert len(hash_tokens([])) == 0


@settings(deadline=None, database=None)
@given(st.lists(st.text("abÉé1. \n", max_size=30), max_size=5))
def test_hashes_are_equal_iff_tokens_are_equal(texts):
    pattern = re.compile(r"[abé]+|1+(?:\.1+)*")
    expected = [word for text in texts for word in pattern.findall(text.lower())]
    hashes = tokenize([text.encode() for text in texts]).value.tolist()
    assert (
        len(set(zip(expected, hashes, strict=True)))
        == len(set(expected))
        == len(set(hashes))
    )


def test_chunking_long_text_does_not_change_tokens():
    tokens = tokenize([b"one", "één 2,5 ".encode() * 100_000, b"", b"two"])
    assert (
        tokens.value.tolist()
        == hash_tokens(["one", *["één", "2,5"] * 100_000, "two"]).tolist()
    )
    assert tokens.row.tolist() == [0, *[1] * 200_000, 3]
