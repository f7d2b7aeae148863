"""Tests for word splitting and lookup against regex and list-based references."""

from __future__ import annotations

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from cartferry.llm.words import WordSplitter, WordIndex, word_hashes


@settings(deadline=None, database=None)
@given(st.lists(st.text("aBÉ .\n\t\x00")))
def test_splitter_returns_words_with_row_index_and_has_next_flag(texts):
    words = WordSplitter(b" \t", b".\n")(pa.array(texts, pa.string()))
    segments = [
        (row, re.findall(rb"[^ \t]+", segment))
        for row, text in enumerate(texts)
        for segment in re.split(rb"[.\n]", text.encode().lower())
    ]
    actual = zip(words.distinct.take(words.place).to_pylist(), *words[2:], strict=True)
    assert list(actual) == [
        (word, row, n < len(segment))
        for row, segment in segments
        for n, word in enumerate(segment, 1)
    ]


def test_word_index_resolves_hash_collisions():
    colliding_words = [
        bytes(97 + (n.bit_count() + parity) % 2 for n in range(2048))
        for parity in (0, 1)
    ]
    assert len(set(word_hashes(pa.array(colliding_words)))) == 1
    lookup_words = pa.array([colliding_words[1], b"", b"x", colliding_words[0]])
    assert WordIndex(pa.array([*colliding_words, b""])).places(
        lookup_words
    ).tolist() == [1, 2, -1, 0]
    assert WordIndex(pa.array(colliding_words[:1])).places(lookup_words).tolist() == [
        -1,
        -1,
        -1,
        0,
    ]
