"""Tests for chunked token counting against reference tokenizers run on the full text."""

from __future__ import annotations

import json
import random

import pytest

from cartferry.llm.encoders import Vocabulary
from cartferry.llm.ranks import ranked_tokens
from cartferry.llm.token_counts import ChunkingConfig, count_tokens
from tests.llm.support import load_reference_token_counter, make_prose
from tests.support import collect_sorted_rows

BYTE_BPE = "byte_bpe_50k.json"

# Synthetic tokenizer edge cases: special tokens, contractions, whitespace and long character runs.
TEXT_FRAGMENTS = (
    *(
        "<|endoftext|>",
        "<|startoftext|>",
        "<s>",
        "<|end",
        "'ll",
        "'s",
        "''''",
        "don't",
        "Word",
    ),
    *(
        " ",
        "   ",
        "\n",
        "\n\n ",
        "\t",
        " ",
        " " * 70,
        "12345",
        "!?",
        "=" * 50,
        "ab" * 60,
    ),
    *("é", "é", "İ", "ß", "漢字", "😀", "𝔘", " the", " tokenization", "\x00"),
)


@pytest.mark.parametrize("name", [BYTE_BPE, "word_bpe_49k.json", "piece_bpe_32k.model"])
def test_chunk_boundaries_do_not_change_token_counts(docs, name):
    rng = random.Random(0)
    reference_count = load_reference_token_counter(name)
    texts = ["".join(rng.choices(TEXT_FRAGMENTS, k=200)) for _ in range(200)]
    result_df = count_tokens(
        docs(enumerate(texts)), Vocabulary.read(name), ChunkingConfig(256, 32)
    )
    _, _, token_counts, chunk_counts, overlaps = zip(
        *collect_sorted_rows(result_df), strict=True
    )
    assert list(token_counts) == [reference_count(text) for text in texts]
    assert sum(chunk_counts) > 1500
    assert max(overlaps) == 128


def test_widens_overlap_only_at_failed_boundaries_and_encodes_long_word_whole(
    docs, as_if_large
):
    texts = [
        make_prose(1, 400)[:2000],
        f"{make_prose(2, 400)[:900]} {'x' * 198} {make_prose(3, 400)[:900]}",
        f"{make_prose(4, 400)[:400]} {'7' * 1198} {make_prose(5, 400)[:1400]}",
        "z" * 3000,
    ]
    result_df = count_tokens(
        docs(enumerate(texts)), Vocabulary.read(BYTE_BPE), ChunkingConfig(1000, 64)
    )
    assert [row[2] for row in collect_sorted_rows(result_df)] == list(
        map(load_reference_token_counter(BYTE_BPE), texts)
    )
    assert [row[3:] for row in collect_sorted_rows(result_df)] == [
        (2, 64),
        (2, 256),
        (2, 64),
        (1, 0),
    ]


def test_counts_tokens_in_edge_case_rows(docs):
    long_text = make_prose(1, 40_000)
    reference_count = load_reference_token_counter(BYTE_BPE)
    rows = [
        (None, "é"),
        (None, long_text),
        (1, None),
        (2, ""),
        *[(3, long_text)] * 2,
        (4, "<|endoftext|>"),
    ]
    result_df = count_tokens(docs(rows), Vocabulary.read(BYTE_BPE))
    assert collect_sorted_rows(result_df, "doc_id", "n_bytes", "n_tokens") == [
        (doc_id, len((text or "").encode()), reference_count(text or ""))
        for doc_id, text in rows
    ]
    assert collect_sorted_rows(result_df.filter("doc_id = 4"), "n_tokens") == [(1,)]


def test_rank_based_counts_match_reference_across_unicode_characters():
    vocabulary = Vocabulary.read(BYTE_BPE)
    rng = random.Random(1)
    assert len(vocabulary.ranked) == 50_256
    characters = [
        chr(code_point)
        for code_point in range(0x10400)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [f"a{char}'s  {char}1{char}{char}!\n\n{char}" for char in characters]
    texts += ["".join(rng.choices(TEXT_FRAGMENTS, k=6)) for _ in range(5000)]
    encoder = vocabulary.encoder()
    reference_count = load_reference_token_counter(BYTE_BPE)
    assert [
        text for text in texts if encoder.count(text) != reference_count(text)
    ] == []


def test_falls_back_to_library_when_ranks_cannot_reproduce_merges():
    spec = json.loads(Vocabulary.read(BYTE_BPE).content)
    spec["model"]["merges"] = [["t", "h"], ["h", "e"], ["t", "he"]]
    assert ranked_tokens(json.dumps(spec).encode()) == ()
    assert Vocabulary.read("word_bpe_49k.json").ranked == ()


def test_empty_input_returns_no_rows(docs):
    assert count_tokens(docs([]), Vocabulary.read(BYTE_BPE)).collect() == []


def test_rejects_unknown_vocabulary_format_and_invalid_overlap():
    with pytest.raises(ValueError, match="neither"):
        Vocabulary.read("ranks.txt")
    with pytest.raises(ValueError, match="half the size"):
        ChunkingConfig(100, 51)
