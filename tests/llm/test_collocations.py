"""Tests of phrase counts and collocations against pure Python reference implementations."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from cartferry.llm import collocations, sieve
from cartferry.llm.collocations import count_phrases, score_phrases, top_collocations
from cartferry.llm.trie import ROOT, build_trie
from tests.llm.support import ASCII_LOWER, make_prose
from tests.support import collect_sorted_rows

TEXTS_SCHEMA = "lang string, text string"


def reference_counts(rows: list[tuple], min_count: int) -> dict[tuple, int]:
    counts = Counter()
    for lang, text in rows:
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").translate(ASCII_LOWER)
        ):
            words = re.findall(r"[^\x20\x09]+", segment)
            for start in range(len(words)):
                for end in range(start, min(start + 5, len(words)) + 1):
                    counts[
                        "und" if lang is None else lang, " ".join(words[start:end])
                    ] += 1
    return {phrase: count for phrase, count in counts.items() if count >= min_count}


def reference_collocations(
    rows: list[tuple], min_count: int, top_k: int
) -> list[tuple]:
    counts = reference_counts(rows, min_count)
    ranked = []
    for lang in sorted({lang for lang, _ in counts}):
        freqs, scored = {
            phrase: n
            for (phrase_lang, phrase), n in counts.items()
            if phrase_lang == lang
        }, []
        for phrase, count in freqs.items():
            containing_phrases = (
                other
                for other in freqs
                if other != phrase and f" {phrase} " in f" {other} "
            )
            if len(words := phrase.split(" ")) > 1 and all(
                freqs[other] < count for other in containing_phrases
            ):
                split_counts = [
                    (freqs[" ".join(words[:k])], freqs[" ".join(words[k:])])
                    for k in range(1, len(words))
                ]
                scores = [
                    1000 * count * freqs[""] // (left * right)
                    for left, right in split_counts
                ]
                split_index = scores.index(min(scores))
                scored.append(
                    (
                        phrase,
                        count,
                        *split_counts[split_index],
                        freqs[""],
                        scores[split_index],
                        split_index + 1,
                    )
                )
        scored.sort(key=lambda row: (-row[5], -row[1], row[0].encode()))
        ranked += [(lang, rank, *row) for rank, row in enumerate(scored[:top_k], 1)]
    return ranked


def make_edge_case_corpus() -> list[tuple]:
    rng = random.Random(0)
    fragments = [
        "a ",
        "A ",
        "b\t",
        "É ",
        "é ",
        "c-d ",
        "x y ",
        ". ",
        ",",
        "\r\n",
        "New York City ",
    ]
    rows = [
        (
            rng.choice(["en", "de", "und", None, "", "a b"]),
            "".join(rng.choices(fragments, k=90)),
        )
        for _ in range(60)
    ]
    duplicate_rows = [("en", f"one two three four five six {'w' * 300} end")] * 5
    return [
        *rows,
        *duplicate_rows,
        ("fr", None),
        ("fr", ""),
        ("la", "ha " * 40),
        ("es", make_prose(1, 9000)),
    ]


def test_ranking_matches_reference_on_edge_cases(table, as_if_large):
    result_df = top_collocations(
        table(TEXTS_SCHEMA, make_edge_case_corpus()), top=40, min_count=3
    )
    assert collect_sorted_rows(result_df) == reference_collocations(
        make_edge_case_corpus(), 3, 40
    )


def test_counts_are_exact_with_full_trie_saturated_sieve_and_sliced_texts(
    table, monkeypatch
):
    monkeypatch.setattr(collocations, "SLICE_BYTES", 1000)
    monkeypatch.setattr(sieve, "MOST_BITS", 256)
    result_df = count_phrases(
        table(TEXTS_SCHEMA, make_edge_case_corpus()), min_count=3, trie_phrases=50
    )
    assert {row[:2]: row[2] for row in result_df.collect()} == reference_counts(
        make_edge_case_corpus(), 3
    )


def test_counts_come_from_trie_accepting_states(table, monkeypatch):
    def build_trie_with_reversed_states(symbols, lengths):
        trie, accepting_states = build_trie(symbols, lengths)
        return trie, accepting_states[::-1]

    monkeypatch.setattr(collocations, "build_trie", build_trie_with_reversed_states)
    result_df = count_phrases(
        table(TEXTS_SCHEMA, [("en", "a a a b")]), min_count=1, longest=1
    )
    assert collect_sorted_rows(result_df, "phrase", "count") == [
        ("", 4),
        ("a", 1),
        ("b", 3),
    ]


def test_products_beyond_64_bits_are_exact_and_ties_use_first_split(spark):
    total_words = 9 * 10**15 + 1
    phrase_count = 10**13 + 7
    unigram_count = 3 * 10**14 + 11
    counts = {
        "": total_words,
        "x": unigram_count,
        "y": unigram_count,
        "x y": unigram_count - 1,
        "y x": unigram_count - 1,
        "x y x": phrase_count,
    }
    rows = [("en", *entry) for entry in counts.items()]
    scored_df = score_phrases(
        spark.createDataFrame(rows, "lang string, phrase string, count bigint")
    )
    actual = collect_sorted_rows(scored_df.filter("phrase = 'x y x'"), "score", "cut")
    assert actual == [
        (1000 * phrase_count * total_words // (unigram_count * (unigram_count - 1)), 1)
    ]


def test_empty_input_returns_no_rows(table):
    assert top_collocations(table(TEXTS_SCHEMA, []), longest=2).collect() == []


@settings(deadline=None, database=None)
@given(
    st.sets(
        st.lists(st.integers(0, 300), min_size=1, max_size=4).map(tuple), min_size=1
    )
)
def test_trie_contains_exactly_the_prefixes_of_its_sequences(sequences):
    sequences = sorted(sequences)
    trie, accepting_states = build_trie(
        np.concatenate(sequences), np.array([*map(len, sequences)])
    )
    alphabet = np.arange(-1, max(map(max, sequences)) + 1)
    state_by_prefix = {}
    frontier = [((), ROOT)]
    while frontier:
        prefix, state = frontier.pop()
        matched, next_states = trie.advance(np.full(len(alphabet), state), alphabet)
        children = [
            ((*prefix, symbol), next_state)
            for symbol, next_state in zip(alphabet[matched], next_states, strict=True)
        ]
        state_by_prefix.update(children)
        frontier += children
    assert set(state_by_prefix) == {
        sequence[:n] for sequence in sequences for n in range(1, 5)
    }
    assert [
        state_by_prefix[sequence] for sequence in sequences
    ] == accepting_states.tolist()
    assert len(set(state_by_prefix.values())) == len(state_by_prefix)
