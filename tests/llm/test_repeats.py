"""Tests for duplicate substring removal against a brute-force sliding-window count."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartferry.llm.repeats import remove_repeats, strip_repeats
from cartferry.llm.suffixes import split_suffix_runs, find_duplicate_suffixes
from tests.llm.support import make_prose
from tests.support import get_physical_plan, collect_sorted_rows, count_shuffled_rows

SMALL_ALPHABET_BYTES = st.text("ab\0", max_size=60).map(str.encode)


def brute_force_dedup(texts: list[str | None], window: int) -> list[tuple]:
    """Return the duplicate spans and remaining bytes for each text."""
    encoded = [(text or "").encode() for text in texts]
    window_starts = [range(len(data) - window + 1) for data in encoded]
    counts = Counter(
        d[pos : pos + window]
        for d, starts in zip(encoded, window_starts)
        for pos in starts
    )
    results = []
    for data, starts in zip(encoded, window_starts, strict=True):
        duplicate_mask = bytearray(len(data))
        for pos in starts:
            if counts[data[pos : pos + window]] > 1:
                duplicate_mask[pos : pos + window] = b"x" * window
        spans = tuple(match.span() for match in re.finditer(b"x+", duplicate_mask))
        results.append(
            (
                spans,
                bytes(
                    byte
                    for byte, is_duplicate in zip(data, duplicate_mask)
                    if not is_duplicate
                ),
            )
        )
    return results


def assert_matches_brute_force(docs, rows, window, **options):
    expected = brute_force_dedup([text for _, text in rows], window)
    result_df = remove_repeats(docs(rows), window, **options).select(
        "row.doc_id", "spans", "kept"
    )
    assert Counter(
        (doc_id, tuple(map(tuple, spans)), bytes(remaining))
        for doc_id, spans, remaining in result_df.collect()
    ) == Counter(
        (doc_id, *result) for (doc_id, _), result in zip(rows, expected, strict=True)
    )


def test_removes_only_duplicate_windows_from_edge_case_rows(docs):
    digits = "".join(map(str, range(1000, 1100)))
    passage = make_prose(0, 60)
    rows = [
        *(
            (doc_id, f"{make_prose(doc_id, 40)} {passage} {make_prose(-doc_id, 9)}")
            for doc_id in range(1, 6)
        ),
        (10, f"a{digits[:200]}a"),
        (11, f"b{digits[:200]}b"),
        (12, f"c{digits[201:]}c"),
        (13, f"d{digits[201:]}d"),
        (14, "z" * 200),
        (15, "y" * 201),
        (16, f"{make_prose(16, 40)} twice {make_prose(16, 40)}"),
        (
            17,
            f"{make_prose(17, 30_000)} {passage} {make_prose(18, 9_000)} {'é' * 40_000}",
        ),
        *[(20, make_prose(20, 50))] * 2,
        (20, make_prose(21, 50)),
        (None, f"{make_prose(22, 50)} {passage}"),
        (-1, make_prose(23, 50)),
        (None, None),
        (30, None),
        (31, ""),
    ]
    assert_matches_brute_force(docs, rows, 200)


def test_repartitions_oversized_buckets_without_data_loss(docs, as_if_large):
    rng = random.Random(0)
    fragments = [
        "".join(rng.choices("abc", k=length)) for length in (3, 9, 14, 26, 29, 45)
    ]
    rows = [
        (doc_id, "".join(rng.choices([*fragments, *"wxyz"], k=9)))
        for doc_id in range(150)
    ]
    assert_matches_brute_force(docs, rows, 30, bucket_runs=2)


def test_shuffles_only_texts_with_duplicate_spans(
    docs, only_tiny_broadcasts, monkeypatch
):
    monkeypatch.setattr("cartferry.llm.repeats.INPUT_BYTES_PER_LANE", 5000)
    rows = [(doc_id, make_prose(doc_id, 60)) for doc_id in range(1, 200)]
    rows += [(doc_id, f"{doc_id} {make_prose(0, 60)}") for doc_id in (300, 400)]
    assert count_shuffled_rows(remove_repeats(docs(rows)), "row") == 2
    assert_matches_brute_force(docs, rows, 200)


def test_strip_repeats_preserves_schema_and_character_boundaries(docs):
    # The two accented letters share their first UTF-8 byte, so the duplicate span ends mid-character.
    rows = [
        (1, "one 0123456789é two"),
        (2, "six.0123456789è ten"),
        (3, "0123456789"),
        (4, None),
    ]
    input_df = docs([*rows, (5, "", "s", 99)])
    stripped_df = strip_repeats(input_df, window=10)
    assert stripped_df.dtypes == input_df.dtypes
    assert get_physical_plan(stripped_df).count("ArrowEvalPython") == 1
    assert collect_sorted_rows(stripped_df, "doc_id", "text", "n_chars", "spans") == [
        (1, "one  two", 8, "mine"),
        (2, "six. ten", 8, "mine"),
        (4, None, None, "mine"),
        (5, "", 99, "mine"),
    ]


def test_handles_empty_input_and_rejects_window_under_two_bytes(docs):
    assert remove_repeats(docs([])).collect() == []
    with pytest.raises(ValueError, match="two bytes"):
        remove_repeats(docs([]), window=1)


@settings(deadline=None, database=None)
@given(SMALL_ALPHABET_BYTES.filter(len), st.integers(1, 20))
def test_radix_sort_returns_only_duplicate_suffixes_in_order(data, depth):
    windows = [data[pos : pos + depth] for pos in range(len(data) - depth + 1)]
    suffixes = np.arange(len(windows))
    duplicates = find_duplicate_suffixes(
        np.frombuffer(data, np.uint8), suffixes, np.zeros_like(suffixes), depth
    )
    assert [windows[pos] for pos in duplicates] == sorted(
        w for w in windows if windows.count(w) > 1
    )


@settings(deadline=None, database=None)
@given(st.lists(SMALL_ALPHABET_BYTES, max_size=5), st.integers(1, 6), st.integers(0, 9))
def test_runs_cover_each_window_once_and_equal_windows_share_anchor(
    texts, anchor_width, extra_width
):
    window = anchor_width + extra_width
    data = b"".join(texts)
    offsets = np.cumsum([0, *map(len, texts)])
    anchors, seen = {}, []
    for runs in split_suffix_runs(
        np.frombuffer(data, np.uint8), offsets, window, anchor_width
    ):
        for row, start, count, anchor in zip(*runs, strict=True):
            windows = [data[pos : pos + window] for pos in range(start, start + count)]
            assert len(set(windows)) == count
            assert all(anchors.setdefault(w, anchor) == anchor for w in windows)
            seen += [(row, pos - offsets[row]) for pos in range(start, start + count)]
    assert seen == [
        (n, pos)
        for n, text in enumerate(texts)
        for pos in range(len(text) - window + 1)
    ]
