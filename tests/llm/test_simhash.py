"""Tests for SimHash near-duplicate grouping against a brute-force pairwise comparison."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from cartferry.llm import simhash
from tests.llm.support import make_prose, split_words
from tests.support import collect_sorted_rows

UINT64_STRATEGY = st.integers(0, 2**64 - 1)


def reference_fingerprint(text: str | None) -> int:
    words = split_words(text)
    shingles = [
        " ".join(words[pos : pos + 4])
        for pos in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def signed(value: int) -> int:
    return value - (value >> 63 << 64)


def find_connected_components(nodes, edges) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components |= dict.fromkeys(
                components[a] | components[b], components[a] | components[b]
            )
    return components


def find_close_pairs(fingerprints, max_bits=4):
    pairs = itertools.combinations(fingerprints, 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_bits]


def test_assigns_fingerprint_and_min_doc_id_in_group_to_edge_case_rows(docs):
    long_text = make_prose(1, 20_000)
    rows = [
        (9, long_text),
        (4, long_text.replace(" ", "\t\n ", 50).replace("k", "K")),
        (7, f"{long_text} with a new end"),
        *[(5, make_prose(2, 30))] * 2,
        (5, make_prose(3, 30)),
        (None, make_prose(2, 30)),
        (None, "only É here"),
        (11, "two words"),
        (12, "a tie in every bit"),
        (22, None),
        (21, ""),
        (23, " \x0b\r"),
    ]
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    groups = find_connected_components(
        fingerprints, find_close_pairs(set(fingerprints))
    )
    expected = []
    for (doc_id, _), fingerprint in zip(rows, fingerprints, strict=True):
        member_ids = [
            other_id
            for (other_id, _), fp in zip(rows, fingerprints)
            if fp in groups[fingerprint]
        ]
        expected.append(
            (
                doc_id,
                signed(fingerprint),
                min(set(member_ids) - {None}, default=None),
                len(member_ids),
            )
        )
    assert Counter(
        collect_sorted_rows(simhash.find_near_duplicate_groups(docs(rows)))
    ) == Counter(expected)
    assert (7, signed(fingerprints[2]), 4, 3) in expected


def test_deduplication_keeps_one_row_per_group(docs):
    duplicate_text = make_prose(1, 40)
    rows = [
        (3, duplicate_text),
        (2, duplicate_text, "a"),
        (2, duplicate_text, "b"),
        (None, duplicate_text),
        (None, "x"),
    ]
    input_df = docs([*rows, (8, None), (9, "")])
    deduplicated_df = simhash.drop_near_duplicates(input_df)
    assert deduplicated_df.dtypes == input_df.dtypes
    assert collect_sorted_rows(deduplicated_df, "doc_id", "fingerprint") == [
        (None, "mine"),
        (2, "mine"),
        (8, "mine"),
    ]


@pytest.mark.parametrize(("max_bits", "tile_points"), [(4, 16), (4, 1), (7, 1024)])
def test_grid_join_components_match_brute_force(table, max_bits, tile_points):
    rng = random.Random(max_bits)
    fingerprints = [rng.getrandbits(64) for _ in range(300)]
    for _ in range(200):
        flipped_bits = rng.sample(range(64), rng.randint(1, max_bits + 2))
        fingerprints.append(
            rng.choice(fingerprints[295:]) ^ sum(1 << bit for bit in flipped_bits)
        )
    fingerprints = set(map(signed, fingerprints))
    fingerprints_df = table("fingerprint bigint", [(fp,) for fp in fingerprints])
    edges = collect_sorted_rows(
        simhash.build_spanning_edges(fingerprints_df, max_bits, tile_points)
    )
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_close_pairs(fingerprints, max_bits)
    )


def test_empty_input_returns_no_rows(docs):
    assert simhash.drop_near_duplicates(docs([])).collect() == []


@settings(deadline=None, database=None)
@given(UINT64_STRATEGY, UINT64_STRATEGY)
def test_embedding_hamming_distance_equals_manhattan_distance_of_segment_counts(a, b):
    counts = [
        [(fp >> shift & 3).bit_count() for shift in range(0, 64, 2)] for fp in (a, b)
    ]
    embedded_a, embedded_b = (
        simhash.embed_fingerprints(np.array([signed(a), signed(b)]))
        .view(np.uint64)
        .tolist()
    )
    assert (
        (embedded_a ^ embedded_b).bit_count()
        == np.abs(np.subtract(*counts)).sum()
        <= (a ^ b).bit_count()
    )


@settings(deadline=None, database=None)
@given(
    UINT64_STRATEGY,
    st.sets(st.integers(0, 63), max_size=4),
    st.sampled_from([1, 10**6, 10**10]),
)
def test_close_fingerprints_share_grid_cell_at_any_corpus_size(
    a, flipped_bits, corpus_size
):
    b = a ^ sum(1 << bit for bit in flipped_bits)
    embedded_a, embedded_b = simhash.embed_fingerprints(
        np.array([signed(a), signed(b)])
    ).tolist()
    assert any(
        embedded_a & mask == embedded_b & mask
        for mask in simhash.select_grid_masks(corpus_size, 4)
    )
