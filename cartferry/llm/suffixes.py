"""Task-local part of the suffix sort. See ``repeats`` for the full algorithm."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from cartferry.llm.arrays import HASH_MULTIPLIER, hash_uint64

DIGIT_BYTES = 8

# Number of suffixes split into runs at a time, regardless of text length.
CHUNK_SIZE = 1 << 16


class SuffixRuns(NamedTuple):
    """Runs of consecutive suffixes whose windows share one minimizer (``anchor``) occurrence."""

    row: np.ndarray
    start: np.ndarray
    """Offset of the first suffix in the concatenated bytes of all rows."""
    suffixes: np.ndarray
    anchor: np.ndarray


def split_suffix_runs(
    data: np.ndarray, offsets: np.ndarray, window_size: int, minimizer_width: int
) -> Iterator[SuffixRuns]:
    """Yield runs covering every suffix that has a full window within its row.

    A window's minimizer is the smallest hash among its substrings of ``minimizer_width`` bytes. It
    depends only on the window's contents, so equal windows have equal minimizers. A run ends when
    the minimizer's first occurrence slides out of the window. That occurrence is therefore at a
    different offset in each window of a run, so no two windows in a run are equal.
    """
    row_bounds = np.union1d(offsets, offsets - window_size + 1)
    for chunk_start in range(0, len(data) - window_size + 1, CHUNK_SIZE):
        hashes = _substring_hashes(
            data[chunk_start : chunk_start + CHUNK_SIZE + window_size - 1],
            minimizer_width,
        )
        minimizers = hashes
        for shift in _doubling_shifts(window_size - minimizer_width + 1):
            minimizers = np.minimum(minimizers[:-shift], minimizers[shift:])
        num_windows = len(minimizers)
        is_boundary = np.ones(num_windows + 1, bool)
        is_boundary[1:-1] = (minimizers[1:] != minimizers[:-1]) | (
            hashes[: num_windows - 1] == minimizers[:-1]
        )
        is_boundary[
            row_bounds[
                slice(
                    *np.searchsorted(
                        row_bounds, [chunk_start, chunk_start + num_windows]
                    )
                )
            ]
            - chunk_start
        ] = True

        bounds = np.flatnonzero(is_boundary)
        starts = bounds[:-1] + chunk_start
        rows = np.searchsorted(offsets, starts, "right") - 1
        has_full_window = starts + window_size <= offsets[rows + 1]
        columns = rows, starts, np.diff(bounds), minimizers[bounds[:-1]].view(np.int64)
        yield SuffixRuns(*(column[has_full_window] for column in columns))


def find_duplicate_suffixes(
    data: np.ndarray, suffixes: np.ndarray, buckets: np.ndarray, prefix_length: int
) -> np.ndarray:
    """Return sorted suffixes whose first ``prefix_length`` bytes match another in their bucket.

    Uses a most-significant-digit radix sort that stops at ``prefix_length``. Each pass sorts the
    groups by their next digit, splits them where it changes and drops singleton groups.
    Suffixes in the same bucket must be contiguous.
    """
    padded = np.concatenate([data, np.zeros(DIGIT_BYTES, np.uint8)])
    digit_at = np.ndarray(len(data), ">u8", padded, strides=(1,)).astype(np.uint64)
    suffixes = suffixes.copy()
    is_group_start = np.ones(len(suffixes), bool)
    is_group_start[1:] = buckets[1:] != buckets[:-1]
    for offset in range(0, prefix_length, DIGIT_BYTES):
        if not len(suffixes):
            break
        digits = digit_at[offset:][suffixes]
        if (excess_bytes := offset + DIGIT_BYTES - prefix_length) > 0:
            digits >>= np.uint64(8 * excess_bytes)
        group_ids = np.cumsum(is_group_start)
        needs_split = np.zeros(group_ids[-1] + 1, bool)
        needs_split[
            group_ids[1:][(digits[1:] != digits[:-1]) & ~is_group_start[1:]]
        ] = True
        to_sort = np.flatnonzero(needs_split[group_ids])
        order = to_sort[np.lexsort((digits[to_sort], group_ids[to_sort]))]
        suffixes[to_sort], digits[to_sort] = suffixes[order], digits[order]

        is_group_start[1:] |= digits[1:] != digits[:-1]
        has_duplicate = ~(is_group_start & np.append(is_group_start[1:], True))
        suffixes = suffixes[has_duplicate]
        is_group_start = is_group_start[has_duplicate]
    return suffixes


def _substring_hashes(data: np.ndarray, width: int) -> np.ndarray:
    shifts = list(_doubling_shifts(width))
    multipliers = hash_uint64(
        np.arange(1, len(shifts) + 1, dtype=np.uint64)
    ) | np.uint64(1)
    hashes = data.astype(np.uint64)
    for shift, multiplier in zip(shifts, multipliers, strict=True):
        combined = hashes[:-shift] * multiplier
        combined += hashes[shift:]
        hashes = combined
    return hashes * HASH_MULTIPLIER


def _doubling_shifts(width: int) -> Iterator[int]:
    """Yield the shifts that grow a span from 1 to ``width`` by combining it with a shifted copy."""
    span = 1
    while span < width:
        yield min(span, width - span)
        span *= 2
