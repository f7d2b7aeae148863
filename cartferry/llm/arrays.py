"""Helpers for the Arrow batches and numpy arrays that tasks work on."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]

# An odd multiplier with well-spread bits: 2 ** 64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def hash_uint64(values: np.ndarray) -> np.ndarray:
    """A one-to-one hash of unsigned 64-bit values."""
    mixed = values * HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(32)
    return mixed * HASH_MULTIPLIER


def slice_by_size(sizes: np.ndarray, most: int) -> Iterator[slice]:
    """Consecutive slices in which the sizes add up to about that much."""
    firsts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // most, prepend=-1)
    ).tolist()
    return map(slice, firsts, [*firsts[1:], len(sizes)])


def slice_by_text_size(texts: pa.Array, most_bytes: int) -> Iterator[slice]:
    """Consecutive slices with about that much text each. A longer text is never cut."""
    return slice_by_size(
        pc.binary_length(texts).to_numpy().astype(np.int64) + 1, most_bytes
    )


def group_by_size(parts: Iterable[Sized], size: int) -> Iterator[list]:
    """The parts in lists whose lengths add up to about ``size``."""
    bunch, held = [], 0
    for part in parts:
        bunch.append(part)
        if (held := held + len(part)) >= size:
            yield bunch
            bunch, held = [], 0
    if bunch:
        yield bunch


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, most_bytes: int
) -> Batches:
    """The batches cut by the size of a text column, which bounds the arrays made from them."""
    for batch in batches:
        for rows in slice_by_text_size(batch[column], most_bytes):
            yield batch[rows]


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all values end to end, and the offsets before, between and after them."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of all ranges ``[start, start + length)``, end to end."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(lengths.sum())


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Consecutive values gathered into lists of the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """The rows scaled to length one; a row of zeros stays as it is."""
    norms = np.sqrt(np.einsum("ij,ij->i", matrix, matrix))
    return matrix / np.where(norms > 0, norms, 1)[:, None]


def append_columns(
    batch: pa.RecordBatch, **columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    """The batch with more columns at its end."""
    return pa.record_batch(
        [*batch.columns, *columns.values()], [*batch.schema.names, *columns]
    )
