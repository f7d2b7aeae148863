"""Vectorized word splitting on configurable delimiter bytes, with ASCII lowercasing."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cartferry.llm.arrays import HASH_MULTIPLIER, flatten_bytes, hash_uint64

SPACE, BREAK = b" \n"


class Words(NamedTuple):
    """Dictionary-encoded words. All but ``distinct`` have one entry per word, in reading order."""

    distinct: pa.Array
    place: np.ndarray
    """Index of the word in ``distinct``."""
    row: np.ndarray
    """Index of the text that contains the word."""
    continued: np.ndarray
    """Whether the next word follows in the same text, with no break between them."""


class WordSplitter:
    """Splits on ``spaces`` and ``breaks``, which together must include space and newline."""

    def __init__(self, spaces: bytes, breaks: bytes = b"") -> None:
        replacements = bytes([SPACE] * len(spaces) + [BREAK] * len(breaks))
        self._table = bytes.maketrans(spaces + breaks, replacements).lower()

    def __call__(self, texts: pa.Array) -> Words:
        data, offsets = flatten_bytes(texts)
        normalized = (
            np.insert(data, offsets[1:], SPACE).tobytes().translate(self._table)
        )
        codes = np.frombuffer(normalized, np.uint8)
        delimiter_offsets = np.flatnonzero((codes == SPACE) | (codes == BREAK))
        end_indices = np.flatnonzero(np.diff(delimiter_offsets, prepend=-1) > 1)
        ends = delimiter_offsets[end_indices]

        buffers = np.append(0, ends - end_indices), normalized.translate(
            None, bytes([SPACE, BREAK])
        )
        words = pa.Array.from_buffers(
            pa.large_binary(), len(ends), [None, *map(pa.py_buffer, buffers)]
        ).dictionary_encode()
        row_offsets = np.searchsorted(ends, offsets + np.arange(len(offsets)))
        row = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(row_offsets))
        is_break = codes[delimiter_offsets] == BREAK
        segment_ids = (np.cumsum(is_break, dtype=np.int32) - is_break)[
            end_indices
        ] + row
        continued = np.diff(segment_ids, append=-1) == 0
        return Words(words.dictionary, words.indices.to_numpy(), row, continued)


def word_hashes(words: pa.Array) -> np.ndarray:
    """Compute a fast polynomial hash of each word's bytes. Collisions are possible."""
    data, offsets = flatten_bytes(words)
    powers = np.cumprod(np.full(len(data) + 1, HASH_MULTIPLIER))
    prefix_sums = np.append(np.uint64(0), np.cumsum(data * powers[:-1]))
    inverse = np.uint64(pow(int(HASH_MULTIPLIER), -len(data) - 1, 1 << 64))
    aligned = np.diff(prefix_sums[offsets]) * powers[len(data) - offsets[:-1]] * inverse
    return hash_uint64(aligned + np.diff(offsets).astype(np.uint64))


class WordIndex:
    """Hash index over a fixed list of distinct words. Matches are verified by comparing bytes."""

    def __init__(self, words: pa.Array) -> None:
        self.words = words.cast(pa.large_binary())
        hashes = word_hashes(self.words)
        self._order = np.argsort(hashes)
        self._hashes = hashes[self._order]
        bits = len(words).bit_length() + 1
        self._shift = np.uint64(64 - bits)
        bucket_sizes = np.bincount(self._bucket(hashes), minlength=1 << bits)
        self._firsts = np.append(0, np.cumsum(bucket_sizes)).astype(np.int32)

    def __len__(self) -> int:
        return len(self.words)

    def places(self, words: pa.Array, hashes: np.ndarray | None = None) -> np.ndarray:
        """Return each word's index, or -1 if missing. Accepts precomputed ``word_hashes``."""
        words, indices = words.cast(pa.large_binary()), np.full(len(words), -1)
        hashes = word_hashes(words) if hashes is None else hashes
        buckets = self._bucket(hashes)
        pending = np.arange(len(words))
        cursors = self._firsts[buckets]
        ends = self._firsts[buckets + 1]
        while len(active := np.flatnonzero(cursors < ends)):
            pending = pending[active]
            cursors = cursors[active]
            ends = ends[active]
            hash_matches = np.flatnonzero(self._hashes[cursors] == hashes[pending])
            query_indices = pending[hash_matches]
            candidates = self._order[cursors[hash_matches]]
            is_match = pc.equal(
                words.take(query_indices), self.words.take(candidates)
            ).to_numpy(False)
            indices[query_indices[is_match]] = candidates[is_match]
            cursors = cursors + 1
        return indices

    def _bucket(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> self._shift).view(np.int64)
