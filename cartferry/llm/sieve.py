"""Apriori pruning: find the corpus positions that may start a frequent n-gram of each length.

An n-gram is frequent only if both of its (n-1)-grams are. This rule is applied level by level to
hashed *keys*. N-grams whose keys collide are counted together, so the counts are upper bounds:
false positives are possible, but a frequent n-gram is never pruned.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartferry.llm.arrays import (
    Batches,
    group_by_size,
    flatten_bytes,
    hash_uint64,
    split_batches,
)
from cartferry.llm.steps import settle
from cartferry.llm.tallies import (
    PAIR_COUNTS_SCHEMA,
    PairCounts,
    shuffle_counts,
    serialize_sorted_counts,
    sum_by_block,
)
from cartferry.llm.words import Words, word_hashes

# Bloom filter sizing: bits allocated per key, capped at 16 MiB per filter.
BITS_PER_KEY, MOST_BITS = 32, 1 << 27

# Setting these bits makes a key a negative (hashed) symbol, as defined in ``tallies``.
TOP_BITS = np.uint64(3 << 62)

CODE_BYTES_AT_ONCE = 1 << 20
KEYS_AT_ONCE = 1 << 20

# Key counts are partitioned into blocks; this is the approximate number of corpus words per block.
BLOCK_WORDS = 1 << 20


def encode_words(words: Words, groups: pa.Array) -> np.ndarray:
    """Hash each word and its text's group to a 32-bit code with ``continued`` in the lowest bit."""
    hashes = word_hashes(words.distinct)[words.place] ^ word_hashes(groups)[words.row]
    return (hashes >> np.uint64(33) << np.uint64(1)).astype(np.uint32) | words.continued


def filter_ngrams(
    codes: np.ndarray, filters: Sequence[np.ndarray | None]
) -> Iterator[tuple]:
    """For each length, yield the start positions and keys of n-grams that pass its Bloom filter.

    A ``None`` filter accepts all candidates.
    """
    starts = np.arange(len(codes))
    keys = hash_uint64((codes | 1).astype(np.uint64)) | TOP_BITS
    for length, bits in enumerate(filters, 1):
        if length > 1:
            extendable = np.flatnonzero(
                (np.diff(starts) == 1) & (codes[starts[:-1]] & 1 == 1)
            )
            starts = starts[extendable]
            keys = (
                hash_uint64(keys[extendable] + (codes[starts + length - 1] | 1))
                | TOP_BITS
            )
        if bits is not None:
            matches = np.flatnonzero(_might_contain(bits, keys))
            starts, keys = starts[matches], keys[matches]
        yield starts, keys


def find_frequent_keys(
    encoded_df: DataFrame, longest: int, min_count: int
) -> tuple[list[DataFrame], list[Broadcast]]:
    """Return the ``(key, count)`` rows reaching ``min_count`` and their Bloom filter, per length.

    Each row of ``encoded_df`` covers whole texts: ``codes`` holds the ``encode_words`` output and
    ``words`` holds the word count.
    """
    blocks = (encoded_df.agg(F.sum("words")).first()[0] or 0) // BLOCK_WORDS + 1
    level_dfs, filters = [], []
    for _ in range(longest):
        counts_df = encoded_df.mapInArrow(
            partial(_count_keys, [*filters], blocks), PAIR_COUNTS_SCHEMA
        )
        filter_frequent = partial(_filter_frequent_keys, blocks, min_count)
        level_dfs.append(
            settle(
                shuffle_counts(counts_df, blocks).mapInArrow(
                    filter_frequent, "key long, count long"
                )
            )
        )
        filters.append(_build_bloom_filter(level_dfs[-1]))
    return level_dfs, filters


def _build_bloom_filter(keys_df: DataFrame) -> Broadcast:
    """Build and broadcast a size-capped Bloom filter; each ``key`` sets two bits of one long."""
    num_longs = max(
        2, min(MOST_BITS, BITS_PER_KEY << keys_df.count().bit_length()) // 64
    )
    slot = F.shiftright("key", 32).bitwiseAND(num_longs - 1).alias("place")
    mask = F.bit_or(
        F.expr("shiftleft(1L, int(key & 63)) | shiftleft(1L, int(key >> 6 & 63))")
    )
    slot_masks = keys_df.groupBy(slot).agg(mask.alias("mask")).toArrow()
    bits = np.zeros(num_longs, np.int64)
    bits[slot_masks["place"].to_numpy()] = slot_masks["mask"].to_numpy()
    return keys_df.sparkSession.sparkContext.broadcast(bits.view(np.uint64))


def _might_contain(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return a mask of the keys that may be in a filter built by ``_build_bloom_filter``."""
    slot_masks = bits[keys.view(np.int64) >> 32 & len(bits) - 1]
    return slot_masks >> (keys & 63) & slot_masks >> (keys >> 6 & 63) & 1 == 1


def _count_keys(filters: list[Broadcast], blocks: int, batches: Batches) -> Batches:
    def generate_candidate_keys(batch: pa.RecordBatch) -> np.ndarray:
        codes = flatten_bytes(batch["codes"])[0].view(np.uint32)
        *_, (_, keys) = filter_ngrams(
            codes, [*(bloom_filter.value for bloom_filter in filters), None]
        )
        return keys.view(np.int64)

    key_arrays = map(
        generate_candidate_keys, split_batches(batches, "codes", CODE_BYTES_AT_ONCE)
    )
    for chunk in group_by_size(key_arrays, KEYS_AT_ONCE):
        keys, counts = np.unique(np.concatenate(chunk), return_counts=True)
        yield from serialize_sorted_counts(
            PairCounts(keys, np.zeros(len(keys), np.int8), counts), blocks
        )


def _filter_frequent_keys(blocks: int, min_count: int, batches: Batches) -> Batches:
    for totals in sum_by_block(batches, blocks):
        keys, _, counts = totals.take(totals.counts >= min_count)
        yield pa.record_batch([keys, counts], ["key", "count"])
