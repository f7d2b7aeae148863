"""Counts of pairs of longs, serialized so that Spark shuffles blocks instead of individual pairs.

Pairs are assigned to blocks by *symbol*. A symbol is either a frequency rank, from 0 up to some
bound, or a negative 62-bit hash, in which case its block id is also negative. Within a row, pairs
are sorted, symbols are run-length encoded, and each column uses the narrowest type that fits.

The number of blocks grows with the data, but a task never spreads its pairs over more than
``FAN_OUT`` rows per sign. Beyond that, it groups them into *ranges* of adjacent blocks. Further
shuffles split the ranges as in a radix sort, partially aggregating at each level.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartferry.llm.arrays import Batches, flatten_bytes
from cartferry.llm.steps import settle
from cartferry.sources.sizes import get_shuffle_partitions

PAIR_COUNTS_SCHEMA = """
    block bigint, size bigint, runs bigint, symbols binary, lengths binary, others binary,
    counts binary"""

FAN_OUT = 512

# Maximum size of one salted split of a hot block, as a multiple of the average task load.
MOST_LOADS = 8

# Number of new pairs a task buffers for a block before aggregating them.
PAIRS_AT_ONCE = 1 << 20


class PairCounts(NamedTuple):
    """Co-occurrence counts of ``(symbol, other)`` pairs."""

    symbols: np.ndarray
    others: np.ndarray
    counts: np.ndarray

    def take(self, mask: np.ndarray) -> PairCounts:
        indices = np.flatnonzero(mask)
        return PairCounts(*(column[indices] for column in self))


def serialize_counts(partials: Sequence[PairCounts], blocks: int) -> Batches:
    """Sum partial counts into ``PAIR_COUNTS_SCHEMA`` rows, using ``blocks`` blocks per sign."""
    if any(len(pair_counts.counts) for pair_counts in partials):
        yield from serialize_sorted_counts(_sum_pair_counts(partials, blocks), blocks)


def serialize_sorted_counts(
    pair_counts: PairCounts, blocks: int, width: int | None = None
) -> Batches:
    """Like ``serialize_counts``, for distinct pairs sorted by block, symbol and other value.

    Each row holds a range of ``width`` blocks, defaulting to the width that ``merge`` expects.
    """
    if len(pair_counts.counts):
        symbols, symbol_offsets = runs(pair_counts.symbols)
        range_ids, range_offsets = runs(
            _block_ids(symbols, blocks) // (width or _block_range_widths(blocks)[0])
        )
        columns = {
            "block": range_ids,
            "size": np.diff(symbol_offsets[range_offsets]),
            "runs": np.diff(range_offsets),
            "symbols": _to_binary_array(symbols, range_offsets),
            "lengths": _to_binary_array(np.diff(symbol_offsets), range_offsets),
            "others": _to_binary_array(
                pair_counts.others, symbol_offsets[range_offsets]
            ),
            "counts": _to_binary_array(
                pair_counts.counts, symbol_offsets[range_offsets]
            ),
        }
        yield pa.record_batch(columns)


def tally_of(rows: pa.RecordBatch) -> PairCounts:
    """Deserialize ``PAIR_COUNTS_SCHEMA`` rows and concatenate their pairs."""
    symbols, lengths = (
        _decode_longs(rows[name], rows["runs"]) for name in ("symbols", "lengths")
    )
    others, counts = (
        _decode_longs(rows[name], rows["size"]) for name in ("others", "counts")
    )
    return PairCounts(symbols.repeat(lengths), others, counts)


def group_by_block(batches: Batches) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Group consecutive ``PAIR_COUNTS_SCHEMA`` rows by block, yielding the block id and rows."""

    def split_by_block() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in filter(len, batches):
            block_ids, offsets = runs(batch["block"].to_numpy())
            for block, (start, end) in zip(
                block_ids.tolist(), pairwise(offsets), strict=True
            ):
                yield block, batch[start:end]

    return (
        (block, map(itemgetter(1), group))
        for block, group in groupby(split_by_block(), itemgetter(0))
    )


def repartition_by_block(
    counts_df: DataFrame, num_salts: Column | int = 1
) -> DataFrame:
    """Repartition and sort by block, salting each block across up to ``num_salts`` tasks.

    A task processes its blocks sequentially, so it can be assigned any number of them.
    """
    salt = F.spark_partition_id() % num_salts
    return counts_df.repartition("block", salt).sortWithinPartitions("block")


def shuffle_counts(
    counts_df: DataFrame,
    blocks: int,
    hot_block_salts: Column | int = 1,
    into: DataFrame | None = None,
) -> DataFrame:
    """Split ``serialize_counts`` output into individual blocks and repartition by block.

    ``into`` is an optional earlier ``merge`` result to add the counts to.
    """
    for width, next_width in pairwise(_block_range_widths(blocks)):
        num_salts = hot_block_salts + get_shuffle_partitions(counts_df) * width // (
            2 * blocks
        )
        counts_df = repartition_by_block(counts_df, num_salts).mapInArrow(
            partial(_merge_batches, blocks, next_width), PAIR_COUNTS_SCHEMA
        )
    return repartition_by_block(
        counts_df if into is None else counts_df.union(into), hot_block_salts
    )


def sum_by_block(batches: Batches, blocks: int) -> Iterator[PairCounts]:
    """Sum the counts of each block in a partition. A multi-block range may yield partial sums."""
    for _, rows in group_by_block(batches):
        partials, num_buffered = [], 0
        for pair_counts in map(tally_of, rows):
            if num_buffered >= PAIRS_AT_ONCE:
                partials = [_sum_pair_counts(partials, blocks)]
                num_buffered = 0
                if len(runs(_block_ids(runs(partials[0].symbols)[0], blocks))[0]) > 1:
                    yield partials.pop()
            partials.append(pair_counts)
            num_buffered += len(pair_counts.counts)
        yield _sum_pair_counts(partials, blocks)


def merge(
    counts_df: DataFrame,
    blocks: int,
    hot_block_salts: Column | int = 1,
    into: DataFrame | None = None,
) -> DataFrame:
    """Run ``shuffle_counts`` and aggregate to one row of distinct pairs per split of each block."""
    shuffled_df = shuffle_counts(counts_df, blocks, hot_block_salts, into)
    return shuffled_df.mapInArrow(
        partial(_merge_batches, blocks, 1), PAIR_COUNTS_SCHEMA
    )


def merge_by_frequency(
    counts_df: DataFrame, blocks: int, partition_col: Column
) -> DataFrame:
    """Merge counts to one row per block and materialize them partitioned by ``partition_col``.

    Assumes one pair per symbol occurrence, so the symbol of rank ``r`` has at most ``1 / r`` of all
    pairs. The first blocks are therefore hot and are aggregated in two stages: they are salted so
    that no task is overloaded, and then the partial sums are merged.
    """
    skew_factor = get_shuffle_partitions(counts_df) / MOST_LOADS
    num_salts = F.when(
        F.col("block") >= 0, F.ceil(skew_factor / (F.col("block") + 1))
    ).otherwise(1)
    merged_df = merge(counts_df, blocks, num_salts).withColumn(
        "shelf", F.when(num_salts == 1, partition_col)
    )
    merged_df = settle(merged_df, "shelf")
    if skew_factor <= 1:
        return merged_df
    hot_blocks_df = repartition_by_block(merged_df.filter("shelf IS NULL")).mapInArrow(
        partial(_merge_batches, blocks, 1), PAIR_COUNTS_SCHEMA
    )
    return merged_df.filter("shelf IS NOT NULL").union(
        settle(hot_blocks_df.withColumn("shelf", partition_col), "shelf")
    )


def runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Run-length encode an array into run values and boundary offsets, including both ends."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    offsets = np.flatnonzero(is_boundary)
    return values[offsets[:-1]], offsets


def _block_range_widths(blocks: int) -> list[int]:
    levels = max(1, math.ceil(math.log(blocks, FAN_OUT)))
    return [
        math.ceil(blocks ** (1 / levels)) ** level for level in reversed(range(levels))
    ]


def _block_ids(symbols: np.ndarray, blocks: int) -> np.ndarray:
    return np.where(symbols < 0, symbols // ((1 << 62) // blocks + 1), symbols % blocks)


def _merge_batches(blocks: int, width: int, batches: Batches) -> Batches:
    for totals in sum_by_block(batches, blocks):
        yield from serialize_sorted_counts(totals, blocks, width)


def _sum_pair_counts(partials: Sequence[PairCounts], blocks: int) -> PairCounts:
    """Sum counts per pair, sort by block, symbol and other value, and drop zero totals."""
    symbols, others, counts = map(np.concatenate, zip(*partials, strict=True))
    symbols, offsets = runs(symbols)
    (symbols, keys), (values, others) = _factorize(symbols, blocks), _factorize(
        others, 1
    )
    keys = keys.repeat(np.diff(offsets))
    value_bits = len(values).bit_length()
    index_bits = len(keys).bit_length()
    keys <<= value_bits
    keys |= others
    if len(symbols).bit_length() + value_bits + index_bits < 64:
        # Sorting keys with their indices packed into the low bits is much faster than ``argsort``.
        keys = np.sort(keys << index_bits | np.arange(len(keys)))
        keys, order = keys >> index_bits, keys & (1 << index_bits) - 1
    else:
        keys = keys[order := np.argsort(keys)]
    keys, offsets = runs(keys)
    counts = np.diff(np.cumsum(counts[order])[offsets[1:] - 1], prepend=0)
    totals = PairCounts(
        symbols[keys >> value_bits], values[keys & (1 << value_bits) - 1], counts
    )
    return totals if counts.all() else totals.take(counts)


def _factorize(values: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a dictionary of values sorted by block and value, and each input's index into it."""
    hash_positions = np.flatnonzero(values < 0)
    if blocks == 1 and not len(hash_positions):
        return np.arange(values.max() + 1), values
    encoded = pa.array(values[hash_positions]).dictionary_encode()
    hashes = encoded.dictionary.to_numpy()
    # Negative indices count from the end, so one lookup table serves both ranks and hashes.
    codes = values.copy()
    codes[hash_positions] = encoded.indices.to_numpy() - len(hashes)
    rank_bound = max(codes.max() + 1, 0)
    present = np.zeros(rank_bound + len(hashes), bool)
    code_to_index = np.empty(rank_bound + len(hashes), np.int64)
    present[codes] = True
    ranks = np.flatnonzero(present[:rank_bound])
    order = np.argsort(hashes)
    ranks = (
        np.sort(ranks % blocks * rank_bound + ranks) % max(rank_bound, 1)
        if blocks > 1
        else ranks
    )
    code_to_index[np.append(order - len(hashes), ranks)] = np.arange(
        len(hashes) + len(ranks)
    )
    return np.append(hashes[order], ranks), code_to_index[codes]


def _to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    downcast = values.astype(
        np.min_scalar_type(min(int(values.min()), ~int(values.max())))
    )
    buffers = (offsets * downcast.itemsize).astype(np.int32), downcast
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, *map(pa.py_buffer, buffers)]
    )


def _decode_longs(column: pa.Array, sizes: pa.Array) -> np.ndarray:
    (data, offsets), sizes = flatten_bytes(column), sizes.to_numpy()
    widths = np.diff(offsets) // sizes
    if len(distinct_widths := np.unique(widths)) == 1:
        return data.view(f"i{widths[0]}").astype(np.int64)
    values = np.empty(sizes.sum(), np.int64)
    for width in distinct_widths:
        data, _ = flatten_bytes(column.filter(widths == width))
        values[np.repeat(widths == width, sizes)] = data.view(f"i{width}")
    return values
