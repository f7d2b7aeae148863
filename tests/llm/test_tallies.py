"""Tests for serialized pair counts against an in-memory Counter."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from cartferry.llm import tallies
from cartferry.llm.tallies import (
    PAIR_COUNTS_SCHEMA,
    PairCounts,
    merge_by_frequency,
    serialize_counts,
    tally_of,
)


def make_skewed_tally(seed: int, n_pairs: int = 3000) -> PairCounts:
    """Generate pair counts over ranks and hashes, with over a third of the pairs on the top rank."""
    rng = np.random.default_rng(seed)
    hashes = -np.random.default_rng(0).integers(1, 1 << 62, 500)
    symbols = np.append(rng.zipf(2.0, 1000) % 100_000 - 1, hashes)
    return PairCounts(
        *rng.choice(symbols, (2, n_pairs)), rng.integers(-2, 300, n_pairs)
    )


def sum_pair_counts(*partial_counts: PairCounts) -> dict:
    totals = Counter()
    for symbol, other_symbol, count in zip(
        *map(np.concatenate, zip(*partial_counts, strict=True)), strict=True
    ):
        totals[symbol, other_symbol] += count
    return {pair: count for pair, count in totals.items() if count}


def test_rows_per_batch_are_bounded_for_any_block_count():
    hashes = -np.random.default_rng(0).integers(1, 1 << 62, 50_000)
    pair_counts = PairCounts(
        np.append(np.arange(50_000), hashes), *np.ones((2, 100_000), np.int64)
    )
    for n_blocks in (1, 213, 13_001, 40_000_001):
        (batch,) = serialize_counts([pair_counts], n_blocks)
        assert len(batch) <= 2 * tallies.FAN_OUT
        assert sum_pair_counts(tally_of(batch)) == sum_pair_counts(pair_counts)


def test_merges_skewed_partial_counts_into_one_row_per_block(spark, monkeypatch):
    limits = {"FAN_OUT": 3, "MOST_LOADS": 1, "PAIRS_AT_ONCE": 100}
    for name, value in limits.items():
        monkeypatch.setattr(tallies, name, value)
    partial_counts = [make_skewed_tally(seed) for seed in range(8)]
    serialized = pa.Table.from_batches(
        batch for counts in partial_counts for batch in serialize_counts([counts], 11)
    )
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    merged = merge_by_frequency(
        session.createDataFrame(serialized, PAIR_COUNTS_SCHEMA), 11, F.lit(0)
    ).toArrow()
    assert sorted(merged["block"].to_pylist()) == list(range(-11, 11))
    assert sum_pair_counts(*map(tally_of, merged.to_batches())) == sum_pair_counts(
        *partial_counts
    )
    assert sum(merged["size"].to_pylist()) == len(sum_pair_counts(*partial_counts))
