"""Distributed exchange clustering of the symbols in a bigram table.

The objective follows Brown et al., "Class-based n-gram models of natural language" (1992): find the
classes that maximise the corpus likelihood under a class bigram model. The exchange algorithm
(Kneser and Ney, 1993) moves each symbol to the class with the largest likelihood gain. As in
Uszkoreit and Brants (2008), tasks run in parallel against the counts from the previous sweep, and
only a subset of the symbols moves at a time, which prevents oscillation.

Regardless of vocabulary size, each symbol is assigned individually using its *profile*: its
neighbour counts by class and side. *Head* symbols have ids starting at 0, and their classes are
sent to all tasks. The remaining *tail* symbols have negative ids and send their class to their
neighbours: once at the start, and then only as a delta when they move. A table (``heard``)
accumulates the updates each symbol has received. Profiles are built inside the task, only for the
symbols that may move, and are never stored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartferry.llm.arrays import Batches
from cartferry.llm.steps import frugal, settle
from cartferry.llm.tallies import (
    PAIR_COUNTS_SCHEMA,
    PairCounts,
    group_by_block,
    repartition_by_block,
    merge,
    merge_by_frequency,
    serialize_counts,
    serialize_sorted_counts,
    runs,
    tally_of,
)

# The symbol that starts and ends each text. Class 0 is reserved for it.
BOUNDARY = 0

# Number of symbols whose moves a task evaluates in one batch.
SYMBOLS_AT_ONCE = 2048


class _ClassState(NamedTuple):
    """Clustering state shared with every task."""

    count: int
    head: np.ndarray
    blocks: int

    @property
    def own(self) -> int:
        """The update key for a symbol's own class delta. Smaller keys encode class and side."""
        return 2 * self.count

    def at_first(self, symbols: np.ndarray) -> np.ndarray:
        """Return initial classes: one each for the most frequent symbols, the last for the rest."""
        return np.where(
            symbols < 0, self.count - 1, np.minimum(symbols, self.count - 1)
        )

    def of(self, symbols: np.ndarray, heard: PairCounts) -> np.ndarray:
        """Return a block's classes. ``symbols`` must be sorted and include all those in ``heard``."""
        classes = self.at_first(symbols)
        moves = heard.take(heard.others == self.own)
        classes[np.searchsorted(symbols, moves.symbols)] += moves.counts
        return classes


def count_contexts(sequence: np.ndarray, blocks: int) -> Batches:
    """Count the neighbours of each symbol in a sequence, as ``PAIR_COUNTS_SCHEMA`` batches.

    A neighbour is encoded as twice its id, plus one if it precedes the symbol. A bigram of a head
    and a tail symbol is stored under the tail symbol, which bounds the contexts of even the most
    frequent symbols.
    """
    first, second = sequence[:-1], sequence[1:]
    ones = np.ones(len(first), np.int8)
    sides = PairCounts(first, 2 * second, ones), PairCounts(second, 2 * first + 1, ones)
    yield from serialize_counts(
        [side.take((first >= 0) & (second >= 0)) for side in sides], blocks
    )
    yield from serialize_counts([side.take(side.symbols < 0) for side in sides], blocks)


def cluster_symbols(
    contexts: DataFrame, blocks: int, head_size: int, num_classes: int, num_sweeps: int
) -> tuple[np.ndarray, DataFrame, np.ndarray]:
    """Return the head classes, ``(symbol, class)`` rows for the tail, and class bigram counts.

    ``contexts`` holds the output of ``count_contexts``, with head ids in descending frequency
    order. Sweeps alternate between even and odd symbols and read only their contexts, so ``blocks``
    must be even, and a hash must be odd if and only if it lies in the upper half. The state with
    the highest likelihood is returned, the earliest on ties. Unlisted symbols are in the last class.
    """
    block = F.col("block")
    bucket = F.when(block >= 0, block % 2).otherwise(
        2 + (block >= -blocks // 2).cast("bigint")
    )
    contexts = merge_by_frequency(contexts, blocks, bucket)
    head_bigrams = settle(
        contexts.filter("shelf < 2").mapInArrow(
            partial(_forward_bigrams, blocks), PAIR_COUNTS_SCHEMA
        )
    )
    state = _ClassState(
        num_classes, np.zeros(head_size, np.min_scalar_type(num_classes)), blocks
    )
    updates = contexts.filter("shelf >= 2").mapInArrow(
        partial(_initial_updates, state), PAIR_COUNTS_SCHEMA
    )
    history, merged_updates = [], None
    for sweep in range(num_sweeps + 1):
        merged_updates = settle(merge(updates, blocks, into=merged_updates))
        state, transitions = _update_class_state(head_bigrams, merged_updates, state)
        history.append((state.head, merged_updates, transitions))
        active_contexts = contexts.filter(F.col("shelf") % 2 == sweep % 2)
        sweep_input = repartition_by_block(
            active_contexts.unionByName(
                merged_updates.filter(bucket % 2 == sweep % 2), True
            )
        )
        updates = sweep_input.mapInArrow(
            partial(_sweep, state, transitions), PAIR_COUNTS_SCHEMA
        )
    head, merged_updates, transitions = max(
        history, key=lambda snapshot: log_likelihood(snapshot[-1])
    )
    tail = merged_updates.filter("block < 0").mapInArrow(
        partial(_apply_moves, state), "symbol long, class long"
    )
    return head, tail, transitions


def log_likelihood(transitions: np.ndarray) -> float:
    """Return the corpus log likelihood for these class bigram counts, up to a constant."""
    return float(
        _x_log_x(transitions).sum() - 2 * _x_log_x(transitions.sum(axis=1)).sum()
    )


def best_class(
    transitions: np.ndarray,
    current: np.ndarray,
    successors: np.ndarray,
    predecessors: np.ndarray,
    self_loops: np.ndarray,
) -> np.ndarray:
    """Return the class that maximises ``log_likelihood`` for a symbol, keeping ``current`` on ties.

    ``self_loops`` counts its bigrams with itself; ``successors`` and ``predecessors`` count its
    other neighbours by class. Given one row per symbol, each move is scored with the others fixed.
    """
    shape = np.shape(current)
    num_classes = len(transitions)
    (current, self_loops), (successors, predecessors) = np.atleast_1d(
        current, self_loops
    ), np.atleast_2d(successors, predecessors)
    all_rows = np.arange(len(current))
    class_totals = transitions.sum(axis=1)
    diagonal = transitions.diagonal()
    rows, neighbour_classes = np.divmod(
        np.flatnonzero((successors > 0) | (predecessors > 0)), num_classes
    )
    out_counts = successors[rows, neighbour_classes]
    in_counts = predecessors[rows, neighbour_classes]
    source_classes = current[rows]
    frequency = np.bincount(rows, out_counts, len(all_rows)) + self_loops

    # Compute gains as if the table excluded the symbol and the target class had no neighbour of it.
    side_counts = np.stack([out_counts, in_counts], axis=1).ravel()
    cells = np.flatnonzero(side_counts > 0)
    table_rows = neighbour_classes[cells >> 1] + num_classes * (cells & 1)
    deltas, inverse = _distinct_deltas(
        np.vstack([transitions.T, transitions]), table_rows, side_counts[cells]
    )
    deltas[inverse, neighbour_classes[cells >> 1]] = 0
    gains = _segment_sums(
        deltas, inverse, np.bincount(rows[cells >> 1], minlength=len(all_rows))
    )
    deltas, inverse = _distinct_deltas(class_totals[None], 0, frequency)
    gains -= (2 * deltas)[inverse]
    gains[self_loops > 0] += _x_log_x_delta(diagonal, self_loops[self_loops > 0, None])

    # Correct the gains for the few neighbour classes, where neither assumption holds.
    corrections = _x_log_x_delta(
        diagonal[neighbour_classes] + self_loops[rows], out_counts + in_counts
    )
    stay_gain = 0
    for table, removed, reverse_counts in (
        (transitions, out_counts, predecessors),
        (transitions.T, in_counts, successors),
    ):
        existing = table[source_classes, neighbour_classes]
        added = reverse_counts[all_rows, current][rows]
        restore_gain = _x_log_x_delta(existing - removed, removed)
        corrections += restore_gain - _x_log_x_delta(
            existing - removed + added, removed
        )
        stay_gain += np.bincount(
            rows, restore_gain * (neighbour_classes != source_classes), len(all_rows)
        )
    gains[rows, neighbour_classes] += corrections
    intra_class = (
        successors[all_rows, current] + predecessors[all_rows, current] + self_loops
    )
    stay_gain = stay_gain + _x_log_x_delta(diagonal[current] - intra_class, intra_class)
    gains[all_rows, current] = stay_gain - 2 * _x_log_x_delta(
        class_totals[current] - frequency, frequency
    )
    threshold = gains[all_rows, current] + 1e-9
    gains[:, 0] = -np.inf
    best = np.argmax(gains, axis=1)
    return np.where(gains[all_rows, best] > threshold, best, current).reshape(shape)[()]


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def _x_log_x_delta(counts: np.ndarray, increments: np.ndarray) -> np.ndarray:
    return _x_log_x(counts + increments) - _x_log_x(counts)


def _distinct_deltas(
    table: np.ndarray, rows: np.ndarray | int, increments: np.ndarray
) -> tuple:
    """Return ``_x_log_x_delta`` for each distinct (row, increment) pair, and the inverse indices."""
    pairs, inverse = np.unique(
        increments.astype(np.int64) * len(table) + rows, return_inverse=True
    )
    return (
        _x_log_x_delta(table[pairs % len(table)], pairs[:, None] // len(table)),
        inverse,
    )


def _segment_sums(
    values: np.ndarray, indices: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Sum ``values[indices]`` over consecutive segments of the given lengths."""
    order = np.argsort(-lengths)
    sums = np.zeros((len(lengths), values.shape[1]))
    starts = (np.cumsum(lengths) - lengths)[order]
    for offset, num_active in enumerate(
        len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    ):
        sums[:num_active] += values[indices[starts[:num_active] + offset]]
    return sums[np.argsort(order)]


def _neighbour_updates(
    pairs: PairCounts, classes: np.ndarray | int, sign: int = 1
) -> PairCounts:
    """Return neighbour count deltas for symbols joining (``sign=1``) or leaving (-1) ``classes``."""
    return PairCounts(
        pairs.others >> 1, 2 * classes + 1 - (pairs.others & 1), sign * pairs.counts
    )


def _forward_bigrams(blocks: int, batches: Batches) -> Batches:
    """Yield each bigram once, keyed by its first symbol."""
    for _, rows in group_by_block(batches):
        for pairs in map(tally_of, rows):
            yield from serialize_sorted_counts(
                pairs.take(pairs.others & 1 == 0), blocks, 1
            )


def _initial_updates(known: _ClassState, batches: Batches) -> Batches:
    for _, rows in group_by_block(batches):
        yield from serialize_counts(
            [_neighbour_updates(tally_of(batch), known.count - 1) for batch in rows],
            known.blocks,
        )


def _sweep(known: _ClassState, transitions: np.ndarray, batches: Batches) -> Batches:
    """Reassign the symbols in these blocks and yield the class and neighbour count deltas."""
    columns = 2 * known.head.astype(np.int64)[:, None] + np.arange(2)
    columns = columns.ravel().astype(np.min_scalar_type(known.own))
    for block, rows in group_by_block(batches):
        rows = pa.concat_batches(list(rows))
        pairs = tally_of(rows.filter(rows["shelf"].is_valid()))
        merged_updates = tally_of(rows.filter(rows["shelf"].is_null()))
        (symbols, bounds), head_neighbours = runs(pairs.symbols), pairs
        if block >= 0:
            symbols = np.arange(block, len(known.head), known.blocks)
        else:
            head_neighbours = pairs.take(pairs.others >= 0)
        self_loops = pairs.take(pairs.others == 2 * pairs.symbols)
        parts = [
            head_neighbours._replace(others=columns[head_neighbours.others]),
            merged_updates,
            self_loops._replace(others=np.full_like(self_loops.others, known.own + 1)),
        ]
        old = known.of(symbols, merged_updates)
        new = np.where(
            symbols == BOUNDARY, 0, _best_classes(symbols, old, parts, transitions)
        )
        updates = [
            PairCounts(symbols, np.full_like(symbols, known.own), new - old).take(
                new != old
            )
        ]
        if block < 0:
            lengths = np.diff(bounds)
            moved = pairs.take(np.repeat(new != old, lengths))
            lengths = lengths * (new != old)
            updates += [
                _neighbour_updates(moved, old.repeat(lengths), -1),
                _neighbour_updates(moved, new.repeat(lengths)),
            ]
        yield from serialize_counts(updates, known.blocks)


def _best_classes(
    symbols: np.ndarray,
    current: np.ndarray,
    parts: list[PairCounts],
    transitions: np.ndarray,
) -> np.ndarray:
    """Return the ``best_class`` of each symbol. The last profile column counts its self-loops."""
    assignments = current.copy()
    context_width = 2 * len(transitions)
    for chunk, profiles in _context_profiles(symbols, parts, context_width + 2):
        sides = (profiles[:, :context_width:2], profiles[:, 1:context_width:2])
        self_loops = profiles[:, -1]
        for side in sides:
            side[np.arange(len(side)), current[chunk]] -= self_loops
        assignments[chunk] = best_class(transitions, current[chunk], *sides, self_loops)
    return assignments


def _context_profiles(
    symbols: np.ndarray, parts: list[PairCounts], width: int
) -> Iterator[tuple]:
    """Yield ``(slice, profiles)`` per chunk, with each symbol's counts summed across ``parts``."""
    for offset in range(0, len(symbols), SYMBOLS_AT_ONCE):
        chunk = slice(offset, offset + SYMBOLS_AT_ONCE)
        chunk_symbols = symbols[chunk]
        cells = []
        counts = []
        for part in parts:
            part_slice = slice(
                *np.searchsorted(
                    part.symbols, [chunk_symbols[0], chunk_symbols[-1] + 1]
                )
            )
            part_symbols, bounds = runs(part.symbols[part_slice])
            starts = width * np.searchsorted(chunk_symbols, part_symbols)
            cells.append(starts.repeat(np.diff(bounds)) + part.others[part_slice])
            counts.append(part.counts[part_slice])
        sums = np.bincount(
            np.concatenate(cells), np.concatenate(counts), len(chunk_symbols) * width
        )
        yield chunk, sums.reshape(-1, width)


def _apply_moves(known: _ClassState, batches: Batches) -> Batches:
    for updates in map(tally_of, batches):
        symbols, _, deltas = updates.take(updates.others == known.own)
        yield pa.record_batch(
            [symbols, known.at_first(symbols) + deltas], ["symbol", "class"]
        )


def _update_class_state(
    head_bigrams: DataFrame, heard: DataFrame, known: _ClassState
) -> tuple[_ClassState, np.ndarray]:
    """Apply the head's moves from ``heard`` and return the new state and class bigram counts."""
    num_cells = known.count**2
    sums = _sum_cells(
        heard, partial(_update_cell_indices, known), num_cells + len(known.head)
    )
    head = known.at_first(np.arange(len(known.head))) + sums[num_cells:]
    known = known._replace(head=head.astype(known.head.dtype))
    head_counts = _sum_cells(
        head_bigrams, partial(_head_cell_indices, known), num_cells
    )
    return known, (sums[:num_cells] + head_counts).reshape(known.count, known.count)


def _update_cell_indices(known: _ClassState, heard: PairCounts) -> np.ndarray:
    """Map updates to cell indices: one per class bigram, then one per head symbol's class delta.

    A bigram is counted under its first symbol, unless only the second received an update for it.
    """
    symbols, bounds = runs(heard.symbols)
    symbol_classes = known.of(symbols, heard).repeat(np.diff(bounds))
    neighbour_classes = heard.others >> 1
    move_cells = known.count**2 + heard.symbols
    reverse_cells = neighbour_classes * known.count + symbol_classes
    if symbols[0] < 0:
        move_cells = reverse_cells = -1
    cells = np.where(
        heard.others & 1,
        reverse_cells,
        symbol_classes * known.count + neighbour_classes,
    )
    return np.where(heard.others == known.own, move_cells, cells)


def _head_cell_indices(known: _ClassState, pairs: PairCounts) -> np.ndarray:
    return (
        known.head[pairs.symbols] * np.int64(known.count)
        + known.head[pairs.others >> 1]
    )


def _sum_cells(
    pair_counts: DataFrame, index_fn: Callable[[PairCounts], np.ndarray], size: int
) -> np.ndarray:
    """Sum pair counts by the cell index that ``index_fn`` assigns, ignoring pairs mapped to -1."""

    def sum_partition(batches: Batches) -> Batches:
        sums = np.zeros(size + 1, np.int64)
        for _, rows in group_by_block(batches):
            for pairs in map(tally_of, rows):
                np.add.at(sums, index_fn(pairs), pairs.counts)
        nonzero = np.flatnonzero(sums[:size])
        yield pa.record_batch([nonzero, sums[nonzero]], ["cell", "count"])

    sums = (
        pair_counts.mapInArrow(sum_partition, "cell bigint, count bigint")
        .groupBy("cell")
        .sum("count")
    )
    with frugal(pair_counts.sparkSession):
        indices, counts = (column.to_numpy() for column in sums.toArrow())
    return np.bincount(indices, counts, size).astype(np.float64)
