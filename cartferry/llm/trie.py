"""A double-array trie (Aoe, 1989) over integer sequences, with vectorized traversal.

The child of state ``s`` for digit ``d`` is ``base[s] + d``, provided that ``check`` holds ``s`` at
that index. Each symbol is split into two digits, which keeps the children of a state close together
and the arrays dense even for an alphabet of a million words.
"""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np

ROOT = 0

# For states with multiple children, search only the last ``LOOK_BACK * radix`` slots for space.
LOOK_BACK = 4


class Trie(NamedTuple):
    """A double-array trie, with ``base`` and ``check`` indexed by state."""

    base: np.ndarray
    check: np.ndarray
    digit_bits: int

    def advance(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of states with a transition on their symbol, and their next states."""
        active = np.flatnonzero(symbols >= 0)
        states = states[active]
        for shift in (self.digit_bits, 0):
            children = self.base[states] + _extract_digit(
                symbols[active], shift, self.digit_bits
            )
            matched = np.flatnonzero(self.check[children] == states)
            active = active[matched]
            states = children[matched]
        return active, states


def build_trie(symbols: np.ndarray, lengths: np.ndarray) -> tuple[Trie, np.ndarray]:
    """Build a trie from concatenated sequences and return it with their accepting states."""
    bits = (int(symbols.max(initial=0)).bit_length() + 1) // 2
    offsets = np.cumsum(lengths) - lengths
    states = np.full(len(lengths), ROOT)
    levels, size = [], ROOT + 1
    for depth in range(lengths.max(initial=0)):
        active = np.flatnonzero(lengths > depth)
        for shift in (bits, 0):
            transitions = states[active] << bits | _extract_digit(
                symbols[offsets[active] + depth], shift, bits
            )
            edges, edge_indices = np.unique(transitions, return_inverse=True)
            parents = edges >> bits
            digits = _extract_digit(edges, 0, bits)
            # Offset by the radix to keep every base positive.
            slots = size + (1 << bits) + _assign_edge_slots(parents, digits, 1 << bits)
            levels.append((parents, digits, slots))
            states[active], size = slots[edge_indices], slots.max() + 1
    base = np.zeros(size + (1 << bits), np.int32)
    check = np.full(size + (1 << bits), -1, np.int32)
    for parents, digits, slots in levels:
        base[parents], check[slots] = slots - digits, parents
    return Trie(base, check, bits), states


def _extract_digit(symbols: np.ndarray, shift: int, bits: int) -> np.ndarray:
    return symbols >> shift & (1 << bits) - 1


def _assign_edge_slots(
    parents: np.ndarray, digits: np.ndarray, radix: int
) -> np.ndarray:
    """Assign a slot to each sorted edge, spacing siblings by the difference of their digits.

    Sibling groups are placed first-fit. Edges without siblings then fill the remaining free slots.
    """
    bounds = np.flatnonzero(np.diff(parents, prepend=-1, append=-1))
    slots = np.full(len(digits), -1)
    # Bit i of ``used`` is set if slot ``window_start + i`` is occupied.
    window_start = used = 0
    for start, end in pairwise(bounds.tolist()):
        if end - start > 1:
            offsets = (digits[start:end] - digits[start]).tolist()
            blocked = sibling_mask = 0
            for offset in offsets:
                blocked |= used >> offset
                sibling_mask |= 1 << offset
            first_fit = (~blocked & (blocked + 1)).bit_length() - 1
            slots[start:end] = [window_start + first_fit + offset for offset in offsets]
            used |= sibling_mask << first_fit
            window_shift = max(0, used.bit_length() - LOOK_BACK * radix)
            window_start, used = window_start + window_shift, used >> window_shift
    unassigned = slots < 0
    is_free = np.ones(len(slots) + slots.max() + 1, bool)
    is_free[slots[~unassigned]] = False
    slots[unassigned] = np.flatnonzero(is_free)[: unassigned.sum()]
    return slots
