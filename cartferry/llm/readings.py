"""Three token views of a text, all ignoring case and punctuation, and their window hashes.

``AS_WRITTEN`` keeps every token. ``TEMPLATE`` replaces numbers, units and capitalised names with
typed placeholders. ``CASELESS`` handles documents whose capitalisation does not identify names:
the *benchmark item* supplies the name positions, and the document is hashed with those masked.

A *sparse* window consists mostly of placeholders and is not enough evidence of a match, so it is
widened, if necessary to the item's entire template.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import cache
from typing import NamedTuple

import numpy as np

from cartferry.llm.arrays import HASH_MULTIPLIER
from cartferry.llm.tokens import CAPITALISED, DIGITS, SIGN, tokenize, hash_tokens

AS_WRITTEN, TEMPLATE, CASELESS = range(3)
LITERAL, NUMBER, NAME, UNIT = range(4)

# English number words.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
"""

# Units of length, mass, volume, time, currency, etc. Slashes separate aliases of the same unit.
# A one- or two-letter alias counts as a unit only after a number.
UNITS = """
    millimeter/millimeters/millimetre/millimetres/mm
    centimeter/centimeters/centimetre/centimetres/cm
    meter/meters/metre/metres/m kilometer/kilometers/kilometre/kilometres/km inch/inches
    foot/feet/ft yard/yards/yd mile/miles/mi acre/acres hectare/hectares
    milligram/milligrams/mg gram/grams/g kilogram/kilograms/kg ounce/ounces/oz pound/pounds/lb/lbs
    ton/tons/tonne/tonnes milliliter/milliliters/millilitre/millilitres/ml
    liter/liters/litre/litres/l cup/cups pint/pints quart/quarts gallon/gallons
    second/seconds/sec/s minute/minutes/min hour/hours/hr/h day/days week/weeks month/months
    year/years cent/cents dollar/dollars/usd euro/euros/eur rupee/rupees peso/pesos yen
    percent degree/degrees mph kph watt/watts/w volt/volts/v joule/joules/j calorie/calories
"""

# Common English sentence openers, which are not treated as names even when capitalised.
SENTENCE_OPENERS = """
    a after all an and are as assume at before but by calculate can compute determine did do does
    during each every explain find for from given he her his how i if in is it its let my of on
    our she since so solve suppose that the their then there these they this those to was we were
    what when where which while who why will with write you your
"""

# A window's anchor is its first few non-name tokens. A mask is tried only where the anchor matches.
ANCHOR_TOKENS = 3

# The (starts, widths, hashes) of a batch of windows.
Windows = tuple[np.ndarray, np.ndarray | int, np.ndarray]

# A prefilter that returns the indices of the hashes that may occur in the benchmark.
Filter = Callable[[np.ndarray], np.ndarray]


class Mask(NamedTuple):
    """A window's width and the offsets of its name tokens."""

    width: int
    names: Sequence[int]


class TokenView(NamedTuple):
    """The tokens of a batch of texts in one of the three views."""

    way: int
    row: np.ndarray
    kind: np.ndarray
    value: np.ndarray


class Canonicaliser:
    """Tokenizes texts and builds all three token views."""

    def __init__(self, number_words: str, units: str, sentence_openers: str) -> None:
        unit_aliases = [unit.split("/") for unit in units.split()]
        words = [word for unit in unit_aliases for word in unit]
        order = np.argsort(hash_tokens(words))
        self._units = hash_tokens(words)[order]
        self._unit_names = hash_tokens(
            [unit[0] for unit in unit_aliases for _ in unit]
        )[order]
        self._unit_is_short = np.array([len(word) <= 2 for word in words], bool)[order]
        self._numbers = hash_tokens(number_words.split())
        self._openers = hash_tokens(sentence_openers.split())
        self._may_be_listed = np.zeros(1 << 16, bool)
        self._may_be_listed[
            np.concatenate([self._units, self._numbers]) >> np.uint64(48)
        ] = True

    def __call__(self, texts: list[bytes], *, are_items: bool) -> tuple[TokenView, ...]:
        row, token_hashes, shape, _ = tokenize(texts)
        has_prev = np.diff(row, prepend=-1) == 0
        kind = np.zeros(len(row), np.int8)
        value = token_hashes.copy()
        capitalised = np.flatnonzero(shape == CAPITALISED)
        kind[capitalised[~np.isin(value[capitalised], self._openers)]] = NAME
        kind[shape == DIGITS], kind[shape == SIGN] = NUMBER, UNIT

        candidates = np.flatnonzero(self._may_be_listed[value >> np.uint64(48)])
        kind[candidates[np.isin(value[candidates], self._numbers)]] = NUMBER
        units = candidates[np.isin(value[candidates], self._units)]
        alias_idx = np.searchsorted(self._units, value[units])
        is_unit = ~self._unit_is_short[alias_idx] | has_prev[units] & (
            kind[units - 1] == NUMBER
        )
        kind[units[is_unit]], value[units[is_unit]] = (
            UNIT,
            self._unit_names[alias_idx[is_unit]],
        )

        # "Mary Ann", "Later Ann" and "twenty five" each collapse into one placeholder, which takes
        # the value of the last word.
        is_last = (
            (kind == LITERAL) | (kind != np.roll(kind, -1)) | ~np.roll(has_prev, -1)
        )
        unmerged = np.flatnonzero(is_last | (kind == NAME))
        caseless_kind = kind * ((kind != NAME) | is_last & are_items)
        return (
            TokenView(AS_WRITTEN, row, np.zeros_like(kind), token_hashes),
            TokenView(TEMPLATE, row[is_last], kind[is_last], value[is_last]),
            TokenView(
                CASELESS, row[unmerged], caseless_kind[unmerged], value[unmerged]
            ),
        )


def item_windows(view: TokenView, min_tokens: int, window: int) -> Iterator[Windows]:
    """Yield all windows of each text, widening sparse ones.

    A text shorter than ``window`` forms a single window if it has at least ``min_tokens`` tokens.
    """
    capped_widths = np.minimum(np.bincount(view.row), window)[view.row]
    for width, hashes in _window_hashes(
        view, range(min(min_tokens, window), window + 1)
    ):
        starts = np.flatnonzero(capped_widths[: len(hashes)] == width)
        starts = starts[_in_one_text(view, starts, width)]
        sparse = _is_sparse(view, width)[starts]
        yield starts[~sparse], width, hashes[starts[~sparse]]
        if sparse.any():
            spans = _widen_windows(view, starts[sparse], width)
            yield *spans, _hasher(view)(*spans)


def anchors(
    view: TokenView, starts: np.ndarray, widths: np.ndarray | int
) -> np.ndarray:
    """Return the anchor hash of each benchmark item window."""
    non_names = np.flatnonzero(view.kind != NAME)
    first = np.searchsorted(non_names, starts)
    end = np.searchsorted(non_names, starts + widths)
    non_name_view = TokenView(view.way, *(column[non_names] for column in view[1:]))
    return _hasher(non_name_view)(first, np.minimum(end - first, ANCHOR_TOKENS))


def plain_windows(
    view: TokenView, widths: Sequence[int], window: int, prefilter: Filter
) -> Iterator:
    """Yield the unmasked ``Windows`` of the given widths that may match a benchmark item."""
    for width, starts, hashes in _candidate_windows(view, widths, window):
        hits = prefilter(hashes)
        hits = hits[_in_one_text(view, starts[hits], width)]
        yield starts[hits], width, hashes[hits]


def masked_windows(
    view: TokenView, masks: Sequence[Mask], prefilter: Filter
) -> Iterator[Windows]:
    """Yield windows that may match a benchmark item with a mask's positions treated as names."""
    symbols = _symbols(view)
    hash_windows = _hasher(view)
    matches = []

    @cache
    def find_anchor_starts(offsets: tuple[int, ...]) -> np.ndarray:
        hashes = np.zeros(max(len(symbols) - offsets[-1], 0), np.uint64)
        for offset in offsets:
            hashes = (hashes + symbols[offset : offset + len(hashes)]) * HASH_MULTIPLIER
        return prefilter(hashes)

    for width, name_positions in masks:
        anchor = [pos for pos in range(width) if pos not in name_positions][
            :ANCHOR_TOKENS
        ]
        starts = (
            find_anchor_starts(tuple(pos - anchor[0] for pos in anchor)) - anchor[0]
        )
        starts = starts[(starts >= 0) & (starts + width <= len(symbols))]
        hashes = hash_windows(starts, width)
        for pos in name_positions:
            weight = np.uint64(pow(int(HASH_MULTIPLIER), width - pos, 1 << 64))
            hashes += (np.uint64(NAME) - symbols[starts + pos]) * weight
        if len(hits := prefilter(hashes)):
            hits = hits[_in_one_text(view, starts[hits], width)]
            matches.append((starts[hits], np.full(len(hits), width), hashes[hits]))
    if matches:
        yield tuple(map(np.concatenate, zip(*matches, strict=True)))


def _symbols(view: TokenView) -> np.ndarray:
    return np.where(view.kind == LITERAL, view.value, view.kind.astype(np.uint64))


def _window_hashes(
    view: TokenView, widths: Sequence[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each width with the rolling hashes of the windows starting at each token."""
    symbols = _symbols(view)
    hashes = np.zeros(len(symbols) + 1, np.uint64)
    for width in range(1, max(widths, default=0) + 1):
        hashes = (hashes[:-1] + symbols[width - 1 :]) * HASH_MULTIPLIER
        if width in widths:
            yield width, hashes


def _hasher(view: TokenView) -> Callable[[np.ndarray, np.ndarray | int], np.ndarray]:
    """Build a function that maps starts and widths to ``_window_hashes`` values in O(1) each."""
    symbols = _symbols(view)
    powers = np.cumprod(np.full(len(symbols) + 1, HASH_MULTIPLIER))
    inverses = np.cumprod(
        np.full(len(symbols), pow(int(HASH_MULTIPLIER), -1, 1 << 64), np.uint64)
    )
    sums = np.append(np.uint64(0), np.cumsum(symbols * inverses))
    return (
        lambda starts, widths: (sums[starts + widths] - sums[starts])
        * powers[starts + widths]
    )


def _in_one_text(view: TokenView, starts: np.ndarray, width: int) -> np.ndarray:
    return view.row[starts] == view.row[starts + width - 1]


def _is_sparse(view: TokenView, width: int) -> np.ndarray:
    """Check whether the window starting at each token is at least two-thirds placeholders."""
    literal_counts = np.append(0, np.cumsum(view.kind == LITERAL))
    return 3 * (literal_counts[width:] - literal_counts[:-width]) <= width


def _widen_windows(view: TokenView, starts: np.ndarray, width: int) -> np.ndarray:
    """Return the starts and widths of the windows that replace the given sparse ones.

    Each window is extended forwards, and separately backwards, until its distinct literal count
    exceeds a third of the original width. If neither direction is enough, it falls back to the
    entire text, provided the text has at least one literal.
    """

    def find_boundary(positions: range) -> int | None:
        literals = set()
        for pos in positions:
            if view.kind[pos] == LITERAL:
                literals.add(view.value[pos])
                if 3 * len(literals) > width:
                    return pos
        return None

    spans = set()
    bounds = (
        np.searchsorted(view.row, view.row[starts], side) for side in ("left", "right")
    )
    for start, lo, hi in zip(starts, *bounds, strict=True):
        last = start + width - 1
        widened = (start, find_boundary(range(start, hi))), (
            find_boundary(range(last, lo - 1, -1)),
            last,
        )
        if valid_spans := [span for span in widened if None not in span]:
            spans.update(valid_spans)
        elif (view.kind[lo:hi] == LITERAL).any():
            spans.add((lo, hi - 1))
    windows = [(start, last + 1 - start) for start, last in sorted(spans)]
    return np.array(windows, np.int64).reshape(-1, 2).T


def _candidate_windows(
    view: TokenView, widths: Sequence[int], window: int
) -> Iterator[tuple]:
    """Yield ``(width, starts, hashes)`` for the windows that could match a benchmark item."""
    positions = np.arange(len(view.row))
    for width, hashes in _window_hashes(view, [w for w in widths if w <= window]):
        yield width, positions[: len(hashes)], hashes

    # A widened window always contains a sparse window.
    wider = [w for w in widths if w > window and view.way == TEMPLATE]
    if wider and len(sparse := np.flatnonzero(_is_sparse(view, window))):
        positions = positions[: sparse[-1] + 1]
        hash_windows = _hasher(view)
        min_widths = np.repeat(sparse, np.diff(sparse, prepend=-1)) + window - positions
        for width in wider:
            starts = np.flatnonzero(min_widths <= width)
            starts = starts[starts + width <= len(view.row)]
            yield width, starts, hash_windows(starts, width)
