"""Vectorized tokenization of text batches into words, numbers and symbols."""

from __future__ import annotations

import re
import unicodedata
from typing import NamedTuple

import numpy as np

from cartferry.llm.arrays import HASH_MULTIPLIER, hash_uint64

# Token shapes.
LOWER, CAPITALISED, UPPER, DIGITS, SIGN = range(5)

# Character classes: gaps separate tokens, letters and digits form runs, and the rest stand alone.
_GAP, _LETTER, _DIGIT, _IDEOGRAPH, _SIGN = range(5)

# Scan texts in chunks of this size so that the working arrays fit in the CPU cache.
SCAN_BYTES = 1 << 18


class Tokens(NamedTuple):
    """Parallel arrays with one entry per token, in reading order."""

    row: np.ndarray
    """Index of the text that contains the token."""
    value: np.ndarray
    """Case-insensitive hash of the token."""
    shape: np.ndarray
    """One of ``LOWER``, ``CAPITALISED``, ``UPPER``, ``DIGITS`` or ``SIGN``."""
    trail: np.ndarray
    """Punctuation and whitespace in the next two characters, packed into one integer."""


def tokenize(texts: list[bytes]) -> Tokens:
    """Tokenize UTF-8 texts.

    A token is a run of letters, a number including internal periods and commas, one ideograph or
    kana, or one currency, percent or degree sign. All other characters are separators. Long texts
    are processed in chunks, so memory scales with the token count rather than the character count.
    """
    if all(len(text) <= SCAN_BYTES for text in texts):
        return _tokenize_batch(texts)
    chunk_tokens = (
        (row, _tokenize_batch([chunk]))
        for row, text in enumerate(texts)
        for chunk in _pieces(text)
    )
    reindexed = (tokens._replace(row=tokens.row + row) for row, tokens in chunk_tokens)
    return Tokens(*map(np.concatenate, zip(*reindexed, strict=True)))


def hash_tokens(words: list[str]) -> np.ndarray:
    """Return the ``Tokens.value`` hash of each word. Each word must be a single token."""
    return tokenize([word.encode() for word in words]).value


def _pieces(text: bytes) -> list[bytes]:
    return re.findall(rb"(?s).{1,%d}\S*\s*" % SCAN_BYTES, text)


def _tokenize_batch(texts: list[bytes]) -> Tokens:
    padded = [f"\n{text.decode(errors='replace')}\n\n" for text in texts]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4").astype(
        np.intp
    )
    class_table, casefolded, is_upper = _build_char_tables(code_points)
    classes = class_table[code_points]
    between_digits = (
        np.flatnonzero((classes[:-2] == _DIGIT) & (classes[2:] == _DIGIT)) + 1
    )
    classes[
        between_digits[np.isin(code_points[between_digits], (ord("."), ord(",")))]
    ] = _DIGIT

    boundaries = (
        np.flatnonzero((classes[1:] != classes[:-1]) | (classes[1:] >= _IDEOGRAPH)) + 1
    )
    start_indices = np.flatnonzero(classes[boundaries] != _GAP)
    starts = boundaries[start_indices]
    ends = boundaries[start_indices + 1]

    starts_upper = is_upper[code_points[starts]]
    shape = np.select(
        [
            classes[starts] == _DIGIT,
            classes[starts] == _SIGN,
            starts_upper & is_upper[code_points[ends - 1]] & (ends - starts > 1),
            starts_upper,
        ],
        [DIGITS, SIGN, UPPER, CAPITALISED],
        LOWER,
    )
    first, second = (
        np.where(classes[pos] == _GAP, code_points[pos], 0) for pos in (ends, ends + 1)
    )
    tokens_per_text = np.diff(
        np.searchsorted(starts, np.cumsum([0, *map(len, padded)]))
    )
    row = np.repeat(np.arange(len(texts)), tokens_per_text)
    return Tokens(
        row, _hashes(casefolded[code_points], starts), shape, first << 21 | second
    )


def _build_char_tables(
    code_points: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build class, casefold (0 for separators) and uppercase lookups for the given code points."""
    counts = np.bincount(code_points)
    class_table = np.zeros(len(counts), np.uint8)
    casefolded = np.zeros(len(counts), np.uint64)
    is_upper = np.zeros(len(counts), bool)
    for code_point in np.flatnonzero(counts).tolist():
        character = chr(code_point)
        if char_class := _classify_char(character):
            class_table[code_point], casefolded[code_point] = char_class, ord(
                character.casefold()[0]
            )
            is_upper[code_point] = character.isupper()
    return class_table, casefolded, is_upper


def _classify_char(character: str) -> int:
    category = unicodedata.category(character)
    if category == "Lo" and unicodedata.east_asian_width(character) == "W":
        return _IDEOGRAPH
    if category == "Sc" or character in "%°":
        return _SIGN
    return {"L": _LETTER, "M": _LETTER, "N": _DIGIT}.get(category[0], _GAP)


def _hashes(characters: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Compute a polynomial hash from each start offset to the next; separators contribute zero."""
    powers = np.cumprod(np.full(len(characters), HASH_MULTIPLIER))
    inverse = np.uint64(pow(int(HASH_MULTIPLIER), -len(characters), 1 << 64))
    sums = np.add.reduceat(characters * powers, starts)
    return hash_uint64(sums * powers[len(characters) - 1 - starts] * inverse)
