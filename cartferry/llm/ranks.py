"""Fast path for counting tokens with a standard byte-level BPE tokenizer.

The tokenizers library merges the adjacent pair that comes first in its merge list, while tiktoken
merges the adjacent pair whose concatenation has the lowest rank. Any two adjacent parts result from
the same merges as if their concatenation were encoded in isolation. The two algorithms therefore
agree on every word, provided that each token comes from a single merge and its own bytes encode
back to that token. ``ranked_tokens`` validates both conditions.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Sequence
from itertools import groupby

import tiktoken
import tokenizers

# Pre-tokenization pattern that a byte-level tokenizer uses to split text into words.
WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

DEFAULT_PRE_TOKENIZER = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "use_regex": True,
}
MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)


def ranked_tokens(content: bytes) -> tuple[bytes, ...]:
    """Return the tokens of a tokenizers JSON file in rank order.

    Returns an empty tuple unless rank-based merging is guaranteed to give the same results.
    """
    config = json.loads(content)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_plain = (
        not config["normalizer"]
        and DEFAULT_PRE_TOKENIZER.items() <= pre_tokenizer.items()
    )
    if not is_plain or "merges" not in model or any(map(model.get, MODEL_OPTIONS)):
        return ()
    # Unprintable bytes are represented by code points from 256 upwards.
    alphabet = sorted(tokenizers.pre_tokenizers.ByteLevel.alphabet())
    unprintable = (byte for byte in range(256) if chr(byte) not in alphabet)
    byte_decoder = dict(enumerate(unprintable, 256))

    tokens = [*alphabet, *("".join(pair).replace(" ", "") for pair in model["merges"])]
    encode = tokenizers.Tokenizer.from_buffer(content).model.tokenize
    if len(set(tokens)) < len(tokens) or any(
        len(encode(token)) != 1 for token in tokens
    ):
        return ()
    return tuple(token.translate(byte_decoder).encode("latin-1") for token in tokens)


class RankCounter:
    """A tiktoken counter built from ``ranked_tokens``, for texts without special tokens."""

    def __init__(self, tokens: Sequence[bytes], special_tokens: Sequence[str]) -> None:
        ranks = {token: rank for rank, token in enumerate(tokens)}
        self._encoding = tiktoken.Encoding(
            "ranks", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self._special = special_tokens
        self._unsettled = _unstable_unicode_pattern()

    def takes(self, text: str) -> bool:
        """Check whether ``count`` is guaranteed to match the tokenizers library for ``text``."""
        is_stable = text.isascii() or not self._unsettled.search(text)
        return is_stable and not any(token in text for token in self._special)

    def count(self, text: str) -> int:
        """Return the number of tokens in ``text``."""
        return len(self._encoding.encode_ordinary(text))


def _unstable_unicode_pattern() -> re.Pattern:
    """Build a regex for characters whose category may vary with a library's Unicode version."""

    def is_stable(character: str) -> bool:
        return (
            "Cn"
            != unicodedata.ucd_3_2_0.category(character)
            == unicodedata.category(character)
        )

    runs = (
        [*run] for stable, run in groupby(map(chr, range(1 << 16)), is_stable) if stable
    )
    stable_ranges = "".join(f"{re.escape(run[0])}-{re.escape(run[-1])}" for run in runs)
    return re.compile(f"[^{stable_ranges}]")
