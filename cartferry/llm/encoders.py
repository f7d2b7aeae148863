"""Wrappers for public tokenizers that find where a text can be split without changing its tokens.

A *stable boundary* in a chunk of text is a position where the tokens before it do not depend on
what follows the chunk, and those after it do not depend on what precedes the chunk.
"""

from __future__ import annotations

import os
import re
from abc import ABC, abstractmethod
from bisect import bisect_left
from collections.abc import Callable, Sequence
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import sentencepiece
import tokenizers

from cartferry.llm.ranks import RankCounter, ranked_tokens

# No split pattern or normalisation looks more than this many characters beyond the current word.
CONTEXT_CHARS = 8

# SentencePiece's byte-fallback token, which encodes one byte of an out-of-vocabulary character.
BYTE_PIECE = re.compile("<0x[0-9A-F]{2}>")


class EncodedText(NamedTuple):
    """The tokenization of a chunk of text."""

    offsets: Sequence[tuple[int, int]]
    """The character span of each token."""
    is_stable: Callable[[int], bool]
    """Whether the token at the given index (at least 1) starts at a stable boundary."""

    def boundaries(self, start: int, end: int) -> dict[int, int]:
        """Map each stable boundary in characters ``[start, end)`` to the token count before it."""
        start_token, end_token = (
            bisect_left(self.offsets, (offset, 0)) for offset in (start, end)
        )
        indices = filter(self.is_stable, range(max(start_token, 1), end_token))
        return {self.offsets[index][0]: index for index in indices}


class Encoder(ABC):
    """A tokenizer that adds no special tokens, and neither truncates nor pads."""

    @abstractmethod
    def count(self, text: str) -> int:
        """Return the number of tokens in the text."""

    @abstractmethod
    def encode(self, text: str) -> EncodedText:
        """Tokenize the text and return its token offsets and stable-boundary predicate."""


class Vocabulary(NamedTuple):
    """The contents of a tokenizer file, so that executors do not need access to the file."""

    suffix: str
    content: bytes
    ranked: tuple[bytes, ...] = ()
    """The result of ``ranked_tokens``, which makes counting most whole texts three times as fast."""

    @classmethod
    def read(cls, name: str, folder: str | None = None) -> Vocabulary:
        """Read a ``.json`` or ``.model`` file from ``folder``, by default ``$TOKENIZER_DIR``."""
        path = Path(folder or os.environ.get("TOKENIZER_DIR", ""), name)
        if path.suffix not in (".json", ".model"):
            raise ValueError(
                f"{name} is neither a tokenizers .json nor a SentencePiece .model"
            )
        content = path.read_bytes()
        return cls(
            path.suffix,
            content,
            ranked_tokens(content) if path.suffix == ".json" else (),
        )

    def encoder(self) -> Encoder:
        """Load the tokenizer."""
        if self.suffix == ".json":
            return _WordEncoder(self.content, self.ranked)
        return _PieceEncoder(self.content)


class _WordEncoder(Encoder):
    """A tokenizer that splits text into words from left to right and encodes each independently.

    Pre-tokenization carries no state between words. A word's start is therefore stable if the whole
    word is far enough from the chunk's edges, where a special token may have been cut in two.
    """

    def __init__(self, content: bytes, ranked: Sequence[bytes]) -> None:
        # Disable parallelism because Spark allocates one core to the task.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = tokenizers.Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        special_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._margin = CONTEXT_CHARS + max(map(len, special_tokens), default=0)
        self._quick = RankCounter(ranked, special_tokens) if ranked else None

    def count(self, text: str) -> int:
        if self._quick and self._quick.takes(text):
            return self._quick.count(text)
        return len(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
        )

    def encode(self, text: str) -> EncodedText:
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        offsets = encoding.offsets
        word_ids = encoding.word_ids
        margin_index = bisect_left(offsets, (len(text) - self._margin, 0))
        cutoff_word_id = word_ids[margin_index - 1] if margin_index else 0

        def is_stable(index: int) -> bool:
            starts_word = word_ids[index - 1] < word_ids[index] < cutoff_word_id
            return (
                starts_word
                and self._margin <= offsets[index - 1][1] <= offsets[index][0]
            )

        return EncodedText(offsets, is_stable)


class _PieceEncoder(Encoder):
    """A SentencePiece tokenizer, which does not pre-tokenize into words.

    A boundary is stable if the characters on either side of it are never adjacent in a vocabulary
    piece, because no piece can then span it.
    """

    def __init__(self, content: bytes) -> None:
        self._processor = sentencepiece.SentencePieceProcessor(
            model_proto=content, num_threads=1
        )
        pieces = self._processor.id_to_piece(list(range(len(self._processor))))
        self._joined = {pair for piece in pieces for pair in pairwise(piece)}

    def count(self, text: str) -> int:
        return len(self._processor.encode(text))

    def encode(self, text: str) -> EncodedText:
        mapping = self._processor.encode_as_offset_mapping(text)
        offsets = mapping["offsets"]
        pieces = mapping["pieces"]

        def is_stable(index: int) -> bool:
            (left, right), (start, end) = (
                pieces[index - 1 : index + 1],
                offsets[index - 1],
            )
            is_byte_fallback = BYTE_PIECE.fullmatch(left) or BYTE_PIECE.fullmatch(right)
            is_separable = is_byte_fallback or (left[-1], right[0]) not in self._joined
            return (
                bool(is_separable)
                and CONTEXT_CHARS <= start < end <= len(text) - CONTEXT_CHARS
            )

        return EncodedText(offsets, is_stable)
