"""Synthetic text generators and helpers for the tests."""

from __future__ import annotations

import itertools
import os
import random
import re
import string
from collections.abc import Callable

import sentencepiece
import tokenizers

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string, n_chars bigint"

# Column names the operators use internally, added to every test table to catch name collisions.
CONFLICTING_COLUMN_NAMES = (
    *(
        "row",
        "key_id",
        "key_hash",
        "bytes",
        "count",
        "size",
        "score",
        "spans",
        "kept",
        "serial",
    ),
    *(
        "fingerprint",
        "position",
        "host",
        "label",
        "id",
        "vector",
        "license",
        "_salt",
        "a.b",
    ),
)

SYLLABLES = ("ka", "lo", "mi", "ne", "su", "ré", "to", "vü", "pa", "di", "go", "ze")
WORDS = ["".join(parts) for parts in itertools.product(SYLLABLES, repeat=3)]

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def make_prose(seed: int, num_words: int) -> str:
    """Generate sentences of nonsense words. Texts from different seeds share no passages."""
    rng = random.Random(seed)
    sampled_words = rng.choices(WORDS, k=num_words)
    sentences = (
        " ".join(sampled_words[start : start + 9]) for start in range(0, num_words, 9)
    )
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def make_junk_text(seed: int, num_words: int = 80) -> str:
    """Generate low-quality text: all caps, symbol-heavy or repetitive, depending on the seed."""
    words = make_prose(seed, num_words).split()
    variants = (
        (f"{word.upper()}!!" for word in words),
        (f"{word}###" for word in words),
        (word for word in words[:4] for _ in range(num_words // 4)),
    )
    return " ".join(variants[seed % 3])


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace, lowercasing only A-Z."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWER))


def load_reference_token_counter(filename: str) -> Callable[[str], int]:
    """Return a function that counts a full text's tokens using the tokenizer's own library."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], filename)
    if filename.endswith(".model"):
        processor = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda text: len(processor.encode(text))
    tokenizer = tokenizers.Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))
