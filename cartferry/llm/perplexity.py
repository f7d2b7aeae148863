"""Score texts with a Brown class-based bigram model.

    P(word | previous word) = P(its class | the previous class) * P(word | its class)

Texts are split on ASCII whitespace, with A-Z lower-cased and one end token appended per text.
Classes come from ``exchange`` clustering over all training bigrams, with each training word
reassigned individually. An out-of-vocabulary (OOV) word takes the class distribution of the
training words that share its suffix. Transitions use Witten-Bell smoothing and emissions use
additive smoothing.

The count and class of every training word are stored in a distributed vocabulary table that grows
with the corpus. Only a bounded head of frequent words is broadcast, which removes the hot keys from
the joins that look up all other words.
"""

from __future__ import annotations

import hashlib
from contextvars import copy_context
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartferry.llm.arrays import (
    Batches,
    group_by_size,
    flatten_bytes,
    to_list_array,
    hash_uint64,
    split_batches,
    append_columns,
)
from cartferry.llm.exchange import BOUNDARY, cluster_symbols, count_contexts
from cartferry.llm.rows import doc_id, text
from cartferry.llm.steps import settle
from cartferry.llm.tallies import PAIR_COUNTS_SCHEMA
from cartferry.llm.tops import filter_most_frequent
from cartferry.llm.words import WordSplitter, WordIndex, word_hashes
from cartferry.sources.scratch import short_lived

NUM_CLASSES = 64
NUM_SWEEPS = 8
HEAD_WORDS = 1 << 18

# Longer words are stored in the head as SHA-256 digests, so its size in bytes is bounded too.
HEAD_WORD_BYTES = 48

# OOV words are bucketed by a hash of their suffix bytes.
ENDINGS, ENDING_BYTES = 1024, 4

SPLITTER = WordSplitter(b" \t\n\v\f\r")
SLICE_BYTES = 1 << 21

# Number of words or bigrams a task pre-aggregates before emitting their counts to Spark.
WORDS_AT_ONCE, BIGRAMS_AT_ONCE = 1 << 18, 1 << 19

# The bigram table is partitioned into blocks covering about this many training tokens each.
BLOCK_TOKENS = 1 << 19


class Lexicon:
    """The most frequent training words, in rank order."""

    def __init__(self, words: pa.Array, counts: np.ndarray) -> None:
        self.words, self.counts = WordIndex(words), counts

    def symbols(self, words: pa.Array) -> np.ndarray:
        """Encode each word as its 1-based rank, or as a negative hash if it is not in the head."""
        words = words.cast(pa.large_binary())
        if (is_long := pc.greater(pc.binary_length(words), HEAD_WORD_BYTES)).true_count:
            digests = [
                hashlib.sha256(word).hexdigest()
                for word in words.filter(is_long).to_pylist()
            ]
            words = pc.replace_with_mask(
                words, is_long, pa.array(digests, pa.large_binary())
            )
        hashes = word_hashes(words)
        ranks = self.words.places(words, hashes) + 1
        # Copy the hash's highest bit into the lowest bit, as ``exchange`` requires.
        return np.where(
            ranks > 0, ranks, ~(hashes >> 3 << 1 | hashes >> 63).view(np.int64)
        )


@dataclass(frozen=True)
class ClassModel:
    """Class-based bigram model returned by ``fit_class_model``."""

    vocabulary: DataFrame
    """``(word, count, ending, class)`` for every training word."""
    head: Broadcast
    """Constructor arguments for ``Lexicon``."""
    class_of: np.ndarray
    """Class of each head word, indexed by rank."""
    steps: Broadcast
    """State transition matrix: log10 of the transition probability divided by the target state's
    smoothed size. States are the classes, followed by the suffix buckets for OOV words."""
    smoothing: float
    texts: int
    tokens: int
    distinct_tokens: int


def fit_class_model(
    docs: DataFrame,
    classes: int = NUM_CLASSES,
    sweeps: int = NUM_SWEEPS,
    head_words: int = HEAD_WORDS,
    smoothing: float = 1.0,
) -> ClassModel:
    """Fit the model on all tokens in the ``text`` column.

    Null texts are treated as empty, and duplicate rows are all counted. With no training text, all
    tokens are OOV. ``head_words`` limits the broadcast size, not the number of words clustered.
    Frequency ties are broken by byte order. A word changes class only if another is strictly
    better, with ties going to the first. Other columns are ignored.
    """
    if classes < 2 or smoothing <= 0:
        raise ValueError("a model needs at least two classes and some smoothing")
    sc = docs.sparkSession.sparkContext
    texts = docs.select(text())
    outer_context = copy_context()
    with short_lived():
        word_counts = texts.mapInArrow(_count_words, "word string, count bigint")
        word_counts = settle(
            word_counts.groupBy("word").agg(F.sum("count").alias("count"))
        )
        head = sc.broadcast(_select_head_words(word_counts, head_words, classes - 2))
        n_texts, (distinct_words, n_words) = (
            texts.count(),
            word_counts.agg(F.count("*"), F.sum("count")).first(),
        )
        n_tokens = (n_words or 0) + n_texts
        distinct_tokens = distinct_words + (n_texts > 0)

        n_blocks = (n_tokens // BLOCK_TOKENS | 1) + 1
        contexts = texts.mapInArrow(
            partial(_count_batch_contexts, head, n_blocks), PAIR_COUNTS_SCHEMA
        )
        n_head_symbols = 1 + len(head.value[0])
        class_of, tail_classes, transitions = cluster_symbols(
            contexts, n_blocks, n_head_symbols, classes, sweeps
        )
        annotated = word_counts.mapInArrow(
            partial(_annotate_words, head, class_of),
            "word string, count bigint, ending bigint, symbol bigint, head_class bigint",
        )
        word_class = F.coalesce("class", "head_class", F.lit(classes - 1)).alias(
            "class"
        )
        assignments = annotated.join(tail_classes, "symbol", "left").select(
            "word", "count", "ending", word_class
        )
        vocabulary = outer_context.run(settle, assignments)

    suffix_class_counts = np.zeros((ENDINGS, classes))
    sizes = vocabulary.groupBy("ending", "class").count().toArrow()
    suffix_class_counts[sizes["ending"].to_numpy(), sizes["class"].to_numpy()] = sizes[
        "count"
    ].to_numpy()
    log_probs = sc.broadcast(
        _transition_log_probs(transitions, suffix_class_counts, smoothing)
    )
    return ClassModel(
        vocabulary,
        head,
        class_of,
        log_probs,
        smoothing,
        n_texts,
        n_tokens,
        distinct_tokens,
    )


def score_texts(docs: DataFrame, model: ClassModel) -> DataFrame:
    """Return ``(doc_id, n_tokens, n_known, unigram_score, score, perplexity)`` for each input row.

    ``score`` is the log10 probability of the full, untruncated text. ``unigram_score`` is a baseline
    from a unigram model with the same counts and smoothing. ``n_known`` counts the tokens seen in
    training. A null or empty text consists of only its end token. Ids may be null, duplicate rows
    are preserved, other columns are ignored, and empty input returns no rows.
    """
    lookup_tables = model.head, model.class_of, model.steps
    score_batches = partial(_score_head, *lookup_tables, model.smoothing, model.texts)
    schema = (
        "doc_id bigint, n_tokens bigint, n_known bigint, log_counts double, path binary,"
        " rare_words array<string>"
    )
    # The row id is stable once materialized.
    head_scores = settle(
        docs.select(doc_id(), text())
        .mapInArrow(score_batches, schema)
        .withColumn("serial", F.monotonically_increasing_id())
    )
    # Rare words were scored as OOV; compute corrections for those found in the vocabulary.
    corrections = (
        head_scores.select("serial", F.posexplode("rare_words").alias("place", "word"))
        .join(model.vocabulary, "word")
        # A text's words are spread across tasks, so partial aggregation would only build tiny lists.
        .repartition("serial")
        .groupBy("serial")
        .agg(
            F.count("*").alias("more_known"),
            F.sum(F.log10(F.col("count") / model.smoothing + 1)).alias(
                "more_log_counts"
            ),
            F.collect_list(F.shiftleft("class", 32) + F.col("place")).alias("placed"),
        )
    )
    log_probs = model.steps

    def score_paths(paths: pa.Array, placed: pa.Array) -> pa.Array:
        return pa.array(
            map(partial(_sum_log_probs, log_probs.value), paths, placed), pa.float64()
        )

    log_counts = F.col("log_counts") + F.coalesce("more_log_counts", F.lit(0.0))
    smoothed_total = model.tokens + model.smoothing * (model.distinct_tokens + 1)
    score = log_counts + F.col("log_steps")
    scored = head_scores.join(corrections, "serial", "left").withColumn(
        "log_steps", F.arrow_udf(score_paths, "double")("path", "placed")
    )
    return scored.select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        (log_counts - F.col("n_tokens") * float(np.log10(smoothed_total))).alias(
            "unigram_score"
        ),
        score.alias("score"),
        F.pow(10.0, -score / F.col("n_tokens")).alias("perplexity"),
    )


def word_classes(model: ClassModel) -> DataFrame:
    """Return ``(word, count, class)`` for every training word."""
    return model.vocabulary.select("word", "count", "class")


def classify_endings(words: pa.Array) -> np.ndarray:
    """Hash each word's suffix into one of ``ENDINGS`` buckets."""
    data, offsets = flatten_bytes(words)
    suffix = np.zeros(len(words), np.uint64)
    for offset_from_end in range(1, ENDING_BYTES + 1):
        suffix = (
            suffix << np.uint64(8)
            | data[np.maximum(offsets[1:] - offset_from_end, offsets[:-1])]
        )
    return (hash_uint64(suffix) >> np.uint64(32)).astype(np.int64) % ENDINGS


def _select_head_words(
    vocabulary: DataFrame, max_words: int, min_words: int
) -> tuple[pa.Array, np.ndarray]:
    """Return the words and counts above the lowest count threshold that keeps at most ``max_words``.

    The top ``min_words`` are always included because they seed the classes. Otherwise, words
    reassigned in parallel would all move to the same empty class.
    """
    is_short = F.octet_length("word") <= HEAD_WORD_BYTES
    word_key = F.when(is_short, F.col("word")).otherwise(F.sha2("word", 256))
    keyed_words = vocabulary.withColumn("word", word_key)
    head = filter_most_frequent(keyed_words, max_words).toArrow()
    if len(head) < min_words:
        head = keyed_words.orderBy(F.desc("count"), "word").limit(min_words).toArrow()
    head = head.sort_by([("count", "descending"), ("word", "ascending")])
    return head["word"].combine_chunks(), head["count"].to_numpy()


def _transition_log_probs(
    transitions: np.ndarray, members: np.ndarray, smoothing: float
) -> np.ndarray:
    """Compute ``ClassModel.steps``. ``members`` counts training words by suffix bucket and class."""
    # Suffix buckets not seen in training fall back to the overall class distribution.
    class_prior = (
        members.sum(axis=0) if members.any() else np.arange(len(transitions)) > 0
    )
    class_probs = np.where(members.any(axis=1, keepdims=True), members, class_prior)
    class_probs /= class_probs.sum(axis=1, keepdims=True)

    # The end token counts as a word in its class; each suffix spreads one OOV word across classes.
    class_totals = transitions.sum(axis=0) + smoothing * (members + class_probs).sum(
        axis=0
    )
    class_totals[0] += smoothing
    n_successors = np.maximum(np.count_nonzero(transitions, axis=1), 1)[:, None]
    scaled_counts = np.divide(
        transitions,
        class_totals,
        out=np.zeros_like(transitions),
        where=class_totals > 0,
    )
    scaled_probs = (scaled_counts + n_successors / class_totals.sum()) / (
        transitions.sum(axis=1)[:, None] + n_successors
    )
    state_class_probs = np.vstack([np.eye(len(transitions)), class_probs])
    return np.log10(state_class_probs @ scaled_probs @ state_class_probs.T)


def _as_text(words: pa.Array) -> pa.Array:
    return words.cast(pa.binary()).view(pa.string())


def _with_boundaries(
    symbols: np.ndarray, row_indices: np.ndarray, n_texts: int
) -> np.ndarray:
    """Concatenate the texts' symbols, with a boundary symbol before, between and after texts."""
    sequence = np.full(len(symbols) + n_texts + 1, BOUNDARY, symbols.dtype)
    sequence[np.arange(len(symbols)) + row_indices + 1] = symbols
    return sequence


def _count_words(batches: Batches) -> Batches:
    def count_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        words, word_indices, *_ = SPLITTER(batch["text"])
        return pa.record_batch([words, np.bincount(word_indices)], ["word", "count"])

    for batch_group in group_by_size(
        map(count_batch, split_batches(batches, "text", SLICE_BYTES)), WORDS_AT_ONCE
    ):
        combined = pa.concat_batches(batch_group)
        encoded = combined["word"].dictionary_encode()
        counts = np.bincount(encoded.indices.to_numpy(), combined["count"].to_numpy())
        yield pa.record_batch(
            {"word": _as_text(encoded.dictionary), "count": counts.astype(int)}
        )


def _count_batch_contexts(head: Broadcast, blocks: int, batches: Batches) -> Batches:
    lexicon = Lexicon(*head.value)

    def encode_batch(batch: pa.RecordBatch) -> np.ndarray:
        words, word_indices, row_indices, _ = SPLITTER(batch["text"])
        return _with_boundaries(
            lexicon.symbols(words)[word_indices], row_indices, len(batch)
        )[1:]

    sequences = map(encode_batch, split_batches(batches, "text", SLICE_BYTES))
    for sequence_group in group_by_size(sequences, BIGRAMS_AT_ONCE):
        yield from count_contexts(np.concatenate([[BOUNDARY], *sequence_group]), blocks)


def _annotate_words(head: Broadcast, class_of: np.ndarray, batches: Batches) -> Batches:
    lexicon = Lexicon(*head.value)
    for batch_group in group_by_size(batches, WORDS_AT_ONCE):
        combined = pa.concat_batches(batch_group)
        symbols = lexicon.symbols(combined["word"])
        head_classes = pa.array(
            class_of[np.maximum(symbols, 0)].astype(np.int64), mask=symbols < 0
        )
        yield append_columns(
            combined,
            ending=classify_endings(combined["word"]),
            symbol=symbols,
            head_class=head_classes,
        )


def _score_head(
    head: Broadcast,
    class_of: np.ndarray,
    steps: Broadcast,
    smoothing: float,
    ends: int,
    batches: Batches,
) -> Batches:
    """Yield each text's totals, state path and rare words, treating words outside the head as OOV."""
    lexicon = Lexicon(*head.value)
    n_states = len(steps.value)
    for batch in split_batches(batches, "text", SLICE_BYTES):
        words, word_indices, row_indices, _ = SPLITTER(batch["text"])
        ranks = np.maximum(lexicon.symbols(words), 0)
        counts = np.append(0, lexicon.counts)[ranks]
        sum_per_text = partial(np.bincount, minlength=len(batch))
        n_tokens = sum_per_text(row_indices) + 1
        is_rare = (ranks == 0)[word_indices]
        n_rare = sum_per_text(row_indices[is_rare])
        log_counts = sum_per_text(
            row_indices, np.log10(counts + smoothing)[word_indices]
        )
        word_states = np.where(
            ranks > 0, class_of[ranks], n_states - ENDINGS + classify_endings(words)
        )
        token_states = word_states.astype(np.min_scalar_type(n_states))[word_indices]
        paths = np.split(token_states, np.cumsum(n_tokens - 1)[:-1])
        yield append_columns(
            batch.select(["doc_id"]),
            n_tokens=n_tokens,
            n_known=n_tokens - n_rare - (ends == 0),
            log_counts=log_counts + np.log10(ends + smoothing),
            path=pa.array([path.tobytes() for path in paths], pa.binary()),
            rare_words=to_list_array(
                _as_text(words).take(word_indices[is_rare]), n_rare
            ),
        )


def _sum_log_probs(
    steps: np.ndarray, states: pa.BinaryScalar, placed: pa.ListScalar
) -> float:
    """Sum one text's transition scores after assigning in-vocabulary rare words their classes.

    Each ``placed`` value packs a word's class into the upper 32 bits and its index among the text's
    rare words into the lower 32 bits.
    """
    path = np.concatenate(
        [[0], np.frombuffer(states.as_py(), np.min_scalar_type(len(steps))), [0]]
    )
    if placed.is_valid:
        classes, rare_indices = np.divmod(placed.values.to_numpy(), 1 << 32)
        path[np.flatnonzero(path >= len(steps) - ENDINGS)[rare_indices]] = classes
    return float(steps[path[:-1], path[1:]].sum())
