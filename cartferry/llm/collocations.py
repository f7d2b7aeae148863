"""Find collocations: phrases whose words co-occur far more often than expected by chance.

1. An Apriori filter over hashes (``sieve``) finds potentially frequent phrases, without counts.
2. The text of these candidates is extracted and built into a double-array ``trie`` with one branch
   per language, which is broadcast.
3. Each task starts a trie traversal at every word, advances all traversals level by level, and
   counts visits to accepting states. Spark sums the per-shard count vectors.
4. Joins against the counts table score each phrase at its lowest-scoring split point.

The trie holds a bounded number of the most frequent candidates. The rest are counted exactly in the
same pass by extracting their occurrences, so the number of passes does not grow with the corpus.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartferry.llm.arrays import (
    Batches,
    group_by_size,
    to_list_array,
    concat_ranges,
    split_batches,
    append_columns,
)
from cartferry.llm.rows import text_bytes
from cartferry.llm.sieve import find_frequent_keys, filter_ngrams, encode_words
from cartferry.llm.steps import materialize_and_cleanup, settle
from cartferry.llm.tops import filter_most_frequent, top_n_per_group
from cartferry.llm.trie import ROOT, Trie, build_trie
from cartferry.llm.words import WordSplitter, WordIndex, Words
from cartferry.operators.keyed import union_all
from cartferry.operators.skew import salted_join

MIN_COUNT, LONGEST, TOP = 100, 5, 2000
UNKNOWN_LANGUAGE = "und"

# Spaces and tabs delimit words. Phrases never span punctuation or line breaks.
SPACES, BREAKS = b" \t", b".,;:!?\n\v\f\r"
SPLITTER = WordSplitter(SPACES, BREAKS)

# Trie limits: the number of candidates, and the bytes per candidate including its language.
TRIE_PHRASES, TRIE_PHRASE_BYTES = 1 << 19, 96

SLICE_BYTES, PHRASES_AT_ONCE = 1 << 20, 1 << 17

# Each candidate is sampled at about max(ln(count), SAMPLES_PER_KEY) random occurrences. Candidates
# missed by sampling are counted the same way as those that do not fit in the trie.
SAMPLES_PER_KEY = 4

# Tasks emit trie counts in vector slices of this many candidates, and other counts as rows.
COUNTS_PER_SLICE = 1 << 12
SHARD_SCHEMA = "lang binary, phrase binary, count bigint, slice bigint, counts binary"


class _EncodedTexts(NamedTuple):
    langs: pa.Array
    words: Words
    codes: np.ndarray


def count_phrases(
    docs: DataFrame,
    min_count: int = MIN_COUNT,
    longest: int = LONGEST,
    trie_phrases: int = TRIE_PHRASES,
) -> DataFrame:
    """Count the phrases of one to ``longest`` words that occur at least ``min_count`` times.

    Returns ``(lang, phrase, count)``. Occurrences may overlap. The empty phrase holds the total
    word count of its language, if that reaches ``min_count``. Texts are never truncated, a null
    text is treated as empty and a null ``lang`` becomes 'und'. Duplicate rows are each counted,
    other columns are ignored and empty input returns no rows. ``trie_phrases`` limits the broadcast
    size and does not affect the counts.
    """
    if min(min_count, longest) < 1:
        raise ValueError("min_count and longest must be at least 1")
    lang = F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE)).cast(
        "binary"
    )
    texts = docs.select(lang.alias("lang"), text_bytes())

    def build_counts() -> DataFrame:
        encoded = settle(
            texts.mapInArrow(_encode_batches, "codes binary, words bigint")
        )
        levels, filters = find_frequent_keys(encoded, longest, min_count)
        trie = _build_candidate_trie(
            texts, filter_most_frequent(union_all(levels), trie_phrases), filters
        )
        shards = settle(texts.mapInArrow(partial(_count, trie, filters), SHARD_SCHEMA))
        vectors = (
            shards.filter("slice IS NOT NULL")
            .select("slice", "counts")
            .repartition("slice")
        )
        trie_counts = vectors.mapInArrow(
            partial(_sum_shard_counts, trie), "lang binary, phrase binary, count long"
        )
        return (
            trie_counts.union(
                shards.filter("slice IS NULL").select(*trie_counts.columns)
            )
            .groupBy(
                *(F.col(name).cast("string").alias(name) for name in ("lang", "phrase"))
            )
            .agg(F.sum("count").alias("count"))
            .filter(F.col("count") >= min_count)
        )

    return materialize_and_cleanup(build_counts)


def score_phrases(counts: DataFrame, subsumption_percent: int = 100) -> DataFrame:
    """Score the phrases of two or more words from ``count_phrases``.

    Returns ``(lang, phrase, a, l, r, n, score, cut)``. A phrase that occurs ``a`` times among ``n``
    words is split after its first ``cut`` words, into parts that occur ``l`` and ``r`` times. The
    ``score`` is ``1000 * a * n / (l * r)``, computed exactly and rounded down. The lowest-scoring
    split is used, with ties going to the earliest. A phrase is dropped if a longer phrase
    containing it has at least ``subsumption_percent`` percent of its count.
    """
    phrases = counts.withColumn("words", F.split("phrase", " ")).filter(
        "size(words) > 1"
    )
    size, cut = F.size("words"), F.col("cut")

    def slice_phrase(start: Column | int, length: Column) -> Column:
        return F.array_join(F.slice("words", start, length), " ")

    # A phrase is never more frequent than its subphrases, so only check phrases one word longer.
    subphrase = F.explode(
        F.array(slice_phrase(1, size - 1), slice_phrase(2, size - 1))
    ).alias("phrase")
    superphrase_counts = (
        phrases.select("lang", subphrase, "count")
        .groupBy("lang", "phrase")
        .max("count")
    )
    splits = (
        phrases.join(
            superphrase_counts.toDF("lang", "phrase", "around"),
            ["lang", "phrase"],
            "left",
        )
        .filter(f"around IS NULL OR 100 * around < {subsumption_percent:d} * count")
        .withColumn("cut", F.explode(F.sequence(F.lit(1), size - 1)))
        .withColumns(
            {"first": slice_phrase(1, cut), "rest": slice_phrase(cut + 1, size)}
        )
        .selectExpr("lang", "phrase", "count AS a", "cut", "first", "rest")
    )
    for part_col, count_col in (("first", "l"), ("rest", "r")):
        splits = salted_join(
            splits, counts.toDF("lang", part_col, count_col), ["lang", part_col]
        )
    totals = counts.filter("phrase = ''").selectExpr("lang", "count AS n")
    a, n, left, right = (f"CAST({name} AS decimal(17, 0))" for name in "anlr")
    score = F.expr(f"(1000 * {a} * {n}) div ({left} * {right})").alias("score")
    return (
        salted_join(splits, totals, "lang", keys_like=counts)
        .groupBy("lang", "phrase", "a", "n")
        .agg(F.min(F.struct(score, "cut", "l", "r")).alias("low"))
        .select("lang", "phrase", "a", "low.l", "low.r", "n", "low.score", "low.cut")
    )


def top_collocations(
    docs: DataFrame, top: int = TOP, **count_options: int
) -> DataFrame:
    """Return the ``top`` rows of ``score_phrases`` per language, with ``rank`` after ``lang``.

    Rows are ranked by descending score, then descending count, then the bytes of the phrase. See
    ``count_phrases`` for the other arguments and the handling of nulls and duplicates.
    """
    scored = score_phrases(count_phrases(docs, **count_options))
    ranked = top_n_per_group(
        scored, ["lang"], [F.desc("score"), F.desc("a"), "phrase"], top
    )
    return ranked.select("lang", F.col("rank").cast("bigint"), *scored.columns[1:])


def _build_candidate_trie(
    texts: DataFrame, keys: DataFrame, filters: list[Broadcast]
) -> Broadcast:
    """Build and broadcast a trie of the most frequently sampled phrase for each key."""
    broadcast = texts.sparkSession.sparkContext.broadcast
    key_counts = [column.to_numpy() for column in keys.toArrow().sort_by("key")]
    sample_fn = partial(_sample_candidates, broadcast(key_counts), filters)
    phrase = F.struct("lang", "phrase")
    candidates = (
        texts.mapInArrow(sample_fn, "lang binary, phrase binary, key bigint")
        .filter(F.length("lang") + F.length("phrase") <= TRIE_PHRASE_BYTES)
        .groupBy("key", "lang", "phrase")
        .count()
        .groupBy("key")
        .agg(F.max_by(phrase, F.struct("count", phrase)).alias("usual"))
        .select("usual.*")
        .toArrow()
    )
    lang, phrase = (column.combine_chunks() for column in candidates.columns)
    word_lists = pc.split_pattern(phrase, " ")
    langs = lang.dictionary_encode()
    words = word_lists.flatten().dictionary_encode()
    lengths = word_lists.value_lengths().to_numpy()
    symbols = np.insert(
        words.indices.to_numpy(), np.cumsum(lengths) - lengths, langs.indices
    )
    trie, accept_states = build_trie(symbols, lengths + 1)
    return broadcast(
        (tuple(trie), langs.dictionary, words.dictionary, accept_states, lang, phrase)
    )


def _read(batches: Batches) -> Iterator[_EncodedTexts]:
    for batch in split_batches(batches, "bytes", SLICE_BYTES):
        for chunk in _split_oversized_text(batch):
            words = SPLITTER(chunk["bytes"])
            yield _EncodedTexts(
                chunk["lang"], words, encode_words(words, chunk["lang"])
            )


def _split_oversized_text(batch: pa.RecordBatch) -> Batches:
    """Yield the batch, splitting its last text at phrase boundaries if it is oversized.

    Only the last text in a batch from ``split_batches`` can exceed ``SLICE_BYTES``.
    """
    if (last_text := batch["bytes"][-1].as_buffer()).size <= SLICE_BYTES:
        yield batch
        return
    yield batch[:-1]
    for match in re.finditer(b"(?s).{1,%d}[^%s]*" % (SLICE_BYTES, BREAKS), last_text):
        yield pa.record_batch({"lang": batch["lang"][-1:], "bytes": [bytes(match[0])]})


def _encode_batches(batches: Batches) -> Batches:
    for texts in _read(batches):
        yield pa.record_batch(
            {"codes": [texts.codes.tobytes()], "words": [len(texts.codes)]}
        )


def _extract_phrases(
    texts: _EncodedTexts, starts: np.ndarray, length: int
) -> pa.RecordBatch:
    lengths = np.full(len(starts), length)
    words = texts.words.distinct.take(
        texts.words.place[concat_ranges(starts, lengths)]
    ).cast(pa.binary())
    phrases = pc.binary_join(to_list_array(words, lengths), b" ")
    return pa.record_batch(
        [texts.langs.take(texts.words.row[starts]), phrases], ["lang", "phrase"]
    )


def _sample_candidates(
    wanted: Broadcast, filters: list[Broadcast], batches: Batches
) -> Batches:
    """Yield the phrases at a random sample of the occurrences of each key in ``wanted``."""
    (target_keys, counts), rng = wanted.value, np.random.default_rng(
        TaskContext.get().partitionId()
    )
    rates = np.maximum(np.log(counts), SAMPLES_PER_KEY) / counts
    max_rate = rates.max(initial=0)
    for texts in _read(batches):
        for length, (starts, keys) in enumerate(
            filter_ngrams(texts.codes, [f.value for f in filters]), 1
        ):
            draws = rng.random(len(keys))
            sampled = np.flatnonzero(draws < max_rate)
            starts = starts[sampled]
            keys = keys[sampled].view(np.int64)
            draws = draws[sampled]
            indices = np.searchsorted(target_keys, keys, "right") - 1
            sampled = (target_keys[indices] == keys) & (draws < rates[indices])
            yield append_columns(
                _extract_phrases(texts, starts[sampled], length), key=keys[sampled]
            )


def _count(shared: Broadcast, filters: list[Broadcast], batches: Batches) -> Batches:
    trie_arrays, langs, words, accept_states, *_ = shared.value
    trie, langs, words = Trie(*trie_arrays), WordIndex(langs), WordIndex(words)
    is_accepting = np.zeros(len(trie.check), bool)
    state_counts = np.zeros(len(trie.check), np.int64)
    is_accepting[accept_states] = True

    def count_batch(texts: _EncodedTexts) -> pa.RecordBatch:
        """Update ``state_counts`` and return count rows for phrases that are not in the trie."""
        symbols = words.places(texts.words.distinct)[texts.words.place]
        matched_rows, lang_states = trie.advance(
            np.full(len(texts.langs), ROOT), langs.places(texts.langs)
        )
        start_states = np.full(len(texts.langs), -1)
        start_states[matched_rows] = lang_states
        starts = np.flatnonzero(start_states[texts.words.row] >= 0)
        states = start_states[texts.words.row[starts]]
        visited = []

        word_counts = np.bincount(texts.words.row, minlength=len(texts.langs))
        fallback_batches = [
            pa.record_batch(
                {
                    "lang": texts.langs,
                    "phrase": [b""] * len(word_counts),
                    "n": word_counts,
                }
            )
        ]
        for depth, (candidate_starts, _) in enumerate(
            filter_ngrams(texts.codes, [f.value for f in filters])
        ):
            active, states = trie.advance(states, symbols[starts + depth])
            starts = starts[active]
            visited.append(states)
            counted = np.zeros(len(symbols), bool)
            counted[starts] = is_accepting[states]
            unmatched = candidate_starts[~counted[candidate_starts]]
            fallback_batches.append(
                append_columns(
                    _extract_phrases(texts, unmatched, depth + 1),
                    n=np.ones_like(unmatched),
                )
            )
            extendable = np.flatnonzero(texts.words.continued[starts + depth])
            starts = starts[extendable]
            states = states[extendable]
        np.add(
            state_counts,
            np.bincount(np.concatenate(visited), minlength=len(state_counts)),
            state_counts,
        )
        return pa.concat_batches(fallback_batches)

    for batch_group in group_by_size(map(count_batch, _read(batches)), PHRASES_AT_ONCE):
        grouped = pa.Table.from_batches(batch_group).group_by(
            ["lang", "phrase"], use_threads=False
        )
        aggregated = grouped.aggregate([("n", "sum")]).rename_columns(
            {"n_sum": "count"}
        )
        for batch in aggregated.to_batches():
            null_slice, null_counts = (
                pa.nulls(len(batch), dtype) for dtype in (pa.int64(), pa.binary())
            )
            yield append_columns(batch, slice=null_slice, counts=null_counts)
    placeholder_cols = {"lang": [b""], "phrase": [b""], "count": [0]}
    for offset in range(0, len(accept_states), COUNTS_PER_SLICE):
        counts = state_counts[accept_states[offset : offset + COUNTS_PER_SLICE]]
        yield pa.record_batch(
            placeholder_cols | {"slice": [offset], "counts": [counts.tobytes()]}
        )


def _sum_shard_counts(shared: Broadcast, batches: Batches) -> Batches:
    """Sum this partition's count vector slices across shards and yield the candidate totals."""
    *_, langs, phrases = shared.value
    totals = np.zeros(len(phrases), np.int64)
    for batch in batches:
        for offset, counts in zip(
            batch["slice"].to_pylist(), batch["counts"], strict=True
        ):
            totals[offset : offset + COUNTS_PER_SLICE] += np.frombuffer(
                counts.as_py(), np.int64
            )
    yield pa.record_batch([langs, phrases, totals], ["lang", "phrase", "count"]).filter(
        totals > 0
    )
