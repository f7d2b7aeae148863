"""Rank all documents against many queries (items) using BM25 in integer arithmetic.

A document's score depends only on its *bag* of words, restricted to the query terms, and its length
normalization factor ``m``. Documents with the same bag and factor form an equivalence *class*, which
covers exact duplicates as well as texts that differ only in non-query terms. Classes are matched by
hash, verified against the bag itself, and scored once. Only the top-scoring classes are then
expanded into their member documents, in ascending id order.

Queries are processed in size-bounded blocks. Each block is broadcast and scans the corpus once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartferry.llm.arrays import (
    Batches,
    flatten_bytes,
    concat_ranges,
    slice_by_size,
    split_batches,
    append_columns,
)
from cartferry.llm.rows import doc_id, text_bytes
from cartferry.llm.steps import materialize_and_cleanup, settle
from cartferry.llm.tops import top_n_per_group
from cartferry.llm.totals import with_running_total
from cartferry.llm.words import WordSplitter, WordIndex
from cartferry.operators.keyed import union_all
from cartferry.operators.skew import salted_join
from cartferry.sources.tables import create_empty_table

# Tokenize on non-alphanumeric ASCII characters.
SPLITTER = WordSplitter(bytes(code for code in range(128) if not chr(code).isalnum()))

# Target size of a query block, and the per-query overhead added to the text length.
BLOCK_BYTES, ITEM_BYTES = 1 << 22, 256

SLICE_BYTES = 1 << 20

# Target size of a scoring batch, counted as postings plus score matrix cells.
VALUES_PER_BATCH = 1 << 20

HIT_SCHEMA = "item_id bigint, rank int, doc_id bigint, score bigint"
CLASS_KEY = ["digest", "m", "bag"]

# Sentinel that makes null ids sort last.
MAX_ID = (1 << 63) - 1


@dataclass(frozen=True)
class Bm25Params:
    """The BM25 parameters ``k1`` and ``b``, scaled to integers."""

    k1_tenths: int = 12
    b_percent: int = 25


DEFAULT_BM25 = Bm25Params()


class _Postings(NamedTuple):
    """Posting lists for a block: the queries containing each term, with term frequencies."""

    firsts: np.ndarray
    items: np.ndarray
    repeats: np.ndarray
    item_count: int


def search(
    docs: DataFrame,
    items: DataFrame,
    k: int = 20,
    bm25: Bm25Params = DEFAULT_BM25,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``(item_id, rank, doc_id, score)`` for each item's top ``k`` documents scoring above 0.

    Let ``N`` be the number of documents with at least one term, ``L`` their total term count and
    ``df`` a term's document frequency. Its IDF weight is ``w = floor(1000 * ln((2N + 2) / (2df + 1)))``.
    A document of ``n`` terms has length factor ``m = 100 - b + b * n * N div L``. Its score is the
    sum of ``w * (10^9 * tf div (1000 * tf + k1 * m))`` over the item's terms, including repeats.
    Ties are broken by ascending id, nulls last.

    Neither documents nor items are truncated; null and empty texts have no terms. Duplicate
    documents are counted and ranked individually. Items are deduplicated, but different texts with
    the same ``item_id`` are separate queries. Other columns are ignored, and the result is empty if
    either input is empty. ``block_bytes`` does not affect the result.
    """
    queries = items.select(F.col("item_id").cast("bigint"), text_bytes()).distinct()
    queries = queries.withColumn("size", F.length("bytes") + ITEM_BYTES)
    queries = with_running_total(queries, "end", "size", ["item_id", "bytes"])
    queries = settle(
        queries.withColumn("block", F.expr(f"(end - size) div {block_bytes:d}"))
    )
    texts = docs.select(doc_id(), text_bytes())
    hits = [
        materialize_and_cleanup(
            partial(
                _search_block,
                texts,
                queries.filter(F.col("block") == block_id),
                k,
                bm25,
            )
        )
        for (block_id,) in queries.select("block").distinct().collect()
    ]
    return union_all([create_empty_table(docs.sparkSession, HIT_SCHEMA), *hits])


def bag_classes(bags: DataFrame) -> DataFrame:
    """Group by ``CLASS_KEY``, returning the row count (``members``) and minimum id (``first_id``)."""
    first_id = F.min(F.coalesce("doc_id", F.lit(MAX_ID))).alias("first_id")
    return bags.groupBy(*CLASS_KEY).agg(F.count("*").alias("members"), first_id)


def _search_block(
    texts: DataFrame, block: DataFrame, k: int, bm25: Bm25Params
) -> DataFrame:
    broadcast = texts.sparkSession.sparkContext.broadcast
    item_ids, query_texts = (
        column.combine_chunks() for column in block.select("item_id", "bytes").toArrow()
    )
    terms, postings = _build_inverted_index(query_texts)
    build_bags = partial(_build_term_bags, broadcast(terms))
    bags = settle(texts.mapInArrow(build_bags, "doc_id bigint, n bigint, bag binary"))
    doc_count, total_length = bags.agg(F.count("*"), F.sum("n")).first()
    length_norm_sql = f"({bm25.b_percent:d} * CAST(n AS decimal(12, 0)) * {doc_count}) div {total_length or 1}"
    bags = (
        bags.filter("length(bag) > 0")
        .withColumn("m", 100 - bm25.b_percent + F.expr(length_norm_sql))
        .withColumn("digest", F.xxhash64("bag", "m"))
    )
    # Materialize so that the generated class ids are stable.
    classes = settle(
        bag_classes(bags).withColumn("class", F.monotonically_increasing_id())
    )

    weights = _idf_weights(classes, len(terms), doc_count)
    scored = classes.select("class", "first_id", "m", "bag").mapInArrow(
        partial(
            _top_k_classes,
            broadcast((tuple(postings), weights, item_ids)),
            k,
            bm25.k1_tenths,
        ),
        "item bigint, score bigint, first_id bigint, class bigint, item_id bigint",
    )
    # The top k classes suffice: their first members outrank every document in the remaining classes.
    top_classes = settle(
        top_n_per_group(scored, ["item"], [F.desc("score"), "first_id"], k)
    )
    hits = top_classes.join(
        _first_members(bags, classes.join(top_classes, "class", "left_semi"), k),
        "class",
    )
    ranked = top_n_per_group(
        hits, ["item"], [F.desc("score"), F.asc_nulls_last("doc_id")], k
    )
    return ranked.select("item_id", "rank", "doc_id", "score")


def _build_inverted_index(texts: pa.Array) -> tuple[pa.Array, _Postings]:
    words = SPLITTER(texts)
    pairs = words.place.astype(np.int64) * len(texts) + words.row
    pairs, counts = np.unique(pairs, return_counts=True)
    term_ids, item_indices = np.divmod(pairs, len(texts))
    offsets = np.searchsorted(term_ids, np.arange(len(words.distinct) + 1))
    return words.distinct, _Postings(offsets, item_indices, counts, len(texts))


def _build_term_bags(terms: Broadcast, batches: Batches) -> Batches:
    """Yield the length ``n`` and ``bag`` of (term id, count) pairs for each document with any terms."""
    index = WordIndex(terms.value)
    for batch in split_batches(batches, "bytes", SLICE_BYTES):
        words = SPLITTER(batch["bytes"])
        term_ids = index.places(words.distinct)[words.place]
        matched_indices = np.flatnonzero(term_ids >= 0)
        pairs = (
            words.row[matched_indices].astype(np.int64) << 32
            | term_ids[matched_indices]
        )
        pairs, counts = np.unique(pairs, return_counts=True)
        entries = np.stack([pairs, counts], axis=1).astype(np.int32)
        offsets = 8 * np.searchsorted(pairs >> 32, np.arange(len(batch) + 1)).astype(
            np.int32
        )
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(entries.tobytes())]
        doc_lengths = np.bincount(words.row, minlength=len(batch))
        bags = pa.Array.from_buffers(pa.binary(), len(batch), buffers)
        yield append_columns(batch.select(["doc_id"]), n=doc_lengths, bag=bags).filter(
            doc_lengths > 0
        )


def _flatten_bags(bags: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode the bags into parallel arrays of row indices, term ids and counts."""
    data, offsets = flatten_bytes(bags)
    term_ids, counts = data.view(np.int32).reshape(-1, 2).T.astype(np.int64)
    return np.repeat(np.arange(len(bags)), np.diff(offsets) // 8), term_ids, counts


def _idf_weights(classes: DataFrame, terms: int, documents: int) -> np.ndarray:
    def count_doc_freqs(batches: Batches) -> Batches:
        doc_freqs = np.zeros(terms, np.int64)
        for batch in split_batches(batches, "bag", SLICE_BYTES):
            rows, term_ids, _ = _flatten_bags(batch["bag"])
            np.add.at(doc_freqs, term_ids, batch["members"].to_numpy()[rows])
        yield pa.record_batch(
            [np.flatnonzero(doc_freqs), doc_freqs[doc_freqs > 0]], ["term", "df"]
        )

    partial_counts = classes.select("bag", "members").mapInArrow(
        count_doc_freqs, "term bigint, df bigint"
    )
    term_ids, totals = partial_counts.groupBy("term").sum("df").toArrow()
    doc_freqs = np.zeros(terms, np.int64)
    doc_freqs[term_ids.to_numpy()] = totals.to_numpy()
    return np.floor(1000 * np.log((2 * documents + 2) / (2 * doc_freqs + 1))).astype(
        np.int64
    )


def _top_k_classes(shared: Broadcast, k: int, k1: int, batches: Batches) -> Batches:
    """Yield the top ``k`` classes for each query within this partition."""
    postings, weights, item_ids = shared.value
    postings = _Postings(*postings)
    top_k = np.zeros((4, 0), np.int64)
    min_scores = np.ones(postings.item_count, np.int64)
    for classes, scores in _score_classes(postings, weights, k1, batches):
        rows, item_indices = np.nonzero(scores >= min_scores)
        id_columns = (classes[name].to_numpy()[rows] for name in ("first_id", "class"))
        top_k = np.hstack(
            [top_k, [item_indices, scores[rows, item_indices], *id_columns]]
        )
        top_k = top_k[:, np.lexsort((top_k[2], -top_k[1], top_k[0]))]
        rank = np.arange(1, top_k.shape[1] + 1) - np.searchsorted(top_k[0], top_k[0])
        min_scores[top_k[0, rank == k]] = top_k[1, rank == k]
        top_k = top_k[:, rank <= k]
    names = ["item", "score", "first_id", "class", "item_id"]
    yield pa.record_batch(
        [*np.ascontiguousarray(top_k), item_ids.take(top_k[0])], names
    )


def _score_classes(
    postings: _Postings, weights: np.ndarray, k1: int, batches: Batches
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield small batches of classes, each with its class-by-query score matrix."""
    posting_lengths = np.diff(postings.firsts)
    for batch in split_batches(batches, "bag", SLICE_BYTES):
        rows, term_ids, _ = _flatten_bags(batch["bag"])
        costs = (
            np.bincount(rows, posting_lengths[term_ids], len(batch)).astype(np.int64)
            + postings.item_count
        )
        for classes in (
            batch[row_slice] for row_slice in slice_by_size(costs, VALUES_PER_BATCH)
        ):
            rows, term_ids, tf = _flatten_bags(classes["bag"])
            m = classes["m"].to_numpy()[rows]
            match_counts = posting_lengths[term_ids]
            term_scores = weights[term_ids] * (10**9 * tf // (1000 * tf + k1 * m))
            posting_indices = concat_ranges(postings.firsts[term_ids], match_counts)
            scores = np.zeros(len(classes) * postings.item_count, np.int64)
            score_indices = (
                np.repeat(rows * postings.item_count, match_counts)
                + postings.items[posting_indices]
            )
            np.add.at(
                scores,
                score_indices,
                np.repeat(term_scores, match_counts)
                * postings.repeats[posting_indices],
            )
            yield classes, scores.reshape(len(classes), -1)


def _first_members(bags: DataFrame, classes: DataFrame, k: int) -> DataFrame:
    """Return ``(class, doc_id)`` for the ``k`` lowest-id documents in each of the given classes."""
    class_keys = settle(classes.select(*CLASS_KEY, "class"))
    # Prefilter on the hashes, which are small enough to broadcast, so that few bags are shuffled.
    candidates = bags.join(settle(class_keys.select("digest")), "digest", "left_semi")
    members = salted_join(candidates, class_keys, CLASS_KEY).select("class", "doc_id")
    return top_n_per_group(members, ["class"], [F.asc_nulls_last("doc_id")], k).drop(
        "rank"
    )
