"""A k-nearest-neighbours document quality classifier in a latent semantic space.

Each text is a bag of hashed terms of two kinds: words and word *forms*. A form encodes a word's
case, its trailing punctuation and whether it repeats the previous word. Terms are TF-IDF weighted
and projected onto the top singular vectors of the labelled examples (Deerwester et al., "Indexing by
latent semantic analysis", 1990). The example vectors are broadcast, and documents are compared
with all of them in blocks, so scoring needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartferry.llm.arrays import (
    Batches,
    to_list_array,
    hash_uint64,
    slice_by_text_size,
    normalize_rows,
    append_columns,
)
from cartferry.llm.rows import doc_id, text_bytes
from cartferry.llm.tokens import SCAN_BYTES, tokenize

WORD_TERMS, FORM_TERMS = 1536, 512
NUM_TERMS = WORD_TERMS + FORM_TERMS

MAX_EXAMPLES = 8192
NUM_DIMENSIONS = 48
NUM_NEIGHBOURS = 15
THRESHOLD = 0.3

# Upweight form features so the far more numerous word features do not dominate.
FORM_WEIGHT = 2.0

# A neighbour's weight is its cosine similarity raised to this power, so a few close examples of a
# rare type of low-quality text outweigh the many distant neighbours.
SHARPNESS = 8

# Documents per block when computing cosine similarities.
BLOCK_ROWS = 128

# Cosine similarities within this tolerance are treated as tied.
TIE_TOLERANCE = 1e-9

# Weight of the prior (the mean example label), which sets the score when no neighbour is similar.
PRIOR_WEIGHT = 1e-3


class QualityModel(NamedTuple):
    """Model returned by ``fit_quality``. Its size is bounded by the parameters, not the corpus."""

    idf: np.ndarray
    axes: np.ndarray
    """Projection matrix of shape (terms, latent dimensions)."""
    examples: np.ndarray
    """Unit vectors, as a matrix of shape (examples, latent dimensions)."""
    labels: np.ndarray


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    dimensions: int = NUM_DIMENSIONS,
) -> QualityModel:
    """Fit the classifier on ``labels`` (``doc_id``, ``label``: 1 for good, 0 for poor).

    Document frequencies are computed over all of ``docs``. The examples are a hash-based sample of
    at most ``max_examples`` labelled documents. Null ids, labels other than 0 and 1, and labels with
    no matching document are ignored. Duplicate labels and duplicate texts are merged into one
    example with their mean label.
    """
    texts = docs.select(doc_id(), text_bytes())
    idf = _compute_idf(texts)
    idf[WORD_TERMS:] *= FORM_WEIGHT
    sample = _example_terms(texts, labels, max_examples)

    matrix = np.zeros((len(sample), NUM_TERMS), np.float32)
    for row, terms, counts in zip(
        matrix, sample["terms"], sample["counts"], strict=True
    ):
        row[terms.values.to_numpy()] = counts.values.to_numpy()
        row[:] = _tf_idf(row[None], idf)
    components = _top_singular_vectors(matrix, dimensions)
    examples = normalize_rows((matrix @ components).astype(np.float64))
    return QualityModel(
        idf, components.astype(np.float64), examples, sample["label"].to_numpy()
    )


def score_quality(
    docs: DataFrame, model: QualityModel, neighbours: int = NUM_NEIGHBOURS
) -> DataFrame:
    """Return ``(doc_id, score)`` per input row: its neighbours' similarity-weighted mean label.

    The score depends only on the full text, so ids may be null, rows may be duplicated and other
    columns are ignored. All examples tied with the last neighbour are included. Null texts and texts
    without words get the mean example label. If the model has no examples, every text scores 0.5.
    """
    return docs.select(
        doc_id(), _score_column(docs.sparkSession, model, neighbours).alias("score")
    )


def drop_low_quality(
    docs: DataFrame,
    model: QualityModel,
    threshold: float = THRESHOLD,
    neighbours: int = NUM_NEIGHBOURS,
) -> DataFrame:
    """Keep rows whose ``score_quality`` score is at least ``threshold``, preserving all columns."""
    return docs.filter(_score_column(docs.sparkSession, model, neighbours) >= threshold)


def term_counts(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield a document-term count matrix for each block of consecutive texts."""
    for row_slice in slice_by_text_size(texts, SCAN_BYTES):
        for start in range(row_slice.start, row_slice.stop, BLOCK_ROWS):
            block = texts[start : min(start + BLOCK_ROWS, row_slice.stop)].to_pylist()
            row_indices, hashes, shapes, punctuation = tokenize(block)
            is_repeat = np.zeros(len(row_indices), bool)
            is_repeat[1:] = (hashes[1:] == hashes[:-1]) & (
                row_indices[1:] == row_indices[:-1]
            )
            form_hashes = hash_uint64(
                (punctuation << 4 | shapes << 1 | is_repeat).astype(np.uint64)
            )
            flat_indices = [
                row_indices * NUM_TERMS + _bucket(hashes, WORD_TERMS),
                row_indices * NUM_TERMS + _bucket(form_hashes, FORM_TERMS) + WORD_TERMS,
            ]
            counts = np.bincount(
                np.concatenate(flat_indices), minlength=len(block) * NUM_TERMS
            )
            yield counts.reshape(-1, NUM_TERMS)


def latent_vectors(counts: np.ndarray, model: QualityModel) -> np.ndarray:
    """Project each row of term counts to a unit vector in the latent space."""
    return normalize_rows(_tf_idf(counts, model.idf) @ model.axes)


def _knn_scores(
    vectors: np.ndarray, model: QualityModel, neighbours: int
) -> np.ndarray:
    if not len(model.labels):
        return np.full(len(vectors), 0.5)
    similarities = vectors @ model.examples.T
    kth = max(0, len(model.labels) - neighbours)
    min_similarity = np.maximum(
        np.partition(similarities, kth, axis=1)[:, kth] - TIE_TOLERANCE, TIE_TOLERANCE
    )
    rows, neighbour_indices = np.divmod(
        np.flatnonzero(similarities >= min_similarity[:, None]), len(model.labels)
    )
    weights = similarities[rows, neighbour_indices] ** SHARPNESS
    positive_weight = np.bincount(
        rows, weights * model.labels[neighbour_indices], len(vectors)
    )
    total_weight = np.bincount(rows, weights, len(vectors))
    return (positive_weight + PRIOR_WEIGHT * model.labels.mean()) / (
        total_weight + PRIOR_WEIGHT
    )


def _score_column(spark: SparkSession, model: QualityModel, neighbours: int) -> Column:
    if neighbours < 1:
        raise ValueError("at least one neighbour must vote")
    broadcast_model = spark.sparkContext.broadcast(tuple(model))

    def score_batch(texts: pa.Array) -> pa.Array:
        local_model = QualityModel(*broadcast_model.value)
        blocks = (latent_vectors(counts, local_model) for counts in term_counts(texts))
        return pa.array(
            np.concatenate(
                [[], *(_knn_scores(block, local_model, neighbours) for block in blocks)]
            )
        )

    return F.arrow_udf(score_batch, "double")(text_bytes())


def _bucket(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    return (hashes >> np.uint64(32)).astype(np.int64) * n_buckets >> 32


def _tf_idf(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    return normalize_rows(np.sqrt(counts) * idf)


def _compute_idf(texts: DataFrame) -> np.ndarray:
    def count_doc_freqs(batches: Batches) -> Batches:
        # The extra last entry holds the total document count.
        doc_freqs = np.zeros(NUM_TERMS + 1, np.int64)
        for batch in batches:
            for counts in term_counts(batch["bytes"]):
                doc_freqs += np.append(np.count_nonzero(counts, axis=0), len(counts))
        yield pa.record_batch(
            [np.flatnonzero(doc_freqs), doc_freqs[doc_freqs > 0]], ["term", "holders"]
        )

    partial_counts = texts.select("bytes").mapInArrow(
        count_doc_freqs, "term bigint, holders bigint"
    )
    doc_freqs = np.zeros(NUM_TERMS + 1)
    for term, total in partial_counts.groupBy("term").sum("holders").collect():
        doc_freqs[term] = total
    return 1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1]))


def _example_terms(texts: DataFrame, labels: DataFrame, max_examples: int) -> pa.Table:
    """Return each example's label, terms and counts, sampling ids first to avoid shuffling text."""
    sampled_labels = (
        labels.select(doc_id(), F.col("label").try_cast("double").alias("label"))
        .filter(F.col("label").isin(0.0, 1.0))
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
        .join(texts.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )

    def to_sparse_rows(batches: Batches) -> Batches:
        for batch in batches:
            remaining = batch.select(["digest", "label"])
            for counts in term_counts(batch["bytes"]):
                rows, terms = np.nonzero(counts)
                lengths = np.count_nonzero(counts, axis=1)
                yield append_columns(
                    remaining[: len(counts)],
                    terms=to_list_array(terms.astype(np.int16), lengths),
                    counts=to_list_array(counts[rows, terms].astype(np.int32), lengths),
                )
                remaining = remaining[len(counts) :]

    schema = "digest bigint, label double, terms array<smallint>, counts array<int>"
    return (
        texts.join(F.broadcast(sampled_labels), "doc_id")
        .select(F.xxhash64("bytes").alias("digest"), "label", "bytes")
        .mapInArrow(to_sparse_rows, schema)
        .groupBy("digest", "terms", "counts")
        .agg(F.avg("label").alias("label"))
        .orderBy("digest")
        .limit(max_examples)
        .toArrow()
    )


def _top_singular_vectors(matrix: np.ndarray, dimensions: int) -> np.ndarray:
    """Compute the top right singular vectors by randomised subspace iteration (Halko et al., 2011)."""
    if not matrix.any():
        return np.zeros((NUM_TERMS, 1), np.float32)
    basis = np.random.default_rng(0).standard_normal(
        (NUM_TERMS, dimensions + 16), np.float32
    )
    for _ in range(4):
        basis = np.linalg.qr(matrix.T @ (matrix @ basis)).Q
    _, singular_values, vt = np.linalg.svd(matrix @ basis, full_matrices=False)
    return basis @ vt[singular_values > 1e-4 * singular_values[0]][:dimensions].T
