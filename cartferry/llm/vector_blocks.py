"""Store vectors in bounded-size blocks and run exact nearest-neighbour search over them.

Each block belongs to a ``node``. A node with millions of vectors, even identical ones, is split
into many blocks, which avoids task skew.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartferry.llm.arrays import Batches, group_by_size
from cartferry.llm.steps import settle
from cartferry.operators.skew import salted_join
from cartferry.sources.scratch import materialize_for_reuse

# Spark reads thousands of rows per batch, but a batch never spans more than one row group.
SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "8",
    "parquet.enable.dictionary": "false",
}

# Maximum number of values held at once for the differences between queries and vectors.
MAX_BATCH_VALUES = 1 << 22

# Whenever a task has buffered this many hits, it prunes them to the top k per query.
MAX_BUFFERED_HITS = 1 << 18


class ProbeBatch(NamedTuple):
    """A batch of queries and the concatenated vectors of the leaves to search."""

    query_ids: np.ndarray
    queries: np.ndarray
    probes: np.ndarray
    """Boolean matrix of shape (queries, leaves), true where the query probes the leaf."""
    sizes: np.ndarray
    ids: np.ndarray
    vectors: np.ndarray


def select_valid_vectors(df: DataFrame) -> DataFrame:
    """Return ``(node, id, vector)`` for valid rows, using the vector's dimension as the node."""
    vector = F.col("embedding").cast("array<double>")
    typed = df.select(
        F.size(vector).cast("string").alias("node"),
        F.col("vec_id").cast("bigint").alias("id"),
        vector.alias("vector"),
    )
    is_finite = F.forall(
        "vector", lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    return typed.filter(
        F.col("id").isNotNull() & is_finite & F.exists("vector", lambda v: v != 0)
    )


def group_into_blocks(df: DataFrame, values_per_block: int) -> DataFrame:
    """Group rows into ``(node, size, block, members)``, where ``size`` is the node's row count."""
    node_sizes = materialize_for_reuse(
        df.groupBy("node").agg(F.count("*").alias("size"))
    )
    n_blocks = F.ceil(
        F.col("size") * F.greatest(F.size("vector"), F.lit(32)) / values_per_block
    )
    # Salting with the input partition id spreads even identical rows and is stable on task retry.
    salted = df.withColumn("lot", F.xxhash64("id", "vector", F.spark_partition_id()))
    with_block = salted_join(salted, node_sizes, "node").withColumn(
        "block", F.pmod("lot", n_blocks)
    )
    members = F.collect_list(F.struct(*df.drop("node").columns)).alias("members")
    return (
        with_block.repartition("node", "block")
        .groupBy("node", "size", "block")
        .agg(members)
    )


def materialize_blocks(blocks: DataFrame) -> DataFrame:
    """Materialize in small row groups to bound reader memory, as a row can take a megabyte."""
    return settle(blocks, **SMALL_ROW_GROUP_OPTIONS)


def unpack_block(block: pa.ListScalar) -> tuple[np.ndarray, ...]:
    """Return a block's member ids, their vectors as a matrix, and any extra fields."""
    ids, vectors, *extra_fields = block.values.flatten()
    matrix = vectors.flatten().to_numpy().reshape(len(ids), -1)
    return ids.to_numpy(), matrix, *(field.to_numpy() for field in extra_fields)


def merge_top_k_hits(hit_batches: Batches, k: int) -> Batches:
    """Reduce a task's hits to the ``k`` nearest per query, flushing early if the buffer fills."""
    buffer = []
    for hits in group_by_size(hit_batches, MAX_BUFFERED_HITS):
        buffer = [
            _select_top_k(
                *(column.to_numpy() for column in pa.concat_batches(buffer + hits)), k
            )
        ]
        if len(buffer[0]) > MAX_BUFFERED_HITS:
            yield buffer.pop()
    yield from buffer


def search_probed_leaves(batch: ProbeBatch, k: int) -> Batches:
    """Find each query's ``k`` nearest vectors in the leaves that it probes.

    A matrix product prunes candidates that are too far even after allowing for rounding error. The
    rest are rescored by direct subtraction, which is exact for duplicates and avoids catastrophic
    cancellation.
    """
    ids, vectors = batch.ids, batch.vectors
    squared_norms = (vectors**2).sum(axis=1)
    kth = min(k, len(ids)) - 1
    step = max(1, MAX_BATCH_VALUES // vectors.size)
    for query_slice in (
        slice(start, start + step) for start in range(0, len(batch.queries), step)
    ):
        query_ids = batch.query_ids[query_slice]
        queries = batch.queries[query_slice]
        norm_sums = (queries**2).sum(axis=1)[:, None] + squared_norms
        excluded = (query_ids[:, None] == ids) | ~np.repeat(
            batch.probes[query_slice], batch.sizes, axis=1
        )
        approx = np.where(excluded, np.inf, norm_sums - 2 * queries @ vectors.T)
        error = 1e-11 * norm_sums
        too_far = (
            approx - error > np.partition(approx + error, kth, axis=1)[:, kth, None]
        )

        query_indices, vector_indices = np.nonzero(~(too_far | excluded))
        distances = np.sqrt(
            ((vectors[vector_indices] - queries[query_indices]) ** 2).sum(axis=1)
        )
        yield _select_top_k(query_ids[query_indices], ids[vector_indices], distances, k)


def _select_top_k(
    query_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> pa.RecordBatch:
    order = np.lexsort((ids, scores, query_ids))
    top_k = order[
        np.arange(len(order)) - np.searchsorted(query_ids[order], query_ids[order]) < k
    ]
    columns = [query_ids[top_k], ids[top_k], scores[top_k]]
    return pa.record_batch(columns, ["query_id", "vec_id", "score"])
