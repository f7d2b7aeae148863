"""Approximate nearest neighbours by Euclidean distance, over a tree of learned partitions.

There is one root per vector dimension. Each oversized node trains a ``router`` on a bounded sample
of its vectors and assigns every vector to its most probable child. Levels are added as the row
count grows, so leaves stay small. A node is identified by its path, such as "64/3/17".

A query probes every leaf that meets a probability threshold, and the candidates are reranked by
exact distance. Routers are trained on executors and stored in a DataFrame, so their number can grow.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartferry.llm.arrays import Batches, to_list_array, append_columns
from cartferry.llm.probing import least_log_chance, with_routers
from cartferry.llm.router import train_router
from cartferry.llm.shelves import (
    join_queries_to_shards,
    route_to_children,
    iter_probe_batches,
)
from cartferry.llm.steps import frugal, settle
from cartferry.llm.tops import top_n_per_group
from cartferry.llm.vector_blocks import (
    merge_top_k_hits,
    search_probed_leaves,
    group_into_blocks,
    materialize_blocks,
    unpack_block,
    select_valid_vectors,
)
from cartferry.operators.keyed import union_all
from cartferry.operators.skew import salted_join, repartition_by_keys
from cartferry.sources.scratch import materialize_for_reuse

PARTITIONS, LEAF_ROWS = 128, 64
SAMPLE_ROWS = 16_384
TARGET_RECALL = 0.95

# Hold out 1 in HOLD_OUT_EVERY vectors from training; search up to TRIAL_QUERIES by brute force.
HOLD_OUT_EVERY, TRIAL_QUERIES = 8, 512

# Approximate number of values per vector or query block: 2,048 vectors of dimension 64.
BLOCK_VALUES = 1 << 17

# Queries are replicated to the nodes they probe on all but the last LEVELS_PER_SHARD levels.
LEVELS_PER_SHARD = 2

HIT_SCHEMA = "query_id bigint, vec_id bigint, score double"
ASSIGNMENT_SCHEMA = "node string, id bigint, vector array<double>"
PROBE_SCHEMA = """
    node string,
    members array<struct<id: bigint, vector: array<double>, log_chance: double, needs: bigint>>"""


@dataclass(frozen=True)
class VectorIndex:
    """Partition tree index returned by ``build_index``."""

    levels: tuple[DataFrame, ...]
    """For each level, ``(node, weights, bias, children)`` of the nodes split at that level."""
    blocks: DataFrame
    """Leaf blocks. Every valid vector belongs to exactly one block."""
    least_log_chance: float
    """Log-probability threshold for a query to probe a leaf."""
    block_values: int


def build_index(
    vectors: DataFrame,
    partitions: int = PARTITIONS,
    leaf_rows: int = LEAF_ROWS,
    sample_rows: int = SAMPLE_ROWS,
    target_recall: float = TARGET_RECALL,
    k: int = 10,
    block_values: int = BLOCK_VALUES,
) -> VectorIndex:
    """Index every valid ``(vec_id, embedding)`` row into leaves of about ``leaf_rows`` rows.

    Each router has at most ``partitions`` children and is trained on at most ``sample_rows``
    distinct vectors. Held-out vectors are searched against all rows by brute force to calibrate
    the probe threshold for ``target_recall`` at ``k``.

    A row is invalid if its id is null, or if its vector is null, all zeros, or contains a null or
    non-finite value. Only vectors of the same dimension are compared. Other columns are
    ignored.
    """
    if partitions < 2 or leaf_rows < 1:
        raise ValueError(
            "a router needs at least two partitions, and a leaf at least one row"
        )
    valid_vectors = select_valid_vectors(vectors)
    max_bits = partitions.bit_length() - 1
    roots = blocks = materialize_blocks(group_into_blocks(valid_vectors, block_values))
    max_root_size = roots.agg(F.max("size")).first()[0] or 1
    leaves = []
    levels = []
    for _ in range(math.ceil(_split_depth(max_root_size, leaf_rows) / max_bits)):
        leaves.append(blocks.filter(F.col("size") <= leaf_rows))
        oversized = blocks.filter(F.col("size") > leaf_rows)
        routers = materialize_blocks(
            _fit_routers(oversized, max_bits, leaf_rows, sample_rows, block_values)
        )
        assignments = settle(
            salted_join(oversized, routers, "node").mapInArrow(
                _assign_vectors, ASSIGNMENT_SCHEMA
            )
        )
        blocks = materialize_blocks(group_into_blocks(assignments, block_values))
        levels.append(
            materialize_blocks(routers.join(_collect_children(blocks), "node"))
        )
    blocks = union_all([*leaves, blocks])
    threshold = -math.inf
    id_hash = F.xxhash64("id")
    if levels:
        holdout = (
            valid_vectors.filter(id_hash % HOLD_OUT_EVERY == 0)
            .orderBy(id_hash, "vector")
            .limit(TRIAL_QUERIES)
        )
        threshold = least_log_chance(
            blocks, union_all(levels), holdout.toArrow(), k, target_recall
        )
    return VectorIndex(tuple(levels), blocks, threshold, block_values)


def search(index: VectorIndex, queries: DataFrame, k: int = 10) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for the ``k`` nearest vectors found per query.

    Queries are also ``(vec_id, embedding)`` rows; invalid ones return no results. Rows with the
    query's own id are excluded. ``score`` is the exact distance in double precision, with ties
    broken by the smaller id. A query probes more leaves if its leaves hold too few vectors. Queries
    are deduplicated by id, keeping the lexicographically smallest vector; duplicate rows in the
    index are returned as separate hits. The result is empty if either input is empty.
    """
    hits = _build_probes(index, queries, k).mapInArrow(
        partial(_rerank, index.least_log_chance, k), HIT_SCHEMA
    )
    ranked = top_n_per_group(hits, ["query_id"], ["score", "vec_id"], k)
    return settle(ranked.select("query_id", "rank", "vec_id", "score"))


def measure_recall(index: VectorIndex, queries: DataFrame, k: int = 10) -> float:
    """Return the recall at ``k`` of ``search``, using exhaustive search as ground truth."""
    exact = search(replace(index, least_log_chance=-math.inf), queries, k)
    approximate = (
        search(index, queries, k)
        .select("query_id", "vec_id", F.lit(1).alias("hit"))
        .distinct()
    )
    joined = exact.join(approximate, ["query_id", "vec_id"], "left")
    n_hits, n_neighbours = joined.agg(F.count("hit"), F.count("*")).first()
    return n_hits / n_neighbours if n_neighbours else 1.0


def measure_candidates(index: VectorIndex, queries: DataFrame, k: int = 10) -> float:
    """Return the mean number of candidate vectors that ``search`` scans per query."""
    count_candidates = partial(_count_candidates, index.least_log_chance)
    candidate_counts = _build_probes(index, queries, k).mapInArrow(
        count_candidates, "id bigint, size bigint"
    )
    with frugal(queries.sparkSession):
        return (
            candidate_counts.groupBy("id")
            .sum("size")
            .agg(F.avg("sum(size)"))
            .first()[0]
            or 0.0
        )


def _deduplicate_by_id(df: DataFrame) -> DataFrame:
    min_row = F.min(F.struct("vector", "node")).alias("least")
    return df.groupBy("id").agg(min_row).select("least.node", "id", "least.vector")


def _split_depth(n_rows: int, leaf_rows: int) -> int:
    return ((n_rows - 1) // leaf_rows).bit_length()


def _fit_routers(
    blocks: DataFrame,
    max_bits: int,
    leaf_rows: int,
    sample_rows: int,
    block_values: int,
) -> DataFrame:
    """Train a router per node on its first blocks, which hold a random sample of its rows."""

    def train_routers(batches: Batches) -> Batches:
        for node, size, vectors in (
            row for batch in batches for row in zip(*batch, strict=True)
        ):
            sample = np.unique(
                vectors.values.flatten().to_numpy().reshape(len(vectors), -1), axis=0
            )
            # Spread the node's remaining binary splits evenly across its levels.
            split_depth = _split_depth(size.as_py(), leaf_rows)
            bits = math.ceil(split_depth / math.ceil(split_depth / max_bits))
            sample = np.random.default_rng(0).permutation(sample)[:sample_rows]
            weights, bias = train_router(sample, 1 << bits)
            yield pa.record_batch(
                {"node": [node], "weights": [weights.ravel()], "bias": [bias]}
            )

    block_rows = block_values / F.greatest(
        F.size(F.col("members")[0]["vector"]), F.lit(32)
    )
    first_blocks = materialize_for_reuse(
        blocks.groupBy("node").agg(F.min("block").alias("first"))
    )
    joined = salted_join(blocks, first_blocks, "node")
    train_members = F.filter(
        "members", lambda member: F.xxhash64(member["id"]) % HOLD_OUT_EVERY != 0
    )
    train_members = F.when(F.size(train_members) > 0, train_members).otherwise(
        F.col("members")
    )
    return (
        repartition_by_keys(
            joined.filter((F.col("block") - F.col("first")) * block_rows < sample_rows),
            "node",
        )
        .groupBy("node", "size")
        .agg(F.flatten(F.collect_list(train_members["vector"])).alias("sample"))
        .mapInArrow(
            train_routers, "node string, weights array<double>, bias array<double>"
        )
    )


def _collect_children(blocks: DataFrame) -> DataFrame:
    """Group nodes by parent, collecting each child's index and size into ``children``."""
    child = F.array(F.substring_index("node", "/", -1).cast("bigint"), "size")
    parent = F.regexp_replace("node", "/[0-9]+$", "").alias("node")
    return blocks.groupBy(parent).agg(F.collect_set(child).alias("children"))


def _build_probes(index: VectorIndex, queries: DataFrame, k: int) -> DataFrame:
    """Group queries into blocks and join each block to every leaf shard it may probe."""
    unique_queries = _deduplicate_by_id(select_valid_vectors(queries))
    # Request k + 1 candidates because one may be the query's own row.
    unique_queries = unique_queries.selectExpr(
        "*", "0D AS log_chance", f"{k + 1:d}L AS needs"
    )
    query_blocks = materialize_blocks(
        group_into_blocks(unique_queries, index.block_values).select("node", "members")
    )
    upper_levels = index.levels[:-LEVELS_PER_SHARD]
    leaf_probes = []
    for routers in upper_levels:
        leaf_probes.append(
            salted_join(query_blocks, routers.select("node"), "node", "left_anti")
        )
        routed = salted_join(query_blocks, routers, "node")
        query_blocks = materialize_blocks(
            routed.mapInArrow(
                partial(_route_queries, index.least_log_chance), PROBE_SCHEMA
            )
        )
    query_blocks = union_all([*leaf_probes, query_blocks])
    return join_queries_to_shards(
        query_blocks, index.blocks, index.levels, len(upper_levels), index.block_values
    )


def _build_assignment_batch(
    parent: pa.Scalar, children: np.ndarray, ids: np.ndarray, vectors: np.ndarray
) -> pa.RecordBatch:
    child_paths = pa.array(
        [f"{parent}/{child}" for child in range(children.max(initial=0) + 1)]
    )
    vector_array = to_list_array(vectors.ravel(), np.full(len(ids), vectors.shape[1]))
    return pa.record_batch(
        {"node": child_paths.take(children), "id": ids, "vector": vector_array}
    )


def _assign_vectors(batches: Batches) -> Batches:
    for row, router in with_routers(batches):
        ids, vectors = unpack_block(row["members"])
        yield _build_assignment_batch(
            row["node"], router.log_chances(vectors).argmax(axis=1), ids, vectors
        )


def _route_queries(least: float, batches: Batches) -> Batches:
    """Route each query block one level down, yielding one block per probed child."""
    for row in (row for batch in batches for row in batch.to_struct_array()):
        ids, vectors, *state = unpack_block(row["members"])
        probes, log_probs, min_candidates = route_to_children(
            row, least, vectors, *state
        )
        for child in np.flatnonzero(probes.any(axis=0)):
            mask = probes[:, child]
            child_batch = _build_assignment_batch(
                row["node"], np.full(mask.sum(), child), ids[mask], vectors[mask]
            )
            child_batch = append_columns(
                child_batch,
                log_chance=log_probs[mask, child],
                needs=min_candidates[mask, child],
            )
            members = to_list_array(
                child_batch.drop_columns("node").to_struct_array(),
                np.array([len(child_batch)]),
            )
            yield pa.record_batch({"node": child_batch["node"][:1], "members": members})


def _rerank(least: float, k: int, batches: Batches) -> Batches:
    return merge_top_k_hits(
        (
            hits
            for probe_batch in iter_probe_batches(least, batches)
            for hits in search_probed_leaves(probe_batch, k)
        ),
        k,
    )


def _count_candidates(least: float, batches: Batches) -> Batches:
    for probe_batch in iter_probe_batches(least, batches):
        candidate_counts = probe_batch.probes @ probe_batch.sizes.astype(np.int64)
        yield pa.record_batch({"id": probe_batch.query_ids, "size": candidate_counts})
