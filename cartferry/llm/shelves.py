"""Route queries through the last levels of the search tree inside the tasks that hold the leaves.

When vectors are not clustered, a query probes a large fraction of the leaves, and replicating it
per leaf would not scale. Sibling leaves are therefore co-located in a *shard* (or shelf) with their
ancestor routers. Each query block is replicated once per shard group, and the leaves to probe are
selected locally.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import zip_longest

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartferry.llm.arrays import Batches
from cartferry.llm.router import Router
from cartferry.llm.steps import settle
from cartferry.llm.vector_blocks import ProbeBatch, unpack_block
from cartferry.operators.skew import salted_join, repartition_by_keys

LEAVES_PER_SHELF, SHELVES_PER_GROUP = 64, 8

# If a leaf fills more than this fraction of a block, each of its blocks gets a dedicated shard.
LARGE_BLOCK_RATIO = 1 / 8


def join_queries_to_shards(
    queries_df: DataFrame,
    blocks_df: DataFrame,
    level_dfs: Sequence[DataFrame],
    depth: int,
    values_per_block: int,
) -> DataFrame:
    """Join each query block, already routed ``depth`` levels, to every shard in its subtree."""
    entry_node = F.substring_index("node", "/", depth + 1)
    group_keys = ["entry", "group"]
    is_descendant = F.col("node") != entry_node
    child = F.when(
        is_descendant, F.substring_index("node", "/", -1).cast("bigint")
    ).otherwise(0)
    dimension = F.substring_index("node", "/", 1).cast("bigint")
    is_large = F.col("size") * dimension > LARGE_BLOCK_RATIO * values_per_block
    leaves_df = blocks_df.select(
        entry_node.alias("entry"),
        F.when(is_descendant, F.regexp_replace("node", "/[0-9]+$", ""))
        .otherwise(entry_node)
        .alias("home"),
        F.when(is_large, -1 - child)
        .otherwise(F.floor(child / LEAVES_PER_SHELF))
        .alias("lot"),
        "block",
        F.struct(child.alias("child"), "members").alias("leaf"),
    )
    shard_keys = ["home", "lot", "block"]
    num_groups = F.ceil(F.count_distinct(*shard_keys) / SHELVES_PER_GROUP)
    group_counts_df = settle(leaves_df.groupBy("entry").agg(num_groups.alias("groups")))
    leaves_with_counts_df = salted_join(leaves_df, group_counts_df, "entry")
    shards_df = (
        repartition_by_keys(
            leaves_with_counts_df.withColumn(
                "group", F.pmod(F.xxhash64(*shard_keys), "groups")
            ),
            *group_keys,
        )
        .groupBy(*group_keys, *shard_keys)
        .agg(F.collect_list("leaf").alias("leaves"))
    )
    router_cols = {level: f"router_{level}" for level in range(depth, len(level_dfs))}
    for level, name in router_cols.items():
        ancestor_cols = {"node": F.substring_index("home", "/", level + 1)}
        routers_df = level_dfs[level].select(
            "node", F.struct("weights", "bias", "children").alias(name)
        )
        keyed_shards_df = shards_df.withColumns(ancestor_cols)
        keys_df = leaves_df.withColumns(ancestor_cols)
        shards_df = salted_join(keyed_shards_df, routers_df, "node", "left", keys_df)

    queries_with_counts_df = salted_join(
        queries_df.toDF("entry", "queries"), group_counts_df, "entry"
    )
    replicated_df = queries_with_counts_df.withColumn(
        "group", F.explode(F.sequence(F.lit(0), F.col("groups") - 1))
    )
    child_path = F.slice(F.split("home", "/"), depth + 2, len(router_cols)).cast(
        "array<int>"
    )
    joined_df = repartition_by_keys(replicated_df, *group_keys).join(
        repartition_by_keys(shards_df, *group_keys).hint("merge"), group_keys
    )
    return joined_df.select(
        "queries", "leaves", child_path.alias("turns"), *router_cols.values()
    )


def iter_probe_batches(min_log_prob: float, batches: Batches) -> Iterator[ProbeBatch]:
    """For each ``join_queries_to_shards`` row, yield the queries that probe any of its leaves."""
    for batch in batches:
        for queries, leaves, child_path, *routers in zip(*batch, strict=True):
            query_ids, *query_state = unpack_block(queries)
            probes = np.ones((len(query_ids), 1), bool)
            path_routers = [router for router in routers if router.is_valid]
            for router, child in zip_longest(path_routers, child_path.as_py()):
                probes, log_probs, num_needed = route_to_children(
                    router, min_log_prob, *query_state
                )
                if child is not None:
                    mask = probes[:, child]
                    query_ids = query_ids[mask]
                    query_state = (
                        query_state[0][mask],
                        log_probs[mask, child],
                        num_needed[mask, child],
                    )
            children, members = leaves.values.flatten()
            probes = probes[:, children.to_numpy()]
            if (mask := probes.any(axis=1)).any():
                vector_ids, vectors = members.flatten().flatten()
                matrix = vectors.flatten().to_numpy().reshape(len(vector_ids), -1)
                sizes = members.value_lengths().to_numpy()
                yield ProbeBatch(
                    query_ids[mask],
                    query_state[0][mask],
                    probes[mask],
                    sizes,
                    vector_ids.to_numpy(),
                    matrix,
                )


def route_to_children(
    node: pa.StructScalar,
    min_log_prob: float,
    vectors: np.ndarray,
    parent_log_probs: np.ndarray,
    num_needed: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the probe mask, log probabilities and number of candidate vectors still needed.

    Each array has shape ``(queries, children)``. A query probes every non-empty child that reaches
    ``min_log_prob``, plus the most probable ones until it has enough candidates.
    """
    weights, bias = (node[name].values.to_numpy() for name in Router._fields)
    sizes = np.bincount(*np.array(node["children"].as_py()).T, len(bias)).astype(
        np.int64
    )
    router = Router(weights.reshape(-1, len(bias)), bias)
    log_probs = parent_log_probs[:, None] + router.log_chances(vectors)
    ranking = np.argsort(-log_probs, axis=1, kind="stable")
    ranked_sizes = sizes[ranking]
    preceding_counts = np.empty_like(ranked_sizes)
    np.put_along_axis(
        preceding_counts,
        ranking,
        np.cumsum(ranked_sizes, axis=1) - ranked_sizes,
        axis=1,
    )
    remaining = np.maximum(num_needed[:, None] - preceding_counts, 0)
    return (
        (sizes > 0) & ((log_probs >= min_log_prob) | (remaining > 0)),
        log_probs,
        remaining,
    )
