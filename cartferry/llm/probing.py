"""Calibrate the probe threshold of a router tree on a bounded sample of held-out vectors."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame

from cartferry.llm.arrays import Batches
from cartferry.llm.router import Router, find_nearest_neighbors
from cartferry.llm.steps import frugal
from cartferry.llm.tops import top_n_per_group


def least_log_chance(
    blocks: DataFrame, routers: DataFrame, trial: pa.Table, k: int, target_recall: float
) -> float:
    """Return the leaf log-probability threshold that achieves ``target_recall`` at ``k``.

    ``trial`` contains the held-out queries. One pass over all blocks finds the leaves of their true
    neighbours, and one pass over the routers computes the log probability of each of those leaves.
    """
    broadcast = blocks.sparkSession.sparkContext.broadcast
    ids = trial["id"].to_numpy()
    vectors = [np.array(vector) for vector in trial["vector"].to_pylist()]
    candidates = blocks.mapInArrow(
        partial(_brute_force_search, broadcast((ids, vectors)), k),
        "query bigint, score double, leaf string",
    )
    with frugal(blocks.sparkSession):
        pairs = top_n_per_group(candidates, ["query"], ["score", "leaf"], k).collect()
        routes_by_node = defaultdict(list)
        for pair_index, pair in enumerate(pairs):
            node = pair.leaf
            while "/" in node:
                node, _, child = node.rpartition("/")
                routes_by_node[node].append((pair_index, pair.query, int(child)))
        score_routes = partial(
            _score_routes, broadcast((dict(routes_by_node), vectors))
        )
        pair_indices, log_probs = routers.mapInArrow(
            score_routes, "pair bigint, log_chance double"
        ).toArrow()
    log_probs = np.bincount(pair_indices.to_numpy(), log_probs.to_numpy(), len(pairs))
    return _calibrate_threshold(
        [pair.query for pair in pairs], log_probs, target_recall
    )


def with_routers(batches: Batches) -> Iterator[tuple[dict, Router]]:
    """Yield each row as a dict, along with the router built from its ``weights`` and ``bias``."""
    for batch in batches:
        for values in zip(*batch, strict=True):
            row = dict(zip(batch.schema.names, values, strict=True))
            weights, bias = (row[name].values.to_numpy() for name in Router._fields)
            yield row, Router(weights.reshape(-1, len(bias)), bias)


def _brute_force_search(trial: Broadcast, k: int, batches: Batches) -> Batches:
    query_ids, queries = trial.value
    query_dims = np.array([len(query) for query in queries])
    for batch in batches:
        members = pa.RecordBatch.from_struct_array(batch["members"].flatten())
        leaves = batch["node"].take(pc.list_parent_indices(batch["members"]))
        for dim in np.intersect1d(query_dims, members["vector"].value_lengths()).astype(
            int
        ):
            matches_dim = pc.equal(members["vector"].value_lengths(), dim)
            ids, vectors = members.filter(matches_dim)
            vectors = vectors.flatten().to_numpy().reshape(-1, dim)
            query_indices = np.flatnonzero(query_dims == dim)
            query_vectors = np.stack([queries[i] for i in query_indices])
            neighbours = find_nearest_neighbors(query_vectors, vectors, k + 1)
            rows, cols = np.nonzero(
                ids.to_numpy()[neighbours] != query_ids[query_indices, None]
            )
            neighbours = neighbours[rows, cols]
            distances = np.linalg.norm(
                vectors[neighbours] - query_vectors[rows], axis=1
            )
            neighbour_leaves = leaves.filter(matches_dim).take(neighbours)
            yield pa.record_batch(
                {
                    "query": query_indices[rows],
                    "score": distances,
                    "leaf": neighbour_leaves,
                }
            )


def _score_routes(shared: Broadcast, batches: Batches) -> Batches:
    routes_by_node, queries = shared.value
    for row, router in with_routers(batches):
        if routes := routes_by_node.get(row["node"].as_py()):
            pair_indices, query_indices, children = map(
                np.array, zip(*routes, strict=True)
            )
            log_probs = router.log_chances(
                np.stack([queries[i] for i in query_indices])
            )
            route_log_probs = log_probs[np.arange(len(pair_indices)), children]
            yield pa.record_batch({"pair": pair_indices, "log_chance": route_log_probs})


def _calibrate_threshold(
    query_indices: list[int], log_probs: np.ndarray, target_recall: float
) -> float:
    """Return the highest threshold whose mean recall minus two standard errors meets the target."""
    _, query_indices, neighbour_counts = np.unique(
        query_indices, return_inverse=True, return_counts=True
    )
    for threshold in np.unique(log_probs)[::-1]:
        recalls = np.bincount(query_indices, log_probs > threshold) / neighbour_counts
        if recalls.mean() - 2 * recalls.std() / np.sqrt(len(recalls)) >= target_recall:
            return float(threshold)
    return -math.inf
