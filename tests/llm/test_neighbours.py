"""Test approximate nearest neighbour search against brute-force results."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa

from cartferry.llm.neighbours import (
    PARTITIONS,
    _build_probes,
    build_index,
    measure_candidates,
    measure_recall,
    search,
)
from cartferry.llm.router import partition_graph, find_nearest_neighbors
from cartferry.llm.steps import settle
from cartferry.sources.tables import run_concurrently
from tests.support import collect_sorted_rows

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def make_clustered_vectors(num_rows: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    centroids = rng.normal(0, 1.5, (24, 16))
    return centroids[rng.integers(0, 24, num_rows)] + rng.normal(size=(num_rows, 16))


def test_few_probes_reach_90_percent_recall_with_exact_distances(table):
    points = make_clustered_vectors(3000)
    points[2000:] = points[2000]
    vectors_df = table(VECTORS_SCHEMA, enumerate(points.tolist()))
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    index = build_index(vectors_df, partitions=32, block_values=32 * 100)
    assert measure_candidates(index, queries_df.filter("vec_id < 2000")) <= 2000 / 4
    total_members, max_block_size = index.blocks.selectExpr(
        "sum(size(members))", "max(size(members))"
    ).first()
    assert (total_members, max_block_size < 200) == (3000, True)

    actual = collect_sorted_rows(search(index, queries_df))
    hits = 0
    for query_id in range(0, 3000, 20):
        distances = np.sqrt(((points - points[query_id]) ** 2).sum(axis=1))
        ground_truth = [
            vec_id
            for vec_id in np.argsort(distances, kind="stable")
            if vec_id != query_id
        ][:10]
        ranks, ids, scores = zip(
            *(row[1:] for row in actual if row[0] == query_id), strict=True
        )
        assert ranks == tuple(range(1, 11))
        assert list(scores) == sorted(scores) == distances[list(ids)].tolist()
        assert query_id < 2000 or list(ids) == ground_truth
        hits += len(set(ids) & set(ground_truth))
    assert measure_recall(index, queries_df) == hits / 1500 >= 0.9


def test_deep_tree_search_does_not_replicate_queries_per_leaf(table):
    points = np.random.default_rng(0).normal(size=(9000, 16))
    vectors_df = settle(table(VECTORS_SCHEMA, enumerate(points.tolist())))
    index = build_index(vectors_df, 8, leaf_rows=24)
    queries_df = vectors_df.filter("vec_id % 100 = 0")
    assert len(index.levels) == 3
    assert _build_probes(index, queries_df, 10).count() < index.blocks.count() / 3
    ground_truth = find_nearest_neighbors(points[::100], points, 11)
    actual = search(index, queries_df).collect()
    assert len({(row.query_id, row.vec_id) for row in actual}) == len(actual) == 900
    assert (
        sum(row.vec_id in ground_truth[row.query_id // 100] for row in actual)
        >= 0.9 * 900
    )


def test_ignores_invalid_rows_and_breaks_ties_by_smallest_id(table):
    invalid_embeddings = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [(1, [1.0, 0.0]), (1, [9.0, 9.0]), (5, [1.0, 1.0]), (None, [1.0, 0.0])]
    rows += [*[(4, [1.0, -1.0])] * 2, (7, [1.0] * 3), (8, [1.0, 1.0, 3.0]), (9, [1.0])]
    vectors_df = table(VECTORS_SCHEMA, [*rows, *enumerate(invalid_embeddings, 100)])
    assert collect_sorted_rows(
        search(build_index(vectors_df), vectors_df.filter("vec_id NOT IN (4, 5)"))
    ) == [
        (1, 1, 4, 1.0),
        (1, 2, 4, 1.0),
        (1, 3, 5, 1.0),
        (7, 1, 8, 2.0),
        (8, 1, 7, 2.0),
    ]


def test_empty_index_or_queries_return_no_rows(table):
    empty_df = table(VECTORS_SCHEMA, [])
    single_row_df = table(VECTORS_SCHEMA, [(1, [1.0])])
    assert search(build_index(empty_df), single_row_df).collect() == []
    assert search(build_index(single_row_df), empty_df).collect() == []


def test_graph_partitions_are_balanced_with_small_edge_cut():
    points = make_clustered_vectors(2048)
    graph = find_nearest_neighbors(points, points, 11)
    partition_ids = partition_graph(graph, levels=3)
    assert np.bincount(partition_ids).tolist() == [256] * 8
    assert (partition_ids[graph] != partition_ids[:, None]).mean() < 0.2


def evaluate_index(spark, points: np.ndarray) -> tuple[int, float, float]:
    """Index the points and return the leaf count, candidates per query and recall."""
    columns = {"vec_id": np.arange(len(points)), "embedding": points.tolist()}
    vectors_df = settle(spark.createDataFrame(pa.table(columns)))
    index = build_index(vectors_df)
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    ground_truth = find_nearest_neighbors(points[::20], points, 11)
    hits = sum(
        row.vec_id in ground_truth[row.query_id // 20]
        for row in search(index, queries_df).collect()
    )
    num_leaves = index.blocks.select("node").distinct().count()
    return (
        num_leaves,
        measure_candidates(index, queries_df),
        hits / (10 * len(ground_truth)),
    )


def test_leaf_count_scales_with_rows_and_unclustered_data_gets_more_probes(spark):
    unclustered_points = np.random.default_rng(0).normal(size=(12_000, 16))
    datasets = (
        make_clustered_vectors(12_000),
        make_clustered_vectors(48_000),
        unclustered_points,
    )
    results = run_concurrently(
        spark, lambda points: evaluate_index(spark.newSession(), points), datasets
    )
    (
        leaf_counts,
        (candidates_small, candidates_large, candidates_unclustered),
        recalls,
    ) = zip(*results, strict=True)
    assert leaf_counts[1] > 3 * leaf_counts[0] > 3 * PARTITIONS
    assert min(recalls) >= 0.9
    assert candidates_large < 3.2 * candidates_small
    assert 2 * candidates_small < candidates_unclustered < 12_000
