"""Connected components by randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020).
In each pass, every node selects a representative: the lowest-ranked of itself and its neighbours
under a new pseudo-random ordering. Nodes with the same representative are merged. Each pass removes
a constant fraction of the nodes in expectation, so even a long chain takes O(log n) passes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartferry.operators.skew import salted_join
from cartferry.sources.scratch import materialize

# The first passes rank nodes by id, which contracts each star from ``star_edges`` in one pass.
ORDERED_PASSES = 3


def star_edges(members: DataFrame, group_col: str) -> DataFrame:
    """Build edges ``(a, b)`` linking each group's ``node`` values: one per member, not per pair."""
    hubs = members.groupBy(group_col).agg(
        F.min("node").alias("a"), F.count("*").alias("_members")
    )
    shared_hubs = hubs.filter("_members > 1").drop("_members")
    return salted_join(members, shared_hubs, group_col).select(
        "a", F.col("node").alias("b")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every node with an edge ``(a, b)`` to another node.

    Nodes are integers. The component id is the id of an arbitrary node in that component.
    """
    graph = _simplify_graph(edges)
    mappings = [_select_representatives(graph, number=0)]
    while not (graph := _contract_graph(graph, mappings[-1])).isEmpty():
        mappings.append(_select_representatives(graph, number=len(mappings)))

    components = mappings.pop().withColumnRenamed("pick", "component")
    for mapping in reversed(mappings):
        representative_components = components.withColumnRenamed("node", "pick")
        components = salted_join(
            mapping, representative_components, "pick", "left"
        ).select("node", F.coalesce("component", "pick").alias("component"))
    return components


def _simplify_graph(edges: DataFrame) -> DataFrame:
    endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    return materialize(edges.filter("a != b").select(*endpoints).distinct())


def _select_representatives(graph: DataFrame, number: int) -> DataFrame:
    """Map each ``node`` to its representative (``pick``) for pass ``number``."""

    def sort_key(node: str) -> Column:
        return (
            F.col(node) if number < ORDERED_PASSES else F.xxhash64(F.lit(number), node)
        )

    min_endpoint = F.when(sort_key("a") < sort_key("b"), F.col("a")).otherwise(
        F.col("b")
    )
    candidates = graph.select(
        F.explode(F.array("a", "b")).alias("node"), min_endpoint.alias("offer")
    )
    return candidates.groupBy("node").agg(
        F.min_by("offer", sort_key("offer")).alias("pick")
    )


def _contract_graph(graph: DataFrame, mapping: DataFrame) -> DataFrame:
    edges = graph
    for endpoint in ("a", "b"):
        edges = salted_join(
            edges,
            mapping.withColumnRenamed("node", endpoint),
            endpoint,
            keys_like=graph,
        )
        edges = edges.drop(endpoint).withColumnRenamed("pick", endpoint)
    return _simplify_graph(edges)
