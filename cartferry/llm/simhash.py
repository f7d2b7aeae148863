"""Near-duplicate detection with SimHash fingerprints and a segment-popcount embedding.

Splitting a fingerprint into segments and taking each segment's popcount maps it to a point in a
small integer lattice. Flipping a bit changes one count by one, so the Manhattan distance between
two points is a lower bound on the Hamming distance between their fingerprints. A grid-based range
join on Manhattan distance produces candidate pairs, which are verified against the fingerprints.

Popcounts concentrate around their mean, so a single grid with cells as wide as the search radius
would put nearly all points in a few cells. Instead, this module uses several grids with unit cells,
each over a subset of the axes. Points within distance ``d`` differ on at most ``d`` axes. The axes
are divided into bands, with one grid for every way to omit ``d`` bands, so such points always share
a cell and no match is missed.
"""

from __future__ import annotations

import itertools
import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cartferry.llm.arrays import Batches
from cartferry.llm.rows import (
    KEY_COLUMNS,
    doc_id,
    key_columns,
    pack_deduplicated_rows,
    text_bytes,
)
from cartferry.llm.steps import materialize_and_cleanup, settle
from cartferry.operators.components import connected_components
from cartferry.operators.skew import salted_join, repartition_by_keys

SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4
HASH_SEED = 42

# Segments are two bits wide. Two random segments have the same popcount with probability 3/8.
NUM_AXES = 32
AXIS_MATCH_PROBABILITY = 3 / 8
LOW_BITS = 0x5555555555555555

# Approximate number of points per side of a task's comparison. Larger cells are split into tiles.
TILE_POINTS = 1024

# More bands give sparser cells but more grids. Beyond this many grids, tiling is cheaper.
MAX_GRIDS = 256


def find_near_duplicate_groups(
    docs_df: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    max_bits: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id, group_size)`` for each input row.

    Fingerprints match if at most ``max_bits`` bits differ, and ``component_id`` is the smallest id
    in the connected component. Texts are never truncated. Null, empty and blank texts have
    fingerprint zero and are matched like any other. Duplicate rows are preserved. ``component_id``
    is null only if every id in the group is null. Other columns are ignored, and empty input
    produces empty output.
    """
    return _assign_duplicate_groups(docs_df, shingle_size, max_bits).select(
        "doc_id",
        "fingerprint",
        F.col("leader.doc_id").alias("component_id"),
        "group_size",
    )


def drop_near_duplicates(
    docs_df: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    max_bits: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per ``find_near_duplicate_groups`` group.

    The row with the smallest id is kept. Ties are broken deterministically.
    """
    groups_df = _assign_duplicate_groups(docs_df, shingle_size, max_bits)
    canonical_keys_df = groups_df.select(
        *(f"leader.{column}" for column in KEY_COLUMNS)
    ).distinct()
    return (
        pack_deduplicated_rows(docs_df)
        .join(canonical_keys_df, KEY_COLUMNS, "left_semi")
        .select("row.*")
    )


def fingerprint(text: bytes, shingle_size: int = SHINGLE_WORDS) -> int:
    """Compute a text's SimHash as a signed long: the bits set in over half its shingles' XXH64.

    Words are split on ASCII whitespace and A-Z is lowercased. Every occurrence of a shingle counts,
    and a text with fewer than ``shingle_size`` words is treated as a single shingle.
    """
    words = text.lower().split()
    shifted = (words[offset:] for offset in range(min(shingle_size, len(words))))
    shingles = map(b" ".join, zip(*shifted, strict=False))
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, itertools.repeat(HASH_SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])


def embed_fingerprints(fingerprints: np.ndarray) -> np.ndarray:
    """Encode each fingerprint's segment popcounts in unary (00, 01 or 11), packed into a long.

    In unary, the Manhattan distance between two points is the number of bits in which they differ.
    """
    low = fingerprints & LOW_BITS
    high = fingerprints >> 1 & LOW_BITS
    return (low | high) | (low & high) << 1


def select_grid_masks(
    num_points: int, max_bits: int, tile_size: int = TILE_POINTS
) -> list[int]:
    """Return an axis mask per grid, using the fewest grids whose typical cell fits half a tile."""
    num_bands = max_bits + 1
    while (
        num_points * AXIS_MATCH_PROBABILITY ** (NUM_AXES * (1 - max_bits / num_bands))
        > tile_size / 2
        and num_bands < NUM_AXES
        and math.comb(num_bands + 1, max_bits) <= MAX_GRIDS
    ):
        num_bands += 1
    band_masks = [
        sum(3 << 2 * axis for axis in range(band, NUM_AXES, num_bands))
        for band in range(num_bands)
    ]
    grid_masks = [
        sum(subset)
        for subset in itertools.combinations(band_masks, num_bands - max_bits)
    ]
    return np.array(grid_masks, np.uint64).view(np.int64).tolist()


def build_spanning_edges(
    distinct_df: DataFrame,
    max_bits: int = MAX_HAMMING_DISTANCE,
    tile_size: int = TILE_POINTS,
) -> DataFrame:
    """Build edges ``(a, b)`` between distinct ``fingerprint`` values that span the match graph.

    The edges have the same connected components as the full set of matches. Each tile emits a
    spanning forest of its matches, so a dense cluster costs one edge per point instead of per pair.
    """
    if not 0 <= max_bits < NUM_AXES:
        raise ValueError(f"max_bits must be from 0 to {NUM_AXES - 1}")
    masks = F.lit(select_grid_masks(distinct_df.count(), max_bits, tile_size)).cast(
        "array<bigint>"
    )
    cell_keys = ["grid", "cell"]
    points_df = distinct_df.select(
        "fingerprint", F.posexplode(masks).alias("grid", "axes")
    ).withColumn(
        "cell", _embedding_expr(F.col("fingerprint")).bitwiseAND(F.col("axes"))
    )
    tile_counts_df = points_df.groupBy(*cell_keys).agg(
        F.ceil(F.count("*") / tile_size).alias("tiles")
    )
    num_tiles = F.coalesce("tiles", F.lit(1))
    replicated_df = salted_join(
        points_df, settle(tile_counts_df.filter("tiles > 1")), cell_keys, "left"
    ).select(
        *cell_keys,
        "fingerprint",
        F.pmod(F.xxhash64("fingerprint"), num_tiles).alias("own"),
        F.explode(F.sequence(F.lit(0), num_tiles - 1)).alias("other"),
    )
    tile_pair_keys = [*cell_keys, "low", "high"]
    tile_pairs_df = replicated_df.withColumns(
        {"low": F.least("own", "other"), "high": F.greatest("own", "other")}
    )
    side_aggs = [
        F.collect_list(F.when(F.col("own") == F.col(tile), F.col("fingerprint"))).alias(
            side
        )
        for tile, side in (("low", "left"), ("high", "right"))
    ]
    return (
        repartition_by_keys(tile_pairs_df, *tile_pair_keys)
        .groupBy(*tile_pair_keys)
        .agg(*side_aggs, F.count("*").alias("points"))
        .filter("points > 1")
        .select("left", "right")
        .mapInArrow(partial(_join_tiles, max_bits), "a bigint, b bigint")
    )


def _embedding_expr(fingerprints: Column) -> Column:
    """Return the column expression equivalent of ``embed_fingerprints``."""
    low, high = (
        F.shiftright(fingerprints, shift).bitwiseAND(LOW_BITS) for shift in (0, 1)
    )
    return low.bitwiseOR(high).bitwiseOR(F.shiftleft(low.bitwiseAND(high), 1))


def _assign_duplicate_groups(
    docs_df: DataFrame, shingle_size: int, max_bits: int
) -> DataFrame:
    """Return each row's id, fingerprint, group size and canonical row (``leader``) id and key."""
    if shingle_size < 1:
        raise ValueError("a shingle has at least one word")

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text.as_py(), shingle_size) for text in texts], pa.int64()
        )

    def build() -> DataFrame:
        fingerprint_col = F.arrow_udf(compute_fingerprints, "bigint")(
            text_bytes()
        ).alias("fingerprint")
        fingerprints_df = settle(
            docs_df.select(doc_id(), *key_columns(), fingerprint_col)
        )
        sort_key = F.struct(
            F.isnull("doc_id").alias("nameless"), "doc_id", *KEY_COLUMNS
        )
        distinct_df = settle(
            fingerprints_df.groupBy("fingerprint").agg(
                F.min(sort_key).alias("leader"), F.count("*").alias("group_size")
            )
        )
        components_df = connected_components(
            build_spanning_edges(distinct_df, max_bits)
        )
        members_df = settle(
            distinct_df.join(
                components_df.withColumnRenamed("node", "fingerprint"),
                "fingerprint",
                "left",
            ).withColumn("component", F.coalesce("component", "fingerprint"))
        )
        groups_df = members_df.groupBy("component").agg(
            F.min("leader").alias("leader"), F.sum("group_size").alias("group_size")
        )
        group_lookup_df = salted_join(
            members_df.select("fingerprint", "component"), groups_df, "component"
        )
        return salted_join(
            fingerprints_df.select("doc_id", "fingerprint"),
            group_lookup_df,
            "fingerprint",
        )

    return materialize_and_cleanup(build)


def _join_tiles(max_bits: int, batches: Batches) -> Batches:
    for batch in batches:
        forests = [np.empty((2, 0), np.int64)]
        for tile_pair in zip(batch["left"], batch["right"], strict=True):
            left, right = (tile.values.to_numpy() for tile in tile_pair)
            manhattan = np.bitwise_count(
                (embed_fingerprints(left)[:, None] ^ embed_fingerprints(right)).view(
                    np.uint64
                )
            )
            left_indices, right_indices = np.nonzero(manhattan <= max_bits)
            candidates = np.stack([left[left_indices], right[right_indices]])
            hamming = np.bitwise_count((candidates[0] ^ candidates[1]).view(np.uint64))
            edges = candidates[:, (hamming > 0) & (hamming <= max_bits)]
            if edges.size:
                forests.append(_spanning_forest(edges))
        yield pa.record_batch(list(_spanning_forest(np.hstack(forests))), ["a", "b"])


def _spanning_forest(edges: np.ndarray) -> np.ndarray:
    """Reduce a ``(2, n)`` edge array to edges from each component's smallest node to the others."""
    nodes = np.unique(edges)
    endpoints = np.searchsorted(nodes, edges)
    parents = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return np.stack([nodes[parents], nodes])[:, nodes[parents] != nodes]
