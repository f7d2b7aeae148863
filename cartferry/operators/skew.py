"""Many-to-one joins that handle skewed join keys.

Shop data is skewed: the point-of-sale email is on a large share of the orders, the shop's own phone
is on a large share of the addresses, and one bestseller is on a large share of the line items.
Adaptive query execution (AQE) does not split these keys when the other side of the join is an
aggregate on the same key, which is the usual case here, so they are salted.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartferry.sources import sizes

# Target sample size and minimum sampling fraction for hot key detection.
SAMPLE_BYTES = 16 << 20
MIN_SAMPLE_FRACTION = 1e-5

# Hot keys are split into salt buckets of about a quarter of an average shuffle partition.
SALT_BUCKETS_PER_PARTITION = 4

# The group, region and country lookups take a few kilobytes and don't grow with order volume.
MAX_LOOKUP_BYTES = 1 << 20

# Maximum size of the Bloom filter for a sparse join, in 64-bit words.
FILTER_WORDS = 1 << 18

JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Return ``rows.join(lookup, on, how)``, salting hot keys of ``rows`` to spread them over tasks.

    ``lookup`` should have few rows per key, as its hot-key rows are replicated to every salt bucket.
    Small inputs, streams, lookups that Spark will broadcast and unskewed keys use a plain join.
    Hot keys are detected eagerly, in one pass over the key columns of ``rows``. If ``rows`` is
    expensive to compute, pass a cheaper DataFrame with a similar key distribution as ``keys_like``.
    Detection only affects partitioning, never the join result.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if how not in JOIN_TYPES:
        raise ValueError(f"a {how} join would repeat the copied lookup rows")
    sample_source = rows if keys_like is None else keys_like
    if (
        rows.isStreaming
        or sizes.has_small_input(sample_source)
        or sizes.will_be_broadcast(lookup)
    ):
        return rows.join(lookup, join_keys, how)

    key_hash = _hash_join_keys(rows, join_keys)
    fraction = min(
        1.0,
        max(
            MIN_SAMPLE_FRACTION, SAMPLE_BYTES / (sizes.input_bytes(sample_source) or 1)
        ),
    )
    hot_keys = _find_hot_keys(
        sample_source.sample(fraction, seed=0).select(key_hash.alias("_key"))
    )
    if not hot_keys:
        return rows.join(lookup, join_keys, how)

    when_clauses = (
        f"WHEN _key IN ({', '.join(hashes)}) THEN {count}"
        for count, hashes in hot_keys.items()
    )
    num_buckets = F.expr(f"CASE {' '.join(when_clauses)} ELSE 1 END")

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return df.withColumn("_key", key_hash).withColumn("_salt", salt).drop("_key")

    # Salting by input partition id can split even identical rows and is stable across task retries.
    salted_rows = add_salt(rows, F.spark_partition_id() % num_buckets)
    replicated_lookup = add_salt(
        lookup, F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return salted_rows.join(replicated_lookup, [*join_keys, "_salt"], how).drop("_salt")


def bloom_filter_join(
    rows: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a sparse ``salted_join``, using a Bloom filter to avoid shuffling unmatched rows.

    The filter has a bounded size. More keys only add false positives, which the join resolves.
    Both sides are read twice, so pass materialized DataFrames.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    is_cheap = sizes.has_small_input(rows) or sizes.will_be_broadcast(lookup)
    if is_cheap or not sizes.allows_broadcasts(rows):
        return salted_join(rows, lookup, join_keys, how)

    key_hash = _hash_join_keys(rows, join_keys)
    one = F.lit(1).cast("bigint")
    bit_positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6)
    )
    first_bit, second_bit = (
        F.call_function("shiftleft", one, position) for position in bit_positions
    )
    word_index = F.pmod(F.shiftright(key_hash, 12), F.lit(FILTER_WORDS))
    mask = first_bit.bitwiseOR(second_bit)
    bloom_filter = lookup.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    probed = rows.withColumn("_word", word_index).join(
        F.broadcast(bloom_filter), "_word", "left"
    )
    may_match = F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    candidates, unmatched = (
        probed.filter(cond).drop("_word", "_bits") for cond in (may_match, ~may_match)
    )
    joined = salted_join(candidates, lookup, join_keys, how)
    if how in ("inner", "left_semi"):
        return joined
    return joined.unionByName(unmatched, allowMissingColumns=True)


def lookup_join(
    rows: DataFrame, lookup: DataFrame, on: str, how: str = "inner"
) -> DataFrame:
    """Join a static lookup table: broadcast it if its file is small enough, else use a salted join."""
    if sizes.input_bytes(lookup) <= MAX_LOOKUP_BYTES:
        return rows.join(F.broadcast(lookup), on, how)
    return salted_join(rows, lookup, on, how)


def repartition_by_keys(rows: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition by ``keys`` as a join would, fixing the partition count to prevent coalescing.

    Spark sizes tasks by bytes, which underutilizes the cluster when the work per row is expensive.
    """
    return rows.repartition(sizes.get_shuffle_partitions(rows), *keys)


def _hash_join_keys(rows: DataFrame, join_keys: Sequence[str]) -> Column:
    """Hash the join keys, cast to their types in ``rows`` so both sides get the same hash."""
    return F.xxhash64(
        *(F.col(key).cast(rows.schema[key].dataType) for key in join_keys)
    )


def _find_hot_keys(sample: DataFrame) -> dict[int, list[str]]:
    """Return hot ``_key`` values as SQL literals, grouped by salt bucket count (a power of two).

    The whole sample fills a fixed number of buckets, so at most that many keys can exceed the bucket
    size. This bounds the number of rows collected to the driver, regardless of the data.
    """
    total_buckets = sizes.get_shuffle_partitions(sample) * SALT_BUCKETS_PER_PARTITION
    counts = dict(
        sample.rollup("_key")
        .count()
        .orderBy(F.desc("count"))
        .limit(total_buckets + 1)
        .collect()
    )
    bucket_size = max(counts.pop(None, 0) / total_buckets, 1)
    hot_keys = defaultdict(list)
    for key, count in sorted(counts.items()):
        if count > bucket_size:
            hot_keys[2 ** math.ceil(math.log2(count / bucket_size))].append(f"{key}L")
    return hot_keys
