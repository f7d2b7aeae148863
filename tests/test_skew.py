"""Tests for operators that mitigate data skew from hot keys and large groups."""

from __future__ import annotations

import itertools
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cartferry.operators.components import connected_components, star_edges
from cartferry.operators.identity import with_typo_patterns
from cartferry.operators.ranking import with_running_total
from cartferry.operators.skew import salted_join, bloom_filter_join
from tests.support import collect_sorted_rows, count_shuffled_rows

NUM_ROWS = 12_000


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame: one third identical rows with key 0, one third null keys."""
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 700 END AS key"
    return spark.range(0, NUM_ROWS, numPartitions=16).selectExpr(key_expr)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, lopsided, as_if_large, how):
    lookup_df = spark.range(500).selectExpr(
        "nullif(int(id div 2), 9) AS key", "id AS value"
    )
    salted_df = salted_join(lopsided, lookup_df, "key", how)
    assert "_salt" in salted_df._jdf.queryExecution().optimizedPlan().toString()
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(
        lopsided.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_bloom_filter_join_matches_plain_join_with_undersized_filter(
    spark, lopsided, only_tiny_broadcasts, monkeypatch, how
):
    monkeypatch.setattr("cartferry.operators.skew.FILTER_WORDS", 8)
    lookup_df = spark.range(500).selectExpr(
        "nullif(int(id div 2), 9) AS key", "id AS value"
    )
    joined_df = bloom_filter_join(lopsided, lookup_df, "key", how)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        lopsided.join(lookup_df, "key", how)
    )


def test_bloom_filter_join_avoids_shuffling_unmatched_rows(spark, only_tiny_broadcasts):
    df = spark.range(NUM_ROWS).selectExpr("id", "string(id) AS load")
    assert (
        10
        <= count_shuffled_rows(
            bloom_filter_join(df, spark.range(10), "id", "left"), "load"
        )
        < 20
    )


def test_salting_distributes_hot_keys_across_partitions(
    spark, lopsided, as_if_large, configure
):
    configure({"spark.sql.shuffle.partitions": "16"})
    lookup_df = lopsided.groupBy("key").count()

    def get_max_partition_share(joined_df) -> float:
        partition_sizes = Counter(
            row[0]
            for row in joined_df.select(F.spark_partition_id(), "count").collect()
        )
        return max(partition_sizes.values()) / NUM_ROWS

    assert get_max_partition_share(lopsided.join(lookup_df, "key", "left")) > 1 / 3
    assert (
        get_max_partition_share(salted_join(lopsided, lookup_df, "key", "left")) < 1 / 6
    )


def test_uniformly_distributed_keys_are_not_salted(spark, as_if_large):
    joined_df = salted_join(spark.range(NUM_ROWS), spark.range(NUM_ROWS), "id")
    assert "_salt" not in joined_df._jdf.queryExecution().optimizedPlan().toString()


def test_salted_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="full join"):
        salted_join(spark.range(1), spark.range(1), "id", "full")


def test_running_totals_accumulate_across_range_partitions(
    frame, as_if_large, configure
):
    configure({"spark.sql.shuffle.partitions": "9"})
    rng = random.Random(0)
    rows = [
        {"g": rng.choice("abbbbbbc"), "at": i, "w": rng.randint(0, 3)}
        for i in range(600)
    ]
    totals, expected = Counter(), []
    for row in rows:
        totals[row["g"]] += row["w"]
        expected.append((row["at"], totals[row["g"]]))
    rng.shuffle(rows)
    df = frame("g string, at int, w int", rows)
    result_df = with_running_total(df, "total", F.col("w"), "g", ["at"])
    assert collect_sorted_rows(result_df, "at", "total") == expected


def test_connected_components_handles_chain_star_and_degenerate_edges(frame):
    chain, star = range(1000), range(2000, 2300)
    edges = [
        *itertools.pairwise(chain),
        *((node, star[-1]) for node in star),
        *[(-1, -2), (-2, -1), (-2, -1), (-7, -7), (-8, None)],
    ]
    edges_df = frame("a bigint, b bigint", [{"a": a, "b": b} for a, b in edges])
    members = defaultdict(list)
    for node, component in collect_sorted_rows(connected_components(edges_df)):
        members[component].append(node)
    assert list(members.values()) == [[-2, -1], list(chain), list(star)]


def test_star_edges_emits_one_edge_per_group_member(spark):
    members_df = spark.range(NUM_ROWS).selectExpr(
        "id AS node", "least(id, 1) AS contact"
    )
    assert star_edges(members_df, "contact").count() == NUM_ROWS - 1


def is_one_edit_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    shorter, longer = sorted((a, b), key=len)
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def test_typo_patterns_match_exactly_the_pairs_at_edit_distance_one(frame):
    texts = [
        "".join(chars)
        for n in (1, 2, 3)
        for chars in itertools.product("1 🎁é", repeat=n)
    ]
    rows = [{"phone": "1", "email": text} for text in texts] + [
        {"phone": "2", "email": "11"}
    ]
    emails_by_pattern = defaultdict(list)
    for row in with_typo_patterns(frame("phone string, email string", rows)).collect():
        emails_by_pattern[row.pattern_high, row.pattern_low].append(row.email)
    matched_pairs = {
        pair
        for emails in emails_by_pattern.values()
        for pair in itertools.permutations(emails, 2)
    }
    assert matched_pairs == {
        pair for pair in itertools.permutations(texts, 2) if is_one_edit_apart(*pair)
    }
