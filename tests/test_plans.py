"""Tests for physical plan properties that affect job scalability."""

from __future__ import annotations

import re

import pytest

from cartferry.jobs import JOBS
from tests.support import get_physical_plan


@pytest.mark.parametrize(
    "name",
    [
        "normalize_emails",
        "recase_names",
        "split_streets",
        "clean_phones",
        "title_case_addresses",
        "product_images",
    ],
)
def test_row_level_jobs_do_not_shuffle(spark, messy_shop, name):
    assert "Exchange" not in get_physical_plan(JOBS[name](spark, messy_shop))


def test_pivot_uses_one_scan_and_one_shuffle(spark, messy_shop):
    plan = get_physical_plan(JOBS["pivot_product_attributes"](spark, messy_shop))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)


def test_attribute_scan_uses_predicate_pushdown_and_column_pruning(
    spark, messy_shop, configure
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_physical_plan(JOBS["product_variants"](spark, messy_shop))
    pushed_filters = " ".join(re.findall("PushedFilters: (.*), ReadSchema", plan))
    assert "EqualTo(store_id,0), In(attribute_id, [122,75,80])" in pushed_filters
    assert "text_value" not in plan
    assert "gallery" not in plan


def test_each_reply_body_is_parsed_once(spark, messy_shop):
    plan = get_physical_plan(JOBS["repair_order_phones"](spark, messy_shop))
    assert re.findall(r"parseJson\(concat\(\[, (\w+)#", plan) == [
        "request_body",
        "response_body",
    ]


def test_salting_preserves_column_pruning(spark, messy_shop, as_if_large):
    plan = get_physical_plan(JOBS["left_behind_records"](spark, messy_shop))
    assert "_salt" in plan
    assert "gift_message" not in plan


@pytest.mark.parametrize("name", ["customer_documents", "migration_progress"])
def test_large_jobs_stay_in_the_jvm_and_broadcast_only_lookups(
    spark, messy_shop, as_if_large, name
):
    plan = get_physical_plan(JOBS[name](spark, messy_shop))
    assert not re.search("Python|Arrow|Cartesian|NestedLoop|SinglePartition", plan)
    broadcast_scans = re.findall(
        r"(?s)BroadcastExchange.*?FileScan parquet \[(.*?)]", plan
    )
    broadcast_columns = set(re.findall(r"(\w+)#", " ".join(broadcast_scans)))
    assert len(broadcast_scans) == plan.count("BroadcastExchange")
    assert broadcast_columns <= {"lookup_id", "kind", "code", "default_name"}
