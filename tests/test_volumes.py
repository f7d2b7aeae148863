"""Tests that wide rows and documents are not shuffled unnecessarily."""

from __future__ import annotations

import gzip
import json
import re
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from cartferry.operators.merging import remap_emails
from cartferry.plans.migration import Migration
from cartferry.plans.push import export_requests
from cartferry.plans.updates import prepare_updates
from cartferry.sources.extracts import Shop
from cartferry.sources.sizes import input_bytes
from tests.support import (
    LARGE_INPUT_CONF,
    get_physical_plan,
    collect_sorted_rows,
    count_shuffled_rows,
    get_shuffle_metrics,
)


@pytest.fixture(scope="module")
def large(spark, messy_shop, tmp_path_factory):
    """Return a migration that reuses tables staged by a previous run with large-input settings."""
    session = spark.newSession()
    workspace = f"{tmp_path_factory.mktemp('large')}/o'neil shop"
    for name, value in (
        LARGE_INPUT_CONF | {"spark.sql.autoBroadcastJoinThreshold": "1"}
    ).items():
        session.conf.set(name, value)
    previous_migration = Migration.continuing(session, messy_shop, workspace)
    previous_migration.refresh_all()
    return Migration(previous_migration.shop, workspace)


@pytest.fixture
def written(monkeypatch):
    """Capture every DataFrame written as Parquet or JSON during the test."""
    written_dfs = []

    def make_spy(write):
        def spy(writer, *args, **kwargs):
            written_dfs.append(writer._df)
            return write(writer, *args, **kwargs)

        return spy

    for file_format in ("parquet", "json"):
        monkeypatch.setattr(
            DataFrameWriter,
            file_format,
            make_spy(getattr(DataFrameWriter, file_format)),
        )
    return written_dfs


def count_shuffles(df, column: str) -> int:
    return sum(column in columns for columns, _ in get_shuffle_metrics(df))


def make_product_requests(spark, method: str, endpoint: str):
    """Build 90 requests across more partitions than the session's shuffle partition count."""
    return spark.range(0, 90, numPartitions=9).selectExpr(
        "'product' AS entity",
        "string(id) AS record_key",
        "1 AS attempt",
        "0 AS step",
        f"'{method}' AS method",
        f"'{endpoint}' AS endpoint",
        "to_json(named_struct('product', named_struct('title', 'Box'))) AS body",
        "id AS send_order",
    )


def test_pending_orders_are_nested_without_shuffling_wide_rows(large):
    requests_df = large.requests("order", large.courier.settled("order"))
    shuffled_columns = set().union(
        *(columns for columns, _ in get_shuffle_metrics(requests_df))
    )
    assert shuffled_columns <= {"order_id", "email", "buyer_accepts_marketing", "_salt"}


def test_child_tables_with_small_files_are_not_broadcast(spark, large, configure):
    migration = Migration(Shop(spark, large.shop.folder), large.workspace)
    threshold = input_bytes(migration.staged("order")["orders"])
    configure({"spark.sql.autoBroadcastJoinThreshold": str(threshold)})
    plan = get_physical_plan(migration.documents("order"))
    assert len(re.findall(r"SortMergeJoin \[order_id", plan)) >= 7


def test_selective_delivery_shuffles_only_selected_addresses(large):
    selected_keys_df = large.sendable_keys("customer").orderBy("record_key").limit(2)
    selection_df = selected_keys_df.selectExpr("'customer' AS entity", "record_key")
    addresses_df = large.pending("customer", selection_df.limit(0), selection_df)[
        "addresses"
    ]
    assert count_shuffled_rows(addresses_df, "city") == addresses_df.count() > 0


def test_large_export_shuffles_bodies_once_and_writes_compressed_files(
    large, written, monkeypatch
):
    monkeypatch.setattr("cartferry.plans.push.MOST_PLAIN_STAGED_BYTES", 1000)
    monkeypatch.setattr("cartferry.plans.push.LINES_PER_FILE", 20)
    exported_df = export_requests(large.shop.spark, large.shop.folder, large.workspace)
    files = sorted(Path(large.workspace).glob("export/*/order/*.json.gz"))
    text = b"".join(gzip.decompress(file.read_bytes()) for file in files)
    lines = [tuple(json.loads(line).values()) for line in text.splitlines()]
    assert len(files) > 1
    assert [line[2] for line in lines] == list(range(1, len(lines) + 1))
    assert sorted(lines) == collect_sorted_rows(exported_df.filter("entity = 'order'"))
    assert [count_shuffles(df, "body") for df in written if "body" in df.columns] == [
        1
    ] * 4


def test_documents_are_compared_without_shuffling_bodies(large, written):
    assert not prepare_updates(large)["order"].isEmpty()
    (orders_df,) = (
        df for df in written if "/orders/" in get_physical_plan(df).split("FileScan")[0]
    )
    assert count_shuffles(orders_df, "body") == 0


def test_remap_emails_shuffles_only_remapped_rows(spark, only_tiny_broadcasts):
    df = spark.range(1000).selectExpr(
        "id AS number", "concat(id, '@shop.example') AS buyer"
    )
    email_mapping_df = df.filter("number < 3").selectExpr(
        "buyer email", "'a@shop.example' final_email"
    )
    remapped_df = remap_emails(df, "buyer", email_mapping_df)
    assert count_shuffled_rows(remapped_df, "number") == 3
    assert collect_sorted_rows(
        remapped_df.filter("buyer = 'a@shop.example'"), "number"
    ) == [(0,), (1,), (2,)]
    assert remapped_df.count() == 1000
