"""Tests for table storage, scratch directories and declared extract schemas."""

from __future__ import annotations

import shutil
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pyarrow.parquet as pq
import pytest
from cartferry.sources.scratch import materialize, create_scratch_dir, short_lived
from cartferry.sources.tables import (
    Journal,
    MissingTableError,
    Snapshot,
    run_concurrently,
    conform_to_schema,
)
from cartferry.sources.versions import number_of
from tests.support import collect_sorted_rows


def test_snapshot_replace_is_atomic(spark, workspace):
    snapshot = Snapshot(spark, workspace, {"a": "id bigint", "b": "id bigint"})
    with pytest.raises(MissingTableError):
        snapshot.read()
    initial_tables = snapshot.replace({"a": spark.range(1), "b": spark.range(2)})

    with pytest.raises(Exception, match="broken"):
        failing_df = spark.range(1).selectExpr("bigint(raise_error('broken')) AS id")
        snapshot.replace({"a": spark.range(9), "b": failing_df})
    assert snapshot.versions.last_write_failed()
    assert collect_sorted_rows(snapshot.read()["a"]) == [(0,)]

    swapped_tables = snapshot.replace(
        {"a": initial_tables["b"], "b": initial_tables["a"]}
    )
    assert collect_sorted_rows(swapped_tables["a"]) == [(0,), (1,)]
    assert not snapshot.versions.last_write_failed()
    assert snapshot.versions.obsolete() == [
        f"{workspace}/00000001",
        f"{workspace}/00000002",
    ]


def test_journal_append_accumulates_and_replace_overwrites(spark, workspace):
    journal = Journal(spark, workspace, "id bigint")
    assert (journal.read().dtypes, journal.read().count()) == ([("id", "bigint")], 0)
    journal.append(spark.range(2))
    journal.append(spark.range(1))
    journal.replace(journal.read().distinct())
    journal.append(spark.range(5, 6))
    assert collect_sorted_rows(journal.read()) == [(0,), (1,), (5,)]


def test_read_part_scans_only_matching_and_unpartitioned_batches(spark, workspace):
    journal = Journal(spark, workspace, "kind string, id bigint")

    def make_df(*rows):
        return spark.createDataFrame(list(rows), journal.schema)

    assert collect_sorted_rows(journal.read_part("kind", "a")) == []
    journal.replace(make_df(("a", 1), ("b", 2)))
    journal.append(make_df(("a", 3), ("b", 4)))
    journal.append(make_df(("a", 5)), part="a")
    other_partition_dir = journal.append(make_df(("ab", 6)), part="ab")
    partition_df = journal.read_part("kind", "a")
    assert collect_sorted_rows(partition_df, "id") == [(1,), (3,), (5,)]
    assert not any(other_partition_dir in file for file in partition_df.inputFiles())
    assert journal.read().count() == 6


def test_tiered_compaction_and_expiry_preserve_all_rows(spark, workspace, monkeypatch):
    monkeypatch.setattr("cartferry.sources.tables.FAN_IN", 3)
    journal = Journal(spark, workspace, "id bigint")
    for i in range(13):
        batch_dir = journal.append(spark.range(i, i + 1, numPartitions=1))
        journal.compact()
        if i == 7:
            eighth_batch_version = number_of(batch_dir)
    for version_dir in journal.versions.obsolete():
        shutil.rmtree(version_dir)

    reopened = Journal(spark, workspace, "id bigint")
    reopened.append(spark.range(13, 14))
    assert sorted(segment.batches for segment in journal.versions.segments()) == [
        1,
        1,
        3,
        9,
    ]
    assert collect_sorted_rows(reopened.read()) == [(i,) for i in range(14)]
    assert collect_sorted_rows(reopened.read_from(eighth_batch_version)) == [
        (i,) for i in range(7, 14)
    ]


def test_compaction_with_truncated_manifest_is_ignored(spark, workspace, monkeypatch):
    monkeypatch.setattr("cartferry.sources.tables.FAN_IN", 2)
    journal = Journal(spark, workspace, "id bigint")
    journal.append(spark.range(1))
    journal.versions.advance(1)
    journal.append(spark.range(1, 2))
    journal.compact()
    manifest = Path(workspace, "_MANIFEST-even")
    manifest.write_text(manifest.read_text()[:9])

    reopened = Journal(spark, workspace, "id bigint")
    assert (collect_sorted_rows(reopened.read()), reopened.versions.backlog()) == (
        [(0,), (1,)],
        range(2, 3),
    )
    reopened.compact()
    assert reopened.versions.current() == [f"{workspace}/00000004"]
    assert collect_sorted_rows(reopened.read()) == [(0,), (1,)]


def test_conform_to_schema_casts_types_and_rejects_missing_columns(spark):
    df = spark.sql("SELECT 1.005 AS price, 'x' AS extra, 2 AS id")
    assert (
        str(conform_to_schema(df, "id bigint, price decimal(10,2)").first().price)
        == "1.01"
    )
    with pytest.raises(ValueError, match="sku"):
        conform_to_schema(df, "id bigint, sku string")


def test_materialize_writes_to_checkpoint_dir(spark):
    (file,) = materialize(spark.range(3).coalesce(1)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert checkpoint_dir.removeprefix("file:") in file


def test_short_lived_deletes_only_files_created_in_its_scope(spark):
    before_df = materialize(spark.range(1))
    with short_lived():
        scoped_dfs = run_concurrently(spark, materialize, [before_df, before_df])
    after_df = materialize(before_df)
    files_exist = [
        Path(urlsplit(df.inputFiles()[0]).path).exists()
        for df in (before_df, *scoped_dfs, after_df)
    ]
    assert files_exist == [True, False, False, True]


def test_create_scratch_dir_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_dir(SimpleNamespace(sparkContext=spark_context, conf={}), "step")


def read_stored_rows(directory: str, table_name: str) -> list[dict]:
    return sorted(
        pq.read_table(f"{directory}/{table_name}.parquet").to_pylist(), key=str
    )
