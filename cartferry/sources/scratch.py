"""Materialize intermediate results on shared storage so that they survive executor loss."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from cartferry.sources.files import TemporaryFolder
from cartferry.sources.layouts import write_buckets
from cartferry.sources.sizes import has_small_input, get_shuffle_partitions

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, empty folder under ``spark.checkpoint.dir`` that lasts as long as the application."""
    return _create_temp_folder(spark, purpose).path


def resolve_output_path(spark: SparkSession, workspace: str | None, name: str) -> str:
    """Return the output's path in the workspace, falling back to a new scratch folder."""
    return f"{workspace or create_scratch_dir(spark, 'workspace')}/{name}"


def materialize(
    rows: DataFrame, partition_by: str | None = None, **options: str
) -> DataFrame:
    """Write the rows and read them back to truncate lineage. ``options`` are passed to the writer.

    Parquet is preferred over ``checkpoint()`` because downstream reads benefit from column
    pruning, and Spark knows the actual size when it chooses a join strategy.
    """
    path = _create_step_path(rows.sparkSession)
    rows.write.options(**options).parquet(path, partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_bucketed(rows: DataFrame, key: str) -> DataFrame:
    """Materialize the rows bucketed by ``key``, so joins and aggregations on it avoid a shuffle."""
    return write_buckets(
        rows, _create_step_path(rows.sparkSession), key, get_shuffle_partitions(rows)
    )


def materialize_for_reuse(rows: DataFrame, key: str | None = None) -> DataFrame:
    """Materialize rows shared by several branches of a plan, unless they are cheap to recompute.

    If ``key`` is given, bucket by it and hint a sort-merge join instead of a broadcast join.
    """
    if has_small_input(rows):
        return rows
    return materialize_bucketed(rows, key).hint("merge") if key else materialize(rows)


@contextmanager
def short_lived() -> Iterator[None]:
    """Delete data materialized inside the block when it exits, rather than on application exit."""
    with ExitStack() as stack:
        stack.callback(_cleanup_stack.reset, _cleanup_stack.set(stack))
        yield


def _create_step_path(spark: SparkSession) -> str:
    folder = _create_temp_folder(spark, "step")
    if stack := _cleanup_stack.get():
        stack.callback(folder.remove)
    return f"{folder.path}/rows"


def _create_temp_folder(spark: SparkSession, purpose: str) -> TemporaryFolder:
    return TemporaryFolder(spark, _get_checkpoint_root(spark), f"cartferry-{purpose}")


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cartferry-"))
    return sc.getCheckpointDir()
