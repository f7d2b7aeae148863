"""Versioned Parquet tables that a failed write cannot corrupt.

Every write goes to a new version folder. A replacement is committed by adding a marker file, and
an appended batch by renaming its staging folder. Batch and streaming readers therefore never see
partial output, and a job may replace a table that it is reading.
This module never deletes data: ``obsolete`` lists the folders that a retention policy may expire.
Each table supports only one writer at a time.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import cache

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartferry.sources.files import Folder
from cartferry.sources.layouts import COMPRESSION_OPTIONS, read_buckets, write_buckets
from cartferry.sources.sizes import has_small_input, get_shuffle_partitions
from cartferry.sources.versions import (
    APPENDED,
    MERGED,
    PART,
    ROWS,
    Manifest,
    Segment,
    VersionStore,
    number_of,
)

Tables = dict[str, DataFrame]

# Holds each journal row's batch number, which is preserved through compaction.
BATCH_COLUMN = "_batch"

# A bucketed snapshot has a marker file named with this prefix followed by the bucket count.
BUCKET_MARKER_PREFIX = "_BUCKETS-"

# Number of similarly sized segments that triggers compaction into a single segment.
FAN_IN = 16


class MissingTableError(LookupError):
    """Raised on reading a table that has no committed write, or whose latest write is incomplete."""


@cache
def parse_schema(ddl: str) -> StructType:
    """Parse a DDL column list into a schema."""
    return StructType.fromDDL(ddl)


def conform_to_schema(df: DataFrame, ddl: str) -> DataFrame:
    """Select, reorder and cast columns to match the schema. Fails if a column is missing."""
    schema = parse_schema(ddl)
    missing_columns = set(schema.names) - set(df.columns)
    if missing_columns:
        raise ValueError(f"rows lack the declared columns {sorted(missing_columns)}")
    return df.to(schema)


def create_empty_table(spark: SparkSession, ddl: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    return spark.range(0).to(parse_schema(ddl)).limit(0)


def get_table_path(folder: str, name: str) -> str:
    """Return the path of the named table within a folder."""
    return f"{folder}/{name}.parquet"


def run_concurrently(
    spark: SparkSession, action: Callable, items: Iterable, at_once: int = 12
) -> list:
    """Run an action on each item as concurrent Spark jobs, so that small jobs use idle cores."""
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
    return [future.result() for future in futures]


class Snapshot:
    """A set of tables that are replaced together atomically.

    Tables with the ``bucket_by`` column are bucketed identically by it, unless they are all small.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schemas: Mapping[str, str],
        bucket_by: str | None = None,
    ) -> None:
        self.spark = spark
        self.schemas = schemas
        self.bucket_by = bucket_by
        self.versions = VersionStore(spark, path)
        self._opened: dict[str, Tables] = {}

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self.versions.current())

    def location(self) -> str:
        """Return the current version folder, which has the same layout as a folder of extracts."""
        active_folders = self.versions.current()
        if not active_folders:
            raise MissingTableError(f"nothing has been written to {self.versions.path}")
        return active_folders[-1]

    def read(self) -> Tables:
        """Read the current tables. Committed folders are immutable, so each is listed only once."""
        folder = self.location()
        if folder not in self._opened:
            markers = Folder(self.spark, folder).find(f"{BUCKET_MARKER_PREFIX}*")
            num_buckets = (
                int(markers[0].removeprefix(BUCKET_MARKER_PREFIX)) if markers else 0
            )
            self._opened[folder] = {
                name: self._open(folder, name, num_buckets) for name in self.schemas
            }
        return dict(self._opened[folder])

    def replace(self, tables: Mapping[str, DataFrame]) -> Tables:
        """Write all tables as concurrent Spark jobs and return the stored tables."""
        return self.rebuild(lambda: tables)

    def is_built_from(self, fingerprint: str) -> bool:
        """Return whether the latest write was committed with the given input fingerprint."""
        matching_folders = self.versions.marked(f"_FROM-{fingerprint}")
        if not matching_folders or self.versions.last_write_failed():
            return False
        return self.location() in matching_folders

    def rebuild(
        self, build_fn: Callable[[], Mapping[str, DataFrame]], fingerprint: str = ""
    ) -> Tables:
        """Like ``replace``, but treat a failure while building the tables as a failed write.

        ``fingerprint`` identifies the inputs that the tables are built from.
        """
        folder = self.versions.start()
        if fingerprint:
            self.versions.mark(folder, f"_FROM-{fingerprint}")
        tables = build_fn()
        keyed_dfs = (tables[name] for name in self.schemas if self._is_keyed(name))
        num_buckets = next(
            (get_shuffle_partitions(df) for df in keyed_dfs if not has_small_input(df)),
            0,
        )
        if num_buckets:
            self.versions.mark(folder, f"{BUCKET_MARKER_PREFIX}{num_buckets}")

        def write_table(name: str) -> None:
            df = conform_to_schema(tables[name], self.schemas[name])
            path = get_table_path(folder, name)
            if num_buckets and self._is_keyed(name):
                write_buckets(df, path, self.bucket_by, num_buckets)
            else:
                df.write.options(**COMPRESSION_OPTIONS).parquet(path)

        run_concurrently(self.spark, write_table, self.schemas)
        self.versions.commit(folder)
        return self.read()

    def _is_keyed(self, name: str) -> bool:
        return self.bucket_by in parse_schema(self.schemas[name]).names

    def _open(self, folder: str, name: str, num_buckets: int) -> DataFrame:
        path = get_table_path(folder, name)
        ddl = self.schemas[name]
        if num_buckets and self._is_keyed(name):
            return read_buckets(self.spark, path, ddl, self.bucket_by, num_buckets)
        return self.spark.read.schema(ddl).parquet(path)


class Journal:
    """A table with atomic batch appends. ``options`` are passed to its writers."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, **options: str
    ) -> None:
        self.spark = spark
        self.schema = schema
        self.options = options
        self.versions = Manifest(spark, path)

    def read(self, batch_folders: list[str] | None = None) -> DataFrame:
        """Read all committed rows, or only the batches appended in the given folders."""
        if batch_folders is None:
            return self._open(self.versions.segments())
        batch_numbers = map(number_of, batch_folders)
        return self._open(
            Segment(number, APPENDED, "", number) for number in batch_numbers
        )

    def read_part(self, column: str, part: str) -> DataFrame:
        """Read the rows where ``column`` equals ``part``, pruning batches of other partitions."""
        df = self._open(
            segment
            for segment in self.versions.segments()
            if segment.part in ("", part)
        )
        return df.filter(df[column] == part)

    def read_from(self, start_batch: int) -> DataFrame:
        """Read the rows of ``start_batch`` and all later batches."""
        segments = [
            segment
            for segment in self.versions.segments()
            if segment.newest >= start_batch
        ]
        if all(segment.table != MERGED for segment in segments):
            return self._open(segments)
        return (
            self._open(segments, numbered=True)
            .filter(F.col(BATCH_COLUMN) >= start_batch)
            .drop(BATCH_COLUMN)
        )

    def stream(self) -> DataFrame:
        """Stream appended rows as their batches are committed, with at-least-once delivery.

        Rows are re-emitted whenever they are compacted, so a late or paused stream loses no data
        when obsolete folders expire. Consumers must deduplicate.
        """
        path_glob = f"{self.versions.path}/*/{{{APPENDED},{MERGED}}}"
        reader = self.spark.readStream.schema(self.schema).option(
            "ignoreMissingFiles", True
        )
        return reader.parquet(path_glob)

    def append(self, df: DataFrame, part: str = "") -> str:
        """Append a batch, evaluating it in exactly one action, and return its folder.

        If ``part`` is given, all rows must have that value in the column passed to ``read_part``.
        """
        folder = self.versions.start()
        if part:
            self.versions.mark(folder, f"{PART}{part}")
        batch_df = conform_to_schema(df, self.schema).withColumn(
            BATCH_COLUMN, F.lit(number_of(folder))
        )
        Folder(self.spark, folder).publish(
            APPENDED, batch_df.write.options(**self.options).parquet
        )
        return folder

    def replace(self, df: DataFrame) -> DataFrame:
        """Replace all earlier batches with the DataFrame and return the stored table."""
        folder = self.versions.start()
        conform_to_schema(df, self.schema).write.options(**self.options).parquet(
            f"{folder}/{ROWS}"
        )
        self.versions.commit(folder)
        return self.read()

    def compact(self, fan_in: int | None = None) -> None:
        """Compact a partition's segments whenever ``fan_in`` of them have similar batch counts.

        This size-tiered compaction keeps both the segment count and write amplification
        logarithmic in the number of batches.
        """
        while source_segments := self._crowded(max(fan_in or FAN_IN, 2)):
            folder = self.versions.start()
            df = self._open(source_segments, numbered=True)
            Folder(self.spark, folder).publish(
                MERGED, df.write.options(**self.options).parquet
            )
            _, _, partitions, latest_batches, batch_counts = zip(
                *source_segments, strict=True
            )
            merged_segment = Segment(
                number_of(folder),
                MERGED,
                partitions[0],
                max(latest_batches),
                sum(batch_counts),
            )
            self.versions.substitute(merged_segment, source_segments)

    def _crowded(self, fan_in: int) -> list[Segment]:
        tiers = defaultdict(list)
        for segment in self.versions.segments():
            if segment.table != ROWS:
                tiers[
                    segment.part, int(math.log(segment.batches + 0.5, fan_in))
                ].append(segment)
        return next((tier for tier in tiers.values() if len(tier) >= fan_in), [])

    def _open(
        self, segments: Iterable[Segment], *, numbered: bool = False
    ) -> DataFrame:
        paths = [
            f"{self.versions.folder(segment.number)}/{segment.table}"
            for segment in segments
        ]
        if not paths:
            return create_empty_table(self.spark, self.schema)
        return self.spark.read.schema(
            self.schema + f", {BATCH_COLUMN} int" * numbered
        ).parquet(*paths)
