"""Compression and bucketing for large tables, to reduce storage and avoid repeated shuffles."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from cartferry.sources.files import Folder

# Writer options for wide tables. Not used for key-only tables: Spark chooses broadcast joins by
# file size, so it would mistake millions of highly compressed keys for a small table.
COMPRESSION_OPTIONS = {"compression": "zstd"}


def write_buckets(df: DataFrame, path: str, key: str, num_buckets: int) -> DataFrame:
    """Write the DataFrame bucketed by ``key`` and return the stored table."""
    spark = df.sparkSession
    writer = (
        df.repartition(num_buckets, key)
        .write.options(**COMPRESSION_OPTIONS)
        .bucketBy(num_buckets, key)
    )
    with _temporary_catalog_table(spark) as table_name:
        writer.saveAsTable(table_name, "parquet", path=Folder(spark, path).qualified())
        return spark.table(table_name)


def read_buckets(
    spark: SparkSession, path: str, ddl: str, key: str, num_buckets: int
) -> DataFrame:
    """Read a table written by ``write_buckets``. The key and bucket count must match the write."""
    location = Folder(spark, path).qualified().replace("\\", "\\\\").replace("'", "\\'")
    layout = f"CLUSTERED BY ({key}) INTO {num_buckets:d} BUCKETS LOCATION '{location}'"
    with _temporary_catalog_table(spark) as table_name:
        spark.sql(f"CREATE TABLE {table_name} ({ddl}) USING parquet {layout}")
        return spark.table(table_name)


@contextmanager
def _temporary_catalog_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark reads bucketing metadata only from its catalog, so the table must be registered briefly.
    """
    table_name = f"cartferry_step_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
