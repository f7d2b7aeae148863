"""Materialize intermediate tables in shared scratch storage and clean them up after use."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import copy_context

from pyspark.sql import DataFrame, SparkSession

from cartferry.sources.scratch import materialize, short_lived

LOW_FOOTPRINT_CONF = {
    # By default, Spark keeps shuffle files until garbage collection runs, so an operator's steps
    # would accumulate several copies of the corpus on the executors' disks.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Each Arrow batch is held off-heap twice: once by the JVM and once by Python.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


@contextmanager
def frugal(spark: SparkSession) -> Iterator[None]:
    """Apply ``LOW_FOOTPRINT_CONF`` to actions in the block, then restore the previous settings."""
    previous_conf = {name: spark.conf.get(name) for name in LOW_FOOTPRINT_CONF}
    try:
        for name, value in LOW_FOOTPRINT_CONF.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_conf.items():
            spark.conf.set(name, value)


def settle(
    rows: DataFrame, partition_by: str | None = None, **options: str
) -> DataFrame:
    """Write the rows to shared scratch storage, read them back and clean up their shuffle files."""
    with frugal(rows.sparkSession):
        return materialize(rows, partition_by, **options)


def materialize_and_cleanup(build: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``build``, then delete the intermediate tables it wrote."""
    outer_context = copy_context()
    with short_lived():
        return outer_context.run(settle, build())
