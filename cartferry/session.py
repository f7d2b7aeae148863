"""Build a Spark session with the recommended configuration for these jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    # Speculative execution of a task that sends requests would create duplicate records.
    "spark.speculation": "false",
    # Split partitions that are still skewed after salting, even at the cost of an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Source timestamps are timezone-naive; UTC avoids daylight saving shifts.
    "spark.sql.session.timeZone": "UTC",
    # Streaming views keep state for every record, so store it outside the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # A migration generates several hundred classes, and every delivery batch reuses them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression makes large plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The Spark UI would expose customer data to anyone who can reach it.
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. On a cluster, let spark-submit set ``master``."""
    spark_conf = {**RECOMMENDED_CONF, **(conf or {})}
    builder = SparkSession.builder.appName("cartferry").config(map=spark_conf)
    return (builder.master(master) if master else builder).getOrCreate()
