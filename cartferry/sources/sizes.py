"""Estimate DataFrame sizes from query plan statistics, without running a job."""

from __future__ import annotations

from pyspark.sql import DataFrame


def input_bytes(rows: DataFrame) -> int:
    """Return the total size of the DataFrame's input files in bytes."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(leaves.apply(i).computeStats().sizeInBytes()) for i in range(leaves.size())
    )


def has_small_input(rows: DataFrame) -> bool:
    """Return whether the input is so small that an extra job would cost more than it saves.

    The limit is Spark's broadcast threshold, doubled because jobs read only some of the columns.
    """
    return input_bytes(rows) <= 2 * _get_broadcast_threshold(rows)


def will_be_broadcast(rows: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is within Spark's broadcast threshold."""
    estimated_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(estimated_bytes) <= _get_broadcast_threshold(rows)


def allows_broadcasts(rows: DataFrame) -> bool:
    """Return whether automatic broadcast joins are enabled in the DataFrame's session."""
    return _get_broadcast_threshold(rows) > 0


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's shuffle partition count before adaptive coalescing."""
    conf = rows.sparkSession.conf
    initial_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", "1"
    )
    return max(int(initial_partitions), int(conf.get("spark.sql.shuffle.partitions")))


def _get_broadcast_threshold(rows: DataFrame) -> int:
    return rows.sparkSession._jconf.autoBroadcastJoinThreshold()
