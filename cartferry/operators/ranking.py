"""Exact ranks and running totals within groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartferry.sources.scratch import materialize


def with_running_total(
    df: DataFrame,
    output_col: str,
    weight: Column,
    group_col: str,
    order_by: Sequence[str],
) -> DataFrame:
    """Add the cumulative sum of ``weight`` within each group, including the current row.

    A window over the whole group would sort it in a single task. Instead, rows are range
    partitioned, each partition is summed independently, and the group's total from earlier
    partitions is added as an offset. ``group_col`` must not be null and ``order_by`` must not
    produce ties.
    """
    partitioned = materialize(
        df.repartitionByRange(group_col, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    offset_window = (
        Window.partitionBy(group_col)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # At most one offset per partition: only its first group can start in an earlier partition.
    offsets = (
        partitioned.groupBy(group_col, "_range")
        .agg(F.sum(weight).alias("_weight"))
        .select(
            group_col, "_range", F.sum("_weight").over(offset_window).alias("_carried")
        )
        .filter(F.col("_carried").isNotNull())
    )
    local_window = (
        Window.partitionBy(group_col, "_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_total = F.sum(weight).over(local_window) + F.coalesce("_carried", F.lit(0))
    return partitioned.join(F.broadcast(offsets), [group_col, "_range"], "left").select(
        *df.columns, running_total.alias(output_col)
    )


def with_rank(
    df: DataFrame, output_col: str, group_col: str, order_by: Sequence[str]
) -> DataFrame:
    """Add a consecutive row number within each group, starting at 1."""
    return with_running_total(df, output_col, F.lit(1), group_col, order_by)
