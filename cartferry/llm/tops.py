"""Top-N selection on large tables, without sorting a whole group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# For rank limits up to this threshold, Spark already keeps only each task's top rows.
GROUP_LIMIT_CONF_KEY = "spark.sql.optimizer.windowGroupLimitThreshold"

# Above it, each task's top rows are reduced in this many buckets before the final ranking.
FINAL_BUCKETS = 128


def filter_most_frequent(counts_df: DataFrame, max_rows: int) -> DataFrame:
    """Keep the rows above the lowest ``count`` threshold that leaves at most ``max_rows``."""
    histogram = counts_df.groupBy("count").agg(F.count("*").alias("rows"))
    top = histogram.orderBy(F.desc("count")).limit(max_rows + 1).toArrow()
    threshold = (
        top["count"]
        .to_numpy()[np.cumsum(top["rows"].to_numpy()) > max_rows]
        .max(initial=0)
    )
    return counts_df.filter(F.col("count") > int(threshold))


def top_n_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with a 1-based ``rank`` column."""

    def take_top_n(df: DataFrame, *keys: str) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        return df.withColumn("rank", rank).filter(F.col("rank") <= n)

    if n > int(df.sparkSession.conf.get(GROUP_LIMIT_CONF_KEY)):
        for bucket in (F.spark_partition_id(), F.col("_lot") % FINAL_BUCKETS):
            df = take_top_n(df.withColumn("_lot", bucket), *group_by, "_lot")
    return take_top_n(df.drop("_lot"), *group_by)
