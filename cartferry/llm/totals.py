"""Running totals for groups of any size, using a single range-partitioned sort."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartferry.llm.arrays import Batches, append_columns
from cartferry.llm.steps import settle


def with_running_total(
    df: DataFrame,
    output_col: str,
    weight: str,
    order_by: Sequence[str],
    group_col: str | None = None,
) -> DataFrame:
    """Add ``output_col``, the inclusive cumulative sum of ``weight`` within each group.

    Each task sums the partition it has just sorted, avoiding the extra shuffle a window would need.
    Only the last row of each partition is collected, to carry its total over to the next.
    ``group_col`` must be a non-null string column, and ``order_by`` must have no ties.
    """
    grouped = df.withColumn("_group", F.col(group_col) if group_col else F.lit(""))
    sort_keys = ["_group", *order_by]
    partitioned = grouped.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    partitioned = partitioned.withColumn("_range", F.spark_partition_id())
    schema = (
        StructType([*partitioned.schema])
        .add("_total", "long")
        .add("_is_last", "boolean")
    )
    partial_sums = settle(
        partitioned.mapInArrow(partial(_cumsum_partition, weight), schema)
    )

    last_rows = sorted(
        partial_sums.filter("_is_last").select("_range", "_group", "_total").collect()
    )
    offsets = []
    offset = {"_group": None, "_carried": 0}
    for (_, last_group, total), (next_partition, _, _) in pairwise(last_rows):
        total += offset["_carried"] if offset["_group"] == last_group else 0
        offsets.append(
            offset := {
                "_range": next_partition,
                "_group": last_group,
                "_carried": total,
            }
        )
    offsets_schema = pa.schema(
        {"_range": pa.int32(), "_group": pa.string(), "_carried": pa.int64()}
    )
    offsets_df = df.sparkSession.createDataFrame(
        pa.Table.from_pylist(offsets, offsets_schema)
    )
    return partial_sums.join(
        F.broadcast(offsets_df), ["_range", "_group"], "left"
    ).select(
        *df.columns,
        (F.col("_total") + F.coalesce("_carried", F.lit(0))).alias(output_col),
    )


def _cumsum_partition(weight: str, batches: Batches) -> Batches:
    last_group, last_total = None, 0
    for batch, next_batch in pairwise(chain(batches, [None])):
        groups = batch["_group"]
        weights = batch[weight].to_numpy().astype(np.int64)
        if groups[0].as_py() == last_group:
            weights[0] += last_total
        group_codes = groups.dictionary_encode().indices.to_numpy()
        totals = np.cumsum(weights)
        totals -= (totals - weights)[np.searchsorted(group_codes, group_codes)]
        last_group = groups[-1].as_py()
        last_total = totals[-1]
        is_last = np.zeros(len(batch), bool)
        is_last[-1] = next_batch is None
        yield append_columns(batch, _total=totals, _is_last=is_last)
