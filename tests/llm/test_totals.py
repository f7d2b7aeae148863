"""Tests for running totals against a SQL window function."""

from __future__ import annotations

import pytest

from cartferry.llm.totals import with_running_total
from tests.support import collect_sorted_rows


@pytest.mark.parametrize("group", ["source", None])
def test_running_totals_accumulate_across_batches_and_partitions(
    spark, as_if_large, configure, group
):
    small_batch_conf = {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    configure(small_batch_conf | {"spark.sql.shuffle.partitions": "9"})
    input_df = spark.range(300).selectExpr(
        "id", "id % 5 AS size", "if(id % 3 > 0, '5', string(id % 11)) AS source"
    )
    expected_df = input_df.selectExpr(
        "*", f"sum(size) OVER (PARTITION BY {group or 'NULL'} ORDER BY id)"
    )
    assert collect_sorted_rows(
        with_running_total(input_df, "sent", "size", ["id"], group)
    ) == collect_sorted_rows(expected_df)
