"""Helpers for building small test datasets and comparing results."""

from __future__ import annotations

import json
import os
from collections import Counter
from collections.abc import Callable
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from cartferry.delivery.transport import Reply, Request, Transport
from cartferry.sources.extracts import SCHEMAS
from cartferry.sources.tables import parse_schema

DUCKDB_TYPES = {"string": "VARCHAR", "int": "INTEGER", "timestamp_ntz": "TIMESTAMP"}

# Force the query plans used for large inputs: tables that grow with the shop are never
# considered small enough to broadcast or to skip salting.
LARGE_INPUT_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def get_sample_shop_dir(scale_factor: str) -> str:
    """Return the sample dataset directory for a scale factor such as 'sf0.001'."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def make_arrow_table(ddl: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table from a DDL schema and rows.

    Omitted columns are null. Decimals, dates and timestamps may be given as strings.
    """
    schema = to_arrow_schema(parse_schema(ddl))
    return pa.Table.from_pylist(
        [_cast_value(row, pa.struct(schema)) for row in rows], schema
    )


def write_shop(output_dir: Path, **tables: list[dict]) -> str:
    """Write every source extract as Parquet, leaving unspecified tables empty."""
    assert set(tables) <= set(SCHEMAS)
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, ddl in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(ddl, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def run_sql(source_dir: str, sql: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query on the source extracts and return its (column, type) pairs and rows."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.read_parquet(f"{source_dir}/{name}.parquet").create_view(name)
        result = conn.sql(sql)
        return (
            list(zip(result.columns, map(str, result.types), strict=True)),
            result.fetchall(),
        )


def assert_matches_sql(
    df: DataFrame, source_dir: str, sql: str, *, all_columns: bool = True
) -> int:
    """Assert that the schema and rows match the SQL result, and return the row count.

    If `all_columns` is false, compare only the columns that the query returns.
    """
    columns, expected_rows = run_sql(source_dir, sql)
    if not all_columns:
        df = df.select(*(name for name, _ in columns))
    assert [
        (name, DUCKDB_TYPES.get(dtype, dtype.upper())) for name, dtype in df.dtypes
    ] == columns
    actual = Counter(map(tuple, df.collect()))
    expected = Counter(expected_rows)
    assert {
        "surplus": list(actual - expected)[:3],
        "missing": list(expected - actual)[:3],
    } == {
        "surplus": [],
        "missing": [],
    }
    return len(expected_rows)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the initial physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffle_metrics(df: DataFrame) -> list[tuple[set[str], int]]:
    """Return the column names and the number of rows written so far for each shuffle in the plan."""

    def find_shuffles(node) -> list[tuple[set[str], int]]:
        if node.nodeName() == "AdaptiveSparkPlan":
            return find_shuffles(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return find_shuffles(node.plan())
        children = node.children()
        shuffles = [
            shuffle
            for i in range(children.size())
            for shuffle in find_shuffles(children.apply(i))
        ]
        if node.nodeName() == "Exchange":
            row_count = node.metrics().apply("shuffleRecordsWritten").value()
            shuffles.append((set(node.schema().fieldNames()), row_count))
        return shuffles

    return find_shuffles(df._jdf.queryExecution().executedPlan())


def count_shuffled_rows(df: DataFrame, column: str) -> int:
    """Execute the query and count the rows written by shuffles that include `column`."""
    df.collect()
    return sum(
        row_count for columns, row_count in get_shuffle_metrics(df) if column in columns
    )


def make_recording_transport(
    log_path: Path, respond: Callable[[Request], Reply], batch_size: int = 100
) -> tuple[Transport, Callable[[], list[Request]]]:
    """Return a transport that logs requests to a file, and a reader for the non-probe requests."""

    class RecordingTransport(Transport):
        target, senders, wave_size = "recorder", 1, batch_size

        def __call__(self, request):
            with open(log_path, "a", encoding="utf-8") as file:
                file.write(json.dumps(request) + "\n")
            return respond(request)

    def get_sent_requests() -> list[Request]:
        calls = [
            Request(*json.loads(line)) for line in log_path.read_text().splitlines()
        ]
        return [call for call in calls if call != RecordingTransport.probe]

    return RecordingTransport(), get_sent_requests


def _cast_value(value, dtype: pa.DataType):
    if value is None:
        return None
    if pa.types.is_struct(dtype):
        return {
            name: _cast_value(field_value, dtype.field(name).type)
            for name, field_value in value.items()
        }
    if pa.types.is_list(dtype):
        return [_cast_value(item, dtype.value_type) for item in value]
    if pa.types.is_decimal(dtype):
        return Decimal(str(value))
    if isinstance(value, str) and pa.types.is_timestamp(dtype):
        return datetime.fromisoformat(value)
    if isinstance(value, str) and pa.types.is_date(dtype):
        return date.fromisoformat(value)
    return value
