"""Estimate document sizes with simple aggregations, before any nested arrays are built.

Each document is built in one task and sent as one request. The estimate is the byte length of its
free-text columns, plus a fixed overhead per row for field names and short values.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartferry.functions.text import fold
from cartferry.operators.addresses import ADDRESS_FIELDS
from cartferry.operators.keyed import union_all
from cartferry.settings import Settings

# For each order table: the overhead per row in bytes, followed by its free-text columns.
ORDER_SIZE_SPECS = {
    "orders": (1400, "note", "comments"),
    "comments": (2, "comment_text"),
    "line_items": (130, "sku", "title", "cart_params", "design_params"),
    "transactions": (110, "authorization"),
    "tax_lines": (50, "title"),
    "fulfillments": (3, "tracking_number"),
}
CUSTOMER_BYTES, ADDRESS_BYTES = 600, 150


class DocumentTooLarge(ValueError):
    """Raised when a record is too large to build in one task. Arrays are never truncated to fit."""


def order_sizes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``(order_id, name, child_rows, estimated_bytes)`` for each row of ``tables["orders"]``.

    Child tables and text columns in ``ORDER_SIZE_SPECS`` are skipped if missing from the input.
    """

    def estimate_row_sizes(name: str, df: DataFrame) -> DataFrame:
        overhead, *text_columns = ORDER_SIZE_SPECS[name]
        size = overhead + _text_bytes(
            *(column for column in text_columns if column in df.columns)
        )
        return df.select("order_id", size.alias("bytes"))

    row_sizes = union_all(
        estimate_row_sizes(name, df)
        for name, df in tables.items()
        if name in ORDER_SIZE_SPECS
    )
    sizes = row_sizes.groupBy("order_id").agg(
        (F.count("*") - 1).alias("child_rows"), F.sum("bytes").alias("estimated_bytes")
    )
    return tables["orders"].select("order_id", "name").join(sizes, "order_id")


def estimate_customer_sizes(addresses: DataFrame) -> DataFrame:
    """Return ``(email, child_rows, estimated_bytes)`` based on each customer's distinct addresses."""
    address_sizes = addresses.groupBy(
        "email", "is_default", F.xxhash64(*map(fold, ADDRESS_FIELDS))
    ).agg(F.min(ADDRESS_BYTES + _text_bytes(*ADDRESS_FIELDS)).alias("bytes"))
    return address_sizes.groupBy("email").agg(
        F.count("*").alias("child_rows"),
        (CUSTOMER_BYTES + F.sum("bytes")).alias("estimated_bytes"),
    )


def get_largest_records(sizes: DataFrame, limit: int) -> DataFrame:
    """Return the ``limit`` largest records, breaking ties by the first column."""
    return sizes.orderBy(F.desc("estimated_bytes"), sizes.columns[0]).limit(limit)


def refuse_oversized(sizes: DataFrame, key: str, settings: Settings) -> None:
    """Raise ``DocumentTooLarge`` if any records exceed the size limit, listing the largest ones."""
    max_bytes = settings.max_document_bytes
    if oversized := get_largest_records(
        sizes.filter(F.col("estimated_bytes") > max_bytes), 10
    ).collect():
        details = ", ".join(
            f"{row[key]} (about {row.estimated_bytes:,} bytes)" for row in oversized
        )
        raise DocumentTooLarge(
            f"over the max_document_bytes of {max_bytes:,}: {details}"
        )


def _text_bytes(*columns: str) -> Column:
    lengths = (F.coalesce(F.octet_length(name), F.lit(0)) for name in columns)
    return sum(lengths, F.lit(0).cast("bigint"))
