"""Helpers for keying documents and isolating their columns from an operator's columns.

A ``doc_id`` may be null or duplicated, so results are joined back to documents on ``KEY_COLUMNS``:
the id plus a hash of the text. While an operator runs, the document's original columns are nested
in a struct to avoid name collisions with the operator's columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY_COLUMNS = ["key_id", "key_hash"]
KEY_SCHEMA = "key_id bigint, key_hash bigint"

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def doc_id() -> Column:
    """Return the document id cast to a long."""
    return F.col("doc_id").cast("bigint").alias("doc_id")


def text() -> Column:
    """Return the document text, treating null as empty."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def text_bytes() -> Column:
    """Return the document text as UTF-8 bytes, treating null as empty."""
    return text().cast("binary").alias("bytes")


def key_columns(*extra_cols: Column) -> list[Column]:
    """Build the non-null ``KEY_COLUMNS``, shared by rows with equal id, text and ``extra_cols``."""
    return [
        F.coalesce(doc_id(), F.lit(-1)).alias("key_id"),
        F.xxhash64(doc_id(), F.col("text").cast("string"), *extra_cols).alias(
            "key_hash"
        ),
    ]


def pack_rows(docs_df: DataFrame, *extra_cols: Column) -> DataFrame:
    """Return each document's ``KEY_COLUMNS``, with its original columns in the ``row`` struct."""
    return docs_df.select(*key_columns(*extra_cols), F.struct("*").alias("row"))


def pack_deduplicated_rows(docs_df: DataFrame, *extra_cols: Column) -> DataFrame:
    """Apply ``pack_rows`` and deterministically keep one row per key."""
    canonical_row = F.min_by(
        "row", F.xxhash64(F.to_json(F.col("row").dropFields("text")))
    )
    return (
        pack_rows(docs_df, *extra_cols)
        .groupBy(*KEY_COLUMNS)
        .agg(canonical_row.alias("row"))
    )
