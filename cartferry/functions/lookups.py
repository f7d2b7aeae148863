"""Column expressions for small lookup tables and optional name-value pairs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def translate(code: Column, labels: Mapping, default: Column | None = None) -> Column:
    """Map a code to its label using a small lookup table, falling back to ``default`` or null."""
    matches = [F.when(code == key, label) for key, label in labels.items()]
    return F.coalesce(
        *matches, F.lit(None).cast("string") if default is None else default
    )


def named_values(values: Mapping[str, Column]) -> Column:
    """Build an array of ``(name, value)`` structs in input order, dropping null or empty values."""
    pairs = [
        F.when(value != "", F.struct(F.lit(name).alias("name"), value.alias("value")))
        for name, value in values.items()
    ]
    return F.array_compact(F.array(*pairs))
