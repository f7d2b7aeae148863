"""Change detection between a document and the version previously sent to the target.

Documents can be arbitrarily nested and their schema varies by row, which no Spark type can
represent. The comparison therefore runs in Python, only for the few records Spark cannot resolve.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Hashable
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def changed_records(records: DataFrame) -> DataFrame:
    """Add ``changed_fields`` to ``(entity, sent, body, whole)`` rows and drop unchanged rows.

    Rows that cannot be compared are kept. A body is not serialized to Python if it is identical to
    the sent payload or if no sent payload was stored.
    """
    comparable_body = F.when(F.col("sent") != "", F.col("body"))
    return (
        records.filter("sent IS DISTINCT FROM body")
        .withColumn(
            "changed_fields", changed_fields("entity", "sent", comparable_body, "whole")
        )
        .filter("changed_fields IS DISTINCT FROM ''")
    )


def changed_fields(entity: str, sent: str, current: Column, whole: str) -> Column:
    """Apply ``changed_members`` as an Arrow UDF, returning comma-separated field names."""

    def diff_batch(*columns: pa.Array) -> pa.Array:
        rows = zip(*columns, strict=True)
        diffs = (changed_members(*(value.as_py() for value in row)) for row in rows)
        joined_names = [None if names is None else ",".join(names) for names in diffs]
        return pa.array(joined_names, pa.string())

    # Mark as nondeterministic so Spark does not duplicate the UDF in every filter on its result.
    return F.arrow_udf(diff_batch, "string").asNondeterministic()(
        entity, sent, current, whole
    )


def changed_members(
    entity: str, sent: str | None, current: str, whole: bool
) -> list[str] | None:
    """Return the sorted names of changed fields, or None if the sent version is missing or empty.

    Unless ``whole`` marks the sent version as complete, only its fields are compared, at any depth.
    Missing fields are treated as null. The order of fields and array elements is ignored, but
    the number of duplicate elements is significant.
    """
    before = _parse_document(entity, sent)
    after = _parse_document(entity, current)
    if not before:
        return None
    paths = (
        _collect_paths(after, _collect_paths(before, {}))
        if whole
        else _collect_paths(before, {})
    )
    return sorted(
        name
        for name, subpaths in paths.items()
        if _comparison_key(before.get(name), subpaths)
        != _comparison_key(after.get(name), subpaths)
    )


def _parse_document(entity: str, body: str | None) -> dict | None:
    try:
        document = json.loads(
            body, parse_float=Decimal, parse_constant=_reject_json_constant
        )[entity]
    except (TypeError, ValueError, KeyError, RecursionError):
        return None
    return document if isinstance(document, dict) else None


def _reject_json_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _collect_paths(value, tree: dict) -> dict:
    """Recursively add the value's field names to ``tree``. Array elements share one subtree."""
    if isinstance(value, dict):
        for name, child in value.items():
            _collect_paths(child, tree.setdefault(name, {}))
    elif isinstance(value, list):
        for item in value:
            _collect_paths(item, tree)
    return tree


def _comparison_key(value, paths: dict) -> Hashable:
    """Build a hashable key from the fields in ``paths``, tagged by type because ``True == 1``."""
    if isinstance(value, dict):
        return dict, *(
            _comparison_key(value.get(name), subpaths)
            for name, subpaths in paths.items()
        )
    if isinstance(value, list):
        return list, frozenset(
            Counter(_comparison_key(item, paths) for item in value).items()
        )
    return (bool, value) if isinstance(value, bool) else value
