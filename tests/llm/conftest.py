"""Fixtures for the corpus operators."""

from __future__ import annotations

import pytest

from tests.llm.support import CONFLICTING_COLUMN_NAMES, DOCUMENTS_SCHEMA


@pytest.fixture
def table(frame):
    """Return a factory that builds a DataFrame from tuples, which may omit trailing columns.

    The factory adds extra columns whose names collide with the operators' internal columns.
    """

    def build(schema: str, rows):
        column_names = [column.split()[0] for column in schema.split(", ")]
        extra_columns = {
            name: "mine"
            for name in CONFLICTING_COLUMN_NAMES
            if name not in column_names
        }
        ddl = ", ".join([schema, *(f"`{name}` string" for name in extra_columns)])
        return frame(
            ddl,
            [
                dict(zip(column_names, row, strict=False)) | extra_columns
                for row in rows
            ],
        )

    return build


@pytest.fixture
def docs(table):
    """Build documents from ``(doc_id, text)`` or ``(doc_id, text, source)`` tuples."""
    return lambda rows: table(DOCUMENTS_SCHEMA, rows)
