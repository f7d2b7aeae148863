"""Reference implementations of each job, written in plain DuckDB SQL over the extracts.

The statements are stored in the ``sql`` folder next to the jobs, one file per result, and assume
the default settings. They define the expected output without regard to scale, and the tests compare
the jobs against them. A ``-- uses: a, b`` line lets a statement read other results as tables. If a
job has columns that SQL cannot reproduce, such as JSON bodies and generated ids, its statement
omits them and the file name ends in ``_summary``.
"""

from __future__ import annotations

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path

USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def statements() -> dict[str, str]:
    """Return the SQL text of every statement, keyed by result name."""
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in sorted(files)}


def load_spec_sql(name: str) -> str:
    """Return the named statement with its dependencies inlined."""
    return with_dependencies(statements()[name])


def with_dependencies(statement: str) -> str:
    """Prepend a statement's direct and transitive dependencies as CTEs."""
    graph: dict[str, list[str]] = {}
    pending = _parse_dependencies(statement)
    while pending:
        name = pending.pop()
        graph[name] = _parse_dependencies(statements()[name])
        pending += [dependency for dependency in graph[name] if dependency not in graph]
    if not graph:
        return statement
    cte_names = TopologicalSorter(graph).static_order()
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{statements()[name]})" for name in cte_names
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})"


def _parse_dependencies(statement: str) -> list[str]:
    return [
        name.strip()
        for line in USES_PATTERN.findall(statement)
        for name in line.split(",")
    ]
