"""Reference implementations of the queries in DuckDB SQL, used by the tests to verify the Spark plans.

Each file in ``sql`` defines one result as simply as possible, without optimizing for scale, and may reference
the input tables and other definitions by name.
"""

from __future__ import annotations

import re
from graphlib import TopologicalSorter
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def list_definitions() -> list[str]:
    """Return the names of all SQL definitions, including shared intermediate steps."""
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in _SQL_DIR.iterdir()
        if entry.name.endswith(".sql")
    )


def read_definition(name: str) -> str:
    """Read a definition's SQL text."""
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8").strip()


def _direct_dependencies(sql: str) -> list[str]:
    return sorted(
        set(list_definitions()) & set(re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql))
    )


def _topological_order(names: list[str]) -> list[str]:
    dependencies, pending = {}, list(names)
    while pending:
        current = pending.pop()
        if current not in dependencies:
            dependencies[current] = _direct_dependencies(read_definition(current))
            pending.extend(dependencies[current])
    return list(TopologicalSorter(dependencies).static_order())


def resolve_dependencies(name: str) -> list[str]:
    """Return a definition's direct and transitive dependencies in topological order."""
    return _topological_order(_direct_dependencies(read_definition(name)))


def with_dependencies(query: str) -> str:
    """Prepend a SELECT's dependencies as CTEs, so that it requires only the input tables."""
    ctes = [
        f"{name} AS MATERIALIZED (\n{read_definition(name)}\n)"
        for name in _topological_order(_direct_dependencies(query))
    ]
    return "WITH " + ",\n".join(ctes) + f"\n{query}"


def build_standalone_sql(name: str) -> str:
    """Build a single SQL statement that evaluates a definition from the input tables."""
    return with_dependencies(f"SELECT * FROM {name}")
