"""Plain SQL definitions of the queries, for cross-checking results on a second engine (DuckDB).

Each definition is a `.sql` file next to the code it describes. A `-- uses: a, b` line declares its
dependencies, which `build_statement` prepends as common table expressions.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_USES_PREFIX = "-- uses:"


@cache
def _load_definitions() -> dict[str, str]:
    files = Path(__file__).parent.rglob("*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def _resolve_dependencies(name: str) -> list[str]:
    """Return `name` and its transitive dependencies in topological order, dependencies first."""
    dependencies = []
    for line in _load_definitions()[name].splitlines():
        if line.startswith(_USES_PREFIX):
            for dependency in line.removeprefix(_USES_PREFIX).split(","):
                dependencies += _resolve_dependencies(dependency.strip())
    return list(dict.fromkeys([*dependencies, name]))


def list_statement_names() -> set[str]:
    """Return the names of all SQL definitions, including intermediate steps."""
    return set(_load_definitions())


def build_statement(name: str) -> str:
    """Build a self-contained SQL query over the source tables for the named definition."""
    ctes = [
        f"{cte} AS (\n{_load_definitions()[cte]})"
        for cte in _resolve_dependencies(name)
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
