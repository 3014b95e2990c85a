"""Reference SQL that defines the expected job outputs, so that they can be validated with another engine.

The statements use the DuckDB dialect and refer to input tables by name. They are stored in a ``sql`` directory next
to their jobs. A ``-- uses: a, b`` directive makes the statements ``a`` and ``b`` available as CTEs.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def exists(name: str) -> bool:
    """Return whether a SQL statement with this name exists."""
    return name in _load_sql_statements()


def statement(name: str) -> str:
    """Build a single query for the named statement, with its transitive dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_load_sql_statements()[cte_name]})"
        for cte_name in dict.fromkeys(_resolve_dependencies(name))
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = [
        dep
        for line in _USES_PATTERN.findall(_load_sql_statements()[name])
        for dep in line.split(", ")
    ]
    return [
        transitive_dep
        for dep in direct_deps
        for transitive_dep in _resolve_dependencies(dep)
    ] + [name]


@cache
def _load_sql_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }
