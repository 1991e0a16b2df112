"""DuckDB reference queries for cross-checking the Spark jobs that can be expressed in SQL.

Each `sql/<name>.sql` next to a job's code is a single SELECT over the input tables. A
`-- uses: a, b` line declares dependencies on other such files, which it reads as tables.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def _collect_sql_dependencies(name: str, resolved: dict[str, str]) -> dict[str, str]:
    if name not in resolved:
        sql = _SQL_FILES[name].read_text(encoding="utf-8")
        for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for dependency in line.split(", "):
                _collect_sql_dependencies(dependency, resolved)
        resolved[name] = sql
    return resolved


def has_sql(name: str) -> bool:
    return name in _SQL_FILES


def sql_for(name: str) -> str:
    """Build a self-contained statement for the named query, with its dependencies as CTEs."""
    ctes = (
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _collect_sql_dependencies(name, {}).items()
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
