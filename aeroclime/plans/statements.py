"""Reference SQL statements stored alongside the queries.

Each `.sql` file defines the expected result of the query with the same name in DuckDB SQL, without optimizing for
scale. Tests compare the Spark plans against them. Statements reference input tables and other statements by name.
"""

import re
from pathlib import Path

SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}


def _collect_dependencies(name: str, resolved: dict[str, str]) -> dict[str, str]:
    sql = SQL_FILES[name].read_text(encoding="utf-8")
    for dependency in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
        if dependency in SQL_FILES and dependency not in resolved:
            _collect_dependencies(dependency, resolved)
    resolved[name] = sql
    return resolved


def build_statement(name: str) -> str:
    """Build a single query for the named statement, with its dependencies as common table expressions."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _collect_dependencies(name, {}).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
