"""Reference implementations of the jobs, written in DuckDB SQL over the raw tables.

Each package stores these statements in its ``sql`` directory, one file per result. They favor clarity and
correctness over performance, and the tests compare the Spark jobs against them. A statement may select from any
other by its file name.
"""

import re
from functools import cache
from pathlib import Path


def get_sql_definition(name: str) -> str:
    """Return the self-contained SQL statement that computes the result ``name``."""
    return with_dependencies(_load_sql_statements()[name])


def has_sql_definition(name: str) -> bool:
    """Return whether a SQL statement exists for the result ``name``."""
    return name in _load_sql_statements()


def with_dependencies(statement: str) -> str:
    """Return ``statement`` with its direct and transitive dependencies prepended as CTEs."""
    dependencies: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if name in _load_sql_statements() and name not in dependencies:
                collect_dependencies(_load_sql_statements()[name])
                dependencies[name] = _load_sql_statements()[name]

    collect_dependencies(statement)
    ctes = ",\n".join(f"{name} AS (\n{sql})" for name, sql in dependencies.items())
    return f"WITH {ctes}\nSELECT * FROM ({statement})" if dependencies else statement


@cache
def _load_sql_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }
