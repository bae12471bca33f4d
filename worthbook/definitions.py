"""Reference SQL definitions of the queries, in DuckDB's dialect.

Each package stores them in its ``sql`` directory. They are written for clarity rather than scale,
and the tests validate the Spark jobs against them. A ``${name}`` placeholder expands to the
definition of that name as a subquery.
"""

from __future__ import annotations

import re
from importlib.resources import files

_INCLUDE = re.compile(r"\$\{(\w+)\}")


def load_sql_definition(name: str) -> str:
    """Load the SELECT statement stored under ``name``, recursively expanding its placeholders."""
    for package in files(__package__).iterdir():
        sql_file = package / "sql" / f"{name}.sql"
        if sql_file.is_file():
            sql = sql_file.read_text(encoding="utf-8")
            return _INCLUDE.sub(
                lambda match: f"(\n{load_sql_definition(match[1])})", sql
            )
    raise KeyError(f"no SQL definition is named {name}")
