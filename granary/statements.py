"""Reference SQL implementations of the Spark queries.

Each package stores them in its ``sql`` directory, named after the corresponding function. They target DuckDB, read
views named after the tables, and share no code with the Spark jobs; the tests compare the two results. A statement
can reference another statement by name.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


@cache
def _find_sql_files() -> dict[str, Path]:
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def statement(name: str) -> str:
    """Return the named SQL statement as a self-contained query, with its dependencies prepended as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        body = _find_sql_files()[cte_name].read_text(encoding="utf-8")
        for relation in _TABLE_REFERENCE_PATTERN.findall(body):
            if relation in _find_sql_files() and relation not in ctes:
                add_cte(relation)
        ctes[cte_name] = body

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte} AS (\n{body})" for cte, body in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
