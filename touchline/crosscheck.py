"""DuckDB reference queries for cross-checking the output of the Spark jobs.

Each query lives in a ``sql`` folder next to the code it checks and reads the input tables by name. The queries
favour readability over scalability. A ``-- uses: a, b`` line declares dependencies on other queries, and
``-- with t as: query`` overrides an input table with a query for the dependencies declared after it.
"""

from __future__ import annotations

import re
from pathlib import Path

_HEADER_PATTERN = re.compile(r"^-- (?:uses|with (\w+) as): (.+)$", re.MULTILINE)


def build_crosscheck_query(name: str) -> str:
    """Build the SQL for the named reference query, including its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        (path,) = Path(__file__).parent.glob(f"*/sql/{cte_name}.sql")
        sql = path.read_text(encoding="utf-8")
        for table, header_value in _HEADER_PATTERN.findall(sql):
            if table:
                ctes[table] = header_value
            else:
                for dependency in header_value.split(", "):
                    add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
