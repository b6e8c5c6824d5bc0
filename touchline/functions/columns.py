"""Helpers for writing column expressions as SQL strings."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def aliased_columns(**expressions: str) -> list[Column]:
    """Build one aliased column per keyword argument, for use in ``select`` and ``agg``."""
    return [F.expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]


def comma_separated(expressions: Iterable[str]) -> str:
    """Join expressions into a comma-separated SQL list."""
    return ", ".join(expressions)


def sql_string_literal(value: str) -> str:
    """Quote a string as a SQL literal. ``${`` is also escaped to prevent Spark's variable substitution."""
    return (
        "'" + value.replace("\\", r"\\").replace("'", r"\'").replace("${", r"$\{") + "'"
    )


def identifier(name: str) -> str:
    """Quote a name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"
