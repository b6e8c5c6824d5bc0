"""Hash-based surrogate keys."""

from __future__ import annotations

from touchline.functions.columns import comma_separated


def surrogate_key(*columns: str) -> str:
    """Return the hex MD5 of the columns concatenated without a separator; null if any column is null.

    Different inputs can concatenate to the same string, e.g. (5, 2020, 213) and (520, 2021, 3). The key format
    is published, so collisions are reported by the ``find_key_collisions`` job rather than prevented.
    """
    return f"md5(concat({comma_separated(f'CAST({column} AS string)' for column in columns)}))"
