"""Safe casts that return null for invalid values, regardless of the session's ANSI mode and time zone."""

from __future__ import annotations

from touchline.functions.columns import sql_string_literal

_NUMBER_PATTERN = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d{1,3})?\s*\z"
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"[T ]\d\d:\d\d:\d\d"
_TIMEZONE_PATTERN = r"Z|[+-]\d\d(?::?\d\d)?"


def whole_number(text: str) -> str:
    """Cast a numeric string to bigint, rounding half to even."""
    rounded_expr = f"try_cast(bround(try_cast({text} AS decimal(38, 18))) AS bigint)"
    return f"coalesce(try_cast({text} AS bigint), IF({text} RLIKE r'{_NUMBER_PATTERN}', {rounded_expr}, NULL))"


def real_number(text: str) -> str:
    """Cast a numeric string to double. Special values such as ``NaN`` and ``Infinity`` become null."""
    return f"IF({text} RLIKE r'{_NUMBER_PATTERN}', try_cast({text} AS double), NULL)"


def flag(text: str) -> str:
    """Map ``true`` to 1 and ``false`` to 0, and cast any other value to bigint."""
    return f"CASE {text} WHEN 'true' THEN 1L WHEN 'false' THEN 0L ELSE {whole_number(text)} END"


def narrow_int(number: str) -> str:
    """Cast a number to a 32-bit int, rounding half to even; null on overflow."""
    return f"try_cast(bround({number}) AS int)"


def calendar_date(text: str) -> str:
    """Parse a valid ``YYYY-MM-DD`` date, ignoring any suffix that starts with ``T`` or a space."""
    return rf"try_cast(nullif(regexp_extract({text}, r'^({_DATE_PATTERN})(?:[T ]|\z)'), '') AS date)"


def wall_clock(text: str) -> str:
    """Parse a date with an optional time as ``timestamp_ntz``. A trailing ``Z`` or offset is dropped, not applied."""
    local_time_expr = rf"regexp_extract({text}, r'^({_DATE_PATTERN}(?:{_TIME_PATTERN})?)(?:{_TIMEZONE_PATTERN})?\z')"
    return f"try_cast({local_time_expr} AS timestamp_ntz)"


def is_failed_cast(source_expr: str, cast_expr: str) -> str:
    """Check whether a cast turned a non-null value into null."""
    return f"({source_expr} IS NOT NULL AND {cast_expr} IS NULL)"


def cast_or_raise(source_expr: str, cast_expr: str) -> str:
    """Return the cast value, or raise an error naming the column and the invalid value."""
    message = f"concat({sql_string_literal(f'unreadable {source_expr}: ')}, CAST({source_expr} AS string))"
    return f"IF({is_failed_cast(source_expr, cast_expr)}, raise_error({message}), {cast_expr})"
