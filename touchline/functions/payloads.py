"""JSON validation and parsing with Spark's built-in parsers."""

from __future__ import annotations

_STRICT_JSON_OPTIONS = "'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false'"
_CORRUPT_RECORD_COLUMN = "_mismatch"


def is_json_object(text: str) -> str:
    """Check whether the text is exactly one valid JSON object; false for null.

    Spark's parsers stop after the first value and ignore trailing content. To detect it, the text is wrapped as
    the first of two array elements, so trailing content causes a syntax error before the second is reached. The
    second is a sentinel holding a hash of the text, so the input cannot spoof it. The schema selects no other
    field, so the parser validates the syntax without materializing any values.
    """
    checksum = f"string(xxhash64({text}))"
    envelope = f"""concat('[', {text}, ',{{"_seal":"', {checksum}, '"}}]')"""
    parsed = f"from_json({envelope}, 'array<struct<_seal: string>>', map({_STRICT_JSON_OPTIONS}))"
    return rf"coalesce({text} RLIKE r'^\s*\{{' AND slice({parsed}._seal, 2, 2) = array({checksum}), false)"


def parse_typed_page(text: str, fields_ddl: str) -> str:
    """Parse a JSON object against a schema, recording any mismatch in the corrupt record column."""
    options = f"map({_STRICT_JSON_OPTIONS}, 'columnNameOfCorruptRecord', '{_CORRUPT_RECORD_COLUMN}')"
    return f"from_json({text}, 'struct<{fields_ddl}, {_CORRUPT_RECORD_COLUMN}: string>', {options})"


def get_page_field(page: str, text: str, field_name: str, data_type: str) -> str:
    """Extract a top-level field from the result of ``parse_typed_page``.

    The typed parser discards an entire array if one element does not match the schema. Such pages are
    rare and are reparsed as a variant, which nulls only the invalid value.
    """
    fallback_expr = (
        f"try_variant_get(try_parse_json({text}), '$.{field_name}', '{data_type}')"
    )
    return f"IF({page}.{_CORRUPT_RECORD_COLUMN} IS NULL, {page}.{field_name}, coalesce({fallback_expr}, {page}.{field_name}))"


def get_variant_type(variant: str) -> str:
    """Return the Spark name of a variant's top-level type."""
    return f"substring_index(coalesce(schema_of_variant({variant}), 'VOID'), '<', 1)"


def json_type(variant_type: str) -> str:
    """Map a ``get_variant_type`` result to its JSON type: string, number, boolean, object, array or null."""
    return f"""CASE {variant_type} WHEN 'STRING' THEN 'string' WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array'
        WHEN 'BOOLEAN' THEN 'boolean' WHEN 'VOID' THEN 'null' ELSE 'number' END"""
