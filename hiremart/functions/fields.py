"""CSV field validation and type conversion.

Spark's casts are too lenient for ingestion: they accept ``yes`` as a boolean, ``1e3`` as a salary
and a bare year as a timestamp. Each field is therefore validated against a regex before casting.
"""

from __future__ import annotations

from collections.abc import Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import format_string, regexp_replace, translate, trim, when

# Regex for each SQL type, narrowest type first.
FIELD_PATTERNS = {
    "boolean": r"(?i:true|false)",
    "bigint": r"[+-]?[0-9]+",
    "double": r"[+-]?[0-9]+(?:\.[0-9]+)?",
    "timestamp_ntz": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}",
}

# Patterns for exports of typed tables, which may contain any value of a type.
LOSSLESS_FIELD_PATTERNS = FIELD_PATTERNS | {
    "double": rf"(?:{FIELD_PATTERNS['double']}(?:[Ee][+-]?[0-9]+)?|NaN|[+-]?Infinity)",
    "timestamp_ntz": r"[+-]?[0-9]{4,}(?:-[0-9]{2}){2} [0-9]{2}(?::[0-9]{2}){2}(?:\.[0-9]{1,6})?",
}

FieldPatterns = Mapping[str, str]


def parse_field(
    field: Column, sql_type: str, patterns: FieldPatterns = FIELD_PATTERNS
) -> Column:
    """Cast a field to ``sql_type``, or null if empty or malformed. Strings are not trimmed."""
    if sql_type == "string":
        return when(field != "", field)
    return when(field.rlike(rf"\A *{patterns[sql_type]} *\z"), field.try_cast(sql_type))


def format_field(value: Column, sql_type: str) -> Column:
    """Format a value as a string that round-trips through ``parse_field``.

    Parsing fractional seconds, NaN and infinity requires ``LOSSLESS_FIELD_PATTERNS``; the default
    patterns reject them.
    """
    text = value.cast("string")
    if sql_type == "double":
        # The cast uses scientific notation for very large and very small numbers.
        fixed_point = regexp_replace(
            format_string("%.340f", value), r"(\.[0-9]+?)0*\z", "$1"
        )
        return when(text.contains("E"), fixed_point).otherwise(text)
    return text


def is_non_empty(field: Column, sql_type: str) -> Column:
    """Return whether a field is non-empty, ignoring spaces for non-string types. Never null."""
    content = field if sql_type == "string" else trim(field)
    return field.isNotNull() & (content != "")


def is_malformed(field: Column, sql_type: str) -> Column:
    """Return whether a field is non-empty but cannot be parsed as ``sql_type``. Never null."""
    return is_non_empty(field, sql_type) & parse_field(field, sql_type).isNull()


def ascii_lower(text: Column | str) -> Column:
    """Lowercase only the ASCII letters A-Z, regardless of locale."""
    return translate(text, ascii_uppercase, ascii_lowercase)
