"""Parsers for raw dump fields: the missing-value marker, numbers and comma-separated lists."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    format_string,
    raise_error,
    split,
    when,
)

# The missing-value marker and list delimiter used in the dumps.
MISSING_MARKER = "\\N"
LIST_SEPARATOR = ","

# Spark's casts alone are too permissive: they accept "NaN", "7d", hexadecimal floats and tabs.
_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
_DECIMAL_PATTERN = r"\A *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"


def is_missing(text: Column) -> Column:
    """Return true for null or the marker. Empty, padded or malformed text is not missing."""
    return text.isNull() | (text == MISSING_MARKER)


def missing_to_null(text: Column) -> Column:
    """Replace values that exactly match the missing-value marker with null."""
    return when(text != MISSING_MARKER, text)


def read_integer(text: Column, strict: bool = False) -> Column:
    """Parse a signed 32-bit integer from ASCII digits.

    Malformed text becomes null, or raises an error if `strict`.
    """
    return _parse_number(text, _INTEGER_PATTERN, "int", strict)


def read_decimal(text: Column, strict: bool = False) -> Column:
    """Parse a number such as 7, 7., .5 or 1e1 as a double.

    Malformed text becomes null, or raises an error if `strict`.
    """
    # Adding zero normalises -0.0 to 0.0, so the two are equal in keys and streaming state.
    return _parse_number(text, _DECIMAL_PATTERN, "double", strict) + 0.0


def list_items(text: Column) -> Column:
    """Split a list into distinct, untrimmed items, keeping empty ones; null for a missing list."""
    return array_distinct(split(missing_to_null(text), LIST_SEPARATOR))


def _parse_number(text: Column, pattern: str, data_type: str, strict: bool) -> Column:
    parsed = when(text.rlike(pattern), text.try_cast(data_type))
    if not strict:
        return parsed
    error_msg = format_string(f"cannot read '%s' as {data_type}", text)
    return when(parsed.isNull() & ~is_missing(text), raise_error(error_msg)).otherwise(
        parsed
    )
