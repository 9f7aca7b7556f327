"""Lenient casts for feed text. Invalid input returns null regardless of the session's ANSI mode.

Regexes define the accepted numeric formats. Spark's built-in casts would also accept ``1d``,
``inf``, hex floats and control characters, and would reject ``7.0`` as an integer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, substring, substring_index, trim, when

INTEGRAL_TYPES = frozenset({"tinyint", "smallint", "int", "bigint"})
FLOATING_POINT_TYPES = frozenset({"float", "double"})

_DECIMAL = r"[+-]?(?:\d++\.?\d*+|\.\d++)"
_INTEGRAL_PATTERN = rf"\A\s*+{_DECIMAL}\s*+\z"
_FLOAT_PATTERN = rf"\A\s*+(?:{_DECIMAL}(?:[eE][+-]?\d++)?|NaN|[+-]?Infinity)\s*+\z"
_FRACTION_ONLY = r"\A\s*+[+-]?\."


def parse_integer(text: Column, sql_type: str = "bigint") -> Column:
    """Parse a decimal number and truncate it to an integer; null if it overflows ``sql_type``."""
    integer_part = substring_index(text, ".", 1).try_cast(sql_type)
    implicit_zero = when(text.rlike(_FRACTION_ONLY), lit(0).cast(sql_type))
    fast_path = when(
        _is_plain_number(text) & ~text.contains("."), text.try_cast(sql_type)
    )
    return fast_path.when(
        text.rlike(_INTEGRAL_PATTERN), coalesce(integer_part, implicit_zero)
    )


def parse_float(text: Column, sql_type: str = "double") -> Column:
    """Parse a decimal number with an optional exponent, ``NaN`` or ``Infinity``."""
    return when(
        _is_plain_number(text) | text.rlike(_FLOAT_PATTERN), text.try_cast(sql_type)
    )


def trim_text(text: Column) -> Column:
    """Trim surrounding spaces. Empty fields become null; space-only fields become empty strings."""
    return when(text != "", trim(text))


def lenient_cast(text: Column, sql_type: str) -> Column:
    """Cast a CSV field to ``sql_type``."""
    if sql_type == "string":
        return trim_text(text)
    if sql_type in INTEGRAL_TYPES:
        return parse_integer(text, sql_type)
    if sql_type in FLOATING_POINT_TYPES:
        return parse_float(text, sql_type)
    return text.try_cast(sql_type)


def _is_plain_number(text: Column) -> Column:
    """Check whether the text starts with 1-9 and ends in a digit, as nearly every number does.

    For such values Spark's casts accept nothing the regexes reject, so the regex can be skipped.
    """
    return text.between("1", ":") & substring(text, -1, 1).between("0", "9")
