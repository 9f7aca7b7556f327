"""Parse CSV text stored in a column, where each row may have a different header.

Lines end in LF or CRLF. A field that starts with a double quote extends to the closing quote and
may contain commas and backslash-escaped quotes. Multiline fields are not supported.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    trim,
    when,
)

# Skip any byte order mark and leading blank lines, then capture the first non-blank line.
_FIRST_LINE = r"\A\x{FEFF}?+(?: *+\r?\n)*+([^\n]*?)(?:\r?\n|\z)"
_QUOTED_BODY = r'(?:[^"\\]++|\\"?+)*+'
_FIELD = rf',((?:"{_QUOTED_BODY})?+[^,]*+)'
_QUOTED_FIELD = rf'\A"({_QUOTED_BODY})"?'


def header_fields(text: Column) -> Column:
    """Return the header's column names as written, or an empty array for a blank file."""
    header_line = regexp_extract(text, _FIRST_LINE, 1)
    names = transform(split_fields(header_line), unquote)
    return when(has_content(header_line), names).otherwise(
        array().cast("array<string>")
    )


def header_names(text: Column) -> Column:
    """Return ``header_fields`` lowercased but not trimmed."""
    return transform(header_fields(text), lower)


def lines_after_header(text: Column) -> Column:
    """Return the lines after the header, including blank lines."""
    body = regexp_replace(text, _FIRST_LINE, "")
    return split(replace(body, lit("\r\n"), lit("\n")), "\n")


def has_content(line: Column) -> Column:
    """Return false if the line is empty or contains only spaces."""
    return trim(line) != ""


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Only lines with quotes need the regex."""
    regex_fields = regexp_extract_all(concat(lit(","), line), lit(_FIELD), 1)
    return when(line.contains('"'), regex_fields).otherwise(split(line, ","))


def unquote(field: Column) -> Column:
    """Unquote and unescape a field returned by ``split_fields``."""
    unquoted = replace(regexp_replace(field, _QUOTED_FIELD, "$1"), lit('\\"'), lit('"'))
    return when(field.startswith('"'), unquoted).otherwise(field)
