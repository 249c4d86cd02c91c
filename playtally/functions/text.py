"""Strict parsing and lossless escaping of pipe-delimited text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, replace, split, when
from pyspark.sql.types import DataType

from playtally.schemas import BIGINT, DATE, STRING, UTC_TIME

SEPARATOR = "|"
NULL_MARKER = "\\N"

# The only accepted format for each type. A plain cast would also accept padding, decimals,
# partial timestamps and time zone suffixes.
_DATE_FORMAT = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_FORMATS = {
    BIGINT: r"-?[0-9]+",
    DATE: _DATE_FORMAT,
    UTC_TIME: _DATE_FORMAT
    + r" ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?",
}

# Octal escapes for characters that would split a record or be stripped by a reader.
# The backslash is escaped first and unescaped last.
_ESCAPES = {
    "\\": r"\134",
    SEPARATOR: r"\174",
    "\n": r"\012",
    "\r": r"\015",
    "\N{BYTE ORDER MARK}": r"\357\273\277",
}


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving empty fields."""
    return split(line, "\\" + SEPARATOR, -1)


def parse_field(text: Column, data_type: DataType) -> Column:
    """Parse ``text`` as ``data_type``, returning null for the null marker or a malformed value."""
    if data_type == STRING:
        return when(text != NULL_MARKER, text)
    return when(text.rlike(rf"\A{_FORMATS[data_type]}\z"), text.try_cast(data_type))


def escape(text: Column) -> Column:
    """Escape ``text`` so it has no delimiters or line breaks and cannot match the null marker."""
    for char, escape_sequence in _ESCAPES.items():
        text = replace(text, lit(char), lit(escape_sequence))
    return text


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    for char, escape_sequence in reversed(_ESCAPES.items()):
        text = replace(text, lit(escape_sequence), lit(char))
    return text
