"""Strict parsing of CSV lines stored in a column.

Spark's ``from_csv`` silently repairs malformed quoting. Here a field must either contain no double
quotes or be fully quoted with inner quotes doubled. Lines that violate this rule are reported.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring_index,
    transform,
    when,
)
from pyspark.sql.types import DataType

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'


def split_lines(text: Column) -> Column:
    """Split file contents into lines on LF or CRLF."""
    return split(replace(text, lit("\r\n"), lit("\n")), "\n")


def first_line(text: Column) -> Column:
    """Return the first line of a file without its line terminator."""
    return substring_index(substring_index(text, "\r\n", 1), "\n", 1)


def split_fields(line: Column) -> Column:
    """Split a line into unquoted fields, or return null if its quoting is malformed."""
    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"))
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"),
        transform(raw_fields, _unquote),
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).otherwise(field)


def parse_integer(text: Column, integer_type: DataType) -> Column:
    """Parse ASCII digits with an optional minus sign. Return null for other text or on overflow."""
    return when(text.rlike(r"\A-?[0-9]+\z"), text.try_cast(integer_type))
