"""Parse strings into numbers, timestamps and CSV fields. Malformed values return null instead of raising.

Spark's casts are too permissive on their own (``1d``, ``0x1p3``, ``2026``, ``12:00``), so the format is
validated with a regex before casting.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    length,
    lit,
    nanvl,
    regexp_extract_all,
    replace,
    split,
    substr,
    timestamp_micros,
    transform,
    when,
)

from foilwake.functions.columns import ColumnOrName, as_column

NUMBER_PATTERN = r"^ *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"
INTEGER_PATTERN = r"^ *[+-]?[0-9]+ *\z"

# Combined with the cast, this character check accepts the same strings as NUMBER_PATTERN and is faster.
_DECIMAL_CHARS_PATTERN = r"^[0123456789 .eE+-]++\z"

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?"
_ZONE_PATTERN = r"(?:Z|[+-][0-9]{2}:[0-9]{2})"

# Possessive quantifiers prevent a regex stack overflow on long quoted fields.
_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'


def parse_number(text: ColumnOrName) -> Column:
    """Parse a decimal string such as ``7``, ``-.5`` or ``+1.25e1``, returning null if invalid or not finite."""
    text = as_column(text)
    # Modulo infinity preserves finite values and turns an overflow into NaN, so only one cast is needed.
    return when(
        text.rlike(_DECIMAL_CHARS_PATTERN),
        nanvl(text.try_cast("double") % math.inf, lit(None)),
    )


def parse_time(text: ColumnOrName) -> Column:
    """Parse an ISO-8601 timestamp with a ``T`` or space separator, defaulting to UTC if it has no offset."""
    text = as_column(text)
    text_with_offset = when(
        text.rlike(rf"^{_DATE_PATTERN}[T ]{_TIME_PATTERN}{_ZONE_PATTERN}\z"), text
    ).when(
        text.rlike(rf"^{_DATE_PATTERN}[T ]{_TIME_PATTERN}\z"), concat(text, lit("Z"))
    )
    return text_with_offset.try_cast("timestamp")


def parse_rfc3339(text: ColumnOrName) -> Column:
    """Parse an RFC 3339 timestamp. Both the ``T`` separator and a time zone are required."""
    text = as_column(text)
    return when(
        text.rlike(rf"^{_DATE_PATTERN}T{_TIME_PATTERN}{_ZONE_PATTERN}\z"),
        text.try_cast("timestamp"),
    )


def parse_epoch_nanos(text: ColumnOrName) -> Column:
    """Parse a digit string of epoch nanoseconds into a timestamp, truncated to microseconds."""
    text = as_column(text)
    nanos = when(text.rlike(r"^[0-9]+\z"), text.try_cast("bigint"))
    return timestamp_micros(call_function("div", nanos, lit(1000)))


def split_csv_line(line: ColumnOrName) -> Column:
    """Split a CSV line into any number of fields, unquoting them and preserving whitespace.

    Most lines contain no quotes, so they use a plain split and skip regex matching.
    """
    line = as_column(line)
    raw_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_QUOTED_FIELD_PATTERN}|[^,]*+),"), 1
    )
    return when(line.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(line, ",")
    )


def _unquote(cell: Column) -> Column:
    unquoted = substr(cell, lit(2), length(cell) - 2)
    return when(
        cell.rlike(rf"^{_QUOTED_FIELD_PATTERN}\z"),
        replace(unquoted, lit('""'), lit('"')),
    ).otherwise(cell)
