"""Lenient parsing of JSON payloads.

Two kinds of producer write to the boat topic: one quotes every value, the other emits JSON numbers.
All members are therefore read as strings and converted afterwards. An invalid member only nulls its
own field; a message is rejected only if its payload is not exactly one JSON object.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    expr,
    from_json,
    get,
    get_json_object,
    isnotnull,
    lit,
    regexp_extract,
    regexp_replace,
    substr,
    when,
    xxhash64,
    zip_with,
)

from foilwake.functions.columns import string_array_literal
from foilwake.schema import COLUMNS, TEXT
from foilwake.sources.fields import group_fields_by_kind, with_typed_fields

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Matches the JSON reader's output for numbers that it may have reformatted.
_NORMALIZED_NUMBER_PATTERN = r'^(?:0|-?[0-9]+\.[0-9]+(?:E-?[0-9]+)?|"-?Infinity")\z'

_NUMBER_PATTERN = r"-?[0-9][0-9.eE+-]*+"
_STRING_TAIL_PATTERN = r'(?:[^"\\]++|\\.)*+"'
_STRING_MARKER = "'"


def with_json_members(
    messages: DataFrame, names: Iterable[str] | None = None, mark_strings: bool = False
) -> DataFrame:
    """Parse the payload into ``members``: a struct of the named members, or a map of all members by default.

    The column is null unless the payload is exactly one JSON object. Members are read as strings, and nested values
    stay unparsed. With ``mark_strings``, :func:`string_value` can distinguish JSON strings from other values.

    ``from_json`` ignores anything after the first value. The payload is therefore wrapped in an array that ends
    in a sentinel holding its hash, which the parser reaches only if the payload has no trailing content.
    """
    schema = "map<string, string>"
    if names is not None:
        schema = "struct<{}>".format(
            ", ".join(f"`{name}`: string" for name in (*names, "_seal"))
        )
    checksum = xxhash64("payload").cast("string")
    payload = _mark_string_values("payload") if mark_strings else "payload"
    wrapped = concat(lit("["), payload, lit(',{"_seal":"'), checksum, lit('"}]'))
    is_valid = get("members", 1)["_seal"] == checksum
    parsed_df = messages.withColumn(
        "members", from_json(wrapped, f"array<{schema}>", _STRICT_JSON_OPTIONS)
    )
    return parsed_df.withColumn("members", when(is_valid, get("members", 0)))


def string_value(member: Column) -> Column:
    """Return the value of a member parsed with ``mark_strings``, or null if it is not a JSON string."""
    return when(member.startswith(_STRING_MARKER), substr(member, lit(2)))


def select_members(names: Iterable[str]) -> Column:
    """Return the named fields of the ``members`` struct as an array."""
    return expr("array({})".format(", ".join(f"members.`{name}`" for name in names)))


def decode_events(messages: DataFrame, columns: Iterable[str] = COLUMNS) -> DataFrame:
    """Drop malformed messages and add the requested typed columns; other fields are not converted."""
    return _decode(messages, columns, where=isnotnull("members")).drop("members")


def decode_messages(messages: DataFrame) -> DataFrame:
    """Return all messages with every typed column and a ``decoded`` flag that is false for malformed payloads."""
    return (
        _decode(messages, COLUMNS, where=None)
        .withColumn("decoded", isnotnull("members"))
        .drop("members")
    )


def _decode(
    messages: DataFrame, columns: Iterable[str], where: Column | None
) -> DataFrame:
    groups = group_fields_by_kind(columns)
    names = [field.wire_name for fields in groups.values() for field in fields]
    raw_values = {
        kind: select_members(field.wire_name for field in fields)
        for kind, fields in groups.items()
    }
    if TEXT in groups:
        raw_values[TEXT] = zip_with(
            raw_values[TEXT],
            string_array_literal(field.wire_name for field in groups[TEXT]),
            _restore_number_literal,
        )
    return with_typed_fields(
        with_json_members(messages, names), groups, raw_values, where
    )


def _restore_number_literal(text: Column, name: Column) -> Column:
    """Restore the original literal of an unquoted number in a text field; the reader turns ``1.50`` into ``1.5``.

    If the name occurs only once, it must be the top-level member. Otherwise the payload is reparsed with all
    numbers quoted.
    """

    def substring_after_name(occurrences: int) -> Column:
        quoted_name = concat(lit('"'), name, lit('"'))
        return call_function(
            "substring_index", "payload", quoted_name, lit(-occurrences)
        )

    occurs_once = (substring_after_name(2) == col("payload")) & ~col(
        "payload"
    ).contains("\\u00")
    token = when(
        occurs_once,
        regexp_extract(substring_after_name(1), rf"^\s*:\s*({_NUMBER_PATTERN})", 1),
    ).otherwise(
        call_function(
            "get_json_object", _quote_numbers("payload"), concat(lit("$."), name)
        )
    )
    # The cheap comparison with "A" short-circuits the regex for most strings.
    maybe_normalized = (text < "A") & text.rlike(_NORMALIZED_NUMBER_PATTERN)
    return when(
        maybe_normalized
        & ~token.isin("", text)
        & (get_json_object(token, "$") == text),
        token,
    ).otherwise(text)


def _quote_numbers(payload_col: str) -> Column:
    return regexp_replace(
        payload_col,
        rf'(?s)\G((?:"{_STRING_TAIL_PATTERN}|[^"0-9-]++)*+)({_NUMBER_PATTERN})',
        '$1"$2"',
    )


def _mark_string_values(payload_col: str) -> Column:
    prefix_pattern = rf'(?:"{_STRING_TAIL_PATTERN}\s*+:|[^"]++)*+"'
    return regexp_replace(
        payload_col,
        rf"(?s)\G({prefix_pattern})({_STRING_TAIL_PATTERN})",
        f"$1{_STRING_MARKER}$2",
    )
