"""Strict JSON parsing and serialization for cases where `from_json` and `to_json` are too permissive."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    btrim,
    concat,
    from_json,
    lit,
    regexp_replace,
    size,
    to_json,
    when,
)

from tillhouse.functions.columns import let

# Possessive quantifiers let Java's regex engine match input of any length without recursing.
STRING_PATTERN = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_ANY_STRING_PATTERN = STRING_PATTERN + "|" + STRING_PATTERN.replace('"', "'")
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
_NEXT_NUMBER_PATTERN = (
    rf"""\G((?:{_ANY_STRING_PATTERN}|[^"'\d-]++)*+)({_NUMBER_PATTERN})(?=\s*+[,}}\]])"""
)


def parse_json_strict(text: Column, schema: str, single_quotes: bool = False) -> Column:
    """Parse `text` as exactly one JSON value matching `schema`, or return null.

    On its own, `from_json` ignores trailing content, returns partial results for malformed input and accepts a
    single object as an array. Wrapping the text in an envelope makes all three cases detectable.
    """
    envelope = from_json(
        concat(lit('{"found":['), text, lit('],"reached_end":true}')),
        f"found array<{schema}>, reached_end boolean, broken string",
        {
            "allowSingleQuotes": str(single_quotes).lower(),
            "allowNonNumericNumbers": "false",
            "columnNameOfCorruptRecord": "broken",
        },
    )

    def extract_single_value(parsed: Column) -> Column:
        values = parsed["found"]
        return when(
            parsed["reached_end"] & parsed["broken"].isNull() & (size(values) == 1),
            values[0],
        )

    return let(envelope, extract_single_value)


def quote_numbers(text: Column) -> Column:
    """Quote the numbers in JSON text to avoid losing precision by parsing them as doubles."""
    return regexp_replace(text, _NEXT_NUMBER_PATTERN, '$1"$2"')


def to_json_string(text: Column) -> Column:
    """Encode `text` as a JSON string without escaping non-ASCII characters. Null is encoded as `null`."""
    return btrim(to_json(array(text)), lit("[]"))
