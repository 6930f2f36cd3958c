"""Parsers for records and lists that a query service has serialized as text.

A record is a JSON object in either quote style, or `{key=value, key=value}`. A list is a JSON array, or
`[element, element]` where each element is a key=value record or `null`. The key=value format has no escaping, so
a value that is empty or contains reserved punctuation is indistinguishable from corrupt data and invalidates the
whole input. In both formats, duplicate keys resolve to the last value and `null` denotes a missing value.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    instr,
    lit,
    map_entries,
    map_from_entries,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    struct,
    substr,
    substring_index,
    transform,
    when,
    zip_with,
)

from tillhouse.functions.columns import let, quoted
from tillhouse.functions.json_text import parse_json_strict, quote_numbers

_KV_PAIR_PATTERN = r""" *+[\p{L}\p{N}_]++=[^,"'{}\[\]\\]++"""
_KV_PAIRS_PATTERN = rf"\{{(?:{_KV_PAIR_PATTERN}(?:,{_KV_PAIR_PATTERN})*+)?\}}"
_ELEMENT_PATTERN = rf" *+(?:null|{_KV_PAIRS_PATTERN})"
_KV_RECORD_PATTERN = rf"\A *+{_KV_PAIRS_PATTERN} *\z"
_KV_LIST_PATTERN = rf"\A *+\[(?:{_ELEMENT_PATTERN}(?:,{_ELEMENT_PATTERN})*+)?\] *\z"


def parse_record(text: Column, fields: Sequence[str]) -> Column:
    """Parse `text` into a struct of the given string fields, or return null if it is not a record."""
    return when(
        text.rlike(_KV_RECORD_PATTERN), _extract_key_value_fields(text, fields)
    ).otherwise(_parse_json(text, _struct_ddl(fields)))


def parse_record_list(text: Column, fields: Sequence[str]) -> Column:
    """Parse `text` into an array of structs, or null if it is not a list. Fields of non-record elements are null."""
    elements = regexp_extract_all(text, lit(r"null|\{[^}]*+\}"), 0)
    kv_records = transform(
        elements, lambda element: _extract_key_value_fields(element, fields)
    )
    json_records = coalesce(
        _parse_json(text, f"array<{_struct_ddl(fields)}>"),
        _parse_mixed_json_list(text, fields),
    )
    return when(text.rlike(_KV_LIST_PATTERN), kv_records).otherwise(json_records)


def is_list(text: Column) -> Column:
    """Return whether `parse_record_list` would return a list, without the cost of parsing its fields."""
    return text.isNotNull() & (
        text.rlike(_KV_LIST_PATTERN) | _parse_json(text, "array<string>").isNotNull()
    )


def classify_non_list(text: Column) -> Column:
    """Classify non-list text as `missing`, `lone_record` or `malformed`."""
    return (
        when(text.isNull() | (text == ""), "missing")
        .when(
            text.rlike(_KV_RECORD_PATTERN) | parse_json_map(text).isNotNull(),
            "lone_record",
        )
        .otherwise("malformed")
    )


def parse_key_value_map(text: Column) -> Column:
    """Parse a key=value record with unknown keys into a map. Return null for any other input."""
    pairs = regexp_extract_all(text, lit(r"[{,] *+([^,}]++)"))
    entries = transform(
        pairs,
        lambda pair: struct(
            substring_index(pair, "=", 1).alias("key"),
            nullif(substr(pair, instr(pair, "=") + 1), lit("null")).alias("value"),
        ),
    )
    return when(text.rlike(_KV_RECORD_PATTERN), let(entries, _deduplicate_map_entries))


def parse_json_map(text: Column) -> Column:
    """Parse the top-level fields of a JSON record into a map. Return null for any other input."""
    return let(
        map_entries(_parse_json(text, "map<string,string>")), _deduplicate_map_entries
    )


def _struct_ddl(fields: Sequence[str]) -> str:
    return "struct<" + ",".join(f"{quoted(name)}:string" for name in fields) + ">"


def _parse_json(text: Column, schema: str) -> Column:
    return parse_json_strict(quote_numbers(text), schema, single_quotes=True)


def _parse_mixed_json_list(text: Column, fields: Sequence[str]) -> Column:
    """Parse a JSON array element by element, allowing non-record elements.

    When parsed as strings, a record and a string containing a serialized record look the same. To distinguish
    them, the array is parsed again with a space after every opening brace. The parser drops that space from a
    record but preserves it in a string.
    """
    padded_text = regexp_replace(text, r"\{|\\u007[bB]", "$0 ")
    return zip_with(
        _parse_json(text, "array<string>"),
        _parse_json(padded_text, "array<string>"),
        lambda element, reparsed: when(
            reparsed.startswith('{"'), parse_json_strict(element, _struct_ddl(fields))
        ),
    )


def _extract_key_value_fields(text: Column, fields: Sequence[str]) -> Column:
    def extract_last_value(name: str) -> Column:
        raw_value = regexp_extract(
            text, rf"(?:[{{,] *+(?:\Q{name}\E=([^,}}]++)|[^,}}]++))++", 1
        )
        return let(
            raw_value, lambda value: when((value != "") & (value != "null"), value)
        )

    return struct(*[extract_last_value(name).alias(name) for name in fields])


def _deduplicate_map_entries(entries: Column) -> Column:
    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return ~array_contains(
            F.slice(entries["key"], index + 2, size(entries)), entry["key"]
        )

    return map_from_entries(F.filter(entries, is_last_occurrence))
