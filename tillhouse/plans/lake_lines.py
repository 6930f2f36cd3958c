"""Serialise tagged documents to JSON Lines for the snapshot and, if the payload is split out, for the side table."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    concat,
    concat_ws,
    left,
    length,
    lit,
    map_keys,
    size,
    struct,
    transform,
    unix_millis,
    when,
    zip_with,
)

from tillhouse.functions import tagged
from tillhouse.functions.columns import let
from tillhouse.functions.json_text import to_json_string
from tillhouse.functions.times import parse_timestamp
from tillhouse.lake_format import EXACT_FIELD, UNFLATTENED_FIELD, to_stored_name
from tillhouse.schemas import CREATED_AT

# If a table has both of these attributes, its payload is moved to a side table.
PAYLOAD = "data"
PAYLOAD_KEY = "product_id"


def json_line(members: Column) -> Column:
    """Build a lake JSON line from an array of `"name":value` strings with tagged values."""

    def build_lossless_member(lossy_members: Column) -> Column:
        return when(
            size(lossy_members) > 0,
            concat(
                lit(f',"{EXACT_FIELD}":'),
                tagged.to_lossless_json(tagged.build_map(lossy_members)),
            ),
        )

    def build_line(all_members: Column) -> Column:
        unclosed_json = let(
            tagged.to_plain_json(tagged.build_map(all_members)),
            lambda plain_json: left(plain_json, length(plain_json) - 1),
        )
        return concat_ws(
            "",
            unclosed_json,
            let(F.filter(all_members, tagged.loses_detail), build_lossless_member),
            lit("}"),
        )

    return let(members, build_line)


def standalone_json_line(document: Column, time_formats: Sequence[str] = ()) -> Column:
    """Serialise a document using only its own attributes, for when the scan's full column list is unknown."""
    names = coalesce(map_keys(document), array())
    return json_line(
        document_members(document, names, transform(names, _json_name), time_formats)
    )


def document_members(
    document: Column,
    names: Column,
    json_names: Column,
    time_formats: Sequence[str] = (),
) -> Column:
    """Return the document attributes in `names` as JSON members, with `created_at` as epoch milliseconds or null.

    `json_names` holds the stored names already encoded as JSON strings, to avoid escaping them for every row.
    """
    millis = created_millis(document, time_formats).cast("string")

    def build_member(name: Column, json_name: Column) -> Column:
        return _member(
            json_name,
            when(name == CREATED_AT, millis).otherwise(
                tagged.null_if_untagged(document[name])
            ),
        )

    return zip_with(names, json_names, build_member)


def payload_members(document: Column, names: Column) -> Column:
    """Return the product ID and flattened payload fields as JSON members, filling any missing `names` with null."""
    payload = document[PAYLOAD]

    def build_member(name: Column, value: Column) -> Column:
        return _member(name, tagged.null_if_untagged(value))

    def build_members(leaves: Column) -> Column:
        key_member = build_member(lit(json.dumps(PAYLOAD_KEY)), document[PAYLOAD_KEY])
        flattened = transform(
            leaves, lambda leaf: build_member(_json_name(leaf["name"]), leaf["value"])
        )
        unflattened = array(build_member(lit(json.dumps(UNFLATTENED_FIELD)), payload))
        null_members = transform(
            array_except(names, leaves["name"]),
            lambda name: _member(_json_name(name), lit(None)),
        )
        return concat(
            array(key_member),
            when(tagged.has_tag(payload, "M"), flattened).otherwise(unflattened),
            null_members,
        )

    return let(payload_leaves(payload), build_members)


def created_millis(document: Column, time_formats: Sequence[str] = ()) -> Column:
    """Return a document's creation time in epoch milliseconds. Only strings are parsed; numeric values yield null."""
    timestamp_text = let(
        document[CREATED_AT],
        lambda value: when(tagged.has_tag(value, "S"), tagged.get_scalar_text(value)),
    )
    return unix_millis(
        let(timestamp_text, lambda text: parse_timestamp(text, time_formats))
    )


def payload_leaves(payload: Column) -> Column:
    """Flatten a payload to an array of (name, value) structs. Nested maps get dotted names; lists are not flattened."""

    def is_leaf(node: Column) -> Column:
        return node["path"].isNotNull() & ~tagged.has_tag(node["value"], "M")

    def to_named_field(leaf: Column) -> Column:
        name = when(leaf["path"] == PAYLOAD_KEY, f"{PAYLOAD}.{PAYLOAD_KEY}").otherwise(
            leaf["path"]
        )
        return struct(name.alias("name"), leaf["value"].alias("value"))

    return transform(
        F.filter(tagged.flatten_with_paths(lit(None), payload), is_leaf), to_named_field
    )


def _json_name(name: Column) -> Column:
    return to_json_string(to_stored_name(name))


def _member(json_name: Column, value: Column) -> Column:
    return concat(json_name, lit(":"), coalesce(value, lit("null")))
