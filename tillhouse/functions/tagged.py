"""Decode the document store's type-tagged values.

Here a *value* is compact JSON text that still has its tags, such as `{"N":"7.9"}` or `{"M":{"a":{"S":"b"}}}`, and a
*document* is a map from attribute name to value. Values are parsed only by the jobs that need their contents.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_repeat,
    coalesce,
    concat,
    concat_ws,
    flatten,
    from_json,
    get,
    length,
    lit,
    map_entries,
    map_values,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    struct,
    substring_index,
    to_json,
    transform,
    try_parse_json,
    when,
)

from tillhouse.functions.columns import let
from tillhouse.functions.json_text import STRING_PATTERN

DOCUMENT_SCHEMA = "map<string,string>"

SET_TAGS = ("SS", "NS", "BS")
LIST_TAGS = ("L", *SET_TAGS)

# Matches a decimal number, capturing the sign and digits that form a valid JSON number. Numbers longer than
# 1,000 characters are excluded because Spark's JSON parser would reject the entire line.
_NUMBER_PATTERN = (
    r'(?=[^"]{1,1000}+") *+(?:\+|(-))?0*(\d++(?:\.\d++)?+(?:[eE][+-]?\d++)?+) *+'
)
# Matches numbers that round-trip through Spark unchanged, with the same capture groups.
_CANONICAL_NUMBER_PATTERN = (
    r'(?!-0")(-?)(?![\d.]{40}|\d{39})((?:0|[1-9]\d*+)(?:\.\d*[1-9])?)'
)

# Quotes inside strings are always escaped, so in compact JSON these prefixes can only match actual tags.
_NULL_PATTERN = r'\{"NULL":\w++\}'
_NUMBER_SET_MEMBER_PATTERN = (
    rf'(\{{"NS":\[|\G(?!\A),)(?:"{_NUMBER_PATTERN}"|({STRING_PATTERN}))'
)
_SET_MEMBERS_PATTERN = rf'(?<=\{{"[SNB]S":\[)(?:,?{STRING_PATTERN})++'
_CONTENT_PATTERN = rf'(\{{"[SNB]S?":\[?+)(?:,?{STRING_PATTERN})++'
_BINARY_OR_SET_PATTERN = (
    rf'\{{"(?:B":{STRING_PATTERN}|[SNB]S":\[(?:,?{STRING_PATTERN})*+\])\}}'
)
_LOSSY_VALUE_PATTERN = rf'\{{"(?:B":"|[SNB]S":\[|N":"(?!{_CANONICAL_NUMBER_PATTERN}"))'

_NODES_SCHEMA = "array<struct<path:string,value:string>>"
_MIN_CHARS_PER_LEVEL = len('{"L":[]}')


def get_tag(value: Column) -> Column:
    return substring_index(F.substring(value, 3, len("BOOL")), '"', 1)


def has_tag(value: Column, tag: str) -> Column:
    return value.startswith(f'{{"{tag}":')


def null_if_untagged(value: Column) -> Column:
    """Return the value, or null if it is untagged text from a corrupt document, which would produce invalid JSON."""
    return let(value, lambda bound: when(bound.startswith('{"'), bound))


def get_scalar_text(value: Column) -> Column:
    """Extract the text of a string, number, binary or boolean. Quoted text without escapes skips the JSON parser."""
    unquoted = substring_index(substring_index(value, '"', -2), '"', 1)
    is_plain_string = value.endswith('"}') & ~value.contains("\\")
    return when(is_plain_string, unquoted).otherwise(
        get(map_values(from_json(value, "map<string,string>")), 0)
    )


def get_string_or_number(value: Column) -> Column:
    """Return the original text of a string or number, or null for any other type."""
    return let(
        value,
        lambda bound: when(
            has_tag(bound, "S") | has_tag(bound, "N"), get_scalar_text(bound)
        ),
    )


def get_set_members(value: Column) -> Column:
    """Return a set's members as strings in their original order, or null for any other type."""
    members = from_json(
        when(get_tag(value).isin(*SET_TAGS), value), "map<string,array<string>>"
    )
    return get(map_values(members), 0)


def get_shape(value: Column) -> Column:
    """Blank out a value's text, keeping its structure. Shapes have low cardinality, so they are cheap to analyze."""
    return regexp_replace(value, _CONTENT_PATTERN, '$1""')


def build_map(entries: Column) -> Column:
    """Build a tagged map from an array of `"name":value` strings. Values may also be untagged numbers or `null`."""
    return concat(lit('{"M":{'), array_join(entries, ","), lit("}}"))


def to_plain_json(value: Column) -> Column:
    """Convert a value to plain JSON text, removing the tags at every depth.

    Sets become lists, binary values stay base64-encoded, and numbers become JSON numbers with full precision.
    Invalid numbers remain strings. A value with an unknown tag is left unchanged.
    """
    # Spark escapes emoji in nested JSON as surrogate pairs; a round trip through a variant unescapes them.
    text = _rewrite_if_contains(
        value, r"\uD", lambda text: coalesce(to_json(try_parse_json(text)), text)
    )
    text = _rewrite_if_contains(
        text,
        '"NS"',
        lambda text: regexp_replace(text, _NUMBER_SET_MEMBER_PATTERN, "$1$2$3$4"),
    )
    return _strip_tags(text, _NUMBER_PATTERN, untouched=STRING_PATTERN)


def loses_detail(value: Column) -> Column:
    """Return whether `to_plain_json` would lose a binary or set type, or a number's original formatting."""
    return value.rlike(_LOSSY_VALUE_PATTERN)


def to_lossless_json(value: Column) -> Column:
    """Convert like `to_plain_json`, but keep binary and set tags and leave non-canonical numbers as strings."""
    return _strip_tags(
        value,
        _CANONICAL_NUMBER_PATTERN,
        untouched=f"{STRING_PATTERN}|{_BINARY_OR_SET_PATTERN}",
    )


def _strip_tags(value: Column, number_pattern: str, untouched: str) -> Column:
    """Strip tag wrappers from left to right, which avoids tracking nesting depth."""
    next_wrapper_pattern = (
        rf'\G((?:{untouched}|[^"{{}}\]]++)*+)(?:'
        rf'\{{"(?:N":"{number_pattern}"\}}'
        rf'|(?:[SNB]|BOOL)":({STRING_PATTERN}|[\w.+-]++)\}}'
        r'|(?:[ML]|[SNB]S)":([{\[]))'
        r"|([}\]])\})"
    )
    text = regexp_replace(
        concat(lit('{"L":['), value, lit("]}")), _NULL_PATTERN, "null"
    )
    # The outer list wrapper loses its closing brace only if stripping reached the end of the input.
    return let(
        regexp_replace(text, next_wrapper_pattern, "$1$2$3$4$5$6"),
        lambda result: when(
            result.endswith("]"), result.substr(lit(2), length(result) - 2)
        ).otherwise(value),
    )


def _rewrite_if_contains(
    text: Column, substring: str, rewrite: Callable[[Column], Column]
) -> Column:
    return let(
        text,
        lambda bound: when(bound.contains(substring), rewrite(bound)).otherwise(bound),
    )


def values_equal(left: Column, right: Column) -> Column:
    """Return whether tags and contents match at every depth, ignoring the order of map entries and set members."""
    is_container = get_tag(left).isin("M", *LIST_TAGS)
    return left.eqNullSafe(right) | (
        is_container & (_normalize_order(left) == _normalize_order(right))
    ).eqNullSafe(True)


def _normalize_order(value: Column) -> Column:
    """Normalize a value for comparison by sorting its map keys, then extracting and sorting each set's members."""

    def extract_sets(sorted_json: Column) -> Column:
        sets = regexp_extract_all(sorted_json, lit(_SET_MEMBERS_PATTERN), 0)
        return struct(
            regexp_replace(sorted_json, _SET_MEMBERS_PATTERN, "*").alias("outline"),
            transform(
                sets,
                lambda members: sort_array(
                    regexp_extract_all(members, lit(STRING_PATTERN), 0)
                ),
            ).alias("sets"),
        )

    return let(coalesce(to_json(try_parse_json(value)), value), extract_sets)


def flatten_with_paths(
    path: Column,
    value: Column,
    element_suffix: Callable[[Column], Column] | None = None,
) -> Column:
    """Flatten a value into an array of (path, value) structs for the root and all nested map entries.

    Paths are dot-separated and start at `path`, which may be null. Lists are traversed only if `element_suffix`
    is given: it maps an element's 1-based position to its path suffix.
    """
    empty_nodes = array().cast(_NODES_SCHEMA)

    def make_node(node_path: Column, node_value: Column) -> Column:
        return struct(node_path.alias("path"), node_value.alias("value"))

    def is_traversable(parent: Column) -> Column:
        return (
            has_tag(parent, "M") | has_tag(parent, "L")
            if element_suffix
            else has_tag(parent, "M")
        )

    def get_children(parent: Column) -> Column:
        prefix = parent["path"]
        container = parent["value"]
        entries = transform(
            map_entries(from_json(container, f"M {DOCUMENT_SCHEMA}")["M"]),
            lambda entry: make_node(
                concat_ws(".", prefix, entry["key"]), entry["value"]
            ),
        )
        if element_suffix:
            elements = transform(
                from_json(container, "L array<string>")["L"],
                lambda element, index: make_node(
                    concat(prefix, element_suffix(index + 1)), element
                ),
            )
            entries = when(has_tag(container, "M"), entries).otherwise(elements)
        return coalesce(entries, empty_nodes)

    def expand_level(levels: Column, _step: Column) -> Column:
        parents = F.filter(levels[0], lambda node: is_traversable(node["value"]))
        expanded_levels = concat(
            array(flatten(transform(parents, get_children))), levels
        )
        return when(size(levels[0]) == 0, levels).otherwise(expanded_levels)

    # Column expressions cannot recurse, so aggregate one level per step. The text length bounds the nesting depth.
    steps = array_repeat(
        lit(0), (octet_length(value) / _MIN_CHARS_PER_LEVEL).cast("int")
    )
    root = array(make_node(path.cast("string"), value))
    nodes = aggregate(
        steps,
        array(root).cast(f"array<{_NODES_SCHEMA}>"),
        expand_level,
        lambda levels: flatten(levels),
    )
    return when(is_traversable(value), nodes).otherwise(root)
