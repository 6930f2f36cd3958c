"""Profiling of saved scans: page summaries, leaf values, inferred schemas and creation times."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    count_if,
    create_map,
    explode,
    inline,
    lit,
    lower,
    nullif,
    posexplode_outer,
    struct,
    substring,
    try_element_at,
    try_to_binary,
    when,
    zeroifnull,
)

from tillhouse.functions import tagged
from tillhouse.functions.columns import join_sorted, let
from tillhouse.operators.frames import with_computed
from tillhouse.plans.lake_lines import PAYLOAD, created_millis, payload_leaves
from tillhouse.schemas import CREATED_AT
from tillhouse.sources.scan_pages import (
    SNAPSHOT_KEY,
    documents,
    id_attribute_name,
    parsed_page,
)

SCALAR_TYPES = {"S": "string", "N": "number", "B": "binary", "BOOL": "boolean"}
LEAF_TYPES = {
    **SCALAR_TYPES,
    "NULL": "null",
    "M": "map",
    **dict.fromkeys(tagged.LIST_TAGS, "list"),
}
COLUMN_TYPES = {
    **SCALAR_TYPES,
    "M": "struct",
    **dict.fromkeys(tagged.LIST_TAGS, "array"),
}


def summarise_pages(pages: DataFrame) -> DataFrame:
    """Return one row per page with its readable and cursor flags, document count, and first and last document IDs."""

    def summarise_page(page: Column) -> Column:
        items = page["Items"]

        def get_id_at(position: int) -> Column:
            return tagged.get_string_or_number(
                try_element_at(items, lit(position))[id_attribute_name()]
            )

        return array(
            struct(
                items.isNotNull().alias("readable"),
                array_size(items).alias("documents"),
                when(items.isNotNull(), page["LastEvaluatedKey"].isNotNull()).alias(
                    "has_cursor"
                ),
                get_id_at(1).alias("first_id"),
                get_id_at(-1).alias("last_id"),
            )
        )

    return pages.select(
        "page_id", *SNAPSHOT_KEY, inline(let(parsed_page(), summarise_page))
    )


def extract_leaf_values(pages: DataFrame) -> DataFrame:
    """Return one row per leaf value in each document, with its path (`items[2].price`), type and text.

    Numbers keep full precision, binary values are hex-encoded, and empty containers count as leaves.
    """

    def format_subscript(position: Column) -> Column:
        return concat(lit("["), position, lit("]"))

    value = col("value")
    position_columns = ["page_id", "item_no"]
    value_tag = tagged.get_tag(value)
    leaves = (
        documents(pages)
        .select(*position_columns, explode("document").alias("path", "value"))
        .select(
            *position_columns,
            inline(tagged.flatten_with_paths(col("path"), value, format_subscript)),
        )
        .filter(~value_tag.isin("M", "L") | value.isin('{"M":{}}', '{"L":[]}'))
        .withColumns(
            {
                "tag": value_tag,
                "text": when(
                    value_tag.isin(*SCALAR_TYPES), tagged.get_scalar_text(value)
                ),
            }
        )
        .select(
            *position_columns,
            "path",
            "tag",
            "text",
            posexplode_outer(tagged.get_set_members(value)).alias("index", "member"),
        )
    )

    # A member of an SS, NS or BS set is an S, N or B value.
    tag = when(col("index").isNull(), col("tag")).otherwise(substring("tag", 1, 1))
    text = coalesce("member", "text")
    hex_text = lower(F.hex(try_to_binary(text, lit("base64"))))
    return leaves.select(
        *position_columns,
        concat_ws("", "path", format_subscript(col("index") + 1)).alias("attr_path"),
        _map_lookup(tag, LEAF_TYPES).alias("value_type"),
        when(tag == "B", hex_text).otherwise(text).alias("value_text"),
    )


def flatten_payloads(pages: DataFrame) -> DataFrame:
    """Flatten each `data` payload to dotted column names and plain JSON values. Lists are not exploded."""
    position_columns = ["source_table", "page_id", "item_no"]
    return (
        documents(pages)
        .select(*position_columns, inline(payload_leaves(col("document")[PAYLOAD])))
        .select(
            *position_columns,
            col("name").alias("column_name"),
            tagged.to_plain_json(col("value")).alias("value_json"),
        )
    )


def infer_union_schema(pages: DataFrame) -> DataFrame:
    """Infer each table's union schema, with every attribute's type tags, type, and populated and missing counts.

    An attribute that has conflicting type tags, or is always NULL, is typed as a string.
    """
    tag = nullif(tagged.get_tag(col("value")), lit("NULL"))
    # Count each document at its first attribute to avoid a second pass for the table's document count.
    is_first_attribute = zeroifnull("position") == 0
    document_count = F.sum("documents_opened").over(Window.partitionBy("source_table"))
    return (
        documents(pages)
        .select(
            "source_table",
            posexplode_outer("document").alias("position", "column_name", "value"),
        )
        .groupBy("source_table", "column_name", tag.alias("tag"))
        .agg(
            count("*").alias("uses"),
            count_if(is_first_attribute).alias("documents_opened"),
        )
        .groupBy("source_table", "column_name")
        .agg(
            join_sorted(collect_set("tag")).alias("tags"),
            F.sum(when(col("tag").isNotNull(), col("uses")).otherwise(0)).alias(
                "filled"
            ),
            F.sum("documents_opened").alias("documents_opened"),
        )
        .withColumn("gaps", document_count - col("filled"))
        .filter(col("column_name").isNotNull())
        .withColumn(
            "column_type",
            coalesce(_map_lookup(col("tags"), COLUMN_TYPES), lit("string")),
        )
        .select("source_table", "column_name", "column_type", "tags", "filled", "gaps")
    )


def profile_creation_times(pages: DataFrame) -> DataFrame:
    """Count parsed, missing and unparseable `created_at` values per scan, and report the parsed time range."""
    document = col("document")
    creation_times = with_computed(
        documents(pages),
        millis=created_millis(document),
        absent=coalesce(tagged.has_tag(document[CREATED_AT], "NULL"), lit(True)),
    )
    return creation_times.groupBy(*SNAPSHOT_KEY).agg(
        count("millis").alias("parsed"),
        count_if("absent").alias("missing"),
        count_if(~col("absent") & col("millis").isNull()).alias("unparsed"),
        F.min("millis").alias("earliest_ms"),
        F.max("millis").alias("latest_ms"),
    )


def _map_lookup(key: Column, mapping: dict[str, str]) -> Column:
    return create_map(*[lit(text) for pair in mapping.items() for text in pair])[key]
