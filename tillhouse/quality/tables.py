"""Audits of the nested tables, whose source system enforces no uniqueness, foreign key or length constraints."""

from collections.abc import Iterator, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    bool_or,
    char_length,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    flatten,
    inline,
    lit,
    octet_length,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from tillhouse.functions.columns import quoted
from tillhouse.functions.items import is_present, item_reject_reason, valid_product_ids
from tillhouse.operators.frames import literal_table, union_all
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.unnest import explode_order_lines, explode_product_ids
from tillhouse.schemas import DEFAULT_ID_COLUMN, ID_COLUMNS

LINK_OUTCOMES = ("matched", "other_tenant", "dangling", "blank")


def check_item_validity(orders: DataFrame) -> DataFrame:
    """Count each order's valid items and those missing a product ID or price, and list the valid product IDs."""

    def count_items(reason: str | None) -> Column:
        return zeroifnull(
            array_size(
                F.filter(
                    "items", lambda item: item_reject_reason(item).eqNullSafe(reason)
                )
            )
        )

    return orders.select(
        "tenant_id",
        "order_id",
        count_items(None).alias("valid_items"),
        count_items("no_product").alias("no_product"),
        count_items("no_price").alias("no_price"),
        concat_ws(",", valid_product_ids(col("items"))).alias("valid_products"),
    )


def find_invalid_items(orders: DataFrame) -> DataFrame:
    """Return each invalid item with its order key, position and rejection reason."""
    order_lines = explode_order_lines(orders, "tenant_id", "order_id")
    return order_lines.withColumn(
        "reason", item_reject_reason(struct("product_id", "price"))
    ).dropna(subset=["reason"])


def find_duplicate_keys(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Return duplicate keys with their row and distinct version counts. One version means exact duplicates."""

    def find_duplicates(source: str, df: DataFrame) -> DataFrame:
        id_column = ID_COLUMNS.get(source, DEFAULT_ID_COLUMN)
        return (
            df.dropna(subset=["tenant_id", id_column])
            .groupBy(*df.columns)
            .agg(count("*").alias("copies"))
            .groupBy("tenant_id", col(id_column).alias("record_id"))
            .agg(F.sum("copies").alias("row_count"), count("*").alias("versions"))
            .filter(col("row_count") > 1)
            .select(lit(source).alias("source_table"), "*")
        )

    return union_all(find_duplicates(source, df) for source, df in sources.items())


def check_referential_integrity(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Count matched, cross-tenant, dangling and blank foreign keys per relationship and tenant."""
    orders = sources["orders"]
    products = sources["products"]
    return union_all(
        [
            _check_foreign_key("invoice_order", sources["billing"], orders, "order_id"),
            _check_foreign_key(
                "item_product",
                explode_product_ids(orders, "tenant_id"),
                products,
                "product_id",
            ),
            _check_foreign_key(
                "stock_product", sources["inventory"], products, "product_id"
            ),
        ]
    )


def _check_foreign_key(
    relationship: str, child_df: DataFrame, parent_df: DataFrame, id_column: str
) -> DataFrame:
    """Count the match outcomes of one foreign key per tenant.

    Child and parent rows are aggregated together by tenant and ID, reducing a hot key to one row before any join.
    """
    key_columns = ["tenant_id", id_column]
    combined_keys = child_df.select(*key_columns, lit(True).alias("points")).union(
        parent_df.select(*key_columns, lit(False))
    )
    referenced_keys = (
        combined_keys.groupBy(*key_columns)
        .agg(count_if("points").alias("uses"), bool_or(~col("points")).alias("owned"))
        .filter(col("uses") > 0)
    )
    parent_ids = parent_df.select(id_column, lit(True).alias("known")).distinct()
    outcome = (
        when(~is_present(col(id_column)), "blank")
        .when(col("owned") & col("tenant_id").isNotNull(), "matched")
        .when(col("known"), "other_tenant")
        .otherwise("dangling")
    )
    return (
        lookup_join(referenced_keys, parent_ids, [id_column])
        .groupBy("tenant_id")
        .agg(
            *[
                F.sum(when(outcome == name, col("uses")).otherwise(0)).alias(name)
                for name in LINK_OUTCOMES
            ]
        )
        .select(lit(relationship).alias("link"), "*")
    )


def profile_text_columns(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Compute counts and maximum lengths for every text column, including nested fields, in one scan per table."""
    column_metadata, value_dfs = [], []
    for source, df in sources.items():
        column_structs = []
        for field in df.schema:
            for name, values in _text_columns(
                field.name, array(quoted(field.name)), field.dataType
            ):
                column_structs.append(
                    struct(
                        lit(len(column_metadata)).alias("column_no"),
                        values.alias("values"),
                    )
                )
                column_metadata.append((len(column_metadata), source, name))
        value_dfs.append(
            df.select(inline(array(*column_structs))).select(
                "column_no", explode("values").alias("value")
            )
        )

    value, frequency = col("value"), col("uses")
    profile = (
        union_all(value_dfs)
        .groupBy("column_no", "value")
        .agg(count("*").alias("uses"))
        .groupBy("column_no")
        .agg(
            F.sum(frequency).alias("value_count"),
            F.sum(when(value.isNull(), frequency)).alias("null_count"),
            F.sum(when(value == "", frequency)).alias("empty_count"),
            count(value).alias("distinct_count"),
            F.max(char_length(value)).alias("max_chars"),
            F.max(octet_length(value)).alias("max_bytes"),
        )
    )
    return (
        literal_table(
            profile.sparkSession,
            column_metadata,
            "column_no int, source_table string, column_name string",
        )
        .join(profile, "column_no", "left")
        .drop("column_no")
        .fillna(0, ["value_count", "null_count", "empty_count", "distinct_count"])
    )


def _text_columns(
    path: str, values: Column, data_type: DataType
) -> Iterator[tuple[str, Column]]:
    """Yield the dotted path and per-row array of values for each string field at or below `path`."""
    match data_type:
        case StringType():
            yield path, values
        case StructType():
            for field in data_type:
                yield from _text_columns(
                    f"{path}.{field.name}", values[field.name], field.dataType
                )
        case ArrayType():
            yield from _text_columns(
                path, flatten(array_compact(values)), data_type.elementType
            )
