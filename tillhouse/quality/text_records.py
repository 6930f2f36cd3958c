"""Audits that parse the nested values in text records and report parse failures."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exists,
    explode_outer,
    lit,
    map_keys,
    when,
)

from tillhouse.functions import record_text
from tillhouse.functions.columns import join_sorted, let
from tillhouse.functions.items import item_reject_reason
from tillhouse.functions.numbers import is_number, to_double
from tillhouse.operators.frames import union_all, with_computed
from tillhouse.operators.unnest import explode_order_lines
from tillhouse.plans.flatten import PAYMENT_FIELDS, REPORT_FIELDS, items_array


def extract_payment_fields(billing: DataFrame) -> DataFrame:
    """Return one row per field of each invoice's key=value payment text.

    Text in any other format produces a single row with `restored` set to false.
    """
    return with_computed(
        billing, fields=record_text.parse_key_value_map(col("payment_details"))
    ).select(
        "tenant_id",
        "invoice_id",
        col("fields").isNotNull().alias("restored"),
        explode_outer("fields").alias("field_name", "field_value"),
    )


def parse_order_items(orders: DataFrame) -> DataFrame:
    """Parse each order's `items` text into one row per item, in list order and with unrounded prices."""
    parsed_orders = with_computed(orders, restored=items_array(orders)).withColumn(
        "items", col("restored")
    )
    return explode_order_lines(parsed_orders, "tenant_id", "order_id").withColumn(
        "price", to_double(col("price"))
    )


def parse_json_reports(reports: DataFrame) -> DataFrame:
    """Return the field names and unrounded totals of reports whose `data` is a JSON object."""
    fields = col("fields")
    return (
        with_computed(reports, fields=record_text.parse_json_map(col("data")))
        .filter(fields.isNotNull())
        .select(
            "tenant_id",
            "report_id",
            join_sorted(map_keys(fields)).alias("field_names"),
            *[to_double(fields[name]).alias(name) for name in REPORT_FIELDS],
        )
    )


def find_orders_with_non_list_items(orders: DataFrame) -> DataFrame:
    """Return orders whose `items` text is not a list, with a classification of the invalid value."""
    items = col("items")
    error_type = record_text.classify_non_list(items).alias("problem")
    return orders.filter(~record_text.is_list(items)).select(
        "tenant_id", "order_id", items, error_type
    )


def count_parse_outcomes(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Count records by source, tenant and parse outcome: unreadable, bad number, invalid items, defaulted or clean."""
    outcomes = union_all(
        df.select(
            lit(source).alias("source_table"),
            "tenant_id",
            _outcome(source, df).alias("outcome"),
        )
        for source, df in sources.items()
    )
    return outcomes.groupBy("source_table", "tenant_id", "outcome").agg(
        count("*").alias("row_count")
    )


def _outcome(source: str, df: DataFrame) -> Column:
    match source:
        case "reports":
            error_type = _classify_record_error(
                "data", REPORT_FIELDS, number_fields=REPORT_FIELDS
            )
        case "billing":
            error_type = _classify_record_error(
                "payment_details", PAYMENT_FIELDS, number_fields=["amount"]
            )
        case "inventory":
            error_type = _classify_number_error("stock_available")
        case "products":
            error_type = _classify_number_error("price")
        case "orders":
            error_type = let(items_array(df), _classify_list_error)
        case _:
            raise ValueError(f"Unknown source {source}")
    return coalesce(error_type, lit("clean"))


def _classify_record_error(
    column_name: str, fields: Sequence[str], number_fields: Sequence[str]
) -> Column:
    def classify_error(record: Column) -> Column:
        return (
            when(record.isNull(), "unreadable")
            .when(
                reduce(or_, [~is_number(record[field]) for field in number_fields]),
                "bad_number",
            )
            .when(
                reduce(or_, [record[field].isNull() for field in fields]), "defaulted"
            )
        )

    return let(record_text.parse_record(col(column_name), fields), classify_error)


def _classify_number_error(column_name: str) -> Column:
    return when(col(column_name).isNull() | ~is_number(col(column_name)), "bad_number")


def _classify_list_error(items: Column) -> Column:
    has_invalid = exists(items, lambda item: item_reject_reason(item).isNotNull())
    return when(items.isNull(), "unreadable").when(has_invalid, "invalid_items")
