"""Flatten the five nested sources into rows for the six warehouse tables.

Nested and numeric columns may be typed or serialised as strings; the source schema determines how they are parsed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit, posexplode, struct, when
from pyspark.sql.types import ArrayType, DataType, DecimalType, StructType

from tillhouse import schemas
from tillhouse.functions import numbers, record_text
from tillhouse.functions.columns import quoted
from tillhouse.functions.items import item_reject_reason
from tillhouse.operators.frames import with_computed
from tillhouse.schemas import Target

REQUIRED_COLUMNS = {
    "reports": ("tenant_id", "report_id", "data"),
    "billing": ("invoice_id", "tenant_id", "order_id", "payment_details", "status"),
    "inventory": ("product_id", "tenant_id", "stock_available", "last_update"),
    "orders": ("order_id", "tenant_id", "user_id", "status", "items"),
    "products": ("product_id", "tenant_id", "name", "price", "description"),
}

REPORT_FIELDS = ("total_sales", "total_items")
PAYMENT_FIELDS = ("method", "amount")
ITEM_FIELDS = ("product_id", "price")

_PARSED_FIELD = "_restored"


def struct_with_parsed_field(record: Column, source: str) -> Column:
    """Given a struct of a source's string columns, parse its nested column, if any, into an additional field.

    Materialising the result lets `flatten` avoid reparsing the text for each target and pass.
    """
    match source:
        case "reports":
            return record.withField(
                _PARSED_FIELD, record_text.parse_record(record["data"], REPORT_FIELDS)
            )
        case "billing":
            return record.withField(
                _PARSED_FIELD,
                record_text.parse_record(record["payment_details"], PAYMENT_FIELDS),
            )
        case "orders":
            return record.withField(
                _PARSED_FIELD,
                record_text.parse_record_list(record["items"], ITEM_FIELDS),
            )
    return record


def flatten(source_df: DataFrame, target: Target) -> DataFrame:
    """Flatten `source_df` to the schema of `target`, keeping invalid rows. Raises if a required column is missing.

    Three columns are appended to the target's columns:

    - `rejection`: the reason the row cannot be loaded, or null
    - `warning`: a data quality issue that does not prevent loading, or null
    - `record`: the original source values
    """
    required_columns = REQUIRED_COLUMNS[target.source]
    missing_columns = [
        name for name in required_columns if name not in source_df.columns
    ]
    if missing_columns:
        raise ValueError(
            f"Source {target.source} lacks the column {', '.join(missing_columns)}"
        )
    null_string = lit(None).cast("string")
    record = struct(*map(quoted, source_df.drop(_PARSED_FIELD).columns)).alias("record")
    selected_columns = [
        name for name in (*required_columns, _PARSED_FIELD) if name in source_df.columns
    ]
    rows = source_df.select(
        *selected_columns,
        null_string.alias("rejection"),
        null_string.alias("warning"),
        record,
    )
    return _FLATTENERS[target.name](rows, target.schema).select(
        *[col(field.name).cast(field.dataType) for field in target.schema],
        "rejection",
        "warning",
        "record",
    )


def _flatten_reports(rows: DataFrame, schema: StructType) -> DataFrame:
    return _cast_numeric_columns(
        _unnest_fields(rows, "data", REPORT_FIELDS), REPORT_FIELDS, schema, default=0
    )


def _flatten_billing(rows: DataFrame, schema: StructType) -> DataFrame:
    payments_df = _unnest_fields(rows, "payment_details", PAYMENT_FIELDS).fillna(
        {"method": ""}
    )
    return _cast_numeric_columns(payments_df, ["amount"], schema, default=0)


def _flatten_inventory(rows: DataFrame, schema: StructType) -> DataFrame:
    return _cast_numeric_columns(rows, ["stock_available"], schema)


def _flatten_products(rows: DataFrame, schema: StructType) -> DataFrame:
    return _cast_numeric_columns(rows, ["price"], schema)


def _flatten_orders(rows: DataFrame, _schema: StructType) -> DataFrame:
    """Return every order header, with a warning where `items` is not a list."""
    if isinstance(rows.schema["items"].dataType, ArrayType):
        warning_reason = when(col("items").isNull(), "missing")
    else:
        items_text = col("items").cast("string")
        is_list = (
            col(_PARSED_FIELD).isNotNull()
            if _PARSED_FIELD in rows.columns
            else record_text.is_list(items_text)
        )
        warning_reason = when(~is_list, record_text.classify_non_list(items_text))
    return rows.withColumn("warning", concat(lit("items: "), warning_reason))


def _flatten_order_products(rows: DataFrame, _schema: StructType) -> DataFrame:
    """Explode orders into one row per item. The price is required but is not loaded."""
    items_df = rows.select(
        "tenant_id",
        "order_id",
        "warning",
        posexplode(items_array(rows)).alias("index", "item"),
    )
    return items_df.select(
        "order_id",
        "item.product_id",
        item_reject_reason(col("item")).alias("rejection"),
        "warning",
        struct(
            "tenant_id", "order_id", (col("index") + 1).alias("item_no"), "item"
        ).alias("record"),
    )


_FLATTENERS = {
    schemas.REPORTS.name: _flatten_reports,
    schemas.BILLING.name: _flatten_billing,
    schemas.INVENTORY.name: _flatten_inventory,
    schemas.ORDERS.name: _flatten_orders,
    schemas.ORDER_PRODUCTS.name: _flatten_order_products,
    schemas.PRODUCTS.name: _flatten_products,
}


def items_array(orders_df: DataFrame) -> Column:
    """Return `items` as an array of structs, or null where it is not a list."""
    if isinstance(orders_df.schema["items"].dataType, ArrayType):
        return col("items")
    if _PARSED_FIELD in orders_df.columns:
        return col(_PARSED_FIELD)
    return record_text.parse_record_list(col("items").cast("string"), ITEM_FIELDS)


def _unnest_fields(
    rows: DataFrame, column_name: str, fields: Sequence[str]
) -> DataFrame:
    """Extract nested fields into top-level columns. A missing or unparseable record yields nulls and a warning."""
    nested = col(column_name)
    if isinstance(rows.schema[column_name].dataType, StructType):
        rows = rows.withColumn("restored", nested)
    elif _PARSED_FIELD in rows.columns:
        rows = rows.withColumnRenamed(_PARSED_FIELD, "restored")
    else:
        rows = with_computed(
            rows, restored=record_text.parse_record(nested.cast("string"), fields)
        )
    parsed = col("restored")
    available_fields = rows.schema["restored"].dataType.names
    warning = when(nested.isNull(), f"{column_name}: missing").when(
        parsed.isNull(), f"{column_name}: unreadable"
    )
    unnested_columns = {
        field: parsed[field] if field in available_fields else lit(None).cast("string")
        for field in fields
    }
    return rows.withColumns({**unnested_columns, "warning": warning})


def _cast_numeric_columns(
    rows: DataFrame,
    column_names: Sequence[str],
    schema: StructType,
    default: int | None = None,
) -> DataFrame:
    """Cast columns to their numeric types in `schema`, marking rows with an invalid value as rejected.

    Nulls are replaced with `default`. Without a default, rows with a null are rejected too.
    """
    parsed_columns = {
        f"{name}_parsed": _as_number(rows, name, schema[name].dataType)
        for name in column_names
    }
    cast_columns, rejection_reasons = {}, []
    for name in column_names:
        raw_value = col(name)
        parsed_value = col(f"{name}_parsed")
        cast_columns[name] = coalesce(parsed_value, lit(default))
        if default is None:
            rejection_reasons.append(when(raw_value.isNull(), f"{name}: missing"))
        rejection_reasons.append(
            when(raw_value.isNotNull() & parsed_value.isNull(), f"{name}: bad_number")
        )
    return with_computed(rows, **parsed_columns).withColumns(
        {**cast_columns, "rejection": coalesce(*rejection_reasons)}
    )


def _as_number(rows: DataFrame, column_name: str, target_type: DataType) -> Column:
    value = col(column_name)
    if rows.schema[column_name].dataType == target_type:
        return (
            when(numbers.is_finite(value), value)
            if target_type == schemas.QUANTITY
            else value
        )
    text = value.cast("string")
    if isinstance(target_type, DecimalType):
        return numbers.to_decimal(text, target_type)
    return (
        numbers.to_count(text)
        if target_type == schemas.COUNT
        else numbers.to_double(text)
    )
