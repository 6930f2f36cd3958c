"""Incremental merges into keyed tables: orders from successive full scans, and stock from inventory batches."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, struct, when, zeroifnull

from tillhouse.analytics.stock import (
    get_current_stock,
    latest_first_sort_key,
    stock_reject_reason,
)
from tillhouse.schemas import ORDER_KEY, PRODUCT_KEY
from tillhouse.sinks.keyed_table import KeyedTable
from tillhouse.sources.scan_pages import (
    extract_attribute_text,
    get_latest_documents,
    filter_pages,
    iter_scan_numbers,
)
from tillhouse.workspace import checkpointed

ORDER_VALUE_COLUMNS = ("user_id", "status")


def orders_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the orders table, versioned by scan number, with one row per order including soft-deleted ones."""
    return KeyedTable(
        spark,
        folder,
        "tenant_id string, order_id string, user_id string, status string,"
        " first_scan int, last_scan int, updates int, is_deleted boolean",
        ORDER_KEY,
    )


def merge_order_scans(pages: DataFrame, table: KeyedTable) -> None:
    """Merge unprocessed order scans into the table, oldest first. Pages of already merged scans are not parsed."""
    for scan_no in iter_scan_numbers(filter_pages(pages, "orders")):
        if not table.has_version(scan_no):
            table.replace(
                _merge_scan(table.read(), filter_pages(pages, "orders", scan_no)),
                scan_no,
            )


def _merge_scan(existing: DataFrame, pages: DataFrame) -> DataFrame:
    incoming = get_latest_documents(
        pages,
        now=struct(
            *[extract_attribute_text(name).alias(name) for name in ORDER_VALUE_COLUMNS]
        ),
    )
    incoming = incoming.select(
        "tenant_id", col("document_id").alias("order_id"), "scan_no", "now"
    )
    in_scan = col("scan_no").isNotNull()
    is_updated = (
        in_scan
        & col("first_scan").isNotNull()
        & (col("now") != struct(*ORDER_VALUE_COLUMNS))
    )

    def get_latest_value(name: str) -> Column:
        return when(in_scan, col("now")[name]).otherwise(col(name)).alias(name)

    return existing.join(incoming, ORDER_KEY, "full").select(
        "tenant_id",
        "order_id",
        *map(get_latest_value, ORDER_VALUE_COLUMNS),
        coalesce("first_scan", "scan_no").alias("first_scan"),
        coalesce("scan_no", "last_scan").alias("last_scan"),
        (zeroifnull("updates") + is_updated.cast("int")).alias("updates"),
        (~in_scan).alias("is_deleted"),
    )


def stock_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table holding the current stock record for each product."""
    schema = "tenant_id string, product_id string, stock_available double, last_update string, updated_at timestamp"
    return KeyedTable(spark, folder, schema, PRODUCT_KEY, ordered=True)


def upsert_stock(batch: DataFrame, table: KeyedTable, rejects_folder: str) -> None:
    """Upsert a batch of inventory rows, writing only those that are newer than the existing records.

    Late and replayed records therefore have no effect. Invalid rows are appended to `rejects_folder` with a reason.
    """
    batch.withColumn("reason", stock_reject_reason()).dropna(
        subset=["reason"]
    ).write.parquet(rejects_folder, "append")

    incoming = checkpointed(get_current_stock(batch))
    existing = table.read(keys=incoming).select(
        *PRODUCT_KEY, latest_first_sort_key().alias("to_beat")
    )
    existing_sort_key = col("to_beat")
    upserts = incoming.join(existing, PRODUCT_KEY, "left").filter(
        existing_sort_key.isNull() | (latest_first_sort_key() < existing_sort_key)
    )
    table.upsert(upserts, (table.version() or 0) + 1)
