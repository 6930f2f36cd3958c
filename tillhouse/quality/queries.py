"""Data quality audit queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse import schemas
from tillhouse.plans.flatten import flatten
from tillhouse.quality import documents, tables, text_records
from tillhouse.sinks.files import write_table
from tillhouse.sources import result_pages
from tillhouse.sources.tables import (
    read_result_pages,
    read_scan_pages,
    read_source,
    read_sources,
    read_text_source,
)
from tillhouse.workspace import new_run_path


def page_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each scan page to identify unreadable and empty pages before ingestion."""
    return documents.summarise_pages(read_scan_pages(spark, data_dir))


def document_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's leaf values and their paths, decoded without a schema."""
    return documents.extract_leaf_values(read_scan_pages(spark, data_dir))


def payload_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each table's payloads to dotted column names."""
    return documents.flatten_payloads(read_scan_pages(spark, data_dir))


def document_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each table's union schema, with attribute types and missing-value counts."""
    return documents.infer_union_schema(read_scan_pages(spark, data_dir))


def creation_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parse counts and time range of each scan's creation timestamps."""
    return documents.profile_creation_times(read_scan_pages(spark, data_dir))


def result_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per cell of the paginated query results, with its column name."""
    return result_pages.explode_cells(read_result_pages(spark, data_dir))


def payment_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all fields from each invoice's key=value payment text, regardless of key name."""
    return text_records.extract_payment_fields(
        read_text_source(spark, data_dir, "billing")
    )


def restored_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each order's items from text."""
    return text_records.parse_order_items(read_text_source(spark, data_dir, "orders"))


def json_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the reports whose data is serialised as JSON."""
    return text_records.parse_json_reports(read_text_source(spark, data_dir, "reports"))


def orders_without_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose `items` text is not a list."""
    return text_records.find_orders_with_non_list_items(
        read_text_source(spark, data_dir, "orders")
    )


def stock_text_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw stock level with the parsed value or rejection reason that a load would produce."""
    return flatten(
        read_text_source(spark, data_dir, "inventory"), schemas.INVENTORY
    ).select(
        "tenant_id",
        "product_id",
        col("record.stock_available").alias("stock_text"),
        "stock_available",
        "rejection",
    )


def text_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return an audit table of text record counts by source, tenant and parse outcome."""
    sources = {
        source: read_text_source(spark, data_dir, source) for source in schemas.SOURCES
    }
    return write_table(
        text_records.count_parse_outcomes(sources), new_run_path(spark, "load_audit")
    )


def item_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid and invalid item counts per order, and write the invalid items to a table."""
    orders = read_source(spark, data_dir, "orders")
    write_table(tables.find_invalid_items(orders), new_run_path(spark, "invalid_items"))
    return tables.check_item_validity(orders)


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in all five source tables."""
    return tables.find_duplicate_keys(read_sources(spark, data_dir))


def link_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check referential integrity from invoices to orders, and from order items and inventory to products."""
    return tables.check_referential_integrity(
        read_sources(spark, data_dir, "billing", "orders", "inventory", "products")
    )


def text_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every text column to help choose warehouse column sizes and constraints."""
    return tables.profile_text_columns(read_sources(spark, data_dir))
