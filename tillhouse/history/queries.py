"""Change-tracking jobs that run on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.history import changes, merges
from tillhouse.sinks.files import write_table
from tillhouse.sources.tables import read_scan_pages
from tillhouse.workspace import new_run_path


def change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents added, removed or changed between consecutive scans."""
    return changes.build_change_feed(read_scan_pages(spark, data_dir))


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the attributes that were added, were removed or changed type between consecutive scans."""
    return changes.detect_schema_drift(read_scan_pages(spark, data_dir))


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a table of each product's prices and the scans for which each price was valid."""
    return write_table(
        changes.build_price_history(read_scan_pages(spark, data_dir)),
        new_run_path(spark, "price_history"),
    )


def merged_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the order scans sequentially into a new keyed table and return it."""
    table = merges.orders_table(spark, new_run_path(spark, "orders"))
    merges.merge_order_scans(read_scan_pages(spark, data_dir), table)
    return table.read()
