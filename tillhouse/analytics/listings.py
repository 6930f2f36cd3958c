"""Simple single-step listings and aggregations over the nested source tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, desc_nulls_last

from tillhouse import schemas
from tillhouse.operators.frames import cast_decimals_to_double
from tillhouse.operators.unnest import (
    explode_order_lines,
    explode_product_ids,
    explode_valid_order_products,
)
from tillhouse.plans.flatten import flatten
from tillhouse.sources.tables import read_source


def order_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all orders without their line items."""
    return read_source(spark, data_dir, "orders").select(
        "tenant_id", "order_id", "user_id", "status"
    )


def order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per line item, with its tenant and order IDs."""
    return cast_decimals_to_double(
        explode_order_lines(
            read_source(spark, data_dir, "orders"), "tenant_id", "order_id"
        )
    )


def order_product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct pairs of order ID and valid product ID across all tenants."""
    return explode_valid_order_products(
        read_source(spark, data_dir, "orders")
    ).distinct()


def orders_per_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order rows per status, including the null status."""
    return (
        read_source(spark, data_dir, "orders")
        .groupBy("status")
        .agg(count("*").alias("order_count"))
    )


def units_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count units sold per product. Items with a null product ID form a group with a count of 0."""
    sold_items = explode_product_ids(read_source(spark, data_dir, "orders"))
    return sold_items.groupBy("product_id").agg(count("product_id").alias("units"))


def payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all invoices with their recorded payment method and amount, preserving nulls."""
    return cast_decimals_to_double(
        read_source(spark, data_dir, "billing").select(
            "tenant_id", "invoice_id", "payment_details.*"
        )
    )


def payments_with_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all invoices with warehouse defaults applied: an empty string for a null method, 0 for a null amount."""
    flattened = flatten(read_source(spark, data_dir, "billing"), schemas.BILLING)
    return cast_decimals_to_double(
        flattened.select("tenant_id", "invoice_id", "method", "amount")
    )


def payments_by_tenant_and_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all invoices sorted by tenant, then by descending amount."""
    return payments(spark, data_dir).orderBy(
        asc_nulls_last("tenant_id"),
        desc_nulls_last("amount"),
        asc_nulls_last("invoice_id"),
    )


def amount_per_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total billed per payment method. The total is null if all of a method's amounts are null."""
    by_method = read_source(spark, data_dir, "billing").groupBy(
        "payment_details.method"
    )
    return cast_decimals_to_double(
        by_method.agg(F.sum("payment_details.amount").alias("total_amount"))
    )


def tenants_by_amount_billed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total billed per tenant, in descending order."""
    by_tenant = read_source(spark, data_dir, "billing").groupBy("tenant_id")
    totals = by_tenant.agg(F.sum("payment_details.amount").alias("total_amount"))
    return cast_decimals_to_double(
        totals.orderBy(desc_nulls_last("total_amount"), asc_nulls_last("tenant_id"))
    )


def stock_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all inventory rows sorted by ascending stock level, nulls last."""
    sort_cols = [
        asc_nulls_last(name) for name in ("stock_available", *schemas.PRODUCT_KEY)
    ]
    return read_source(spark, data_dir, "inventory").orderBy(*sort_cols)


def negative_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inventory rows with a negative stock level."""
    return read_source(spark, data_dir, "inventory").filter(col("stock_available") < 0)
