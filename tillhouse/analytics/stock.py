"""Inventory analytics: days of cover, valuation, stock levels at order time and unsold products."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    greatest,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)

from tillhouse.analytics.products import get_list_prices
from tillhouse.functions.numbers import is_finite
from tillhouse.functions.times import utc_start_of_day, parse_timestamp
from tillhouse.operators.joins import as_of_join, lookup_join
from tillhouse.operators.unnest import explode_product_ids
from tillhouse.plans.views import LOW_STOCK_LIMIT
from tillhouse.schemas import PRODUCT_KEY


def stock_reject_reason() -> Column:
    """Return an inventory row's reject reason (`no_key` or `no_stock_level`), or null if the row is valid."""
    stock = col("stock_available")
    return when(col("tenant_id").isNull() | col("product_id").isNull(), "no_key").when(
        stock.isNull() | ~is_finite(stock), "no_stock_level"
    )


def latest_first_sort_key() -> Column:
    """Return a sort key that orders a product's records from latest to oldest.

    Records with a missing or unparseable timestamp sort last. Ties are broken by lowest stock (the conservative
    choice), then by ascending raw timestamp string, so the result is deterministic regardless of arrival order.
    """
    return struct(
        col("updated_at").isNull().alias("undated"),
        (-unix_micros("updated_at")).alias("age"),
        "stock_available",
        col("last_update").isNull().alias("blank"),
        "last_update",
    )


def get_valid_stock_readings(inventory: DataFrame) -> DataFrame:
    """Return the valid inventory rows, with `last_update` parsed into an `updated_at` timestamp."""
    updated_at = parse_timestamp(col("last_update")).alias("updated_at")
    return inventory.filter(stock_reject_reason().isNull()).select(
        *PRODUCT_KEY, "stock_available", "last_update", updated_at
    )


def get_current_stock(inventory: DataFrame) -> DataFrame:
    """Return the latest stock reading for each product. Also supports streaming DataFrames."""
    return (
        get_valid_stock_readings(inventory)
        .groupBy(*PRODUCT_KEY)
        .agg(F.min(latest_first_sort_key()).alias("current"))
        .select(
            *PRODUCT_KEY,
            "current.stock_available",
            "current.last_update",
            timestamp_micros(-col("current.age")).alias("updated_at"),
        )
    )


def compute_low_stock_cover(
    inventory: DataFrame,
    orders: DataFrame,
    today: date,
    days: int = 30,
    threshold: float = LOW_STOCK_LIMIT,
) -> DataFrame:
    """Compute days of cover for each low-stock inventory row from the units sold in the `days` before `today`."""
    created_at = col("created_at")
    recent_orders = orders.filter(
        (created_at >= utc_start_of_day(today - timedelta(days=days)))
        & (created_at < utc_start_of_day(today))
    )
    demand = (
        explode_product_ids(recent_orders, "tenant_id")
        .groupBy(*PRODUCT_KEY)
        .agg(count("*").alias("units_sold"))
    )
    return lookup_join(
        inventory.filter(col("stock_available") < threshold), demand, PRODUCT_KEY
    ).select(
        *PRODUCT_KEY,
        "stock_available",
        zeroifnull("units_sold").alias("units_sold"),
        (_units_on_hand() * days / col("units_sold")).alias("days_of_cover"),
    )


def compute_inventory_valuation(inventory: DataFrame, products: DataFrame) -> DataFrame:
    """Compute the value of each tenant's current stock at list prices, and count its products with no list price."""
    return (
        get_current_stock(inventory)
        .join(get_list_prices(products), PRODUCT_KEY, "left")
        .groupBy("tenant_id")
        .agg(
            count("*").alias("products"),
            count_if(col("list_price").isNull()).alias("unpriced"),
            F.sum(_units_on_hand()).alias("units"),
            zeroifnull(F.sum(_units_on_hand() * col("list_price"))).alias(
                "stock_value"
            ),
        )
    )


def compute_stock_at_order_time(orders: DataFrame, inventory: DataFrame) -> DataFrame:
    """Count each product's units sold with a known stock level at order time, and those sold when it was 0 or less."""
    sales = explode_product_ids(orders, "tenant_id", col("created_at").alias("at"))
    # The as-of join breaks timestamp ties by greatest value, so negate the level to select the lowest stock.
    stock_history = get_valid_stock_readings(inventory).select(
        *PRODUCT_KEY,
        col("updated_at").alias("at"),
        (-col("stock_available")).alias("shortfall"),
    )
    stock = -col("shortfall")
    return (
        as_of_join(sales, stock_history, PRODUCT_KEY, "at")
        .groupBy(*PRODUCT_KEY)
        .agg(
            count("*").alias("units_sold"),
            count_if(stock <= 0).alias("units_without_stock"),
            F.min(stock).alias("lowest_stock"),
        )
    )


def find_unsold_products(
    products: DataFrame, orders: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Return each tenant's catalog products with no sales, flagging those with any positive stock reading."""
    sold_products = explode_product_ids(orders, "tenant_id").distinct()
    stock_flags = (
        get_valid_stock_readings(inventory)
        .groupBy(*PRODUCT_KEY)
        .agg(bool_or(col("stock_available") > 0).alias("stocked"))
    )
    return (
        get_list_prices(products)
        .join(sold_products, PRODUCT_KEY, "left_anti")
        .join(stock_flags, PRODUCT_KEY, "left")
        .fillna({"stocked": False})
    )


def _units_on_hand() -> Column:
    return greatest("stock_available", lit(0.0))
