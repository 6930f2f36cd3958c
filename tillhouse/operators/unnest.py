"""Explode orders into one row per item. Duplicates are preserved, and null or empty arrays produce no rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, posexplode

from tillhouse.functions.items import valid_product_ids


def explode_order_lines(orders: DataFrame, *keep_cols: str | Column) -> DataFrame:
    """Return one row per order line with `keep_cols`, `item_no` (1-based), `product_id` and `price`."""
    items = orders.select(*keep_cols, posexplode("items").alias("index", "item"))
    item_no = (col("index") + 1).alias("item_no")
    return items.select("*", item_no, "item.product_id", "item.price").drop(
        "index", "item"
    )


def explode_product_ids(orders: DataFrame, *keep_cols: str | Column) -> DataFrame:
    """Return only `keep_cols` and `product_id` for each item, so that prices are pruned from the Parquet scan."""
    return orders.select(*keep_cols, explode("items.product_id").alias("product_id"))


def explode_valid_order_products(orders: DataFrame) -> DataFrame:
    """Return the `order_id` and `product_id` of every valid item across all tenants."""
    return orders.select(
        "order_id", explode(valid_product_ids(col("items"))).alias("product_id")
    )
