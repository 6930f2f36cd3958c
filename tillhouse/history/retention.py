"""Data retention: purge inactive customers while preserving rows that other customers' orders reference."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, every, struct

from tillhouse.functions.columns import quoted
from tillhouse.functions.times import utc_start_of_day
from tillhouse.operators.joins import (
    broadcast_if_small,
    checkpoint_with_size,
    lookup_join,
    materialise_for_lookup,
)
from tillhouse.operators.unnest import explode_valid_order_products
from tillhouse.schemas import CUSTOMER_KEY, ORDER_KEY
from tillhouse.sinks.versioned_tables import VersionedTables

log = logging.getLogger(__name__)

ORDERS = "orders"
BILLING = "billing"
BRIDGE = "bridge"


def find_expired_customers(orders: DataFrame, cutoff: date) -> DataFrame:
    """Return customers whose latest order predates `cutoff` (UTC). Customers with no dated orders never expire."""
    return (
        orders.dropna(subset=CUSTOMER_KEY)
        .groupBy(*CUSTOMER_KEY)
        .agg(F.max("created_at").alias("last_order_at"))
        .filter(col("last_order_at") < utc_start_of_day(cutoff))
    )


def purge_inactive_customers(tables: VersionedTables, cutoff: date) -> list[str]:
    """Delete expired customers from the nested `orders`, `billing` and order-to-product `bridge` tables.

    All of their orders are deleted. An invoice is deleted if only those orders use its order key, and a bridge row if
    no retained order references it. The orders table determines what to delete and is rewritten last, so an
    interrupted purge can safely be rerun. Nothing is written if no customer has expired.

    Returns directories from other runs that may still contain purged rows. Delete them to complete the purge.
    """
    orders = tables.read(ORDERS)
    expired, expired_bytes = checkpoint_with_size(
        find_expired_customers(orders, cutoff)
    )
    if expired_bytes:
        expired = broadcast_if_small(expired, expired_bytes)
        retained_orders = _anti_join(orders, expired, CUSTOMER_KEY)
        tables.replace(
            BILLING,
            _anti_join(
                tables.read(BILLING),
                _get_order_keys_to_purge(orders, expired),
                ORDER_KEY,
            ),
        )
        tables.replace(
            BRIDGE, _filter_referenced_pairs(tables.read(BRIDGE), retained_orders)
        )
        tables.replace(ORDERS, retained_orders)

    leftover_paths = tables.leftovers(ORDERS, BILLING, BRIDGE)
    for path in leftover_paths:
        log.warning(
            "Another run wrote %s, which may hold erased rows. Delete it to complete the purge",
            path,
        )
    return leftover_paths


def _get_order_keys_to_purge(orders: DataFrame, expired: DataFrame) -> DataFrame:
    """Return the order keys used only by expired customers. Partial aggregation prevents skew from hot keys."""
    return materialise_for_lookup(
        lookup_join(orders.select(*ORDER_KEY, "user_id"), expired, CUSTOMER_KEY)
        .groupBy(*ORDER_KEY)
        .agg(every(col("last_order_at").isNotNull()).alias("erased"))
        .filter("erased")
        .select(*ORDER_KEY)
    )


def _filter_referenced_pairs(bridge: DataFrame, orders: DataFrame) -> DataFrame:
    # Joining on a struct is null-safe, so null order ids match each other.
    join_key = struct("order_id", "product_id").alias("_pair")
    referenced_pairs = explode_valid_order_products(orders).select(join_key).distinct()
    return lookup_join(
        bridge.select("*", join_key), referenced_pairs, ["_pair"], "left_semi"
    ).drop("_pair")


def _anti_join(
    df: DataFrame, excluded_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    return lookup_join(df, excluded_df, join_keys, "left_anti").select(
        *map(quoted, df.columns)
    )
