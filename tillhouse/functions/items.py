"""Expressions on an order's `items`, where each element is one unit sold."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, array_size, coalesce, lit, when, zeroifnull
from pyspark.sql.types import DecimalType

from tillhouse.schemas import MONEY

_MONEY_SUM_TYPE = DecimalType(MONEY.precision + 10, MONEY.scale)


def is_present(identifier: Column) -> Column:
    """Return whether an ID is neither null nor empty."""
    return identifier.isNotNull() & (identifier != "")


def item_reject_reason(item: Column) -> Column:
    """Return `no_product`, `no_price`, or null if valid. Any non-null price passes, even if zero or malformed."""
    return when(~is_present(item["product_id"]), "no_product").when(
        item["price"].isNull(), "no_price"
    )


def valid_product_ids(items: Column) -> Column:
    """Return the product IDs of the valid items, preserving order and duplicates."""
    return F.filter(items, lambda item: item_reject_reason(item).isNull())["product_id"]


def items_total(items: Column) -> Column:
    """Return the exact sum of the item prices, or 0 if there are none."""
    return zeroifnull(
        aggregate(
            items["price"],
            lit(0).cast(_MONEY_SUM_TYPE),
            lambda total, price: coalesce((total + price).cast(_MONEY_SUM_TYPE), total),
        )
    )


def item_count(items: Column) -> Column:
    """Count the items, including nulls. Uses only the price field so that product IDs can be pruned from the scan."""
    return zeroifnull(array_size(items["price"]))
