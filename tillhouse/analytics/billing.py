"""Billing reports: order reconciliation, the billing cube, and invoice aging."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_distinct,
    datediff,
    grouping_id,
    lit,
    struct,
    when,
    zeroifnull,
)

from tillhouse.functions.items import items_total
from tillhouse.functions.times import utc_date
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import lookup_join
from tillhouse.schemas import INVOICE_KEY, ORDER_KEY
from tillhouse.workspace import checkpointed

AMOUNT_COLUMN = "payment_details.amount"


def compute_order_totals(orders: DataFrame) -> DataFrame:
    """Return one row per order with the maximum total and earliest timestamp across its versions."""
    return (
        orders.dropna(subset=ORDER_KEY)
        .groupBy(*ORDER_KEY)
        .agg(
            F.max(items_total(col("items"))).alias("order_total"),
            F.min("created_at").alias("ordered_at"),
        )
    )


def reconcile_orders(orders: DataFrame, billing: DataFrame) -> DataFrame:
    """Compare each order's total with its billed amount. Invoices are deduplicated, keeping the highest amount."""
    billed_orders = (
        billing.dropna(subset=[*ORDER_KEY, "invoice_id"])
        .groupBy(*ORDER_KEY, "invoice_id")
        .agg(zeroifnull(F.max(AMOUNT_COLUMN)).alias("amount"))
        .groupBy(*ORDER_KEY)
        .agg(count("*").alias("invoices"), F.sum("amount").alias("billed"))
    )
    total = col("order_total")
    billed = col("billed")
    match_status = (
        when(total.isNull(), "no_order")
        .when(billed.isNull(), "unbilled")
        .when(billed < total, "underbilled")
        .when(billed > total, "overbilled")
        .otherwise("matched")
    )
    return (
        compute_order_totals(orders)
        .join(billed_orders, ORDER_KEY, "full")
        .select(
            *ORDER_KEY,
            total,
            zeroifnull("invoices").alias("invoices"),
            billed,
            match_status.alias("verdict")
        )
    )


def cube(billing: DataFrame) -> DataFrame:
    """Aggregate billing totals for every grouping set of tenant, status and payment method.

    `totalled` is the grouping ID, a bitmask that distinguishes subtotal nulls from null values in the data. Each
    rolled-up dimension sets one bit: 4 for tenant, 2 for status and 1 for method.

    A distinct order count over a cube shuffles every row eight times. Most orders have all their invoices in a
    single cell, so their counts are additive and can be pre-aggregated. Only orders spanning multiple cells keep
    their `order_id` for the distinct count.
    """
    dimensions = ["tenant_id", "status", "method"]
    cell = struct(*dimensions)
    invoices = billing.select(
        "tenant_id", "status", "order_id", "payment_details.*", lit(1).alias("invoices")
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("invoices", "amount")]
    orders = checkpointed(
        invoices.groupBy(
            "order_id", when(col("order_id").isNull(), cell).alias("cell_without_order")
        ).agg(
            F.min(cell).alias("cell"),
            (F.min(cell) == F.max(cell)).alias("in_one_cell"),
            *sum_exprs
        )
    )
    single_cell_df = (
        orders.filter("in_one_cell")
        .groupBy("cell")
        .agg(count("order_id").alias("orders"), *sum_exprs)
    )
    multi_cell_df = lookup_join(
        invoices,
        orders.filter(~col("in_one_cell")).select("order_id"),
        ["order_id"],
        "left_semi",
    )
    return (
        union_all(
            [
                single_cell_df.select("cell.*", "orders", "invoices", "amount"),
                multi_cell_df,
            ]
        )
        .cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("totalled"),
            F.sum("invoices").alias("total_transactions"),
            F.sum("amount").alias("total_amount"),
            (zeroifnull(F.sum("orders")) + count_distinct("order_id")).alias(
                "orders_billed"
            ),
        )
        .select(
            "totalled",
            *dimensions,
            "total_transactions",
            "total_amount",
            "orders_billed"
        )
    )


def compute_invoice_aging(billing: DataFrame, as_of_date: date) -> DataFrame:
    """Aggregate each tenant's open invoices by aging bucket. An invoice is open if all of its rows are pending."""
    age = col("age")
    age_bucket = (
        when(age.isNull(), "unknown")
        .when(age <= 30, "0-30")
        .when(age <= 60, "31-60")
        .when(age <= 90, "61-90")
        .otherwise("91+")
    )
    return (
        billing.dropna(subset=INVOICE_KEY)
        .groupBy(*INVOICE_KEY)
        .agg(
            bool_and(col("status").eqNullSafe("PENDING")).alias("is_open"),
            zeroifnull(F.max(AMOUNT_COLUMN)).alias("amount"),
            datediff(lit(as_of_date), utc_date(F.min("created_at"))).alias("age"),
        )
        .filter("is_open")
        .groupBy("tenant_id", age_bucket.alias("age_band"))
        .agg(
            count("*").alias("invoices"),
            F.sum("amount").alias("open_amount"),
            F.max(age).alias("oldest_days"),
        )
    )
