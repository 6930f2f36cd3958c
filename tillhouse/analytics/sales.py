"""Sales metrics by product, day and tenant. Orders are neither filtered by status nor deduplicated."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count_distinct,
    count_if,
    date_from_unix_date,
    date_sub,
    desc,
    desc_nulls_last,
    explode,
    lead,
    sequence,
    unix_date,
    when,
    zeroifnull,
)

from tillhouse.analytics.products import get_catalog_entries
from tillhouse.functions.items import is_present, item_count, items_total
from tillhouse.functions.times import utc_date, utc_month
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ordering import RunningSum, top_n_per_group, with_running_sums
from tillhouse.operators.unnest import explode_order_lines
from tillhouse.plans.views import LOW_STOCK_LIMIT
from tillhouse.schemas import PRODUCT_KEY
from tillhouse.workspace import checkpointed

# A product is class A (or else B) if higher-ranked products account for less than this percentage of total revenue.
CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95


def build_order_line_facts(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Return one row per line item with the price paid, enriched with the catalog name and list price."""
    order_lines = explode_order_lines(
        orders,
        "tenant_id",
        "order_id",
        "user_id",
        utc_date(col("created_at")).alias("order_day"),
    )
    return lookup_join(order_lines, get_catalog_entries(products), PRODUCT_KEY).select(
        *order_lines.columns,
        "name",
        "list_price",
        (col("list_price") - col("price")).alias("discount"),
    )


def get_top_products(
    orders: DataFrame, products: DataFrame, count: int = 10
) -> DataFrame:
    """Return each tenant's top `count` products by units sold, with their names and share of the tenant's units."""
    product_sales = checkpointed(
        explode_order_lines(orders.dropna(subset=["tenant_id"]), "tenant_id")
        .filter(is_present(col("product_id")))
        .groupBy(*PRODUCT_KEY)
        .agg(F.count("*").alias("total_sold"), F.sum("price").alias("total_revenue"))
    )
    sort_cols = [
        desc("total_sold"),
        desc_nulls_last("total_revenue"),
        asc("product_id"),
    ]
    tenant_units = product_sales.groupBy("tenant_id").agg(
        F.sum("total_sold").alias("tenant_units")
    )
    product_names = products.groupBy(*PRODUCT_KEY).agg(F.min("name").alias("name"))
    return (
        top_n_per_group(product_sales, ["tenant_id"], sort_cols, count, "sales_rank")
        .join(tenant_units, "tenant_id")
        .join(product_names, PRODUCT_KEY, "left")
        .withColumn("unit_share", col("total_sold") / col("tenant_units"))
        .select(
            "tenant_id",
            "sales_rank",
            "product_id",
            "name",
            "total_sold",
            "total_revenue",
            "unit_share",
        )
    )


def classify_products_by_revenue(orders: DataFrame) -> DataFrame:
    """Return the revenue rank, cumulative revenue share and ABC class of each product with positive revenue."""
    product_revenue = checkpointed(
        explode_order_lines(orders)
        .filter(is_present(col("product_id")))
        .groupBy("product_id")
        .agg(F.sum("price").alias("revenue"))
        .filter(col("revenue") > 0)
    )
    ranked = with_running_sums(
        product_revenue,
        [desc("revenue"), asc("product_id")],
        revenue_rank=RunningSum(),
        to_here=RunningSum("revenue"),
    ).withColumn("total", product_revenue.select(F.sum("revenue")).scalar())

    scaled_prior_revenue = (col("to_here") - col("revenue")) * 100
    total = col("total")
    abc_class = (
        when(scaled_prior_revenue < total * CLASS_A_PERCENT, "A")
        .when(scaled_prior_revenue < total * CLASS_B_PERCENT, "B")
        .otherwise("C")
    )
    cumulative_share = col("to_here").cast("double") / total.cast("double")
    return ranked.select(
        "product_id",
        "revenue",
        "revenue_rank",
        cumulative_share.alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def compute_daily_trend(orders: DataFrame) -> DataFrame:
    """Compute daily order counts and revenue per tenant, with 7-day rolling and cumulative revenue.

    Missing dates between a tenant's first and last order are zero-filled. Orders are pre-aggregated by day, so
    each window partition has only one row per calendar day, even for the largest tenant.
    """
    daily_totals = (
        orders.dropna(subset=["tenant_id", "created_at"])
        .groupBy("tenant_id", utc_date(col("created_at")).alias("busy_day"))
        .agg(
            F.count("*").alias("order_count"),
            F.sum(items_total(col("items"))).alias("revenue"),
        )
    )
    next_order_day = lead("busy_day").over(
        Window.partitionBy("tenant_id").orderBy("busy_day")
    )
    has_orders = col("order_day") == col("busy_day")
    gap_filled = (
        daily_totals.withColumn(
            "quiet_until", coalesce(date_sub(next_order_day, 1), "busy_day")
        )
        .withColumn(
            "day_no", explode(sequence(unix_date("busy_day"), unix_date("quiet_until")))
        )
        .withColumn("order_day", date_from_unix_date("day_no"))
        .select(
            "tenant_id",
            "order_day",
            *[
                when(has_orders, col(name)).otherwise(0).alias(name)
                for name in ("order_count", "revenue")
            ],
        )
    )
    tenant_window = Window.partitionBy("tenant_id").orderBy("order_day")
    return gap_filled.select(
        "*",
        F.sum("revenue").over(tenant_window.rowsBetween(-6, 0)).alias("revenue_7d"),
        F.sum("revenue")
        .over(tenant_window.rowsBetween(Window.unboundedPreceding, 0))
        .alias("revenue_to_date"),
    )


def reconcile_reports(reports: DataFrame, orders: DataFrame) -> DataFrame:
    """Compare reported sales and item counts against order totals for each tenant and month."""
    key_cols = ["tenant_id", utc_month(col("created_at")).alias("sales_month")]
    report_totals = reports.dropna(subset=["tenant_id", "created_at"]).select(
        *key_cols,
        col("data.total_sales").alias("reported_sales"),
        col("data.total_items").alias("reported_items"),
    )
    order_totals = orders.dropna(subset=["tenant_id", "created_at"]).select(
        *key_cols,
        items_total(col("items")).alias("ordered_sales"),
        item_count(col("items")).alias("ordered_items"),
    )
    metric_names = [
        "reported_sales",
        "ordered_sales",
        "reported_items",
        "ordered_items",
    ]
    return (
        union_all([report_totals, order_totals])
        .groupBy("tenant_id", "sales_month")
        .agg(*[zeroifnull(F.sum(name)).alias(name) for name in metric_names])
        .withColumn("sales_gap", col("reported_sales") - col("ordered_sales"))
        .withColumn(
            "agrees",
            (col("sales_gap") == 0) & (col("reported_items") == col("ordered_items")),
        )
    )


def build_tenant_scorecard(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row of summary metrics per tenant. Each source is aggregated separately to avoid join fan-out."""
    metrics_by_source = {
        "reports": {"reported_sales": F.sum("data.total_sales")},
        "orders": {
            "order_count": F.count("*"),
            "buyers": count_distinct("user_id"),
            "order_revenue": F.sum(items_total(col("items"))),
        },
        "billing": {
            "paid_amount": F.sum(
                when(col("status") == "PAID", col("payment_details.amount"))
            )
        },
        "inventory": {
            "low_stock_rows": count_if(col("stock_available") < LOW_STOCK_LIMIT)
        },
        "products": {"products": count_distinct("product_id")},
    }
    source_aggregates = union_all(
        sources[source]
        .groupBy("tenant_id")
        .agg(*[agg_expr.alias(name) for name, agg_expr in metrics.items()])
        for source, metrics in metrics_by_source.items()
    )
    metric_names = [name for metrics in metrics_by_source.values() for name in metrics]
    return source_aggregates.groupBy("tenant_id").agg(
        *[zeroifnull(F.sum(name)).alias(name) for name in metric_names]
    )
