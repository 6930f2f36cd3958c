"""Standard report queries over a data directory, each read through its view."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from tillhouse.operators.frames import union_all, cast_decimals_to_double
from tillhouse.plans import views
from tillhouse.plans.views import View
from tillhouse.sources.catalog import Catalog

# The column of each view whose sum serves as a control total.
CONTROL_COLUMNS = {
    views.SALES_SUMMARY: "total_sales",
    views.LOW_INVENTORY: "stock_available",
    views.BILLING_SUMMARY: "total_amount",
    views.TOP_SELLERS: "total_revenue",
    views.PRICE_LIST: "price",
}


def sales_by_tenant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reported sales and item totals per tenant, highest sales first."""
    return _deploy_and_read_view(Catalog(spark), data_dir, views.SALES_SUMMARY)


def low_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inventory rows below the low-stock threshold, lowest stock first."""
    return _deploy_and_read_view(Catalog(spark), data_dir, views.LOW_INVENTORY)


def billing_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invoice count and total amount per status, highest amount first."""
    return _deploy_and_read_view(Catalog(spark), data_dir, views.BILLING_SUMMARY)


def best_selling_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units sold and revenue per product, most units first."""
    return _deploy_and_read_view(Catalog(spark), data_dir, views.TOP_SELLERS)


def product_price_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all products, ordered by tenant and then by descending price."""
    return _deploy_and_read_view(Catalog(spark), data_dir, views.PRICE_LIST)


def stored_sales_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales per tenant from a persistent view that other sessions can also query."""
    return _deploy_and_read_view(
        Catalog.for_run(spark, "reporting"), data_dir, views.SALES_SUMMARY
    )


def stored_low_inventory_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return low-stock inventory from a persistent view."""
    return _deploy_and_read_view(
        Catalog.for_run(spark, "reporting"), data_dir, views.LOW_INVENTORY
    )


def stored_billing_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invoice totals per status from a persistent view."""
    return _deploy_and_read_view(
        Catalog.for_run(spark, "reporting"), data_dir, views.BILLING_SUMMARY
    )


def stored_best_sellers_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return best-selling products from a persistent view."""
    return _deploy_and_read_view(
        Catalog.for_run(spark, "reporting"), data_dir, views.TOP_SELLERS
    )


def stored_price_list_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price list from a persistent view."""
    return _deploy_and_read_view(
        Catalog.for_run(spark, "reporting"), data_dir, views.PRICE_LIST
    )


def publish_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deploy all views twice to simulate a redeployment, and return each view's row count and control total."""
    catalog = Catalog.for_run(spark, "reporting")
    for _ in range(2):
        catalog.register_sources(data_dir)
        views.deploy_views(catalog)
    return union_all(
        catalog.table(view.name).select(
            lit(view.name).alias("view_name"),
            count("*").alias("row_count"),
            F.sum(column).cast("double").alias("total"),
        )
        for view, column in CONTROL_COLUMNS.items()
    )


def _deploy_and_read_view(catalog: Catalog, data_dir: str, view: View) -> DataFrame:
    catalog.register_source(data_dir, view.source)
    return cast_decimals_to_double(view.deploy(catalog))
