"""Report queries over a data directory. Monetary amounts are summed exactly and returned as doubles."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import billing, customers, estimates, products, sales, stock
from tillhouse.operators.frames import cast_decimals_to_double
from tillhouse.sinks.files import write_table
from tillhouse.sources.tables import read_source, read_sources
from tillhouse.workspace import new_run_path

# Default as-of date for reports.
REPORTING_DAY = date(2025, 1, 1)


def price_list_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the price list as globally sorted files and return the exported rows."""
    catalog = read_source(spark, data_dir, "products")
    return cast_decimals_to_double(
        products.export_price_list(catalog, new_run_path(spark, "export"))
    )


def order_line_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the order line fact table and return it."""
    facts = sales.build_order_line_facts(
        **read_sources(spark, data_dir, "orders", "products")
    )
    return cast_decimals_to_double(
        write_table(facts, new_run_path(spark, "order_lines"))
    )


def top_products_per_tenant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tenant's ten best-selling products."""
    return cast_decimals_to_double(
        sales.get_top_products(**read_sources(spark, data_dir, "orders", "products"))
    )


def product_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by revenue and assign ABC classes."""
    return cast_decimals_to_double(
        sales.classify_products_by_revenue(read_source(spark, data_dir, "orders"))
    )


def daily_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily order counts and revenue per tenant, zero-filling missing dates."""
    return cast_decimals_to_double(
        sales.compute_daily_trend(read_source(spark, data_dir, "orders"))
    )


def report_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile reported sales against order totals per tenant and month."""
    return cast_decimals_to_double(
        sales.reconcile_reports(**read_sources(spark, data_dir, "reports", "orders"))
    )


def tenant_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per tenant with metrics from all five sources."""
    return cast_decimals_to_double(
        sales.build_tenant_scorecard(read_sources(spark, data_dir))
    )


def order_invoice_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile orders against invoices to identify unbilled, misbilled, missing and correctly billed orders."""
    return cast_decimals_to_double(
        billing.reconcile_orders(**read_sources(spark, data_dir, "orders", "billing"))
    )


def billing_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return billing totals for every combination of tenant, status and payment method."""
    return cast_decimals_to_double(
        billing.cube(read_source(spark, data_dir, "billing"))
    )


def invoice_aging(
    spark: SparkSession, data_dir: str, today: date = REPORTING_DAY
) -> DataFrame:
    """Summarize each tenant's pending invoices by aging bucket."""
    return cast_decimals_to_double(
        billing.compute_invoice_aging(read_source(spark, data_dir, "billing"), today)
    )


def low_stock_cover(
    spark: SparkSession, data_dir: str, today: date = REPORTING_DAY
) -> DataFrame:
    """Return days of cover for each low-stock inventory row at the recent sales rate."""
    return stock.compute_low_stock_cover(
        **read_sources(spark, data_dir, "inventory", "orders"), today=today
    )


def inventory_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the value of each tenant's current stock at list prices."""
    return stock.compute_inventory_valuation(
        **read_sources(spark, data_dir, "inventory", "products")
    )


def stock_at_order_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the units of each product that were sold while it was out of stock."""
    return stock.compute_stock_at_order_time(
        **read_sources(spark, data_dir, "orders", "inventory")
    )


def unsold_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tenant's products that have no sales."""
    return cast_decimals_to_double(
        stock.find_unsold_products(
            **read_sources(spark, data_dir, "products", "orders", "inventory")
        )
    )


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per customer with their spend, order frequency and top product."""
    return cast_decimals_to_double(
        customers.summary(read_source(spark, data_dir, "orders"))
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer retention for each monthly cohort."""
    return customers.compute_cohort_retention(read_source(spark, data_dir, "orders"))


def estimated_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a buyer sketch per tenant and month, then estimate all distinct counts from the stored sketches."""
    sketches = estimates.build_buyer_sketches(read_source(spark, data_dir, "orders"))
    return estimates.estimate_distinct_buyers(
        write_table(sketches, new_run_path(spark, "buyer_sketches"))
    )


def estimated_invoice_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate percentiles of invoice amounts."""
    return estimates.estimate_invoice_quantiles(read_source(spark, data_dir, "billing"))


def estimated_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which products account for at least 0.1% of all units sold."""
    return estimates.find_heavy_hitters(read_source(spark, data_dir, "orders"))
