"""The five standard reports, each defined once and usable as a query or as a persistent view.

They read the nested source tables directly, bypassing the load's defaults, item validation and deduplication.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillhouse.schemas import get_catalog_table_name
from tillhouse.session import run_concurrently
from tillhouse.sources.catalog import Catalog

LOW_STOCK_LIMIT = 50


@dataclass(frozen=True)
class View:
    """A report over one source table, referenced in its SQL by the `{source}` placeholder."""

    name: str
    source: str
    sql: str

    def over(self, source_df: DataFrame) -> DataFrame:
        """Run the report query against any DataFrame with the source table's columns."""
        return source_df.sparkSession.sql(self.sql, source=source_df)

    def deploy(self, catalog: Catalog) -> DataFrame:
        """Create or replace the view over the catalog's source table, and return it."""
        catalog.create_view(
            self.name,
            self.sql.format(
                source=catalog.identifier(get_catalog_table_name(self.source))
            ),
        )
        return catalog.table(self.name)


SALES_SUMMARY = View(
    "api_sales_summary",
    "reports",
    """
    SELECT tenant_id, sum(data.total_sales) AS total_sales, sum(data.total_items) AS total_items
    FROM {source}
    GROUP BY tenant_id
    ORDER BY total_sales DESC NULLS LAST, tenant_id NULLS LAST
    """,
)


def low_inventory_view(threshold: float = LOW_STOCK_LIMIT) -> View:
    """Build the view of inventory with stock below `threshold`.

    The tie-breakers let the sort spread a skewed stock level, such as 0, across many tasks.
    """
    return View(
        "low_inventory_products",
        "inventory",
        f"""
        SELECT product_name, tenant_id, stock_available, last_update
        FROM {{source}}
        WHERE stock_available < {float(threshold)}
        ORDER BY stock_available, tenant_id NULLS LAST, product_name NULLS LAST, last_update NULLS LAST
        """,
    )


LOW_INVENTORY = low_inventory_view()

BILLING_SUMMARY = View(
    "billing_status_summary",
    "billing",
    """
    SELECT status, count(*) AS total_transactions, sum(payment_details.amount) AS total_amount
    FROM {source}
    GROUP BY status
    ORDER BY total_amount DESC NULLS LAST, status NULLS LAST
    """,
)

TOP_SELLERS = View(
    "top_selling_products",
    "orders",
    """
    SELECT product_id, count(product_id) AS total_sold, sum(price) AS total_revenue
    FROM (SELECT inline(items) FROM {source})
    GROUP BY product_id
    ORDER BY total_sold DESC, product_id NULLS LAST
    """,
)

PRICE_LIST = View(
    "products_by_tenant",
    "products",
    """
    SELECT tenant_id, product_id, name, description, price
    FROM {source}
    ORDER BY tenant_id NULLS LAST, price DESC NULLS LAST, product_id NULLS LAST
    """,
)

VIEWS = (SALES_SUMMARY, LOW_INVENTORY, BILLING_SUMMARY, TOP_SELLERS, PRICE_LIST)


def deploy_views(catalog: Catalog) -> None:
    """Create or replace all five views. Deployment is idempotent."""
    run_concurrently(catalog.spark, lambda view: view.deploy(catalog), VIEWS)
