"""Predefined warehouse loads. Each loads a new warehouse from a data directory and queries the result."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, json_tuple, lit

from tillhouse import schemas
from tillhouse.operators.frames import union_all, cast_decimals_to_double
from tillhouse.plans import load
from tillhouse.plans.refresh import refresh_all
from tillhouse.schemas import Constraints, ForeignKey, Target
from tillhouse.sinks.lake import Lake
from tillhouse.sinks.warehouse import CatalogWarehouse
from tillhouse.sources.catalog import Catalog
from tillhouse.sources.tables import (
    read_result_pages,
    read_scan_pages,
    read_source,
    read_text_source,
)
from tillhouse.workspace import new_run_path

# The products table with typical relational database constraints.
CONSTRAINED_PRODUCTS = replace(
    schemas.PRODUCTS,
    constraints=Constraints(
        not_null=("price",),
        max_chars={"name": 255, "description": 255},
        below={"price": 1_000_000},
        key=("tenant_id", "product_id"),
        prefer_lowest=("price",),
    ),
)

_ORDER_FOREIGN_KEY = ForeignKey(
    ("order_id",), schemas.ORDERS.name, ("order_id",), "no_order"
)
_PRODUCT_FOREIGN_KEY = ForeignKey(
    ("product_id",), schemas.PRODUCTS.name, ("product_id",), "no_product"
)

# All six tables, with primary keys and foreign keys to their parent tables.
LINKED_TARGETS = [
    replace(target, constraints=Constraints(key=primary_key, references=foreign_keys))
    for target, primary_key, foreign_keys in [
        (schemas.REPORTS, ("report_id",), ()),
        (schemas.ORDERS, ("order_id",), ()),
        (schemas.PRODUCTS, ("product_id",), ()),
        (schemas.BILLING, ("invoice_id",), (_ORDER_FOREIGN_KEY,)),
        (schemas.INVENTORY, ("product_id",), (_PRODUCT_FOREIGN_KEY,)),
        (
            schemas.ORDER_PRODUCTS,
            ("order_id", "product_id"),
            (_ORDER_FOREIGN_KEY, _PRODUCT_FOREIGN_KEY),
        ),
    ]
]


def load_nested_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all six tables from the five nested tables, and return their statuses, row counts and control totals."""
    catalog = Catalog.for_run(spark, "sources")
    warehouse = CatalogWarehouse.for_run(spark)

    def register_and_read(source: str) -> DataFrame:
        catalog.register_source(data_dir, source)
        return catalog.table(schemas.get_catalog_table_name(source))

    results_df = load.results_to_dataframe(
        spark, load.load_warehouse(register_and_read, warehouse)
    )
    return (
        results_df.drop("rows_loaded")
        .join(load.compute_control_totals(warehouse), "target")
        .select(
            "target", "status", "rows_read", "rows_loaded", "rows_rejected", "total"
        )
    )


def load_text_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all six tables from paginated text results, and return their control totals."""
    warehouse = CatalogWarehouse.for_run(spark)
    load.raise_on_failure(
        load.load_from_result_pages(read_result_pages(spark, data_dir), warehouse)
    )
    return load.compute_control_totals(warehouse)


def load_newest_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the lake, catalog, views and warehouse from the latest scans, and return the control totals."""
    lake = Lake(spark, new_run_path(spark, "lake"))
    catalog = Catalog.for_run(spark, "lake_catalog")
    warehouse = CatalogWarehouse.for_run(spark)
    load.raise_on_failure(
        refresh_all(read_scan_pages(spark, data_dir), lake, catalog, warehouse)
    )
    return load.compute_control_totals(warehouse)


def load_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the reports from text records, extracting both totals from the nested text."""
    return _load_text(spark, data_dir, schemas.REPORTS)


def load_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the invoices from text records, extracting the payment method and amount from the nested text."""
    return _load_text(spark, data_dir, schemas.BILLING)


def load_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the inventory from text records, rejecting rows whose stock level is not a number."""
    return _load_text(spark, data_dir, schemas.INVENTORY)


def load_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the products from text records, rejecting rows whose price is not a number."""
    return _load_text(spark, data_dir, schemas.PRODUCTS)


def load_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one header per order from text records, even if its items are missing or malformed."""
    return _load_text(spark, data_dir, schemas.ORDERS)


def load_order_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the order-to-product bridge table from text records, plus order headers to flag unparseable item lists."""
    return _load_text(spark, data_dir, schemas.ORDER_PRODUCTS, schemas.ORDERS)


def load_constrained_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load products with constraints enforced, and return each row's outcome: `loaded` or the violated constraint."""
    target = CONSTRAINED_PRODUCTS
    warehouse = CatalogWarehouse.for_run(spark, [target])
    warehouse.load(target, read_source(spark, data_dir, "products"))
    output_columns = ["tenant_id", "product_id", "price"]
    loaded_df = warehouse.read(target.name).select(
        *output_columns, lit("loaded").alias("outcome")
    )
    return cast_decimals_to_double(
        loaded_df.union(
            warehouse.refused(target.name).select(*output_columns, "reason")
        )
    )


def load_linked_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all six tables with primary and foreign keys enforced, and return each candidate row's key and outcome."""
    warehouse = CatalogWarehouse.for_run(spark, LINKED_TARGETS)
    results = load.load_warehouse(
        lambda source: read_source(spark, data_dir, source), warehouse, LINKED_TARGETS
    )
    load.raise_on_failure(results)

    def read_outcomes(target: Target) -> DataFrame:
        primary_key = target.constraints.key
        outcome_dfs = [
            warehouse.read(target.name).select(
                *primary_key, lit("loaded").alias("reason")
            ),
            warehouse.refused(target.name)
            .select(*primary_key, "reason")
            .replace("null_value", "invalid", "reason"),
        ]
        # Skip the bridge table's rejections: they are order items that never became bridge rows.
        if not target.distinct:
            rejected_df = warehouse.issues(target.name).filter(
                col("outcome") == "rejected"
            )
            outcome_dfs.append(
                rejected_df.select(
                    json_tuple("record", *primary_key), lit("invalid")
                ).toDF(*primary_key, "reason")
            )
        linked_product = (
            col(primary_key[1]) if len(primary_key) > 1 else lit(None).cast("string")
        )
        return union_all(outcome_dfs).select(
            lit(target.name), primary_key[0], linked_product, "reason"
        )

    output_columns = ["target", "record_id", "linked_product", "outcome"]
    return union_all(
        read_outcomes(target).toDF(*output_columns) for target in LINKED_TARGETS
    )


def _load_text(
    spark: SparkSession, data_dir: str, target: Target, *extra_targets: Target
) -> DataFrame:
    targets = [target, *extra_targets]
    warehouse = CatalogWarehouse.for_run(spark, targets)
    results = load.load_warehouse(
        lambda source: read_text_source(spark, data_dir, source), warehouse, targets
    )
    load.raise_on_failure(results)
    return cast_decimals_to_double(warehouse.read(target.name))
