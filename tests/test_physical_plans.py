"""Tests for the physical plan properties that determine how jobs scale on a large cluster."""

import re

import pytest

from tests.comparison import get_physical_plan
from tillhouse import schemas
from tillhouse.analytics import listings
from tillhouse.analytics import queries as analytics
from tillhouse.history import queries as history
from tillhouse.plans import view_queries
from tillhouse.plans.flatten import flatten
from tillhouse.quality import queries as quality
from tillhouse.sources.scan_pages import filter_pages
from tillhouse.sources.tables import read_source, read_text_source


@pytest.mark.parametrize(
    "job",
    [
        view_queries.best_selling_products,
        quality.document_values,
        quality.result_cells,
        quality.restored_items,
        quality.link_outcomes,
        history.change_feed,
        history.schema_drift,
        analytics.stock_at_order_time,
        analytics.product_revenue_share,
        analytics.daily_sales_trend,
    ],
    ids=lambda job: job.__name__,
)
def test_jobs_use_neither_python_workers_nor_cross_joins(spark, odd_dir, job):
    assert not re.search(
        "Python|InPandas|InArrow|CartesianProduct|NestedLoop",
        get_physical_plan(job(spark, odd_dir)),
    )


@pytest.mark.parametrize("read", [read_source, read_text_source])
@pytest.mark.parametrize("target", schemas.TARGETS, ids=lambda target: target.name)
def test_flatten_avoids_shuffle_and_prunes_unused_columns(spark, odd_dir, read, target):
    flattened_df = flatten(read(spark, odd_dir, target.source), target)
    plan = get_physical_plan(
        flattened_df.where("rejection IS NULL").select(*target.schema.names)
    )
    assert "Exchange" not in plan and "created_at" not in plan


def test_filters_are_pushed_down_to_parquet_scan(spark, odd_dir):
    assert "LessThan(stock_available,50.0)" in get_physical_plan(
        view_queries.low_inventory(spark, odd_dir)
    )
    assert "GreaterThanOrEqual(created_at," in get_physical_plan(
        analytics.low_stock_cover(spark, odd_dir)
    )


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        (
            view_queries.billing_by_status,
            "payment_details:struct<amount:decimal(18,2)>,status:string",
        ),
        (listings.units_per_product, "items:array<struct<product_id:string>>"),
        (
            analytics.daily_sales_trend,
            "tenant_id:string,items:array<struct<price:decimal(18,2)>>,created_at:timestamp",
        ),
    ],
    ids=["billing", "units", "trend"],
)
def test_unused_nested_fields_are_pruned(spark, odd_dir, job, columns):
    assert f"ReadSchema: struct<{columns}>" in get_physical_plan(job(spark, odd_dir))
