"""Tests for warehouse loads: output against a pure-Python reference, rejected records and error handling."""

import json
from collections import defaultdict
from dataclasses import replace
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from tests import brute_force as brute
from tests.comparison import assert_same_rows, collect_rows
from tests.inputs import items, scan_pages, source_table, tagged
from tillhouse import schemas
from tillhouse.operators.frames import literal_table
from tillhouse.plans import load_queries
from tillhouse.plans.flatten import flatten
from tillhouse.plans.load import (
    load_from_result_pages,
    load_warehouse,
    raise_on_failure,
)
from tillhouse.plans.refresh import refresh_all
from tillhouse.quality.tables import find_invalid_items

CONTROL_COLUMN_INDEXES = {"Reports": 2, "Billing": 4, "Inventory": 2, "Productos": 3}


def expected_control_totals(sources):
    def sum_control_column(target, rows):
        return (
            float(sum(row[CONTROL_COLUMN_INDEXES[target]] for row in rows))
            if target in CONTROL_COLUMN_INDEXES
            else None
        )

    return [
        (target, len(rows), sum_control_column(target, rows))
        for target, rows in brute.build_warehouse_rows(sources).items()
    ]


@pytest.mark.parametrize(
    ("target", "job"),
    [
        ("Reports", load_queries.load_reports),
        ("Billing", load_queries.load_billing),
        ("OrderProductos", load_queries.load_order_products),
    ],
)
def test_text_record_load_matches_python_reference(spark, data_dir, target, job):
    sources = {
        source: list(map(brute.restored, brute.table(data_dir, f"txt_{source}")))
        for source in schemas.SOURCES
    }
    rows = brute.build_warehouse_rows(sources)[target]
    expected = [
        [
            float(v) if i == CONTROL_COLUMN_INDEXES.get(target) else v
            for i, v in enumerate(row)
        ]
        for row in rows
    ]
    assert_same_rows(job(spark, data_dir), expected)


def test_result_pages_load_all_six_tables(spark, data_dir):
    sources = defaultdict(list)
    for page, _, cells in brute.iter_result_records(data_dir):
        sources[page["source_table"]].append(brute.restored(dict(cells)))
    assert_same_rows(
        load_queries.load_text_results(spark, data_dir),
        expected_control_totals(sources),
    )


def test_latest_scans_load_all_six_tables(spark, data_dir):
    def get_raw_value(value):
        tag, content = brute.unwrap(value)
        return {"S": content, "N": content, "NULL": None}.get(tag, value)

    def decode_fields(entries):
        numeric_fields = (
            "price",
            "amount",
            "total_sales",
            "total_items",
            "stock_available",
        )
        return {
            name: (get_raw_value if name in numeric_fields else brute.text_of)(value)
            for name, value in entries.items()
        }

    sources = defaultdict(list)
    scans = brute.scans(data_dir)
    for table, scan_no, _, _, attributes in brute.documents(data_dir):
        if scan_no == scans[table][-1]:
            row = defaultdict(lambda: None, decode_fields(attributes))
            row.update(
                {
                    name: decode_fields(attributes.get(name, {}).get("M", {}))
                    for name in ("data", "payment_details")
                }
            )
            row["items"] = [
                decode_fields(item.get("M", {}))
                for item in attributes.get("items", {}).get("L", [])
            ]
            sources[table].append(row)
    assert_same_rows(
        load_queries.load_newest_scans(spark, data_dir),
        expected_control_totals(sources),
    )


def test_flatten_handles_different_numeric_types_and_missing_fields(spark):
    schema = "tenant_id string, report_id int, data struct<total_items:double>"
    reports_df = literal_table(
        spark, [("t", 7, {"total_items": count}) for count in (3.0, 2.5)], schema
    )
    valid_df = (
        flatten(reports_df, schemas.REPORTS)
        .filter(col("rejection").isNull())
        .select(*schemas.REPORTS.schema.names)
    )
    assert collect_rows(valid_df) == [("t", "7", Decimal(0), 3)]
