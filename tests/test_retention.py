"""Tests for the retention purge: deleted rows, files left on disk, and failure recovery. All customers are synthetic."""

from datetime import date

import pytest

from tests.comparison import assert_same_rows, collect_rows
from tests.inputs import items, source_table, utc
from tillhouse.cli import main
from tillhouse.history.retention import (
    BILLING,
    BRIDGE,
    ORDERS,
    purge_inactive_customers,
)
from tillhouse.operators import joins
from tillhouse.operators.unnest import explode_valid_order_products
from tillhouse.sinks.versioned_tables import VersionedTables

CUTOFF = date(2024, 4, 1)
JUST_BEFORE = utc(2024, 3, 31, 23, 59, 59)
JUST_IN_TIME = utc(2024, 4, 1)


def make_order(tenant_id, user_id, order_id, created_at, product_ids):
    ids = {"tenant_id": tenant_id, "user_id": user_id, "order_id": order_id}
    return {
        **ids,
        "created_at": created_at,
        "items": items(*[(product_id, 1) for product_id in product_ids]),
    }


def invoices(*keys):
    return [
        {"invoice_id": f"for {order_id}", "tenant_id": tenant, "order_id": order_id}
        for tenant, order_id in keys
    ]


PURGED_ORDERS = [
    make_order("t", "idle", "old", JUST_BEFORE, "a"),
    make_order("t", "idle", "undated", None, "a"),
    make_order("t", "idle", "shared", JUST_BEFORE, "ab"),
    make_order("t", "idle", None, JUST_BEFORE, "ab"),
]
RETAINED_ORDERS = [
    make_order("t", "active", "shared", JUST_BEFORE, "bc"),
    *[make_order("t", "active", None, JUST_IN_TIME, "b")] * 2,
    make_order("t", "never dated", "timeless", None, "a"),
    make_order("t", None, "anonymous", JUST_BEFORE, "a"),
    make_order(None, "idle", "no tenant", JUST_BEFORE, "a"),
    make_order("other", "idle", "old", JUST_IN_TIME, "d"),
]
PURGED_INVOICES = invoices(("t", "old"), ("t", "old"), ("t", "undated"))
RETAINED_INVOICES = invoices(
    ("t", "shared"),
    ("t", "shared"),
    ("t", None),
    (None, "old"),
    ("other", "old"),
    ("t", "lost"),
)


def make_tables(spark, order_rows, invoice_rows):
    orders = source_table(spark, "orders", order_rows)
    billing = source_table(spark, "billing", invoice_rows)
    return {
        ORDERS: orders,
        BILLING: billing,
        BRIDGE: explode_valid_order_products(orders).distinct(),
    }


def assert_purged(spark, read_table):
    for name, expected_df in make_tables(
        spark, RETAINED_ORDERS, RETAINED_INVOICES
    ).items():
        assert_same_rows(read_table(name), collect_rows(expected_df))


@pytest.fixture
def tables(spark, tmp_path):
    store = VersionedTables(spark, str(tmp_path))
    for name, df in make_tables(
        spark, PURGED_ORDERS + RETAINED_ORDERS, PURGED_INVOICES + RETAINED_INVOICES
    ).items():
        store.replace(name, df)
    return store


def test_purge_deletes_rows_from_all_files_and_is_idempotent(spark, tables, tmp_path):
    assert purge_inactive_customers(tables, CUTOFF) == []
    assert_purged(
        spark,
        lambda name: spark.read.parquet(str(tmp_path / name), recursiveFileLookup=True),
    )
    files = set(tmp_path.rglob("*.parquet"))
    assert {file.parts[-3] for file in files} == {ORDERS, BILLING, BRIDGE}
    assert (
        purge_inactive_customers(tables, CUTOFF) == []
        and set(tmp_path.rglob("*.parquet")) == files
    )


@pytest.mark.parametrize("stop_at", [BRIDGE, ORDERS])
def test_purge_recovers_from_failure_between_tables(
    spark, tables, tmp_path, monkeypatch, stop_at
):
    def replace_or_fail(name, df):
        if name == stop_at:
            raise OSError("stopped")
        VersionedTables.replace(tables, name, df)

    monkeypatch.setattr(tables, "replace", replace_or_fail)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    with pytest.raises(OSError, match="stopped"):
        purge_inactive_customers(tables, CUTOFF)
    reopened_store = VersionedTables(spark, str(tmp_path))
    purge_inactive_customers(reopened_store, CUTOFF)
    assert_purged(spark, reopened_store.read)


def test_purge_reports_versions_from_other_runs_without_deleting_them(
    spark, tables, tmp_path, capsys
):
    old_version_dirs = sorted(tmp_path.glob("*/v*"))
    assert (
        main(["purge", "--folder", str(tmp_path), "--cutoff", str(CUTOFF)], spark) == 1
    )
    assert capsys.readouterr().out.split() == [
        f"file:{path}" for path in old_version_dirs
    ]
    assert all(path.exists() for path in old_version_dirs)
    assert_purged(spark, tables.read)
