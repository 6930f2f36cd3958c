"""Test the CLI end to end: scan ingestion, warehouse loads, views, reports and streams."""

import shutil

import pytest

from tillhouse.cli import main
from tillhouse.workspace import unique_name


@pytest.fixture
def run(spark):
    return lambda *args: main([str(arg) for arg in args], spark)


@pytest.fixture
def warehouse(tmp_path):
    """Return a unique database name and the CLI options for loading into it."""
    name = unique_name("warehouse")
    return name, ["--warehouse", name, "--log", tmp_path / "log", "--create-tables"]


def test_exported_items_load_into_views_and_warehouse(spark, run, warehouse, tmp_path):
    name, load_options = warehouse
    dump = tmp_path / "dump.json"
    lake = tmp_path / "lake"
    database = unique_name("shop")
    dump.write_text(
        '{"Item":{"tenant_id":{"S":"t"},"product_id":{"S":"p"},"stock_available":{"N":"3"}}}\n'
    )

    ingest_options = [
        "--pages",
        dump,
        "--format=items",
        "--table=inventory",
        "--scan=1",
    ]
    assert run("ingest", *ingest_options, "--lake", lake, "--current") == 0
    assert run("views", "--lake", lake, "--database", database) == 0
    for _ in range(2):
        assert run("load", "--lake", lake, "--keyed", *load_options) == 0
    assert (
        spark.table(f"{database}.low_inventory_products").count()
        == spark.table(f"{name}.Inventory").count()
        == 1
    )

    assert (
        run("compact", "--database", database, "--folder", tmp_path / "compacted") == 0
    )
    low_inventory_df = spark.table(f"{database}.low_inventory_products")
    assert low_inventory_df.count() == 1 and low_inventory_df.inputFiles()[0].endswith(
        ".parquet"
    )


def test_repair_backfills_empty_lake_and_reports_missing_data(
    run, odd_dir, tmp_path, capsys
):
    assert (
        run("repair", "--pages", f"{odd_dir}/scan_pages.parquet", "--lake", tmp_path)
        == 0
    )
    assert (
        "missing" in capsys.readouterr().out
        and (tmp_path / "orders" / "orders-data-0.json").exists()
    )


def test_refresh_runs_full_pipeline(spark, run, warehouse, odd_dir, tmp_path):
    name, load_options = warehouse
    database = unique_name("shop")
    ingest_options = [
        "--pages",
        f"{odd_dir}/scan_pages.parquet",
        "--table=orders",
        "--scan=1",
        "--lake",
        tmp_path / "lake",
    ]
    assert run("refresh", *ingest_options, "--database", database, *load_options) == 0
    assert (
        spark.table(f"{name}.Orders").count()
        == spark.table(f"{database}.src_orders").count()
        > 0
    )


def test_loads_nested_tables_from_source_database(spark, run, warehouse, odd_dir):
    name, load_options = warehouse
    database = unique_name("shop")
    assert run("views", "--data", odd_dir, "--database", database) == 0
    assert run("load", "--database", database, *load_options) == 0
    assert (
        spark.table(f"{name}.Billing").count()
        == spark.table(f"{database}.src_billing").count()
        > 0
    )


def test_load_exits_with_1_when_a_table_fails(spark, run, warehouse, tmp_path):
    name, load_options = warehouse
    (tmp_path / "reports").mkdir()
    (tmp_path / "reports" / "result.csv").write_text(
        '"tenant_id","report_id","data"\n"t","r","{total_items=3.0}"\n'
    )
    assert run("load", "--result-files", tmp_path, *load_options) == 1
    assert spark.table(f"{name}.Reports").first().total_items == 3


def test_report_prints_to_stdout_or_writes_parquet(
    spark, run, odd_dir, tmp_path, capsys
):
    assert run("report", "billing_by_status", "--data", odd_dir) == 0
    assert "PENDING" in capsys.readouterr().out
    assert (
        run("report", "billing_by_status", "--data", odd_dir, "--out", tmp_path / "out")
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "out")).columns == [
        "status",
        "total_transactions",
        "total_amount",
    ]


def test_stream_processes_available_data_and_stops(spark, run, odd_dir, tmp_path):
    (tmp_path / "inbox").mkdir()
    shutil.copy(f"{odd_dir}/src_orders.parquet", tmp_path / "inbox")
    inputs = [tmp_path / "inbox", f"{odd_dir}/src_products.parquet"]
    assert run("stream", "price-alerts", *inputs, "--folder", tmp_path / "job") == 0
    assert not spark.read.parquet(str(tmp_path / "job" / "table")).isEmpty()


def test_stream_usage_error_lists_required_inputs(run, tmp_path):
    with pytest.raises(SystemExit, match="orders, billing"):
        run("stream", "invoice-matches", tmp_path, "--folder", tmp_path / "job")
