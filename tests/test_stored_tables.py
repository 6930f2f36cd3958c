"""Tests for tables updated in place: keyed tables, merges, monthly partitions, exports and catalog entries."""

from datetime import timezone
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, count, raise_error, year

from tests import brute_force as brute
from tests.comparison import assert_matches_sql, assert_same_rows, collect_rows
from tests.inputs import items, scan_pages, source_table, tagged, utc
from tillhouse import schemas, workspace
from tillhouse.analytics.products import export_price_list
from tillhouse.history import merges
from tillhouse.history.monthly import MonthlyOrders, MonthRange
from tillhouse.operators.frames import literal_table
from tillhouse.plans import views
from tillhouse.sinks.keyed_table import KeyedTable
from tillhouse.sources.catalog import Catalog
from tillhouse.sources.duckdb_sql import STOCK_READINGS
from tillhouse.sources.tables import read_source

KEY_VALUE_SCHEMA = "key string, value int"


def test_keyed_table_upserts_deletes_and_compacts(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], max_changes=2)
    batches = [
        {"a": 1, "b": 1, None: 1},
        {"a": None, "b": -1},
        {None: 3, "x": -1},
        {"c": 4, "a": -1},
        {"b": 5},
    ]
    snapshots = [{}]
    for version, batch in enumerate(batches, start=1):
        table.upsert(
            literal_table(spark, batch.items(), KEY_VALUE_SCHEMA),
            version,
            remove_if=col("value") < 0,
        )
        snapshots.append(
            {
                key: value
                for key, value in (snapshots[-1] | batch).items()
                if value != -1
            }
        )
    table.upsert(
        literal_table(spark, [("replayed", 9)], KEY_VALUE_SCHEMA), len(batches)
    )

    assert (tmp_path / "v00000004.whole").is_dir()
    for version, snapshot in enumerate(snapshots):
        assert_same_rows(table.read(as_of=version), snapshot.items())
    keys_df = literal_table(spark, [("a",), ("b",), (None,)], "key string")
    assert_same_rows(table.read(keys=keys_df), [("b", 5), (None, 3)])


def test_keyed_table_retains_only_commits_for_last_two_versions(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    for version in range(4):
        table.replace(literal_table(spark, [("a", version)], KEY_VALUE_SCHEMA), version)
    assert sorted(path.name for path in tmp_path.glob("v*")) == [
        "v00000002.whole",
        "v00000003.whole",
    ]
    assert collect_rows(table.read(as_of=2)) == [("a", 2)]


def test_keyed_table_stays_readable_when_a_commit_fails(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    table.replace(literal_table(spark, [("a", 1)], KEY_VALUE_SCHEMA), 1)
    with pytest.raises(Exception, match="executor lost"):
        table.replace(table.read().withColumn("value", raise_error("executor lost")), 2)
    assert (table.version(), collect_rows(table.read())) == (1, [("a", 1)])


def test_merge_order_scans_is_incremental_and_idempotent(spark, tmp_path):
    def make_scan(scan_no, **statuses):
        orders = [
            tagged(tenant_id="t", order_id=order_id, status=status)
            for order_id, status in statuses.items()
        ]
        return scan_pages(spark, ("orders", scan_no, orders))

    table = merges.orders_table(spark, str(tmp_path))
    last_scan = make_scan(5, back="PAID", same="NEW")
    for pages in (
        make_scan(1, back="NEW", same="NEW"),
        make_scan(2, gone="NEW", same="NEW"),
        last_scan,
        last_scan,
    ):
        merges.merge_order_scans(pages, table)
    assert_same_rows(
        table.read().drop("tenant_id", "user_id"),
        [
            ("back", "PAID", 1, 5, 1, False),
            ("same", "NEW", 1, 5, 0, False),
            ("gone", "NEW", 2, 2, 0, True),
        ],
    )


def test_stock_upserts_are_independent_of_batching_and_replays(
    spark, odd_dir, tmp_path
):
    inventory = read_source(spark, odd_dir, "inventory")
    batches = inventory.randomSplit([1.0, 1.0, 1.0], seed=1)
    table = merges.stock_table(spark, str(tmp_path / "table"))
    for batch in batches:
        merges.upsert_stock(batch, table, str(tmp_path / "rejects"))
    merges.upsert_stock(batches[0], table, str(tmp_path / "replayed_rejects"))

    assert_matches_sql(
        table.read(), f"WITH {STOCK_READINGS} FROM current_stock", odd_dir
    )
    reject_count_df = spark.read.parquet(str(tmp_path / "rejects")).select(
        count("reason").alias("rejects")
    )
    expected_sql = f"WITH {STOCK_READINGS} SELECT count(*) - (SELECT count(*) FROM readings) AS rejects FROM src_inventory"
    assert_matches_sql(reject_count_df, expected_sql, odd_dir)


def test_orders_are_partitioned_by_utc_month(spark, odd_dir, tmp_path):
    table = MonthlyOrders(spark, str(tmp_path))
    table.write(read_source(spark, odd_dir, "orders"), run_no=1)
    expected = [
        (
            *row.values(),
            (
                f"{row['created_at'].astimezone(timezone.utc):%Y-%m}"
                if row["created_at"]
                else "unknown"
            ),
        )
        for row in brute.table(odd_dir, "src_orders")
    ]
    assert_same_rows(table.read(), expected)


def test_backfill_overwrites_only_selected_partitions(spark, tmp_path):
    def make_orders(*months):
        line_items = items(("p", 2), ("q", None))
        rows = [
            {"created_at": month and utc(2024, month, 1), "items": line_items}
            for month in months
        ]
        return source_table(spark, "orders", rows)

    def get_unselected_file_mtimes():
        partitions = [
            "order_month=2024-01",
            "order_month=2024-04",
            "order_month=unknown",
        ]
        return {
            path: path.stat().st_mtime_ns
            for partition in partitions
            for path in (tmp_path / partition).iterdir()
        }

    table = MonthlyOrders(spark, str(tmp_path))
    table.write(make_orders(1, 2, 3, 4, None), run_no=1)
    mtimes_before = get_unselected_file_mtimes()
    table.write(
        make_orders(1, 1, 3, 3, 4, 4),
        run_no=2,
        months=MonthRange("2024-02", "2024-03", unknown=False),
    )

    assert get_unselected_file_mtimes() == mtimes_before
    assert_same_rows(
        table.summary().drop("file_count"),
        [
            ("2024-01", 1, 1, 2, 2),
            ("2024-03", 2, 2, 4, 4),
            ("2024-04", 1, 1, 2, 2),
            ("unknown", 1, 1, 2, 2),
        ],
    )


def test_export_is_globally_sorted_and_overwrites_previous_export(
    spark, configure, sample_dir, odd_dir, tmp_path
):
    configure({"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1"})
    for data_dir in (sample_dir, odd_dir):
        products = read_source(spark, data_dir, "products")
        export_price_list(products, str(tmp_path))
        files = sorted((tmp_path / "price_list").glob("*.parquet"))
        line_numbers = [
            number
            for path in files
            for number in pq.read_table(path)["line_no"].to_pylist()
        ]
        assert len(files) > 1
        assert line_numbers == list(range(1, products.count() + 1))


@pytest.mark.parametrize("stored", [True, False])
def test_registered_lake_folder_is_read_with_declared_schema(spark, tmp_path, stored):
    lake_dir = tmp_path / "it's a lake"
    lake_dir.mkdir()
    (lake_dir / "chunk.json").write_text(
        '{"id": 12, "data": {"count": 3.0, "price": "1.005"}, "at": -1,'
        ' "tags": [1, {}, "x"], "raw": "AAH/", "ok": true}\n'
        '{"id": true, "data": {"count": 9007199254740993.0, "price": "NaN"}, "at": "soon", "tags": "x"}\n'
        '{"data": "plain text"}\n'
    )
    ddl = "id string, data struct<count:bigint,price:decimal(18,2)>, at timestamp, tags array<string>, raw binary"
    catalog = Catalog.for_run(spark, "lake") if stored else Catalog(spark)
    for _ in range(2):
        catalog.register_lake_folder(
            "things", str(lake_dir), schemas.StructType.fromDDL(f"{ddl}, ok boolean")
        )
    before_epoch = utc(1969, 12, 31, 23, 59, 59, 999000)
    assert collect_rows(catalog.table("things")) == [
        (
            "12",
            {"count": 3, "price": Decimal("1.01")},
            before_epoch,
            ["1", None, "x"],
            b"\0\1\xff",
            True,
        ),
        (None, {"count": 2**53 + 1, "price": None}, None, None, None, None),
        (None, None, None, None, None, None),
    ]


def test_register_source_does_not_drop_managed_table(spark, odd_dir):
    catalog = Catalog.for_run(spark, "shop")
    spark.range(3).write.saveAsTable(catalog.identifier("src_orders"))
    with pytest.raises(ValueError, match="not an external table"):
        catalog.register_source(odd_dir, "orders")
    assert catalog.table("src_orders").count() == 3


def test_register_source_discovers_partitions(spark, odd_dir, tmp_path):
    billing = read_source(spark, odd_dir, "billing")
    billing.withColumn("year", year("created_at")).write.parquet(
        f"{tmp_path}/src_billing.parquet", partitionBy="year"
    )
    catalog = Catalog.for_run(spark, "shop")
    catalog.register_source(str(tmp_path), "billing")
    assert catalog.table("src_billing").count() == billing.count()


def test_deployed_views_are_not_materialized(spark, odd_dir):
    catalog = Catalog.for_run(spark, "shop")
    catalog.register_sources(odd_dir)
    views.deploy_views(catalog)
    catalog_tables = spark.catalog.listTables(catalog.database)
    table_types = {
        table.name: table.tableType for table in catalog_tables if not table.isTemporary
    }
    assert table_types == {
        **{
            schemas.get_catalog_table_name(source): "EXTERNAL"
            for source in schemas.SOURCES
        },
        **{view.name: "VIEW" for view in views.VIEWS},
    }


def test_low_inventory_view_accepts_custom_threshold_and_dataframe(spark):
    inventory = source_table(
        spark,
        "inventory",
        [{"stock_available": stock} for stock in (50, 9.5, None, -1, 10)],
    )
    assert [
        row.stock_available
        for row in views.low_inventory_view(10).over(inventory).collect()
    ] == [-1, 9.5]


def test_cluster_requires_shared_storage(spark, monkeypatch):
    assert workspace.new_run_path(spark, "lake").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    monkeypatch.setattr(workspace, "SHARED_FOLDER_SETTING", "spark.unset.setting")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors share"):
        workspace.get_shared_folder(spark)


def make_key_value_df(spark, num_rows):
    return spark.range(num_rows).selectExpr("string(id) AS key", "int(id) AS value")


def test_key_lookup_on_sorted_table_skips_most_rows(spark, configure, tmp_path):
    configure({"spark.sql.adaptive.enabled": "false"})
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], ordered=True)
    table.upsert(make_key_value_df(spark, 800_000), 1)
    result_df = table.read(keys=make_key_value_df(spark, 3))
    assert_same_rows(result_df.collect(), [("0", 0), ("1", 1), ("2", 2)])
    scan = result_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert (
        "parquet" in scan.nodeName()
        and 3 <= scan.metrics().apply("numOutputRows").value() < 80_000
    )


def test_small_changes_are_merged_without_rewriting_a_large_table(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], max_changes=2)
    table.replace(make_key_value_df(spark, 20_000), 0)
    for version in range(1, 7):
        changes = literal_table(
            spark, [(str(version), -1), ("0", version)], KEY_VALUE_SCHEMA
        )
        table.upsert(changes, version, remove_if=col("value") < 0)
    assert [path.name for path in tmp_path.glob("*.whole")] == ["v00000000.whole"]
    assert len(list(tmp_path.glob("*.merged"))) == 2
    assert_same_rows(table.read().filter("value < 8"), [("0", 6), ("7", 7)])
    assert table.read(as_of=5).count() == 20_000 - 5
