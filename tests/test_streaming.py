"""Tests for the streaming jobs, covering a restart per delivery, late-arriving rows and batch replay after a crash."""

import json
from datetime import timedelta
from decimal import Decimal
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql.functions import input_file_name, lit
from pyspark.sql.pandas.types import to_arrow_schema

from tests.comparison import assert_same_rows, collect_rows
from tests.inputs import items, source_table, tagged, utc
from tillhouse import schemas
from tillhouse.streaming import feeds, summaries
from tillhouse.streaming.ingest import CurrentSnapshots, PageIngest
from tillhouse.streaming.job import STATE_STORE_CONF, read_parquet_stream

SCHEMAS = {**schemas.SOURCES, "pages": schemas.SCAN_PAGES}


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a function that writes rows as Parquet, runs a new job instance on them, and returns its output table."""

    def run_job(job_cls, *static_dfs, crash=False, **rows_by_source):
        streams = []
        for source, rows in rows_by_source.items():
            input_dir = tmp_path / source
            input_dir.mkdir(exist_ok=True)
            arrow_table = pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[source]))
            pq.write_table(
                arrow_table, input_dir / f"{len(list(input_dir.iterdir()))}.parquet"
            )
            streams.append(read_parquet_stream(spark, str(input_dir), SCHEMAS[source]))
        job = job_cls(spark, str(tmp_path / "job"))
        job.catch_up(*streams, *static_dfs)
        if crash:
            # Simulate a crash between the output write and the checkpoint commit, so the batch is replayed.
            commits_dir = tmp_path / "job" / "progress" / "commits"
            last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
            for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
                (commits_dir / name).unlink(missing_ok=True)
            job.catch_up(*streams, *static_dfs)
            assert (commits_dir / str(last_batch_id)).exists()
        return job.result()

    return run_job


def make_order(order_id, *pairs, at=None):
    return {
        "tenant_id": "t",
        "order_id": order_id,
        "items": items(*pairs),
        "created_at": at,
    }


def make_invoice(invoice_id, status=None, amount=None, at=None):
    payment = {"amount": None if amount is None else Decimal(amount)}
    key = {"tenant_id": "t", "order_id": "o", "invoice_id": invoice_id}
    return key | {"status": status, "payment_details": payment, "created_at": at}


def test_ingests_pages_exactly_once_and_quarantines_malformed_pages(
    spark, deliver, tmp_path
):
    def page(page_id, table, body):
        return {"page_id": page_id, "source_table": table, "scan_no": 1, "body": body}

    document = tagged(tenant_id="ñ", order_id="o", created_at="1970-01-02") | {
        "lots": {"NS": ["1"]}
    }
    # The truncated page is synthetic test data.
    first_batch = [
        page(1, "orders", json.dumps({"Items": [document] * 2})),
        page(2, "orders", '{"Items":['),
    ]
    deliver(PageIngest, pages=first_batch)
    second_batch = [
        page(3, "billing", json.dumps({"Items": [tagged(invoice_id="i"), 5]})),
        page(4, "billing", '{"Items":[]}'),
    ]
    assert_same_rows(
        deliver(PageIngest, pages=second_batch, crash=True),
        [
            (1, 1, "orders", 1, "ñ", "o", 86_400_000),
            (1, 2, "orders", 1, "ñ", "o", 86_400_000),
            (3, 1, "billing", 1, None, "i", None),
            (3, 2, "billing", 1, None, None, None),
        ],
    )
    assert collect_rows(
        PageIngest(spark, str(tmp_path / "job")).unreadable_pages()
    ) == [(2, 1, '{"Items":[', "orders")]
    (part_file,) = tmp_path.glob("job/lake/part=documents/source_table=orders/part-*")
    expected_json = '{"tenant_id":"ñ","order_id":"o","created_at":86400000,"lots":[1],"_exact":{"lots":{"NS":["1"]}}}'
    assert f'"document":{expected_json}' in part_file.read_text("utf-8")


def test_bridge_table_deduplicates_valid_order_product_pairs(spark, deliver):
    deliver(
        feeds.OrderProducts,
        orders=[
            make_order("o1", ("a", 1), ("a", 0), ("", 1), ("b", None)),
            make_order(None, ("a", 1)),
        ],
    )
    bridge_df = deliver(
        feeds.OrderProducts,
        orders=[make_order("o1", ("a", 1), ("b", -1)), make_order(None, ("a", 2))],
        crash=True,
    )
    assert_same_rows(bridge_df, [("o1", "a"), ("o1", "b"), (None, "a")])
    assert all(spark.conf.get(name, None) is None for name in STATE_STORE_CONF)


def test_orders_and_invoices_match_within_a_week_regardless_of_arrival_order(deliver):
    order_time = utc(2024, 3, 6)
    week = timedelta(days=7)
    microsecond = timedelta(microseconds=1)
    delays = {
        "early": -microsecond,
        "at once": timedelta(0),
        "last moment": week,
        "late": week + microsecond,
        None: microsecond,
    }
    invoices = [
        make_invoice(invoice_id, at=order_time + delay)
        for invoice_id, delay in delays.items()
    ]
    assert deliver(
        feeds.InvoiceMatches,
        orders=[make_order("other", at=utc(2030, 1, 1))],
        billing=invoices,
    ).isEmpty()
    matches_df = deliver(
        feeds.InvoiceMatches,
        orders=[make_order("o", at=order_time)] * 2 + [make_order("o")],
        billing=[
            *invoices,
            make_invoice("rounded", at=order_time + week - microsecond),
        ],
        crash=True,
    )
    expected = [("at once", 0), ("last moment", 604_800), ("rounded", 604_799)]
    assert_same_rows(matches_df.select("invoice_id", "delay_seconds"), expected)


def test_matching_keeps_one_state_row_per_order_and_invoice(spark, tmp_path):
    event_time, streams = utc(2024, 3, 6), []
    for source, rows in {
        "orders": [make_order("o", at=event_time)] * 2,
        "billing": [make_invoice(invoice_id, at=event_time) for invoice_id in "ab"],
    }.items():
        source_table(spark, source, rows).write.parquet(str(tmp_path / source))
        streams.append(
            read_parquet_stream(spark, str(tmp_path / source), SCHEMAS[source])
        )
    job = feeds.InvoiceMatches(spark, str(tmp_path / "job"))
    query = job.start(*streams)
    query.awaitTermination()
    assert (
        sum(
            state.numRowsUpdated
            for progress in query.recentProgress
            for state in progress.stateOperators
        )
        == 3
    )
    assert_same_rows(job.result().select("invoice_id"), [("a",), ("b",)])


def test_batches_too_large_to_broadcast_append_only_new_matches(deliver, monkeypatch):
    monkeypatch.setattr(feeds, "MAX_BROADCAST_BYTES", 0)
    order_time = utc(2024, 3, 6)
    day = timedelta(days=1)
    first_batch = {
        "orders": [make_order("o", at=order_time)],
        "billing": [make_invoice("a", at=order_time + day)],
    }
    deliver(feeds.InvoiceMatches, **first_batch)
    deliver(feeds.InvoiceMatches, **first_batch)
    matches_df = deliver(
        feeds.InvoiceMatches,
        orders=[make_order("o", at=order_time - day)],
        billing=[make_invoice("b", at=order_time + 7 * day)],
    )
    assert_same_rows(
        matches_df.select("invoice_id", "delay_seconds"),
        [("a", 86_400), ("a", 172_800), ("b", 604_800)],
    )


def test_small_batch_scans_previous_batches_once(spark, deliver, monkeypatch):
    event_time = utc(2024, 3, 6)
    original_read_parquet = DataFrameReader.parquet
    scan_count = spark.sparkContext.accumulator(0)
    deliver(
        feeds.InvoiceMatches,
        orders=[make_order("o", at=event_time), make_order("other", at=event_time)],
        billing=[],
    )

    def count_scans(batches):
        for batch in batches:
            scan_count.add(batch["order_id"].to_pylist().count("other"))
            yield batch

    def read_parquet_spy(reader, *paths):
        df = original_read_parquet(reader, *paths)
        if "batch_no" not in df.columns:
            return df
        first_batch_df = (
            df.where("batch_no = 0")
            .mapInArrow(count_scans, df.schema)
            .withColumn("batch_no", lit(0))
        )
        return first_batch_df.union(df.where("batch_no > 0"))

    monkeypatch.setattr(DataFrameReader, "parquet", read_parquet_spy)
    matches_df = deliver(
        feeds.InvoiceMatches, orders=[], billing=[make_invoice("a", at=event_time)]
    )
    assert_same_rows(matches_df.select("order_id", "invoice_id"), [("o", "a")])
    assert scan_count.value == 1


def test_matching_sizes_partitions_from_both_sides_and_handles_batches_without_valid_rows(
    deliver, monkeypatch
):
    event_time = utc(2024, 3, 6)
    original_spread = feeds.spread
    row_counts = []

    def spread_spy(df, work_rows, *keys, **options):
        row_counts.append(work_rows)
        return original_spread(df, work_rows, *keys, **options)

    monkeypatch.setattr(feeds, "spread", spread_spy)
    null_overrides = [{"tenant_id": None}, {"order_id": None}, {"created_at": None}]
    order = make_order("o", at=event_time)
    invoice = make_invoice("", at=event_time)
    for orders, billing in [
        (
            [order | override for override in null_overrides],
            [invoice | override for override in null_overrides]
            + [make_invoice(None, at=event_time), {}],
        ),
        ([order] * 2, []),
        ([order], []),
    ]:
        assert deliver(feeds.InvoiceMatches, orders=orders, billing=billing).isEmpty()
    assert_same_rows(
        deliver(feeds.InvoiceMatches, orders=[], billing=[invoice] * 2),
        [("t", "o", "", event_time, event_time, 0)],
    )
    assert row_counts[::2] == [0, 2, 0, 4]


def test_price_alerts_flag_every_mispriced_or_unlisted_item(spark, deliver):
    prices = [("a", Decimal(4)), ("a", Decimal(5)), ("b", None)]
    catalog = [
        {"tenant_id": "t", "product_id": product_id, "price": price}
        for product_id, price in prices
    ]
    products_df = source_table(spark, "products", catalog)
    deliver(
        feeds.PriceAlerts,
        products_df,
        orders=[make_order("o1", ("", 1), ("a", 5), ("a", 4), ("a", None))],
    )
    alerts_df = deliver(
        feeds.PriceAlerts,
        products_df,
        orders=[make_order("o2", ("a", 6), ("b", 1), ("c", 1))],
        crash=True,
    )
    assert_same_rows(
        alerts_df.select("order_id", "item_no", "alert"),
        [
            ("o1", 3, "below_list"),
            ("o2", 1, "above_list"),
            ("o2", 2, "unlisted"),
            ("o2", 3, "unlisted"),
        ],
    )


def test_product_totals_count_late_orders_once(deliver):
    initial_df = deliver(
        summaries.ProductTotals,
        orders=[make_order("o1", ("a", 2), ("b", None), at=utc(2024, 12, 1))],
    )
    assert initial_df.count() == 2
    totals_df = deliver(
        summaries.ProductTotals,
        orders=[make_order("o0", ("a", 3), (None, 7), at=utc(2020, 1, 1))],
        crash=True,
    )
    assert_same_rows(
        totals_df,
        [
            ("t", "a", 2, 5, utc(2024, 12, 1)),
            ("t", "b", 1, None, utc(2024, 12, 1)),
            ("t", None, 0, 7, utc(2020, 1, 1)),
        ],
    )
    after_crash_df = deliver(
        summaries.ProductTotals, orders=[make_order("o2", ("a", 1))]
    ).where("product_id = 'a'")
    assert collect_rows(after_crash_df) == [("t", "a", 3, 6, utc(2024, 12, 1))]


def test_invoice_status_advances_and_never_regresses(deliver):
    first_batch = [
        make_invoice("a", "PENDING", 10),
        make_invoice("b", "PAID", 5),
        make_invoice("c", "paid"),
        make_invoice(None, "PAID", 1),
    ]
    summary_df = deliver(summaries.BillingStatus, billing=first_batch)
    assert_same_rows(
        summary_df, [("PENDING", 1, 10), ("PAID", 1, 5), ("OTHER", 1, None)]
    )
    summary_df = deliver(
        summaries.BillingStatus,
        billing=[make_invoice("a", "PAID"), make_invoice("b", "FAILED", 99)],
        crash=True,
    )
    assert_same_rows(summary_df, [("PAID", 2, 5), ("OTHER", 1, None)])
    summary_df = deliver(
        summaries.BillingStatus,
        billing=[make_invoice("b", "REFUNDED", 4), make_invoice("b", "REFUNDED", 6)],
    )
    assert_same_rows(
        summary_df, [("PAID", 1, None), ("REFUNDED", 1, 6), ("OTHER", 1, None)]
    )


def test_low_stock_list_adds_updates_and_removes_products(deliver):
    def stock_row(product_id, quantity, last_update):
        return {
            "tenant_id": "t",
            "product_id": product_id,
            "stock_available": quantity,
            "last_update": last_update,
        }

    first_batch = [
        stock_row("restocked", 1, "2024-01-02"),
        stock_row("sold", 80, "2024-01-02"),
        stock_row("steady", 9, "2024-01-02"),
    ]
    assert deliver(summaries.LowStockList, inventory=first_batch).count() == 2
    second_batch = [
        stock_row("restocked", 50, "2024-01-03"),
        stock_row("sold", 2, "2024-01-03"),
        stock_row("steady", 70, "2024-01-01"),
    ]
    assert_same_rows(
        deliver(
            summaries.LowStockList,
            inventory=[*second_batch, stock_row("restocked", 0, "junk")],
            crash=True,
        ),
        [("t", "sold", 2.0, utc(2024, 1, 3)), ("t", "steady", 9.0, utc(2024, 1, 2))],
    )


def test_late_reports_update_their_sales_windows(deliver):
    def report_row(at, sales):
        return {"created_at": at, "data": {"total_sales": Decimal(sales)}}

    deliver(
        summaries.SalesWindows,
        reports=[report_row(utc(2024, 3, 12), 1), report_row(None, 50)],
    )
    windows_df = deliver(
        summaries.SalesWindows,
        reports=[report_row(utc(2024, 3, 9, 23, 59, 59), 10)],
        crash=True,
    )
    sales_by_window = {day: 10 * (day <= 9) + (day >= 6) for day in range(3, 13)}
    expected = [
        (None, utc(2024, 3, day), 1 + (total == 11), total, None)
        for day, total in sales_by_window.items()
    ]
    assert_same_rows(windows_df, expected)


def test_skewed_order_stays_distributed_across_tasks_when_restart_changes_salt_count(
    deliver,
):
    order_time = utc(2024, 3, 6)
    invoices = [
        make_invoice(f"i{index}", at=order_time + timedelta(seconds=index))
        for index in range(40_000)
    ]
    deliver(feeds.InvoiceMatches, orders=[], billing=invoices[:30_000])
    matches_df = deliver(
        partial(feeds.InvoiceMatches, salts=1),
        orders=[make_order("o", at=order_time)],
        billing=invoices[20_000:],
    )
    assert_same_rows(
        matches_df.select("delay_seconds"), [(index,) for index in range(40_000)]
    )
    rows_per_task = [
        count
        for _, count in collect_rows(matches_df.groupBy(input_file_name()).count())
    ]
    assert len(rows_per_task) >= 3 and max(rows_per_task) < 21_000


def test_current_snapshot_waits_for_last_page_accepts_late_pages_and_never_regresses(
    spark, deliver, tmp_path
):
    def page(scan_no, order_id, last=False):
        cursor = {} if last else {"LastEvaluatedKey": tagged(order_id=order_id)}
        body = json.dumps(
            {"Items": [tagged(order_id=order_id, created_at="02/01/1970")], **cursor}
        )
        return {
            "page_id": scan_no,
            "source_table": "orders",
            "scan_no": scan_no,
            "body": body,
        }

    def ingest_and_get_order_ids(*pages, crash=False):
        snapshot_rows = collect_rows(
            deliver(
                partial(CurrentSnapshots, time_formats=["dd/MM/yyyy"]),
                pages=pages,
                crash=crash,
            )
        )
        assert all(row[-1] == 86_400_000 for row in snapshot_rows)
        return sorted(row[3] for row in snapshot_rows)

    # The truncated page is synthetic test data.
    assert (
        ingest_and_get_order_ids(page(2, "a"), page(3, "x") | {"body": '{"Items":['})
        == []
    )
    assert ingest_and_get_order_ids(
        page(2, "b", last=True), page(3, "c"), crash=True
    ) == ["a", "b"]
    assert ingest_and_get_order_ids(page(1, "older", last=True), page(2, "late")) == [
        "a",
        "b",
        "late",
    ]
    assert ingest_and_get_order_ids(
        page(3, "d", last=True), page(2, "too late"), crash=True
    ) == ["c", "d"]
    assert (
        CurrentSnapshots(spark, str(tmp_path / "job")).unreadable_pages().count() == 1
    )
