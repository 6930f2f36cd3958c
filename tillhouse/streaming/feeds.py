"""Append-only streaming tables: the order-product bridge, invoice matches and price alerts."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    floor,
    greatest,
    lit,
    pmod,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.analytics.products import get_list_prices
from tillhouse.functions.items import item_reject_reason
from tillhouse.functions.times import MICROS_PER_SECOND, SECONDS_PER_DAY, period_index
from tillhouse.operators.frames import spread, union_all
from tillhouse.operators.joins import (
    MAX_BROADCAST_BYTES,
    lookup_join,
    estimate_size_in_bytes,
    materialise_for_lookup,
)
from tillhouse.operators.unnest import explode_order_lines, explode_valid_order_products
from tillhouse.schemas import ORDER_KEY, PRODUCT_KEY
from tillhouse.storage import Storage
from tillhouse.streaming.job import AppendJob, StreamJob, deduplicate_stream
from tillhouse.workspace import checkpointed

MAX_BILLING_DELAY_SECONDS = 7 * SECONDS_PER_DAY
# Orders with more invoices than this are salted so that their join runs across multiple tasks.
HOT_ORDER_INVOICE_THRESHOLD = 1000

_MAX_DELAY_MICROS = MAX_BILLING_DELAY_SECONDS * MICROS_PER_SECOND
# Shared schema for order and invoice events. invoice_id is null for orders.
_EVENT_SCHEMA = "tenant_id string, order_id string, micros bigint, invoice_id string"


class OrderProducts(AppendJob):
    """Build the order-product bridge table, appending each valid pair once regardless of how late duplicates arrive."""

    schema = "order_id string, product_id string"

    def new_rows(self, orders: DataFrame) -> DataFrame:
        return deduplicate_stream(explode_valid_order_products(orders))


class InvoiceMatches(StreamJob):
    """Match orders to invoices created within the following seven days. Either side may arrive first.

    The stream is deduplicated, then each micro-batch writes its events to Parquet and batch-joins them with earlier
    events. This avoids a stream-stream join, which would read and write the state store several times per row.

    To mitigate skew, a hot order's invoices are split across `salts` buckets and the order is replicated to each.
    The salt count is persisted on the first run and reused on restart.
    """

    schema = (
        "tenant_id string, order_id string, invoice_id string,"
        " ordered_at timestamp, invoiced_at timestamp, delay_seconds bigint"
    )

    def __init__(self, spark: SparkSession, folder: str, salts: int = 4):
        super().__init__(spark, folder)
        storage = self._storage = Storage(spark, folder)
        if not storage.published("settings"):
            with storage.staging() as staging_dir:
                storage.publish(staging_dir, "settings", {"salts": salts})
        self._salts = storage.manifest("settings")["salts"]

    def writer(self, orders: DataFrame, billing: DataFrame) -> DataStreamWriter:
        micros = unix_micros("created_at").alias("micros")
        streams = [
            orders.select(*ORDER_KEY, micros).dropna(),
            billing.select(*ORDER_KEY, micros, "invoice_id").dropna(),
        ]
        # Deduplicate before the join so that duplicates do not multiply the output rows.
        return deduplicate_stream(union_all(streams)).writeStream.foreachBatch(
            self._append_matches
        )

    def result(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            *map(self._storage.url, self._storage.published("table/*"))
        )

    def _append_matches(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append each match exactly once, in the micro-batch in which the second of its two rows arrives."""
        if self._storage.published(f"table/{batch_id}"):
            # This batch was written before a crash. Run it through the noop sink so that Spark still commits its state.
            batch_df.write.format("noop").mode("append").save()
        else:
            self._publish(batch_df, f"arrivals/batch_no={batch_id}")
            self._publish(
                self._matches(self._within_reach(batch_id), batch_id),
                f"table/{batch_id}",
            )

    def _publish(self, rows: DataFrame, folder: str) -> None:
        with self._storage.staging() as staging_dir:
            rows.write.parquet(self._storage.url(staging_dir))
            self._storage.publish(staging_dir, folder)

    def _within_reach(self, batch_id: int) -> DataFrame:
        """Return the join candidates: this micro-batch's events and the earlier events that could match them.

        For a small batch, candidates are filtered to its order keys with a broadcast semi join and checkpointed.
        """
        events = self.spark.read.schema(f"{_EVENT_SCHEMA}, batch_no bigint").parquet(
            self._storage.url("arrivals")
        )
        batch_df = events.filter(col("batch_no") == batch_id)
        time_range = Observation()
        if batch_id == 0:
            return batch_df
        observed_df = batch_df.observe(
            time_range, F.min("micros").alias("first"), F.max("micros").alias("last")
        )
        key_bytes = estimate_size_in_bytes(observed_df.select(*ORDER_KEY))
        if not key_bytes:
            return batch_df
        min_micros = time_range.get["first"]
        max_micros = time_range.get["last"]
        candidates = events.filter(
            col("micros").between(
                min_micros - _MAX_DELAY_MICROS, max_micros + _MAX_DELAY_MICROS
            )
        )
        if key_bytes > MAX_BROADCAST_BYTES:
            return candidates
        return checkpointed(
            candidates.join(
                broadcast(batch_df.select(*ORDER_KEY)), ORDER_KEY, "left_semi"
            )
        )

    def _matches(self, events: DataFrame, batch_id: int) -> DataFrame:
        is_invoice = col("invoice_id").isNotNull()
        # Count invoices per order and total rows (to size the join) in one pass. Order events share one null-key group.
        group_cols = [when(is_invoice, col(name)).alias(name) for name in ORDER_KEY]
        metrics = Observation()
        counts = (
            events.groupBy(*group_cols)
            .count()
            .observe(metrics, F.sum("count").alias("rows"))
        )
        hot_keys = counts.dropna().filter(col("count") > HOT_ORDER_INVOICE_THRESHOLD)
        events_with_counts = lookup_join(
            events, materialise_for_lookup(hot_keys), ORDER_KEY
        )
        salts = when(col("count").isNull(), 1).otherwise(self._salts)

        # A matching order falls in the invoice's week or the previous one. Adding the week to the join key distributes
        # frequently reused order IDs across tasks and limits comparisons to rows that are close in time.
        event_time = timestamp_micros("micros")
        week = period_index(event_time, MAX_BILLING_DELAY_SECONDS)
        invoices = events_with_counts.filter(is_invoice).select(
            *ORDER_KEY,
            "invoice_id",
            event_time.alias("invoiced_at"),
            col("batch_no").alias("invoice_batch"),
            explode(array(week - 1, week)).alias("week"),
            pmod(F.hash("invoice_id", event_time), salts).alias("salt"),
        )
        orders = events_with_counts.filter(~is_invoice).select(
            *ORDER_KEY,
            event_time.alias("ordered_at"),
            col("batch_no").alias("order_batch"),
            week.alias("week"),
            explode(sequence(lit(0), salts - 1)).alias("salt"),
        )

        join_key = [*ORDER_KEY, "week", "salt"]
        estimated_rows = 2 * (metrics.get["rows"] or 0)
        num_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        orders, invoices = (
            spread(df, estimated_rows, *join_key, min_tasks=num_partitions)
            for df in (orders, invoices)
        )
        delay = unix_micros("invoiced_at") - unix_micros("ordered_at")
        return (
            orders.hint("shuffle_hash")
            .join(invoices, join_key)
            .filter(
                delay.between(0, _MAX_DELAY_MICROS)
                & (greatest("order_batch", "invoice_batch") == batch_id)
            )
            .withColumn("delay_seconds", floor(delay / MICROS_PER_SECOND))
            .select(
                *ORDER_KEY, "invoice_id", "ordered_at", "invoiced_at", "delay_seconds"
            )
        )


class PriceAlerts(AppendJob):
    """Flag valid order lines whose product is not in the tenant's catalog or whose price differs from list price."""

    schema = (
        "tenant_id string, order_id string, item_no int, product_id string,"
        " price decimal(18,2), list_price decimal(18,2), alert string"
    )

    def new_rows(self, orders: DataFrame, products: DataFrame) -> DataFrame:
        """Return price alerts. `products` is static, so list prices are computed at query start, not per batch."""
        price = col("price")
        list_price = col("list_price")
        alert = (
            when(list_price.isNull(), "unlisted")
            .when(price < list_price, "below_list")
            .when(price > list_price, "above_list")
        )
        lines = explode_order_lines(orders, *ORDER_KEY).filter(
            item_reject_reason(struct("product_id", "price")).isNull()
        )
        return (
            lookup_join(lines, checkpointed(get_list_prices(products)), PRODUCT_KEY)
            .select(*lines.columns, list_price, alert.alias("alert"))
            .dropna(subset=["alert"])
        )
