"""Incrementally updated summary tables that handle late and out-of-order records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    greatest,
    lit,
    struct,
    when,
    window,
)
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.analytics.stock import get_current_stock
from tillhouse.operators.frames import union_all
from tillhouse.operators.unnest import explode_order_lines
from tillhouse.plans.views import LOW_STOCK_LIMIT
from tillhouse.schemas import INVOICE_KEY, PRODUCT_KEY
from tillhouse.sinks.keyed_table import KeyedTable
from tillhouse.streaming.job import StreamJob, UpsertJob
from tillhouse.workspace import checkpointed

# Invoice lifecycle stages, in order. Unlisted statuses map to OTHER.
INVOICE_STAGES = ["OTHER", "PENDING", "FAILED", "PAID", "REFUNDED"]


class ProductTotals(UpsertJob):
    """Aggregate an order stream into units sold, revenue and latest sale time per tenant and product."""

    schema = "tenant_id string, product_id string, total_sold bigint, total_revenue decimal(28,2), last_sold_at timestamp"
    key = PRODUCT_KEY

    def aggregate(self, orders: DataFrame) -> DataFrame:
        return (
            explode_order_lines(orders, "tenant_id", "created_at")
            .groupBy(*self.key)
            .agg(
                count("product_id").alias("total_sold"),
                F.sum("price").alias("total_revenue"),
                F.max("created_at").alias("last_sold_at"),
            )
        )


class SalesWindows(UpsertJob):
    """Aggregate reported sales per tenant over seven-day sliding windows starting at each UTC midnight.

    Late reports update the windows they fall in.
    """

    schema = "tenant_id string, window_start timestamp, reports bigint, total_sales decimal(28,2), total_items bigint"
    key = ["tenant_id", "window_start"]

    def aggregate(self, reports: DataFrame) -> DataFrame:
        return (
            reports.groupBy("tenant_id", window("created_at", "7 days", "1 day"))
            .agg(
                count("*").alias("reports"),
                F.sum("data.total_sales").alias("total_sales"),
                F.sum("data.total_items").alias("total_items"),
            )
            .withColumn("window_start", col("window.start"))
        )


class LowStockList(UpsertJob):
    """Maintain a table of low-stock products from an inventory stream, deleting products once they are restocked."""

    schema = "tenant_id string, product_id string, stock_available double, updated_at timestamp"
    key = PRODUCT_KEY

    def aggregate(self, inventory: DataFrame) -> DataFrame:
        return get_current_stock(inventory)

    def remove_if(self) -> Column:
        return col("stock_available") >= LOW_STOCK_LIMIT


class BillingStatus(StreamJob):
    """Maintain invoice counts and amounts per status, counting each invoice only at its highest lifecycle stage.

    Spark cannot chain aggregations in update mode, so the stream only aggregates per invoice. Each micro-batch then
    subtracts its updated invoices from their previous stage's totals and adds them to their new stage's totals.
    """

    def writer(self, billing: DataFrame) -> DataStreamWriter:
        stage = greatest(
            array_position(lit(INVOICE_STAGES), col("status")) - 1, lit(0)
        ).cast("int")
        return (
            billing.dropna(subset=INVOICE_KEY)
            .groupBy(*INVOICE_KEY)
            .agg(
                F.max(struct(stage.alias("stage"), "payment_details.amount")).alias(
                    "furthest"
                )
            )
            .select(*INVOICE_KEY, "furthest.*")
            .writeStream.outputMode("update")
            .foreachBatch(self._move_invoices)
        )

    def result(self) -> DataFrame:
        return (
            self._summary()
            .read()
            .select(
                lit(INVOICE_STAGES)[col("stage")].alias("status"),
                col("invoices").alias("total_transactions"),
                when(col("with_amount") > 0, col("amount")).alias("total_amount"),
            )
        )

    def _move_invoices(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch's deltas to the summary and upsert its invoices.

        Both tables are read as of the previous batch, so a replayed batch computes the same deltas.
        """
        invoices = self._invoices()
        summary = self._summary()
        updates_df = checkpointed(batch_df)
        previous_df = invoices.read(as_of=batch_id - 1, keys=updates_df)
        totals = (
            union_all(
                [
                    summary.read(as_of=batch_id - 1),
                    _compute_stage_deltas(updates_df, 1),
                    _compute_stage_deltas(previous_df, -1),
                ]
            )
            .groupBy("stage")
            .agg(
                *[
                    F.sum(name).alias(name)
                    for name in ("invoices", "with_amount", "amount")
                ]
            )
        )
        summary.replace(totals.filter(col("invoices") > 0), batch_id)
        invoices.upsert(updates_df, batch_id)

    def _invoices(self) -> KeyedTable:
        schema = "tenant_id string, invoice_id string, stage int, amount decimal(18,2)"
        return KeyedTable(
            self.spark, f"{self.folder}/invoices", schema, INVOICE_KEY, ordered=True
        )

    def _summary(self) -> KeyedTable:
        schema = "stage int, invoices bigint, with_amount bigint, amount decimal(38,2)"
        return KeyedTable(self.spark, f"{self.folder}/table", schema, ["stage"])


def _compute_stage_deltas(invoices: DataFrame, sign: int) -> DataFrame:
    amount = col("amount")
    return invoices.select(
        "stage",
        lit(sign).alias("invoices"),
        when(amount.isNull(), 0).otherwise(sign).alias("with_amount"),
        (amount * sign).alias("amount"),
    )
