"""Orders partitioned by month, so that individual months can be overwritten."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from tillhouse.functions.items import item_count, items_total
from tillhouse.functions.times import utc_start_of_day, utc_month
from tillhouse.operators.frames import literal_table
from tillhouse.schemas import SOURCES
from tillhouse.session import run_concurrently
from tillhouse.storage import Storage

UNKNOWN_MONTH = "unknown"
_PARTITION_PREFIX = "order_month="


@dataclass(frozen=True)
class MonthRange:
    """An inclusive range of UTC months in `yyyy-MM` format. A bound of None leaves that end open."""

    first: str | None = None
    last: str | None = None
    # Whether to include orders with a null `created_at`.
    unknown: bool = True

    def __contains__(self, month: str) -> bool:
        if month == UNKNOWN_MONTH:
            return self.unknown
        return (self.first or month) <= month <= (self.last or month)

    def cover(self, created_at: Column) -> Column:
        """Return this range as a timestamp predicate that can be pushed down to a Parquet scan."""
        predicate = created_at.isNotNull()
        if self.first:
            predicate &= created_at >= utc_start_of_day(
                date.fromisoformat(f"{self.first}-01")
            )
        if self.last:
            next_month = (
                date.fromisoformat(f"{self.last}-01") + timedelta(days=31)
            ).replace(day=1)
            predicate &= created_at < utc_start_of_day(next_month)
        return predicate | created_at.isNull() if self.unknown else predicate


ALL_MONTHS = MonthRange()


class MonthlyOrders:
    """A Parquet table of nested orders, partitioned by `order_month`."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._storage = Storage(spark, folder)

    def write(
        self, orders: DataFrame, run_no: int, months: MonthRange = ALL_MONTHS
    ) -> None:
        """Overwrite the partitions in `months` with the matching rows of `orders`, leaving the others untouched.

        Unlike a dynamic partition overwrite, this also clears a selected partition that no longer has any rows.
        """
        storage = self._storage
        month = coalesce(utc_month(col("created_at")), lit(UNKNOWN_MONTH))
        selected_orders = orders.filter(months.cover(col("created_at"))).withColumn(
            "order_month", month
        )

        with storage.staging() as staging_dir:
            selected_orders.write.partitionBy("order_month").parquet(
                storage.url(staging_dir)
            )
            written_partitions = [
                path.rpartition("/")[2]
                for path in storage.glob(f"{staging_dir}/{_PARTITION_PREFIX}*")
            ]

            def publish_partition(folder: str) -> None:
                file_count = len(storage.glob(f"{staging_dir}/{folder}/*.parquet"))
                storage.publish(
                    f"{staging_dir}/{folder}",
                    folder,
                    {"run_no": run_no, "files": file_count},
                )

            run_concurrently(self._spark, publish_partition, written_partitions)
        for folder in self._folders():
            if (
                folder.removeprefix(_PARTITION_PREFIX) in months
                and folder not in written_partitions
            ):
                storage.set_aside(folder)

    def read(self) -> DataFrame:
        schema = f"{SOURCES['orders'].toDDL()}, order_month string"
        partition_paths = [self._storage.url(folder) for folder in self._folders()]
        if not partition_paths:
            return literal_table(self._spark, [], schema)
        return self._spark.read.load(
            partition_paths, "parquet", schema, basePath=self._storage.root
        )

    def summary(self) -> DataFrame:
        """Return each month's order, item and file counts, its revenue, and the run that last wrote it."""
        manifests = {
            folder.removeprefix(_PARTITION_PREFIX): self._storage.manifest(folder)
            for folder in self._folders()
        }
        manifest_df = literal_table(
            self._spark,
            [
                (month, manifest["run_no"], manifest["files"])
                for month, manifest in manifests.items()
            ],
            "order_month string, written_by_run int, file_count bigint",
        )
        items = col("items")
        return (
            self.read()
            .groupBy("order_month")
            .agg(
                count("*").alias("row_count"),
                F.sum(item_count(items)).alias("item_count"),
                F.sum(items_total(items)).alias("revenue"),
            )
            .join(manifest_df, "order_month")
            .select(
                "order_month",
                "written_by_run",
                "row_count",
                "item_count",
                "revenue",
                "file_count",
            )
        )

    def _folders(self) -> list[str]:
        return self._storage.published(f"{_PARTITION_PREFIX}*")
