"""Base classes and helpers for streaming jobs: checkpointing, exactly-once output and unbounded state.

No job sets a watermark because records can arrive weeks late and must still be processed. State for every key is
retained on disk indefinitely.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tillhouse.session import default_settings
from tillhouse.sinks.keyed_table import KeyedTable

# Defaults, applied unless the session overrides them.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count would require a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

DEFAULT_BATCH_BYTES = 64 * 2**30


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    max_batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Stream Parquet files from `folder` recursively, processing any backlog in size-limited micro-batches."""
    reader = spark.readStream.schema(schema).options(
        maxBytesPerTrigger=max_batch_bytes, recursiveFileLookup=True
    )
    # By default, Spark ignores files last modified more than a week before the newest file.
    return reader.option("maxFileAge", "36500d").parquet(folder)


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Remove duplicate rows from a stream.

    Unlike batch deduplication, Spark's streaming deduplication has no partial aggregation before the shuffle, so all
    duplicates of a hot row would go to one task. Deduplicating within each Arrow batch first reduces that skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distinct = (
                pa.Table.from_batches([batch])
                .group_by(batch.schema.names, use_threads=False)
                .aggregate([])
            )
            yield from distinct.to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema).distinct()


class StreamJob(ABC):
    """Base class for streaming jobs that store their checkpoint and output under `folder` and resume on restart."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and return a writer configured with its sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output table as of the last completed micro-batch."""

    def start(self, *streams: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every `interval` (e.g. `1 minute`). If unset, process available data and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.writer(*streams)
            .option("checkpointLocation", f"{self.folder}/progress")
            .trigger(**trigger)
        )
        # The query copies the session config when it starts.
        with default_settings(self.spark, STATE_STORE_CONF):
            return writer.start()

    def catch_up(self, *streams: DataFrame) -> None:
        """Process all data that has arrived since the last run, blocking until the query terminates."""
        self.start(*streams).awaitTermination()


class AppendJob(StreamJob):
    """Base class for jobs that append to a Parquet table. The sink's metadata log excludes uncommitted files."""

    schema: str

    @abstractmethod
    def new_rows(self, *streams: DataFrame) -> DataFrame:
        """Return the stream of rows to append."""

    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        return (
            self.new_rows(*streams)
            .writeStream.format("parquet")
            .option("path", f"{self.folder}/table")
        )

    def result(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(f"{self.folder}/table")


class UpsertJob(StreamJob):
    """Base class for jobs that maintain an aggregate in a keyed table. Each micro-batch upserts only changed rows."""

    schema: str
    key: list[str]

    @abstractmethod
    def aggregate(self, stream: DataFrame) -> DataFrame:
        """Return the streaming aggregate, with one row per key."""

    def remove_if(self) -> Column | None:
        """Return the delete condition for aggregate rows, or None to keep all rows."""
        return None

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return (
            self.aggregate(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self._store)
        )

    def result(self) -> DataFrame:
        return self._table().read()

    def _table(self) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.folder}/table", self.schema, self.key)

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        table = self._table()
        if table.has_version(batch_id):
            # This batch was written before a crash. Run it through the noop sink so that Spark still commits its state.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.upsert(batch_df, batch_id, self.remove_if())
