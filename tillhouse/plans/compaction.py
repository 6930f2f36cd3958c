"""Compact a registered table from many small JSON Lines chunks into a few Parquet files, keeping the table name."""

import math

from pyspark.sql import Column, DataFrame, Observation, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
)

from tillhouse.sources.catalog import Catalog
from tillhouse.storage import Storage, escape_name
from tillhouse.workspace import checkpointed, unique_name

DEFAULT_FILE_ROWS = 5_000_000
# Parquet files split only at row group boundaries, so small row groups preserve read parallelism with few files.
ROW_GROUP_BYTES = 16 * 2**20
# Maximum ratio of a file's row count to the average that is tolerated to avoid a shuffle.
MAX_FILE_SKEW = 1.2

_COMPACTED = "compacted"
# Temporary columns, uniquely named to avoid collisions with the table's columns.
_HASH = unique_name("hash")
_PLACE = unique_name("place")
# `monotonically_increasing_id` starts at a multiple of this value in each partition.
_IDS_PER_PARTITION = 2**33


def compact(
    catalog: Catalog, name: str, folder: str, file_rows: int = DEFAULT_FILE_ROWS
) -> bool:
    """Rewrite the lake table `name` under `folder`, in files of about `file_rows` rows.

    Returns False if the table is already compacted.

    `name` is a view that is redefined last, after the new files are verified to contain the same rows. An interrupted
    compaction therefore leaves the table unchanged, and dependent views are unaffected. The original chunks are
    retained; re-register their folder to roll back.
    """
    source_df = catalog.table(name)
    if (
        catalog.spark.catalog.getTable(catalog.identifier(name)).description
        == _COMPACTED
    ):
        return False
    # Parsing is the expensive step. Checkpoint so it runs once, across all executors, regardless of the file count.
    parsed_df, row_count, max_partition_rows = _checkpoint_with_counts(
        _with_row_hash(source_df)
    )
    num_files = max(math.ceil(row_count / file_rows), 1)
    num_partitions = parsed_df.rdd.getNumPartitions()
    coalesces_evenly = (
        num_partitions >= num_files
        and math.ceil(num_partitions / num_files) * max_partition_rows
        <= MAX_FILE_SKEW * row_count / num_files
    )
    write = (
        _write_coalesced if num_files == 1 or coalesces_evenly else _write_repartitioned
    )
    storage = Storage(catalog.spark, folder)
    version = unique_name(escape_name(name))
    with storage.staging() as staging_dir:
        expected_fingerprint = write(parsed_df, num_files, storage.url(staging_dir))
        compacted_df = catalog.spark.read.parquet(storage.url(staging_dir))
        if any(
            value != expected_fingerprint[metric]
            for metric, value in _fingerprint(compacted_df).asDict().items()
        ):
            raise RuntimeError(
                f"The compacted files of {name} differ from its chunks; the table is unchanged"
            )
        storage.publish(staging_dir, version, {"rows": row_count})
    catalog.register(version, storage.url(version), columns=compacted_df.schema.toDDL())
    catalog.create_view(
        name, f"SELECT * FROM {catalog.identifier(version)}", comment=_COMPACTED
    )
    return True


def _checkpoint_with_counts(rows: DataFrame) -> tuple[DataFrame, int, int]:
    """Return the checkpointed DataFrame, its row count and its largest partition's row count, using a single job."""
    observation = Observation()
    numbered_df = rows.withColumn(
        _PLACE, monotonically_increasing_id() % _IDS_PER_PARTITION + 1
    )
    checkpointed_df = checkpointed(
        numbered_df.observe(
            observation, count("*").alias("all"), F.max(_PLACE).alias("most")
        ).drop(_PLACE)
    )
    return checkpointed_df, observation.get["all"], observation.get["most"] or 0


def _write_coalesced(parsed: DataFrame, files: int, url: str) -> Row:
    """Coalesce and write a checkpointed DataFrame. Return its fingerprint, computed in the same pass."""
    observation = Observation()
    _write_parquet(
        parsed.coalesce(files).observe(observation, *_fingerprint_aggregates()), url
    )
    return Row(**observation.get)


def _write_repartitioned(parsed: DataFrame, files: int, url: str) -> Row:
    """Like `_write_coalesced`, but for too few or skewed partitions. Requires a shuffle and a second pass."""
    # Checkpointed row order is deterministic, so round-robin partitioning can skip the sort that `repartition` adds.
    partition_id = pmod(
        monotonically_increasing_id() + spark_partition_id(), files
    ).cast("int")
    _write_parquet(parsed.repartitionById(files, partition_id), url)
    return parsed.select(*_fingerprint_aggregates()).first()


def _write_parquet(parsed: DataFrame, url: str) -> None:
    parsed.drop(_HASH).write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(url)


def _fingerprint(rows: DataFrame) -> Row:
    """Return the row count and the sum of row hashes. This is order-independent and needs no shuffle."""
    return _with_row_hash(rows).select(*_fingerprint_aggregates()).first()


def _with_row_hash(rows: DataFrame) -> DataFrame:
    """Add a hash of each row's JSON. Hashing the row directly would skip nulls, conflating them with empty values."""
    row_json = to_json(struct("*"), {"ignoreNullFields": "false", "timeZone": "UTC"})
    return rows.withColumn(_HASH, xxhash64(row_json))


def _fingerprint_aggregates() -> list[Column]:
    return [
        count("*").alias("rows"),
        F.sum(col(_HASH).cast("decimal(20,0)")).alias("hashes"),
    ]
