"""Chunks with deterministic paths: page `i` of a table's latest scan is `<table>/<table>-data-<i>.json`.

Paths and contents depend only on the pages, so the lake can be reconciled against them and repaired chunk by chunk.
An initial load is a repair in which every chunk is missing. All file I/O runs on the executors.
"""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    format_string,
    lit,
    regexp_replace,
    sha2,
    transform,
    url_encode,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.operators.frames import with_computed
from tillhouse.operators.joins import lookup_join, materialise_for_lookup
from tillhouse.operators.ordering import RunningSum, with_running_sums
from tillhouse.plans.lake_lines import standalone_json_line
from tillhouse.sources.scan_pages import SNAPSHOT_KEY, get_latest_scans, parsed_page
from tillhouse.storage import REPLACED_AREA
from tillhouse.task_files import TaskFiles
from tillhouse.workers import distribute_library
from tillhouse.workspace import checkpointed, unique_name

_PAGE_KEY = ["source_table", "page_id"]


def build_expected_chunks(pages_df: DataFrame) -> DataFrame:
    """Return `source_table`, `chunk_no`, `chunk_path` and `content` per readable page of each table's latest scan."""
    contents_df = _contents(pages_df)
    return contents_df.join(_build_chunk_manifest(contents_df), _PAGE_KEY).select(
        "source_table", "chunk_no", "chunk_path", "content"
    )


def _contents(pages_df: DataFrame) -> DataFrame:
    latest_df = lookup_join(
        pages_df,
        materialise_for_lookup(get_latest_scans(pages_df)),
        SNAPSHOT_KEY,
        "left_semi",
    )
    json_lines = transform(
        "items", lambda document: concat(standalone_json_line(document), lit("\n"))
    )
    return checkpointed(
        with_computed(latest_df, items=parsed_page()["Items"])
        .where(col("items").isNotNull())
        .select(*_PAGE_KEY, concat_ws("", json_lines).cast("binary").alias("content"))
    )


def _build_chunk_manifest(contents_df: DataFrame) -> DataFrame:
    """Return each page's `chunk_no`, `chunk_path` and expected digest (`wanted`) without shuffling the contents."""
    digests_df = checkpointed(
        contents_df.select(*_PAGE_KEY, _content_digest().alias("wanted"))
    )
    numbered_df = with_running_sums(
        digests_df,
        list(map(col, _PAGE_KEY)),
        number=RunningSum(within=("source_table",)),
    )
    path = format_string("%1$s/%1$s-data-%2$d.json", _escaped_folder_name(), "chunk_no")
    return (
        numbered_df.withColumn("chunk_no", col("number") - 1)
        .withColumn("chunk_path", path)
        .drop("number")
    )


class ChunkStore:
    """Reads, writes and repairs the chunk files under a root directory."""

    def __init__(self, spark: SparkSession, root: str):
        distribute_library(spark)
        self._root = root

    def repair(self, pages_df: DataFrame) -> DataFrame:
        """Reconcile the lake with `pages_df` and return a `finding` for each expected or existing `chunk_path`.

        Rewrites `missing` and `damaged` chunks and leaves `intact` ones untouched. Existing `damaged` and `stale`
        files are archived under `_replaced`. Directories of tables with no pages are skipped.
        """
        contents_df = _contents(pages_df)
        status_df = checkpointed(
            self._findings(
                _build_chunk_manifest(contents_df),
                pages_df.select("source_table").distinct(),
            )
        )
        status = col("finding")
        self._set_aside(status_df.where(status.isin("damaged", "stale")))
        self.write(
            contents_df.join(
                materialise_for_lookup(
                    status_df.where(status.isin("missing", "damaged"))
                ),
                _PAGE_KEY,
            )
        )
        return status_df.drop("page_id")

    def write(self, chunks_df: DataFrame) -> None:
        """Write each `content` to its `chunk_path`. A failed write fails the job."""

        def write_chunk(fs: TaskFiles, chunk: dict) -> list[dict]:
            with fs.writing(chunk["chunk_path"]) as file:
                file.write(chunk["content"])
            return []

        self._for_each(
            chunks_df.select("chunk_path", "content"), write_chunk, "chunk_path string"
        ).count()

    def with_contents(self, chunks_df: DataFrame) -> DataFrame:
        """Add the `content` of each `chunk_path`, or null if missing. Spark's own readers would skip empty files."""

        def read_chunk(fs: TaskFiles, chunk: dict) -> list[dict]:
            if not fs.exists(chunk["chunk_path"]):
                return [chunk]
            with fs.reading(chunk["chunk_path"]) as file:
                return [chunk | {"content": file.read()}]

        return self._for_each(
            chunks_df, read_chunk, f"{chunks_df.schema.toDDL()}, content binary"
        )

    def _findings(self, expected_df: DataFrame, tables_df: DataFrame) -> DataFrame:
        def list_chunks(fs: TaskFiles, table: dict) -> list[dict]:
            return [
                table | {"chunk_path": f"{table['folder']}/{name}"}
                for name in fs.names_in(table["folder"])
            ]

        table_dirs_df = tables_df.withColumn("folder", _escaped_folder_name())
        paths_df = self._for_each(
            table_dirs_df, list_chunks, "source_table string, chunk_path string"
        )
        # Path rows are small but expensive to process, so set the partition count explicitly rather than by data size.
        num_partitions = int(
            tables_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        join_keys = ["source_table", "chunk_path"]
        actual_df = self.with_contents(
            paths_df.repartition(num_partitions, "chunk_path")
        ).select(*join_keys, _content_digest().alias("stored"))
        status = (
            when(col("wanted").isNull(), "stale")
            .when(col("stored").isNull(), "missing")
            .when(col("stored") != col("wanted"), "damaged")
            .otherwise("intact")
        )
        return expected_df.join(actual_df, join_keys, "full").select(
            *join_keys, "page_id", status.alias("finding")
        )

    def _set_aside(self, chunks_df: DataFrame) -> None:
        archive_dir = f"{REPLACED_AREA}/{unique_name('repair')}"

        def archive_chunk(fs: TaskFiles, chunk: dict) -> list[dict]:
            # On a task retry, some chunks may already have been moved.
            if fs.exists(chunk["chunk_path"]):
                fs.move(chunk["chunk_path"], f"{archive_dir}/{chunk['chunk_path']}")
            return []

        self._for_each(
            chunks_df.select("chunk_path"), archive_chunk, "chunk_path string"
        ).count()

    def _for_each(
        self,
        df: DataFrame,
        process_row: Callable[[TaskFiles, dict], list[dict]],
        schema: str,
    ) -> DataFrame:
        """Flat-map `process_row` over `df`, yielding after each row so a task holds at most one file in memory."""
        root = self._root
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

        def process_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            fs = TaskFiles(root)
            for batch in batches:
                for row in batch.to_pylist():
                    yield pa.RecordBatch.from_pylist(process_row(fs, row), arrow_schema)

        return df.mapInArrow(process_batches, schema)


def _content_digest() -> Column:
    return sha2("content", 256)


def _escaped_folder_name() -> Column:
    """Escape the table name to prevent path traversal and avoid reserved or hidden paths."""
    return regexp_replace(
        regexp_replace(url_encode("source_table"), r"^\.", "%2E"), "^_", "%5F"
    )
