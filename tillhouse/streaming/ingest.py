"""Streaming ingestion of scan pages into an append-only archive or a current snapshot of each table.

Each output line contains the decoded `document` and its source metadata. A table's full schema cannot be inferred from
an unbounded stream, so each document includes only its own attributes. Malformed pages are quarantined in full.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    format_string,
    inline,
    lit,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tillhouse import schemas
from tillhouse.functions.columns import let
from tillhouse.operators.frames import literal_table
from tillhouse.plans.lake_lines import standalone_json_line
from tillhouse.sources.catalog import build_read_schema, cast_to_schema
from tillhouse.sources.scan_pages import KEY_ATTRIBUTES, document_id_column, parsed_page
from tillhouse.storage import MANIFEST, Storage
from tillhouse.streaming.job import StreamJob

_DOCUMENTS = "documents"
_UNREADABLE = "unreadable"
_LAST_PAGES = "last_pages"

_POSITION_COLUMNS = ["page_id", "item_no", "source_table", "scan_no"]
_PAGE_LINE_SCHEMA = "page_id bigint, scan_no int, body string, source_table string"
_KEY_AND_TIME_SCHEMA = StructType(
    [*KEY_ATTRIBUTES, *schemas.struct(created_at=schemas.COUNT)]
)


class PageIngest(StreamJob):
    """Append each document from incoming pages exactly once, as JSON Lines partitioned by source table.

    `time_formats` lists additional patterns for parsing `created_at`, as in batch ingestion.
    """

    def __init__(
        self, spark: SparkSession, folder: str, time_formats: Sequence[str] = ()
    ):
        super().__init__(spark, folder)
        self._time_formats = time_formats

    def writer(self, pages: DataFrame) -> DataStreamWriter:
        lines = pages.select("source_table", inline(self._lines_of_page())).filter(
            col("part") != _LAST_PAGES
        )
        partitioned_writer = lines.writeStream.format("text").partitionBy(
            "part", "source_table"
        )
        return partitioned_writer.option("path", f"{self.folder}/lake")

    def documents(self, schema: StructType) -> DataFrame:
        """Return the ingested documents with the attributes in `schema`, plus their source page and position."""
        document_type = f"struct<{build_read_schema(schema)}>"
        line_schema = f"page_id bigint, item_no int, scan_no int, document {document_type}, source_table string"
        return cast_to_schema(
            self._read(_DOCUMENTS, line_schema).select(
                *_POSITION_COLUMNS, "document.*"
            ),
            schema,
            *_POSITION_COLUMNS,
        )

    def unreadable_pages(self) -> DataFrame:
        return self._read(_UNREADABLE, _PAGE_LINE_SCHEMA)

    def result(self) -> DataFrame:
        """Return each ingested document's position, key and creation time in epoch milliseconds."""
        return self.documents(_KEY_AND_TIME_SCHEMA).select(
            *_POSITION_COLUMNS, "tenant_id", document_id_column(), "created_at"
        )

    def _read(self, part: str, schema: str) -> DataFrame:
        lines = self.spark.read.schema(f"{schema}, part string").json(
            f"{self.folder}/lake"
        )
        return lines.filter(col("part") == part).drop("part")

    def _lines_of_page(self) -> Column:
        """Build a (part, line) array: one entry per document, plus a marker if the page is malformed or has no cursor."""

        def build_entry(part: str, line: Column) -> Column:
            return struct(lit(part).alias("part"), line.alias("line"))

        def build_document_entry(document: Column, index: Column) -> Column:
            template = '{"page_id":%d,"item_no":%d,"scan_no":%d,"document":%s}'
            document_json = standalone_json_line(document, self._time_formats)
            return build_entry(
                _DOCUMENTS,
                format_string(template, "page_id", index + 1, "scan_no", document_json),
            )

        def build_page_entries(page: Column) -> Column:
            marker = when(
                page["Items"].isNull(),
                build_entry(_UNREADABLE, to_json(struct("page_id", "scan_no", "body"))),
            ).when(
                page["LastEvaluatedKey"].isNull(),
                build_entry(_LAST_PAGES, to_json(struct("page_id"))),
            )
            documents = transform(
                coalesce(page["Items"], array()), build_document_entry
            )
            return concat(documents, array_compact(array(marker)))

        return let(parsed_page(), build_page_entries)


class CurrentSnapshots(PageIngest):
    """Publish each table's highest-numbered completed scan to `current/source_table=<table>`.

    A valid page with no pagination cursor marks a scan as complete. Until then, its documents accumulate under
    `waiting`. On completion, that directory is promoted to `current` unless a newer scan is already published, and
    late-arriving pages are appended there. Each page is therefore decoded and written once, and the cost of a
    micro-batch depends only on its own size.
    """

    def writer(self, pages: DataFrame) -> DataStreamWriter:
        lines = pages.select(
            "source_table", col("scan_no").alias("scan"), inline(self._lines_of_page())
        )
        return lines.writeStream.foreachBatch(self._store)

    def result(self) -> DataFrame:
        """Return the scan, key and creation time of each document in the current snapshots."""
        return super().result().drop("page_id", "item_no")

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch idempotently. Output paths include the batch ID and are skipped if already published."""
        storage = Storage(self.spark, self.folder)

        def get_current_scan_no(table: str) -> int | None:
            folder = f"current/{table}"
            return (
                storage.manifest(folder)["scan_no"]
                if storage.exists(f"{folder}/{MANIFEST}")
                else None
            )

        def list_staged_partitions(part: str) -> list[tuple[int, str, str]]:
            """Return (scan number, table directory, path) for each staged partition of `part`, latest scan first."""
            paths = storage.glob(f"{staging_dir}/part={part}/*/*")
            return sorted(
                (
                    (int(path.rpartition("=")[2]), path.split("/")[-2], path)
                    for path in paths
                ),
                reverse=True,
            )

        def publish_if_absent(path: str, folder: str, scan_no: int) -> None:
            target = f"{folder}/batch={batch_id}_{scan_no}"
            if not storage.exists(f"{target}/{MANIFEST}"):
                storage.publish(path, target)

        with storage.staging() as staging_dir:
            batch_df.write.partitionBy("part", "source_table", "scan").text(
                storage.url(staging_dir)
            )
            for scan_no, table, path in list_staged_partitions(_UNREADABLE):
                publish_if_absent(path, f"{_UNREADABLE}/{table}", scan_no)
            for scan_no, table, path in list_staged_partitions(_DOCUMENTS):
                is_late = scan_no == get_current_scan_no(table)
                publish_if_absent(
                    path,
                    f"current/{table}" if is_late else f"waiting/{table}/{scan_no}",
                    scan_no,
                )
            for scan_no, table, _ in list_staged_partitions(_LAST_PAGES):
                current_scan_no = get_current_scan_no(table)
                if current_scan_no is None or current_scan_no < scan_no:
                    storage.publish(
                        f"waiting/{table}/{scan_no}",
                        f"current/{table}",
                        {"scan_no": scan_no},
                    )

    def _read(self, part: str, schema: str) -> DataFrame:
        storage = Storage(self.spark, self.folder)
        base_dir = "current" if part == _DOCUMENTS else part
        batch_paths = [
            storage.url(folder) for folder in storage.published(f"{base_dir}/*/batch=*")
        ]
        if not batch_paths:
            return literal_table(self.spark, [], schema)
        lines = self.spark.read.load(
            batch_paths,
            "json",
            f"{schema}, batch string",
            basePath=storage.url(base_dir),
        )
        return lines.drop("batch")
