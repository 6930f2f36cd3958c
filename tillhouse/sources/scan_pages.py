"""Read saved scans of the document store. A page's body is `{"Items": [document, ...], "LastEvaluatedKey": ...}`."""

from collections.abc import Iterator
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lag,
    lead,
    lit,
    max_by,
    monotonically_increasing_id,
    posexplode,
    regexp_replace,
    transform,
    trim,
    when,
)

from tillhouse.functions import tagged
from tillhouse.functions.columns import let
from tillhouse.functions.json_text import parse_json_strict
from tillhouse.schemas import DEFAULT_ID_COLUMN, ID_COLUMNS, TEXT, struct

# Identifies a single scan of a table.
SNAPSHOT_KEY = ["source_table", "scan_no"]

# Attributes needed to derive the key of an ingested document from any table.
_ID_ATTRIBUTES = [*ID_COLUMNS.values(), DEFAULT_ID_COLUMN]
KEY_ATTRIBUTES = struct(**dict.fromkeys(["tenant_id", *_ID_ATTRIBUTES], TEXT))


def read_page_files(
    spark: SparkSession, path: str, table: str, scan_no: int
) -> DataFrame:
    """Read a scan from files with one page per line. Page IDs are unique and increase within each file."""
    return _lines_to_pages(spark.read.text(path), col("value"), table, scan_no)


def read_item_files(
    spark: SparkSession, path: str, table: str, scan_no: int
) -> DataFrame:
    """Read a table export with one `{"Item": document}` per line. Each line becomes a single-document page."""
    body = regexp_replace(
        "value", r'(?s)\A\s*\{\s*"Item"\s*:(.*)\}\s*\z', '{"Items":[$1]}'
    )
    return _lines_to_pages(spark.read.text(path), body, table, scan_no)


def _lines_to_pages(
    lines_df: DataFrame, body: Column, table: str, scan_no: int
) -> DataFrame:
    return lines_df.filter(trim("value") != "").select(
        monotonically_increasing_id().alias("page_id"),
        lit(table).alias("source_table"),
        lit(scan_no).alias("scan_no"),
        col("_metadata.file_modification_time").alias("scanned_at"),
        body.alias("body"),
    )


@cache
def parsed_page() -> Column:
    """Parse a page's `body` into a struct of `Items` and `LastEvaluatedKey`.

    `Items` is null unless the body is a valid JSON object with that array, so a truncated page yields no documents.
    Only pages with a non-document item fall back to per-item parsing; that item becomes null and keeps its position.
    """

    def parse_body(item_type: str) -> Column:
        return parse_json_strict(
            col("body"), f"struct<Items:array<{item_type}>,LastEvaluatedKey:string>"
        )

    def parse_items(page: Column) -> Column:
        return page.withField(
            "Items",
            transform(
                page["Items"],
                lambda item: parse_json_strict(item, tagged.DOCUMENT_SCHEMA),
            ),
        )

    return coalesce(
        parse_body(tagged.DOCUMENT_SCHEMA), let(parse_body("string"), parse_items)
    )


def documents(pages_df: DataFrame) -> DataFrame:
    """Explode pages into one row per tagged `document`, with a 1-based `item_no` and all page columns except `body`."""
    exploded_items = posexplode(parsed_page()["Items"]).alias("item_no", "document")
    return (
        pages_df.select("*", exploded_items)
        .withColumn("item_no", col("item_no") + 1)
        .drop("body")
    )


def extract_attribute_text(name: str | Column) -> Column:
    """Extract a top-level string or number attribute of `document` as a string."""
    return tagged.get_string_or_number(col("document")[name])


def id_attribute_name() -> Column:
    """Return the name of the document ID attribute for the row's `source_table`."""
    cases = [
        when(col("source_table") == table, name) for table, name in ID_COLUMNS.items()
    ]
    return coalesce(*cases, lit(DEFAULT_ID_COLUMN))


def document_id_column() -> Column:
    """Return `document_id`, taken from the `KEY_ATTRIBUTES` column that holds the ID for the row's `source_table`."""
    return coalesce(
        *[when(id_attribute_name() == name, col(name)) for name in _ID_ATTRIBUTES]
    ).alias("document_id")


def get_latest_documents(pages_df: DataFrame, **value_columns: Column) -> DataFrame:
    """Deduplicate each scan by (`tenant_id`, `document_id`), taking `value_columns` from the latest document.

    A refetched page has a higher ID, so the last document by position is the most recent. Documents with an
    incomplete key are dropped.
    """
    key_columns = [
        extract_attribute_text("tenant_id").alias("tenant_id"),
        extract_attribute_text(id_attribute_name()).alias("document_id"),
    ]
    payload = F.struct(*[column.alias(name) for name, column in value_columns.items()])
    return (
        documents(pages_df)
        .select(
            *SNAPSHOT_KEY,
            *key_columns,
            payload.alias("wanted"),
            F.struct("page_id", "item_no").alias("position"),
        )
        .dropna(subset=["tenant_id", "document_id"])
        .groupBy(*SNAPSHOT_KEY, "tenant_id", "document_id")
        .agg(max_by("wanted", "position").alias("latest"))
        .select(*SNAPSHOT_KEY, "tenant_id", "document_id", "latest.*")
    )


def iter_scan_numbers(pages_df: DataFrame) -> Iterator[int]:
    """Lazily iterate over distinct scan numbers in ascending order, for jobs that process scans sequentially."""
    return (
        row.scan_no
        for row in pages_df.select("scan_no")
        .distinct()
        .orderBy("scan_no")
        .toLocalIterator()
    )


def get_latest_scans(pages_df: DataFrame) -> DataFrame:
    """Return the highest `scan_no` for each `source_table` without reading page bodies."""
    return pages_df.groupBy("source_table").agg(F.max("scan_no").alias("scan_no"))


def get_adjacent_scans(pages_df: DataFrame) -> DataFrame:
    """Return each scan, readable or not, with its table's `previous_scan` and `next_scan`. Page bodies are not read."""
    scan_window = Window.partitionBy("source_table").orderBy("scan_no")
    adjacent_scans = {
        "previous_scan": lag("scan_no").over(scan_window),
        "next_scan": lead("scan_no").over(scan_window),
    }
    return pages_df.select(*SNAPSHOT_KEY).distinct().withColumns(adjacent_scans)


def filter_pages(
    pages_df: DataFrame, table: str, scan_no: int | None = None
) -> DataFrame:
    """Filter pages by table and, optionally, by scan number."""
    table_pages_df = pages_df.filter(col("source_table") == table)
    return (
        table_pages_df
        if scan_no is None
        else table_pages_df.filter(col("scan_no") == scan_no)
    )
