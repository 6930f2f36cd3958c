"""Parse the CSV results of extract queries, where `""` is an empty string and an unquoted empty cell is null."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    col,
    concat,
    get,
    length,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    replace,
    struct,
    transform,
    when,
)

from tillhouse.operators.joins import lookup_join, materialise_for_lookup
from tillhouse.workspace import checkpointed

# `from_csv` parses a single row with a known schema, but a page holds many rows and its schema varies by query.
_ROW_PATTERN = r'(?!\z)((?:"[^"]*+"|[^"\n]++|")*+)(?:\n|\z)'
_CELL_PATTERN = r'((?:"[^"]*+"|[^",]++|")*+),'


def read_result_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a query result from CSV files that share a header, with every column as a string."""
    # With the default null marker, Spark would read a quoted empty cell as null too.
    return spark.read.csv(
        path,
        header=True,
        enforceSchema=False,
        multiLine=True,
        escape='"',
        nullValue="\x00",
    )


def parse_records(pages_df: DataFrame) -> DataFrame:
    """Return one row per record with its page metadata, 1-based `row_no` within the page, `cells` and `header`.

    Only page 0 of a query starts with the header, so the first row of any later page is a record. Queries
    without a header produce no rows. Headers are joined before the pages are exploded into rows.
    """
    is_first_page = col("page_no") == 0
    header = _cells(regexp_extract("body", _ROW_PATTERN, 1)).alias("header")
    headers_df = materialise_for_lookup(
        pages_df.filter(is_first_page & (col("body") != "")).select("query_id", header)
    )
    return (
        lookup_join(pages_df, headers_df, ["query_id"], "inner")
        .select(
            "*",
            posexplode(regexp_extract_all("body", lit(_ROW_PATTERN))).alias(
                "row_no", "row"
            ),
        )
        .withColumn("row_no", col("row_no") + when(is_first_page, 0).otherwise(1))
        .filter(col("row_no") > 0)
        .withColumn("cells", _cells(col("row")))
        .drop("body", "row")
    )


def find_pages_without_header(pages_df: DataFrame) -> DataFrame:
    """Return the non-empty pages that `parse_records` skips because their query's first page is missing or empty."""
    non_empty_df = pages_df.filter(col("body") != "")
    with_header_df = non_empty_df.filter(col("page_no") == 0).select("query_id")
    missing_header_df = checkpointed(
        pages_df.select("query_id")
        .distinct()
        .join(with_header_df, "query_id", "left_anti")
    )
    return (
        non_empty_df.limit(0)
        if missing_header_df.isEmpty()
        else lookup_join(non_empty_df, missing_header_df, ["query_id"], "left_semi")
    )


def explode_cells(pages_df: DataFrame) -> DataFrame:
    """Return one row per record and header column. Missing cells are null, and extra cells are ignored."""
    record_key = ["query_id", "page_no", "row_no"]
    return (
        parse_records(pages_df)
        .select(
            *record_key, "cells", posexplode("header").alias("index", "column_name")
        )
        .select(
            *record_key,
            (col("index") + 1).alias("column_no"),
            "column_name",
            get("cells", "index").alias("cell"),
        )
    )


def record_to_struct(columns: Sequence[str]) -> Column:
    """Convert a `parse_records` row to a struct of strings, resolving each column by name in the row's header."""
    column_indices = {
        name: (array_position("header", name) - 1).cast("int") for name in columns
    }
    return struct(
        *[get("cells", index).alias(name) for name, index in column_indices.items()]
    )


def _cells(row: Column) -> Column:
    def unquote(cell: Column) -> Column:
        unescaped = replace(cell.substr(lit(2), length(cell) - 2), lit('""'), lit('"'))
        return when(cell.startswith('"') & cell.endswith('"'), unescaped).when(
            cell != "", cell
        )

    return transform(
        regexp_extract_all(concat(row, lit(",")), lit(_CELL_PATTERN)), unquote
    )
