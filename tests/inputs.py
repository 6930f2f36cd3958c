"""Helpers for building small, hand-written test inputs."""

import json
from datetime import datetime, timezone
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema

from tillhouse import schemas
from tillhouse.operators.frames import literal_table


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=timezone.utc)


def items(*pairs: tuple[str | None, int | str | None]) -> list[dict]:
    return [
        {"product_id": product, "price": None if price is None else Decimal(price)}
        for product, price in pairs
    ]


def make_source_arrow_table(source: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the nested schema of `source`. Columns missing from a row are null."""
    return pa.Table.from_pylist(rows, to_arrow_schema(schemas.SOURCES[source]))


def source_table(spark: SparkSession, source: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        make_source_arrow_table(source, rows), schemas.SOURCES[source]
    )


def tagged(**attributes: str) -> dict:
    """Build a document of type-tagged string attributes."""
    return {name: {"S": text} for name, text in attributes.items()}


def scan_pages(spark: SparkSession, *pages: tuple[str, int, list | str]) -> DataFrame:
    """Build scan pages from (table, scan number, documents or raw body) tuples, assigning ids in input order."""
    rows = [
        (
            page_id,
            table,
            scan_no,
            body if isinstance(body, str) else json.dumps({"Items": body}),
        )
        for page_id, (table, scan_no, body) in enumerate(pages, start=1)
    ]
    return literal_table(
        spark, rows, "page_id bigint, source_table string, scan_no int, body string"
    )


def evaluate_expression(spark: SparkSession, expression, texts) -> dict:
    """Apply `expression`, a function of a string column, to `texts` and return the results keyed by input text."""
    input_df = literal_table(
        spark, [(text,) for text in texts], "text string"
    ).repartition(1)
    result: Column = expression(col("text"))
    return {
        row["text"]: row["result"]
        for row in input_df.withColumn("result", result).toArrow().to_pylist()
    }
