"""DataFrame helpers for literal tables, unions, repartitioning, type casts and computed columns."""

import math
from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType, StructType

from tillhouse.functions.columns import quoted

ROWS_PER_TASK = 1_000_000


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame of job metadata, using Arrow so that no Python workers are needed."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def spread(
    rows: DataFrame, estimated_rows: int, *key: str, min_tasks: int | None = None
) -> DataFrame:
    """Repartition by `key` into enough partitions for a stage that processes `estimated_rows` rows.

    Adaptive query execution (AQE) sizes partitions by compressed input bytes, not by the data they expand to in
    memory. `min_tasks` defaults to Spark's default parallelism.
    """
    min_partitions = min_tasks or rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(
        max(math.ceil(estimated_rows / ROWS_PER_TASK), min_partitions), *key
    )


def cast_decimals_to_double(rows: DataFrame) -> DataFrame:
    """Cast decimal columns to double. Jobs sum money as exact decimals and cast only their final result."""
    decimal_cols = [
        field.name for field in rows.schema if isinstance(field.dataType, DecimalType)
    ]
    return (
        rows.withColumns(
            {name: col(quoted(name)).cast("double") for name in decimal_cols}
        )
        if decimal_cols
        else rows
    )


def with_computed(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, evaluated once per row: Spark cannot inline a generator into downstream filters."""
    return rows.select(
        "*",
        inline(
            array(struct(*[column.alias(name) for name, column in columns.items()]))
        ),
    )
