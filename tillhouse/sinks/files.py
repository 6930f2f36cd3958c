"""Parquet file sink."""

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as Parquet to `path`, which must not already exist, and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
