"""Read input tables from a data directory that holds one `<table>.parquet` file or directory per table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor, pmod
from pyspark.sql.types import StructType

from tillhouse import schemas

PAGES_PER_RUN = 128


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_source(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    """Read a source table with its typed, nested schema."""
    return _read(
        spark, data_dir, schemas.get_catalog_table_name(source), schemas.SOURCES[source]
    )


def read_sources(
    spark: SparkSession, data_dir: str, *sources: str
) -> dict[str, DataFrame]:
    """Read the nested tables for the given sources, defaulting to all five."""
    return {
        source: read_source(spark, data_dir, source)
        for source in sources or schemas.SOURCES
    }


def read_text_source(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    """Read a source's records with every column as a string, as a query service returns them."""
    schema = schemas.struct(
        **dict.fromkeys(schemas.SOURCES[source].names, schemas.TEXT)
    )
    return _read(spark, data_dir, f"txt_{source}", schema)


def read_scan_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the saved pages of all full scans of the document store."""
    return _repartition_across_cores(
        _read(spark, data_dir, "scan_pages", schemas.SCAN_PAGES)
    )


def read_result_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the saved CSV pages of all extract queries."""
    return _repartition_across_cores(
        _read(spark, data_dir, "result_pages", schemas.RESULT_PAGES)
    )


def _read(
    spark: SparkSession, data_dir: str, table: str, schema: StructType
) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(data_dir, table))


def _repartition_across_cores(pages_df: DataFrame) -> DataFrame:
    """Repartition if there are fewer partitions than cores, since pages are small on disk but expensive to parse.

    Blocks of consecutive pages share a partition, so that each task writes few files. Larger tables are not shuffled.
    """
    num_cores = pages_df.sparkSession.sparkContext.defaultParallelism
    if pages_df.rdd.getNumPartitions() >= num_cores:
        return pages_df
    return pages_df.repartitionById(
        num_cores, pmod(floor(col("page_id") / PAGES_PER_RUN), num_cores).cast("int")
    )
