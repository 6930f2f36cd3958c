"""Product catalog deduplication and the sorted price list export."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_last, min_by, struct

from tillhouse.operators.ordering import RunningSum, with_running_sums
from tillhouse.schemas import PRODUCT_KEY
from tillhouse.storage import Storage

EXPORT_FOLDER = "price_list"


def get_list_prices(products: DataFrame) -> DataFrame:
    """Return one row per tenant and product, with its maximum price as `list_price`."""
    return (
        products.dropna(subset=PRODUCT_KEY)
        .groupBy(*PRODUCT_KEY)
        .agg(F.max("price").alias("list_price"))
    )


def get_catalog_entries(products: DataFrame) -> DataFrame:
    """Like `get_list_prices`, but include the `name` of the highest-priced row. Break ties by ascending name."""
    price, name = col("price"), col("name")
    sort_key = struct(price.isNull(), -price, name.isNull(), name)
    return (
        products.dropna(subset=PRODUCT_KEY)
        .groupBy(*PRODUCT_KEY)
        .agg(min_by(name, sort_key).alias("name"), F.max(price).alias("list_price"))
    )


def build_numbered_price_list(products: DataFrame) -> DataFrame:
    """Sort all rows by tenant and descending price, and add global and per-tenant row numbers."""
    sort_cols = [
        asc_nulls_last("tenant_id"),
        desc_nulls_last("price"),
        asc_nulls_last("product_id"),
        asc_nulls_last("name"),
    ]
    prices = products.select("tenant_id", "product_id", "name", "price")
    numbered = with_running_sums(
        prices,
        sort_cols,
        line_no=RunningSum(),
        tenant_line_no=RunningSum(within=("tenant_id",)),
    )
    return numbered.select("line_no", "tenant_line_no", *prices.columns)


def export_price_list(products: DataFrame, root: str) -> DataFrame:
    """Overwrite `<root>/price_list` with the numbered list and read it back. File name order matches row order."""
    spark = products.sparkSession
    storage = Storage(spark, root)
    price_list = build_numbered_price_list(products)
    with storage.staging() as staging_dir:
        # Write one file per partition regardless of the session config, so that file name order matches row order.
        price_list.write.option("maxRecordsPerFile", 0).parquet(
            storage.url(staging_dir)
        )
        storage.publish(staging_dir, EXPORT_FOLDER)
    return spark.read.schema(price_list.schema).parquet(storage.url(EXPORT_FOLDER))
