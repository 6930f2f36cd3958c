"""Market basket analysis queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.baskets import affinity
from tillhouse.sources.tables import read_source


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product pairs that co-occur in at least three orders."""
    return affinity.compute_association_rules(read_source(spark, data_dir, "orders"))


def frequent_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the itemsets of two to four products that occur in at least ten orders."""
    return affinity.find_frequent_itemsets(read_source(spark, data_dir, "orders"))


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products into families connected by repeated co-purchases."""
    return affinity.find_product_families(read_source(spark, data_dir, "orders"))


def product_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PageRank score of each product in the co-purchase graph."""
    return affinity.compute_centrality(read_source(spark, data_dir, "orders"))
