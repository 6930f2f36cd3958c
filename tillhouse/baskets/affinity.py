"""Product affinity analysis. A basket is the set of valid products with the same order ID, regardless of tenant."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, count, count_distinct, size

from tillhouse.operators.cooccurrence import (
    frequent_itemsets,
    find_frequent_pairs,
    with_item_counts,
)
from tillhouse.operators.graph import connected_components, page_rank
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.unnest import explode_valid_order_products
from tillhouse.workspace import checkpointed


def compute_association_rules(orders: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Return frequent product pairs with their confidence in both directions and their lift."""
    basket_items = _get_basket_items(orders)
    total_baskets = basket_items.select(count_distinct("basket")).scalar()
    confidence_ab, confidence_ba = (
        col("baskets") / col(f"baskets_{side}") for side in "ab"
    )
    return with_item_counts(
        find_frequent_pairs(basket_items, min_baskets), basket_items
    ).select(
        col("item_a").alias("product_a"),
        col("item_b").alias("product_b"),
        "baskets",
        confidence_ab.alias("confidence_ab"),
        confidence_ba.alias("confidence_ba"),
        (confidence_ab * total_baskets / col("baskets_b")).alias("lift"),
    )


def find_frequent_itemsets(
    orders: DataFrame, min_baskets: int = 10, max_size: int = 4
) -> DataFrame:
    """Return all itemsets of two to `max_size` products that occur in at least `min_baskets` baskets."""
    return frequent_itemsets(_get_basket_items(orders), min_baskets, max_size).select(
        array_join("members", ",").alias("product_ids"),
        size("members").alias("bundle_size"),
        "baskets",
    )


def find_product_families(orders: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Group products into connected components of the co-purchase graph, each identified by its lowest product ID."""
    basket_items = _get_basket_items(orders)
    nodes = basket_items.select(col("item").alias("node")).distinct()
    components = checkpointed(
        connected_components(nodes, _build_edges(basket_items, min_baskets))
    )
    families = components.groupBy("component").agg(
        F.min("node").alias("family_id"), count("*").alias("family_size")
    )
    return lookup_join(components, families, ["component"]).select(
        col("node").alias("product_id"), "family_id", "family_size"
    )


def compute_centrality(
    orders: DataFrame, min_baskets: int = 2, iterations: int = 20
) -> DataFrame:
    """Compute PageRank for each product with co-purchase edges, weighting edges by their shared basket count."""
    return page_rank(
        _build_edges(_get_basket_items(orders), min_baskets), iterations
    ).toDF("product_id", "links", "score")


def _get_basket_items(orders: DataFrame) -> DataFrame:
    return checkpointed(
        explode_valid_order_products(orders.dropna(subset=["order_id"]))
        .distinct()
        .toDF("basket", "item")
    )


def _build_edges(basket_items: DataFrame, min_baskets: int) -> DataFrame:
    pairs = find_frequent_pairs(basket_items, min_baskets)
    return pairs.withColumnsRenamed(
        {"item_a": "node_a", "item_b": "node_b", "baskets": "weight"}
    )
