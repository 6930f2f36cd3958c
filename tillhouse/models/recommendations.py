"""Recommend products from each customer's tenant using popularity and association rules.

The score of product B for a customer is the share of the tenant's customers who bought B, plus the confidence
of every rule A -> B for which the customer has bought A. Co-occurrence in a large order is a weak signal, so
orders are down-weighted by size.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    size,
    sort_array,
    when,
    zeroifnull,
)

from tillhouse.functions.items import is_present
from tillhouse.functions.times import utc_start_of_day
from tillhouse.operators.frames import spread, union_all
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ordering import RunningSum, top_n_per_group, with_running_sums
from tillhouse.operators.unnest import explode_product_ids
from tillhouse.schemas import CUSTOMER_KEY, ORDER_KEY, PRODUCT_KEY
from tillhouse.workspace import checkpointed

# Minimum support count and confidence for a rule. Weaker rules are no more informative than popularity.
MIN_RULE_ORDERS = 2
MIN_CONFIDENCE = 0.05
# Smoothing term added to the confidence denominator, so that two orders out of two do not give 100% confidence.
PRIOR_ORDERS = 10
# Pairs have full weight for up to this many other products in an order. Beyond that they share this total weight.
MAX_FULL_WEIGHT_CO_ITEMS = 5

_POPULARITY_RANK_KEY = ["tenant_id", "place"]
_SHORT_RANK_RANGE = 20
# Partition a customer's candidates into bands of this many ranks, so that no task gets a whole large catalog.
_BAND_PLACES = 50_000


def recommend(orders: DataFrame, train_before: date, count: int = 5) -> DataFrame:
    """Return each customer's top `count` unpurchased products, trained on orders before `train_before`.

    Avoids a cross join of customers and the catalog. A product that no rule suggests is scored by popularity
    alone, so the top products are always among the rule candidates and the most popular unpurchased products.

    Candidates far outnumber purchases. They are counted up front, and aggregated only after repartitioning to
    bound the number of rows per task.
    """
    training = orders.filter(col("created_at") < utc_start_of_day(train_before)).dropna(
        subset=CUSTOMER_KEY
    )
    units = explode_product_ids(training, *CUSTOMER_KEY, "order_id").filter(
        is_present(col("product_id"))
    )
    customer_products = checkpointed(
        units.select(*CUSTOMER_KEY, "product_id").distinct()
    )
    customers = checkpointed(
        customer_products.groupBy(*CUSTOMER_KEY).agg(F.count("*").alias("products"))
    )
    popularity = checkpointed(_compute_popularity(customer_products, customers))

    # From here on, a product's join key is its tenant and popularity rank (`place`).
    purchases = checkpointed(_with_popularity_rank(customer_products, popularity))
    catalog = popularity.select(*_POPULARITY_RANK_KEY, "product_id", "buyer_share")
    rules = _with_popularity_rank(_rules(units), popularity, "buyers").select(
        *_POPULARITY_RANK_KEY,
        "buyers",
        col("suggested").alias("product_id"),
        "confidence",
    )
    rules = checkpointed(
        lookup_join(
            rules, catalog.withColumnRenamed("place", "next"), PRODUCT_KEY, "inner"
        )
    )
    rule_candidates = lookup_join(
        purchases.drop("product_id"), rules, _POPULARITY_RANK_KEY, "inner"
    ).select(
        *CUSTOMER_KEY,
        col("next").alias("place"),
        "product_id",
        "buyer_share",
        "confidence",
    )
    base_row_count = _total(customers, 2 * col("products") + count)
    popular_ranks = _popular_candidate_ranks(
        purchases, spread(customers, base_row_count, *CUSTOMER_KEY), count
    )
    popular_candidates = lookup_join(
        popular_ranks, catalog, _POPULARITY_RANK_KEY, "inner"
    )
    candidates = union_all(
        [rule_candidates, popular_candidates, purchases.withColumn("bought", lit(True))]
    )
    banded = candidates.withColumn("band", floor(col("place") / _BAND_PLACES))
    scored = (
        spread(
            banded, _total(rules, col("buyers")) + base_row_count, *CUSTOMER_KEY, "band"
        )
        .groupBy(*CUSTOMER_KEY, "band", "product_id")
        .agg(
            (zeroifnull(F.sum("confidence")) + F.max("buyer_share")).alias("score"),
            F.max("bought").alias("bought"),
        )
        .filter(col("bought").isNull())
    )
    top_products = top_n_per_group(
        scored, CUSTOMER_KEY, [desc("score"), asc("product_id")], count, "rec_rank"
    )
    return top_products.select(*CUSTOMER_KEY, "rec_rank", "product_id", "score")


def _compute_popularity(
    customer_products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Compute each product's `buyers`, `buyer_share` and popularity rank (`place`) within its tenant."""
    buyer_counts = customer_products.groupBy(*PRODUCT_KEY).agg(
        F.count("*").alias("buyers")
    )
    order_by = [asc("tenant_id"), desc("buyers"), asc("product_id")]
    ranked = with_running_sums(
        buyer_counts, order_by, place=RunningSum(within=("tenant_id",))
    )
    return lookup_join(
        ranked, customers.groupBy("tenant_id").count(), ["tenant_id"]
    ).select(
        *PRODUCT_KEY,
        "place",
        "buyers",
        (col("buyers") / col("count")).alias("buyer_share"),
    )


def _total(rows: DataFrame, amount: Column) -> int:
    return rows.select(F.sum(amount)).first()[0] or 0


def _with_popularity_rank(
    rows: DataFrame, popularity: DataFrame, *metric_cols: str
) -> DataFrame:
    """Add each product's rank (`place`) and any `metric_cols` from `popularity`."""
    return lookup_join(
        rows,
        popularity.select(*PRODUCT_KEY, "place", *metric_cols),
        PRODUCT_KEY,
        "inner",
    )


def _popular_candidate_ranks(
    purchases: DataFrame, customers: DataFrame, count: int
) -> DataFrame:
    """Generate candidate ranks that cover each customer's `count` most popular unpurchased products.

    These lie within the top `products + count` ranks. For a customer with many products, generating that whole
    range would skew one task. Beyond a short initial range, each purchase instead generates the next `count`
    ranks, which finds the same products.
    """
    rank = col("place")
    top_ranks = customers.select(
        *CUSTOMER_KEY,
        explode(
            sequence(lit(1), least("products", lit(_SHORT_RANK_RANGE)) + count)
        ).alias("place"),
    )
    heavy_buyers = customers.filter(col("products") > _SHORT_RANK_RANGE)
    ranks_after_purchases = (
        lookup_join(
            purchases.filter(rank > _SHORT_RANK_RANGE),
            heavy_buyers,
            CUSTOMER_KEY,
            "inner",
        )
        .filter(rank < col("products") + count)
        .select(*CUSTOMER_KEY, explode(sequence(rank + 1, rank + count)))
    )
    return top_ranks.union(ranks_after_purchases)


def _rules(units: DataFrame) -> DataFrame:
    """Mine association rules per tenant: antecedent `product_id`, consequent `suggested` and `confidence`.

    Confidence is less than the mean weight (`evidence`) of a product's orders, so orders weighted below
    `MIN_CONFIDENCE` cannot produce a rule on their own. They are excluded from pair generation and only checked
    against candidate rules from smaller orders. Each product has at most
    `MAX_FULL_WEIGHT_CO_ITEMS / MIN_CONFIDENCE` candidates, so the cost is linear in the number of purchases.
    """
    order_products = (
        units.dropna(subset=["order_id"]).select(*ORDER_KEY, "product_id").distinct()
    )
    order_weights = order_products.groupBy(*ORDER_KEY).agg(
        _pair_weight(F.count("*")).alias("evidence")
    )
    order_products = checkpointed(
        lookup_join(order_products, order_weights, ORDER_KEY, "inner")
    )
    is_weak = col("evidence") < MIN_CONFIDENCE
    product_stats = order_products.groupBy(*PRODUCT_KEY).agg(
        (F.count("*") + PRIOR_ORDERS).alias("base"),
        count_if(is_weak).alias("weak_orders"),
        zeroifnull(F.sum(when(is_weak, col("evidence")))).alias("weak_evidence"),
    )

    def meets_thresholds(orders: Column, evidence: Column) -> Column:
        return (orders >= MIN_RULE_ORDERS) & (evidence / col("base") >= MIN_CONFIDENCE)

    rule_key = [*PRODUCT_KEY, "suggested", "base"]
    candidate_rules = checkpointed(
        lookup_join(
            _count_product_pairs(order_products.filter(~is_weak)),
            product_stats,
            PRODUCT_KEY,
            "inner",
        )
        .filter(
            meets_thresholds(
                col("orders") + col("weak_orders"),
                col("evidence") + col("weak_evidence"),
            )
        )
        .select(*rule_key, "orders", "evidence")
    )
    probes = lookup_join(
        order_products.filter(is_weak),
        candidate_rules.select(*rule_key),
        PRODUCT_KEY,
        "inner",
    )
    consequents = order_products.filter(is_weak).select(
        *ORDER_KEY, col("product_id").alias("suggested")
    )
    matches = lookup_join(
        probes, consequents, [*ORDER_KEY, "suggested"], "left_semi"
    ).select(*rule_key, lit(1), "evidence")
    # Decimal sums do not depend on row order, which keeps scores and tie-breaking deterministic across runs.
    return (
        candidate_rules.union(matches)
        .groupBy(*rule_key)
        .agg(F.sum("orders").alias("orders"), F.sum("evidence").alias("evidence"))
        .filter(meets_thresholds(col("orders"), col("evidence")))
        .select(
            *PRODUCT_KEY,
            "suggested",
            (col("evidence") / col("base")).cast("decimal(7,6)").alias("confidence"),
        )
    )


def _pair_weight(order_size: Column) -> Column:
    return (
        MAX_FULL_WEIGHT_CO_ITEMS
        / greatest(order_size - 1, lit(MAX_FULL_WEIGHT_CO_ITEMS))
    ).cast("decimal(8,7)")


def _count_product_pairs(order_products: DataFrame) -> DataFrame:
    """Sum `orders` and `evidence` per co-purchased pair, in both directions. Identical baskets are merged first."""
    baskets = checkpointed(
        order_products.groupBy(*ORDER_KEY, "evidence")
        .agg(sort_array(collect_list("product_id")).alias("products"))
        .filter(size("products") > 1)
        .groupBy("tenant_id", "products")
        .agg(F.count("*").alias("orders"), F.sum("evidence").alias("evidence"))
    )
    basket_size = size("products")
    return (
        spread(
            baskets,
            _total(baskets, basket_size * (basket_size - 1)),
            "tenant_id",
            "products",
        )
        .withColumn("product_id", explode("products"))
        .select(
            *PRODUCT_KEY, explode("products").alias("suggested"), "orders", "evidence"
        )
        .filter(col("product_id") != col("suggested"))
        .groupBy(*PRODUCT_KEY, "suggested")
        .agg(F.sum("orders").alias("orders"), F.sum("evidence").alias("evidence"))
    )
