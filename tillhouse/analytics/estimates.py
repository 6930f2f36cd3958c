"""Approximate aggregations using sketches: fixed-size summaries that are built per task and then merged."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)

from tillhouse.functions.times import utc_month
from tillhouse.operators.unnest import explode_product_ids

# 2^14 HyperLogLog buckets: at most 16 KB per sketch, for a standard error of 0.8%.
BUYER_SKETCH_BITS = 14

# A KLL sketch of this size has a normalized rank error below 0.15% at 99% confidence.
QUANTILE_SKETCH_SIZE = 2_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# A frequent-items sketch that tracks M items has a count error of at most 3.5 / M of the total item count.
FREQUENT_ITEMS_ERROR = 3.5

# A large scan produces too many partial sketches for a single task to merge, so pre-merge them in this many buckets.
NUM_MERGE_BUCKETS = 256


def build_buyer_sketches(orders: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of buyers for each tenant and month."""
    # Hash the IDs first because the sketch ignores empty strings.
    return (
        orders.dropna(subset=["tenant_id", "user_id", "created_at"])
        .groupBy("tenant_id", utc_month(col("created_at")).alias("order_month"))
        .agg(hll_sketch_agg(xxhash64("user_id"), BUYER_SKETCH_BITS).alias("sketch"))
    )


def estimate_distinct_buyers(sketches: DataFrame) -> DataFrame:
    """Merge the sketches to estimate distinct buyers per tenant and month, per tenant, per month and overall."""
    buyer_count = hll_sketch_estimate(hll_union_agg("sketch"))
    return sketches.cube("tenant_id", "order_month").agg(buyer_count.alias("buyers"))


def estimate_invoice_quantiles(billing: DataFrame) -> DataFrame:
    """Estimate the median and upper percentiles of invoice amounts per tenant and overall (null `tenant_id`)."""
    invoice_count = F.sum("invoices").alias("invoices")
    merged_sketch = kll_merge_agg_double("sketch", QUANTILE_SKETCH_SIZE)
    quantiles = kll_sketch_get_quantile_double(
        merged_sketch, lit(list(QUANTILES.values()))
    )
    return (
        billing.select(
            "tenant_id", col("payment_details.amount").cast("double").alias("amount")
        )
        .dropna()
        .withColumn("lane", _merge_bucket())
        .groupingSets([["lane", "tenant_id"], ["lane"]], "lane", "tenant_id")
        .agg(
            count("*").alias("invoices"),
            kll_sketch_agg_double("amount", QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
        .groupBy("tenant_id")
        .agg(
            invoice_count,
            *[quantiles[index].alias(name) for index, name in enumerate(QUANTILES)],
        )
    )


def find_heavy_hitters(orders: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return every product with at least `min_share` of all units sold, and none with less than `min_share / 2`.

    The sketch is sized for a maximum error of `min_share / 4`, and the filter threshold is midway between the
    two bounds. Orders are scanned once, and only sketches are shuffled.
    """
    tolerance = min_share / 4
    max_items_tracked = lit(math.ceil(FREQUENT_ITEMS_ERROR / tolerance))
    max_candidates = lit(math.ceil(2 / min_share))
    sketch = call_function(
        "approx_top_k_accumulate", col("product_id"), max_items_tracked
    )
    merged_sketch = call_function(
        "approx_top_k_combine", col("sketch"), max_items_tracked
    )
    top_items = call_function("approx_top_k_estimate", merged_sketch, max_candidates)
    return (
        explode_product_ids(orders)
        .dropna()
        .withColumn("lane", _merge_bucket())
        .groupBy("lane")
        .agg(sketch.alias("sketch"), count("*").alias("units"))
        # Group by a constant: on empty input, a global aggregation fails because Spark cannot combine zero sketches.
        .groupBy(lit("all"))
        .agg(top_items.alias("leaders"), F.sum("units").alias("all_units"))
        .select(inline("leaders").alias("product_id", "total_sold"), "all_units")
        .filter(col("total_sold") >= col("all_units") * (min_share - tolerance))
    )


def _merge_bucket() -> Column:
    return pmod(spark_partition_id(), NUM_MERGE_BUCKETS)
