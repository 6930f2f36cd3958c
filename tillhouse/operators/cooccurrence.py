"""Exact item co-occurrence counts for baskets of any size.

The input, `memberships`, has one distinct row per `basket` and `item`. It is read several times, so callers
should checkpoint it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_union,
    asc,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    element_at,
    explode,
    explode_outer,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    when,
    xxhash64,
)

from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import (
    broadcast_if_small,
    checkpoint_with_size,
    lookup_join,
)
from tillhouse.operators.ordering import top_n_per_group
from tillhouse.workspace import checkpointed

# Approximate maximum number of items collected into one array for pair generation.
BLOCK_SIZE = 100


def count_items(memberships: DataFrame) -> DataFrame:
    """Count the `baskets` that contain each item."""
    return memberships.groupBy("item").agg(count("*").alias("baskets"))


def find_frequent_pairs(
    memberships: DataFrame, min_baskets: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return each pair `item_a` < `item_b` that occurs in at least `min_baskets` baskets, with its basket count.

    Baskets of at most `block_size` items generate candidate pairs directly. Larger ones use prefix filtering
    (Chaudhuri, Ganti and Kaushik, 2006): each item's `min_baskets - 1` largest baskets are deferred. A frequent
    pair occurs in more baskets than that, so its smallest basket still generates it. Deferred baskets are then
    only checked for the candidate pairs, so a very large basket needs lookups rather than quadratic pair
    generation.
    """
    large_baskets, large_basket_bytes = checkpoint_with_size(
        _basket_sizes(memberships).filter(col("size") > block_size)
    )
    if not large_basket_bytes:
        return _count_pairs(_generate_small_basket_pairs(memberships)).filter(
            col("baskets") >= min_baskets
        )

    large_baskets = broadcast_if_small(large_baskets, large_basket_bytes)
    large_basket_items, item_bytes = checkpoint_with_size(
        lookup_join(memberships, large_baskets, ["basket"], "inner")
    )
    largest_first = [desc("size"), asc("basket")]
    deferred = top_n_per_group(
        large_basket_items, ["item"], largest_first, min_baskets - 1, "place"
    ).select("basket", "item")
    candidates = _generate_small_basket_pairs(
        lookup_join(memberships, large_baskets, ["basket"], "left_anti")
    ).union(
        _generate_large_basket_pairs(
            large_basket_items.join(deferred, ["basket", "item"], "left_anti").drop(
                "size"
            ),
            block_size,
        )
    )
    return _add_deferred_basket_counts(
        _count_pairs(candidates), deferred, large_basket_items, item_bytes, min_baskets
    )


def with_item_counts(pairs: DataFrame, memberships: DataFrame) -> DataFrame:
    """Add `baskets_a` and `baskets_b`: the number of baskets that contain each item of a pair."""
    for side in "ab":
        counts = count_items(memberships).toDF(f"item_{side}", f"baskets_{side}")
        pairs = lookup_join(pairs, counts, [f"item_{side}"], "inner")
    return pairs


def _basket_sizes(memberships: DataFrame) -> DataFrame:
    return memberships.groupBy("basket").agg(count("*").alias("size"))


def _count_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("item_a", "item_b").agg(F.sum("baskets").alias("baskets"))


def _generate_small_basket_pairs(memberships: DataFrame) -> DataFrame:
    """Generate each basket's item pairs, merging identical baskets first so that they are exploded only once."""
    later_items = F.slice("items", col("index") + 2, F.size("items"))
    return (
        memberships.groupBy("basket")
        .agg(sort_array(collect_list("item")).alias("items"))
        .filter(F.size("items") > 1)
        .groupBy("items")
        .agg(count("*").alias("baskets"))
        .select("*", posexplode("items").alias("index", "item_a"))
        .select("item_a", explode(later_items).alias("item_b"), "baskets")
    )


def _generate_large_basket_pairs(memberships: DataFrame, block_size: int) -> DataFrame:
    """Generate item pairs from prefix-filtered large baskets, distributing their block pairs across tasks.

    Identical baskets produce identical block pairs, which are merged before their items are exploded.
    """
    block_counts = _basket_sizes(memberships).select(
        "basket", ceil(col("size") / block_size).alias("blocks")
    )
    blocks = (
        lookup_join(memberships, block_counts, ["basket"], "inner")
        .groupBy("basket", "blocks", pmod(xxhash64("item"), "blocks").alias("block"))
        .agg(sort_array(collect_list("item")).alias("items"))
    )
    block = col("block")
    block_pair_key = ["basket", "low", "high"]
    # Block pairs are small but expensive to process, so fix the partition count rather than derive it from data size.
    num_partitions = int(
        memberships.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    low_blocks = blocks.select(
        "basket", block, explode(sequence(block, col("blocks") - 1)), "items"
    )
    high_blocks = blocks.select(
        "basket", explode(sequence(lit(0), block)), block, "items"
    )
    return (
        low_blocks.toDF(*block_pair_key, "low_items")
        .join(high_blocks.toDF(*block_pair_key, "high_items"), block_pair_key)
        .groupBy("low_items", "high_items", (col("low") < col("high")).alias("apart"))
        .agg(count("*").alias("baskets"))
        .repartition(num_partitions, "low_items", "high_items")
        .select("apart", "baskets", "high_items", explode("low_items").alias("one"))
        .select("apart", "baskets", "one", explode("high_items").alias("other"))
        .filter(col("apart") | (col("one") < col("other")))
        .select(
            least("one", "other").alias("item_a"),
            greatest("one", "other").alias("item_b"),
            "baskets",
        )
    )


def _add_deferred_basket_counts(
    pairs: DataFrame,
    deferred: DataFrame,
    large_basket_items: DataFrame,
    item_bytes: int,
    min_baskets: int,
) -> DataFrame:
    # `deferred` is a subset of `large_basket_items`, so `item_bytes` bounds the size of all three lookup tables.
    membership_lookup = broadcast_if_small(
        large_basket_items.select("basket", "item", lit(True).alias("held")), item_bytes
    )
    for side in "ab":
        deferred_by_item = deferred.groupBy(col("item").alias(f"item_{side}")).agg(
            collect_list("basket").alias(side)
        )
        pairs = lookup_join(
            pairs, broadcast_if_small(deferred_by_item, item_bytes), [f"item_{side}"]
        )
        pairs = pairs.withColumn(side, coalesce(side, array()))

    # A basket deferred for one item counts towards the pair if it also contains the other item.
    other_item = when(array_contains("a", col("basket")), col("item_b")).otherwise(
        col("item_a")
    )
    probes = (
        pairs.withColumn("unasked", array_union("a", "b"))
        .filter(col("baskets") + F.size("unasked") >= min_baskets)
        .withColumn("basket", explode_outer("unasked"))
        .select("item_a", "item_b", "baskets", "basket", other_item.alias("item"))
    )
    return (
        lookup_join(probes, membership_lookup, ["basket", "item"])
        .groupBy("item_a", "item_b")
        .agg((F.max("baskets") + count("held")).alias("baskets"))
        .filter(col("baskets") >= min_baskets)
    )


def frequent_itemsets(
    memberships: DataFrame,
    min_baskets: int,
    max_size: int,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return all itemsets of 2 to `max_size` items found in at least `min_baskets` baskets, as sorted `members`.

    Uses Apriori (Agrawal and Srikant, 1994): itemsets grow one item at a time, and candidates with an infrequent
    subset are pruned. A basket's subsets are never enumerated; an itemset's supporting baskets are only checked
    for the added item. Members are ordered rarest first, so each itemset is extended from the fewest baskets and
    very common items are added last.
    """
    pairs = with_item_counts(
        find_frequent_pairs(memberships, min_baskets, block_size), memberships
    )
    rarest_first = when(
        col("baskets_a") <= col("baskets_b"), array("item_a", "item_b")
    ).otherwise(array("item_b", "item_a"))
    levels = [checkpointed(pairs.select(rarest_first.alias("members"), "baskets"))]
    supporting_baskets = memberships.select("basket", array("item").alias("members"))
    for size in range(2, max_size):
        if levels[-1].isEmpty():
            break
        supporting_baskets = checkpointed(
            _find_supporting_baskets(levels[-1], supporting_baskets, memberships)
        )
        support_counts = (
            _find_supporting_baskets(
                _generate_candidate_itemsets(levels[-1], size),
                supporting_baskets,
                memberships,
            )
            .groupBy("members")
            .count()
        )
        levels.append(
            checkpointed(
                support_counts.filter(col("count") >= min_baskets).toDF(
                    "members", "baskets"
                )
            )
        )
    return union_all(levels).withColumn("members", sort_array("members"))


def _find_supporting_baskets(
    itemsets: DataFrame, prefix_baskets: DataFrame, memberships: DataFrame
) -> DataFrame:
    """Return (basket, members) rows for `itemsets`, given the baskets that contain all but their last member."""
    members = col("members")
    extensions = itemsets.select(
        F.slice(members, 1, F.size(members) - 1).alias("members"),
        _last_item(members).alias("item"),
    )
    probes = lookup_join(prefix_baskets, extensions, ["members"], "inner")
    return lookup_join(probes, memberships, ["basket", "item"], "left_semi").select(
        "basket", concat(members, array("item")).alias("members")
    )


def _generate_candidate_itemsets(itemsets: DataFrame, size: int) -> DataFrame:
    """Generate candidates of `size + 1` items whose subsets of `size` items are all in the frequent `itemsets`."""
    members = col("members")
    prefixes = itemsets.select(members, F.slice(members, 2, size - 1).alias("overlap"))
    suffixes = itemsets.select(
        F.slice(members, 1, size - 1).alias("overlap"),
        _last_item(members).alias("item"),
    )
    candidates = lookup_join(prefixes, suffixes, ["overlap"], "inner").select(
        concat(members, array("item")).alias("members")
    )
    for omitted_index in range(1, size):
        subset = array(
            *[members[index] for index in range(size + 1) if index != omitted_index]
        )
        frequent_subsets = itemsets.select(members.alias("subset"))
        candidates = lookup_join(
            candidates.withColumn("subset", subset),
            frequent_subsets,
            ["subset"],
            "left_semi",
        )
    return candidates.select("members")


def _last_item(members: Column) -> Column:
    return element_at(members, -1)
