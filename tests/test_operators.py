"""Tests for the generic operators against pure-Python references, covering hot keys, ties and very large groups."""

import re
from collections import Counter
from datetime import timedelta
from itertools import accumulate, combinations
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    desc,
    explode,
    lit,
    md5,
    sort_array,
    spark_partition_id,
    when,
)

from tests.comparison import assert_same_rows, get_physical_plan, collect_rows
from tests.inputs import utc
from tillhouse.operators.cooccurrence import frequent_itemsets, find_frequent_pairs
from tillhouse.operators.frames import literal_table, union_all
from tillhouse.operators.graph import connected_components, page_rank
from tillhouse.operators.joins import as_of_join, lookup_join
from tillhouse.operators.ordering import RunningSum, top_n_per_group, with_running_sums
from tillhouse.workspace import checkpointed

# Disable broadcast joins and lower the AQE skew thresholds so a few thousand rows behave like a large, skewed table.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1KB",
    "spark.sql.shuffle.partitions": "40",
}


def test_lookup_join_between_aggregations_splits_skewed_partition(spark, configure):
    configure(LARGE_TABLE_CONF)
    skewed_key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 1000).alias("key")
    fact_df = spark.range(0, 60_000, numPartitions=8).select(
        skewed_key, md5(col("id").cast("string")).alias("text")
    )
    dimension_df = (
        spark.range(2000)
        .groupBy((col("id") % 1000).alias("key"))
        .agg(F.max("id").alias("value"))
    )
    result_df = (
        lookup_join(fact_df, dimension_df, ["key"])
        .groupBy("key")
        .agg(F.sum("value"), F.max("text"))
    )

    assert {row[0]: row[1] for row in result_df.collect()}[0] == 1000 * 20_040
    assert "skew=true" in get_physical_plan(result_df)


def test_lookup_join_keeps_facts_with_null_or_unmatched_keys(spark):
    fact_df = literal_table(spark, [("a",), ("a",), ("b",), (None,)], "key string")
    dimension_df = literal_table(spark, [("a", 1), (None, 2)], "key string, value int")
    assert_same_rows(
        lookup_join(fact_df, dimension_df, ["key"]),
        [("a", 1), ("a", 1), ("b", None), (None, None)],
    )


@pytest.mark.parametrize(
    ("max_listed", "period_seconds"),
    [(64, 3600), (0, 1), (0, 3600), (0, 10**9), (12, 3600)],
)
def test_as_of_join_matches_latest_reading_at_or_before_event(
    spark, max_listed, period_seconds
):
    rng = Random(1)
    timestamps = [
        None,
        *[utc(1969, 12, 31, 12) + timedelta(minutes=37 * step) for step in range(50)],
    ]
    events, readings = (
        [
            (rng.choice(["hot", "hot", "cold", None]), rng.choice(timestamps), i)
            for i in range(count)
        ]
        for count in (300, 40)
    )
    expected = []
    for key, event_ts, event_id in events:
        key_readings = [
            (ts, value)
            for reading_key, ts, value in readings
            if key and ts and reading_key == key
        ]
        prior_readings = [
            (ts, value) for ts, value in key_readings if event_ts and ts <= event_ts
        ]
        expected += (
            [(key, event_ts, event_id, max(prior_readings)[1])]
            if prior_readings
            else []
        )

    joined_df = as_of_join(
        literal_table(spark, events, "key string, at timestamp, number int"),
        literal_table(spark, readings, "key string, at timestamp, value int"),
        ["key"],
        "at",
        max_listed,
        period_seconds,
    )
    assert_same_rows(joined_df, expected)


def test_running_sums_span_partitions_and_distribute_tied_rows(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = Random(2)
    rows = [
        (rng.choice(["a", "b", "b", "c", None]), rng.randrange(9)) for _ in range(400)
    ] + [("b", 4)] * 600
    df = checkpointed(
        literal_table(spark, rows, "team string, score int").repartition(16)
    )
    result_df = with_running_sums(
        df,
        [asc_nulls_last("team"), desc("score")],
        line=RunningSum(),
        team_score=RunningSum("score", within=("team",)),
    )

    sorted_rows = sorted(rows, key=lambda row: (row[0] is None, row[0], -row[1]))
    team_scores = [
        s
        for team in ["a", "b", "c", None]
        for s in accumulate(row[1] for row in sorted_rows if row[0] == team)
    ]
    assert collect_rows(result_df) == [
        (*row, row_number, team_scores[row_number - 1])
        for row_number, row in enumerate(sorted_rows, start=1)
    ]
    assert (
        max(Counter(collect_rows(result_df.select(spark_partition_id()))).values())
        < 300
    )


def test_top_n_per_group_applies_limit_before_shuffle(spark):
    df = spark.range(1000).withColumn("team", col("id") % 2)
    top_n_df = top_n_per_group(df, ["team"], [desc("id")], 2, "place")
    assert_same_rows(top_n_df, [(998, 0, 1), (996, 0, 2), (999, 1, 1), (997, 1, 2)])
    assert "Partial" in get_physical_plan(top_n_df)


def test_union_fills_missing_columns_with_null(spark):
    dfs = [spark.sql("SELECT 1 a"), spark.sql("SELECT 'x' b, 2 a")]
    assert_same_rows(union_all(dfs), [(1, None), (2, "x")])


def random_baskets(spark):
    rng = Random(3)
    catalog = [f"p{i}" for i in range(24)]
    sizes = [rng.choice([1, 2, 3, 4]) for _ in range(70)] + [9, 9, 12, 16, 20, 24]
    baskets = [sorted(rng.sample(catalog, size)) for size in sizes]
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    return baskets, checkpointed(literal_table(spark, rows, "basket int, item string"))


@pytest.mark.parametrize(
    ("min_baskets", "block_size"), [(3, 500), (1, 4), (2, 4), (4, 4), (4, 1), (7, 10)]
)
def test_pair_counts_are_exact_regardless_of_block_size(spark, min_baskets, block_size):
    baskets, basket_items_df = random_baskets(spark)
    counts = Counter(pair for basket in baskets for pair in combinations(basket, 2))
    expected = [
        (*pair, count) for pair, count in counts.items() if count >= min_baskets
    ]
    assert_same_rows(
        find_frequent_pairs(basket_items_df, min_baskets, block_size), expected
    )


@pytest.mark.parametrize(
    ("min_baskets", "max_size", "block_size"), [(4, 4, 500), (5, 5, 5), (99, 4, 500)]
)
def test_itemset_counts_are_exact(spark, min_baskets, max_size, block_size):
    baskets, basket_items_df = random_baskets(spark)
    sizes = range(2, max_size + 1)
    counts = Counter(
        itemset
        for basket in baskets
        for size in sizes
        for itemset in combinations(basket, size)
    )
    expected = [
        (list(itemset), count)
        for itemset, count in counts.items()
        if count >= min_baskets
    ]
    assert_same_rows(
        frequent_itemsets(basket_items_df, min_baskets, max_size, block_size), expected
    )


def test_large_baskets_skip_pair_generation_but_count_toward_support(spark):
    """Enumerating all pairs in the two large baskets would produce ten billion rows."""
    large_baskets_df = spark.range(100_000).select(
        explode(lit([1, 2])).alias("basket"), col("id").alias("item")
    )
    small_baskets_df = literal_table(
        spark, [(3, 5), (3, 7), (4, 7), (4, -1)], "basket int, item bigint"
    )
    assert collect_rows(
        find_frequent_pairs(checkpointed(large_baskets_df.union(small_baskets_df)), 3)
    ) == [(5, 7, 3)]


def test_connected_components_handles_long_chains_and_hubs(spark):
    chain = [(node, node + 1) for node in range(600)]
    star = [(1000, leaf) for leaf in range(1001, 1300)]
    edges_df = literal_table(
        spark, [*chain, *star, (2000, 2001)], "node_a int, node_b int"
    ).repartition(8)
    components = [range(601), range(1000, 1300), [2000, 2001], [3000]]
    nodes_df = literal_table(
        spark, [(node,) for component in components for node in component], "node int"
    )

    result_df = (
        connected_components(nodes_df, edges_df)
        .groupBy("component")
        .agg(sort_array(collect_list("node")))
    )
    assert sorted(members for _, members in collect_rows(result_df)) == [
        list(component) for component in components
    ]
    assert_same_rows(
        connected_components(nodes_df.filter("node = 0"), edges_df.limit(0)), [(0, 0)]
    )


def test_connected_components_size_estimates_do_not_compound_across_iterations(
    spark, capsys
):
    edges_df = spark.range(100).selectExpr("id AS node_a", "id + 1 AS node_b")
    result_df = connected_components(spark.range(101).toDF("node"), edges_df)
    result_df.explain("cost")
    size_estimates = re.findall(r"sizeInBytes=([\d.E+]+)", capsys.readouterr().out)
    assert max(map(float, size_estimates)) < 1e40
    assert [
        size for _, size in collect_rows(result_df.groupBy("component").count())
    ] == [101]


def test_page_rank_uses_edge_weights(spark):
    edges_df = literal_table(
        spark,
        [("a", "b", 3), ("a", "c", 1)],
        "node_a string, node_b string, weight int",
    )
    expected = [
        ("a", 2, 0.05 + 0.85 * 2 / 3),
        ("b", 1, 0.05 + 0.85 / 4),
        ("c", 1, 0.05 + 0.85 / 12),
    ]
    assert_same_rows(page_rank(edges_df, 1), expected)
    assert page_rank(edges_df.limit(0), 3).isEmpty()
