"""Test source targets against iterative redistribution, and that budgets are met to the nearest word."""

from collections import Counter
from fractions import Fraction
from itertools import cycle

import pytest
from pyspark.sql.functions import col, spark_partition_id

from tests import brute_force as brute
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, split_words
from tillhouse.llm import queries
from tillhouse.llm.mixing import MixConfig, mix_documents, plan_mix
from tillhouse.operators.frames import literal_table

ROWS = [
    *[(i, generate_text(i, 1 + i % 40), "big") for i in range(300)],
    *[(300 + i, text, "Odd") for i, text in enumerate(EDGE_CASE_TEXTS)],
    *[(400, generate_text(0, 30), "repeated")] * 50,
    *[(None, generate_text(1, 900), None), (401, None, "silent")],
    *[(402, generate_text(2, 50_000), "\uffee"), (403, generate_text(3, 9000), "😀")],
]


def compute_redistributed_targets(rows):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    uncapped_weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([5, 2, 1])
        )
    )
    targets = {}
    while True:
        words_per_weight = Fraction(
            sizes.total() - sum(targets.values()), sum(uncapped_weights.values())
        )
        capped_sources = [
            source
            for source, weight in uncapped_weights.items()
            if words_per_weight * weight > 3 * sizes[source]
        ]
        if not capped_sources:
            return sizes, targets | {
                source: words_per_weight * weight
                for source, weight in uncapped_weights.items()
            }
        targets |= {
            source: 3 * sizes[source]
            for source in capped_sources
            if uncapped_weights.pop(source)
        }


def check_plan(plan_df, rows):
    sizes, targets = compute_redistributed_targets(rows)
    actual = collect_rows(
        plan_df.select("doc_id", "size", "source_size", "target", "source", "taken")
    )
    expected = [
        (doc_id, len(split_words(text)), sizes[name], float(targets[name]), name)
        for doc_id, text, name in rows
    ]
    assert_same_rows([row[:5] for row in actual], expected)
    assert all(0 <= taken <= 3 * size for _, size, *_, taken in actual)
    for source, target in targets.items():
        allocations = [
            (size, taken)
            for _, size, _, _, name, taken in actual
            if name == source and size
        ]
        assert abs(sum(taken for _, taken in allocations) - target) <= 0.5
        assert sum(taken % size > 0 for size, taken in allocations) <= 1
        assert len({taken // size for size, taken in allocations}) <= 2
    return actual


def test_sample_documents_match_reference(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"], row["source"])
        for row in brute.table(sample_dir, "documents")
    ]
    check_plan(queries.source_mix(spark, sample_dir), rows)


def test_plan_for_edge_case_rows_is_independent_of_partitioning(spark, configure):
    docs_df = documents(spark, ROWS)
    weights_df = queries.assign_source_weights(docs_df)
    baseline = check_plan(plan_mix(docs_df, weights_df), ROWS)
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assert_same_rows(
        check_plan(plan_mix(docs_df.repartition(3), weights_df), ROWS), baseline
    )


def test_mix_meets_each_source_target_to_the_nearest_word(spark):
    docs_df = documents(spark, ROWS)
    mixed_df = mix_documents(docs_df, queries.assign_source_weights(docs_df))
    assert mixed_df.columns == docs_df.columns
    originals = {doc_id: text for doc_id, text, _ in ROWS}
    word_counts = Counter()
    for doc_id, text, source, epoch in collect_rows(
        mixed_df.select("doc_id", "text", "source", "epoch")
    ):
        assert (
            split_words(text) and originals[doc_id].startswith(text) and 0 <= epoch < 3
        )
        word_counts[source] += len(split_words(text))
    assert all(
        abs(word_counts[source] - target) <= 0.5
        for source, target in compute_redistributed_targets(ROWS)[1].items()
    )


def test_custom_size_column_with_budget_exceeding_source_capacity(spark):
    docs_df = documents(
        spark,
        [
            (4, "", "a"),
            (-6, "", "a"),
            (None, "", "a"),
            (7, "", "zero"),
            (9, "", "unlisted"),
        ],
    )
    weights_df = literal_table(
        spark,
        [("a", 0.1), ("zero", 0.0), ("absent", 5.0)],
        "source string, weight double",
    )
    plan_df = plan_mix(
        docs_df, weights_df, MixConfig(share=5, max_epochs=2), size=col("doc_id")
    )
    assert_same_rows(
        plan_df.select("doc_id", "taken"), [(4, 8), (-6, 0), (None, 0), (7, 0), (9, 0)]
    )
    with pytest.raises(ValueError, match="at least one epoch"):
        MixConfig(max_epochs=0)


def test_empty_table(spark):
    docs_df = documents(spark, [])
    assert mix_documents(docs_df, queries.assign_source_weights(docs_df)).isEmpty()


def test_duplicate_rows_at_budget_cutoff_are_spread_across_partitions(spark):
    docs_df = documents(spark, [(1, "two words", "hot")] * 40_001)
    mixed_df = mix_documents(
        docs_df, queries.assign_source_weights(docs_df), MixConfig(share=0.5)
    ).checkpoint()
    assert dict(mixed_df.groupBy("text").count().collect()) == {
        "two words": 20_000,
        "two": 1,
    }
    assert (
        max(
            row["count"]
            for row in mixed_df.groupBy(spark_partition_id()).count().collect()
        )
        < 5000
    )
