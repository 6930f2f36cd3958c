"""Test bucket boundaries against exhaustive search, and that batches cover every token within the token budget."""

from collections import Counter, defaultdict
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpus import documents
from tillhouse.llm import queries
from tillhouse.llm.length_buckets import (
    BatchingConfig,
    assign_batches,
    find_optimal_boundaries,
    build_padded_batches,
)
from tillhouse.operators.frames import literal_table


def total_padding(histogram, boundaries):
    padded_lengths = {
        length: min(boundary for boundary in boundaries if boundary >= length)
        for length in histogram
    }
    return sum(
        count * (padded_lengths[length] - length) for length, count in histogram.items()
    )


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.dictionaries(
        st.integers(1, 40), st.integers(1, 9) | st.integers(1, 10**12), max_size=10
    ),
    st.integers(1, 6),
)
def test_optimal_boundaries_minimise_padding(histogram, max_buckets):
    optimal = find_optimal_boundaries(histogram, max_buckets)
    lengths = sorted(histogram)
    candidates = [
        [*subset, *lengths[-1:]]
        for count in range(max_buckets)
        for subset in combinations(lengths, count)
    ]
    assert len(optimal) <= max_buckets
    assert total_padding(histogram, optimal) == min(
        total_padding(histogram, boundaries) for boundaries in candidates
    )


def check_batches(result_df, doc_sizes, config):
    rows = result_df.toArrow().to_pylist()
    expected_sequences = [
        (doc_id, start, min(size - start, config.max_length))
        for doc_id, size in doc_sizes
        for start in range(0, max(size, 1), config.max_length)
    ]
    assert_same_rows(
        [(row["doc_id"], row["start"], row["length"]) for row in rows],
        expected_sequences,
    )

    boundaries = find_optimal_boundaries(
        Counter(length for *_, length in expected_sequences if length), config.buckets
    )
    slots_by_batch = defaultdict(list)
    for row in rows:
        assert (row["batch_id"] is None) == (row["length"] == 0)
        if row["length"]:
            expected_bucket_length = min(
                boundary for boundary in boundaries if boundary >= row["length"]
            )
            assert (
                row["bucket_length"]
                == row["length"] + row["padding"]
                == expected_bucket_length
            )
            slots_by_batch[row["batch_id"], row["bucket_length"]].append(row["slot"])
    assert sorted(batch_id for batch_id, _ in slots_by_batch) == list(
        range(len(slots_by_batch))
    )
    partial_batch_counts = Counter()
    for (_, length), slots in slots_by_batch.items():
        assert (
            sorted(slots) == list(range(len(slots)))
            and len(slots) * length <= config.token_budget
        )
        partial_batch_counts[length] += len(slots) < config.token_budget // length
    assert max(partial_batch_counts.values(), default=0) <= 1
    return [tuple(row.values()) for row in rows]


def test_sample_documents_are_batched_by_token_count(spark, sample_dir):
    doc_sizes = collect_rows(
        queries.token_counts(spark, sample_dir).select("doc_id", col("n_tokens") + 1)
    )
    check_batches(
        queries.bucketed_batches(spark, sample_dir), doc_sizes, BatchingConfig()
    )


def test_edge_case_batches_are_independent_of_partitioning(spark, configure):
    rows = [(doc_id, "x" * (doc_id % 23)) for doc_id in range(200)] + [(7, "tie")] * 300
    rows += [(None, "no id"), (201, None), (202, "x" * 32), (203, "x" * 100_001)]
    docs = documents(spark, rows)
    config = BatchingConfig(max_length=16, buckets=3, token_budget=50)
    doc_sizes = [(doc_id, len(text or "")) for doc_id, text in rows]
    expected = check_batches(
        assign_batches(docs, F.length("text"), config), doc_sizes, config
    )
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assert_same_rows(
        assign_batches(docs.repartition(3), F.length("text"), config), expected
    )


def test_padded_batches_have_uniform_width_and_contain_every_token_once(spark):
    rows = [
        (1, [1, 2, 3, 4, 5, 6]),
        (2, [7]),
        (None, [8, 9, 10]),
        (3, []),
        (4, None),
        (5, [11, 12, 13, 14]),
    ]
    tokens_df = literal_table(spark, rows, "doc_id long, ids array<int>")
    sequences_df = assign_batches(
        tokens_df,
        F.size("ids"),
        BatchingConfig(max_length=4, buckets=2, token_budget=8),
    )
    batches = collect_rows(
        build_padded_batches(sequences_df, tokens_df, pad_id=0).orderBy("batch_id")
    )
    assert [(width, len(ids)) for _, width, _, ids in batches] == [
        (2, 2),
        (4, 2),
        (4, 1),
    ]
    assert_same_rows(
        [
            pair
            for *_, lengths, ids in batches
            for pair in zip(lengths, ids, strict=True)
        ],
        [
            (4, [1, 2, 3, 4]),
            (2, [5, 6]),
            (1, [7, 0]),
            (3, [8, 9, 10, 0]),
            (4, [11, 12, 13, 14]),
        ],
    )


def test_handles_empty_input_and_rejects_invalid_config(spark):
    assert assign_batches(documents(spark, []), F.length("text")).isEmpty()
    with pytest.raises(ValueError, match="must fit a batch"):
        BatchingConfig(max_length=10, token_budget=9)
