"""Test quality signals against SQL, the fitted prior against a known distribution, and the resulting verdicts."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests import brute_force as brute
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.inputs import evaluate_expression
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
)
from tillhouse.llm import host_quality, queries
from tillhouse.llm.duckdb_sql import QUALITY_SIGNALS
from tillhouse.operators.frames import literal_table


def check_signals(spark, data_dir):
    verdicts_df = queries.quality_verdicts(spark, data_dir)
    assert_matches_sql(
        verdicts_df.select(verdicts_df.columns[:7]), QUALITY_SIGNALS, data_dir
    )
    return collect_by_doc_id(verdicts_df)


def test_verdicts_agree_with_sample_quality_labels(spark, sample_dir):
    verdicts = check_signals(spark, sample_dir)
    assert not any(row["kept"] and row["base_failed"] for row in verdicts.values())
    labelled = [
        (label["quality"], verdicts[label["doc_id"]])
        for label in brute.table(sample_dir, "labels")
    ]
    assert (
        np.mean(
            [
                row["kept"]
                for is_good, row in labelled
                if is_good and not row["base_failed"]
            ]
        )
        > 0.99
    )
    assert np.mean([row["kept"] for is_good, row in labelled if not is_good]) < 0.25


def test_signals_for_edge_case_and_very_long_texts(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 6,
        "a b c d e x a b c d e f y b c d e f",
        "a b\r\na b\n \n \na b",
        "<#> $5 & 3%",
    ]
    texts += [f"{generate_text(1, 60_000)} {generate_text(1, 7)}", "la " * 60_000]
    documents(spark, enumerate(texts)).write.parquet(f"{tmp_path}/documents.parquet")
    verdicts = check_signals(spark, str(tmp_path))
    assert [doc_id for doc_id, row in verdicts.items() if row["kept"]] == [
        len(texts) - 2
    ]


def test_host_is_rejected_only_with_sufficient_evidence(spark):
    host_counts = {"spam": (30, 6), "unlucky": (2, 1), None: (9, 1)} | {
        f"good{index}": (1, 20) for index in range(8)
    }
    rows = []
    for host, (n_bad, n_good) in host_counts.items():
        rows += [("### $$$", host)] * n_bad + [(generate_text(host, 20), host)] * n_good
    docs = documents(spark, [(doc_id, *row) for doc_id, row in enumerate(rows)])

    filtered_df = host_quality.filter_by_quality(docs, col("source"))
    assert filtered_df.columns == docs.columns
    expected = [
        (host, n_good) for host, (_, n_good) in host_counts.items() if host != "spam"
    ]
    assert_same_rows(filtered_df.groupBy("source").count(), expected)


def test_fit_prior_recovers_beta_distribution_parameters(spark):
    rng = np.random.default_rng(1)
    doc_counts = rng.integers(1, 200, 5000)
    failures = rng.binomial(doc_counts, rng.beta(2, 8, len(doc_counts)))
    hosts_df = literal_table(
        spark,
        zip(doc_counts, failures, strict=True),
        "host_documents long, host_failures long",
    )
    prior = host_quality.fit_prior(hosts_df)
    assert (prior.mean, prior.strength) == pytest.approx((0.2, 10), rel=0.1)


def test_rows_with_duplicate_or_null_ids_are_filtered_independently(spark):
    good_text = generate_text(1, 20)
    docs = documents(
        spark,
        [(1, good_text), (1, good_text), (1, "short"), (None, good_text), (None, None)],
    )
    assert_same_rows(
        host_quality.filter_by_quality(docs, col("source")).select("doc_id"),
        [(1,), (1,), (None,)],
    )
    assert host_quality.assess_quality(docs.limit(0), col("source")).isEmpty()


def test_extracts_host_from_url(spark):
    cases = {
        "https://WWW.Example.com:8/a?b": "example.com",
        "http://m.com/": "m.com",
        "no url": None,
        None: None,
    }
    assert evaluate_expression(spark, host_quality.host_of, cases) == cases
