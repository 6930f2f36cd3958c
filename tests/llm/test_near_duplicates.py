"""Test sketch accuracy, and check near-duplicate groups against a brute-force pairwise comparison."""

import re
from collections import defaultdict
from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pytest

from tests import brute_force as brute
from tests.comparison import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, split_words
from tillhouse.llm import near_duplicates, queries, set_sketch
from tillhouse.llm.arrays import mix64
from tillhouse.llm.near_duplicates import (
    SimilarityConfig,
    find_duplicate_groups,
    keep_one_per_group,
)
from tillhouse.llm.set_sketch import JointEstimate


def build_sketches(*sets):
    members = np.array([member for members in sets for member in members], np.uint64)
    return set_sketch.sketch(
        mix64(members), np.array([len(members) for members in sets])
    )


def brute_force_clusters(rows, shingle_size, threshold):
    shingles, inverted_index = {}, defaultdict(list)
    for doc_id, text in rows:
        tokens = split_words(
            re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        )
        starts = range(max(len(tokens) - shingle_size + 1, bool(tokens)))
        shingles[doc_id] = {
            tuple(tokens[start : start + shingle_size]) for start in starts
        }
        for shingle in shingles[doc_id]:
            inverted_index[shingle].append(doc_id)
    groups = {doc_id: {doc_id} for doc_id in shingles}
    for left_id, right_id in {
        pair
        for doc_ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(doc_ids, 2)
    }:
        if len(shingles[left_id] & shingles[right_id]) >= Fraction(threshold) * len(
            shingles[left_id] | shingles[right_id]
        ):
            merged = groups[left_id] | groups[right_id]
            groups.update(dict.fromkeys(merged, merged))
    return [
        (
            doc_id,
            len(shingles[doc_id]),
            min(groups[doc_id]),
            min(groups[doc_id]) == doc_id,
        )
        for doc_id, _ in rows
    ]


def test_sketches_are_mergeable_and_independent_of_batch():
    left, right, union, empty, single = build_sketches(
        range(300), range(200, 9000), range(9000), [], [5]
    )
    assert (set_sketch.merge_sketches(np.stack([left, right, empty])) == union).all()
    assert (build_sketches([5])[0] == single).all() and (
        build_sketches(range(300))[0] == left
    ).all()


@pytest.mark.parametrize("similarity", [0.2, 0.5, 0.8, 0.95])
def test_registers_estimate_jaccard_similarity(similarity):
    n_shared = round(400 * similarity)
    n_unique = round(200 * (1 - similarity))
    size = n_shared + n_unique
    starts = range(0, 200_000, 1000)
    left, right = (
        build_sketches(
            *[range(start + shift, start + shift + size) for start in starts]
        )
        for shift in (0, n_unique)
    )
    estimates = [
        JointEstimate(left[pair], size, right[[pair]], np.array([size]))
        for pair in range(len(starts))
    ]
    assert np.mean([estimate.similarity for estimate in estimates]) == pytest.approx(
        similarity, abs=0.01
    )
    assert (left == right).mean() == pytest.approx(similarity, abs=0.01)
    assert all(
        estimate.may_reach(0.8)[0] == (similarity >= 0.8) for estimate in estimates
    )


def test_sample_documents_match_reference(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in brute.table(sample_dir, "documents")
    ]
    assert_same_rows(
        queries.near_duplicate_groups(spark, sample_dir),
        brute_force_clusters(rows, 3, "0.85"),
    )


def test_handles_edge_cases_exact_thresholds_and_transitive_matches(spark):
    words = generate_text(1, 400).split()
    long_text = generate_text(2, 100_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "a b",
        "A\nb ",
        "a b a b",
        "É",
        "é",
        long_text,
        f"{long_text} more",
    ]
    texts += [
        generate_text(3, 22),
        generate_text(3, 19),
        generate_text(4, 22),
        generate_text(4, 18),
    ]
    texts += [" ".join(words[start : start + 100]) for start in range(0, 300, 6)]
    rows = list(zip(Random(1).sample(range(-50, 50), len(texts)), texts, strict=True))
    assert_same_rows(
        find_duplicate_groups(documents(spark, rows), SimilarityConfig(3, 0.85)),
        brute_force_clusters(rows, 3, "0.85"),
    )


@pytest.mark.parametrize("beyond_all_limits", [False, True])
def test_splitting_large_candidate_group_across_cells_preserves_matches(
    spark, monkeypatch, beyond_all_limits
):
    for limit in (
        ("MAX_MERGES_IN_A_TASK", "MAX_BROADCAST_BYTES") if beyond_all_limits else ()
    ):
        monkeypatch.setattr(near_duplicates, limit, 0)
    rng, texts = Random(2), []
    for doc_id in range(150):
        # All texts are similar, but most meet the threshold only with their original, or not at all.
        words = (
            rng.choice(texts).split() if doc_id > 70 else generate_text(0, 150).split()
        )
        for _ in range(rng.randint(1, 4)):
            words[rng.randrange(150)] = f"edit{doc_id}"
        texts.append(" ".join(words))
    rows = list(enumerate(texts))
    expected = brute_force_clusters(rows, 3, "0.9")
    assert 20 < sum(is_representative for *_, is_representative in expected) < 130
    assert_same_rows(
        find_duplicate_groups(
            documents(spark, rows), SimilarityConfig(3, 0.9, cell_bytes=20_000)
        ),
        expected,
    )


def test_handles_duplicate_and_null_ids(spark):
    text_a, text_b, text_c = (generate_text(seed, 50) for seed in range(3))
    docs_df = documents(
        spark,
        [
            (1, text_a),
            (1, text_a),
            (2, text_a),
            (2, text_b),
            (None, f"{text_b} x"),
            (None, text_c),
            (3, None),
        ],
    )
    deduped_df = keep_one_per_group(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_same_rows(
        deduped_df.select("doc_id", "text"),
        [(1, text_a), (1, text_a), (2, text_b), (None, text_c), (3, None)],
    )


def test_empty_table(spark):
    assert find_duplicate_groups(documents(spark, [])).isEmpty()
