"""Test Hamming nearest-neighbour search against a brute-force reference."""

from random import Random

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from tests.comparison import assert_matches_sql, assert_same_rows, collect_rows
from tillhouse.llm import hamming_search, queries
from tillhouse.llm.duckdb_sql import NEAREST_EMBEDDINGS
from tillhouse.llm.hamming_search import find_nearest_codes, binary_quantize
from tillhouse.operators.frames import literal_table


def table(spark, rows):
    conflicting_columns = dict.fromkeys(
        ["rank", "shard", "query", "distance"], lit("extra")
    )
    return literal_table(spark, rows, "id long, code binary").withColumns(
        conflicting_columns
    )


def brute_force_knn(codes, query_codes, k):
    def decode_valid_rows(rows):
        return {
            (row[0], int.from_bytes(row[1].ljust(64, b"\0"), "big"))
            for row in rows
            if None not in row
        }

    return [
        (query_id, rank, neighbour, distance)
        for query_id, query in decode_valid_rows(query_codes)
        for nearest in [
            sorted(
                ((query ^ code).bit_count(), neighbour)
                for neighbour, code in decode_valid_rows(codes)
            )
        ]
        for rank, (distance, neighbour) in enumerate(nearest[:k], start=1)
    ]


def test_nearest_embeddings_match_sql(spark, sample_dir):
    assert_matches_sql(
        queries.nearest_embeddings(spark, sample_dir), NEAREST_EMBEDDINGS, sample_dir
    )


def test_handles_ties_skew_and_edge_cases_across_shards_and_blocks(spark):
    rng = Random(1)
    codes = [
        (code_id, b"hot" if code_id % 3 == 0 else rng.randbytes(3))
        for code_id in range(1500)
    ]
    codes += [
        codes[1],
        (2000, None),
        (None, b"hot"),
        (2001, b"h"),
        (2002, b""),
        (4, b"hou"),
    ]
    query_codes = [*codes[:40], codes[0], (-1, b"ho"), (-2, None), (None, b"abc")]
    result_df = find_nearest_codes(
        table(spark, codes),
        table(spark, query_codes),
        7,
        shard_rows=400,
        block_queries=16,
    )
    assert_same_rows(result_df, brute_force_knn(codes, query_codes, 7))


def test_probe_keeps_top_k_across_candidate_batches(monkeypatch):
    monkeypatch.setattr(hamming_search, "_CANDIDATES_AT_ONCE", 9)
    rng = Random(2)
    codes = [(code_id, rng.randbytes(1)) for code_id in range(600)]
    shard = pa.table(list(zip(*codes, strict=True)), ["id", "code"])
    query_block = pa.table(
        {"query": [bytes([value]) for value in range(256)], "bound": [3] * 256}
    )

    def get_expected_matches(query):
        """Return the five nearest codes within the bound that differ by exactly one bit in either 4-bit segment."""
        diffs = [(query ^ code[0], code_id, code) for code_id, code in codes]
        candidates = [
            diff
            for diff in diffs
            if 1 in ((diff[0] >> 4).bit_count(), (diff[0] & 15).bit_count())
        ]
        return sorted(
            (bits.bit_count(), *neighbour)
            for bits, *neighbour in candidates
            if bits.bit_count() <= 3
        )[:5]

    matches = hamming_search._Search(k=5, code_bytes=1, segment_bits=4).probe(
        shard, query_block, radius=1
    )
    assert collect_rows(matches) == [
        (bytes([query]), *match)
        for query in range(256)
        for match in get_expected_matches(query)
    ]


@pytest.mark.parametrize(
    "codes", [[], [(1, b"\0" * 40), (2, b"\xff" * 40)]], ids=["empty", "far apart"]
)
def test_handles_fewer_than_k_codes(spark, codes):
    query_codes = [(9, b"\xff" * 40)]
    assert_same_rows(
        find_nearest_codes(table(spark, codes), table(spark, query_codes), 5),
        brute_force_knn(codes, query_codes, 5),
    )


def test_search_continues_when_first_probe_has_no_matches(spark):
    result_df = find_nearest_codes(
        table(spark, [(1, b"\x33\x33")]), table(spark, [(9, b"\0\0")]), 1
    )
    assert collect_rows(result_df) == [(9, 1, 1, 8)]


def test_binary_quantize_sets_bits_for_positive_values(spark):
    vectors = [
        [1.0, -1.0, 0.0, None, float("nan"), float("inf"), 1e-30, -2.0, 3.0],
        [],
        None,
    ]
    codes_df = literal_table(
        spark, [(vector,) for vector in vectors], "v array<float>"
    ).select(binary_quantize(col("v")))
    assert collect_rows(codes_df) == [
        (bytes([0b10000110, 0b10000000]),),
        (None,),
        (None,),
    ]
