"""Exact nearest neighbour search over binary codes using multi-index hashing (Norouzi, Punjani and Fleet, 2014).

Codes are split into `m` segments, each with its own hash table. A code that differs from a query by more than `r` bits
in every segment has a Hamming distance of at least `m * (r + 1)`, so probing every table up to radius `r` finds all
closer codes. The radius increases by one per iteration, and a query is complete as soon as its k-th verified distance
is below that bound.

Codes are partitioned into shards of bounded size, and every query block is searched against every shard. Matches are
merged across shards after each iteration, so a query terminates based on its global top k, not a per-shard top k. Each
shard is shuffled once per block, so blocks are as large as task memory allows.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    dense_rank,
    explode,
    get,
    inline_outer,
    length,
    lit,
    lpad,
    nanvl,
    pmod,
    posexplode,
    rpad,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from tillhouse.llm.arrays import (
    to_byte_buffers,
    slice_by_weight,
    concat_ranges,
    start_offsets,
)
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ordering import top_n_per_group
from tillhouse.workers import distribute_library
from tillhouse.workspace import checkpointed

_CANDIDATES_AT_ONCE = 2**19
# Memory budget for a task's matches, and the overhead per match excluding its query and code.
_FOUND_BYTES_PER_TASK = 128 * 2**20
_BYTES_PER_FIND = 48

# Tasks pack each match as `distance * _ROW_INDEX_RADIX + row`, which sorts by distance and then by row index.
_ROW_INDEX_RADIX = 2**32
_NO_MATCH = np.iinfo(np.int64).max


def binary_quantize(vector: Column) -> Column:
    """Encode a vector as a binary code with a 1 bit per positive element. Return null for a null or empty vector."""

    def encode_hex_byte(byte_idx: Column) -> Column:
        elements = [
            nanvl(get(vector, 8 * byte_idx + bit), lit(0.0)) for bit in range(8)
        ]
        value = sum(
            when(element > 0, 128 >> bit).otherwise(0)
            for bit, element in enumerate(elements)
        )
        return lpad(F.hex(value), 2, "0")

    byte_indices = sequence(lit(0), shiftright(size(vector) - 1, 3))
    return when(
        size(vector) > 0, unhex(concat_ws("", transform(byte_indices, encode_hex_byte)))
    )


def find_nearest_codes(
    codes: DataFrame,
    queries: DataFrame,
    k: int,
    shard_rows: int = 2**20,
    block_queries: int = 2**18,
) -> DataFrame:
    """Return the `k` nearest codes for each query as `query_id`, `rank` (1-based), `neighbour_id` and `distance`.

    Both inputs need an integer `id` and a binary `code`; other columns are ignored. Ties are broken by the lower id,
    and a query that also appears in `codes` matches itself. Shorter codes are right-padded with zeros. Rows with a null
    id or code are dropped, as are duplicates. If there are fewer than `k` codes, all are returned for each query, so an
    empty table gives an empty result. The block size is reduced below `block_queries` if the block's neighbours would
    exceed the task memory budget.
    """
    if min(k, shard_rows, block_queries) < 1:
        raise ValueError("k, shard_rows and block_queries must be positive")
    spark = codes.sparkSession
    distribute_library(spark)
    codes, queries = (
        checkpointed(df.select(col("id").cast("long"), "code").dropna().distinct())
        for df in (codes, queries)
    )
    (code_count, code_bytes), (_, query_bytes) = (
        df.agg(count("*"), zeroifnull(F.max(length("code")))).first()
        for df in (codes, queries)
    )
    width = max(code_bytes, query_bytes, 1)
    codes, queries = (
        df.withColumn("code", rpad("code", width, lit(b"\0")))
        for df in (codes, queries)
    )

    num_shards = max(
        math.ceil(code_count / shard_rows),
        min(spark.sparkContext.defaultParallelism, code_count // 1024),
        1,
    )
    # Choose the segment length so that each shard's hash tables hold about one code per bucket.
    segment_bits = min(max(round(math.log2(code_count / num_shards + 1)), 4), 22)
    k = min(k, max(code_count, 1))
    search = _Search(k, width, segment_bits)
    block_queries = min(
        block_queries,
        max(_FOUND_BYTES_PER_TASK // (k * (2 * width + _BYTES_PER_FIND)), 1),
    )
    # Only the k lowest ids per code can be returned. Dropping the rest prevents bucket skew from very common codes.
    eligible = top_n_per_group(codes, ["code"], [col("id")], k, "rank")
    sharded = checkpointed(
        eligible.select(pmod(xxhash64("code"), num_shards).alias("shard"), "id", "code")
    )

    empty_top_k = array().cast("array<struct<distance:int,id:long,code:binary>>")
    active_queries = checkpointed(
        queries.select(col("code").alias("query"))
        .distinct()
        .withColumn("best", empty_top_k)
    )
    completed = [active_queries.limit(0)]
    for radius in range(search.segment_bits + 1):
        num_blocks = math.ceil(active_queries.count() / block_queries)
        if not num_blocks or not code_count:
            break
        merged = checkpointed(
            _expand_search_radius(
                sharded, num_shards, active_queries, num_blocks, search, radius
            )
        )
        min_unseen_distance = search.segments * (radius + 1)
        is_complete = (
            coalesce(get("best", k - 1)["distance"], lit(8 * width))
            < min_unseen_distance
        )
        completed.append(merged.filter(is_complete))
        active_queries = merged.filter(~is_complete)

    return (
        lookup_join(
            queries.toDF("query_id", "query").distinct(),
            union_all(completed),
            ["query"],
            "inner",
        )
        .select("query_id", posexplode("best"))
        .select(
            "query_id",
            (col("pos") + 1).alias("rank"),
            col("col.id").alias("neighbour_id"),
            "col.distance",
        )
    )


def _expand_search_radius(
    codes: DataFrame,
    num_shards: int,
    active_queries: DataFrame,
    num_blocks: int,
    search: "_Search",
    radius: int,
) -> DataFrame:
    """Probe all shards at `radius` and return each active `query` with its updated `best` neighbours."""
    replicated_queries = active_queries.select(
        explode(sequence(lit(0).cast("long"), lit(num_shards - 1))).alias("shard"),
        pmod(F.hash("query"), num_blocks).alias("block"),
        "query",
        coalesce(
            get("best", search.k - 1)["distance"], lit(8 * search.code_bytes)
        ).alias("bound"),
    )
    replicated_codes = codes.withColumn(
        "block", explode(sequence(lit(0), lit(num_blocks - 1)))
    )
    matches = (
        replicated_codes.groupBy("shard", "block")
        .cogroup(replicated_queries.groupBy("shard", "block"))
        .applyInArrow(
            lambda shard, block: search.probe(shard, block, radius),
            "query binary, distance int, id long, code binary",
        )
    )
    # Use dense_rank because a code can match again at a larger radius. Spark applies the limit before the shuffle.
    rank = dense_rank().over(
        Window.partitionBy("query").orderBy(asc_nulls_last("distance"), "id", "code")
    )
    neighbour = when(col("distance").isNotNull(), struct("distance", "id", "code"))
    return (
        matches.unionByName(active_queries.select("query", inline_outer("best")))
        .withColumn("rank", rank)
        .filter(col("rank") <= search.k)
        .groupBy("query")
        .agg(sort_array(collect_set(neighbour)).alias("best"))
    )


@dataclass(frozen=True)
class _Search:
    """Searches one shard for one block of queries within a task."""

    k: int
    code_bytes: int
    segment_bits: int

    @property
    def segments(self) -> int:
        return math.ceil(8 * self.code_bytes / self.segment_bits)

    def probe(self, shard: pa.Table, block: pa.Table, radius: int) -> pa.Table:
        """Return each query's top `k` codes within its bound that differ by exactly `radius` bits in some segment."""
        shard = shard.sort_by([("id", "ascending"), ("code", "ascending")])
        top_k = np.full((len(block), self.k), _NO_MATCH)
        for query_idx, matches in (
            self._verified(shard, block, radius) if len(shard) and len(block) else ()
        ):
            _merge_top_k(top_k, query_idx, matches)
        query_idx, ranks = np.nonzero(top_k != _NO_MATCH)
        distances, code_idx = np.divmod(top_k[query_idx, ranks], _ROW_INDEX_RADIX)
        columns = {
            "query": block["query"].take(query_idx),
            "distance": distances.astype(np.int32),
        }
        return pa.table(
            columns | {name: shard[name].take(code_idx) for name in ("id", "code")}
        )

    def _verified(
        self, shard: pa.Table, block: pa.Table, radius: int
    ) -> Iterator[tuple]:
        """Yield query indices and packed matches for candidates whose full distance is within the query's bound."""
        codes = to_byte_buffers(shard["code"])[0].reshape(-1, self.code_bytes)
        queries = to_byte_buffers(block["query"])[0].reshape(-1, self.code_bytes)
        bounds = block["bound"].to_numpy()
        for bit_idx in np.array_split(np.arange(8 * self.code_bytes), self.segments):
            for query_idx, code_idx in _iter_candidates(
                _extract_segment(codes, bit_idx),
                _extract_segment(queries, bit_idx),
                len(bit_idx),
                radius,
            ):
                distances = np.bitwise_count(codes[code_idx] ^ queries[query_idx]).sum(
                    axis=1, dtype=np.int64
                )
                within_bound = distances <= bounds[query_idx]
                yield query_idx[within_bound], distances[
                    within_bound
                ] * _ROW_INDEX_RADIX + code_idx[within_bound]


def _merge_top_k(top_k: np.ndarray, query_idx: np.ndarray, matches: np.ndarray) -> None:
    """Merge matches into the sorted rows of `top_k` in place. Only queries with a better match are re-sorted."""
    updates = np.stack([query_idx, matches])[:, matches < top_k[query_idx, -1]]
    updated_queries = np.unique(updates[0])
    k = top_k.shape[1]
    merged = np.hstack(
        [
            updates,
            np.stack(
                [np.repeat(updated_queries, k), top_k[updated_queries].reshape(-1)]
            ),
        ]
    )
    merged = merged[:, np.lexsort(merged[::-1])]
    query_idx, matches = merged[:, np.diff(merged, axis=1, prepend=-1).any(axis=0)]
    ranks = np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx)
    top_k[query_idx[ranks < k], ranks[ranks < k]] = matches[ranks < k]


def _extract_segment(codes: np.ndarray, bit_idx: np.ndarray) -> np.ndarray:
    """Extract a contiguous bit range from each code as an integer."""
    segment_bytes = codes[:, bit_idx[0] // 8 : bit_idx[-1] // 8 + 1].astype(np.int64)
    packed = segment_bytes @ 256 ** np.arange(segment_bytes.shape[1])[::-1]
    return packed >> (7 - bit_idx[-1] % 8) & (2 ** len(bit_idx) - 1)


def _iter_candidates(
    keys: np.ndarray, query_keys: np.ndarray, num_bits: int, radius: int
) -> Iterator[tuple]:
    """Yield size-bounded batches of query and code indices whose keys differ by exactly `radius` bits."""
    bucket_sizes = np.bincount(keys, minlength=2**num_bits)
    sorted_idx = np.argsort(keys, kind="stable")
    bucket_starts = start_offsets(bucket_sizes)
    flip_masks = np.flatnonzero(np.bitwise_count(np.arange(2**num_bits)) == radius)
    for query_slice in slice_by_weight(
        np.full(len(query_keys), len(flip_masks)), _CANDIDATES_AT_ONCE
    ):
        probes = (query_keys[query_slice, None] ^ flip_masks).reshape(-1)
        query_idx = np.repeat(
            np.arange(query_slice.start, query_slice.stop), len(flip_masks)
        )
        for batch in slice_by_weight(bucket_sizes[probes], _CANDIDATES_AT_ONCE):
            counts = bucket_sizes[probes[batch]]
            yield np.repeat(query_idx[batch], counts), sorted_idx[
                concat_ranges(bucket_starts[probes[batch]], counts)
            ]
