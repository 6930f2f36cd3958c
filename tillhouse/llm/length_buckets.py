"""Length-bucketed batching that minimises padding in each training step.

Each sequence is padded to its bucket's length. Dynamic programming over the length histogram finds the bucket
boundaries that minimise total padding. Within a bucket, a distributed running count numbers the sequences in
pseudo-random order, and consecutive sequences fill each batch up to its token budget.
"""

from collections import deque
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    explode,
    greatest,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from tillhouse.operators.frames import literal_table
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ordering import RunningSum, with_running_sums
from tillhouse.workspace import checkpointed

# Bounds the size of the histogram (one row per length), which is collected to the driver and broadcast.
MAX_SEQUENCE_LENGTH = 2**20


@dataclass(frozen=True)
class BatchingConfig:
    """Batching limits: `max_length` tokens per sequence, and `token_budget` tokens per batch including padding."""

    max_length: int = 4096
    buckets: int = 16
    token_budget: int = 65_536
    seed: int = 0

    def __post_init__(self):
        if self.buckets < 1 or not 1 <= self.max_length <= min(
            self.token_budget, MAX_SEQUENCE_LENGTH
        ):
            raise ValueError(
                f"A bucket is required, and a sequence must fit a batch and {MAX_SEQUENCE_LENGTH} tokens"
            )


def assign_batches(
    docs: DataFrame, length: Column, config: BatchingConfig = BatchingConfig()
) -> DataFrame:
    """Return one row per sequence: `doc_id`, `start`, `length`, `bucket_length`, `padding`, `batch_id` and `slot`.

    Documents longer than `max_length` are split into multiple sequences, so no tokens are lost. Batch ids are
    consecutive from 0, and only the last batch in each bucket can be partial. A document with a null or non-positive
    `length` produces one row with length 0 and no batch. Duplicate rows and rows with a null id are each batched.
    Other columns are ignored, and empty input produces an empty result.
    """
    sequences = checkpointed(_split_into_sequences(docs, length, config))
    non_empty = sequences.filter(col("length") > 0)
    histogram = dict(non_empty.groupBy("length").count().collect())
    layout = literal_table(
        docs.sparkSession,
        _plan_bucket_layout(histogram, config),
        "length long, bucket_length long, batch_size long, first_batch long",
    )
    numbered = with_running_sums(
        non_empty.join(broadcast(layout), "length"),
        [col(name) for name in ("bucket_length", "draw", "doc_id", "start", "length")],
        number=RunningSum(within=("bucket_length",)),
    )
    index_in_bucket = col("number") - 1
    batched = numbered.select(
        *["doc_id", "start", "length", "bucket_length"],
        (col("bucket_length") - col("length")).alias("padding"),
        (
            col("first_batch")
            + call_function("div", index_in_bucket, col("batch_size"))
        ).alias("batch_id"),
        (index_in_bucket % col("batch_size")).alias("slot"),
    )
    return batched.unionByName(
        sequences.filter(col("length") == 0).drop("draw"), allowMissingColumns=True
    )


def build_padded_batches(
    sequences: DataFrame, tokens: DataFrame, pad_id: int
) -> DataFrame:
    """Return one row per batch: `batch_id`, `bucket_length`, and unpadded `lengths` and padded `input_ids` by slot.

    `sequences` is the output of `assign_batches`, and `tokens` has one `ids` array per `doc_id`. No output row
    exceeds the token budget.
    """
    sequence_ids = F.slice(
        "ids", col("start").cast("int") + 1, col("length").cast("int")
    )
    padded_ids = concat(
        sequence_ids, array_repeat(lit(pad_id), col("padding").cast("int"))
    )
    batched = sequences.filter(col("batch_id").isNotNull()).withColumn(
        "document", struct("doc_id")
    )
    return (
        lookup_join(
            batched,
            tokens.select(struct("doc_id").alias("document"), "ids"),
            ["document"],
            "inner",
        )
        .groupBy("batch_id", "bucket_length")
        .agg(
            sort_array(
                collect_list(struct("slot", "length", padded_ids.alias("ids")))
            ).alias("slots")
        )
        .selectExpr(
            "batch_id",
            "bucket_length",
            "slots.length AS lengths",
            "slots.ids AS input_ids",
        )
    )


def find_optimal_boundaries(
    histogram: Mapping[int, int], max_buckets: int
) -> list[int]:
    """Return up to `max_buckets` bucket lengths, in ascending order, that minimise padding for the histogram."""
    lengths = [0, *sorted(histogram)]
    cum_counts = list(accumulate(histogram.get(length, 0) for length in lengths))
    # costs[i] is the total tokens, including padding, for all sequences up to lengths[i] using the buckets so far.
    costs = [length * count for length, count in zip(lengths, cum_counts, strict=True)]
    backpointer_table = []
    for _ in range(min(max_buckets, len(histogram)) - 1):
        costs, backpointers = _compute_next_bucket_costs(costs, lengths, cum_counts)
        backpointer_table.append(backpointers)

    ends = [len(histogram)]
    for backpointers in reversed(backpointer_table):
        ends.append(backpointers[ends[-1]])
    return sorted({lengths[end] for end in ends if end})


def _compute_next_bucket_costs(
    costs: Sequence[int], lengths: Sequence[int], cum_counts: Sequence[int]
) -> tuple[list[int], list[int]]:
    """Return the minimum cost and the previous bucket's end index for a new bucket ending at each length.

    Uses the convex hull trick: each candidate's cost is linear in the new bucket's length, so only lines on the
    lower hull can be optimal. Lengths are ascending, so a single pass replaces checking every pair.
    """

    def compute_cost(previous: int, end: int) -> int:
        return costs[previous] + lengths[end] * (cum_counts[end] - cum_counts[previous])

    def is_dominated(first: int, middle: int, last: int) -> bool:
        scaled_next_slope = (costs[last] - costs[middle]) * (
            cum_counts[middle] - cum_counts[first]
        )
        return scaled_next_slope <= (costs[middle] - costs[first]) * (
            cum_counts[last] - cum_counts[middle]
        )

    hull, backpointers = deque([0]), [0]
    for end in range(1, len(lengths)):
        while len(hull) > 1 and compute_cost(hull[1], end) <= compute_cost(
            hull[0], end
        ):
            hull.popleft()
        backpointers.append(hull[0])
        while len(hull) > 1 and is_dominated(hull[-2], hull[-1], end):
            hull.pop()
        hull.append(end)
    return [
        compute_cost(previous, end) for end, previous in enumerate(backpointers)
    ], backpointers


def _plan_bucket_layout(
    histogram: Mapping[int, int], config: BatchingConfig
) -> list[tuple[int, int, int, int]]:
    """Return a `(length, bucket_length, batch_size, first_batch)` row for each length in the histogram."""
    rows, previous_boundary, first_batch = [], 0, 0
    for boundary in find_optimal_boundaries(histogram, config.buckets):
        lengths_in_bucket = [
            length
            for length in range(previous_boundary + 1, boundary + 1)
            if length in histogram
        ]
        batch_size = config.token_budget // boundary
        rows += [
            (length, boundary, batch_size, first_batch) for length in lengths_in_bucket
        ]
        previous_boundary = boundary
        first_batch += -(
            -sum(histogram[length] for length in lengths_in_bucket) // batch_size
        )
    return rows


def _split_into_sequences(
    docs: DataFrame, length: Column, config: BatchingConfig
) -> DataFrame:
    """Split documents into sequences. Duplicates are numbered so they hash differently and do not sort together."""
    doc_lengths = checkpointed(
        docs.select("doc_id", greatest(length.cast("long"), lit(0)).alias("total"))
    )
    numbered = with_running_sums(
        doc_lengths, [col("doc_id"), col("total")], copy=RunningSum(within=("doc_id",))
    )
    starts = sequence(
        lit(0), greatest(col("total") - 1, lit(0)), lit(config.max_length)
    )
    return numbered.withColumn("start", explode(starts)).select(
        "doc_id",
        "start",
        least(col("total") - col("start"), lit(config.max_length)).alias("length"),
        xxhash64(lit(config.seed), "doc_id", "start", "copy").alias("draw"),
    )
