"""Near-duplicate detection based on the Jaccard similarity of word shingles.

Texts are first deduplicated by exact match. Locality-sensitive hashing (LSH) then splits each distinct text's
SetSketch registers into bands. Texts that match in a band share a *bucket*, whose lowest node id is its *leader*.
Candidate pairs are never materialised. Instead, texts are partitioned into *cells* of bounded size, where a task
estimates similarities by likelihood, verifies likely matches on the full shingle sets, and emits only label merges.
Three passes guarantee that any two texts in a bucket are either compared or already connected:

1. Group texts by their lowest leader and compare them within each group. This resolves nearly all buckets.
2. For buckets that still span several components, compare all members that share a leader. Groups too large for one
   cell are hash-partitioned, salted by leader, which connects even a very large component in linear work.
3. If a split bucket is still unresolved, compare the texts outside its largest component with all others, block by
   block.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    explode_outer,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    sha2,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from tillhouse.llm import set_sketch
from tillhouse.llm.arrays import (
    from_byte_buffers,
    to_byte_buffers,
    concat_ranges,
    start_offsets,
    rebatch_by_text_size,
)
from tillhouse.llm.documents import document_key, text_or_empty, anti_join_keys
from tillhouse.llm.set_sketch import REGISTER_TYPE, NUM_REGISTERS, JointEstimate
from tillhouse.llm.shingles import hash_shingles, dictionary_encode_shingles
from tillhouse.llm.worker_memory import checkpoint_in_small_batches, release_memory
from tillhouse.operators.graph import symmetrise_edges, connected_components
from tillhouse.operators.joins import MAX_BROADCAST_BYTES, lookup_join
from tillhouse.workers import distribute_library
from tillhouse.workspace import checkpointed

# Fixed overhead added to each text's size when sizing cells. This also bounds the number of texts per cell.
_BYTES_PER_TEXT = 2048
_BYTES_PER_KEY = 64

# Up to this many cross-cell merges are resolved in a single task. Larger graphs use distributed graph contraction.
MAX_MERGES_IN_A_TASK = 500_000


@dataclass(frozen=True)
class SimilarityConfig:
    """Matching settings: texts match if their `shingle_words`-word shingle sets have similarity >= `threshold`.

    Every match is verified exactly. `miss_chance` bounds the LSH false negative rate for a pair at the threshold; the
    rate is far lower for more similar pairs. A task compares about `cell_bytes` of text at a time, or twice that in
    the last pass.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_chance: float = 1e-5
    cell_bytes: int = 4 * 2**20

    def __post_init__(self):
        if self.shingle_words < 1 or self.cell_bytes < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "Shingles and cells cannot be empty, and the threshold must be above 0 and at most 1"
            )


def find_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each input row.

    `component_id` is the lowest `doc_id` in the row's connected component, and `kept` is true if that is the row's
    own id. Null texts and texts without words match nothing. Duplicate rows get identical results, so all duplicates
    of a kept row are kept. `component_id` is null only if the component has no non-null id. Other columns are
    ignored, and empty input produces an empty result.
    """
    return _assign_components(docs, config).drop("key")


def keep_one_per_group(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that `find_duplicate_groups` marks as `kept`, with all their columns."""
    return anti_join_keys(
        docs, document_key(), _assign_components(docs, config).filter(~col("kept"))
    )


def _assign_components(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    distribute_library(docs.sparkSession)
    texts = docs.select(document_key().alias("key"), text_or_empty().alias("text"))
    # Node ids depend on the partitioning. Checkpointing keeps them stable, and they never appear in the output.
    with_node_ids = _compute_sketches(texts, config).withColumn(
        "node", monotonically_increasing_id()
    )
    sketches = checkpoint_in_small_batches(with_node_ids)
    non_empty = sketches.filter(col("n_shingles") > 0)
    labels = _compute_component_labels(
        texts,
        sketches,
        checkpointed(_find_candidate_buckets(non_empty, config)),
        config,
    )

    distinct_texts = checkpointed(
        non_empty.groupBy("digest")
        .agg(F.min("node").alias("node"), F.min("key.doc_id").alias("first_id"))
        .join(labels, "node", "left")
        .select("digest", "first_id", coalesce("label", "node").alias("label"))
    )
    component_ids = distinct_texts.groupBy("label").agg(F.min("first_id").alias("name"))
    component_by_digest = lookup_join(
        distinct_texts, component_ids, ["label"], "inner"
    ).select("digest", "name")
    component_id = coalesce("name", "key.doc_id")
    return lookup_join(sketches, component_by_digest, ["digest"]).select(
        "key.doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("key.doc_id")).alias("kept"),
        "key",
    )


def _compute_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        for batch in rebatch_by_text_size(batches):
            shingles = hash_shingles(batch["text"], config.shingle_words)
            registers = set_sketch.sketch(shingles.members, shingles.sizes)
            packed_registers = from_byte_buffers(
                registers, np.arange(len(batch) + 1) * registers[0].nbytes
            )
            with_counts = batch.drop_columns("text").append_column(
                "n_shingles", pa.array(shingles.sizes)
            )
            yield with_counts.append_column("registers", packed_registers)

    with_metadata = texts.withColumns(
        {
            "digest": unhex(sha2("text", 256)),
            "weight": octet_length("text").cast("long") + _BYTES_PER_TEXT,
        }
    )
    schema = (
        with_metadata.drop("text")
        .schema.add("n_shingles", "long")
        .add("registers", "binary")
    )
    return with_metadata.mapInArrow(sketch_batches, schema)


def _find_candidate_buckets(sketches: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return `bucket`, `leader`, `node` and `weight` for each distinct text in each bucket with multiple members."""
    band_width = set_sketch.registers_per_band(config.threshold, config.miss_chance)
    band_bytes = band_width * REGISTER_TYPE.itemsize
    band_starts = range(1, NUM_REGISTERS // band_width * band_bytes, band_bytes)
    band_hashes = [
        xxhash64(lit(start), substring("registers", start, band_bytes))
        for start in band_starts
    ]
    members = (
        sketches.select(
            "digest",
            struct("node", "weight", array(*band_hashes).alias("buckets")).alias(
                "copy"
            ),
        )
        .groupBy("digest")
        .agg(F.min("copy").alias("first"))
        .select(
            "first.node", "first.weight", explode_outer("first.buckets").alias("bucket")
        )
    )
    leaders = members.groupBy("bucket").agg(
        F.min("node").alias("leader"), count("*").alias("members")
    )
    return lookup_join(
        members, leaders.filter(col("members") > 1).drop("members"), ["bucket"], "inner"
    )


def _compute_component_labels(
    texts: DataFrame, sketches: DataFrame, buckets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return a `label` for each `node` that shares a bucket. Nodes share a label if and only if they are connected."""
    nodes = checkpointed(
        buckets.groupBy("node", "weight").agg(F.min("leader").alias("leader"))
    )
    comparator = _CellComparator(nodes, sketches, texts, config)

    # The first pass assigns each node to exactly one cell, so there are no cross-cell merges to resolve.
    initial_labels = nodes.withColumn("label", col("node"))
    labels = _apply_label_merges(
        initial_labels, comparator.merges(comparator.dealt(initial_labels))
    )

    buckets = checkpointed(comparator.unsettled(buckets, labels))
    if buckets.isEmpty():
        return labels
    assignments = checkpointed(comparator.dealt(buckets.drop("bucket").distinct()))
    labels = _apply_label_merges(
        labels, _resolve_label_merges(comparator.merges(assignments))
    )

    buckets = checkpointed(
        comparator.unsettled(
            comparator.of_split_leaders(buckets.drop("label"), assignments), labels
        )
    )
    if buckets.isEmpty():
        return labels
    assignments = comparator.strays_with_everyone(buckets.drop("bucket").distinct())
    return _apply_label_merges(
        labels, _resolve_label_merges(comparator.merges(assignments))
    )


class _CellComparator:
    """Assigns nodes to cells and compares the texts within each cell.

    Every lookup table has at most as many rows as there are nodes, so a single node count decides whether to
    broadcast them. Broadcasting also avoids shuffling texts that are not candidates.
    """

    def __init__(
        self,
        nodes: DataFrame,
        sketches: DataFrame,
        texts: DataFrame,
        config: SimilarityConfig,
    ):
        self._similarity = config
        self._few_nodes = nodes.count() * _BYTES_PER_KEY <= MAX_BROADCAST_BYTES
        candidates = self._lookup(sketches, nodes.select("node"), "node", "left_semi")
        if self._few_nodes:
            texts = self._lookup(texts, candidates.select("key"), "key", "left_semi")
        self._contents = checkpointed(
            texts.dropDuplicates(["key"])
            .join(candidates, "key")
            .select("node", "n_shingles", "registers", "text")
        )

    def merges(self, assignments: DataFrame) -> DataFrame:
        """Compare the texts in each `cell` and return the resulting (`label`, `merged`) pairs."""
        config = self._similarity
        cells = lookup_join(
            assignments.select("cell", "node", "label"),
            self._contents,
            ["node"],
            "inner",
        ).groupBy("cell")
        return cells.applyInArrow(
            lambda cell: _find_cell_merges(cell, config), "label long, merged long"
        )

    def unsettled(self, buckets: DataFrame, labels: DataFrame) -> DataFrame:
        """Return the labelled members of buckets that span more than one component."""
        labelled = self._lookup(buckets, labels, "node")
        unresolved = (
            labelled.groupBy("bucket")
            .agg((F.min("label") < F.max("label")).alias("mixed"))
            .filter("mixed")
        )
        return lookup_join(labelled, unresolved, ["bucket"], "left_semi")

    def dealt(self, members: DataFrame) -> DataFrame:
        """Assign a `cell` by hash-partitioning each leader's members into `blocks` cells, based on total weight."""
        block_counts = members.groupBy("leader").agg(
            self._blocks_for(col("weight")).alias("blocks")
        )
        cell = struct("leader", _block_id(col("blocks")).alias("block"))
        return self._lookup(members, block_counts, "leader").withColumn("cell", cell)

    def of_split_leaders(self, buckets: DataFrame, assignments: DataFrame) -> DataFrame:
        """Return the buckets whose leader's members were partitioned into more than one cell."""
        split_leaders = assignments.filter(
            (col("node") == col("leader")) & (col("blocks") > 1)
        ).select("leader")
        return self._lookup(buckets, split_leaders, "leader", "left_semi")

    def strays_with_everyone(self, members: DataFrame) -> DataFrame:
        """Assign cells that cover every pair of a leader's members, except pairs within its largest component.

        Minority members (those outside the largest component) fill the first blocks, and the largest component fills
        the rest. Each cell pairs a minority block with itself or a later block.
        """
        component_sizes = members.groupBy("leader", "label").count()
        largest = component_sizes.groupBy("leader").agg(
            F.max(struct("count", "label"))["label"].alias("largest")
        )
        with_largest = checkpointed(self._lookup(members, largest, "leader"))
        is_minority = col("label") != col("largest")
        minority_blocks = col("strays")
        other_blocks = col("others")
        block_counts = with_largest.groupBy("leader").agg(
            self._blocks_for(when(is_minority, col("weight"))).alias("strays"),
            self._blocks_for(when(~is_minority, col("weight"))).alias("others"),
        )
        own_block = when(is_minority, _block_id(minority_blocks)).otherwise(
            minority_blocks + _block_id(other_blocks)
        )
        partner_blocks = sequence(
            lit(0), minority_blocks + when(is_minority, other_blocks).otherwise(0) - 1
        )
        return (
            self._lookup(with_largest, block_counts, "leader")
            .withColumn("partner", explode(partner_blocks))
            .withColumn(
                "cell",
                struct(
                    "leader",
                    least(own_block, "partner"),
                    greatest(own_block, "partner"),
                ),
            )
        )

    def _blocks_for(self, weight: Column) -> Column:
        return least(ceil(F.sum(weight) / self._similarity.cell_bytes), count(weight))

    def _lookup(
        self, rows: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
    ) -> DataFrame:
        return lookup_join(
            rows, broadcast(lookup_df) if self._few_nodes else lookup_df, [key], how
        )


def _apply_label_merges(labels: DataFrame, merges: DataFrame) -> DataFrame:
    return checkpointed(
        lookup_join(labels, merges, ["label"]).select(
            "node", coalesce("merged", "label").alias("label")
        )
    )


def _resolve_label_merges(merges: DataFrame) -> DataFrame:
    """Resolve merges transitively across cells, mapping each label to one final label."""
    edges = checkpointed(merges.toDF("node_a", "node_b").distinct())
    if edges.count() <= MAX_MERGES_IN_A_TASK:
        return edges.coalesce(1).mapInArrow(
            _union_find_labels, "label long, merged long"
        )
    return connected_components(
        symmetrise_edges(edges).select("node").distinct(), edges
    ).toDF("label", "merged")


def _union_find_labels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run vectorised union-find: attach each edge's higher root to its lower root, then compress paths."""
    endpoints = np.hstack(
        [np.empty((2, 0), np.int64), *[np.stack(batch.columns) for batch in batches]]
    )
    labels = np.unique(endpoints)
    endpoints = np.searchsorted(labels, endpoints)
    roots = np.arange(len(labels))
    while (roots[endpoints[0]] != roots[endpoints[1]]).any():
        np.minimum.at(roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    yield pa.record_batch({"label": labels, "merged": labels[roots]})


def _block_id(num_blocks: Column) -> Column:
    return pmod(xxhash64("leader", "node"), num_blocks)


def _find_cell_merges(cell: pa.Table, config: SimilarityConfig) -> pa.Table:
    """Return the label merges within one cell, skipping pairs of texts that are already connected."""
    original = cell["label"].to_numpy()
    labels = original.copy()
    sizes = cell["n_shingles"].to_numpy()
    registers = (
        to_byte_buffers(cell["registers"])[0]
        .view(REGISTER_TYPE)
        .reshape(-1, NUM_REGISTERS)
    )
    verifier = None
    for row in range(len(labels) - 1):
        candidates = row + 1 + np.flatnonzero(labels[row + 1 :] != labels[row])
        if len(candidates):
            estimate = JointEstimate(
                registers[row], sizes[row], registers[candidates], sizes[candidates]
            )
            candidates = candidates[estimate.may_reach(config.threshold)]
        if len(candidates):
            verifier = verifier or _SimilarityVerifier(
                cell["text"].combine_chunks(), config
            )
            matched_labels = labels[
                [row, *candidates[verifier.linked(row, candidates)]]
            ]
            labels[np.isin(labels, matched_labels)] = matched_labels.min()
    merges = dict(
        zip(
            original[original != labels].tolist(),
            labels[original != labels].tolist(),
            strict=True,
        )
    )
    return pa.table(
        {
            "label": pa.array(merges.keys(), pa.int64()),
            "merged": pa.array(merges.values(), pa.int64()),
        }
    )


class _SimilarityVerifier:
    """Verifies candidate pairs by the exact Jaccard similarity of their shingle sets, without hashing or rounding."""

    def __init__(self, texts: pa.Array, config: SimilarityConfig):
        shingles = dictionary_encode_shingles(texts, config.shingle_words)
        self._members = shingles.members
        self._sizes = shingles.sizes
        self._starts = start_offsets(shingles.sizes)
        self._last_seen_in = np.full(shingles.members.max() + 1, -1, np.int32)
        self._threshold = Fraction(config.threshold).limit_denominator()

    def linked(self, row: int, candidates: np.ndarray) -> np.ndarray:
        self._last_seen_in[self._members[self._starts[row] :][: self._sizes[row]]] = row
        sizes = self._sizes[candidates]
        in_both = (
            self._last_seen_in[
                self._members[concat_ranges(self._starts[candidates], sizes)]
            ]
            == row
        )
        overlap = np.add.reduceat(in_both, start_offsets(sizes), dtype=np.int64)
        return (
            overlap * self._threshold.denominator
            >= (self._sizes[row] + sizes - overlap) * self._threshold.numerator
        )
