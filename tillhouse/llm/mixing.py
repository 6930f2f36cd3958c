"""Weighted mixing of data sources to fill a training budget.

Documents are range-sorted by a pseudo-random key within each source. A distributed prefix sum of their sizes then
locates the cutoff for the source's budget. Sources that are too small are upsampled in full epochs, and the final,
partial epoch is truncated at the exact word. No step collects a source, or the list of sources, on a single node.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    explode,
    format_string,
    greatest,
    least,
    lit,
    regexp_substr,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tillhouse.llm.documents import (
    WORD_PATTERN,
    replicate_rows,
    text_or_empty,
    enrich_from_lookup,
    word_count,
)
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ordering import RunningSum, with_running_sums
from tillhouse.workspace import checkpointed, unique_name


@dataclass(frozen=True)
class MixConfig:
    """Mixing parameters: the budget is `share` times the corpus size, with at most `max_epochs` epochs per source."""

    share: float = 1.0
    max_epochs: int = 3
    seed: int = 0

    def __post_init__(self):
        if self.share < 0 or self.max_epochs < 1:
            raise ValueError(
                "The share cannot be negative, and at least one epoch must be allowed"
            )

    def draw(self) -> Column:
        """Return a document's sort key within its source: a seeded hash that is stable across reruns and retries."""
        return xxhash64(lit(self.seed), "doc_id", "text")


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    config: MixConfig = MixConfig(),
    size: Column | None = None,
) -> DataFrame:
    """Return `doc_id`, `size`, `source_size`, the source's `target` and the sampled size (`taken`) for each input row.

    `weights` maps each `source` to a `weight`; multiple rows per source are summed. Targets are proportional to the
    weights but capped at `max_epochs` times the source size, with the excess redistributed by weight. Each source's
    `taken` values sum to its rounded target. Sizes are word counts unless `size` gives another measure, such as tokens.

    A null source is treated as a regular source. Sources without a positive weight are not sampled. Null text and null
    or negative sizes count as 0. Duplicate rows are counted separately. Other columns are ignored, and empty input
    produces an empty result.
    """
    size = (
        word_count(text_or_empty())
        if size is None
        else greatest(size.cast("long"), lit(0))
    )
    doc_sizes = checkpointed(
        docs.select(
            "doc_id",
            _source_join_key(),
            config.draw().alias("draw"),
            size.alias("size"),
        )
    )
    cumulative_sizes = with_running_sums(
        doc_sizes,
        [col("group"), col("draw"), col("doc_id")],
        reach=RunningSum("size", ("group",)),
    )
    budget = F.round("target").cast("long")
    full_epochs = when(
        col("source_size") > 0, call_function("div", budget, col("source_size"))
    ).otherwise(0)
    remaining = (
        budget - col("full_epochs") * col("source_size") - (col("reach") - col("size"))
    )
    sampled_size = col("full_epochs") * col("size") + least(
        greatest(remaining, lit(0)), col("size")
    )
    return (
        lookup_join(
            cumulative_sizes,
            _compute_source_targets(doc_sizes, weights, config),
            ["group"],
            "inner",
        )
        .withColumn("full_epochs", full_epochs)
        .select(
            "doc_id",
            "size",
            "source_size",
            "target",
            sampled_size.alias("taken"),
            "group.source",
            "full_epochs",
            "draw",
        )
    )


def mix_documents(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Build the mix by word count, emitting each row once per zero-based `epoch` in which `plan_mix` samples it.

    At most one row per source has its `text` truncated to fit the budget. Rows without words are never sampled.
    Other columns are preserved, except an existing `epoch` column. Documents are compared against one cutoff per
    source, which avoids shuffling them unless there are very many sources.
    """
    cutoff_col = unique_name("cut")
    non_blank = docs.filter(col("text").rlike(WORD_PATTERN))
    enriched = enrich_from_lookup(
        non_blank,
        struct("source"),
        _cuts(plan_mix(docs, weights, config)),
        lambda match: {cutoff_col: match},
    )
    full_epochs = col(cutoff_col)["full_epochs"]
    cutoff = col(cutoff_col)["last"]

    n_copies = full_epochs + when(config.draw() < cutoff["draw"], 1).otherwise(0)
    full_docs = enriched.filter(n_copies > 0).withColumn(
        "epoch", explode(sequence(lit(0), n_copies - 1))
    )

    # Only duplicate rows can tie at the cutoff. Keep one and replicate it to fill the remaining budget.
    cutoff_docs = (
        enriched.filter(config.draw() == cutoff["draw"])
        .dropDuplicates(["source"])
        .withColumn("epoch", full_epochs)
    )
    return full_docs.union(
        _upsample_to_word_count(cutoff_docs, cutoff["words"], cutoff["size"])
    ).drop(cutoff_col)


def _upsample_to_word_count(
    docs: DataFrame, target_words: Column, size: Column
) -> DataFrame:
    """Replicate each row of `size` words to total exactly `target_words`, truncating the last copy if needed."""
    target_col, size_col, copy_index_col = map(
        unique_name, ("wanted", "each", "before")
    )
    n_copies = call_function("div", col(target_col) - 1, col(size_col)) + 1
    remaining = col(target_col) - col(copy_index_col) * col(size_col)
    return (
        replicate_rows(
            docs.withColumns({target_col: target_words, size_col: size}),
            n_copies,
            copy_index_col,
        )
        .withColumn(
            "text",
            when(remaining < col(size_col), _truncate_to_words(remaining)).otherwise(
                col("text")
            ),
        )
        .drop(target_col, size_col, copy_index_col)
    )


def _source_join_key() -> Column:
    """Wrap `source` in a struct to make a null-safe join key."""
    return struct("source").alias("group")


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Compute each source's size and target: its weight times a shared scale factor, capped at its limit.

    This is water-filling: sources saturate in order of limit / weight. Assuming that exactly those before a given source
    are saturated gives a lower bound on the scale. The bound is exact for one source, so the maximum is the true scale.
    """
    positive_weights = (
        weights.groupBy(_source_join_key())
        .agg(F.sum("weight").cast("double").alias("weight"))
        .filter(col("weight") > 0)
    )
    sources = checkpointed(
        doc_sizes.groupBy("group")
        .agg(F.sum("size").alias("source_size"))
        .join(positive_weights, "group", "left")
        .withColumn("limit", col("source_size") * config.max_epochs)
    )
    budget = config.share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    weighted = sources.filter(col("weight").isNotNull())
    total_limit = weighted.agg(F.sum("limit")).first()[0] or 0
    # Sum in reverse saturation order to avoid catastrophic cancellation when computing the unsaturated weight.
    sort_order = [(col("limit") / col("weight")).desc(), col("group")]
    cumulative = with_running_sums(
        weighted, sort_order, limits=RunningSum("limit"), weights=RunningSum("weight")
    )
    scale = (
        cumulative.agg(
            F.max((budget - (total_limit - col("limits"))) / col("weights"))
        ).first()[0]
        or 0.0
    )
    target = least(col("limit").cast("double"), zeroifnull("weight") * scale)
    return sources.select("group", "source_size", target.alias("target"))


def _cuts(plan: DataFrame) -> DataFrame:
    """Return each source's full epoch count and partial-epoch cutoff (`last`): its sort key, size and sampled words."""
    cutoff = when(col("words") > 0, struct("draw", "size", "words"))
    return (
        plan.groupBy("source", "full_epochs", "draw", "size")
        .agg(F.sum(col("taken") - col("full_epochs") * col("size")).alias("words"))
        .groupBy(struct("source").alias("key"), "full_epochs")
        .agg(F.max(cutoff).alias("last"))
    )


def _truncate_to_words(n_words: Column) -> Column:
    return regexp_substr("text", format_string(r"\A(?:\s*+\S++){%d}+", n_words))
