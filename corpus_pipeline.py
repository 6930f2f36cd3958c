"""Five-stage pipeline that turns raw documents into training batches.

Each stage consumes the previous stage's output. Results are checkpointed as Parquet in shared storage and read back,
so losing an executor never forces more than one stage to be recomputed.

Every stage accepts full texts of any length and returns empty output for empty input. All but the last preserve the
input columns exactly, regardless of their names. Null ids and sources pass through. Rows with the same id, text and
source are kept or dropped together until source mixing, which treats each row independently.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.llm import host_quality, line_chunks, mixing, near_duplicates
from tillhouse.llm.documents import WORD_PATTERN, transform_preserving_columns
from tillhouse.llm.queries import (
    batch_by_token_count,
    read_documents,
    assign_source_weights,
)
from tillhouse.workspace import new_run_path


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule (including null and empty texts) or come from a mostly failing source."""
    return host_quality.filter_by_quality(docs, col("source"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate chunks of lines across the corpus, keeping the first occurrence in id order.

    Documents left with no words as a result are dropped. Null and empty texts pass through unchanged.
    """

    def deduplicate_lines(df: DataFrame) -> DataFrame:
        is_unchanged = col("n_chunks_removed") == 0
        return line_chunks.remove_repeated_chunks(df).filter(
            is_unchanged | col("text").rlike(WORD_PATTERN)
        )

    return transform_preserving_columns(docs, ["doc_id", "text"], deduplicate_lines)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents that share 80% of their five-word shingles and keep the lowest id in each cluster.

    Null and empty texts never match another document and are always kept.
    """
    return near_duplicates.keep_one_per_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to match its weight. A document appears once per epoch that samples it.

    Texts with no words are never sampled. One text per source may be truncated to meet the budget exactly.
    """
    weights = assign_source_weights(docs)
    return transform_preserving_columns(
        docs, ["doc_id", "text", "source"], lambda df: mixing.mix_documents(df, weights)
    )


def form_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every token of every row to a length-bucketed batch, returning one row per sequence.

    An end token is appended to each text, so a null or empty text becomes a sequence of length 1.
    """
    return batch_by_token_count(docs)


STAGES = [
    ("quality_rules", drop_low_quality),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("packing", form_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the final stage's output."""
    run_path = new_run_path(spark, "corpus")
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{run_path}/{name}")
        docs = spark.read.parquet(f"{run_path}/{name}")
    return docs
