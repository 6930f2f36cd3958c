"""Queries that run the operators on a data directory's `documents` and `embeddings` tables with production settings."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    concat_ws,
    lit,
    sha2,
    size,
    transform,
)

from tillhouse.llm import (
    hamming_search,
    host_quality,
    length_buckets,
    line_chunks,
    mixing,
    near_duplicates,
    pseudonyms,
)
from tillhouse.llm.byte_bpe import resolve_tokenizer_path
from tillhouse.llm.secret_ledger import GENERIC_RULES, SecretLedger
from tillhouse.llm.token_counts import count_tokens
from tillhouse.llm.token_store import write_token_store
from tillhouse.operators.ordering import RunningSum, with_running_sums
from tillhouse.sources.tables import table_path
from tillhouse.workspace import new_run_path

log = logging.getLogger(__name__)

TOKENIZER = "byte_bpe_50k.json"
EOS_TOKEN_ID = 0
CONTEXT_TOKENS = 1024
SOURCE_WEIGHTS = [5, 2, 1]
NUM_NEIGHBOURS = 10
QUERY_SAMPLE_INTERVAL = 100

PSEUDONYM_KEY_SETTING = "spark.tillhouse.pseudonyms.secret"
DEMO_PSEUDONYM_KEY = "trial runs only"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def assign_source_weights(docs: DataFrame) -> DataFrame:
    """Assign `SOURCE_WEIGHTS` round-robin to the sources, sorted by code point with nulls last."""
    ranked_sources = with_running_sums(
        docs.select("source").distinct(),
        [asc_nulls_last("source")],
        number=RunningSum(),
    )
    weight_index = ((col("number") - 1) % len(SOURCE_WEIGHTS)).cast("int")
    return ranked_sources.select(
        "source", lit(SOURCE_WEIGHTS)[weight_index].alias("weight")
    )


def batch_by_token_count(docs: DataFrame) -> DataFrame:
    """Assign documents to length-bucketed batches by token count, including one EOS token per document."""
    return length_buckets.assign_batches(
        count_tokens(docs, resolve_tokenizer_path(TOKENIZER)), col("n_tokens") + 1
    )


def bucketed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bucket, batch and slot of every training sequence."""
    return batch_by_token_count(read_documents(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to a corpus-sized data mix, capped at three epochs."""
    docs = read_documents(spark, data_dir)
    return mixing.plan_mix(docs, assign_source_weights(docs)).drop("draw")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the model's context window."""
    counts = count_tokens(
        read_documents(spark, data_dir), resolve_tokenizer_path(TOKENIZER)
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using three-word shingles and a Jaccard threshold of 0.85."""
    config = near_duplicates.SimilarityConfig(shingle_words=3, threshold=0.85)
    return near_duplicates.find_duplicate_groups(
        read_documents(spark, data_dir), config
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document into a new secret ledger. Return counts and a digest of generic findings, plus all spans."""
    generic_kinds = [rule.kind for rule in GENERIC_RULES]

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = transform(
            findings,
            lambda finding: concat_ws(
                ":", finding["kind"], finding["start"], finding["end"]
            ),
        )
        return concat_ws(",", spans)

    ledger = SecretLedger(spark, new_run_path(spark, "secret_ledger"))
    return ledger.scan(read_documents(spark, data_dir)).select(
        "doc_id",
        *[
            size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in generic_kinds
        ],
        sha2(format_spans(filter_findings(*generic_kinds)), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
        "blob_id",
    )


def texts_without_repeated_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove line chunks seen earlier in the corpus, and return each document's text and the amount removed."""
    return line_chunks.remove_repeated_chunks(
        read_documents(spark, data_dir).select("doc_id", "text")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten nearest neighbours of every hundredth embedding, by Hamming distance between sign bits."""
    codes = spark.read.parquet(table_path(data_dir, "embeddings")).select(
        col("vec_id").alias("id"),
        hamming_search.binary_quantize(col("embedding")).alias("code"),
    )
    return hamming_search.find_nearest_codes(
        codes, codes.filter(col("id") % QUERY_SAMPLE_INTERVAL == 0), NUM_NEIGHBOURS
    )


def pseudonymised_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymise the PII in each document's text, using the key from the Spark session config."""
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, None)
    if not key:
        log.warning(
            "%s is not set, so anyone can reverse these pseudonyms",
            PSEUDONYM_KEY_SETTING,
        )
    return pseudonyms.pseudonymise(
        read_documents(spark, data_dir).select("doc_id", "text"),
        key or DEMO_PSEUDONYM_KEY,
    )


def stored_token_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a new token store, then read each back by key and return its position and checksum."""
    docs = read_documents(spark, data_dir)
    store = write_token_store(
        docs,
        new_run_path(spark, "token_store"),
        resolve_tokenizer_path(TOKENIZER),
        EOS_TOKEN_ID,
    )
    return store.checksums(docs)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals and verdict, using `source` as the host."""
    return host_quality.assess_quality(read_documents(spark, data_dir), col("source"))
