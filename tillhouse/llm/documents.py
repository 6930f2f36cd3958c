"""Shared helpers for the corpus operators: word splitting, document keys and joining results back to documents.

Operators compute their results on narrow tables without the text column. The joins here apply those results to the
documents, and avoid shuffling the text whenever the measured size of the results is small enough to broadcast.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    least,
    length,
    lit,
    octet_length,
    regexp_count,
    regexp_extract_all,
    sequence,
    struct,
    when,
    xxhash64,
)

from tillhouse.functions.columns import quoted
from tillhouse.operators.joins import materialise_for_lookup
from tillhouse.workspace import unique_name

# Only ASCII whitespace separates words: in Java this is `[^\x20\x09-\x0D]+`.
WORD_PATTERN = r"\S+"

REPEAT_BATCH_SIZE = 4096


def text_or_empty() -> Column:
    return coalesce(col("text"), lit(""))


def split_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    return regexp_count(text, lit(WORD_PATTERN)).cast("long")


def document_key(*extra_cols: Column) -> Column:
    """Return a non-null join key that sorts by `doc_id` and distinguishes different texts with the same id."""
    return struct(col("doc_id"), xxhash64("text", *extra_cols).alias("content"))


def replicate_rows(df: DataFrame, num_copies: Column, index_col: str) -> DataFrame:
    """Repeat each row `num_copies` (at least 1) times, with a zero-based `index_col`. Large counts span many tasks."""
    start_col = unique_name("first")
    end_col = unique_name("end")
    # A small row can generate a lot of work, so fix the partition count instead of deriving it from the data size.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        df.withColumn(end_col, num_copies)
        .withColumn(
            start_col,
            explode(sequence(lit(0), col(end_col) - 1, lit(REPEAT_BATCH_SIZE))),
        )
        .repartition(num_partitions)
        .withColumn(
            index_col,
            explode(
                sequence(
                    start_col, least(col(start_col) + REPEAT_BATCH_SIZE, end_col) - 1
                )
            ),
        )
        .drop(start_col, end_col)
    )


def transform_preserving_columns(
    docs: DataFrame,
    input_cols: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply `transform` to `input_cols` and return its result with exactly the columns of `docs`.

    Other columns pass through under temporary aliases, so columns added by `transform` cannot overwrite them. If
    `n_chars` is present, it is recomputed for rows whose text changed in byte length.
    """
    aliases = {
        name: name if name in input_cols else unique_name("kept")
        for name in docs.columns
    }
    original_size_col = unique_name("bytes")
    aliased_df = docs.select(
        *[col(quoted(name)).alias(alias) for name, alias in aliases.items()]
    )
    transformed_df = transform(
        aliased_df.withColumn(original_size_col, octet_length("text"))
    )
    columns = {name: col(alias) for name, alias in aliases.items()}
    if "n_chars" in columns:
        char_count = length("text").cast(docs.schema["n_chars"].dataType)
        size_changed = octet_length("text") != col(original_size_col)
        columns["n_chars"] = when(size_changed, char_count).otherwise(
            columns["n_chars"]
        )
    return transformed_df.select(
        *[column.alias(name) for name, column in columns.items()]
    )


def enrich_from_lookup(
    df: DataFrame,
    join_key: Column,
    lookup_df: DataFrame,
    derive_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left join `lookup_df` and add or replace the columns returned by `derive_columns`.

    `derive_columns` receives the matching lookup row as a struct, or null if there is no match. `lookup_df` must be
    unique on its `key` column.
    """
    match_col = unique_name("facts")
    materialised_df = materialise_for_lookup(
        lookup_df.select(struct("*").alias(match_col))
    )
    return (
        df.join(materialised_df, join_key == col(match_col)["key"], "left")
        .withColumns(dict(derive_columns(col(match_col))))
        .drop(match_col)
    )


def semi_join_keys(df: DataFrame, join_key: Column, keys_df: DataFrame) -> DataFrame:
    """Return the rows whose `join_key` is in the `key` column of `keys_df`."""
    return _join_keys(df, join_key, keys_df, "left_semi")


def anti_join_keys(df: DataFrame, join_key: Column, keys_df: DataFrame) -> DataFrame:
    """Return the rows whose `join_key` is not in the `key` column of `keys_df`."""
    return _join_keys(df, join_key, keys_df, "left_anti")


def _join_keys(
    df: DataFrame, join_key: Column, keys_df: DataFrame, how: str
) -> DataFrame:
    key_col = unique_name("key")
    return df.join(
        materialise_for_lookup(keys_df.select(col("key").alias(key_col))),
        join_key == col(key_col),
        how,
    )
