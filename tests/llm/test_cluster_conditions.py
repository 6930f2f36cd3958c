"""Test that operators give the same results after task failures or without broadcasts, and limit worker memory use."""

import weakref

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, rpad

from tests.comparison import assert_same_rows, get_physical_plan, collect_rows
from tillhouse.llm import host_quality, line_chunks, queries, secret_ledger
from tillhouse.llm.__main__ import main
from tillhouse.llm.arrays import MAX_BATCH_TEXT_BYTES
from tillhouse.llm.byte_bpe import resolve_tokenizer_path
from tillhouse.llm.token_store import write_token_store
from tillhouse.llm.worker_memory import checkpoint_in_small_batches, resident
from tillhouse.operators import joins
from tillhouse.workspace import new_run_path


def good_documents(docs):
    return host_quality.filter_by_quality(docs, col("source"))


def with_findings(docs):
    return secret_ledger.SecretLedger(
        docs.sparkSession, new_run_path(docs.sparkSession, "ledger")
    ).scan(docs)


def stored_and_fetched(docs):
    store_path = new_run_path(docs.sparkSession, "store")
    return write_token_store(
        docs, store_path, resolve_tokenizer_path(queries.TOKENIZER), 0
    ).fetch(docs)


@pytest.mark.parametrize(
    "job",
    [
        good_documents,
        line_chunks.remove_repeated_chunks,
        with_findings,
        stored_and_fetched,
    ],
)
def test_result_is_unchanged_with_task_failures_and_no_broadcast(
    spark, sample_dir, configure, monkeypatch, unreliable, job
):
    docs = queries.read_documents(spark, sample_dir)
    expected = collect_rows(job(docs))
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    for module in (joins, secret_ledger):
        monkeypatch.setattr(module, "MAX_BROADCAST_BYTES", -1)
    result_df = job(unreliable(docs))
    assert "Broadcast" not in get_physical_plan(result_df)
    assert_same_rows(result_df.checkpoint(), expected)


def test_arrow_batches_stay_within_byte_limit(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    texts_df = spark.range(5000, numPartitions=1).select(
        rpad(col("id").cast("string"), 2000, "x")
    )
    batch_sizes = [
        size
        for (size,) in collect_rows(
            checkpoint_in_small_batches(
                texts_df.mapInArrow(get_batch_sizes, "size long")
            )
        )
    ]
    assert max(batch_sizes) <= MAX_BATCH_TEXT_BYTES and sum(batch_sizes) >= 5000 * 2000
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch", None) is None


def test_cached_object_is_reused_and_evicted_before_another_is_built():
    cached_ref = weakref.ref(resident(set, "one"))
    assert resident(set, "one") is cached_ref()
    assert resident(lambda _definition: cached_ref() is None, "other")


def test_cli_writes_output(spark, sample_dir, tmp_path):
    main(["quality", "--data", sample_dir, "--out", str(tmp_path / "out")], spark)
    assert (
        spark.read.parquet(str(tmp_path / "out")).count()
        == queries.read_documents(spark, sample_dir).count()
    )
