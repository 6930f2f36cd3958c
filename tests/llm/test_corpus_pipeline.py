"""Test the pipeline on a synthetic corpus with cases that exercise every stage."""

from collections import Counter

from pyspark.sql.functions import length

import corpus_pipeline
from tests.comparison import collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, split_words


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    footer = "\n".join(generate_text(f"footer {line}", 6) for line in range(20))
    clean = {doc_id: generate_text(doc_id, 150) for doc_id in range(30)} | {
        30: generate_text(30, 5000),
        None: generate_text(31, 40),
    }
    dirty = {
        40: f"{generate_text(40, 200)}\n{footer}",
        41: f"{generate_text(41, 200)}\n{footer}",
        42: f"{generate_text(40, 200)}\n{footer}",
    }
    dirty |= {50: f"{clean[3]} again", 51: clean[4]} | dict(
        enumerate([*EDGE_CASE_TEXTS, "buy now " * 50], start=60)
    )
    rows = [
        (doc_id, text, ["a", "b", None][(doc_id or 0) % 3])
        for doc_id, text in (clean | dirty).items()
    ]
    docs = documents(spark, [*rows, rows[0]]).withColumn(
        "n_chars", length("text").cast("long")
    )

    results = {}
    for name, stage in corpus_pipeline.STAGES:
        input_dtypes = docs.dtypes
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        results[name] = docs.toArrow().to_pylist()
        assert name == "packing" or docs.dtypes == input_dtypes
    id_counts = {
        name: Counter(row["doc_id"] for row in stage_rows)
        for name, stage_rows in results.items()
    }

    assert id_counts["quality_rules"].keys() == {*clean, 40, 41, 42, 50, 51}
    assert id_counts["line_dedup"].keys() == {*clean, 40, 41, 50, 51}
    assert id_counts["near_dedup"].keys() == {*clean, 40, 41}
    texts = {row["doc_id"]: row["text"] for row in results["near_dedup"]}
    assert (
        clean.items() <= texts.items()
        and texts[40] == dirty[40]
        and texts[41].count("\n") < 8
    )

    words_before, words_after = (
        sum(len(split_words(row["text"])) for row in results[name])
        for name in ("near_dedup", "source_mixing")
    )
    assert (
        abs(words_before - words_after) <= 1
        and id_counts["source_mixing"] != id_counts["near_dedup"]
    )
    assert all(
        row["n_chars"] == len(row["text"]) and row["epoch"] == "extra"
        for row in results["source_mixing"]
    )
    assert (
        Counter(row["doc_id"] for row in results["packing"] if row["start"] == 0)
        == id_counts["source_mixing"]
    )


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert collect_rows(corpus_pipeline.run(spark, str(tmp_path))) == []
