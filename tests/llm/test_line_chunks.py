"""Test chunk boundaries and chunk deduplication against sequential reference implementations."""

from itertools import accumulate, combinations, pairwise
from random import Random

import pytest
from pyspark.sql.functions import length, split

from tests import brute_force as brute
from tests.comparison import assert_same_rows, collect_rows
from tests.inputs import evaluate_expression
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
    split_words,
)
from tillhouse.functions.columns import let
from tillhouse.llm import line_chunks, queries
from tillhouse.llm.line_chunks import ChunkingConfig, remove_repeated_chunks

RESULT_COLUMNS = ["doc_id", "text", "n_chunks_removed", "n_lines_removed"]


def make_page(*seeds):
    return "\n".join(generate_text(seed, 5) for seed in seeds)


def get_chunks(spark, texts, chunking=ChunkingConfig()):
    spans = evaluate_expression(
        spark, lambda text: let(split(text, "\n"), chunking.spans), set(texts) - {None}
    )
    lines = {text: text.split("\n") for text in spans}
    return {
        text: [tuple(lines[text][span["start"] : span["end"]]) for span in spans[text]]
        for text in spans
    }


def get_span_content(lines, span):
    content = "\n".join(lines[span.start : span.stop])
    is_valid_span = len(span) > 1 and span.start >= 0 and span.stop <= len(lines)
    return (
        content
        if is_valid_span and len(content.encode()) >= 40 and split_words(content)
        else None
    )


def find_shortest_passages(lines):
    """Yield the shortest line ranges of at least two lines and 40 bytes that start or end at each line."""
    for line_no in range(len(lines)):
        forward_spans = (
            range(line_no, end) for end in range(line_no + 2, len(lines) + 1)
        )
        backward_spans = (
            range(start, line_no + 1) for start in reversed(range(line_no))
        )
        for spans in (forward_spans, backward_spans):
            for span in spans:
                if len("\n".join(lines[span.start : span.stop]).encode()) >= 40:
                    yield span
                    break


def reference_chunk_dedup(spark, rows):
    chunks = get_chunks(spark, [text for _, text in rows])
    seen, results = set(), {}
    for doc_id, text in sorted(
        {row for row in rows if row[1]}, key=lambda row: (row[0] is not None, row[0])
    ):
        lines = text.split("\n")
        chunk_spans = {
            range(*bounds)
            for bounds in pairwise([0, *accumulate(map(len, chunks[text]))])
        }
        removed_spans = []
        for span in sorted(
            chunk_spans.union(find_shortest_passages(lines)),
            key=lambda span: (span.start, span.stop),
        ):
            content = get_span_content(lines, span)
            removed_spans += [span] if content and content in seen else []
            seen.add(content)
        removed_lines, removed_chunks = set().union(
            *removed_spans
        ), chunk_spans.intersection(removed_spans)
        partial_lines = removed_lines.difference(*removed_chunks)
        retained_lines = [
            line for i, line in enumerate(lines) if i not in removed_lines
        ]
        results[doc_id, text] = (
            "\n".join(retained_lines),
            len(removed_chunks)
            + sum(i - 1 not in partial_lines for i in partial_lines),
            len(removed_lines),
        )
    return [
        (doc_id, *results.get((doc_id, text), (text, 0, 0))) for doc_id, text in rows
    ]


def brute_force_passage_dedup(texts, chunking):
    """Deduplicate by checking every passage of every length, ignoring chunk boundaries."""
    seen = set()
    for text in texts:
        lines, removed_lines = text.split("\n"), set()
        for start, end in combinations(range(len(lines) + 1), 2):
            passage = "\n".join(lines[start:end])
            if (
                end - start >= chunking.min_lines
                and len(passage.encode()) >= chunking.min_bytes
                and split_words(passage)
            ):
                removed_lines.update(range(start, end) if passage in seen else ())
                seen.add(passage)
        yield "\n".join(line for i, line in enumerate(lines) if i not in removed_lines)


@pytest.mark.parametrize(
    "chunking", [ChunkingConfig(), ChunkingConfig(min_lines=4, window=5)]
)
def test_chunks_cover_text_and_are_stable_under_insertions(spark, chunking):
    original = make_page(*range(600))
    shifted = make_page("new", *range(300), "inserted", *range(300, 600))
    chunks = get_chunks(spark, [original, shifted], chunking)
    assert "\n".join(line for chunk in chunks[original] for line in chunk) == original
    assert min(map(len, chunks[original])) >= chunking.min_lines
    assert 600 / len(chunks[original]) == pytest.approx(
        2 * chunking.min_lines - 1, rel=0.15
    )
    assert len(set(chunks[original]) - set(chunks[shifted])) <= 6


def test_sample_documents_match_reference(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in brute.table(sample_dir, "documents")
    ]
    deduped_rows = collect_rows(
        queries.texts_without_repeated_chunks(spark, sample_dir)
    )
    assert_same_rows(deduped_rows, reference_chunk_dedup(spark, rows))
    lines_before, lines_after = (
        {line for row in table for line in row[1].split("\n") if line}
        for table in (rows, deduped_rows)
    )
    assert lines_before == lines_after


def test_removes_entire_repeated_passages_and_short_headers_and_footers(spark):
    header = make_page("h1", "h2")
    passage = make_page(*range(15))
    footer = make_page("f1", "f2", "f3")
    unique_parts = [
        [
            make_page(*[(doc, half, line) for line in range(1 + doc % 7)])
            for half in "ab"
        ]
        for doc in range(60)
    ]
    texts = [
        "\n".join([header, before, passage, after, footer])
        for before, after in unique_parts
    ]
    deduped_df = remove_repeated_chunks(documents(spark, enumerate(texts)))
    assert_same_rows(
        deduped_df.select("doc_id", "text"),
        list(enumerate([texts[0], *map("\n".join, unique_parts[1:])])),
    )


def test_removes_short_mid_document_passages_repeated_only_once(spark):
    rows, expected = [], []
    for pair in range(50):
        passage = make_page(*[(pair, line) for line in range(2 + pair % 5)])
        for doc in (2 * pair, 2 * pair + 1):
            before, after = (
                make_page(*[(doc, half, line) for line in range(5)]) for half in "ab"
            )
            rows.append((doc, f"{before}\n{passage}\n{after}"))
            expected.append((doc, f"{before}\n{after}") if doc % 2 else rows[-1])
    assert_same_rows(
        remove_repeated_chunks(documents(spark, rows)).select("doc_id", "text"),
        expected,
    )


@pytest.mark.parametrize(
    "chunking", [ChunkingConfig(), ChunkingConfig(min_lines=4, window=5)]
)
def test_dedup_matches_brute_force_on_short_lines(spark, chunking):
    rng = Random(1)
    lines = [
        "",
        "ñandú",
        generate_text(1, 1),
        generate_text(2, 2),
        generate_text(3, 3),
        generate_text(4, 7),
    ]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(1, 25))) for _ in range(200)]
    deduped_df = remove_repeated_chunks(documents(spark, enumerate(texts)), chunking)
    assert_same_rows(
        deduped_df.select("doc_id", "text"),
        list(enumerate(brute_force_passage_dedup(texts, chunking))),
    )


@pytest.mark.parametrize(
    "chunking", [ChunkingConfig(), ChunkingConfig(min_lines=4, window=5)]
)
def test_consecutive_identical_lines_split_into_minimum_size_chunks(spark, chunking):
    texts = [
        make_page(*range(doc), *[("run", doc)] * 100, *range(50, 50 + doc))
        for doc in range(20)
    ]
    for text, chunks in get_chunks(spark, texts, chunking).items():
        lengths = [len(chunk) for chunk in chunks]
        assert "\n".join(line for chunk in chunks for line in chunk) == text
        assert min(lengths) == chunking.min_lines
        assert lengths.count(chunking.min_lines) >= 100 // chunking.min_lines - 3


def test_deduplicates_consecutive_identical_lines_within_and_across_documents(spark):
    text_with_blanks = make_page("g") + "\n" * 200 + make_page("h")
    texts = [
        make_page("a", *["own"] * 100, "b"),
        make_page("c", *["shared"] * 100, "d"),
        make_page("e", *["shared"] * 100, "f"),
    ]
    expected = [
        make_page("a", "own", "b"),
        make_page("c", "shared", "d"),
        make_page("e", "f"),
        text_with_blanks,
        "",
    ]
    deduped_df = remove_repeated_chunks(
        documents(spark, enumerate([*texts, text_with_blanks, text_with_blanks]))
    )
    assert_same_rows(deduped_df.select("doc_id", "text"), list(enumerate(expected)))


def test_handles_edge_cases_duplicate_rows_and_very_long_documents(spark):
    footer = make_page(*range(40))
    rows = [
        (None, footer),
        (1, footer),
        (2, make_page("a", "b", "c")),
        (2, make_page("a", "b", "c")),
        (3, make_page(*"xyzw" * 10)),
    ]
    rows += [
        (4, f"{make_page(*range(100, 30_000))}\n{footer}"),
        (5, generate_text(0, 99)),
        (6, generate_text(0, 99)),
    ]
    rows += enumerate([*EDGE_CASE_TEXTS, " " * 50 + "\n"] * 2, start=10)
    docs_df = documents(spark, rows)
    deduped_df = remove_repeated_chunks(docs_df)

    assert deduped_df.columns == docs_df.columns
    assert_same_rows(
        deduped_df.select(RESULT_COLUMNS), reference_chunk_dedup(spark, rows)
    )
    rows_by_id = collect_by_doc_id(deduped_df)
    assert (rows_by_id[None]["text"], rows_by_id[1]["text"], rows_by_id[6]["text"]) == (
        footer,
        "",
        generate_text(0, 99),
    )
    assert (
        rows_by_id[3]["n_lines_removed"] >= 24
        and rows_by_id[4]["n_lines_removed"] >= 32
    )
    assert remove_repeated_chunks(docs_df.limit(0)).isEmpty()


def test_hash_collisions_do_not_remove_distinct_chunks(spark, monkeypatch):
    monkeypatch.setattr(line_chunks, "_chunk_hash", length)
    docs_df = documents(
        spark, enumerate([make_page(1, 2), make_page(3, 4), make_page(3, 4)])
    )
    assert_same_rows(
        remove_repeated_chunks(docs_df).select("doc_id", "n_lines_removed"),
        [(0, 0), (1, 0), (2, 2)],
    )
