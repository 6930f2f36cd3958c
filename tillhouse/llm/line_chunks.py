"""Corpus-wide deduplication of multi-line passages, such as menus, footers and mirrored sections.

Uses content-defined chunking: texts are split at local minima of a rolling hash over their line hashes. A boundary
depends only on nearby lines, so a passage is chunked the same way wherever it appears, and inserting a line affects
only nearby chunks. A run of identical lines has no minimum, so it is split at fixed intervals from its start. Hashes
only identify candidates; duplicates are confirmed by exact comparison. Only built-in functions are used.

Passages rarely align with chunk boundaries, and a short one may not contain a full chunk. The shortest eligible spans
starting and ending at each line are therefore compared too. These cover a repeated passage regardless of boundaries.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_except,
    array_prepend,
    array_repeat,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    explode,
    flatten,
    get,
    inline,
    least,
    lit,
    octet_length,
    reverse,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from tillhouse.functions.columns import let
from tillhouse.llm.documents import WORD_PATTERN, document_key, enrich_from_lookup
from tillhouse.operators.joins import lookup_join
from tillhouse.workspace import checkpointed

_SPANS_TYPE = "array<struct<start:int,end:int,is_chunk:boolean>>"


@dataclass(frozen=True)
class ChunkingConfig:
    """Chunking parameters. Chunks have at least `min_lines` lines, and `2 * min_lines - 1` on average.

    The rolling hash covers `window` lines. Chunks under `min_bytes` can repeat by chance, so they are never removed.
    """

    min_lines: int = 2
    window: int = 2
    min_bytes: int = 40

    def __post_init__(self):
        if self.min_lines < 2 or not 1 <= self.window <= 64:
            raise ValueError(
                "A chunk needs at least 2 lines, and the rolling hash covers 1 to 64"
            )

    def spans(self, lines: Column) -> Column:
        """Split an array of lines into chunks, given as zero-based `start` and exclusive `end` line numbers."""
        rolling_hashes = let(
            transform(lines, lambda line: xxhash64(line)), self._rolling_hashes
        )
        boundaries = let(
            rolling_hashes,
            lambda hashes: concat(
                self._cuts(hashes), self._cuts_in_runs(lines, hashes)
            ),
        )
        return _spans_from_boundaries(sort_array(boundaries), F.size(lines))

    def shortest_spans(self, lines: Column) -> Column:
        """Return the shortest spans satisfying `min_lines` and `min_bytes` that start or end at each line."""

        def scan_both_directions(sizes: Column) -> Column:
            reversed_spans = let(reverse(sizes), self._shortest_from_each_line)
            n_lines = F.size(sizes)
            remapped = transform(
                reversed_spans,
                lambda span: _span(n_lines - span["end"], n_lines - span["start"]),
            )
            return concat(self._shortest_from_each_line(sizes), remapped)

        return let(
            transform(lines, lambda line: octet_length(line)), scan_both_directions
        )

    def content(self, lines: Column, span: Column) -> Column:
        """Return the span's text, or null if it is ineligible for removal because it is too short or has no words."""

        def text_if_eligible(text: Column) -> Column:
            return when(
                (octet_length(text) >= self.min_bytes) & text.rlike(WORD_PATTERN), text
            )

        return when(
            _span_length(span) >= self.min_lines,
            let(_join_lines(lines, _span_line_numbers(span)), text_if_eligible),
        )

    def _shortest_from_each_line(self, sizes: Column) -> Column:
        """Find the shortest span from each line. Each added line has a newline, so the byte deficit bounds the loop."""

        def make_state(end: Column, deficit: Column) -> Column:
            return struct(end.alias("end"), deficit.alias("lacking"))

        def extend_span(acc: Column, _step: Column) -> Column:
            extended = make_state(
                acc["end"] + 1, acc["lacking"] - 1 - get(sizes, acc["end"])
            )
            return when(acc["lacking"] > 0, extended).otherwise(acc)

        def find_shortest_span(size: Column, start: Column) -> Column:
            deficit = self.min_bytes - sum(
                (1 + get(sizes, start + step) for step in range(1, self.min_lines)),
                size,
            )
            return aggregate(
                array_repeat(lit(0), deficit),
                make_state(start + self.min_lines, deficit),
                extend_span,
                lambda acc: when(acc["lacking"] <= 0, _span(start, acc["end"])),
            )

        return array_compact(transform(sizes, find_shortest_span))

    def _rolling_hashes(self, hashes: Column) -> Column:
        """Compute a cyclic polynomial hash over the `window` lines ending at each line."""

        def hash_window(current: Column, i: Column) -> Column:
            preceding = [
                _rotate_left(zeroifnull(get(hashes, i - lag)), lag)
                for lag in range(1, self.window)
            ]
            return reduce(lambda acc, value: acc.bitwiseXOR(value), preceding, current)

        return transform(hashes, hash_window)

    def _cuts(self, hashes: Column) -> Column:
        """Return chunk boundaries: lines whose rolling hash is the strict minimum within `min_lines - 1` lines."""

        def index_if_boundary(value: Column, i: Column) -> Column:
            neighbours = [
                get(hashes, i + step)
                for step in range(1 - self.min_lines, self.min_lines)
                if step
            ]
            return when(
                i.between(self.min_lines, F.size(hashes) - self.min_lines)
                & (value < least(*neighbours)),
                i,
            )

        return array_compact(transform(hashes, index_if_boundary))

    def _cuts_in_runs(self, lines: Column, hashes: Column) -> Column:
        """Split runs of equal hashes every `min_lines` lines, at least that far from their ends and other boundaries.

        Runs of blank lines are not split, because they can only be removed as part of a chunk containing a word.
        """

        def is_splittable(run: Column) -> Column:
            return (_span_length(run) >= 2 * self.min_lines) & lines[
                run["start"]
            ].rlike(WORD_PATTERN)

        def get_boundaries(run: Column) -> Column:
            return sequence(
                run["start"] + self.min_lines,
                run["end"] - self.min_lines,
                lit(self.min_lines),
            )

        changes = array_compact(
            transform(hashes, lambda value, i: when(value != get(hashes, i - 1), i))
        )
        return flatten(
            transform(
                F.filter(_spans_from_boundaries(changes, F.size(lines)), is_splittable),
                get_boundaries,
            )
        )


def remove_repeated_chunks(
    docs: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Remove duplicate passages from each row's `text`, and add `n_chunks_removed` and `n_lines_removed`.

    A passage of at least `min_lines` and `min_bytes` is removed if an identical one starts earlier, either in a lower
    `doc_id` (nulls first) or in the same text. The first occurrence of every line is therefore kept, and a duplicate
    of a whole text loses all its words. Blank lines within `min_bytes` or more of whitespace may remain. Each removed
    chunk counts once, as does each consecutive run of other removed lines. Null, empty and single-line texts are
    unchanged. Rows with the same `doc_id` and `text` are treated as one document and get the same result. Other
    columns are preserved, but the two counts overwrite columns of the same name. Empty input produces an empty result.
    """
    texts = docs.select("doc_id", "text")
    candidates = checkpointed(_find_candidate_spans(texts, chunking))
    duplicate_spans = (
        candidates.select("key", explode("spans").alias("span"))
        .join(
            _select_retained_spans(texts, candidates, chunking),
            ["key", "span"],
            "left_anti",
        )
        .groupBy("key")
        .agg(collect_list("span").alias("spans"))
    )

    def build_output_columns(match: Column) -> dict[str, Column]:
        spans = coalesce(match["spans"], array().cast(_SPANS_TYPE))
        removed_lines = array_distinct(_all_span_line_numbers(spans))
        chunks = F.filter(spans, lambda span: span["is_chunk"])
        n_non_chunk_runs = let(
            array_except(removed_lines, _all_span_line_numbers(chunks)),
            _count_consecutive_runs,
        )
        return {
            "text": when(match.isNull(), col("text")).otherwise(_remove_spans(spans)),
            "n_chunks_removed": (F.size(chunks) + n_non_chunk_runs).cast("long"),
            "n_lines_removed": F.size(removed_lines).cast("long"),
        }

    return enrich_from_lookup(
        docs, document_key(), duplicate_spans, build_output_columns
    )


def _find_candidate_spans(texts: DataFrame, chunking: ChunkingConfig) -> DataFrame:
    """Return each document's candidate `spans`: chunks and shortest passages whose hash occurs more than once."""

    def hash_spans(lines: Column) -> Column:
        def with_hash(span: Column) -> Column:
            span_hash = let(
                chunking.content(lines, span),
                lambda text: when(text.isNotNull(), _chunk_hash(text)),
            )
            return struct(span.alias("span"), span_hash.alias("hash"))

        spans = let(
            chunking.spans(lines),
            lambda chunks: _distinct_spans(chunks, chunking.shortest_spans(lines)),
        )
        return transform(spans, with_hash)

    hashed = checkpointed(
        texts.select(document_key().alias("key"), "text")
        .select("key", inline(let(split("text", "\n"), hash_spans)))
        .filter(col("hash").isNotNull())
    )
    dup_hashes = hashed.groupBy("hash").count().filter(col("count") > 1).select("hash")
    return (
        lookup_join(hashed, dup_hashes, ["hash"], "left_semi")
        .groupBy("key")
        .agg(collect_set("span").alias("spans"))
    )


def _distinct_spans(chunks: Column, passages: Column) -> Column:
    """Deduplicate spans and add `is_chunk`. Spans are packed into longs to avoid Spark's pairwise struct comparison."""

    def pack(span: Column) -> Column:
        return shiftleft(span["start"].cast("long"), 32) + span["end"]

    def unpack(packed: Column) -> Column:
        return _span(
            shiftright(packed, 32).cast("int"), packed.bitwiseAND(2**32 - 1).cast("int")
        )

    non_chunks = array_except(transform(passages, pack), transform(chunks, pack))
    return concat(
        transform(chunks, lambda span: span.withField("is_chunk", lit(True))),
        transform(
            non_chunks, lambda packed: unpack(packed).withField("is_chunk", lit(False))
        ),
    )


def _chunk_hash(content: Column) -> Column:
    """Return a 64-bit hash of the content. Collisions are expected in a large corpus."""
    return xxhash64(content)


def _select_retained_spans(
    texts: DataFrame, candidates: DataFrame, chunking: ChunkingConfig
) -> DataFrame:
    """Return the first candidate per exact content. Partial aggregation keeps common chunks from becoming hot keys."""

    def extract_contents(lines: Column) -> Column:
        return transform(
            "found.spans",
            lambda span: struct(
                span.alias("span"), chunking.content(lines, span).alias("content")
            ),
        )

    position = struct("key", "span")
    return (
        enrich_from_lookup(
            texts, document_key(), candidates, lambda match: {"found": match}
        )
        .filter(col("found").isNotNull())
        .select("found.key", inline(let(split("text", "\n"), extract_contents)))
        .groupBy("content")
        .agg(F.min(position).alias("first"))
        .select("first.*")
    )


def _remove_spans(spans: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        return _join_lines(
            lines,
            array_except(
                sequence(lit(0), F.size(lines) - 1), _all_span_line_numbers(spans)
            ),
        )

    return let(split("text", "\n"), join_remaining_lines)


def _count_consecutive_runs(line_numbers: Column) -> Column:
    return F.size(array_except(line_numbers, transform(line_numbers, lambda i: i + 1)))


def _join_lines(lines: Column, line_numbers: Column) -> Column:
    return concat_ws("\n", transform(line_numbers, lambda i: lines[i]))


def _span_line_numbers(span: Column) -> Column:
    return sequence(span["start"], span["end"] - 1)


def _all_span_line_numbers(spans: Column) -> Column:
    return flatten(transform(spans, _span_line_numbers))


def _spans_from_boundaries(boundaries: Column, end: Column) -> Column:
    return let(
        boundaries,
        lambda inner: zip_with(
            array_prepend(inner, 0), array_append(inner, end), _span
        ),
    )


def _span(start: Column, end: Column) -> Column:
    return struct(start.alias("start"), end.alias("end"))


def _span_length(span: Column) -> Column:
    return span["end"] - span["start"]


def _rotate_left(value: Column, bits: int) -> Column:
    return shiftleft(value, bits).bitwiseOR(shiftrightunsigned(value, 64 - bits))
