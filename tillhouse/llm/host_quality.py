"""Document-level quality rules, and host-level filtering based on each host's document failure rate.

If most of a host's pages fail, its other pages are unlikely to be reliable, but a small sample (say three failures
out of four) is weak evidence. Failure rates are therefore shrunk towards a beta prior fitted across all hosts. Only
built-in functions are used, and evaluating the rules does not shuffle any text.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    count_if,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    lower,
    regexp_count,
    regexp_replace,
    shiftleft,
    shiftright,
    sort_array,
    split,
    struct,
    transform,
    try_parse_url,
    when,
    xxhash64,
    zip_with,
)

from tillhouse.functions.columns import let
from tillhouse.llm.documents import (
    WORD_PATTERN,
    document_key,
    text_or_empty,
    anti_join_keys,
    split_words,
)
from tillhouse.operators.joins import lookup_join
from tillhouse.workspace import checkpointed

SYMBOL_PATTERN = r"[#*$%&|<>]"
UPPERCASE_RUN_PATTERN = r"\p{Lu}{2,}+"
WINDOW_WORDS = 5

# Bounds on the prior's document pseudo-count. They apply when hosts all have similar rates, or all have rates of 0 or 1.
WEAKEST_PRIOR, STRONGEST_PRIOR = 2.0, 1000.0


@dataclass(frozen=True)
class QualityRules:
    """Document quality thresholds, and the maximum smoothed failure rate allowed for a host."""

    min_words: int = 10
    max_repeated_words_percent: int = 20
    max_repeated_lines_percent: int = 50
    max_symbols_per_100_words: int = 25
    max_capitalised_per_100_words: int = 50
    mean_word_length: tuple[float, float] = (2.0, 20.0)
    max_host_failure_rate: float = 0.5

    def failures(self) -> dict[str, Column]:
        """Map each rule name to its failure condition over the quality signal columns."""
        n_words = col("n_words")
        min_length, max_length = self.mean_word_length
        return {
            "too_short": n_words < self.min_words,
            "repeated_words": 100 * col("n_repeat_words")
            > self.max_repeated_words_percent * n_words,
            "repeated_lines": 100 * col("n_dup_lines")
            > self.max_repeated_lines_percent * col("n_lines"),
            "symbols": 100 * col("n_symbols")
            > self.max_symbols_per_100_words * n_words,
            "shouting": 100 * col("n_capital_runs")
            > self.max_capitalised_per_100_words * n_words,
            "word_length": ~col("word_chars").between(
                min_length * n_words, max_length * n_words
            ),
        }


@dataclass(frozen=True)
class BetaPrior:
    """A beta distribution parameterised by its mean and strength (alpha + beta)."""

    mean: float
    strength: float

    def shrink(self, n_failures: Column, n_documents: Column) -> Column:
        """Return the posterior mean of a host's failure rate."""
        return (n_failures + self.mean * self.strength) / (n_documents + self.strength)


def host_of(url: Column) -> Column:
    """Extract the lowercase host name without a leading `www.` or `m.`, or null if the URL has no host."""
    return regexp_replace(
        lower(try_parse_url(url, lit("HOST"))), r"^(www|m)\.(?=.*\.)", ""
    )


def assess_quality(
    docs: DataFrame, host: Column, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return `doc_id`, quality signals, `failed_rules`, host statistics and a `kept` flag for each input row.

    A document is kept if it passes every rule and its host is not rejected. `base_failed` flags documents that are
    too short or have too many repeated words. Null text is treated as empty, and therefore too short. Rows without
    a host are evaluated on their text alone and have null host statistics. Duplicate rows are counted separately,
    other columns are ignored, and empty input produces an empty result.
    """
    return _evaluate_quality_rules(docs, host, rules).drop("key")


def filter_by_quality(
    docs: DataFrame, host: Column, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that `assess_quality` marks as `kept`, preserving all input columns."""
    return anti_join_keys(
        docs,
        document_key(host),
        _evaluate_quality_rules(docs, host, rules).filter(~col("kept")),
    )


def _evaluate_quality_rules(
    docs: DataFrame, host: Column, rules: QualityRules
) -> DataFrame:
    signals = checkpointed(
        docs.select(
            document_key(host).alias("key"),
            host.alias("host"),
            inline(array(_quality_signals(text_or_empty()))),
        )
    )
    failures = rules.failures()
    evaluated = signals.withColumn(
        "failed_rules",
        array_compact(
            array(*[when(condition, name) for name, condition in failures.items()])
        ),
    )
    has_failures = F.size("failed_rules") > 0
    host_stats = checkpointed(
        evaluated.filter(col("host").isNotNull())
        .groupBy("host")
        .agg(
            F.count("*").alias("host_documents"),
            count_if(has_failures).alias("host_failures"),
        )
    )
    failure_rate = fit_prior(host_stats).shrink(
        col("host_failures"), col("host_documents")
    )
    is_host_rejected = coalesce(failure_rate > rules.max_host_failure_rate, lit(False))
    return lookup_join(evaluated, host_stats, ["host"]).select(
        "key.doc_id",
        *["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"],
        (failures["too_short"] | failures["repeated_words"]).alias("base_failed"),
        (~has_failures & ~is_host_rejected).alias("kept"),
        *["failed_rules", "host", "host_documents", "host_failures"],
        failure_rate.alias("host_failure_rate"),
        is_host_rejected.alias("host_rejected"),
        "key",
    )


def fit_prior(host_stats: DataFrame) -> BetaPrior:
    """Fit the prior to `host_documents` and `host_failures` by the method of moments (Kleinman, 1973).

    Part of the variance in host failure rates is sampling noise. The excess estimates the true between-host variance.
    """
    size = col("host_documents").cast("double")
    failures = col("host_failures").cast("double")
    n_hosts, n_documents, n_failures, sum_sq_sizes, weighted_sum_sq_rates = (
        host_stats.agg(
            F.count("*"),
            F.sum(size),
            F.sum(failures),
            F.sum(size * size),
            F.sum(failures * failures / size),
        ).first()
    )
    mean = n_failures / n_documents if n_hosts else 0.0
    if n_hosts < 2 or n_documents == n_hosts or mean in (0, 1):
        return BetaPrior(mean, STRONGEST_PRIOR)
    chi_squared = (weighted_sum_sq_rates - n_documents * mean**2) / (mean * (1 - mean))
    correlation = (chi_squared - (n_hosts - 1)) / (
        n_documents - sum_sq_sizes / n_documents - (n_hosts - 1)
    )
    strength = 1 / correlation - 1 if correlation > 0 else STRONGEST_PRIOR
    return BetaPrior(mean, min(max(strength, WEAKEST_PRIOR), STRONGEST_PRIOR))


def _quality_signals(text: Column) -> Column:
    def compute_signals(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_capital_runs": regexp_count(text, lit(UPPERCASE_RUN_PATTERN)),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(array_distinct(lines)),
            "n_repeat_words": _count_words_in_repeated_ngrams(words),
        }
        return struct(
            *[count.cast("long").alias(name) for name, count in counts.items()]
        )

    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        split_words(text),
        lambda words: let(non_blank_lines, lambda lines: compute_signals(words, lines)),
    )


def _count_words_in_repeated_ngrams(words: Column) -> Column:
    """Count words covered by repeated n-grams. Hashes are a cheap prefilter; only candidates are compared as text."""

    def build_ngram(start: Column) -> Column:
        ngram = concat_ws(
            " ", *[words[start + offset] for offset in range(WINDOW_WORDS)]
        )
        return struct(ngram.alias("window"), start.alias("start"))

    def find_duplicate_starts(hashes: Column) -> Column:
        # Pack 32 hash bits and the position into one long, because primitives sort much faster than structs.
        packed = transform(
            hashes, lambda value, start: shiftleft(value, 32).bitwiseOR(start)
        )
        candidates = _filter_duplicated_entries(
            packed, lambda entry: shiftright(entry, 32)
        )
        ngrams = transform(
            candidates,
            lambda entry: build_ngram(entry.bitwiseAND(2**32 - 1).cast("int")),
        )
        return sort_array(
            _filter_duplicated_entries(ngrams, lambda entry: entry["window"])["start"]
        )

    def count_covered_words(starts: Column) -> Column:
        word_counts = transform(
            starts,
            lambda start, i: least(get(starts, i + 1) - start, lit(WINDOW_WORDS)),
        )
        return aggregate(word_counts, lit(0), lambda total, count: total + count)

    def count_repeated_words(hashes: Column) -> Column:
        all_distinct = F.size(array_distinct(hashes)) == F.size(hashes)
        return when(all_distinct, 0).otherwise(
            let(find_duplicate_starts(hashes), count_covered_words)
        )

    return let(
        let(transform(words, lambda word: xxhash64(word)), _ngram_hashes),
        count_repeated_words,
    )


def _ngram_hashes(unigrams: Column) -> Column:
    """Combine unigram hashes into bigram, 4-gram and finally 5-gram hashes."""

    def combine_hashes(heads: Column, offset: int, tails: Column) -> Column:
        shifted_tails = F.slice(tails, offset + 1, F.size(tails))
        return zip_with(
            heads,
            shifted_tails,
            lambda head, tail: head.bitwiseXOR(shiftleft(tail, offset)),
        )

    fourgrams = let(
        combine_hashes(unigrams, 1, unigrams),
        lambda bigrams: combine_hashes(bigrams, 2, bigrams),
    )
    return F.slice(
        combine_hashes(fourgrams, 4, unigrams),
        1,
        greatest(F.size(unigrams) - (WINDOW_WORDS - 1), lit(0)),
    )


def _filter_duplicated_entries(
    entries: Column, key_fn: Callable[[Column], Column]
) -> Column:
    """Return the entries whose key occurs more than once. Sorting the entries must make equal keys adjacent."""

    def keep_duplicates(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return key_fn(entry).isin(
                key_fn(get(sorted_entries, i - 1)), key_fn(get(sorted_entries, i + 1))
            )

        return F.filter(sorted_entries, is_duplicate)

    return let(sort_array(entries), keep_duplicates)
