"""DuckDB SQL reference implementations of the corpus queries, used to compute expected results in tests."""

_WORDS_EXPR = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

NEAREST_EMBEDDINGS = """
WITH codes AS (
    SELECT vec_id, list_transform(embedding, lambda x: coalesce(x > 0 AND NOT isnan(x), false)) AS signs
    FROM embeddings WHERE len(embedding) > 0
),
distances AS (
    SELECT
        query.vec_id AS query_id,
        other.vec_id AS neighbour_id,
        len(list_filter(
            list_zip(query.signs, other.signs), lambda pair: coalesce(pair[1], false) <> coalesce(pair[2], false)
        ))::INT AS distance
    FROM codes AS query, codes AS other
    WHERE query.vec_id % 100 = 0
)
SELECT
    query_id,
    row_number() OVER (PARTITION BY query_id ORDER BY distance, neighbour_id)::INT AS rank,
    neighbour_id,
    distance
FROM distances QUALIFY rank <= 10
"""

QUALITY_SIGNALS = rf"""
WITH split AS (
    SELECT
        doc_id,
        coalesce(text, '') AS text,
        {_WORDS_EXPR} AS words,
        list_filter(string_split(coalesce(text, ''), chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]'))
            AS lines
    FROM documents
),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT doc_id, place, list(word) OVER ahead AS five
    FROM placed WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
),
repeated AS (
    SELECT doc_id, place FROM windows WHERE len(five) = 5 QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1
),
covered AS (SELECT doc_id, count(DISTINCT place + step) AS total FROM repeated, range(5) AS steps(step) GROUP BY doc_id)
SELECT
    doc_id,
    len(words) AS n_words,
    length(coalesce(array_to_string(words, ''), '')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(total, 0) AS n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
"""
