"""Helpers for building small test corpora. All texts are synthetic."""

import re
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillhouse.operators.frames import literal_table

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "ñ😀 a\xa0b\u2003c \x1c\x85",
    "\n\nline\n\nline\n",
]

# Names that collide with operators' intermediate or output columns, plus some that need escaping.
CONFLICTING_COLUMNS = [
    *[
        "key",
        "found",
        "hash",
        "count",
        "content",
        "spans",
        "span",
        "node",
        "label",
        "size",
        "weight",
        "group",
        "draw",
    ],
    *[
        "kept",
        "n_words",
        "n_tokens",
        "length",
        "start",
        "rank",
        "shard",
        "host",
        "blob",
        "rules",
        "findings",
        "epoch",
    ],
    *[
        "n_replaced",
        "n_lines_removed",
        "n_chunks_removed",
        "_key_hash",
        "_block",
        "a.b",
        "x`y",
    ],
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: object, n_words: int) -> str:
    """Generate a text of `n_words` random words, which are very unlikely to repeat."""
    rng = Random(str(seed))
    return " ".join(
        "".join(rng.choices("ghijklmnopqrstuvwxyz", k=6)) for _ in range(n_words)
    )


def documents(spark: SparkSession, rows) -> DataFrame:
    """Build documents from (doc_id, text) or (doc_id, text, source) tuples, adding all `CONFLICTING_COLUMNS`."""
    df = literal_table(
        spark,
        [(*row, None)[:3] for row in rows],
        "doc_id long, text string, source string",
    )
    return df.select("*", *[lit("extra").alias(name) for name in CONFLICTING_COLUMNS])


def collect_by_doc_id(df: DataFrame) -> dict:
    return {row["doc_id"]: row for row in df.toArrow().to_pylist()}
