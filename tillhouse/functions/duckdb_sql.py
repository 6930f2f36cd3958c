"""DuckDB SQL expressions for the value formats, shared by the reference queries used in tests."""

NUMBER_PATTERN = r" *[+-]?\d+(\.\d+)?([eE][+-]?\d+)? *"
TIMESTAMP_PATTERN = (
    r"\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?"
)


def parse_number(text: str, sql_type: str = "DOUBLE") -> str:
    is_number = f"regexp_full_match({text}, '{NUMBER_PATTERN}') AND isfinite(TRY_CAST({text} AS DOUBLE))"
    return f"CASE WHEN {is_number} THEN TRY_CAST(trim({text}) AS {sql_type}) END"


def parse_money(text: str) -> str:
    return parse_number(text, "DECIMAL(18, 2)")


def parse_timestamp(text: str) -> str:
    zoned_text = (
        f"{text} || CASE WHEN length({text}) = 10 THEN 'T00:00:00Z'"
        rf" WHEN regexp_matches({text}, '(Z|[+-]\d\d:\d\d)$') THEN '' ELSE 'Z' END"
    )
    return f"CASE WHEN regexp_full_match({text}, '{TIMESTAMP_PATTERN}') THEN TRY_CAST({zoned_text} AS TIMESTAMPTZ) END"


def utc_day(timestamp: str) -> str:
    return f"timezone('UTC', {timestamp})::DATE"


def utc_month(timestamp: str) -> str:
    return f"strftime(timezone('UTC', {timestamp}), '%Y-%m')"


def extract_tagged_text(path: str, root: str = "doc") -> str:
    """Build SQL that extracts the text of the tagged string or number at a JSON path."""
    return f"coalesce({root} ->> '$.{path}.S', {root} ->> '$.{path}.N')"
