"""Date and time expressions that are independent of the session time zone."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_format,
    date_from_unix_date,
    floor,
    lit,
    try_to_timestamp,
    unix_seconds,
    when,
)

SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000

_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"[T ]\d\d:\d\d:\d\d(?:\.\d+)?"
_ZONE_PATTERN = r"(?:Z|[+-]\d\d:\d\d)"


def parse_timestamp(text: Column, extra_formats: Sequence[str] = ()) -> Column:
    """Parse an ISO-8601 date or date-time, or return null. The zone defaults to UTC and the time to midnight.

    The format is validated first because Spark's cast also accepts `2024` and fills in today's date for `10:15`.
    `extra_formats` are Spark datetime patterns without a zone, tried in order as fallbacks.
    """
    zoned_text = (
        when(text.rlike(rf"\A{_DATE_PATTERN}{_TIME_PATTERN}{_ZONE_PATTERN}\z"), text)
        .when(
            text.rlike(rf"\A{_DATE_PATTERN}{_TIME_PATTERN}\z"), concat(text, lit("Z"))
        )
        .when(text.rlike(rf"\A{_DATE_PATTERN}\z"), concat(text, lit("T00:00:00Z")))
    )
    fallbacks = [
        try_to_timestamp(concat(text, lit(" Z")), lit(f"{pattern} X"))
        for pattern in extra_formats
    ]
    return coalesce(zoned_text.try_cast("timestamp"), *fallbacks)


def utc_start_of_day(day: date) -> Column:
    """Return the timestamp of midnight UTC on `day`."""
    return lit(f"{day.isoformat()}T00:00:00Z").cast("timestamp")


def period_index(timestamp: Column, period_seconds: int) -> Column:
    """Return the index of the fixed-length period containing `timestamp`, counted from the Unix epoch."""
    return floor(unix_seconds(timestamp) / period_seconds)


def utc_date(timestamp: Column) -> Column:
    return date_from_unix_date(period_index(timestamp, SECONDS_PER_DAY).cast("int"))


def utc_month(timestamp: Column) -> Column:
    """Return the UTC month as `yyyy-MM`."""
    return date_format(utc_date(timestamp), "yyyy-MM")
