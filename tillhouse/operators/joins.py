"""Joins for inputs with skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    broadcast,
    coalesce,
    col,
    collect_list,
    lit,
    octet_length,
    struct,
    xxhash64,
)

from tillhouse.functions.columns import quoted
from tillhouse.functions.times import period_index
from tillhouse.operators.frames import union_all, with_computed
from tillhouse.workspace import checkpointed

MAX_BROADCAST_BYTES = 32 * 2**20


def estimate_size_in_bytes(rows: DataFrame) -> int:
    """Estimate the in-memory size of `rows`. Triggers a Spark job and returns 0 only for an empty DataFrame."""
    return rows.select(_total_bytes(rows)).first()[0]


def checkpoint_with_size(rows: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint `rows` and estimate their size in a single job. See `estimate_size_in_bytes`."""
    observation = Observation()
    checkpoint = checkpointed(
        rows.observe(observation, _total_bytes(rows).alias("bytes"))
    )
    return checkpoint, observation.get["bytes"]


def _total_bytes(rows: DataFrame) -> Column:
    row_string = struct(*map(quoted, rows.columns)).cast("string")
    return coalesce(F.sum(octet_length(row_string) + 16 * len(rows.columns)), lit(0))


def broadcast_if_small(rows: DataFrame, size_bytes: int) -> DataFrame:
    """Add a broadcast hint if `size_bytes` is within the limit, to avoid shuffling the other side of a join."""
    return broadcast(rows) if size_bytes <= MAX_BROADCAST_BYTES else rows


def materialise_for_lookup(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to the shared folder and add a broadcast hint if the result is small."""
    return broadcast_if_small(*checkpoint_with_size(rows))


def lookup_join(
    facts: DataFrame, dimension: DataFrame, key: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `facts`, which may be skewed on `key`, to `dimension`. Null keys never match.

    No broadcast is forced: Spark broadcasts a small dimension itself, and otherwise shuffles both sides and
    splits skewed partitions. AQE skew handling applies only if the join has its own shuffle on both sides and no
    downstream step reuses its partitioning. Aggregating the dimension or the result by `key` would prevent that,
    so a hash of the key is added to the join columns.
    """
    key_hash = xxhash64(*key)
    joined = facts.withColumn("_key_hash", key_hash).join(
        dimension.withColumn("_key_hash", key_hash), ["_key_hash", *key], how
    )
    return joined.drop("_key_hash")


def as_of_join(
    events: DataFrame,
    readings: DataFrame,
    key: Sequence[str],
    time_col: str,
    max_array_size: int = 64,
    period_seconds: int = 3600,
) -> DataFrame:
    """Join each event to the latest reading with the same key at or before its `time_col`.

    Unmatched events are dropped, and null keys and timestamps never match. Ties on timestamp are broken by
    taking the reading with the greatest values.

    Keys with up to `max_array_size` readings use an array lookup, regardless of their event count. Keys with more
    use window functions, partitioned by time period to distribute each hot key across tasks.
    """
    value_cols = [name for name in readings.columns if name not in (*key, time_col)]
    reading_structs = checkpointed(
        readings.dropna(subset=[*key, time_col]).select(
            *key, struct(time_col, *value_cols).alias("_reading")
        )
    )
    counts = reading_structs.groupBy(*key).count()
    hot_keys, hot_key_bytes = checkpoint_with_size(
        counts.filter(col("count") > max_array_size).select(*key)
    )
    if not hot_key_bytes:
        matched = _as_of_join_with_arrays(events, reading_structs, key, time_col)
    else:
        hot_keys = broadcast_if_small(hot_keys, hot_key_bytes)
        array_matches = _as_of_join_with_arrays(
            events,
            lookup_join(reading_structs, hot_keys, key, "left_anti"),
            key,
            time_col,
        )
        hot_events, hot_readings = (
            lookup_join(rows, hot_keys, key, "left_semi")
            for rows in (events, reading_structs)
        )
        matched = array_matches.unionByName(
            _as_of_join_with_windows(
                hot_events, hot_readings, key, time_col, period_seconds
            )
        )
    return matched.filter(col("_matched").isNotNull()).select(
        *events.columns, *[col("_matched")[name].alias(name) for name in value_cols]
    )


def _as_of_join_with_arrays(
    events: DataFrame, readings: DataFrame, key: Sequence[str], time_col: str
) -> DataFrame:
    reading_arrays = readings.groupBy(*key).agg(
        collect_list("_reading").alias("_readings")
    )
    latest = array_max(
        F.filter("_readings", lambda reading: reading[time_col] <= col(time_col))
    )
    return with_computed(
        lookup_join(events, reading_arrays, key, "inner"), _matched=latest
    ).drop("_readings")


def _as_of_join_with_windows(
    events: DataFrame,
    readings: DataFrame,
    key: Sequence[str],
    time_col: str,
    period_seconds: int,
) -> DataFrame:
    """Match events by forward-filling readings within each period, falling back to the latest from earlier periods."""
    timeline = checkpointed(
        union_all(
            [
                events.select(*key, time_col),
                readings.withColumn(time_col, col("_reading")[time_col]),
            ]
        )
        .groupBy(*key, time_col)
        .agg(F.max("_reading").alias("_reading"))
        .withColumn("_period", period_index(col(time_col), period_seconds))
    )
    prior_periods_window = (
        Window.partitionBy(*key)
        .orderBy("_period")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    opening_readings = (
        timeline.groupBy(*key, "_period")
        .agg(F.max("_reading").alias("_closing"))
        .select(
            *key,
            "_period",
            F.max("_closing").over(prior_periods_window).alias("_opening")
        )
    )
    period_window = Window.partitionBy(*key, "_period").orderBy(time_col)
    filled_readings = (
        timeline.withColumn("_latest", F.max("_reading").over(period_window))
        .join(opening_readings, [*key, "_period"])
        .select(*key, time_col, coalesce("_latest", "_opening").alias("_matched"))
    )
    return lookup_join(events, filled_readings, [*key, time_col], "inner")
