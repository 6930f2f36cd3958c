"""Helpers for creating a Spark session and running independent jobs on it concurrently."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # Lookup joins rely on adaptive query execution to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Prefer a shuffled hash join to a sort-merge join when every partition of the smaller side is below this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64MB",
    # Recording a Python call site for every column makes large expressions slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Let Spark clean up its checkpoint files once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}

MAX_CONCURRENT_JOBS = 8


def build_session(
    app_name: str = "tillhouse",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the library's default config. If `master` is omitted, spark-submit sets it."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**DEFAULT_SPARK_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any `settings` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run `job` for each item concurrently, so that one job's straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        # Wrap the job once per item: each thread needs its own copy of the caller's Spark local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
