"""Limit Python worker memory. Workers live as long as their executor, so memory retained by one job affects the next."""

from collections.abc import Callable
from functools import lru_cache
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.llm.arrays import MAX_BATCH_TEXT_BYTES
from tillhouse.session import default_settings
from tillhouse.workspace import checkpointed

Tool = TypeVar("Tool")

# The JVM and Python each hold several off-heap copies of a batch and retain that memory afterwards.
_SMALL_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(MAX_BATCH_TEXT_BYTES * 3 // 4)
}


def checkpoint_in_small_batches(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame that processes text in Python, limiting each Arrow batch to about one text batch."""
    with default_settings(df.sparkSession, _SMALL_BATCH_CONF):
        return checkpointed(df)


@lru_cache(maxsize=1)
def resident(factory: Callable[[str], Tool], definition: str) -> Tool:
    """Get or create the worker's single large cached resource, so its internal caches are reused across tasks."""
    release_memory()
    return factory(definition)


def release_memory() -> None:
    """Evict the cached resource and release unused Arrow buffers left by earlier tasks."""
    resident.cache_clear()
    pa.default_memory_pool().release_unused()
