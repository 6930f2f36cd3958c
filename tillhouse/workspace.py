"""Manage the shared directory used for checkpoints and the output of one-off runs."""

import logging
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless Spark is running in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="tillhouse-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def unique_name(label: str) -> str:
    """Append a random suffix to `label` to form a unique directory, table or database name."""
    return f"{label}_{uuid.uuid4().hex[:12]}"


def new_run_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory. It is not cleaned up, because results are read from it lazily."""
    run_path = f"{get_shared_folder(spark)}/{unique_name(label)}"
    log.info("Writing to %s", run_path)
    return run_path


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory, so they are not recomputed or changed on executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()
