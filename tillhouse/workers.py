"""Distribute the library to executors so that their Python workers can import it."""

import io
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark.sql import SparkSession

from tillhouse.storage import Storage
from tillhouse.workspace import new_run_path

_PACKAGE_DIR = Path(__file__).resolve().parent
_contexts_with_library = WeakSet()


def distribute_library(spark: SparkSession) -> None:
    """Zip the library source and ship it to the executors, once per SparkContext.

    Skipped when running from an archive, since the executors already have it.
    """
    sc = spark.sparkContext
    if sc in _contexts_with_library or not _PACKAGE_DIR.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
        for source in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.write(source, source.relative_to(_PACKAGE_DIR.parent))
    storage = Storage(spark, new_run_path(spark, "library"))
    archive_name = f"{_PACKAGE_DIR.name}_source.zip"
    storage.write(archive_name, zip_buffer.getvalue())
    sc.addPyFile(storage.url(archive_name))
    _contexts_with_library.add(sc)
