"""Tests for the zip archive that distributes the library to executors."""

import zipimport

from pyspark import SparkFiles

from tillhouse.workers import distribute_library


def test_library_is_importable_from_archive(spark):
    for _ in range(2):
        distribute_library(spark)
    archive = SparkFiles.get("tillhouse_source.zip")
    assert zipimport.zipimporter(archive).is_package("tillhouse")
    assert "class TaskFiles" in zipimport.zipimporter(
        f"{archive}/tillhouse"
    ).get_source("task_files")
