"""Versioned Parquet tables that are fully rewritten on each write and track their obsolete files."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.storage import STAGING_AREA, Storage, escape_name


class VersionedTables:
    """Stores versioned tables under one directory. Reads use each table's latest published version.

    Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._storage = Storage(spark, folder)

    def read(self, name: str) -> DataFrame:
        current_dir = self._current(name)
        if not current_dir:
            raise FileNotFoundError(f"{self._storage.root} holds no table {name}")
        return self._spark.read.parquet(self._storage.url(current_dir))

    def replace(self, name: str, df: DataFrame) -> None:
        """Publish `df` as a new version. Older versions written by this instance are deleted; others become `leftovers`."""
        previous_dirs = self._storage.glob(_versions(name))
        next_version = 1 + max(
            (int(path.rpartition("/v")[2].partition("_")[0]) for path in previous_dirs),
            default=0,
        )
        with self._storage.staging() as staging_dir:
            df.write.parquet(self._storage.url(staging_dir))
            self._storage.publish_as_own(
                staging_dir, f"{escape_name(name)}/v{next_version:08d}"
            )
        self._storage.discard_own(previous_dirs)

    def leftovers(self, *names: str) -> list[str]:
        """List directories that readers of these tables do not need: other runs' old versions and incomplete writes."""
        version_dirs = {
            path for name in names for path in self._storage.glob(_versions(name))
        }
        unused_dirs = sorted(
            version_dirs - set(map(self._current, names))
        ) + self._storage.glob(f"{STAGING_AREA}/*")
        return [self._storage.url(path) for path in unused_dirs]

    def _current(self, name: str) -> str | None:
        return max(self._storage.published(_versions(name)), default=None)


def _versions(name: str) -> str:
    return f"{escape_name(name)}/v[0-9]*"
