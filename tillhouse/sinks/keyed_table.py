"""A Parquet table with one current row per key, for jobs that merge or upsert."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, max_by, shiftright, struct

from tillhouse.operators.frames import literal_table
from tillhouse.operators.joins import broadcast_if_small, estimate_size_in_bytes
from tillhouse.storage import Storage

_SNAPSHOT = "whole"
_CHANGES = "changes"
# A compacted commit containing all changes since the last snapshot.
_MERGED = "merged"

# Key lookups split the hash space into 2**8 buckets and push down at most one range predicate per bucket.
_RANGE_BITS = 8


class KeyedTable:
    """A merge-on-read table where each commit is a numbered directory holding a full snapshot or a delta.

    Commits are atomic and immutable, so an interrupted job leaves the previous version readable. Committing a
    version again is a no-op, which makes replays idempotent. The latest and previous versions are always
    readable. Concurrent writers are not supported.

    An upsert writes only the changed rows. To limit read amplification, the next upsert after `max_changes` deltas
    compacts them, rewriting the full table only once they reach half the snapshot's size. An `ordered` table sorts
    its rows by key hash, so that looking up a few keys skips nearly all files and Parquet pages.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        key: Sequence[str],
        max_changes: int = 16,
        ordered: bool = False,
    ):
        self.spark = spark
        self.key = list(key)
        self._storage = Storage(spark, folder)
        self._empty = literal_table(spark, [], schema)
        self._stored_schema = f"{schema}, _version bigint, _removed boolean, _hash int"
        self._max_changes = max_changes
        self._ordered = ordered

    def version(self) -> int | None:
        """Return the latest committed version, or None if the table has no commits."""
        return max(self._commits(), default=None)

    def has_version(self, version: int) -> bool:
        """Return whether the table is at `version` or later."""
        latest_version = self.version()
        return latest_version is not None and latest_version >= version

    def read(
        self, as_of: int | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read the table at version `as_of`, defaulting to the latest.

        The `keys` filter is applied before commits are merged, so a small batch of keys does not shuffle the table.
        """
        commit_dirs = self._folders(as_of)
        if not commit_dirs:
            return self._empty
        df = self._stored(commit_dirs)
        if keys is not None:
            lookup_df = keys.select(struct(*self.key).alias("_wanted"))
            lookup_df = broadcast_if_small(lookup_df, estimate_size_in_bytes(lookup_df))
            df = df.filter(self._near(keys)).join(
                lookup_df, struct(*self.key) == col("_wanted"), "left_semi"
            )
        return self._live(df if len(commit_dirs) == 1 else self._newest_per_key(df))

    def replace(self, df: DataFrame, version: int) -> None:
        """Commit `df` as a full snapshot of the table."""
        if not self.has_version(version):
            self._commit(self._stamped(df, version), version, _SNAPSHOT)

    def upsert(
        self, df: DataFrame, version: int, remove_if: Column | None = None
    ) -> None:
        """Upsert `df`, which must have at most one row per key. Rows matching `remove_if` delete their key."""
        if self.has_version(version):
            return
        changes_df = self._stamped(df, version, remove_if)
        commit_dirs = self._folders()
        delta_dirs = [
            commit_dir
            for commit_dir in commit_dirs
            if not commit_dir.endswith(_SNAPSHOT)
        ]
        if len(commit_dirs) <= self._max_changes or not delta_dirs:
            self._commit(changes_df, version, _CHANGES)
        elif 3 * self._bytes_in(delta_dirs) < self._bytes_in(commit_dirs):
            self._commit(
                self._newest_per_key(self._stored(delta_dirs).unionByName(changes_df)),
                version,
                _MERGED,
            )
        else:
            self.replace(
                self._live(
                    self._newest_per_key(
                        self._stored(commit_dirs).unionByName(changes_df)
                    )
                ),
                version,
            )

    def _stored(self, commit_dirs: Sequence[str]) -> DataFrame:
        return self.spark.read.schema(self._stored_schema).parquet(
            *map(self._storage.url, commit_dirs)
        )

    def _bytes_in(self, commit_dirs: Sequence[str]) -> int:
        return sum(self._storage.usage(commit_dir).bytes for commit_dir in commit_dirs)

    def _near(self, keys: DataFrame) -> Column:
        """Build a hash range predicate covering all `keys` that Parquet can evaluate against min/max statistics."""
        hashes_df = keys.to(self._empty.select(*self.key).schema).select(
            F.hash(*self.key).alias("hash")
        )
        buckets = (
            hashes_df.groupBy(shiftright("hash", 32 - _RANGE_BITS))
            .agg(F.min("hash"), F.max("hash"))
            .collect()
        )
        if sum(max_hash - min_hash for _, min_hash, max_hash in buckets) > 2**31:
            return lit(True)
        predicates = [
            f"_hash >= {min_hash} AND _hash <= {max_hash}"
            for _, min_hash, max_hash in buckets
        ]
        # Commits that predate the `_hash` column read it as null.
        return expr(" OR ".join([*predicates, "_hash IS NULL"]))

    def _stamped(
        self, df: DataFrame, version: int, remove_if: Column | None = None
    ) -> DataFrame:
        is_deleted = lit(False) if remove_if is None else remove_if.eqNullSafe(True)
        return df.select(
            *[col(field.name).cast(field.dataType) for field in self._empty.schema],
            lit(version).cast("bigint").alias("_version"),
            is_deleted.alias("_removed"),
        ).withColumn("_hash", F.hash(*self.key))

    def _newest_per_key(self, df: DataFrame) -> DataFrame:
        value_columns = [name for name in df.columns if name not in self.key]
        return df.groupBy(*self.key).agg(
            *[max_by(name, "_version").alias(name) for name in value_columns]
        )

    def _live(self, df: DataFrame) -> DataFrame:
        return df.filter(~col("_removed")).select(*self._empty.columns)

    def _commit(self, df: DataFrame, version: int, kind: str) -> None:
        """Write a commit. Snapshots and compactions also archive commits that the previous version does not need."""
        obsolete_dirs = (
            set()
            if kind == _CHANGES
            else set(self._commits().values()) - set(self._folders())
        )
        with self._storage.staging() as staging_dir:
            (df.orderBy("_hash") if self._ordered else df).write.parquet(
                self._storage.url(staging_dir)
            )
            self._storage.publish(staging_dir, f"v{version:08d}.{kind}")
        for commit_dir in obsolete_dirs:
            self._storage.set_aside(commit_dir)

    def _commits(self) -> dict[int, str]:
        return {
            int(commit_dir[1:].split(".")[0]): commit_dir
            for commit_dir in self._storage.published("v*")
        }

    def _folders(self, as_of: int | None = None) -> list[str]:
        """Return the commit directories needed to read a version, from newest back to the last snapshot."""
        required_dirs, found_compaction = [], False
        for version, commit_dir in sorted(self._commits().items(), reverse=True):
            if as_of is not None and version > as_of:
                continue
            if commit_dir.endswith(_SNAPSHOT):
                return [*required_dirs, commit_dir]
            if not found_compaction:
                required_dirs.append(commit_dir)
                found_compaction = commit_dir.endswith(_MERGED)
        return required_dirs
