"""Publish directories on any Hadoop file system without exposing partial writes to readers.

Spark's overwrite mode clears a directory before writing, so a failed job leaves nothing to read. Instead, jobs
write to a staging directory, which then replaces the target. The old directory is archived for rollback.
"""

import json
import re
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession

from tillhouse.workspace import unique_name

# Spark skips names that start with an underscore when it reads a directory.
MANIFEST = "_manifest"
STAGING_AREA = "_staging"
REPLACED_AREA = "_replaced"

Move = tuple[str, str]


class Usage(NamedTuple):
    files: int
    bytes: int


def escape_name(value: object) -> str:
    """Escape `value` for use in a file name, percent-encoding separators and wildcards in a form Spark can decode."""
    return re.sub(
        r"[^\w\x80-\U0010ffff-]", lambda match: f"%{ord(match.group()):02X}", str(value)
    )


class Storage:
    """File system operations under a root directory. Methods take paths relative to that root."""

    def __init__(self, spark: SparkSession, root: str):
        if not root:
            raise ValueError("A root folder is required")
        self._jvm = spark._jvm
        self._hadoop_path = self._jvm.org.apache.hadoop.fs.Path
        root_path = self._hadoop_path(root)
        self._files = root_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.root = self._files.makeQualified(root_path).toString()
        self._own_folders = set()

    def url(self, path: str) -> str:
        """Return the fully qualified URL of `path` for Spark's readers and writers."""
        return f"{self.root}/{path}"

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def glob(self, pattern: str) -> list[str]:
        """Return the paths that match a Hadoop glob pattern, sorted by name."""
        statuses = self._files.globStatus(self._path(pattern)) or []
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        )

    def make_folder(self, directory: str) -> None:
        self._files.mkdirs(self._path(directory))

    def write(self, path: str, content: bytes) -> None:
        """Write one small file."""
        stream = self._files.create(self._path(path))
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()

    def move(self, source: str, target: str) -> None:
        target_path = self._path(target)
        self._files.mkdirs(target_path.getParent())
        if not self._files.rename(self._path(source), target_path):
            raise OSError(f"Could not move {self.url(source)} to {self.url(target)}")

    @contextmanager
    def staging(self) -> Iterator[str]:
        """Yield a unique staging directory path and delete any unpublished contents on exit."""
        staging_dir = f"{STAGING_AREA}/{unique_name('write')}"
        try:
            yield staging_dir
        finally:
            self._files.delete(self._path(staging_dir), True)

    def publish(
        self, staging_dir: str, target_dir: str, manifest: dict | None = None
    ) -> None:
        """Replace `target_dir` with `staging_dir` and mark it complete. On failure, `target_dir` is left unchanged."""
        self.move_all(self.steps_to_publish(staging_dir, target_dir, manifest))

    def publish_as_own(self, staging_dir: str, prefix: str) -> None:
        """Publish `staging_dir` under a unique name starting with `prefix`. Only such directories can be discarded."""
        target_dir = unique_name(prefix)
        self.publish(staging_dir, target_dir)
        self._own_folders.add(target_dir)

    def discard_own(self, directories: Iterable[str]) -> None:
        """Delete any of `directories` that this instance created with `publish_as_own`. All others are untouched."""
        for directory in self._own_folders.intersection(directories):
            self._files.delete(self._path(directory), True)

    def set_aside(self, directory: str) -> None:
        """Archive `directory` so that it can be restored later."""
        self.move_all(self.steps_to_set_aside(directory))

    def steps_to_publish(
        self, staging_dir: str, target_dir: str, manifest: dict | None = None
    ) -> list[Move]:
        """Write a pending manifest to `staging_dir` and return the moves that publish it (never more than three).

        The manifest is renamed last, so it acts as a commit marker even where directory renames are not atomic.
        """
        self.write(
            f"{staging_dir}/{MANIFEST}.pending", json.dumps(manifest or {}).encode()
        )
        manifest_move = f"{target_dir}/{MANIFEST}.pending", f"{target_dir}/{MANIFEST}"
        return [
            *self.steps_to_set_aside(target_dir),
            (staging_dir, target_dir),
            manifest_move,
        ]

    def steps_to_set_aside(self, directory: str) -> list[Move]:
        return (
            [(directory, f"{REPLACED_AREA}/{directory}/{unique_name('version')}")]
            if self.exists(directory)
            else []
        )

    def move_all(self, moves: Sequence[Move]) -> None:
        """Apply the moves in order, rolling back the completed ones on failure."""
        completed_moves = []
        try:
            for source, target in moves:
                self.move(source, target)
                completed_moves.append((source, target))
        except BaseException:
            for source, target in reversed(completed_moves):
                # Where rename is implemented as a copy, the failed move may have left partial output at `source`.
                for rollback_move in [
                    *self.steps_to_set_aside(source),
                    (target, source),
                ]:
                    self.move(*rollback_move)
            raise

    def usage(self, directory: str) -> Usage:
        """Return the file count and total bytes under `directory`, as reported by the file system."""
        if not self.exists(directory):
            return Usage(0, 0)
        summary = self._files.getContentSummary(self._path(directory))
        return Usage(summary.getFileCount(), summary.getLength())

    def published(self, pattern: str) -> list[str]:
        """Return the fully published directories that match a glob pattern."""
        return [
            path.removesuffix(f"/{MANIFEST}")
            for path in self.glob(f"{pattern}/{MANIFEST}")
        ]

    def manifest(self, directory: str) -> dict:
        """Read the manifest written when `directory` was published."""
        stream = self._files.open(self._path(f"{directory}/{MANIFEST}"))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def _path(self, path: str):
        return self._hadoop_path(self.url(path))
