"""File I/O from within Spark tasks, for output layouts that Spark's built-in writers cannot produce.

The root directory must be an absolute path or a URL that `pyarrow.fs` can open on every executor.
"""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs


class TaskFiles:
    """Read and write files under a root directory. Methods take paths relative to that root."""

    def __init__(self, folder: str):
        # Also accept Hadoop's s3a:// scheme.
        self._files, self._root = fs.FileSystem.from_uri(
            folder.replace("s3a://", "s3://", 1)
        )

    def exists(self, path: str) -> bool:
        return self._files.get_file_info(f"{self._root}/{path}").is_file

    def names_in(self, folder: str) -> list[str]:
        """List file names directly in `folder`, skipping those that start with `_` or `.` as Spark's readers do."""
        entries = self._files.get_file_info(
            fs.FileSelector(f"{self._root}/{folder}", allow_not_found=True)
        )
        return [
            entry.base_name
            for entry in entries
            if entry.is_file and not entry.base_name.startswith(("_", "."))
        ]

    def reading(self, path: str) -> pa.NativeFile:
        return self._files.open_input_file(f"{self._root}/{path}")

    @contextmanager
    def writing(self, path: str) -> Iterator[pa.NativeFile]:
        """Write to a temp file and rename on success, so failed or duplicate tasks leave no partial file at `path`."""
        folder, name = posixpath.split(f"{self._root}/{path}")
        temp_path = f"{folder}/_{name}.{uuid.uuid4().hex}"
        self._files.create_dir(folder)
        with self._files.open_output_stream(temp_path) as stream:
            yield stream
        self._files.move(temp_path, f"{folder}/{name}")

    def move(self, source: str, target: str) -> None:
        self._files.create_dir(posixpath.dirname(f"{self._root}/{target}"))
        self._files.move(f"{self._root}/{source}", f"{self._root}/{target}")
