"""Hadoop FileSystem helpers for operations that Spark's readers and writers do not provide."""

import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for ``path``: local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists."""
        return self._fs.exists(self._path(path))

    def modified_at(self, path: str) -> int | None:
        """Return a file's modification time in epoch milliseconds, or None if it does not exist."""
        if not self.exists(path):
            return None
        return self._fs.getFileStatus(self._path(path)).getModificationTime()

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path(path)).toString()

    def is_vacant(self, path: str) -> bool:
        """Return whether the path is missing or is an empty directory."""
        return not (self.exists(path) and len(self._fs.listStatus(self._path(path))))

    def names(self, directory: str) -> list[str]:
        """List the entry names in a directory, or return an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        return [
            entry.getPath().getName()
            for entry in self._fs.listStatus(self._path(directory))
        ]

    def read_text(self, path: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Atomically create a small text file. Fails if the file already exists."""
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        stream = self._fs.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_path, path)

    def rename(self, source: str, target: str) -> None:
        """Rename a file or directory. Fails if the target already exists."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"Could not rename {source} to {target}.")


class TemporaryFolder(FileSystem):
    """A uniquely named temporary directory under ``parent``. Nothing outside it is ever deleted."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, parent)
        self.path = f"{parent}/scratch-{uuid.uuid4().hex}"
        self._fs.mkdirs(self._path(self.path))
        self._fs.deleteOnExit(self._path(self.path))

    def remove(self) -> None:
        """Delete the directory immediately instead of on application exit."""
        self._fs.delete(self._path(self.path), True)
        self._fs.cancelDeleteOnExit(self._path(self.path))

    def new_entry(self) -> tuple[str, Callable[[], object]]:
        """Return a unique path inside the directory and a cleanup callback that deletes it."""
        path = f"{self.path}/table-{uuid.uuid4().hex}"
        return path, lambda: self._fs.delete(self._path(path), True)


def escape_glob(path: str) -> str:
    """Escape the characters that Spark's readers would interpret as glob patterns."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield an empty output location whose contents replace ``path`` when the block succeeds.

    Existing data stays readable until then, so a failed run loses nothing. Replaced data is
    archived in a sibling ``_history`` directory, which Spark's readers ignore.
    """
    fs = FileSystem(spark, path)
    if fs.is_vacant(path):
        yield path
        return
    parent, _, name = fs.qualified(path).rpartition("/")
    prefix = f"{parent}/_history/{name}/{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    yield f"{prefix}-new"
    fs.rename(path, f"{prefix}-replaced")
    fs.rename(f"{prefix}-new", path)
