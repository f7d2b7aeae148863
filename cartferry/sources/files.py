"""Hadoop file system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from contextlib import closing

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# Exceptions that Hadoop raises when reading a partially written file.
PARTIAL_WRITE_ERRORS = ("ChecksumException", "EOFException")


class Folder:
    """A folder on any Hadoop-compatible file system: HDFS, an object store or a local disk."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._hadoop_path(self.path)).toString()

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths matching a glob, or ``[]`` if the folder is missing."""
        depth = pattern.count("/") + 1
        matches = self._fs.globStatus(self._resolve(pattern)) or []
        return sorted(
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in matches
        )

    def names_in(self, name: str) -> list[str] | None:
        """Return the names of a subfolder's entries, or None if it does not exist."""
        path = self._resolve(name)
        if not self._fs.exists(path):
            return None
        return [entry.getPath().getName() for entry in self._fs.listStatus(path)]

    def read_text(self, name: str) -> str:
        """Read a small file, returning ``""`` if it is missing or a partial write is detected."""
        path = self._resolve(name)
        if not self._fs.exists(path):
            return ""
        try:
            with closing(self._fs.open(path)) as file:
                return bytes(file.readAllBytes()).decode()
        except Py4JJavaError as error:
            if (
                error.java_exception.getClass().getSimpleName()
                not in PARTIAL_WRITE_ERRORS
            ):
                raise
            return ""

    def write_text(self, name: str, text: str) -> None:
        """Create or overwrite a small file."""
        with closing(self._fs.create(self._resolve(name), True)) as file:
            file.write(text.encode())

    def touch(self, name: str) -> None:
        """Create an empty marker file and its parent folders. Fails if the file exists."""
        self._fs.create(self._resolve(name), False).close()

    def publish(self, name: str, write_fn: Callable[[str], None]) -> None:
        """Write to a staging subfolder that Spark ignores, then rename it once complete."""
        staging_name = f"_{name}-{uuid.uuid4().hex}"
        write_fn(f"{self.path}/{staging_name}")
        if not self._fs.rename(self._resolve(staging_name), self._resolve(name)):
            raise OSError(f"could not publish {self.path}/{name}")

    def stamp(self, name: str) -> tuple[int, ...]:
        """Return the (mtime, size) fingerprint of a file or subfolder, or ``()`` if missing."""
        path = self._resolve(name)
        if not self._fs.exists(path):
            return ()
        size = self._fs.getContentSummary(path).getLength()
        return self._fs.getFileStatus(path).getModificationTime(), size

    def _resolve(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")


class TemporaryFolder(Folder):
    """A uniquely named folder, created on construction and deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        super().__init__(spark, f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}")
        self._made = self._hadoop_path(self.path)
        self._fs.mkdirs(self._made)
        self._fs.deleteOnExit(self._made)

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._fs.delete(self._made, True)
        self._fs.cancelDeleteOnExit(self._made)
