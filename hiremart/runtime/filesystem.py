"""Path operations on the cluster's configured file system (HDFS, object store or local)."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import closing, contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A file or directory accessed using Spark's Hadoop configuration and credentials."""

    def __init__(self, spark: SparkSession, uri: str):
        path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(uri))
        self._spark = spark
        self._system = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._system.makeQualified(path)
        self.uri: str = self._path.toString()

    def __truediv__(self, name: str) -> Location:
        return Location(self._spark, f"{self.uri}/{name}")

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file or directory tree, or 0 if it does not exist."""
        return (
            self._system.getContentSummary(self._path).getLength()
            if self.exists()
            else 0
        )

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted paths under this directory that match a glob pattern."""
        entries = self._system.globStatus((self / pattern)._path)
        return sorted(entry.getPath().toString() for entry in entries)

    def read_text(self) -> str:
        with closing(self._system.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, text: str) -> None:
        """Create this file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._path.suffix(f".{uuid4().hex}.partial")
        with closing(self._system.create(temp_path, False)) as stream:
            stream.write(text.encode())
        if self.exists() or not self._system.rename(temp_path, self._path):
            raise FileExistsError(self.uri)

    def create_folder(self) -> None:
        self._system.mkdirs(self._path)

    def child_until_exit(self, prefix: str) -> Location:
        """Create a subdirectory that is deleted when the application exits."""
        child = self._new_child(prefix)
        self._system.deleteOnExit(child._path)
        return child

    @contextmanager
    def temporary_child(self, prefix: str) -> Iterator[Location]:
        """Create a subdirectory that is deleted when the context exits."""
        child = self._new_child(prefix)
        try:
            yield child
        finally:
            self._system.delete(child._path, True)

    def _new_child(self, prefix: str) -> Location:
        child = self / f"{prefix}-{uuid4().hex}"
        child.create_folder()
        return child
