"""Hadoop FileSystem helpers for file operations that the DataFrame API does not provide."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory on local disk, HDFS or an object store. Names are resolved relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def make(self, name: str = "") -> None:
        """Create the directory, or a subdirectory, if it does not exist."""
        self._files.mkdirs(self._at(name))

    def names(self, pattern: str) -> list[str]:
        """Return the base names of paths matching a glob pattern, in ascending order."""
        return [match.getPath().getName() for match in self._matches(pattern)]

    def count(self, pattern: str) -> int:
        """Count the paths matching a glob pattern."""
        return len(self._matches(pattern))

    def last_name(self, pattern: str) -> str | None:
        """Return the last entry of :meth:`names`, or None if nothing matches."""
        matches = self._matches(pattern)
        return matches[-1].getPath().getName() if matches else None

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._at(f"{name}.{uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(self._at(name)) or not self._files.rename(
            temp_path, self._at(name)
        ):
            raise FileExistsError(self / name)

    def _at(self, name: str):
        return self._hadoop_path(self / name)

    def _matches(self, pattern: str):
        return self._files.globStatus(self._at(pattern)) or []


class TemporaryFolder(Folder):
    """A uniquely named directory under ``parent`` that is deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}")
        self.make()
        self._files.deleteOnExit(self._at(""))
        self._handed_out: dict[str, str] = {}

    def new_path(self) -> str:
        """Allocate a unique path inside the directory."""
        name = uuid4().hex
        self._handed_out[self / name] = name
        return self / name

    def release(self, path: str) -> None:
        """Delete a path allocated by :meth:`new_path`. Raise ``KeyError`` for any other path."""
        self._files.delete(self._at(self._handed_out.pop(path)), True)
