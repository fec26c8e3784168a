"""File operations missing from the DataFrame API, for any file system that Spark supports."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for ``path``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def is_file(self, path: str) -> bool:
        """Return whether the path exists and is not a directory."""
        return self._files.isFile(self._path(path))

    def names(self, pattern: str) -> list[str]:
        """Return the base names of the paths that match a glob pattern."""
        return [
            status.getPath().getName()
            for status in self._files.globStatus(self._path(pattern)) or ()
        ]

    def stamp(self, uri: str) -> tuple[int, int]:
        """Return the size and modification time of the file at a percent-encoded URI."""
        status = self._files.getFileStatus(self._path(unquote(uri)))
        return status.getLen(), status.getModificationTime()

    def create_empty(self, path: str) -> None:
        """Create an empty file, failing if it already exists."""
        self._files.create(self._path(path), False).close()

    def rename(self, source: str, target: str) -> None:
        """Move a directory to ``target``, which must not already exist."""
        if self._files.exists(self._path(target)) or not self._files.rename(
            self._path(source), self._path(target)
        ):
            raise OSError(f"Could not move {source} to {target}")

    def remove(self, path: str) -> None:
        """Delete a directory recursively. Callers must only pass directories they wrote in the current run."""
        self._files.delete(self._path(path), True)
