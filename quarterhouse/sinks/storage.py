"""Folder operations using the Hadoop file systems configured for the session."""

import re
from collections.abc import Iterable

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Folder:
    """A folder on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._file_system = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._folder = self._file_system.makeQualified(self._hadoop_path(path))

    @property
    def path(self) -> str:
        """The fully qualified path, including the scheme, for use with Spark readers and writers."""
        return self._folder.toString()

    @property
    def uri(self) -> str:
        """The folder path as a percent-encoded URI."""
        return self._folder.toUri().toASCIIString()

    def create(self) -> None:
        """Create the folder and its parents if they do not exist."""
        self._file_system.mkdirs(self._folder)

    def is_empty(self) -> bool:
        """Return whether the folder contains no files or subfolders."""
        return not self._file_system.listStatusIterator(self._folder).hasNext()

    def size_bytes(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        return self._file_system.getContentSummary(self._folder).getLength()

    def matched_bytes(self) -> int:
        """Like :meth:`size_bytes`, but treat the path as a glob, as Spark readers do. Return 0 if nothing matches."""
        statuses = self._file_system.globStatus(self._folder) or []
        return sum(
            self._file_system.getContentSummary(status.getPath()).getLength()
            for status in statuses
        )

    def subfolders(self, pattern: str = "*") -> list[str]:
        """Return the names of direct subfolders matching a glob, or an empty list if the folder does not exist."""
        return [
            status.getPath().getName()
            for status in self._matches(pattern)
            if status.isDirectory()
        ]

    def subfolders_with(self, file_name: str) -> list[str]:
        """Return the names of direct subfolders that contain ``file_name``."""
        return [
            status.getPath().getParent().getName()
            for status in self._matches(f"*/{file_name}")
        ]

    def _matches(self, pattern: str) -> Iterable:
        return (
            self._file_system.globStatus(
                self._hadoop_path(f"{escape_glob(self.path)}/{pattern}")
            )
            or []
        )
