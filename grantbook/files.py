"""File operations missing from the DataFrame API, for any file system that Spark supports."""

from __future__ import annotations

import uuid
from urllib.parse import unquote, urlsplit

from pyspark.sql import SparkSession


def path_of(uri: str) -> str:
    """Decode a percent-encoded URI, as reported by file scans, into a path for Spark readers."""
    scheme, authority, path, *_ = urlsplit(uri)
    return f"{scheme}:{authority and f'//{authority}'}{unquote(path)}"


class Location:
    """A file or folder on a Hadoop file system: HDFS, an object store or a local disk."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        unqualified_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._fs = unqualified_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(unqualified_path)
        self.uri: str = self._path.toString()

    def __truediv__(self, name: str) -> Location:
        return Location(self._spark, f"{self.uri}/{name}")

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def discard(self) -> None:
        """Recursively delete a scratch folder written by this application."""
        self._fs.delete(self._path, True)

    def discard_on_exit(self) -> None:
        """Mark a scratch folder written by this application for deletion on exit."""
        self._fs.deleteOnExit(self._path)

    def last_match(self, pattern: str) -> Location | None:
        """Return the last child in sort order that matches the glob ``pattern``, or ``None``."""
        matches = self._fs.globStatus((self / pattern)._path)
        if not matches:
            return None
        return Location(self._spark, matches[len(matches) - 1].getPath().toString())

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        self.create(text.encode())

    def create(self, content: bytes) -> None:
        """Create this file atomically. Raises ``FileExistsError`` if it already exists."""
        temp_file = Location(self._spark, f"{self.uri}.{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_file._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists() or not self._fs.rename(temp_file._path, self._path):
            raise FileExistsError(f"{self.uri} was created by another writer")
