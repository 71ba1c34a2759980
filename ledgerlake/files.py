"""Small-file I/O through the Hadoop FileSystem API, supporting any path Spark can read."""

import re
import uuid
from bisect import bisect_left
from collections.abc import Callable

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape the characters in ``path`` that Spark readers interpret as glob syntax."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Folder:
    """A directory on the local file system, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._jvm = spark._jvm
        self._hadoop_path = self._jvm.org.apache.hadoop.fs.Path
        self._fs = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def names(self, folders_only: bool = False) -> list[str]:
        """Return the sorted non-hidden entry names, or an empty list for a missing directory."""
        statuses = (
            self._fs.globStatus(self._hadoop_path(f"{escape_glob(self.path)}/[^._]*"))
            or []
        )
        return [
            s.getPath().getName()
            for s in statuses
            if s.isDirectory() or not folders_only
        ]

    def matching(self, pattern: str) -> list[str]:
        """Return the paths matching a glob pattern, relative to this directory."""
        statuses = (
            self._fs.globStatus(
                self._hadoop_path(f"{escape_glob(self.path)}/{pattern}")
            )
            or []
        )
        depth = pattern.count("/") + 1
        return [
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        ]

    def count_numbered(self, name_fn: Callable[[int], str]) -> int:
        """Count files numbered consecutively from 1, using exponential search to avoid a listing."""
        upper = 1
        while self.has(name_fn(upper)):
            upper *= 2
        return bisect_left(
            range(1, upper), True, key=lambda number: not self.has(name_fn(number))
        )

    def size(self) -> int:
        """Return the total size in bytes of all files, including those in subdirectories."""
        return self._fs.getContentSummary(self._hadoop_path(self.path)).getLength()

    def absolute(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._fs.makeQualified(self._hadoop_path(self.path)).toString()

    def has(self, name: str) -> bool:
        """Return whether the named file or subdirectory exists."""
        return self._fs.exists(self._child(name))

    def read_text(self, name: str) -> str:
        """Read a small file as UTF-8 text."""
        stream = self._fs.open(self._child(name))
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file, raising ``FileExistsError`` if it already exists."""
        temp_path = self._child(f".draft-{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._fs.rename(temp_path, self._child(name)):
            raise FileExistsError(f"{self.path}/{name} was created by another writer")

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")
