"""File system utilities for any storage accessible from the cluster."""

from __future__ import annotations

import re
import uuid
from urllib.parse import quote

import pyarrow.fs
from pyspark.sql import SparkSession


class HadoopPath:
    """A path resolved with the Spark session's Hadoop configuration and credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._hadoop_path(path)
        self._storage = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified path, including its scheme."""
        return self._storage.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._storage.exists(self._path)

    def children(self) -> list[str]:
        """Return the names of this directory's direct children, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName()
            for status in self._storage.listStatus(self._path)
        ]

    def read_text(self) -> str:
        stream = self._storage.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create this file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._hadoop_path(
            self._path.getParent(), f".draft-{uuid.uuid4().hex}"
        )
        stream = self._storage.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._storage.rename(temp_path, self._path):
            raise FileExistsError(self.uri)

    def remove(self) -> None:
        """Recursively delete this file or directory. Use only on paths the caller created."""
        self._storage.delete(self._path, True)

    def make_scratch_folder(self) -> str:
        """Create a temporary subdirectory that is deleted on application exit, and return its URI."""
        scratch_dir = self._hadoop_path(self._path, f"scratch-{uuid.uuid4().hex}")
        self._storage.mkdirs(scratch_dir)
        self._storage.deleteOnExit(scratch_dir)
        return self._storage.makeQualified(scratch_dir).toString()


def get_arrow_filesystem(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Return the Arrow file system and path for a ``HadoopPath.uri``, for use inside Python tasks."""
    return pyarrow.fs.FileSystem.from_uri(
        quote(re.sub(r"^s3a:", "s3:", uri), safe=":/@")
    )
