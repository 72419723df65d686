"""File operations for publishing results on any Hadoop-compatible file system."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# HDFS rejects a rename onto an existing file but the local file system does not, so serialize renames across threads.
_RENAME_LOCK = threading.Lock()


class HadoopFileSystem:
    """A thin wrapper around Hadoop's ``FileSystem``, which PySpark does not expose."""

    def __init__(self, spark: SparkSession) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._configuration = spark._jsc.hadoopConfiguration()

    def matching(self, folder: str, pattern: str) -> list[str]:
        """Return the paths that match a glob pattern, relative to ``folder``."""
        fs, hadoop_path = self._locate(f"{folder}/{pattern}")
        depth = pattern.count("/") + 1
        matches = (
            status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
        )
        return ["/".join(path.split("/")[-depth:]) for path in matches]

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at the path."""
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def read_text(self, path: str) -> str:
        """Read a small file into a string."""
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> bool:
        """Atomically create a small text file. Return False if the path already exists."""
        fs, hadoop_path = self._locate(path)
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}.draft")
        stream = fs.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        with _RENAME_LOCK:
            if not fs.exists(hadoop_path) and fs.rename(temp_path, hadoop_path):
                return True
        fs.delete(temp_path, False)
        if not fs.exists(hadoop_path):
            raise OSError(f"Could not create {path}.")
        return False

    def folder_until_exit(self, parent: str) -> str:
        """Create a randomly named subfolder of ``parent``. Only the subfolder is deleted on JVM exit."""
        temp_folder = f"{parent}/rainshed-{uuid.uuid4().hex}"
        fs, hadoop_path = self._locate(temp_folder)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
        return temp_folder

    @contextmanager
    def temporary_folder(self, parent: str) -> Iterator[str]:
        """Create a randomly named subfolder of ``parent``. Only the subfolder is deleted on context exit."""
        temp_folder = f"{parent}/rainshed-{uuid.uuid4().hex}"
        fs, hadoop_path = self._locate(temp_folder)
        fs.mkdirs(hadoop_path)
        try:
            yield temp_folder
        finally:
            fs.delete(hadoop_path, True)

    def _locate(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path
