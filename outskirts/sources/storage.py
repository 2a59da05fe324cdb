"""Small-file I/O and directory listings on any Hadoop file system configured in Spark. Nothing is deleted."""

from __future__ import annotations

import posixpath
import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class StorageFolder:
    """A directory on shared storage. Names are resolved relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def qualified_path(self) -> str:
        """Return the absolute path, including the file system scheme."""
        return self._files.makeQualified(self._at("")).toString()

    def create(self) -> None:
        self._files.mkdirs(self._at(""))

    def has(self, name: str) -> bool:
        return self._files.exists(self._at(name))

    def names(self, subdir: str = "") -> list[str]:
        """Return the sorted entry names in this directory or ``subdir``, or an empty list if it does not exist."""
        if not self.has(subdir):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._files.listStatus(self._at(subdir))
        )

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_text(self, name: str, text: str) -> None:
        """Create a new file atomically by writing a temporary file and renaming it."""
        temp_name = posixpath.join(
            posixpath.dirname(name), f"_pending-{uuid.uuid4().hex}"
        )
        stream = self._files.create(self._at(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move_in(f"{self.path}/{temp_name}", name)

    def move_in(self, source: str, name: str) -> None:
        """Move a file or directory into this directory as ``name``, which must not already exist."""
        target = self._at(name)
        if self._files.exists(target):
            raise FileExistsError(f"{self.path}/{name} exists already")
        self._files.mkdirs(target.getParent())
        if not self._files.rename(self._hadoop_path(source), target):
            raise OSError(f"could not move {source} to {self.path}/{name}")

    def _at(self, name: str) -> JavaObject:
        return self._hadoop_path(f"{self.path}/{name}")
