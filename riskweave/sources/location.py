"""Path abstraction for Spark-accessible storage: a mounted disk, HDFS or an object store."""

from __future__ import annotations

import re
from functools import cached_property

from pyspark.sql import SparkSession


class Location:
    """A file or directory, accessed through the session's Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: object) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __str__(self) -> str:
        return self.path

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self.path.rsplit("/", 1)[-1]

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves the same way on every node."""
        return self._file_system.makeQualified(self._hadoop_path).toUri().toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def children(self) -> list[Location]:
        """Return entries sorted by name, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        entries = self._file_system.listStatus(self._hadoop_path)
        return [
            self / name
            for name in sorted(entry.getPath().getName() for entry in entries)
        ]

    def find(self, pattern: str) -> list[tuple[str, ...]]:
        """Return glob matches under this directory, each as a tuple of relative path components."""
        escaped_path = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.path)
        matches = self._file_system.globStatus(
            Location(self.spark, f"{escaped_path}/{pattern}")._hadoop_path
        )
        depth = pattern.count("/") + 1
        return sorted(
            tuple(entry.getPath().toString().split("/")[-depth:])
            for entry in matches or ()
        )

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def read_bytes(self) -> bytes:
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_bytes(self, content: bytes) -> None:
        """Atomically create a small new file by writing a temporary file and renaming it."""
        if self.exists():
            raise FileExistsError(self.path)
        temp_path = self._hadoop_path.suffix(".draft")
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if not self._file_system.rename(temp_path, self._hadoop_path):
            raise OSError(f"Could not create {self.path}")

    def create_folder(self) -> None:
        self._file_system.mkdirs(self._hadoop_path)

    def move_to(self, target: Location) -> None:
        """Move the file or directory within the same file system. The target must not exist."""
        if target.exists():
            raise FileExistsError(target.path)
        self._file_system.mkdirs(target._hadoop_path.getParent())
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"Could not create {target.path}")

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())
