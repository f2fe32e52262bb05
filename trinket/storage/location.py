"""Small-file operations on any file system that Spark can write to."""

from __future__ import annotations

import uuid
from functools import cached_property

from pyspark.sql import SparkSession


class Location:
    """A file or directory accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def __str__(self) -> str:
        return self.path

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the scheme."""
        return self.file_system.makeQualified(self.hadoop_path).toUri().toASCIIString()

    @cached_property
    def hadoop_path(self):
        return self.spark._jvm.org.apache.hadoop.fs.Path(self.path)

    @cached_property
    def file_system(self):
        return self.hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self.file_system.exists(self.hadoop_path)

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        entries = self.file_system.listStatus(self.hadoop_path)
        return sorted(entry.getPath().getName() for entry in entries)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self.file_system.getContentSummary(self.hadoop_path).getLength()

    def read_bytes(self) -> bytes:
        stream = self.file_system.open(self.hadoop_path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_bytes(self, content: bytes) -> None:
        """Create this file atomically. Raise ``FileExistsError`` if it already exists."""
        if self.exists():
            raise FileExistsError(self.path)
        # The leading underscore hides the temporary file from Spark's readers.
        temp = Location(
            self.spark, f"{self.path.removesuffix(self.name)}_{uuid.uuid4().hex}.tmp"
        )
        stream = self.file_system.create(temp.hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if not self.file_system.rename(temp.hadoop_path, self.hadoop_path):
            raise OSError(f"could not create {self.path}")
