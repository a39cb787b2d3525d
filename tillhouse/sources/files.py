"""File utilities built on the Hadoop FileSystem that Spark resolves for a path."""

from __future__ import annotations

from functools import cached_property
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Parquet codec. The data is mostly UUIDs, hashes and JSON, which zstd compresses far better than Spark's default.
COMPRESSION = "zstd"


class Location:
    """A file or directory on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, uri: str) -> None:
        self.spark = spark
        self.uri = str(uri).rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.uri}/{name}")

    @cached_property
    def path(self) -> JavaObject:
        """The Hadoop path."""
        return self._java_class("org.apache.hadoop.fs.Path")(self.uri)

    @cached_property
    def file_system(self) -> JavaObject:
        """The Hadoop file system for this path."""
        return self.path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether the file or directory exists."""
        return self.file_system.exists(self.path)

    def size(self) -> int:
        """Return the total size in bytes, including subdirectories."""
        return self.file_system.getContentSummary(self.path).getLength()

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName()
            for status in self.file_system.listStatus(self.path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read_text(self) -> str:
        """Read a small text file into memory."""
        stream = self.file_system.open(self.path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> bool:
        """Create a text file atomically. Return False without overwriting if it already exists."""
        temp_file = Location(
            self.spark, f"{self.uri.rpartition('/')[0]}/_draft-{uuid4().hex}"
        )
        stream = self.file_system.create(temp_file.path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        is_created = not self.exists() and self.file_system.rename(
            temp_file.path, self.path
        )
        if not (is_created or self.exists()):
            raise OSError(f"cannot create {self.uri}")
        return is_created

    def copy_to(self, target: Location) -> None:
        """Copy this file to ``target``, raising FileExistsError if the target exists."""
        if target.exists():
            raise FileExistsError(target.uri)
        self._java_class("org.apache.hadoop.fs.FileUtil").copy(
            self.file_system,
            self.path,
            target.file_system,
            target.path,
            False,
            False,
            self.file_system.getConf(),
        )

    def _java_class(self, name: str) -> JavaObject:
        return getattr(self.spark._jvm, name)
