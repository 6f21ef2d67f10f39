"""Path utilities for any file system that Spark can access."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession


def to_sql_literal(text: str) -> str:
    """Escape and quote `text` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


class Location:
    """A file or folder, accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(hadoop_path)
        self.path: str = self._path.toString()

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def __repr__(self) -> str:
        return f"Location({self.path!r})"

    @property
    def uri(self) -> str:
        """The percent-encoded URI, for readers other than Spark."""
        return self._path.toUri().toASCIIString()

    @property
    def sql(self) -> str:
        """The path as a SQL string literal."""
        return to_sql_literal(self.path)

    @property
    def depth(self) -> int:
        """The number of path components."""
        return self._path.depth()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def make_folder(self) -> None:
        if not self._files.mkdirs(self._path):
            raise OSError(f"could not create {self.path}")

    def names(self, prefix: str = "") -> list[str]:
        """Return the sorted entry names that start with `prefix`, or an empty list if the folder doesn't exist."""
        return self.matching(f"{prefix}*")

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted relative paths under this folder that match a glob, fetched from the JVM in one call."""
        jvm = self.spark._jvm
        folder = self.path.rstrip("/")
        path_cls, file_util = (
            getattr(jvm, f"org.apache.hadoop.fs.{name}")
            for name in ("Path", "FileUtil")
        )
        escaped_folder = re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", folder)
        matches = file_util.stat2Paths(
            self._files.globStatus(path_cls(f"{escaped_folder}/{pattern}"))
        )
        paths = (
            getattr(jvm, "scala.Predef")
            .genericWrapArray(matches)
            .mkString("\0")
            .split("\0")
            if matches
            else []
        )
        return sorted(path[len(folder) + 1 :] for path in paths)

    def rename_to(self, target: Location) -> None:
        """Rename this path to `target` in a single operation, without overwriting."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self._files.rename(self._path, target._path):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_file = Location(self.spark, f"{self.path}.{uuid.uuid4().hex}")
        stream = self._files.create(temp_file._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_file.rename_to(self)
