"""Metadata operations on any file system that the Spark session is configured for."""

import re
import uuid
from functools import lru_cache

from py4j.java_gateway import JavaClass
from pyspark import SparkContext
from pyspark.sql import SparkSession


class Location:
    """A file or directory accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path_class = _path_class(spark.sparkContext)
        raw_path = self._path_class(path)
        self._system = raw_path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        self._path = self._system.makeQualified(raw_path)

    @property
    def path(self) -> str:
        """The fully qualified path, as expected by Spark readers and writers."""
        return self._path.toString()

    @property
    def uri(self) -> str:
        """The absolute path, percent-encoded."""
        return self._path.toUri().toString()

    @property
    def arrow_uri(self) -> str:
        """The URI in the form expected by Arrow file systems, for use on executors."""
        return self.uri.replace("s3a://", "s3://", 1)

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._system.exists(self._path)

    def is_folder(self) -> bool:
        """Return whether this path is a directory. Glob patterns are not expanded."""
        return self._system.isDirectory(self._path)

    def make_folder(self) -> None:
        """Create this directory and its parents if they do not exist."""
        self._system.mkdirs(self._path)

    def make_temporary_subfolder(self, prefix: str) -> str:
        """Create a unique subdirectory that is deleted when the application exits."""
        temp_dir = Location(self._spark, f"{self.path}/{prefix}-{uuid.uuid4().hex}")
        temp_dir.make_folder()
        self._system.deleteOnExit(temp_dir._path)
        return temp_dir.path

    def subfolders(self) -> list[str]:
        """Return the sorted names of the immediate subdirectories."""
        entries = self._system.listStatus(self._path)
        return sorted(
            entry.getPath().getName() for entry in entries if entry.isDirectory()
        )

    def files(self, pattern: str) -> list[tuple[str, int]]:
        """Return the path and size of each file matching a glob relative to this directory."""
        escaped = re.sub(r"[][{}*?\\]", r"\\\g<0>", self.path)
        entries = self._system.globStatus(self._path_class(f"{escaped}/{pattern}"))
        return [(entry.getPath().toString(), entry.getLen()) for entry in entries or []]

    def remove(self) -> None:
        """Delete this path recursively. Callers must only delete paths they created."""
        self._system.delete(self._path, True)

    def move_to(self, path: str) -> None:
        """Rename this file or directory, failing if the destination exists."""
        target = self._path_class(path)
        if self._system.exists(target):
            raise FileExistsError(f"{path} already exists")
        if not self._system.rename(self._path, target):
            raise OSError(f"Could not rename {self.path} to {path}")

    def read_text(self) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Atomically create a small UTF-8 file. The file must not already exist."""
        temp_file = Location(self._spark, f"{self.path}.{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_file._path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        temp_file.move_to(self.path)


@lru_cache(maxsize=1)
def _path_class(sc: SparkContext) -> JavaClass:
    """Return Hadoop's ``Path`` class, cached because each name segment costs a JVM call."""
    return sc._jvm.org.apache.hadoop.fs.Path


def require_path_absent(spark: SparkSession, path: str) -> None:
    """Fail fast if an output path already exists."""
    if Location(spark, path).exists():
        raise FileExistsError(f"{path} already exists")
