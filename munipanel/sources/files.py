"""Basic file operations on any Hadoop-compatible file system."""

import uuid
from collections.abc import Sequence
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Location:
    """A file or folder, accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._spark = spark
        self._handle = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._fs = self._handle.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self.path}/{name}")

    def absolute(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._fs.makeQualified(self._handle).toString()

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._fs.exists(self._handle)

    def is_file(self) -> bool:
        """Return whether this path is a file."""
        return self._fs.isFile(self._handle)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._fs.getContentSummary(self._handle).getLength()

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern such as ``*/*.csv``."""
        return [_relative_path(status, pattern) for status in self._matches(pattern)]

    def last(self, pattern: str) -> str | None:
        """Return the last ``glob`` match, if any, without fetching the others from the JVM."""
        statuses = self._matches(pattern)
        return (
            _relative_path(statuses[len(statuses) - 1], pattern) if statuses else None
        )

    def read_text(self) -> str:
        """Return the contents of a small UTF-8 file."""
        with closing(self._fs.open(self._handle)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, text: str) -> None:
        """Atomically create a small text file. Fails if the file already exists."""
        temp_file = Location(self._spark, f"{self.path}.{uuid.uuid4().hex}.draft")
        with closing(self._fs.create(temp_file._handle, False)) as stream:
            stream.write(text.encode())
        temp_file.move_to(self)

    def move_to(self, target: "Location") -> None:
        """Rename this file to ``target``. Fails rather than overwriting an existing target."""
        self._fs.mkdirs(target._handle.getParent())
        if target.exists() or not self._fs.rename(self._handle, target._handle):
            raise FileExistsError(f"{self.path} could not become {target.path}")

    def _matches(self, pattern: str) -> Sequence[JavaObject]:
        return self._fs.globStatus((self / pattern)._handle) or []


class TemporaryFolder(Location):
    """A new, uniquely named folder under ``parent``, deleted on ``close`` or application exit.

    These are the only folders that the library ever deletes.
    """

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        super().__init__(spark, f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}")
        self._fs.mkdirs(self._handle)
        self._fs.deleteOnExit(self._handle)

    def close(self) -> None:
        """Delete the folder and its contents immediately."""
        self._fs.delete(self._handle, True)
        self._fs.cancelDeleteOnExit(self._handle)


def _relative_path(status: JavaObject, pattern: str) -> str:
    depth = pattern.count("/") + 1
    return "/".join(status.getPath().toString().split("/")[-depth:])
