"""Paths on any Hadoop file system that Spark is configured for: local, HDFS or an object store."""

import uuid
from functools import cached_property

from pyspark.sql import SparkSession


class SharedPath:
    """A Hadoop path with the file operations that DataFrame readers and writers do not provide."""

    def __init__(
        self, spark: SparkSession, path: str, parent: "SharedPath | None" = None
    ):
        self._spark = spark
        self._text = str(path).rstrip("/")
        self._parent = parent

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self._spark, f"{self}/{name}", self)

    @cached_property
    def _path(self):
        return getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(self._text)

    @cached_property
    def _files(self):
        return (
            self._parent._files
            if self._parent
            else self._path.getFileSystem(self._spark._jsc.hadoopConfiguration())
        )

    def qualified(self) -> str:
        """Return the fully qualified URI, such as ``hdfs://cluster/lake``."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def file_version(self) -> tuple[int, int] | None:
        """Return a file's modification time and size, or None if the path is not a file."""
        if not self._files.isFile(self._path):
            return None
        status = self._files.getFileStatus(self._path)
        return status.getModificationTime(), status.getLen()

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def names(self, pattern: str = "*") -> list[str]:
        """List the entry names that match a glob pattern. The list is empty if the directory does not exist."""
        entries = self._files.globStatus((self / pattern)._path) or []
        return sorted(entry.getPath().getName() for entry in entries)

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> bool:
        return self.create_bytes(text.encode())

    def create_bytes(self, content: bytes) -> bool:
        """Create the file atomically. Return False if it already exists.

        Concurrent writers are detected only where a rename refuses to overwrite, as on HDFS. Object stores do not
        provide this guarantee.
        """
        temp_path = SharedPath(self._spark, f"{self}.{uuid.uuid4().hex}.tmp")
        stream = self._files.create(temp_path._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        return not self.exists() and self._files.rename(temp_path._path, self._path)

    def new_folder(self, prefix: str = "") -> "NewFolder":
        """Return a unique subdirectory path without creating it."""
        return NewFolder(self._spark, self, prefix)


class NewFolder(SharedPath):
    """A directory with a unique name generated by this run. This is the only path type that supports deletion."""

    def __init__(self, spark: SparkSession, parent: SharedPath, prefix: str):
        self.name = prefix + uuid.uuid4().hex
        super().__init__(spark, f"{parent}/{self.name}", parent)

    def remove(self) -> None:
        self._files.delete(self._path, True)
