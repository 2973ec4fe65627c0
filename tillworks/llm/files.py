"""Direct file I/O from Spark tasks, on any filesystem PyArrow supports: local, HDFS, S3 or GCS."""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from tillworks.sources.paths import SharedPath


def new_folder(spark: SparkSession, folder: str) -> str:
    """Create an output folder and return its fully qualified path, which resolves identically on every node."""
    path = SharedPath(spark, folder)
    if path.names():
        raise FileExistsError(f"{folder} is not empty")
    path.make_folder()
    return path.qualified()


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, fs_path = _resolve_filesystem(path)
    return filesystem.open_input_file(fs_path)


@contextmanager
def create_file(path: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically. A failed attempt leaves only a hidden temporary file."""
    filesystem, fs_path = _resolve_filesystem(path)
    temp_path = posixpath.join(posixpath.dirname(fs_path), f".{uuid.uuid4().hex}.tmp")
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    filesystem.move(temp_path, fs_path)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("/"):
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(quote(path.replace("s3a://", "s3://", 1), safe=":/@"))
