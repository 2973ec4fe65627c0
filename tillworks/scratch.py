"""Checkpoint intermediate results to shared storage so that they survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from tillworks.sources.paths import SharedPath

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the folder that the session names in ``spark.checkpoint.dir``.

    Only a single-machine session may go without that setting; it gets a temporary folder that lasts as long as
    the process.
    """
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    ):
        return checkpoint_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return _get_temp_dir()


@cache
def _get_temp_dir() -> str:
    temp_dir = tempfile.mkdtemp(prefix="tillworks-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the active scratch scope, or under the checkpoint directory if there is none."""
    return f"{_scope_folder.get() or get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch data written inside the block on exit. Results must be consumed or saved before then."""
    scope_dir = SharedPath(spark, get_checkpoint_dir(spark)).new_folder()
    token = _scope_folder.set(str(scope_dir))
    try:
        yield
    finally:
        _scope_folder.reset(token)
        scope_dir.remove()


def checkpointed(rows: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Materialize ``rows`` to shared storage and read them back, using the ``reader`` session if given.

    Unlike Spark's built-in checkpoints, Parquet supports column pruning and gives joins accurate size statistics.
    """
    spark = reader or rows.sparkSession
    path = make_scratch_path(spark, "checkpoint")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def briefly_checkpointed(rows: DataFrame) -> Iterator[DataFrame]:
    """Like `checkpointed`, but delete the data as soon as the block exits. Intended for large results."""
    spark = rows.sparkSession
    temp_dir = SharedPath(spark, get_checkpoint_dir(spark)).new_folder()
    try:
        rows.write.parquet(str(temp_dir))
        yield spark.read.schema(rows.schema).parquet(str(temp_dir))
    finally:
        temp_dir.remove()
