"""Running NumPy and Arrow code inside Spark tasks, a bounded chunk at a time."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import cache
from importlib import resources
from importlib.resources.abc import Traversable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillworks.llm.arrays import lengths_to_offsets
from tillworks.scratch import get_checkpoint_dir
from tillworks.sources.paths import SharedPath

# The arrays made from a chunk of text take about forty times its size.
CHUNK_BYTES = 1 << 20
ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

Batches = Iterator[pa.RecordBatch]
Columns = dict[str, Iterable]

# What this worker keeps for its next task, and which of that the current task has asked for.
_worker_cache: dict[tuple, object] = {}
_requested_cache_keys: set[tuple] = set()


def map_batches(
    rows: DataFrame, work: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``work`` to each partition's Arrow batches. It yields columns by name; those it leaves out are null."""
    prepare_session(rows.sparkSession)
    fields = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(fields)

    def run(batches: Batches) -> Batches:
        with tidy_task():
            for columns in work(batches):
                if count := len(next(iter(columns.values()))):
                    arrays = [
                        _to_arrow_array(columns.get(field.name), field.type, count)
                        for field in arrow_schema
                    ]
                    yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    run.__name__ = getattr(work, "func", work).__name__
    return rows.mapInArrow(run, fields)


def get_or_build_cached(build: Callable, *arguments):
    """Build something costly once in a worker, and keep it for as long as one task after another asks for it."""
    _requested_cache_keys.add(key := (build, *arguments))
    if key not in _worker_cache:
        _worker_cache[key] = build(*arguments)
        pa.system_memory_pool().release_unused()
    return _worker_cache[key]


@contextmanager
def tidy_task() -> Iterator[None]:
    """Hand a task's memory back when it ends. Workers live on, and would each hold the peak of all earlier steps."""
    _requested_cache_keys.clear()
    # Arrow and NumPy can then reuse what the other has freed.
    pa.set_memory_pool(pa.system_memory_pool())
    try:
        yield
    finally:
        for key in _worker_cache.keys() - _requested_cache_keys:
            del _worker_cache[key]
        pa.system_memory_pool().release_unused()


def _to_arrow_array(values: Iterable | None, kind: pa.DataType, count: int) -> pa.Array:
    if values is None:
        return pa.nulls(count, kind)
    return values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, kind)


def get_column_type(rows: DataFrame, column: str) -> str:
    """Return a column's type as it is written in a schema."""
    return rows.schema[column].dataType.simpleString()


def slice_by_size(values: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Cut strings or binaries into consecutive spans of at most ``max_bytes``; a larger value is a span of its own."""
    offsets = lengths_to_offsets(pc.binary_length(values).fill_null(0).to_numpy())
    start = 0
    while start < len(values):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def chunk_text_batches(batches: Batches, max_bytes: int = CHUNK_BYTES) -> Batches:
    """Cut batches, between rows, by the size of their column ``text``."""
    for batch in batches:
        yield from (batch[span] for span in slice_by_size(batch["text"], max_bytes))


@cache
def prepare_session(spark: SparkSession) -> None:
    """Send the library's source to the executors, and have Spark hand them text by the chunk unless told otherwise."""
    if spark.conf.get(ARROW_BATCH_BYTES_CONF, None) is None:
        # Spark ends a batch only after it has passed this size.
        spark.conf.set(ARROW_BATCH_BYTES_CONF, CHUNK_BYTES * 15 // 16)
    package = __name__.partition(".")[0]
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w") as archive:
        for name, source in _sources(resources.files(package), package):
            archive.writestr(name, source)
    folder = SharedPath(spark, get_checkpoint_dir(spark)).new_folder()
    path = folder / f"{package}-{folder.name}.zip"
    path.create_bytes(content.getvalue())
    spark.sparkContext.addPyFile(str(path))


def _sources(folder: Traversable, prefix: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _sources(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()
