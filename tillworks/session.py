"""Spark session setup and concurrent job execution."""

import threading
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

STARTUP_CONF = {
    "spark.ui.enabled": "false",
    # Capturing the Python call site of every column expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
MAX_CONCURRENT_JOBS = 8
FORCE_SKEW_JOIN_CONF = "spark.sql.adaptive.forceOptimizeSkewedJoin"


def build_session(app_name: str = "tillworks") -> SparkSession:
    """Get or create the Spark session. The master and resource settings come from spark-submit."""
    return SparkSession.builder.appName(app_name).config(map=STARTUP_CONF).getOrCreate()


def enable_skew_join_optimization(spark: SparkSession) -> None:
    """Force AQE to split skewed join partitions, unless the user has already set this option.

    By default, Spark skips the optimization when the next step groups by the join key, as distinct counts do.
    """
    if spark.conf.get(FORCE_SKEW_JOIN_CONF, None) is None:
        spark.conf.set(FORCE_SKEW_JOIN_CONF, "true")


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few Python rows, such as job status records, without running a Spark task."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def map_concurrently(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    workers: int = MAX_CONCURRENT_JOBS,
) -> list[Result]:
    """Run ``job`` on each item using up to ``workers`` threads, so that small Spark jobs share the cluster.

    Results are returned in input order. After a failure, pending items are skipped and the error is raised once
    the running jobs finish.
    """
    failed = threading.Event()

    def run_job(item: Item) -> Result | None:
        if failed.is_set():
            return None
        try:
            return job(item)
        except Exception:
            failed.set()
            raise

    with ThreadPoolExecutor(workers) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(run_job), item
            )
            for item in items
        ]
    return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run independent jobs with `map_concurrently`, using one worker per job."""
    return map_concurrently(spark, lambda job: job(), jobs, workers=len(jobs))
