"""Streaming file sources and a runner that applies their micro-batches to a store exactly once.

Spark replays the last batch after a restart. Each batch's tables are committed atomically with its batch number, so
a replayed batch is detected and skipped, and an interrupted batch leaves no partial writes visible.

No job sets a watermark, because late data must always be counted. Any per-row state is therefore persisted in a
table. Only running aggregates use Spark's state store, backed by RocksDB rather than executor memory.
"""

import math
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillworks.errors import JobError
from tillworks.scratch import checkpointed, make_scratch_path, scratch_scope
from tillworks.session import map_concurrently
from tillworks.sources.namespace import Source
from tillworks.sources.schemas import Table
from tillworks.sources.store import StagedVersion, Store

STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Takes a micro-batch and its 1-based batch number, and returns staged versions of the tables it changes.
BatchHandler = Callable[[DataFrame, int], list[StagedVersion]]


@dataclass(frozen=True)
class StreamJob:
    """A streaming job definition.

    ``keep`` starts the query. It takes a store, then the ``streamed`` tables, then the ``static`` tables.
    """

    keep: Callable[..., StreamingQuery]
    streamed: tuple[Table, ...]
    static: tuple[Table, ...] = ()

    def follow(
        self, store: Store, input_dir: str, source: Source, interval: str | None = None
    ) -> StreamingQuery:
        """Start the job on files arriving in ``<input_dir>/<table>``, reading the static tables from ``source``."""
        streams = (
            read_parquet_stream(store.spark, f"{input_dir}/{table.name}", table)
            for table in self.streamed
        )
        return self.keep(
            store, *streams, *self._static_tables(source), interval=interval
        )

    def replay(self, source: Source, num_batches: int = 3) -> Store:
        """Stream the source's existing rows through the job into a new store, in about ``num_batches`` batches."""
        store = Store.scratch(source.spark, "replayed")
        with scratch_scope(source.spark):
            streams = map_concurrently(
                source.spark,
                lambda table: _replay_as_stream(source, table, num_batches),
                self.streamed,
            )
            self.keep(store, *streams, *self._static_tables(source)).awaitTermination()
        return store

    def _static_tables(self, source: Source) -> list[DataFrame]:
        return [source.read(table.name) for table in self.static]


def read_parquet_stream(
    spark: SparkSession, path: str, table: Table, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the Parquet files that arrive in a directory, using the table's declared schema."""
    # By default Spark would ignore a late-arriving file that was written over a week before the newest one.
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
    return reader.schema(table.schema).parquet(path)


def _replay_as_stream(source: Source, table: Table, num_batches: int) -> DataFrame:
    spark = source.spark
    df = table.conform(source.read(table.name))
    path = make_scratch_path(spark, f"{table.name}-feed")
    df.write.option("maxRecordsPerFile", math.ceil(df.count() / num_batches)).parquet(
        path
    )
    num_files = len(spark.read.schema(table.schema).parquet(path).inputFiles())
    return read_parquet_stream(
        spark, path, table, max(round(num_files / num_batches), 1)
    )


def start(
    store: Store,
    job_name: str,
    stream_df: DataFrame,
    handler: BatchHandler,
    interval: str | None = None,
) -> StreamingQuery:
    """Start applying a stream's new and updated rows to a store, resuming from the checkpoint for ``job_name``.

    By default the query stops after processing all available files. Given a trigger ``interval`` such as
    ``"1 minute"``, it keeps polling for new ones. The checkpoint lives inside the store, so the two stay in sync.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        committed_batches = store.mark(job_name) or 0
        if batch_id not in (committed_batches - 1, committed_batches):
            raise JobError(
                f"The checkpoint of {job_name} is at batch {batch_id}, but {committed_batches} batches are published"
            )
        # Materializing the batch runs its stateful operators exactly once, even if it is then skipped, and lets the
        # handler read it repeatedly in a session with adaptive query execution, which streaming sessions disable.
        with scratch_scope(store.spark):
            materialized_df = checkpointed(batch_df, reader=store.spark)
            if batch_id == committed_batches:
                store.publish(
                    *handler(materialized_df, batch_id + 1),
                    marks={job_name: batch_id + 1},
                )

    store.create()
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    with _temporary_conf_defaults(store.spark, STATE_STORE_CONFIG):
        return writer.option(
            "checkpointLocation", f"{store.path}/_streams/{job_name}"
        ).start()


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily set defaults for unset config keys. A query started in this context keeps its own copy of them."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
