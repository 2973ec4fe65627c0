"""Keep per-task memory constant as tables grow, by scaling the number of partitions with the input size.

A high-cardinality aggregation, such as a distinct count of orders, holds its task's whole input in hash tables.
Spark sizes tasks by compressed bytes, which underestimates those tables about tenfold, and never creates more tasks
than the session's shuffle partitions. Rows that are first repartitioned by a subset of their grouping keys need no
further shuffle, and keep the hash tables small.
"""

import math
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.sources.paths import SharedPath

# About 200,000 order lines with their orders.
FILE_BYTES_PER_TASK = 4 << 20
MAX_SAMPLED_FILES = 32
HOT_KEY_ROWS = 1_000_000
HOT_KEY_MIN_SAMPLES = 100


def repartition_by_input_size(
    df: DataFrame, *keys: str, tasks: int | None = None
) -> DataFrame:
    """Hash-partition by ``keys`` into ``tasks`` partitions, by default in proportion to the input files' size.

    Spark chooses the partition count itself for small inputs and for those that are not file-based.
    """
    if tasks is None:
        tasks = math.ceil(_estimate_input_bytes(df) / FILE_BYTES_PER_TASK)
    if tasks <= df.sparkSession.sparkContext.defaultParallelism:
        return df.repartition(*keys)
    return df.repartition(tasks, *keys)


def repartitioned_join(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Return ``df.join(lookup, key)``, partitioned according to both sides' file size. Small inputs are left to Spark.

    Uses a shuffled hash join with ``lookup``, which should have about one row per key, as the build side, and streams
    ``df`` unsorted. Adaptive execution cannot split such tasks, so hot keys are detected eagerly and use a plain join.
    """
    tasks = math.ceil(_estimate_input_bytes(df, lookup) / FILE_BYTES_PER_TASK)
    if tasks <= df.sparkSession.sparkContext.defaultParallelism:
        return df.join(lookup, key)
    hot_keys = _detect_hot_keys(df, key)
    is_hot = F.col(key).isin(hot_keys)
    stream_side, build_side = (
        side.filter(~is_hot).repartition(tasks, key) for side in (df, lookup)
    )
    joined = stream_side.join(build_side.hint("shuffle_hash"), key)
    return (
        joined.union(df.filter(is_hot).join(lookup.filter(is_hot), key))
        if hot_keys
        else joined
    )


def _detect_hot_keys(df: DataFrame, key: str) -> list:
    """Return the keys estimated by sampling to have at least `HOT_KEY_ROWS` rows. Errors affect only performance."""
    sample_counts = (
        df.select(key)
        .dropna()
        .sample(HOT_KEY_MIN_SAMPLES / HOT_KEY_ROWS, seed=0)
        .groupBy(key)
        .count()
    )
    return [
        row[key]
        for row in sample_counts.filter(F.col("count") >= HOT_KEY_MIN_SAMPLES).collect()
    ]


def _estimate_input_bytes(df: DataFrame, *other_dfs: DataFrame) -> int:
    """Estimate the total size of the DataFrames' input files, using a bounded number of file system calls."""
    files = sorted(
        file for input_df in (df, *other_dfs) for file in input_df.inputFiles()
    )
    stride = math.ceil(len(files) / MAX_SAMPLED_FILES) or 1
    versions = (
        SharedPath(df.sparkSession, unquote(file)).file_version()
        for file in files[::stride]
    )
    return stride * sum(size for _, size in filter(None, versions))
