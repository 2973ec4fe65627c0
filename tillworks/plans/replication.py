"""Replicate entire namespaces from the shop database to a replica, and from the replica to the warehouse."""

import logging
from collections import Counter
from collections.abc import Callable, Sequence
from fnmatch import fnmatchcase

from pyspark.sql import DataFrame, SparkSession

from tillworks.errors import JobError, LoadError, MissingTableError, SchemaError
from tillworks.operators.frames import prepend_literal_columns, union_by_name
from tillworks.quality.profile import profile_columns, profile_table, time_span
from tillworks.session import MAX_CONCURRENT_JOBS, map_concurrently
from tillworks.sources.locations import open_source
from tillworks.sources.namespace import Source, WritableNamespace, WriteStats
from tillworks.sources.schemas import RAW_TABLE_PATTERN
from tillworks.sources.store import Store

log = logging.getLogger(__name__)


def discover_tables(source: Source, pattern: str = "*") -> list[str]:
    """List the source tables matching a case-insensitive glob pattern. Raise `MissingTableError` if none match."""
    table_names = [
        name
        for name in source.table_names()
        if fnmatchcase(name.lower(), pattern.lower())
    ]
    if not table_names:
        raise MissingTableError(f"The source has no table that matches {pattern}")
    log.info("Found %d tables: %s", len(table_names), ", ".join(table_names))
    return table_names


def uppercase_identifiers(names: Sequence[str]) -> list[str]:
    """Convert identifiers to uppercase. Raise `SchemaError` if any of the results collide."""
    uppercase_names = [name.upper() for name in names]
    if collisions := sorted(
        name for name, count in Counter(uppercase_names).items() if count > 1
    ):
        raise SchemaError(f"Names collide once upper-cased: {', '.join(collisions)}")
    return uppercase_names


def replicate(
    source: Source,
    target: WritableNamespace,
    pattern: str = "*",
    workers: int = MAX_CONCURRENT_JOBS,
) -> list[WriteStats]:
    """Copy every matching table in ``source`` unchanged, overwriting the target's data and schema.

    Each table is replaced atomically. On failure, no further copies are started and `LoadError` is raised with
    the table name. The operation is idempotent, so rerun it to recover.
    """
    target.create()
    return _copy_tables(
        source, discover_tables(source, pattern), target.replace, workers
    )


def load_warehouse(
    source: Source,
    target: WritableNamespace,
    pattern: str = "*",
    workers: int = MAX_CONCURRENT_JOBS,
) -> list[WriteStats]:
    """Like `replicate`, but uppercase the table and column names to match the warehouse naming convention."""
    table_names = discover_tables(source, pattern)
    target_names = dict(
        zip(table_names, uppercase_identifiers(table_names), strict=True)
    )
    target.create()
    return _copy_tables(
        source,
        table_names,
        lambda name, df: target.replace(
            target_names[name], df.toDF(*uppercase_identifiers(df.columns))
        ),
        workers,
    )


def _copy_tables(
    source: Source,
    table_names: list[str],
    write_fn: Callable[[str, DataFrame], WriteStats],
    workers: int,
) -> list[WriteStats]:
    def copy_table(name: str) -> WriteStats:
        try:
            stats = write_fn(name, source.read(name))
        except JobError:
            raise
        except Exception as error:
            raise LoadError(name, "copying it failed") from error
        log.info(
            "Copied %s: %d rows, %s files", stats.table, stats.rows, stats.files or "no"
        )
        return stats

    return map_concurrently(source.spark, copy_table, table_names, workers)


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of every raw table in a location. Compare across layers to verify a copy is complete."""
    source = open_source(spark, data_dir)
    return union_by_name(
        prepend_literal_columns(
            source.read(name).selectExpr("count(*) AS row_count"),
            table_name=name.lower(),
        )
        for name in discover_tables(source, RAW_TABLE_PATTERN)
    )


def replicate_all_tables(
    spark: SparkSession, data_dir: str, replica: WritableNamespace | None = None
) -> DataFrame:
    """Replicate the raw tables and return the column, row, distinct key and null counts of each copy."""
    replica = replica or Store.scratch(spark, "replica")
    write_stats = replicate(open_source(spark, data_dir), replica, RAW_TABLE_PATTERN)
    return union_by_name(
        prepend_literal_columns(
            profile_table(replica.read(stats.table)), table_name=stats.table
        )
        for stats in write_stats
    )


def warehouse_bulk_load(
    spark: SparkSession, data_dir: str, warehouse: WritableNamespace | None = None
) -> DataFrame:
    """Load the raw tables into the warehouse and return the null count and timestamp range of each loaded column."""
    warehouse = warehouse or Store.scratch(spark, "warehouse")
    write_stats = load_warehouse(
        open_source(spark, data_dir), warehouse, RAW_TABLE_PATTERN
    )
    return union_by_name(
        prepend_literal_columns(
            profile_columns(warehouse.read(stats.table), time_span),
            table_name=stats.table,
        )
        for stats in write_stats
    )
