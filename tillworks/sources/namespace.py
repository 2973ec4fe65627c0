"""Protocols for reading and writing tables, and the basic source implementations."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, lru_cache
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillworks.sources.paths import SharedPath


@dataclass(frozen=True)
class WriteStats:
    """Row and file counts for a single write. ``files`` is None for database writes."""

    table: str
    rows: int
    files: int | None


class Source(Protocol):
    """A namespace of readable tables."""

    spark: SparkSession

    def table_names(self) -> list[str]:
        """List the tables that currently exist."""

    def read(self, name: str) -> DataFrame:
        """Read a full table with its source schema."""


class WritableNamespace(Source, Protocol):
    """A namespace whose tables can be overwritten."""

    def create(self) -> None:
        """Create the namespace if it does not exist."""

    def replace(self, name: str, df: DataFrame) -> WriteStats:
        """Overwrite a table's data and schema. A failed write leaves the existing table unchanged."""


class ParquetFolder:
    """A directory in which each ``<table>.parquet`` file or subdirectory is a table."""

    SUFFIX = ".parquet"

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = SharedPath(spark, path)

    def table_names(self) -> list[str]:
        return [
            name.removesuffix(self.SUFFIX)
            for name in self.path.names(f"*{self.SUFFIX}")
        ]

    def read(self, name: str) -> DataFrame:
        table_path = self.path / f"{name}{self.SUFFIX}"
        if version := table_path.file_version():
            return self.spark.read.schema(
                _infer_file_schema(self.spark, str(table_path), version)
            ).parquet(str(table_path))
        return self.spark.read.parquet(str(table_path))


@lru_cache(maxsize=256)
def _infer_file_schema(
    spark: SparkSession, path: str, version: tuple[int, int]
) -> StructType:
    """Infer a Parquet file's schema. Inference runs a Spark job, so the result is cached per file version."""
    return spark.read.parquet(path).schema


class CatalogDatabase:
    """The tables and views of one database in Spark's catalog."""

    def __init__(self, spark: SparkSession, database: str):
        self.spark = spark
        self.database = database

    def table_names(self) -> list[str]:
        tables = self.spark.catalog.listTables(self.database)
        return sorted(table.name for table in tables if not table.isTemporary)

    def read(self, name: str) -> DataFrame:
        return self.spark.table(f"{self.database}.{name}")


class SearchPath:
    """An ordered list of sources, such as the marts and the warehouse. Each table resolves to the first match."""

    def __init__(self, sources: Sequence[Source]):
        self.spark = sources[0].spark
        self._sources = sources

    def table_names(self) -> list[str]:
        return sorted(
            {name for source in self._sources for name in source.table_names()}
        )

    def holder_of(self, name: str) -> Source:
        matching_sources = (
            source
            for source in self._sources
            if name.lower() in map(str.lower, source.table_names())
        )
        return next(matching_sources, self._sources[-1])

    def read(self, name: str) -> DataFrame:
        return self.holder_of(name).read(name)


class AliasedSource:
    """A source that maps the library's logical table names to the shop's physical table names.

    ``names`` provides explicit mappings. An unmapped name such as ``raw_orders`` resolves to the table of that name,
    falling back to ``orders``.
    """

    def __init__(self, source: Source, names: Mapping[str, str] | None = None):
        is_aliased = isinstance(source, AliasedSource)
        self.spark = source.spark
        self.source = source.source if is_aliased else source
        self.names = {**(source.names if is_aliased else {}), **(names or {})}

    @cached_property
    def _present(self) -> set[str]:
        return {name.lower() for name in self.table_names()}

    def stored_name(self, name: str) -> str:
        if name in self.names:
            return self.names[name]
        unprefixed_name = name.removeprefix("raw_")
        return (
            unprefixed_name
            if name not in self._present and unprefixed_name in self._present
            else name
        )

    def table_names(self) -> list[str]:
        return self.source.table_names()

    def read(self, name: str) -> DataFrame:
        return self.source.read(self.stored_name(name))


class OverlaySource:
    """A source that overrides some tables with DataFrames, such as cleaned or corrected versions."""

    def __init__(self, source: Source, tables: Mapping[str, DataFrame]):
        self.spark = source.spark
        self._source = source
        self._tables = tables

    def table_names(self) -> list[str]:
        return sorted({*self._source.table_names(), *self._tables})

    def read(self, name: str) -> DataFrame:
        return self._tables[name] if name in self._tables else self._source.read(name)
