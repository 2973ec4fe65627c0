"""Resolve location strings to sources and write targets.

JDBC options are read from environment variables to keep passwords off the command line:
``TILLWORKS_SOURCE_USER``, ``TILLWORKS_SOURCE_PASSWORD``, ``TILLWORKS_SOURCE_SCHEMA`` and so on for any of Spark's
JDBC options. Write targets use the ``TILLWORKS_TARGET_`` prefix.
"""

import os
from collections.abc import Mapping

from pyspark.sql import SparkSession

from tillworks.sources.jdbc import JdbcDatabase
from tillworks.sources.namespace import (
    CatalogDatabase,
    ParquetFolder,
    SearchPath,
    AliasedSource,
    Source,
    WritableNamespace,
)
from tillworks.sources.paths import SharedPath
from tillworks.sources.store import COMMITS_DIR, Store

JDBC_PREFIX = "jdbc:"
CATALOG_PREFIX = "catalog:"


def open_source(spark: SparkSession, location: str) -> Source:
    """Open a JDBC URL, ``catalog:<database>``, a store or a directory of Parquet tables for reading.

    A comma-separated list of non-JDBC locations is searched in order.
    """
    location = str(location)
    if location.startswith(JDBC_PREFIX):
        return _open_jdbc_database(spark, location, "TILLWORKS_SOURCE_")
    if "," in location:
        return SearchPath([open_source(spark, part) for part in location.split(",")])
    if location.startswith(CATALOG_PREFIX):
        return CatalogDatabase(spark, location.removeprefix(CATALOG_PREFIX))
    if SharedPath(spark, f"{location}/{COMMITS_DIR}").exists():
        return Store(spark, location)
    return ParquetFolder(spark, location)


def open_raw(
    spark: SparkSession, location: str, aliases: Mapping[str, str] | None = None
) -> AliasedSource:
    """Open a source whose tables are read by the library's logical table names."""
    return AliasedSource(open_source(spark, location), aliases)


def open_write_target(
    spark: SparkSession, location: str, schema: str | None = None
) -> WritableNamespace:
    """Open a JDBC URL (using ``schema`` if given) or a store directory for writing."""
    if location.startswith(JDBC_PREFIX):
        return _open_jdbc_database(spark, location, "TILLWORKS_TARGET_", schema)
    return Store(spark, location)


def _open_jdbc_database(
    spark: SparkSession, url: str, env_prefix: str, schema: str | None = None
) -> JdbcDatabase:
    options = {
        name.removeprefix(env_prefix).lower(): os.environ[name]
        for name in os.environ
        if name.startswith(env_prefix)
    }
    default_schema = options.pop("schema", None)
    return JdbcDatabase(spark, url, schema or default_schema, options)
