"""Versioned Parquet tables with atomic commits.

Spark's overwrite mode deletes a table before writing the new rows, so a failed job leaves nothing to read.
A store never overwrites. New rows are written to a new folder as a *staged version* (see `Store.draft`), which can
be read and validated. `Store.publish` then *commits* by adding a small numbered manifest that lists the current
folders of every table::

    <store>/_published/0000000007.json
    <store>/<table>/<write>/...                see `tillworks.sources.versions`

Readers use the highest-numbered manifest. They see either all tables in a commit or none, together with the
high-water *marks* that track the progress of incremental jobs. A store supports one writer process at a time.
"""

import json
import logging
import threading
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillworks.errors import ConcurrentUpdateError, LoadError, MissingTableError
from tillworks.functions.columns import quoted
from tillworks.operators.sparse import sparse_semi_join
from tillworks.scratch import make_scratch_path
from tillworks.session import (
    map_concurrently,
    run_concurrently,
    enable_skew_join_optimization,
)
from tillworks.sources.namespace import WriteStats
from tillworks.sources.paths import NewFolder, SharedPath
from tillworks.sources.versions import (
    PARTITION_COLUMN,
    REMOVED_BY,
    REMOVED_FROM,
    WRITE_ID_COLUMN,
    Version,
    generation_of,
    build_write_dir_prefix,
)

log = logging.getLogger(__name__)

COMMITS_DIR = "_published"
REMOVALS = "removals"
UNPARTITIONED = "all"
# Compact this many folders of one generation into one folder of the next, which keeps write amplification low.
FOLDERS_PER_GENERATION = 16
# Generation assigned to writes that overwrite whole partitions; appends never reach it.
WHOLE_PARTITIONS = 999


@dataclass(frozen=True)
class StagedVersion:
    """A table version that is written but not yet committed; ``base`` is the version it was derived from."""

    name: str
    version: Version
    base: Version | None
    written: tuple[NewFolder, ...] = ()

    @property
    def changed_partitions(self) -> list[str]:
        """The partitions that this staged version adds, rewrites or removes."""
        old = self.base.folders if self.base else {}
        new = self.version.folders
        return [
            partition
            for partition in old | new
            if old.get(partition) != new.get(partition)
        ]


class Store:
    """A namespace of tables in one folder on shared storage.

    If ``database`` is set, each committed table is also registered as a view in that Spark database for SQL access.
    """

    def __init__(self, spark: SparkSession, path: str, database: str | None = None):
        enable_skew_join_optimization(spark)
        self.spark = spark
        self.path = SharedPath(spark, path)
        self.database = database
        self._lock = threading.RLock()
        self._number = 0
        self._tables: dict[str, Version] = {}
        self._marks: dict[str, int] = {}

    @classmethod
    def scratch(cls, spark: SparkSession, label: str) -> "Store":
        """Return a new, empty store in the session's shared scratch folder."""
        return cls(spark, make_scratch_path(spark, label))

    def create(self) -> None:
        """Create the namespace if it does not exist."""
        (self.path / COMMITS_DIR).make_folder()
        if self.database:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(self.database)}")

    # Reading

    def table_names(self) -> list[str]:
        self._refresh()
        return sorted(self._tables)

    def has(self, name: str) -> bool:
        return self._stored_name(name) in self._tables

    def mark(self, job: str) -> int | None:
        """Return the last load or batch ID committed by ``job``."""
        self._refresh()
        return self._marks.get(job)

    def read(
        self,
        name: str,
        partitions: Collection[str] | None = None,
        with_month: bool = False,
    ) -> DataFrame:
        """Read the current snapshot of a table or of selected partitions; later commits don't affect the result."""
        version = self._version(name)
        return version.only(version.folders_of(partitions)).read(
            self.spark, str(self.path), with_month
        )

    def read_draft(self, staged: StagedVersion) -> DataFrame:
        """Read the table as it would be if ``staged`` were committed."""
        return staged.version.read(self.spark, str(self.path))

    def partitions_of(self, name: str, df: DataFrame) -> list[str]:
        """List the table partitions that ``df`` maps to. Partition counts are bounded, so collecting is safe."""
        partition_by = self._version(name).partition_by
        if partition_by is None:
            return [UNPARTITIONED]
        return [
            str(partition)
            for (partition,) in df.selectExpr(partition_by).distinct().collect()
        ]

    def superseded_folders(self) -> list[str]:
        """List folders that no current table references, for a retention job to delete once readers finish."""
        superseded = []
        for name in self.table_names():
            table = self._tables[name]
            for table_dir, version in (
                (name, table),
                (f"{name}/{REMOVALS}", table.removals),
            ):
                in_use = {
                    segment
                    for folder in (version.folders_of() if version else [])
                    for segment in folder.split("/")
                }
                write_dirs = (self.path / table_dir).names(f"{WRITE_ID_COLUMN}=*")
                superseded += [
                    f"{self.path}/{table_dir}/{write_dir}"
                    for write_dir in write_dirs
                    if write_dir not in in_use
                ]
        return superseded

    # Staging

    def draft(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> StagedVersion:
        """Stage a full table overwrite. ``partition_by`` is an expression from `tillworks.sources.partitioning`."""
        name = self._stored_name(name)
        empty_version = Version(df.schema.toNullable().jsonValue(), partition_by, {})
        base, (version, folder) = self._tables.get(name), self._write(
            name, empty_version, df
        )
        return StagedVersion(name, version, base, (folder,))

    def draft_counted(self, name: str, df: DataFrame) -> tuple[StagedVersion, int]:
        """Stage a full table overwrite, counting the rows as they are written."""
        observation = Observation()
        return (
            self.draft(name, df.observe(observation, F.count("*").alias("rows"))),
            observation.get["rows"],
        )

    def draft_all(
        self,
        tables: Mapping[str, DataFrame],
        partition_by: Mapping[str, str] | None = None,
    ) -> list[StagedVersion]:
        """Stage full overwrites of several tables concurrently."""
        return map_concurrently(
            self.spark,
            lambda name: self.draft(name, tables[name], (partition_by or {}).get(name)),
            tables,
        )

    def draft_append(self, name: str, df: DataFrame) -> StagedVersion:
        """Stage an append of ``df`` to a table."""
        name, base = self._stored_name(name), self._version(name)
        version, folder = self._append(name, base, df)
        return StagedVersion(name, version, base, (folder,))

    def draft_partitions(
        self, name: str, df: DataFrame, partitions: Collection[str]
    ) -> StagedVersion:
        """Stage an overwrite of the given ``partitions`` with ``df``."""
        name, base = self._stored_name(name), self._version(name)
        retained_version = base.without(base.folders_of(partitions))
        version, folder = self._write(
            name, retained_version, df.to(StructType.fromJson(base.schema))
        )
        return StagedVersion(name, version, base, (folder,))

    def draft_merge(
        self,
        name: str,
        df: DataFrame,
        key_columns: Sequence[str],
        replacing: DataFrame | None = None,
        partitions: Collection[str] | None = None,
    ) -> StagedVersion:
        """Stage an upsert: delete the rows whose keys are in ``replacing`` (default: ``df``) and insert ``df``.

        Only ``df`` and tombstones for the matched keys are written. Keys are looked up in ``partitions``, by default
        those that ``replacing`` maps to. A table's merge key cannot change until the table is compacted.
        """
        name, base = self._stored_name(name), self._version(name)
        delete_keys_df = df if replacing is None else replacing
        commit_id = self._number + 1

        def write_tombstones() -> tuple[Version, NewFolder]:
            existing_df = self.read(
                name,
                (
                    self.partitions_of(name, delete_keys_df)
                    if partitions is None
                    else partitions
                ),
            )
            tombstones_df = sparse_semi_join(
                existing_df, delete_keys_df, *key_columns
            ).selectExpr(
                *key_columns,
                f"{commit_id} AS {REMOVED_BY}",
                f"{base.partition_by or 0} AS {REMOVED_FROM}",
            )
            empty_version = Version(
                tombstones_df.schema.toNullable().jsonValue(),
                base.partition_by and REMOVED_FROM,
                {},
            )
            if base.removals and base.removals.columns != empty_version.columns:
                raise LoadError(name, "it was merged by another key; compact it first")
            return self._append(
                f"{name}/{REMOVALS}",
                base.removals or empty_version,
                tombstones_df.distinct(),
            )

        (version, data_folder), (tombstones, tombstone_folder) = run_concurrently(
            self.spark,
            lambda: self._append(
                name, base, df, dropping=delete_keys_df.select(*key_columns)
            ),
            write_tombstones,
        )
        return StagedVersion(
            name,
            replace(version, removals=tombstones if tombstones.folders else None),
            base,
            (data_folder, tombstone_folder),
        )

    def discard(self, staged: StagedVersion) -> None:
        """Delete the files of a staged version that will not be committed."""
        for folder in staged.written:
            folder.remove()

    # Committing

    def publish(
        self, *staged_versions: StagedVersion, marks: Mapping[str, int] | None = None
    ) -> None:
        """Atomically commit all ``staged_versions`` and ``marks``."""
        with self._lock:
            self._refresh()
            conflicts = [
                staged.name
                for staged in staged_versions
                if self._tables.get(staged.name) != staged.base
            ]
            if conflicts:
                raise ConcurrentUpdateError(
                    f"{', '.join(conflicts)} changed in {self.path} since drafting"
                )
            tables = self._tables | {
                staged.name: staged.version for staged in staged_versions
            }
            marks = {**self._marks, **(marks or {})}
            manifest = {
                "tables": {name: asdict(version) for name, version in tables.items()},
                "marks": marks,
            }
            if not self._publication(self._number + 1).create_text(
                json.dumps(manifest)
            ):
                raise ConcurrentUpdateError(
                    f"Another process is publishing to {self.path}"
                )
            self._number, self._tables, self._marks = self._number + 1, tables, marks
        for staged in staged_versions:
            log.info("Published %s in %s", staged.name, self.path)
            if self.database:
                self._point_view(staged)

    def materialize(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Atomically overwrite a table's data and schema, and return the stored copy."""
        staged = self.draft(name, df, partition_by)
        self.publish(staged)
        return self.read_draft(staged)

    def replace(self, name: str, df: DataFrame) -> WriteStats:
        """Atomically overwrite a table's data and schema, and return the row and file counts."""
        staged, row_count = self.draft_counted(name, df)
        self.publish(staged)
        return WriteStats(name, row_count, len(staged.written[0].names("*.parquet")))

    def compact(self, name: str) -> None:
        """Rewrite partitions fragmented by appends and merges, applying their tombstones."""
        if partitions := self._version(name).untidy_partitions():
            self.publish(
                self.draft_partitions(name, self.read(name, partitions), partitions)
            )

    def create_table(
        self, name: str, schema: StructType, partition_by: str | None = None
    ) -> None:
        """Create an empty table if it does not exist."""
        if not self.has(name):
            empty_version = Version(schema.toNullable().jsonValue(), partition_by, {})
            self.publish(StagedVersion(name, empty_version, base=None))

    def _publication(self, commit_id: int) -> SharedPath:
        return self.path / f"{COMMITS_DIR}/{commit_id:010d}.json"

    def _refresh(self) -> None:
        """Load the latest commit, using exponential search to stay fast as the commit log grows."""
        with self._lock:
            latest_commit_id, stride = self._number, 1
            while stride:
                if self._publication(latest_commit_id + stride).exists():
                    latest_commit_id, stride = latest_commit_id + stride, stride * 2
                else:
                    stride //= 2
            if latest_commit_id > self._number:
                manifest = json.loads(self._publication(latest_commit_id).read_text())
                self._tables = {
                    name: Version.from_json(fields)
                    for name, fields in manifest["tables"].items()
                }
                self._marks, self._number = manifest["marks"], latest_commit_id

    def _stored_name(self, name: str) -> str:
        """Resolve a table name by exact match, falling back to a case-insensitive match as in SQL."""
        self._refresh()
        return (
            name
            if name in self._tables
            else {table_name.lower(): table_name for table_name in self._tables}.get(
                name.lower(), name
            )
        )

    def _version(self, name: str) -> Version:
        if not self.has(name):
            raise MissingTableError(f"No table {name} in {self.path}")
        return self._tables[self._stored_name(name)]

    def _append(
        self,
        table_dir: str,
        version: Version,
        df: DataFrame,
        dropping: DataFrame | None = None,
    ) -> tuple[Version, NewFolder]:
        """Append ``df`` and compact accumulated folders into the same write, omitting their keys in ``dropping``."""
        df = df.to(StructType.fromJson(version.schema))
        fragments = version.fragments(FOLDERS_PER_GENERATION)
        if fragments:
            fragments_df = version.only(fragments).read(self.spark, str(self.path))
            df = df.unionByName(
                fragments_df
                if dropping is None
                else fragments_df.join(dropping, dropping.columns, "anti")
            )
        generation = max(map(generation_of, fragments), default=-1) + 1
        return self._write(table_dir, version.without(fragments), df, generation)

    def _write(
        self,
        table_dir: str,
        base: Version,
        df: DataFrame,
        generation: int = WHOLE_PARTITIONS,
    ) -> tuple[Version, NewFolder]:
        """Write ``df`` to a new folder in ``table_dir``; return ``base`` extended with it, and the folder itself."""
        if base.partition_by:
            # Rebalancing coalesces small partitions into few files and splits a skewed one across many tasks.
            df = df.withColumn(PARTITION_COLUMN, F.expr(base.partition_by)).hint(
                "rebalance", PARTITION_COLUMN
            )
        folder = (self.path / table_dir).new_folder(
            build_write_dir_prefix(self._number + 1, generation)
        )
        try:
            df.write.parquet(
                str(folder), partitionBy=PARTITION_COLUMN if base.partition_by else None
            )
        except Exception as error:
            folder.remove()
            raise LoadError(table_dir, "writing its files failed") from error

        if base.partition_by:
            subdirs = folder.names(f"{PARTITION_COLUMN}=*")
            new_folders = {
                subdir.removeprefix(
                    f"{PARTITION_COLUMN}="
                ): f"{table_dir}/{folder.name}/{subdir}"
                for subdir in subdirs
            }
        else:
            new_folders = {UNPARTITIONED: f"{table_dir}/{folder.name}"}
        updated_folders = {
            partition: [*base.folders_of([partition]), path]
            for partition, path in new_folders.items()
        }
        return replace(base, folders=base.folders | updated_folders), folder

    def _point_view(self, staged: StagedVersion) -> None:
        self.create()
        query = staged.version.as_sql(str(self.path), with_month=True)
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {quoted(self.database)}.{quoted(staged.name)} AS {query}"
        )
