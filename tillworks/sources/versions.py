"""Table versions: the Parquet folders that make up a table snapshot, and how to read them.

Each write has its own folder, named so that Spark discovers the write ID and partition as columns::

    <table>/_write=<commit_id>-<generation>-<random>/[_part=<number>/]*.parquet

Upserts are merge-on-read. A merge appends its rows and records the replaced keys in a small table of *tombstones*
(`Version.removals`), which mask rows from earlier writes until the partition is compacted.
"""

from collections import defaultdict
from collections.abc import Collection
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillworks.functions.columns import literal, quoted
from tillworks.sources.partitioning import partition_by_month, partition_to_month_start

WRITE_ID_COLUMN = "_write"
PARTITION_COLUMN = "_part"
# In addition to the key, a tombstone stores the commit that created it and the deleted row's partition.
REMOVED_BY = "_removed_by"
REMOVED_FROM = "_removed_from"


def build_write_dir_prefix(commit_id: int, generation: int) -> str:
    """Return the name prefix of a write's folder. ``generation`` counts how often its oldest rows were compacted."""
    return f"{WRITE_ID_COLUMN}={commit_id:010}-{generation}-"


def generation_of(folder: str) -> int:
    return int(folder.rpartition(f"{WRITE_ID_COLUMN}=")[2].split("-")[1])


@dataclass(frozen=True)
class Version:
    """A table snapshot: its schema, partition expression, folders per partition and tombstones."""

    schema: dict
    partition_by: str | None
    folders: dict[str, list[str]]
    removals: "Version | None" = None

    @classmethod
    def from_json(cls, fields: dict) -> "Version":
        return cls(
            **{
                **fields,
                "removals": fields.get("removals")
                and cls.from_json(fields["removals"]),
            }
        )

    @property
    def columns(self) -> list[str]:
        return [field["name"] for field in self.schema["fields"]]

    def folders_of(self, partitions: Collection[str] | None = None) -> list[str]:
        """List the folders of the given partitions, or of all partitions by default."""
        selected_partitions = (
            self.folders if partitions is None else dict.fromkeys(partitions)
        )
        return [
            folder
            for partition in selected_partitions
            for folder in self.folders.get(partition, [])
        ]

    def only(self, folders: Collection[str]) -> "Version":
        """Return a copy restricted to ``folders`` and the tombstones for their partitions."""
        selected_folders = set(folders)
        retained = {
            partition: [path for path in paths if path in selected_folders]
            for partition, paths in self.folders.items()
        }
        retained = {partition: paths for partition, paths in retained.items() if paths}
        tombstone_folders = self.removals.folders_of(retained) if self.removals else []
        return replace(
            self,
            folders=retained,
            removals=(
                self.removals.only(tombstone_folders) if tombstone_folders else None
            ),
        )

    def without(self, folders: Collection[str]) -> "Version":
        return self.only(set(self.folders_of()) - set(folders))

    def untidy_partitions(self) -> list[str]:
        """List the partitions that need compaction because they have tombstones or span multiple folders."""
        tombstone_folders = self.removals.folders if self.removals else {}
        return [
            partition
            for partition, paths in self.folders.items()
            if len(paths) > 1 or partition in tombstone_folders
        ]

    def fragments(self, min_folders: int) -> list[str]:
        """List the folders in every (partition, generation) group that has at least ``min_folders`` folders."""
        folder_groups = defaultdict(list)
        for partition, paths in self.folders.items():
            for folder in paths:
                folder_groups[partition, generation_of(folder)].append(folder)
        return [
            folder
            for folders in folder_groups.values()
            if len(folders) >= min_folders
            for folder in folders
        ]

    def read(
        self, spark: SparkSession, root: str, with_month: bool = False
    ) -> DataFrame:
        """Read this version with tombstones applied, optionally including the month partition column."""
        if not self.folders:
            return spark.sql(self.as_sql(root, with_month))
        schema = StructType.fromJson(self.schema).add(WRITE_ID_COLUMN, "string")
        paths = [f"{root}/{folder}" for folder in self.folders_of()]
        df = (
            spark.read.schema(schema)
            .option("basePath", self._table_folder(root))
            .parquet(*paths)
        )
        if self.removals:
            tombstones_df = self.removals.read(spark, root).alias("removed")
            df = df.alias("stored").join(
                tombstones_df, F.expr(self._is_removed()), "left_anti"
            )
        return df.selectExpr(
            *map(quoted, self.columns),
            *self._month_column(with_month, PARTITION_COLUMN),
        )

    def as_sql(self, root: str, with_month: bool = False) -> str:
        """Return the SQL equivalent of `read`, for use in a view definition."""
        if not self.folders:
            fields = StructType.fromJson(self.schema)
            columns = [
                f"CAST(NULL AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
                for field in fields
            ]
            return f"SELECT {', '.join(columns + self._month_column(with_month, '0'))} WHERE false"
        columns = ", ".join(
            [
                *map(quoted, self.columns),
                *self._month_column(with_month, PARTITION_COLUMN),
            ]
        )
        path_glob = quoted(f"{root}/{{{','.join(self.folders_of())}}}")
        query = f"SELECT {columns} FROM parquet.{path_glob} WITH (basePath {literal(self._table_folder(root))}) AS stored"
        if self.removals:
            query += f" ANTI JOIN ({self.removals.as_sql(root)}) AS removed ON {self._is_removed()}"
        return query

    def _month_column(self, with_month: bool, partition_expr: str) -> list[str]:
        """Optionally expose ``x_month`` for a table partitioned by the month of ``x``, to enable partition pruning."""
        date_columns = (
            name
            for name in self.columns
            if with_month and self.partition_by == partition_by_month(name)
        )
        return [
            f"{partition_to_month_start(partition_expr)} AS {quoted(f'{name}_month')}"
            for name in date_columns
        ]

    def _table_folder(self, root: str) -> str:
        return f"{root}/{self.folders_of()[0].rpartition(f'/{WRITE_ID_COLUMN}=')[0]}"

    def _is_removed(self) -> str:
        key_columns = (
            quoted(name)
            for name in self.removals.columns
            if name not in (REMOVED_BY, REMOVED_FROM)
        )
        predates_tombstone = f"int(substring_index(stored.{WRITE_ID_COLUMN}, '-', 1)) < removed.{REMOVED_BY}"
        return " AND ".join(
            [
                *(f"stored.{name} = removed.{name}" for name in key_columns),
                predates_tombstone,
            ]
        )
