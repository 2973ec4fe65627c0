"""Parallel reads and writes of relational database tables over JDBC."""

import math
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import closing, contextmanager
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, DecimalType, IntegralType, VarcharType

from tillworks.errors import LoadError
from tillworks.sources.namespace import WriteStats
from tillworks.sources.schemas import Table

DEFAULT_OPTIONS = {
    "preferTimestampNTZ": "true",
    "fetchsize": "10000",
    "batchsize": "10000",
}
STAGING_TABLE_PREFIX = "tillworks_incoming_"

# Renaming a table is not standard SQL. Most databases, including PostgreSQL, accept the default syntax.
DEFAULT_RENAME_SQL = "ALTER TABLE {table} RENAME TO {name}"
RENAME_SQL_BY_DIALECT = {"derby": "RENAME TABLE {table} TO {name}"}
# These dialects implicitly commit each DDL statement, but can rename several tables in a single statement.
IMPLICIT_COMMIT_DIALECTS = ("mariadb", "mysql")


class JdbcDatabase:
    """A database schema accessed over JDBC. Uses the connection's default schema if none is given.

    ``options`` are Spark's JDBC options, such as ``user`` and ``password``. To limit database load, each table
    transfer uses at most ``connections`` connections. Reads use fewer if each would fetch fewer than
    ``rows_per_connection`` rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        schema: str | None = None,
        options: Mapping[str, str] | None = None,
        connections: int = 8,
        rows_per_connection: int = 100_000,
    ):
        self.spark = spark
        self.url = url
        self.schema = schema
        self.options = {**DEFAULT_OPTIONS, **(options or {})}
        self.connections = connections
        self.rows_per_connection = rows_per_connection
        self._product = url.split(":")[1]
        self._dialect = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url)

    def create(self) -> None:
        """Create the schema if it does not exist."""
        if self.schema is None:
            return
        with self._transaction() as connection:
            metadata = connection.getMetaData()
            existing_schemas = {
                row[0]
                for row in _fetch_rows(metadata.getSchemas(), 1)
                + _fetch_rows(metadata.getCatalogs(), 1)
            }
            if self.schema not in existing_schemas:
                _execute(connection, f"CREATE SCHEMA {self._quoted(self.schema)}")

    def table_names(self) -> list[str]:
        with self._transaction() as connection:
            schema = self.schema or connection.getSchema()
            supports_schemas = (
                connection.getMetaData().supportsSchemasInTableDefinitions()
            )
            database = (
                connection.getCatalog()
                if supports_schemas or schema is None
                else schema
            )
            tables = _fetch_rows(
                connection.getMetaData().getTables(database, schema, "%", None), 4
            )
        return sorted(
            name
            for _, table_schema, name, table_type in tables
            if table_type == "TABLE"
            and table_schema in (schema, None)
            and not name.startswith(STAGING_TABLE_PREFIX)
        )

    def read(self, name: str) -> DataFrame:
        """Read a table with its source schema, partitioning the read on its first integer column."""
        table = self._qualified(self._stored_name(name))
        unpartitioned_df = self.spark.read.jdbc(
            self.url, table, properties=self.options
        )
        partition_col = next(
            (
                field.name
                for field in unpartitioned_df.schema
                if _is_integer_type(field.dataType)
            ),
            None,
        )
        boundaries = (
            self._cuts(table, self._quoted(partition_col)) if partition_col else []
        )
        if not boundaries:
            return unpartitioned_df
        partition_col = self._quoted(partition_col)
        predicates = [
            f"{partition_col} < {boundaries[0]} OR {partition_col} IS NULL",
            *(
                f"{partition_col} >= {lower} AND {partition_col} < {upper}"
                for lower, upper in pairwise(boundaries)
            ),
            f"{partition_col} >= {boundaries[-1]}",
        ]
        return self.spark.read.jdbc(
            self.url, table, predicates=predicates, properties=self.options
        )

    def replace(self, name: str, df: DataFrame) -> WriteStats:
        """Overwrite a table's data and schema. A failed write leaves the existing table unchanged."""
        table_exists = name in self.table_names()
        return self._load(
            name,
            df,
            lambda staging_table: self._swap_statements(
                staging_table, name, table_exists
            ),
        )

    def declare(self, table: Table) -> None:
        """Create a table with its column types, NOT NULL constraints and primary key, if it does not exist."""
        if self._stored_name(table.name) in self.table_names():
            return
        not_null_columns = {*table.key, *table.required}
        column_defs = [
            f"{self._quoted(name)} {self._type_name(data_type)}{' NOT NULL' if name in not_null_columns else ''}"
            for name, data_type in table.columns.items()
        ]
        primary_key_clause = f"PRIMARY KEY ({', '.join(map(self._quoted, table.key))})"
        with self._transaction() as connection:
            _execute(
                connection,
                f"CREATE TABLE {self._qualified(table.name)} ({', '.join([*column_defs, primary_key_clause])})",
            )

    def declaration(self, name: str) -> tuple[list[str], list[str]]:
        """Return a table's primary key columns, in key order, and its NOT NULL columns."""
        table_identifier = None, self.schema, self._stored_name(name)
        with self._transaction() as connection:
            primary_key = sorted(
                _fetch_rows(
                    connection.getMetaData().getPrimaryKeys(*table_identifier), 5
                ),
                key=lambda row: int(row[4]),
            )
            columns = _fetch_rows(
                connection.getMetaData().getColumns(*table_identifier, "%"), 18
            )
        return [row[3] for row in primary_key], [
            row[3] for row in columns if row[17] == "NO"
        ]

    def refill(self, name: str, df: DataFrame) -> WriteStats:
        """Replace a table's rows in one transaction, matching columns by name and preserving keys, types and grants."""
        table = self._qualified(self._stored_name(name))
        columns = self.spark.read.jdbc(self.url, table, properties=self.options).columns
        column_list = ", ".join(map(self._quoted, columns))

        def build_statements(staging_table: str) -> list[str]:
            insert_sql = f"INSERT INTO {table} ({column_list}) SELECT {column_list} FROM {self._qualified(staging_table)}"
            return [f"DELETE FROM {table}", insert_sql]

        return self._load(name, df.select(*columns), build_statements)

    def _load(
        self, name: str, df: DataFrame, build_statements: Callable[[str], list[str]]
    ) -> WriteStats:
        """Write ``df`` to a staging table, then execute the SQL that ``build_statements`` returns for that table.

        Each task commits independently, so a lost executor can cause missing rows, or duplicates once its task is
        retried. The staging table is therefore used only if its row count matches that of ``df``.
        """
        staging_table = STAGING_TABLE_PREFIX + uuid.uuid4().hex
        options = {**self.options, "numPartitions": str(self.connections)}
        try:
            expected_count = df.count()
            df.write.jdbc(self.url, self._qualified(staging_table), properties=options)
            with self._transaction() as connection:
                (actual_count,) = _query_integers(
                    connection, ["COUNT(*)"], self._qualified(staging_table)
                )
                if actual_count != expected_count:
                    raise LoadError(
                        name,
                        f"{expected_count} rows were sent but {actual_count} arrived",
                    )
                for statement in build_statements(staging_table):
                    _execute(connection, statement)
        except Exception as error:
            raise LoadError(name, "writing to the database failed") from error
        finally:
            self._drop_incoming(staging_table)
        return WriteStats(name, expected_count, files=None)

    def _type_name(self, data_type: DataType) -> str:
        if isinstance(data_type, VarcharType):
            # Derby measures length in UTF-16 code units, and a character may need two.
            return (
                f"VARCHAR({data_type.length * (2 if self._product == 'derby' else 1)})"
            )
        jvm_sql = self.spark._jvm.org.apache.spark.sql
        jvm_type = jvm_sql.types.DataType.fromJson(data_type.json())
        return jvm_sql.execution.datasources.jdbc.JdbcUtils.getJdbcType(
            jvm_type, self._dialect
        ).databaseTypeDefinition()

    def _stored_name(self, name: str) -> str:
        """Resolve a table name, preferring an exact match over a case-insensitive one."""
        matches = [
            stored_name
            for stored_name in self.table_names()
            if stored_name.lower() == name.lower()
        ]
        return name if name in matches or not matches else matches[0]

    def _swap_statements(
        self, staging_table: str, name: str, replaces: bool
    ) -> list[str]:
        staging = self._qualified(staging_table)
        target = self._qualified(name)
        if self._product not in IMPLICIT_COMMIT_DIALECTS:
            rename_sql = RENAME_SQL_BY_DIALECT.get(
                self._product, DEFAULT_RENAME_SQL
            ).format(table=staging, name=self._quoted(name))
            return [f"DROP TABLE {target}", rename_sql] if replaces else [rename_sql]
        if not replaces:
            return [f"RENAME TABLE {staging} TO {target}"]
        backup = self._qualified(f"{staging_table}_old")
        return [
            f"RENAME TABLE {target} TO {backup}, {staging} TO {target}",
            f"DROP TABLE {backup}",
        ]

    def _drop_incoming(self, staging_table: str) -> None:
        with self._transaction() as connection:
            if _fetch_rows(
                connection.getMetaData().getTables(None, None, staging_table, None), 1
            ):
                _execute(connection, f"DROP TABLE {self._qualified(staging_table)}")

    def _cuts(self, table: str, key: str) -> list[int]:
        """Compute key boundaries that split a table into partitions of similar size.

        With equal strides between the minimum and maximum, a single outlier id would put almost all rows in one
        partition. Instead, ranges are bisected until each is small enough, then adjacent ranges are merged.
        """
        with self._transaction() as connection:
            min_key, max_key, row_count = _query_integers(
                connection, [f"MIN({key})", f"MAX({key})", f"COUNT({key})"], table
            )
            rows_per_partition = max(
                self.rows_per_connection, math.ceil(row_count / self.connections)
            )
            key_ranges = list(
                _split_key_ranges(
                    connection,
                    table,
                    key,
                    min_key,
                    max_key,
                    row_count,
                    rows_per_partition * 1.25,
                )
            )
        lower_bounds, cumulative_rows = {}, 0
        for start_key, range_rows in key_ranges:
            lower_bounds.setdefault(
                (cumulative_rows + range_rows // 2) // rows_per_partition, start_key
            )
            cumulative_rows += range_rows
        return list(lower_bounds.values())[1:]

    def _quoted(self, name: str) -> str:
        return self._dialect.quoteIdentifier(name)

    def _qualified(self, name: str) -> str:
        return ".".join(self._quoted(part) for part in (self.schema, name) if part)

    @contextmanager
    def _transaction(self):
        """Open a transaction through Spark's JDBC connection factory, for statements that transfer no table rows."""
        jvm = self.spark._jvm
        jdbc_options = jvm.org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions(
            self.url, "unused", jvm.PythonUtils.toScalaMap(self.options)
        )
        with closing(
            self._dialect.createConnectionFactory(jdbc_options).apply(-1)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection
            except Exception:
                connection.rollback()
                raise
            connection.commit()


def _is_integer_type(data_type: DataType) -> bool:
    return isinstance(data_type, IntegralType) or (
        isinstance(data_type, DecimalType) and data_type.scale == 0
    )


def _split_key_ranges(
    connection,
    table: str,
    key: str,
    min_key: int,
    max_key: int,
    row_count: int,
    max_rows: float,
) -> Iterator[tuple[int, int]]:
    """Yield the start key and row count of consecutive ranges, each with at most ``max_rows`` rows or a single key."""
    if row_count <= max_rows or min_key == max_key:
        yield min_key, row_count
        return
    midpoint = (min_key + max_key) // 2
    lower_expr = f"CASE WHEN {key} <= {midpoint} THEN {key} END"
    upper_expr = f"CASE WHEN {key} > {midpoint} THEN {key} END"
    from_clause = f"{table} WHERE {key} BETWEEN {min_key} AND {max_key}"
    lower_max, lower_count, upper_min = _query_integers(
        connection,
        [f"MAX({lower_expr})", f"COUNT({lower_expr})", f"MIN({upper_expr})"],
        from_clause,
    )
    if lower_max is not None:
        yield from _split_key_ranges(
            connection, table, key, min_key, lower_max, lower_count, max_rows
        )
    if upper_min is not None:
        yield from _split_key_ranges(
            connection,
            table,
            key,
            upper_min,
            max_key,
            row_count - lower_count,
            max_rows,
        )


def _execute(connection, sql: str) -> None:
    with closing(connection.createStatement()) as statement:
        statement.execute(sql)


def _query_integers(
    connection, aggregates: list[str], from_clause: str
) -> list[int | None]:
    with closing(connection.createStatement()) as statement:
        [values] = _fetch_rows(
            statement.executeQuery(
                f"SELECT {', '.join(aggregates)} FROM {from_clause}"
            ),
            len(aggregates),
        )
    return [None if value is None else int(value) for value in values]


def _fetch_rows(result_set, num_columns: int) -> list[tuple]:
    """Fetch the first ``num_columns`` columns of a metadata or aggregate result set as strings."""
    with closing(result_set):
        rows = []
        while result_set.next():
            rows.append(
                tuple(result_set.getString(index + 1) for index in range(num_columns))
            )
        return rows
