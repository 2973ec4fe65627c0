"""Tests for JDBC reads and writes, using an in-memory Derby database embedded in the Spark JVM."""

import uuid
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.support import collect_sorted_rows
from tillworks.errors import LoadError
from tillworks.plans.replication import load_warehouse
from tillworks.session import create_local_dataframe
from tillworks.sources.jdbc import JdbcDatabase
from tillworks.sources.locations import open_source
from tillworks.sources.schemas import ID, TEXT_TYPE, Table
from tillworks.sources.store import Store


@pytest.fixture
def database(spark):
    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    database = JdbcDatabase(spark, url, "shop", connections=4, rows_per_connection=10)
    database.create()
    return database


def test_replace_overwrites_schema_and_round_trips_values_and_types(spark, database):
    values = [
        (1, datetime(2025, 3, 9, 2, 30, 0, 123456), Decimal("-0.01"), "é🎁"),
        (2**62, None, None, None),
    ]
    df = create_local_dataframe(
        spark, values, "id long, at timestamp_ntz, amount decimal(12,2), note string"
    )
    database.replace("Mixed Case", spark.range(3))
    database.create()
    assert database.replace("Mixed Case", df).rows == 2
    assert database.read("Mixed Case").dtypes == df.dtypes
    assert collect_sorted_rows(database.read("mixed case")) == values


def test_partitioned_read_is_complete_and_balanced_with_outlier_null_and_duplicate_ids(
    spark, database
):
    ids = [*range(200), -(2**63), 9 * 10**9, 2**63 - 1, None, None, 7, 7]
    df = create_local_dataframe(spark, [(value,) for value in ids], "id long")
    database.replace("t", df)
    partition_sizes = [
        size
        for _, size in database.read("t")
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert collect_sorted_rows(database.read("t")) == collect_sorted_rows(df)
    assert len(partition_sizes) == 4 and max(partition_sizes) < 70


def test_failed_write_preserves_existing_table(spark, database):
    database.replace("t", spark.range(3))
    failing_df = spark.range(50).select(
        F.when(F.col("id") < 49, F.col("id"))
        .otherwise(F.raise_error("lost"))
        .alias("id")
    )
    with pytest.raises(LoadError):
        database.replace("t", failing_df)
    assert (database.table_names(), database.read("t").count()) == (["t"], 3)


def test_duplicate_rows_from_task_retry_are_not_published(spark, database, monkeypatch):
    database.replace("t", spark.range(3))
    original_write = DataFrameWriter.jdbc

    def write_twice(writer, url, table, properties):
        for _ in range(2):
            original_write(writer, url, table, "append", properties)

    monkeypatch.setattr(DataFrameWriter, "jdbc", write_twice)
    with pytest.raises(LoadError) as exc_info:
        database.replace("t", spark.range(5))
    assert "5 rows were sent but 10 arrived" in str(exc_info.value.__cause__)
    assert database.read("t").count() == 3


def test_tables_are_discovered_and_copied_even_when_empty(
    spark, database, tmp_path, monkeypatch
):
    database.replace("empty", spark.range(0))
    database.replace(
        "notes", create_local_dataframe(spark, [("no integer column",)], "note string")
    )
    monkeypatch.setenv("TILLWORKS_SOURCE_SCHEMA", "shop")
    loads = load_warehouse(
        open_source(spark, database.url), Store(spark, str(tmp_path))
    )
    assert [(load.table, load.rows) for load in loads] == [("EMPTY", 0), ("NOTES", 1)]


def test_refill_preserves_existing_rows_on_constraint_violation(spark, database):
    database.declare(Table("notes", {"id": ID, "note": TEXT_TYPE}, key=("id",)))
    database.refill(
        "notes",
        create_local_dataframe(
            spark, [("old", 1, 0)], "note string, id long, extra int"
        ),
    )
    with pytest.raises(LoadError):
        database.refill(
            "notes",
            create_local_dataframe(spark, [(2, "a"), (2, "b")], "id long, note string"),
        )
    assert collect_sorted_rows(database.read("notes")) == [(1, "old")]


def test_table_swap_uses_single_rename_when_ddl_autocommits(spark):
    statements = JdbcDatabase(spark, "jdbc:mysql://db.invalid/shop")._swap_statements(
        "new", "t", replaces=True
    )
    assert statements == [
        "RENAME TABLE `t` TO `new_old`, `new` TO `t`",
        "DROP TABLE `new_old`",
    ]
