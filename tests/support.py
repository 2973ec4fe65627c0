"""Test helpers for building small input tables and comparing results against DuckDB."""

import atexit
import math
from datetime import datetime
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from tillworks.portable_sql import inline_shared_views
from tillworks.sources.schemas import ORDER_ITEM_CHANGES, PRODUCT_CHANGES, RAW_TABLES

TABLES = {
    table.name: table for table in (*RAW_TABLES, ORDER_ITEM_CHANGES, PRODUCT_CHANGES)
}
DEFAULT_TIMESTAMP = "2025-01-15 12:00"


def parse_timestamp(time: str | datetime | None) -> datetime | None:
    return datetime.fromisoformat(time) if isinstance(time, str) else time


def product(product_id, name=None, launched="2020-01-01"):
    return {
        "product_id": product_id,
        "product_name": name or f"Product {product_id}",
        "created_at": parse_timestamp(launched),
    }


def make_order(
    order_id,
    user_id=None,
    headline=None,
    time=DEFAULT_TIMESTAMP,
    price=10.0,
    session=None,
):
    return {
        "order_id": order_id,
        "created_at": parse_timestamp(time),
        "website_session_id": session,
        "user_id": user_id,
        "primary_product_id": headline,
        "items_purchased": 1,
        "price_usd": price,
        "cogs_usd": 4.0,
    }


def line(
    line_id,
    order_id,
    product_id,
    price=10.0,
    time=DEFAULT_TIMESTAMP,
    primary=1,
    cost=4.0,
):
    return {
        "order_item_id": line_id,
        "created_at": parse_timestamp(time),
        "order_id": order_id,
        "product_id": product_id,
        "is_primary_item": primary,
        "price_usd": price,
        "cogs_usd": cost,
    }


def make_refund(refund_id, line_id, amount, time=DEFAULT_TIMESTAMP):
    return {
        "order_item_refund_id": refund_id,
        "order_item_id": line_id,
        "refund_amount_usd": amount,
        "created_at": parse_timestamp(time),
    }


def make_pageview(pageview_id, session, time, url="/"):
    return {
        "website_pageview_id": pageview_id,
        "website_session_id": session,
        "pageview_url": url,
        "created_at": parse_timestamp(time),
    }


def change(change_id, day, payload, is_deleted=False):
    return {
        "change_id": change_id,
        "changed_at": datetime(2026, 4, day),
        "is_deleted": is_deleted,
        **payload,
    }


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(TABLES[name].schema))


def make_dataframe(spark, name: str, rows: list[dict]) -> DataFrame:
    """Build a DataFrame with the schema of the raw table ``name``; omitted columns are null."""
    return spark.createDataFrame(make_arrow_table(name, rows), TABLES[name].schema)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write every source table to ``folder`` as Parquet; tables that are not provided are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


@cache
def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """Return a cached in-memory DuckDB connection loaded with the source tables in ``folder``."""
    connection = duckdb.connect()
    atexit.register(connection.close)
    for name in TABLES:
        connection.execute(f"CREATE TABLE {name} AS FROM '{folder}/{name}.parquet'")
    return connection


def run_duckdb_query(folder: str, query: str) -> list[tuple]:
    """Run a DuckDB query that may reference the shared views."""
    return duck(folder).execute(inline_shared_views(query)).fetchall()


def sort_rows(rows) -> list[tuple]:
    """Sort rows with nulls last, excluding floats from the sort key because their last digits may differ."""

    def sort_key(row):
        return [(value is None, value) for value in row if not isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns of a DataFrame (all by default) in a deterministic order."""
    return sort_rows(df.select(*columns or df.columns).collect())


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain("formatted")``."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def assert_rows_equal(actual, expected) -> None:
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert all(
            _values_match(a, b) for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} is not {expected_row}"


def _values_match(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-8, abs_tol=1e-12) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def assert_matches_sql(result: pa.Table, folder: str, query: str) -> None:
    """Assert that columns and rows match a DuckDB query, ignoring ``loaded_at`` because it varies by run."""
    columns = [name for name in result.column_names if name != "loaded_at"]
    cursor = duck(folder).execute(query)
    assert columns == [column[0] for column in cursor.description]
    assert_rows_equal(
        zip(*(result[name].to_pylist() for name in columns), strict=True),
        cursor.fetchall(),
    )


def reference_connected_components(edges) -> dict:
    """Map each node to the smallest node in its connected component, using label propagation until convergence."""
    labels = {node: node for edge in edges for node in edge}
    previous_labels = None
    while labels != previous_labels:
        previous_labels = dict(labels)
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
