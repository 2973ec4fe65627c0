"""Tests for loads and builds: reruns are idempotent, and failures preserve the existing tables."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import (
    run_duckdb_query,
    assert_rows_equal,
    make_dataframe,
    line,
    make_order,
    product,
    make_refund,
    collect_sorted_rows,
    write_tables,
)
from tillworks.errors import LoadError, SchemaError
from tillworks.models.shop import FACT_TABLE, open_shop
from tillworks.plans.quarantine import QUARANTINE_TABLE, build_with_quarantine
from tillworks.plans.replication import load_warehouse, replicate, warehouse_bulk_load
from tillworks.plans.sample import (
    is_sampled,
    count_order_children,
    order_sample_extract,
)
from tillworks.plans.star_build import build_models, build_with_quality_gates
from tillworks.sources.namespace import OverlaySource, ParquetFolder
from tillworks.sources.store import Store

LINES = [
    line(1, 1, 1, 49.99, "2024-01-15"),
    line(2, 2, 2, 64.99, "2024-01-20"),
    line(3, 3, 1, 49.99, "2024-02-10"),
]
EXPECTED_SUMMARY = [
    (date(2024, 1, 1), "Cocoa Tin", Decimal("49.99"), 1, Decimal("49.99"), 1),
    (date(2024, 1, 1), "Tea Box", Decimal("64.99"), 1, Decimal("64.99"), 1),
    (date(2024, 2, 1), "Cocoa Tin", Decimal("49.99"), 1, Decimal("49.99"), 1),
]


@pytest.fixture(scope="module")
def clean(spark, tmp_path_factory):
    folder = write_tables(
        tmp_path_factory.mktemp("clean"),
        raw_products=[product(1, "Cocoa Tin"), product(2, "Tea Box")],
        raw_orders=[make_order(order_id, headline=1) for order_id in (1, 2, 3)],
        raw_order_items=LINES,
    )
    return ParquetFolder(spark, folder)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


def override_tables(source, **tables):
    return OverlaySource(
        source,
        {
            name: make_dataframe(source.spark, name, rows)
            for name, rows in tables.items()
        },
    )


def test_replication_stops_at_failed_table_and_completes_on_rerun(
    spark, odd_shop, store
):
    source = ParquetFolder(spark, odd_shop)
    store.replace("raw_order_items", spark.range(2))
    failing_source = OverlaySource(
        source, {"raw_order_items": spark.sql("SELECT int(raise_error('lost')) AS n")}
    )
    with pytest.raises(LoadError) as exc_info:
        replicate(failing_source, store, "raw_order*", workers=1)
    assert exc_info.value.table == "raw_order_items"
    assert store.table_names() == ["raw_order_item_refunds", "raw_order_items"]
    assert store.read("raw_order_items").count() == 2

    for load in replicate(source, store, "raw_order*"):
        assert store.read(load.table).dtypes == source.read(load.table).dtypes
        assert_rows_equal(
            store.read(load.table).collect(), source.read(load.table).collect()
        )


def test_warehouse_load_preserves_nulls_and_wall_clock_timestamps(spark, odd_shop):
    column_stats = collect_sorted_rows(warehouse_bulk_load(spark, odd_shop))
    assert len(column_stats) == 59 and ("RAW_USERS", "SHIPPING_STREET_DDRESS", 12) in [
        row[:3] for row in column_stats
    ]
    for table, column, _, *actual in column_stats:
        time_expr = column if column == "CREATED_AT" else "NULL"
        expected = run_duckdb_query(
            odd_shop,
            f"SELECT count(*), count(*) - count({column}), min({time_expr}), max({time_expr}) FROM {table}",
        )
        assert [tuple(actual)] == expected


def test_warehouse_load_rejects_case_insensitive_name_collisions(spark, clean, store):
    with pytest.raises(SchemaError, match="RAW_ORDERS"):
        load_warehouse(OverlaySource(clean, {"Raw_Orders": spark.range(1)}), store)
    with pytest.raises(SchemaError, match="ID"):
        load_warehouse(
            OverlaySource(clean, {"t": spark.range(1).selectExpr("id", "id AS Id")}),
            store,
            "t",
        )
    assert store.table_names() == []


def test_selected_model_is_materialized_and_reused_by_reports(spark, clean, store):
    build_models(clean, store, select=[FACT_TABLE])
    assert store.table_names() == [FACT_TABLE]
    assert spark.sql("SELECT sum(price_usd) FROM int_order_items_with_refunds").first()[
        0
    ] == Decimal("164.97")
    assert (
        open_shop(spark, str(store.path)).fact.inputFiles()
        == store.read(FACT_TABLE).inputFiles()
    )


def test_quality_gates_block_failing_tables_and_downstream_models(clean, store):
    def run_build(source):
        return {
            name: tuple(outcome)
            for name, *outcome in build_with_quality_gates(source, store)
        }

    first_run = run_build(clean)
    assert {status for status, *_ in first_run.values()} == {"ok"} and len(
        first_run
    ) == 13

    extended_lines = [*LINES, line(4, 3, 2, time="2024-03-01")]
    second_run = run_build(
        override_tables(
            clean,
            raw_order_items=extended_lines,
            raw_order_item_refunds=[make_refund(1, 1, 50.0)],
        )
    )
    assert second_run == first_run | {
        FACT_TABLE: ("failed", 2, 3),
        "monthly_sales_summary": ("ok", 0, 4),
    }

    third_run = run_build(
        override_tables(clean, raw_order_item_refunds=[make_refund(1, None, 1.0)])
    )
    skipped_views = dict.fromkeys(
        ["stg_order_item_refunds", "int_order_items_with_refunds"],
        ("skipped", None, None),
    )
    assert third_run == first_run | skipped_views | {FACT_TABLE: ("skipped", None, 3)}


def test_failing_view_skips_unpublished_downstream_table(clean, store):
    source = override_tables(clean, raw_order_items=[line(1, 1, 1, float("nan"))])
    assert build_with_quality_gates(source, store, [FACT_TABLE])[-2:] == [
        ("int_order_items_with_refunds", "failed", 1, None),
        (FACT_TABLE, "skipped", None, None),
    ]


def test_quarantine_stores_entire_orders_unmodified(clean, store):
    invalid_line = line(4, 1, 99, 1.005, primary=0)
    build_with_quarantine(
        override_tables(clean, raw_order_items=[*LINES, invalid_line]), store
    )
    assert collect_sorted_rows(store.read(FACT_TABLE), "order_item_id") == [(2,), (3,)]
    quarantined = collect_sorted_rows(store.read(QUARANTINE_TABLE))
    assert quarantined == [
        (*LINES[0].values(), "same_order"),
        (*invalid_line.values(), "no_product"),
    ]


def test_sample_contains_complete_orders_and_referenced_products(
    spark, odd_shop, store
):
    sampled = collect_sorted_rows(
        order_sample_extract(spark, odd_shop, store, rate=0.1)
    )
    order_ids = [row[0] for row in sampled]
    assert sampled == [
        row
        for row in collect_sorted_rows(
            count_order_children(ParquetFolder(spark, odd_shop))
        )
        if row[0] in order_ids
    ]
    lines_sql = f"(FROM raw_order_items WHERE order_id IN {order_ids})"
    product_ids_sql = f"SELECT product_id FROM {lines_sql} UNION SELECT primary_product_id FROM raw_orders WHERE order_id IN {order_ids}"
    for table, expected_sql in {
        "raw_order_items": f"FROM {lines_sql}",
        "raw_order_item_refunds": f"FROM raw_order_item_refunds SEMI JOIN {lines_sql} USING (order_item_id)",
        "raw_products": f"FROM raw_products WHERE product_id IN ({product_ids_sql})",
    }.items():
        assert_rows_equal(
            store.read(table).collect(), run_duckdb_query(odd_shop, expected_sql)
        )
    assert sum(row[2] for row in sampled) == store.read("raw_order_items").count() > 0
    assert (
        sum(row[3] for row in sampled) == store.read("raw_order_item_refunds").count()
    )


def test_sampling_maintains_rate_on_strided_ids_and_varies_by_seed(spark):
    order_ids = spark.range(0, 20_000 * 1024, 1024).toDF("order_id")
    sampled_count, overlap_count = order_ids.agg(
        F.count_if(is_sampled(0.05, 0)),
        F.count_if(is_sampled(0.05, 0) & is_sampled(0.05, 1)),
    ).first()
    assert abs(sampled_count - 1000) < 120 and overlap_count < 100
