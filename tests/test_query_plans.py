"""Test that query plans prune their scans and leave skew handling and broadcasts to Spark's size statistics."""

from datetime import date

import pytest

from tests.support import (
    line,
    make_order,
    get_physical_plan,
    product,
    collect_sorted_rows,
    write_tables,
)
from tillworks.models.shop import open_shop
from tillworks.models.star import denormalize_sales, join_order_attributes
from tillworks.models.summary import monthly_sales
from tillworks.operators.frames import prune_to_key_ranges, top_k_per_group
from tillworks.plans.star_build import build_models
from tillworks.reports.sales import rank_top_products, top_products_trailing
from tillworks.session import session_settings
from tillworks.sources.locations import open_source
from tillworks.sources.partitioning import month_partition_predicate
from tillworks.sources.store import Store


@pytest.fixture
def shop(spark, sample_shop):
    return open_shop(spark, sample_shop)


@pytest.fixture
def as_if_large(spark):
    """Disable automatic broadcasts and lower the AQE thresholds so small test tables are planned like large ones."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.3",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with session_settings(spark, settings):
        yield


def test_unused_refund_table_and_cost_column_are_pruned(shop):
    plan = get_physical_plan(monthly_sales(shop.fact, shop.products))
    assert (
        "raw_orders" in plan
        and "raw_order_item_refunds" not in plan
        and "cogs_usd" not in plan
    )


def test_date_filters_are_pushed_down_to_order_items_scan(shop):
    recent_df = rank_top_products(shop.fact, shop.products, date(2026, 1, 1), 5)
    assert "GreaterThanOrEqual(created_at,2026-01-01T00:00)" in get_physical_plan(
        recent_df
    )
    restated_df = shop.lines.filter(
        month_partition_predicate("created_at", ["202512", "197001", "202511"])
    )
    assert (
        "(created_at,2025-11-01T00:00),LessThan(created_at,2026-01-01T00:00)"
        in get_physical_plan(restated_df)
    )


def test_batch_key_ranges_are_pushed_down_despite_outlier_key(spark, shop):
    batch_df = (
        spark.range(40, 51).union(spark.range(10**12, 10**12 + 1)).toDF("order_id")
    )
    pruned_df = prune_to_key_ranges(shop.orders, batch_df, "order_id")
    assert "PushedFilters: [Or(" in get_physical_plan(pruned_df)
    assert (
        pruned_df.count()
        == shop.orders.filter("order_id BETWEEN 40 AND 50").count()
        > 0
    )


def test_top_k_per_group_applies_partial_limit_before_shuffle(shop):
    assert "3, Partial" in get_physical_plan(
        top_k_per_group(shop.lines, ["product_id"], ["order_item_id"], 3)
    )


def test_dimension_joins_do_not_force_broadcast(shop, as_if_large):
    assert "Broadcast" not in get_physical_plan(
        denormalize_sales(shop.fact, shop.products, shop.calendar)
    )


def test_skew_join_applies_before_aggregation_on_join_key(spark, shop, as_if_large):
    skewed_df = spark.range(30_000, numPartitions=6).selectExpr(
        "if(id % 3 = 0, 1, id) AS order_id", "xxhash64(id) AS n"
    )
    per_order_df = (
        join_order_attributes(skewed_df, shop.orders).groupBy("order_id").max("n")
    )
    per_order_df.collect()
    assert "SortMergeJoin(skew=true)" in get_physical_plan(per_order_df)


def test_date_filters_prune_stored_fact_partitions(spark, tmp_path):
    days = ["2025-06-01", "2025-12-30", "2025-12-31", "2026-03-02", "2025-01-01"]
    lines = [line(n, 1, 1, time=day) for n, day in enumerate(days)]
    raw_dir = write_tables(
        tmp_path / "raw",
        raw_products=[product(1)],
        raw_orders=[make_order(1)],
        raw_order_items=lines,
    )
    build_models(
        open_source(spark, raw_dir),
        Store(spark, str(tmp_path / "marts"), database="dated"),
    )
    # Corrupt the June partition so any scan of it fails. Views infer their schema from January's Parquet footer.
    [june_file] = (tmp_path / "marts" / "fct_order_items").glob(
        "*/_part=202506/*.parquet"
    )
    june_file.write_bytes(b"unreadable")
    for location in (str(tmp_path / "marts"), "catalog:dated"):
        assert collect_sorted_rows(top_products_trailing(spark, location), "units") == [
            (2,)
        ]
    recent_df = spark.sql(
        "SELECT order_item_id FROM dated.fct_order_items WHERE date_key_month >= DATE '2026-01-01'"
    )
    assert collect_sorted_rows(recent_df) == [(3,)]
