"""Test that incremental jobs match a full rebuild regardless of how batches are split, ordered or replayed."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import (
    run_duckdb_query,
    assert_matches_sql,
    assert_rows_equal,
    line,
    collect_sorted_rows,
)
from tillworks.errors import JobError
from tillworks.models.shop import FACT_TABLE, open_shop_from_raw, open_shop
from tillworks.plans import product_changes
from tillworks.plans.corrections import MART_TABLES, run_corrections
from tillworks.plans.fact_upkeep import apply_load, backfill
from tillworks.portable_sql import load_sql
from tillworks.sources.locations import open_source
from tillworks.sources.namespace import OverlaySource
from tillworks.sources.store import Store


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path))


def make_out_of_order_batches(changes):
    return [
        changes.filter(F.dayofmonth("changed_at") > 1),
        changes.filter(F.dayofmonth("changed_at") == 1),
        changes,
    ]


def test_product_merge_handles_out_of_order_and_replayed_changes(
    spark, odd_shop, store
):
    shop = open_shop(spark, odd_shop)
    for batch_df in make_out_of_order_batches(shop["product_changes"]):
        product_changes.merge_product_changes(store, batch_df, shop["raw_products"])

    dimension_df = store.read(product_changes.DIMENSION_TABLE).drop(
        "changed_at", "change_id"
    )
    assert_matches_sql(
        dimension_df.toArrow(), odd_shop, load_sql()["dim_product_upsert"]
    )
    invalid_predicate = "product_id IS NULL OR created_at IS NULL OR coalesce(length(product_name), 51) > 50"
    assert_rows_equal(
        store.read(product_changes.REJECTED_TABLE)
        .filter("reason IS NOT NULL")
        .select("change_id")
        .collect(),
        run_duckdb_query(
            odd_shop,
            f"SELECT DISTINCT change_id FROM product_changes WHERE {invalid_predicate}",
        ),
    )


def test_fact_loads_are_resumable_and_idempotent(spark, odd_shop, store):
    shop = open_shop(spark, odd_shop)
    cutoff = date(2025, 6, 1)
    is_before_cutoff = F.col("created_at").cast("date") < cutoff
    assert apply_load(
        store,
        1,
        shop.lines.filter(is_before_cutoff),
        shop.refunds.filter(is_before_cutoff),
        shop.orders,
    )
    with pytest.raises(JobError, match="Load 2 must be applied"):
        apply_load(store, 3, shop.lines, shop.refunds, shop.orders)

    backfill(
        Store(spark, str(store.path)), shop.lines, shop.refunds, shop.orders, [cutoff]
    )
    assert not apply_load(store, 2, shop.lines, shop.refunds, shop.orders)
    assert_rows_equal(
        store.read(FACT_TABLE).drop("first_load", "last_load").collect(),
        run_duckdb_query(odd_shop, "FROM fact"),
    )


def test_late_refunds_across_partitions_have_bounded_write_amplification(
    spark, larger_shop, store
):
    def count_rows_on_disk():
        return sum(
            pq.read_metadata(file).num_rows
            for file in Path(str(store.path)).rglob("*.parquet")
        )

    shop = open_shop(spark, larger_shop)
    is_late = F.col("order_item_refund_id") % 20 == 0
    apply_load(store, 1, shop.lines, shop.refunds.filter(~is_late), shop.orders)
    initial_count = count_rows_on_disk()
    late_refunds = shop.refunds.filter(is_late)
    assert len(store.partitions_of(FACT_TABLE, late_refunds)) > 2
    apply_load(store, 2, shop.lines.limit(0), late_refunds, shop.orders)
    assert (
        0
        < count_rows_on_disk() - initial_count
        <= 3 * late_refunds.count()
        < initial_count / 50
    )
    assert_rows_equal(
        store.read(FACT_TABLE).drop("first_load", "last_load").collect(),
        run_duckdb_query(larger_shop, "FROM fact"),
    )


def test_out_of_order_corrections_match_full_rebuild_after_failure(
    spark, odd_shop, store, monkeypatch
):
    source = open_source(spark, odd_shop)
    table_mapping = {
        f"raw_{name}": name for name in ("orders", "order_items", "products")
    }
    latest_changes = {
        table: make_out_of_order_batches(source.read(table))[0]
        for table in ("order_item_changes", "product_changes")
    }
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr("tillworks.plans.corrections._draft_marts", lambda *_: 1 / 0)
        run_corrections(source, store, table_mapping)
    run_corrections(OverlaySource(source, latest_changes), store, table_mapping)
    results = run_corrections(source, store, table_mapping)

    assert {result.table_name for result in results} == set(MART_TABLES)
    assert_rows_equal(
        store.read("order_items").collect(),
        run_duckdb_query(odd_shop, "FROM merged_line"),
    )
    rebuilt = open_shop_from_raw(spark, str(store.path))
    for mart in MART_TABLES:
        assert collect_sorted_rows(
            store.read(mart).drop("loaded_at")
        ) == collect_sorted_rows(rebuilt[mart].drop("loaded_at"))
