"""Scalability tests: task counts grow with input size, and unnecessary shuffles are avoided."""

import re
import uuid
from pathlib import Path

import pytest

from tests import support
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    get_physical_plan,
    collect_sorted_rows,
)
from tillworks.catalog import available_queries
from tillworks.learning.cannibalization import compute_weekly_revenue
from tillworks.learning.promotions import compute_weekly_product_metrics
from tillworks.models.shop import FACT_TABLE, open_shop
from tillworks.models.star import is_in_calendar
from tillworks.operators.itemsets import count_pairs
from tillworks.operators.propagation import propagate
from tillworks.operators.sparse import sparse_left_join, sparse_semi_join
from tillworks.operators.spreading import repartition_by_input_size, repartitioned_join
from tillworks.plans.fact_upkeep import apply_load
from tillworks.plans.star_build import build_with_quality_gates
from tillworks.portable_sql import load_sql
from tillworks.scratch import checkpointed
from tillworks.session import session_settings, create_local_dataframe
from tillworks.sources.locations import open_source
from tillworks.sources.store import Store

QUERIES = available_queries()
LINE_COUNT = 900


@pytest.fixture
def small_tasks(spark, odd_shop, monkeypatch) -> int:
    """Lower the bytes per task to suit ``odd_shop`` and return the task count its order lines alone require."""
    num_tasks = 2 * spark.sparkContext.defaultParallelism + 4
    file_size = Path(odd_shop, "raw_order_items.parquet").stat().st_size
    monkeypatch.setattr(
        "tillworks.operators.spreading.FILE_BYTES_PER_TASK", file_size // num_tasks
    )
    return num_tasks


def run_with_max_task_count(spark, query):
    """Run a query and return its result and the maximum task count across its stages."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        result = query().toArrow()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    stage_ids = [
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    return result, max(
        stage.numTasks for stage in map(tracker.getStageInfo, stage_ids) if stage
    )


def test_partition_count_doubles_with_input_size(spark, tmp_path, monkeypatch):
    folders = [str(tmp_path / name) for name in ("a 100% copy", "another")]
    for folder in folders:
        spark.range(1000, numPartitions=1).write.parquet(folder)
    [file] = Path(folders[0]).glob("*.parquet")
    num_tasks = 2 ** spark.sparkContext.defaultParallelism.bit_length()
    monkeypatch.setattr(
        "tillworks.operators.spreading.FILE_BYTES_PER_TASK",
        file.stat().st_size / num_tasks,
    )
    repartitioned_dfs = [
        repartition_by_input_size(spark.read.parquet(*folders[:count]), "id")
        for count in (1, 2)
    ]
    assert [df.rdd.getNumPartitions() for df in repartitioned_dfs] == [
        num_tasks,
        2 * num_tasks,
    ]


def test_sales_rollup_tasks_scale_with_input_size(spark, odd_shop, small_tasks):
    result, max_tasks = run_with_max_task_count(
        spark, lambda: QUERIES["sales_rollup"](spark, odd_shop)
    )
    assert max_tasks >= small_tasks
    assert_matches_sql(result, odd_shop, load_sql()["sales_rollup"])


def test_calendar_trends_tasks_scale_with_input_size(spark, odd_shop, small_tasks):
    result, max_tasks = run_with_max_task_count(
        spark, lambda: QUERIES["product_calendar_trends"](spark, odd_shop)
    )
    assert max_tasks >= small_tasks
    assert_matches_sql(result, odd_shop, load_sql()["product_calendar_trends"])


def test_recommendation_tasks_scale_with_gain_count(spark, odd_shop, monkeypatch):
    query = QUERIES["product_recommendations"]
    expected = query(spark, odd_shop).collect()
    min_tasks = spark.sparkContext.defaultParallelism + 4
    monkeypatch.setattr(
        "tillworks.learning.recommendations.GAINS_PER_TASK", len(expected) / min_tasks
    )
    result, max_tasks = run_with_max_task_count(spark, lambda: query(spark, odd_shop))
    assert max_tasks >= min_tasks
    assert_rows_equal([row.values() for row in result.to_pylist()], expected)


def test_monthly_sales_tasks_scale_with_input_size(spark, odd_shop, small_tasks):
    result, max_tasks = run_with_max_task_count(
        spark, lambda: QUERIES["monthly_sales_from_star"](spark, odd_shop)
    )
    assert max_tasks >= small_tasks
    assert_matches_sql(result, odd_shop, load_sql()["monthly_sales_from_star"])


def test_primary_secondary_attach_tasks_scale_with_input_size(
    spark, odd_shop, small_tasks
):
    result, max_tasks = run_with_max_task_count(
        spark, lambda: QUERIES["primary_secondary_attach"](spark, odd_shop)
    )
    assert max_tasks >= small_tasks
    assert_matches_sql(result, odd_shop, load_sql()["primary_secondary_attach"])


def test_bundle_candidates_tasks_scale_with_input_size(spark, odd_shop, small_tasks):
    result, max_tasks = run_with_max_task_count(
        spark, lambda: QUERIES["bundle_candidates"](spark, odd_shop)
    )
    assert max_tasks >= small_tasks
    assert_matches_sql(result, odd_shop, load_sql()["bundle_candidates"])


def test_summary_reconciliation_tasks_scale_with_input_size(
    spark, odd_shop, small_tasks
):
    result, max_tasks = run_with_max_task_count(
        spark, lambda: QUERIES["reconcile_summary_vs_star"](spark, odd_shop)
    )
    assert max_tasks >= small_tasks
    assert_matches_sql(result, odd_shop, load_sql()["reconcile_summary_vs_star"])


def assert_min_order_join_partitions(min_partitions: int, plan: str) -> None:
    assert re.findall(r"(\w+Join).*\nLeft keys \[1\]: \[order_id#", plan) == [
        "ShuffledHashJoin"
    ]
    assert (
        min(map(int, re.findall(r"hashpartitioning\(order_id#\d+L, (\d+)\)", plan)))
        >= min_partitions
    )


@pytest.mark.parametrize(
    "name", ["reconcile_summary_vs_star", "monthly_sales_from_star"]
)
def test_summary_order_join_partitions_scale_with_input_size(
    spark, odd_shop, small_tasks, name
):
    result = QUERIES[name](spark, odd_shop)
    plan = get_physical_plan(result)
    assert_min_order_join_partitions(small_tasks, plan)
    assert "raw_order_item_refunds" not in plan
    assert_matches_sql(result.toArrow(), odd_shop, load_sql()[name])


def test_materialized_fact_table_is_not_rejoined(spark, odd_shop, small_tasks):
    shop = open_shop(spark, odd_shop)
    shop[FACT_TABLE] = checkpointed(shop.fact)
    assert "Join" not in get_physical_plan(shop.spread_fact())


def test_repartitioned_join_matches_standard_join(odd_keys, monkeypatch):
    left_df, right_df = map(checkpointed, odd_keys)
    monkeypatch.setattr("tillworks.operators.spreading.FILE_BYTES_PER_TASK", 200)
    joined_df = repartitioned_join(left_df, right_df, "id")
    assert "ShuffledHashJoin" in get_physical_plan(joined_df)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        left_df.join(right_df, "id")
    )


def test_repartitioned_join_avoids_hot_key_skew(spark, monkeypatch):
    skewed_df = checkpointed(
        spark.range(3000, numPartitions=6).selectExpr(
            "if(id % 3 = 0, 1, id) AS id", "id AS n"
        )
    )
    lookup_df = checkpointed(spark.range(2000).selectExpr("id", "-id AS m"))
    monkeypatch.setattr("tillworks.operators.spreading.FILE_BYTES_PER_TASK", 500)
    monkeypatch.setattr("tillworks.operators.spreading.HOT_KEY_ROWS", 500)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1m"}):
        joined_df = repartitioned_join(skewed_df, lookup_df, "id")
        assert "ShuffledHashJoin" in get_physical_plan(joined_df)
        assert collect_sorted_rows(joined_df) == collect_sorted_rows(
            skewed_df.join(lookup_df, "id")
        )
        partition_counts = (
            joined_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
        )
        assert max(collect_sorted_rows(partition_counts, "count")) < (1000,)


def test_propagation_does_not_broadcast_edges(spark, monkeypatch):
    plans = []

    def record_plan_and_checkpoint(df):
        plans.append(get_physical_plan(df))
        return checkpointed(df)

    monkeypatch.setattr(
        "tillworks.operators.propagation.checkpointed", record_plan_and_checkpoint
    )
    nodes = spark.range(3).selectExpr("id AS node", "int(id = 0) AS base")
    edges = spark.range(2).selectExpr("id + 1 AS node", "id AS origin", "0.5 AS weight")
    assert_rows_equal(
        collect_sorted_rows(propagate(nodes, edges)), [(0, 1.0), (1, 0.5), (2, 0.25)]
    )
    iteration_plans = [plan for plan in plans if "flow_0" in plan]
    assert iteration_plans and not any(
        "BroadcastExchange" in plan for plan in iteration_plans
    )


@pytest.fixture
def rarely_refunded(tmp_path) -> str:
    """Write a dataset of single-line orders, three of which are refunded a year later."""
    return support.write_tables(
        tmp_path / "shop",
        raw_products=[support.product(1)],
        raw_orders=[support.make_order(n, headline=1) for n in range(LINE_COUNT)],
        raw_order_items=[support.line(n, n, 1) for n in range(LINE_COUNT)],
        raw_order_item_refunds=[
            support.make_refund(n, n, 1.0, "2026-01-15") for n in (5, 70, 600)
        ],
    )


@pytest.fixture
def shuffled(spark, monkeypatch):
    """Record the shuffled row count of each write, keyed by table, with automatic broadcast joins disabled."""
    shuffle_counts, original_write = {}, Store._write

    def count_shuffled_rows_and_write(store, table_dir, retained, df, *args):
        df.collect()
        stage_row_counts = re.findall(
            r"ShuffleQueryStage.*rowCount=([\d.E+]+)", get_physical_plan(df)
        )
        shuffle_counts.setdefault(table_dir, []).append(
            sum(map(float, stage_row_counts))
        )
        return original_write(store, table_dir, retained, df, *args)

    monkeypatch.setattr(Store, "_write", count_shuffled_rows_and_write)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield shuffle_counts


@pytest.fixture(params=["long", "string"])
def odd_keys(request, spark):
    """Return two DataFrames with null, duplicate, negative and extreme join keys, some colliding in the bitmap."""
    left_keys = [None, 0, 1, 1, 63, 64, 4096, -1, -4097, 1 + 2**28, 2**63 - 1, -(2**63)]
    right_keys = [None, 1, 1, 63, -1, 7, 4096 + 2**40, -(2**63)]
    return [
        create_local_dataframe(
            spark, enumerate(keys), f"{name} long, id long"
        ).selectExpr(name, f"CAST(id AS {request.param})")
        for name, keys in (("a", left_keys), ("b", right_keys))
    ]


def test_sparse_left_join_matches_standard_join(odd_keys):
    left_df, right_df = odd_keys
    assert collect_sorted_rows(
        sparse_left_join(left_df, right_df, "id")
    ) == collect_sorted_rows(left_df.join(right_df, "id", "left"))


def test_build_shuffles_unrefunded_lines_only_for_order_join(
    spark, rarely_refunded, shuffled
):
    outcomes = build_with_quality_gates(
        open_source(spark, rarely_refunded), Store.scratch(spark, "marts"), [FACT_TABLE]
    )
    assert outcomes[-1] == (FACT_TABLE, "ok", 0, LINE_COUNT)
    assert LINE_COUNT <= shuffled[FACT_TABLE][0] < 2.2 * LINE_COUNT


@pytest.mark.parametrize("tile_width", [2, 10**6])
def test_count_pairs_tasks_scale_with_input_size(
    spark, odd_shop, small_tasks, tile_width
):
    lines = open_shop(spark, odd_shop).lines
    basket_items = (
        lines.selectExpr("order_id AS basket", "product_id % 8 AS item")
        .dropna()
        .distinct()
    )
    result, max_tasks = run_with_max_task_count(
        spark, lambda: count_pairs(basket_items, 1, tile_width)
    )
    pairs = (
        basket_items.toDF("basket", "a")
        .join(basket_items.toDF("basket", "b"), "basket")
        .filter("a < b")
    )
    assert max_tasks >= small_tasks
    assert_rows_equal(
        [row.values() for row in result.to_pylist()],
        pairs.groupBy("a", "b").count().collect(),
    )


def test_product_families_tasks_scale_with_input_size(spark, odd_shop, small_tasks):
    result, max_tasks = run_with_max_task_count(
        spark, lambda: QUERIES["product_families"](spark, odd_shop)
    )
    assert max_tasks >= small_tasks
    rows = result.to_pylist()
    edges = [
        (row["product_id"], row["partner_id"])
        for row in rows
        if row["partner_id"] is not None
    ]
    components = support.reference_connected_components(edges)
    assert edges and all(
        row["family_id"] == components.get(row["product_id"], row["product_id"])
        for row in rows
    )


def test_weekly_product_metrics_tasks_scale_with_input_size(
    spark, odd_shop, small_tasks
):
    shop = open_shop(spark, odd_shop)
    groups = shop.products.selectExpr("product_id", "product_id % 3 AS group_id")
    result, max_tasks = run_with_max_task_count(
        spark, lambda: compute_weekly_product_metrics(shop.fact, groups)
    )
    assert max_tasks >= small_tasks
    sales_df = shop.fact.filter(is_in_calendar("date_key")).join(groups, "product_id")
    assert sum(result["units"].to_pylist()) == sales_df.count()


def test_weekly_revenue_tasks_scale_with_input_size(spark, odd_shop, small_tasks):
    fact = open_shop(spark, odd_shop).fact
    result, max_tasks = run_with_max_task_count(
        spark, lambda: compute_weekly_revenue(fact)
    )
    assert max_tasks >= small_tasks
    assert sum(result["units"].to_pylist()) == fact.dropna(subset="price_usd").count()


def test_sparse_semi_join_matches_standard_join(odd_keys):
    left_df, right_df = odd_keys
    assert collect_sorted_rows(
        sparse_semi_join(left_df, right_df, "id")
    ) == collect_sorted_rows(left_df.join(right_df, "id", "left_semi"))


def test_incremental_loads_shuffle_only_refunded_lines(
    spark, rarely_refunded, shuffled
):
    shop = open_shop(spark, rarely_refunded)
    store = Store.scratch(spark, "marts")
    apply_load(
        store, 1, shop.lines, shop.refunds.filter("order_item_id = 5"), shop.orders
    )
    apply_load(
        store,
        2,
        shop.lines.limit(0),
        shop.refunds.filter("order_item_id != 5"),
        shop.orders,
    )
    assert collect_sorted_rows(
        store.read(FACT_TABLE).groupBy("has_refund").count()
    ) == [(False, LINE_COUNT - 3), (True, 3)]
    assert (
        0
        < max(shuffled[FACT_TABLE] + shuffled[f"{FACT_TABLE}/removals"])
        < LINE_COUNT / 10
    )


@pytest.mark.parametrize(
    "name", ["product_families", "basket_pairs", "bundle_candidates"]
)
def test_basket_order_join_partitions_scale_with_input_size(
    request, spark, odd_shop, monkeypatch, name
):
    expected = QUERIES[name](spark, odd_shop).collect()
    plans = []

    def record_plan_and_checkpoint(df):
        plans.append(get_physical_plan(df))
        return checkpointed(df)

    min_partitions = request.getfixturevalue("small_tasks")
    monkeypatch.setattr(
        "tillworks.reports.baskets.checkpointed", record_plan_and_checkpoint
    )
    assert_rows_equal(QUERIES[name](spark, odd_shop).collect(), expected)
    assert_min_order_join_partitions(min_partitions, plans[0])


def test_largest_basket_search_tasks_scale_with_input_size(
    spark, odd_shop, small_tasks
):
    basket_items = (
        open_shop(spark, odd_shop)
        .lines.selectExpr("order_id AS basket", "order_item_id AS item")
        .dropna()
    )
    _, max_tasks = run_with_max_task_count(
        spark, lambda: count_pairs(basket_items, 2).limit(0)
    )
    assert max_tasks >= small_tasks
