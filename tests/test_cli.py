"""Tests that CLI commands report success and failure through their exit codes."""

import re
import shutil
import uuid
from datetime import date
from pathlib import Path

import pytest

from tests.support import (
    change,
    line,
    make_order,
    product,
    collect_sorted_rows,
    write_tables,
)
from tillworks.catalog import parse_settings
from tillworks.cli import main
from tillworks.errors import JobError
from tillworks.models.queries import dim_product, fct_order_items, monthly_sales_summary
from tillworks.reports.sales import product_calendar_trends, top_products_trailing
from tillworks.sources.jdbc import JdbcDatabase
from tillworks.sources.store import Store

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def clean_shop(tmp_path):
    tables = {
        "raw_products": [product(1)],
        "raw_orders": [make_order(1, headline=1)],
        "raw_order_items": [line(1, 1, 1)],
    }
    change_feeds = {
        "order_item_changes": [change(1, 1, line(1, 1, 1, 25.0))],
        "product_changes": [change(1, 1, product(1, "New"))],
    }
    return write_tables(tmp_path / "shop", **tables, **change_feeds)


@pytest.fixture
def own_names(clean_shop, tmp_path):
    """Copy the ``clean_shop`` raw tables under their source database names, without the ``raw_`` prefix."""
    (source_dir := tmp_path / "own").mkdir()
    for table_path in Path(clean_shop).glob("raw_*"):
        shutil.copy(table_path, source_dir / table_path.name.removeprefix("raw_"))
    return str(source_dir)


def run(*args) -> None:
    assert main([str(arg) for arg in args]) == 0


def test_list_prints_query_descriptions(capsys):
    assert main(["list"]) == 0
    assert "basket_pairs\tThe exact number of orders" in capsys.readouterr().out


def test_parse_settings_infers_types_from_defaults():
    assert parse_settings(top_products_trailing, ["as_of=2026-06-30", "k=3"]) == {
        "as_of": date(2026, 6, 30),
        "k": 3,
    }
    assert parse_settings(product_calendar_trends, ["attributes=year,quarter"]) == {
        "attributes": ("year", "quarter")
    }
    assert parse_settings(top_products_trailing, []) == {"as_of": date.today()}
    with pytest.raises(JobError, match="it has: as_of, days, k"):
        parse_settings(top_products_trailing, ["rows=3"])


def test_build_and_query_from_replica(spark, clean_shop, tmp_path):
    replica, marts, results = (
        str(tmp_path / name) for name in ("replica", "marts", "results")
    )
    assert (
        main(
            [
                "replicate",
                "--source",
                clean_shop,
                "--target",
                replica,
                "--tables",
                "raw_*",
            ]
        )
        == 0
    )
    assert (
        main(
            [
                "build",
                "--source",
                replica,
                "--target",
                marts,
                "--select",
                "fct_order_items",
            ]
        )
        == 0
    )
    assert (
        main(["query", "refund_profile", "--source", replica, "--save", results]) == 0
    )
    query = "SELECT day_name, net_profit_usd FROM fct_order_items JOIN dim_date USING (date_key)"
    assert (
        main(["sql", query, "--source", f"{marts},{replica}", "--save", results]) == 0
    )
    assert collect_sorted_rows(Store(spark, results).read("refund_profile")) == [
        (1, 0, 0)
    ]
    assert collect_sorted_rows(Store(spark, results).read("result")) == [("Wed", 6)]


def test_check_passes_only_clean_data(clean_shop, odd_shop, capsys):
    assert main(["check", "--source", clean_shop]) == 0
    assert capsys.readouterr().out.count("\tpass\n") == 58
    assert main(["check", "--source", odd_shop]) == 1


@pytest.mark.parametrize(
    ("command", "complaint"),
    [
        ("monthly-load", "numeric_range(price_usd)"),
        ("build-gated", "Not built: stg_order_items"),
    ],
)
def test_invalid_data_fails_command(odd_shop, tmp_path, caplog, command, complaint):
    assert main([command, "--source", odd_shop, "--target", str(tmp_path)]) == 1
    assert complaint in caplog.text


def test_replicate_fails_on_missing_source(tmp_path):
    assert (
        main(
            [
                "replicate",
                "--source",
                str(tmp_path / "missing"),
                "--target",
                str(tmp_path),
            ]
        )
        == 1
    )


def test_unreadable_table_fails_load(tmp_path, caplog):
    # Simulate a corrupt Parquet file.
    (tmp_path / "broken.parquet").write_text("truncated download")
    assert (
        main(
            [
                "load-warehouse",
                "--source",
                str(tmp_path),
                "--target",
                str(tmp_path / "warehouse"),
            ]
        )
        == 1
    )
    assert "Could not load broken" in caplog.text


@pytest.mark.parametrize(
    ("selection", "checks"),
    [(["dim_product"], 3), (["dim_product", "--upstream"], 5), (["business_rules"], 4)],
)
def test_runs_only_selected_checks(clean_shop, capsys, selection, checks):
    run("check", "--source", clean_shop, "--select", *selection)
    assert capsys.readouterr().out.count("\tpass\n") == checks


def test_models_are_rebuilt_from_newer_raw_tables_in_same_store(
    spark, clean_shop, tmp_path
):
    store_path = str(tmp_path / "store")
    run("replicate", "--source", clean_shop, "--target", store_path)
    run("build", "--source", store_path, "--target", store_path)
    lines = [line(1, 1, 1), line(2, 1, 2, 90.0)]
    updated_source = write_tables(
        tmp_path,
        raw_products=[product(1), product(2)],
        raw_orders=[make_order(1)],
        raw_order_items=lines,
    )
    run("replicate", "--source", updated_source, "--target", store_path)
    assert collect_sorted_rows(
        monthly_sales_summary(spark, store_path), "total_revenue"
    ) == [(10,), (90,)]
    assert (
        dim_product(spark, store_path).count()
        == fct_order_items(spark, store_path).count()
        == 2
    )

    run("merge-lines", "--source", clean_shop, "--target", store_path)
    run("compact", "--target", store_path)
    assert collect_sorted_rows(fct_order_items(spark, store_path), "price_usd") == [
        (25,),
        (90,),
    ]


@pytest.mark.parametrize("stage", ["load_warehouse", "build_models"])
def test_refresh_from_unprefixed_tables_recovers_after_stage_failure(
    spark, own_names, tmp_path, monkeypatch, stage
):
    args = ["refresh", "--source", own_names, "--target", str(tmp_path / "layers")]
    with monkeypatch.context() as patch:
        patch.setattr(f"tillworks.plans.full_refresh.{stage}", lambda *_: 1 / 0)
        assert main(args) == 1
    assert main(args) == 0
    assert collect_sorted_rows(
        Store(spark, f"{tmp_path}/layers/marts").read("fct_order_items"),
        "net_profit_usd",
    ) == [(6,)]


def test_monthly_load_reloads_database_and_preserves_primary_keys(
    spark, own_names, odd_shop
):
    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    for _ in range(2):
        run("monthly-load", "--source", own_names, "--target", url)
    assert main(["monthly-load", "--source", odd_shop, "--target", url]) == 1
    raw_db = JdbcDatabase(spark, url, "raw")
    analytics_db = JdbcDatabase(spark, url, "analytics")
    assert raw_db.table_names() == ["order_items", "orders", "products"]
    assert raw_db.declaration("products") == (
        ["product_id"],
        ["product_id", "created_at", "product_name"],
    )
    assert dict(raw_db.read("order_items").dtypes)["price_usd"] == "decimal(6,2)"
    assert analytics_db.declaration("monthly_sales_summary")[0] == [
        "month",
        "product_name",
    ]
    assert collect_sorted_rows(
        analytics_db.read("monthly_sales_summary"), "product_name", "total_revenue"
    ) == [("Product 1", 10)]


@pytest.mark.parametrize(
    ("arguments", "table", "column", "value"),
    [
        (["build-quarantined"], "fct_order_items", "price_usd", 10),
        (["merge-products"], "dim_product", "product_name", "New"),
        (["load-fact", "--number", 1], "fct_order_items", "last_load", 1),
        (["sample", "--rate", 1], "raw_orders", "order_id", 1),
        (["correct"], "monthly_sales_summary", "total_revenue", 25),
    ],
    ids=lambda value: value[0] if isinstance(value, list) else "",
)
def test_job_writes_output_table(
    spark, clean_shop, tmp_path, arguments, table, column, value
):
    run(*arguments, "--source", clean_shop, "--target", tmp_path / "store")
    assert collect_sorted_rows(
        Store(spark, str(tmp_path / "store")).read(table), column
    ) == [(value,)]


def test_stream_processes_all_available_input(spark, clean_shop, tmp_path):
    (feed_dir := tmp_path / "feeds" / "raw_order_items").mkdir(parents=True)
    shutil.copy(f"{clean_shop}/raw_order_items.parquet", feed_dir)
    run(
        "stream",
        "monthly-sales",
        "--feeds",
        feed_dir.parent,
        "--source",
        clean_shop,
        "--target",
        tmp_path / "store",
    )
    assert collect_sorted_rows(
        Store(spark, str(tmp_path / "store")).read("live_monthly_sales"),
        "total_revenue",
    ) == [(10,)]


def test_train_then_score_writes_predictions(spark, clean_shop, tmp_path):
    run(
        "train",
        "refund_risk",
        "--source",
        clean_shop,
        "--model-path",
        tmp_path / "model",
    )
    run(
        "score",
        "refund_risk",
        "--source",
        clean_shop,
        "--model-path",
        tmp_path / "model",
        "--save",
        tmp_path / "store",
    )
    [(probability,)] = collect_sorted_rows(
        Store(spark, str(tmp_path / "store")).read("refund_risk_scores"),
        "refund_probability",
    )
    assert 0 < probability < 0.5
