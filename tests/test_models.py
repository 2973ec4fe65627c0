"""Tests for the staging, star schema and summary models, using datasets small enough to verify by hand."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import (
    run_duckdb_query,
    make_dataframe,
    line,
    make_order,
    product,
    make_refund,
    collect_sorted_rows,
    write_tables,
)
from tillworks.models.shop import open_shop, resolve_build_order
from tillworks.models.staging import stage_lines, stage_users
from tillworks.models.star import date_dimension
from tillworks.models.summary import stamped_monthly_sales
from tillworks.plans.star_build import staging_views_build


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    folder = write_tables(
        tmp_path_factory.mktemp("shop"),
        raw_products=[product(1, "Alpha"), product(2, "Beta"), product(3, "Alpha")],
        raw_orders=[
            make_order(1, 10, 1),
            make_order(2, 11, 3),
            make_order(3, None, 2),
            make_order(4, 10, 2),
        ],
        raw_order_items=[
            line(1, 1, 1, 10.00, "2024-01-31 23:59:59"),
            line(2, 1, 2, 20.00, "2024-02-01", primary=0),
            line(3, 2, 3, 10.01, "2024-01-06"),
            line(4, 3, 2, 20.00, "2024-02-29", primary=0),
            line(5, 4, 2, 20.00, "2024-02-10"),
            line(6, 4, 2, 20.00, "2024-02-10"),
            line(7, 99, 1, 10.00, "2024-03-01"),
            line(8, 2, 9, 3.00, "2024-01-06", primary=0),
            line(9, None, 2, 7.00, "2024-04-01"),
        ],
        raw_order_item_refunds=[
            make_refund(refund_id, *refund_args)
            for refund_id, refund_args in enumerate(
                [(1, 4), (1, 6), (2, 25), (3, -1), (5, None), (77, 3)]
            )
        ],
    )
    return open_shop(spark, folder)


def test_summary_groups_by_product_name_counts_distinct_orders_and_rounds_half_up(shop):
    # This timestamp falls in a DST gap, so it does not exist in the session time zone.
    timestamp = datetime(2025, 3, 9, 2, 30)
    assert collect_sorted_rows(
        stamped_monthly_sales(shop.lines, shop.products, timestamp)
    ) == [
        (
            date(2024, 1, 1),
            "Alpha",
            Decimal("20.01"),
            2,
            Decimal("10.01"),
            2,
            timestamp,
        ),
        (date(2024, 2, 1), "Beta", Decimal("80.00"), 3, Decimal("26.67"), 4, timestamp),
        (
            date(2024, 3, 1),
            "Alpha",
            Decimal("10.00"),
            1,
            Decimal("10.00"),
            1,
            timestamp,
        ),
        (date(2024, 4, 1), "Beta", Decimal("7.00"), 0, None, 1, timestamp),
    ]


def test_fact_sums_refunds_per_line_and_drops_lines_without_an_order(shop):
    assert collect_sorted_rows(
        shop.fact,
        "order_item_id",
        "user_id",
        "refund_amount_usd",
        "net_profit_usd",
        "has_refund",
    ) == [
        (1, 10, 10, -4, True),
        (2, 10, 25, -9, True),
        (3, 11, -1, Decimal("7.01"), False),
        (4, None, 0, 16, False),
        (5, 10, 0, 16, False),
        (6, 10, 0, 16, False),
        (8, 11, 0, -1, False),
    ]


def test_staging_rounds_prices_to_cents_and_nulls_invalid_values(spark):
    expected_prices = {
        1.005: "1.01",
        -1.005: "-1.01",
        49.9900016: "49.99",
        0.004: "0",
        9999999999.994: "9999999999.99",
    }
    invalid_prices = [9999999999.995, float("nan"), float("-inf")]
    raw_df = make_dataframe(
        spark,
        "raw_order_items",
        [
            line(n, 1, 1, price)
            for n, price in enumerate([*expected_prices, *invalid_prices])
        ],
    )
    staged_prices = [
        price
        for _, price in collect_sorted_rows(
            stage_lines(raw_df), "order_item_id", "price_usd"
        )
    ]
    assert staged_prices == [*map(Decimal, expected_prices.values()), None, None, None]


def test_staging_accepts_decimal_prices_and_uppercase_column_names(spark):
    raw_df = make_dataframe(spark, "raw_order_items", [line(1, 1, 1, 2.345)])
    warehouse_df = raw_df.withColumn(
        "price_usd", F.col("price_usd").cast("decimal(9,3)")
    ).toDF(*map(str.upper, raw_df.columns))
    assert stage_lines(warehouse_df).dtypes == stage_lines(raw_df).dtypes
    assert collect_sorted_rows(stage_lines(warehouse_df)) == collect_sorted_rows(
        stage_lines(raw_df)
    )


def test_staging_drops_credentials_and_unknown_columns(spark):
    columns = stage_users(
        make_dataframe(spark, "raw_users", []).withColumn("recovery_code", F.lit(""))
    ).columns
    assert not {
        "password_salt",
        "password_hash",
        "recovery_code",
        "shipping_street_ddress",
    } & set(columns)
    assert len(columns) == 15


def test_date_dimension_has_iso_weekdays_and_abbreviated_names(spark):
    days = collect_sorted_rows(date_dimension(spark))
    assert (len(days), days[0][0], days[-1][0]) == (
        11_000,
        date(2010, 1, 1),
        date(2040, 2, 12),
    )
    for day, *attributes in days:
        assert attributes[:5] == [
            day,
            day.year,
            (day.month + 2) // 3,
            day.month,
            f"{day:%b}",
        ]
        assert attributes[5:] == [
            day.day,
            day.isoweekday(),
            f"{day:%a}",
            day.isoweekday() > 5,
        ]


def test_build_order_lists_dependencies_first_and_rejects_unknown_models():
    assert resolve_build_order(["dim_product"]) == ["stg_products", "dim_product"]
    with pytest.raises(ValueError, match="dim_prodcut"):
        resolve_build_order(["dim_prodcut"])


def test_staging_views_are_profiled_by_view_and_column_name(spark, odd_shop):
    column_stats = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(staging_views_build(spark, odd_shop))
    }
    assert len(column_stats) == 57
    price_stats_sql = (
        "SELECT count(*), count(*) - count(price_usd), sum(price_usd), NULL FROM line"
    )
    assert [column_stats["stg_order_items", "price_usd"]] == run_duckdb_query(
        odd_shop, price_stats_sql
    )
    flag_stats_sql = "SELECT count(*), count(*) - count(f), NULL, count(nullif(f, 0)) FROM raw_website_sessions t(_a, _b, f)"
    assert [
        column_stats["stg_website_sessions", "is_repeat_session"]
    ] == run_duckdb_query(odd_shop, flag_stats_sql)
