"""Test small examples against hand-computed results."""

from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.support import (
    parse_timestamp,
    change,
    line,
    make_order,
    make_pageview,
    product,
    make_refund,
    collect_sorted_rows,
    write_tables,
)
from tillworks.models.snapshot import fct_refunds
from tillworks.plans.product_changes import dim_product_history
from tillworks.quality.arrivals import source_freshness, source_volume_anomalies
from tillworks.reports.browsing import landing_page_performance
from tillworks.reports.follow_ups import count_purchase_transitions
from tillworks.session import create_local_dataframe


def test_volume_anomalies_flag_drops_and_surges_but_not_initial_ramp_up(
    spark, tmp_path
):
    start_date = datetime(2026, 1, 1)
    anomalous_counts = {40: 0, 50: 100, 60: 400}
    timestamps = [
        start_date + timedelta(day)
        for day in range(90)
        for _ in range(anomalous_counts.get(day, 200))
    ]
    orders = [
        make_order(n, time=ts)
        for n, ts in enumerate(
            [*timestamps, datetime(2025, 12, 18), datetime(2012, 1, 1)]
        )
    ]
    assert collect_sorted_rows(
        source_volume_anomalies(spark, write_tables(tmp_path, raw_orders=orders))
    ) == [
        ("raw_orders", date(2026, 2, 10), 0, 200, "drop"),
        ("raw_orders", date(2026, 2, 20), 100, 200, "drop"),
        ("raw_orders", date(2026, 3, 2), 400, 200, "surge"),
    ]


def test_future_dated_row_does_not_mask_stale_source(spark, tmp_path):
    orders = [make_order(1, time="2026-03-28"), make_order(2, time="2099-01-01")]
    lines = [line(1, 1, 1, time="2026-03-30 23:59")]
    freshness_df = source_freshness(
        spark, write_tables(tmp_path, raw_orders=orders, raw_order_items=lines)
    )
    assert collect_sorted_rows(
        freshness_df, "table_name", "future_rows", "days_behind", "is_fresh"
    )[:3] == [
        ("raw_order_item_refunds", 0, None, False),
        ("raw_order_items", 0, 1, True),
        ("raw_orders", 1, 3, False),
    ]


def test_refunds_are_enriched_with_sale_attributes(spark, tmp_path):
    refunds = [
        make_refund(1, 1, 2.505, "2025-01-20"),
        make_refund(2, 1, 3.0, "2025-02-01"),
    ]
    data_dir = write_tables(
        tmp_path,
        raw_orders=[make_order(5, 8)],
        raw_order_items=[line(1, 5, 7)],
        raw_order_item_refunds=refunds,
    )
    actual = collect_sorted_rows(
        fct_refunds(spark, data_dir),
        "order_item_refund_id",
        "order_id",
        "user_id",
        "product_id",
        "refund_amount_usd",
    )
    assert actual == [(1, 5, 8, 7, Decimal("2.51")), (2, 5, 8, 7, 3)]


def test_product_history_excludes_change_superseded_at_same_timestamp(spark, tmp_path):
    changes = [
        change(3, 9, product(1, "Last")),
        change(1, 2, product(1, "Typo")),
        *[change(2, 2, product(1, "Fixed"))] * 2,
    ]
    data_dir = write_tables(
        tmp_path, raw_products=[product(1, "First")], product_changes=changes
    )
    assert collect_sorted_rows(
        dim_product_history(spark, data_dir),
        "product_name",
        "valid_from",
        "valid_to",
        "is_current",
    ) == [
        ("First", None, parse_timestamp("2026-04-02"), False),
        ("Fixed", parse_timestamp("2026-04-02"), parse_timestamp("2026-04-09"), False),
        ("Last", parse_timestamp("2026-04-09"), None, True),
    ]


def test_bounce_and_conversion_rates_by_landing_page(spark, tmp_path):
    sessions = [
        {"website_session_id": n, "created_at": parse_timestamp("2025-01-15")}
        for n in range(5)
    ]
    pageviews = [
        make_pageview(n, n, "2025-01-15 10:00", "/" if n < 4 else "/catalog")
        for n in range(5)
    ]
    data_dir = write_tables(
        tmp_path,
        raw_website_sessions=sessions,
        raw_website_pageviews=[
            *pageviews,
            make_pageview(9, 0, "2025-01-15 10:05", "/cart"),
        ],
        raw_orders=[make_order(1, session=0), make_order(2, session=0)],
    )
    actual = collect_sorted_rows(
        landing_page_performance(spark, data_dir),
        "landing_page",
        "bounce_rate",
        "conversion_rate",
    )
    assert actual == [("/", 0.75, 0.25), ("/catalog", 1, 0)]


def test_purchase_transition_counts_with_tiled_baskets(spark):
    purchases = [
        (1, 1, range(9)),
        (1, 5, range(9)),
        (2, 1, [0, 1]),
        (2, 3, [0]),
        (2, 12, [0]),
        (3, 1, [0]),
    ]
    rows = [
        (user, date(2025, 1, day), item)
        for user, day, items in purchases
        for item in items
    ]
    transitions_df = count_purchase_transitions(
        create_local_dataframe(spark, rows, "user_id long, day date, product_id long"),
        2,
        tile_width=2,
    )
    assert collect_sorted_rows(transitions_df) == [
        (0, 0, 3, 2, 5, 6, 0.5),
        (1, 0, 2, 2, 3, 3, 2 / 3),
    ]
