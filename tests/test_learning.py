"""Tests that models match or beat simple baselines on held-out data and that estimators recover simulated effects."""

from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tests.support import (
    run_duckdb_query,
    line,
    make_order,
    product,
    collect_sorted_rows,
    write_tables,
)
from tillworks.learning import classifier, forecast
from tillworks.learning.cannibalization import launch_cannibalization
from tillworks.learning.conversion import session_conversion_model
from tillworks.learning.promotions import promotion_uplift
from tillworks.learning.recommendations import product_recommendations
from tillworks.learning.refund_risk import refund_risk_model, score_refund_risk
from tillworks.learning.segments import customer_segments
from tillworks.models.shop import open_shop
from tillworks.session import create_local_dataframe

START_MONDAY = datetime(2025, 1, 6)


@pytest.fixture(scope="module")
def large_shop(data_root):
    return str(data_root / "sf0.1")


def compute_auc(scores, labels) -> float:
    ranks = pd.Series(scores).rank().to_numpy()
    labels = np.array(labels)
    return (ranks[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


@pytest.mark.parametrize(
    ("model", "examples"),
    [
        (
            refund_risk_model,
            "SELECT order_item_id, created_at, product_id, refund_amount_usd > 0 FROM refunded_line",
        ),
        (
            session_conversion_model,
            """SELECT website_session_id, created_at, [utm_source, device_type]::VARCHAR,
                EXISTS (FROM raw_orders o WHERE o.website_session_id = s.website_session_id) FROM web_session s""",
        ),
    ],
    ids=["refunds", "conversion"],
)
def test_classifier_matches_group_rate_baseline_auc_and_is_calibrated(
    spark, large_shop, model, examples
):
    baseline = run_duckdb_query(
        large_shop,
        f"""SELECT id, outcome, avg(known) OVER (), coalesce(avg(known) OVER (PARTITION BY kind), avg(known) OVER ())
        FROM (SELECT *, if(time < '2025-07-01', outcome::INT, NULL) AS known
            FROM ({examples}) t(id, time, kind, outcome))
        QUALIFY time >= '2025-07-01' ORDER BY id""",
    )
    ids, labels, base_rates, group_rates = zip(*baseline, strict=True)
    scored_ids, probabilities, scored_labels = zip(
        *collect_sorted_rows(model(spark, large_shop)), strict=True
    )
    assert (scored_ids, scored_labels) == (ids, labels)
    assert compute_auc(probabilities, labels) >= compute_auc(group_rates, labels) - 0.01
    assert np.mean(probabilities) == pytest.approx(base_rates[0], rel=0.15)


def test_saved_model_scores_edge_case_lines_without_refund_data(
    spark, odd_shop, tmp_path
):
    scored = collect_sorted_rows(
        refund_risk_model(spark, odd_shop, model_path=str(tmp_path / "model"))
    )
    holdout_df = open_shop(spark, odd_shop).lines.where("created_at >= '2025-07-01'")
    model = PipelineModel.load(str(tmp_path / "model"))
    rescored = collect_sorted_rows(
        score_refund_risk(holdout_df, model), "order_item_id", "refund_probability"
    )
    assert rescored == [row[:2] for row in scored] and all(
        0 < probability < 1 for _, probability in rescored
    )


@pytest.mark.parametrize(
    "history", [[], [("a", False)] * 9], ids=["empty", "one outcome"]
)
def test_classifier_handles_empty_or_single_class_training_data(spark, history):
    model = classifier.train(
        create_local_dataframe(spark, history, "tag string, hit boolean"),
        ["tag"],
        "hit",
    )
    scored = classifier.score(
        create_local_dataframe(spark, [("a",), ("new",), (None,)], "tag string"),
        model,
        "p",
    )
    assert all(0 < probability <= 0.5 for _, probability in scored.collect())


def test_forecast_beats_recent_mean_baseline(spark, large_shop):
    baseline_sql = "SELECT product_id, count(*) / 8 FROM line WHERE date_key BETWEEN '2026-01-05' AND '2026-03-01' GROUP BY 1"
    means = dict(run_duckdb_query(large_shop, baseline_sql))
    rows = collect_sorted_rows(forecast.product_demand_forecast(spark, large_shop))
    assert (
        len(rows)
        == 4 * run_duckdb_query(large_shop, "SELECT count(*) FROM product")[0][0]
    )
    squared_error = sum((predicted - actual) ** 2 for *_, predicted, actual in rows)
    assert squared_error < sum(
        (means.get(item, 0) - actual) ** 2 for item, *_, actual in rows
    )


def test_forecast_has_no_data_leakage_and_covers_unsold_products(spark, odd_shop):
    shop = open_shop(spark, odd_shop)
    start = date(2025, 10, 6)
    rows = collect_sorted_rows(forecast.product_demand_forecast(spark, odd_shop, start))
    history_df = forecast.compute_weekly_units(
        shop.lines.where(F.col("created_at") < "2025-10-06"), shop.products, start
    )
    history_only_forecast = collect_sorted_rows(
        forecast.forecast_demand(history_df, shop.products, start, 4)
    )
    assert [row[2] for row in rows] == pytest.approx(
        [row[-1] for row in history_only_forecast]
    )
    assert len(rows) == 4 * shop.products.count() and all(
        0 <= row[2] < 1000 for row in rows
    )
    actual_units = run_duckdb_query(
        odd_shop,
        "SELECT (product_id, date_trunc('week', date_key)::DATE), count(*) FROM line GROUP BY 1",
    )
    assert [row[3] for row in rows] == [
        dict(actual_units).get(row[:2], 0) for row in rows
    ]


def test_total_forecast_scales_prior_year_seasonality_to_current_level():
    last_year = {week: 300 if -53 < week < -40 else 100 for week in range(-70, -8)}
    assert forecast.forecast_total_units(
        last_year | dict.fromkeys(range(-8, 0), 200), 3
    )[1:] == [600, 600]
    assert forecast.forecast_total_units({-2: 10, -1: 20}, 2) == [15, 15]
    assert forecast.forecast_total_units({}, 1) == [0]


def test_total_forecast_uses_all_years_and_ignores_outlier_dates():
    six_years = {week: 700 if -313 < week < -300 else 100 for week in range(-330, 0)}
    assert forecast.forecast_total_units(
        six_years | {-2913: 1, -2911: 5000, -3000: 1}, 2
    )[1] == pytest.approx(200)


def get_purchases_by_user(shop, date_filter):
    query = f"SELECT user_id, list(product_id) FROM sale JOIN product USING (product_id) WHERE {date_filter} GROUP BY 1"
    return {
        user: set(items)
        for user, items in run_duckdb_query(shop, query)
        if user is not None
    }


def get_validated_recommendations(spark, shop):
    """Return recommendations by customer, asserting each list is complete, sorted and excludes past purchases."""
    purchased = get_purchases_by_user(shop, "date_key < '2026-01-01'")
    catalog = {
        item for (item,) in run_duckdb_query(shop, "SELECT product_id FROM product")
    }
    recommendations = {user: [] for user in purchased}
    for user, *entry in collect_sorted_rows(product_recommendations(spark, shop)):
        recommendations[user].append(entry)
    for user, entries in recommendations.items():
        ranks, items, scores = (
            [entry[column] for entry in entries] for column in range(3)
        )
        assert ranks == list(range(1, min(10, len(catalog - purchased[user])) + 1))
        assert len(set(items) & catalog - purchased[user]) == len(
            items
        ) and scores == sorted(scores, reverse=True)
    return {
        user: {item for _, item, _ in entries}
        for user, entries in recommendations.items()
    }


@pytest.mark.parametrize("broadcast", [0, 10**6])
def test_recommendations_return_remaining_products_when_few_are_unpurchased(
    spark, odd_shop, monkeypatch, broadcast
):
    monkeypatch.setattr(
        "tillworks.learning.recommendations.MAX_BROADCAST_EFFECTS", broadcast
    )
    assert {
        len(items) for items in get_validated_recommendations(spark, odd_shop).values()
    } > {10}


def test_recommendations_beat_popularity_baseline(spark, larger_shop):
    purchased, holdout = (
        get_purchases_by_user(larger_shop, f"date_key {op} '2026-01-01'")
        for op in ("<", ">=")
    )
    buyer_counts = (
        pd.Series([item for items in purchased.values() for item in items])
        .value_counts()
        .to_dict()
    )
    popular = sorted(buyer_counts, key=lambda item: (-buyer_counts[item], item))
    baseline = {
        user: set([item for item in popular if item not in items][:10])
        for user, items in purchased.items()
    }

    def count_hits(recommendations):
        return sum(
            len(items & holdout.get(user, set()))
            for user, items in recommendations.items()
        )

    assert count_hits(
        get_validated_recommendations(spark, larger_shop)
    ) >= 1.5 * count_hits(baseline)


def test_segments_are_compact_and_ordered_by_spend(spark, larger_shop):
    customers = (
        customer_segments(spark, larger_shop).toArrow().to_pandas().astype(float)
    )
    log_features = np.log1p(customers[["recency_days", "order_count", "spend"]])
    points = (log_features - log_features.mean()) / log_features.std(ddof=0)
    distances = (
        (
            points.to_numpy()[:, None]
            - points.groupby(customers.segment).mean().to_numpy()
        )
        ** 2
    ).sum(axis=2)
    assignments = customers.segment.to_numpy(int) - 1
    mean_spend = customers.groupby("segment").spend.mean()
    assert (
        list(mean_spend.index) == [1, 2, 3, 4, 5] and mean_spend.is_monotonic_increasing
    )
    assert (distances.argmin(axis=1) == assignments).mean() >= 0.95
    assert (
        distances[np.arange(len(assignments)), assignments].sum()
        <= 0.35 * (points.to_numpy() ** 2).sum()
    )


def test_segments_handle_few_customers_and_invalid_values(spark, tmp_path):
    orders = [
        make_order(1, 1, time="2099-01-01", price=-5.0),
        make_order(2, 2, time="2026-03-30", price=float("nan")),
        make_order(3),
    ]
    rows = collect_sorted_rows(
        customer_segments(spark, write_tables(tmp_path, raw_orders=orders))
    )
    assert [row[:4] for row in rows] == [(1, 0, 1, 0), (2, 1, 1, 0)] and {
        row[4] for row in rows
    } <= {1, 2}


def write_weekly_orders(folder, products, make_baskets):
    """Write 21 weeks of orders; ``make_baskets(week)`` lists each order's (product, price) pairs, primary first."""
    orders, lines = [], []
    for week in range(21):
        for basket in make_baskets(week):
            time = START_MONDAY + timedelta(weeks=week)
            orders.append(make_order(len(orders), headline=basket[0][0], time=time))
            for item, price in basket:
                lines.append(line(len(lines), len(orders) - 1, item, price, time))
    return write_tables(
        folder, raw_products=products, raw_orders=orders, raw_order_items=lines
    )


@pytest.mark.parametrize(
    ("taken", "growth"),
    [(0, 1), (20, 1), (10, 1), (0, 3)],
    ids=["added", "replaced", "half", "shop grows"],
)
def test_promotion_uplift_recovers_simulated_effect(spark, tmp_path, taken, growth):
    """A two-week promotion cuts product 1's margin from 6 to 4 and doubles its orders, diverting ``taken`` from 2.

    Both sell with product 3, which has zero margin. Product 4 is the control, and its price only increases.
    """

    def make_baskets(week):
        is_promoted = week in (10, 11)
        promoted_item = (1, 8.0 if is_promoted else 10.0)
        substitute = (2, 10.0)
        addon = (3, 4.0)
        orders = [[promoted_item, addon]] * (40 if is_promoted else 20) + [
            [substitute, addon]
        ] * (30 - taken * is_promoted)
        return (orders + [[(4, 10.0 if week < 15 else 12.0)]] * 20) * (
            growth if week >= 10 else 1
        )

    [result] = promotion_uplift(
        spark,
        write_weekly_orders(tmp_path, [product(n) for n in (1, 2, 3, 4)], make_baskets),
    ).collect()
    assert result[:8] == (
        1,
        "Product 1",
        date(2025, 3, 17),
        2,
        10,
        8,
        80 * growth,
        pytest.approx(40 * growth),
    )
    assert (result.own_uplift, result.addon_uplift, result.reason) == (
        80 * growth,
        0,
        None,
    )
    assert float(result.diverted_profit) == pytest.approx(2 * taken * 6, rel=0.05)
    assert (
        result.net_uplift == result.own_uplift - result.diverted_profit
        and result.standard_error > 0
    )


@pytest.mark.parametrize(
    ("taken", "before", "after"),
    [(0, 1, 1), (10, 1, 1), (5, 1, 3), (0, 2, 1)],
    ids=["added", "replaced", "half while the shop grows", "shop shrinks"],
)
def test_cannibalization_recovers_simulated_effect(
    spark, tmp_path, taken, before, after
):
    """Product 11 diverts ``taken`` of its ten weekly orders from product 1, which sells with the same add-on.

    Product 12 sells only in single-item orders, and product 3 is the control.
    """

    def make_baskets(week):
        is_launched, addon = week >= 10, (2, 10.0)
        orders = [[(1, 10.0), addon]] * (40 - taken * is_launched) + [[(3, 10.0)]] * 20
        return (orders + [[(11, 10.0), addon], [(12, 10.0)]] * 10 * is_launched) * (
            after if is_launched else before
        )

    catalog = [
        *map(product, (1, 2, 3)),
        *(product(n, launched=START_MONDAY + timedelta(weeks=10)) for n in (11, 12)),
    ]
    result = launch_cannibalization(
        spark, write_weekly_orders(tmp_path, catalog, make_baskets)
    )
    assert collect_sorted_rows(
        result, "product_id", "revenue", "cannibalized_revenue", "reason"
    ) == [
        *((n, 0, None, "too_early") for n in (1, 2, 3)),
        (11, 800 * after, 80 * taken * after, None),
        (12, 800 * after, 0, "no_rivals"),
    ]


def test_effect_estimates_are_null_without_control_group(spark, tmp_path):
    def make_baskets(week):
        return [[(1, 8.0 if week == 5 else 10.0), *[(2, 10.0)] * (week >= 10)]] * 5

    shop = write_weekly_orders(
        tmp_path,
        [product(1), product(2, launched=START_MONDAY + timedelta(weeks=10))],
        make_baskets,
    )
    assert collect_sorted_rows(
        promotion_uplift(spark, shop), "units", "net_uplift", "reason"
    ) == [(5, None, "no_control")]
    launches = launch_cannibalization(spark, shop).where("product_id = 2")
    assert collect_sorted_rows(
        launches, "revenue", "cannibalization_rate", "reason"
    ) == [(400, None, "no_control")]


def test_effect_estimates_are_consistent_on_edge_case_data(spark, odd_shop):
    launches = launch_cannibalization(spark, odd_shop, weeks=2).collect()
    assert [(len(launches),)] == run_duckdb_query(
        odd_shop, "SELECT count(*) FROM product"
    )
    assert all(
        row.reason or row.cannibalized_revenue + row.incremental_revenue == row.revenue
        for row in launches
    )
    promotions = promotion_uplift(spark, odd_shop).collect()
    assert promotions and all(
        row.promotion_price < row.regular_price for row in promotions
    )
    assert all((row.net_uplift is None) == bool(row.reason) for row in promotions)
