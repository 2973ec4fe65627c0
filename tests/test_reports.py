"""Compare reports that have no SQL equivalent with brute-force results, and check error bounds on estimates."""

from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tests.support import (
    run_duckdb_query,
    assert_rows_equal,
    reference_connected_components,
)
from tillworks.reports.baskets import (
    approx_frequent_pairs,
    frequent_bundles,
    product_anchor_rank,
    product_families,
)
from tillworks.reports.browsing import page_conversion_chance
from tillworks.reports.customers import approx_customer_reach


@pytest.fixture(params=["odd_shop", "larger_shop"])
def shop(request):
    return request.getfixturevalue(request.param)


def get_orders_by_product(data_dir, from_clause="basket"):
    rows = run_duckdb_query(
        data_dir, f"SELECT product_id, list(order_id) FROM {from_clause} GROUP BY 1"
    )
    return {item: set(orders) for item, orders in rows}


def test_frequent_bundles(spark, shop):
    orders_by_product = get_orders_by_product(shop)
    all_orders = set().union(*orders_by_product.values())
    min_support = max(5, len(all_orders) / 5000)

    def extend_bundle(bundle, orders):
        for item in orders_by_product:
            if (not bundle or item > bundle[-1]) and len(
                shared_orders := orders & orders_by_product[item]
            ) >= min_support:
                yield (*bundle, item), len(shared_orders)
                yield from extend_bundle((*bundle, item), shared_orders)

    expected = [
        (",".join(map(str, bundle)), len(bundle), n, n / len(all_orders))
        for bundle, n in extend_bundle((), all_orders)
    ]
    assert_rows_equal(
        frequent_bundles(spark, shop).collect(), [row for row in expected if row[1] > 1]
    )


def test_product_families(spark, shop):
    orders_by_product = get_orders_by_product(
        shop, "basket JOIN product USING (product_id)"
    )
    partners = {}
    for (item,) in run_duckdb_query(shop, "SELECT product_id FROM product"):
        orders = orders_by_product.get(item, set())
        candidates = [
            other
            for other in orders_by_product
            if other != item and len(orders & orders_by_product[other]) >= 2
        ]
        ranked = sorted(
            (
                -Fraction(
                    len(orders & orders_by_product[other]),
                    len(orders | orders_by_product[other]),
                ),
                other,
            )
            for other in candidates
        )
        partners[item] = ranked[0][1] if ranked else None
    family_ids = reference_connected_components(
        [(item, partner or item) for item, partner in partners.items()]
    )
    family_sizes = Counter(family_ids.values())
    expected = [
        (item, partner, family_ids[item], family_sizes[family_ids[item]])
        for item, partner in partners.items()
    ]
    assert_rows_equal(product_families(spark, shop).collect(), expected)


def test_anchor_rank_matches_power_iteration(spark, shop):
    product_index = {
        item: i
        for i, (item,) in enumerate(
            run_duckdb_query(shop, "SELECT product_id FROM product")
        )
    }
    weights = np.zeros((len(product_index), len(product_index)))
    addon_counts_sql = """SELECT product_id, primary_product_id, count(DISTINCT order_id)
        FROM sale WHERE NOT is_primary_item GROUP BY ALL"""
    for addon, primary, order_count in run_duckdb_query(shop, addon_counts_sql):
        if addon != primary and addon in product_index and primary in product_index:
            weights[product_index[addon], product_index[primary]] = order_count
    transition_matrix = np.where(weights.any(axis=1, keepdims=True), weights, 1)
    transition_matrix = transition_matrix / transition_matrix.sum(axis=1, keepdims=True)
    scores = np.full(len(product_index), 1 / len(product_index))
    for _ in range(300):
        scores = 0.15 / len(product_index) + 0.85 * scores @ transition_matrix
    expected = [
        (item, float(scores[i]), np.count_nonzero(weights[:, i]))
        for item, i in product_index.items()
    ]
    assert_rows_equal(product_anchor_rank(spark, shop).collect(), expected)


def test_conversion_probabilities_match_value_iteration(spark, shop):
    transitions = run_duckdb_query(
        shop,
        """SELECT page, lead(page) OVER (PARTITION BY website_session_id ORDER BY place)
        FROM web_view WHERE page NOT NULL""",
    )
    page_index = {
        page: i for i, page in enumerate([None, *{page for page, _ in transitions}])
    }
    src, dst = (
        np.array([page_index[page] for page in pages])
        for pages in zip(*transitions, strict=True)
    )
    view_counts, probabilities = np.bincount(src), np.zeros(len(page_index))
    for _ in range(3000):
        probabilities = np.bincount(src, probabilities[dst]) / np.maximum(
            view_counts, 1
        )
        probabilities[page_index["/thanks"]] = 1
    exit_counts = Counter(page for page, next_page in transitions if next_page is None)
    expected = [
        (page, view_counts[i], exit_counts[page], float(probabilities[i]))
        for page, i in page_index.items()
        if page is not None
    ]
    actual = page_conversion_chance(spark, shop).collect()
    assert_rows_equal(actual, expected)
    assert {page for page, *_, prob in actual if prob == 0} == {
        page for page, *_, prob in expected if prob == 0
    }


def test_frequent_pair_estimates(spark, shop):
    baskets = run_duckdb_query(
        shop,
        "SELECT list(DISTINCT product_id) FROM line WHERE order_id + product_id NOT NULL GROUP BY order_id",
    )
    counts = Counter(
        pair for (basket,) in baskets for pair in combinations(sorted(basket), 2)
    )
    expected_total = counts.total()
    actual = {
        (a, b): rest for a, b, *rest in approx_frequent_pairs(spark, shop).collect()
    }
    assert {
        pair for pair, count in counts.items() if count >= 0.0005 * expected_total
    } <= actual.keys()
    for pair, (estimate, total_pairs) in actual.items():
        assert total_pairs == expected_total and counts[pair] >= 0.0003 * expected_total
        assert abs(estimate - counts[pair]) <= 0.0001 * expected_total


def test_customer_reach_estimates(spark, shop):
    expected = run_duckdb_query(
        shop,
        """SELECT product_id, year(date_key), count(*), count(DISTINCT user_id) FROM sale
        WHERE product_id NOT NULL AND user_id NOT NULL GROUP BY CUBE (1, 2)""",
    )
    actual = {
        (item, year): (scope, *rest)
        for scope, item, year, *rest in approx_customer_reach(spark, shop).collect()
    }
    scopes = {
        (True, True): "product_year",
        (True, False): "product",
        (False, True): "year",
        (False, False): "all",
    }
    assert len(actual) == len(expected)
    for item, year, units, customers in expected:
        scope, actual_units, estimate = actual[item, year]
        assert (scope, actual_units) == (
            scopes[item is not None, year is not None],
            units,
        )
        assert abs(estimate - customers) <= max(2, 0.05 * customers)
