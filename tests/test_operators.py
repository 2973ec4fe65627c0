"""Compare skew-resistant operators with brute-force results, lowering thresholds to exercise distributed paths."""

import random
from collections import Counter
from decimal import Decimal
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_rows_equal,
    collect_sorted_rows,
    reference_connected_components,
)
from tillworks.errors import JobError
from tillworks.operators.changes import diff_tables
from tillworks.operators.components import (
    connected_components,
    build_edges_by_shared_value,
)
from tillworks.operators.itemsets import (
    count_pairs,
    estimate_top_pairs,
    frequent_itemsets,
)
from tillworks.operators.propagation import propagate
from tillworks.session import session_settings, create_local_dataframe


@pytest.fixture(scope="module")
def events(spark):
    rng = random.Random(1)
    rows = [
        (
            n,
            rng.choice([1, 1, 2, n, None]),
            rng.randrange(100),
            rng.choice([None, -3, 5]),
        )
        for n in range(300)
    ]
    return create_local_dataframe(
        spark, rows, "id long, key long, time long, amount long"
    )


@pytest.fixture(scope="module")
def baskets():
    """Return many small baskets, three large ones, and one with every item, each mapping items to nullable amounts."""
    rng = random.Random(2)
    sizes = [40, 25, 12, 9, *(rng.randint(1, 4) for _ in range(60))]
    amounts = [None, None, Decimal("1.25"), Decimal("-0.10")]
    return [
        {item: rng.choice(amounts) for item in rng.sample(range(max(size, 14)), size)}
        for size in sizes
    ]


def make_basket_items(spark, baskets):
    rows = [
        (basket_id, item, amount)
        for basket_id, basket in enumerate(baskets)
        for item, amount in basket.items()
    ]
    return create_local_dataframe(
        spark, rows, "basket long, item long, amount decimal(22,2)"
    )


@pytest.mark.parametrize(
    ("min_baskets", "tile_width"), [(1, 5), (2, 5), (3, 20), (2, 100), (6, 5)]
)
def test_count_pairs_is_exact_across_support_thresholds_and_tile_widths(
    spark, baskets, min_baskets, tile_width
):
    expected = []
    for a, b in combinations(range(40), 2):
        shared_baskets = [basket for basket in baskets if a in basket and b in basket]
        amounts = [
            basket[item]
            for basket in shared_baskets
            for item in (a, b)
            if basket[item] is not None
        ]
        if len(shared_baskets) >= min_baskets:
            expected.append(
                (a, b, len(shared_baskets), sum(amounts) if amounts else None)
            )
    assert (
        collect_sorted_rows(
            count_pairs(make_basket_items(spark, baskets), min_baskets, tile_width)
        )
        == expected
    )


def test_count_pairs_does_not_explode_oversized_basket(spark):
    """Generating all two billion pairs is infeasible, and no item can be pruned as each is also in a second basket."""
    items = spark.range(64_000)
    basket_items = items.selectExpr("-1L AS basket", "id AS item").union(
        items.selectExpr("id div 2", "id")
    )
    assert collect_sorted_rows(
        count_pairs(basket_items, 2)
        .groupBy("baskets", F.expr("item_b - item_a"))
        .count()
    ) == [(2, 1, 32_000)]


@pytest.mark.parametrize("tile_width", [3, 256])
def test_frequent_itemsets_have_no_size_limit(spark, tile_width):
    rng = random.Random(3)
    baskets = [{*rng.sample(range(12), rng.randint(1, 6))} for _ in range(40)] + [
        {1, 3, 5, 7, 9, 11}
    ] * 3
    baskets.append(set(range(12)))
    counts = Counter(
        subset
        for basket in baskets
        for size in range(2, 7)
        for subset in combinations(sorted(basket), size)
    )
    basket_items = make_basket_items(spark, map(dict.fromkeys, baskets)).drop("amount")
    actual = {
        tuple(items): count
        for items, count in frequent_itemsets(basket_items, 3, tile_width).collect()
    }
    assert actual == {subset: count for subset, count in counts.items() if count >= 3}
    assert max(map(len, actual)) == 6


def test_pair_estimates_stay_within_error_bound_with_few_counters(spark):
    rng = random.Random(4)
    baskets = [
        {*rng.sample(range(200), 4), *([0, 1] if n % 2 else [])} for n in range(600)
    ] + [set(range(30))]
    counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    basket_items = make_basket_items(spark, map(dict.fromkeys, baskets)).drop("amount")
    estimates = {
        (a, b): n
        for a, b, n in estimate_top_pairs(
            basket_items, k=20, counters=200, tile_width=8
        ).collect()
    }
    assert (0, 1) in estimates
    assert all(
        0 <= estimate - counts[pair] <= 3 * counts.total() / 200
        for pair, estimate in estimates.items()
    )


@pytest.mark.parametrize("links_per_batch", [1, 50, 10_000])
def test_connected_components_handles_long_chains_and_large_stars(
    spark, monkeypatch, links_per_batch
):
    monkeypatch.setattr("tillworks.operators.components.ARROW_BATCHES_AT_ONCE", 1)
    chain = random.Random(5).sample(range(-50, 150), 200)
    edges = [
        *pairwise(chain),
        *((1000, 1001 + n) for n in range(100)),
        (500, 501),
        (501, 500),
    ]
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(links_per_batch)}
    ):
        labels = connected_components(
            create_local_dataframe(spark, [*edges, (7000, 7000)], "a long, b long")
        )
    assert dict(labels.collect()) == reference_connected_components(edges)


def test_shared_value_edges_form_star_instead_of_clique(spark):
    df = create_local_dataframe(
        spark,
        [(n, "office" if n < 50 else None) for n in range(60)],
        "id long, address string",
    )
    assert collect_sorted_rows(build_edges_by_shared_value(df, "id", ["address"])) == [
        (n, 0) for n in range(1, 50)
    ]


@pytest.fixture(scope="module")
def network(spark):
    """Return nodes, edges and the exact solution. Nodes 0-7 are randomly linked; the 8-9 cycle has no inflow."""
    rng = random.Random(6)
    edges = [
        (rng.randrange(8), rng.randrange(10), rng.random() / 12) for _ in range(25)
    ]
    edges += [(8, 9, 0.5), (9, 8, 0.5)]
    base_values = [1.0, 2.0, 0.5, 1.0, *[0.0] * 6]
    weights = np.zeros((10, 10))
    for node, origin, weight in edges:
        weights[node, origin] += weight
    return (
        create_local_dataframe(spark, enumerate(base_values), "node long, base double"),
        create_local_dataframe(spark, edges, "node long, origin long, weight double"),
        np.linalg.solve(np.eye(10) - weights, base_values),
    )


def test_propagation_matches_linear_system_solution(network):
    nodes, edges, solution = network
    values = [value for _, value in collect_sorted_rows(propagate(nodes, edges))]
    assert values == pytest.approx(solution, rel=1e-9)
    assert values[8:] == [0, 0]


def test_propagation_converges_on_nearly_closed_cycles_in_large_graph(spark):
    """Node 0 flows into a cycle (nodes 1-3) and a clique (nodes 4-6). Node 7 has only a self-loop."""
    nodes = spark.range(5000).selectExpr("id AS node", "int(id = 0) AS base")
    edges = [(1, 0, 1e-7), (1, 2, 1 - 2e-7), (2, 3, 1.0), (3, 1, 1.0), (7, 7, 1.0)]
    edges += [
        (a, b, (1 - 4e-5) / 2) if a != b else (a, 0, 1e-5)
        for a in (4, 5, 6)
        for b in (4, 5, 6)
    ]
    values = propagate(
        nodes,
        create_local_dataframe(spark, edges, "node long, origin long, weight double"),
    )
    assert [value for _, value in collect_sorted_rows(values)] == pytest.approx(
        [1, *[0.5] * 3, *[0.25] * 3, *[0] * 4993], 1e-6, 0
    )


def test_propagation_raises_when_not_converged(network):
    with pytest.raises(JobError, match="still moving"):
        propagate(*network[:2], max_rounds=1)


def test_diff_tables_is_null_safe_and_nan_safe(spark):
    nan = float("nan")
    schema = "id long, a double, b long"
    source = create_local_dataframe(
        spark,
        [(1, nan, None), (2, 0.1 + 0.2, 1), (3, None, 5), (4, None, None)],
        schema,
    )
    replica = create_local_dataframe(
        spark, [(1, nan, None), (2, 0.3, 1), (3, 5.0, None), (5, None, None)], schema
    )
    assert_rows_equal(
        diff_tables(source, replica, ["id"]).collect(),
        [
            (2, "changed", "a"),
            (3, "changed", "a,b"),
            (4, "only_source", None),
            (5, "only_replica", None),
        ],
    )


def test_estimate_top_pairs_is_empty_without_pairs(spark):
    assert estimate_top_pairs(
        make_basket_items(spark, [{1: None}, {2: None}]), k=5, counters=10
    ).isEmpty()
