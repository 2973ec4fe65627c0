"""Test data quality checks and column profiling not covered by the SQL comparison tests."""

import pytest
from pyspark.sql import types as T

from tests.support import (
    run_duckdb_query,
    collect_sorted_rows,
    reference_connected_components,
)
from tillworks.quality.checks import AcceptedValues
from tillworks.quality.duplicates import linked_customer_accounts
from tillworks.quality.profile import raw_column_profile
from tillworks.quality.suite import MODEL_CHECKS, SOURCE_CHECKS
from tillworks.session import create_local_dataframe
from tillworks.sources.schemas import ORDERS, Table


def test_suite_declares_expected_number_of_checks():
    assert sum(map(len, [*SOURCE_CHECKS.values(), *MODEL_CHECKS.values()])) == 58


def test_accepted_values_handles_quotes_and_backslashes(spark):
    df = create_local_dataframe(
        spark, [("it's",), ("a\\b",), ("its",), (None,)], "word string"
    )
    assert collect_sorted_rows(
        AcceptedValues("word", ("it's", "a\\b")).violations(df)
    ) == [("its",)]


@pytest.mark.parametrize("shop", ["odd_shop", "sample_shop"])
def test_column_profile_is_exact_except_for_approx_distinct_count(request, spark, shop):
    data_dir = request.getfixturevalue(shop)
    profile = collect_sorted_rows(raw_column_profile(spark, data_dir))
    assert len(profile) == 57 and not any(
        column.startswith("password") for _, column, *_ in profile
    )
    metrics_sql = "count(*), count(*) - count(v), count(*) FILTER (trim(v, ' ') = ''), max(length(v)), count(DISTINCT v)"
    for (
        table,
        column,
        row_count,
        null_count,
        blank_count,
        max_length,
        approx_distinct,
    ) in profile:
        [expected] = run_duckdb_query(
            data_dir,
            f"SELECT {metrics_sql} FROM (SELECT {column}::VARCHAR AS v FROM {table})",
        )
        assert (row_count, null_count) == expected[:2]
        assert (blank_count, max_length) in (expected[2:4], (None, None))
        assert abs(approx_distinct - expected[4]) <= max(2, 0.08 * expected[4])


@pytest.mark.parametrize("shop", ["odd_shop", "sample_shop"])
def test_linked_accounts_match_pairwise_comparison(request, spark, shop):
    data_dir = request.getfixturevalue(shop)
    edges = run_duckdb_query(
        data_dir,
        """WITH u AS (SELECT user_id, nullif(lower(trim(COLUMNS('email|shipping'), ' ')), '') FROM raw_users)
        SELECT a.user_id, b.user_id FROM u a JOIN u b ON a.user_id = b.user_id OR a.email = b.email OR (
            a.shipping_street_ddress = b.shipping_street_ddress AND a.shipping_postal_code = b.shipping_postal_code
            AND a.shipping_country = b.shipping_country)""",
    )
    group_by_user = reference_connected_components(edges)
    order_groups = [
        group_by_user.get(user)
        for (user,) in run_duckdb_query(data_dir, "SELECT user_id FROM raw_orders")
    ]
    expected = [
        (user, group, [*group_by_user.values()].count(group), order_groups.count(group))
        for user, group in group_by_user.items()
    ]
    assert collect_sorted_rows(linked_customer_accounts(spark, data_dir)) == sorted(
        expected
    )
