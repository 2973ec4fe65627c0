"""Data quality checks for the shop's sources and models, and reports of the rows that fail them."""

from collections.abc import Iterable
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.columns import or_zero
from tillworks.functions.money import total
from tillworks.models.shop import FACT_TABLE, Shop, open_shop, upstream_of
from tillworks.models.star import add_fact_measures
from tillworks.models.summary import SUMMARY_TABLE
from tillworks.operators.frames import prepend_literal_columns, union_by_name
from tillworks.quality.checks import (
    AcceptedValues,
    Check,
    CheckResult,
    ExactlyOne,
    ForbiddenCondition,
    NotNull,
    Relationship,
    SameRowCount,
    CheckSuite,
    TableProvider,
    Unique,
    find_row_failures,
    run_checks,
)
from tillworks.scratch import checkpointed
from tillworks.session import map_concurrently, run_concurrently, create_local_dataframe
from tillworks.sources.schemas import RAW_TABLES, Table


def _not_null_checks(*columns: str) -> list[Check]:
    return [NotNull(column) for column in columns]


def _primary_key_checks(key: str, *required_columns: str) -> list[Check]:
    return [Unique((key,)), *_not_null_checks(key, *required_columns)]


REFUND_NOT_NEGATIVE = ForbiddenCondition("refund_not_negative", "refund_amount_usd < 0")
REFUND_WITHIN_PRICE = ForbiddenCondition(
    "refund_within_price", "refund_amount_usd > price_usd"
)
ONE_PRIMARY_ITEM = ExactlyOne(
    "one_primary_item", group="order_id", flag="is_primary_item"
)
FACT_ROW_COUNT_MATCH = SameRowCount("stg_order_items")
FACT_RELATIONSHIPS = (
    Relationship("date_key", "dim_date", "date_key"),
    Relationship("product_id", "dim_product", "product_id"),
    Relationship("primary_product_id", "dim_product", "product_id"),
)

SOURCE_CHECKS: CheckSuite = {
    "raw_orders": _primary_key_checks("order_id"),
    "raw_order_items": _primary_key_checks("order_item_id", "order_id", "product_id"),
    "raw_order_item_refunds": _primary_key_checks(
        "order_item_refund_id", "order_item_id"
    ),
    "raw_products": _primary_key_checks("product_id"),
    "raw_users": _primary_key_checks("user_id"),
    "raw_employees": _primary_key_checks("employee_id"),
    "raw_website_sessions": _primary_key_checks("website_session_id"),
    "raw_website_pageviews": _primary_key_checks(
        "website_pageview_id", "website_session_id"
    ),
}
MODEL_CHECKS: CheckSuite = {
    "int_order_items_with_refunds": _primary_key_checks(
        "order_item_id", "order_id", "product_id", "price_usd", "refund_amount_usd"
    ),
    SUMMARY_TABLE: _not_null_checks(
        "month", "product_name", "total_revenue", "order_count"
    ),
    "dim_date": [
        *_primary_key_checks("date_key", "full_date", "year", "quarter", "month"),
        AcceptedValues("is_weekend", (True, False)),
    ],
    "dim_product": _primary_key_checks("product_id", "product_name"),
    FACT_TABLE: [
        *_primary_key_checks(
            "order_item_id", "order_id", "date_key", "product_id", "primary_product_id"
        ),
        *_not_null_checks(
            "price_usd", "cogs_usd", "refund_amount_usd", "is_primary_item"
        ),
        AcceptedValues("has_refund", (True, False)),
        *FACT_RELATIONSHIPS,
        REFUND_NOT_NEGATIVE,
        REFUND_WITHIN_PRICE,
        ONE_PRIMARY_ITEM,
        FACT_ROW_COUNT_MATCH,
    ],
}

# Advisory only: staging casts any non-zero flag to true, and reports normalize device names.
SOURCE_VALUE_CHECKS = {
    "raw_order_items": [AcceptedValues("is_primary_item", (0, 1))],
    "raw_website_sessions": [
        AcceptedValues("is_repeat_session", (0, 1)),
        AcceptedValues("device_type", ("desktop", "mobile", "tablet")),
    ],
}

DECLARED_CHECKS: CheckSuite = {**SOURCE_CHECKS, **MODEL_CHECKS}
BUSINESS_RULES = "business_rules"
REFUNDED_LINES_MODEL = "int_order_items_with_refunds"
UNCHECKED_FACT_COLUMNS = (
    "user_id",
    "gross_profit_usd",
    "net_revenue_usd",
    "net_profit_usd",
    "created_at",
)


def select_checks(names: Iterable[str], upstream: bool) -> CheckSuite:
    """Select the checks for the named tables, including their upstream dependencies if ``upstream`` is set.

    The name `BUSINESS_RULES` selects the fact table's four rules on refunds, primary items and row count.
    """
    selected_names = set(names)
    if upstream:
        selected_names = selected_names.union(*map(upstream_of, selected_names))
    rules = [
        REFUND_NOT_NEGATIVE,
        REFUND_WITHIN_PRICE,
        ONE_PRIMARY_ITEM,
        FACT_ROW_COUNT_MATCH,
    ]
    suite = {FACT_TABLE: rules} if BUSINESS_RULES in selected_names else {}
    return suite | {
        table: checks
        for table, checks in DECLARED_CHECKS.items()
        if table in selected_names
    }


def run_suite(shop: Shop, suite: CheckSuite = DECLARED_CHECKS) -> list[CheckResult]:
    """Run a check suite. If the fact is not materialized, join lines to refunds and orders once for all checks."""
    if FACT_TABLE in shop.assigned or FACT_TABLE not in suite:
        return run_checks(shop.spark, suite, shop)
    line_checks = {
        table: checks
        for table, checks in suite.items()
        if table in (REFUNDED_LINES_MODEL, FACT_TABLE)
    }
    other_checks = {
        table: checks for table, checks in suite.items() if table not in line_checks
    }

    def run_line_checks() -> list[CheckResult]:
        orders = shop.orders.selectExpr(
            "order_id", "user_id", "primary_product_id", "true AS has_order"
        )
        joined = add_fact_measures(
            shop.refunded_lines.join(orders, "order_id", "left"), keep=["has_order"]
        )
        lines = checkpointed(joined.drop(*UNCHECKED_FACT_COLUMNS))
        tables = {
            name: shop[name] for name in ("stg_order_items", "dim_date", "dim_product")
        }
        return run_checks(
            shop.spark,
            line_checks,
            tables
            | {REFUNDED_LINES_MODEL: lines, FACT_TABLE: lines.filter("has_order")},
        )

    return list(
        chain(
            *run_concurrently(
                shop.spark,
                lambda: run_checks(shop.spark, other_checks, shop),
                run_line_checks,
            )
        )
    )


def find_failing_keys(
    shop: Shop, kinds: tuple[type, ...] = (Unique, NotNull)
) -> DataFrame:
    """Return the keys of source rows that fail checks of the given types, with a row count per key."""

    def find_table_failures(table: Table) -> list[DataFrame]:
        failures = []
        for check in SOURCE_CHECKS[table.name]:
            if isinstance(check, kinds):
                violations = check.violations(shop[table.name])
                key_counts = (
                    violations
                    if isinstance(check, Unique)
                    else violations.groupBy(*table.key).count()
                )
                labels = {
                    "table_name": table.name,
                    "check_name": check.name,
                    "column_name": check.column,
                }
                failures.append(
                    prepend_literal_columns(
                        key_counts.toDF("row_id", "row_count"), **labels
                    )
                )
        return failures

    return union_by_name(
        chain.from_iterable(
            map_concurrently(shop.spark, find_table_failures, RAW_TABLES)
        )
    )


def find_invalid_values(suite: CheckSuite, tables: TableProvider) -> DataFrame:
    """Return each distinct value that fails a column check, cast to string, with its row count."""
    invalid_values = union_by_name(
        prepend_literal_columns(
            check.violations(tables[table], tables).select(
                F.col(check.column).cast("string").alias("bad_value")
            ),
            table_name=table,
            column_name=check.column,
        )
        for table, checks in suite.items()
        for check in checks
    )
    return invalid_values.groupBy(invalid_values.columns).agg(
        F.count("*").alias("row_count")
    )


def find_foreign_key_violations(
    fact: DataFrame, dimensions: TableProvider
) -> DataFrame:
    """Return each fact row's date and product keys that are missing from their dimension, in one pass over the fact."""
    struct_template = "struct(order_item_id, '{0}' AS column_name, order_id, string({0}) AS missing_value)"
    return find_row_failures(
        fact,
        {check: struct_template.format(check.column) for check in FACT_RELATIONSHIPS},
        dimensions,
    )


def find_out_of_bounds_refunds(fact: DataFrame) -> DataFrame:
    """Return fact rows whose total refund is negative or exceeds the price; a row can violate both rules."""
    struct_template = (
        "struct(order_item_id, '{}' AS violation, price_usd, refund_amount_usd)"
    )
    return find_row_failures(
        fact,
        {
            REFUND_NOT_NEGATIVE: struct_template.format("negative"),
            REFUND_WITHIN_PRICE: struct_template.format("exceeds_price"),
        },
    )


def reconcile_revenue_totals(fact: DataFrame) -> DataFrame:
    """Sum the fact measures and check that net revenue plus refunds equals revenue, to the cent."""
    difference = (
        or_zero("total_net_revenue")
        + or_zero("total_refunds")
        - or_zero("total_revenue")
    )
    return fact.agg(
        total("price_usd").alias("total_revenue"),
        total("gross_profit_usd").alias("total_gross_profit"),
        total("net_revenue_usd").alias("total_net_revenue"),
        total("refund_amount_usd").alias("total_refunds"),
    ).withColumn("identity_holds", difference == 0)


def check_suite_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the failure count and status of every declared source and model check."""
    results = [
        (*result, result.status) for result in run_suite(open_shop(spark, data_dir))
    ]
    schema = "table_name string, check_name string, column_name string, failures long, status string"
    return create_local_dataframe(spark, results, schema)


def check_source_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return source rows with duplicate keys or null required IDs, which need fixing upstream."""
    return find_failing_keys(open_shop(spark, data_dir))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate primary keys in each source table."""
    return find_failing_keys(open_shop(spark, data_dir), kinds=(Unique,)).drop(
        "check_name"
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return source rows in which a required ID is null."""
    return find_failing_keys(open_shop(spark, data_dir), kinds=(NotNull,)).drop(
        "check_name"
    )


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return source flags and device names that are not among the accepted values."""
    return find_invalid_values(SOURCE_VALUE_CHECKS, open_shop(spark, data_dir))


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fact rows whose date, product or primary product has no matching dimension row."""
    shop = open_shop(spark, data_dir)
    return find_foreign_key_violations(shop.fact, shop)


def check_refund_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fact rows whose total refund is negative or exceeds the price."""
    return find_out_of_bounds_refunds(open_shop(spark, data_dir).fact)


def check_refund_not_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fact rows whose total refund is negative."""
    violations = REFUND_NOT_NEGATIVE.violations(open_shop(spark, data_dir).fact)
    return violations.select("order_item_id", "refund_amount_usd")


def check_refund_within_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fact rows whose total refund exceeds the price."""
    violations = REFUND_WITHIN_PRICE.violations(open_shop(spark, data_dir).fact)
    return violations.select("order_item_id", "price_usd", "refund_amount_usd")


def check_one_primary_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders that have lines but not exactly one primary item. Only violations are joined to the orders."""
    shop = open_shop(spark, data_dir)
    violations = ONE_PRIMARY_ITEM.violations(shop.lines).join(
        shop.orders, "order_id", "left_semi"
    )
    return violations.toDF("order_id", "primary_item_count")


def check_rowcount_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the fact and staging row counts if the join to orders dropped lines, otherwise no rows."""
    shop = open_shop(spark, data_dir)
    return FACT_ROW_COUNT_MATCH.violations(shop.fact, shop).toDF("fct_n", "stg_n")


def check_measure_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table's totals and whether net revenue plus refunds equals revenue."""
    return reconcile_revenue_totals(open_shop(spark, data_dir).fact)
