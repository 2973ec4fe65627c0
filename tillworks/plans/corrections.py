"""Apply order line corrections and catalog changes to the stored raw tables and propagate them to the marts.

The raw tables and the three marts are published atomically, so readers never see corrected lines with a stale fact
table, and an interrupted run changes nothing. Only the changed sales and the affected summary groups are recomputed.
"""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.dates import truncate_to_date, truncate_to_month
from tillworks.functions.money import total
from tillworks.models.shop import FACT_TABLE, Shop
from tillworks.models.star import lines_with_refunds, sales_fact
from tillworks.models.summary import SUMMARY_KEY, SUMMARY_TABLE, stamped_monthly_sales
from tillworks.operators.frames import prune_to_key_ranges, union_by_name
from tillworks.plans import line_changes, product_changes
from tillworks.plans.line_changes import KEY
from tillworks.plans.product_changes import DIMENSION_TABLE
from tillworks.plans.star_build import build_models
from tillworks.quality.checks import CheckResult, run_checks
from tillworks.quality.suite import select_checks
from tillworks.scratch import checkpointed
from tillworks.session import map_concurrently, run_concurrently
from tillworks.sources.locations import open_source
from tillworks.sources.namespace import OverlaySource, AliasedSource, Source
from tillworks.sources.partitioning import partition_by_month, month_partition_predicate
from tillworks.sources.schemas import (
    ORDER_ITEM_CHANGES,
    ORDER_ITEMS,
    ORDERS,
    PRODUCT_CHANGES,
    PRODUCTS,
    REFUNDS,
)
from tillworks.sources.store import StagedVersion, Store

log = logging.getLogger(__name__)

MART_TABLES = (FACT_TABLE, DIMENSION_TABLE, SUMMARY_TABLE)


def run_corrections(
    source: Source, store: Store, table_aliases: Mapping[str, str] | None = None
) -> list[CheckResult]:
    """Apply the source's two change feeds to the store, and return the marts' data quality check results.

    Missing raw tables and marts are first bootstrapped from the source. ``table_aliases`` gives the raw tables'
    names in the store; see `AliasedSource`. Failed checks are logged but do not fail the run.
    """
    source = AliasedSource(source)
    _bootstrap_store(source, store, AliasedSource(store, table_aliases))
    apply_corrections(
        store,
        source.read(ORDER_ITEM_CHANGES.name),
        source.read(PRODUCT_CHANGES.name),
        table_aliases,
    )

    shop = Shop(AliasedSource(store, table_aliases))
    for mart in MART_TABLES:
        shop[mart] = store.read(mart)
    results = run_checks(store.spark, select_checks(MART_TABLES, upstream=False), shop)
    for result in results:
        log.log(
            logging.WARNING if result.failures else logging.INFO,
            "%s %s(%s): %d failures",
            *result,
        )
    return results


def _bootstrap_store(
    source: Source, store: Store, aliased_store: AliasedSource
) -> None:
    existing_tables = {name.lower() for name in store.table_names()}
    source_names = {
        aliased_store.stored_name(table.name): table.name
        for table in (ORDERS, REFUNDS, PRODUCTS)
    }
    missing_tables = {
        name: source.read(source_name)
        for name, source_name in source_names.items()
        if name.lower() not in existing_tables
    }
    run_concurrently(
        store.spark,
        lambda: store.publish(*store.draft_all(missing_tables)),
        lambda: line_changes.seed_lines(
            store,
            source.read(ORDER_ITEMS.name),
            aliased_store.stored_name(ORDER_ITEMS.name),
        ),
    )
    if missing_marts := set(MART_TABLES) - existing_tables:
        build_models(AliasedSource(aliased_store), store, missing_marts)


def apply_corrections(
    store: Store,
    line_feed: DataFrame,
    product_feed: DataFrame,
    table_aliases: Mapping[str, str] | None = None,
) -> None:
    """Merge both change feeds into the store's raw tables and update its marts. This operation is idempotent."""
    aliased_store = AliasedSource(store, table_aliases)
    lines_table = aliased_store.stored_name(ORDER_ITEMS.name)
    products_table = aliased_store.stored_name(PRODUCTS.name)
    validated_changes = line_changes.with_rejection_reason(
        ORDER_ITEM_CHANGES.conform(line_feed)
    )
    line_drafts, product_drafts, changed_keys = run_concurrently(
        store.spark,
        lambda: line_changes.draft_changes(store, validated_changes, lines_table),
        lambda: product_changes.draft_catalog(store, product_feed, products_table),
        lambda: checkpointed(
            validated_changes.filter("reason IS NULL").select(KEY).distinct()
        ),
    )
    corrected_tables = {
        ORDER_ITEMS.name: store.read_draft(line_drafts[0]),
        PRODUCTS.name: store.read_draft(product_drafts[0]),
    }
    mart_drafts = _draft_marts(
        store,
        Shop(aliased_store),
        Shop(OverlaySource(aliased_store, corrected_tables)),
        changed_keys,
    )
    store.publish(*line_drafts, *product_drafts, *mart_drafts)


def _draft_marts(
    store: Store, before: Shop, after: Shop, changed_keys: DataFrame
) -> list[StagedVersion]:
    """Stage the marts from the raw tables ``before`` and ``after`` the corrections, given the changed lines' keys."""

    def filter_to_changed_keys(df: DataFrame) -> DataFrame:
        return checkpointed(
            prune_to_key_ranges(df, changed_keys, KEY).join(
                changed_keys, KEY, "left_semi"
            )
        )

    old_lines, new_lines, refunds = map_concurrently(
        store.spark, filter_to_changed_keys, [before.lines, after.lines, after.refunds]
    )
    changed_lines = union_by_name([old_lines, new_lines]).withColumn(
        "date_key", truncate_to_date("created_at")
    )
    sales = sales_fact(
        lines_with_refunds(new_lines, refunds),
        prune_to_key_ranges(after.orders, new_lines, "order_id"),
    )
    return run_concurrently(
        store.spark,
        lambda: store.draft_merge(FACT_TABLE, sales, [KEY], replacing=changed_lines),
        lambda: store.draft(DIMENSION_TABLE, after.products),
        lambda: store.draft(
            SUMMARY_TABLE,
            _recompute_summary(store.read(SUMMARY_TABLE), before, after, changed_lines),
        ),
    )


def _recompute_summary(
    summary: DataFrame, before: Shop, after: Shop, changed_lines: DataFrame
) -> DataFrame:
    """Re-aggregate the old and new months of changed lines, and all months of changed products' old and new names."""
    old_products, new_products = (
        shop.products.select("product_id", "product_name") for shop in (before, after)
    )
    changed_names = checkpointed(
        union_by_name(
            [old_products.exceptAll(new_products), new_products.exceptAll(old_products)]
        )
        .select("product_name")
        .distinct()
    )
    affected_months = [
        str(month)
        for (month,) in changed_lines.selectExpr(partition_by_month("date_key"))
        .distinct()
        .collect()
    ]
    in_affected_month = F.expr(month_partition_predicate("created_at", affected_months))
    affected_products = after.products.join(changed_names, "product_name", "left_semi")
    affected_lines = union_by_name(
        [
            after.lines.filter(in_affected_month),
            after.lines.filter(~in_affected_month).join(
                affected_products, "product_id", "semi"
            ),
        ]
    )
    unchanged_summary = summary.filter(
        f"NOT {month_partition_predicate('month', affected_months)}"
    ).join(changed_names, "product_name", "left_anti")
    return union_by_name(
        [stamped_monthly_sales(affected_lines, after.products), unchanged_summary]
    )


def corrections_to_marts(
    spark: SparkSession, data_dir: str, target: Store | None = None
) -> DataFrame:
    """Propagate both change feeds to the marts, and return the stored summary joined with the fact table's totals."""
    target = target or Store.scratch(spark, "warehouse")
    run_corrections(open_source(spark, data_dir), target)
    fact_totals = (
        target.read(FACT_TABLE)
        .join(target.read(DIMENSION_TABLE), "product_id")
        .groupBy(truncate_to_month("date_key").alias("month"), "product_name")
        .agg(
            F.count("*").alias("fact_units"),
            F.count_distinct("user_id").alias("customer_count"),
            total("refund_amount_usd").alias("refunds"),
            total("net_profit_usd").alias("net_profit"),
        )
    )
    summary = target.read(SUMMARY_TABLE).drop("avg_order_value", "loaded_at")
    return summary.join(fact_totals, SUMMARY_KEY, "left").fillna(
        0, ["fact_units", "customer_count"]
    )
