"""Publish a valid fact table by quarantining invalid orders in full instead of failing the build."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.errors import DataQualityError
from tillworks.functions.columns import first_matching_label
from tillworks.functions.dates import truncate_to_date
from tillworks.models.shop import FACT_TABLE, PARTITIONINGS, Shop
from tillworks.models.star import is_in_calendar, lines_with_refunds, add_fact_measures
from tillworks.operators.frames import union_by_name
from tillworks.quality.checks import describe_failures
from tillworks.quality.suite import (
    MODEL_CHECKS,
    REFUND_NOT_NEGATIVE,
    REFUND_WITHIN_PRICE,
)
from tillworks.scratch import checkpointed, scratch_scope
from tillworks.sources.locations import open_raw
from tillworks.sources.namespace import Source
from tillworks.sources.store import Store

QUARANTINE_TABLE = "quarantined_order_items"
PUBLISHED_OUTCOME = "published"


def validate_lines(shop: Shop) -> DataFrame:
    """Add order attributes, refunds and an ``outcome`` to each line: published, or its first failure reason.

    A valid line is also quarantined if its order has an invalid line, so orders are never split. Identical refund
    rows are deduplicated.
    """
    product_lookup = shop.products.select("product_id", F.lit(True))
    order_headers = shop.orders.join(
        product_lookup.toDF("primary_product_id", "has_headline"),
        "primary_product_id",
        "left",
    ).select(
        "order_id",
        "user_id",
        "primary_product_id",
        "has_headline",
        F.lit(True).alias("has_order"),
    )
    lines = checkpointed(
        lines_with_refunds(shop.lines, shop.refunds.distinct(), sparse=True)
        .join(product_lookup.toDF("product_id", "has_product"), "product_id", "left")
        .join(order_headers, "order_id", "left")
        .withColumn("own_fault", _line_failure_reason())
        .drop("has_order", "has_product", "has_headline")
    )
    invalid_orders = checkpointed(
        lines.groupBy("order_id")
        .agg(_order_failure_reason().alias("order_fault"))
        .dropna()
    )
    return (
        lines.join(invalid_orders, "order_id", "left")
        .withColumn(
            "outcome", F.coalesce("own_fault", "order_fault", F.lit(PUBLISHED_OUTCOME))
        )
        .drop("own_fault", "order_fault")
    )


def _line_failure_reason() -> Column:
    return first_matching_label(
        {
            "no_order": F.col("has_order").isNull(),
            "no_product": F.col("has_product").isNull()
            | F.col("has_headline").isNull(),
            "bad_date": ~F.coalesce(
                is_in_calendar(truncate_to_date("created_at")), F.lit(False)
            ),
            "bad_amount": F.col("price_usd").isNull() | F.col("cogs_usd").isNull(),
            # A refund total that overflows the money type is null, so treat null as out of range too.
            "bad_refund": F.expr(
                f"({REFUND_NOT_NEGATIVE.fails} OR {REFUND_WITHIN_PRICE.fails}) IS NOT FALSE"
            ),
        }
    )


def _order_failure_reason() -> Column:
    return first_matching_label(
        {
            "primary_count": F.count_if("is_primary_item") != 1,
            "same_order": F.count("own_fault") > 0,
        }
    )


def build_with_quarantine(source: Source, target: Store) -> None:
    """Replace the fact and quarantine tables together, once the staged fact table has passed all its checks."""
    shop = Shop(source)
    with scratch_scope(source.spark):
        checked_lines = validate_lines(shop)
        is_published = F.col("outcome") == PUBLISHED_OUTCOME
        quarantined_lines = checked_lines.filter(~is_published).select(
            "order_item_id", "outcome"
        )
        staged_fact, staged_quarantine = target.draft_all(
            {
                FACT_TABLE: add_fact_measures(checked_lines.filter(is_published)),
                QUARANTINE_TABLE: shop["raw_order_items"].join(
                    quarantined_lines, "order_item_id"
                ),
            },
            PARTITIONINGS,
        )

    # Exclude quarantined lines so the row count check verifies that all other lines reached the fact table.
    shop[FACT_TABLE] = target.read_draft(staged_fact)
    shop["stg_order_items"] = shop.lines.join(
        target.read_draft(staged_quarantine), "order_item_id", "left_anti"
    )
    if failures := describe_failures(
        source.spark, {FACT_TABLE: MODEL_CHECKS[FACT_TABLE]}, shop
    ):
        target.discard(staged_fact)
        target.discard(staged_quarantine)
        raise DataQualityError(f"{FACT_TABLE} fails {', '.join(failures[FACT_TABLE])}")
    target.publish(staged_fact, staged_quarantine)


def star_build_with_quarantine(
    spark: SparkSession, data_dir: str, target: Store | None = None
) -> DataFrame:
    """Write valid orders to the fact table, quarantine the rest, and return the outcome of every line."""
    target = target or Store.scratch(spark, "marts")
    build_with_quarantine(open_raw(spark, data_dir), target)
    published_lines = target.read(FACT_TABLE).withColumn(
        "outcome", F.lit(PUBLISHED_OUTCOME)
    )
    columns = ("order_item_id", "order_id", "outcome")
    return union_by_name(
        [
            published_lines.select(*columns, "net_revenue_usd"),
            target.read(QUARANTINE_TABLE).select(*columns),
        ]
    )
