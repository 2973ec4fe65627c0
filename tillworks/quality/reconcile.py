"""Reconciliation checks between tables that should report the same metrics."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.columns import first_matching_label, or_zero
from tillworks.functions.money import to_money_total, total
from tillworks.models.shop import open_shop
from tillworks.models.summary import SUMMARY_KEY, monthly_sales
from tillworks.operators.frames import prepend_literal_columns, union_by_name


def _is_distinct_from(left: str, right: str) -> Column:
    return ~F.col(left).eqNullSafe(F.col(right))


def find_summary_mismatches(summary: DataFrame, star_summary: DataFrame) -> DataFrame:
    """Return the month and product name keys whose metrics differ between two summaries or are missing from one."""
    compared_columns = [*SUMMARY_KEY, "total_revenue", "order_count"]
    return (
        summary.select(compared_columns)
        .toDF(*SUMMARY_KEY, "summary_revenue", "summary_orders")
        .join(
            star_summary.select(compared_columns).toDF(
                *SUMMARY_KEY, "star_revenue", "star_orders"
            ),
            SUMMARY_KEY,
            "full",
        )
        .filter(
            _is_distinct_from("summary_revenue", "star_revenue")
            | _is_distinct_from("summary_orders", "star_orders")
        )
        .select(
            *SUMMARY_KEY,
            "summary_revenue",
            "star_revenue",
            "summary_orders",
            "star_orders",
            to_money_total(or_zero("summary_revenue") - or_zero("star_revenue")).alias(
                "revenue_gap"
            ),
        )
    )


def find_header_mismatches(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Return orders with a missing header, missing lines or mismatched totals, labeled with the first issue found."""
    headers = orders.select(
        "order_id",
        F.lit(True).alias("has_header"),
        F.col("items_purchased").cast("long").alias("header_items"),
        F.col("price_usd").alias("header_price"),
        F.col("cogs_usd").alias("header_cogs"),
    )
    line_totals = (
        lines.filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.count("*").alias("line_items"),
            total("price_usd").alias("line_price"),
            total("cogs_usd").alias("line_cogs"),
        )
    )
    issue = first_matching_label(
        {
            "no_header": F.col("has_header").isNull(),
            "no_lines": F.col("line_items").isNull(),
            "item_count": _is_distinct_from("header_items", "line_items"),
            "price": _is_distinct_from("header_price", "line_price"),
            "cogs": _is_distinct_from("header_cogs", "line_cogs"),
        }
    )
    return (
        headers.join(line_totals, "order_id", "full")
        .select(
            "order_id",
            issue.alias("issue"),
            "header_items",
            or_zero("line_items").alias("line_items"),
            "header_price",
            "line_price",
            "header_cogs",
            "line_cogs",
        )
        .filter(F.col("issue").isNotNull())
    )


def count_rows_by_layer(layers: Mapping[str, Mapping[str, DataFrame]]) -> DataFrame:
    """Return row counts with one row per ``table_name`` and one ``<layer>_rows`` column per layer."""
    counts = union_by_name(
        prepend_literal_columns(
            df.agg(F.count("*").alias("rows")), table_name=name, layer=layer
        )
        for layer, tables in layers.items()
        for name, df in tables.items()
    )
    return counts.groupBy("table_name").agg(
        *(
            F.max(F.when(F.col("layer") == layer, F.col("rows"))).alias(f"{layer}_rows")
            for layer in layers
        )
    )


def measure_calendar_coverage(calendar: DataFrame, fact: DataFrame) -> DataFrame:
    """Return the calendar's date range, its number of days with sales, and counts of out-of-range fact rows."""
    day_count, first_date, last_date = calendar.agg(
        F.count("*"), F.min("date_key"), F.max("date_key")
    ).first()
    first_date = F.lit(first_date).cast("date")
    last_date = F.lit(last_date).cast("date")
    date_key = F.col("date_key")
    in_range_date = F.when(date_key.between(first_date, last_date), date_key)
    return (
        fact.groupBy(date_key)
        .count()
        .agg(
            F.lit(day_count).cast("long").alias("calendar_days"),
            first_date.alias("first_date"),
            last_date.alias("last_date"),
            F.count(in_range_date).alias("days_with_sales"),
            F.min(in_range_date).alias("first_sale_date"),
            F.max(in_range_date).alias("last_sale_date"),
            or_zero(F.sum(F.when(date_key < first_date, F.col("count")))).alias(
                "lines_before"
            ),
            or_zero(F.sum(F.when(date_key > last_date, F.col("count")))).alias(
                "lines_after"
            ),
        )
    )


def reconcile_summary_vs_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mismatches between the star schema and the monthly summary, which also counts orphaned order lines."""
    shop = open_shop(spark, data_dir)
    return find_summary_mismatches(
        shop.summary, monthly_sales(shop.spread_fact(), shop.products)
    )


def reconcile_order_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose header totals do not match their lines."""
    shop = open_shop(spark, data_dir)
    return find_header_mismatches(shop.orders, shop.lines)


def calendar_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the date dimension covers all sales dates."""
    shop = open_shop(spark, data_dir)
    return measure_calendar_coverage(shop.calendar, shop.fact)
