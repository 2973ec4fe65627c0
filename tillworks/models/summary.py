"""The monthly sales summary: gross revenue, orders and units per month and product name."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.dates import truncate_to_month
from tillworks.functions.money import average_money, total
from tillworks.operators.spreading import repartition_by_input_size

SUMMARY_TABLE = "monthly_sales_summary"
SUMMARY_KEY = ["month", "product_name"]


def add_summary_key(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Add the summary key to order lines, dropping lines with no matching product. Same-named products share a key."""
    return lines.join(
        products.select("product_id", "product_name"), "product_id"
    ).select(
        truncate_to_month("created_at").alias("month"),
        "product_name",
        "order_id",
        "price_usd",
    )


def add_average_order_value(totals: DataFrame) -> DataFrame:
    """Select the summary columns and add the average order value, which is null for a group with no orders."""
    return totals.select(
        *SUMMARY_KEY,
        "total_revenue",
        "order_count",
        average_money("total_revenue", "order_count").alias("avg_order_value"),
        "total_items_sold",
    )


def monthly_sales(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate order lines by month and product name, without joining to orders or refunds.

    Order counts are exact but not additive across rows, since an order can span products and months.
    """
    totals = (
        repartition_by_input_size(
            add_summary_key(lines, products), *SUMMARY_KEY, "order_id"
        )
        .groupBy(SUMMARY_KEY)
        .agg(
            total("price_usd").alias("total_revenue"),
            F.count_distinct("order_id").alias("order_count"),
            F.count("*").alias("total_items_sold"),
        )
    )
    return add_average_order_value(totals)


def stamped_monthly_sales(
    lines: DataFrame, products: DataFrame, loaded_at: datetime | None = None
) -> DataFrame:
    """Return `monthly_sales` with a ``loaded_at`` audit column, which defaults to the current timestamp."""
    load_timestamp = (
        F.localtimestamp()
        if loaded_at is None
        else F.lit(loaded_at.isoformat()).cast("timestamp_ntz")
    )
    return monthly_sales(lines, products).withColumn("loaded_at", load_timestamp)
