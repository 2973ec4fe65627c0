"""Sessions, orders and revenue by marketing channel. Session rows are deduplicated."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.columns import or_zero, safe_divide
from tillworks.functions.dates import truncate_to_month
from tillworks.functions.money import total
from tillworks.functions.text import label
from tillworks.models.shop import open_shop
from tillworks.models.star import aggregate_order_totals


def compute_campaign_metrics(
    sessions: DataFrame, orders: DataFrame, refunded_lines: DataFrame
) -> DataFrame:
    """Aggregate sessions, conversions and the resulting orders' net revenue by month, source and campaign."""
    session_order_totals = (
        orders.filter(F.col("website_session_id").isNotNull())
        .join(aggregate_order_totals(refunded_lines), "order_id", "left")
        .groupBy("website_session_id")
        .agg(F.count("*").alias("orders"), total("net_revenue").alias("net_revenue"))
    )
    return (
        sessions.filter(F.col("created_at").isNotNull())
        .select(
            "website_session_id",
            truncate_to_month("created_at").alias("month"),
            "utm_source",
            "utm_campaign",
        )
        .distinct()
        .join(session_order_totals, "website_session_id", "left")
        .groupBy(
            "month",
            label("utm_source").alias("source"),
            label("utm_campaign").alias("campaign"),
        )
        .agg(
            F.count("*").alias("sessions"),
            F.count("orders").alias("converted_sessions"),
            safe_divide(F.count("orders"), F.count("*")).alias("conversion_rate"),
            or_zero(F.sum("orders")).alias("order_count"),
            or_zero(total("net_revenue")).alias("net_revenue"),
        )
    )


def channel_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sessions, conversion rate and net revenue by marketing source and campaign."""
    shop = open_shop(spark, data_dir)
    return compute_campaign_metrics(shop.sessions, shop.orders, shop.refunded_lines)
