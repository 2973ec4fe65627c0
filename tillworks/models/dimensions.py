"""Customer and session dimensions that extend the star schema for marketing analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.columns import or_zero
from tillworks.functions.dates import seconds_between
from tillworks.functions.ids import count_distinct_in_block, id_block
from tillworks.functions.money import total
from tillworks.models.shop import open_shop_from_raw
from tillworks.models.star import aggregate_order_totals
from tillworks.sources.store import Store


def build_user_dimension(
    users: DataFrame, orders: DataFrame, refunded_lines: DataFrame
) -> DataFrame:
    """Build one row per account with its region, first purchase and lifetime value, excluding PII.

    Lines are pre-aggregated by order, and orders by customer, before each join, so a high-volume account such as a
    reseller's does not become a hot key.
    """
    purchase_stats = (
        orders.filter(F.col("user_id").isNotNull())
        .join(aggregate_order_totals(refunded_lines), "order_id", "left")
        .groupBy("user_id")
        .agg(
            F.count("*").alias("order_count"),
            F.min(F.struct("created_at", "order_id", "primary_product_id")).alias(
                "first_order"
            ),
            F.max("created_at").alias("last_order_at"),
            F.sum("units").alias("units"),
            total("net_revenue").alias("net_revenue"),
        )
    )
    return users.join(purchase_stats, "user_id", "left").select(
        "user_id",
        F.col("created_at").alias("signed_up_at"),
        "shipping_country",
        "shipping_state",
        or_zero("order_count").alias("order_count"),
        F.col("first_order.created_at").alias("first_order_at"),
        "last_order_at",
        F.col("first_order.primary_product_id").alias("first_product_id"),
        or_zero("units").alias("units"),
        or_zero("net_revenue").alias("lifetime_net_revenue"),
    )


def build_session_dimension(
    sessions: DataFrame, pageviews: DataFrame, orders: DataFrame
) -> DataFrame:
    """Build one row per session with its UTM tags, landing and exit pages, duration and order count.

    Duplicate sessions and pageviews count once. The first and last pageviews use min/max instead of a sort, so a
    very large session, such as a crawler's, is partially aggregated before the shuffle.
    """
    pageview_id_col = "website_pageview_id"
    pageview = F.struct("created_at", pageview_id_col, "pageview_url")
    pageview_stats = (
        pageviews.dropna(subset=["website_session_id", "created_at"])
        .groupBy("website_session_id", id_block(pageview_id_col))
        .agg(
            count_distinct_in_block(pageview_id_col).alias("views"),
            F.min(pageview).alias("first"),
            F.max(pageview).alias("last"),
        )
        .groupBy("website_session_id")
        .agg(
            F.sum("views").alias("view_count"),
            F.min("first").alias("landing"),
            F.max("last").alias("exit"),
        )
    )
    order_counts = orders.groupBy("website_session_id").agg(
        F.count("*").alias("order_count")
    )
    attributes = sessions.select(
        "website_session_id",
        "user_id",
        F.col("created_at").alias("started_at"),
        "utm_source",
        "utm_campaign",
        "device_type",
    ).distinct()
    return (
        attributes.join(pageview_stats, "website_session_id", "left")
        .join(order_counts, "website_session_id", "left")
        .select(
            *attributes.columns,
            or_zero("view_count").alias("view_count"),
            F.col("landing.pageview_url").alias("landing_url"),
            F.col("exit.pageview_url").alias("exit_url"),
            seconds_between("landing.created_at", "exit.created_at").alias(
                "duration_seconds"
            ),
            or_zero("order_count").alias("order_count"),
        )
    )


def dim_user(
    spark: SparkSession, data_dir: str, target: Store | None = None
) -> DataFrame:
    """Materialize and return the customer dimension, with first purchase and lifetime value."""
    shop = open_shop_from_raw(spark, data_dir)
    target = target or Store.scratch(spark, "marts")
    return target.materialize(
        "dim_user", build_user_dimension(shop.users, shop.orders, shop.refunded_lines)
    )


def dim_session(
    spark: SparkSession, data_dir: str, target: Store | None = None
) -> DataFrame:
    """Materialize and return the session dimension, with landing and exit pages, duration and order count."""
    shop = open_shop_from_raw(spark, data_dir)
    target = target or Store.scratch(spark, "marts")
    return target.materialize(
        "dim_session",
        build_session_dimension(shop.sessions, shop.pageviews, shop.orders),
    )
