"""Reports on the products customers buy in their next purchase."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillworks.functions.columns import safe_divide
from tillworks.functions.dates import truncate_to_date
from tillworks.models.shop import open_shop
from tillworks.operators.itemsets import TILE_WIDTH
from tillworks.scratch import checkpointed


def get_daily_purchases(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the distinct products each customer ordered per ``day``, based on the order date."""
    order_dates = orders.select(
        "order_id", "user_id", truncate_to_date("created_at").alias("day")
    )
    return (
        lines.select("order_id", "product_id")
        .join(order_dates, "order_id")
        .drop("order_id")
        .dropna()
        .distinct()
    )


def count_purchase_transitions(
    purchases: DataFrame, min_customers: int, tile_width: int = TILE_WIDTH
) -> DataFrame:
    """Count product-to-product transitions between each customer's consecutive purchases (see `get_daily_purchases`).

    Each customer's window partition has one row per day. To limit skew, a large purchase, such as a reseller's, is
    hashed into buckets (``strip``), and the bucket pairs (tiles) are distributed across the cluster. Product pairs
    are partially aggregated before they are shuffled.
    """
    next_day = F.lead("day").over(Window.partitionBy("user_id").orderBy("day"))
    purchase_days = (
        purchases.groupBy("user_id", "day").count().withColumn("next_day", next_day)
    )
    buckets = checkpointed(
        purchases.join(purchase_days, ["user_id", "day"])
        .withColumn(
            "strip",
            F.pmod(F.xxhash64("product_id"), F.ceil(F.col("count") / tile_width)),
        )
        .groupBy("user_id", "day", "next_day", "strip")
        .agg(F.collect_list("product_id").alias("products"))
    )
    next_buckets = buckets.drop("next_day").toDF(
        "user_id", "next_day", "next_strip", "next_products"
    )
    # A tile is small in bytes but explodes into many pairs, so fix the partition count to stop AQE from coalescing.
    num_partitions = int(
        purchases.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    transitions = (
        buckets.join(next_buckets, ["user_id", "next_day"])
        .repartition(num_partitions, "user_id", "day", "strip", "next_strip")
        .withColumn("product_id", F.explode("products"))
        .withColumn("next_product_id", F.explode("next_products"))
        .groupBy("product_id", "next_product_id")
        .agg(
            F.count("*").alias("follow_count"),
            F.count_distinct("user_id").alias("customer_count"),
            F.avg(F.datediff("next_day", "day")).alias("mean_days"),
        )
        .filter(F.col("customer_count") >= min_customers)
    )
    purchase_counts = purchases.groupBy("product_id").agg(
        F.count("*").alias("purchase_count")
    )
    return transitions.join(purchase_counts, "product_id").withColumn(
        "follow_rate", safe_divide("follow_count", "purchase_count")
    )


def next_purchase_products(
    spark: SparkSession, data_dir: str, min_customers: int = 2
) -> DataFrame:
    """Report what customers buy next after each product, and how soon, to help time follow-up offers."""
    shop = open_shop(spark, data_dir)
    return count_purchase_transitions(
        checkpointed(get_daily_purchases(shop.lines, shop.orders)), min_customers
    )
