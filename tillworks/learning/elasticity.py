"""Estimate each product's price elasticity of demand."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillworks.functions.dates import truncate_to_week
from tillworks.functions.money import average_money, total
from tillworks.models.shop import open_shop


def estimate_elasticities(lines: DataFrame, min_weeks: int = 12) -> DataFrame:
    """Fit a log-log regression of each product's share of weekly units on its mean weekly price.

    Using the share controls for shop-wide seasonality and growth. The regression runs as an aggregation, so no
    product's rows are collected; the only window has one row per product in each partition.
    """
    weekly_sales = (
        lines.filter(F.col("product_id").isNotNull() & (F.col("price_usd") > 0))
        .groupBy("product_id", truncate_to_week("created_at").alias("week"))
        .agg(
            F.count("*").alias("units"),
            average_money(total("price_usd"), F.count("*")).alias("price"),
        )
        .withColumn(
            "share", F.col("units") / F.sum("units").over(Window.partitionBy("week"))
        )
    )
    return (
        weekly_sales.groupBy("product_id")
        .agg(
            F.count("*").alias("week_count"),
            F.count_distinct("price").alias("price_levels"),
            F.regr_slope(F.ln("share"), F.ln("price")).alias("elasticity"),
            F.regr_intercept(F.ln("share"), F.ln("price")).alias("intercept"),
        )
        .filter((F.col("week_count") >= min_weeks) & (F.col("price_levels") > 1))
    )


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's price elasticity; below -1, a price cut raises its revenue."""
    return estimate_elasticities(open_shop(spark, data_dir).lines)
