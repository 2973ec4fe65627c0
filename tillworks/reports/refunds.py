"""Reports on refund totals, timing and anomalies."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillworks.functions.columns import or_zero, safe_divide
from tillworks.functions.dates import truncate_to_month
from tillworks.functions.money import total
from tillworks.models.shop import open_shop
from tillworks.models.snapshot import aggregate_refunds_by_day

HORIZON_DAYS = (7, 14, 30, 60, 90, 180)


def summarize_refunds(refunded_lines: DataFrame) -> DataFrame:
    """Return the total line count, the number of lines with a positive refund, and the total refunded."""
    return refunded_lines.agg(
        F.count("*").alias("total_lines"),
        F.count_if(F.col("refund_amount_usd") > 0).alias("lines_with_refund"),
        total("refund_amount_usd").alias("total_refunded"),
    )


def compute_refund_maturity(
    fact: DataFrame, refunds: DataFrame, horizons: Sequence[int]
) -> DataFrame:
    """Compute how much of each month's sales was refunded within each horizon, in days since the sale.

    Horizons are unpivoted only after the monthly aggregation, so lines and refunds are not duplicated per horizon.
    """
    sales = fact.withColumn("sale_month", truncate_to_month("date_key"))
    refunds_by_line = (
        sales.join(aggregate_refunds_by_day(refunds), "order_item_id")
        .withColumn("age", F.datediff("refund_date", "date_key"))
        .groupBy("order_item_id", "sale_month")
        .agg(
            *(
                total(f"if(age <= {days}, amount, NULL)").alias(f"within_{days}")
                for days in horizons
            )
        )
    )
    refunds_by_month = refunds_by_line.groupBy("sale_month").agg(
        F.array(*(total(f"within_{days}") for days in horizons)).alias("amounts"),
        F.array(*(F.count_if(F.col(f"within_{days}") > 0) for days in horizons)).alias(
            "lines"
        ),
    )
    return (
        sales.groupBy("sale_month")
        .agg(total("price_usd").alias("revenue"))
        .join(refunds_by_month, "sale_month", "left")
        .select("*", F.posexplode(F.lit(list(horizons))).alias("place", "horizon_days"))
        .select(
            "sale_month",
            "horizon_days",
            "revenue",
            or_zero(F.get("amounts", "place")).alias("refunded"),
            or_zero(F.get("lines", "place")).alias("refunded_lines"),
        )
        .withColumn("refunded_share", safe_divide("refunded", "revenue"))
    )


def detect_refund_spikes(fact: DataFrame, factor: int, min_refunded: int) -> DataFrame:
    """Return the months in which a product's refund rate is at least ``factor`` times that of its other months."""
    product_window = Window.partitionBy("product_id")
    units = F.col("units")
    refunded_units = F.col("refunded_units")
    # Cross-multiply as decimals to keep the comparison exact at the threshold and avoid overflow.
    is_spike = refunded_units.cast("decimal(19,0)") * F.col("other_units") >= (
        units.cast("decimal(19,0)") * (F.col("other_refunded") * factor)
    )
    return (
        fact.filter(F.col("product_id").isNotNull())
        .groupBy("product_id", truncate_to_month("date_key").alias("month"))
        .agg(
            F.count("*").alias("units"),
            F.count_if("has_refund").alias("refunded_units"),
        )
        .withColumns(
            {
                "other_units": F.sum(units).over(product_window) - units,
                "other_refunded": F.sum(refunded_units).over(product_window)
                - refunded_units,
            }
        )
        .filter(
            (refunded_units >= min_refunded) & (F.col("other_units") > 0) & is_spike
        )
        .select(
            "product_id",
            "month",
            units,
            refunded_units,
            safe_divide(refunded_units, units).alias("refund_rate"),
            safe_divide("other_refunded", "other_units").alias("usual_rate"),
        )
    )


def refund_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report refund totals across all order lines, including those with no matching order."""
    return summarize_refunds(open_shop(spark, data_dir).refunded_lines)


def refund_maturity_curve(
    spark: SparkSession, data_dir: str, horizons: Sequence[int] = HORIZON_DAYS
) -> DataFrame:
    """Report cumulative refunds by sale month, to show how much recent net revenue may still change."""
    shop = open_shop(spark, data_dir)
    return compute_refund_maturity(shop.fact, shop.refunds, horizons)


def refund_rate_spikes(
    spark: SparkSession, data_dir: str, factor: int = 3, min_refunded: int = 2
) -> DataFrame:
    """Report months in which a product's refund rate is unusually high, which may indicate a defective batch."""
    return detect_refund_spikes(open_shop(spark, data_dir).fact, factor, min_refunded)
