"""Cash-basis fact tables. Amounts are recorded on the payment date, so late refunds do not restate past periods."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillworks.functions.columns import or_zero
from tillworks.functions.dates import truncate_to_date
from tillworks.functions.money import to_money_total, total
from tillworks.models.shop import open_shop_from_raw
from tillworks.operators.frames import union_by_name
from tillworks.sources.store import Store


def aggregate_refunds_by_day(refunds: DataFrame) -> DataFrame:
    """Sum the refunded ``amount`` per order line and ``refund_date``, excluding rows with a null amount."""
    return (
        refunds.filter(F.col("refund_amount_usd").isNotNull())
        .groupBy("order_item_id", truncate_to_date("created_at").alias("refund_date"))
        .agg(total("refund_amount_usd").alias("amount"))
    )


def build_daily_product_snapshot(fact: DataFrame, refunds: DataFrame) -> DataFrame:
    """Aggregate each product's sales by sale date and refunds by issue date, falling back to the sale date if null."""
    sales = fact.filter(F.col("product_id").isNotNull())
    sale_events = sales.select(
        "product_id", "date_key", F.lit(1).alias("unit"), "price_usd", "cogs_usd"
    )
    refund_events = sales.join(
        aggregate_refunds_by_day(refunds), "order_item_id"
    ).select(
        "product_id", F.coalesce("refund_date", "date_key").alias("date_key"), "amount"
    )
    # Each window partition has one row per day regardless of sales volume, so popular products cause no skew.
    cumulative_window = Window.partitionBy("product_id").orderBy("date_key")
    return (
        union_by_name([sale_events, refund_events])
        .groupBy("product_id", "date_key")
        .agg(
            F.count("unit").alias("units"),
            or_zero(total("price_usd")).alias("revenue"),
            or_zero(total("cogs_usd")).alias("cogs"),
            or_zero(total("amount")).alias("refunds_issued"),
        )
        .withColumn(
            "net_revenue", to_money_total(F.col("revenue") - F.col("refunds_issued"))
        )
        .withColumn(
            "net_revenue_to_date",
            to_money_total(F.sum("net_revenue").over(cumulative_window)),
        )
    )


def build_refund_fact(refunds: DataFrame, fact: DataFrame) -> DataFrame:
    """Deduplicate refund payments and add the order, customer and product of each sale, and the days since the sale.

    Refunds with no matching sale are kept with nulls in those columns, because the money was still paid out.
    """
    sales = fact.select(
        "order_item_id",
        "order_id",
        "user_id",
        "product_id",
        F.col("date_key").alias("sale_date"),
    )
    return (
        refunds.distinct()
        .join(sales, "order_item_id", "left")
        .select(
            "order_item_refund_id",
            *sales.columns,
            truncate_to_date("created_at").alias("refund_date"),
            F.datediff("created_at", "sale_date").alias("days_to_refund"),
            "refund_amount_usd",
        )
    )


def fct_refunds(
    spark: SparkSession, data_dir: str, target: Store | None = None
) -> DataFrame:
    """Materialize and return one row per refund payment, for reconciliation with the payment provider."""
    shop = open_shop_from_raw(spark, data_dir)
    target = target or Store.scratch(spark, "marts")
    return target.materialize("fct_refunds", build_refund_fact(shop.refunds, shop.fact))


def daily_product_snapshot(
    spark: SparkSession, data_dir: str, target: Store | None = None
) -> DataFrame:
    """Materialize and return each product's daily sales, refunds issued and cumulative net revenue."""
    shop = open_shop_from_raw(spark, data_dir)
    target = target or Store.scratch(spark, "marts")
    return target.materialize(
        "daily_product_snapshot", build_daily_product_snapshot(shop.fact, shop.refunds)
    )
