"""Reports on sales over time."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillworks.functions.dates import truncate_to_month
from tillworks.functions.money import to_money_total, total
from tillworks.models.shop import open_shop
from tillworks.models.star import CALENDAR_START, is_in_calendar
from tillworks.models.summary import SUMMARY_KEY, monthly_sales
from tillworks.operators.spreading import repartition_by_input_size
from tillworks.periods import AS_OF_DATE

GRAINS = ("month", "quarter", "year", "all")
# Number of salt buckets for pre-aggregating a customer's orders, to avoid skew from guests or a reseller.
ORDER_BUCKETS = 1024


def aggregate_customer_sales(
    fact: DataFrame, keys: Sequence[str], amount_col: str
) -> DataFrame:
    """Sum ``amount_col`` and count ``units`` and distinct orders, grouped by ``keys`` and ``user_id``.

    Each order has one customer, so summing these rows gives exact order counts and counting them gives exact customer
    counts. This is cheaper than two distinct counts in one aggregation, for which Spark expands each row into three.
    """
    customer_keys = [*keys, "user_id"]
    salted_totals = (
        repartition_by_input_size(
            fact.withColumn(
                "lot", F.pmod(F.xxhash64("order_id"), F.lit(ORDER_BUCKETS))
            ),
            *customer_keys,
            "lot",
        )
        .groupBy(*customer_keys, "lot")
        .agg(
            total(amount_col).alias(amount_col),
            F.count_distinct("order_id").alias("orders"),
            F.count("*").alias("units"),
        )
    )
    return (
        repartition_by_input_size(salted_totals, *customer_keys)
        .groupBy(customer_keys)
        .agg(
            total(amount_col).alias(amount_col),
            F.sum("orders").alias("order_count"),
            F.sum("units").alias("units"),
        )
    )


def compute_sales_trends(
    fact: DataFrame, products: DataFrame, calendar: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Aggregate each known product's revenue, orders, units and customers by date dimension attributes."""
    keys = ["product_id", *attributes]
    dated_sales = fact.join(
        calendar.select(*dict.fromkeys(["date_key", *attributes])), "date_key"
    )
    return (
        aggregate_customer_sales(dated_sales, keys, "price_usd")
        .groupBy(keys)
        .agg(
            total("price_usd").alias("revenue"),
            F.sum("order_count").alias("order_count"),
            F.sum("units").alias("units"),
            F.count("user_id").alias("customer_count"),
        )
        .join(products, "product_id")
        .select(
            "product_id",
            "product_name",
            *attributes,
            "revenue",
            "order_count",
            "units",
            "customer_count",
        )
    )


def rank_top_products(
    fact: DataFrame, products: DataFrame, start_date: date, k: int
) -> DataFrame:
    """Return the top ``k`` product names by net revenue on or after ``start_date``, including future-dated lines."""
    return (
        fact.filter(F.col("date_key") >= start_date)
        .join(products, "product_id")
        .groupBy("product_name")
        .agg(
            total("net_revenue_usd").alias("net_revenue"),
            F.count_distinct("order_id").alias("order_count"),
            F.count("*").alias("units"),
        )
        .orderBy(F.desc_nulls_last("net_revenue"), "product_name")
        .limit(k)
    )


def rollup_by_period(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Roll up sales by month, quarter, year and all time, per product and overall (null ``product_id``).

    Distinct counts are not additive across periods, and grouping sets would expand each row 24 times to compute them.
    Instead, each order and customer is flagged in the first month it appears within a period. The flags are
    additive, so all eight levels are summed from a table with one row per product and month.
    """
    sales = fact.filter(is_in_calendar("date_key")).join(
        products, "product_id", "left_semi"
    )
    order_totals = (
        repartition_by_input_size(sales, "order_id")
        .withColumn("product_id", F.explode(F.array("product_id", F.lit(None))))
        .groupBy(
            "product_id",
            "order_id",
            "user_id",
            truncate_to_month("date_key").alias("month"),
        )
        .agg(
            total("price_usd").alias("revenue"),
            total("net_revenue_usd").alias("net_revenue"),
            F.count("*").alias("units"),
        )
    )
    # Guests are not counted as customers, so their rows can be split by month to avoid skew on the null key.
    customer_keys = ("product_id", "user_id", "guest_month")
    guest_month = F.when(F.isnull("user_id"), F.col("month"))
    flagged_orders = (
        _add_first_occurrence_flags(order_totals, "order_id")
        .drop("order_id")
        .withColumn("guest_month", guest_month)
    )
    flagged_customers = _add_first_occurrence_flags(
        _sum_by_keys(
            repartition_by_input_size(flagged_orders, *customer_keys),
            *customer_keys,
            "month",
        ),
        "user_id",
        "guest_month",
    )
    monthly_totals = _sum_by_keys(
        flagged_customers.drop("user_id", "guest_month"), "product_id", "month"
    )
    grain_structs = ", ".join(
        f"struct('{grain}' AS grain, {_period_start_sql(grain, 'month')} AS period_start, "
        f"order_id_{grain} AS order_count, user_id_{grain} AS customer_count)"
        for grain in GRAINS
    )
    sales_by_grain = monthly_totals.selectExpr(
        "product_id",
        "revenue",
        "net_revenue",
        "units",
        f"inline(array({grain_structs}))",
    )
    totals = _sum_by_keys(sales_by_grain, "grain", "period_start", "product_id")
    return totals.withColumns(
        {name: to_money_total(name) for name in ("revenue", "net_revenue")}
    )


def _period_start_sql(grain: str, month_col: str) -> str:
    return (
        f"DATE '{CALENDAR_START}'"
        if grain == "all"
        else f"trunc({month_col}, '{grain}')"
    )


def _add_first_occurrence_flags(
    df: DataFrame, key: str, *extra_partition_cols: str
) -> DataFrame:
    """Add ``<key>_<grain>`` flags, set to 1 in the first month of each period that a non-null key has for a product.

    ``df`` has one row per product, key and month, so window partitions are bounded by the number of calendar months.
    """
    previous_month = F.lag("month").over(
        Window.partitionBy("product_id", key, *extra_partition_cols).orderBy("month")
    )
    flag_exprs = (
        f"int({key} IS NOT NULL AND (seen IS NULL OR {_period_start_sql(grain, 'seen')} != {_period_start_sql(grain, 'month')})) "
        f"AS {key}_{grain}"
        for grain in GRAINS
    )
    return df.withColumn("seen", previous_month).selectExpr(*df.columns, *flag_exprs)


def _sum_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        *(F.expr(f"sum({name}) AS {name}") for name in df.columns if name not in keys)
    )


def monthly_sales_from_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly revenue and orders per product name from the fact table. Supersedes the summary table."""
    shop = open_shop(spark, data_dir)
    return monthly_sales(shop.spread_fact(), shop.products).select(
        *SUMMARY_KEY, "total_revenue", "order_count"
    )


def latest_summary_rows(
    spark: SparkSession, data_dir: str, rows: int = 10
) -> DataFrame:
    """Return the latest rows of the monthly summary, for spot checks after a load."""
    return (
        open_shop(spark, data_dir)
        .summary.drop("loaded_at")
        .orderBy(F.desc("month"), "product_name")
        .limit(rows)
    )


def product_calendar_trends(
    spark: SparkSession,
    data_dir: str,
    attributes: Sequence[str] = ("year", "month", "is_weekend"),
) -> DataFrame:
    """Report each product's revenue, orders, units and customers, by default per month and weekend flag."""
    shop = open_shop(spark, data_dir)
    return compute_sales_trends(shop.fact, shop.products, shop.calendar, attributes)


def top_products_trailing(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF_DATE,
    days: int = 90,
    k: int = 5,
) -> DataFrame:
    """Report the top product names by trailing net revenue, by default the top five over 90 days."""
    shop = open_shop(spark, data_dir)
    start_date = as_of - timedelta(days)
    return rank_top_products(shop.fact_since(start_date), shop.products, start_date, k)


def sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales by month, quarter, year and all time, per product and overall, for dashboard drill-downs."""
    shop = open_shop(spark, data_dir)
    return rollup_by_period(shop.fact, shop.products)
