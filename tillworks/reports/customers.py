"""Customer reports: cohort retention, regional sales and reach."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillworks.functions.columns import safe_divide
from tillworks.functions.dates import month_index, truncate_to_month
from tillworks.functions.money import total
from tillworks.functions.text import MISSING_VALUE_LABEL, label
from tillworks.models.shop import open_shop
from tillworks.operators.frames import top_k_per_group
from tillworks.reports.sales import aggregate_customer_sales
from tillworks.sources.store import Store

# 2**14 registers give a standard error of 0.8% with at most 16 KB per sketch.
REACH_SKETCH_PRECISION = 14


def compute_cohort_retention(orders: DataFrame) -> DataFrame:
    """Group customers into cohorts by first order month and compute each cohort's monthly retention."""
    # Both windows have at most one row per month in each partition, regardless of order volume.
    first_month = F.min("month").over(Window.partitionBy("user_id"))
    cohort_size = F.first("active_customers").over(
        Window.partitionBy("cohort_month").orderBy("months_since")
    )
    return (
        orders.filter(F.col("user_id").isNotNull())
        .groupBy("user_id", truncate_to_month("created_at").alias("month"))
        .agg(F.count("*").alias("orders"), total("price_usd").alias("spent"))
        .withColumn("cohort_month", first_month)
        .groupBy(
            "cohort_month",
            (month_index("month") - month_index("cohort_month")).alias("months_since"),
        )
        .agg(
            F.count("*").alias("active_customers"),
            F.sum("orders").alias("order_count"),
            total("spent").alias("revenue"),
        )
        .select(
            "cohort_month",
            "months_since",
            cohort_size.alias("cohort_size"),
            "active_customers",
            safe_divide("active_customers", cohort_size).alias("retention"),
            "order_count",
            "revenue",
        )
    )


def aggregate_sales_by_region(fact: DataFrame, users: DataFrame) -> DataFrame:
    """Aggregate sales by the customer's shipping country and state, with each region's best-selling product.

    Sales are pre-aggregated per customer before joining to users, so guests and resellers do not skew the join.
    """
    region_columns = ["country", "state"]
    user_regions = users.select(
        "user_id",
        label("shipping_country").alias("country"),
        label("shipping_state").alias("state"),
    )

    def add_region(user_sales: DataFrame) -> DataFrame:
        return user_sales.join(user_regions, "user_id", "left").fillna(
            MISSING_VALUE_LABEL, region_columns
        )

    region_totals = (
        add_region(aggregate_customer_sales(fact, [], "net_revenue_usd"))
        .groupBy(region_columns)
        .agg(
            F.sum("units").alias("units"),
            F.sum("order_count").alias("order_count"),
            F.count("user_id").alias("customer_count"),
            total("net_revenue_usd").alias("net_revenue"),
        )
    )
    product_units = (
        add_region(
            fact.filter(F.col("product_id").isNotNull())
            .groupBy("user_id", "product_id")
            .count()
        )
        .groupBy(*region_columns, F.col("product_id").alias("top_product_id"))
        .agg(F.sum("count").alias("sold"))
    )
    best_sellers = top_k_per_group(
        product_units, region_columns, [F.desc("sold"), "top_product_id"], 1
    )
    return region_totals.join(
        best_sellers.select(*region_columns, "top_product_id"), region_columns, "left"
    )


def build_reach_sketches(fact: DataFrame) -> DataFrame:
    """Build a bounded-size HyperLogLog sketch of non-null customer IDs for each product and month."""
    return (
        fact.dropna(subset=["product_id", "user_id"])
        .groupBy("product_id", truncate_to_month("date_key").alias("month"))
        .agg(
            F.count("*").alias("units"),
            F.hll_sketch_agg("user_id", REACH_SKETCH_PRECISION).alias("customers"),
        )
    )


def reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers per product and year, per product, per year and overall.

    Reads only the output of `build_reach_sketches`; filter it first to query any other subset of products and months.
    """
    scopes = F.lit(["product_year", "product", "year", "all"])
    return (
        sketches.groupBy("product_id", F.year("month").alias("year"))
        .agg(
            F.sum("units").alias("units"),
            F.hll_union_agg("customers").alias("customers"),
        )
        .cube("product_id", "year")
        .agg(
            F.get(scopes, F.grouping_id().cast("int")).alias("scope"),
            F.sum("units").alias("units"),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias(
                "customers_estimate"
            ),
        )
        .select("scope", "product_id", "year", "units", "customers_estimate")
    )


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly retention and revenue for each cohort of new customers."""
    return compute_cohort_retention(open_shop(spark, data_dir).orders)


def sales_by_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales and the best-selling product by shipping country and state; guests are grouped under "(none)"."""
    shop = open_shop(spark, data_dir)
    return aggregate_sales_by_region(shop.fact, shop.users)


def approx_customer_reach(
    spark: SparkSession, data_dir: str, target: Store | None = None
) -> DataFrame:
    """Materialize a sketch per product and month, and estimate distinct customers from those sketches alone."""
    target = target or Store.scratch(spark, "marts")
    return reach(
        target.materialize(
            "customer_sketches", build_reach_sketches(open_shop(spark, data_dir).fact)
        )
    )
