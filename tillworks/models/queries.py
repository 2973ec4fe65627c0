"""Entry points that build individual core models directly from a folder of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from tillworks.models.shop import open_shop_from_raw, open_shop
from tillworks.models.star import sum_refunds_by_line, denormalize_sales
from tillworks.models.summary import SUMMARY_KEY, SUMMARY_TABLE
from tillworks.sources.store import Store


def stg_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders with totals cast to decimal."""
    return open_shop_from_raw(spark, data_dir).orders


def stg_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines with decimal amounts and a boolean ``is_primary_item`` flag."""
    return open_shop_from_raw(spark, data_dir).lines


def stg_order_item_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return refund payments with amounts cast to decimal."""
    return open_shop_from_raw(spark, data_dir).refunds


def stg_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product catalog with ``description`` renamed to ``product_description``."""
    return open_shop_from_raw(spark, data_dir)["stg_products"]


def stg_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer accounts with credentials dropped and the misspelled address column renamed."""
    return open_shop_from_raw(spark, data_dir).users


def stg_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return employees with salaries cast to decimal."""
    return open_shop_from_raw(spark, data_dir)["stg_employees"]


def stg_website_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return website sessions with a boolean ``is_repeat_session`` flag."""
    return open_shop_from_raw(spark, data_dir).sessions


def stg_website_pageviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pageviews with only the columns declared in their schema."""
    return open_shop_from_raw(spark, data_dir).pageviews


def refunds_per_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total refund for each order line referenced by a refund."""
    return sum_refunds_by_line(open_shop_from_raw(spark, data_dir).refunds)


def int_order_items_with_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every order line with its total refund, and register the result as a temp view of the same name."""
    open_shop_from_raw(spark, data_dir).register_views(["int_order_items_with_refunds"])
    return spark.table("int_order_items_with_refunds")


def fct_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales fact table without materializing it."""
    return open_shop_from_raw(spark, data_dir).fact


def star_join_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one denormalized row per sale, with its date attributes, product and order's primary product."""
    shop = open_shop(spark, data_dir)
    return denormalize_sales(shop.fact, shop.products, shop.calendar)


def dim_product(
    spark: SparkSession, data_dir: str, target: Store | None = None
) -> DataFrame:
    """Materialize and return the product dimension."""
    target = target or Store.scratch(spark, "marts")
    return target.materialize(
        "dim_product", open_shop_from_raw(spark, data_dir).products
    )


def monthly_sales_summary(
    spark: SparkSession, data_dir: str, target: Store | None = None
) -> DataFrame:
    """Materialize the monthly sales summary and return it sorted by month and product name."""
    target = target or Store.scratch(spark, "marts")
    return target.materialize(
        SUMMARY_TABLE, open_shop_from_raw(spark, data_dir).summary
    ).orderBy(SUMMARY_KEY)
