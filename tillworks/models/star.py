"""The star schema: one fact row per unit sold, net of refunds, with product and date dimensions.

No broadcast hints are used. Spark broadcasts a join side when it is small enough, and otherwise splits the skewed
partitions caused by very large orders.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.columns import ColumnOrName, as_column
from tillworks.functions.money import MONEY_TYPE, total
from tillworks.operators.sparse import sparse_left_join
from tillworks.operators.spreading import repartitioned_join

CALENDAR_START = date(2010, 1, 1)
CALENDAR_DAYS = 11_000
SATURDAY = 6

GROSS_PROFIT_SQL = f"try_cast(price_usd - cogs_usd AS {MONEY_TYPE})"
NET_REVENUE_SQL = f"try_cast(price_usd - refund_amount_usd AS {MONEY_TYPE})"
NET_PROFIT_SQL = f"try_cast(price_usd - cogs_usd - refund_amount_usd AS {MONEY_TYPE})"


def date_dimension(
    spark: SparkSession, start: date = CALENDAR_START, days: int = CALENDAR_DAYS
) -> DataFrame:
    """Build a date dimension of ``days`` consecutive dates. Monday is day 1; day and month names have three letters."""
    dates = spark.range(days, numPartitions=1).selectExpr(
        f"date_add(DATE '{start}', int(id)) AS date_key"
    )
    return dates.selectExpr(
        "date_key",
        "date_key AS full_date",
        "year(date_key) AS year",
        "quarter(date_key) AS quarter",
        "month(date_key) AS month",
        "monthname(date_key) AS month_name",
        "dayofmonth(date_key) AS day_of_month",
        "weekday(date_key) + 1 AS day_of_week",
        "dayname(date_key) AS day_name",
        f"weekday(date_key) + 1 >= {SATURDAY} AS is_weekend",
    )


def is_in_calendar(date_col: ColumnOrName) -> Column:
    """Check whether a date is in the default date dimension. Unlike a join, this filter is pushed down to the scan."""
    return as_column(date_col).between(
        CALENDAR_START, CALENDAR_START + timedelta(CALENDAR_DAYS - 1)
    )


def product_dimension(products: DataFrame) -> DataFrame:
    """Build the product dimension with current attributes only (SCD Type 1)."""
    return products.withColumnRenamed("created_at", "product_created_at")


def sum_refunds_by_line(refunds: DataFrame) -> DataFrame:
    """Sum refunds per order line, including duplicate rows and negative amounts."""
    return refunds.groupBy("order_item_id").agg(
        total("refund_amount_usd").alias("refund_amount_usd")
    )


def lines_with_refunds(
    lines: DataFrame, refunds: DataFrame, sparse: bool = False
) -> DataFrame:
    """Add each order line's total refund, or 0 if it has none. Refunds are pre-aggregated to avoid join fan-out.

    With ``sparse``, only refunded lines are shuffled, but refunds are scanned even if the query does not use them.
    """
    join_key = "order_item_id"
    refund_totals = sum_refunds_by_line(refunds)
    joined = (
        sparse_left_join(lines, refund_totals, join_key)
        if sparse
        else lines.join(refund_totals, join_key, "left")
    )
    return joined.selectExpr(
        "* EXCEPT (created_at, refund_amount_usd)",
        f"try_cast(coalesce(refund_amount_usd, 0) AS {MONEY_TYPE}) AS refund_amount_usd",
        "created_at",
    )


def join_order_attributes(
    lines: DataFrame, orders: DataFrame, spread: bool = False
) -> DataFrame:
    """Add the customer and primary product of each line's order, dropping lines with no matching order.

    With ``spread``, the join is repartitioned so that tasks stay small as the tables grow, but large tables are
    shuffled even when a filter leaves few lines.
    """
    order_headers = orders.select("order_id", "user_id", "primary_product_id")
    return (
        repartitioned_join(lines, order_headers, "order_id")
        if spread
        else lines.join(order_headers, "order_id")
    )


def add_fact_measures(sales: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select the fact columns and measures, then ``keep``, from lines already joined to their orders and refunds."""
    return sales.selectExpr(
        "order_item_id",
        "order_id",
        "user_id",
        "date(created_at) AS date_key",
        "product_id",
        "primary_product_id",
        "price_usd",
        "cogs_usd",
        "refund_amount_usd",
        "is_primary_item",
        f"{GROSS_PROFIT_SQL} AS gross_profit_usd",
        f"{NET_REVENUE_SQL} AS net_revenue_usd",
        f"{NET_PROFIT_SQL} AS net_profit_usd",
        "refund_amount_usd > 0 AS has_refund",
        "created_at",
        *keep,
    )


def sales_fact(
    refunded_lines: DataFrame, orders: DataFrame, spread: bool = False
) -> DataFrame:
    """Build the sales fact table from `lines_with_refunds`. ``date_key`` uses the line's timestamp, not the order's."""
    return add_fact_measures(join_order_attributes(refunded_lines, orders, spread))


def aggregate_order_totals(refunded_lines: DataFrame) -> DataFrame:
    """Count each order's ``units`` and sum its ``net_revenue`` from `lines_with_refunds`.

    Joining orders to these totals instead of the lines avoids skew, since a large order is first reduced to one row.
    """
    return refunded_lines.groupBy("order_id").agg(
        F.count("*").alias("units"),
        total(NET_REVENUE_SQL).alias("net_revenue"),
    )


def attribute_sales_to_products(fact: DataFrame) -> DataFrame:
    """Attribute each sale to its own product (``is_own``), and also to its order's primary product if different."""
    stack_expr = "stack(2, product_id, true, if(primary_product_id != product_id, primary_product_id, NULL), false)"
    return (
        fact.selectExpr("* EXCEPT (product_id)", f"{stack_expr} AS (credited, is_own)")
        .withColumnRenamed("credited", "product_id")
        .filter("product_id IS NOT NULL")
    )


def denormalize_sales(
    fact: DataFrame, products: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Left join the fact table to the date dimension and to both product roles (sold and primary)."""
    product_names = products.select("product_id", "product_name")
    return (
        fact.join(calendar, "date_key", "left")
        .join(product_names, "product_id", "left")
        .join(
            product_names.toDF("primary_product_id", "primary_product_name"),
            "primary_product_id",
            "left",
        )
        .select(
            "order_item_id",
            "order_id",
            "date_key",
            "year",
            "quarter",
            "month",
            "day_name",
            "is_weekend",
            "product_id",
            "product_name",
            "primary_product_id",
            "primary_product_name",
            "net_revenue_usd",
        )
    )
