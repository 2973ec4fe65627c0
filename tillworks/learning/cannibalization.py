"""Estimate how much of a new product's revenue was cannibalized from existing products.

The treatment group (``rivals``) is the established products in the launch's own product group. The control group
(``control``) is the established products in all other groups: they share the shop's seasonality and growth, but are
unaffected by the launch, however many orders it generates. The counterfactual assumes that treatment sales, at constant
prices, would have kept their ratio to control sales. The measured rate is the shortfall against that counterfactual
divided by the sales gain of the group's new products (``newcomers``). Add-ons in an order whose primary product is new
count as new-product sales, so they can neither mask a loss nor inflate the control.

The measured rate is noisy for small launches, so it is shrunk towards the pooled rate of all launches according to its
standard error. Cross-group cannibalization is not detected, so groups should be broad enough to include substitutes.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillworks.functions.columns import first_matching_label, or_zero, safe_divide
from tillworks.functions.dates import truncate_to_week
from tillworks.functions.money import to_money_total, total
from tillworks.models.shop import open_shop
from tillworks.operators.spreading import repartition_by_input_size
from tillworks.reports.baskets import cluster_product_families
from tillworks.scratch import checkpointed
from tillworks.session import run_concurrently

# Prior standard deviation of the true cannibalization rate across launches.
RATE_PRIOR_STDDEV = 0.3


def compute_weekly_revenue(fact: DataFrame) -> DataFrame:
    """Aggregate ``revenue`` and ``value`` (units at the product's mean price) by product, primary product and week."""
    product_window = Window.partitionBy("product_id")
    avg_price = safe_divide(
        F.sum("revenue").over(product_window), F.sum("units").over(product_window)
    )
    weekly_revenue = (
        repartition_by_input_size(
            fact.withColumn("week", truncate_to_week("date_key")), "product_id", "week"
        )
        .groupBy("product_id", "primary_product_id", "week")
        .agg(total("price_usd").alias("revenue"), F.count("price_usd").alias("units"))
    )
    return repartition_by_input_size(weekly_revenue, "product_id").withColumn(
        "value", F.col("units") * avg_price
    )


def estimate_cannibalization(
    weekly_revenue: DataFrame, products: DataFrame, groups: DataFrame, weeks: int
) -> DataFrame:
    """Split each product's revenue in the ``weeks`` after its launch week into cannibalized and incremental.

    ``weekly_revenue`` is the output of `compute_weekly_revenue`, and ``groups`` maps each ``product_id`` to a
    ``group_id``, such as a category. The result has one row per product. Estimates are null when ``reason`` is
    ``too_early`` or ``too_recent`` (the pre- or post-launch window is incomplete), ``unsold`` or ``no_control``.
    For ``no_rivals`` the cannibalization rate is zero.
    """
    catalog = checkpointed(
        products.join(groups, "product_id", "left").select(
            "product_id",
            "product_name",
            "group_id",
            truncate_to_week("product_created_at").alias("launch_week"),
        )
    )
    launches = checkpointed(
        _measure_launch_rates(
            catalog, weekly_revenue.join(catalog, "product_id"), weeks
        )
    )

    measured_rate = F.col("measured_rate")
    weight = RATE_PRIOR_STDDEV**2 / (
        RATE_PRIOR_STDDEV**2 + F.col("standard_error") ** 2
    )
    pooled_rate = (
        launches.agg(safe_divide(F.sum(weight * measured_rate), F.sum(weight))).first()[
            0
        ]
        or 0.0
    )
    shrunk_rate = F.least(
        F.greatest(pooled_rate + weight * (measured_rate - pooled_rate), F.lit(0.0)),
        F.lit(1.0),
    )
    rate = F.when(F.isnull("reason"), shrunk_rate).when(
        F.col("reason") == "no_rivals", 0.0
    )
    return (
        launches.withColumn("cannibalization_rate", rate)
        .withColumn(
            "cannibalized_revenue",
            to_money_total(F.col("revenue") * F.col("cannibalization_rate")),
        )
        .withColumn(
            "incremental_revenue",
            to_money_total(F.col("revenue") - F.col("cannibalized_revenue")),
        )
    )


def _measure_launch_rates(
    catalog: DataFrame, sales: DataFrame, weeks: int
) -> DataFrame:
    """Add each launch's revenue and either its measured rate and standard error or the reason it has no rate."""
    post_launch_sales = (
        sales.filter(F.datediff("week", "launch_week").between(7, 7 * weeks))
        .groupBy("product_id")
        .agg(total("revenue").alias("revenue"), F.sum("value").alias("value"))
    )
    reason = first_matching_label(
        {
            "too_early": or_zero("weeks_before") < weeks,
            "too_recent": F.col("weeks_after") < weeks,
            "unsold": or_zero("value") <= 0,
            "no_rivals": ~F.col("has_rivals"),
            "no_control": F.isnull("shortfall"),
        }
    )
    sales_gain = F.when(reason.isNull(), F.greatest("newcomers_gained", "value"))
    return (
        catalog.join(post_launch_sales, "product_id", "left")
        .join(
            _estimate_shifts_vs_control(catalog, sales, weeks),
            ["group_id", "launch_week"],
            "left",
        )
        .select(
            *catalog.columns,
            or_zero("revenue").alias("revenue"),
            safe_divide("shortfall", sales_gain).alias("measured_rate"),
            safe_divide("shortfall_error", sales_gain).alias("standard_error"),
            reason.alias("reason"),
        )
    )


def _sum_where(value_expr: str, condition: str) -> Column:
    return F.expr(f"coalesce(sum(double({value_expr})) FILTER (WHERE {condition}), 0)")


def _aggregate_launch_windows(
    catalog: DataFrame, sales: DataFrame, weeks: int
) -> DataFrame:
    """Aggregate ``rivals``, ``newcomers`` and ``control`` sales by group, launch week and offset from the launch.

    Sales are pre-aggregated by launch week to avoid a pairwise join between launches and established products.
    """
    offsets = F.lit([7 * offset for offset in range(-weeks, weeks + 1) if offset])
    primary_launches = catalog.select("product_id", "launch_week").toDF(
        "primary_product_id", "headline_launch"
    )
    group_sales = (
        sales.join(primary_launches, "primary_product_id", "left")
        .groupBy(
            "group_id",
            F.greatest("launch_week", "headline_launch").alias("since"),
            "week",
        )
        .agg(F.sum("value").alias("value"))
        .withColumn("offset", F.explode(offsets))
        .withColumn("launch_week", F.date_sub("week", "offset"))
        .withColumn(
            "established", F.col("since") <= F.date_sub("launch_week", 7 * weeks)
        )
        .groupBy("group_id", "launch_week", "offset")
        .agg(
            _sum_where("value", "established").alias("rivals"),
            _sum_where("value", "NOT established").alias("newcomers"),
        )
    )
    shop_sales = group_sales.groupBy("launch_week", "offset").agg(
        F.sum("rivals").alias("established")
    )
    return (
        catalog.select("group_id", "launch_week")
        .distinct()
        .join(shop_sales, "launch_week")
        .join(group_sales, ["group_id", "launch_week", "offset"], "left")
        .fillna(0, ["rivals", "newcomers"])
        .withColumn("control", F.col("established") - F.col("rivals"))
    )


def _estimate_shifts_vs_control(
    catalog: DataFrame, sales: DataFrame, weeks: int
) -> DataFrame:
    """Estimate the change in established and new product sales relative to the control, per group and launch week."""
    pre_launch = "offset < 0"
    post_launch = "offset > 0"
    control_growth = F.nullifzero(
        safe_divide(
            _sum_where("control", post_launch), _sum_where("control", pre_launch)
        )
    )
    variances = (
        F.expr(f"var_samp(try_divide(rivals, control)) FILTER (WHERE {period})")
        for period in (pre_launch, post_launch)
    )
    return (
        _aggregate_launch_windows(catalog, sales, weeks)
        .groupBy("group_id", "launch_week")
        .agg(
            _sum_where("1", pre_launch).alias("weeks_before"),
            _sum_where("1", post_launch).alias("weeks_after"),
            (_sum_where("rivals", pre_launch) > 0).alias("has_rivals"),
            (
                _sum_where("rivals", pre_launch) * control_growth
                - _sum_where("rivals", post_launch)
            ).alias("shortfall"),
            (
                _sum_where("control", post_launch)
                * F.sqrt(sum(map(or_zero, variances)) / weeks)
            ).alias("shortfall_error"),
            (
                _sum_where("newcomers", post_launch)
                - _sum_where("newcomers", pre_launch) * control_growth
            ).alias("newcomers_gained"),
        )
    )


def launch_cannibalization(
    spark: SparkSession, data_dir: str, weeks: int = 8
) -> DataFrame:
    """Split each launch's revenue into cannibalized and incremental, grouping by basket-derived product family."""
    shop = open_shop(spark, data_dir)
    fact, products = shop.spread_fact(), shop.products
    weekly_revenue, families = run_concurrently(
        spark,
        lambda: checkpointed(compute_weekly_revenue(fact)),
        lambda: cluster_product_families(fact, products),
    )
    return estimate_cannibalization(
        weekly_revenue,
        products,
        families.selectExpr("product_id", "family_id AS group_id"),
        weeks,
    )
