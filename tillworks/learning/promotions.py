"""Detect price promotions in the sales data and estimate the net profit uplift of each.

The shop has no promotion calendar, so a promotion is a run of weeks in which a product's modal price is clearly
below its price both before and after. Baseline sales come from the product's nearby non-promoted weeks, scaled by a
*control* that shares the shop's seasonality but is unaffected by the promotion: the products of other groups that
are at their regular price. The uplift has three components:

* the product's own net profit above that baseline, after discounts and refunds;
* the net profit of add-ons in orders where it was the primary item, above their baseline;
* minus the profit that those extra units cannibalized from the rest of its group.

Cannibalization outside the group is not measured, so groups should be broad enough to include substitutes.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillworks.functions.columns import first_matching_label, or_zero, safe_divide
from tillworks.functions.dates import truncate_to_week
from tillworks.functions.money import to_money_total, total
from tillworks.models.shop import open_shop
from tillworks.models.star import attribute_sales_to_products, is_in_calendar
from tillworks.operators.spreading import repartition_by_input_size
from tillworks.reports.baskets import cluster_product_families
from tillworks.scratch import checkpointed

MIN_DISCOUNT = 0.05
BASELINE_WINDOW_WEEKS = 8
# group_addon_profit is the part of addon_profit that comes from the product's own group.
METRICS = ("units", "profit", "addon_profit", "group_addon_profit")


def compute_weekly_product_metrics(fact: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the modal positive price and `METRICS` per product and week, from its first sale to its last."""
    lines = fact.filter(is_in_calendar("date_key")).join(
        groups.toDF("product_id", "line_group"), "product_id", "left"
    )
    price = F.expr("if(is_own, price_usd, 0) AS price")
    weekly_sales = checkpointed(
        repartition_by_input_size(
            attribute_sales_to_products(lines).withColumn(
                "week", truncate_to_week("date_key")
            ),
            "product_id",
            "week",
        )
        .groupBy("product_id", "week", "is_own", "line_group", price)
        .agg(F.count("*").alias("lines"), total("net_profit_usd").alias("earned"))
        .join(groups, "product_id")
        .groupBy("product_id", "group_id", "week")
        .agg(
            F.max(F.when(F.col("price") > 0, F.struct("lines", "price")))[
                "price"
            ].alias("price"),
            F.expr("sum(if(is_own, lines, 0)) AS units"),
            total("if(is_own, earned, 0)").alias("profit"),
            total("if(NOT is_own AND line_group = group_id, earned, 0)").alias(
                "group_addon_profit"
            ),
            total("if(is_own, 0, earned)").alias("addon_profit"),
        )
    )
    return (
        weekly_sales.groupBy("product_id", "group_id")
        .agg(F.expr("explode(sequence(min(week), max(week), INTERVAL 7 DAYS)) AS week"))
        .join(weekly_sales, ["product_id", "group_id", "week"], "left")
        .fillna(0, list(METRICS))
    )


def add_regular_price(weekly_metrics: DataFrame) -> DataFrame:
    """Add ``regular_price`` and ``is_promoted``. A permanent price change, up or down, is not a promotion."""
    window_days = 7 * BASELINE_WINDOW_WEEKS
    product_window = Window.partitionBy("product_id").orderBy(F.unix_date("week"))
    max_price_before = F.max("price").over(product_window.rangeBetween(-window_days, 0))
    max_price_after = F.max("price").over(product_window.rangeBetween(0, window_days))
    return weekly_metrics.withColumn(
        "regular_price", F.least(max_price_before, max_price_after)
    ).withColumn(
        "is_promoted",
        F.coalesce(
            F.col("price") <= F.col("regular_price") * (1 - MIN_DISCOUNT), F.lit(False)
        ),
    )


def add_control_index(weekly_metrics: DataFrame) -> DataFrame:
    """Add ``control``: the week's units of non-promoted products in other groups, divided by their average units."""
    avg_regular_units = F.expr("avg(if(is_promoted, NULL, units))").over(
        Window.partitionBy("product_id")
    )
    weekly_metrics = checkpointed(weekly_metrics.withColumn("level", avg_regular_units))
    group_totals = weekly_metrics.groupBy("group_id", "week").agg(
        *(
            F.expr(f"sum(if(is_promoted, 0, {name})) AS own_{name}")
            for name in ("units", "level")
        )
    )
    shop_totals = group_totals.groupBy("week").agg(
        F.sum("own_units").alias("units"), F.sum("own_level").alias("level")
    )
    control = F.nullifzero(
        safe_divide(F.expr("units - own_units"), F.expr("level - own_level"))
    ).alias("control")
    return weekly_metrics.join(
        group_totals.join(shop_totals, "week").select("group_id", "week", control),
        ["group_id", "week"],
    )


def add_baselines(weekly_metrics: DataFrame) -> DataFrame:
    """Add each week's ``usual_<metric>`` baselines and the nearby non-promoted ``ordinary_units`` they are based on."""
    baseline_window = (
        Window.partitionBy("product_id")
        .orderBy("week")
        .rowsBetween(-BASELINE_WINDOW_WEEKS, BASELINE_WINDOW_WEEKS)
    )
    non_promoted_totals = {
        f"ordinary_{name}": F.expr(
            f"sum(if(is_promoted OR control IS NULL, 0, double({name})))"
        ).over(baseline_window)
        for name in ("control", *METRICS)
    }
    # A promotion is only detected in a week with a sale, which biases the uplift of slow sellers upward. To correct
    # for this, a promoted week's baseline is the zero-truncated Poisson mean: expected units given at least one sale.
    expected_units = F.col("control") * safe_divide(
        "ordinary_units", "ordinary_control"
    )
    baseline_units = F.when(
        F.col("is_promoted"), safe_divide(expected_units, -F.expm1(-expected_units))
    ).otherwise(expected_units)
    baselines = {
        f"usual_{name}": baseline_units
        * safe_divide(f"ordinary_{name}", "ordinary_units")
        for name in METRICS
    }
    return weekly_metrics.withColumns(non_promoted_totals).withColumns(baselines)


def _lift_over_baseline(metric: str) -> Column:
    return F.col(metric) - F.col(f"usual_{metric}")


def _profit_at_risk() -> Column:
    """Return the profit that a promoted week's incremental sales within its group would earn at regular prices."""
    return _lift_over_baseline("units") * safe_divide(
        "usual_profit", "usual_units"
    ) + _lift_over_baseline("group_addon_profit")


def estimate_diversion_rate(weekly_metrics: DataFrame) -> tuple[float, float]:
    """Estimate the share (0 to 1) of a promotion's incremental sales diverted from its group, and its standard error.

    A single promotion gives too little signal, so the rate is the regression slope, over all groups and weeks, of the
    non-promoted products' profit shortfall on the promoted products' surplus. Promotion-driven add-ons count as surplus.
    """
    is_promoted = F.col("is_promoted")
    group_weeks = weekly_metrics.groupBy("group_id", "week").agg(
        or_zero(F.sum(F.when(is_promoted, _profit_at_risk()))).alias("gained"),
        or_zero(
            F.sum(
                F.when(
                    is_promoted, _lift_over_baseline("group_addon_profit")
                ).otherwise(-_lift_over_baseline("profit"))
            )
        ).alias("lost"),
    )
    # Cannibalization also lowers the affected products' baseline in nearby weeks, so use a within-group regression.
    moments = group_weeks.groupBy("group_id").agg(
        F.count("*"),
        *(moment("lost", "gained") for moment in (F.regr_sxx, F.regr_sxy, F.regr_syy)),
    )
    count, sxx, sxy, syy = moments.drop("group_id").groupBy().sum().first()
    if not sxx:
        return 0.0, 0.0
    return (
        min(max(sxy / sxx, 0.0), 1.0),
        (max(syy - sxy**2 / sxx, 0) / count / sxx) ** 0.5,
    )


def estimate_uplifts(
    fact: DataFrame, groups: DataFrame, diversion: float | None = None
) -> DataFrame:
    """Return one row per promotion. ``diversion`` overrides the rate from `estimate_diversion_rate`.

    ``groups`` maps each ``product_id`` to a ``group_id``, such as a category. The estimates are null when
    ``reason`` is ``no_control`` or ``no_baseline`` (no non-promoted sales in nearby weeks).
    """
    weekly_metrics = checkpointed(
        add_baselines(
            add_control_index(
                add_regular_price(compute_weekly_product_metrics(fact, groups))
            )
        )
    )
    diversion, diversion_error = (
        estimate_diversion_rate(weekly_metrics)
        if diversion is None
        else (diversion, 0.0)
    )

    total_profit_at_risk = F.sum(_profit_at_risk())
    # Units are modeled as Poisson counts, both during the promotion and in the weeks used for its baseline.
    actual_profit, baseline_profit = (
        F.sum(F.abs(f"{prefix}profit") + F.abs(f"{prefix}addon_profit"))
        for prefix in ("", "usual_")
    )
    variance = (
        safe_divide(F.greatest(actual_profit, baseline_profit) ** 2, F.sum("units"))
        + safe_divide(baseline_profit**2, F.max("ordinary_units"))
        + (diversion_error * total_profit_at_risk) ** 2
    )
    reason = first_matching_label(
        {
            "no_control": F.some(F.isnull("control")),
            "no_baseline": F.some(F.isnull("usual_units")),
        }
    )
    estimates = {
        "baseline_units": F.sum("usual_units"),
        "own_uplift": to_money_total(F.sum(_lift_over_baseline("profit"))),
        "addon_uplift": to_money_total(F.sum(_lift_over_baseline("addon_profit"))),
        "diverted_profit": to_money_total(diversion * total_profit_at_risk),
        "standard_error": F.sqrt(variance),
    }
    promoted_week_number = F.row_number().over(
        Window.partitionBy("product_id").orderBy("week")
    )
    return (
        weekly_metrics.filter("is_promoted")
        .withColumn("run", F.date_sub("week", promoted_week_number * 7))
        .groupBy("product_id", "run")
        .agg(
            F.min("week").alias("first_week"),
            F.count("*").cast("int").alias("weeks"),
            F.max("regular_price").alias("regular_price"),
            F.min("price").alias("promotion_price"),
            F.sum("units").alias("units"),
            *(
                F.when(reason.isNull(), value).alias(name)
                for name, value in estimates.items()
            ),
            reason.alias("reason"),
        )
        .drop("run")
        .withColumn(
            "net_uplift",
            to_money_total(
                F.col("own_uplift") + F.col("addon_uplift") - F.col("diverted_profit")
            ),
        )
    )


def promotion_uplift(
    spark: SparkSession, data_dir: str, diversion: float | None = None
) -> DataFrame:
    """Return each price promotion's estimated net profit uplift. An uplift under two standard errors may be noise."""
    shop = open_shop(spark, data_dir)
    groups = cluster_product_families(shop.spread_fact(), shop.products).selectExpr(
        "product_id", "family_id AS group_id"
    )
    return shop.products.select("product_id", "product_name").join(
        estimate_uplifts(shop.fact, groups, diversion), "product_id"
    )
