"""Top-down forecast of weekly demand per product.

Most products have too few sales to estimate their own seasonality, but the shop as a whole has enough. Total units are
therefore forecast from the recent level and the same weeks in prior years, then allocated to products by their
exponentially smoothed shares.
"""

from datetime import date
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.columns import or_zero, safe_divide
from tillworks.models.shop import open_shop
from tillworks.scratch import checkpointed
from tillworks.session import create_local_dataframe

FORECAST_START_WEEK = date(2026, 3, 2)
WEEKS_PER_YEAR = 52
LEVEL_WEEKS = 8
SHARE_HALF_LIFE_WEEKS = 8

# Holidays shift across week boundaries from year to year, so each historical week is smoothed with adjacent weeks.
SMOOTHING_WEIGHTS = {-1: 0.25, 0: 0.5, 1: 0.25}


def forecast_total_units(units_by_week: dict[int, int], horizon: int) -> list[float]:
    """Forecast total units for weeks 0 to ``horizon`` - 1 from history keyed by week index, where -1 is the latest."""

    def trailing_mean(end: int) -> float:
        return (
            sum(units_by_week.get(week, 0) for week in range(end - LEVEL_WEEKS, end))
            / LEVEL_WEEKS
        )

    def smoothed_units(week: int) -> float:
        return sum(
            weight * units_by_week.get(week + shift, 0)
            for shift, weight in SMOOTHING_WEIGHTS.items()
        )

    earliest_week = min(units_by_week, default=0)
    year_offsets = range(-WEEKS_PER_YEAR, earliest_week, -WEEKS_PER_YEAR)
    # Use a prior year only if every week in its lookback window has sales, so isolated early dates do not qualify it.
    valid_offsets = [
        end
        for end in year_offsets
        if all(week in units_by_week for week in range(end - LEVEL_WEEKS - 1, end))
    ]
    if not valid_offsets:
        return [
            trailing_mean(0) * LEVEL_WEEKS / min(LEVEL_WEEKS, max(-earliest_week, 1))
        ] * horizon
    scale_factor = trailing_mean(0) / sum(map(trailing_mean, valid_offsets))
    return [
        scale_factor * sum(smoothed_units(offset + step) for offset in valid_offsets)
        for step in range(horizon)
    ]


def compute_weekly_units(
    lines: DataFrame, products: DataFrame, first_week: date
) -> DataFrame:
    """Count ``units`` per known product and ``week``, where week 0 starts on the Monday ``first_week``."""
    return (
        lines.groupBy("product_id", _week_index("created_at", first_week).alias("week"))
        .agg(F.count("*").alias("units"))
        .join(products, "product_id", "left_semi")
    )


def forecast_demand(
    weekly_units: DataFrame, products: DataFrame, first_week: date, horizon: int
) -> DataFrame:
    """Forecast each product's units for ``horizon`` weeks starting at ``first_week``.

    ``weekly_units`` is the output of `compute_weekly_units`; only weeks before ``first_week`` are used.
    """
    week = F.col("week")
    history = weekly_units.filter(week < 0)
    # Safe to collect: one row per calendar week with sales.
    shop_units = dict(history.groupBy(week).sum("units").collect())

    # A product's share covers only the weeks it was on sale, so compute cumulative decayed shop units for every age.
    decay = 0.5 ** (1 / SHARE_HALF_LIFE_WEEKS)
    ages = range(1, 1 - min(shop_units, default=0))
    cumulative_units = accumulate(shop_units.get(-age, 0) * decay**age for age in ages)
    product_age = -F.least(
        _week_index("product_created_at", first_week), F.col("first_sold")
    )
    shares = checkpointed(
        history.groupBy("product_id")
        .agg(
            F.sum(F.col("units") * F.pow(decay, -week)).alias("smoothed"),
            F.min(week).alias("first_sold"),
        )
        .join(products, "product_id", "right")
        .withColumn("age", F.least(product_age, F.lit(len(ages))))
        .join(
            create_local_dataframe(
                weekly_units.sparkSession,
                zip(ages, cumulative_units, strict=True),
                "age int, offered double",
            ),
            "age",
            "left",
        )
        .select(
            "product_id", or_zero(safe_divide("smoothed", "offered")).alias("share")
        )
    )
    total_share = shares.agg(F.sum("share")).first()[0]
    shop_forecast = F.posexplode(
        F.lit(forecast_total_units(shop_units, horizon))
    ).alias("week", "shop_units")
    return shares.select("*", shop_forecast).select(
        "product_id",
        week,
        F.date_add(F.lit(first_week), week * 7).alias("week_start"),
        or_zero(safe_divide("share", F.lit(total_share)) * F.col("shop_units")).alias(
            "forecast_units"
        ),
    )


def _week_index(timestamp_col: str, first_week: date) -> Column:
    return F.floor(F.datediff(timestamp_col, F.lit(first_week)) / 7).cast("int")


def product_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    first_week: date = FORECAST_START_WEEK,
    horizon: int = 4,
) -> DataFrame:
    """Return forecast and actual units for each product and week in the forecast horizon."""
    shop = open_shop(spark, data_dir)
    weekly_units = checkpointed(
        compute_weekly_units(shop.lines, shop.products, first_week)
    )
    return (
        forecast_demand(weekly_units, shop.products, first_week, horizon)
        .join(weekly_units, ["product_id", "week"], "left")
        .select(
            "product_id",
            "week_start",
            "forecast_units",
            or_zero("units").alias("actual_units"),
        )
    )
