"""Attribute each order to the marketing sources of its *touches*: the customer's sessions in the lookback window.

Joining orders to sessions on customer alone would produce a per-customer Cartesian product, which explodes for busy
accounts. Instead, the data is grouped by user and order month, and each group uses one of two exact strategies:

* Groups with few candidate sessions collect them into a small array that each order filters.
* Skewed groups number their sessions chronologically, so an order's touches form an index range. Each order adds
  its share at the start of its range and subtracts it after the end (a difference array), and a running total gives
  each session its credit from all orders. This is linear in orders plus sessions.

Both yield *credits*: rows of ``month``, ``source``, ``touches``, ``first_value``, ``last_value`` and ``share``.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.columns import or_zero
from tillworks.functions.dates import month_index, truncate_to_month
from tillworks.functions.money import total
from tillworks.functions.text import label
from tillworks.models.shop import open_shop
from tillworks.operators.frames import union_by_name
from tillworks.operators.sequences import with_running_totals
from tillworks.scratch import checkpointed

UNTRACKED_SOURCE = "(untracked)"
USER_MONTH_KEY = ["user_id", "month"]
MAX_LISTED_SESSIONS = 256

# Tie-break order for events with equal timestamps, which makes both bounds of the lookback window inclusive.
LOOKBACK_OPENS = 0
SESSION_STARTS = 1
ORDER_PLACED = 2

# Shares of order value are decimals so that adding and later subtracting one cancels exactly.
SHARE_TYPE = "decimal(28,16)"


def attribute_order_value(
    orders: DataFrame,
    sessions: DataFrame,
    lookback: timedelta,
    skew_threshold: int = MAX_LISTED_SESSIONS,
) -> DataFrame:
    """Attribute monthly order value to sources using first-touch, last-touch and linear models.

    Orders without touches are attributed to ``(untracked)``. Session rows are deduplicated.
    """
    order_windows = orders.select(
        "user_id",
        truncate_to_month("created_at").alias("month"),
        "order_id",
        (F.col("created_at") - F.lit(lookback)).alias("opens"),
        F.col("created_at").alias("closes"),
        F.col("price_usd").alias("value"),
    )
    candidates = checkpointed(_explode_sessions_by_month(sessions, lookback))
    skewed_keys = checkpointed(
        candidates.groupBy(USER_MONTH_KEY)
        .count()
        .filter(F.col("count") > skew_threshold)
    )
    credits = [
        _attribute_from_lists(
            *(
                df.join(skewed_keys, USER_MONTH_KEY, "left_anti")
                for df in (order_windows, candidates)
            )
        )
    ]
    if not skewed_keys.isEmpty():
        credits.append(
            _attribute_from_ranges(
                *(
                    df.join(skewed_keys, USER_MONTH_KEY, "left_semi")
                    for df in (order_windows, candidates)
                )
            )
        )
    return (
        union_by_name(credits)
        .groupBy("month", "source")
        .agg(
            F.sum("touches").alias("touches"),
            or_zero(total("first_value")).alias("first_touch_revenue"),
            or_zero(total("last_value")).alias("last_touch_revenue"),
            or_zero(F.sum("share")).cast("double").alias("linear_revenue"),
        )
    )


def _explode_sessions_by_month(sessions: DataFrame, lookback: timedelta) -> DataFrame:
    """Explode each signed-in session into one row per order month in which it could receive credit."""
    month_offsets = F.sequence(
        F.lit(0), month_index(F.col("time") + F.lit(lookback)) - month_index("time")
    )
    return (
        sessions.filter("user_id IS NOT NULL AND created_at IS NOT NULL")
        .selectExpr(
            "user_id", "created_at AS time", "website_session_id AS id", "utm_source"
        )
        .distinct()
        .withColumn("source", label("utm_source"))
        .withColumn("ahead", F.explode(month_offsets))
        .select(
            "user_id",
            F.add_months(truncate_to_month("time"), "ahead").alias("month"),
            "time",
            "id",
            "source",
        )
    )


def _attribute_from_lists(orders: DataFrame, sessions: DataFrame) -> DataFrame:
    session_lists = sessions.groupBy(USER_MONTH_KEY).agg(
        F.expr("sort_array(collect_list(struct(time, id, source))) AS sessions")
    )
    touch_sources = F.expr(
        "filter(sessions, visit -> visit.time >= opens AND visit.time <= closes).source"
    )
    return _attribute_from_touches(
        orders.join(session_lists, USER_MONTH_KEY, "left").withColumn(
            "sources", touch_sources
        )
    )


def _attribute_from_touches(orders: DataFrame) -> DataFrame:
    """Compute credits from each order's chronological ``sources`` array, which may be empty or null."""
    return (
        orders.selectExpr(
            "month",
            "value",
            f"if(size(sources) > 0, sources, array('{UNTRACKED_SOURCE}')) AS sources",
        )
        .selectExpr(
            "month",
            "value",
            "size(sources) AS places",
            "posexplode(sources) AS (place, source)",
        )
        .selectExpr(
            "month",
            "source",
            "1 AS touches",
            "if(place = 0, value, NULL) AS first_value",
            "if(place = places - 1, value, NULL) AS last_value",
            f"CAST(value / places AS {SHARE_TYPE}) AS share",
        )
    )


def _attribute_from_ranges(orders: DataFrame, sessions: DataFrame) -> DataFrame:
    timeline = checkpointed(_build_event_timeline(orders, sessions))
    touch_ranges = checkpointed(
        timeline.filter(F.col("event") != SESSION_STARTS)
        .groupBy(*USER_MONTH_KEY, "id", "value")
        .agg((F.min("number") + 1).alias("first"), F.max("number").alias("last"))
    )
    order_deltas = (
        touch_ranges.filter("first <= last")
        .withColumn(
            "share", F.expr(f"CAST(value / (last - first + 1) AS {SHARE_TYPE})")
        )
        .selectExpr(
            *USER_MONTH_KEY,
            """stack(3,
                first,    1,  share,  value, NULL,
                last,     0,  NULL,   NULL,  value,
                last + 1, -1, -share, NULL,  NULL
            ) AS (number, touches, share, first_value, last_value)""",
        )
    )
    numbered_sessions = timeline.filter(F.col("event") == SESSION_STARTS).select(
        *USER_MONTH_KEY, "number", "source"
    )
    sum_exprs = (
        F.sum(name).alias(name)
        for name in ("touches", "share", "first_value", "last_value")
    )
    session_deltas = (
        union_by_name([order_deltas, numbered_sessions])
        .groupBy(*USER_MONTH_KEY, "number")
        .agg(F.max("source").alias("source"), *sum_exprs)
    )
    running_total_columns = {"touches": F.col("touches"), "share": F.col("share")}
    session_credits = with_running_totals(
        checkpointed(session_deltas), USER_MONTH_KEY, ["number"], running_total_columns
    )
    untracked_orders = touch_ranges.filter("first > last").withColumn(
        "sources", F.array()
    )
    return union_by_name(
        [
            session_credits.filter("touches > 0"),
            _attribute_from_touches(untracked_orders),
        ]
    )


def _build_event_timeline(orders: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return each user-month's events, with ``number`` as the running session count including the current event."""
    window_bounds_expr = (
        f"stack(2, opens, {LOOKBACK_OPENS}, closes, {ORDER_PLACED}) AS (time, event)"
    )
    events = union_by_name(
        [
            orders.selectExpr(
                *USER_MONTH_KEY, "order_id AS id", "value", window_bounds_expr
            ),
            sessions.withColumn("event", F.lit(SESSION_STARTS)),
        ]
    )
    is_session = (F.col("event") == SESSION_STARTS).cast("int")
    return with_running_totals(
        checkpointed(events),
        USER_MONTH_KEY,
        ["time", "event", "id"],
        {"number": is_session},
    )


def channel_attribution(
    spark: SparkSession, data_dir: str, days: int = 30
) -> DataFrame:
    """Report monthly order value by marketing source under first-touch, last-touch and linear attribution."""
    shop = open_shop(spark, data_dir)
    return attribute_order_value(shop.orders, shop.sessions, timedelta(days))
