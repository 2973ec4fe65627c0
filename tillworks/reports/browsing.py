"""Clickstream reports on funnels, page transitions and conversion. Duplicate rows are counted once.

A single crawler session can account for a large share of all pageviews, so no step collects a whole session.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.columns import first_matching_label, or_zero, safe_divide
from tillworks.functions.dates import truncate_to_month
from tillworks.functions.text import label, normalize_url_path
from tillworks.models.dimensions import build_session_dimension
from tillworks.models.shop import open_shop
from tillworks.operators.propagation import propagate
from tillworks.operators.sequences import with_previous
from tillworks.scratch import checkpointed

PRODUCT_PAGES = "/product/"
CART_PAGE = "/cart"
BILLING_PAGE = "/billing"
CONFIRMATION_PAGE = "/thanks"
PAGEVIEW_SORT_COLUMNS = ("created_at", "website_pageview_id")


def compute_funnel_progress(pageviews: DataFrame) -> DataFrame:
    """For each session with a product view, flag whether it later reached the cart and then billing."""
    page = normalize_url_path("pageview_url")
    step = first_matching_label(
        {
            "product": page.startswith(PRODUCT_PAGES),
            "cart": page == CART_PAGE,
            "billing": page == BILLING_PAGE,
        }
    )

    def step_sort_key(step_name: str) -> Column:
        return F.when(F.col("step") == step_name, F.struct(*PAGEVIEW_SORT_COLUMNS))

    funnel_events = pageviews.select(
        "website_session_id", *PAGEVIEW_SORT_COLUMNS, step.alias("step")
    ).dropna()
    first_product_views = (
        funnel_events.filter("step = 'product'")
        .groupBy("website_session_id")
        .agg(F.min(step_sort_key("product")).alias("start"))
    )
    first_cart_view = F.min(
        F.when(step_sort_key("cart") > F.col("start"), step_sort_key("cart"))
    )
    return (
        funnel_events.distinct()
        .join(first_product_views, "website_session_id")
        .groupBy("website_session_id")
        .agg(
            F.lit(True).alias("saw_product"),
            first_cart_view.isNotNull().alias("reached_cart"),
            F.coalesce(
                F.max(step_sort_key("billing")) > first_cart_view, F.lit(False)
            ).alias("reached_billing"),
        )
    )


def build_conversion_funnel(
    sessions: DataFrame, pageviews: DataFrame, orders: DataFrame
) -> DataFrame:
    """Count the sessions that reach each funnel step from product page to order, by month and device."""
    converted_sessions = orders.select(
        "website_session_id", F.lit(True).alias("has_order")
    ).distinct()
    return (
        sessions.filter(F.col("created_at").isNotNull())
        .select(
            "website_session_id",
            truncate_to_month("created_at").alias("month"),
            "device_type",
        )
        .distinct()
        .join(compute_funnel_progress(pageviews), "website_session_id", "left")
        .join(converted_sessions, "website_session_id", "left")
        .groupBy("month", label("device_type").alias("device"))
        .agg(
            F.count("*").alias("sessions"),
            *(
                F.count_if(step).alias(step)
                for step in ("saw_product", "reached_cart", "reached_billing")
            ),
            F.count_if(F.col("reached_billing") & F.col("has_order")).alias("ordered"),
        )
        .withColumn("conversion_rate", safe_divide("ordered", "sessions"))
    )


def count_page_transitions(pageviews: DataFrame) -> DataFrame:
    """Count ``views`` per ``previous_page`` and ``page``; ``previous_page`` is null for a session's first view."""
    page = normalize_url_path("pageview_url").alias("page")
    views = (
        pageviews.select("website_session_id", *PAGEVIEW_SORT_COLUMNS, page)
        .dropna()
        .distinct()
    )
    views_with_previous = with_previous(
        checkpointed(views),
        ["website_session_id"],
        PAGEVIEW_SORT_COLUMNS,
        carry=["page"],
    )
    return views_with_previous.groupBy(
        F.col("previous.page").alias("previous_page"), "page"
    ).agg(F.count("*").alias("views"))


def compute_conversion_probabilities(
    pageviews: DataFrame, goal_page: str = CONFIRMATION_PAGE
) -> DataFrame:
    """Model browsing as a Markov chain and compute each page's probability of reaching ``goal_page`` before exit."""
    transitions = checkpointed(count_page_transitions(pageviews))
    outgoing_counts = transitions.groupBy(F.col("previous_page").alias("node")).agg(
        F.sum("views").alias("onward")
    )
    view_counts = transitions.groupBy(F.col("page").alias("node")).agg(
        F.sum("views").alias("view_count")
    )
    weighted_edges = (
        transitions.filter(F.col("previous_page") != goal_page)
        .toDF("node", "origin", "views")
        .join(view_counts.hint("shuffle_hash"), "node")
        .withColumn("weight", safe_divide("views", "view_count"))
    )
    probabilities = propagate(
        view_counts.withColumn("base", (F.col("node") == goal_page).cast("int")),
        weighted_edges,
    )
    return (
        view_counts.join(probabilities, "node")
        .join(outgoing_counts, "node", "left")
        .select(
            F.col("node").alias("page"),
            "view_count",
            (F.col("view_count") - or_zero("onward")).alias("exit_count"),
            F.least("value", F.lit(1.0)).alias("conversion_chance"),
        )
    )


def compute_landing_page_metrics(sessions: DataFrame) -> DataFrame:
    """Compute bounce rate and conversion rate per month and landing page from the session dimension."""
    bounce_count = F.count_if(F.col("view_count") == 1)
    conversion_count = F.count_if(F.col("order_count") > 0)
    return (
        sessions.dropna(subset=["started_at", "landing_url"])
        .groupBy(
            truncate_to_month("started_at").alias("month"),
            normalize_url_path("landing_url").alias("landing_page"),
        )
        .agg(
            F.count("*").alias("sessions"),
            safe_divide(bounce_count, F.count("*")).alias("bounce_rate"),
            safe_divide(conversion_count, F.count("*")).alias("conversion_rate"),
        )
    )


def landing_page_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the monthly bounce rate and conversion rate of each landing page."""
    shop = open_shop(spark, data_dir)
    return compute_landing_page_metrics(
        build_session_dimension(shop.sessions, shop.pageviews, shop.orders)
    )


def browse_to_buy_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report session counts for the product, cart, billing and order funnel steps, by month and device."""
    shop = open_shop(spark, data_dir)
    return build_conversion_funnel(shop.sessions, shop.pageviews, shop.orders)


def page_conversion_chance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the probability that a visitor on each page goes on to complete a purchase."""
    return compute_conversion_probabilities(open_shop(spark, data_dir).pageviews)
