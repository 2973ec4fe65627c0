"""Detect duplicates that key uniqueness checks miss: resubmitted orders and customers with multiple accounts."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.columns import or_zero
from tillworks.functions.dates import seconds_between
from tillworks.functions.text import folded
from tillworks.models.shop import open_shop
from tillworks.operators.components import (
    connected_components,
    build_edges_by_shared_value,
)
from tillworks.operators.frames import union_by_name
from tillworks.operators.sequences import with_previous
from tillworks.scratch import checkpointed

# Two accounts are linked if they match on every column of any one of these keys.
ACCOUNT_MATCH_KEYS = (
    ("email",),
    ("shipping_street_address", "shipping_postal_code", "shipping_country"),
)


def fingerprint_orders(lines: DataFrame) -> DataFrame:
    """Compute a 128-bit fingerprint of each order's product quantities, split into ``content_a`` and ``content_b``.

    The fingerprint is an XOR of hashes, which avoids collecting or sorting each order's products.
    """
    quantities = (
        lines.dropna(subset=["order_id", "product_id"])
        .groupBy("order_id", "product_id")
        .count()
    )
    return quantities.groupBy("order_id").agg(
        *(
            F.bit_xor(F.xxhash64(F.lit(hash_column), "product_id", "count")).alias(
                hash_column
            )
            for hash_column in ("content_a", "content_b")
        )
    )


def find_resubmitted_orders(
    orders: DataFrame, lines: DataFrame, max_gap: timedelta
) -> DataFrame:
    """Return orders with the same contents as an order the same customer placed at most ``max_gap`` earlier.

    Few orders are that close together, so candidates are selected by time first and only their lines are aggregated.
    """
    candidate_pairs = _filter_close_to_previous(
        orders.filter(F.col("user_id").isNotNull()), ["user_id"], max_gap
    )
    candidate_ids = checkpointed(
        candidate_pairs.selectExpr(
            "explode(array(order_id, previous.order_id)) AS order_id"
        ).distinct()
    )
    fingerprints = fingerprint_orders(
        lines.join(candidate_ids, "order_id", "left_semi")
    )
    fingerprinted_orders = checkpointed(
        orders.join(candidate_ids, "order_id", "left_semi").join(
            fingerprints, "order_id"
        )
    )
    return _filter_close_to_previous(
        fingerprinted_orders, ["user_id", "content_a", "content_b"], max_gap
    ).select(
        "order_id",
        "user_id",
        F.col("previous.order_id").alias("previous_order_id"),
        seconds_between("previous.created_at", "created_at").alias("gap_seconds"),
        "price_usd",
    )


def _filter_close_to_previous(
    orders: DataFrame, partition_keys: list[str], max_gap: timedelta
) -> DataFrame:
    sort_columns = ["created_at", "order_id"]
    lagged_orders = with_previous(
        orders, partition_keys, order=sort_columns, carry=sort_columns
    )
    return lagged_orders.filter(
        F.col("created_at") - F.col("previous.created_at") <= F.lit(max_gap)
    )


def group_linked_accounts(users: DataFrame, orders: DataFrame) -> DataFrame:
    """Group accounts that share an email or shipping address, directly or transitively.

    Matching ignores case and leading or trailing spaces. Each group is identified by its smallest ``user_id``.
    """
    edges = union_by_name(
        build_edges_by_shared_value(
            users.withColumns({name: folded(name) for name in match_key}),
            "user_id",
            match_key,
        )
        for match_key in ACCOUNT_MATCH_KEYS
    )
    accounts = checkpointed(
        users.join(
            connected_components(edges).toDF("user_id", "component"), "user_id", "left"
        )
        .join(orders.groupBy("user_id").count(), "user_id", "left")
        .select(
            "user_id", F.coalesce("component", "user_id").alias("group_id"), "count"
        )
    )
    group_stats = accounts.groupBy("group_id").agg(
        F.count("*").alias("group_size"), or_zero(F.sum("count")).alias("group_orders")
    )
    return accounts.join(group_stats, "group_id").select(
        "user_id", "group_id", "group_size", "group_orders"
    )


def double_submitted_orders(
    spark: SparkSession, data_dir: str, seconds: int = 60
) -> DataFrame:
    """Return orders resubmitted under a new ID within ``seconds``. These duplicates inflate revenue."""
    shop = open_shop(spark, data_dir)
    return find_resubmitted_orders(shop.orders, shop.lines, timedelta(seconds=seconds))


def linked_customer_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts grouped by shared email or address, for counting unique customers rather than sign-ups."""
    shop = open_shop(spark, data_dir)
    return group_linked_accounts(shop.users, shop.orders)
