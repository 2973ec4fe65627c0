"""Product recommendations from association rules, with a popularity fallback.

A product's score for a customer is the summed confidence of all rules from their past purchases to that product,
plus a small popularity term. The top products are found without scoring the full catalog: a product that matches
no rule can only rank on popularity, so it must be among the few most popular.
"""

import math
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.columns import or_zero
from tillworks.models.shop import open_shop
from tillworks.operators.frames import (
    prepend_literal_columns,
    union_by_name,
    top_k_per_group,
)
from tillworks.operators.sequences import with_running_totals
from tillworks.operators.spreading import repartition_by_input_size
from tillworks.reports.baskets import build_symmetric_pairs
from tillworks.scratch import checkpointed
from tillworks.session import run_concurrently

TRAIN_CUTOFF_DATE = date(2026, 1, 1)
# Score of the most popular product when no rule applies.
POPULARITY_WEIGHT = 0.03
# About 50 MB in memory.
MAX_BROADCAST_EFFECTS = 500_000
# Aggregating this many rows takes about 100 MB of memory.
GAINS_PER_TASK = 1_000_000

# Added to a product's basket count, so that two chance orders of a rare product do not yield a high-confidence rule.
SHRINKAGE_BASKETS = 20


def mine_association_rules(
    basket_items: DataFrame, min_orders: int, min_confidence: float
) -> DataFrame:
    """Mine rules from ``product_id`` (antecedent) to ``partner_id`` (consequent), with their ``confidence``."""
    confidence = F.col("baskets") / (F.col("product_baskets") + SHRINKAGE_BASKETS)
    rules = build_symmetric_pairs(basket_items, min_orders).select(
        "product_id", "partner_id", confidence.alias("confidence")
    )
    return rules.filter(F.col("confidence") >= min_confidence)


def rank_by_popularity(user_products: DataFrame, products: DataFrame) -> DataFrame:
    """Rank products from 1 by descending count of distinct buyers, breaking ties by the smaller id."""
    buyer_counts = checkpointed(
        products.join(
            user_products.groupBy("product_id").count(), "product_id", "left"
        ).select("product_id", or_zero("count").alias("buyers"))
    )
    return with_running_totals(
        buyer_counts, [], [F.desc("buyers"), "product_id"], {"popularity": F.lit(1)}
    )


def recommend_products(
    user_products: DataFrame, rules: DataFrame, products: DataFrame, k: int
) -> DataFrame:
    """Return the top ``k`` unpurchased products per customer in ``user_products`` (distinct ``user_id``, ``product_id``)."""
    # Each customer's join keys are their purchased products, plus enough popularity ranks to cover k unpurchased ones.
    popularity_ranks = (
        user_products.groupBy("user_id")
        .count()
        .select("user_id", F.explode(F.sequence(F.lit(1), F.col("count") + k)))
    )
    user_keys = union_by_name(
        [
            prepend_literal_columns(
                user_products.toDF("user_id", "cue"), is_place=False
            ),
            prepend_literal_columns(
                popularity_ranks.toDF("user_id", "cue"), is_place=True
            ),
        ]
    )
    # Each key contributes to some products' scores. Purchased products get -inf, which excludes them.
    score_lookup = union_by_name(
        [
            prepend_literal_columns(
                rules.toDF("cue", "product_id", "gain"), is_place=False
            ),
            products.selectExpr(
                "false AS is_place",
                "product_id AS cue",
                "product_id",
                "double('-inf') AS gain",
            ),
            rank_by_popularity(user_products, products).selectExpr(
                "true AS is_place",
                "popularity AS cue",
                "product_id",
                f"{POPULARITY_WEIGHT}D / popularity AS gain",
            ),
        ]
    )
    contributions = _join_effects(user_keys, checkpointed(score_lookup))
    scores = (
        contributions.groupBy("user_id", "product_id")
        .agg(F.sum("gain").alias("score"))
        .filter(F.col("score") > 0)
    )
    top_products = top_k_per_group(
        scores, ["user_id"], [F.desc("score"), "product_id"], k, "place"
    )
    return top_products.select("user_id", "place", "product_id", "score")


def _join_effects(user_keys: DataFrame, score_lookup: DataFrame) -> DataFrame:
    # The join fans out, so size the tasks by its output row count rather than its input.
    join_keys = ["is_place", "cue"]
    output_row_count = (
        user_keys.groupBy(join_keys)
        .count()
        .join(score_lookup, join_keys)
        .agg(or_zero(F.sum("count")))
        .first()[0]
    )
    num_tasks = math.ceil(output_row_count / GAINS_PER_TASK)
    if score_lookup.count() > MAX_BROADCAST_EFFECTS:
        # AQE splits the skewed keys that all customers share, and partitioning by product spreads a reseller's rows.
        return repartition_by_input_size(
            user_keys.join(score_lookup, join_keys),
            "user_id",
            "product_id",
            tasks=num_tasks,
        )
    # Partition by customer first, so the much larger join output is summed and ranked without another shuffle.
    # A customer matches each lookup row at most once.
    return repartition_by_input_size(user_keys, "user_id", tasks=num_tasks).join(
        F.broadcast(score_lookup), join_keys
    )


def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    train_before: date = TRAIN_CUTOFF_DATE,
    k: int = 10,
    min_rule_orders: int = 2,
    min_confidence: float = 0.03,
) -> DataFrame:
    """Recommend ``k`` products to each customer, using only purchases made before ``train_before``.

    A rule needs a support of ``min_rule_orders`` orders and a confidence of ``min_confidence``; 1 and 0 keep every rule.
    """
    shop = open_shop(spark, data_dir)
    is_training_row = F.col("user_id").isNotNull() & (F.col("date_key") < train_before)
    purchases = shop.fact.filter(is_training_row).join(
        shop.products, "product_id", "left_semi"
    )
    order_items = purchases.selectExpr(
        "order_id AS basket", "product_id AS item", "user_id"
    )
    basket_items = checkpointed(
        repartition_by_input_size(order_items, "basket").distinct()
    )
    user_purchases = repartition_by_input_size(
        basket_items.selectExpr("user_id", "item AS product_id"),
        "user_id",
        "product_id",
    )
    user_products, rules = run_concurrently(
        spark,
        lambda: checkpointed(user_purchases.distinct()),
        lambda: mine_association_rules(basket_items, min_rule_orders, min_confidence),
    )
    return recommend_products(user_products, rules, shop.products, k)
