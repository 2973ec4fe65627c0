"""Market basket analysis for product bundling. A basket is the set of distinct products in an order."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillworks.functions.columns import or_zero, safe_divide
from tillworks.functions.money import total
from tillworks.models.shop import open_shop
from tillworks.operators.components import connected_components
from tillworks.operators.frames import top_k_per_group
from tillworks.operators.itemsets import (
    count_pairs,
    estimate_top_pairs,
    frequent_itemsets,
    filter_frequent_items,
)
from tillworks.operators.propagation import propagate
from tillworks.operators.spreading import repartition_by_input_size
from tillworks.scratch import checkpointed

# Counts are cast to this type before multiplying to avoid overflow and precision loss.
EXACT_COUNT_TYPE = "decimal(19,0)"


def build_basket_members(lines: DataFrame, amount: str | None = None) -> DataFrame:
    """Reduce order lines or fact rows to checkpointed (basket, item) rows for `tillworks.operators.itemsets`.

    If ``amount`` is given, that money column is summed per basket and item.
    """
    valid_lines = repartition_by_input_size(
        lines.filter("order_id IS NOT NULL AND product_id IS NOT NULL"), "order_id"
    )
    key_columns = [F.col("order_id").alias("basket"), F.col("product_id").alias("item")]
    members = (
        valid_lines.groupBy(key_columns).agg(total(amount).alias("amount"))
        if amount
        else valid_lines.select(key_columns).distinct()
    )
    return checkpointed(members)


def compute_attach_rates(fact: DataFrame) -> DataFrame:
    """Compute add-on orders, units, revenue and attach rate for each primary product and add-on."""
    # Every line is also counted under a null add-on, so the same pass yields the primary product's order count.
    # The window that propagates this count has only one row per add-on in each partition.
    addon_ids_expr = "if(NOT is_primary_item AND product_id IS NOT NULL, array(NULL, product_id), array(NULL))"
    return (
        repartition_by_input_size(
            fact.filter(F.col("primary_product_id").isNotNull()), "order_id"
        )
        .withColumn("addon_product_id", F.explode(F.expr(addon_ids_expr)))
        .groupBy("primary_product_id", "addon_product_id")
        .agg(
            F.count_distinct("order_id").alias("attach_orders"),
            F.count("*").alias("addon_units"),
            total("price_usd").alias("addon_revenue"),
        )
        .withColumn(
            "primary_orders",
            F.max("attach_orders").over(Window.partitionBy("primary_product_id")),
        )
        .filter(F.col("addon_product_id").isNotNull())
        .withColumn("attach_rate", safe_divide("attach_orders", "primary_orders"))
    )


def build_symmetric_pairs(members: DataFrame, min_orders: int) -> DataFrame:
    """Return frequent pairs in both directions as ``product_id`` and ``partner_id``, with each one's basket count."""
    directed_pairs = F.array(
        F.struct(
            F.col("item_a").alias("product_id"), F.col("item_b").alias("partner_id")
        ),
        F.struct(
            F.col("item_b").alias("product_id"), F.col("item_a").alias("partner_id")
        ),
    )
    item_counts = members.groupBy("item").count()
    return (
        count_pairs(members, min_orders)
        .select("*", F.inline(directed_pairs))
        .drop("item_a", "item_b")
        .join(item_counts.toDF("product_id", "product_baskets"), "product_id")
        .join(item_counts.toDF("partner_id", "partner_baskets"), "partner_id")
    )


def find_top_bundles(members: DataFrame, min_orders: int, k: int) -> DataFrame:
    """Return each product's ``k`` most frequent partners among those with lift greater than 1."""
    basket_count = members.select("basket").distinct().count()
    observed = F.col("baskets").cast(EXACT_COUNT_TYPE) * basket_count
    expected = F.col("product_baskets").cast(EXACT_COUNT_TYPE) * F.col(
        "partner_baskets"
    )
    associated_pairs = build_symmetric_pairs(members, min_orders).filter(
        observed > expected
    )
    return top_k_per_group(
        associated_pairs,
        ["product_id"],
        [F.desc("baskets"), "partner_id"],
        k,
        "partner_rank",
    ).select(
        "product_id",
        "partner_id",
        "partner_rank",
        F.col("baskets").alias("order_count"),
        safe_divide("baskets", "product_baskets").alias("confidence"),
        safe_divide(observed, expected).alias("lift"),
        F.col("amount").alias("pair_gross_profit"),
    )


def find_frequent_bundles(
    members: DataFrame, min_orders: int, min_support: Fraction
) -> DataFrame:
    """Return itemsets that occur in at least ``min_orders`` baskets and have at least ``min_support`` support."""
    basket_count = members.select("basket").distinct().count()
    return frequent_itemsets(
        members, max(min_orders, math.ceil(min_support * basket_count))
    ).select(
        F.array_join("items", ",").alias("products"),
        F.size("items").alias("bundle_size"),
        F.col("baskets").alias("order_count"),
        safe_divide("baskets", F.lit(basket_count)).alias("support"),
    )


def find_heavy_hitter_pairs(
    members: DataFrame,
    min_share: Fraction = Fraction(5, 10_000),
    max_error: Fraction = Fraction(1, 10_000),
) -> DataFrame:
    """Find pairs that make up at least ``min_share`` of all N pairs, with counts accurate to ``max_error`` * N.

    N is computed from basket sizes alone. Products below the count threshold cannot be in such a pair and are
    pruned first. The remaining pairs are counted in a fixed-size sketch, so memory is independent of catalog size.
    """
    basket_size = F.col("count")
    total_pairs = (
        members.groupBy("basket")
        .count()
        .agg(or_zero(F.sum(F.shiftright(basket_size * (basket_size - 1), 1))))
        .first()[0]
    )
    threshold = math.ceil(min_share * total_pairs)
    estimates = estimate_top_pairs(
        filter_frequent_items(members, threshold),
        k=math.ceil(1 / (min_share - max_error)),
        counters=math.ceil(3 / max_error),
    )
    return (
        estimates.filter(F.col("baskets") >= threshold)
        .toDF("product_a", "product_b", "orders_estimate")
        .withColumn("total_pairs", F.lit(total_pairs).cast("long"))
    )


def cluster_product_families(
    fact: DataFrame, products: DataFrame, min_orders: int = 2
) -> DataFrame:
    """Link each product to its nearest neighbor by basket Jaccard similarity; connected components are families."""
    members = build_basket_members(fact.join(products, "product_id", "left_semi"))
    union_size = F.col("product_baskets") + F.col("partner_baskets") - F.col("baskets")
    # 26 decimal places are enough to distinguish any two ratios of counts below 10**13.
    jaccard = F.col("baskets").cast("decimal(24,12)") / union_size.cast("decimal(13,0)")
    nearest_neighbors = checkpointed(
        top_k_per_group(
            build_symmetric_pairs(members, min_orders),
            ["product_id"],
            [jaccard.desc(), "partner_id"],
            1,
        ).select("product_id", "partner_id")
    )
    assignments = checkpointed(
        products.join(nearest_neighbors, "product_id", "left")
        .join(
            connected_components(nearest_neighbors.toDF("a", "b")).toDF(
                "product_id", "component"
            ),
            "product_id",
            "left",
        )
        .select(
            "product_id",
            "partner_id",
            F.coalesce("component", "product_id").alias("family_id"),
        )
    )
    family_sizes = assignments.groupBy("family_id").agg(
        F.count("*").alias("family_size")
    )
    return assignments.join(family_sizes, "family_id").select(
        *assignments.columns, "family_size"
    )


def compute_anchor_scores(
    fact: DataFrame, products: DataFrame, damping: float
) -> DataFrame:
    """Score products by weighted PageRank, with edges from each add-on to the primary products it is bought with.

    Dangling nodes distribute their score uniformly, as does the teleport term. Both can therefore be
    replaced by a constant base value, with the result normalized to sum to 1.
    """
    edges = checkpointed(
        fact.filter(
            ~F.col("is_primary_item")
            & (F.col("product_id") != F.col("primary_product_id"))
        )
        .groupBy(
            F.col("product_id").alias("origin"),
            F.col("primary_product_id").alias("node"),
        )
        .agg(F.count_distinct("order_id").alias("orders"))
        .join(
            products.select(F.col("product_id").alias("origin")), "origin", "left_semi"
        )
        .join(products.select(F.col("product_id").alias("node")), "node", "left_semi")
    )
    outgoing_totals = edges.groupBy("origin").agg(
        F.sum("orders").alias("origin_orders")
    )
    weighted_edges = edges.join(outgoing_totals, "origin").withColumn(
        "weight", damping * safe_divide("orders", "origin_orders")
    )
    scores = propagate(
        products.selectExpr("product_id AS node", "1 AS base"), weighted_edges
    )
    total_score = scores.agg(F.sum("value")).first()[0]
    return scores.join(edges.groupBy("node").count(), "node", "left").select(
        F.col("node").alias("product_id"),
        safe_divide("value", F.lit(total_score)).alias("anchor_score"),
        or_zero("count").alias("addon_products"),
    )


def basket_pairs(spark: SparkSession, data_dir: str, min_orders: int = 2) -> DataFrame:
    """The exact number of orders in which two different products are bought together."""
    pairs = count_pairs(
        build_basket_members(open_shop(spark, data_dir).spread_fact()), min_orders
    )
    return pairs.toDF("product_a", "product_b", "order_count")


def primary_secondary_attach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the attach rate and revenue of the add-ons sold with each primary product."""
    return compute_attach_rates(open_shop(spark, data_dir).fact)


def bundle_candidates(
    spark: SparkSession, data_dir: str, min_orders: int = 3, k: int = 3
) -> DataFrame:
    """Report each product's top ``k`` bundling partners, with the combined gross profit of each pair."""
    members = build_basket_members(
        open_shop(spark, data_dir).spread_fact(), amount="gross_profit_usd"
    )
    return find_top_bundles(members, min_orders, k)


def frequent_bundles(
    spark: SparkSession,
    data_dir: str,
    min_orders: int = 5,
    min_support: Fraction = Fraction(1, 5000),
) -> DataFrame:
    """Report product sets of any size that are frequently bought together."""
    return find_frequent_bundles(
        build_basket_members(open_shop(spark, data_dir).spread_fact()),
        min_orders,
        min_support,
    )


def approx_frequent_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent product pairs with bounded error, for catalogs too large for exact pair counts."""
    return find_heavy_hitter_pairs(
        build_basket_members(open_shop(spark, data_dir).lines)
    )


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive product families from baskets, since the catalog has no categories."""
    shop = open_shop(spark, data_dir)
    return cluster_product_families(shop.spread_fact(), shop.products)


def product_anchor_rank(
    spark: SparkSession, data_dir: str, damping: float = 0.85
) -> DataFrame:
    """Score how strongly each product drives add-on sales, both directly and transitively."""
    shop = open_shop(spark, data_dir)
    return compute_anchor_scores(shop.fact, shop.products, damping)
