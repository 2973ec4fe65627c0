"""Exact co-occurrence counts of items in baskets.

A self-join on basket would shuffle one row per pair and put all of a huge basket's pairs in one task. Instead:

1. Items below the support threshold are filtered out first.
2. A pair that occurs in ``min_baskets`` baskets occurs in at least one outside the ``min_baskets - 1`` widest. The
   widest baskets are therefore deferred: never exploded, only looked up afterwards for the pairs from the others.
3. Any other wide basket is split into tiles of bounded size, which are distributed across the cluster.
4. A tile's pairs are partially aggregated within its task, and only those partial counts are shuffled.

The operators take ``basket_items``: one row per distinct ``basket`` and ``item``. They read it several times.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.columns import or_zero
from tillworks.functions.money import MONEY_TOTAL_TYPE, to_money_total, total
from tillworks.operators.frames import union_by_name
from tillworks.operators.spreading import repartition_by_input_size
from tillworks.scratch import checkpointed

TILE_WIDTH = 256
MAX_DEFERRED_BASKETS = 64
TASKS_PER_SKETCH = 256


def filter_frequent_items(basket_items: DataFrame, min_baskets: int) -> DataFrame:
    """Keep the rows whose item occurs in at least ``min_baskets`` baskets."""
    frequent_items = (
        basket_items.groupBy("item").count().filter(F.col("count") >= min_baskets)
    )
    return basket_items.join(frequent_items, "item", "left_semi")


def count_pairs(
    basket_items: DataFrame, min_baskets: int, tile_width: int = TILE_WIDTH
) -> DataFrame:
    """Count the ``baskets`` of each pair ``item_a`` < ``item_b`` that occurs in at least ``min_baskets``.

    If the input has a monetary ``amount`` column, each pair gets the sum of both items' amounts over its baskets.
    """
    widest_baskets = (
        _find_wide_baskets(basket_items, tile_width)
        .orderBy(F.desc("width"), "basket")
        .take(MAX_DEFERRED_BASKETS + 1)
    )
    deferred_ids = [
        row["basket"]
        for row in widest_baskets[: min(max(min_baskets - 1, 0), MAX_DEFERRED_BASKETS)]
    ]
    basket_items = filter_frequent_items(basket_items, min_baskets)
    is_deferred = F.col("basket").isin(deferred_ids)

    items_to_pair = basket_items.filter(~is_deferred)
    pairs = (
        _generate_tiled_pairs(items_to_pair, tile_width)
        if len(widest_baskets) > len(deferred_ids)
        else _generate_narrow_pairs(items_to_pair)
    )
    aggregations = [F.count("*").alias("baskets")]
    if "amount" in basket_items.columns:
        aggregations.append(
            total(
                "coalesce(one.amount + other.amount, one.amount, other.amount)"
            ).alias("amount")
        )
    pair_counts = pairs.groupBy("item_a", "item_b").agg(*aggregations)
    if deferred_ids:
        pair_counts = _add_deferred_baskets(
            pair_counts, basket_items.filter(is_deferred)
        )
    return pair_counts.filter(F.col("baskets") >= min_baskets)


def estimate_top_pairs(
    basket_items: DataFrame, k: int, counters: int, tile_width: int = TILE_WIDTH
) -> DataFrame:
    """Estimate the ``baskets`` of up to ``k`` of the most frequent pairs, tracking only about ``counters`` counts.

    Uses Spark's frequent-items sketch. With N pairs in total, an estimate is never too low and at most
    3 N / ``counters`` too high, and a pair with more than twice that count is not missed.
    """
    # Merge sketches in groups of a few hundred tasks, so the final task does not receive all of them.
    sketches = (
        _generate_tiled_pairs(basket_items, tile_width)
        .groupBy(F.floor(F.spark_partition_id() / TASKS_PER_SKETCH))
        .agg(
            F.expr(
                f"approx_top_k_accumulate(concat(item_a, ',', item_b), {counters})"
            ).alias("sketch")
        )
    )
    # Group by a constant so that empty input yields no rows; combining zero sketches raises an error.
    top_pairs = sketches.groupBy(F.lit(True)).agg(
        F.expr(
            f"approx_top_k_estimate(approx_top_k_combine(sketch, {counters}), {k}) AS top"
        )
    )
    items = F.split("item", ",").cast("array<long>")
    return top_pairs.select(F.inline("top")).select(
        items[0].alias("item_a"),
        items[1].alias("item_b"),
        F.col("count").alias("baskets"),
    )


def frequent_itemsets(
    basket_items: DataFrame, min_baskets: int, tile_width: int = TILE_WIDTH
) -> DataFrame:
    """Count the ``baskets`` of every sorted set of two or more ``items`` that occurs in at least ``min_baskets``.

    Itemsets grow by one item per pass, with no size limit. Within a basket, the last items of the frequent itemsets
    that share a prefix form a smaller basket, whose pairs are the candidates of the next size. Every pass can
    therefore use tiled pair generation, however wide a basket is.
    """
    pair_counts = count_pairs(basket_items, min_baskets, tile_width)
    levels = [
        checkpointed(
            pair_counts.selectExpr("array(item_a, item_b) AS items", "baskets")
        )
    ]
    paired_items = levels[0].select(F.explode("items").alias("item")).distinct()
    singletons = basket_items.join(paired_items, "item", "left_semi").select(
        "basket", F.array("item").alias("items")
    )
    candidates = _generate_candidate_itemsets(checkpointed(singletons), tile_width)
    while not levels[-1].isEmpty():
        candidates = _generate_candidate_itemsets(
            checkpointed(candidates.join(levels[-1], "items", "left_semi")), tile_width
        )
        support_counts = candidates.groupBy("items").agg(F.count("*").alias("baskets"))
        levels.append(
            checkpointed(support_counts.filter(F.col("baskets") >= min_baskets))
        )
    return union_by_name(levels)


def _generate_candidate_itemsets(itemsets: DataFrame, tile_width: int) -> DataFrame:
    """Within each ``basket``, merge every two sets of ``items`` that differ only in their last item."""
    prefix_key = F.struct(
        F.col("basket").alias("id"),
        F.slice("items", 1, F.size("items") - 1).alias("prefix"),
    )
    pairs = _generate_tiled_pairs(
        itemsets.select(
            prefix_key.alias("basket"), F.element_at("items", -1).alias("item")
        ),
        tile_width,
    )
    return pairs.selectExpr(
        "basket.id AS basket", "concat(basket.prefix, array(item_a, item_b)) AS items"
    )


def _slice_after_position(array_col: str) -> Column:
    return F.slice(array_col, F.col("place") + 2, F.size(array_col))


def _null_safe_add(left: Column, right: Column) -> Column:
    return F.coalesce(left + right, left, right)


def _find_wide_baskets(basket_items: DataFrame, tile_width: int) -> DataFrame:
    widths = (
        repartition_by_input_size(basket_items, "basket")
        .groupBy("basket")
        .agg(F.count("*").alias("width"))
    )
    return widths.filter(F.col("width") > tile_width)


def _item_struct(basket_items: DataFrame) -> Column:
    return F.struct(
        *(name for name in ("item", "amount") if name in basket_items.columns)
    )


def _generate_narrow_pairs(basket_items: DataFrame) -> DataFrame:
    """Generate item pairs for baskets that are all known to fit in one tile."""
    baskets = (
        repartition_by_input_size(basket_items, "basket")
        .groupBy("basket")
        .agg(F.collect_list(_item_struct(basket_items)).alias("rows"))
    )
    return _explode_tile_pairs(baskets, _slice_after_position("rows"))


def _generate_tiled_pairs(basket_items: DataFrame, tile_width: int) -> DataFrame:
    """Generate item pairs by hashing a wide basket's items into buckets, with one row per tile (pair of buckets)."""
    num_buckets = F.coalesce(F.ceil(F.col("width") / tile_width), F.lit(1))
    bucket = F.col("strip")
    other_bucket = F.col("met")
    tile_assignments = (
        basket_items.join(
            _find_wide_baskets(basket_items, tile_width), "basket", "left"
        )
        .withColumn("strip", F.pmod(F.xxhash64("item"), num_buckets))
        .withColumn("met", F.explode(F.sequence(F.lit(0), num_buckets - 1)))
        .withColumns(
            {
                "low": F.least(bucket, other_bucket),
                "high": F.greatest(bucket, other_bucket),
            }
        )
    )
    tiles = (
        repartition_by_input_size(tile_assignments, "basket", "low", "high")
        .groupBy("basket", "low", "high")
        .agg(
            F.collect_list(
                F.when(bucket <= other_bucket, _item_struct(basket_items))
            ).alias("rows"),
            F.collect_list(
                F.when(bucket > other_bucket, _item_struct(basket_items))
            ).alias("columns"),
        )
    )
    return _explode_tile_pairs(
        tiles,
        F.when(F.col("low") == F.col("high"), _slice_after_position("rows")).otherwise(
            F.col("columns")
        ),
    )


def _explode_tile_pairs(tiles: DataFrame, other_items: Column) -> DataFrame:
    return (
        tiles.select("*", F.posexplode("rows").alias("place", "one"))
        .select("basket", "one", F.explode(other_items).alias("other"))
        .withColumns(
            {
                "item_a": F.least("one.item", "other.item"),
                "item_b": F.greatest("one.item", "other.item"),
            }
        )
    )


def _add_deferred_baskets(
    pair_counts: DataFrame, deferred_items: DataFrame
) -> DataFrame:
    """Add to each pair's totals the deferred baskets (at most `MAX_DEFERRED_BASKETS`) that contain both items."""
    has_amount = "amount" in pair_counts.columns
    entry = F.struct("basket", F.col("amount") if has_amount else F.lit(0))
    baskets_by_item = deferred_items.groupBy("item").agg(
        F.map_from_entries(F.collect_list(entry))
    )
    shared_baskets = F.array_intersect(F.map_keys("held_a"), F.map_keys("held_b"))
    updates = {"baskets": F.col("baskets") + or_zero(F.array_size(shared_baskets))}
    if has_amount:
        deferred_amount = F.aggregate(
            shared_baskets,
            F.lit(None).cast(MONEY_TOTAL_TYPE),
            lambda acc, basket: to_money_total(
                _null_safe_add(
                    acc,
                    _null_safe_add(F.col("held_a")[basket], F.col("held_b")[basket]),
                )
            ),
        )
        updates["amount"] = to_money_total(
            _null_safe_add(F.col("amount"), deferred_amount)
        )
    return (
        pair_counts.join(baskets_by_item.toDF("item_a", "held_a"), "item_a", "left")
        .join(baskets_by_item.toDF("item_b", "held_b"), "item_b", "left")
        .withColumns(updates)
        .select(pair_counts.columns)
    )
