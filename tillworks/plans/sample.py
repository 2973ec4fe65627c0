"""Extract a small, deterministic, referentially consistent sample of the shop data for smoke testing loads."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.columns import or_zero
from tillworks.sources.locations import open_raw
from tillworks.sources.namespace import Source
from tillworks.sources.schemas import ORDER_ITEMS, ORDERS, PRODUCTS, REFUNDS
from tillworks.sources.store import Store

HASH_BUCKETS = 2**32


def is_sampled(rate: float, seed: int) -> Column:
    """Return a sampling predicate that hashes the seed and order ID, so it is independent of row order and other rows."""
    return F.pmod(
        F.xxhash64(F.lit(seed), F.col("order_id").cast("long")), F.lit(HASH_BUCKETS)
    ) < int(rate * HASH_BUCKETS)


def write_sample(source: Source, target: Store, rate: float, seed: int) -> None:
    """Publish the sampled orders with all their lines, refunds and referenced products, unchanged."""
    orders = source.read(ORDERS.name).filter(is_sampled(rate, seed))
    # Apply the same predicate when scanning the lines, so the join only processes sampled rows.
    lines = _filter_referenced_rows(
        source.read(ORDER_ITEMS.name).filter(is_sampled(rate, seed)), orders, "order_id"
    )
    staged_sample = target.draft_all({ORDERS.name: orders, ORDER_ITEMS.name: lines})

    orders, lines = map(target.read_draft, staged_sample)
    product_ids = (
        lines.select("product_id").union(orders.select("primary_product_id")).distinct()
    )
    staged_related = target.draft_all(
        {
            REFUNDS.name: _filter_referenced_rows(
                source.read(REFUNDS.name), lines, "order_item_id"
            ),
            PRODUCTS.name: _filter_referenced_rows(
                source.read(PRODUCTS.name), product_ids, "product_id"
            ),
        }
    )
    target.publish(*staged_sample, *staged_related)


def _filter_referenced_rows(
    df: DataFrame, reference_df: DataFrame, join_key: str
) -> DataFrame:
    return df.join(reference_df, join_key, "left_semi").select(df.columns)


def count_order_children(source: Source) -> DataFrame:
    """Count the lines, refund rows and distinct catalog products of each order."""
    refund_counts = source.read(REFUNDS.name).groupBy("order_item_id").count()
    product_lookup = source.read(PRODUCTS.name).select(
        "product_id", F.col("product_id").alias("known_product")
    )
    child_counts = (
        source.read(ORDER_ITEMS.name)
        .join(refund_counts, "order_item_id", "left")
        .join(product_lookup, "product_id", "left")
        .groupBy("order_id")
        .agg(
            F.count("*").alias("line_count"),
            F.sum("count").alias("refund_rows"),
            F.count_distinct("known_product").alias("product_count"),
        )
    )
    count_columns = (or_zero(name).alias(name) for name in child_counts.columns[1:])
    return (
        source.read(ORDERS.name)
        .join(child_counts, "order_id", "left")
        .select("order_id", "created_at", *count_columns)
    )


def order_sample_extract(
    spark: SparkSession,
    data_dir: str,
    target: Store | None = None,
    rate: float = 0.05,
    seed: int = 0,
) -> DataFrame:
    """Write a sample of complete orders and return per-order counts from the written tables."""
    target = target or Store.scratch(spark, "sample")
    write_sample(open_raw(spark, data_dir), target, rate, seed)
    return count_order_children(target)
