"""Streaming sales aggregations over order lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillworks.functions.dates import truncate_to_date
from tillworks.functions.money import MONEY_TOTAL_TYPE, total
from tillworks.models.staging import stage_lines
from tillworks.models.summary import (
    SUMMARY_KEY,
    add_summary_key,
    add_average_order_value,
)
from tillworks.operators.frames import (
    prepend_literal_columns,
    union_by_name,
    top_k_per_group,
)
from tillworks.session import run_concurrently
from tillworks.sources.locations import open_raw
from tillworks.sources.partitioning import partition_by_year
from tillworks.sources.schemas import ORDER_ITEMS, PRODUCTS
from tillworks.sources.store import StagedVersion, Store
from tillworks.streaming.ledger import SeenKeyIndex
from tillworks.streaming.runner import StreamJob, start

LIVE_SUMMARY_TABLE = "live_monthly_sales"
TRENDING_TABLE = "trending_products"
TRENDING_SCHEMA = f"window_start date, units_rank int, product_id long, units long, revenue {MONEY_TOTAL_TYPE}"


def keep_monthly_sales(
    store: Store, lines: DataFrame, products: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Incrementally update the monthly sales summary from a stream of raw order lines.

    Each line adds its revenue and one unit. Orders are deduplicated across batches, so each counts once per group.
    """
    staged_df = stage_lines(lines).select(
        "product_id", "order_id", "price_usd", "created_at"
    )
    template_df = add_summary_key(staged_df, products)
    dedup_key = ["order_id", *SUMMARY_KEY]
    seen_orders = SeenKeyIndex(
        store, f"{LIVE_SUMMARY_TABLE}_orders", template_df, dedup_key
    )
    store.create_table(
        LIVE_SUMMARY_TABLE,
        _aggregate_partial_summaries([_select_item_metrics(template_df)]).schema,
    )

    def handle_batch(batch_df: DataFrame, _: int) -> list[StagedVersion]:
        keyed_df = add_summary_key(batch_df, products)
        new_orders_df = seen_orders.unseen(keyed_df.select(dedup_key).dropna())
        summary_df = _aggregate_partial_summaries(
            [
                store.read(LIVE_SUMMARY_TABLE),
                _select_item_metrics(keyed_df),
                prepend_literal_columns(new_orders_df, order_count=1),
            ]
        )
        return run_concurrently(
            store.spark,
            lambda: store.draft(LIVE_SUMMARY_TABLE, summary_df),
            lambda: seen_orders.draft_record(new_orders_df),
        )

    return start(store, LIVE_SUMMARY_TABLE, staged_df, handle_batch, interval)


def _select_item_metrics(keyed_df: DataFrame) -> DataFrame:
    return keyed_df.selectExpr(
        *SUMMARY_KEY,
        "price_usd AS total_revenue",
        "0 AS order_count",
        "1 AS total_items_sold",
    )


def _aggregate_partial_summaries(partial_dfs: list[DataFrame]) -> DataFrame:
    count_aggs = (
        F.sum(name).alias(name) for name in ("order_count", "total_items_sold")
    )
    return add_average_order_value(
        union_by_name(partial_dfs)
        .groupBy(SUMMARY_KEY)
        .agg(total("total_revenue").alias("total_revenue"), *count_aggs)
    )


def keep_trending_products(
    store: Store,
    lines: DataFrame,
    days: int = 7,
    k: int = 5,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the top ``k`` products by units per ``days``-day sliding window, from a stream of raw order lines.

    Unit counts never decrease, so each batch only needs to rank a window's previous top ``k`` together with the
    products updated in that batch.
    """
    window_totals_df = (
        stage_lines(lines)
        .filter(F.col("product_id").isNotNull())
        .withColumn("days_in", F.explode(F.sequence(F.lit(0), F.lit(days - 1))))
        .groupBy(
            F.date_sub(truncate_to_date("created_at"), "days_in").alias("window_start"),
            "product_id",
        )
        .agg(F.count("*").alias("units"), total("price_usd").alias("revenue"))
    )
    store.create_table(
        TRENDING_TABLE,
        StructType.fromDDL(TRENDING_SCHEMA),
        partition_by_year("window_start"),
    )

    def handle_batch(updates_df: DataFrame, _: int) -> list[StagedVersion]:
        affected_partitions = store.partitions_of(TRENDING_TABLE, updates_df)
        candidates_df = union_by_name(
            [
                store.read(TRENDING_TABLE, affected_partitions).drop("units_rank"),
                updates_df,
            ]
        )
        latest_totals_df = candidates_df.groupBy("window_start", "product_id").agg(
            F.max("units").alias("units"), F.max_by("revenue", "units").alias("revenue")
        )
        top_k_df = top_k_per_group(
            latest_totals_df,
            ["window_start"],
            [F.desc("units"), "product_id"],
            k,
            "units_rank",
        )
        return [store.draft_partitions(TRENDING_TABLE, top_k_df, affected_partitions)]

    return start(store, TRENDING_TABLE, window_totals_df, handle_batch, interval)


MONTHLY_SALES_JOB = StreamJob(
    keep_monthly_sales, streamed=(ORDER_ITEMS,), static=(PRODUCTS,)
)
TRENDING_JOB = StreamJob(keep_trending_products, streamed=(ORDER_ITEMS,))


def stream_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all order lines as a stream and return the resulting monthly sales summary."""
    return MONTHLY_SALES_JOB.replay(open_raw(spark, data_dir)).read(LIVE_SUMMARY_TABLE)


def stream_trending_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all order lines as a stream and return the top five products by units per seven-day sliding window."""
    return TRENDING_JOB.replay(open_raw(spark, data_dir)).read(TRENDING_TABLE)
