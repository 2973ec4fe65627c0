"""Maintain a replica of the order items table from its change data capture (CDC) stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillworks.operators.changes import VERSION_COLUMNS
from tillworks.plans.line_changes import (
    CHANGE_LOG,
    KEY,
    LINES_TABLE,
    draft_changes,
    seed_lines,
)
from tillworks.quality.checks import NotNull, first_failed_check
from tillworks.sources.locations import open_raw
from tillworks.sources.schemas import ORDER_ITEM_CHANGES, ORDER_ITEMS
from tillworks.sources.store import Store
from tillworks.streaming.runner import StreamJob, start


def keep_lines(
    store: Store, changes: DataFrame, snapshot: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Start a query that merges a CDC stream into the order items replica, which is seeded from ``snapshot``.

    The replica must mirror its source, so only changes with a null key are rejected.
    """
    seed_lines(store, snapshot)
    validated_df = changes.withColumn("reason", first_failed_check([NotNull(KEY)]))
    return start(
        store,
        LINES_TABLE,
        validated_df,
        lambda batch_df, _: draft_changes(store, batch_df),
        interval,
    )


def get_change_outcomes(store: Store, snapshot: DataFrame) -> DataFrame:
    """Return each changed order item's net outcome (inserted, updated or deleted) with its current values."""
    change_summary_df = (
        store.read(CHANGE_LOG)
        .groupBy(KEY)
        .agg(
            F.max(F.struct(*VERSION_COLUMNS, "is_deleted")).alias("winner"),
            F.count("*").alias("change_count"),
        )
    )
    outcome = (
        F.when(F.col("winner.is_deleted"), "deleted")
        .when(F.col("in_snapshot"), "updated")
        .otherwise("inserted")
    )
    return (
        change_summary_df.join(
            snapshot.select(KEY, F.lit(True).alias("in_snapshot")), KEY, "left"
        )
        .join(store.read(LINES_TABLE), KEY, "left")
        .select(
            KEY,
            outcome.alias("outcome"),
            F.col("winner.change_id").alias("last_change_id"),
            "change_count",
            "created_at",
            "order_id",
            "product_id",
            "price_usd",
        )
    )


ORDER_ITEM_CHANGES_JOB = StreamJob(
    keep_lines, streamed=(ORDER_ITEM_CHANGES,), static=(ORDER_ITEMS,)
)


def stream_order_item_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the CDC feed into an order items replica and return the outcome for each changed item."""
    source = open_raw(spark, data_dir)
    return get_change_outcomes(
        ORDER_ITEM_CHANGES_JOB.replay(source), source.read(ORDER_ITEMS.name)
    )
