"""Incrementally maintain the sales fact table from three independent streams that may arrive out of order.

A stream-stream join without a watermark would keep every order item in state indefinitely, and send all items of a
very large order to one task. Instead, only items whose order has not arrived yet are buffered in a table, and each
micro-batch runs a regular batch join that Spark can rebalance.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillworks.models.shop import FACT_TABLE
from tillworks.models.staging import stage_lines, stage_orders, stage_refunds
from tillworks.operators.frames import prepend_literal_columns, union_by_name
from tillworks.plans.fact_upkeep import draft_load
from tillworks.scratch import checkpointed
from tillworks.session import run_concurrently
from tillworks.sources.locations import open_raw
from tillworks.sources.partitioning import partition_by_id_range
from tillworks.sources.schemas import ORDER_ITEMS, ORDERS, REFUNDS
from tillworks.sources.store import StagedVersion, Store
from tillworks.streaming.runner import StreamJob, start

KNOWN_ORDERS_TABLE = "known_orders"
PENDING_ORDER_ITEMS_TABLE = "lines_awaiting_order"


def keep_fact(
    store: Store,
    lines: DataFrame,
    orders: DataFrame,
    refunds: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that keeps the fact table equal to a full rebuild from all data received on the raw streams."""
    streams = {
        "lines": stage_lines(lines).filter(F.col("order_id").isNotNull()),
        "orders": stage_orders(orders).select(
            "order_id", "user_id", "primary_product_id"
        ),
        "refunds": stage_refunds(refunds).select("order_item_id", "refund_amount_usd"),
    }
    partition_by = partition_by_id_range("order_id")
    store.create_table(KNOWN_ORDERS_TABLE, streams["orders"].schema, partition_by)
    store.create_table(PENDING_ORDER_ITEMS_TABLE, streams["lines"].schema, partition_by)

    def process_batch(batch_df: DataFrame, batch_id: int) -> list[StagedVersion]:
        new_dfs = {
            name: batch_df.filter(F.col("feed") == name).select(stream.columns)
            for name, stream in streams.items()
        }
        affected_partitions = store.partitions_of(
            KNOWN_ORDERS_TABLE, batch_df.filter(F.col("order_id").isNotNull())
        )
        known_orders_df = union_by_name(
            [store.read(KNOWN_ORDERS_TABLE, affected_partitions), new_dfs["orders"]]
        )
        candidate_items_df = union_by_name(
            [
                store.read(PENDING_ORDER_ITEMS_TABLE, affected_partitions),
                prepend_literal_columns(new_dfs["lines"], is_new=True),
            ]
        )
        # A single left join yields both the matched items (sales) and the new unmatched items to buffer.
        joined_df = checkpointed(
            candidate_items_df.join(
                prepend_literal_columns(known_orders_df, has_order=True),
                "order_id",
                "left",
            )
        )
        sales_df = joined_df.filter("has_order").drop("is_new", "has_order")
        unmatched_df = joined_df.filter("is_new AND has_order IS NULL").select(
            new_dfs["lines"].columns
        )
        staged_fact, *staged_state = run_concurrently(
            store.spark,
            lambda: draft_load(store, batch_id, sales_df, new_dfs["refunds"]),
            lambda: store.draft_merge(
                PENDING_ORDER_ITEMS_TABLE,
                unmatched_df,
                ["order_id"],
                new_dfs["orders"],
                affected_partitions,
            ),
            lambda: store.draft_append(KNOWN_ORDERS_TABLE, new_dfs["orders"]),
        )
        return [*staged_fact, *staged_state]

    return start(
        store,
        FACT_TABLE,
        union_by_name(
            prepend_literal_columns(stream, feed=name)
            for name, stream in streams.items()
        ),
        process_batch,
        interval,
    )


FACT_JOB = StreamJob(keep_fact, streamed=(ORDER_ITEMS, ORDERS, REFUNDS))


def stream_fact_upkeep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all order items, orders and refunds, and return the resulting sales fact table."""
    return (
        FACT_JOB.replay(open_raw(spark, data_dir))
        .read(FACT_TABLE)
        .drop("first_load", "last_load")
    )
