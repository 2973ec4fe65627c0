"""Alerts for order items whose total refunds exceed their price."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillworks.functions.money import to_money_total, total
from tillworks.models.staging import stage_lines, stage_refunds
from tillworks.operators.frames import prune_to_key_ranges, union_by_name
from tillworks.session import run_concurrently
from tillworks.sources.locations import open_raw
from tillworks.sources.partitioning import partition_by_id_range
from tillworks.sources.schemas import ORDER_ITEMS, REFUNDS
from tillworks.sources.store import StagedVersion, Store
from tillworks.streaming.ledger import SeenKeyIndex
from tillworks.streaming.runner import StreamJob, start

ALERTS_TABLE = "over_refund_alerts"
ALERT_KEY = "order_item_id"


def find_over_refunded_items(refunds: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the order items whose total refunds exceed their price; an exact full refund is not flagged."""
    refund_totals_df = refunds.groupBy(ALERT_KEY).agg(
        total("refund_amount_usd").alias("refunded_usd"),
        F.count("*").alias("refund_count"),
        F.max("created_at").alias("last_refund_at"),
    )
    refunded = F.col("refunded_usd")
    price = F.col("price_usd")
    return (
        refund_totals_df.join(lines.select(ALERT_KEY, price), ALERT_KEY)
        .filter(refunded > price)
        .select(
            ALERT_KEY,
            price,
            refunded,
            to_money_total(refunded - price).alias("excess_usd"),
            "refund_count",
            "last_refund_at",
        )
    )


def keep_refund_alerts(
    store: Store, refunds: DataFrame, lines: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Start a query that inserts, updates and deletes alerts as raw refunds arrive, ignoring duplicate refunds.

    Alerts are recomputed for each order item with a new refund, and deleted if a reversal corrects the over-refund.
    """
    refunds_df = stage_refunds(refunds).dropna(subset=[ALERT_KEY, "refund_amount_usd"])
    order_items_df = stage_lines(lines)
    seen_index = SeenKeyIndex(
        store,
        "refunds_paid",
        refunds_df,
        [ALERT_KEY, "order_item_refund_id"],
        ["refund_amount_usd", "created_at"],
    )
    store.create_table(
        ALERTS_TABLE,
        find_over_refunded_items(refunds_df, order_items_df).schema,
        partition_by_id_range(ALERT_KEY),
    )

    def process_batch(batch_df: DataFrame, _: int) -> list[StagedVersion]:
        new_refunds_df = seen_index.unseen(batch_df)
        affected_keys_df = new_refunds_df.select(ALERT_KEY).distinct()

        def stage_alerts() -> StagedVersion:
            refund_history_df = union_by_name(
                [
                    seen_index.entries_near(new_refunds_df).join(
                        affected_keys_df, ALERT_KEY, "left_semi"
                    ),
                    new_refunds_df,
                ]
            )
            open_alerts_df = find_over_refunded_items(
                refund_history_df,
                prune_to_key_ranges(order_items_df, new_refunds_df, ALERT_KEY),
            )
            return store.draft_merge(
                ALERTS_TABLE, open_alerts_df, [ALERT_KEY], replacing=affected_keys_df
            )

        return run_concurrently(
            store.spark, stage_alerts, lambda: seen_index.draft_record(new_refunds_df)
        )

    return start(store, ALERTS_TABLE, refunds_df, process_batch, interval)


REFUND_ALERTS_JOB = StreamJob(
    keep_refund_alerts, streamed=(REFUNDS,), static=(ORDER_ITEMS,)
)


def stream_over_refund_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all refunds and return the over-refund alerts that remain open."""
    return REFUND_ALERTS_JOB.replay(open_raw(spark, data_dir)).read(ALERTS_TABLE)
