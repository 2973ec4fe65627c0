"""Exactly-once ingestion of pageviews into a month-partitioned table, and sessionization into visits."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillworks.functions.columns import first_matching_label
from tillworks.functions.dates import truncate_to_date, time_bucket
from tillworks.models.staging import stage_pageviews
from tillworks.operators.frames import prepend_literal_columns, union_by_name
from tillworks.scratch import checkpointed
from tillworks.session import run_concurrently
from tillworks.sources.locations import open_raw
from tillworks.sources.partitioning import (
    partition_by_id_range,
    partition_by_month,
    list_month_partitions,
)
from tillworks.sources.schemas import PAGEVIEWS
from tillworks.sources.store import StagedVersion, Store
from tillworks.streaming.ledger import SeenKeyIndex
from tillworks.streaming.runner import StreamJob, start

ACCEPTED_PAGEVIEWS_TABLE = "pageviews"
QUARANTINED_PAGEVIEWS_TABLE = "quarantined_pageviews"
VISITS_TABLE = "visits"
VIEW_ID = "website_pageview_id"
SESSION_ID = "website_session_id"


def keep_pageviews(
    store: Store, pageviews: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Start a query that deduplicates raw pageviews, appends valid ones and quarantines the rest with a reason."""
    rejection_reason = first_matching_label(
        {
            "no_session": F.col(SESSION_ID).isNull(),
            "no_time": F.col("created_at").isNull(),
        }
    )
    views_df = stage_pageviews(pageviews).withColumn(
        "view_date", truncate_to_date("created_at")
    )
    validated_df = views_df.withColumn("outcome", rejection_reason)
    seen_index = SeenKeyIndex(store, "landed_pageview_ids", views_df, [VIEW_ID])
    store.create_table(
        ACCEPTED_PAGEVIEWS_TABLE, views_df.schema, partition_by_month("view_date")
    )
    store.create_table(QUARANTINED_PAGEVIEWS_TABLE, validated_df.schema)

    def process_batch(batch_df: DataFrame, _: int) -> list[StagedVersion]:
        new_views_df = seen_index.unseen(batch_df)
        is_valid = F.col("outcome").isNull()
        return run_concurrently(
            store.spark,
            lambda: store.draft_append(
                ACCEPTED_PAGEVIEWS_TABLE, new_views_df.filter(is_valid)
            ),
            lambda: store.draft_append(
                QUARANTINED_PAGEVIEWS_TABLE, new_views_df.filter(~is_valid)
            ),
            lambda: seen_index.draft_record(new_views_df),
        )

    return start(store, ACCEPTED_PAGEVIEWS_TABLE, validated_df, process_batch, interval)


def read_ingested_pageviews(store: Store) -> DataFrame:
    """Return the union of accepted and quarantined pageviews, each with its ``outcome``."""
    return union_by_name(
        [
            store.read(ACCEPTED_PAGEVIEWS_TABLE).withColumn(
                "outcome", F.lit("accepted")
            ),
            store.read(QUARANTINED_PAGEVIEWS_TABLE),
        ]
    )


def read_pageviews_between(store: Store, start_date: date, end_date: date) -> DataFrame:
    """Read accepted pageviews in an inclusive date range, scanning only the matching month partitions."""
    return store.read(
        ACCEPTED_PAGEVIEWS_TABLE, list_month_partitions(start_date, end_date)
    ).filter(F.col("view_date").between(start_date, end_date))


def pageviews_to_visits(pageviews: DataFrame) -> DataFrame:
    """Convert each pageview to a single-view visit, as input for `merge_visits`."""
    return pageviews.select(
        SESSION_ID,
        F.col("created_at").alias("visit_start"),
        F.col("created_at").alias("visit_end"),
        F.lit(1).cast("long").alias("view_count"),
        F.col("pageview_url").alias("entry_url"),
        F.col(VIEW_ID).alias("entry_view_id"),
    )


def merge_visits(visits_df: DataFrame, pause_minutes: int) -> DataFrame:
    """Merge visits within a session that overlap or are at most ``pause_minutes`` apart.

    Visits that start in the same time bucket of that length always merge, so they are pre-aggregated. A session's
    window partition then holds at most one row per bucket, however many pageviews a crawler generates.
    """
    bucketed_df = _aggregate_visits(
        visits_df.withColumn("part", time_bucket("visit_start", pause_minutes))
    )
    window = Window.partitionBy(SESSION_ID).orderBy("visit_start")
    max_previous_end = F.max("visit_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_visit = F.col("visit_start") - max_previous_end > F.lit(
        timedelta(minutes=pause_minutes)
    )
    flagged_df = bucketed_df.withColumn("follows_pause", is_new_visit)
    return _aggregate_visits(
        flagged_df.withColumn("part", F.count_if("follows_pause").over(window))
    )


def _aggregate_visits(visits_df: DataFrame) -> DataFrame:
    return (
        visits_df.groupBy(SESSION_ID, "part")
        .agg(
            F.min(F.struct("visit_start", "entry_view_id", "entry_url")).alias("entry"),
            F.max("visit_end").alias("visit_end"),
            F.sum("view_count").alias("view_count"),
        )
        .select(
            SESSION_ID,
            "entry.visit_start",
            "visit_end",
            "view_count",
            "entry.entry_url",
            "entry.entry_view_id",
        )
    )


def keep_visits(
    store: Store,
    pageviews: DataFrame,
    pause_minutes: int = 30,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that sessionizes raw pageviews into visits; a late pageview can extend a visit or merge two.

    Spark's session windows require either a watermark or rewriting all visits in every micro-batch. Here each batch
    updates only the visits of its own sessions, and never rereads their earlier pageviews.
    """
    views_df = stage_pageviews(pageviews).dropna(subset=[SESSION_ID, "created_at"])
    seen_index = SeenKeyIndex(store, "visit_pageview_ids", views_df, [VIEW_ID])
    store.create_table(
        VISITS_TABLE,
        pageviews_to_visits(views_df).schema,
        partition_by_id_range(SESSION_ID),
    )

    def process_batch(batch_df: DataFrame, _: int) -> list[StagedVersion]:
        new_views_df = seen_index.unseen(batch_df)
        return run_concurrently(
            store.spark,
            lambda: _stage_visits(store, new_views_df, pause_minutes),
            lambda: seen_index.draft_record(new_views_df),
        )

    return start(store, VISITS_TABLE, views_df, process_batch, interval)


def _stage_visits(
    store: Store, new_views_df: DataFrame, pause_minutes: int
) -> StagedVersion:
    session_ids_df = new_views_df.select(SESSION_ID).distinct()
    affected_partitions = store.partitions_of(VISITS_TABLE, new_views_df)
    existing_df = store.read(VISITS_TABLE, affected_partitions).join(
        session_ids_df, SESSION_ID, "left_semi"
    )
    merged_df = merge_visits(
        union_by_name([existing_df, pageviews_to_visits(new_views_df)]), pause_minutes
    )
    # Unchanged visits cancel out in the diff, so one new pageview does not rewrite all of a crawler's visits.
    changes_df = checkpointed(
        union_by_name(
            [
                prepend_literal_columns(merged_df, sign=1),
                prepend_literal_columns(existing_df, sign=-1),
            ]
        )
        .groupBy(merged_df.columns)
        .agg(F.sum("sign").alias("sign"))
        .filter("sign != 0")
    )
    merge_key = [SESSION_ID, "entry_view_id"]
    return store.draft_merge(
        VISITS_TABLE,
        changes_df.filter("sign > 0"),
        merge_key,
        changes_df.filter("sign < 0"),
        affected_partitions,
    )


PAGEVIEWS_JOB = StreamJob(keep_pageviews, streamed=(PAGEVIEWS,))
VISITS_JOB = StreamJob(keep_visits, streamed=(PAGEVIEWS,))


def stream_pageview_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all pageviews and return the deduplicated rows, both accepted and quarantined."""
    return read_ingested_pageviews(PAGEVIEWS_JOB.replay(open_raw(spark, data_dir)))


def stream_visit_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all pageviews and return the resulting visits, split at inactivity gaps of over 30 minutes."""
    return (
        VISITS_JOB.replay(open_raw(spark, data_dir))
        .read(VISITS_TABLE)
        .drop("entry_view_id")
    )
