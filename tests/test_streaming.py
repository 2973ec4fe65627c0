"""Test that streaming jobs recover from failures around a commit and update stored results for late data."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    make_arrow_table,
    parse_timestamp,
    line,
    make_pageview,
    make_refund,
    collect_sorted_rows,
    write_tables,
)
from tillworks.sources.namespace import ParquetFolder
from tillworks.sources.store import Store
from tillworks.streaming import pageviews, refund_alerts, sales
from tillworks.streaming.jobs import STREAM_JOBS
from tillworks.streaming.line_changes import get_change_outcomes

# Job name -> (name of the reference SQL query, function that reads the actual result from the store and source).
STREAMING_CASES = {
    "monthly-sales": (
        "stream_monthly_sales",
        lambda store, _: store.read(sales.LIVE_SUMMARY_TABLE),
    ),
    "trending-products": (
        "stream_trending_products",
        lambda store, _: store.read(sales.TRENDING_TABLE),
    ),
    "fact": (
        "stream_fact_upkeep",
        lambda store, _: store.read("fct_order_items").drop("first_load", "last_load"),
    ),
    "line-changes": (
        "stream_order_item_changes",
        lambda store, source: get_change_outcomes(
            store, source.read("raw_order_items")
        ),
    ),
    "refund-alerts": (
        "stream_over_refund_alerts",
        lambda store, _: store.read(refund_alerts.ALERTS_TABLE),
    ),
    "pageviews": (
        "stream_pageview_ingest",
        lambda store, _: pageviews.read_ingested_pageviews(store),
    ),
    "visits": (
        "stream_visit_windows",
        lambda store, _: store.read(pageviews.VISITS_TABLE).drop("entry_view_id"),
    ),
}


class FaultInjectingStore(Store):
    """Store that fails just before or after publishing a micro-batch, before Spark commits it to the checkpoint."""

    def __init__(self, spark, path, after_publishing):
        super().__init__(spark, path)
        self.after_publishing = after_publishing

    def publish(self, *drafts, marks=None):
        if not marks or self.after_publishing:
            super().publish(*drafts, marks=marks)
        if marks:
            raise RuntimeError("stopped on purpose")


def deliver(input_dir, table_name, arrow_table):
    table_dir = input_dir / table_name
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table, table_dir / f"{len(list(table_dir.iterdir()))}.parquet")


def run_with_stops(spark, shop, folder, name):
    job = STREAM_JOBS[name]
    source = ParquetFolder(spark, shop)
    store_path = str(folder / "store")
    for batch_index in range(3):
        # Deliver each table's thirds in a different order, so items can arrive before their orders and after refunds.
        for offset, table in enumerate(job.streamed):
            rows = pq.read_table(f"{shop}/{table.name}.parquet")
            deliver(
                folder,
                table.name,
                rows.take(list(range((batch_index + offset) % 3, len(rows), 3))),
            )
        if batch_index < 2:
            with pytest.raises(StreamingQueryException, match="stopped on purpose"):
                job.follow(
                    FaultInjectingStore(spark, store_path, batch_index == 0),
                    str(folder),
                    source,
                ).awaitTermination()
    store = Store(spark, store_path)
    job.follow(store, str(folder), source).awaitTermination()
    return STREAMING_CASES[name][1](store, source).toArrow()


@pytest.fixture(scope="module")
def resumed(spark, odd_shop, tmp_path_factory):
    with ThreadPoolExecutor(len(STREAM_JOBS)) as pool:
        return {
            name: pool.submit(
                run_with_stops, spark, odd_shop, tmp_path_factory.mktemp(name), name
            )
            for name in STREAM_JOBS
        }


@pytest.fixture
def feed(spark, tmp_path):
    """Return a function that writes input rows for a job, runs the job to completion, and returns its store."""
    source = ParquetFolder(
        spark,
        write_tables(tmp_path / "static", raw_order_items=[line(1, 1, 1, price=10.0)]),
    )
    store = Store(spark, str(tmp_path / "store"))

    def process_rows(name, rows):
        table_name = STREAM_JOBS[name].streamed[0].name
        deliver(tmp_path, table_name, make_arrow_table(table_name, rows))
        STREAM_JOBS[name].follow(store, str(tmp_path), source).awaitTermination()
        return store

    return process_rows


def test_refund_reversal_clears_alert(feed):
    store = feed("refund-alerts", [make_refund(1, 1, 10.0), make_refund(2, 1, 2.0)])
    assert collect_sorted_rows(
        store.read(refund_alerts.ALERTS_TABLE), "order_item_id", "excess_usd"
    ) == [(1, 2)]
    assert (
        feed("refund-alerts", [make_refund(2, 1, 2.0), make_refund(3, 1, -2.0)])
        .read(refund_alerts.ALERTS_TABLE)
        .isEmpty()
    )


def test_late_pageview_merges_two_visits(feed):
    store = feed(
        "visits",
        [
            make_pageview(1, 7, "2025-01-01 10:00", "/first"),
            make_pageview(2, 7, "2025-01-01 11:00"),
        ],
    )
    assert store.read(pageviews.VISITS_TABLE).count() == 2
    feed("visits", [make_pageview(3, 7, "2025-01-01 10:30")])
    visits = collect_sorted_rows(store.read(pageviews.VISITS_TABLE))
    assert visits == [
        (
            7,
            parse_timestamp("2025-01-01 10:00"),
            parse_timestamp("2025-01-01 11:00"),
            3,
            "/first",
            1,
        )
    ]


def test_date_range_read_prunes_month_partitions(feed):
    timestamps = [
        "2024-11-30",
        "2024-12-30",
        "2024-12-31",
        "2025-01-01 23:59",
        "2025-02-01",
    ]
    store = feed(
        "pageviews",
        [
            make_pageview(pageview_id, 1, ts)
            for pageview_id, ts in enumerate(timestamps)
        ],
    )
    pageviews_df = pageviews.read_pageviews_between(
        store, date(2024, 12, 31), date(2025, 1, 1)
    )
    assert (
        collect_sorted_rows(pageviews_df, "website_pageview_id"),
        len(pageviews_df.inputFiles()),
    ) == ([(2,), (3,)], 2)


def test_checkpoint_store_mismatch_fails_stream_instead_of_skipping_rows(feed):
    feed("visits", [make_pageview(1, 7, "2025-01-01")]).publish(
        marks={pageviews.VISITS_TABLE: 9}
    )
    with pytest.raises(StreamingQueryException, match="9 batches are published"):
        feed("visits", [make_pageview(2, 7, "2025-01-02")])
