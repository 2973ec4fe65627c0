"""Maintain the sales fact table incrementally: insert new sales, and restate existing ones when refunds arrive.

The store also keeps a ledger of refund amounts per load and line, partitioned like the fact table. A refund that
arrives before its line is retained in the ledger, and a line's refund total is always recomputed from its entries.
"""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.errors import JobError
from tillworks.functions.columns import or_zero
from tillworks.functions.money import to_money, total
from tillworks.models.shop import FACT_TABLE, open_shop_from_raw
from tillworks.models.star import (
    sum_refunds_by_line,
    add_fact_measures,
    join_order_attributes,
)
from tillworks.operators.frames import prune_to_key_ranges, union_by_name
from tillworks.operators.sparse import sparse_left_join, sparse_semi_join
from tillworks.scratch import checkpointed
from tillworks.session import map_concurrently, run_concurrently
from tillworks.sources.partitioning import partition_by_id_range
from tillworks.sources.store import StagedVersion, Store

log = logging.getLogger(__name__)

REFUND_LEDGER_TABLE = "refunds_by_load"
LOAD_WATERMARK = "fact_loads"
FACT_KEY = "order_item_id"

# The first load covers everything before the first of these dates, and each date starts a new load.
BACKFILL_STARTS = (date(2026, 1, 1), date(2026, 2, 1), date(2026, 3, 1))


def draft_load(
    store: Store, load_number: int, sales: DataFrame, refunds: DataFrame
) -> list[StagedVersion]:
    """Stage the fact table and refund ledger for one load of new ``sales`` (from `join_order_attributes`) and refunds.

    Only new and refunded sales are written, and existing sales are never joined to the orders again.
    """
    sales = sales.withColumn("first_load", F.lit(load_number))
    new_entries = (
        sum_refunds_by_line(refunds.dropna(subset=FACT_KEY))
        .toDF(FACT_KEY, "amount")
        .withColumn("load", F.lit(load_number))
    )
    if FACT_TABLE not in store.table_names():
        partitioning = partition_by_id_range(FACT_KEY)
        store.create_table(REFUND_LEDGER_TABLE, new_entries.schema, partitioning)
        store.create_table(
            FACT_TABLE, _compute_fact_rows(sales, new_entries).schema, partitioning
        )

    def draft_fact() -> StagedVersion:
        affected_keys = union_by_name(
            [sales.select(FACT_KEY), refunds.select(FACT_KEY).dropna()]
        )
        tables = (FACT_TABLE, REFUND_LEDGER_TABLE)
        affected_partitions = store.partitions_of(FACT_TABLE, affected_keys)
        existing_sales, existing_entries = (
            sparse_semi_join(
                store.read(name, affected_partitions), affected_keys, FACT_KEY
            )
            for name in tables
        )
        # Checkpoint both: they are as small as the load and are read more than once.
        existing_sales, ledger = map_concurrently(
            store.spark,
            checkpointed,
            [
                existing_sales.select(sales.columns),
                union_by_name([existing_entries, new_entries]),
            ],
        )
        restated = _compute_fact_rows(union_by_name([existing_sales, sales]), ledger)
        return store.draft_merge(
            FACT_TABLE,
            restated,
            [FACT_KEY],
            replacing=affected_keys,
            partitions=affected_partitions,
        )

    return run_concurrently(
        store.spark,
        draft_fact,
        lambda: store.draft_append(REFUND_LEDGER_TABLE, new_entries),
    )


def _compute_fact_rows(sales: DataFrame, ledger: DataFrame) -> DataFrame:
    """Compute the fact rows for ``sales`` from all of their ledger entries."""
    refund_totals = ledger.groupBy(FACT_KEY).agg(
        total("amount").alias("amount"), F.max("load").alias("load")
    )
    sales_with_refunds = sparse_left_join(sales, refund_totals, FACT_KEY).withColumns(
        {
            "refund_amount_usd": to_money(or_zero("amount")),
            "last_load": F.greatest("first_load", "load"),
        }
    )
    return add_fact_measures(sales_with_refunds, keep=("first_load", "last_load"))


def apply_load(
    store: Store,
    load_number: int,
    lines: DataFrame,
    refunds: DataFrame,
    orders: DataFrame,
) -> bool:
    """Apply load ``load_number`` (1-based) and advance the watermark in the same commit.

    ``orders`` must already contain the orders of these lines; `tillworks.streaming.fact` also handles late orders.
    Returns False without changing anything if the load was already applied.
    """
    last_applied = store.mark(LOAD_WATERMARK) or 0
    if load_number <= last_applied:
        log.info("Load %d was applied before", load_number)
        return False
    if load_number > last_applied + 1:
        raise JobError(
            f"Load {last_applied + 1} must be applied before load {load_number}"
        )
    sales = checkpointed(
        join_order_attributes(lines, prune_to_key_ranges(orders, lines, "order_id"))
    )
    store.publish(
        *draft_load(store, load_number, sales, refunds),
        marks={LOAD_WATERMARK: load_number},
    )
    return True


def backfill(
    store: Store,
    lines: DataFrame,
    refunds: DataFrame,
    orders: DataFrame,
    start_dates: Sequence[date],
) -> None:
    """Apply whole tables as consecutive loads split at ``start_dates``, resuming after the last completed load.

    Rows with a null timestamp belong to the last load.
    """
    for load_number, (start, end) in enumerate(
        zip([None, *start_dates], [*start_dates, None], strict=True), start=1
    ):
        in_load = _is_created_between(start, end)
        apply_load(
            store, load_number, lines.filter(in_load), refunds.filter(in_load), orders
        )


def _is_created_between(start: date | None, end: date | None) -> Column:
    created_at = F.col("created_at")
    on_or_after_start = (
        F.lit(True)
        if start is None
        else created_at >= F.lit(start).cast("timestamp_ntz")
    )
    if end is None:
        return on_or_after_start | created_at.isNull()
    return on_or_after_start & (created_at < F.lit(end).cast("timestamp_ntz"))


def fact_incremental_merge(
    spark: SparkSession,
    data_dir: str,
    target: Store | None = None,
    start_dates: Sequence[date] = BACKFILL_STARTS,
) -> DataFrame:
    """Build the fact table incrementally, and return each line's refund measures with its first and last load."""
    shop = open_shop_from_raw(spark, data_dir)
    target = target or Store.scratch(spark, "marts")
    backfill(target, shop.lines, shop.refunds, shop.orders, start_dates)
    return target.read(FACT_TABLE).select(
        FACT_KEY,
        "order_id",
        "date_key",
        "refund_amount_usd",
        "net_revenue_usd",
        "net_profit_usd",
        "has_refund",
        "first_load",
        "last_load",
    )
