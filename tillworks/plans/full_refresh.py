"""End-to-end full refresh of the pipeline: source, replica, warehouse, marts."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.models.shop import FACT_TABLE
from tillworks.models.staging import STAGING_VIEWS
from tillworks.plans.replication import load_warehouse, replicate
from tillworks.plans.star_build import build_models
from tillworks.quality.reconcile import count_rows_by_layer
from tillworks.sources.locations import open_source
from tillworks.sources.namespace import AliasedSource, Source, WritableNamespace
from tillworks.sources.schemas import RAW_TABLE_PATTERN
from tillworks.sources.store import Store

# Marts that should have one row per row of a source table.
MART_BY_SOURCE = {"raw_products": "dim_product", "raw_order_items": FACT_TABLE}


def refresh_all_layers(
    source: Source,
    replica: WritableNamespace,
    warehouse: WritableNamespace,
    marts: Store,
    pattern: str = "*",
    table_aliases: Mapping[str, str] | None = None,
) -> DataFrame:
    """Rebuild each layer from the previous one, and return every source table's row count per layer.

    A stage starts only after the previous one succeeds, and each fully overwrites its tables, so the run is safe to
    retry after an interruption at any point. Row count mismatches are reported, not repaired. Tables matching the
    glob ``pattern`` are copied under their original names; see `AliasedSource` for ``table_aliases``.
    """
    replicated_tables = [result.table for result in replicate(source, replica, pattern)]
    load_warehouse(replica, warehouse, pattern)
    raw = AliasedSource(warehouse, table_aliases)
    shop = build_models(raw, marts)

    raw_layers = {"source": source, "replica": replica, "warehouse": warehouse}
    row_counts = count_rows_by_layer(
        {
            **{
                layer: {
                    name.lower(): namespace.read(name) for name in replicated_tables
                }
                for layer, namespace in raw_layers.items()
            },
            "staging": {
                raw.stored_name(view.source.name).lower(): shop[view.name]
                for view in STAGING_VIEWS
            },
            "mart": {
                raw.stored_name(name).lower(): shop[mart]
                for name, mart in MART_BY_SOURCE.items()
            },
        }
    )
    count_cols = ["source_rows", "replica_rows", "warehouse_rows", "staging_rows"]
    return row_counts.select(
        "table_name",
        *count_cols,
        (F.size(F.array_distinct(F.array(*count_cols))) == 1).alias("layers_match"),
        "mart_rows",
        (F.col("mart_rows") == F.col("staging_rows")).alias("mart_matches"),
    )


def source_to_marts_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the replica, warehouse and marts from scratch, and reconcile each table's row count across layers."""
    stores = (Store.scratch(spark, name) for name in ("replica", "warehouse", "marts"))
    return refresh_all_layers(open_source(spark, data_dir), *stores, RAW_TABLE_PATTERN)
