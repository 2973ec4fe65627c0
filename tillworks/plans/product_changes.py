"""Apply the product change feed: upsert the product dimension (SCD Type 1) or build its history (SCD Type 2)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.models.shop import open_shop_from_raw
from tillworks.models.staging import stage_products
from tillworks.models.star import product_dimension
from tillworks.operators.changes import VERSION_COLUMNS, get_latest_changes
from tillworks.operators.frames import union_by_name
from tillworks.operators.sequences import with_previous
from tillworks.quality.checks import first_failed_check
from tillworks.quality.constraints import row_constraints
from tillworks.session import run_concurrently
from tillworks.sources.locations import open_raw
from tillworks.sources.schemas import (
    PRODUCT_CHANGES,
    PRODUCTS,
    TEXT_TYPE,
    TYPED_PRODUCTS,
)
from tillworks.sources.store import StagedVersion, Store

DIMENSION_TABLE = "dim_product"
REJECTED_TABLE = "rejected_product_changes"
ATTRIBUTE_COLUMN_MAP = {
    "product_name": "product_name",
    "description": "product_description",
    "created_at": "product_created_at",
}


def with_rejection_reason(changes: DataFrame) -> DataFrame:
    """Add a ``reason`` column naming the first product schema constraint a change violates, or null if it is valid."""
    return changes.withColumn(
        "reason", first_failed_check(row_constraints(TYPED_PRODUCTS, changes.schema))
    )


def upsert_products(dimension: DataFrame, valid_changes: DataFrame) -> DataFrame:
    """Upsert changes into the dimension, returning the latest version of each product and its ``outcome``.

    The result keeps the latest change's timestamp and ID, so an older change in a later batch cannot overwrite it.
    """
    if "outcome" not in dimension.columns:
        dimension = dimension.withColumn("outcome", F.lit("kept"))
    was_in_catalog = F.count_if(F.col("outcome") != "inserted") > 0
    outcome = (
        F.when(~was_in_catalog, "inserted")
        .when(F.count("change_id") > 0, "updated")
        .otherwise("kept")
    )
    return (
        union_by_name([dimension, _to_dimension_rows(valid_changes)])
        .groupBy("product_id")
        .agg(
            F.max(F.struct(*VERSION_COLUMNS, *ATTRIBUTE_COLUMN_MAP.values())).alias(
                "newest"
            ),
            outcome.alias("outcome"),
        )
        .select("product_id", "newest.*", "outcome")
        .select(
            "product_id", *ATTRIBUTE_COLUMN_MAP.values(), "outcome", *VERSION_COLUMNS
        )
    )


def merge_product_changes(store: Store, changes: DataFrame, catalog: DataFrame) -> None:
    """Publish the updated dimension and the rejected changes together.

    Changes are applied to the stored dimension, or to the raw ``catalog`` if the dimension does not exist yet.
    """
    checked_changes = with_rejection_reason(PRODUCT_CHANGES.conform(changes))
    dimension_exists = DIMENSION_TABLE in store.table_names()
    dimension = (
        store.read(DIMENSION_TABLE)
        if dimension_exists
        else product_dimension(stage_products(catalog))
    )
    store.publish(
        *_draft_table_and_rejects(
            store,
            DIMENSION_TABLE,
            upsert_products(dimension, checked_changes.filter("reason IS NULL")),
            checked_changes,
        )
    )


def draft_catalog(
    store: Store, changes: DataFrame, table: str = PRODUCTS.name
) -> list[StagedVersion]:
    """Stage the raw catalog and the rejected changes for a batch, keeping the latest version of each product."""
    checked_changes = with_rejection_reason(PRODUCT_CHANGES.conform(changes))
    versions = union_by_name(
        [store.read(table), checked_changes.filter("reason IS NULL")]
    ).select(*PRODUCTS.columns, *VERSION_COLUMNS)
    return _draft_table_and_rejects(
        store, table, get_latest_changes(versions, "product_id"), checked_changes
    )


def _draft_table_and_rejects(
    store: Store, table: str, df: DataFrame, checked_changes: DataFrame
) -> list[StagedVersion]:
    store.create_table(REJECTED_TABLE, PRODUCT_CHANGES.schema.add("reason", TEXT_TYPE))
    rejected_changes = checked_changes.filter("reason IS NOT NULL").distinct()
    return run_concurrently(
        store.spark,
        lambda: store.draft(table, df),
        lambda: store.draft_merge(REJECTED_TABLE, rejected_changes, ["change_id"]),
    )


def build_product_history(dimension: DataFrame, valid_changes: DataFrame) -> DataFrame:
    """Return every version of each product, effective from ``valid_from`` (inclusive) to ``valid_to`` (exclusive).

    The initial catalog version has a null ``valid_from`` and the current version a null ``valid_to``. A change
    superseded by another with the same timestamp never took effect and is dropped.
    """
    versions = union_by_name([dimension, _to_dimension_rows(valid_changes).distinct()])
    newest_first = with_previous(
        versions,
        ["product_id"],
        [F.desc(name) for name in VERSION_COLUMNS],
        carry=["changed_at"],
    )
    return newest_first.selectExpr(
        *dimension.columns,
        "changed_at AS valid_from",
        "previous.changed_at AS valid_to",
        "previous IS NULL AS is_current",
    ).filter("(valid_from = valid_to) IS NOT TRUE")


def _to_dimension_rows(changes: DataFrame) -> DataFrame:
    return changes.select(
        "product_id", *ATTRIBUTE_COLUMN_MAP, *VERSION_COLUMNS
    ).withColumnsRenamed(ATTRIBUTE_COLUMN_MAP)


def dim_product_history(
    spark: SparkSession, data_dir: str, target: Store | None = None
) -> DataFrame:
    """Materialize the SCD Type 2 product history, so reports can show point-in-time product attributes."""
    shop = open_shop_from_raw(spark, data_dir)
    target = target or Store.scratch(spark, "marts")
    valid_changes = with_rejection_reason(shop[PRODUCT_CHANGES.name]).filter(
        F.col("reason").isNull()
    )
    versions = build_product_history(
        product_dimension(shop["stg_products"]), valid_changes
    )
    return target.materialize("dim_product_history", versions)


def dim_product_upsert(
    spark: SparkSession, data_dir: str, target: Store | None = None
) -> DataFrame:
    """Apply the product change feed and return the dimension, with each product marked kept, updated or inserted."""
    source = open_raw(spark, data_dir)
    target = target or Store.scratch(spark, "marts")
    merge_product_changes(
        target, source.read(PRODUCT_CHANGES.name), source.read(PRODUCTS.name)
    )
    return target.read(DIMENSION_TABLE).drop(*VERSION_COLUMNS)
