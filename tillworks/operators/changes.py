"""Operators for applying change data capture (CDC) feeds and diffing tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.columns import first_matching_label, quoted

# These columns determine the latest change for a key, regardless of arrival order.
VERSION_COLUMNS = ("changed_at", "change_id")


def get_latest_changes(changes: DataFrame, key: str) -> DataFrame:
    """Return the latest change for each non-null key.

    Uses an aggregate instead of a window, so that a hot key is partially aggregated before the shuffle.
    """
    value_cols = [name for name in changes.columns if name != key]
    return (
        changes.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.max_by(F.struct(*value_cols), F.struct(*VERSION_COLUMNS)).alias("winner")
        )
        .select(key, "winner.*")
    )


def apply_changes(df: DataFrame, latest_changes: DataFrame, key: str) -> DataFrame:
    """Apply one change per key to ``df``, deleting rows flagged ``is_deleted`` and upserting the rest."""
    unchanged = df.join(latest_changes.select(key), key, "left_anti")
    return unchanged.unionByName(
        latest_changes.filter(~F.col("is_deleted")).select(*df.columns)
    ).select(*df.columns)


def diff_tables(source: DataFrame, replica: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the keys whose rows differ between a source table and its replica, with the columns that differ.

    Comparison is exact and null-safe, and NaN equals NaN. The key must be non-null and unique.
    """
    value_cols = [name for name in source.columns if name not in key]

    def pack_values(df: DataFrame, alias: str) -> DataFrame:
        return df.select(
            *key,
            F.struct(*(F.col(quoted(name)).alias(name) for name in value_cols)).alias(
                alias
            ),
        )

    source_row = F.col("_source")
    replica_row = F.col("_replica")
    changed_cols = (
        F.when(~source_row[name].eqNullSafe(replica_row[name]), name)
        for name in value_cols
    )
    return (
        pack_values(source, "_source")
        .join(pack_values(replica, "_replica"), list(key), "full")
        .filter(~source_row.eqNullSafe(replica_row))
        .select(
            *key,
            first_matching_label(
                {
                    "only_source": replica_row.isNull(),
                    "only_replica": source_row.isNull(),
                    "changed": F.lit(True),
                }
            ).alias("difference"),
            F.when(
                source_row.isNotNull() & replica_row.isNotNull(),
                F.concat_ws(",", *changed_cols),
            ).alias("changed_columns"),
        )
    )
