"""Helpers for joining per-group results back to their rows when group sizes are heavily skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.scratch import checkpointed

NUM_SALTS = 4096


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread: str,
    how: str = "left",
) -> DataFrame:
    """Join ``df`` to a lookup table with few rows per key, salting the join so that hot keys span multiple tasks.

    The salt is a hash of the ``spread`` column. Lookup rows are replicated only for the salts that occur.
    """
    salted_df = df.withColumn("salt", F.pmod(F.xxhash64(spread), F.lit(NUM_SALTS)))
    salted_lookup_df = (
        salted_df.select(*keys, "salt").distinct().join(lookup_df, list(keys))
    )
    return salted_df.join(salted_lookup_df, [*keys, "salt"], how).drop("salt")


def row_match_condition(
    docs: DataFrame, row_keys: DataFrame, id_col: str, text_col: str
) -> Column:
    """Build a join condition on ``id`` and ``text_hash``, which distinguishes rows even if ids are null or reused."""
    return docs[id_col].eqNullSafe(row_keys["id"]) & (
        F.xxhash64(docs[text_col]) == row_keys["text_hash"]
    )


def apply_keep_decisions(
    docs: DataFrame, decisions: DataFrame, id_col: str, text_col: str
) -> DataFrame:
    """Filter ``docs`` by ``decisions``, which has one (``id``, ``text_hash``, ``kept``) per row, keeping all columns.

    If rows with the same id and text have conflicting decisions, exactly one of them is kept.
    """
    keys_with_drops = checkpointed(
        decisions.groupBy("id", "text_hash")
        .agg(F.max("kept").alias("one_stays"), F.min("kept").alias("all_stay"))
        .filter("NOT all_stay")
    )
    unaffected_docs = docs.join(
        keys_with_drops,
        row_match_condition(docs, keys_with_drops, id_col, text_col),
        "left_anti",
    )
    duplicate_keys = keys_with_drops.filter("one_stays")
    if duplicate_keys.isEmpty():
        return unaffected_docs
    duplicate_docs = docs.join(
        duplicate_keys,
        row_match_condition(docs, duplicate_keys, id_col, text_col),
        "left_semi",
    )
    return unaffected_docs.union(duplicate_docs.dropDuplicates([id_col, text_col]))
