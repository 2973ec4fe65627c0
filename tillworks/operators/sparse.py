"""Exact joins for cases where few rows of a large table match, without shuffling the unmatched rows.

The join keys of the smaller side, which may be far too many to broadcast, are encoded in a bitmap of bounded size.
Only rows whose bit is set enter the join. Bit collisions cause false positives, which cost extra work in the join
but never change the result.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

# The bitmap has one row of 64 words for each block of 4,096 ids in use: about 35 MB at most.
BITMAP_ROWS = 1 << 16


def sparse_left_join(large_df: DataFrame, small_df: DataFrame, key: str) -> DataFrame:
    """Return ``large_df.join(small_df, key, "left")``. Both sides are read more than once."""
    if not _is_integral_key(key, large_df, small_df):
        return large_df.join(small_df, key, "left")
    flagged = _add_may_match_flag(large_df, small_df, key)
    joined = flagged.filter("_may_match").join(small_df, key, "left")
    return joined.unionByName(
        flagged.filter("NOT _may_match"), allowMissingColumns=True
    ).drop("_may_match")


def sparse_semi_join(large_df: DataFrame, small_df: DataFrame, *keys: str) -> DataFrame:
    """Keep the rows whose ``keys`` are in ``small_df``, which is read twice. The bitmap covers only the first key."""
    if _is_integral_key(keys[0], large_df, small_df):
        large_df = (
            _add_may_match_flag(large_df, small_df, keys[0])
            .filter("_may_match")
            .drop("_may_match")
        )
    return large_df.join(small_df.select(*keys), list(keys), "left_semi")


def _is_integral_key(key: str, *dfs: DataFrame) -> bool:
    return all(
        isinstance(df.select(key).schema[0].dataType, IntegralType) for df in dfs
    )


def _add_may_match_flag(
    large_df: DataFrame, small_df: DataFrame, key: str
) -> DataFrame:
    """Add ``_may_match``, which is false only if the row's key is definitely absent from ``small_df``."""
    long_key = F.col(key).cast("long")
    block_index = F.shiftright(long_key, 12).bitwiseAND(BITMAP_ROWS - 1)
    word_index, bit_index = (
        F.shiftright(long_key, shift).bitwiseAND(63).cast("int") for shift in (6, 0)
    )
    bitmap = (
        small_df.dropna(subset=key)
        .select(
            block_index.alias("_stretch"),
            word_index.alias("word"),
            bit_index.alias("bit"),
        )
        .groupBy("_stretch", "word")
        .agg(F.expr("bit_or(shiftleft(1L, bit)) AS bits"))
        .groupBy("_stretch")
        .agg(F.expr("map_from_entries(collect_list(struct(word, bits))) AS used"))
        .selectExpr(
            "_stretch",
            "transform(sequence(0, 63), word -> coalesce(used[word], 0L)) AS _words",
        )
    )
    return (
        large_df.join(F.broadcast(bitmap), block_index == F.col("_stretch"), "left")
        .withColumn(
            "_may_match",
            F.coalesce(F.getbit(F.get("_words", word_index), bit_index), F.lit(0)) == 1,
        )
        .drop("_stretch", "_words")
    )
