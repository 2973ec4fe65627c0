"""General-purpose DataFrame transformations."""

from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillworks.functions.columns import ColumnOrName, literal

# Width of a key range relative to the magnitude of its ids, so all 64-bit ids fit in fewer than 18,000 ranges.
KEY_RANGE_WIDTH = 0.005
# Only the widest gaps between key ranges are skipped, to keep the scan predicate short.
MAX_SKIPPED_GAPS = 31


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def prepend_literal_columns(df: DataFrame, **literals: str | int) -> DataFrame:
    """Add literal columns before the DataFrame's existing columns."""
    return df.selectExpr(
        *(f"{literal(value)} AS {name}" for name, value in literals.items()), "*"
    )


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the top ``k`` rows of each group, numbered from 1 in ``rank_col``.

    Spark limits every group to ``k`` rows before the shuffle, so a large group is never sent whole to one task.
    """
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(F.col(rank_col) <= k)


def prune_to_key_ranges(table: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Filter a large table to the key ranges present in a batch, before joining it with that batch.

    A join alone scans the whole table. Ids increase in arrival order, so the range predicates let the scan skip the
    files in between, and an outlier id adds only the file that contains it.
    """
    bucket = F.floor(F.asinh(key) / KEY_RANGE_WIDTH)
    ranges = sorted(
        row[1:]
        for row in batch.dropna(subset=key)
        .groupBy(bucket)
        .agg(F.min(key), F.max(key))
        .collect()
    )
    if not ranges:
        return table.limit(0)
    gaps = sorted(
        ((upper, lower) for (_, upper), (lower, _) in pairwise(ranges)),
        key=lambda gap: gap[0] - gap[1],
    )
    endpoints = sorted(
        [
            ranges[0][0],
            ranges[-1][1],
            *(endpoint for gap in gaps[:MAX_SKIPPED_GAPS] for endpoint in gap),
        ]
    )
    bounds = zip(endpoints[::2], endpoints[1::2], strict=True)
    return table.filter(
        " OR ".join(f"{key} BETWEEN {lower} AND {upper}" for lower, upper in bounds)
    )
