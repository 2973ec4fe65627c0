"""Exact deduplication by tree-merging sorted runs of digests, using only DataFrame functions.

Each input partition builds runs sorted by digest, with one entry per distinct text. The partitions then form a
binomial tree: in each round, a partition sends its runs to the parent given by dropping the low bits of its id, and
the parent merges them, keeping the best-ranked row for each text. Digests are range-partitioned and the ranges are
merged in parallel, which keeps runs short and avoids a single task at the root. A merge sees each text at most once
per run, no matter how many duplicates it has.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.llm.joins import salted_join, apply_keep_decisions
from tillworks.scratch import checkpointed

ASCII_WHITESPACE = " \t\n\x0b\x0c\r"
# An eight-way merge covers three levels of the binomial tree in one shuffle.
MERGE_LEVELS_PER_ROUND = 3
ENTRIES_PER_RUN = 512


def find_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    levels_per_round: int = MERGE_LEVELS_PER_ROUND,
    run_entries: int = ENTRIES_PER_RUN,
) -> DataFrame:
    """Return the id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each input row.

    Texts are duplicates if they match after removing ASCII whitespace. Null is treated as empty, and texts are hashed
    in full regardless of length. SHA-256 matches are verified by length and a second, independent hash. The row with
    the most code points is kept, with ties broken by smallest id (nulls last). Identical rows count as separate
    duplicates, so exactly one row per group is ``kept``. Other columns are ignored. Empty input gives empty output.
    """
    decisions = _compute_dedup_decisions(
        docs, id_col, text_col, levels_per_round, run_entries
    )
    digest = F.lower(F.hex("key.digest")).alias("text_sha256")
    return decisions.select(
        F.col("id").alias(id_col), "keep_id", "group_size", "kept", digest
    )


def drop_exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return the rows that `find_exact_duplicates` marks as kept, with all their original columns."""
    return apply_keep_decisions(
        docs,
        _compute_dedup_decisions(
            docs, id_col, text_col, MERGE_LEVELS_PER_ROUND, ENTRIES_PER_RUN
        ),
        id_col,
        text_col,
    )


def _compute_dedup_decisions(
    docs: DataFrame, id_col: str, text_col: str, levels_per_round: int, run_entries: int
) -> DataFrame:
    digests = checkpointed(_compute_digests(docs, id_col, text_col))
    row_count, max_partition_id = digests.agg(F.count("*"), F.max("holder")).first()
    runs = _build_leaf_runs(digests, ranges=max(1, math.ceil(row_count / run_entries)))
    for _ in range(0, (max_partition_id or 1).bit_length(), levels_per_round):
        runs = _merge_runs(
            runs.withColumn("holder", F.shiftright("holder", levels_per_round))
        )

    # A non-outer explode would make Catalyst infer a filter that re-evaluates the whole merge for every entry.
    duplicate_groups = (
        runs.select(F.inline_outer("run"))
        .filter("copies > 1")
        .toDF("key", "best", "copies")
    )
    best_rank = F.coalesce("best", "rank")
    return salted_join(digests, duplicate_groups, ["key"], spread="holder").select(
        "rank.id",
        "text_hash",
        "key",
        best_rank["id"].alias("keep_id"),
        F.coalesce("copies", F.lit(1)).alias("group_size"),
        (best_rank["row"] == F.col("rank.row")).alias("kept"),
    )


def _compute_digests(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Compute each row's deduplication ``key`` and ``rank``. The lowest-ranked row per key is the one to keep."""
    text = F.coalesce(docs[text_col], F.lit(""))
    rank = F.struct(
        (-F.length(text)).alias("shortness"),
        docs[id_col].isNull().alias("nameless"),
        docs[id_col].alias("id"),
        F.monotonically_increasing_id().alias("row"),
    )
    normalized = docs.select(
        F.spark_partition_id().alias("holder"),
        rank.alias("rank"),
        F.xxhash64(docs[text_col]).alias("text_hash"),
        reduce(
            lambda acc, char: F.replace(acc, F.lit(char)), ASCII_WHITESPACE, text
        ).alias("bare"),
    )
    key = F.struct(
        _digest(F.col("bare")).alias("digest"),
        F.octet_length("bare").alias("bytes"),
        F.xxhash64("bare").alias("witness"),
    )
    return normalized.select("holder", "rank", "text_hash", key.alias("key"))


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _build_leaf_runs(digests: DataFrame, ranges: int) -> DataFrame:
    entries = digests.groupBy("holder", "key").agg(
        F.min("rank").alias("rank"), F.count("*").alias("copies")
    )
    hash_fraction = (
        F.conv(F.hex(F.substring("key.digest", 1, 6)), 16, 10).cast("long") / 2**48
    )
    return entries.groupBy(
        "holder", F.floor(hash_fraction * ranges).alias("range")
    ).agg(F.sort_array(F.collect_list(F.struct("key", "rank", "copies"))).alias("run"))


def _merge_runs(runs: DataFrame) -> DataFrame:
    """Merge the runs for each ``holder`` and ``range``, keeping each key's first entry and summing its ``copies``."""
    entries = F.col("entries")
    starts = F.col("starts")

    def is_group_start(index: Column) -> Column:
        return ~entries[index]["key"].eqNullSafe(F.get(entries, index - 1)["key"])

    def merge_group(start: Column, group_index: Column) -> Column:
        stop = F.coalesce(F.get(starts, group_index + 1), F.size(entries))
        copies = F.aggregate(
            F.sequence(start, stop - 1),
            F.lit(0).cast("long"),
            lambda acc, index: acc + entries[index]["copies"],
        )
        return entries[start].withField("copies", copies)

    return (
        runs.groupBy("holder", "range")
        # Struct arrays are sorted with a natural merge sort, which detects the presorted runs and only merges them.
        .agg(F.sort_array(F.flatten(F.collect_list("run"))).alias("entries"))
        .withColumn(
            "starts",
            F.filter(F.sequence(F.lit(0), F.size(entries) - 1), is_group_start),
        )
        .select("holder", "range", F.transform(starts, merge_group).alias("run"))
    )
