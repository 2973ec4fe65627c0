"""Set similarity join over size-banded tiles: filter pairs by hashed bitmap signature, then verify them exactly.

Each shingle flips one bit of its set's signature. Shared shingles flip the same bits in both signatures, so their
Hamming distance is at most the size of the sets' symmetric difference. This gives an upper bound on the overlap (Sandes,
Teodoro and Melo, "Bitmap filter: speeding up exact set similarity joins with bitwise operations", 2020).
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.llm.joins import salted_join
from tillworks.llm.tasks import Batches, Columns, map_batches
from tillworks.scratch import checkpointed
from tillworks.session import create_local_dataframe

# Approximate number of sets per tile side. Large sets have wider signatures, so fewer of them fit.
TILE_SIDE = 256
SHINGLES_PER_SLOT = 4096
LINKS_SCHEMA = "a long, b long, shared long, jaccard double"


def signature(shingles: np.ndarray) -> bytes:
    """Hash a set into a bitmap whose width is a power of two, with two to four bits per shingle."""
    num_bits = max(64, 2 << len(shingles).bit_length())
    flip_counts = np.bincount(
        (shingles & np.uint64(num_bits - 1)).astype(np.intp), minlength=num_bits
    )
    return np.packbits(flip_counts & 1).tobytes()


def similar_members(
    members: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return similar pairs (`LINKS_SCHEMA`) in the same ``group`` that differ in ``label`` and have an active member.

    ``members`` also has ``node``, ``size``, ``active`` and ``remaining``, the node's maximum overlap with any node it is
    first paired with in this group. ``sets`` has each node's ``signature`` and sorted ``shingles``.
    """
    banded_members = _assign_size_bands(members, threshold)
    slots_per_set = 1 + F.col("size") / SHINGLES_PER_SLOT
    num_rows, num_columns = (
        F.ceil(F.sum(F.when(side, slots_per_set)) / TILE_SIDE)
        for side in (F.col("smaller"), ~F.col("smaller"))
    )
    cells = checkpointed(
        banded_members.groupBy("cell")
        .agg(
            num_rows.alias("rows"),
            num_columns.alias("columns"),
            (F.min("label") != F.max("label")).alias("mixed"),
        )
        .filter("rows > 0 AND columns > 0 AND mixed")
    )
    if cells.isEmpty():
        return create_local_dataframe(members.sparkSession, [], LINKS_SCHEMA)

    tiles = _tiles(
        banded_members.join(cells, "cell").join(
            sets.select("node", "signature"), "node"
        )
    )
    candidates = checkpointed(
        map_batches(
            tiles, partial(_filter_by_overlap_bound, threshold), "a long, b long"
        ).distinct()
    )
    for node_col, other_col in ("ab", "ba"):
        shingles = sets.select("node", "shingles").toDF(
            node_col, f"{node_col}_shingles"
        )
        candidates = salted_join(
            candidates, shingles, [node_col], spread=other_col, how="inner"
        )
    return checkpointed(
        map_batches(
            candidates, partial(_compute_intersections, threshold), LINKS_SCHEMA
        )
    )


def _assign_size_bands(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Assign each member to its own size band as the ``smaller`` side, and to each compatible band as the larger side.

    A ``cell`` is one size band of a group, with either the active or the inactive members on its smaller side.
    """

    def size_band(size: Column) -> Column:
        return F.floor(F.log(max(float(1 / threshold), 1.1), size))

    size = F.col("size")
    smaller_side = members.filter(
        meets_jaccard_threshold(F.col("remaining"), 2 * size, threshold)
    ).withColumns(
        {"smaller": F.lit(True), "band": size_band(size), "part": F.col("active")}
    )
    min_partner_size = F.ceil(size * threshold.numerator / threshold.denominator)
    larger_side = (
        members.withColumn("smaller", F.lit(False))
        .withColumn(
            "band", F.explode(F.sequence(size_band(min_partner_size), size_band(size)))
        )
        .withColumn(
            "part", F.explode(F.array_distinct(F.array(F.lit(True), ~F.col("active"))))
        )
    )
    cell = F.xxhash64("group", "band", "part").alias("cell")
    return smaller_side.unionByName(larger_side).select(
        cell, "smaller", "node", "label", "size", "remaining"
    )


def _tiles(banded_members: DataFrame) -> DataFrame:
    """Split each cell into a grid of tiles, hash-partitioning the smaller side by row and the larger by column."""
    is_smaller = F.col("smaller")
    replica_index = F.col("across")
    row, column = (
        F.pmod(F.xxhash64("node"), count_col) for count_col in ("rows", "columns")
    )
    member = F.struct("node", "label", "size", "remaining", "signature")
    num_replicas = F.when(is_smaller, F.col("columns")).otherwise(F.col("rows"))
    return (
        banded_members.withColumn(
            "across", F.explode(F.sequence(F.lit(0).cast("long"), num_replicas - 1))
        )
        .groupBy(
            "cell",
            F.when(is_smaller, row).otherwise(replica_index),
            F.when(is_smaller, replica_index).otherwise(column),
        )
        .agg(
            F.collect_list(F.when(is_smaller, member)).alias("down"),
            F.collect_list(F.when(~is_smaller, member)).alias("along"),
        )
        .select("down", "along")
    )


def meets_jaccard_threshold(overlap, total_size, threshold: Fraction):
    """Check the Jaccard threshold in integer arithmetic, for columns or arrays. ``total_size`` sums both set sizes."""
    return (
        overlap * (threshold.numerator + threshold.denominator)
        >= total_size * threshold.numerator
    )


def _filter_by_overlap_bound(
    threshold: Fraction, batches: Batches
) -> Iterator[Columns]:
    candidates = []
    for batch in batches:
        for smaller_side, larger_side in zip(
            batch["down"], batch["along"], strict=True
        ):
            if len(smaller_side) and len(larger_side):
                candidates += _find_tile_candidates(
                    smaller_side.as_py(), larger_side.as_py(), threshold
                )
            if len(candidates) >= TILE_SIDE**2:
                yield dict(zip("ab", np.array(candidates).T, strict=True))
                candidates = []
    yield dict(zip("ab", np.array(candidates, np.int64).reshape(-1, 2).T, strict=True))


def _find_tile_candidates(
    smaller_side: list[dict], larger_side: list[dict], threshold: Fraction
) -> list[tuple[int, int]]:
    members = smaller_side + larger_side
    node, label, size, remaining = (
        np.array([member[field] for member in members])
        for field in ("node", "label", "size", "remaining")
    )
    a = np.arange(len(smaller_side))[:, None]
    b = np.arange(len(smaller_side), len(members))
    is_candidate = (label[a] != label[b]) & np.where(
        size[a] == size[b], node[a] < node[b], size[a] < size[b]
    )
    is_candidate &= meets_jaccard_threshold(
        np.minimum(remaining[a], remaining[b]), size[a] + size[b], threshold
    )
    if not is_candidate.any():
        return []

    # XOR-folding a signature in half gives the signature that the same set would have at half the width.
    min_width = min(len(member["signature"]) for member in members) // 8
    signature_blocks = (
        np.frombuffer(member["signature"], np.uint64).reshape(-1, min_width)
        for member in members
    )
    bitmaps = np.stack([np.bitwise_xor.reduce(blocks) for blocks in signature_blocks])
    pairs = []
    for i in np.flatnonzero(is_candidate.any(axis=1)):
        partners = b[is_candidate[i]]
        hamming_distance = np.bitwise_count(bitmaps[i] ^ bitmaps[partners]).sum(
            axis=1, dtype=np.int64
        )
        total_size = size[i] + size[partners]
        pairs += [
            (node[i], partner)
            for partner in node[
                partners[
                    meets_jaccard_threshold(
                        (total_size - hamming_distance) // 2, total_size, threshold
                    )
                ]
            ]
        ]
    return pairs


def _compute_intersections(threshold: Fraction, batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        overlap, total_size = np.zeros((2, len(batch)), np.int64)
        for i, sets in enumerate(
            zip(batch["a_shingles"], batch["b_shingles"], strict=True)
        ):
            a, b = (np.frombuffer(shingles.as_py(), np.uint64) for shingles in sets)
            overlap[i], total_size[i] = np.count_nonzero(
                b.take(b.searchsorted(a), mode="clip") == a
            ), len(a) + len(b)
        match_indices = np.flatnonzero(
            meets_jaccard_threshold(overlap, total_size, threshold)
        )
        node_ids = {node_col: batch[node_col].take(match_indices) for node_col in "ab"}
        yield {
            **node_ids,
            "shared": overlap[match_indices],
            "jaccard": (overlap / (total_size - overlap))[match_indices],
        }
