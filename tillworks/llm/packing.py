"""Packing documents into training sequences: `split_into_pieces`, then `pack_pieces`, then `assemble_sequences`.

Only documents longer than the window are split. Spark counts the pieces by length, `pack_plan` turns that histogram
into a plan, and each piece is joined to the plan by its rank among pieces of the same length. Pieces are shuffled
only once, for ranking.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillworks.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    offsets_to_list_indices,
)
from tillworks.llm.pack_plan import Placement, plan_sequences
from tillworks.llm.tasks import Batches, Columns, map_batches, get_column_type
from tillworks.llm.tokens import ID, Encoding
from tillworks.scratch import checkpointed
from tillworks.session import create_local_dataframe

CONTEXT_WINDOW = 4096
NUM_SIZE_BUCKETS = 512
# Approximate maximum size of a window partition (slice) when ranking pieces of the same length.
PIECES_PER_SLICE = 20_000
MIN_SLICES = 32


def split_into_pieces(
    docs: DataFrame,
    encoding: Encoding,
    window: int = CONTEXT_WINDOW,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each full text and split it into window-sized pieces plus a remainder, without a shuffle.

    Each piece has its document's id and ``doc_tokens``, its ``start`` and ``length``, and its ``ids`` as little-endian
    32-bit integers. A null or empty text yields one piece containing only the end token. Rows with a null id and
    duplicate rows are encoded like any other, other columns are ignored, and empty input gives empty output.
    """
    input_df = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    schema = f"id {get_column_type(input_df, 'id')}, start long, length long, ids binary, doc_tokens long"
    return map_batches(
        input_df, partial(_split_batches, encoding, window), schema
    ).withColumnRenamed("id", id_col)


def _split_batches(
    encoding: Encoding, window: int, batches: Batches
) -> Iterator[Columns]:
    for chunk, ids, offsets in encoding.encode(batches):
        token_counts = np.diff(offsets)
        piece_offsets = lengths_to_offsets(-(-token_counts // window))
        doc_indices = offsets_to_list_indices(piece_offsets)
        starts = (np.arange(len(doc_indices)) - piece_offsets[doc_indices]) * window
        lengths = np.minimum(token_counts[doc_indices] - starts, window)
        yield {
            "id": chunk["id"].take(doc_indices),
            "start": starts,
            "length": lengths,
            "ids": to_binary_array(ids, lengths_to_offsets(lengths)),
            "doc_tokens": token_counts[doc_indices],
        }


def pack_pieces(
    pieces: DataFrame,
    window: int = CONTEXT_WINDOW,
    id_col: str = "doc_id",
    sizes: int = NUM_SIZE_BUCKETS,
) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and an ``offset`` within that sequence, without gaps.

    Pieces need an id, a ``start`` and a ``length``; a length that is null or outside 1 to ``window`` raises
    ValueError. Other columns are preserved, but existing ``sequence_id`` and ``offset`` columns are replaced. Pieces
    of equal length are ranked by a hash of id and start, so the result does not depend on input order or partitioning.
    The plan uses ``sizes`` length buckets and wastes about half of ``window / sizes`` tokens per piece.
    """
    pieces = pieces.drop("sequence_id", "offset")
    piece_hash = F.xxhash64(pieces[id_col], pieces["start"])
    hashed_pieces = checkpointed(
        pieces.select(F.struct("*").alias("piece"), "length", piece_hash.alias("tag"))
    )
    histogram = _histogram(hashed_pieces, window)
    # The plan is safe to broadcast: its size is bounded by the window, regardless of the number of pieces.
    schema = ", ".join(f"{name} long" for name in Placement._fields)
    plan = F.broadcast(
        create_local_dataframe(
            pieces.sparkSession, plan_sequences(histogram, min(sizes, window)), schema
        )
    )

    relative_rank = F.col("rank") - F.col("first_rank")
    return (
        _rank_within_length(
            hashed_pieces,
            slices=max(MIN_SLICES, math.ceil(histogram.max() / PIECES_PER_SLICE)),
        )
        .join(plan, "length")
        .filter((relative_rank >= 0) & (relative_rank < F.col("pieces")))
        .select(
            "piece.*",
            (F.col("first_sequence") + relative_rank % F.col("sequences")).alias(
                "sequence_id"
            ),
            (
                F.col("first_offset")
                + F.floor(relative_rank / F.col("sequences")) * F.col("length")
            ).alias("offset"),
        )
    )


def _histogram(pieces: DataFrame, window: int) -> np.ndarray:
    length = F.when(F.col("length").between(1, window), F.col("length")).otherwise(0)
    counts = pieces.groupBy(length.alias("length")).count().toArrow()
    histogram = np.zeros(window + 1, np.int64)
    histogram[counts["length"].to_numpy()] = counts["count"].to_numpy()
    if histogram[0]:
        raise ValueError(f"{histogram[0]} pieces have no length from 1 to {window}")
    return histogram


def _rank_within_length(pieces: DataFrame, slices: int) -> DataFrame:
    """Rank the pieces of each length from 0. Slices are sorted separately and offset by the preceding row count."""
    sliced_pieces = pieces.withColumn("slice", F.pmod("tag", F.lit(slices)))
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("slice")
    ) - F.col("count")
    slice_offsets = (
        sliced_pieces.groupBy("length", "slice")
        .count()
        .select("length", "slice", preceding_count.alias("earlier"))
    )
    rank_in_slice = (
        F.row_number().over(Window.partitionBy("length", "slice").orderBy("tag")) - 1
    )
    return sliced_pieces.join(slice_offsets, ["length", "slice"]).withColumn(
        "rank", F.col("earlier") + rank_in_slice
    )


def assemble_sequences(
    packed_pieces: DataFrame,
    pad_id: int,
    window: int = CONTEXT_WINDOW,
    id_col: str = "doc_id",
) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids``, padded to the window size, and its source ``pieces``."""
    parts = F.sort_array(
        F.collect_list(F.struct("offset", "length", id_col, "start", "ids"))
    )
    ids = F.aggregate("parts", F.lit(b""), lambda acc, part: F.concat(acc, part["ids"]))
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            F.rpad(
                ids, window * ID.itemsize, F.lit(np.array(pad_id, ID).tobytes())
            ).alias("ids"),
            F.transform("parts", lambda part: part.dropFields("ids")).alias("pieces"),
        )
    )
