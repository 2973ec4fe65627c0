"""Test the least-squares packing plan, and check packed sequences against the reference tokenizer's ids."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import documents, reference_token_ids, prose, read_sample_rows
from tests.support import collect_sorted_rows
from tillworks.llm.pack_plan import (
    SparseColumns,
    nonnegative_least_squares,
    plan_sequences,
    solve_repeat_counts,
)
from tillworks.llm.packing import (
    NUM_SIZE_BUCKETS,
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
)
from tillworks.llm.queries import VOCABULARY_FILE, packed_documents
from tillworks.llm.tokens import ID, Encoding

PIECES_SCHEMA = "doc_id long, start long, length long"


def validate_packing_plan(histogram, sizes) -> np.ndarray:
    """Simulate the packing plan, assert that each piece is placed exactly once, and return the sequence lengths."""
    placed_counts = np.zeros_like(histogram)
    sequence_lengths = np.zeros(histogram.sum(), int)
    for (
        length,
        rank,
        num_pieces,
        first_sequence,
        num_sequences,
        offset,
    ) in plan_sequences(histogram, sizes):
        assert (
            rank == placed_counts[length]
            and num_pieces % num_sequences == 0
            and (
                sequence_lengths[first_sequence : first_sequence + num_sequences]
                == offset
            ).all()
        )
        placed_counts[length] += num_pieces
        sequence_lengths[first_sequence : first_sequence + num_sequences] += (
            length * num_pieces // num_sequences
        )
    sequence_lengths = np.trim_zeros(sequence_lengths, "b")
    assert (
        (placed_counts == histogram).all()
        and (sequence_lengths > 0).all()
        and (sequence_lengths < len(histogram)).all()
    )
    return sequence_lengths


def test_least_squares_satisfies_kkt_conditions():
    rng = np.random.default_rng(1)
    matrix = SparseColumns(rng.integers(0, 20, (30, 3)), rng.random((30, 3)))
    target = rng.random(20)
    solution = nonnegative_least_squares(matrix, target)
    negative_gradient = matrix.products(target - matrix.combined(solution, 20))
    assert (
        (solution >= 0).all()
        and negative_gradient.max() < 1e-5
        and abs(negative_gradient[solution > 0]).max() < 1e-9
    )


def test_repeat_counts_outperform_greedy_packing():
    # Best-fit packing pairs up the length-5 pieces and needs 1,084 sequences.
    histogram = np.bincount([5, 4, 3] * 1000, minlength=13)
    assert sum(
        repeats for _, repeats in solve_repeat_counts(histogram[:12], 12)
    ) == pytest.approx(1000)
    assert len(validate_packing_plan(histogram, sizes=12)) == 1000


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 0, 1, 2, 7, 500]), min_size=1, max_size=40),
    st.integers(1, 40),
)
def test_plan_is_valid_for_any_histogram(counts, sizes):
    validate_packing_plan(np.array([0, *counts]), min(sizes, len(counts)))


def test_padding_overhead_is_low_for_a_million_pieces():
    lengths = (
        np.random.default_rng(2).lognormal(6.5, 1.1, 1_000_000).astype(int) % 4096 + 1
    )
    assert (
        validate_packing_plan(np.bincount(lengths), NUM_SIZE_BUCKETS).mean()
        > 0.995 * 4096
    )


def test_sequences_preserve_all_token_ids_for_edge_case_rows(spark):
    rows = [(i, prose(i, i)) for i in range(1, 30)] + [
        (i, "the same text") for i in range(30, 90)
    ]
    rows += [
        (90, None),
        (91, ""),
        (92, prose(0, 20_000)),
        (5, prose(5, 5)),
        (None, "nameless"),
    ]
    pieces = split_into_pieces(
        documents(spark, rows),
        Encoding.from_file(VOCABULARY_FILE, end_id=2, by_word=True),
        window=64,
    )
    actual = Counter()
    for sequence in assemble_sequences(
        pack_pieces(pieces, window=64, sizes=16), pad_id=9, window=64
    ).collect():
        ids, num_tokens = np.frombuffer(sequence.ids, ID).tolist(), sum(
            piece.length for piece in sequence.pieces
        )
        assert ids[num_tokens:] == [9] * (64 - num_tokens)
        actual.update(
            (p.doc_id, p.start, *ids[p.offset : p.offset + p.length])
            for p in sequence.pieces
        )
    encoded = [(doc_id, reference_token_ids(text, 2)) for doc_id, text in rows]
    assert actual == Counter(
        (i, start, *ids[start : start + 64])
        for i, ids in encoded
        for start in range(0, len(ids), 64)
    )


def test_packing_is_independent_of_partitioning_and_preserves_extra_columns(spark):
    pieces = spark.range(200).selectExpr(
        "id AS doc_id",
        "0 AS start",
        "id % 7 + 1 AS length",
        "'x' AS rank",
        "'y' AS offset",
    )
    single_partition_rows, multi_partition_rows = (
        collect_sorted_rows(pack_pieces(pieces.repartition(num_partitions), window=16))
        for num_partitions in (1, 5)
    )
    assert single_partition_rows == multi_partition_rows and {
        row[3] for row in single_partition_rows
    } == {"x"}


def test_handles_empty_input_and_rejects_invalid_lengths(spark):
    assert (
        pack_pieces(
            split_into_pieces(
                documents(spark, []), Encoding.from_file(VOCABULARY_FILE, end_id=2)
            )
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(spark.createDataFrame([(1, 0, 5000), (2, 0, None)], PIECES_SCHEMA))


def test_packed_sample_corpus_matches_reference_tokenizer(spark, larger_shop):
    ids_by_doc = {
        doc_id: reference_token_ids(text, 2)
        for doc_id, text in read_sample_rows(larger_shop, "documents", "doc_id", "text")
    }
    end_offsets = defaultdict(int)
    for piece in packed_documents(spark, larger_shop).orderBy("offset").collect():
        token_ids = ids_by_doc[piece.doc_id]
        assert (piece.doc_tokens, piece.offset) == (
            len(token_ids),
            end_offsets[piece.sequence_id],
        )
        assert piece.ids_crc32 == zlib.crc32(
            np.array(token_ids[piece.start : piece.start + piece.length], ID)
        )
        end_offsets[piece.sequence_id] += piece.length
    assert max(end_offsets.values()) <= 4096 and sum(end_offsets.values()) == sum(
        map(len, ids_by_doc.values())
    ) > 0.99 * 4096 * len(end_offsets)
