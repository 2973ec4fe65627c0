"""Round-trip tests for grammar compression and token shard files."""

import zlib
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import documents, reference_token_ids, prose, read_sample_rows
from tests.support import collect_sorted_rows
from tillworks.llm.files import open_file
from tillworks.llm.grammar import MIN_PAIR_FREQUENCY, compress
from tillworks.llm.queries import VOCABULARY_FILE, stored_token_ids
from tillworks.llm.token_shards import (
    ShardReader,
    read_token_shards,
    write_token_shards,
)
from tillworks.llm.tokens import ID, Encoding


@pytest.fixture(scope="module")
def encoding():
    return Encoding.from_file(VOCABULARY_FILE, end_id=1, by_word=True)


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 0, 0, 1, 2, 65_535, 2**30]), max_size=60),
    st.integers(1, 30),
    st.data(),
)
def test_any_span_expands_to_original_ids(phrase, repeats, data):
    ids = np.array(phrase * repeats, ID)
    grammar, symbols = compress(ids)
    start, stop = sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))
    assert grammar.expand(symbols, 0, len(ids)).tolist() == ids.tolist()
    assert grammar.expand(symbols, start, stop).tolist() == ids[start:stop].tolist()


def test_nested_rules_store_expanded_lengths():
    grammar, symbols = compress(np.tile(np.arange(8), 1000))
    assert len(symbols) < 20 and grammar.lengths.max() >= 1024
    assert (grammar.lengths == grammar.lengths_of(grammar.rules).sum(axis=1)).all()


@given(st.lists(st.integers(0, 3), max_size=200), st.integers(1, 12))
def test_compression_replaces_all_frequent_pairs(phrase, repeats):
    ids = np.array([*phrase * repeats, *range(4, 2000)], ID)
    grammar, symbols = compress(ids)
    text = "".join(map(chr, symbols))
    assert max(text.count(a + b) for a, b in set(pairwise(text))) < MIN_PAIR_FREQUENCY
    assert np.array_equal(grammar.expand(symbols, 0, len(ids)), ids)


@pytest.mark.parametrize(
    "passage", [np.arange(500), np.random.default_rng(0).permutation(500)]
)
def test_sparsely_repeated_passage_compresses_to_one_symbol(passage):
    fillers = np.arange(500, 120_500).reshape(6, -1)
    ids = np.concatenate([part for filler in fillers for part in (filler, passage)])
    grammar, symbols = compress(ids)
    assert len(symbols) == fillers.size + len(fillers)
    assert np.array_equal(grammar.expand(symbols, 0, len(ids)), ids)


def test_edge_case_rows_round_trip_in_doc_id_order(spark, encoding, tmp_path):
    rows = [
        (None, "nameless"),
        (-5, None),
        (0, ""),
        (1, "twice"),
        (1, "twice"),
        (2, prose(2, 50) * 2000),
    ]
    rows += [(i, prose(i % 9, 40)) for i in range(3, 60)] + [(2**62, "last")]
    output_dir = tmp_path / "with space%20"
    manifest = write_token_shards(
        documents(spark, rows[::-1]), encoding, str(output_dir), shard_tokens=1000
    ).collect()
    # Simulate a partial shard file left behind by a lost executor.
    (output_dir / "shard-000000-00000-lost.repair").write_bytes(b"half a shard")
    actual = read_token_shards(spark, str(output_dir)).orderBy("start").collect()
    expected = [reference_token_ids(text, 1) for _, text in rows]
    assert [row.doc_id for row in actual] == [doc_id for doc_id, _ in rows] and len(
        manifest
    ) > 5
    assert [np.frombuffer(row.ids, ID).tolist() for row in actual] == expected
    assert [row.start + row.n_tokens for row in actual] == np.cumsum(
        [len(ids) for ids in expected]
    ).tolist()

    largest_shard = max(manifest, key=lambda shard: shard.tokens)
    shard_token_ids = np.concatenate(expected)[
        largest_shard.start : largest_shard.start + largest_shard.tokens
    ]
    assert largest_shard.bytes < largest_shard.tokens / 10
    with open_file(str(output_dir / largest_shard.file)) as file:
        assert (
            ShardReader(file).ids(70_001, 70_050).tolist()
            == shard_token_ids[70_001:70_050].tolist()
        )
    with pytest.raises(FileExistsError):
        write_token_shards(documents(spark, rows), encoding, str(output_dir))


def test_reads_spans_across_block_boundaries(spark, encoding, tmp_path):
    text = prose(1, 10_000)
    [entry], ids = write_token_shards(
        documents(spark, [(1, text)]), encoding, str(tmp_path)
    ).collect(), reference_token_ids(text, 1)
    with open_file(str(tmp_path / entry.file)) as file:
        reader = ShardReader(file)
        assert all(
            reader.ids(start, start + 3000).tolist() == ids[start : start + 3000]
            for start in range(0, len(ids) + 999, 999)
        )


def test_empty_input(spark, encoding, tmp_path):
    assert (
        write_token_shards(documents(spark, []), encoding, str(tmp_path)).collect()
        == []
    )
    assert read_token_shards(spark, str(tmp_path)).collect() == []


def test_sample_corpus_matches_reference(spark, sample_shop):
    expected, start = [], 0
    for doc_id, text in sorted(
        read_sample_rows(sample_shop, "documents", "doc_id", "text")
    ):
        ids = np.array(reference_token_ids(text, 1), ID)
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert collect_sorted_rows(stored_token_ids(spark, sample_shop)) == expected
