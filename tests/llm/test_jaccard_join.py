"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import documents, replace_random_words, prose, read_sample_rows
from tests.support import sort_rows, collect_sorted_rows, reference_connected_components
from tillworks.llm import bitmap_tiles, jaccard_join
from tillworks.llm.exchange import Exchange
from tillworks.llm.jaccard_join import JaccardJoin
from tillworks.llm.queries import near_copy_groups


def reference_shingles(text, n=5):
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[i : i + n])
        for i in range(max(len(words) - n + 1, min(len(words), 1)))
    )


def brute_force_similar_pairs(rows, n=5, threshold_percent=80):
    shingle_sets = [(doc_id, reference_shingles(text, n)) for doc_id, text in rows]
    overlaps = (
        (i, j, len(a & b), len(a) + len(b))
        for (i, a), (j, b) in combinations(shingle_sets, 2)
    )
    return [
        (i, j)
        for i, j, shared, total in overlaps
        if shared and 100 * shared >= threshold_percent * (total - shared)
    ]


def brute_force_clusters(rows, n=5, threshold_percent=80):
    labels = reference_connected_components(
        brute_force_similar_pairs(rows, n, threshold_percent)
    )
    return sort_rows(
        (doc_id, len(reference_shingles(text, n)), labels.get(doc_id, doc_id))
        for doc_id, text in rows
    )


def make_near_duplicate_corpus():
    """Build edit chains and growing prefixes near the threshold, short texts sharing a passage, and duplicates."""
    rng = random.Random(1)
    passage = prose("passage", 60)
    texts = []
    for seed in range(8):
        versions = [prose(seed, rng.choice([30, 90, 260]))]
        for step in range(14):
            versions.append(
                replace_random_words(
                    rng.choice(versions), f"{seed} {step}", rng.randrange(4)
                )
            )
        texts += versions
    texts += [
        " ".join(prose("excerpt", 400).split()[:length])
        for length in (8, 9, 10, 44, 54, 67, 84, 104, 130, 162, 400)
    ]
    texts += [f"{passage} {prose(f'tail {i}', i % 20)}" for i in range(40)]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(("n", "percent"), [(5, 80), (2, 55)])
def test_clusters_and_pairs_match_brute_force_with_small_tiles(
    spark, monkeypatch, n, percent
):
    monkeypatch.setattr(bitmap_tiles, "TILE_SIDE", 6)
    monkeypatch.setattr(
        Exchange,
        "sized_for",
        lambda entries, fields: Exchange(fields, (2, 4, 5), tasks=3),
    )
    rows = make_near_duplicate_corpus()
    join = JaccardJoin(documents(spark, rows), shingle_words=n, threshold=percent / 100)
    assert collect_sorted_rows(join.groups()) == brute_force_clusters(rows, n, percent)
    representatives = dict(join.representatives().collect())
    expected_edges = {
        frozenset([representatives[a], representatives[b]])
        for a, b in brute_force_similar_pairs(rows, n, percent)
        if representatives[a] != representatives[b]
    }
    assert sorted(
        map(sorted, collect_sorted_rows(join.pairs(), "a_id", "b_id"))
    ) == sorted(map(sorted, expected_edges))


def test_edge_count_is_linear_in_cluster_size(spark, monkeypatch):
    edge_counts = []

    def spy_similar_members(*args):
        edges_df = bitmap_tiles.similar_members(*args)
        edge_counts.append(edges_df.count())
        return edges_df

    monkeypatch.setattr(jaccard_join, "similar_members", spy_similar_members)
    rows = [(i, replace_random_words(prose(0, 200), i, 1)) for i in range(600)]
    assert set(
        collect_sorted_rows(
            JaccardJoin(documents(spark, rows)).groups(), "component_id"
        )
    ) == {(0,)}
    assert sum(edge_counts) < 3 * len(rows)


def test_skips_comparison_of_texts_sharing_only_a_long_passage(spark, monkeypatch):
    monkeypatch.setattr(bitmap_tiles, "_tiles", None)
    rows = [(i, f"{prose('passage', 104)} {prose(i, 18)}") for i in range(300)]
    assert collect_sorted_rows(JaccardJoin(documents(spark, rows)).groups()) == [
        (i, 118, i) for i in range(300)
    ]


def test_handles_edge_case_rows(spark):
    long_text = prose(1, 100_000)
    rows = [
        (1, None),
        (2, None),
        (3, " \t"),
        (4, "Two words"),
        (5, "two\x0bWORDS "),
        (6, "É"),
        (7, "é"),
        (8, "a a a a a a a"),
    ]
    rows += [
        (9, long_text),
        (10, replace_random_words(long_text, 1, 900)),
        (11, "twice"),
        (11, "twice"),
        (11, "other"),
        (None, "two words"),
        (None, "alone"),
    ]
    docs = documents(spark, rows)
    join = JaccardJoin(docs)
    assert collect_sorted_rows(join.groups()) == [
        *[
            (1, 0, 1),
            (2, 0, 2),
            (3, 0, 3),
            (4, 1, 4),
            (5, 1, 4),
            (6, 1, 6),
            (7, 1, 7),
            (8, 1, 8),
        ],
        *[
            (9, 99_996, 9),
            (10, 99_996, 9),
            *[(11, 1, 11)] * 3,
            (None, 1, 4),
            (None, 1, None),
        ],
    ]
    deduplicated_df = join.survivors()
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [
        (doc_id,) for doc_id in (1, 2, 3, 4, 6, 7, 8, 9, 11, 11, None)
    ]


def test_handles_empty_input(spark):
    assert JaccardJoin(documents(spark, [])).groups().collect() == []


@given(*[st.sets(st.integers(0, 500), min_size=32, max_size=63)] * 2)
def test_signature_hamming_distance_never_exceeds_symmetric_difference(a, b):
    signature_a, signature_b = (
        np.frombuffer(
            bitmap_tiles.signature(np.array(list(hashes), np.uint64)), np.uint8
        )
        for hashes in (a, b)
    )
    assert np.bitwise_count(signature_a ^ signature_b).sum() <= len(a ^ b)


def test_exchange_step_count_grows_with_entry_count():
    assert [
        Exchange.sized_for(entries, 3).steps for entries in (0, 10**10, 2 * 10**13)
    ] == [(8,), (7, 14), (9, 17, 25)]


def test_sample_corpus_matches_brute_force(spark, larger_shop):
    rows = read_sample_rows(larger_shop, "documents", "doc_id", "text")
    assert collect_sorted_rows(
        near_copy_groups(spark, larger_shop)
    ) == brute_force_clusters(rows)
