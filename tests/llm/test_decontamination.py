"""Test contamination detection on synthetic documents, and local alignment against a Smith-Waterman reference."""

import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import documents, replace_random_words, prose, read_sample_rows
from tests.support import collect_sorted_rows
from tillworks.llm.alignment import align, can_reach_score
from tillworks.llm.decontamination import ContaminationScan, MatchThresholds
from tillworks.llm.queries import document_contamination
from tillworks.session import create_local_dataframe

TEMPLATE = "which of the following is true"
BENCHMARK_ITEMS = [(i, f"{TEMPLATE} {prose(f'item {i}', 34)}") for i in range(20)]
WORD_LISTS = st.lists(st.integers(0, 3), max_size=25)


def benchmark(spark, items):
    return create_local_dataframe(spark, items, "item_id long, text string")


def reference_alignment_score(a, b):
    table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            table[i + 1][j + 1] = max(
                0,
                table[i][j] + (2 if x == y else -1),
                table[i][j + 1] - 1,
                table[i + 1][j] - 1,
            )
    return max(map(max, table))


def split_words(text):
    return re.findall(r"[^\W_]+", text.lower())


def brute_force_matches(rows, items):
    return [
        (i, j, score / (2 * len(item)))
        for i, text in rows
        for j, item in ((j, split_words(item)) for j, item in items)
        if (score := reference_alignment_score(item, split_words(text)))
        >= MatchThresholds().needed_score(len(item))
    ]


@given(WORD_LISTS, WORD_LISTS)
def test_alignment_score_matches_reference(item, passage):
    score, start, stop = align(np.array(item), np.array(passage))
    assert (
        score
        == reference_alignment_score(item, passage)
        == reference_alignment_score(item, passage[start:stop])
    )


@given(WORD_LISTS, WORD_LISTS)
def test_score_prefilter_has_no_false_negatives(item, passage):
    assert can_reach_score(
        np.array(item), np.array(passage), reference_alignment_score(item, passage)
    )


def test_edited_copy_scores_match_brute_force_alignment(spark):
    words = [text.split() for _, text in BENCHMARK_ITEMS]
    snippets = [
        BENCHMARK_ITEMS[0][1],
        ",\n".join(words[1]).upper(),
        replace_random_words(BENCHMARK_ITEMS[2][1], 1, 12),
        " ".join(word if i % 4 else "other" for i, word in enumerate(words[3])),
        " ".join(
            f"{word} indeed" if i % 5 == 0 else word
            for i, word in enumerate(words[4])
            if i % 7
        ),
        " ".join(words[5][20:] + words[5][:20]),
        " ".join(words[6][10:16]),
        TEMPLATE,
    ]
    rows = [
        (i, f"{prose(i, 250)} {snippet} {prose(-i - 1, 30)}")
        for i, snippet in enumerate(snippets)
    ]
    scan = ContaminationScan(documents(spark, rows), benchmark(spark, BENCHMARK_ITEMS))
    scores = {
        (i, j): reference_alignment_score(split_words(item), split_words(text))
        for i, text in rows
        for j, item in BENCHMARK_ITEMS
    }
    expected = [
        (*pair, score / 80)
        for pair, score in scores.items()
        if score >= MatchThresholds().needed_score(40)
    ]
    assert [pair[:2] for pair in expected] == [(i, i) for i in range(6)]
    assert (
        collect_sorted_rows(
            scan.per_document().filter("contaminated"),
            "doc_id",
            "item_id",
            "similarity",
        )
        == expected
    )
    assert collect_sorted_rows(
        scan.matches().filter("doc_id = 0"), "start_word", "end_word"
    ) == [(250, 290)]


def test_detects_copies_with_no_intact_trigram(spark):
    words = [text.split() for _, text in BENCHMARK_ITEMS]
    snippets = [
        " ".join("other" if i % 3 == 2 else word for i, word in enumerate(words[0])),
        " ".join(word for i, word in enumerate(words[1]) if i % 3),
        " ".join(
            f"{word} indeed" if i % 2 else word for i, word in enumerate(words[2])
        ),
    ]
    rows = [
        (i, f"{prose(i, 250)} {snippet} {prose(-i - 1, 30)}")
        for i, snippet in enumerate(snippets)
    ]
    result_df = ContaminationScan(
        documents(spark, rows), benchmark(spark, BENCHMARK_ITEMS)
    ).per_document()
    expected = [
        (i, i, reference_alignment_score(words[i], split_words(text)) / 80)
        for i, text in rows
    ]
    assert collect_sorted_rows(result_df, "doc_id", "item_id", "similarity") == expected


@pytest.mark.parametrize("variants", [16, 17, 300])
def test_detects_all_near_identical_items(spark, variants):
    # The question and its edited copies are synthetic test data.
    words = [f"term{i}" for i in range(39)]
    question = " ".join([*words[:20], "{}", *words[20:]])
    items = [(i, question.format(i)) for i in range(variants)]
    snippets = [
        question.format(9999),
        question.format(3),
        " ".join(words[:15]),
        " ".join(word if i % 3 else "other" for i, word in enumerate(words)),
        " ".join(words[:6]),
    ]
    rows = [
        (i, f"{prose(i, 40)} {snippet} {prose(-i - 1, 10)}")
        for i, snippet in enumerate(snippets)
    ]
    scan = ContaminationScan(documents(spark, rows), benchmark(spark, items))
    expected = brute_force_matches(rows, items)
    assert len(expected) == 4 * variants
    assert (
        collect_sorted_rows(scan.matches(), "doc_id", "item_id", "similarity")
        == expected
    )
    assert collect_sorted_rows(scan.clean_documents(), "doc_id") == [(4,)]


def test_detects_shared_span_of_frequent_words(spark):
    # Synthetic data: the first document makes the shared words frequent without containing the shared span.
    shared_words = [f"common{i}" for i in range(13)]
    items = [
        (i, " ".join([*shared_words, *(f"own{i}x{j}" for j in range(27))]))
        for i in range(17)
    ]
    rows = [
        (0, " ".join(word for word in shared_words for _ in range(400))),
        (1, " ".join(shared_words)),
    ]
    matches_df = ContaminationScan(
        documents(spark, rows), benchmark(spark, items)
    ).matches()
    expected = brute_force_matches(rows, items)
    assert (
        len(expected) == 17
        and collect_sorted_rows(matches_df, "doc_id", "item_id", "similarity")
        == expected
    )


@pytest.mark.parametrize("filter_slots", [1 << 24, 2])
def test_handles_edge_case_rows_and_skewed_item(spark, monkeypatch, filter_slots):
    monkeypatch.setattr("tillworks.llm.decontamination.MAX_FILTER_SLOTS", filter_slots)
    first_item = BENCHMARK_ITEMS[0][1]
    second_item = BENCHMARK_ITEMS[1][1]
    rows = [
        (1, None),
        (2, ""),
        (3, "yes"),
        (4, f"{prose(4, 60_000)} {second_item} {first_item}"),
        (5, first_item),
        (5, first_item),
        (5, "clean"),
    ]
    rows += [(None, second_item), (None, "clean too")] + [
        (i, f"{prose(i, 3)} {first_item}") for i in range(10, 300)
    ]
    docs = documents(spark, rows)
    scan = ContaminationScan(
        docs,
        benchmark(
            spark,
            [
                (0, first_item),
                (0, first_item),
                (1, second_item),
                (2, None),
                (3, ""),
                (None, "yes"),
            ],
        ),
    )
    no_match = (False, 0, None, 0.0)
    actual = collect_sorted_rows(scan.per_document())
    assert actual[:7] == [
        (1, *no_match),
        (2, *no_match),
        (3, *no_match),
        (4, True, 2, 0, 1.0),
        (5, *no_match),
        *[(5, True, 1, 0, 1.0)] * 2,
    ]
    assert actual[7:] == [
        *((i, True, 1, 0, 1.0) for i in range(10, 300)),
        (None, *no_match),
        (None, True, 1, 1, 1.0),
    ]
    clean_df = scan.clean_documents()
    assert clean_df.columns == docs.columns
    assert collect_sorted_rows(clean_df, "doc_id", "text") == [
        *rows[:3],
        (5, "clean"),
        (None, "clean too"),
    ]


def test_handles_empty_documents_or_benchmark(spark):
    assert (
        ContaminationScan(documents(spark, []), benchmark(spark, BENCHMARK_ITEMS))
        .per_document()
        .collect()
        == []
    )
    assert ContaminationScan(
        documents(spark, BENCHMARK_ITEMS), benchmark(spark, [])
    ).clean_documents().count() == len(BENCHMARK_ITEMS)


def test_sample_corpus_matches_substring_search(spark, larger_shop):
    items = [
        " ".join(split_words(text))
        for (text,) in read_sample_rows(larger_shop, "benchmark", "text")
    ]
    texts = {
        i: " ".join(split_words(text))
        for i, text in read_sample_rows(larger_shop, "documents", "doc_id", "text")
    }
    expected = [
        (i, any(item in text for item in items)) for i, text in sorted(texts.items())
    ]
    assert (
        collect_sorted_rows(
            document_contamination(spark, larger_shop), "doc_id", "contaminated"
        )
        == expected
    )
