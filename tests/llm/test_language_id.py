"""Test language mixture estimation on synthetic languages, and held-out accuracy on the sample corpus."""

import zlib

import pytest

from tests.llm.support import documents, prose, read_sample_rows
from tests.support import collect_sorted_rows
from tillworks.llm.language_id import (
    fit_language_model,
    identify_languages,
    filter_known_languages,
)
from tillworks.llm.queries import document_languages

ALPHABETS = {"north": "abcdefgh", "south": "efghijkl", "east": "äöüklmno"}
LABELLED_SCHEMA = "text string, lang string"


def generate_language_text(lang, num_words, seed=99):
    return prose(seed, num_words, ALPHABETS[lang])


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_language_text(lang, 2000, seed), lang)
        for lang in ALPHABETS
        for seed in range(3)
    ]
    return fit_language_model(
        documents(
            spark,
            [*rows, (None, "west"), ("12", "west"), ("abc", None)],
            LABELLED_SCHEMA,
        )
    )


def test_identifies_languages_and_mixture_proportions(spark, model):
    texts = [
        generate_language_text("north", 700)
        + " "
        + generate_language_text("east", 300),
        " ".join(
            [
                generate_language_text("north", 200),
                generate_language_text("south", 500),
                generate_language_text("east", 300),
            ]
        ),
        generate_language_text("south", 1000) + " " + generate_language_text("east", 1),
        generate_language_text("north", 5_000)
        + " "
        + generate_language_text("south", 95_000).upper(),
    ]
    predictions = (
        identify_languages(documents(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    )
    expected = [
        {"north": 0.7, "east": 0.3},
        {"south": 0.5, "east": 0.3, "north": 0.2},
        {"south": 1},
        {"south": 0.95, "north": 0.05},
    ]
    for row, proportions in zip(predictions, expected, strict=True):
        assert [component.lang for component in row.mixture] == list(
            proportions
        ) and row.lang_pred == next(iter(proportions))
        assert dict(row.mixture) == pytest.approx(proportions, abs=0.03)
        assert row.score == pytest.approx(max(proportions.values()), abs=0.03)


def test_handles_edge_case_rows(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + \u0301 3"),
        (4, "это совсем другой язык"),
        (5, "abba cab"),
        (5, "abba cab"),
        (None, "möö,1"),
    ]
    docs = documents(spark, rows)
    predictions = collect_sorted_rows(
        identify_languages(docs, model), "doc_id", "lang_pred", "score"
    )
    assert model.languages == ("east", "north", "south")
    assert predictions[:3] == [(1, "und", 0), (2, "und", 0), (3, "und", 0)]
    assert predictions[3][1] in model.languages and predictions[3][2] == 0
    assert [row[:2] for row in predictions[4:]] == [
        (5, "north"),
        (5, "north"),
        (None, "east"),
    ]
    filtered_df = filter_known_languages(docs, model)
    assert filtered_df.columns == docs.columns and collect_sorted_rows(
        filtered_df, "doc_id"
    ) == [(5,), (5,), (None,)]


def test_handles_empty_input_and_empty_training_set(spark, model):
    assert identify_languages(documents(spark, []), model).collect() == []
    empty_model = fit_language_model(documents(spark, [], LABELLED_SCHEMA))
    docs = documents(spark, [(1, "abc"), (2, "1"), (3, None)])
    assert set(
        collect_sorted_rows(identify_languages(docs, empty_model), "lang_pred", "score")
    ) == {("und", 0)}
    assert collect_sorted_rows(filter_known_languages(docs, empty_model), "doc_id") == [
        (1,)
    ]


def test_held_out_accuracy(spark, larger_shop):
    labels = dict(read_sample_rows(larger_shop, "documents", "doc_id", "lang"))
    predictions = document_languages(spark, larger_shop).collect()
    assert len(predictions) == len(labels) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in predictions
    )
    is_correct = [
        row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [
        (
            i,
            generate_language_text("north", 20, i),
            "leak" if zlib.crc32(str(i).encode()) % 3 == 1 else "north",
        )
        for i in range(12)
    ]
    documents(spark, rows, f"doc_id long, {LABELLED_SCHEMA}").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert set(
        collect_sorted_rows(document_languages(spark, str(tmp_path)), "lang_pred")
    ) == {("north",)}
