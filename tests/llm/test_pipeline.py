"""Test that each corpus pipeline stage removes exactly the rows it is expected to filter out."""

import pytest

import corpus_pipeline
from tests.llm.support import (
    documents,
    replace_random_words,
    reference_token_ids,
    prose,
)
from tests.support import collect_sorted_rows
from tillworks.scratch import checkpointed
from tillworks.session import create_local_dataframe

SCHEMA = "doc_id long, text string, lang string, source string"
BENCHMARK_ITEM = prose("item", 30)


@pytest.fixture
def location(spark, tmp_path):
    create_local_dataframe(
        spark, [(0, BENCHMARK_ITEM)], "item_id long, text string"
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_drops_only_expected_rows(spark, location):
    clean_texts = {
        **{i: prose(i, 150) for i in range(10)},
        10: prose(10, 30_000),
        None: prose(11, 50),
    }
    dropped_by_stage = {
        "language_id": {20: None, 21: "", 22: "12 34", 23: "совсем другой язык"},
        "exact_dedup": {30: clean_texts[0], 31: clean_texts[1].replace(" ", "", 3)},
        "near_dedup": {
            40: replace_random_words(clean_texts[2], 1, 1),
            41: clean_texts[3].upper(),
        },
        "decontamination": {
            50: f"{prose(50, 100)} {replace_random_words(BENCHMARK_ITEM, 1, 3)}"
        },
    }
    remaining = clean_texts | {
        i: text for texts in dropped_by_stage.values() for i, text in texts.items()
    }
    rows = [
        (i, text, "north" if i in clean_texts else None, None)
        for i, text in remaining.items()
    ]
    docs = source_df = documents(spark, [*rows, rows[5]], SCHEMA)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = checkpointed(stage(spark, docs, location))
        remaining = {
            i: text for i, text in remaining.items() if i not in dropped_by_stage[name]
        }
        assert (
            docs.columns == source_df.columns
            and dict(collect_sorted_rows(docs, "doc_id", "text")) == remaining
        )
    token_counts_df = (
        corpus_pipeline.packing(spark, docs, location).groupBy("doc_id").sum("length")
    )
    assert dict(token_counts_df.collect()) == {
        i: len(reference_token_ids(text, 2)) for i, text in clean_texts.items()
    }


def test_handles_empty_input(spark, location):
    documents(spark, [], SCHEMA).write.parquet(f"{location}/documents.parquet")
    assert corpus_pipeline.run(spark, location).collect() == []
