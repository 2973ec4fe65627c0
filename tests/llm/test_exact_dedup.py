"""Test exact deduplication against pure-Python and SQL reference implementations."""

import hashlib
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.support import documents, query_duckdb, prose
from tests.support import sort_rows, get_physical_plan, collect_sorted_rows
from tillworks.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tillworks.llm.queries import document_copies
from tillworks.llm.statements import DOCUMENT_DUPLICATES_SQL

LONG_TEXT = prose(1, 200_000)
EDGE_CASE_ROWS = [
    *[(1, "a b"), (2, "a  b"), (3, "a\x0b\rb"), (4, "A b"), (5, "a\u00a0b")],
    *[(6, None), (7, ""), (8, " \n")],
    *[(9, LONG_TEXT), (10, LONG_TEXT + "."), (11, LONG_TEXT + " ")],
    *[(12, "twice"), (12, "twice"), (12, "same id")],
    *[(None, "nameless"), (13, "nameless"), (None, "alone")],
]


def reference_exact_duplicates(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub("[ \t-\r]", "", text or "")].append(
            (-len(text or ""), doc_id is None, doc_id)
        )
    return sort_rows(
        (
            member[2],
            min(members)[2],
            len(members),
            rank == 0,
            hashlib.sha256(normalized_text.encode()).hexdigest(),
        )
        for normalized_text, members in groups.items()
        for rank, member in enumerate(sorted(members))
    )


def test_edge_case_rows_match_reference_without_python_udfs(spark):
    result_df = find_exact_duplicates(documents(spark, EDGE_CASE_ROWS))
    assert collect_sorted_rows(result_df) == reference_exact_duplicates(EDGE_CASE_ROWS)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result_df))


@pytest.mark.parametrize("levels", [1, 3])
def test_deep_tree_with_skewed_text_matches_reference(spark, levels):
    rng = random.Random(2)
    rows = [
        (i, ("hot" if i % 3 else str(rng.randrange(90))) + " " * rng.randrange(3))
        for i in range(600)
    ]
    result_df = find_exact_duplicates(
        documents(spark, rows).repartition(11), levels_per_round=levels, run_entries=40
    )
    assert collect_sorted_rows(result_df) == reference_exact_duplicates(rows)


def test_hash_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(
        "tillworks.llm.exact_dedup._digest", lambda text: F.lit(bytes(32))
    )
    result_df = find_exact_duplicates(
        documents(spark, [(1, "ab"), (2, "ba"), (3, "a b")])
    )
    assert collect_sorted_rows(result_df, "doc_id", "keep_id") == [
        (1, 3),
        (2, 2),
        (3, 3),
    ]


def test_drop_duplicates_keeps_one_row_per_group_with_all_columns(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [
        (doc_id,) for doc_id in (2, 4, 5, 8, 10, 11, 12, 12, 13, None)
    ]


def test_handles_empty_input(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, larger_shop):
    assert collect_sorted_rows(document_copies(spark, larger_shop)) == sort_rows(
        query_duckdb(larger_shop, "documents", DOCUMENT_DUPLICATES_SQL)
    )
