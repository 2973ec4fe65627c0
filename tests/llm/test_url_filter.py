"""Tests for URL filtering with token-indexed rules."""

import re

import pytest

from tests.llm.support import query_duckdb, pages
from tests.support import sort_rows, get_physical_plan, collect_sorted_rows
from tillworks.llm.queries import page_verdicts
from tillworks.llm.statements import PAGE_VERDICTS_SQL
from tillworks.llm.url_filter import RULE_SCHEMA, index_rules, classify_urls
from tillworks.session import create_local_dataframe

HOSTS = [
    "org",
    "example.org",
    "A.B.Example.ORG",
    "myexample.org",
    "example.org:80",
    "x.com",
    "É.com",
    "big-casino.com",
    "occasino.net",
    "",
]
PATHS = [
    "",
    "/",
    "/es/",
    "/es",
    "/ES/a",
    "/en/1",
    "/en/19?x=/es/",
    "/fr/#/de/",
    "/de/\n",
    "?/de/",
    "/a.exe",
    "/a.exec",
    "/r?u=b://c.org/",
]


def rules(spark, *rows):
    return create_local_dataframe(spark, rows, RULE_SCHEMA)


def test_page_verdicts_match_reference_sql(spark, tmp_path, larger_shop):
    urls = [f"https://{host}{path}" for host in HOSTS for path in PATHS]
    urls += [None, "", "example.org/es/", "x://example.org/es/" + "long/" * 50_000]
    pages_df = pages(spark, [(i, url, None) for i, url in enumerate(urls)])
    pages_df.select("page_id", "url").toPandas().to_parquet(tmp_path / "pages.parquet")
    for data_dir in (str(tmp_path), larger_shop):
        verdicts_df = page_verdicts(spark, data_dir)
        assert collect_sorted_rows(verdicts_df) == sort_rows(
            query_duckdb(data_dir, "pages", PAGE_VERDICTS_SQL)
        )
    assert not re.search(
        "Python|Arrow|Pandas|NestedLoop|Cartesian", get_physical_plan(verdicts_df)
    )


def test_rule_precedence_is_priority_then_length_then_block(spark):
    rules_df = rules(
        spark,
        *[("a.net/x/long", "block", 0), ("a.net/", "allow", 1)],
        *[("b.net/x*", "allow", 0), ("B.net/*y", "block", 0)],
        *[("*.c.net/(1)+", "allow", None), (None, "allow", 9), ("net/", None, 9)],
    )
    urls = [
        (1, "//a://a.net/x/long"),
        (2, "h://b.net/xy"),
        (2, "h://b.net/xy"),
        (None, "h://w.c.net/(1)+"),
        (4, "h://c.net/11"),
    ]
    classified_df = classify_urls(
        pages(spark, [(*row, None) for row in urls]), rules_df, default="review"
    )
    assert collect_sorted_rows(classified_df, "page_id", "verdict") == [
        (1, "allow"),
        (2, "block"),
        (2, "block"),
        (4, "review"),
        (None, "allow"),
    ]


def test_indexes_rule_by_rarest_complete_token(spark):
    tokens_df = create_local_dataframe(
        spark,
        [("org",)] * 9 + [("example",)] * 5 + [("/en",)] * 7 + [("/es",)],
        "token string",
    )
    rules_df = rules(
        spark,
        ("example.org/es/", "block", 0),
        ("example.org/en/1", "block", 0),
        ("sho*.org/", "block", 0),
    )
    indexed_rules = collect_sorted_rows(
        index_rules(rules_df, tokens_df), "pattern", "token"
    )
    assert indexed_rules == [
        ("example.org/en/1", "example"),
        ("example.org/es/", "/es"),
        ("sho*.org/", "org"),
    ]


def test_rejects_rule_without_complete_token(spark):
    with pytest.raises(ValueError, match="no whole token"):
        classify_urls(pages(spark, []), rules(spark, ("*casino*", "block", 0)))


def test_empty_pages_or_rules(spark):
    assert (
        classify_urls(pages(spark, []), rules(spark, ("org/", "block", 0))).collect()
        == []
    )
    assert collect_sorted_rows(
        classify_urls(pages(spark, [(1, "h://a.org/", None)]), rules(spark)), "verdict"
    ) == [("allow",)]
