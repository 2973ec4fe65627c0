"""Test HTML tokenization on synthetic markup, both well-formed and deliberately malformed."""

import time

import pytest

from tillworks.llm.html_text import extract_page_text
from tillworks.llm.markup import Tag, tokenize_html


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        (
            "<!DOCTYPE html><?x?><P>a &lt; b < c</P >",
            [Tag("p", {}), "a < b < c", Tag("p")],
        ),
        (
            "<a HREF=/x/ title = '>' id=\"it's\" b>",
            [Tag("a", {"href": "/x/", "title": ">", "id": "it's", "b": ""})],
        ),
        (
            "<a href=/x/>y<svg/>",
            [Tag("a", {"href": "/x/"}), "y", Tag("svg", {}), Tag("svg")],
        ),
        (
            "<script>a<b;'</p>'</SCRIPT>c",
            [Tag("script", {}), "a<b;'</p>'", Tag("script"), "c"],
        ),
        ("a<!-- <p> -->b<!-->c<![if x]>d<!-- never closed <p>e", ["a", "b", "c", "d"]),
    ],
)
def test_tokenizes_tags_and_text(html, expected):
    assert [token for token in tokenize_html(html) if token] == expected


@pytest.mark.parametrize(
    "fragment",
    ["<", "<a ", "<a b='", "<a b= ", "<!--", "</", "&#", "<script>", "<b><p></b>"],
)
def test_pathological_markup_parses_within_time_limit(fragment):
    start_time = time.process_time()
    extract_page_text(fragment * 50_000)
    assert time.process_time() - start_time < 10
