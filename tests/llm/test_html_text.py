"""Test main-text extraction and boilerplate removal on hand-written HTML pages."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import pages, read_sample_rows
from tests.support import collect_sorted_rows
from tillworks.llm.html_text import extract_main_text, extract_page_text
from tillworks.llm.queries import page_texts

# The article and its reader comments are synthetic test data.
FIRST_PARAGRAPH = "The mill stood by the river, grey and tall, for two hundred years."
SECOND_PARAGRAPH = "Then, one spring, the water rose and carried the wheel away."
BOILERPLATE_TEXT = (
    "Well, I never, what a story, thanks so much for sharing it, truly, I mean it. " * 5
)
ARTICLE_HTML = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
NAV_LINKS_HTML = "".join(
    f'<li><a href="/{i}">Another story that you might, perhaps, like</a></li>'
    for i in range(9)
)
COMMENT_HTML = '<div><a href="/kim">Kim</a><p>What a story, and so well told.</p></div>'
LAYOUTS = {
    "semantic": f"<header>{BOILERPLATE_TEXT}</header><nav>{NAV_LINKS_HTML}</nav><article>{ARTICLE_HTML}</article><aside>{BOILERPLATE_TEXT}</aside>",
    "named": f'<div id="leftSidebar"><p>{BOILERPLATE_TEXT}</div><div>{ARTICLE_HTML}</div><div class="cookie-notice">{BOILERPLATE_TEXT}</div>',
    "unnamed": f"<div><ul>{NAV_LINKS_HTML}</ul></div><div>{ARTICLE_HTML}</div><div>(c) Mill</div>",
    "comments": f'<main><div>{ARTICLE_HTML}</div><section id="comments"><article><p>{BOILERPLATE_TEXT}</article></section></main>',
    "interrupted": f'<article><p>{FIRST_PARAGRAPH}<div class="ad">Buy now</div><form><p>{BOILERPLATE_TEXT}</form><ul>{NAV_LINKS_HTML}</ul><p>{SECOND_PARAGRAPH}',
    "siblings": f"<div><ul>{NAV_LINKS_HTML}</ul></div><div><p>{FIRST_PARAGRAPH}</div><div><p>{SECOND_PARAGRAPH}</div>",
    "wrapped": f'<form><div class="has-sidebar"><main>{ARTICLE_HTML}</main><div class="sidebar">Hello</div></div></form>',
    "numbered": f'<div class="c1">Sale ends today</div><div class="c2 x3ad9">{ARTICLE_HTML}</div><p>(c) Mill, 1999</p>',
    "qualified": f'<div class="post has-comments tag-social">{ARTICLE_HTML}</div><ol class="comment-list"><li>{BOILERPLATE_TEXT}</ol>',
    "unnamed comments": f'<div class="c1">{ARTICLE_HTML}</div><div class="c2">{COMMENT_HTML * 2}</div>',
    "table": f"<table><tr><td><ul>{NAV_LINKS_HTML}</ul><td>{FIRST_PARAGRAPH}<br><br>{SECOND_PARAGRAPH}<tr><td>(c) Mill</table>",
    "unseen": f'<title>T</title><script>x="<p>no"</script><!-- <p>no --><p hidden>no</p>{ARTICLE_HTML}<style>p{{}}</style>',
    "microdata": f'<div itemprop="articleBody">{ARTICLE_HTML}</div><div itemprop="comment"><p>{BOILERPLATE_TEXT}</div>',
    "layout names": f'<div class="sidebar-wrap"><div class="content">{ARTICLE_HTML}</div><div class="sidebar">Hi</div></div>',
    "widget": f'<div class="widget Blog"><div class="post-body">{ARTICLE_HTML}</div></div>',
    "page in a form": f"<form><div><ul>{NAV_LINKS_HTML}</ul></div><div>{ARTICLE_HTML}</div></form>",
    "cousins": f'<div><div class="t"><p>{FIRST_PARAGRAPH}</div><div>Photo</div></div><div><div class="t"><p>{SECOND_PARAGRAPH}</div></div>',
    "misplaced end": f"<b><article><p>{FIRST_PARAGRAPH}</b></p><p>{SECOND_PARAGRAPH}</article>",
    "copyright": f'<div><div>{ARTICLE_HTML}</div><p class="copyright">(c) Mill, 1999, all rights reserved</p></div>',
}
ARTICLE_WITH_HEADLINE = f"<h1>Mill</h1>{ARTICLE_HTML}"
COMMENT_THREAD_HTML = (
    f'<div><b>Kim</b> 2 days ago<p>{BOILERPLATE_TEXT}</p><a href="#r">Reply</a></div>'
    * 3
)
REPLIES_HTML = f"<section>{f'<article><p>{BOILERPLATE_TEXT}</article>' * 2}</section>"
TEASER_HTML = '<article><h2><a href="/o">Other</a></h2><p>Another tale, told elsewhere, of a flood.</p></article>'
LAYOUTS_WITH_HEADLINE = {
    "signed comments": f"<div>{ARTICLE_WITH_HEADLINE}</div><div>{COMMENT_THREAD_HTML}</div>",
    "titled comments": f"<div>{ARTICLE_WITH_HEADLINE}</div><div><h3>3 Comments</h3><p>{BOILERPLATE_TEXT}</div>",
    "comments in the article": f"<article>{ARTICLE_WITH_HEADLINE}<div><h2>Comments (3)</h2></div>{COMMENT_THREAD_HTML}</article>",
    "nested articles": f"<article>{ARTICLE_WITH_HEADLINE}{REPLIES_HTML}</article>",
    "articles after it": f"<main><article>{ARTICLE_WITH_HEADLINE}</article>{REPLIES_HTML}</main>",
    "open for comments": f'<article class="post comments-open">{ARTICLE_WITH_HEADLINE}</article>',
    "prose beside main": f"<main>{ARTICLE_WITH_HEADLINE}</main><div><p>{BOILERPLATE_TEXT}</div>",
    "role": f'<div role="main">{ARTICLE_WITH_HEADLINE}</div><div><p>{BOILERPLATE_TEXT}</div>',
    "notice before it": f"<div><p>We store small files, as all sites do, on your computer.</div><div>{ARTICLE_WITH_HEADLINE}</div>",
    "header in main": f"<main><header><h1>Mill</h1></header>{ARTICLE_HTML}</main>",
    "header in a post": f'<div class="post"><header><h1>Mill</h1></header>{ARTICLE_HTML}</div>',
    "wrapped headline": f"<title>Mill</title><div><h1>Daily</h1></div><div><h1>Mill</h1></div><div>{ARTICLE_HTML}</div>",
    "outweighed wrapper": f'<div class="sidebar"><article>{ARTICLE_WITH_HEADLINE}</article></div><div id="comments">{BOILERPLATE_TEXT}</div>',
    "box of links": f'<article>{ARTICLE_WITH_HEADLINE}<div><a href="/p">Previous</a> | <a href="/n">Next</a></div></article>',
    "line of links": f'<div><p><a href="/">Home</a> | <a href="/n">News</a> | <a href="/a">About</a>{ARTICLE_WITH_HEADLINE}</div>',
    "headed links": f"<article>{ARTICLE_WITH_HEADLINE}<div><h3>Read more</h3><ul>{NAV_LINKS_HTML}</ul></div></article>",
    "teaser beside it": f"<main><article>{ARTICLE_WITH_HEADLINE}</article>{TEASER_HTML}</main>",
    "teaser elsewhere": f"<div>{ARTICLE_WITH_HEADLINE}</div><div>{TEASER_HTML}</div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert (
        extract_page_text(f"<html><body>{LAYOUTS[layout]}</body></html>")
        == f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
    )


@pytest.mark.parametrize("layout", LAYOUTS_WITH_HEADLINE)
def test_preserves_article_headline(layout):
    assert (
        extract_page_text(f"<html><body>{LAYOUTS_WITH_HEADLINE[layout]}</body></html>")
        == f"Mill\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
    )


@pytest.mark.parametrize("container", ["article", "div"])
@pytest.mark.parametrize(
    "rest",
    [
        f"<h2>Comments by the miller</h2>{ARTICLE_HTML}",
        f'<section><h2><a href="#s">Part</a></h2>{ARTICLE_HTML * 5}</section>' * 2,
        f"<div><p>Long ago, she said.</p>{ARTICLE_HTML}</div>" * 2,
        "<table>"
        + f'<tr><td><a href="/w">Wheel</a><td>{SECOND_PARAGRAPH}' * 2
        + "</table>",
    ],
)
def test_article_sections_are_not_classified_as_comments(container, rest):
    blocks = [
        block for block in re.split("<[^>]*>", ARTICLE_WITH_HEADLINE + rest) if block
    ]
    assert (
        extract_page_text(
            f"<body><{container}>{ARTICLE_WITH_HEADLINE}{rest}</{container}><div>(c) Mill</div>"
        ).split("\n")
        == blocks
    )


@pytest.mark.parametrize("repeats", [1, 4, 30])
@pytest.mark.parametrize(
    "layout",
    [
        "<article>{}</article><div>{}</div>",
        '<main><article>{}</article><div class="c1">{}</div></main>',
        "<div><article>{}</article></div><div><section>{}</section></div>",
    ],
)
def test_keeps_lead_and_body_when_body_is_outside_article_element(layout, repeats):
    page = layout.format(
        f"<h1>Mill</h1><p>{SECOND_PARAGRAPH}</p>", ARTICLE_HTML * repeats
    )
    assert extract_page_text(f"<body>{page}<div>(c) Mill</div>").split("\n") == [
        "Mill",
        SECOND_PARAGRAPH,
        *[FIRST_PARAGRAPH, SECOND_PARAGRAPH] * repeats,
    ]


def test_much_higher_scoring_container_overrides_main_element():
    page = f"<body><main><h1>Mill</h1><p>{'A mill is gone. ' * 8}</p></main><div>{ARTICLE_HTML * 6}</div>"
    assert extract_page_text(page).split("\n") == [
        "Mill",
        ("A mill is gone. " * 8).strip(),
        *[FIRST_PARAGRAPH, SECOND_PARAGRAPH] * 6,
    ]


def test_boilerplate_only_page_returns_empty_text():
    assert (
        extract_page_text(
            f'<div class="cookie"><div class="content">{ARTICLE_HTML}</div></div><form>{ARTICLE_HTML * 3}</form>'
        )
        == ""
    )


@pytest.mark.parametrize("part", ["<div>{}</div>", "<section><p>{}</p></section>"])
def test_keeps_short_section_next_to_long_sibling(part):
    long_text = " ".join([FIRST_PARAGRAPH] * 20)
    assert (
        extract_page_text(
            f"<body><div>{part.format(long_text)}{part.format('Oh.')}</div><div>(c) Mill</div>"
        )
        == f"{long_text}\nOh."
    )


def test_preserves_short_blocks_lists_links_and_character_references():
    page = (
        f"<article><header><h1>Mill</h1><p>By Ann</header><section><p>{FIRST_PARAGRAPH}<p>Oh.</section>"
        "<ul><li>a &amp; b<li>caf&eacute; &#128512; &lt;b&gt;</ul>"
        '<p> wa<b>ter</b>\n\t <a href="/w">wheel</a> </p><p><a href="/s">Source</a></p></article>'
    )
    assert extract_page_text(page).split("\n") == [
        "Mill",
        FIRST_PARAGRAPH,
        "Oh.",
        "a & b",
        "café 😀 <b>",
        "water wheel",
        "Source",
    ]


@given(
    st.lists(
        st.sampled_from(
            [
                "<p>",
                "</p>",
                "<li>",
                "<td>",
                "</div>",
                "<div>",
                "<a href>",
                "<![x]>",
                "<!--",
                "&#x",
                "<",
                "a, b",
            ]
        )
    )
)
def test_normalizes_whitespace_for_arbitrary_markup(fragments):
    assert all(
        line == " ".join(line.split())
        for line in extract_page_text("".join(fragments)).split("\n")
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, None),
        (2, "u", ""),
        (3, "u", f"<nav>{NAV_LINKS_HTML}</nav>"),
        (4, "u", ARTICLE_HTML),
        (4, "u", ARTICLE_HTML),
    ]
    rows += [(5, "u", "<div>" * 20_000 + "😀"), (None, "u", ARTICLE_HTML * 10_000)]
    result_df = extract_main_text(pages(spark, rows))
    article_length = len(FIRST_PARAGRAPH) + len(SECOND_PARAGRAPH) + 1
    assert result_df.columns == ["page_id", "url", "text", "n_chars"]
    assert [
        n_chars for _, n_chars in collect_sorted_rows(result_df, "page_id", "n_chars")
    ] == [
        0,
        0,
        0,
        article_length,
        article_length,
        1,
        (article_length + 1) * 10_000 - 1,
    ]
    assert extract_main_text(pages(spark, [])).collect() == []


def test_undecodable_input_becomes_replacement_character(spark):
    # Deliberately corrupt input: an invalid UTF-8 byte and an out-of-range character reference.
    page_df = spark.sql(
        "SELECT 1 AS page_id, 'u' AS url, concat('<p>a', string(X'FF'), '&#', repeat('9', 5000)) AS html"
    )
    assert extract_main_text(page_df).first().text == "a\ufffd\ufffd"


def test_selects_first_article_on_tie():
    assert (
        extract_page_text(
            "<div><article><p>First one</article></div><div><article><p>Other one</article></div>"
        )
        == "First one"
    )


def test_extracts_article_text_from_sample_pages(spark, larger_shop):
    def extract_article_text(page):
        blocks = re.split("<[^>]*>", re.search("(?s)<article>(.*)</article>", page)[1])
        return "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )

    expected = [
        (page_id, extract_article_text(page))
        for page_id, page in read_sample_rows(larger_shop, "pages", "page_id", "html")
    ]
    assert collect_sorted_rows(
        page_texts(spark, larger_shop), "page_id", "text"
    ) == sorted(expected)
