"""Main-text extraction from HTML by scoring the element tree.

Each paragraph is scored by length and comma count, and its score propagates to its ancestors with decreasing weight.
A container's score is discounted by its link density. The top-scoring container is selected as the article, along
with siblings that score comparably or look like prose. User comments can outscore any article, so they are removed
first. Every element is a candidate; semantic markup that declares an article only increases its weight.
"""

import operator
import re
import string
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.llm.markup import tokenize_html
from tillworks.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    chunk_text_batches,
    get_column_type,
)

# HTML tags grouped by their role in extraction.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
MAJOR_HEADING_TAGS = frozenset("h1 h2 h3".split())
PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "address caption dd dt figcaption li p pre summary".split()
)
PROSE_GROUP_TAGS = frozenset(
    "blockquote dl figure ol table tbody tfoot thead tr ul".split()
)
CONTAINER_TAGS = frozenset(
    "article body center details div fieldset form hgroup html main section td th".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
NON_CONTENT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
BLOCK_TAGS = (
    PARAGRAPH_TAGS | PROSE_GROUP_TAGS | CONTAINER_TAGS | BOILERPLATE_TAGS | {"br", "hr"}
)
# Open elements that each start tag implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords in an element's class, id or role that indicate its content type.
ARTICLE_KEYWORDS = frozenset("article content entry main post story".split())
COMMENT_KEYWORDS = frozenset(
    "comment commentlist comments discussion disqus replies reply respond responses".split()
)
BOILERPLATE_KEYWORDS = COMMENT_KEYWORDS | frozenset(
    "ad adbox ads adslot adunit advert advertisement advertising adverts alert banner breadcrumb breadcrumbs "
    "complementary consent contentinfo cookie cookies copyright dialog footer gdpr header masthead menu modal nav "
    "navbar navigation newsletter notice pager pagination popup promo related share sharing sidebar signup social "
    "sponsor sponsored subscribe toolbar widget".split()
)
# Boilerplate keywords that also appear on layout wrappers around an article.
LAYOUT_KEYWORDS = frozenset(["sidebar", "widget"])
NAME_TOKEN_PATTERN = re.compile("[A-Z]?[a-z0-9]+|[A-Z0-9]+(?![a-z])")
# Class names that describe an element's state or topic rather than its role.
MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:category|tag)-\S*|\b(?:has|no|with|without)-\S*|comments-(?:open|closed)"
)
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Comment section headings and comment bylines (author or timestamp) in English, German, French and Spanish.
COMMENTS_HEADING_PATTERN = re.compile(
    r"(?:\d+ (?:comment|repl(?:y|ies)|responses?)|leave a (?:comment|reply)"
    r"|(?:\d+ |readers?'? )?(?:comments|kommentare|commentaires|comentarios))[\W\d]*",
    re.IGNORECASE,
)
COMMENT_BYLINE_PATTERN = re.compile(
    r"\b(?:ago|said|says|wrote|schrieb|a écrit|escribió) ?(?::|$)"
)

COMMAS = ",，、،"
ANCESTOR_SCORE_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
FULL_PARAGRAPH_CHARS = 25
SIBLING_SCORE_RATIO = 0.2
# Roughly the score of a sentence with two commas.
MIN_PROSE_SCORE = 3
MAX_PROSE_LINK_DENSITY = 0.25
MIN_MENU_LINKS = 3
MIN_MENU_LINK_DENSITY = 0.75
# Structural comment detection starts only after this many characters of text have followed a heading.
MIN_ARTICLE_CHARS = 100
MAX_BYLINE_CHARS = 80
MAX_TEASER_CHARS = 500
# A declared article is trusted only if it contains at least this fraction of the page's text.
DECLARED_ARTICLE_RATIO = 0.1
# An outside container is preferred only if the declared article scores too low to qualify even as its sibling.
DECLARED_ARTICLE_WEIGHT = 1 / SIBLING_SCORE_RATIO


def extract_main_text(
    pages: DataFrame, keep: tuple[str, ...] = ("page_id", "url"), html_col: str = "html"
) -> DataFrame:
    """Return the ``keep`` columns, the page's main ``text`` and its length ``n_chars`` for each row.

    Text blocks are trimmed, whitespace-normalized and joined with newlines. Null, empty and boilerplate-only pages
    produce empty text. Pages are parsed in full regardless of length or depth, and malformed markup or invalid UTF-8
    is tolerated. Score ties go to the first container. Null ids and duplicate rows are preserved, other columns are
    ignored, and empty input gives empty output. No shuffle is required.
    """
    input_df = pages.select(
        F.struct(*keep).alias("kept"), F.make_valid_utf8(pages[html_col]).alias("text")
    )
    extracted_df = map_batches(
        input_df,
        _extract_text_batches,
        f"kept {get_column_type(input_df, 'kept')}, text string",
    )
    return extracted_df.select(
        "kept.*", "text", F.length("text").cast("long").alias("n_chars")
    )


def _extract_text_batches(batches: Batches) -> Iterator[Columns]:
    for chunk in chunk_text_batches(batches):
        yield {
            "kept": chunk["kept"],
            "text": [
                extract_page_text(html or "") for html in chunk["text"].to_pylist()
            ],
        }


@dataclass(eq=False, slots=True)
class _TextBlock:
    element: "_Element"
    text: str
    link_chars: int
    follows_story: bool

    @property
    def is_link(self) -> bool:
        return 2 * self.link_chars > len(self.text)

    @property
    def is_byline(self) -> bool:
        is_short = (
            len(self.text) <= MAX_BYLINE_CHARS
            and self.element.tag not in MAJOR_HEADING_TAGS
        )
        return is_short and bool(
            self.is_link or COMMENT_BYLINE_PATTERN.search(self.text)
        )

    @property
    def titles_comments(self) -> bool:
        return self.element.tag in HEADING_TAGS and bool(
            COMMENTS_HEADING_PATTERN.fullmatch(self.text)
        )


@dataclass(eq=False, slots=True)
class _Element:
    tag: str
    parent: "_Element | None" = None
    classes: str = ""
    names: frozenset[str] = frozenset()
    # Whether the tag, role or microdata marks this element as the page's main content.
    declared: bool = False
    # The nearest enclosing block-level element and <article> element, including this one.
    block: "_Element | None" = None
    article: "_Element | None" = None
    opening: _TextBlock | None = None
    in_link: bool = False
    # Inside an article's own header, keep only the headline and skip bylines and buttons.
    headings_only: bool = False
    dropped: bool = False
    # Which of the flags "h1", "declared", "content" and "menu" apply to this element or its descendants.
    holds: set[str] = field(default_factory=set)
    chars: int = 0
    link_chars: int = 0
    links: int = 0
    # Paragraph scores indexed by depth below this element, and the tag of the last such paragraph.
    points: list[float] = field(
        default_factory=lambda: [0.0] * len(ANCESTOR_SCORE_WEIGHTS)
    )
    paragraph_tag: str = ""

    @property
    def link_density(self) -> float:
        return self.link_chars / max(self.chars, 1)

    @property
    def holds_landmark(self) -> bool:
        return "h1" in self.holds or "declared" in self.holds

    @property
    def heading(self) -> _TextBlock | None:
        return (
            self.opening
            if self.opening and self.opening.element.tag in HEADING_TAGS
            else None
        )

    @property
    def is_menu(self) -> bool:
        """Whether this element is a link list, a link-only div, or a wrapper with only a menu's heading left."""
        if self.holds_landmark or self.tag in HEADING_TAGS or self.tag in ("li", "tr"):
            return False
        if (
            self.heading
            and "menu" in self.holds
            and self.chars == len(self.heading.text)
        ):
            return True
        is_link_only_div = (
            self.tag == "div" and not self.heading and self.link_density == 1
        )
        return (
            self.links >= (1 if is_link_only_div else MIN_MENU_LINKS)
            and self.link_density > MIN_MENU_LINK_DENSITY
        )

    @property
    def is_teaser(self) -> bool:
        return bool(
            self.heading
            and self.heading.is_link
            and self.chars < MAX_TEASER_CHARS
            and "h1" not in self.holds
        )

    @property
    def score(self) -> float:
        weight = (
            3
            if self.tag == "article"
            else 1.5 if self.declared or self.names & ARTICLE_KEYWORDS else 1
        )
        base_score = sum(map(operator.mul, self.points, ANCESTOR_SCORE_WEIGHTS))
        return base_score * (1 if self.is_teaser else weight) * (1 - self.link_density)


class _ParsedPage:
    """A parsed HTML page with its ``title``, ``elements`` (parents before children) and text ``blocks``."""

    def __init__(self, html: str):
        self._open = root = _Element("")
        root.block = root
        self.title = ""
        self.elements = [root]
        self.blocks: list[_TextBlock] = []
        self._open_by_tag: dict[str, list[_Element]] = defaultdict(list)
        self._pieces: list[tuple[str, bool]] = []
        self._has_heading, self._story_chars = False, 0
        for token in tokenize_html(html):
            if isinstance(token, str):
                self._add_text(token)
            elif token.attributes is None:
                self._end(token.name)
            else:
                self._start(*token)
        self._end_block()

    def under(self, roots: Iterable[_Element]) -> set[_Element]:
        """Return ``roots`` and all their descendants."""
        subtree_elements = set(roots)
        for element in self.elements:
            if element.parent in subtree_elements:
                subtree_elements.add(element)
        return subtree_elements

    def _start(self, tag: str, attributes: dict[str, str]) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
            while tag != "br" and self._open.block.tag in (
                "p",
                *IMPLIED_END_TAGS.get(tag, ()),
            ):
                self._end(self._open.block.tag)
        if tag not in VOID_TAGS:
            self._open = self._child(tag, attributes)
            self.elements.append(self._open)
            self._open_by_tag[tag].append(self._open)

    def _child(self, tag: str, attributes: dict[str, str]) -> _Element:
        parent = self._open
        names = (
            frozenset()
            if tag in ("html", "body") or not attributes
            else _extract_name_tokens(attributes)
        )
        in_article = (
            parent.article
            or parent.declared
            or (names | parent.names) & (ARTICLE_KEYWORDS - {"main"})
        )
        is_article_header = bool(in_article and (tag == "header" or "header" in names))
        element = _Element(
            tag,
            parent,
            attributes.get("class", ""),
            names - {"header"} if is_article_header else names,
        )
        element.declared = (
            "main" in (tag, attributes.get("role"))
            or tag == "article"
            or _is_article_body(attributes)
        )
        element.block = element if tag in BLOCK_TAGS else parent.block
        element.article = element if tag == "article" else parent.article
        element.in_link = parent.in_link or (tag == "a" and "href" in attributes)
        element.headings_only = parent.headings_only or is_article_header

        is_hidden = (
            "hidden" in attributes
            or attributes.get("aria-hidden") == "true"
            or HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
        )
        is_boilerplate_tag = tag in BOILERPLATE_TAGS and not is_article_header
        # Skip this check inside <pre>, because syntax highlighters use the same keywords as class names.
        is_inline_boilerplate = (
            tag not in BLOCK_TAGS
            and element.names & BOILERPLATE_KEYWORDS
            and not self._open_by_tag["pre"]
        )
        element.dropped = bool(
            parent.dropped
            or tag in NON_CONTENT_TAGS
            or is_boilerplate_tag
            or is_hidden
            or is_inline_boilerplate
        )
        return element

    def _end(self, tag: str) -> None:
        if not self._open_by_tag[tag]:
            return
        element = self._open_by_tag[tag][-1]
        # A misnested end tag for inline formatting must not close the blocks opened inside it.
        if (
            tag not in BLOCK_TAGS
            and element.block is not self._open.block
            and not (tag == "a" or element.dropped)
        ):
            return
        while self._open is not element.parent:
            if self._open.tag in BLOCK_TAGS:
                self._end_block()
            self._open = self._open_by_tag[self._open.tag].pop().parent

    def _add_text(self, text: str) -> None:
        if self._open.tag == "title":
            self.title = self.title or " ".join(text.split())
        elif not self._open.dropped and (
            not self._open.headings_only or self._open.block.tag in HEADING_TAGS
        ):
            self._pieces.append((text, self._open.in_link))

    def _end_block(self) -> None:
        fragments, self._pieces = self._pieces, []
        if not (
            text := " ".join("".join(fragment for fragment, _ in fragments).split())
        ):
            return
        link_chars = sum(
            len(" ".join(fragment.split()))
            for fragment, in_link in fragments
            if in_link
        )
        # If the only text outside links is separators, count the whole block as link text.
        if link_chars and not any(
            any(map(str.isalnum, fragment))
            for fragment, in_link in fragments
            if not in_link
        ):
            link_chars = len(text)
        element = self._open.block
        self.blocks.append(
            block := _TextBlock(
                element, text, link_chars, self._story_chars >= MIN_ARTICLE_CHARS
            )
        )
        self._has_heading |= element.tag in MAJOR_HEADING_TAGS
        if self._has_heading and element.tag not in HEADING_TAGS:
            self._story_chars += len(text) - link_chars
        while element and not element.opening:
            element.opening, element = block, element.parent


def _extract_name_tokens(attributes: dict[str, str]) -> frozenset[str]:
    attribute_text = MODIFIER_CLASS_PATTERN.sub(
        "",
        " ".join(
            attributes.get(name, "") for name in ("class", "id", "role", "itemprop")
        ),
    )
    return frozenset(
        token.lower().rstrip(string.digits)
        for token in NAME_TOKEN_PATTERN.findall(attribute_text)
    )


def _is_article_body(attributes: dict[str, str]) -> bool:
    return "articleBody" in attributes.get("itemprop", "")


def extract_page_text(html: str) -> str:
    """Return the main text of a single HTML page."""
    page = _ParsedPage(html)
    for step in (_drop_comments, _drop_boilerplate, _score_elements):
        _compute_text_stats(page)
        step(page)
    declared_article = _find_declared_article(page)
    boosted_elements = page.under([declared_article])
    best = max(
        page.elements,
        key=lambda element: element.score
        * (DECLARED_ARTICLE_WEIGHT if element in boosted_elements else 1),
    )
    if not best.score:
        return ""
    article = _expand_to_article(best)
    # Keep the declared article even if a separate body outscores it, since it still has the headline and lead.
    content_roots = (
        [article, *_find_detached_body(page, article)]
        if best in boosted_elements
        else [declared_article, article]
    )
    content_elements = page.under(
        element for root in content_roots for element in _expand_to_siblings(page, root)
    )
    return "\n".join(
        block.text
        for block in page.blocks
        if block.element in content_elements and not block.element.dropped
    )


def _compute_text_stats(page: _ParsedPage) -> None:
    """Aggregate text and link counts for each subtree, excluding dropped elements and dropping any menus found."""
    for element in page.elements:
        element.chars, element.link_chars, element.links = 0, 0, int(element.tag == "a")
        flags = {
            "h1": element.tag == "h1",
            "declared": element.declared,
            "content": element.names & ARTICLE_KEYWORDS,
        }
        element.holds = {flag for flag, is_set in flags.items() if is_set} | (
            element.holds & {"menu"}
        )
    for block in page.blocks:
        block.element.chars += len(block.text)
        block.element.link_chars += block.link_chars
    for element in reversed(page.elements[1:]):
        if element.tag == "nav" or element.is_menu:
            element.dropped = True
            element.parent.holds.add("menu")
        elif not element.dropped:
            element.parent.chars += element.chars
            element.parent.link_chars += element.link_chars
            element.parent.links += element.links
            element.parent.holds |= element.holds


def _drop_comments(page: _ParsedPage) -> None:
    """Drop what is named as comments and, after the story, titled sections, nested articles and signed entries."""
    trailing_elements = [
        element
        for element in page.elements[1:]
        if element.opening and element.opening.follows_story
    ]
    byline_groups = defaultdict(list)
    heading_tag_by_parent = {}
    for element in trailing_elements:
        first_block = element.opening
        parent = element.parent
        if first_block.titles_comments:
            element.dropped = True
            if element.chars == len(first_block.text):
                # A standalone heading applies to later siblings, up to the next heading of the same or higher level.
                heading_tag_by_parent[parent] = first_block.element.tag
        elif element.heading and first_block.element.tag <= heading_tag_by_parent.get(
            parent, ""
        ):
            del heading_tag_by_parent[parent]
        elif "h1" not in element.holds:
            is_reply = (
                element.tag == "article"
                and parent.article
                and parent.article.opening is not first_block
            )
            element.dropped |= bool(is_reply or parent in heading_tag_by_parent)
            if (
                first_block.is_byline
                and element.chars > len(first_block.text)
                and not parent.article
            ):
                byline_groups[parent, element.tag, element.classes].append(element)
    comment_elements = {
        entry
        for group in byline_groups.values()
        if len(group) > 1
        for entry in group
        if entry.tag != "tr"
    }
    for element in page.elements[1:]:
        element.dropped |= (
            element.parent.dropped
            or element in comment_elements
            or _matches_keywords(element, COMMENT_KEYWORDS)
        )


def _drop_boilerplate(page: _ParsedPage) -> None:
    """Drop forms and boilerplate keyword matches, except wrappers that contain the article and most of the text."""
    root = page.elements[0]
    for element in page.elements[1:]:
        is_layout = (
            element.names & BOILERPLATE_KEYWORDS <= LAYOUT_KEYWORDS
            and not root.holds_landmark
        )
        has_content = "content" in element.holds or (
            element.tag == "form" and "menu" in element.holds
        )
        is_page_wrapper = 2 * element.chars > root.chars and (
            element.holds_landmark or (is_layout and has_content)
        )
        is_boilerplate = element.tag == "form" or _matches_keywords(
            element, BOILERPLATE_KEYWORDS
        )
        element.dropped |= element.parent.dropped or (
            is_boilerplate and not is_page_wrapper
        )


def _matches_keywords(element: _Element, keywords: frozenset[str]) -> bool:
    # Ignore headings without a class, because a heading's id is usually a slug of its own text.
    return bool(
        element.names & keywords
        and (element.classes or element.tag not in HEADING_TAGS)
    )


def _score_elements(page: _ParsedPage) -> None:
    for element in page.elements[1:]:
        element.dropped |= element.parent.dropped
    for block in page.blocks:
        if not block.element.dropped:
            length_score = min(len(block.text) / FULL_PARAGRAPH_CHARS, 1) + min(
                len(block.text) / 100, 3
            )
            block.element.points[0] += length_score + sum(map(block.text.count, COMMAS))
            block.element.paragraph_tag = block.element.tag
    for element in reversed(page.elements[1:]):
        if element.paragraph_tag:
            parent = element.parent
            parent.paragraph_tag = parent.paragraph_tag or element.paragraph_tag
            for depth, score in enumerate(
                element.points
                if _is_part_of_parent(element)
                else [0, *element.points[:-1]]
            ):
                parent.points[depth] += score


def _is_part_of_parent(element: _Element) -> bool:
    """Whether an element is scored at its parent's depth: a paragraph, a prose group or the parent's only content."""
    is_only_content = element.parent.chars == element.chars and element.tag != "td"
    return (
        element.tag in PARAGRAPH_TAGS
        or element.tag in PROSE_GROUP_TAGS
        or is_only_content
    )


def _find_declared_article(page: _ParsedPage) -> _Element:
    """Return the <article> containing the headline, falling back to the main content element and then the root."""
    root = page.elements[0]
    min_chars = max(DECLARED_ARTICLE_RATIO * root.chars, FULL_PARAGRAPH_CHARS)
    candidates = [
        element
        for element in page.elements
        if element.declared and not element.dropped and element.chars >= min_chars
    ]
    articles_with_h1 = [
        element
        for element in candidates
        if element.tag == "article" and "h1" in element.holds
    ]
    non_articles = [element for element in candidates if element.tag != "article"]
    return max(
        articles_with_h1 or non_articles,
        key=lambda element: element.chars,
        default=root,
    )


def _expand_to_article(best: _Element) -> _Element:
    """Expand the best container to its enclosing <article>, or else to the ancestor it is scored as part of."""
    while best.parent and _is_part_of_parent(best) and not best.declared:
        best = best.parent
    return best.article or best


def _find_detached_body(page: _ParsedPage, article: _Element) -> Iterator[_Element]:
    """Yield the best container after an <article> if it scores higher, as when the <article> has only the lead."""
    if article.tag != "article":
        return
    wrapper = article
    while (
        wrapper.parent.parent
        and wrapper.parent.chars == wrapper.chars
        and not wrapper.parent.declared
    ):
        wrapper = wrapper.parent
    following = page.elements[page.elements.index(wrapper) + 1 :]
    sibling_subtrees = page.under(
        element
        for element in following
        if element.parent is wrapper.parent and not element.holds_landmark
    )
    candidates = (
        element
        for element in following
        if element in sibling_subtrees
        and element.link_density < MAX_PROSE_LINK_DENSITY
        and not element.is_teaser
    )
    body = max(candidates, key=lambda element: element.score, default=None)
    if body and body.score > sum(article.points):
        yield _expand_to_article(body)


def _expand_to_siblings(page: _ParsedPage, best: _Element) -> Iterator[_Element]:
    """Yield the best container, its headline, and any siblings or same-class cousins that continue its content."""
    is_before_best = True
    starts_with_headline = _is_headline(best, page.title)
    for candidate in page.elements:
        if candidate is best:
            is_before_best = False
            yield best
        elif is_before_best and starts_with_headline:
            continue
        elif candidate.parent is best.parent:
            if _is_content_sibling(candidate, best) or (
                is_before_best
                and not best.heading
                and _is_headline(candidate, page.title)
            ):
                yield candidate
        elif best.classes and (candidate.tag, candidate.classes) == (
            best.tag,
            best.classes,
        ):
            if candidate.parent.parent is best.parent.parent and _is_content_sibling(
                candidate, best
            ):
                yield candidate


def _is_headline(element: _Element, title: str) -> bool:
    """Whether an element starts with an <h1> covering at least half of any page title, which rules out site names."""
    if not element.heading or element.heading.element.tag != "h1":
        return False
    return not title or (
        element.heading.text in title and 2 * len(element.heading.text) >= len(title)
    )


def _is_content_sibling(sibling: _Element, best: _Element) -> bool:
    if sibling.link_density >= MAX_PROSE_LINK_DENSITY or sibling.is_teaser:
        return False
    if best.declared or best.tag == "td":
        # The markup defines the article boundary, so only a sibling of the same kind can continue it.
        is_same_kind = (sibling.tag, sibling.declared) == (best.tag, best.declared)
        return is_same_kind and sibling.score >= SIBLING_SCORE_RATIO * best.score
    # Short text directly under <body> is treated as a credit or notice; inside a container it is article content.
    is_in_container = best.parent.tag not in ("", "body")
    if sibling.tag in PARAGRAPH_TAGS or sibling.tag in PROSE_GROUP_TAGS:
        return (
            is_in_container
            or sibling.tag in HEADING_TAGS
            or sibling.score >= MIN_PROSE_SCORE
        )
    if sibling.paragraph_tag != best.paragraph_tag:
        return sibling.points[0] >= max(
            SIBLING_SCORE_RATIO * best.score, 3 * MIN_PROSE_SCORE
        )
    has_same_markup = (sibling.tag, sibling.classes, sibling.names) == (
        best.tag,
        best.classes,
        best.names,
    )
    if has_same_markup and (best.classes or is_in_container):
        return True
    return sibling.points[0] >= max(SIBLING_SCORE_RATIO * best.score, MIN_PROSE_SCORE)
