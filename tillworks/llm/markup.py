"""An HTML tokenizer that runs in linear time, even on malformed input.

As in a browser, an unclosed comment, tag or quoted value extends to the end of the page. A pattern therefore cannot
fail once it has started matching, so no input is rescanned.
"""

import re
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

MARKUP_PATTERN = re.compile(
    r"""<(?P<slash>/?) (?P<name>[A-Za-z][^\s/>]*+) (?P<rest>(?: [^>=]++ | =\s*+(?:"[^"]*+"?|'[^']*+'?)?+ )*+) >?
      | <!-- (?: -?> | .*?(?:--!?>|\Z) )
      | <[!?/] [^>]*+ >?""",
    re.DOTALL | re.VERBOSE,
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]++) (?: \s*+=\s*+ (?: "([^"]*+)"? | '([^']*+)'? | (\S*+) ) )?""",
    re.VERBOSE,
)
# Raw text elements: everything up to the end tag is text, even if it looks like markup.
RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"</{name}[\s/>]|\Z", re.IGNORECASE | re.ASCII)
    for name in ("iframe", "noscript", "script", "style", "textarea", "title")
}
# Python's int() rejects very long digit strings, and no valid code point needs that many digits.
OVERLONG_CHARREF_PATTERN = re.compile("&#[0-9]{100,}")


class Tag(NamedTuple):
    """A start tag, or an end tag if ``attributes`` is None. Tag and attribute names are lowercase."""

    name: str
    attributes: dict[str, str] | None = None


def tokenize_html(html: str) -> Iterator[Tag | str]:
    """Yield a page's tags and the text between them, decoding character references and skipping comments."""
    position = 0
    while match := MARKUP_PATTERN.search(html, position):
        if match.start() > position:
            yield _decode_entities(html[position : match.start()])
        position = match.end()
        if match["slash"]:
            yield Tag(match["name"].lower())
        elif match["name"]:
            name, raw_attributes = match["name"].lower(), match["rest"]
            yield Tag(
                name,
                {
                    key.lower(): "".join(value)
                    for key, *value in ATTRIBUTE_PATTERN.findall(raw_attributes)
                },
            )
            if raw_attributes[-2:] in ("/", " /", '"/', "'/"):
                yield Tag(name)
            elif name in RAW_TEXT_END_PATTERNS:
                position = RAW_TEXT_END_PATTERNS[name].search(html, position).start()
                yield _decode_entities(html[match.end() : position])
    yield _decode_entities(html[position:])


def _decode_entities(text: str) -> str:
    return (
        unescape(OVERLONG_CHARREF_PATTERN.sub("&#xFFFD", text)) if "&" in text else text
    )
