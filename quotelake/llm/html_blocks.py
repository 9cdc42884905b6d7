"""Parse an HTML page into leaves: the text segments between block-level tags, with their ancestor tags."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

# Tags grouped by parsing behavior. All other tags are treated as block-level.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
VOID_TAGS = frozenset(
    "area base col embed hr input link meta param source track".split()
)
HIDDEN_TAGS = frozenset(
    "iframe noembed noframes noscript script select style svg template textarea title".split()
)
DOCUMENT_TAGS = frozenset(("html", "head", "body"))
# Open elements that each start tag implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "tr": ("td", "th", "tr"),
    **dict.fromkeys(("td", "th"), ("td", "th")),
}
IMPLIED_END_TAGS |= dict.fromkeys(("dd", "dt"), ("dd", "dt"))
# Number of ancestors kept at each end of a path (root and leaf); only pathological nesting is truncated.
PATH_ENDS = 24

MARKUP_PATTERN = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?|<!--.*?(?:-->|\Z)|<[!?/][^>]*+>?""",
    re.DOTALL,
)
# Eight digits already exceed the Unicode range, and Python refuses to parse integers with thousands of digits.
LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
NAMING_ATTRIBUTE_PATTERN = re.compile(
    r"""\s(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
ATTRIBUTE_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Leaf(NamedTuple):
    """A text block. ``path`` holds its ancestor tags and their class, id and role words, the latter dot-prefixed.

    Markers of an element that contains a headline and most of the page's text are prefixed with ``*``, since
    it is the article or a wrapper regardless of its name. ``linked`` is the number of characters inside links,
    and ``climb`` is the number of elements closed since the previous leaf.
    """

    text: str
    tag: str
    path: frozenset[str]
    linked: int
    climb: int


def leaves(html: str) -> list[Leaf]:
    """Return the leaves in order, with character references decoded and whitespace collapsed. Tolerates malformed HTML."""
    state, position = _PageState(), 0
    while match := MARKUP_PATTERN.search(html, position):
        state.add_text(html[position : match.start()])
        position = match.end()
        closing, tag, attributes = match.groups("")
        tag = tag.lower()
        if tag in HIDDEN_TAGS:
            if not closing and not attributes.endswith("/"):
                end_match = re.compile(rf"</{tag}\b", re.IGNORECASE).search(
                    html, position
                )
                position = end_match.start() if end_match else len(html)
        elif tag == "br":
            state.add_text(" ")
        elif tag == "a":
            state.in_link = not closing and "href" in attributes.lower()
        elif tag and tag not in INLINE_TAGS and tag not in DOCUMENT_TAGS:
            state.end_leaf()
            if closing:
                state.close(tag)
            elif tag not in VOID_TAGS:
                state.open(tag, attributes)
    state.add_text(html[position:])
    return state.finish()


@dataclass(slots=True)
class _Element:
    """An element with its character and headline counts. A child's counts are added when the child is closed."""

    tag: str
    marks: list[str]
    chars: int = 0
    headlines: int = 0


class _PageState:
    """Parser state: the stack of open elements and the text buffered since the last block-level tag."""

    def __init__(self) -> None:
        self.found: list[tuple[str, list[_Element], int, int]] = []
        self.elements = [_Element("body", ["body"])]
        self.with_headline = []
        self.open_tags: Counter[str] = Counter()
        self.parts: list[str] = []
        self.in_link = False
        self.linked = 0
        self.climb = 0

    def add_text(self, text: str) -> None:
        if text:
            self.parts.append(
                unescape(LONG_CHAR_REF_PATTERN.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            self.linked += len(text.strip()) if self.in_link else 0

    def end_leaf(self) -> None:
        if self.parts and (text := " ".join("".join(self.parts).split())):
            self.elements[-1].chars += len(text)
            ancestors = (
                self.elements[:PATH_ENDS]
                + self.elements[max(PATH_ENDS, len(self.elements) - PATH_ENDS) :]
            )
            self.found.append(
                (text, ancestors, min(self.linked, len(text)), self.climb)
            )
            self.climb = 0
        self.parts, self.linked = [], 0

    def open(self, tag: str, attributes: str) -> None:
        while self.elements[-1].tag in ("p", *IMPLIED_END_TAGS.get(tag, ())):
            self.close(self.elements[-1].tag)
        words = (
            ATTRIBUTE_WORD_PATTERN.findall(
                " ".join(NAMING_ATTRIBUTE_PATTERN.findall(attributes))
            )
            if attributes
            else ()
        )
        self.elements.append(
            _Element(
                tag,
                [tag, *(f".{word.lower()}" for word in words)],
                headlines=tag == "h1",
            )
        )
        self.open_tags[tag] += 1

    def close(self, tag: str) -> None:
        remaining = self.open_tags[tag] - 1
        while 0 <= remaining < self.open_tags[tag]:
            element = self.elements.pop()
            self.open_tags[element.tag] -= 1
            self.elements[-1].chars += element.chars
            self.elements[-1].headlines += element.headlines
            if element.headlines and element.tag != "h1":
                self.with_headline.append(element)
            self.climb += 1

    def finish(self) -> list[Leaf]:
        self.end_leaf()
        while len(self.elements) > 1:
            self.close(self.elements[-1].tag)
        for element in self.with_headline:
            if 2 * element.chars > self.elements[0].chars:
                element.marks = [f"*{marker}" for marker in element.marks]
        return [
            Leaf(
                text,
                ancestors[-1].tag,
                frozenset(marker for element in ancestors for marker in element.marks),
                link_chars,
                num_closed,
            )
            for text, ancestors, link_chars, num_closed in self.found
        ]
