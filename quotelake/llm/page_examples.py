"""Build training examples for the block labeller from an unlabelled crawl.

Pages that wrap their content in ``<article>`` or ``<main>`` are labelled from their markup. To help the labeller
generalize to other pages, the same text is also rendered in random synthetic layouts, where regions are
identified by tags, by class names, or only by their structure and position.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from html import escape
from random import Random

from quotelake.llm.html_blocks import Leaf, leaves

LabelledPage = tuple[list[Leaf], list[bool]]

# Maps each page region to its semantic tags and the words commonly used in its class, id and role attributes.
REGIONS = {
    "article": ("article main", "article body content entry main post story text"),
    "menu": (
        "nav",
        "breadcrumb breadcrumbs menu nav navbar navigation pager pagination toolbar",
    ),
    "header": ("header", "banner brand header logo masthead topbar"),
    "footer": ("footer", "colophon contentinfo copyright foot footer legal"),
    "sidebar": (
        "aside",
        "aside complementary popular rail recommended related side sidebar trending widget",
    ),
    "notice": (
        "dialog",
        "alert consent cookie cookies gdpr modal notice overlay popup",
    ),
    "advert": (
        "aside",
        "ad ads advert advertisement promo share sharing social sponsor sponsored",
    ),
    "form": ("form", "form login newsletter search signup subscribe"),
    "comments": ("", "comment comments discussion replies reply respond responses"),
}
# Generic class names that don't identify a region.
LAYOUT_WORDS = "block box col container grid inner item layout page row section site wrap wrapper".split()
STOCK_PHRASES = {
    "footer": (
        "© All rights reserved.",
        "Privacy policy | Terms of use | Contact us",
        "Copyright ©",
    ),
    "notice": (
        "We use cookies to improve your experience on this site.",
        "Please enable JavaScript in your browser.",
    ),
    "advert": ("Advertisement", "Sponsored", "Share this on", "Buy now and save"),
    "form": ("Subscribe to our newsletter", "Your email address", "Sign in", "Search"),
    "comments": ("Comments", "Leave a reply", "Readers wrote:", "Responses"),
}
BOILERPLATE_MARKERS = frozenset(
    marker
    for region, (tags, words) in REGIONS.items()
    if region != "article"
    for marker in (*tags.split(), *(f".{word}" for word in words.split()))
)
# Private-use character that prefixes main text blocks in a synthetic page. It is stripped after parsing.
MAIN_TEXT_MARKER = "\ue000"


def labelled_by_markup(page: list[Leaf]) -> LabelledPage | None:
    """Label a page from its semantic markup, or return None if the markup identifies no main text."""

    def is_main_text(leaf: Leaf) -> bool:
        markers = leaf.path & BOILERPLATE_MARKERS
        is_headline = leaf.tag == "h1" and markers <= {"header", ".header"}
        return not leaf.path.isdisjoint(("article", "main", "*article", "*main")) and (
            not markers or is_headline
        )

    labels = [is_main_text(leaf) for leaf in page]
    return (page, labels) if any(labels) else None


class LayoutGenerator:
    """Generates labelled pages with random layouts, filled with spans sampled from ``words``."""

    def __init__(self, words: Sequence[str], seed: int) -> None:
        self.words = [
            escape(word) for word in words if MAIN_TEXT_MARKER not in word
        ] or LAYOUT_WORDS
        self.random = Random(seed)
        self.tagged = self.named = 0.0

    def page(self) -> LabelledPage:
        self.tagged, self.named = self.random.choice(
            [(1, 0.2), (1, 0.9), (0.5, 0.7), (0, 1), (0, 0.7), (0, 0)]
        )
        body_builders = [
            (0.25, self._sidebar),
            (0.2, self._menu),
            (0.3, self._advert),
            (0.97, self._article),
        ]
        body_builders += [
            (0.2, self._sidebar),
            (0.4, self._comments),
            (0.2, self._form),
            (0.4, self._sidebar),
        ]
        body_builders.insert(
            self.random.randint(0, len(body_builders)),
            (0.5 * max(self.tagged, self.named), self._insert),
        )
        top = self._some(
            (0.3, self._notice),
            (0.6, self._header),
            (0.7, self._menu),
            (0.2, self._advert),
        )
        bottom = self._some(
            (0.2, self._advert), (0.85, self._footer), (0.2, self._notice)
        )
        body = self._some(*body_builders)
        body = (
            self._region("article", body)
            if self.random.random() < 0.3
            else self._wrapped(body)
        )
        page_leaves = leaves(self._wrapped(top + body + bottom))
        if self.random.random() < 0.2:
            # Simulate a page-level wrapper that is a form or has a class like "with-sidebar".
            noise_markers = {f"*{self.random.choice(sorted(BOILERPLATE_MARKERS))}"}
            page_leaves = [
                leaf._replace(path=leaf.path | noise_markers) for leaf in page_leaves
            ]
        return [
            leaf._replace(text=leaf.text.lstrip(MAIN_TEXT_MARKER))
            for leaf in page_leaves
        ], [leaf.text[0] == MAIN_TEXT_MARKER for leaf in page_leaves]

    def _some(self, *builders: tuple[float, Callable[[], str]]) -> str:
        return "".join(
            builder()
            for probability, builder in builders
            if self.random.random() < probability
        )

    def _several(
        self, min_count: int, max_count: int, builder: Callable[[], str]
    ) -> str:
        return "".join(
            builder() for _ in range(self.random.randint(min_count, max_count))
        )

    def _text(self, min_words: int, max_words: int, suffix: str = "") -> str:
        count = round(min_words * (max_words / min_words) ** self.random.random())
        start = self.random.randrange(len(self.words))
        return (
            " ".join(
                self.words[(start + offset) % len(self.words)]
                for offset in range(count)
            )
            + suffix
        )

    def _block(self, tags: str, content: str) -> str:
        tag = self.random.choice(tags.split())
        return f"<{tag}>{content}</{tag}>"

    def _wrapped(self, content: str) -> str:
        while self.random.random() < 0.3:
            tag = self.random.choice(["div", "div", "div", "section", "td"])
            content = (
                f'<{tag} class="{self.random.choice(LAYOUT_WORDS)}">{content}</{tag}>'
            )
            content = f"<table><tr>{content}</tr></table>" if tag == "td" else content
        return content

    def _region(self, region: str, content: str) -> str:
        tags, words = (choices.split() for choices in REGIONS[region])
        tag = self.random.choice(
            tags
            if tags and self.random.random() < self.tagged
            else ["div", "div", "section"]
        )
        has_class = self.random.random() < (
            self.named if tag in tags else max(self.named, self.tagged)
        )
        return f'<{tag} class="{self.random.choice(words) if has_class else ""}">{self._wrapped(content)}</{tag}>'

    def _phrase(self, region: str, max_words: int) -> str:
        stock_phrase = self.random.choice([*STOCK_PHRASES[region], "", ""])
        return (
            f"{stock_phrase} {self._text(1, max_words, self.random.choice(['', '.']))}"
        )

    def _or_stock(self, text: str) -> str:
        """Occasionally replace ``text`` with a stock phrase, which still counts as main text inside the article."""
        phrases = self.random.choice(list(STOCK_PHRASES.values()))
        return (
            self.random.choice(phrases).removeprefix("© ")
            if self.random.random() < 0.08
            else text
        )

    def _link(self, max_words: int = 3) -> str:
        return f'<a href="/">{self._text(1, max_words)}</a> '

    def _links(self, max_words: int = 3) -> str:
        if self.random.random() < 0.4:
            return self._block("div p", self._several(2, 6, self._link))
        return self._block(
            "ul", self._several(2, 6, lambda: self._block("li", self._link(max_words)))
        )

    def _prose(self, max_words: int) -> str:
        return self._block("p p div", self._text(6, max_words, "."))

    def _menu(self) -> str:
        return self._region("menu", self._links())

    def _header(self) -> str:
        site_name = self._block(
            "h1 div p", self.random.choice([self._link(), self._text(1, 8)])
        )
        return self._region(
            "header",
            site_name + self._some((0.3, lambda: self._prose(15)), (0.5, self._menu)),
        )

    def _footer(self) -> str:
        content = self._some((0.5, self._links), (0.2, lambda: self._prose(60)))
        return self._region(
            "footer", content + self._block("p span", self._phrase("footer", 60))
        )

    def _sidebar(self) -> str:
        heading = self._block("h2 h3 h4 div", self._text(1, 4))
        content = self._some(
            (0.4, lambda: self._prose(80)), (0.8, lambda: self._links(9))
        )
        return self._region("sidebar", heading + content)

    def _notice(self) -> str:
        button = self._some((0.6, lambda: self._block("button a", self._text(1, 2))))
        return self._region(
            "notice", self._block("p span", self._phrase("notice", 40)) + button
        )

    def _advert(self) -> str:
        return self._region(
            "advert",
            self._block(
                "p span", self._phrase("advert", 40) + self._some((0.5, self._link))
            ),
        )

    def _form(self) -> str:
        fields = self._several(
            1,
            3,
            lambda: self._block("label p h3", self._phrase("form", 15)) + "<input>",
        )
        return self._region("form", fields + self._block("button", self._text(1, 2)))

    def _comments(self) -> str:
        def build_comment() -> str:
            author = self._block(
                "div span h4", self.random.choice([self._link(), self._text(1, 5)])
            )
            content = self._some((0.8, lambda: author)) + self._several(
                1, 2, lambda: self._prose(120)
            )
            return self._block(
                "div li article" if self.tagged == 1 else "div li", content
            )

        heading = self._some(
            (0.7, lambda: self._block("h2 h3 h4", self._phrase("comments", 2)))
        )
        return self._region("comments", heading + self._several(1, 5, build_comment))

    def _insert(self) -> str:
        """Generate a hard negative: boilerplate that differs from article text only by its tag or class."""
        marker = self.random.choice(sorted(BOILERPLATE_MARKERS))
        tag, class_name = (
            (self.random.choice(["div", "section"]), marker[1:])
            if marker[0] == "."
            else (marker, "")
        )
        return f'<{tag} class="{class_name}">{self._several(1, 3, lambda: self._prose(150))}</{tag}>'

    def _article(self) -> str:
        headline = self._some(
            (
                0.85,
                lambda: self._block(
                    "h1 h1 h1 h2", MAIN_TEXT_MARKER + self._or_stock(self._text(1, 14))
                ),
            )
        )
        if (
            headline.startswith("<h1")
            and 1 in (self.tagged, self.named)
            and self.random.random() < 0.3
        ):
            headline = self._region("header", headline)
        tag = self.random.choice(["p", "p", "p", "p", "div"])
        short_probability = self.random.choice([0.1, 0.2, 0.3, max(self.tagged, 0.2)])
        body = self._several(
            1,
            self.random.choice([1, 4, 8, 20]),
            lambda: self._passage(tag, short_probability),
        )
        trailing_boilerplate = self._some(
            (0.1, self._advert),
            (0.1, self._comments),
            (0.05, self._form),
            (0.05, self._footer),
        )
        return self._region(
            "article", headline + self._wrapped(body) + trailing_boilerplate
        )

    def _passage(self, tag: str, short_probability: float) -> str:
        """Generate an article paragraph, optionally followed by other content blocks or boilerplate."""

        def build_items(container_tags: str, item_tags: str) -> str:
            return self._block(
                container_tags,
                self._several(
                    2,
                    4,
                    lambda: self._block(
                        item_tags, MAIN_TEXT_MARKER + self._text(1, 25)
                    ),
                ),
            )

        text = (
            self._text(1, 20, ".")
            if self.random.random() < short_probability
            else self._text(15, 150, ".")
        )
        if len(text) > 80 and self.random.random() < 0.2:
            text = f"{text} {self._link(5)}{self._text(1, 20, '.')}"
        return self._block(tag, MAIN_TEXT_MARKER + self._or_stock(text)) + self._some(
            (
                0.1,
                lambda: self._block("h2 h3 h4", MAIN_TEXT_MARKER + self._text(1, 10)),
            ),
            (0.05, lambda: build_items("ul ol", "li")),
            (0.03, lambda: self._block("table", build_items("tr", "td th"))),
            (
                0.06,
                lambda: self._block(
                    "blockquote pre figcaption dd",
                    MAIN_TEXT_MARKER + self._text(4, 60, "."),
                ),
            ),
            (0.06 * max(self.tagged, self.named), self._advert),
            (0.02, self._sidebar),
            (0.15 * max(self.tagged, self.named), self._insert),
        )
