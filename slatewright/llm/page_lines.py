"""Parse a web page into lines of text with tag counts, using `HTMLParser` events.

A line is the text between two block boundaries. No DOM tree is built: each line only references its
innermost enclosing block element, and each element references its parent.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from enum import Enum
from html.parser import HTMLParser

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr html legend li main menu nav ol p pre section
    summary table tbody td tfoot th thead tr ul""".split()
)
# Elements that can contain a whole article, as opposed to a paragraph, list or table within it.
CONTAINER_TAGS = frozenset("article body div form html main section td".split())
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is never rendered as body text.
NON_TEXT_TAGS = frozenset(
    """audio button canvas iframe noscript object script select style svg template textarea title
    video""".split()
)
# Maps a start tag to the tags it implicitly closes when they are the innermost open block.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, ARIA roles, and class or id keywords that mark boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle adslot advert advertisement adverts banner breadcrumb breadcrumbs comment
    commentlist comments consent cookie cookies copyright disqus footer gdpr header masthead menu
    modal nav navbar navigation newsletter notice pagination popup promo related replies reply share
    sidebar signup social sponsor sponsored subscribe toolbar topnav widget""".split()
)
# Classes such as `has-sidebar` or `tag-cookies` describe a wrapper and do not mark boilerplate.
QUALIFIERS = frozenset("category has no tag with without".split())
# An `entry-header` is the article header, not the page header.
ARTICLE_WORDS = frozenset("article entry post story".split())
NAME_PARTS = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class BoilerplateMark(Enum):
    """The kind of signal that marks an element as boilerplate."""

    # Its tag or ARIA role.
    DECLARED = 1
    # A class or id consisting only of boilerplate keywords, such as `cookie-notice`.
    NAMED = 2
    # An ambiguous name, such as `related-work`, or a `form` tag.
    HINTED = 3


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element spanning the lines from `first` (inclusive) to `end` (exclusive)."""

    tag: str
    parent: Element | None
    first: int
    end: int = 0
    classes: str | None = None
    mark: BoilerplateMark | None = None
    in_marked_span: bool = False
    unseen: bool = False
    article: Element | None = None


@dataclass(slots=True)
class Line:
    text: str
    n_tags: int
    link_chars: int
    block: Element


class LineReader(HTMLParser):
    """Parses HTML into lines. After `feed` and `close`, `blocks` lists parents before children."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        root = Element("", None, 0)
        self.lines: list[Line] = []
        self.blocks = [root]
        self._open = [root]
        self._open_blocks = [root]
        self._open_tags = Counter()
        self._chunks: list[str] = []
        self._n_tags = self._link_chars = 0
        self._has_own_text = False

    def handle_starttag(self, tag: str, attrs: list) -> None:
        is_block = tag in BLOCK_TAGS
        if is_block and not self._open[-1].unseen:
            self._end_line()
        self._end_implied(tag, is_block)
        self._n_tags += not self._open[-1].unseen
        if tag in VOID_TAGS:
            return
        parent = self._open_blocks[-1]
        attributes = dict(attrs)
        element = Element(tag, parent, len(self.lines), article=parent.article)
        element.classes = attributes.get("class")
        element.mark, element.in_marked_span = (
            _detect_boilerplate_mark(tag, attributes),
            self._open[-1].in_marked_span,
        )
        element.unseen = (
            self._open[-1].unseen or tag in NON_TEXT_TAGS or _is_hidden(tag, attributes)
        )
        if is_block:
            element.article = element if tag == "article" else parent.article
            self.blocks.append(element)
            self._open_blocks.append(element)
        elif element.mark and not self._open_tags["pre"] + self._open_tags["code"]:
            element.in_marked_span = True
        self._open.append(element)
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._open_tags[tag]:
            while self._pop().tag != tag:
                pass
        elif tag in BLOCK_TAGS and not self._open[-1].unseen:
            self._end_line()

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unseen:
            self._chunks.append(data)
            self._has_own_text |= not (self._open[-1].in_marked_span or data.isspace())
            if self._open_tags["a"]:
                self._link_chars += len(data.strip())

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Parse `<![...>` as a comment, as browsers do; the standard parser may raise on it."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        while len(self._open) > 1:
            self._pop()
        self._end_line()
        self.blocks[0].end = len(self.lines)

    def _end_implied(self, tag: str, is_block: bool) -> None:
        if tag == "a" and self._open[-1].tag == "a":
            self._pop()
        while is_block and tag != "br":
            innermost_tag = self._open_blocks[-1].tag
            if innermost_tag != "p" and innermost_tag not in IMPLIED_END_TAGS.get(
                tag, ()
            ):
                break
            if self._open[-1].unseen and not self._open_blocks[-1].unseen:
                break
            self.handle_endtag(innermost_tag)

    def _pop(self) -> Element:
        element = self._open.pop()
        self._open_tags[element.tag] -= 1
        if element is self._open_blocks[-1]:
            if not element.unseen:
                self._end_line()
            self._open_blocks.pop().end = len(self.lines)
        return element

    def _end_line(self) -> None:
        """Flush the buffered text as a line.

        Boilerplate spans are dropped only if they make up the whole line, so sentences stay intact.
        """
        if self._has_own_text and (text := " ".join("".join(self._chunks).split())):
            self.lines.append(
                Line(text, self._n_tags, self._link_chars, self._open_blocks[-1])
            )
            self._n_tags = 0
        self._chunks, self._link_chars, self._has_own_text = [], 0, False


def _is_hidden(tag: str, attributes: dict) -> bool:
    if not attributes or tag in ("html", "body"):
        return False
    hidden_by_style = INVISIBLE_STYLE.search(attributes.get("style") or "")
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(hidden_by_style)
    )


def _detect_boilerplate_mark(tag: str, attributes: dict) -> BoilerplateMark | None:
    if tag in ("html", "body", "main") or tag in HEADING_TAGS:
        return None
    if (
        tag in BOILERPLATE_TAGS
        or (attributes.get("role") or "").lower() in BOILERPLATE_ROLES
    ):
        return BoilerplateMark.DECLARED
    mark = BoilerplateMark.HINTED if tag == "form" else None
    names = (
        attributes[key] or ""
        for key in attributes
        if key in ("class", "id", "itemprop")
    )
    for name in " ".join(names).split():
        words = {word.lower() for word in NAME_PARTS.findall(name)}
        if words & ARTICLE_WORDS:
            words.discard("header")
        if words and words <= BOILERPLATE_WORDS:
            return BoilerplateMark.NAMED
        if words & BOILERPLATE_WORDS and not words & QUALIFIERS:
            mark = BoilerplateMark.HINTED
    return mark
