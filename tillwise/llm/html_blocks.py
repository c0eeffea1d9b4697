"""Parse an HTML page into leaf blocks: runs of visible text, each with its position in the element tree.

Malformed markup is repaired much as in a browser. Time and memory are linear in page size at any nesting depth.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section
    summary table tbody td tfoot th thead tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is not treated as page text.
NON_CONTENT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "li": {"li"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop")
# Numeric references far outside the Unicode range, which may exceed Python's integer parsing limit.
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#\d{100,};?")
_MARKUP_START = re.compile(r"<[a-zA-Z/!?]")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False)
class Element:
    """A block-level element. ``names`` holds the values of its class, id, role and itemprop attributes."""

    tag: str
    names: str = ""
    parent: "Element | None" = field(default=None, repr=False)


@dataclass(eq=False)
class Block:
    """Text with character references decoded and whitespace collapsed. ``link_chars`` is its link text length."""

    text: str
    link_chars: int
    element: Element


@dataclass
class Page:
    """Elements and blocks in document order. The first element is the root."""

    elements: list[Element]
    blocks: list[Block]


def parse_page(html: str) -> Page:
    parser = _BlockParser()
    parser.feed(_OVERLONG_CHAR_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", html))
    parser.close()
    return parser.page


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self._element = Element("root")
        self.page = Page([self._element], [])
        # Stack of open tags: the tag name, plus the element and hidden state to restore when it closes.
        self._open: list[tuple[str, Element, bool]] = []
        self._open_count: Counter[str] = Counter()
        self._is_hidden = False
        self._texts: list[str] = []
        self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        while self._is_hidden and _implies_end_tag(tag, self._open[-1][0]):
            self.handle_endtag(self._open[-1][0])
        if tag in BLOCK_TAGS and not self._is_hidden:
            while _implies_end_tag(tag, self._element.tag):
                self.handle_endtag(self._element.tag)
            self._end_block()
        if tag == "br":
            self.handle_data(" ")
        if tag in VOID_TAGS:
            return
        self._open.append((tag, self._element, self._is_hidden))
        self._open_count[tag] += 1
        attributes = dict(attrs)
        if tag in NON_CONTENT_TAGS or (
            attributes and tag not in ("html", "body") and _is_hidden(attributes)
        ):
            self._is_hidden = True
        if tag in BLOCK_TAGS and not self._is_hidden:
            names = (
                " ".join(attributes.get(name) or "" for name in _NAMING_ATTRIBUTES)
                if attributes
                else ""
            )
            self._element = Element(tag, names, self._element)
            self.page.elements.append(self._element)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS and not self._is_hidden:
            self._end_block()
        initial_open_count = self._open_count[tag]
        while initial_open_count and self._open_count[tag] == initial_open_count:
            closed_tag, element, self._is_hidden = self._open.pop()
            self._open_count[closed_tag] -= 1
            if element is not self._element:
                self._end_block()
                self._element = element

    def handle_data(self, data: str) -> None:
        if not self._is_hidden:
            self._texts.append(data)
            if self._open_count["a"]:
                self._link_chars += len(data.strip())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The base class fails on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        """Finish parsing and drop any unterminated tag or comment, which the base class retries in quadratic time."""
        if _MARKUP_START.match(self.rawdata):
            self.rawdata = ""
        super().close()
        self._end_block()

    def _end_block(self) -> None:
        if self._texts:
            if text := " ".join("".join(self._texts).split()):
                self.page.blocks.append(
                    Block(text, min(self._link_chars, len(text)), self._element)
                )
            self._texts, self._link_chars = [], 0


def _implies_end_tag(start_tag: str, open_tag: str) -> bool:
    return start_tag in BLOCK_TAGS and (
        open_tag == "p" or open_tag in IMPLIED_END_TAGS.get(start_tag, ())
    )


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE.search(attributes.get("style") or "")
    )
