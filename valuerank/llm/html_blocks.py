"""Parse HTML, including malformed markup, into an element tree and blocks of visible text."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# HTML tag categories.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big button cite code data del dfn em font i img input ins kbd label mark nobr output "
    "picture q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg template "
    "textarea title video".split()
)

# Start tag -> (tags it implicitly closes, scope tags). An element stays open if a scope tag is open inside it.
_IMPLIED_END_TAGS = {
    "a": (("a",), ()),
    "li": (("li",), ("ul", "ol", "menu")),
    **dict.fromkeys(("dd", "dt"), (("dd", "dt"), ("dl",))),
    **dict.fromkeys(("td", "th"), (("td", "th"), ("table",))),
    "tr": (("tr",), ("table",)),
}

_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_TRUNCATED_MARKUP_PATTERN = re.compile("<[a-zA-Z/!?]")
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#0*(\d{1,8})\d*")


@dataclass(eq=False)
class Element:
    """An HTML element. ``names`` holds its space-separated class, id, role and itemprop values."""

    tag: str
    parent: Element | None = None
    names: str = ""
    depth: int = 0
    is_hidden: bool = False
    in_link: bool = False


class Block(NamedTuple):
    """Text between two block boundaries, and the innermost element that contains all of it."""

    text: str
    link_share: float
    element: Element


class Page(NamedTuple):
    """Elements and blocks in document order. The first element is a synthetic root."""

    elements: list[Element]
    blocks: list[Block]


def parse_page(html: str) -> Page:
    parser = _BlockParser()
    # Truncate character references to avoid Python's int digit limit; eight digits already exceed any code point.
    parser.feed(_OVERLONG_CHARREF_PATTERN.sub(r"&#\1", html.removeprefix("\ufeff")))
    if not _TRUNCATED_MARKUP_PATTERN.match(parser.rawdata):
        parser.close()
    parser.end_block()
    return parser.page


def common_ancestor(left: Element, right: Element) -> Element:
    while left is not right:
        left, right = (
            (left.parent, right) if left.depth >= right.depth else (left, right.parent)
        )
    return left


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.page = Page([Element("")], [])
        self._current = self.page.elements[0]
        self._open_depths: dict[str, list[int]] = defaultdict(list)
        self._block_depths = [0]
        self._parts: list[str] = []
        self._link_chars = 0
        self._holder: Element | None = None
        self._open_holder: Element | None = None

    def parse_marked_section(self, start: int, report: bool = True) -> int:
        """Treat ``<![...>`` as a comment, as browsers do. Some versions of the base class raise an error instead."""
        return self.parse_bogus_comment(start, report)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = tag not in _INLINE_TAGS and tag not in _IGNORED_TAGS and tag != "br"
        if tag == "br":
            self.handle_data(" ")
        elif is_block:
            if not self._current.is_hidden or self._current.tag == "p":
                self.end_block()
                self._close_from(self._open_depth("p"))
        if tag in _IMPLIED_END_TAGS:
            end_tags, scope_tags = _IMPLIED_END_TAGS[tag]
            if self._open_depth(*end_tags) > (
                self._open_depth(*scope_tags) if is_block else self._block_depths[-1]
            ):
                self._close_from(self._open_depth(*end_tags))
        if tag not in _VOID_TAGS:
            self._open(tag, {name: value or "" for name, value in attrs}, is_block)

    def handle_endtag(self, tag: str) -> None:
        depth = self._open_depth(tag)
        # An inline end tag, other than </a> or </button>, does not close blocks that are still open inside it.
        if (
            tag not in _INLINE_TAGS
            or tag in ("a", "button")
            or depth > self._block_depths[-1]
        ):
            self._close_from(depth)

    def handle_data(self, data: str) -> None:
        if self._current.is_hidden:
            return
        self._parts.append(data)
        if visible_text := data.strip():
            self._link_chars += len(visible_text) * self._current.in_link
            self._holder = self._open_holder = self._open_holder or self._current

    def end_block(self) -> None:
        if self._holder:
            text = " ".join("".join(self._parts).split())
            self.page.blocks.append(
                Block(text, min(self._link_chars / len(text), 1.0), self._holder)
            )
        self._parts, self._link_chars, self._holder, self._open_holder = (
            [],
            0,
            None,
            None,
        )

    def _open(self, tag: str, attributes: dict[str, str], is_block: bool) -> None:
        parent = self._current
        names = " ".join(
            attributes[name]
            for name in ("class", "id", "role", "itemprop")
            if name in attributes
        )
        hides_content = (
            tag in _IGNORED_TAGS
            or "hidden" in attributes
            or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))
        )
        is_hidden = parent.is_hidden or (hides_content and tag not in ("html", "body"))
        in_link = parent.in_link or (tag == "a" and "href" in attributes)
        self._current = Element(
            tag, parent, names, parent.depth + 1, is_hidden, in_link
        )
        self.page.elements.append(self._current)
        self._open_depths[tag].append(self._current.depth)
        if is_block:
            self._block_depths.append(self._current.depth)

    def _open_depth(self, *tags: str) -> int:
        """Return the depth of the innermost open element matching any of ``tags``, or 0 if there is none."""
        return max(
            (self._open_depths[tag][-1] for tag in tags if self._open_depths[tag]),
            default=0,
        )

    def _close_from(self, depth: int) -> None:
        while 0 < depth <= self._current.depth:
            if self._block_depths[-1] == self._current.depth:
                self._block_depths.pop()
                if not self._current.is_hidden:
                    self.end_block()
            if self._open_holder is self._current:
                self._open_holder = self._current.parent
            self._open_depths[self._current.tag].pop()
            self._current = self._current.parent
