"""Convert ``HTMLParser`` events into lines of text, each with its tag count and link text length.

A line is the text between two block boundaries, so minified and indented pages produce the same metrics.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser


def _name_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


HEADINGS = _name_set("h1 h2 h3 h4 h5 h6")
# Text content elements, as opposed to page layout elements.
_TEXT_BLOCKS = HEADINGS | _name_set(
    "address blockquote caption dd dl dt figcaption figure li ol p pre summary ul"
)
_TABLE_PARTS = _name_set("table tbody td tfoot th thead tr")
_LAYOUT_TAGS = _name_set(
    "article aside body center details dialog div fieldset footer form header html main menu nav section"
)
_BLOCK_TAGS = _TEXT_BLOCKS | _TABLE_PARTS | _LAYOUT_TAGS | {"hr"}
_VOID_TAGS = _name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_IGNORED_TAGS = _name_set(
    "audio button canvas iframe noscript object option script select style svg template textarea title video"
)
# Maps each element with an optional end tag to the open elements that its start tag implicitly closes.
_IMPLIED_END_TAGS = {
    "li": _name_set("li"),
    "dd": _name_set("dd dt"),
    "dt": _name_set("dd dt"),
    "td": _name_set("td th"),
    "th": _name_set("td th"),
    "tr": _name_set("td th tr"),
}

# Boilerplate is detected by tag, by ARIA role, and by keywords in a class or id.
_BOILERPLATE_TAGS = _name_set("aside dialog footer form header menu nav")
_BOILERPLATE_ROLES = _name_set(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search"
)
_BOILERPLATE_WORDS = _name_set(
    """ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie
    cookies discussion footer header masthead menu modal nav navbar navigation newsletter notice pagination popup
    promo related replies reply share sharing sidebar signup social sponsor sponsored subscribe widget"""
)
# Modifier classes such as "has-sidebar" describe a property of an element, not its purpose.
_MODIFIER_CLASS_PREFIX = re.compile(r"(has|no|with|without|tag|category)[-_]")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element spanning the lines from ``first`` (inclusive) to ``end`` (exclusive)."""

    tag: str
    parent: Element | None
    first: int
    end: int = 0
    classes: str | None = None
    is_furniture: bool = False
    is_unread: bool = False
    in_link: bool = False
    block: Element | None = None  # nearest block element (self or ancestor)
    box: Element | None = None  # nearest layout element (self or ancestor)
    article: Element | None = (
        None  # nearest element marked as an article or as the main content
    )


@dataclass(slots=True)
class Line:
    text: str
    tags: int
    linked_chars: int
    element: Element


def parse_page(html: str) -> tuple[list[Line], list[Element]]:
    """Return a page's visible lines and block elements in document order. Tolerates malformed markup."""
    parser = _LineParser()
    parser.feed(html)
    parser.close()
    return parser.lines, parser.blocks


class _LineParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        root = Element("html", None, 0)
        root.block = root.box = self._top = root
        self.lines: list[Line] = []
        self.blocks = [root]
        self._open: Counter[str] = Counter()
        self._parts: list[str] = []
        self._tags = self._linked_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS or tag == "br":
            self._end_line()
        while tag in _BLOCK_TAGS and self._is_closed_by(tag):
            self._close(self._top.block.tag)
        self._tags += 1
        if tag not in _VOID_TAGS:
            self._push(tag, dict(attrs))

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if tag in _BLOCK_TAGS:
            self._end_line()
        if self._open[tag] and (
            tag in _BLOCK_TAGS
            or tag in _IGNORED_TAGS
            or self._top.tag not in _BLOCK_TAGS
        ):
            self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self._top.is_unread:
            self._parts.append(data)
            self._linked_chars += len(data.strip()) if self._top.in_link else 0

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Treat ``<![...>`` as a comment, as browsers do. Some ``HTMLParser`` versions raise an error instead."""
        return self.parse_bogus_comment(start, report)

    def close(self) -> None:
        super().close()
        while self._top.parent:
            self._pop()
        self._end_line()
        self._top.end = len(self.lines)

    def _is_closed_by(self, tag: str) -> bool:
        """Return whether ``tag`` implicitly closes the open block.

        Any block closes a paragraph, unless it is nested in an ignored child element such as ``<svg>``.
        """
        block = self._top.block
        return block.tag in _IMPLIED_END_TAGS.get(tag, ()) or (
            block.tag == "p" and self._top.is_unread == block.is_unread
        )

    def _push(self, tag: str, attrs: dict[str, str | None]) -> None:
        parent, is_block = self._top, tag in _BLOCK_TAGS
        element = Element(tag, parent, len(self.lines), classes=attrs.get("class"))
        # Per the HTML standard, a nested article holds related content such as a comment.
        element.is_furniture = _is_boilerplate(tag, attrs) or (
            tag == "article" and self._open[tag] > 0
        )
        is_inline_boilerplate = (
            element.is_furniture
            and not is_block
            and parent.block.tag not in _TEXT_BLOCKS
        )
        element.is_unread = (
            parent.is_unread
            or tag in _IGNORED_TAGS
            or is_inline_boilerplate
            or _is_hidden(attrs)
        )
        element.in_link = parent.in_link or (tag == "a" and "href" in attrs)
        element.block = element if is_block else parent.block
        element.box = element if tag in _LAYOUT_TAGS or tag == "td" else parent.box
        element.article = element if _is_article(tag, attrs) else parent.article
        self._top = element
        self._open[tag] += 1
        if is_block:
            self.blocks.append(element)

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag`` and its descendants. An inline end tag never closes a block."""
        closes_blocks = tag in _BLOCK_TAGS or tag in _IGNORED_TAGS
        while (
            closes_blocks or self._top.tag not in _BLOCK_TAGS
        ) and self._pop() != tag:
            pass

    def _pop(self) -> str:
        element = self._top
        if element.tag in _BLOCK_TAGS:
            self._end_line()
        element.end, self._top = len(self.lines), element.parent
        self._open[element.tag] -= 1
        return element.tag

    def _end_line(self) -> None:
        if self._parts and not self._top.is_unread:
            if text := " ".join("".join(self._parts).split()):
                self.lines.append(
                    Line(
                        text,
                        self._tags,
                        min(self._linked_chars, len(text)),
                        self._top.block,
                    )
                )
                self._tags = 0
            self._parts, self._linked_chars = [], 0


def _is_article(tag: str, attrs: dict[str, str | None]) -> bool:
    has_article_marker = tag in ("article", "main") or attrs.get("role") in (
        "article",
        "main",
    )
    return tag in _LAYOUT_TAGS and has_article_marker


def _is_hidden(attrs: dict[str, str | None]) -> bool:
    return bool(attrs) and (
        "hidden" in attrs or bool(_HIDDEN_STYLE.search(attrs.get("style") or ""))
    )


def _is_boilerplate(tag: str, attrs: dict[str, str | None]) -> bool:
    if tag in _BOILERPLATE_TAGS or attrs.get("role") in _BOILERPLATE_ROLES:
        return True
    # Skip headings, whose ids are usually generated from their text.
    should_check_names = (
        bool(attrs) and tag not in HEADINGS and tag not in ("html", "body", "main")
    )
    return should_check_names and _has_boilerplate_name(
        f"{attrs.get('class') or ''} {attrs.get('id') or ''}"
    )


@lru_cache(maxsize=4096)
def _has_boilerplate_name(names: str) -> bool:
    filtered_names = " ".join(
        name for name in names.split() if not _MODIFIER_CLASS_PREFIX.match(name)
    )
    return any(
        word.lower() in _BOILERPLATE_WORDS
        for word in re.findall(r"[A-Z]?[a-z0-9]+|[A-Z]+", filtered_names)
    )
