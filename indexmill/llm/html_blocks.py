"""Parse an HTML page into visible text blocks, each with its position in the element tree.

The parser makes a single linear-time pass and tolerates malformed markup: end tags may be
missing or unmatched, and a tag or comment may be truncated at the end of the page.
"""

from __future__ import annotations

import re
from collections import defaultdict
from html import unescape
from typing import NamedTuple

# Tags grouped by HTML layout behaviour.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table "
    "tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
# Inside these elements, the end tag of an inline element opened outside them is ignored.
_SCOPE_TAGS = frozenset("article body div html main section td".split())
# Open elements that each start tag implicitly closes. Any block tag also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Tags and class/id/role keywords that mark an element as boilerplate or as the article.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert adverts advertisement advertising alert aside banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies copyright dialog disclaimer discussion disqus foot "
    "footer gdpr header login masthead menu menubar modal nav navbar navigation newsletter notice pager pagination "
    "popup promo recommended related replies reply respond search share sharing sidebar signup social sponsor "
    "sponsored subscribe tags toolbar topbar trending widget".split()
)
_ARTICLE_WORDS = frozenset("article content entry main post story".split())

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    rf"|<(script|style|title|textarea|noscript|iframe)(?=[\s/>]){_ATTRIBUTES}(?<!/)>.*?(?:</\1(?=[\s/>])[^>]*+>?|\Z)"
    rf"|<(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?"
    r"|<[!?/][^>]*+>?",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Modifier classes such as "has-sidebar" or "tag-social" do not indicate an element's role.
_MODIFIER_CLASS = re.compile(r"(?<![^\s_-])(?:has|with|no|tag|category)[_-]\S*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Python raises when parsing an integer with thousands of digits; a valid code point has at most seven.
_NUMERIC_CHAR_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class Element:
    """A node in the element tree. ``container`` is its nearest block-level ancestor."""

    def __init__(self, tag: str, attributes: str = "", parent: Element | None = None):
        words, is_hidden = (
            _parse_attributes(attributes)
            if attributes and tag not in ("html", "body")
            else ((), False)
        )
        self.tag, self.attributes = tag, attributes
        self.has_line_breaks = False
        self.is_code = tag in ("pre", "code") or bool(parent and parent.is_code)
        self.is_link = (tag == "a" and "href" in attributes.lower()) or bool(
            parent and parent.is_link
        )
        self.is_hidden = (
            is_hidden or tag in _IGNORED_TAGS or bool(parent and parent.is_hidden)
        )
        self.is_furniture = tag in _BOILERPLATE_TAGS or not (
            self.is_code or _BOILERPLATE_WORDS.isdisjoint(words)
        )
        self.names_story = not _ARTICLE_WORDS.isdisjoint(words)
        self.is_block = tag in _BLOCK_TAGS or self.is_furniture
        self.container = parent and parent.block
        self.scope = (parent.scope if parent else 0) + (tag in _SCOPE_TAGS)
        self.depth = self.container.depth + 1 if self.container else 0

    @property
    def block(self) -> Element:
        return self if self.is_block else self.container


class Block(NamedTuple):
    """A run of text uninterrupted by block tags, with its link density (the fraction of text inside links)."""

    text: str
    link_share: float
    element: Element


class Page:
    """A parsed page, with text ``blocks`` in reading order and block-level ``elements`` in pre-order."""

    def __init__(self, html: str):
        self.elements = [Element("html")]
        self.blocks: list[Block] = []
        self._open = self.elements[:]
        self._open_by_tag: dict[str, list[Element]] = defaultdict(list)
        self._parts: list[str] = []
        self._link_chars = 0
        offset = 0
        for markup in _MARKUP.finditer(html):
            self._add_text(html[offset : markup.start()])
            offset = markup.end()
            _, is_end_tag, tag, attributes = markup.groups()
            if tag and is_end_tag:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
        self._add_text(html[offset:])
        self._finish_block()

    def _add_text(self, text: str) -> None:
        if text and not self._open[-1].is_hidden:
            text = (
                unescape(_NUMERIC_CHAR_REFERENCE.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            self._parts.append(text)
            self._link_chars += len(text.strip()) if self._open[-1].is_link else 0

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._finish_block()
            while (
                open_tag := self._open[-1].block.tag
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._end(open_tag)
        elif tag in ("a", "br"):
            self._end(tag)
        if tag in _VOID_TAGS or (
            tag not in _BLOCK_TAGS and tag != "a" and attributes.endswith("/")
        ):
            return
        element = Element(tag, attributes, self._open[-1])
        if element.is_block:
            self._finish_block()
            self.elements.append(element)
        self._open.append(element)
        self._open_by_tag[tag].append(element)

    def _end(self, tag: str) -> None:
        if tag == "br":
            self._add_text(" ")
            self._open[-1].block.has_line_breaks = True
        elif tag in _BLOCK_TAGS:
            self._finish_block()
        if not self._open_by_tag[tag]:
            return
        target = self._open_by_tag[tag][-1]
        last_closed = None
        if (
            tag in _BLOCK_TAGS
            or target.is_hidden
            or target.scope == self._open[-1].scope
        ):
            while last_closed is not target:
                if self._open[-1].is_block:
                    self._finish_block()
                last_closed = self._open_by_tag[self._open.pop().tag].pop()

    def _finish_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                self.blocks.append(
                    Block(
                        text,
                        min(self._link_chars / len(text), 1.0),
                        self._open[-1].block,
                    )
                )
            self._parts, self._link_chars = [], 0


def _parse_attributes(attributes: str) -> tuple[list[str], bool]:
    """Return the lowercase words in an element's class, id and role, and whether the element is hidden."""
    values = {
        name.lower(): "".join(value_groups)
        for name, *value_groups in _ATTRIBUTE.findall(attributes)
    }
    names = " ".join(values[name] for name in ("class", "id", "role") if name in values)
    words = (
        [word.lower() for word in _NAME_WORD.findall(_MODIFIER_CLASS.sub("", names))]
        if names
        else []
    )
    return words, "hidden" in values or (
        "style" in values and bool(_HIDDEN_STYLE.search(values["style"]))
    )
