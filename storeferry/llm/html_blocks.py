"""Split HTML into text blocks in a single linear scan that tolerates malformed markup."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from enum import IntEnum
from functools import lru_cache
from html import unescape

_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT = frozenset(
    "script style title textarea noscript iframe noembed noframes".split()
)
_BLOCKS = _HEADINGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr legend li main menu nav ol p pre section
    summary table tbody td tfoot th thead tr ul""".split()
)
_CLOSED_BY_NEXT = frozenset("p li dd dt td th tr".split()) | _HEADINGS
_NEVER_SHOWN = frozenset("audio button canvas object select svg template video".split())
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())

# Keywords in a class, id or role that identify boilerplate, the article, or the main content.
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert adverts advertisement advertising alert alertdialog banner
    breadcrumb breadcrumbs comment commentlist comments complementary consent contentinfo cookie
    cookies copyright dialog disclaimer disqus foot footer gdpr header masthead menu modal nav
    navbar navigation newsletter notice pager pagination popup promo related replies reply respond
    search share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar
    widget""".split()
)
_ARTICLE_NAME = re.compile(r"(article|entry|post|story)([-_]*(body|content|text))?")
_MAIN_NAME = re.compile(r"(main[-_]*)?content|main")
_LAYOUT_NAME = re.compile(r"(^|[-_])(has|no|with|without)[-_]|^(tag|category)-")

_MARKUP = re.compile(
    r"""<(?: (/?)([a-zA-Z][^\s/>]*+) ((?: [^>=]++ | =\s*+(?:"[^"]*+"|'[^']*+')? )*+) (?:>|\Z)
           | !--.*?(?:-->|\Z)
           | [!?/][^>]*+(?:>|\Z) )""",
    re.VERBOSE | re.DOTALL,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}\b[^>]*+>?|\Z", re.IGNORECASE) for tag in _RAW_TEXT
}


class Scope(IntEnum):
    PAGE = 0
    MAIN = 1
    ARTICLE = 2


@dataclass(slots=True, eq=False)
class Element:
    """A block-level or hidden element spanning the source offsets ``start`` to ``end``."""

    tag: str
    parent: Element | None
    start: int
    end: int
    scope: Scope = Scope.PAGE
    is_boilerplate: bool = False
    is_hidden: bool = False
    wraps_content: bool = False

    def holds(self, block: Block) -> bool:
        return self.start <= block.offset < self.end


@dataclass(slots=True)
class Block:
    """A text block starting at ``offset``. ``linked`` is the number of characters inside links."""

    text: str
    linked: int
    element: Element
    offset: int

    @property
    def heading(self) -> str | None:
        return self.element.tag if self.element.tag in _HEADINGS else None


def split_blocks(html: str) -> list[Block]:
    """Return the visible text blocks in document order, each with its classified element."""
    state = _PageState(len(html))
    position = int(html.startswith("\N{BYTE ORDER MARK}"))
    while match := _MARKUP.search(html, position):
        if match.start() > position:
            state.add_text(html[position : match.start()], position)
        position = match.end()
        closing, tag, attributes = match.groups()
        if not tag:
            continue
        tag = tag.lower()
        if closing:
            state.close(tag, match.start())
        elif tag in _RAW_TEXT and not attributes.endswith("/"):
            position = _RAW_TEXT_END[tag].search(html, position).end()
        else:
            state.open(tag, attributes, match.start())
    state.add_text(html[position:], position)
    return state.finish()


class _PageState:
    """Parser state that tracks the open elements and buffers the current text block."""

    def __init__(self, length: int):
        self._length = length
        self._current = Element("body", None, 0, length)
        self._elements: list[Element] = []
        self._open_tags: Counter[str] = Counter()
        self._blocks: list[Block] = []
        self._pieces: list[str] = []
        self._linked = self._offset = 0
        self._in_link = self._after_break = False

    def add_text(self, source: str, offset: int) -> None:
        if self._current.is_hidden:
            return
        text = (
            unescape(_OVERLONG_REFERENCE.sub("\ufffd", source))
            if "&" in source
            else source
        )
        if not self._pieces:
            self._offset = offset
        self._pieces.append(text)
        self._after_break = self._after_break and text.isspace()
        if self._in_link:
            self._linked += len(" ".join(text.split()))

    def open(self, tag: str, attributes: str, offset: int) -> None:
        if tag == "a":
            self._in_link = "href" in attributes.lower()
        elif tag == "br" and not self._after_break:
            self.add_text(" ", offset)
            self._after_break = True
        elif tag == "br" or tag in _BLOCKS:
            self._end_block()
            if self._current.tag == "p" or self._current.tag == tag in _CLOSED_BY_NEXT:
                self.close(self._current.tag, offset)
        if tag in _VOID or attributes.endswith("/") and tag not in _BLOCKS:
            return

        scope, is_boilerplate, is_hidden = _classify_tag(tag, attributes)
        parent = self._current
        if tag in _BLOCKS or is_hidden or parent.is_hidden:
            properties = (
                max(scope, parent.scope),
                is_boilerplate,
                is_hidden or parent.is_hidden,
            )
            self._current = Element(tag, parent, offset, self._length, *properties)
            self._elements.append(self._current)
            self._open_tags[tag] += 1

    def close(self, tag: str, offset: int) -> None:
        if tag in _BLOCKS:
            self._end_block()
        if tag == "a" or tag in _BLOCKS and tag not in _HEADINGS:
            self._in_link = False
        remaining = self._open_tags[tag] - 1
        while self._open_tags[tag] > remaining >= 0:
            self._open_tags[self._current.tag] -= 1
            self._current.end, self._current = offset, self._current.parent

    def finish(self) -> list[Block]:
        """Flush the last block, propagate boilerplate flags to descendants and return the blocks.

        Elements that wrap the main content are never flagged as boilerplate.
        """
        self._end_block()
        for element in reversed(self._elements):
            is_title = element.tag == "h1" and element.scope > Scope.PAGE
            element.wraps_content |= is_title or element.tag == "main"
            element.parent.wraps_content |= element.wraps_content
        for element in self._elements:
            parent = element.parent
            in_content_header = parent.tag == "header" and parent.scope > Scope.PAGE
            is_flagged = (
                element.is_boilerplate or parent.is_boilerplate or in_content_header
            )
            element.is_boilerplate = is_flagged and not element.wraps_content
        return self._blocks

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self._blocks.append(
                    Block(text, self._linked, self._current, self._offset)
                )
            self._pieces, self._linked, self._after_break = [], 0, False


@lru_cache(maxsize=1024)
def _classify_tag(tag: str, source: str) -> tuple[Scope, bool, bool]:
    """Return ``(scope, is_boilerplate, is_hidden)`` for a start tag and its raw attributes."""
    if tag in ("html", "body"):
        return Scope.PAGE, False, False
    attributes = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(source)
    }
    names = " ".join(
        attributes.get(key, "") for key in ("class", "id", "role", "itemprop")
    ).split()
    names = [name for name in names if not _LAYOUT_NAME.search(name)]
    words = {word.lower() for name in names for word in _NAME_WORD.findall(name)}
    # Skip keyword matching for headings, since their ids just repeat the heading text.
    has_boilerplate_keyword = tag not in _HEADINGS and not words.isdisjoint(
        _BOILERPLATE_WORDS
    )
    is_boilerplate = has_boilerplate_keyword or tag in _BOILERPLATE_TAGS

    style = attributes.get("style", "").replace(" ", "").lower()
    is_hidden = tag in _NEVER_SHOWN or "hidden" in attributes or "display:none" in style
    is_hidden |= is_boilerplate and tag in ("span", "ins") and "comment" not in words

    if tag == "article" or any(_ARTICLE_NAME.fullmatch(name.lower()) for name in names):
        return Scope.ARTICLE, is_boilerplate, is_hidden
    is_main = tag == "main" or any(_MAIN_NAME.fullmatch(name.lower()) for name in names)
    return Scope.MAIN if is_main else Scope.PAGE, is_boilerplate, is_hidden
