"""Parse HTML into leaf blocks: runs of visible text between block-level tags."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")
# HTML elements that start a new line.
BLOCK_TAGS = HEADINGS + tuple(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup legend li main menu nav ol p pre section summary
    table td th tr ul""".split()
)
_BLOCK_TAG_SET = frozenset(BLOCK_TAGS)
# Skip raw text elements, whose content is not markup, and elements that contain no body text.
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for tag in ("script", "style", "title", "textarea", "noscript", "iframe")
}
_IGNORED_TAGS = frozenset(
    "audio button canvas object select svg template video".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Maps each start tag to the open elements it implicitly closes, as their end tags are optional.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    **dict.fromkeys(["dd", "dt"], {"dd", "dt"}),
    **dict.fromkeys(["td", "th"], {"td", "th"}),
    "tr": {"td", "th", "tr"},
}

_MARKUP_PATTERN = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?"""
    r"""|(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>=]++|=)*+)>?)""",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display:\s*none|visibility:\s*hidden", re.IGNORECASE
)
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Very long numeric references can exceed Python's int parsing limit and are not valid code points.
_OVERSIZED_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")


@dataclass(eq=False)
class Element:
    """A block-level element with tokens from its class, id and role attributes."""

    tag: str
    names: list[str]
    parent: Element | None
    hidden: bool = False


class Block(NamedTuple):
    text: str
    link_chars: int
    element: Element


def parse_page(html: str) -> tuple[list[Element], list[Block]]:
    """Parse a page into its elements and text blocks, in document order.

    Malformed markup is handled much as in a browser. Character references are decoded, and
    whitespace within a block, including a single ``<br>``, is collapsed to one space.
    """
    parser = _PageParser()
    for text, closing, tag, attributes in _tokenize_html(html):
        if text:
            parser.add(text)
        if closing:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
    parser.end_block()
    return parser.elements, parser.blocks


def _tokenize_html(html: str) -> Iterator[tuple]:
    """Yield (text, closing slash, tag name, attributes) for each text run and the tag after it."""
    pos = 0
    while match := _MARKUP_PATTERN.search(html, pos):
        closing, tag, attributes = match.groups()
        yield html[pos : match.start()], closing, tag, attributes
        pos = match.end()
        if (
            tag
            and not closing
            and tag.lower() in _RAW_TEXT_END_PATTERNS
            and not attributes.endswith("/")
        ):
            pos = _RAW_TEXT_END_PATTERNS[tag.lower()].search(html, pos).end()
    yield html[pos:], None, None, None


class _PageParser:
    def __init__(self) -> None:
        self.elements = [Element("html", [], None)]
        self.blocks: list[Block] = []
        self._current = self.elements[0]
        self._open_tags: Counter[str] = Counter()
        self._link_holder: Element | None = None
        self._texts: list[str] = []
        self._link_chars = 0
        self._after_break = False

    def add(self, text: str) -> None:
        if self._current.hidden:
            return
        if "&" in text:
            text = unescape(_OVERSIZED_CHARREF_PATTERN.sub("�", text))
        self._texts.append(text)
        self._after_break = self._after_break and text.isspace()
        if self._link_holder:
            self._link_chars += len(text.strip())

    def open(self, tag: str, raw_attributes: str) -> None:
        attributes = {
            name.lower(): value
            for name, value in _ATTRIBUTE_PATTERN.findall(raw_attributes)
        }
        is_block = tag in _BLOCK_TAG_SET
        if (is_block or tag == "hr") and not self._current.hidden:
            self.end_block()
        while is_block and self._current.tag in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
            self._pop()

        if tag == "br":
            if self._after_break:
                self.end_block()
            self.add(" ")
            self._after_break = True
        elif tag not in _VOID_TAGS and (is_block or not raw_attributes.endswith("/")):
            style = attributes.get("style", "")
            hidden = (
                tag in _IGNORED_TAGS
                or "hidden" in attributes
                or bool(_HIDDEN_STYLE_PATTERN.search(style))
            )
            if is_block or hidden:
                self._push(tag, attributes, hidden)
            elif tag == "a" and "href" in attributes:
                self._link_holder = self._current

    def close(self, tag: str) -> None:
        if tag == "a":
            self._link_holder = None
        if tag in _BLOCK_TAG_SET and not self._current.hidden:
            self.end_block()
        if self._open_tags[tag]:
            while self._pop() != tag:
                pass

    def end_block(self) -> None:
        if self._texts:
            if text := " ".join("".join(self._texts).split()):
                self.blocks.append(Block(text, self._link_chars, self._current))
            self._texts, self._link_chars = [], 0
        self._after_break = False

    def _push(self, tag: str, attributes: dict[str, str], hidden: bool) -> None:
        attribute_text = " ".join(
            attributes.get(name, "") for name in ("class", "id", "role")
        )
        names = [token.lower() for token in _NAME_PART_PATTERN.findall(attribute_text)]
        self._current = Element(
            tag, names, self._current, hidden or self._current.hidden
        )
        self.elements.append(self._current)
        self._open_tags[tag] += 1

    def _pop(self) -> str:
        element = self._current
        if not element.hidden:
            self.end_block()
        if element is self._link_holder:
            self._link_holder = None
        self._current = element.parent
        self._open_tags[element.tag] -= 1
        return element.tag
