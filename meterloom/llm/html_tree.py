"""Parse real-world HTML into elements and text blocks, tolerating unclosed and unmatched tags."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

# Standard HTML element categories: block elements start a new text block, void elements have no content,
# and raw text elements contain neither markup nor visible text.
BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody
    td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?|\Z", re.I)
    for tag in "iframe noembed noframes noscript script style textarea title".split()
}

# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))|<[!?][^>]*+>?"""
    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?""",
    re.S,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
# A numeric character reference too large for any code point, which the standard library may fail to convert.
_OVERLONG_REFERENCE = re.compile(r"&#0*+([0-9]{8})[0-9]*+|&#0++([0-9]*+)")


def _is_self_closing(raw_attributes: str) -> bool:
    """Return whether a start tag ends with a slash that is not part of an unquoted attribute value."""
    return raw_attributes.endswith("/") and (
        raw_attributes.endswith(('"/', "'/")) or "=" not in raw_attributes.split()[-1]
    )


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element. ``block`` is the element itself if block-level, otherwise its nearest block-level ancestor."""

    tag: str
    attributes: dict[str, str]
    parent: Element | None = field(repr=False)
    block: Element = field(init=False, repr=False)
    in_link: bool = field(init=False)

    def __post_init__(self) -> None:
        self.block = (
            self if self.parent is None or self.tag in BLOCK_TAGS else self.parent.block
        )
        self.in_link = (
            self.tag == "a"
            and "href" in self.attributes
            or bool(self.parent and self.parent.in_link)
        )

    def lineage(self) -> Iterator[Element]:
        """Yield this element, then its ancestors up to the root."""
        element = self
        while element:
            yield element
            element = element.parent


class Page:
    """A parsed HTML page.

    ``elements`` lists parents before children. Each entry of ``blocks`` is a list of ``(element, text)`` runs.
    A single ``<br>`` is treated as a space, and two in a row end a block.
    """

    def __init__(self, html: str):
        self.elements = [Element("html", {}, None)]
        self.blocks: list[list[tuple[Element, str]]] = [[]]
        self._current = self.elements[0]
        self._open_tags = Counter()
        self._after_break = False
        position = 0
        while match := _MARKUP.search(html, position):
            self._text(html[position : match.start()])
            position = match.end()
            closing_slash, tag, raw_attributes = match.groups("")
            tag = tag.lower()
            if closing_slash:
                self._end_tag(tag)
            elif tag in _RAW_TEXT_END_PATTERNS and not _is_self_closing(raw_attributes):
                position = _RAW_TEXT_END_PATTERNS[tag].search(html, position).end()
            elif tag:
                self._start_tag(tag, raw_attributes)
        self._text(html[position:])

    def _text(self, text: str) -> None:
        if text:
            self.blocks[-1].append(
                (self._current, unescape(_OVERLONG_REFERENCE.sub(r"&#0\1\2", text)))
            )
            self._after_break &= text.isspace()

    def _end_block(self) -> None:
        if self.blocks[-1]:
            self.blocks.append([])

    def _start_tag(self, tag: str, raw_attributes: str) -> None:
        if tag in BLOCK_TAGS:
            while (
                self._current.block.tag == "p"
                or self._current.block.tag in _IMPLIED_END_TAGS.get(tag, ())
            ):
                self._end_tag(self._current.block.tag)
            self._end_block()
        elif tag == "a":
            self._end_tag(tag)
        elif tag == "br":
            if self._after_break:
                self._end_block()
            self._text(" ")
            self._after_break = True
        if tag not in _VOID_TAGS and not _is_self_closing(raw_attributes):
            attributes = {
                name.lower(): "".join(value)
                for name, *value in _ATTRIBUTE.findall(raw_attributes)
            }
            self._current = Element(tag, attributes, self._current)
            self.elements.append(self._current)
            self._open_tags[tag] += 1

    def _end_tag(self, tag: str) -> None:
        if self._open_tags[tag]:
            for element in self._current.lineage():
                self._open_tags[element.tag] -= 1
                if element.block is element:
                    self._end_block()
                if element.tag == tag:
                    self._current = element.parent
                    return
        elif tag == "p":
            self._end_block()
