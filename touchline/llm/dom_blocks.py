"""Parse an HTML page into leaf blocks: the runs of text between block-level tags, each with its position in the DOM.

Malformed block structure is handled as in a browser: end tags may be implied, unmatched end tags are ignored, and
open elements are closed at the end of the page. Parsing takes linear time in the page size, regardless of nesting depth.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

HEADING_TAGS = ("h1", "h2", "h3", "h4", "h5", "h6")
# Block-level elements that hold a single paragraph of text, and those that contain other blocks.
PARAGRAPH_TAGS = (
    *HEADING_TAGS,
    *"address caption dd dt figcaption legend li p pre summary th".split(),
)
CONTAINER_TAGS = tuple(
    """article aside blockquote center details dialog div dl fieldset figure footer form header hgroup main menu nav
    ol section table td tr ul""".split()
)
_BLOCK_LEVEL_TAGS = frozenset((*PARAGRAPH_TAGS, *CONTAINER_TAGS))
_VOID_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta source track wbr".split()
)
# Elements whose content is excluded from the page text. Raw text elements contain no markup and extend to the end of
# the page if unclosed. The others may be nested.
_RAW_TEXT_TAGS = frozenset("script style textarea title".split())
_NON_RENDERED_TAGS = _RAW_TEXT_TAGS | set(
    "audio canvas datalist iframe noframes noscript object rp select svg template video".split()
)
# Inline elements that are skipped when hidden. A failed search for the end tag happens at most once per tag per page.
_INLINE_TAGS = frozenset(
    "a b button cite code em font i ins label small span strong sub sup time u".split()
)
# The open elements that each start tag implicitly closes, in addition to an open paragraph.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    **dict.fromkeys(("dd", "dt"), ("dd", "dt")),
    **dict.fromkeys(("td", "th"), ("td", "th")),
    "tr": ("caption", "td", "th", "tr"),
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS),
}

_MARKUP = re.compile(
    r"""<(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?"""
    r"""|<!--.*?(?:(?<=--)>|--!>|\Z)|<[!?/][^>]*+>?""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_SCRIPT_TOKEN = re.compile(r"(<!(?=--))|(-->)|<(/?)script(?![^\s/>])", re.IGNORECASE)
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{1000,};?")


@dataclass(slots=True)
class Element:
    """A block-level element. ``parent`` is an index into the page's elements, where index 0 is the root."""

    tag: str
    cues: int
    parent: int


class Block(NamedTuple):
    """A block's plain text, its number of characters inside links, and the index of its enclosing element."""

    text: str
    linked: int
    element: int


class Page:
    """A parsed page, with its ``title`` and its ``elements`` and non-empty ``blocks`` in document order.

    ``get_cues`` maps an element's tag and attributes to a bitmask. An inline element with a non-zero mask is treated
    as a block unless it appears in running text. Within running text, buttons and hidden elements are skipped.
    """

    def __init__(self, source: str, get_cues: Callable[[str, str], int]):
        self.title = ""
        self.elements = [Element("", 0, 0)]
        self.blocks = []
        self._cues_of = get_cues
        self._current = 0
        self._open = Counter()
        self._parts = []
        self._linked = 0
        self._link_in = None
        pos, unclosed_tags = 0, set()
        while match := _MARKUP.search(source, pos):
            if match.start() > pos:
                self._add_text(source[pos : match.start()])
            pos, (slash, tag, attributes) = match.end(), match.groups("")
            tag = tag.lower()
            if tag in _VOID_TAGS:
                self._separate(tag)
            elif slash:
                self._end(tag)
            elif tag in _NON_RENDERED_TAGS or self._interrupts(tag, attributes):
                if tag not in unclosed_tags and not _is_self_closing(attributes):
                    pos = self._skip(source, pos, tag, unclosed_tags)
            elif tag:
                self._start(tag, attributes)
        self._add_text(source[pos:])
        self._finish_block()

    def _in_running_text(self) -> bool:
        return bool(self._parts) or self.elements[self._current].tag in PARAGRAPH_TAGS

    def _interrupts(self, tag: str, attributes: str) -> bool:
        return (
            tag in _INLINE_TAGS
            and (tag == "button" or is_hidden(attributes))
            and self._in_running_text()
        )

    def _skip(self, source: str, pos: int, tag: str, unclosed_tags: set[str]) -> int:
        """Skip a non-rendered element and return the offset at which parsing resumes."""
        end_tag = (
            _find_raw_text_end(source, pos, tag)
            if tag in _RAW_TEXT_TAGS
            else _find_matching_end_tag(source, pos, tag)
        )
        if not end_tag:
            unclosed_tags.add(tag)
            return len(source) if tag in _RAW_TEXT_TAGS else pos
        if tag == "title":
            self.title = self.title or " ".join(
                _unescape_html(source[pos : end_tag.start()]).split()
            )
        return end_tag.end()

    def _separate(self, tag: str) -> None:
        if tag == "br":
            self._add_text(" ")
        elif tag == "hr":
            self._finish_block()

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_LEVEL_TAGS:
            self._finish_block()
            while (
                current_tag := self.elements[self._current].tag
            ) == "p" or current_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._leave()
            self._enter(tag, self._cues_of(tag, attributes))
        elif not self._in_running_text():
            if cues := self._cues_of(tag, attributes):
                self._enter(tag, cues)
        if tag == "a":
            self._link_in = self._current if "href" in attributes.lower() else None

    def _end(self, tag: str) -> None:
        if tag == "a":
            self._link_in = None
        if tag in HEADING_TAGS and self.elements[self._current].tag in HEADING_TAGS:
            tag = self.elements[self._current].tag
        if self._open[tag] or tag == "p":
            self._finish_block()
        while self._open[tag] and self._leave() != tag:
            pass

    def _enter(self, tag: str, cues: int) -> None:
        self.elements.append(Element(tag, cues, self._current))
        self._current = len(self.elements) - 1
        self._open[tag] += 1

    def _leave(self) -> str:
        element = self.elements[self._current]
        if self._link_in == self._current:
            self._link_in = None
        self._current = element.parent
        self._open[element.tag] -= 1
        return element.tag

    def _add_text(self, text: str) -> None:
        if self._parts or text.strip():
            self._parts.append(text := _unescape_html(text))
            if self._link_in is not None:
                self._linked += len(text.strip())

    def _finish_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                self.blocks.append(
                    Block(text, min(self._linked, len(text)), self._current)
                )
            self._parts, self._linked = [], 0


def parse_attributes(attributes: str) -> dict[str, str]:
    """Parse a start tag's attributes into a dict keyed by lower-case name, keeping the first of any duplicates."""
    return {
        name.lower(): "".join(value)
        for name, *value in reversed(_ATTRIBUTE.findall(attributes))
    }


def is_hidden(attributes: str) -> bool:
    """Return whether a start tag's attributes hide the element in a browser."""
    if "hidden" not in (lowered := attributes.lower()) and "none" not in lowered:
        return False
    values = parse_attributes(attributes)
    return "hidden" in values or bool(_HIDDEN_STYLE.search(values.get("style", "")))


def _is_self_closing(attributes: str) -> bool:
    """Return whether a tag is self-closing. In an unquoted value like ``src=/js/``, the trailing slash is part of the value."""
    return attributes.endswith("/") and (
        attributes.endswith(('"/', "'/")) or "=" not in attributes.split()[-1]
    )


def _find_raw_text_end(source: str, pos: int, tag: str) -> re.Match | None:
    """Find the end tag of a raw text element. A nested script inside an HTML comment does not close the outer script."""
    if tag == "script":
        in_comment = in_nested_script = False
        for match in _SCRIPT_TOKEN.finditer(source, pos):
            comment_start, comment_end, slash = match.groups()
            if slash and not in_nested_script:
                break
            in_comment = bool(comment_start or in_comment and not comment_end)
            pos = match.end()
            in_nested_script = (
                in_nested_script if comment_start else in_comment and not slash
            )
    return re.compile(rf"</{tag}(?![^\s/>])[^>]*>?", re.IGNORECASE).search(source, pos)


def _find_matching_end_tag(source: str, pos: int, tag: str) -> re.Match | None:
    """Find the end tag of the element opened before ``pos``, skipping nested elements with the same tag."""
    depth = 1
    while match := _MARKUP.search(source, pos):
        pos, (slash, inner_tag, attributes) = match.end(), match.groups("")
        inner_tag = inner_tag.lower()
        is_opening = not slash and not _is_self_closing(attributes)
        if inner_tag == tag:
            depth += -1 if slash else is_opening
            if not depth:
                return match
        elif inner_tag == "script" and is_opening:
            pos = (
                end_tag.end()
                if (end_tag := _find_raw_text_end(source, pos, inner_tag))
                else len(source)
            )
    return None


def _unescape_html(text: str) -> str:
    """Unescape HTML entities, first replacing overlong numeric references, which can exceed Python's int parsing limit."""
    return html.unescape(_OVERLONG_REFERENCE.sub("�", text)) if "&" in text else text
