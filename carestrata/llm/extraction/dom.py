"""A lenient, single-pass HTML parser that builds a tree of block elements with text leaves in linear time."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

TEXT_TAG = "#text"

_SKIPPED_TAGS = "script|style|title|template|textarea|select|noscript|iframe|svg"
_TOKEN_PATTERN = re.compile(
    rf"""<!--.*?(?:-->|\Z)
    | <({_SKIPPED_TAGS})(?=[\s/>])(?:[^>]*+(?<=/)>|.*?(?:</\1\s*>|\Z))
    | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
    | <[!?/][^>]*+>?
    | ([^<]++|<)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_INLINE_TAGS = frozenset(
    "a abbr acronym b base bdi bdo big cite code data del dfn em font head i img ins kbd link mark meta nobr picture "
    "q rp rt ruby s samp small source span strike strong sub sup time track tt u var wbr".split()
)
_VOID_TAGS = frozenset("area col embed hr input param".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# The open elements that each start tag implicitly closes, in addition to an open <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead"},
    **dict.fromkeys(["p", *_HEADING_TAGS], _HEADING_TAGS),
}


@dataclass(slots=True)
class Node:
    parent: int
    depth: int
    tag: str
    attributes: str = ""
    text: str = ""
    linked_chars: int = 0


def parse(html: str) -> list[Node]:
    """Parse HTML into nodes in document order, root first. Inline tags, scripts, styles and comments are stripped.

    Character references are decoded and whitespace is collapsed within each block. A single `<br>` counts as
    whitespace; two consecutive ones end the block.
    """
    builder = _TreeBuilder()
    for _, closing, tag, attributes, text in _TOKEN_PATTERN.findall(
        html.removeprefix("\N{BYTE ORDER MARK}")
    ):
        if text:
            builder.add_text(unescape(text))
        elif closing:
            builder.close(tag.lower())
        elif tag:
            builder.open(tag.lower(), attributes)
    builder.end_block()
    return builder.nodes


class _TreeBuilder:
    def __init__(self):
        self.nodes = [Node(-1, 0, "#root")]
        self._path = [0]
        self._open_tags: Counter[str] = Counter()
        self._parts: list[str] = []
        self._linked_chars = 0
        self._in_link = self._after_break = False

    def add_text(self, text: str) -> None:
        self._parts.append(text)
        self._after_break &= text.isspace()
        if self._in_link:
            self._linked_chars += len(text.strip())

    def open(self, tag: str, attributes: str) -> None:
        if tag == "br":
            if self._after_break:
                self.end_block()
            self._parts.append(" ")
            self._after_break = True
        elif tag in _INLINE_TAGS:
            self._in_link |= tag == "a" and "href" in attributes.lower()
        else:
            self.end_block()
            while (
                current_tag := self.nodes[self._path[-1]].tag
            ) == "p" or current_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._leave()
            self.nodes.append(Node(self._path[-1], len(self._path), tag, attributes))
            if tag not in _VOID_TAGS:
                self._path.append(len(self.nodes) - 1)
                self._open_tags[tag] += 1

    def close(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        elif self._open_tags[tag]:
            self.end_block()
            while self._leave() != tag:
                pass
        elif tag == "p":
            self.end_block()

    def end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self.nodes.append(
                Node(
                    self._path[-1],
                    len(self._path),
                    TEXT_TAG,
                    "",
                    text,
                    min(self._linked_chars, len(text)),
                )
            )
        self._parts, self._linked_chars, self._after_break = [], 0, False

    def _leave(self) -> str:
        tag = self.nodes[self._path.pop()].tag
        self._open_tags[tag] -= 1
        self._in_link = False
        return tag
