"""Parse HTML into leaf text blocks, each with the path of its enclosing elements.

Like a browser, the parser tolerates missing or unmatched end tags and truncated pages. It runs in
time linear in the page size, regardless of nesting depth.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# Tags grouped by rendering behaviour.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup html legend li main menu nav ol p
    pre section summary table tbody td tfoot th thead tr ul""".split()
)
_BREAK_TAGS = frozenset(["br", "hr"])
_VOID_TAGS = frozenset(
    "area base col embed head img input link meta param source track wbr".split()
)
_UNRENDERED_TAGS = frozenset(
    "audio canvas datalist object select svg template video".split()
)
_CONTROL_TAGS = frozenset(["a", "button", "label"])
_RAW_TEXT_TAGS = "script|style|title|textarea|noscript|iframe|noembed|noframes"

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
    rf"""<(?:!--.*?(?:-->|\Z)
    | ({_RAW_TEXT_TAGS})(?![^\s/>]).*?(?:</\1\s*>|\Z)
    | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
    | [!?/][^>]*+(?:>|\Z))""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAMING_ATTRIBUTES = frozenset(["class", "id", "role", "itemprop"])
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Block(NamedTuple):
    """A text segment delimited by block-level tags or line breaks.

    Attributes:
        text: The text, with character references decoded and whitespace collapsed.
        path: Bitmask of the terms of the elements that enclose the entire text.
        linked: Link density, the fraction of the text inside links, buttons or labels.
        ancestors: Ids of the three nearest block-level ancestors, innermost first.
    """

    text: str
    path: int
    linked: float
    ancestors: tuple[int, int, int]


class _OpenElement(NamedTuple):
    """An open element. ``block`` is the stack index of the nearest block-level element."""

    tag: str
    path: int
    hidden: bool
    linked: bool
    block: int
    ancestors: tuple[int, int, int]


def extract_path_terms(html: str) -> set[str]:
    """Return the distinct path terms (tags and attribute tokens) of a page's elements."""
    tags = _MARKUP.findall(html)
    return {
        term
        for _, _, tag, attrs in tags
        if tag
        for term in _parse_element(tag.lower(), attrs)[0]
    }


def extract_leaf_blocks(
    html: str, encode_terms: Callable[[tuple[str, ...]], int]
) -> list[Block]:
    """Return visible blocks in page order. ``encode_terms`` maps element terms to a bitmask."""
    parser = _ParserState(encode_terms)
    parts = _MARKUP.split(html)
    parser.add_text(parts[0])
    for is_closing, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if is_closing:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
        if text:
            parser.add_text(text)
    parser.end_block()
    return parser.blocks


@lru_cache(maxsize=2**12)
def _parse_element(tag: str, attributes: str) -> tuple[tuple[str, ...], bool]:
    """Return an element's terms (tag and naming attribute tokens) and whether it is hidden."""
    terms = [f"<{tag}>"]
    hidden = tag in _UNRENDERED_TAGS
    # Attributes of <html> and <body> apply to the whole page, so they cannot distinguish blocks.
    for name, value in (
        [] if tag in ("html", "body") else _ATTRIBUTE.findall(attributes)
    ):
        name = name.lower()
        if name in _NAMING_ATTRIBUTES:
            terms += map(str.lower, _NAME_PART.findall(value))
        elif name == "hidden" or (name == "style" and _INVISIBLE_STYLE.search(value)):
            hidden = True
    return tuple(terms), hidden


class _ParserState:
    """Tracks the stack of open elements and the current block while a page is parsed."""

    def __init__(self, encode_terms: Callable[[tuple[str, ...]], int]) -> None:
        self.blocks: list[Block] = []
        self._bits_of, self._elements = encode_terms, 0
        self._stack = [_OpenElement("", 0, False, False, 0, (0, 0, 0))]
        self._places: dict[str, list[int]] = defaultdict(list)
        self._pieces = []
        self._path = -1
        self._size = 0
        self._linked = 0

    def add_text(self, text: str) -> None:
        parent = self._stack[-1]
        if not parent.hidden:
            self._pieces.append(unescape(text))
            if not text.isspace():
                self._path &= parent.path
                self._size += len(text)
                self._linked += parent.linked * len(text)

    def open(self, tag: str, attributes: str) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block or tag in _BREAK_TAGS:
            self.end_block()
        if (
            tag in _BREAK_TAGS
            or tag in _VOID_TAGS
            or (tag in _UNRENDERED_TAGS and attributes.endswith("/"))
        ):
            return
        while is_block and self._is_ended_by(tag):
            self._pop_to(self._stack[-1].block)

        parent, (terms, hidden) = self._stack[-1], _parse_element(tag, attributes)
        block_index = parent.block
        ancestors = parent.ancestors
        if is_block:
            self._elements += 1
            block_index = len(self._stack)
            ancestors = (self._elements, *ancestors[:2])
        path = parent.path | self._bits_of(terms)
        linked = parent.linked or tag in _CONTROL_TAGS
        self._places[tag].append(len(self._stack))
        self._stack.append(
            _OpenElement(
                tag, path, parent.hidden or hidden, linked, block_index, ancestors
            )
        )

    def close(self, tag: str) -> None:
        if not self._places[tag]:
            return
        stack_index = self._places[tag][-1]
        if (
            tag in _BLOCK_TAGS
            or tag in _UNRENDERED_TAGS
            or stack_index > self._stack[-1].block
        ):
            self._pop_to(stack_index)
        else:
            # Closing an inline element does not close the blocks opened inside it.
            self._stack[stack_index] = self._stack[stack_index - 1]._replace(tag="")
            self._places[tag].pop()

    def end_block(self) -> None:
        if self._size and (text := " ".join("".join(self._pieces).split())):
            link_density = self._linked / self._size
            self.blocks.append(
                Block(text, self._path, link_density, self._stack[-1].ancestors)
            )
        self._pieces, self._path, self._size, self._linked = [], -1, 0, 0

    def _is_ended_by(self, tag: str) -> bool:
        block_tag = self._stack[self._stack[-1].block].tag
        return block_tag == "p" or block_tag in _IMPLIED_END_TAGS.get(tag, ())

    def _pop_to(self, stack_index: int) -> None:
        if stack_index <= self._stack[-1].block:
            self.end_block()
        while len(self._stack) > stack_index:
            if tag := self._stack.pop().tag:
                self._places[tag].pop()
