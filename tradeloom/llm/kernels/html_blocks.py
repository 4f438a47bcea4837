"""HTML parsing into a sequence of leaf text blocks, each with its position in the element tree.

Parsing runs in linear time, even for malformed or deeply nested markup.
"""

import re
from collections import defaultdict
from dataclasses import dataclass
from html import unescape

MARKUP_PATTERN = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?"""
    r"|<[!?/][^>]*+>?",
    re.DOTALL,
)
NAME_ATTRIBUTE_PATTERN = re.compile(
    r"""(?<![\w-])(?:class|id|role|itemprop)\s*+=\s*+("[^"]*+"|'[^']*+'|\S++)""",
    re.IGNORECASE,
)
HIDDEN_PATTERN = re.compile(
    r"""display\s*+:\s*+none|^(?:[^"']|"[^"]*+"|'[^']*+')*?\shidden\b""", re.I
)
# A named anchor without an href does not count as a link.
NAMED_ANCHOR_PATTERN = re.compile(
    r"(?!.*href)\s++(?:name|id)\b", re.IGNORECASE | re.DOTALL
)
NUMERIC_ENTITY_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")

# Block elements end a text block. Void elements have no end tag.
BLOCK_TAGS = frozenset(
    "address article aside blockquote button caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr label legend li main menu "
    "nav ol p pre search section summary table tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# These tags are common to every page, so they carry no information about a block.
DOCUMENT_TAGS = frozenset("html head body".split())
# Elements whose content is not rendered as text. Markup inside raw text elements is not parsed.
RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE)
    for tag in "iframe noembed noframes script style textarea title".split()
}
NON_TEXT_TAGS = frozenset(
    "audio canvas datalist noscript object select svg template video".split()
)
# Open elements that each start tag implicitly closes. Any block tag closes a paragraph.
IMPLIED_END_TAGS = {
    "li": ("p", "li"),
    "dd": ("p", "dd", "dt"),
    "dt": ("p", "dd", "dt"),
    "td": ("p", "td", "th"),
    "th": ("p", "td", "th"),
    "tr": ("p", "td", "th", "tr"),
}


class Element:
    """An HTML element with ``names`` from its attributes. Its parent is stored as an index."""

    def __init__(
        self, number: int, tag: str, attributes: str, parent: "Element | None"
    ):
        self.number = number
        self.tag = tag
        self.names = ""
        if attributes:
            # Treat hidden elements as overlays, since that is how they appear if ever shown.
            overlay_names = ["overlay"] if HIDDEN_PATTERN.search(attributes) else []
            self.names = " ".join(
                NAME_ATTRIBUTE_PATTERN.findall(attributes) + overlay_names
            )
        self.parent = parent.number if parent else 0
        self.depth = parent.depth + 1 if parent else 0
        self.holder = parent.holder if parent and tag not in BLOCK_TAGS else number
        is_hyperlink = tag == "a" and not NAMED_ANCHOR_PATTERN.match(attributes)
        self.is_link = is_hyperlink or bool(parent and parent.is_link)
        self.is_silent = tag in NON_TEXT_TAGS or bool(parent and parent.is_silent)


@dataclass
class Block:
    """A run of text and the deepest element that contains all of it.

    ``fork`` is the depth of the lowest common ancestor of this block and the previous one.
    """

    element: Element
    fork: int
    text: str = ""
    link_chars: int = 0


class Page:
    """A parsed page's ``elements`` and ``blocks``, in document order. Element 0 is the root."""

    def __init__(self, html: str):
        self.elements = [Element(0, "", "", None)]
        self.blocks: list[Block] = []
        self._open = self.elements[:]
        self._depths = defaultdict(list)
        self._pieces: list[str] = []
        self._fork, self._after_break = 0, False
        position = int(html.startswith("\N{BYTE ORDER MARK}"))
        while markup := MARKUP_PATTERN.search(html, position):
            self._text(html[position : markup.start()])
            position, (slash, tag, attributes) = markup.end(), markup.groups("")
            tag = tag.lower()
            if slash:
                self._end(tag)
            elif tag in RAW_TEXT_END_PATTERNS:
                if not attributes.endswith("/"):
                    position = RAW_TEXT_END_PATTERNS[tag].search(html, position).start()
            elif tag and tag not in DOCUMENT_TAGS:
                self._start(tag, attributes)
        self._text(html[position:])
        self._finish_block()

    def _text(self, text: str) -> None:
        element = self._open[-1]
        if not text or element.is_silent:
            return
        if "&" in text:
            text = unescape(NUMERIC_ENTITY_PATTERN.sub(r"&#\1", text))
        if not text.isspace():
            if not self._pieces:
                self.blocks.append(Block(element, self._fork))
            elif self._fork < self.blocks[-1].element.depth:
                self.blocks[-1].element = self._open[self._fork]
            self.blocks[-1].link_chars += element.is_link and len(text.strip())
            self._fork, self._after_break = element.depth, False
        elif not self._pieces:
            return
        self._pieces.append(text)

    def _finish_block(self) -> None:
        if self._pieces:
            block = self.blocks[-1]
            block.text = " ".join("".join(self._pieces).split())
            block.link_chars = min(block.link_chars, len(block.text))
            self._pieces.clear()

    def _close(self, depth: int) -> None:
        while len(self._open) > depth:
            self._depths[self._open.pop().tag].pop()
        self._fork = min(self._fork, depth - 1)

    def _holder(self) -> Element:
        return self.elements[self._open[-1].holder]

    def _start(self, tag: str, attributes: str) -> None:
        renders_text = not self._open[-1].is_silent
        if renders_text and tag == "br":
            if self._after_break:
                self._finish_block()
            self._text(" ")
            self._after_break = True
        elif renders_text and tag in BLOCK_TAGS:
            self._finish_block()
            while self._holder().tag in IMPLIED_END_TAGS.get(tag, ("p",)):
                self._close(self._holder().depth)
        elif tag == "a":
            self._end(tag)
        if tag in VOID_TAGS or (tag in NON_TEXT_TAGS and attributes.endswith("/")):
            return
        element = Element(len(self.elements), tag, attributes, self._open[-1])
        self.elements.append(element)
        self._open.append(element)
        self._depths[tag].append(element.depth)

    def _end(self, tag: str) -> None:
        depths = self._depths[tag]
        # An inline end tag must not close a block element that was opened inside it.
        is_inline = tag not in BLOCK_TAGS and tag not in NON_TEXT_TAGS
        if depths and not (is_inline and depths[-1] < self._holder().depth):
            self._close(depths[-1])
        if tag in BLOCK_TAGS and not self._open[-1].is_silent:
            self._finish_block()
