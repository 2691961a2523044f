"""Parse HTML into a simplified DOM of block-level elements, with visible text as leaf nodes.

Like a browser, the parser tolerates missing, unmatched or misnested end tags, as well as truncated pages.
"""

import html
import re
from collections import defaultdict
from typing import NamedTuple

BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre section summary "
    "table td th tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Non-prose elements, whose text is dropped, and structural wrappers, whose tags are ignored.
SKIPPED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
STRUCTURAL_TAGS = frozenset("html head body tbody thead tfoot".split())
# Maps a start tag to the elements it implicitly closes when it would otherwise become their child.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_ATTRIBUTE_LIST_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP_RE = re.compile(
    rf"""<(?:
        !--(?:-?>|.*?(?:--!?>|\Z))
      | (?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>]){_ATTRIBUTE_LIST_PATTERN}
        (?:(?<=["'\s]/)>|>?.*?(?:</(?P=raw)\s*+>|\Z))
      | (?P<closes>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTE_LIST_PATTERN})>?
      | [!?/][^>]*+>?
    )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop", "aria-label")
_HIDDEN_STYLE_RE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Numbers this large are not valid code points and can exceed Python's integer string conversion limit.
_OVERLONG_CHARREF_RE = re.compile(r"&#\d{100,};?")


class Node(NamedTuple):
    """An element, or a text node if ``tag`` is empty. The root is node 0 and has parent -1."""

    parent: int
    tag: str
    names: str = ""
    text: str = ""
    link_chars: int = 0


class _OpenElement(NamedTuple):
    tag: str
    node: int
    hidden: bool = False
    linked: bool = False


class _DomBuilder:
    def __init__(self):
        self.nodes = [Node(-1, "body")]
        self.stack = [_OpenElement("body", 0)]
        self.depths = defaultdict(list)
        self.pending, self.link_chars = [], 0

    def text(self, data: str) -> None:
        if data and not self.stack[-1].hidden:
            self.pending.append(
                html.unescape(_OVERLONG_CHARREF_RE.sub("�", data))
                if "&" in data
                else data
            )
            self.link_chars += (
                len(self.pending[-1].strip()) if self.stack[-1].linked else 0
            )

    def end_block(self) -> None:
        if text := " ".join("".join(self.pending).split()):
            self.nodes.append(
                Node(self.stack[-1].node, "", "", text, min(self.link_chars, len(text)))
            )
        self.pending, self.link_chars = [], 0

    def open(self, tag: str, raw_attributes: str) -> None:
        if tag in VOID_TAGS or tag in STRUCTURAL_TAGS:
            if tag == "hr":
                self.end_block()
            return self.text(" " if tag == "br" else "")
        attributes = {
            name.lower(): value.strip("\"'")
            for name, value in _ATTRIBUTE_RE.findall(raw_attributes)
        }
        is_block = tag in BLOCK_TAGS or "-" in tag
        if tag == "a":
            self.close("a")
        while tag in BLOCK_TAGS and (
            parent_tag := self.nodes[self.stack[-1].node].tag
        ) in {"p", *IMPLIED_END_TAGS.get(tag, ())}:
            self.close(parent_tag)

        parent = self.stack[-1]
        if is_block:
            self.end_block()
            names = " ".join(
                attributes[name] for name in _NAMING_ATTRIBUTES if name in attributes
            )
            self.nodes.append(
                Node(parent.node, tag, names if tag in BLOCK_TAGS else f"{tag} {names}")
            )
        style = attributes.get("style", "").lower()
        is_hidden = (
            "hidden" in attributes
            or tag in SKIPPED_TAGS
            or _HIDDEN_STYLE_RE.search(style)
        )
        node = len(self.nodes) - 1 if is_block else parent.node
        self.depths[tag].append(len(self.stack))
        self.stack.append(
            _OpenElement(
                tag,
                node,
                parent.hidden or bool(is_hidden),
                parent.linked or "href" in attributes,
            )
        )
        if raw_attributes.endswith("/") and tag in SKIPPED_TAGS:
            self.close(tag)

    def close(self, tag: str) -> None:
        if not self.depths[tag]:
            return
        depth = self.depths[tag][-1]
        if tag in BLOCK_TAGS or "-" in tag:
            self.end_block()
        elif (
            self.stack[depth].node != self.stack[-1].node
            and not self.stack[depth].hidden
        ):
            return
        while len(self.stack) > depth:
            self.depths[self.stack.pop().tag].pop()


def parse_html(page: str) -> list[Node]:
    """Return the nodes in document order, parents first, with character references decoded and whitespace collapsed."""
    builder, offset = _DomBuilder(), 0
    for match in _MARKUP_RE.finditer(page):
        builder.text(page[offset : match.start()])
        offset = match.end()
        if match["closes"]:
            builder.close(match["tag"].lower())
        elif match["tag"]:
            builder.open(match["tag"].lower(), match["attributes"])
    builder.text(page[offset:])
    builder.end_block()
    return builder.nodes
