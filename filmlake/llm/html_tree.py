"""A lenient HTML parser that builds a well-formed tree of block elements and text blocks."""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

TEXT = "#text"
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Elements grouped by their role in the HTML standard. All others are inline and contribute only their text.
_NON_CONTENT_TAGS = frozenset(
    "script style title textarea noscript template iframe svg".split()
)
_BOILERPLATE_TAGS = frozenset(
    "nav header footer aside form menu dialog button select".split()
)
_BLOCK_TAGS = HEADINGS | frozenset(
    "main article section div center p pre blockquote address figure figcaption details summary hgroup fieldset "
    "ul ol li dl dt dd table caption thead tbody tfoot tr td th nav header footer aside form menu dialog".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_DOCUMENT_TAGS = frozenset("html head body".split())
# Maps a start tag to the elements it implicitly closes, whose end tags are optional.
_IMPLICITLY_CLOSED_TAGS = {
    "li": {"p", "li"},
    "dt": {"p", "dt", "dd"},
    "dd": {"p", "dt", "dd"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
}
# Keywords in a class, id or role attribute that commonly indicate boilerplate.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement sponsor sponsored promo banner nav navbar navigation menu breadcrumb "
    "breadcrumbs pagination masthead header footer contentinfo sidebar complementary related share social cookie "
    "cookies consent notice popup newsletter subscribe comment comments".split()
)
# Names such as "has-sidebar" and "tag-cookies" describe an element's context or topic rather than its role.
_MODIFIER_PREFIXES = ("has-", "with-", "no-", "tag-", "category-")

_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>?|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Truncate numeric references to stay within Python's int conversion limit. Eight digits already exceed Unicode.
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*+")
_END_TAGS = {
    tag: re.compile(rf"</{tag}\b[^>]*+>?|\Z", re.IGNORECASE)
    for tag in _NON_CONTENT_TAGS
}


@dataclass(eq=False)
class Node:
    """An element, or a text block with the tag ``TEXT``.

    ``label`` is the key used to align nodes across pages, and ``furniture`` flags boilerplate.
    """

    tag: str
    label: str
    furniture: bool = False
    children: list[Node] = field(default_factory=list)
    text: str = ""
    link_chars: int = 0

    def outside_furniture(self) -> Iterator[Node]:
        """Yield this node and its descendants in document order, skipping boilerplate subtrees."""
        stack = [self]
        while stack:
            node = stack.pop()
            if not node.furniture:
                yield node
                stack.extend(reversed(node.children))


def parse(page: str) -> Node:
    """Parse a page into a tree of any depth, decoding character references and collapsing whitespace in each block."""
    builder, position = _TreeBuilder(), 0
    while tag_match := _TAG.search(page, position):
        builder.add_text(page[position : tag_match.start()])
        position = tag_match.end()
        if not tag_match[2] or (tag := tag_match[2].lower()) in _DOCUMENT_TAGS:
            continue
        if tag_match[1]:
            builder.close(tag)
        elif tag not in _NON_CONTENT_TAGS:
            builder.open(tag, tag_match[3])
        elif not tag_match[3].endswith("/"):
            position = _END_TAGS[tag].search(page, position).end()
    builder.add_text(page[position:])
    return builder.finish()


class _TreeBuilder:
    def __init__(self):
        self._open = [Node("body", "body")]
        self._open_tags: dict[str, int] = defaultdict(int)
        self._open_forms: list[Node] = []
        self._open_furniture: list[Node] = []
        self._texts: list[str] = []
        self._link_chars, self._in_link = 0, False

    def add_text(self, raw_text: str) -> None:
        if raw_text:
            self._texts.append(
                html.unescape(_LONG_CHAR_REFERENCE.sub(r"&#\1", raw_text))
            )
            self._link_chars += self._in_link * len(self._texts[-1])

    def open(self, tag: str, attributes: str) -> None:
        if tag in _VOID_TAGS:
            self.add_text(" " if tag in ("br", "hr") else "")
            return
        label, is_boilerplate = _classify_element(tag, attributes)
        if tag in _BLOCK_TAGS or is_boilerplate:
            self._end_block()
            while tag in _BLOCK_TAGS and self._open[
                -1
            ].tag in _IMPLICITLY_CLOSED_TAGS.get(tag, ("p",)):
                self._pop()
            self._push(Node(tag, label, is_boilerplate))
        self._in_link |= tag == "a"

    def close(self, tag: str) -> None:
        self._in_link &= tag not in ("a", "li", "p", "td", "nav")
        is_open = self._open_tags[tag] > 0
        if is_open or tag in _BLOCK_TAGS:
            self._end_block()
        while is_open:
            is_open = self._pop().tag != tag

    def finish(self) -> Node:
        self._end_block()
        return self._open[0]

    def _push(self, node: Node) -> None:
        self._open[-1].children.append(node)
        self._open.append(node)
        self._open_tags[node.tag] += 1
        if node.furniture:
            self._marked_like(node).append(node)
        if node.tag in ("main", "h1"):
            # An element that contains the article is not boilerplate, regardless of its tag or attributes.
            contains_article = node.tag == "main" or self._open_tags["article"] > 0
            for boilerplate_stack in (
                self._open_forms,
                self._open_furniture if contains_article else [],
            ):
                while boilerplate_stack:
                    boilerplate_stack.pop().furniture = False

    def _pop(self) -> Node:
        node = self._open.pop()
        self._open_tags[node.tag] -= 1
        if node.furniture:
            self._marked_like(node).pop()
        return node

    def _marked_like(self, node: Node) -> list[Node]:
        return self._open_forms if node.tag == "form" else self._open_furniture

    def _end_block(self) -> None:
        if text := " ".join("".join(self._texts).split()):
            self._open[-1].children.append(
                Node(TEXT, TEXT, text=text, link_chars=min(self._link_chars, len(text)))
            )
        self._texts, self._link_chars = [], 0


def _classify_element(tag: str, attributes: str) -> tuple[str, bool]:
    """Return an element's label (its tag and first class, id or role, without digits) and whether it is boilerplate."""
    if not attributes:
        return tag, tag in _BOILERPLATE_TAGS
    attr_values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    names = " ".join(
        attr_values.get(name, "") for name in ("class", "id", "role")
    ).split()
    non_modifier_names = " ".join(
        name for name in names if not name.startswith(_MODIFIER_PREFIXES)
    )
    is_boilerplate = (
        tag in _BOILERPLATE_TAGS
        or not _BOILERPLATE_WORDS.isdisjoint(
            map(str.lower, _NAME_WORD.findall(non_modifier_names))
        )
        or "hidden" in attr_values
        or _HIDDEN_STYLE.search(attr_values.get("style", "")) is not None
    )
    return (
        ".".join([tag, *_NAME_WORD.findall(names[0] if names else "")])[:64],
        is_boilerplate,
    )
