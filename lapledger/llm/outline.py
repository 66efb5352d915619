"""Parse an HTML page into text blocks and the DOM paths of the elements that contain them."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINERS = frozenset(
    "article center div form header main section table tbody td tr".split()
)
# Tags, and keywords in a class, id or role, that mark an element as boilerplate rather than main content.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select svg".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary consent contentinfo "
    "cookie cookies footer masthead menu nav navbar navigation newsletter notice pagination popup promo related "
    "share sidebar social sponsor sponsored subscribe".split()
)
_VOID_TAGS = frozenset(["br", "hr"])
_FLOW_TAGS = frozenset(
    "address blockquote caption dd details dl dt figcaption figure li ol p pre summary th ul".split()
)
_BLOCK_TAGS = HEADINGS | CONTAINERS | _BOILERPLATE_TAGS | _VOID_TAGS | _FLOW_TAGS
# The open elements that each start tag implicitly closes, in addition to <p>.
_TABLE_CELL_CONTENT_TAGS = _BLOCK_TAGS - {"table", "tbody", "tr"}
_IMPLIED_END_TAGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}}
_IMPLIED_END_TAGS_IN_TABLES = _IMPLIED_END_TAGS | {
    "td": _TABLE_CELL_CONTENT_TAGS,
    "th": _TABLE_CELL_CONTENT_TAGS,
    "tr": _TABLE_CELL_CONTENT_TAGS | {"tr"},
}
# Unnamed elements with these tags are identified by sibling index, capped at _MAX_NUMBER.
_NUMBERED = frozenset(["div", "table", "td", "tr"])
_MAX_NUMBER = 8

_MARKUP_PATTERN = re.compile(
    r"<(?:(script|style|title|textarea|noscript|iframe|template)(?=[\s/>])(?:[^>]*+(?<=/)>|.*?(?:</\1\s*>|\Z))"
    r"""|(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?|!--.*?(?:-->|\Z)|[!?][^>]*+>?)""",
    re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([\w-]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_WORD_PATTERN = re.compile("[a-z]+")


@dataclass(slots=True, eq=False)
class Element:
    """The ``count`` elements of a page that share a DOM path. ``token`` is a hash of that path and the host."""

    token: int
    label: str
    tag: str
    parent: "Element | None"
    is_furniture: bool = False
    count: int = 1
    children: dict[str, "Element"] = field(default_factory=dict)


class Block(NamedTuple):
    """The text between two block boundaries, with the number of characters inside links."""

    element: Element
    text: str
    link_chars: int

    @property
    def token(self) -> int:
        """A hash of the text and its DOM path, since the same text can serve a different purpose at another path."""
        return _hash_token(f" {self.text}", self.element.token)


class Outline:
    """A parsed page: its ``elements``, parents first, and its ``blocks`` in document order. Tolerates malformed HTML."""

    def __init__(self, html: str, host: str):
        self.elements = [Element(_hash_token(host, 0), "", "", None)]
        self.blocks = []
        self._open = [(self.elements[0], {})]
        self._open_tags = Counter()
        parts = _MARKUP_PATTERN.split(html.removeprefix("\ufeff"))
        fragments = [parts[0]]
        link_chars = 0
        in_link = False
        for closing_slash, tag, attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5]
        ):
            if (tag := tag and tag.lower()) in _BLOCK_TAGS:
                self._add_block(fragments, link_chars)
                fragments, link_chars = [], 0
                if closing_slash:
                    in_link = False
                    self._close(tag)
                elif tag not in _VOID_TAGS and not attributes.endswith(
                    ('"/', "'/", " /")
                ):
                    self._enter(tag, attributes)
            elif tag == "a":
                in_link = not closing_slash and "href" in attributes.lower()
            if text:
                fragments.append(text)
                link_chars += in_link and len(text)
        self._add_block(fragments, link_chars)
        self._settle_furniture()

    def subtree_sums(self, element_values) -> Counter:
        """Sum (element, value) pairs over each element and its descendants."""
        sums = Counter()
        for element, value in element_values:
            sums[element] += value
        for element in self.elements[:0:-1]:
            sums[element.parent] += sums[element]
        return sums

    def _add_block(self, fragments: list[str], link_chars: int) -> None:
        if fragments and (text := " ".join("".join(map(unescape, fragments)).split())):
            self.blocks.append(
                Block(self._open[-1][0], text, min(link_chars, len(text)))
            )

    def _enter(self, tag: str, attributes: str) -> None:
        tags_to_close = (
            _IMPLIED_END_TAGS_IN_TABLES
            if self._open_tags["table"]
            else _IMPLIED_END_TAGS
        ).get(tag, ())
        while (innermost := self._open[-1][0].tag) == "p" or innermost in tags_to_close:
            self._close(innermost)
        parent, unnamed_counts = self._open[-1]
        name, is_boilerplate = (
            _parse_name_and_role(attributes) if attributes else ("", False)
        )
        if not name and tag in _NUMBERED:
            unnamed_counts[tag] = min(unnamed_counts.get(tag, 0) + 1, _MAX_NUMBER)
            name = f"[{unnamed_counts[tag]}]"
        if element := parent.children.get(label := tag + name):
            element.count += 1
        else:
            is_article_header = tag == "header" and (
                self._open_tags["article"] or self._open_tags["main"]
            )
            is_boilerplate |= tag in _BOILERPLATE_TAGS and not is_article_header
            element = parent.children[label] = Element(
                _hash_token(label, parent.token), label, tag, parent, is_boilerplate
            )
            self.elements.append(element)
        self._open.append((element, {}))
        self._open_tags[tag] += 1

    def _close(self, tag: str) -> None:
        target_count = self._open_tags[tag] - 1
        while self._open_tags[tag] > target_count >= 0:
            self._open_tags[self._open.pop()[0].tag] -= 1

    def _settle_furniture(self) -> None:
        """Propagate the boilerplate flag to descendants, unless the element wraps the title and most of the page."""
        char_counts = self.subtree_sums(
            (block.element, len(block.text)) for block in self.blocks
        )
        title_counts = self.subtree_sums(
            (element, element.tag in ("h1", "main")) for element in self.elements
        )
        for element in self.elements[1:]:
            is_wrapper = (
                title_counts[element] > 0
                and 2 * char_counts[element] > char_counts[self.elements[0]]
            )
            element.is_furniture = element.parent.is_furniture or (
                element.is_furniture and not is_wrapper
            )


def _parse_name_and_role(attributes: str) -> tuple[str, bool]:
    """Return an element's name and whether it is boilerplate.

    The name is the first class, id or role, preferring one with a boilerplate keyword. Digits are
    stripped because they vary between pages.
    """
    values = {
        name: value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes.lower())
    }
    names = " ".join(values.get(name, "") for name in ("class", "id", "role")).split()
    if "hidden" in values or "display:none" in values.get("style", "").replace(" ", ""):
        return ":hidden", True
    names = [_NAME_WORD_PATTERN.findall(name) for name in names]
    boilerplate_names = [
        words for words in names if not _BOILERPLATE_WORDS.isdisjoint(words)
    ]
    return ("." + "-".join((boilerplate_names or names)[0]) if names else ""), bool(
        boilerplate_names
    )


def _hash_token(label: str, parent_hash: int) -> int:
    return xxh3_64_intdigest(label.encode(), parent_hash) >> 1
