"""Tokenize an HTML page into block-level start tags, end tags and text blocks.

A token's code hashes its DOM path, so the same tag or text under different paths yields different tokens.
Unclosed tags are closed implicitly, as in a browser.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Collection
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

# HTML tags, grouped by how they are used in text block extraction.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINER_TAGS = frozenset("article main div center td".split())
BOILERPLATE_TAGS = frozenset(
    "nav menu header footer aside form dialog button select svg video audio object".split()
)
TEXT_BLOCK_TAGS = frozenset(
    "p pre blockquote address section hgroup ul ol li dl dt dd table caption tr th figure figcaption details summary"
    " fieldset".split()
)
BLOCK_TAGS = HEADING_TAGS | CONTAINER_TAGS | BOILERPLATE_TAGS | TEXT_BLOCK_TAGS
# Elements with optional end tags: start tag -> (open tags it implicitly closes, tags that limit the scope).
IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
}
PHRASING_TAGS = frozenset("button select svg video audio object".split())
# Keywords in class, id or role attributes that indicate boilerplate.
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert adverts advertisement sponsor sponsored promo banner cookie cookies consent notice popup modal"
    " newsletter subscribe share social related sidebar aside widget complementary nav navbar navigation menu"
    " breadcrumb breadcrumbs pagination masthead header footer contentinfo comment comments reply replies".split()
)
# Keywords in modifier classes such as "has-sidebar", which describe a wrapper rather than identify it.
MODIFIER_KEYWORDS = frozenset("has no with without tag category".split())
# Keywords that identify an article header, as in "entry-header".
ARTICLE_KEYWORDS = frozenset("article entry post story".split())
HEADER_KINDS = frozenset({"header", "headline"})
# Boilerplate keywords that also occur in headings and their generated anchor ids, as in "market-share".
AMBIGUOUS_KEYWORDS = frozenset(
    "banner cookie cookies consent notice modal share social related navigation menu".split()
)

_MARKUP = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
      | (?P<raw>script|style|title|textarea|noscript|template|iframe)(?=[\s>]).*?(?:</(?P=raw)\s*>|\Z)
      | (?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
      | [!?][^>]*+(?:>|\Z))""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element. ``role`` is the hash of its DOM path of tags and names.

    ``kinds`` are the boilerplate markers found in its tag and attributes. Together with the parent, they determine
    ``is_furniture`` (boilerplate) and ``is_banner`` (article header).

    ``hints`` are the markers that match only part of a name, as in "share-bar" but also "market-share". They are
    emitted as a separate token, ``label``, so that a template can detect whether they recur.

    ``container`` determines the template slot for its text: the enclosing article, or else the nearest container.
    """

    tag: str
    role: int
    parent: "Element | None" = None
    kinds: frozenset[str] = frozenset()
    hints: frozenset[str] = frozenset()
    label: int | None = None
    is_furniture: bool = False
    is_banner: bool = False
    landmark: str = ""
    container: "Element | None" = None

    def classify(self) -> None:
        """Set the derived fields. A nested article is treated as a comment; ``<main>`` is never boilerplate."""
        parent = self.parent
        is_header = self.kinds == {"headline"} or (
            self.kinds == {"header"} and bool(parent.landmark)
        )
        is_boilerplate = (
            parent.is_furniture
            or (bool(self.kinds) and not is_header)
            or self.tag == parent.landmark
        )
        self.is_furniture, self.is_banner = (
            is_boilerplate and self.tag != "main",
            is_header or parent.is_banner,
        )
        self.landmark = self.tag if self.tag in ("article", "main") else parent.landmark
        is_container = (
            self.tag == "article"
            if self.landmark == "article"
            else self.tag in CONTAINER_TAGS
        )
        self.container = self if is_container else parent.container


class TextBlock(NamedTuple):
    """A text block and its token code. Text codes are odd; tag codes are even."""

    code: int
    element: Element
    text: str
    is_link: bool


class TokenizedPage:
    """A page's token ``codes``, text ``blocks`` and ``elements`` in document order. Supports any nesting depth."""

    def __init__(self, html: str) -> None:
        self.codes: list[int] = [0]
        self.blocks: list[TextBlock] = []
        self.elements: list[Element] = []
        self.body = Element("body", 0)
        self.body.container = self.body
        self._open = [self.body]
        self._depths: dict[str, list[int]] = defaultdict(list, body=[0])
        self._pieces: list[str] = []
        self._in_link, self._has_plain_text = False, False

        position = 0
        for match in _MARKUP.finditer(html):
            if match.start() > position:
                self._add_text(html[position : match.start()])
            position = match.end()
            _, is_end_tag, tag, attributes = match.groups("")
            tag = tag.lower()
            if tag == "a":
                self._in_link = not is_end_tag
            elif tag == "br":
                self._pieces.append(" ")
            elif tag == "hr":
                self._end_block()
            elif tag in BLOCK_TAGS and is_end_tag:
                self._close(HEADING_TAGS if tag in HEADING_TAGS else (tag,))
            elif tag in BLOCK_TAGS and not (tag == "svg" and attributes.endswith("/")):
                self._enter(tag, attributes)
        self._add_text(html[position:])
        self._close(("body",))
        self._clear_wrappers()

    def _clear_wrappers(self) -> None:
        """Reclassify wrappers with an h1 and most of the paragraph text as content, even a form or "sidebar-layout"."""
        h1_holders = {
            block.element
            for block in self.blocks
            if block.element.tag == "h1" and block.element.is_furniture
        }
        if not h1_holders:
            return
        paragraph_chars = Counter()
        for block in self.blocks:
            paragraph_chars[block.element] += len(block.text) * (
                block.element.tag == "p"
            )
        for element in reversed(self.elements):
            paragraph_chars[element.parent] += paragraph_chars[element]
            if element in h1_holders:
                h1_holders.add(element.parent)
        for element in self.elements:
            is_candidate = element in h1_holders and (
                element.tag == "form" or element.tag not in BOILERPLATE_TAGS
            )
            if (
                is_candidate
                and 2 * paragraph_chars[element] > paragraph_chars[self.body]
            ):
                element.kinds = frozenset()
            element.classify()

    def _add_text(self, raw: str) -> None:
        self._pieces.append(
            unescape(_OVERLONG_REFERENCE.sub("�", raw)) if "&" in raw else raw
        )
        self._has_plain_text |= not self._in_link and any(map(str.isalnum, raw))

    def _end_block(self) -> None:
        if not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            element = self._open[-1]
            is_link = not self._has_plain_text and any(map(str.isalnum, text))
            self.codes.append(_hash_token(element.role, text) + 1)
            self.blocks.append(TextBlock(self.codes[-1], element, text, is_link))
        self._pieces, self._has_plain_text = [], False

    def _enter(self, tag: str, attributes: str) -> None:
        if tag in IMPLIED_END_TAGS:
            self._close(*IMPLIED_END_TAGS[tag])
        if self._open[-1].tag == "p" and tag not in PHRASING_TAGS:
            self._close(("p",))
        self._end_block()

        parent = self._open[-1]
        role, kinds, hints = _classify_element(parent.role, tag, attributes)
        element = Element(tag, role, parent, kinds, hints)
        if hints:
            element.label = _hash_token(role, " ".join(sorted(hints)))
            self.codes.append(element.label)
        element.classify()
        self._depths[tag].append(len(self._open))
        self._open.append(element)
        self.elements.append(element)
        self.codes.append(role)

    def _close(self, tags: Collection[str], scope_tags: Collection[str] = ()) -> None:
        """Close the innermost open element matching ``tags``, and its descendants. Unmatched end tags are ignored."""
        depth = self._innermost(tags)
        if depth > self._innermost(scope_tags):
            self._end_block()
            while len(self._open) > depth:
                element = self._open.pop()
                self._depths[element.tag].pop()
                self.codes.append(element.role + 2)

    def _innermost(self, tags: Collection[str]) -> int:
        return max(
            [self._depths[tag][-1] for tag in tags if self._depths[tag]], default=-1
        )


@lru_cache(maxsize=50_000)
def _classify_element(
    parent_role: int, tag: str, attributes: str
) -> tuple[int, frozenset[str], frozenset[str]]:
    """Return an element's path hash, its boilerplate markers, and the markers that are only partial matches."""
    attrs = {
        name: value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes.lower())
    }
    names = " ".join(
        attrs.get(attribute, "") for attribute in ("class", "id", "role")
    ).split()
    kinds = {tag} & BOILERPLATE_TAGS
    explicit_kinds = {tag, "hidden", "headline"}
    for name in names:
        words = re.split("[-_]+", name.rstrip("0123456789"))
        if BOILERPLATE_KEYWORDS.issuperset(filter(None, words)):
            explicit_kinds.update(words)
        elif name == attrs.get("id") and tag not in CONTAINER_TAGS:
            words = [word for word in words if word not in AMBIGUOUS_KEYWORDS]
        if MODIFIER_KEYWORDS.isdisjoint(words):
            kinds |= BOILERPLATE_KEYWORDS.intersection(words)
        if kinds == {"header"} and not ARTICLE_KEYWORDS.isdisjoint(words):
            kinds = {"headline"}
    if "hidden" in attrs or "display:none" in attrs.get("style", "").replace(" ", ""):
        kinds.add("hidden")
    # Ignore digits and additional class names, which tend to vary between pages.
    role = _hash_token(
        parent_role, f"<{tag} {re.sub(r'\d+', '', names[0]) if names else ''}"
    )
    return role, frozenset(kinds), frozenset(kinds - explicit_kinds)


def _hash_token(role: int, content: str) -> int:
    """Hash ``content``, seeded with ``role``, to a multiple of 4 that fits in a signed long."""
    return xxh3_64_intdigest(content.encode(), role) >> 3 << 2
