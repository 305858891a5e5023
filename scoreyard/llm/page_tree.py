"""Parse a web page into a tree of block elements with the counts used to compute text density."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

# Inline elements, which add to the tag count of the enclosing block.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label link"
    " mark meta nobr picture q rp rt ruby s samp small source span strike strong sub sup time tt u"
    " var wbr".split()
)
# Elements without content or an end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content isn't rendered as body text.
_NON_CONTENT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title"
    " video".split()
)
# Top-level document structure elements.
_DOCUMENT_TAGS = frozenset("html head body".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# The open elements that each start tag implicitly closes, in addition to `<p>`.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, and keywords in a class, id or role, that mark boilerplate around the main content.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment"
    " comments complementary consent contentinfo cookie cookies dialog discussion footer gdpr"
    " header masthead menu modal nav navbar navigation newsletter notice pagination popup promo"
    " related replies reply share sharing sidebar social sponsor sponsored subscribe toolbar"
    " widget".split()
)
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# The standard parser raises an error on a character reference with thousands of digits.
_OVERSIZED_CHARREF_PATTERN = re.compile(r"&#\d{100,};?")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False)
class Block:
    """A block element, or a text node if `tag` is empty. The counts include all descendants."""

    tag: str
    parent: Block | None
    is_furniture: bool = False
    css_class: str | None = None
    text: str = ""
    children: list[Block] = field(default_factory=list)
    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    links: int = 0


def parse_page(html: str) -> list[Block]:
    """Return the page's blocks in document order, body first, excluding marked boilerplate."""
    blocks = _remove_boilerplate(_TreeBuilder().read(html))
    for block in reversed(blocks[1:]):
        parent = block.parent
        parent.chars += block.chars
        parent.link_chars += block.link_chars
        parent.tags += block.tags + bool(block.tag)
        parent.links += block.links
    for block in blocks[1:]:
        block.parent.children.append(block)
    return blocks


def _remove_boilerplate(blocks: list[Block]) -> list[Block]:
    """Drop boilerplate subtrees, except main content blocks that contain an `<h1>` or `<main>`."""
    chars, title_ancestors = Counter(), set()
    for block in reversed(blocks[1:]):
        chars[block.parent] += chars[block] + block.chars
        if block.tag in ("h1", "main") or block in title_ancestors:
            title_ancestors.add(block.parent)
    retained = {blocks[0]: None}
    for block in blocks[1:]:
        is_main = (
            block.tag in ("article", "main") or 2 * chars[block] > chars[blocks[0]]
        )
        if block.parent in retained and (
            not block.is_furniture or (block in title_ancestors and is_main)
        ):
            retained[block] = None
    return list(retained)


def _collapse_whitespace(parts: list[str]) -> str:
    """Join `parts` and collapse whitespace. Splitting bytes limits this to ASCII, as browsers do."""
    return b" ".join("".join(parts).encode().split()).decode()


class _TreeBuilder(HTMLParser):
    """HTML parser that closes unclosed elements with their parent and ignores unmatched end tags."""

    def __init__(self) -> None:
        super().__init__()
        self._blocks = [Block("body", None)]
        self._current = self._blocks[0]
        self._open: Counter[str] = Counter()
        self._muted_by, self._muted_depth = "", 0
        self._link_block: Block | None = (
            None  # Block in which the open link started, if any
        )
        self._text: list[str] = []
        self._link_text: list[str] = []
        self._tags = self._links = 0

    def read(self, html: str) -> list[Block]:
        """Parse a page into blocks. The added space flushes pending text but not a truncated tag."""
        self.feed(
            _OVERSIZED_CHARREF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", html) + " "
        )
        self._end_text()
        return self._blocks

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._stays_muted(tag, depth_change=1) or tag in _DOCUMENT_TAGS:
            return
        attributes = dict(attrs)
        is_boilerplate = self._is_furniture(tag, attributes)
        if tag in _NON_CONTENT_TAGS or (
            is_boilerplate and tag in _INLINE_TAGS and tag not in _VOID_TAGS
        ):
            self._muted_by, self._muted_depth = tag, 1
        elif tag in _INLINE_TAGS:
            self._tags += 1
            if tag == "br":
                self._text.append(" ")
            elif tag == "a" and "href" in attributes:
                self._link_block = self._current
                self._links += 1
        else:
            self._end_text()
            while (
                self._current.tag == "p"
                or self._current.tag in _IMPLIED_END_TAGS.get(tag, ())
            ):
                self._end_block()
            if tag not in _VOID_TAGS:
                self._current = Block(
                    tag, self._current, is_boilerplate, attributes.get("class")
                )
                self._blocks.append(self._current)
                self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._stays_muted(tag, depth_change=-1):
            return
        if tag == "a":
            self._link_block = None
        elif self._open[tag]:
            self._end_text()
            while self._end_block() != tag:
                pass
        elif tag == "p":
            self._end_text()

    def handle_data(self, data: str) -> None:
        if not self._muted_depth:
            self._text.append(data)
            if self._link_block:
                self._link_text.append(data)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse `<![...>` as a comment, since the standard parser can raise an error on it."""
        return self.parse_bogus_comment(i)

    def _stays_muted(self, tag: str, depth_change: int) -> bool:
        """Update the skip depth and return whether to skip `tag`. Block tags end an inline skip."""
        if not self._muted_depth:
            return False
        if self._muted_by in _INLINE_TAGS and tag not in _INLINE_TAGS:
            self._muted_depth = 0
            return False
        if tag == self._muted_by:
            self._muted_depth += depth_change
        return True

    def _is_furniture(self, tag: str, attributes: dict[str, str | None]) -> bool:
        markers = {tag} & _BOILERPLATE_TAGS
        if attributes:
            if "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
                attributes.get("style") or ""
            ):
                return True
            if not (self._open["pre"] and tag in _INLINE_TAGS):
                attr_text = " ".join(
                    attributes.get(name) or "" for name in ("class", "id", "role")
                )
                markers |= {
                    word.lower() for word in _NAME_TOKEN_PATTERN.findall(attr_text)
                } & _BOILERPLATE_KEYWORDS
        if not self._open["article"]:
            return bool(markers)
        # Inside an article, a header holds the title, while a nested article is a comment or teaser.
        return tag == "article" or bool(markers - {"header"})

    def _end_text(self) -> None:
        if self._text and (text := _collapse_whitespace(self._text)):
            counts = {
                "link_chars": len(_collapse_whitespace(self._link_text)),
                "links": self._links,
            }
            self._blocks.append(
                Block(
                    "",
                    self._current,
                    text=text,
                    chars=len(text),
                    tags=self._tags,
                    **counts,
                )
            )
        else:
            self._current.tags += self._tags
            self._current.links += self._links
        self._text, self._link_text = [], []
        self._tags = self._links = 0

    def _end_block(self) -> str:
        closed_block, self._current = self._current, self._current.parent
        self._open[closed_block.tag] -= 1
        if closed_block is self._link_block:
            self._link_block = None
        return closed_block.tag
