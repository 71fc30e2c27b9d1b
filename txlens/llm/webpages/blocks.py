"""Parse an HTML page into leaf blocks: the runs of text between block-level tags."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead
    tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is not rendered as body text.
HIDDEN_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
# Maps a start tag to the open elements that it implicitly closes.
IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
IMPLICITLY_CLOSED_BY["tr"] = {"td", "th", "tr"}

# Tag names and class, id or role keywords that identify each page section. Earlier sections take precedence.
PART_NAMES = {
    "comment": "comment comments commentlist discussion disqus feedback replies reply respond responses reviews",
    "advert": "ad ads adsense advert advertisement advertising adverts promo promotion sponsor sponsored",
    "notice": "alert consent cookie cookies dialog disclaimer gdpr modal notice notification overlay popup",
    "form": "form login newsletter search signin signup subscribe subscription",
    "menu": "breadcrumb breadcrumbs menu nav navbar navigation pager pagination share sharing social tags toolbar",
    "sidebar": "aside complementary popular rail recommended related side sidebar trending widget widgets",
    "footer": "bottom colophon contentinfo copyright foot footer legal",
    "header": "banner byline head header masthead meta top topbar",
    "content": "article body content entry main post story text",
}
CONTENT = "content"

_PART_OF_NAME = {
    name: section for section, names in PART_NAMES.items() for name in names.split()
}
# Classes such as "has-sidebar" or "tag-social" do not describe the element's own role.
_INCIDENTAL_CLASS = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S*")
_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Numeric references too long for any character, which the standard library refuses to convert.
_OVERLONG_CHAR_REF = re.compile(r"&#[0-9]{100,};?")


@dataclass(eq=False)
class Element:
    """An HTML element that spans the page's blocks from `first` (inclusive) to `end` (exclusive).

    `tags` and `parts` are its own and its ancestors' block tags and page sections; `part` is the nearest section.
    """

    tag: str
    parent: "Element | None"
    tags: frozenset[str] = frozenset()
    parts: frozenset[str] = frozenset()
    part: str = "none"
    is_hidden: bool = False
    first: int = 0
    end: float = float("inf")

    def holds(self, index: int) -> bool:
        """Return whether the element contains the block at `index`."""
        return self.first <= index < self.end


class Block(NamedTuple):
    """Decoded, whitespace-normalised text with its enclosing element and link density (fraction of text in links)."""

    text: str
    element: Element
    link_share: float


def _classify_element(tag: str, attributes: dict[str, str | None]) -> str | None:
    if not attributes:
        return None if tag in ("body", "head") else _PART_OF_NAME.get(tag)
    if tag in ("html", "body", "head"):
        return None
    names = " ".join(
        attributes.get(key) or "" for key in ("class", "id", "role", "itemprop")
    )
    matches = {
        _PART_OF_NAME.get(name.lower())
        for name in [tag, *_NAME.findall(_INCIDENTAL_CLASS.sub("", names))]
    }
    return next((section for section in PART_NAMES if section in matches), None)


class _BlockParser(HTMLParser):
    """HTML parser that tracks open elements and tolerates missing or unmatched end tags, as browsers do."""

    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self._open = [Element("html", None)]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._linked = 0
        self._in_link = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
            while self._open[-1].tag == "p" or self._open[
                -1
            ].tag in IMPLICITLY_CLOSED_BY.get(tag, ()):
                self._close()
        if tag in VOID_TAGS:
            self.handle_data(" " if tag == "br" else "")
            return
        attributes, parent = dict(attrs), self._open[-1]
        self._in_link |= tag == "a" and "href" in attributes
        is_hidden = parent.is_hidden or tag in HIDDEN_TAGS or "hidden" in attributes
        is_hidden = is_hidden or bool(_INVISIBLE.search(attributes.get("style") or ""))
        if is_hidden or tag in BLOCK_TAGS:
            section = _classify_element(tag, attributes) or parent.part
            tags = parent.tags | {tag} & BLOCK_TAGS
            sections = parent.parts | {section}
            self._open.append(
                Element(
                    tag, parent, tags, sections, section, is_hidden, len(self.blocks)
                )
            )
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in ("a", "li"):
            self._in_link = False
        if self._open_tags[tag]:
            while self._close() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self._open[-1].is_hidden:
            self._pieces.append(data)
            self._linked += self._in_link * len(data.strip())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse `<![...>` as a comment, as HTML does. The inherited method raises on unknown marked sections."""
        return self.parse_bogus_comment(i)

    def end_block(self) -> None:
        """Flush the text buffered since the last block-level tag."""
        if self._pieces and not self._open[-1].is_hidden:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append(
                    Block(text, self._open[-1], min(self._linked / len(text), 1.0))
                )
            self._pieces, self._linked = [], 0

    def _close(self) -> str:
        self.end_block()
        element = self._open.pop()
        element.end = len(self.blocks)
        self._open_tags[element.tag] -= 1
        return element.tag


def extract_leaf_blocks(html: str | None) -> list[Block]:
    """Return the visible text blocks in document order. A truncated trailing tag or comment is dropped."""
    parser = _BlockParser()
    # The parser buffers text that might end inside a character reference; the trailing newline flushes it.
    parser.feed(
        _OVERLONG_CHAR_REF.sub("\ufffd", html or "").removeprefix("\ufeff") + "\n"
    )
    parser.end_block()
    return parser.blocks
