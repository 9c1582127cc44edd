"""Extract text lines from HTML, dropping elements that the markup identifies as boilerplate."""

import re
from collections import Counter
from enum import IntEnum
from html import unescape
from typing import NamedTuple

_ATTRIBUTES = r"""(?:[^>=]++|=\s*"[^"]*"|=\s*'[^']*'|=)*+"""
# Matches text and the next comment, raw text element, tag or declaration. Each may be truncated.
_TOKEN = re.compile(
    r"((?:[^<]++|<(?![a-z!?/]))*+)(?:<!--.*?(?:-->|\Z)"
    rf"|<(script|style|title|textarea|iframe)(?=[\s>]){_ATTRIBUTES}>?(.*?)(?:</\2\s*>|\Z)"
    rf"|<(/?)([a-z][^\s/>]*)({_ATTRIBUTES})>?|<[^>]*>?|\Z)",
    re.ASCII | re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
# Python rejects integers with thousands of digits. Eight are enough to validate a code point.
_OVERLONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*+([0-9]{0,8})[0-9]*")

# HTML elements grouped by layout and closing rules.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr li main menu nav ol p pre section
    summary table td th tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_SIBLING_CLOSED_TAGS = frozenset("dd dt li td th tr".split())

# Tags, ARIA roles and class or id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    """aside audio button canvas dialog footer label menu nav noscript object select svg template
    video""".split()
)
_BOILERPLATE_ROLES = frozenset(
    """alert alertdialog banner complementary contentinfo dialog form menu menubar navigation
    search""".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent
    cookie cookies footer masthead menu modal nav navbar navigation newsletter notice pagination
    popup promo related replies reply share sidebar social sponsor sponsored subscribe""".split()
)
# Names that describe a state or a layout, such as has-sidebar, rather than the element itself.
_MODIFIER_NAME = re.compile(
    r"^(?:has|with|no|is|tag|category)[-_]|[-_](?:open|closed)$|(?:content|layout)[-_]sidebar"
)
_PAGE_HEADER_NAME = re.compile(r"(?:(?:site|page|top|global)[-_]?)?header")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# An element with an h1 and at least this share of the text is a page wrapper, regardless of name.
_WRAPPER_SHARE = 0.75


class _Zone(IntEnum):
    FURNITURE = 0
    PAGE = 1
    MAIN = 2
    ARTICLE = 3


class _Line(NamedTuple):
    text: str
    zone: _Zone
    is_heading: bool


class _Element(NamedTuple):
    """An open element, its nearest block (possibly itself) and the parser position at its start."""

    tag: str
    zone: _Zone
    block: str
    offset: int
    chars_before: int


class Page(NamedTuple):
    """A page's candidate lines, its title and headings, and whether the lines are in an article."""

    lines: list[str]
    headline: str
    in_article: bool


def parse_page(html: str) -> Page:
    """Extract one line per block, decoding character references and collapsing whitespace.

    If an `article` element (or, failing that, `main`) contains an h1 or at least half of the text,
    only its lines are returned.
    """
    parser = _PageParser(html, frozenset())
    if wrapper_offsets := parser.mistaken_wrappers():
        parser = _PageParser(html, wrapper_offsets)
    lines, in_article = parser.lines, False
    n_chars = sum(len(line.text) for line in lines)
    for zone in (_Zone.ARTICLE, _Zone.MAIN):
        zone_lines = [line for line in lines if line.zone >= zone]
        if (
            parser.heading_zone >= zone
            or 2 * sum(len(line.text) for line in zone_lines) >= n_chars
        ):
            lines, in_article = zone_lines, zone is _Zone.ARTICLE
            break
    headline = "\n".join(
        [parser.title, *(line.text for line in lines if line.is_heading)]
    )
    return Page([line.text for line in lines], headline, in_article)


class _PageParser:
    """Lenient HTML parser that tracks open elements and collects text between block boundaries."""

    def __init__(self, html: str, wrapper_offsets: frozenset[int]):
        self.lines: list[_Line] = []
        self.title, self.heading_zone = "", _Zone.PAGE
        self._wrappers = wrapper_offsets
        self._chars = 0
        self._last_heading = -1
        # Text length of each boilerplate element that contains an h1, keyed by offset.
        self._headed_furniture: dict[int, int] = {}
        self._stack = [_Element("", _Zone.PAGE, "", 0, 0)]
        self._open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._only_links = True
        for token in _TOKEN.finditer(html):
            text, raw_tag, raw_text, closing, tag, attributes = token.groups()
            if text:
                self._add(text)
            if closing:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes, token.start())
            elif raw_tag and raw_tag.lower() == "title":
                self.title = self.title or raw_text
        self._end_line()
        while len(self._stack) > 1:
            self._end(self._stack[-1].tag)

    def mistaken_wrappers(self) -> frozenset[int]:
        """Return the offsets of page wrappers that were misclassified as boilerplate."""
        min_chars = _WRAPPER_SHARE * self._chars
        return frozenset(
            pos for pos, size in self._headed_furniture.items() if size >= min_chars
        )

    def _add(self, text: str) -> None:
        if not self._open["a"]:
            self._chars += len(text.strip())
        if self._stack[-1].zone is _Zone.FURNITURE:
            return
        if "&" in text:
            text = unescape(_OVERLONG_REFERENCE.sub(r"&#0\1", text))
        self._pieces.append(text)
        if (
            self._only_links
            and not self._open["a"]
            and text.strip(" \t\r\n\xa0|·•»>/-")
        ):
            self._only_links = False

    def _end_line(self) -> None:
        if not self._pieces:
            return
        text = " ".join("".join(self._pieces).split())
        zone = self._stack[-1].zone
        is_heading = self._open["h1"] > 0
        if text and (not self._only_links or is_heading or zone is _Zone.ARTICLE):
            self.lines.append(_Line(text, zone, is_heading))
        self._pieces, self._only_links = [], True

    def _start(self, tag: str, attributes: str, offset: int) -> None:
        if tag in _BLOCK_TAGS:
            self._end_line()
            block = self._stack[-1].block
            if (block == "p" and tag != "br") or (
                block == tag and tag in _SIBLING_CLOSED_TAGS
            ):
                self._end(block)
        if (
            tag in _VOID_TAGS
            or attributes == "/"
            or attributes.endswith(('"/', "'/", " /"))
        ):
            return
        parent = self._stack[-1]
        zone = _classify_zone(tag, attributes, parent.zone, offset in self._wrappers)
        if tag == "h1":
            self.heading_zone, self._last_heading = max(self.heading_zone, zone), offset
        block = tag if tag in _BLOCK_TAGS else parent.block
        self._stack.append(_Element(tag, zone, block, offset, self._chars))
        self._open[tag] += 1

    def _end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_line()
        target_depth = self._open[tag] - 1
        while 0 <= target_depth < self._open[tag]:
            element = self._stack.pop()
            self._open[element.tag] -= 1
            if element.zone is _Zone.FURNITURE and element.offset < self._last_heading:
                self._headed_furniture[element.offset] = (
                    self._chars - element.chars_before
                )


def _classify_zone(
    tag: str, raw_attrs: str, parent_zone: _Zone, is_wrapper: bool
) -> _Zone:
    if tag in ("html", "body") or (parent_zone is _Zone.FURNITURE and tag != "main"):
        return parent_zone
    attrs = {
        name: "".join(value) for name, *value in _ATTRIBUTE.findall(raw_attrs.lower())
    }
    if tag == "main" or attrs.get("role") == "main":
        return max(parent_zone, _Zone.MAIN)
    if tag in _BOILERPLATE_TAGS or (tag == "header" and parent_zone is _Zone.PAGE):
        return _Zone.FURNITURE
    # Per the HTML standard, a nested article represents a comment on its parent article.
    is_suspect = tag == "form" or (tag == "article" and parent_zone is _Zone.ARTICLE)
    if not is_wrapper and (
        is_suspect or attrs and _has_boilerplate_attributes(attrs, parent_zone)
    ):
        return _Zone.FURNITURE
    return _Zone.ARTICLE if tag == "article" else parent_zone


def _has_boilerplate_attributes(attrs: dict[str, str], parent_zone: _Zone) -> bool:
    if "hidden" in attrs or _HIDDEN_STYLE.search(attrs.get("style", "")):
        return True
    names = f"{attrs.get('class', '')} {attrs.get('id', '')}".split()
    if parent_zone is _Zone.PAGE and any(map(_PAGE_HEADER_NAME.fullmatch, names)):
        return True
    semantic_names = " ".join(name for name in names if not _MODIFIER_NAME.search(name))
    words = re.findall("[a-z]+", semantic_names)
    return attrs.get("role") in _BOILERPLATE_ROLES or not _BOILERPLATE_WORDS.isdisjoint(
        words
    )
