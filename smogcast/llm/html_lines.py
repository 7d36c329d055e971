"""Extract text lines from an HTML page, annotated with their markup context.

HTML is often malformed, so the parser reads tags in a single lenient pass without building a DOM.
"""

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

# HTML elements that continue a line; any other element ends it.
INLINE_TAGS = frozenset(
    """a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby
    s samp small span strike strong sub sup time tt u var wbr""".split()
)
# HTML elements that have no content.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that typically contain prose.
PROSE_TAGS = HEADING_TAGS | frozenset(
    "p pre blockquote li dt dd td th caption figcaption".split()
)
# Tags, and keywords in a class, id or role, that indicate boilerplate.
BOILERPLATE_TAGS = frozenset(
    "nav menu aside footer form button select dialog template svg object audio video canvas".split()
)
BOILERPLATE_WORDS = frozenset(
    """nav navbar navigation menu breadcrumb breadcrumbs pagination sidebar aside complementary widget
    footer contentinfo copyright masthead banner notice cookie cookies consent gdpr popup modal dialog
    ad ads advert adverts advertisement advertising sponsor sponsored promo newsletter subscribe
    signup login share sharing social related comment comments replies disqus""".split()
)
# Keywords in a class, id or role that indicate the main content region.
CONTENT_WORDS = frozenset("main content article post entry story".split())
# Elements with optional end tags, implicitly closed by the next start tag in the same group.
_TAG_GROUPS = {
    "li": "item",
    "dt": "term",
    "dd": "term",
    "td": "cell",
    "th": "cell",
    "tr": "row",
}

UNMARKED, REGION, ARTICLE = range(3)

_ATTRIBUTES = r"""(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+"""
_MARKUP = re.compile(
    rf"""<(?:
        !--.*?(?:-->|\Z)
      | (script|style|title|textarea|noscript|iframe)(?=[\s/>]){_ATTRIBUTES}
        (?:(?<=/)>|.*?(?:</\1\s*>|\Z))
      | (/?)([a-z][^\s/>]*)({_ATTRIBUTES})>?
      | [!?][^>]*>?
    )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Classes such as `has-sidebar` and `tag-cookies` describe an element's context or topic, not its role.
_MODIFIER_CLASS = re.compile(r"\S*\b(?:has|with|no|tag|category)[-_]\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Line(NamedTuple):
    """A block of text. Lines share a `slot` if they have the same parent block, tag and class."""

    text: str
    tag: str
    slot: tuple[int, str, str]
    zone: int
    furniture: bool
    link_share: float


class _Element(NamedTuple):
    """An open element and its inherited state. `block` is the stack index of its innermost block."""

    tag: str
    number: int
    block: int
    slot: tuple[int, str, str]
    zone: int
    furniture: bool
    link: bool


def _parse_attributes(tag: str, raw_attrs: str) -> tuple[str, set[str], bool]:
    """Return an element's class, its class/role/itemprop/id keywords, and whether it is hidden."""
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(raw_attrs)
    }
    # Ignore heading ids, which are usually generated from the heading text.
    keys = ("class", "role", "itemprop") + (() if tag in HEADING_TAGS else ("id",))
    names = [name for key in keys for name in attrs.get(key, "").split()]
    names = " ".join(name for name in names if not _MODIFIER_CLASS.match(name))
    is_hidden = "hidden" in attrs or bool(_INVISIBLE.search(attrs.get("style", "")))
    return (
        attrs.get("class", ""),
        {word.lower() for word in _NAME_WORD.findall(names)},
        is_hidden,
    )


class _LineParser:
    def __init__(self):
        self.lines: list[Line] = []
        self.stack = [_Element("body", 0, 0, (0, "body", ""), UNMARKED, False, False)]
        self.n_open, self.n_elements = Counter(), 0
        self.pieces, self.link_chars = [], 0

    def add_text(self, raw_text: str) -> None:
        current = self.stack[-1]
        if current.furniture == self.stack[current.block].furniture:
            self.pieces.append(text := unescape(raw_text))
            self.link_chars += len(text.strip()) if current.link else 0

    def end_line(self) -> None:
        if self.pieces:
            if text := " ".join("".join(self.pieces).split()):
                tag, _, _, sibling_key, zone, is_boilerplate, _ = self.stack[
                    self.stack[-1].block
                ]
                self.lines.append(
                    Line(
                        text,
                        tag,
                        sibling_key,
                        zone,
                        is_boilerplate,
                        self.link_chars / len(text),
                    )
                )
            self.pieces, self.link_chars = [], 0

    def close(self, tag: str) -> None:
        depth = len(self.stack) - 1
        if tag in INLINE_TAGS:
            while (
                self.n_open[tag]
                and depth > self.stack[-1].block
                and self.stack[depth].tag != tag
            ):
                depth -= 1
        else:
            self.end_line()
            while self.n_open[tag] and self.stack[depth].tag != tag:
                depth -= 1
        if depth and self.stack[depth].tag == tag:
            while len(self.stack) > depth:
                self.n_open[self.stack.pop().tag] -= 1

    def open(self, tag: str, raw_attrs: str) -> None:
        is_inline = tag in INLINE_TAGS
        if not is_inline:
            self.end_line()
        if tag in VOID_TAGS or tag in ("html", "head", "body"):
            return
        if raw_attrs == "/" or raw_attrs.endswith((" /", '"/', "'/")):
            return
        if not is_inline:
            unclosed_tag = self.stack[self.stack[-1].block].tag
            if unclosed_tag == "p" or _TAG_GROUPS.get(
                unclosed_tag, ""
            ) == _TAG_GROUPS.get(tag):
                self.close(unclosed_tag)

        parent = self.stack[-1]
        css_class, words, is_hidden = (
            _parse_attributes(tag, raw_attrs) if raw_attrs else ("", set(), False)
        )
        if self.n_open["pre"] or self.n_open["code"]:
            words = set()
        is_content_region = tag == "main" or not words.isdisjoint(CONTENT_WORDS)
        zone = (
            ARTICLE
            if tag == "article"
            else max(parent.zone, REGION * is_content_region)
        )
        is_page_header = (tag == "header" or "header" in words) and zone == UNMARKED
        has_boilerplate_hint = (
            is_page_header
            or tag in BOILERPLATE_TAGS
            or not words.isdisjoint(BOILERPLATE_WORDS)
        )
        is_boilerplate = is_hidden or (
            tag != "main" and (parent.furniture or has_boilerplate_hint)
        )
        self.n_elements += 1
        self.n_open[tag] += 1
        block_depth = parent.block if is_inline else len(self.stack)
        sibling_key = (self.stack[parent.block].number, tag, css_class)
        in_link = parent.link or tag == "a"
        self.stack.append(
            _Element(
                tag,
                self.n_elements,
                block_depth,
                sibling_key,
                zone,
                is_boilerplate,
                in_link,
            )
        )


def extract_text_lines(html: str) -> list[Line]:
    """Return the page's text blocks in order, with HTML entities decoded and whitespace collapsed."""
    parser = _LineParser()
    parts = _MARKUP.split(html.removeprefix("﻿"))
    parser.add_text(parts[0])
    for closing_slash, tag, raw_attrs, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if closing_slash:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), raw_attrs)
        if text:
            parser.add_text(text)
    parser.end_line()
    return parser.lines
