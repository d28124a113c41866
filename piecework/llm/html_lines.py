"""Extract lines of text from an HTML page, dropping those its markup identifies as boilerplate.

Like a browser, the parser tolerates unclosed or stray tags, markup in scripts and truncated pages.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from dataclasses import dataclass
from html import unescape
from itertools import accumulate
from typing import NamedTuple

# HTML tag names, grouped by how the parser treats them.
_SKIPPED_TAGS = frozenset(
    "script style title textarea noscript template iframe svg".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_SUBHEADING_TAGS = _HEADING_TAGS - {"h1"}
_ITEM_TAGS = frozenset("li dt dd td th".split())
_PROSE_TAGS = (
    _HEADING_TAGS
    | _ITEM_TAGS
    | frozenset("p blockquote pre caption figcaption article".split())
)
_LANDMARK_TAGS = frozenset("nav header footer aside menu dialog".split())
_CONTROL_TAGS = frozenset("form button select label".split())
_SEMANTIC_TAGS = _LANDMARK_TAGS | _CONTROL_TAGS | {"main", "article"}
_CONTAINER_TAGS = (
    "html body main section div center address figure details summary fieldset form"
)
_BLOCK_TAGS = (
    _PROSE_TAGS
    | _LANDMARK_TAGS
    | frozenset(f"{_CONTAINER_TAGS} ul ol dl table tr br hr".split())
)

# Words in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement advertising aside banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies copyright dialog footer gdpr masthead
    menu modal nav navbar navigation newsletter notice pager pagination popup promo recommended
    related replies reply share sidebar signup social sponsor sponsored subscribe toolbar topbar
    widget""".split()
)
_SITE_HEADER_RE = re.compile(r"(?<![\w-])((site|main|top)[-_]?)?header(?![\w-])", re.I)
_COMMENTS_HEADING_RE = re.compile(
    r"(\d+ |reader |user )?(comments?|replies|responses)( \(\d+\))?:?|leave a (comment|reply)",
    re.I,
)

_MARKUP_RE = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | [!?][^>]*>?
           | (/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>? )""",
    re.S | re.X,
)
_CLOSING_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}(?![^\s/>])|\Z", re.I) for tag in _SKIPPED_TAGS
}
# Truncate to 8 digits: that already exceeds the Unicode range, and int() rejects thousands of them.
_DECIMAL_CHARREF_RE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_RE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
_MAX_LINK_DENSITY = 0.7
# Sentinel that replaces the enclosing block tag inside inline boilerplate, whose text is dropped.
_MUTED = "muted"


class ParsedPage(NamedTuple):
    """A page's title and lines. ``vouched`` flags plain prose lines inside a marked-up article."""

    title: str
    lines: list[str]
    vouched: list[bool]


@dataclass(eq=False)
class _Region:
    """An element classified by its markup as landmark, discussion, hinted, main or article."""

    kind: str
    parent: _Region | None
    chars: int = 0
    has_headline: bool = False
    has_content: bool = False
    furniture: bool = False
    in_main: bool = False
    article: _Region | None = None


@dataclass
class _Element:
    tag: str
    region: _Region
    block: str
    plain: bool
    first_line: int = 0


class _Line(NamedTuple):
    number: int
    text: str
    link_chars: int
    region: _Region
    block: str
    plain: bool


def parse_page(html: str) -> ParsedPage:
    """Parse a page into its title and lines, decoding HTML entities and collapsing whitespace."""
    parser = _PageParser()
    parser.read(html)
    _classify_regions(parser.regions, parser.lines)
    candidates = [line for line in parser.lines if not _is_boilerplate(line)]
    lines = _select_semantic_content(candidates) or _select_headline_container(
        candidates, parser.headed_spans
    )
    headline = next((line.text for line in lines if line.block == "h1"), "")
    is_article_prose = [bool(line.region.article) and line.plain for line in lines]
    return ParsedPage(
        f"{parser.title}\n{headline}", [line.text for line in lines], is_article_prose
    )


class _PageParser:
    def __init__(self) -> None:
        self.title = ""
        self.lines: list[_Line] = []
        self.regions = [_Region("page", None)]
        # Line ranges of the elements that contain a headline, innermost first.
        self.headed_spans: list[range] = []
        self._last_headline = -1
        self._stack = [_Element("", self.regions[0], "", False)]
        self._open: Counter[str] = Counter()
        self._parts: list[str] = []
        self._link_chars = 0

    def read(self, html: str) -> None:
        position = 0
        while match := _MARKUP_RE.search(html, position):
            if match.start() > position:
                self._add_text(html[position : match.start()])
            position = match.end()
            closing, tag, raw_attrs = match.groups("")
            tag = tag.lower()
            if tag in _BLOCK_TAGS:
                self._end_line()
            if closing:
                self._close(tag)
            elif tag in _SKIPPED_TAGS and not raw_attrs.endswith("/"):
                end = _CLOSING_TAG_PATTERNS[tag].search(html, position).start()
                if tag == "title":
                    self.title = html[position:end]
                position = end
            elif tag and tag not in _VOID_TAGS and tag not in _SKIPPED_TAGS:
                self._start(tag, raw_attrs)
        self._add_text(html[position:])
        self._end_line()
        while self._stack:
            self._pop()

    def _start(self, tag: str, raw_attrs: str) -> None:
        if tag in _BLOCK_TAGS:
            self._close("p")
        if tag == "a" or tag in _ITEM_TAGS and self._stack[-1].block in _ITEM_TAGS:
            self._close("a" if tag == "a" else self._stack[-1].block)
        parent = self._stack[-1]
        attrs = {
            name.lower(): value for name, value in _ATTRIBUTE_RE.findall(raw_attrs)
        }
        kind = self._kind(tag, attrs)
        region = parent.region
        if tag in _BLOCK_TAGS:
            if kind:
                self.regions.append(region := _Region(kind, region))
            is_plain = kind == "article" or tag in _PROSE_TAGS and "class" not in attrs
            self._stack.append(_Element(tag, region, tag, is_plain, len(self.lines)))
        else:
            skip_text = (
                kind == "landmark" or kind == "hinted" and not self._open["code"]
            )
            block = _MUTED if skip_text else parent.block
            self._stack.append(_Element(tag, region, block, parent.plain))
        self._open[tag] += 1

    def _kind(self, tag: str, attrs: dict[str, str]) -> str | None:
        if tag in ("html", "body") or not attrs and tag not in _SEMANTIC_TAGS:
            return None
        if (
            tag in _LANDMARK_TAGS
            or "hidden" in attrs
            or _HIDDEN_STYLE_RE.search(attrs.get("style", ""))
        ):
            return "landmark"
        if tag == "main" or "main" in attrs.get("role", ""):
            return "main"
        names = f"{attrs.get('class', '')} {attrs.get('role', '')}"
        if tag not in _HEADING_TAGS:
            names += f" {attrs.get('id', '')}"
        words = set(map(str.lower, _NAME_WORD_RE.findall(names)))
        if (
            tag in _CONTROL_TAGS
            or words & _BOILERPLATE_WORDS
            or _SITE_HEADER_RE.search(names)
        ):
            return "hinted"
        if tag == "article" and self._open[tag]:
            # Per the HTML standard, a nested article is a comment on the outer article.
            return "hinted"
        return (
            "article"
            if tag == "article" or "articleBody" in attrs.get("itemprop", "")
            else None
        )

    def _close(self, tag: str) -> None:
        while self._open[tag]:
            if self._stack[-1].tag in _BLOCK_TAGS and tag not in _BLOCK_TAGS:
                return
            if self._pop() == tag:
                return

    def _pop(self) -> str:
        element = self._stack.pop()
        self._open[element.tag] -= 1
        if element.tag in _BLOCK_TAGS and element.first_line <= self._last_headline:
            self.headed_spans.append(range(element.first_line, len(self.lines)))
        return element.tag

    def _add_text(self, text: str) -> None:
        if self._stack[-1].block != _MUTED:
            if "&" in text:
                text = unescape(_DECIMAL_CHARREF_RE.sub(r"&#\1", text))
            self._parts.append(text)
            self._link_chars += len(text.strip()) if self._open["a"] else 0

    def _end_line(self) -> None:
        if not self._parts:
            return
        element = self._stack[-1]
        if text := " ".join("".join(self._parts).split()):
            if element.block in _SUBHEADING_TAGS and _COMMENTS_HEADING_RE.fullmatch(
                text
            ):
                self._begin_discussion()
            line_number = len(self.lines)
            if element.block == "h1":
                self._last_headline = line_number
            self.lines.append(
                _Line(
                    line_number,
                    text,
                    self._link_chars,
                    element.region,
                    element.block,
                    element.plain,
                )
            )
        self._parts, self._link_chars = [], 0

    def _begin_discussion(self) -> None:
        """Mark the rest of the container as boilerplate after a heading such as "3 comments"."""
        self.regions.append(region := _Region("discussion", self._stack[-1].region))
        for element in reversed(self._stack):
            if element.region.kind == "discussion":
                break
            element.region = region
            if element.block not in _HEADING_TAGS:
                break


def _classify_regions(regions: list[_Region], lines: list[_Line]) -> None:
    """Flag boilerplate regions in place, exempting those that wrap the page's main content."""
    for line in lines:
        line.region.chars += max(len(line.text) - line.link_chars, 0)
        line.region.has_headline |= line.block == "h1"
    for region in reversed(regions[1:]):
        region.has_content |= region.kind == "main"
        region.has_content |= region.kind == "article" and region.has_headline
        region.parent.chars += region.chars
        region.parent.has_headline |= region.has_headline
        region.parent.has_content |= region.has_content
    for region in regions[1:]:
        is_dominant = region.has_headline and 2 * region.chars > regions[0].chars
        is_hinted = region.kind == "hinted" and not is_dominant
        is_flagged = is_hinted or region.kind in ("landmark", "discussion")
        region.furniture = (
            region.parent.furniture or is_flagged and not region.has_content
        )
        region.in_main = region.parent.in_main or region.kind == "main"
        region.article = region.parent.article or (
            region if region.kind == "article" else None
        )


def _is_boilerplate(line: _Line) -> bool:
    """Return whether a line is in a boilerplate region or consists mostly of links.

    An article's headline is boilerplate only if the article itself is.
    """
    article = line.region.article
    if line.block == "h1":
        return (article or line.region).furniture
    is_paragraph = article and line.plain and line.block not in _ITEM_TAGS
    is_menu = line.link_chars > _MAX_LINK_DENSITY * len(line.text) and not is_paragraph
    return line.region.furniture or is_menu


def _select_semantic_content(lines: list[_Line]) -> list[_Line]:
    """Select the lines of the article that has a headline.

    Falls back to all articles if they hold over a quarter of the text, then to the main element.
    """
    article_lines = [line for line in lines if line.region.article]
    if main_article_lines := [
        line for line in article_lines if line.region.article.has_headline
    ]:
        return main_article_lines
    if 4 * sum(len(line.text) for line in article_lines) > sum(
        len(line.text) for line in lines
    ):
        return [
            x for x in lines if x.region.article or x.block == "h1" and x.region.in_main
        ]
    return [line for line in lines if line.region.in_main]


def _select_headline_container(lines: list[_Line], spans: list[range]) -> list[_Line]:
    """Select the innermost element with a headline and most of the other text, else all lines."""
    line_numbers = [line.number for line in lines]
    prefix_sums = [
        0,
        *accumulate(len(line.text) * (line.block != "h1") for line in lines),
    ]
    for span in spans:
        start = bisect_left(line_numbers, span.start)
        end = bisect_left(line_numbers, span.stop)
        if 2 * (prefix_sums[end] - prefix_sums[start]) > prefix_sums[-1]:
            return lines[start:end]
    return lines
