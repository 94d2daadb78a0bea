"""Main text of web pages from text-to-tag ratios.

The standard-library parser reports tags and text as they come. They are
gathered into lines, one per block of text, each with its number of
characters per tag: prose is high, menus and link lists are low. A Gaussian
smooths the ratios over neighbouring lines, so that a short paragraph inside
an article keeps the company of its neighbours, and a threshold splits the
lines into content and the rest. Content spans the lines between its first and
its last, and takes in its neighbours unless they are mostly links: on pages with
article or main elements those of the same element, on others all.

Page furniture is told by element and class names. Names alone never empty a
page: if no text is left outside furniture, the part with most prose counts as
the page.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from barpanel.llm.columns import with_text_columns

# Spread of the smoothing, in lines, and the share of the mean ratio that content reaches.
SMOOTHING = 1.5
THRESHOLD = 0.5

# Blocks with more words than this are prose.
PROSE_WORDS = 10

BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table tbody tfoot thead title tr ul".split()
)
# Elements that hold no text of the page, and those around its text that are page furniture.
HIDDEN = frozenset("button canvas datalist head iframe noscript object script select style svg template textarea".split())
FURNITURE = frozenset("aside dialog footer form menu nav".split())
NEVER_PAGE = frozenset("aside dialog footer header menu nav".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose end tag may be left out, and the start tags that end them.
ENDED_BY = {
    "p": BLOCKS - frozenset("body center dd dt html li legend summary tbody tfoot thead title tr".split()),
    "li": frozenset(["li"]),
    "dt": frozenset(["dt", "dd"]),
    "dd": frozenset(["dt", "dd"]),
    "td": frozenset("td th tr tbody tfoot".split()),
    "th": frozenset("td th tr tbody tfoot".split()),
    "tr": frozenset("tr tbody tfoot".split()),
}
ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu navigation search".split())
# Words in class names and ids that mark page furniture, and words that may stand beside them in one name.
MARKS = frozenset(
    "ad ads adv advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies disqus footer gdpr menu modal nav navbar navigation newsletter notice notification popup promo promoted "
    "promotion recommended related reply replies respond share sharing sidebar signup social sponsor sponsored subscribe "
    "toolbar widget".split()
)
BESIDE = frozenset(
    "area articles bar block body bottom box btn button buttons card container content foot form global header icons inner "
    "item items left links list main page posts primary right row secondary section site slot stories text thread top "
    "unit wrap wrapper".split()
)
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+").findall


def _is_furniture(tag: str, attrs: list[tuple[str, str | None]], in_article: bool) -> bool:
    if tag in FURNITURE or tag == "header" and not in_article:
        return True
    if tag in ("html", "body", "main", "article"):
        attrs = [(k, v) for k, v in attrs if k in ("class", "id")] if tag == "article" else []
    for name, value in attrs:
        if name in ("class", "id"):
            for one in (value or "").split():
                words = {w.lower() for w in _WORDS(one)}
                if words & MARKS and words <= MARKS | BESIDE:
                    return True
        elif name == "role" and value in ROLES or name == "hidden" or name == "aria-hidden" and value == "true":
            return True
    return False


class Line(NamedTuple):
    """A block of text, its tags, its characters inside links, and the numbers of its area and its container."""

    text: str
    tags: int
    linked: int
    area: int
    home: int


class _Lines(HTMLParser):
    """The page's blocks of text.

    Each piece of page furniture is an area of its own, and so is an article
    inside one; area 0 is the rest of the page, and -1 what can't be the page. Main and article elements are
    containers; container 0 is the page. Only blocks and elements that open an
    area are followed, so other tags may stay open at no cost.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.parts: list[str] = []
        self.tags = self.linked = self.links = 0
        self.areas = self.homes = 0
        self.open: list[tuple[str, int, int]] = [("", 0, 0)]
        self.count: Counter[str] = Counter()
        self.hidden: str | None = None
        self.depth = 0

    def _end_line(self) -> None:
        if text := " ".join("".join(self.parts).split()):
            self.lines.append(Line(text, max(1, self.tags), self.linked, *self.open[-1][1:]))
            self.tags = 0
        self.parts.clear()
        self.linked = 0

    def _close(self) -> None:
        self.count[self.open.pop()[0]] -= 1

    def handle_starttag(self, tag, attrs):
        if self.hidden:
            self.depth += tag == self.hidden
            if tag not in ("body", "main", "article"):
                return
            self.hidden = None  # the element was never closed
        self.tags += 1
        if tag in BLOCKS:
            self._end_line()
            while tag in ENDED_BY.get(self.open[-1][0], ()):
                self._close()
            self.links = 0
        elif tag in ("br", "td", "th", "img"):
            self.parts.append(" ")
        if tag in VOID:
            return
        if tag in HIDDEN:
            self.hidden, self.depth = tag, 1
            return
        self.links += tag == "a"
        _, area, home = self.open[-1]
        furniture = _is_furniture(tag, attrs, home > 0)
        if furniture or area and tag in ("main", "article"):
            self._end_line()
            self.areas += 1
            inside = area < 0 and tag not in ("main", "article")
            area = -1 if inside or tag in NEVER_PAGE else self.areas
        if tag in ("main", "article") and not furniture:
            self.homes += 1
            home = self.homes
        if tag in BLOCKS or furniture or self.count[tag]:
            self.open.append((tag, area, home))
            self.count[tag] += 1

    def handle_startendtag(self, tag, attrs):
        if tag in VOID:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if self.hidden:
            self.depth -= tag == self.hidden
            if not self.depth:
                self.hidden = None
            return
        self.tags += 1
        if tag == "a":
            self.links = max(0, self.links - 1)
        if tag in BLOCKS or self.count[tag]:
            self._end_line()
        while self.count[tag]:
            last = self.open[-1][0]
            self._close()
            if last == tag:
                break

    def handle_data(self, data):
        if not self.hidden:
            self.parts.append(data)
            self.linked += len(data.strip()) if self.links else 0


def page_lines(html: str) -> list[Line]:
    """The blocks of a page, furniture included."""
    parser = _Lines()
    # A tag that the page ends in has no effect, nor has anything in it.
    whole = html.rfind(">") + 1
    broken = re.compile(r"<[A-Za-z/!?]").search(html, whole)
    parser.feed(html[: broken.start()] if broken else html)
    parser.close()
    parser._end_line()
    return parser.lines


def main_text(html: str) -> str:
    """The article's blocks in page order, one per line; empty if there is none."""
    lines = page_lines(html)
    if not any(line.area == 0 and 2 * line.linked <= len(line.text) for line in lines):
        # The page as a whole is marked as furniture: the part with most prose is the page.
        prose = Counter({0: 0})
        for line in lines:
            if line.area >= 0 and len(line.text.split()) > PROSE_WORDS:
                prose[line.area] += len(line.text)
        page = prose.most_common(1)[0][0]
    else:
        page = 0
    lines = [line for line in lines if line.area == page]
    if not lines:
        return ""
    ratio = np.array([len(line.text) / line.tags for line in lines])
    reach = int(3 * SMOOTHING)
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / SMOOTHING) ** 2)
    weight = np.convolve(np.ones(len(ratio)), kernel)[reach : reach + len(ratio)]
    smooth = np.convolve(ratio, kernel)[reach : reach + len(ratio)] / weight
    content = smooth >= THRESHOLD * smooth.mean()

    home = np.array([line.home for line in lines])
    own = np.array([2 * line.linked <= len(line.text) for line in lines])
    if home.any() and (content & (home > 0)).any():
        # Blocks beside content belong to it, short ones too, unless they are mostly links.
        size = np.bincount(home, np.where(content, [len(line.text) for line in lines], 0))
        chosen = (home > 0) & (content | own & (size[home] > 0) | (home == size[1:].argmax() + 1))
    else:
        span = np.flatnonzero(content & own if (content & own).any() else content)
        chosen = own.copy()
        chosen[span[0] : span[-1] + 1] = True
    return "\n".join(lines[i].text for i in np.flatnonzero(chosen))


def extract_text(pages: DataFrame, html: str = "html", keep: list[str] | None = None) -> DataFrame:
    """Add ``text`` and ``n_chars`` (code points, long) to every page.

    Character references are decoded, white space inside a block becomes one
    blank, and blocks are joined by a line break. Pages without markup are one
    block; null and empty pages give an empty text. Repeated pages each get
    their text; input columns named like a result column are replaced.
    """
    fields = [T.StructField("text", T.StringType()), T.StructField("n_chars", T.LongType())]

    def start():
        def run(texts):
            found = [main_text(t.decode()) if t else "" for t in texts]
            return found, [len(t) for t in found]

        return run

    return with_text_columns(pages, html, fields, start, keep)
