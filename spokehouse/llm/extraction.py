"""The main text of web pages, by the density of text in their lines.

The parser's events are cut into lines, one for each block of the page. A line's
ratio of characters to tags, smoothed over its neighbours, is high in running
text and low in menus and lists of links. Two clusters of these ratios give the
threshold. The innermost box around all lines above it is the article, of which
all blocks are kept, however short.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCKS = frozenset(
    "address article aside blockquote body dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr html legend li main nav ol p pre section summary table tbody tfoot thead tr ul".split()
)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose text never belongs to an article.
ASIDE = frozenset("aside button footer head iframe nav noscript script select style svg template textarea title".split())
#: What a page's head may hold; any other element begins the body.
HEAD = frozenset("base basefont bgsound link meta noscript script style template title".split())
#: Classes, ids and roles of elements whose text doesn't belong to it either, unless they are an article or hold one. Forms are treated alike.
ASIDE_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments contentinfo cookie cookies disqus footer menu nav navbar "
    "navigation newsletter notice notices popup promo related search share sharing sidebar social sponsor sponsored subscribe".split()
)
#: Names that count as the first or last part of a longer one, too, such as comment-list or main-menu.
PARTS = ASIDE_NAMES - {"search"}
#: First parts of names that say what a box has or lacks, not what it is.
ABOUT = frozenset("has hide is no not show with without".split())
REGIONS = frozenset("article main".split())
#: From so many characters a tag on, in a line and around it, a line is running text even if the page has much longer ones.
RUNNING, AROUND = np.log1p(12), np.log1p(8)
KERNEL = np.exp(-(np.arange(-2, 3) ** 2) / 2)


def _is_aside(name: str) -> bool:
    parts = re.split("[-_]+", name)
    return name in ASIDE_NAMES or parts[0] not in ABOUT and not PARTS.isdisjoint((parts[0], parts[-1]))


class _Lines(HTMLParser):
    """Collects (text, tags, part) of each block; a part is the article or else the innermost box around the block.

    ``around`` has the part around each part, and ``regions`` those that are marked as the page's main content.
    Forms and elements with names of asides are counted; ``holders`` are those around an article, and those in ``kept`` are read.
    ``left_out`` has the number of characters that were left out because of each one.
    """

    def __init__(self, kept: frozenset[int] = frozenset()) -> None:
        super().__init__()
        self.lines: list[tuple[str, int, int]] = []
        self.open: list[tuple[str, int, bool, bool, int]] = []  # tag, part, whether that is an article, aside, number if named so
        self.kept = kept
        self.holders: set[int] = set()
        self.named = 0
        self.left_out: dict[int, int] = {}
        self.words: list[str] = []
        self.tags = 0
        self.around = [0]
        self.regions: set[int] = set()

    def end_line(self) -> None:
        text = " ".join("".join(self.words).split())
        if text:
            self.lines.append((text, self.tags, self.open[-1][1] if self.open else 0))
            self.tags = 0
        self.words = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.end_line()
        elif tag in ("br", "td", "th"):
            self.words.append(" ")
        self.tags += 1
        if tag not in HEAD and any(name == "head" for name, *_ in self.open):
            del self.open[[name for name, *_ in self.open].index("head") :]  # its end may be omitted
        if tag in VOID:
            return
        if self.open and tag == self.open[-1][0] and tag in ("p", "li", "tr", "option"):
            self.open.pop()  # these end where the next one starts
        _, part, fixed, aside, _ = self.open[-1] if self.open else ("", 0, False, False, 0)
        names = " ".join(v for k, v in attrs if v and k in ("class", "id", "role")).lower().split() if attrs else ()
        number = 0
        if tag in REGIONS:
            self.holders.update(n for *_, n in self.open if n)
        elif tag == "form" or tag not in ("html", "body") and (any(map(_is_aside, names)) or "header" in names and not fixed):
            self.named = number = self.named + 1
        # An article's own header holds its title.
        aside = aside or tag in ASIDE or tag == "header" and not fixed or number > 0 and number not in self.kept
        if tag in REGIONS or not fixed and tag in ("div", "section", "td", "body"):
            self.around.append(part)
            part, fixed = len(self.around) - 1, fixed or tag in REGIONS
            if fixed:
                self.regions.add(part)
        self.open.append((tag, part, fixed, aside, number))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag in BLOCKS:
            self.end_line()
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                break
            if self.open[i][0] in BLOCKS and tag not in BLOCKS:
                break  # a stray end of an inline element closes no block

    def handle_data(self, data: str) -> None:
        if not (self.open and self.open[-1][3]):
            self.words.append(data)
        elif not any(tag in ASIDE for tag, *_ in self.open):
            outermost = next((n for *_, n in self.open if n and n not in self.kept), 0)
            self.left_out[outermost] = self.left_out.get(outermost, 0) + len(data.strip())


def _threshold(ratios: np.ndarray) -> float:
    """Between the two clusters that the ratios fall into."""
    low, high = ratios.min(), ratios.max()
    for _ in range(20):
        upper = ratios > (low + high) / 2
        if upper.all() or not upper.any():
            break
        low, high = ratios[~upper].mean(), ratios[upper].mean()
    return (low + high) / 2


def _parsed(html: str, kept: frozenset[int] = frozenset()) -> _Lines:
    parser = _Lines(kept)
    parser.feed(html)
    parser.close()
    parser.end_line()
    return parser


def main_text(html: str | None) -> str:
    """The article's blocks, joined by blank lines; empty if there is none."""
    parser = _parsed(html or "")
    if parser.holders:  # known only once the article inside has been seen
        parser = _parsed(html, frozenset(parser.holders))
    elif any(parser.left_out.values()) and not parser.lines:
        # A form or a box with such a name that holds the whole page holds the article, too.
        parser = _parsed(html, frozenset([max(parser.left_out, key=parser.left_out.get)]))
    lines = parser.lines
    if not lines:
        return ""
    # On a log scale, a very long paragraph neither lifts the menu beside it nor makes a short paragraph look like one.
    ratios = np.log1p([len(text) / (tags + 1) for text, tags, _ in lines])
    smooth = np.convolve(np.pad(ratios, 2, mode="edge"), KERNEL / KERNEL.sum(), mode="valid")
    threshold = _threshold(smooth)
    dense = (ratios >= min(threshold, RUNNING)) & (smooth >= min(threshold, AROUND))
    if not dense.any():
        dense = smooth >= threshold
    marked = any(chosen and part in parser.regions for (_, _, part), chosen in zip(lines, dense))
    size = [0] * len(parser.around)
    for (_, _, part), chosen in zip(lines, dense):
        if chosen and (not marked or part in parser.regions):
            size[part] += 1
    # A part is numbered after those around it, so the last one with all dense lines is the innermost.
    for part in range(len(size) - 1, 0, -1):
        size[parser.around[part]] += size[part]
    best = max(part for part, n in enumerate(size) if n == size[0])
    inside = [part == best for part in range(len(size))]
    for part in range(best + 1, len(size)):
        inside[part] = inside[parser.around[part]]
    return "\n\n".join(text for text, _, part in lines if inside[part] and (not marked or part in parser.regions))


def extract(pages: DataFrame, html: str = "html") -> DataFrame:
    """Replaces ``html`` by ``main_text``; a null page, or one without text, gives an empty one."""

    @F.pandas_udf("string")
    def extracted(found: pd.Series) -> pd.Series:
        return found.map(main_text)

    return pages.withColumn("main_text", extracted(html)).drop(html)
