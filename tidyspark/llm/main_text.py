"""The main text of web pages.

A page is read as a stream of parser events and cut into lines at block tags.
Each line's ratio of text to tags is smoothed with its neighbours'; lines above
a threshold mark the regions of the page that hold its content. A region is
kept whole, so short paragraphs and headings between long ones stay. Parts that
the markup itself names as something else (menus, adverts, comments) never count.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Elements whose text no reader sees as running text.
UNSEEN = frozenset("head title script style noscript template svg math iframe object canvas audio video select textarea button datalist dialog".split())
# Elements that hold something other than the article.
ASIDE = frozenset("nav aside footer form menu search".split())
REGIONS = frozenset("article main section div header body td blockquote".split()) | ASIDE
LINES = REGIONS | frozenset("p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table tr pre figure figcaption address hr fieldset details summary center html".split())
_STACKED = UNSEEN | REGIONS
# Words in class, id or role that name such parts.
NAMES = frozenset("""ad ads adv advert adverts advertisement advertisements advertising sponsor sponsored promo promotion promotions banner
    nav navbar navigation menu menus breadcrumb breadcrumbs pagination pager sidebar side aside complementary widget widgets related recommended
    footer contentinfo copyright masthead cookie cookies consent gdpr notice notices alert popup modal dialog overlay newsletter subscribe subscription signup
    login search comment comments disqus respond reply replies discussion share sharing social toolbar skip""".split())
_words = re.compile(r"[A-Z]?[a-z]+|[A-Z]+").findall
SIGMA = 1.0


@dataclass
class Line:
    text: str
    letters: int  # without white space and links
    tags: int
    region: int
    article: bool
    aside: bool
    marks: int  # elements around the article that are named as something else


class _Lines(HTMLParser):
    """Collects the lines of a page."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        # tag, region, article, aside by tag, unseen, elements named as something else, and how many of those are around the article
        self.open: list[tuple[str, int, bool, bool, bool, int, int]] = [("", 0, False, False, False, 0, 0)]
        self.parts: list[str] = []
        self.letters = self.tags = self.regions = self.links = 0

    def finish_line(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            _, region, article, aside, _, named, around = self.open[-1]
            self.lines.append(Line(text, self.letters, self.tags, region, article, aside or named > around, around))
        self.parts.clear()
        self.letters = self.tags = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in LINES:
            self.finish_line()
            self.links = 0
        self.tags += 1
        if tag == "a":
            self.links = 1
        elif tag == "br":
            self.parts.append(" ")
        elif tag in _STACKED:
            _, region, article, aside, unseen, named, around = self.open[-1]
            given = dict(attrs)
            names = {w.lower() for a in ("class", "id", "role") for w in _words(given.get(a) or "")}
            # An article's own header holds its title; any other header is the page's.
            aside |= tag in ASIDE or (tag == "header" and not article) or "hidden" in given
            named += tag not in ("body", "article", "main") and bool(names & NAMES or (names & {"header"} and not article))
            if tag in ("article", "main") and not article:  # a wrapper may be named after what stands beside the article
                around = named
            if tag in REGIONS:
                self.regions += 1
                region = self.regions
            self.open.append((tag, region, article or tag in ("article", "main"), aside, unseen or tag in UNSEEN, named, around))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag in ("svg", "math"):  # other elements ignore the closing slash
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in LINES:
            self.finish_line()
        self.tags += 1
        if tag == "a":
            self.links = 0
        elif tag in _STACKED:
            for k in range(len(self.open) - 1, 0, -1):
                if self.open[k][0] == tag:
                    del self.open[k:]
                    break

    def handle_data(self, data: str) -> None:
        if not self.open[-1][4]:
            self.parts.append(data)
            if not self.links:
                self.letters += len(data) - data.count(" ")


def page_lines(html: str | None) -> list[Line]:
    """All visible lines of a page, in order; none for null."""
    reader = _Lines()
    reader.feed(html or "")
    reader.close()
    reader.finish_line()
    return reader.lines


def smooth(ratios: np.ndarray) -> np.ndarray:
    """Gaussian mean of each ratio and its neighbours."""
    reach = int(np.ceil(3 * SIGMA))
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / SIGMA) ** 2)
    weights = np.convolve(np.ones(len(ratios)), kernel)[reach:-reach]
    return np.convolve(ratios, kernel)[reach:-reach] / weights


def extract(html: str | None) -> str:
    """The main text: blocks in page order, joined by an empty line."""
    lines = [x for x in page_lines(html) if not x.aside]
    articles, others = [x for x in lines if x.article], [x for x in lines if not x.article]
    if articles:
        least = min(x.marks for x in articles)  # comments and teasers can be articles too, deeper in named parts
        articles = [x for x in articles if x.marks == least]
        lines = articles if not least or sum(x.letters for x in articles) >= sum(x.letters for x in others) else others
    if not lines:
        return ""
    scores = smooth(np.array([x.letters / max(x.tags, 1) for x in lines]))
    threshold = min(scores.std(), scores.max())
    content = {x.region for x, s in zip(lines, scores) if s >= threshold}
    return "\n\n".join(x.text for x in lines if x.region in content or x.article)


def main_text(html: str | Column) -> Column:
    """The main text of a page; empty for null pages and pages without any."""

    def read(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([extract(page.as_py()) for page in batch], pa.string())

    return F.arrow_udf(read, "string")(html)
