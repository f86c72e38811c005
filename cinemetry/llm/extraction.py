"""Main text of web pages, chosen by how much text each line of a page has per tag.

The standard library's parser streams a page's events. They become lines (one
per block element) with a text-to-tag ratio; the ratios are smoothed with a
Gaussian window, and runs of lines above a threshold form clusters. The
smallest page element around most of the clusters' text is the content region,
whose lines are all kept, short ones too, after the page's title. Unless that is an article, the blocks
around the other clusters are kept as well.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterable, Sequence
from html.parser import HTMLParser
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from cinemetry.llm.common import with_text_columns

VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements within a line of text; every other element starts a new line.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
#: Elements that never hold the main text.
ASIDE_TAGS = frozenset(
    "aside audio button canvas datalist dialog footer head iframe menu nav noscript object script select style svg "
    "template textarea title video".split()
)
#: Words in class names, ids and roles of elements that are no part of the main text, unless most text is in them.
ASIDE_NAMES = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies disclaimer discussion disqus footer gdpr header masthead menu modal nav navbar "
    "navigation newsletter notice notices popup promo promoted promotion related replies reply respond search share "
    "sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: Of those, the ones that an article's own header can have.
HEADER_NAMES = frozenset(["header", "masthead"])
#: Words before such a name that only tell whether a page has that part.
LAYOUT_WORDS = frozenset("has no with without".split())
REGION_TAGS = ("article", "main")
#: Lines on either side that a line's ratio is smoothed with, and their spread.
SMOOTHING_LINES = 2
#: Share of the chosen lines' text that the region must hold.
REGION_SHARE = 0.8

_WINDOW = [math.exp(-((i / SMOOTHING_LINES) ** 2) / 2) for i in range(-SMOOTHING_LINES, SMOOTHING_LINES + 1)]
_NAME_BREAKS = str.maketrans("-_", "  ")


class Element(NamedTuple):
    """An open element; the numbers are those of the innermost such element around its text, itself included, or -1."""

    tag: str
    number: int
    aside: bool
    region: int
    named: int
    in_main: bool
    in_title: bool


class PageLines(HTMLParser):
    """Collects a page's lines of text, each with its number of tags and its innermost element.

    Elements are numbered as they open, so those inside element ``e`` are the
    numbers from ``e`` up to ``end[e]``. This keeps time and memory in
    proportion to the page, however deep its elements are nested.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open = [Element("", 0, False, -1, -1, False, False)]
        self.places: dict[str, list[int]] = {}  # where each tag stands among the open elements
        self.blocks: list[int] = []  # and where those do that start a line
        self.parent, self.end = [-1], [0]
        self.regions: set[int] = set()
        self.named: list[tuple[int, int]] = []  # elements whose names say that they hold no main text, and the next such one around each
        self.mains: list[int] = []
        self.articles: list[int] = []
        self.lines: list[tuple[str, int, Element]] = []
        self.text: list[str] = []
        self.tags = 0

    def parse_marked_section(self, i, report=1):
        """Sections such as ``<![if ...]>`` are comments, whatever their name."""
        return self.parse_bogus_comment(i, report)

    def end_line(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.lines.append((text, self.tags, self.open[-1]))
        self.text, self.tags = [], 0

    def end_page(self) -> None:
        self.close()
        self.end_line()
        self.close_from(0)

    def close_from(self, place: int) -> None:
        """Close the open element at this place and all inside it."""
        for element in reversed(self.open[place:]):
            self.end[element.number] = len(self.parent)
            if element.number:
                self.places[element.tag].pop()
                if element.tag not in INLINE_TAGS:
                    self.blocks.pop()
        del self.open[place:]

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            self.text.append(" ")
        if tag in VOID_TAGS:
            self.tags += 1
            return
        if tag not in INLINE_TAGS:
            self.end_line()
            # A new block ends an open paragraph, and what was left open inside it.
            if self.blocks and self.open[self.blocks[-1]].tag == "p":
                self.close_from(self.blocks[-1])
        around, number = self.open[-1], len(self.parent)
        aside, named = around.aside or tag in ASIDE_TAGS, False
        in_region = around.region >= 0
        if tag == "header":
            # An article's own header holds its title.
            aside = aside or not in_region
        elif attrs and not aside and tag not in ("html", "body"):
            names = " ".join([v for k, v in attrs if v and k in ("class", "id", "role")]).lower().translate(_NAME_BREAKS).split()
            found = {name for before, name in zip(["", *names], names) if name in ASIDE_NAMES and before not in LAYOUT_WORDS}
            named = bool(found) and not (found <= HEADER_NAMES and in_region)
            # Within a line there is no main text to wrap.
            aside = any(k == "hidden" for k, _ in attrs) or (named and tag in INLINE_TAGS)
        # Some sites put a form around the whole page.
        named = (named or tag == "form") and not aside
        if named:
            self.named.append((number, around.named))
        region = tag in REGION_TAGS and not aside
        if region:
            self.regions.add(number)
            (self.mains if tag == "main" else self.articles).append(number)
        self.places.setdefault(tag, []).append(len(self.open))
        if tag not in INLINE_TAGS:
            self.blocks.append(len(self.open))
        self.open.append(
            Element(
                tag,
                number,
                aside,
                number if region else around.region,
                number if named else around.named,
                around.in_main or tag == "main",
                around.in_title or (tag == "h1" and around.in_main),
            )
        )
        self.parent.append(around.number)
        self.end.append(0)
        self.tags += 1

    def handle_endtag(self, tag):
        if tag not in INLINE_TAGS:
            self.end_line()
        self.tags += 1
        places = self.places.get(tag)
        # The end of an element within a line closes nothing beyond that line.
        if places and (tag not in INLINE_TAGS or not self.blocks or places[-1] > self.blocks[-1]):
            self.close_from(places[-1])

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_TAGS:
            self.handle_endtag(tag)

    def handle_data(self, data):
        if not self.open[-1].aside:
            self.text.append(data)

    def inside(self, element: int, outer: int) -> bool:
        return outer <= element < self.end[outer]

    def holds_any(self, element: int, sought: Sequence[int]) -> bool:
        """Whether one of the ascending numbers is the element or inside it."""
        at = bisect_left(sought, element)
        return at < len(sought) and sought[at] < self.end[element]

    def text_held(self, texts: Iterable[tuple[int, int]]) -> list[int]:
        """The length of the text in each element, from (element, length)."""
        held = [0] * len(self.parent)
        for element, length in texts:
            held[element] += length
        for element in range(len(held) - 1, 0, -1):
            held[self.parent[element]] += held[element]
        return held

    def drop_asides(self) -> None:
        """Leave out the lines of elements that are asides by their names, but not what wraps the main text."""
        if not self.named:
            return
        held = self.text_held((around.number, len(text)) for text, _, around in self.lines)
        # Lines by the innermost such element around them: once it and those around it turn out to be wrappers, its lines are clear.
        waiting: dict[int, list[tuple[int, int]]] = {}
        for text, _, around in self.lines:
            waiting.setdefault(around.named, []).append((len(text), around.region))
        outside, last_region, first_end = 0, -1, len(self.parent) + 1
        clear = set()

        def clear_lines(element: int) -> None:
            nonlocal outside, last_region, first_end
            clear.add(element)
            for length, region in waiting.get(element, []):
                outside += length
                if region >= 0:
                    last_region, first_end = max(last_region, region), min(first_end, self.end[region])

        clear_lines(-1)
        dropped = set()
        for element, around in self.named:  # what is around an element comes before it
            if around in dropped:
                dropped.add(element)
                continue
            wraps = self.holds_any(element, self.articles)
            most = 2 * held[element] >= held[0] and held[element] >= (0.5 if wraps else REGION_SHARE) * (held[element] + outside)
            # An article elsewhere is the main text; one around the element is not elsewhere.
            elsewhere = last_region > element or first_end <= element
            if self.holds_any(element, self.mains) or (most and (element in self.regions or not elsewhere)):
                clear_lines(element)
            else:
                dropped.add(element)
        self.lines = [line for line in self.lines if line[2].named in clear]


def text_clusters(lines: Sequence[tuple[str, int, Element]]) -> list[list[int]]:
    """Runs of lines whose smoothed text-to-tag ratio is over the threshold (the ratios' standard deviation)."""
    ratios = [len(text) / max(1, tags) for text, tags, _ in lines]
    smooth = []
    for i in range(len(ratios)):
        near = [(w, ratios[j]) for w, j in zip(_WINDOW, range(i - SMOOTHING_LINES, i + SMOOTHING_LINES + 1)) if 0 <= j < len(ratios)]
        smooth.append(sum(w * r for w, r in near) / sum(w for w, _ in near))
    mean = sum(smooth) / len(smooth)
    threshold = min(math.sqrt(sum((s - mean) ** 2 for s in smooth) / len(smooth)), max(smooth))
    clusters: list[list[int]] = []
    for i, value in enumerate(smooth):
        if value >= threshold:
            if clusters and clusters[-1][-1] == i - 1:
                clusters[-1].append(i)
            else:
                clusters.append([i])
    return clusters


def other_blocks(page: PageLines, chosen: Sequence[int], region: int) -> set[int]:
    """Lines of the smallest blocks beside the region that hold the chosen lines outside it."""
    above, element = set(), page.parent[region]
    while element >= 0:
        above.add(element)
        element = page.parent[element]
    # The outermost element around each one that is not around the region too.
    beside = [-1 if 0 in above else 0]
    for element in range(1, len(page.parent)):
        outer = beside[page.parent[element]]
        beside.append(-1 if element in above else element if outer < 0 else outer)
    kept: set[int] = set()
    spans: dict[int, tuple[int, int]] = {}
    for i in chosen:
        element = page.lines[i][2].number
        block = beside[element]
        if block < 0:
            kept.add(i)
        elif block != region:
            holder = element if element == block else page.parent[element]
            first, last = spans.get(block, (holder, holder))
            spans[block] = min(first, holder), max(last, holder)
    smallest = {}
    for block, (first, last) in spans.items():
        while not page.inside(last, first):
            first = page.parent[first]
        smallest[block] = first
    for i, (_, _, around) in enumerate(page.lines):
        block = smallest.get(beside[around.number])
        if block is not None and page.inside(around.number, block):
            kept.add(i)
    return kept


def main_text(html: str) -> str:
    """The article of a page: its blocks in order, one per line; empty if the page has none."""
    page = PageLines()
    page.feed(html)
    page.end_page()
    page.drop_asides()
    if not page.lines:
        return ""
    chosen = [i for cluster in text_clusters(page.lines) for i in cluster]
    texts = []
    for text, _, around in map(page.lines.__getitem__, chosen):
        # A line's own block is no region, unless it is an article.
        own = around.number == 0 or around.number in page.regions
        texts.append((around.number if own else page.parent[around.number], len(text)))
    held = page.text_held(texts)
    enough = [e for e, n in enumerate(held) if n >= REGION_SHARE * held[0]]
    region = max([e for e in enough if e in page.regions] or enough)
    others = set() if region in page.regions else other_blocks(page, chosen, region)
    # The title may stand before the article that it belongs to.
    begin = next(i for i, line in enumerate(page.lines) if page.inside(line[2].number, region))
    others.update(i for i, line in enumerate(page.lines[:begin]) if line[2].in_title)
    return "\n".join(text for i, (text, _, around) in enumerate(page.lines) if page.inside(around.number, region) or i in others)


def extract_main_text(pages: DataFrame, html: str = "html", keep: Sequence[str] | None = None) -> DataFrame:
    """Add ``text``, each page's main text, to the columns in ``keep`` (default: all).

    Character references are decoded and white space within a block is one
    space. ``text`` replaces a column of that name and is empty for a missing
    or empty page and for one without text.
    """
    return with_text_columns(
        pages, html, [T.StructField("text", T.StringType())], lambda htmls: [[main_text(h.decode()) for h in htmls]], keep=keep
    )
