"""Main text of web pages from parser events and text-to-tag ratios.

The standard library's parser streams a page's events into lines, one per block
element. Each line has a ratio of text outside links to tags. Ratios are
smoothed with a Gaussian along the page and split into two clusters, markup and
content. The content lines choose the element that holds the page's text, and
every line in it stays, so headings, short sections and tables do too.
Menus, headers, footers, sidebars, notices, adverts, forms and reader comments
are named as such by their tags, roles, classes or ids and give no lines, unless
the article itself is inside. A container of nothing but links is a menu.

Defined results: null and empty pages and pages without text give an empty
string; stray tags are accepted, and end tags that HTML lets authors leave out
are implied. Extra columns are ignored.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import accumulate, groupby
from operator import itemgetter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCK_TAGS = frozenset(
    "address article blockquote body center dd details dialog div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 "
    "aside footer form header html li main menu nav ol p pre section summary table tbody tfoot thead tr ul".split()
)
CELL_TAGS = frozenset(("td", "th"))
CONTAINER_TAGS = frozenset(("div", "section", "table"))
ARTICLE_TAGS = frozenset(("article", "main"))
# Elements whose own text is never part of an article.
TEXTLESS_TAGS = frozenset("audio button canvas iframe object script select style svg template textarea title video".split())
# Elements around an article. The first ones are that however long they are.
SURE_TAGS = frozenset("footer menu nav".split())
SKIPPED_TAGS = SURE_TAGS | frozenset("aside dialog form noscript".split())
SKIPPED_ROLES = frozenset("alert banner complementary contentinfo dialog form menu menubar navigation search".split())
# Class names and ids that mark what surrounds an article: whole names made of
# these words, so that "cookie-notice" is one and "no-sidebar" or "related-work" is not.
COMMENTS = r"(?:comments?|disqus)"
PLACE = r"(?:site|page|main|primary|secondary|top|bottom|left|right|mobile|article|gdpr|google|post|privacy|reader|user)"
SURROUNDING = (
    rf"(?:ads?|advert\w*|banner|breadcrumbs?|{COMMENTS}|consent|cookies?|footer|masthead|menu|modal|nav|navbar|navigation|"
    r"newsletter|notice|popup|promo|related|share|sharing|sidebar|social|sponsor\w*|subscribe|widget)"
)
HOLDER = r"(?:area|bar|box|buttons?|container|icons|links|list|posts|section|slot|thread|unit|wrap|wrapper|\d+)"
SKIPPED_NAME = re.compile(rf"(?:{PLACE}[_-]+)*{SURROUNDING}(?:[_-]+(?:{SURROUNDING}|{HOLDER}))*", re.IGNORECASE)
COMMENTS_NAME = re.compile(rf"(?:{PLACE}[_-]+)*{COMMENTS}(?:[_-]+{HOLDER})*", re.IGNORECASE)
# Outside an article only: "page-header" and "post-header" may hold its title.
HEADER_NAME = re.compile(r"(?:(?:global|site|top)[_-]+)?header", re.IGNORECASE)
COPYRIGHT_LINE = re.compile(r"(?:copyright\s*)?(?:©|\(c\))\s*\d{4}\b|copyright\s+\d{4}\b", re.IGNORECASE)
UNNAMED_TAGS = ARTICLE_TAGS | frozenset("html body h1 h2 h3 h4 h5 h6".split())
SEPARATORS = " \t\r\n|/·•»›-"  # between the links of a menu
SMOOTHING = 1.0  # standard deviation of the Gaussian, in lines

# Start tags that end an open element whose end tag may be left out: what they
# end (everything, for parts of a table), and the elements that they do not leave.
ROWS = frozenset(("tbody", "tfoot", "thead"))
ENDED_ELEMENTS = {
    "li": (frozenset(("li",)), frozenset(("menu", "ol", "ul"))),
    "dt": (frozenset(("dd", "dt")), frozenset(("dl",))),
    "dd": (frozenset(("dd", "dt")), frozenset(("dl",))),
    "td": (None, frozenset(("table", "tr"))),
    "th": (None, frozenset(("table", "tr"))),
    "tr": (None, ROWS | {"table"}),
} | {tag: (None, frozenset(("table",))) for tag in ROWS}
ENDED_PARAGRAPH = (frozenset(("p",)), frozenset(("table",)))

PLAIN, AROUND, SURELY_AROUND, TEXTLESS = range(4)


class _Page(HTMLParser):
    """Collects a page's elements and its pieces of text, numbered by line."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        # Block elements and whatever may be skipped, in page order.
        self.tags, self.parents, self.kinds = [""], [0], [PLAIN]
        self.open = [0]
        self.n_open: Counter[str] = Counter()  # by tag
        self.pieces: list[tuple[int, int, str, int]] = []  # line, element, text, characters outside links
        self.line_tags = [0]
        self.links = self.textless = 0

    def end_line(self) -> None:
        self.line_tags.append(0)

    def end_elements(self, at: int) -> None:
        """End the open elements from position ``at`` on."""
        ended = self.open[at:]
        del self.open[at:]
        self.n_open.subtract(self.tags[i] for i in ended)
        self.textless -= sum(self.kinds[i] == TEXTLESS for i in ended)
        if any(self.tags[i] in BLOCK_TAGS for i in ended):
            self.end_line()

    def end_implied(self, ended: frozenset[str] | None, bounds: frozenset[str]) -> None:
        """End the outermost element named in ``ended``, or all, inside the nearest of ``bounds``."""
        found = len(self.open)
        for at in range(len(self.open) - 1, 0, -1):
            tag = self.tags[self.open[at]]
            if tag in bounds:
                break
            if ended is None or tag in ended:
                found = at
        else:
            if ended is None:
                return  # a stray cell or row
        if found < len(self.open):
            self.end_elements(found)

    def kind(self, tag: str, attrs: list[tuple[str, str | None]]) -> int:
        if tag in TEXTLESS_TAGS:
            return TEXTLESS
        if tag in SURE_TAGS:
            return SURELY_AROUND
        in_article = any(self.n_open[name] for name in ARTICLE_TAGS)
        if tag in SKIPPED_TAGS or tag == "header" and not in_article:
            return AROUND
        if not attrs or tag in ("html", "body"):
            return PLAIN
        found = dict(attrs)
        names = [] if tag in UNNAMED_TAGS else f"{found.get('class') or ''} {found.get('id') or ''}".split()
        if any(map(COMMENTS_NAME.fullmatch, names)):
            return SURELY_AROUND
        if not in_article and any(map(HEADER_NAME.fullmatch, names)):
            return AROUND
        return AROUND if "hidden" in found or found.get("role") in SKIPPED_ROLES or any(map(SKIPPED_NAME.fullmatch, names)) else PLAIN

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS or tag == "hr":
            if self.n_open["p"]:
                self.end_implied(*ENDED_PARAGRAPH)
            self.end_line()
        if tag in ENDED_ELEMENTS:
            self.end_implied(*ENDED_ELEMENTS[tag])
        self.line_tags[-1] += 1
        if tag == "br" or tag in CELL_TAGS:
            self.pieces.append((len(self.line_tags), self.open[-1], " ", 0))
        if tag in VOID_TAGS:
            return
        self.links += tag == "a"
        kind = self.kind(tag, attrs)
        # Others are followed only inside a skipped element of the same name, to find its end.
        if kind != PLAIN or tag in BLOCK_TAGS or self.n_open[tag]:
            self.parents.append(self.open[-1])
            self.open.append(len(self.tags))
            self.n_open[tag] += 1
            self.tags.append(tag)
            self.kinds.append(kind)
            self.textless += kind == TEXTLESS

    def handle_endtag(self, tag: str) -> None:
        if self.n_open[tag]:
            self.end_elements(next(at for at in reversed(range(len(self.open))) if self.tags[self.open[at]] == tag))
        elif tag in BLOCK_TAGS:
            self.end_line()
        self.links = max(0, self.links - (tag == "a"))
        if tag in CELL_TAGS:
            self.pieces.append((len(self.line_tags), self.open[-1], " ", 0))

    def handle_data(self, data: str) -> None:
        if not self.textless:
            self.pieces.append((len(self.line_tags), self.open[-1], data, 0 if self.links else len(data.strip(SEPARATORS))))

    def summed(self, values: list[int]) -> list[int]:
        """For every element, the sum over it and all it holds."""
        sums = list(values)
        for i in range(len(sums) - 1, 0, -1):
            sums[self.parents[i]] += sums[i]
        return sums

    def inside(self, marked: list[bool]) -> list[bool]:
        """For every element, whether it or one that holds it is marked."""
        found = list(marked)
        for i in range(1, len(found)):
            found[i] = found[i] or found[self.parents[i]]
        return found

    def around(self) -> list[bool]:
        """For every element, whether it belongs to what surrounds the article.

        What is marked as surroundings is text after all if it holds the longest
        article, or most of the page's text with no article beside it.
        """
        n = len(self.tags)
        sizes, own = [0] * n, [0] * n
        article = [0] * n  # the innermost article or main, 0 for none
        above = [0] * n  # how many of them hold an element
        for i in range(1, n):
            is_article = self.tags[i] in ARTICLE_TAGS
            article[i] = i if is_article else article[self.parents[i]]
            above[i] = above[self.parents[i]] + is_article
        for _, element, _, plain in self.pieces:
            sizes[element] += plain
            own[article[element]] += plain
        own[0] = 0
        sizes = self.summed(sizes)
        articles = self.summed([int(tag in ARTICLE_TAGS and size > 0) for tag, size in zip(self.tags, sizes)])
        ends = [i + held for i, held in enumerate(self.summed([1] * n))]  # an element's own ones follow it
        before = [0, *accumulate(own, max)]
        after = [*accumulate(reversed(own), max)][::-1] + [0]
        skipped = [False] * n
        for i, kind in enumerate(self.kinds):
            if kind == PLAIN or skipped[self.parents[i]]:
                continue
            if articles[i]:
                skipped[i] = max(own[i : ends[i]]) <= max(before[i], after[ends[i]])
            else:
                skipped[i] = kind != AROUND or articles[0] > above[i] or 2 * sizes[i] <= sizes[0]
        return self.inside(skipped)


def _smoothed(values: np.ndarray) -> np.ndarray:
    """Gaussian average along the page; the ends are averaged over what is there."""
    reach = int(3 * SMOOTHING)
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / SMOOTHING) ** 2)
    along = lambda x: np.convolve(x, kernel)[reach : reach + len(x)]
    return along(values) / along(np.ones(len(values)))


def _threshold(values: np.ndarray) -> float:
    """Midpoint of two cluster centres (k-means on a line, started at the extremes)."""
    low, high = values.min(), values.max()
    for _ in range(50):
        middle = (low + high) / 2
        upper = values >= middle
        if upper.all() or not upper.any():  # equal but for rounding
            return float(values.min())
        centres = values[~upper].mean(), values[upper].mean()
        if centres == (low, high):
            break
        low, high = centres
    return float((low + high) / 2)


def _region(page: _Page, elements: tuple[int, ...], is_content: np.ndarray) -> int:
    """The element that holds the page's text.

    That is main, or else what all articles and content lines share, or else the whole page.
    """
    whole = [0] * len(page.tags)  # the outermost article or main around an element
    depth = [0] * len(page.tags)
    for i in range(1, len(whole)):
        whole[i] = whole[page.parents[i]] or (i if page.tags[i] in ARTICLE_TAGS else 0)
        depth[i] = depth[page.parents[i]] + 1
    mains = {whole[i] for i, content in zip(elements, is_content) if content and page.tags[whole[i]] == "main"}
    articles = {whole[i] for i in elements} - {0}
    if not articles:
        return 0
    # Of a content line outside articles, what is around its own block counts.
    shared = mains or articles | {page.parents[i] for i, content in zip(elements, is_content) if content and not whole[i]}
    region = shared.pop()
    for other in shared:
        while region != other:
            if depth[region] >= depth[other]:
                region = page.parents[region]
            else:
                other = page.parents[other]
    return region


def _menus(page: _Page, elements: tuple[int, ...], plain: tuple[int, ...], is_content: np.ndarray) -> list[bool]:
    """For every element, whether it is in a container outside articles that has only links and no content line."""
    in_article = page.inside([tag in ARTICLE_TAGS for tag in page.tags])
    texts = [0] * len(page.tags)
    for i, n, content in zip(elements, plain, is_content):
        texts[i] += bool(n or content or in_article[i])
    return page.inside([tag in CONTAINER_TAGS and not n for tag, n in zip(page.tags, page.summed(texts))])


def main_text(html: str | None) -> str:
    """The article's blocks in page order, one per line."""
    page = _Page()
    page.feed(html or "")
    page.close()
    around = page.around()
    lines = []
    for line, pieces in groupby((piece for piece in page.pieces if not around[piece[1]]), itemgetter(0)):
        _, elements, parts, plain = zip(*pieces)
        text = " ".join("".join(parts).split())
        if text:
            lines.append((text, sum(plain), page.line_tags[line - 1], elements[0]))
    if len(lines) > 1 and COPYRIGHT_LINE.match(lines[-1][0]):
        lines.pop()  # the page's closing notice
    if not lines:
        return ""
    texts, plain, tags, elements = zip(*lines)
    ratio = _smoothed(np.log1p(np.array(plain, float) / (np.array(tags, float) + 1)))
    is_content = ratio >= _threshold(ratio)
    region = _region(page, elements, is_content)
    in_region = page.inside([i == region for i in range(len(page.tags))])
    in_menu = _menus(page, elements, plain, is_content)
    return "\n".join(text for text, i in zip(texts, elements) if in_region[i] and not in_menu[i])


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Return page_id, url, text and n_chars for every page."""

    def extracted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [main_text(html) for html in batch.pop("html")]
            yield batch.assign(text=texts, n_chars=[len(t) for t in texts])

    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    kinds = dict(rows.dtypes)
    return rows.mapInPandas(extracted, f"page_id {kinds['page_id']}, url {kinds['url']}, text string, n_chars bigint")
