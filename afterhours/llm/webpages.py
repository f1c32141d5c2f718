"""The main text of web pages, by text-to-tag ratio.

The standard library's parser reports a page's tags and texts one by one.  They are cut into
lines at block-level tags, and every line gets the ratio of its text outside links to its tags.
Ratios are smoothed over neighbouring lines with a Gaussian and split by two-means clustering;
the element that holds most of the upper cluster is the main text.  All its lines are kept,
short ones too, except for parts that the page itself marks as something else (menus, forms,
adverts, comments) and groups of lines in the lower cluster that consist of links.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from afterhours.llm.tables import map_text, read

_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that start a new line of text.
_BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
#: Elements that are never part of an article.
_ASIDE = frozenset(
    "aside button canvas datalist dialog fieldset footer form iframe menu nav noscript object option script select style "
    "svg template textarea title".split())
#: Words of a class, id or role by which pages mark what is not the article.
_MARKS = frozenset(
    "ad ads adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments commentlist "
    "complementary contentinfo cookie cookies consent discussion disqus footer gdpr hidden login menu menubar modal nav navbar "
    "navigation newsletter notice notification overlay pager pagination popup promo promoted promotion recommended related "
    "replies reply respond search share sharing sidebar signup social sponsor sponsored subscribe subscription teaser toolbar "
    "topbar widget".split())
_HEADERS = frozenset("header masthead".split())
#: ``with-sidebar`` and the like describe an element that is not a sidebar.
_ABOUT = frozenset("has no with without".split())
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_TAG = re.compile("<[a-zA-Z/!?]")
_SPREAD = 1.5


class _Element:
    __slots__ = ("tag", "parent", "depth", "aside", "article", "dense", "size", "linked")

    def __init__(self, tag: str, parent: _Element | None, aside: bool, article: _Element | None) -> None:
        self.tag, self.parent, self.aside, self.article = tag, parent, aside, article
        self.depth = parent.depth + 1 if parent else 0
        self.dense = self.size = self.linked = 0


class _Line:
    __slots__ = ("element", "text", "linked", "tags")

    def __init__(self, element: _Element, text: str, linked: int, tags: int) -> None:
        self.element, self.text, self.linked, self.tags = element, text, linked, tags


def _marked(attrs: list[tuple[str, str | None]]) -> set[str]:
    """Which marks an element's class, id and role contain, whole words only."""
    found = set()
    for name, value in attrs:
        if value and name in ("class", "id", "role"):
            for label in value.split():
                words = [w.lower() for w in _WORD.findall(label)]
                found.update(w for w, before in zip(words, ["", *words]) if before not in _ABOUT and (w in _MARKS or w in _HEADERS))
        elif name in ("hidden", "aria-hidden") and value != "false":
            found.add("hidden")
    return found


class _Lines(HTMLParser):
    """Collects the lines of a page that are not marked as something beside the article."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.here = _Element("", None, False, None)
        self.open: Counter[str] = Counter()
        self.lines: list[_Line] = []
        self.parts: list[str] = []
        self.linked = self.tags = 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Sections such as ``<![if ...]>`` are skipped up to their end, whatever their keyword."""
        end = self.rawdata.find(">", i)
        return end + 1 if end >= 0 else -1

    def end_line(self) -> None:
        if self.parts:
            text = " ".join("".join(self.parts).split())
            if text:
                self.lines.append(_Line(self.here, text, self.linked, self.tags))
                self.tags = 0
            self.parts, self.linked = [], 0

    def leave(self, tag: str) -> None:
        while self.here.parent is not None:
            left = self.here
            self.here = left.parent
            self.open[left.tag] -= 1
            if left.tag == tag:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if tag in _BLOCKS:
            self.end_line()
            if self.open["p"]:
                self.leave("p")
            if tag == "li" and self.here.tag == "li":
                self.leave("li")
        elif tag == "br":
            self.parts.append(" ")
        if tag in _VOID:
            return
        above = self.here
        marks = _marked(attrs) if attrs and tag not in ("html", "body", "main") else ()
        if tag == "article":
            marks = marks & {"comment", "reply", "ad", "advert", "advertisement"} if marks else ()
        header = (tag == "header" or (marks and not marks - _HEADERS)) and above.article is None
        aside = above.aside or tag in _ASIDE or header or bool(marks and marks - _HEADERS)
        element = _Element(tag, above, aside, above.article)
        if tag in ("article", "main") and not aside and (above.article is None or above.article.tag == "main"):
            element.article = element
        self.here = element
        self.open[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        # Only void elements close themselves in HTML; ``<div/>`` opens a div.
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag in _BLOCKS:
            self.end_line()
        if self.open[tag]:
            self.leave(tag)

    def handle_data(self, data: str) -> None:
        if not self.here.aside:
            self.parts.append(data)
            if self.open["a"]:
                self.linked += len(data.strip())


def _smooth(values: np.ndarray) -> np.ndarray:
    reach = int(3 * _SPREAD)
    weights = np.exp(-0.5 * (np.arange(-reach, reach + 1) / _SPREAD) ** 2)
    total = np.convolve(np.ones(len(values)), weights)[reach:reach + len(values)]
    return np.convolve(values, weights)[reach:reach + len(values)] / total


def _upper(values: np.ndarray) -> np.ndarray:
    """Which values belong to the upper of two clusters; all of them if they do not differ."""
    low, high = values.min(), values.max()
    for _ in range(50):
        middle = (low + high) / 2
        above = values >= middle
        if above.all():
            break
        moved = values[~above].mean(), values[above].mean()
        if moved == (low, high):
            break
        low, high = moved
    return above


def _dense(lines: list[_Line]) -> np.ndarray:
    """Which lines have much text outside links for their tags, like their neighbours."""
    ratios = np.array([max(0, len(line.text) - line.linked) / (1 + line.tags) for line in lines])
    return _upper(_smooth(ratios))


def _elements(lines: list[_Line], dense: np.ndarray) -> list[_Element]:
    """All elements with text, outermost first, after adding up the characters inside each."""
    found: dict[_Element, None] = {}
    for line, good in zip(lines, dense.tolist()):
        element = line.element
        element.size += len(line.text)
        element.linked += line.linked
        element.dense += len(line.text) if good else 0
        while element is not None and element not in found:
            found[element] = None
            element = element.parent
    ordered = sorted(found, key=lambda e: e.depth)
    for element in reversed(ordered[1:]):
        up = element.parent
        up.size += element.size
        up.linked += element.linked
        up.dense += element.dense
    return ordered


def _region(elements: list[_Element]) -> _Element:
    """The element that is the article: the innermost one with most of the dense text."""
    chosen = [e for e in elements if 2 * e.dense > elements[0].dense][-1]
    if chosen.article is not None:
        return chosen.article
    # Without an <article>, go up as long as what comes in is mostly dense too.
    while (up := chosen.parent) is not None and 2 * (up.dense - chosen.dense) >= up.size - chosen.size:
        chosen = up
    return chosen


def _closed(html: str) -> str:
    """The page without a cut-off tag at its end, and with comments that never end made plain declarations."""
    end = html.rfind("-->") + 1
    if (at := html.find("<!--", end)) >= 0:
        html = html[:at] + html[at:].replace("<!--", "<!")
    end = html.rfind(">") + 1
    cut = _TAG.search(html, end)
    return html[:cut.start()] if cut else html


def main_text(html: str) -> str:
    """The article of a page, one line per block; empty if the page has none."""
    parser = _Lines()
    parser.feed(_closed(html))
    parser.close()
    parser.end_line()
    # Where the page says which element is its article, other parts do not compete with it.
    lines = [line for line in parser.lines if line.element.article is not None] or parser.lines
    if not lines:
        return ""
    dense = _dense(lines)
    elements = _elements(lines, dense)
    region = _region(elements)
    inside = {region}
    for element in elements:
        # Within the article, a list of links without any dense line is a menu.
        menu = element.tag in ("ul", "ol") and not element.dense and 10 * element.linked > 9 * element.size
        if element.parent in inside and not menu:
            inside.add(element)
    return "\n".join(line.text for line in lines if line.element in inside)


def extract_main_text(pages: DataFrame, column: str = "html") -> DataFrame:
    """Add ``text``, the article of the page in ``column``, to every row (replacing such a column).

    The text comes without menus, headers, footers, sidebars, notices, adverts, forms, comments
    and markup; character references are decoded, white space within a block is one space, and
    blocks are separated by a line break.  A null or empty page, and one without text, gives an
    empty text.  Pages are read whole; one page is held in memory at a time.
    """
    rows = pages.drop("text") if column != "text" else pages.withColumnRenamed("text", "__html")
    source = column if column != "text" else "__html"
    schema = rows.select("*", F.lit("").alias("text")).schema

    def extract(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [main_text(html.as_py() or "") for html in batch.column(source)]
        return pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "text"])

    return map_text(rows, extract, schema, source).drop("__html")


def article_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page: its article's text and the number of its characters."""
    texts = extract_main_text(read(spark, data_dir, "pages").select("page_id", "url", "html"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
