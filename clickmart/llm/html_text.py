"""Main text of web pages from text-to-tag ratios.

A streaming pass over parser events cuts a page into lines (the text of
one block element) and counts text and tags per line. The ratios are
smoothed with a Gaussian over neighbouring lines, and a threshold of one
standard deviation splits them into content and clutter. A region, the
lines of one container element, is kept if any line of it is content.
Elements whose name, role or class says that they are no article text
(menus, forms, adverts, notices, reader comments) are left out before. A
class never discards the page's article or main element, or one around it.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

CONTAINERS = frozenset("body div section article main td th figure details center".split())
BLOCKS = CONTAINERS | frozenset(
    "address blockquote caption dd dl dt figcaption h1 h2 h3 h4 h5 h6 hr html li ol p pre summary table tbody "
    "tfoot thead tr ul header footer nav aside form fieldset".split()
)
CLUTTER_TAGS = frozenset(
    "head title script style template noscript nav footer aside form button select textarea iframe object svg "
    "annotation annotation-xml canvas audio video dialog menu".split()  # annotations repeat a formula as source text
)
CLUTTER_NAMES = frozenset(
    "ad ads adv advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent "
    "cookie cookies discussion disqus disclaimer footer gdpr header masthead menu modal nav navbar navigation "
    "newsletter notice notices notification overlay pagination popup promo promotion related replies reply "
    "respond share sharing sidebar sidebars signup skip social sponsor sponsored subscribe toolbar widget".split()
)
# What a class or id may say besides a clutter name: where it is, or what kind of box.
PLAIN_NAMES = frozenset(
    "site global main primary secondary top bottom left right mobile sticky fixed area bar box button buttons block "
    "container form icons inner item items link links list message outer panel section slot text unit wrap "
    "wrapper articles posts stories".split()
)
READER_NAMES = frozenset(["comment", "comment-body", "comment-content", "reply"])  # of articles written by readers
CLUTTER_ROLES = frozenset(
    "navigation banner contentinfo complementary search dialog alertdialog alert menu menubar toolbar form".split()
)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
MAIN = frozenset(["article", "main"])
_WORD = re.compile(r"[a-z]+")
_CAMEL = re.compile(r"(?<=[a-z])(?=[A-Z])")


def _names_clutter(name: str, inside_main: bool) -> bool:
    """Whether a whole class name or id stands for clutter, as 'site-header'
    or 'cookieNotice' do, but not 'entry-header' or 'has-sidebar'."""
    words = set(_WORD.findall(_CAMEL.sub(" ", name).lower()))
    if inside_main and "header" in words:  # of the article
        return False
    return not words.isdisjoint(CLUTTER_NAMES) and words <= CLUTTER_NAMES | PLAIN_NAMES


def _is_clutter(tag: str, attrs: dict, inside_main: bool) -> bool:
    if tag in CLUTTER_TAGS or (tag == "header" and not inside_main):
        return True
    if tag in ("html", "body") or not attrs:
        return False
    if "hidden" in attrs or (attrs.get("role") or "").strip().lower() in CLUTTER_ROLES:
        return True
    names = " ".join(filter(None, (attrs.get("class"), attrs.get("id")))).split()
    if tag in MAIN:
        return tag == "article" and not READER_NAMES.isdisjoint(names)
    return tag != "header" and any(_names_clutter(name, inside_main) for name in names)


class PageLines(HTMLParser):
    """Collects (text, tags, link characters, region, inside main) per line."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, int, int, bool]] = []
        self.parts: list[str] = []
        self.tags = self.linked = self.regions = 0
        self.in_link = False
        self.open: list[tuple[str, int]] = [("body", 0)]
        self.main = 0
        self.skipping: tuple[str, bool] | None = None
        self.depth = 0

    def flush(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.lines.append((text, self.tags, self.linked, self.open[-1][1], self.main > 0))
        self.parts, self.tags, self.linked = [], 0, 0

    def handle_starttag(self, tag, attrs):
        if self.skipping:
            name, firm = self.skipping
            if (tag in MAIN and not firm and not _is_clutter(tag, dict(attrs), False)) or (name == "p" and tag in BLOCKS):
                self.skipping = None  # the clutter element was never closed
            else:
                self.depth += tag == name and tag not in VOID
                return
        named = dict(attrs)
        if tag not in VOID and _is_clutter(tag, named, self.main > 0):
            if tag in BLOCKS:
                self.flush()
            # A story inside ends the skipping, but inside an article, other articles are no part of it.
            by_tag = tag in CLUTTER_TAGS and self.main > 0
            self.skipping, self.depth = (tag, tag in MAIN or by_tag or any(t == "article" for t, _ in self.open)), 1
            return
        if tag in BLOCKS:
            self.flush()
        if tag in CONTAINERS:
            self.regions += 1
            self.open.append((tag, self.regions))
            self.main += tag in MAIN
        self.tags += 1
        self.in_link = self.in_link or tag == "a"
        if tag == "br":
            self.parts.append(" ")

    def parse_marked_section(self, i, report=1):
        """Pass over ``<![...]>``, which the base class may refuse."""
        return self.rawdata.find(">", i) + 1 or -1

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if self.skipping:
            if tag == self.skipping[0]:
                self.depth -= 1
                if not self.depth:
                    self.skipping = None
            return
        if tag in BLOCKS:
            self.flush()
        if tag in CONTAINERS and any(t == tag for t, _ in self.open[1:]):
            while True:
                name, _ = self.open.pop()
                self.main -= name in MAIN
                if name == tag:
                    break
        self.tags += 1
        self.in_link = self.in_link and tag != "a"

    def handle_data(self, data):
        if not self.skipping:
            self.parts.append(data)
            if self.in_link:
                self.linked += len(data)


def smoothed(values: np.ndarray, sigma: float) -> np.ndarray:
    """The values averaged over their neighbours with Gaussian weights."""
    reach = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    around = np.pad(values, reach)
    return np.convolve(around, kernel / kernel.sum(), "valid")


def main_text(html: str | None, sigma: float = 1.0) -> str:
    """The page's article text: its blocks in order, one per line."""
    if not html:
        return ""
    page = PageLines()
    page.feed(html)
    page.close()
    page.flush()
    lines = page.lines
    if any(line[4] for line in lines):
        lines = [line for line in lines if line[4]]
    if not lines:
        return ""
    length = np.array([len(line[0]) for line in lines], float)
    linked = np.array([line[2] for line in lines], float)
    region = np.array([line[3] for line in lines])
    ratio = smoothed(np.maximum(length - linked, 0) / np.maximum([line[1] for line in lines], 1), sigma)
    content = {*region[ratio >= ratio.std()].tolist()}
    if lines[0][4]:  # inside a marked article, only lists of links are clutter
        for r in set(region.tolist()) - content:
            if linked[region == r].sum() < length[region == r].sum() / 2:
                content.add(r)
    return "\n".join(line[0] for line in lines if line[3] in content)


def extract_text(pages: DataFrame, *, html_col: str = "html", keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """Extract the main text of every page.

    Returns the ``keep`` columns, text (never NULL) and n_chars, one row
    per input row. A NULL or empty page, or one without article text, has
    the text ''. Other columns of the input are left out, so none clash.
    """
    rows = pages.select(*keep, pages[html_col].alias("_html"))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(h) for h in batch.column(len(keep)).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[: len(keep)], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                [*keep, "text", "n_chars"],
            )

    return rows.mapInArrow(run, f"{fields}, text string, n_chars long")
