"""The main text of web pages.

A page's markup settles most of it: menus, headers, footers, sidebars, notices,
adverts, forms, comments, scripts and styles go, and where a page marks its
article, only that stays.  What a site repeats inside its articles without any
markup is found with suffix arrays: the words of a site's pages are joined, and
runs of ``RUN`` words or more that stand on ``SHARE`` of its pages are removed.
Passages on fewer pages stay, and so does an article that many pages carry: pages
of which such runs are the larger part count as one.

Sites are dealt into cells of about ``CELL`` pages by hashed page id, so that a
large site spreads over many tasks; what is on nearly a third of all its pages
is so in each cell.  A null page gives an empty text.  Repeated rows are pages of
their own.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sharewise.llm.tables import read, saved

RUN = 16
SHARE = 0.3
#: Pages that must share a run before it counts as the site's.
LEAST_PAGES = 10
CELL = 400

INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub "
    "sup time tt u var wbr".split()
)
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
DROPPED = frozenset(
    "aside button canvas dialog footer head iframe menu nav noscript object script select style svg template "
    "textarea".split()
)
#: A form that holds one of these is wrapped around the page; any other form is dropped.
PAGE_PARTS = frozenset("article footer h1 header main nav".split())
#: Class or id of a site's header; the headers of articles have other names.
HEADER_NAMES = re.compile(r"(?:^|\s)(?:(?:global|main|site|top)[_-]?)?header(?:$|\s)", re.IGNORECASE)
#: Names in class, id or role that mark what is not the article.
DROPPED_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|disqus|"
    r"footer|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|popup|promo|related|share|sidebar|social|"
    r"sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])",
    re.IGNORECASE,
)


class _Blocks(HTMLParser):
    """Blocks of text in page order, with whether each stands in an article."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.found: list[tuple[bool, int, str]] = []
        self.open: list[tuple[str, bool, bool, int]] = [("", False, False, 0)]  # tag, dropped, in an article, number of the form
        self.forms = 0
        self.wrappers = {0}
        self.parts: list[str] = []

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.found.append((*self.open[-1][2:], text))
        self.parts.clear()

    def blocks(self) -> list[tuple[bool, str]]:
        return [(article, text) for article, form, text in self.found if form in self.wrappers]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.end_block()
        elif tag == "br":
            self.parts.append(" ")
        if tag in EMPTY:
            return
        _, dropped, article, form = self.open[-1]
        names = " ".join(value for name, value in attrs if value and name in ("class", "id", "role"))
        here = tag in DROPPED or (tag != "body" and bool(DROPPED_NAMES.search(names)))
        if not article:
            here = here or tag == "header" or (tag not in ("body", "article", "main") and bool(HEADER_NAMES.search(names)))
        if tag == "form":
            self.forms += 1
            form = self.forms
        elif tag in PAGE_PARTS:
            self.wrappers.add(form)
        self.open.append((tag, dropped or here, article or tag in ("article", "main"), form))

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at][0] == tag:
                del self.open[at:]
                break

    def handle_data(self, data: str) -> None:
        if not self.open[-1][1]:
            self.parts.append(data)


def page_blocks(html: str | None) -> list[str]:
    """The blocks of the page's article, or of all that is not dropped if it marks none."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    blocks = parser.blocks()
    return [text for inside, text in blocks if inside] or [text for _, text in blocks]


def _repeated(ids: np.ndarray, pages: np.ndarray, articles: np.ndarray, least: int) -> np.ndarray:
    """Which words stand in runs of ``RUN`` words that ``least`` distinct articles have.

    Suffixes are ranked by their first 1, 2, 4... words; those that too few
    positions share drop out early.
    """
    starts, ranks, width = np.arange(len(ids)), ids, 1
    rank_at = np.full(len(ids) + RUN, -1, np.int64)
    while True:
        kept = np.bincount(ranks, minlength=1)[ranks] >= least
        starts, ranks = starts[kept], ranks[kept]
        if width == RUN or not len(starts):
            break
        rank_at[:] = -1
        rank_at[starts] = ranks
        step = min(width, RUN - width)
        after = rank_at[starts + step]
        whole = (after >= 0) & (pages[starts] == pages[np.minimum(starts + step + width - 1, len(ids) - 1)])
        starts = starts[whole]
        _, ranks = np.unique(ranks[whole] * (len(ids) + 1) + after[whole], return_inverse=True)
        width += step
    order = np.lexsort((articles[starts], ranks))  # the suffix array of what is left
    rank, article = ranks[order], articles[starts][order]
    fresh = np.ones(len(order), bool)
    fresh[1:] = (rank[1:] != rank[:-1]) | (article[1:] != article[:-1])
    common = starts[np.bincount(rank[fresh], minlength=1)[ranks] >= least]
    covered = np.zeros(len(ids) + RUN + 1, np.int64)
    np.add.at(covered, common, 1)
    np.add.at(covered, common + RUN, -1)
    return np.cumsum(covered)[: len(ids)] > 0


def drop_repeated_runs(texts: list[str], share: float = SHARE, least_pages: int = LEAST_PAGES) -> list[str]:
    """The texts of a site's pages without the runs of words that many of them have."""
    least = max(least_pages, int(np.ceil(share * len(texts))))
    if len(texts) < least:
        return texts
    number: dict[str, int] = {}
    words = [text.split() for text in texts]
    ids = np.fromiter((number.setdefault(w, len(number)) for page in words for w in page), np.int64)
    pages = np.repeat(np.arange(len(texts)), [len(page) for page in words])
    if not len(ids):
        return texts
    gone = _repeated(ids, pages, pages, least)
    if gone.any():
        copied = 2 * np.bincount(pages, gone, len(texts)) > np.bincount(pages, minlength=len(texts))
        gone = _repeated(ids, pages, np.where(copied[pages], -1, pages), least)
    out = list(texts)
    for page in np.unique(pages[gone]):
        at = int(np.searchsorted(pages, page))
        blocks = []
        for block in texts[page].split("\n"):
            kept = []
            for word in block.split():
                if not gone[at]:
                    kept.append(word)
                at += 1
            blocks.append(" ".join(kept))
        out[page] = "\n".join(filter(None, blocks))
    return out


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` per page."""
    site = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))
    rows = pages.select("page_id", "url", site.alias("site"), "html")
    cells = saved(rows.groupBy("site").agg(F.ceil(F.count(F.lit(1)) / CELL).alias("cells")), "site-cells")

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = ["\n".join(page_blocks(html.as_py())) for html in batch.column(3)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(texts, pa.string())], names=["page_id", "url", "site", "text"])

    def clean(table: pa.Table) -> pa.Table:
        texts = drop_repeated_runs(table.column("text").to_pylist())
        return table.select(["page_id", "url"]).append_column("text", pa.array(texts, pa.string()))

    kind = pages.schema["page_id"].dataType.simpleString()
    parsed = rows.mapInArrow(parse, f"page_id {kind}, url string, site string, text string")
    celled = parsed.join(cells, "site").withColumn("cell", F.pmod(F.xxhash64("page_id"), F.col("cells"))).drop("cells")
    return celled.groupBy("site", "cell").applyInArrow(clean, f"page_id {kind}, url string, text string")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page of a data folder."""
    found = extract_main_text(read(spark, data_dir, "pages").select("page_id", "url", "html"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
