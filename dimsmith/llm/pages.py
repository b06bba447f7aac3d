"""Main text of web pages by text-to-tag ratio.

A page is read as a stream of parser events and cut into blocks, each with its
length and number of tags. The ratio of the two, smoothed over neighbouring
blocks, separates running text from menus and notices. The element that encloses
nearly all blocks above the threshold is taken as the article, and all of its
text is kept, short lines too.

Elements that are named like a menu, a notice or an advert, and forms, are side
matter only as long as the article is not in them: page-wide wrappers often have
such names.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimsmith.llm.batches import by_size

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption
figure footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol option p pre section summary table tbody td tfoot th
thead tr ul""".split())
CONTAINERS = frozenset("article body div main section td".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
HIDDEN = frozenset("""aside button datalist dialog footer head iframe menu nav noscript object script select style svg
template textarea title""".split())
SIDE_WORDS = re.compile(r"""(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|masthead|menu|
modal|nav|navbar|navigation|newsletter|notices?|popup|promo\w*|related|replies|respond|share|sharing|sidebar|social|sponsor\w*|
subscribe|toolbar|widget)(?:$|[\s_-])""".replace("\n", ""), re.I)
COMMENT_WORDS = re.compile(r"(?:^|[\s_-])(?:comments?|disqus|replies|respond)(?:$|[\s_-])", re.I)
SIDE_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split())


class Blocks(HTMLParser):
    """Collects the visible blocks of a page: text, number of tags, and the containers around them."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, bool]] = []  # tag, hides its content, is a container
        self.named: Counter[str] = Counter()
        self.hidden = 0
        self.path: list[int] = [0]
        self.kinds = ["page"]
        self.parents = [0]
        self.sides = [0]  # per container the innermost element around it that is named like side matter
        self.comments: set[int] = set()
        self.titled: set[int] = set()
        self.parts: list[str] = []
        self.tags = 0
        self.blocks: list[tuple[str, int, int]] = []

    def finish_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append((text, self.tags, self.path[-1]))
            self.tags = 0
        self.parts.clear()

    def _hides(self, tag: str, attributes: dict[str, str | None]) -> bool:
        return (tag in HIDDEN or tag == "header" and not self.named["article"]
                or tag in BLOCKS and ("hidden" in attributes or attributes.get("aria-hidden") == "true"))

    def _is_side(self, tag: str, names: str, role: str | None) -> bool:
        if tag not in BLOCKS or tag in HEADINGS or tag in ("html", "body"):
            return False
        return tag == "form" or role in SIDE_ROLES or bool(SIDE_WORDS.search(names))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if tag in BLOCKS:
            self.finish_block()
            if self.named["p"]:  # a paragraph ends where the next block begins
                while self.open[-1][0] != "p":
                    self._close()
                self._close()
            elif tag == "li" and self.open and self.open[-1][0] == tag:
                self._close()
        elif tag == "br":
            self.parts.append(" ")
        if tag in VOID:
            return
        attributes = dict(attrs)
        names = f"{attributes.get('class') or ''} {attributes.get('id') or ''}"
        hides, side = self._hides(tag, attributes), self._is_side(tag, names, attributes.get("role"))
        holds = tag in CONTAINERS or side
        self.open.append((tag, hides, holds))
        self.named[tag] += 1
        self.hidden += hides
        if holds:
            at = len(self.kinds)
            self.parents.append(self.path[-1])
            self.sides.append(at if side else self.sides[self.path[-1]])
            self.path.append(at)
            self.kinds.append(tag)
            if side and COMMENT_WORDS.search(names):
                self.comments.add(at)
        if not self.hidden and (tag in ("h1", "main") or tag == "article" and self.comments.isdisjoint(self.path)):
            self.titled.add(self.sides[self.path[-1]])

    def _close(self) -> None:
        tag, hides, holds = self.open.pop()
        self.named[tag] -= 1
        self.hidden -= hides
        if holds:
            self.path.pop()

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag in BLOCKS:
            self.finish_block()
        if self.named[tag]:
            while self.open[-1][0] != tag:
                self._close()
            self._close()

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.parts.append(data)


def _smooth(ratios: np.ndarray, width: float = 1.0) -> np.ndarray:
    reach = np.arange(-3, 4)
    bell = np.exp(-(reach ** 2) / (2 * width * width))
    padded = np.pad(ratios, 3, mode="edge")
    return np.convolve(padded, bell / bell.sum(), mode="valid")


def _without_sides(page: Blocks) -> list[tuple[str, int, int]]:
    """The blocks outside side matter. The tags of those left out count with the next block.

    An element named like side matter is none if it holds more text of its own
    than all unmarked elements, and the title, or on a page without titles more
    than any other.
    """
    own: Counter[int] = Counter()
    for text, _, at in page.blocks:
        own[page.sides[at]] += len(text)
    largest = max((side for side in own if side not in page.comments), key=own.__getitem__, default=0)
    holders = page.titled or {largest}
    kept = {0} | {side for side in holders if own[side] > own[0]}
    blocks, tags = [], 0
    for text, more, at in page.blocks:
        tags += more
        if page.sides[at] in kept:
            blocks.append((text, tags, at))
            tags = 0
    return blocks


def main_text(html: str) -> str:
    """The article of a page: its blocks in page order, one per line; empty if there is none."""
    page = Blocks()
    page.feed(html)
    page.close()
    page.finish_block()
    blocks = _without_sides(page)
    if not blocks:
        return ""
    lengths = np.array([len(text) for text, _, _ in blocks], dtype=float)
    ratios = _smooth(lengths / np.maximum([tags for _, tags, _ in blocks], 1))
    dense = np.where(ratios >= ratios.mean() / 2, lengths, 0)
    mass = np.zeros(len(page.kinds))
    for size, (_, _, at) in zip(dense.tolist(), blocks):
        mass[at] += size
    for at in range(len(mass) - 1, 0, -1):  # inner elements come after outer ones
        mass[page.parents[at]] += mass[at]
    region, articles = 0, "article" in page.kinds
    for at in range(1, len(mass)):
        if page.parents[at] == region and mass[at] >= 0.9 * mass[region] and page.kinds[region] != "article" and not (
                page.kinds[region] == "main" and not articles):
            region = at
    inside = {region}
    for at in range(region + 1, len(mass)):
        if page.parents[at] in inside:
            inside.add(at)
    return "\n".join(text for text, _, at in blocks if at in inside)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text``, the article of the whole ``html``.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles
    and reader comments are left out. Character references are decoded and white
    space inside a block becomes one space. A null or empty page has an empty
    text. Unclosed and misplaced tags are tolerated. Other columns are not read.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, 2):
            texts = pa.array([main_text(html or "") for html in batch.column(2).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), texts], names=["page_id", "url", "text"])

    return pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html").mapInArrow(
        extract, "page_id long, url string, text string")


def run_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The article of every page and its length."""
    found = extract_main_text(spark.read.parquet(f"{sf_dir}/pages.parquet"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
