"""Main text of web pages, by rules over their blocks in two passes.

A page is cut into blocks of running text. Blocks inside menus, adverts,
comment sections and the like are left out at once. The first pass decides
the blocks that speak for themselves: long ones with many function words are
text, those made of links are not. The second pass gives every undecided
block, mostly a short one, the label of the nearest decided block.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    """
    a and are as at be by for from in is it not of on or that the this to was were with
    auf das dem den der des die ein eine für im ist mit nicht sich sie und von zu
    au aux ce dans du en est et il la le les ne par pas pour que qui sur un une
    como con de del el es las los no para por se su una y
    """.split()
)
BLOCK_TAGS = frozenset(
    """
    address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol
    optgroup option p pre search section select summary table tbody textarea tfoot thead tr ul
    """.split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that hold no text of the article, wherever they stand.
ASIDE_TAGS = frozenset(
    """
    aside audio button canvas dialog footer form iframe math menu nav noscript object script search select
    style svg template textarea title video
    """.split()
)
ASIDE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split()
)
# Words in class names and ids that mark a part of the page as no article text.
ASIDE_NAMES = frozenset(
    """
    ad ads adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments
    consent cookie cookies copyright disclaimer discussion disqus footer gdpr login masthead menu modal nav navbar
    navigation newsletter notice notices notification pager pagination paywall popup promo promotion recommended
    related replies respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar trending
    widget
    """.split()
)
# A class name with one of these words describes a layout ("content-with-sidebar").
LAYOUT_NAMES = frozenset("container content has layout main no page with without wrapper".split())

LONG_WORDS = 12
STOP_SHARE = 0.1
LINK_SHARE = 0.5


@dataclass
class _Block:
    """Running text between two block borders."""

    region: int
    tag: str
    parts: list[str] = field(default_factory=list)
    link_chars: int = 0
    text: str = ""
    is_text: bool | None = None


class _Blocks(HTMLParser):
    """Collect the blocks of a page that are not inside an element to leave out.

    ``region`` numbers the articles and main parts of the page; 0 is outside.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[_Block] = []
        self.kinds = {0: ""}
        self._open: list[tuple[str, bool, int]] = [("", False, 0)]  # tag, left out, region
        self._links = 0
        self._fresh = True

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS or tag == "br":
            self._border(tag)
        elif tag in ("td", "th"):
            self._add(" ")
        if tag == "a":
            self._links = 1
        if tag in VOID_TAGS or not (tag in BLOCK_TAGS or tag in ASIDE_TAGS):
            return
        if tag in BLOCK_TAGS and self._open[-1][0] in ("p", "title", *HEADINGS):
            self._open.pop()  # these end where the next block begins
        if tag == "li" and self._open[-1][0] == "li":
            self._open.pop()
        _, left_out, region = self._open[-1]
        if tag in ("article", "main"):
            region = len(self.kinds)
            self.kinds[region] = tag
        page_header = tag == "header" and not region
        left_out = left_out or tag in ASIDE_TAGS or page_header or _marked_aside(tag, dict(attrs))
        self._open.append((tag, left_out, region))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag in ("svg", "math"):
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._border(tag)
        if tag == "a":
            self._links = 0
        for k in range(len(self._open) - 1, 0, -1):
            if self._open[k][0] == tag:
                del self._open[k:]
                break

    def handle_data(self, data: str) -> None:
        self._add(data)

    def _border(self, tag: str) -> None:
        if tag == "br":
            self._add(" ")
        else:
            self._fresh = True
            self._links = 0

    def _add(self, data: str) -> None:
        tag, left_out, region = self._open[-1]
        if left_out:
            return
        if self._fresh:
            if not data.strip():
                return
            self.blocks.append(_Block(region, tag))
            self._fresh = False
        block = self.blocks[-1]
        block.parts.append(data)
        block.link_chars += self._links * len(data)


def _marked_aside(tag: str, attrs: dict[str, str | None]) -> bool:
    """Do role, visibility, class or id say that the element holds no article text?"""
    if "hidden" in attrs or (attrs.get("role") or "").lower() in ASIDE_ROLES:
        return True
    if re.search(r"display\s*:\s*none", attrs.get("style") or "", re.I):
        return True
    if tag in ("html", "body", "main"):
        return False
    for name in f"{attrs.get('class') or ''} {attrs.get('id') or ''}".split():
        parts = set(re.findall(r"[A-Z]?[a-z]+|[A-Z]+", name))
        parts = {p.lower() for p in parts}
        if parts & ASIDE_NAMES and not parts & LAYOUT_NAMES:
            return True
    return False


def _first_pass(block: _Block) -> bool | None:
    """True for text, False for links, None where the block alone does not tell."""
    if block.link_chars > LINK_SHARE * len(block.text) and (block.tag == "li" or not block.region):
        return False
    tokens = block.text.lower().split()
    stops = sum(t.strip(".,;:!?\"'()") in STOP_WORDS for t in tokens)
    return True if len(tokens) >= LONG_WORDS and stops >= STOP_SHARE * len(tokens) else None


def _second_pass(blocks: list[_Block]) -> list[bool]:
    """Labels of all blocks; undecided ones take that of the nearest decided one.

    At equal distance a heading follows the block after it and other blocks
    stay. Without any decided block all stay.
    """
    n = len(blocks)
    before: list[tuple[int, bool | None]] = []
    last: tuple[int, bool | None] = (-1, None)
    for i, b in enumerate(blocks):
        last = (i, b.is_text) if b.is_text is not None else last
        before.append(last)
    labels = [True] * n
    following: tuple[int, bool | None] = (-1, None)
    for i in range(n - 1, -1, -1):
        b = blocks[i]
        following = (i, b.is_text) if b.is_text is not None else following
        (left, left_label), (right, right_label) = before[i], following
        if left_label is None or right_label is None:
            label = right_label if left_label is None else left_label
            labels[i] = label is not False
        elif i - left == right - i:
            labels[i] = bool(right_label) if b.tag in HEADINGS else bool(left_label or right_label)
        else:
            labels[i] = bool(left_label if i - left < right - i else right_label)
    return labels


def main_text(html: str) -> str:
    """The article of one page, its blocks joined by line feeds; empty if there is none."""
    parser = _Blocks()
    parser.feed(re.sub(r"<[A-Za-z/!][^<>]*\Z", "", html))  # a page may end inside a tag
    parser.close()
    for b in parser.blocks:
        b.text = " ".join("".join(b.parts).split())
    blocks = [b for b in parser.blocks if b.text]
    for kind in ("article", "main"):
        inside = [b for b in blocks if parser.kinds[b.region] == kind]
        if inside:
            blocks = inside
            break
    for b in blocks:
        b.is_text = _first_pass(b)
    kept: set[int] = set()
    # List items and other blocks are judged apart: a list of links says
    # nothing about the paragraph before it.
    for region, is_item in {(b.region, b.tag == "li") for b in blocks}:
        group = [b for b in blocks if b.region == region and (b.tag == "li") == is_item]
        kept.update(id(b) for b, keep in zip(group, _second_pass(group), strict=True) if keep)
    return "\n".join(b.text for b in blocks if id(b) in kept)


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages(page_id, url, html)``.

    Other columns are ignored. Null or empty pages, and pages without an
    article, have an empty text. Repeated rows and null ids stay rows of
    their own, no rows give no rows. Pages are read whole, one at a time.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py() or "") for page in batch.column("html")]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("page_id"),
                    batch.column("url"),
                    pa.array(texts, pa.string()),
                    pa.array([len(t) for t in texts], pa.int64()),
                ],
                ["page_id", "url", "text", "n_chars"],
            )

    source = pages.select("page_id", "url", "html")
    kinds = dict(source.dtypes)
    return source.mapInArrow(
        extract, f"page_id {kinds['page_id']}, url {kinds['url']}, text string, n_chars bigint"
    )


def extract_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every row of the ``pages`` table."""
    return extract_text(spark.read.parquet(f"{data_dir}/pages.parquet"))
