"""Main text of web pages by two passes over their blocks.

Markup tells hidden parts and known surroundings (a menu, a cookie notice, all
outside a marked article). The first pass decides the other blocks by length, link
density and, where no article is marked, stop-word density. In the second
pass, blocks too short to judge take the label of the nearest decided block.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from porchlight.llm.tables import column
from porchlight.sources.tables import read_table

# Elements that start and end a block of text.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Elements without an end tag.
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose text no reader sees as prose.
HIDDEN_TAGS = frozenset("button canvas datalist head iframe noscript object script select style svg template textarea title".split())
# Elements that hold what surrounds an article.
FRAME_TAGS = frozenset("aside dialog footer form menu nav".split())
# Words in class names and ids, and values of the role attribute, that mark such parts.
FRAME_NAMES = frozenset(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie "
    "cookies dialog disqus footer form menu modal nav navbar navigation newsletter notice pagination popup promo related "
    "replies respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)

# Frequent words of English, French, German and Spanish.
STOP_WORDS = frozenset(
    "a about after all an and are as at be been but by can for from had has have he her his i if in is it its more not of on one or "
    "our she so than that the their there they this to was we were what when which who will with would you your "
    "au aux avec ce ces dans des du elle en est et il ils je la le les leur mais ne nous ou par pas plus pour qu que qui sa se ses "
    "son sont sur un une vous "
    "als auch auf aus bei das dass dem den der die durch ein eine einem einen einer es für haben hat ich im ist mit nach nicht noch "
    "nur oder sich sie sind so über um und von vor war werden wie wir wird zu zum zur "
    "al como con del el ella ellos era esta este ha hay las lo los me mi muy no para pero por porque su sus te todo una y ya".split()
)

SHORT_CHARS = 70
LONG_CHARS = 200
MIN_STOP_WORDS = 0.3
MAX_LINK_SHARE = 0.2

NAME_WORD = re.compile(r"[A-Z]?[a-z]+")
WORD = re.compile(r"\w+")


@dataclass
class Block:
    article: bool
    frame: bool
    item: bool
    parts: list[str] = field(default_factory=list)
    link_chars: int = 0
    links: set[int] = field(default_factory=set)
    text: str = ""


class BlockReader(HTMLParser):
    """Cuts a page into blocks of text and notes what markup says about each."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, str]] = []  # tags and what they mark
        self.places: defaultdict[str, list[int]] = defaultdict(list)  # where each tag is open
        self.block_places: list[int] = []
        self.marks = dict.fromkeys(("article", "frame", "hidden", "item", "link"), 0)
        self.blocks: list[Block] = []
        self.new_block = True
        self.n_links = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self.new_block = True
        if tag in VOID_TAGS:
            self.handle_data(" ")
            return
        if tag in ("p", "li", "a") and self.open and self.open[-1][0] == tag:
            self._close()
        mark = self._mark(tag, dict(attrs))
        self.n_links += mark == "link"
        self.places[tag].append(len(self.open))
        if tag in BLOCK_TAGS:
            self.block_places.append(len(self.open))
        self.open.append((tag, mark))
        if mark:
            self.marks[mark] += 1

    def _mark(self, tag: str, attrs: dict[str, str | None]) -> str:
        if tag in HIDDEN_TAGS or "hidden" in attrs:
            return "hidden"
        names = " ".join(attrs.get(k) or "" for k in ("class", "id", "role"))
        named = tag not in ("html", "body", "article", "main") and names and not FRAME_NAMES.isdisjoint(map(str.lower, NAME_WORD.findall(names)))
        if tag in FRAME_TAGS or named or tag == "header" and not self.marks["article"]:
            return "frame"
        return {"article": "article", "main": "article", "li": "item", "a": "link"}.get(tag, "")

    def _close(self) -> None:
        tag, mark = self.open.pop()
        self.places[tag].pop()
        if tag in BLOCK_TAGS:
            self.block_places.pop()
        if mark:
            self.marks[mark] -= 1

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.new_block = True
        # An end tag closes what was left open inside it, but inline tags never close blocks.
        if not self.places[tag] or tag not in BLOCK_TAGS and self.block_places and self.block_places[-1] > self.places[tag][-1]:
            return
        for _ in range(len(self.open) - self.places[tag][-1]):
            self._close()

    def handle_data(self, data: str) -> None:
        if self.marks["hidden"]:
            return
        if self.new_block:
            self.blocks.append(Block(self.marks["article"] > 0, self.marks["frame"] > 0, self.marks["item"] > 0))
            self.new_block = False
        self.blocks[-1].parts.append(data)
        if self.marks["link"]:
            self.blocks[-1].link_chars += len(data.strip())
            self.blocks[-1].links.add(self.n_links)


def surrounds(block: Block) -> bool:
    """Whether markup names the block as none of the article, or it is a row of links."""
    # A single link may be the article's heading.
    return block.frame or (block.item or len(block.links) > 1) and block.link_chars > 0.8 * len(block.text)


def first_label(block: Block) -> bool | None:
    """True for main text, False for what surrounds it, None if undecided."""
    if surrounds(block):
        return False
    if block.article:
        return True if len(block.text) - block.link_chars >= SHORT_CHARS else None
    link_share = block.link_chars / len(block.text)
    if link_share > MAX_LINK_SHARE:
        return False
    if len(block.text) < SHORT_CHARS:
        return None
    words = WORD.findall(block.text.lower())
    stop_words = sum(w in STOP_WORDS for w in words) / max(1, len(words))
    if stop_words < MIN_STOP_WORDS:
        return False if len(block.text) >= LONG_CHARS else None
    return True


def nearest_labels(labels: list[bool | None]) -> list[bool]:
    """Undecided labels filled from the nearest decided one (the next on a tie; main text if there is none)."""
    before: list[tuple[int, bool | None]] = []
    last = (len(labels) + 1, None)
    for label in labels:
        last = (0, label) if label is not None else (last[0] + 1, last[1])
        before.append(last)
    out, last = [], (len(labels) + 1, None)
    for label, earlier in zip(reversed(labels), reversed(before), strict=True):
        last = (0, label) if label is not None else (last[0] + 1, last[1])
        near = last[1] if last[1] is not None and (earlier[1] is None or last[0] <= earlier[0]) else earlier[1]
        out.append(near is not False)
    return out[::-1]


def extract_main_text(html: str | None) -> str:
    """The main blocks of a page in order, one per line; empty for NULL or a page without text."""
    reader = BlockReader()
    reader.feed(html or "")
    reader.close()
    blocks = []
    for block in reader.blocks:
        block.text = " ".join("".join(block.parts).split())
        if block.text:
            blocks.append(block)
    if any(b.article and not b.frame for b in blocks):
        # What lies outside a marked article, or is set apart within it, says nothing about its short blocks.
        blocks = [b for b in blocks if b.article and not surrounds(b)]
    labels = nearest_labels([first_label(b) for b in blocks])
    return "\n".join(b.text for b, good in zip(blocks, labels, strict=True) if good)


@F.arrow_udf(StringType())
def _main_text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        yield pa.array([extract_main_text(x.as_py()) for x in batch], pa.string())


def main_text(df: DataFrame, html: str = "html", into: str = "text") -> DataFrame:
    """``df`` with the main text of each page; empty for NULL pages."""
    return df.withColumn(into, _main_text(column(html)))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text and its length in characters for every page."""
    pages = main_text(read_table(spark, root, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
