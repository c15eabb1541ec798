"""Main text of web pages by block rules in two passes.

A page is cut into blocks at its block-level tags. The first pass decides blocks that
are clearly text or clearly boilerplate: by the part of the page they stand in, by the
share of their characters inside links, by length and by the density of stop words. The
second pass gives the short or doubtful rest the label of the nearest decided block.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Tags whose content is never text of the page.
SILENT = {"head", "script", "style", "noscript", "template", "svg", "iframe", "object", "canvas", "select", "button", "textarea", "title"}
# Tags that hold the page's furniture.
FURNITURE = {"nav", "footer", "aside", "form", "menu", "dialog"}
# Words in class, id or role that mark furniture.
MARKS = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disclaimer "
    "footer form menu modal nav navbar navigation newsletter notice notices overlay pager pagination popup promo promotion related replies "
    "respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
# Marks of prose that isn't the page's own: its density proves nothing.
NOTICES = set(
    "ad ads advert adverts advertisement advertising comment comments consent cookie cookies disclaimer newsletter notice notices promo "
    "promotion replies respond sponsor sponsored".split()
)
MAIN = {"article", "main"}
# Tags that may stand in a head; any other one ends it.
HEAD = {"base", "link", "meta", "noscript", "script", "style", "template", "title"}
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub "
    "sup time tt u var wbr".split()
)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())

# The commonest function words of English, German, French and Spanish.
STOP_WORDS = set(
    "the of and to in a is that for it as was with be by on not he his but at are this have from or had an they which you were her all "
    "der die das und ist von zu den mit sich des auf für nicht ein eine dem im auch es an als aus bei nach wie sie er einen war wird "
    "le la les de des et un une du est que en qui dans pour pas sur ce il au par plus ne se avec son elle sont aux "
    "el los las y que del se una por con no su para al lo como más pero sus le ha o este sí porque esta entre cuando".split()
)

SHORT_CHARS = 70
LINK_SHARE = 0.5
STOPS_HIGH, STOPS_LOW = 0.3, 0.1

WORDS = re.compile(r"\w+").findall


@dataclass
class Block:
    text: str
    linked: int  # characters inside links
    furniture: bool
    region: int  # number of the enclosing article or main element, 0 outside
    marks: frozenset[str]  # marked names of the elements around it


class _Blocks(HTMLParser):
    """Collects the blocks of one page; unclosed and stray tags are tolerated."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[tuple[str, bool, bool, int, frozenset[str]]] = []  # tag, silent, furniture, region, marks
        self.mains: list[frozenset[str]] = []  # marks around each article and main element
        self.parts: list[str] = []
        self.linked = self.links = self.regions = 0

    def _state(self) -> tuple[bool, bool, int, frozenset[str]]:
        return self.open[-1][1:] if self.open else (False, False, 0, frozenset())

    def _end_head(self) -> None:
        if self.open and self.open[-1][0] == "head":
            self.open.pop()

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            _, furniture, region, marks = self._state()
            self.blocks.append(Block(text, self.linked, furniture, region, marks))
        self.parts, self.linked = [], 0

    def handle_starttag(self, tag, attrs):
        if tag not in HEAD:
            self._end_head()
        if tag not in INLINE:
            self.end_block()
            self.links = 0
        elif tag == "br":
            self.parts.append(" ")
        self.links += tag == "a"
        if tag in VOID:
            return
        if tag in ("p", "li") and self.open and self.open[-1][0] == tag:
            self.open.pop()
        silent, furniture, region, marks = self._state()
        named = " ".join(v for k, v in attrs if v and k in ("class", "id", "role")).lower()
        # numbers in a name tell apart elements of one kind
        own = {re.sub("[0-9]+", "", n) for n in named.split() if tag not in ("html", "body") and not MARKS.isdisjoint(re.split(r"[^a-z]+", n))}
        if tag in MAIN and not own:
            # a form around the whole page doesn't make its article furniture
            furniture = furniture and any(f and t != "form" for t, _, f, _, _ in self.open)
            self.mains.append(marks)
            if not region:
                self.regions += 1
                region = self.regions
        furniture = furniture or tag in FURNITURE or tag == "header" and not region
        self.open.append((tag, silent or tag in SILENT, furniture, region, marks | own))

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self.end_block()
        elif tag == "a":
            self.links = max(0, self.links - 1)
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                del self.open[at:]
                break
            if tag in INLINE and self.open[at][0] not in INLINE:
                break  # a stray inline end tag closes nothing outside its block

    def handle_data(self, data):
        if data.strip():
            self._end_head()
        if not self._state()[0]:
            self.parts.append(data)
            if self.links:
                self.linked += len(data.strip())


def _first_pass(block: Block) -> bool | None:
    """True for text, False for boilerplate, None if undecided."""
    if block.furniture or block.linked > LINK_SHARE * len(block.text):
        return False
    if len(block.text) < SHORT_CHARS:
        return None
    words = WORDS(block.text.lower())
    density = sum(w in STOP_WORDS for w in words) / max(len(words), 1)
    if density >= STOPS_HIGH or block.region and density >= STOPS_LOW:
        return True
    return None


def _any_language(blocks: list[Block], labels: list[bool | None]) -> list[bool | None]:
    """Where no block has the stop words of text, as in other languages, long blocks outside links and furniture are the text."""
    if True in labels:
        return labels
    return [True if label is None and len(block.text) >= SHORT_CHARS else label for block, label in zip(blocks, labels)]


def _judge_marks(blocks: list[Block], mains: list[frozenset[str]]) -> None:
    """Make furniture of blocks with a marked name around them, unless that name belongs to the page's layout.

    It does if all articles stand inside elements of that name, or most of the text that
    density decides; so a wrapper "with-sidebar" keeps its text and the "sidebar" goes.
    """
    dense = [(len(b.text), b.marks) for b in blocks if _first_pass(b) and not any(NOTICES & set(re.split(r"[^a-z]+", m)) for m in b.marks)]
    layout = frozenset.intersection(*mains) if mains else frozenset()
    for name in frozenset().union(*(marks for _, marks in dense)):
        if 2 * sum(n for n, marks in dense if name in marks) > sum(n for n, _ in dense):
            layout |= {name}
    for block in blocks:
        block.furniture = block.furniture or not block.marks <= layout


def _second_pass(blocks: list[Block], labels: list[bool | None]) -> list[bool]:
    """Undecided blocks take the label of the nearest decided one of their region.

    Furniture decides nothing for its surroundings. Of two equally near blocks text wins;
    in a region where nothing is decided, an article is text and the rest is not.
    """
    near: list[list[tuple[int, bool]]] = [[] for _ in blocks]
    for order in (range(len(blocks)), range(len(blocks) - 1, -1, -1)):
        last: dict[int, tuple[int, bool]] = {}
        for i in order:
            region = blocks[i].region
            if labels[i] is None and region in last:
                near[i].append((abs(i - last[region][0]), last[region][1]))
            elif labels[i] is not None and not blocks[i].furniture:
                last[region] = (i, labels[i])
    return [
        label if label is not None else min(near[i], key=lambda n: (n[0], not n[1]))[1] if near[i] else block.region > 0
        for i, (block, label) in enumerate(zip(blocks, labels))
    ]


def main_text(html: str | None) -> str:
    """The page's text blocks in page order, two line feeds between them; '' if there are none."""
    page = _Blocks()
    page.feed(html or "")
    page.close()
    page.end_block()
    _judge_marks(page.blocks, page.mains)
    labels = _second_pass(page.blocks, _any_language(page.blocks, [_first_pass(b) for b in page.blocks]))
    return "\n\n".join(b.text for b, text in zip(page.blocks, labels) if text)


def extract_text(pages: DataFrame, html: str = "html", text: str = "text") -> DataFrame:
    """``pages`` without ``html``, with the main text in a new column ``text`` and its length in ``n_chars``.

    A NULL or empty page has the text ''. Rows and their other columns stay as they are;
    columns already named ``text`` or ``n_chars`` are replaced.
    """

    @F.pandas_udf("string")
    def texts(column: pd.Series) -> pd.Series:
        return column.map(main_text)

    rest = [c for c in pages.columns if c not in (html, text, "n_chars")]
    found = pages.select(*rest, texts(F.col(html).cast("string")).alias(text))
    return found.withColumn("n_chars", F.length(text).cast("long"))
