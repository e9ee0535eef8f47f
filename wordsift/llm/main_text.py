"""The main text of web pages, by flat text blocks and a small decision tree.

A page is cut into blocks at its block-level tags.  Each block is described by
its number of words and the share of them in links, the same of its two
neighbours, where it stands in the page, and whether in a tag for prose.  A decision tree trained on the
labelled blocks below tells the article from what surrounds it.
"""

from __future__ import annotations

import re
from collections.abc import Collection
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

INLINE = set("a abbr b bdi bdo br cite code data del dfn em font i img ins kbd mark q s samp small span strong sub sup"
             " time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
NO_TEXT = set("script style title noscript template textarea select option button svg math iframe object".split())
ASIDE_TAGS = set("nav footer aside dialog menu".split())
ASIDE_WORDS = set("""ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie
    cookies disqus footer login menu modal nav navbar navigation newsletter notice popup promo promoted related share
    sharing sidebar signup social sponsor sponsored subscribe toolbar widget""".split())
MODIFIERS = set("has no with without".split())  # "has-sidebar" tells what else the page has, not what the part is
ASIDE_ROLES = set("navigation banner contentinfo complementary search dialog alert".split())
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADINGS | set("p blockquote pre figcaption caption dt dd ol".split())
CELLS = set("li td th".split())  # prose unless they hold links, as the items of menus do
SOURCE_HEADINGS = set("""references sources bibliography literature notes footnotes citations quellen literatur
    einzelnachweise références sources bibliographie referencias fuentes bibliografía riferimenti fonti""".split())

# End tags that authors may leave out: what a start tag ends, and the tags that it doesn't look beyond.
ENDS_PARAGRAPH = HEADINGS | set("""address article aside blockquote details dialog div dl fieldset figcaption figure footer
    form header hr main menu nav ol p pre search section table ul""".split())
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
    "option": ({"option"}, {"select"}),
} | {tag: ({"p"}, {"td", "th", "caption", "button", "object"}) for tag in ENDS_PARAGRAPH}

# Labelled blocks: words, share of words in links, the same of the block before and of the block after, whether the
# block stands in a part marked as no content, whether in an article, and whether it is main text.
IN_ANY_TAG = [
    (1, 1.0, 0, 0.0, 1, 1.0, 1, 0, 0), (2, 1.0, 1, 1.0, 1, 1.0, 1, 0, 0), (1, 1.0, 1, 1.0, 6, 0.0, 1, 0, 0),
    (8, 0.0, 1, 1.0, 9, 0.0, 1, 0, 0), (25, 0.0, 2, 1.0, 12, 0.0, 1, 0, 0), (60, 0.0, 9, 0.0, 80, 0.0, 1, 0, 0),
    (14, 0.0, 70, 0.0, 0, 0.0, 1, 0, 0), (5, 0.2, 40, 0.0, 3, 1.0, 1, 0, 0), (30, 0.1, 55, 0.0, 20, 0.0, 1, 1, 0),
    (12, 0.0, 90, 0.0, 45, 0.0, 1, 1, 0), (4, 1.0, 60, 0.0, 4, 1.0, 1, 1, 0), (70, 0.0, 30, 0.0, 15, 0.0, 1, 1, 0),
    (9, 0.0, 8, 0.0, 60, 0.0, 0, 1, 1), (1, 0.0, 5, 0.0, 40, 0.0, 0, 1, 1), (3, 0.0, 50, 0.0, 2, 0.0, 0, 1, 1),
    (60, 0.0, 9, 0.0, 80, 0.0, 0, 1, 1), (120, 0.1, 60, 0.0, 30, 0.0, 0, 1, 1), (18, 0.3, 70, 0.0, 14, 0.0, 0, 1, 1),
    (2, 0.0, 12, 0.0, 10, 0.0, 0, 1, 1), (6, 1.0, 80, 0.0, 70, 0.0, 0, 1, 1), (35, 0.0, 1, 1.0, 0, 0.0, 0, 1, 1),
    (40, 0.0, 30, 0.0, 3, 1.0, 0, 1, 1), (12, 0.0, 80, 0.0, 2, 1.0, 0, 1, 1), (90, 0.5, 0, 0.0, 4, 1.0, 0, 1, 1),
    (5, 1.0, 40, 0.0, 55, 0.0, 0, 1, 1), (4, 0.5, 2, 0.0, 8, 0.0, 0, 1, 1), (6, 0.0, 5, 1.0, 4, 1.0, 0, 1, 1),
    (110, 0.0, 95, 0.0, 130, 0.0, 1, 1, 1), (140, 0.1, 85, 0.0, 100, 0.0, 1, 0, 1),
    (120, 0.0, 100, 0.1, 90, 0.0, 1, 0, 1), (100, 0.1, 120, 0.0, 90, 0.0, 1, 1, 1),
    (110, 0.9, 95, 0.0, 100, 0.0, 1, 0, 0), (120, 0.0, 3, 0.0, 4, 0.0, 1, 0, 0), (8, 0.0, 3, 0.0, 100, 0.0, 1, 0, 0),
    (5, 0.0, 0, 0.0, 140, 0.0, 1, 0, 0), (12, 0.0, 90, 0.0, 120, 0.0, 1, 1, 0), (30, 0.0, 100, 0.0, 150, 0.0, 1, 1, 0),
    (75, 0.0, 110, 0.0, 130, 0.0, 1, 0, 0), (80, 0.0, 7, 0.0, 65, 0.0, 0, 0, 1), (50, 0.0, 60, 0.0, 4, 1.0, 0, 0, 1),
    (65, 0.0, 2, 1.0, 3, 1.0, 0, 0, 1), (45, 0.1, 90, 0.0, 40, 0.0, 0, 0, 1), (33, 0.0, 2, 1.0, 75, 0.0, 0, 0, 1),
    (28, 0.0, 60, 0.0, 5, 0.0, 0, 0, 1), (150, 0.0, 0, 0.0, 0, 0.0, 0, 0, 1), (22, 0.0, 40, 0.0, 38, 0.0, 0, 0, 1),
    (8, 0.0, 3, 1.0, 70, 0.0, 0, 0, 1), (7, 0.0, 85, 0.0, 60, 0.0, 0, 0, 1), (5, 0.0, 45, 0.0, 50, 0.0, 0, 0, 1),
]
# Link lists, captions of menus and other loose text.
IN_LOOSE_TAGS = [
    (3, 1.0, 90, 0.0, 2, 1.0, 0, 1, 0), (5, 0.6, 4, 1.0, 7, 1.0, 0, 1, 0), (2, 1.0, 3, 1.0, 1, 1.0, 0, 1, 0),
    (8, 1.0, 7, 1.0, 9, 1.0, 0, 1, 0), (12, 1.0, 10, 1.0, 60, 0.0, 0, 1, 0), (7, 1.0, 2, 0.0, 8, 1.0, 0, 1, 0),
    (15, 0.9, 12, 1.0, 3, 0.0, 0, 1, 0), (4, 1.0, 5, 1.0, 0, 0.0, 0, 1, 0), (30, 0.9, 70, 0.0, 25, 0.9, 0, 1, 0),
    (3, 1.0, 3, 1.0, 80, 0.0, 0, 1, 0), (5, 1.0, 6, 1.0, 50, 0.0, 0, 1, 0), (3, 1.0, 4, 1.0, 70, 0.0, 0, 0, 0),
    (8, 1.0, 9, 1.0, 120, 0.0, 0, 1, 0), (1, 1.0, 2, 1.0, 1, 1.0, 0, 0, 0), (3, 1.0, 1, 1.0, 2, 1.0, 0, 0, 0),
    (20, 0.9, 4, 1.0, 30, 0.8, 0, 0, 0), (40, 0.8, 60, 0.0, 12, 1.0, 0, 0, 0), (6, 0.0, 2, 1.0, 3, 1.0, 0, 0, 0),
    (4, 0.0, 1, 1.0, 5, 0.0, 0, 0, 0), (9, 0.0, 75, 0.0, 0, 0.0, 0, 0, 0), (5, 0.2, 60, 0.0, 2, 1.0, 0, 0, 0),
    (2, 0.0, 6, 0.0, 8, 0.0, 0, 0, 0),
]
# Headings, dialogue, references and paragraphs that are one link; then menus made of paragraphs and headings.
IN_PROSE_TAGS = [
    (1, 0.0, 40, 0.0, 6, 1.0, 0, 1, 1), (1, 0.0, 60, 0.0, 2, 1.0, 0, 1, 1), (1, 0.0, 0, 0.0, 2, 1.0, 0, 1, 1),
    (1, 0.0, 2, 1.0, 1, 1.0, 0, 1, 1), (1, 0.0, 5, 1.0, 3, 0.0, 0, 1, 1), (2, 0.0, 3, 1.0, 4, 1.0, 0, 1, 1),
    (5, 1.0, 0, 0.0, 40, 0.0, 0, 1, 1), (6, 1.0, 1, 1.0, 50, 0.0, 0, 1, 1), (4, 1.0, 30, 0.0, 4, 1.0, 0, 1, 1),
    (7, 1.0, 8, 1.0, 9, 1.0, 0, 1, 1), (1, 1.0, 2, 1.0, 1, 1.0, 0, 1, 1), (12, 1.0, 1, 0.0, 11, 1.0, 0, 1, 1),
    (30, 0.9, 70, 0.0, 25, 0.9, 0, 1, 1), (9, 1.0, 10, 1.0, 0, 0.0, 0, 1, 1), (3, 0.0, 2, 1.0, 12, 0.0, 0, 0, 1),
    (5, 0.0, 0, 0.0, 9, 0.0, 0, 0, 1), (4, 0.0, 5, 0.0, 6, 0.0, 0, 0, 1), (1, 0.0, 4, 0.0, 3, 0.0, 0, 0, 1),
    (6, 0.0, 5, 0.0, 0, 0.0, 0, 0, 1), (12, 0.0, 3, 0.0, 1, 1.0, 0, 0, 1), (3, 0.0, 40, 0.0, 1, 1.0, 0, 0, 1),
    (2, 0.0, 1, 1.0, 5, 0.0, 0, 0, 1), (6, 0.0, 2, 1.0, 3, 1.0, 0, 0, 1), (12, 0.0, 1, 1.0, 2, 1.0, 0, 0, 1),
    (5, 1.0, 0, 0.0, 50, 0.0, 0, 0, 1), (6, 1.0, 2, 1.0, 60, 0.0, 0, 0, 1), (5, 1.0, 40, 0.0, 60, 0.0, 0, 0, 1),
    (1, 0.0, 1, 1.0, 1, 1.0, 0, 0, 0), (2, 0.0, 2, 1.0, 3, 1.0, 0, 0, 0), (1, 0.0, 6, 1.0, 2, 1.0, 0, 0, 0),
    (1, 1.0, 2, 1.0, 1, 1.0, 0, 0, 0), (4, 1.0, 5, 1.0, 6, 1.0, 0, 0, 0), (20, 0.9, 4, 1.0, 30, 0.8, 0, 0, 0),
    (5, 1.0, 60, 0.0, 3, 1.0, 0, 0, 0), (2, 1.0, 0, 0.0, 1, 1.0, 0, 0, 0),
]
# All of them, with whether the block stands in a tag for prose before the label.
LABELLED = np.array(
    [(*row[:-1], 0, row[-1]) for row in IN_ANY_TAG + IN_LOOSE_TAGS]
    + [(*row[:-1], 1, row[-1]) for row in IN_ANY_TAG + IN_PROSE_TAGS]
)


@dataclass
class Block:
    text: str
    link_share: float
    marked: bool
    article: bool
    prose: bool


class Open(NamedTuple):
    """An open tag and what holds for the text in it."""

    tag: str = ""
    block_tag: str = ""  # the innermost one that isn't inline; items of a numbered list count as the list
    no_text: bool = False
    marked: bool = False  # as no content, by a tag or role
    wrapped: bool = False  # in a part whose name tells that it is no content, or in a form
    article: bool = False


def names_aside(named: dict[str, str]) -> bool:
    """Whether a class or the id of a tag names something other than content."""
    names = (set(re.split(r"[^a-z0-9]+", name)) for name in f"{named.get('class', '')} {named.get('id', '')}".lower().split())
    return any(words & ASIDE_WORDS and not words & MODIFIERS for words in names)


class Blocks(HTMLParser):
    """Collects the text blocks of a page; unclosed and stray tags are tolerated."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open = [Open()]
        self.pieces: list[tuple[str, bool]] = []
        self.in_link = False
        self.in_sources = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.end_block()
            self.close_last(*ENDS.get(tag, ((), ())))
        elif tag == "br":
            self.pieces.append((" ", False))
        self.in_link |= tag == "a"
        if tag in VOID:
            return
        _, block_tag, no_text, marked, wrapped, article = self.open[-1]
        if tag not in INLINE and (tag, block_tag) != ("li", "ol"):
            block_tag = tag
        named = {k: v or "" for k, v in attrs}
        marked |= tag in ASIDE_TAGS or (tag == "header" and not article) or named.get("role") in ASIDE_ROLES
        if tag in ("article", "main"):
            wrapped &= names_aside(named)  # a comment among comments, but not the article of a page with a sidebar
        elif tag not in ("html", "body"):
            wrapped |= tag == "form" or names_aside(named)
        article |= tag in ("article", "main")
        self.open.append(Open(tag, block_tag, no_text or tag in NO_TEXT, marked, wrapped, article))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        self.in_link &= tag != "a"
        self.close_last({tag})

    def close_last(self, tags: Collection[str], within: Collection[str] = ()) -> None:
        """Close the innermost open tag of these and all in it, unless one of ``within`` is met first."""
        for at in range(len(self.open) - 1, 0, -1) if tags else ():
            if self.open[at].tag in tags:
                del self.open[at:]
            elif self.open[at].tag not in within:
                continue
            return

    def handle_data(self, data: str) -> None:
        if not self.open[-1].no_text:
            self.pieces.append((data, self.in_link))

    def end_block(self) -> None:
        if text := " ".join("".join(t for t, _ in self.pieces).split()):
            here = self.open[-1]
            linked = sum(len(t.split()) for t, in_link in self.pieces if in_link)
            link_share = min(1.0, linked / len(text.split()))
            if here.block_tag in HEADINGS:
                self.in_sources = text.lower().strip(" :") in SOURCE_HEADINGS
            prose = here.block_tag in PROSE_TAGS or here.block_tag in CELLS and (link_share < 0.5 or self.in_sources)
            self.blocks.append(Block(text, link_share, here.marked or here.wrapped, here.article, prose))
        self.pieces = []


def blocks_of(html: str) -> list[Block]:
    parser = Blocks()
    parser.feed(html)
    parser.close()
    parser.end_block()
    return parser.blocks


def features(blocks: list[Block]) -> np.ndarray:
    """One row per block, in the order of the columns of ``LABELLED`` without the label."""
    own = np.array([(len(b.text.split()), b.link_share) for b in blocks]).reshape(-1, 2)
    padded = np.vstack([np.zeros((1, 2)), own, np.zeros((1, 2))])
    places = np.array([(b.marked, b.article, b.prose) for b in blocks], float).reshape(-1, 3)
    return np.hstack([own, padded[:-2], padded[2:], places])


def grow(rows: np.ndarray, least: int = 1) -> tuple | float:
    """A decision tree over labelled rows: (column, cut, tree up to the cut, tree above it), or a share of main text."""
    labels = rows[:, -1]
    share = labels.mean()
    if share in (0.0, 1.0):
        return float(share)
    best = None
    for column in range(rows.shape[1] - 1):
        values = np.unique(rows[:, column])
        for cut in (values[1:] + values[:-1]) / 2:
            low = rows[:, column] <= cut
            if min(low.sum(), (~low).sum()) >= least:
                impurity = sum(m.sum() * labels[m].mean() * (1 - labels[m].mean()) for m in (low, ~low))
                if best is None or impurity < best[0] - 1e-12:
                    best = impurity, column, cut, low
    if best is None:
        return float(share)
    _, column, cut, low = best
    return column, float(cut), grow(rows[low], least), grow(rows[~low], least)


@lru_cache(maxsize=1)
def trained_tree() -> tuple | float:
    return grow(LABELLED)


def is_main(tree: tuple | float, row: np.ndarray) -> bool:
    while isinstance(tree, tuple):
        column, cut, low, high = tree
        tree = low if row[column] <= cut else high
    return tree >= 0.5


def main_text(html: str) -> str:
    """The page's main text: its blocks in order, with an empty line between them."""
    blocks, tree = blocks_of(html), trained_tree()
    return "\n\n".join(b.text for b, row in zip(blocks, features(blocks)) if is_main(tree, row))


def main_text_of(html: str | Column) -> Column:
    """The main text of a column of HTML pages; empty where there is none or the page is null."""

    @F.pandas_udf("string")
    def main_texts(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(page) for page in pages.fillna("")], dtype=object)

    return main_texts(html)
