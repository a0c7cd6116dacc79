"""HTML extraction: the main text of a page from its flat sequence of text blocks.

Markup is flattened to blocks of text. Each is described by its own word count
and link density, those of its neighbours, and whether markup sets it apart
from the article. A decision tree, trained when first needed on the small table
below, then tells article text from the rest.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame

INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img input ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = frozenset("head title script style noscript template textarea select option svg math iframe object canvas".split())
APART = frozenset("nav aside footer form dialog menu button fieldset".split())
ARTICLE = frozenset("article main".split())
# Words in class names and ids that mark parts around an article.
APART_NAMES = frozenset("ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disclaimer "
                        "footer menu modal nav navbar navigation newsletter notice popup promo related share sidebar signup social "
                        "sponsored subscribe widget".split())
IN_HEAD = frozenset("title script style meta link base noscript template".split())

# Labelled blocks, made up for training: words, link density, both of the block before and of the one after,
# whether markup sets the block apart, whether it is inside an article element, and whether it is main text.
LABELLED = [
    (8, 0.0, 6, 1.0, 60, 0.0, 0, 1, 1), (60, 0.0, 8, 0.0, 45, 0.0, 0, 1, 1), (45, 0.1, 60, 0.0, 1, 0.0, 0, 1, 1),
    (1, 0.0, 45, 0.1, 120, 0.0, 0, 1, 1), (120, 0.0, 1, 0.0, 5, 0.2, 0, 1, 1), (3, 0.0, 2, 0.0, 2, 0.0, 0, 1, 1),
    (2, 0.0, 9, 0.0, 0, 0.0, 0, 1, 1), (12, 0.4, 30, 0.0, 25, 0.0, 0, 1, 1), (4, 1.0, 40, 0.0, 35, 0.0, 0, 1, 1),
    (6, 0.0, 10, 0.0, 12, 0.5, 0, 1, 1), (300, 0.0, 0, 0.0, 0, 0.0, 0, 1, 1), (15, 0.0, 12, 0.0, 7, 1.0, 0, 1, 1),
    (3, 1.0, 4, 1.0, 5, 1.0, 0, 1, 0), (5, 1.0, 3, 1.0, 2, 1.0, 0, 1, 0), (4, 1.0, 5, 1.0, 6, 1.0, 0, 1, 0),
    (70, 0.0, 7, 0.0, 55, 0.05, 0, 0, 1), (55, 0.05, 70, 0.0, 38, 0.0, 0, 0, 1), (38, 0.0, 55, 0.05, 9, 0.0, 0, 0, 1),
    (7, 0.0, 3, 1.0, 70, 0.0, 0, 0, 1), (6, 0.0, 38, 0.0, 64, 0.0, 0, 0, 1), (22, 0.1, 90, 0.0, 40, 0.0, 0, 0, 1),
    (1, 1.0, 0, 0.0, 1, 1.0, 0, 0, 0), (2, 1.0, 1, 1.0, 2, 1.0, 0, 0, 0), (1, 1.0, 2, 1.0, 7, 0.0, 0, 0, 0),
    (5, 0.0, 4, 1.0, 3, 1.0, 0, 0, 0), (8, 0.5, 3, 0.6, 2, 1.0, 0, 0, 0), (14, 0.9, 40, 0.0, 12, 0.9, 0, 0, 0),
    (6, 0.0, 2, 1.0, 0, 0.0, 0, 0, 0), (4, 0.0, 5, 0.0, 3, 0.0, 0, 0, 0), (30, 0.8, 8, 1.0, 6, 1.0, 0, 0, 0),
    (9, 0.0, 1, 1.0, 8, 0.0, 1, 0, 0), (25, 0.0, 60, 0.0, 40, 0.0, 1, 1, 0), (80, 0.0, 5, 0.0, 70, 0.0, 1, 0, 0),
    (1, 1.0, 0, 0.0, 1, 1.0, 1, 0, 0), (12, 0.1, 90, 0.0, 0, 0.0, 1, 0, 0), (150, 0.0, 6, 0.0, 3, 0.0, 1, 1, 0),
    (3, 0.0, 45, 0.0, 60, 0.0, 1, 1, 0), (40, 0.0, 12, 0.0, 9, 0.0, 1, 0, 0), (7, 0.0, 80, 0.0, 0, 0.0, 1, 0, 0),
]


def grown(rows: list[tuple]) -> tuple | bool:
    """A decision tree by Gini impurity: a label, or (feature, threshold, tree up to it, tree above it)."""
    labels = [row[-1] for row in rows]
    if len(set(labels)) == 1:
        return bool(labels[0])

    def impurity(part: list[tuple]) -> float:
        share = sum(row[-1] for row in part) / len(part)
        return len(part) * share * (1 - share)

    splits = []
    for feature in range(len(rows[0]) - 1):
        values = sorted({row[feature] for row in rows})
        for low, high in zip(values, values[1:]):
            at = (low + high) / 2
            parts = [[row for row in rows if (row[feature] > at) == above] for above in (False, True)]
            splits.append((sum(map(impurity, parts)), -feature, at, parts))
    if not splits:
        return 2 * sum(labels) >= len(labels)
    _, feature, at, (below, above) = min(splits, key=lambda split: split[:3])
    return -feature, at, grown(below), grown(above)


@lru_cache(maxsize=1)
def tree() -> tuple | bool:
    return grown(LABELLED)


def is_main(features: tuple, node: tuple | bool) -> bool:
    while not isinstance(node, bool):
        feature, at, below, above = node
        node = above if features[feature] > at else below
    return node


class Blocks(HTMLParser):
    """Collects (text, words, linked words, set apart, inside an article) per block."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, int, int, bool, bool]] = []
        self.open: list[tuple[str, bool, bool, bool]] = [("", False, False, False)]  # tag, unseen, apart, in article
        self.parts: list[str] = []
        self.linked: list[str] = []
        self.links = 0

    def cut(self) -> None:
        """Ends the current block."""
        words = "".join(self.parts).split()
        if words:
            _, _, apart, article = self.open[-1]
            self.blocks.append((" ".join(words), len(words), len(" ".join(self.linked).split()), apart, article))
        self.parts, self.linked = [], []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "a":
            self.links += 1
        if tag == "br":
            self.parts.append(" ")
        if tag in INLINE or tag == "br":
            return
        if self.open[-1][0] == "head" and tag not in IN_HEAD:
            self.open.pop()  # the end tag of the head may be left out
        self.cut()
        self.links = 0
        if tag in VOID:
            return
        if tag in ("p", "li") and self.open[-1][0] in ("p", tag):
            self.open.pop()
        _, unseen, apart, article = self.open[-1]
        if tag not in ("html", "body") and tag not in ARTICLE:
            names = {name for key, value in attrs if key in ("class", "id", "role") for name in re.split(r"[\W_]+", (value or "").lower())}
            apart = apart or tag in APART or tag == "header" and not article or not names.isdisjoint(APART_NAMES) or ("hidden", None) in attrs
        self.open.append((tag, unseen or tag in UNSEEN, apart, article or tag in ARTICLE))

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.links = max(0, self.links - 1)
        if tag in INLINE or tag in VOID:
            return
        at = next((i for i in range(len(self.open) - 1, 0, -1) if self.open[i][0] == tag), 0)
        self.cut()
        if at:
            del self.open[at:]

    def handle_data(self, data: str) -> None:
        if not self.open[-1][1]:
            self.parts.append(data)
            if self.links:
                self.linked.append(data)


def main_text(html: str | None) -> str:
    """The article of a page, one line per block; empty if there is none."""
    page = Blocks()
    page.feed(html or "")
    page.close()
    page.cut()
    shape = [(0, 0.0), *((words, linked / words) for _, words, linked, _, _ in page.blocks), (0, 0.0)]
    return "\n".join(text for i, (text, _, _, apart, article) in enumerate(page.blocks)
                     if is_main((*shape[i + 1], *shape[i], *shape[i + 2], apart, article), tree()))


def extract(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row.

    Null and empty pages give an empty text, repeated rows repeated results;
    other columns are ignored. Character references are decoded and white space
    inside a block becomes one space.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [main_text(html) for html in batch["html"]]
            yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": texts, "n_chars": list(map(len, texts))})

    return pages.select("page_id", "url", "html").mapInPandas(read, "page_id long, url string, text string, n_chars long")
