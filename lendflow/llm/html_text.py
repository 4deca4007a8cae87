"""Main text of web pages from flat text blocks and a decision tree.

A page is cut at its block-level tags into text blocks in page order. Each block is described by its word count, its
link density and those of its neighbours, and by whether the elements around it are named as an article or as
something beside it. A decision tree, trained on the small labelled table below, keeps the blocks of the article.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from lendflow.llm.common import worker_udf

ARTICLE, UNKNOWN, BESIDE = 1, 0, -1

#: Elements whose content is never text of the page.
SKIPPED = "noscript template select button svg math iframe object canvas audio video".split()
#: The same, and all up to their end tag is plain text; without one, that is the rest of the page.
RAW = "script style title textarea".split()
#: Elements that end the text block before them and start another.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol p pre search section summary "
    "table tbody td tfoot th thead tr ul".split()
)
#: Elements and parts of class, id and role that name what stands beside an article.
BESIDE_NAMES = frozenset(
    "nav aside footer header form dialog menu search navigation navbar sidebar banner complementary contentinfo ad ads "
    "advert adverts advertisement advertising sponsor sponsored promo promotion cookie cookies consent notice notices "
    "alert popup modal newsletter subscribe signup breadcrumb breadcrumbs pagination pager share sharing social related "
    "recommended comment comments disqus replies reply respond widget masthead copyright disclaimer toolbar".split()
)
ARTICLE_NAMES = frozenset("article main".split())

#: Up to the next tag of the skipped element's name.
INSIDE = r"(?:[^<]++|<(?!/?(?P=skip)\b))*+"
#: A skipped element may hold others of its name. Without an end tag of its own, or closed in its start tag, it is empty.
CONTENT = rf"(?:(?<=/>)|{INSIDE}(?:<(?P=skip)\b[^>]*(?:/>|>{INSIDE}</(?P=skip)\s*>){INSIDE})*+</(?P=skip)\s*>|)"
TOKEN = re.compile(
    r"<!--(?:.*?-->|.*)|<(?P<raw>" + "|".join(RAW) + r")\b[^>]*>(?:.*?</(?P=raw)\s*>|.*)"
    r"|<(?P<skip>" + "|".join(SKIPPED) + r")\b[^>]*>" + CONTENT +
    r"|<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*)(?P<rest>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+|[^>]*+)>|<[!?/][^>]*>",
    re.DOTALL | re.IGNORECASE,
)
NAMING = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)
NAME_PARTS = re.compile(r"[A-Za-z][a-z]*|[A-Z]+")

#: Labelled blocks: place (1 inside an article, -1 beside one, 0 not named), then words and the share of them that are
#: links, for the block, the one before and the one after; at the end 1 for text of the article.
LABELLED_BLOCKS = (
    (1, 120, 0.00, 8, 0.0, 95, 0.0, 1),
    (1, 1, 0.00, 60, 0.0, 40, 0.0, 1),
    (1, 3, 1.00, 50, 0.0, 70, 0.1, 1),
    (1, 9, 0.00, 0, 0.0, 80, 0.0, 1),
    (1, 2, 0.50, 2, 1.0, 2, 1.0, 1),
    (1, 30, 0.90, 12, 0.3, 5, 0.0, 1),
    (1, 15, 0.00, 0, 0.0, 0, 0.0, 1),
    (1, 4, 0.00, 6, 0.0, 3, 0.0, 1),
    (1, 1, 1.00, 1, 1.0, 1, 1.0, 1),
    (1, 200, 0.00, 150, 0.0, 1, 0.0, 1),
    (1, 12, 0.00, 90, 0.0, 0, 0.0, 1),
    (-1, 1, 1.00, 1, 1.0, 1, 1.0, 0),
    (-1, 40, 0.00, 1, 1.0, 9, 0.0, 0),
    (-1, 150, 0.00, 90, 0.0, 80, 0.0, 0),
    (-1, 12, 0.10, 70, 0.0, 0, 0.0, 0),
    (-1, 6, 0.00, 100, 0.0, 4, 0.5, 0),
    (-1, 25, 0.00, 0, 0.0, 30, 0.0, 0),
    (-1, 80, 0.00, 60, 0.0, 110, 0.0, 0),
    (-1, 2, 0.00, 75, 0.0, 90, 0.0, 0),
    (-1, 55, 0.00, 8, 0.0, 60, 0.0, 0),
    (-1, 18, 0.00, 120, 0.0, 70, 0.0, 0),
    (0, 90, 0.00, 70, 0.0, 85, 0.0, 1),
    (0, 45, 0.05, 3, 1.0, 60, 0.0, 1),
    (0, 38, 0.10, 50, 0.0, 2, 1.0, 1),
    (0, 60, 0.00, 1, 1.0, 2, 0.0, 1),
    (0, 70, 0.00, 2, 0.0, 1, 1.0, 1),
    (0, 85, 0.00, 1, 1.0, 1, 1.0, 1),
    (0, 33, 0.00, 0, 0.0, 4, 0.0, 1),
    (0, 140, 0.15, 4, 0.0, 0, 0.0, 1),
    (0, 22, 0.00, 31, 0.0, 28, 0.0, 1),
    (0, 26, 0.00, 5, 1.0, 3, 0.0, 1),
    (0, 7, 0.00, 40, 0.0, 64, 0.0, 1),
    (0, 5, 0.00, 55, 0.0, 48, 0.0, 1),
    (0, 4, 0.00, 35, 0.0, 75, 0.1, 1),
    (0, 2, 0.00, 60, 0.0, 60, 0.0, 1),
    (0, 11, 0.20, 44, 0.0, 52, 0.0, 1),
    (0, 1, 1.00, 1, 1.0, 1, 1.0, 0),
    (0, 2, 1.00, 0, 0.0, 3, 1.0, 0),
    (0, 1, 1.00, 1, 1.0, 60, 0.0, 0),
    (0, 3, 1.00, 60, 0.0, 2, 1.0, 0),
    (0, 2, 1.00, 70, 0.0, 80, 0.0, 0),
    (0, 14, 0.80, 3, 1.0, 6, 1.0, 0),
    (0, 33, 0.70, 10, 0.9, 4, 1.0, 0),
    (0, 60, 0.60, 80, 0.0, 40, 0.9, 0),
    (0, 45, 0.90, 60, 0.0, 50, 0.0, 0),
    (0, 5, 0.00, 2, 1.0, 3, 1.0, 0),
    (0, 6, 0.00, 3, 1.0, 0, 0.0, 0),
    (0, 8, 0.00, 7, 0.0, 5, 0.0, 0),
    (0, 4, 0.00, 65, 0.0, 2, 0.0, 0),
    (0, 9, 0.00, 80, 0.0, 0, 0.0, 0),
    (0, 3, 0.00, 1, 1.0, 4, 0.0, 0),
)


def grow(rows: np.ndarray, labels: np.ndarray) -> tuple | int:
    """A decision tree by least Gini impurity: (feature, threshold, tree up to it, tree above it) or a label."""
    if labels.min() == labels.max():
        return int(labels[0])
    best = None
    for feature in range(rows.shape[1]):
        values = np.unique(rows[:, feature])
        for threshold in (values[1:] + values[:-1]) / 2:
            low = rows[:, feature] <= threshold
            impurity = sum(part.size * part.mean() * (1 - part.mean()) for part in (labels[low], labels[~low]))
            if best is None or impurity < best[0] - 1e-12:
                best = impurity, feature, float(threshold), low
    if best is None:
        return int(round(float(labels.mean())))
    _, feature, threshold, low = best
    return feature, threshold, grow(rows[low], labels[low]), grow(rows[~low], labels[~low])


@lru_cache(maxsize=1)
def article_tree() -> tuple | int:
    table = np.array(LABELLED_BLOCKS, float)
    return grow(table[:, :-1], table[:, -1])


def decide(tree: tuple | int, features: tuple[float, ...]) -> int:
    while isinstance(tree, tuple):
        tree = tree[2] if features[tree[0]] <= tree[1] else tree[3]
    return tree


def _place(name: str, attributes: str) -> int:
    """What an element says about its content by its own name, class, id and role; those of the whole page say nothing."""
    if name in ("html", "body"):
        return UNKNOWN
    names = {name}
    for value in NAMING.findall(attributes):
        names.update(part.lower() for part in NAME_PARTS.findall(value))
    return BESIDE if names & BESIDE_NAMES else ARTICLE if name in ARTICLE_NAMES or "article" in names else UNKNOWN


def text_blocks(html: str) -> Iterator[tuple[str, int, float, int]]:
    """(text, place, share of linked words, around) of each text block that isn't empty, in page order.

    ``around`` counts the elements around the block's article, or else around the block, that are named as beside one.
    """
    opened: list[tuple[str, int, int]] = []
    pieces: list[str] = []
    linked = at = 0
    in_link = False

    def block() -> tuple[str, int, float, int] | None:
        words = "".join(pieces).split()
        _, place, around = opened[-1] if opened else ("", UNKNOWN, 0)
        return (" ".join(words), place, min(1.0, linked / len(words)), around) if words else None

    def read(text: str) -> int:
        pieces.append(unescape(text))
        return len(pieces[-1].split()) if in_link else 0

    for token in TOKEN.finditer(html):
        linked += read(html[at : token.start()])
        at = token.end()
        name = (token["name"] or "").lower()
        if name == "a":
            in_link = not token["end"]
        elif name == "br" or token["skip"] or token["raw"]:
            pieces.append(" ")
        elif name in BLOCKS:
            if found := block():
                yield found
            pieces, linked = [], 0
            if not token["end"]:
                if name == "p" and opened and opened[-1][0] == "p":
                    opened.pop()  # a paragraph ends where the next one starts
                _, outer, around = opened[-1] if opened else ("", UNKNOWN, 0)
                own = _place(name, token["rest"])
                if name != "hr":
                    opened.append((name, own or outer, around + (own == BESIDE)))
            elif any(name == other for other, *_ in opened):
                while opened.pop()[0] != name:
                    pass
                in_link = False
    linked += read(html[at:])
    if found := block():
        yield found


def main_text(html: str) -> str:
    """The article's blocks, one per line. On a page that names its article, blocks outside it aren't part of it.

    Elements around the whole article may be named after what else they hold, such as a sidebar. So the article is the one
    with the fewest such names around it; if there are any, the page's unnamed text is taken instead where it is longer.
    """
    blocks = list(text_blocks(html))
    shape = [(0, 0.0), *((text.count(" ") + 1, links) for text, _, links, _ in blocks), (0, 0.0)]

    def kept(article: int | None) -> str:
        texts = []
        for i, (text, place, _, around) in enumerate(blocks):
            if place == ARTICLE and around != article or place == UNKNOWN and article is not None:
                place = BESIDE
            if decide(article_tree(), (place, *shape[i + 1], *shape[i], *shape[i + 2])):
                texts.append(text)
        return "\n".join(texts)

    least = min((around for _, place, _, around in blocks if place == ARTICLE), default=None)
    return max(kept(least), kept(None), key=len) if least else kept(least)


def extract_text(html: Column | str) -> Column:
    """The main text of an HTML column: "" for null, for pages without text and where nothing but menus is found."""

    @worker_udf("string")
    def main_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array((main_text(page.as_py() or "") for page in batch), pa.string())

    return main_texts(html)
