"""Separating a web page's article from what surrounds it, by minimum cuts."""

from __future__ import annotations

import math
import re
from collections import Counter, deque
from collections.abc import Iterator, Set
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.html import ROOT, Block, Element, text_blocks
from tessera.llm.tables import text_slices
from tessera.sources.files import read_table

#: Elements that surround an article.
_FURNITURE = {"nav", "footer", "aside", "form", "menu", "dialog", "button", "fieldset"}
_ARTICLE = {"article", "main"}
#: Words in class, id and role that tell what an element is for.
_WORDS = (
    "ad ads advert advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent notice alert "
    "sidebar menu nav navbar navigation breadcrumb breadcrumbs footer share sharing social related widget popup modal newsletter "
    "subscribe signup login search pagination pager complementary contentinfo toolbar")
_REPLY_WORDS = "comment comments replies respond"
#: Within an article these stand for its own title.
_HEAD_WORDS = "header masthead"


def _purpose(words: str) -> re.Pattern[str]:
    """Finds one of the words in class, id or role, but not in names like has-sidebar or comments-open, which tell of other elements."""
    return re.compile(rf"""(?:class|id|role)\s*=\s*(?:"[^"]*?|'[^']*?|[^\s"'>]*?)(?<![a-z])(?<!has-)(?<!no-)(?<!with-)(?<!without-)"""
                      rf"""(?:{"|".join(words.split())})(?![a-z]|-(?:open|closed)\b)""")


_PURPOSE, _REPLIES, _HEAD = _purpose(f"{_WORDS} {_REPLY_WORDS}"), _purpose(_REPLY_WORDS), _purpose(_HEAD_WORDS)
#: Parts of lists and tables.
_LISTED = {"ul", "ol", "li", "dl", "dt", "dd", "table", "caption", "thead", "tbody", "tfoot", "tr", "td", "th"}
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""")

#: Elements whose short texts belong to an article as much as its paragraphs.
_HEADINGS, _SET_APART = {"h1", "h2", "h3", "h4", "h5", "h6"}, {"blockquote", "pre", "figcaption", "caption", "dt", "dd"}

#: What the classifier looks at in a block, and how much each speaks for article text before any page is seen.
EVIDENCE = {"any": -1.0, "length": 0.3, "company": 0.4, "sentence": 0.5, "heading": 0.5, "set_apart": 0.5, "linked": -5.0, "furniture": -30.0}
#: What an article element around a block adds, and what it takes from blocks outside if it holds most of the page's text.
IN_ARTICLE, OUTSIDE = 8.0, -3.0
#: What it costs to part neighbours, and neighbours within one element.
ADJACENT, SIBLING = 0.3, 0.6
#: Pages that the classifier is fitted on, blocks of each, and blocks in all, at most.
TRAINING_PAGES, PAGE_BLOCKS, TRAINING_BLOCKS = 2_000, 40, 80_000
#: All blocks it is fitted on count as so many, at most, against the weights in EVIDENCE.
TRAINING_WEIGHT = 200.0


def page_elements(blocks: list[Block]) -> list[Element]:
    """All elements around the blocks, each after its parent."""
    found = {0: ROOT}
    for block in blocks:
        element = block.element
        while element.number not in found:
            found[element.number] = element
            element = element.parent
    return [found[n] for n in sorted(found)]


def article_wrappers(blocks: list[Block], elements: list[Element]) -> tuple[set[int], bool]:
    """Numbers of the elements that hold the article, whatever their class, id and role say, and whether the page marks its article.

    These are main, articles that are not replies or within another article,
    and all elements around main or the longest article. Others count if they
    hold most of the unlinked text of the article they are in, or of a page
    without one; replies do not, however many there are.
    """
    aside, size, holds = {0: False}, Counter(), {0}
    for e in elements[1:]:
        aside[e.number] = aside[e.parent.number] or (e.name in _FURNITURE and e.name != "form")
    for block in blocks:
        if not aside[block.element.number]:
            size[block.element.number] += len(block.text) - block.linked
            holds.add(block.element.number)
    for e in reversed(elements[1:]):
        size[e.parent.number] += size[e.number]
        if e.number in holds:
            holds.add(e.parent.number)
    held = [e for e in elements[1:] if e.number in holds]
    around: dict[int, frozenset[str]] = {0: frozenset()}  # which of article and main stand around an element
    for e in held:
        above = around[e.parent.number]
        around[e.number] = above | {e.parent.name} if e.parent.name in _ARTICLE else above
    replies = {e.number for e in held if _REPLIES.search(e.attributes)}
    mains = [e for e in held if e.name == "main"]
    articles = [e for e in held if e.name == "article" and "article" not in around[e.number] and (2 * size[e.number] > size[0] or e.number not in replies)]
    central = [e for e in articles if not mains or "main" in around[e.number]]
    anchors = [*mains, *sorted(central, key=lambda e: -size[e.number])[:1]]
    found: set[int] = set()
    for e in anchors:
        while e is not None and e.number not in found:
            found.add(e.number)
            e = e.parent
    found.update(e.number for e in articles)
    anchored = {e.number for e in anchors}
    within = {0: 0}
    for e in held:
        within[e.number] = e.number if e.number in anchored else within[e.parent.number]
        if (within[e.number] or not anchors) and 2 * size[e.number] > size[within[e.number]] and e.number not in replies:
            found.add(e.number)
    return found, 2 * max((size[e.number] for e in anchors), default=0) > size[0]


class Place(NamedTuple):
    """What the elements around a block say about it."""

    furniture: bool = False
    in_article: bool = False
    outer: int = 0  # the element that the block stands in; for an item or cell, the one around the whole list or table


def places(elements: list[Element], wrappers: Set[int]) -> dict[int, Place]:
    """The place of text in each element; ``wrappers`` are no evidence against it."""
    found = {0: Place()}
    for e in elements[1:]:
        above, wraps = found[e.parent.number], e.number in wrappers
        inside, furniture = above.in_article or e.name in _ARTICLE, above.furniture
        if e.name not in _ARTICLE and not wraps:
            furniture |= e.name in _FURNITURE or (e.name == "header" and not inside)
        if e.attributes and e.name not in ("html", "body") and not furniture:
            purpose = not wraps and (_PURPOSE.search(e.attributes) or (not inside and _HEAD.search(e.attributes)))
            furniture = bool(purpose or _HIDDEN.search(e.attributes))
        listed = e.parent.name in _LISTED and (e.name in _LISTED or e.name == "p")
        found[e.number] = Place(furniture, inside, above.outer if listed else e.parent.number)
    return found


def block_evidence(blocks: list[Block], around: dict[int, Place]) -> np.ndarray:
    """A row for each block with the values that EVIDENCE names.

    ``company`` is the unlinked text that stands in the same element, so that a
    heading, caption or item is not judged by its own length alone. Article
    and main have no part in it: they tell the classifier what is right.
    """
    company: Counter[int] = Counter()
    for b in blocks:
        company[around[b.element.number].outer] += 0 if around[b.element.number].furniture else len(b.text) - b.linked
    return np.array([(
        1.0, math.log(len(b.text)), math.log1p(company[around[b.element.number].outer]), b.text[-1] in ".!?…:;\"'”»)", b.element.name in _HEADINGS,
        b.element.name in _SET_APART or (b.element.parent is not None and b.element.parent.name in _SET_APART),
        min(1.0, b.linked / len(b.text)), around[b.element.number].furniture) for b in blocks], float).reshape(len(blocks), len(EVIDENCE))


def fit_weights(evidence: np.ndarray, in_article: np.ndarray) -> np.ndarray:
    """Logistic regression that starts from the weights in EVIDENCE and leaves them only as far as the blocks ask for.

    Both kinds of block count alike in all. With blocks of one kind, or none, the weights stay.
    """
    known = weights = np.array(list(EVIDENCE.values()))
    counts = np.bincount(in_article.astype(int), minlength=2)
    if not counts.all():
        return known
    share = min(TRAINING_WEIGHT, len(in_article)) / 2 / counts[in_article.astype(int)]
    sign = np.where(in_article, 1.0, -1.0)

    def cost(at: np.ndarray) -> float:
        return share @ np.logaddexp(0, -sign * (evidence @ at)) + ((at - known) ** 2).sum() / 2

    for _ in range(100):
        chance = np.exp(-np.logaddexp(0, -(evidence @ weights)))
        slope = evidence.T @ (share * (chance - in_article)) + weights - known
        bend = (evidence * (share * chance * (1 - chance))[:, None]).T @ evidence + np.eye(len(known))
        step = np.linalg.solve(bend, slope)
        while cost(weights - step) > cost(weights) and np.abs(step).max() > 1e-9:
            step = step / 2
        weights = weights - step
        if np.abs(step).max() < 1e-9:
            break
    return weights


def minimum_cut(scores: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Label nodes so that the scores given up and the edges cut cost least; True is for high scores.

    A node's score is its capacity from the source, or to the sink if it is
    negative. Flow is raised along shortest paths until none is left; what the
    source still reaches is labelled True.
    """
    n = len(scores)
    if not edges or min(scores) > 0 or max(scores) <= 0:
        return [s > 0 for s in scores]
    source, sink = n, n + 1
    to: list[int] = []
    room: list[float] = []
    out: list[list[int]] = [[] for _ in range(n + 2)]

    def connect(a: int, b: int, there: float, back: float) -> None:
        out[a].append(len(to))
        out[b].append(len(to) + 1)
        to.extend((b, a))
        room.extend((there, back))

    for i, s in enumerate(scores):
        connect(*((source, i) if s > 0 else (i, sink)), abs(s), 0.0)
    for a, b, cost in edges:
        connect(a, b, cost, cost)
    while True:
        level = [-1] * (n + 2)
        level[source] = 0
        queue = deque([source])
        while queue:
            a = queue.popleft()
            for e in out[a]:
                if room[e] > 1e-9 and level[to[e]] < 0:
                    level[to[e]] = level[a] + 1
                    queue.append(to[e])
        if level[sink] < 0:
            return [level[i] >= 0 for i in range(n)]
        at, path, node = [0] * (n + 2), [], source
        while True:
            if node == sink:
                flow = min(room[e] for e in path)
                for e in path:
                    room[e] -= flow
                    room[e ^ 1] += flow
                path, node = [], source
            while at[node] < len(out[node]):
                e = out[node][at[node]]
                if room[e] > 1e-9 and level[to[e]] == level[node] + 1:
                    path.append(e)
                    node = to[e]
                    break
                at[node] += 1
            else:
                if node == source:
                    break
                node = to[path.pop() ^ 1]
                at[node] += 1


def main_text(html: str, weights: np.ndarray | None = None) -> str:
    """The article of a page: its blocks in order, one per line."""
    blocks = text_blocks(html)
    elements = page_elements(blocks)
    wrappers, marked = article_wrappers(blocks, elements)
    around = places(elements, wrappers)
    scores = block_evidence(blocks, around) @ (np.array(list(EVIDENCE.values())) if weights is None else weights)
    edges: list[tuple[int, int, float]] = []
    last: dict[int, int] = {}
    for i, block in enumerate(blocks):
        place = around[block.element.number]
        scores[i] += IN_ARTICLE if place.in_article else OUTSIDE if marked else 0.0
        if i:
            edges.append((i - 1, i, ADJACENT))
        within = {block.element.parent.number if block.element.parent else 0, place.outer}
        edges.extend((j, i, SIBLING) for j in sorted({last[n] for n in within if n in last}))
        last.update(dict.fromkeys(within, i))
    kept = minimum_cut(scores.tolist(), edges)
    return "\n".join(b.text for b, keep in zip(blocks, kept) if keep)


def _labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Evidence of blocks, evenly spaced over each page, and whether they are in the page's article."""
    for part in text_slices(batches, "html", 4_000_000):
        for html in part["html"].to_pylist():
            blocks = text_blocks(html)
            elements = page_elements(blocks)
            wrappers, marked = article_wrappers(blocks, elements)
            if not marked:
                continue
            around = places(elements, wrappers)
            chosen = np.unique(np.linspace(0, len(blocks) - 1, min(len(blocks), PAGE_BLOCKS)).astype(int))
            labels = [around[blocks[i].element.number].in_article and not around[blocks[i].element.number].furniture for i in chosen]
            rows = pa.array(block_evidence(blocks, around)[chosen].tolist(), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([rows, pa.array(labels, pa.bool_())], names=["evidence", "in_article"])


def fit_from_pages(pages: DataFrame) -> np.ndarray:
    """Weights of the evidence, fitted on a bounded sample of the pages that mark their article."""
    marked = pages.select("html").where(F.col("html").rlike("(?i)<(article|main)[\\s>]"))
    share = min(1.0, TRAINING_PAGES / max(1, pages.count()))
    sample = marked.where(F.pmod(F.xxhash64("html"), F.lit(1_000_000)) < int(share * 1_000_000))
    rows = sample.mapInArrow(_labelled, "evidence array<double>, in_article boolean").limit(TRAINING_BLOCKS).toArrow()
    evidence = rows["evidence"].combine_chunks().flatten().to_numpy().reshape(-1, len(EVIDENCE))
    return fit_weights(evidence, rows["in_article"].to_numpy())


def _extract(weights: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "html", 4_000_000):
            texts = pa.array([main_text(h, weights) if h else "" for h in part["html"].to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([part["page_id"], part["url"], texts], names=["page_id", "url", "text"])
    return run


def extract_articles(pages: DataFrame) -> DataFrame:
    """The main text of each page: page_id, url, text, n_chars.

    A classifier scores every block of text by its length, links, element and
    surroundings. It is fitted on up to TRAINING_PAGES pages that mark their
    article, so that others are judged alike. Scores are capacities of a flow network, in which neighbouring blocks
    and blocks of one element are connected, lists and tables also with what
    stands around them; the minimum cut parts article and surroundings, so a
    doubtful block goes with those around it. Null, empty and textless pages have an empty text.
    """
    return pages.select("page_id", "url", "html").mapInArrow(_extract(fit_from_pages(pages)), "page_id long, url string, text string").withColumn(
        "n_chars", F.length("text").cast("long"))


def run_extract_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of all pages."""
    return extract_articles(read_table(spark, folder, "pages"))
