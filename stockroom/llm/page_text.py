"""The main text of web pages, by boosted trees over the elements of a page.

Each element and each block of text is scored by its size, link density, place, siblings and the words
in its names. The choice of what to keep is made for the whole tree at once: nothing is kept inside an
element that is dropped, and the kept part has the largest sum of scores that this allows.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Iterator
from html import unescape
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.llm.boosting import Trees, fit
from stockroom.llm.page_layouts import MAIN, OTHER, page
from stockroom.llm.words import raw_texts, slices

#: Invented pages that the trees are learned from.
TRAINING_PAGES = 800

_HIDDEN = "script|style|noscript|template|title|svg|textarea|iframe|object|select"
_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<svg(?=[\s/])(?:\"[^\"]*\"|'[^']*'|[^'\">])*/>"
    rf"|<({_HIDDEN})(?=[\s/>])(?:\"[^\"]*\"|'[^']*'|[^'\">])*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)(?:>|\Z)|<[!?/a-z][^>]*(?:>|\Z)", re.S | re.I)
_NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_NAME = re.compile("[a-z]+")
#: Elements within a line of text, which start no block.
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr "
    "math annotation annotation-xml maction menclose merror mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts "
    "mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover semantics".split())
_EMPTY = frozenset("area base col embed hr input link meta param source track".split())
#: What an opening tag closes, if it is the innermost open element.
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
           "th": {"td", "th"}, "option": {"option"}}
_PUNCTUATION = re.compile(r"[.,;:!?]")


class Node(NamedTuple):
    """An element, or a block of text with no names."""

    parent: int
    depth: int
    names: frozenset[str]  #: words of the tag, class, id and role
    text: str | None
    linked: int  #: characters of ``text`` in links


def parse(html: str) -> list[Node]:
    """The elements and text blocks of a page in order; a parent comes before its children."""
    nodes, stack = [Node(-1, 0, frozenset(), None, 0)], [(0, "")]
    parts: list[str] = []
    linked = [0, False]

    def flush() -> None:
        text = " ".join(unescape("".join(parts)).split())
        if text:
            nodes.append(Node(stack[-1][0], len(stack), frozenset(), text, min(linked[0], len(text))))
        parts.clear()
        linked[0] = 0

    def add(text: str) -> None:
        parts.append(text)
        linked[0] += len(text) * linked[1]

    after = 0
    for found in _MARKUP.finditer(html):
        add(html[after : found.start()])
        after = found.end()
        if not found[3]:
            continue
        tag, closing = found[3].lower(), bool(found[2])
        if tag in _INLINE:
            if tag == "a":
                linked[1] = not closing
            elif tag == "br":
                parts.append(" ")
            continue
        flush()
        if closing:
            level = next((n for n in range(len(stack) - 1, 0, -1) if stack[n][1] == tag), None)
            if level:
                del stack[level:]
            continue
        if stack[-1][1] == "p":
            stack.pop()
        while stack[-1][1] in _CLOSES.get(tag, ()):
            stack.pop()
        names = {tag, *(w for m in _NAMES.finditer(found[4]) for w in _NAME.findall("".join(filter(None, m.groups())).lower()))}
        nodes.append(Node(stack[-1][0], len(stack), frozenset(names), None, 0))
        if tag not in _EMPTY:
            stack.append((len(nodes) - 1, tag))
    add(html[after:])
    flush()
    return nodes


def features(nodes: list[Node], leanings: dict[str, float]) -> np.ndarray:
    """A row of numbers for each node: its own measures, its parent's, and how its names and those above it lean.

    ``leanings`` has the log odds that an element with a name holds article text; other names have none.
    """
    size = len(nodes)
    parent = np.array([max(n.parent, 0) for n in nodes])
    own = np.zeros((size, 6))  # characters, linked characters, punctuation, text blocks, elements, longest block
    named = np.zeros((size, 5))  # own sum, own least and most, least and most with those above
    for at, node in enumerate(nodes):
        if node.text is None:
            own[at, 4] = 1
        else:
            own[at] = len(node.text), node.linked, len(_PUNCTUATION.findall(node.text)), 1, 0, len(node.text)
        known = [leanings[name] for name in node.names if name in leanings] or [0.0]
        low, high = min(known), max(known)
        above = named[parent[at]]
        named[at] = sum(known), low, high, min(low, above[3]), max(high, above[4])
    before = np.cumsum(own[:, 0]) - own[:, 0]
    for at in range(size - 1, 0, -1):
        own[parent[at], :5] += own[at, :5]
        own[parent[at], 5] = max(own[parent[at], 5], own[at, 5])
    children = np.bincount(parent[1:], minlength=size)
    chars, total = np.maximum(own[:, 0], 1), max(own[0, 0], 1)
    measures = np.stack([
        np.log(chars), own[:, 1] / chars, own[:, 2] / chars, chars / (own[:, 3] + own[:, 4]), own[:, 5] / total, chars / total,
        before / total, (before + chars) / total, np.minimum(children, 50), [n.text is not None for n in nodes]], 1)
    siblings = np.stack([np.minimum(children[parent], 50), chars / np.maximum(own[parent, 0], 1), [n.depth for n in nodes]], 1)
    return np.concatenate([measures, measures[parent], siblings, named], 1)


def choose(nodes: list[Node], scores: np.ndarray) -> list[bool]:
    """The nodes to keep: those with the largest sum of scores, none of them inside a dropped one."""
    sums = scores.tolist()
    for at in range(len(nodes) - 1, 0, -1):
        if sums[at] > 0:
            sums[nodes[at].parent] += sums[at]
    kept = [True] * len(nodes)
    for at in range(1, len(nodes)):
        kept[at] = sums[at] > 0 and kept[nodes[at].parent]
    return kept


class Extractor(NamedTuple):
    leanings: dict[str, float]
    trees: Trees

    def texts(self, pages: list[str]) -> list[str]:
        """The main text of each page, a line for each block."""
        parsed = [parse(html) for html in pages]
        rows = np.concatenate([features(nodes, self.leanings) for nodes in parsed])
        scores = np.split(self.trees.log_odds(rows), np.cumsum([len(nodes) for nodes in parsed])[:-1])
        return ["\n".join(n.text for n, kept in zip(nodes, choose(nodes, own)) if kept and n.text)
                for nodes, own in zip(parsed, scores)]


def learn_extractor(pages: int = TRAINING_PAGES, seed: int = 0) -> Extractor:
    """Learn from invented pages which elements hold article text."""
    rng = random.Random(seed)
    parsed, labels, counts = [], [], {}
    for _ in range(pages):
        nodes, inside = parse(page(rng)), []
        for node in nodes:
            above = node.parent >= 0 and inside[node.parent]
            inside.append(MAIN in node.names or above and OTHER not in node.names)
        holds = [i and n.text is not None for n, i in zip(nodes, inside)]
        for at in range(len(nodes) - 1, 0, -1):
            holds[nodes[at].parent] |= holds[at]
        parsed.append([n._replace(names=n.names - {MAIN, OTHER}) for n in nodes])
        labels += holds
        for node, held in zip(parsed[-1], holds):
            for name in node.names:
                counts.setdefault(name, [1, 1])[held] += 1
    leanings = {name: float(np.log(yes / no)) for name, (no, yes) in counts.items()}
    rows = np.concatenate([features(nodes, leanings) for nodes in parsed])
    return Extractor(leanings, fit(rows, np.array(labels, float)))


def extract_text(pages: DataFrame, extractor: Extractor, html: str = "html", keep: list[str] | None = None,
                 into: str = "text") -> DataFrame:
    """The columns ``keep`` (all by default) of every row, with the main text of its page in ``into``.

    Character references are decoded, white space inside a block is one space, and blocks are joined by line
    ends in page order. Pages that are null, empty or have no main text get an empty text. A kept column named
    like ``into`` is replaced.
    """
    keep = [c for c in (pages.columns if keep is None else keep) if c != into]
    rows = pages.select(*keep, F.col(html).alias(into))

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, into, 1 << 20):
            found = extractor.texts([h.decode("utf-8", "replace") for h in raw_texts(batch[into])])
            yield pa.record_batch([*(batch[c] for c in keep), pa.array(found, pa.string())], [*keep, into])

    return rows.mapInArrow(work, rows.select(*keep).schema.add(into, "string"))
