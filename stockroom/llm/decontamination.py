"""Finding passages of test sets in training texts.

Each slice of a partition gets an FM-index, which is searched for every phrase of the test
set at once. Only words of the test set can be part of a passage, so the index leaves out
stretches of other words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.llm.fm_index import FMIndex
from stockroom.llm.words import PLAIN, split_words, slices

WINDOW = 10
#: Words of test items that one pass over the texts looks for; a larger test set takes more passes.
PASS_WORDS = 500_000


class Phrases(NamedTuple):
    """Distinct phrases of a part of the test set."""

    numbers: dict[bytes, int]  #: word numbers, from 1
    tables: list[np.ndarray]  #: phrases as rows of word numbers, one table for each length
    owners: list[tuple[np.ndarray, np.ndarray]]  #: for each table: where a phrase's items begin, and the items
    items: list[str | None]  #: item names by number


def phrases_of(items: list[tuple[str | None, str | None]], window: int = WINDOW) -> Phrases:
    """All runs of ``window`` words of the items; a shorter item is one phrase, an empty one none."""
    split = split_words(pa.array([text for _, text in items], pa.string()), PLAIN)
    numbers = {word: n for n, word in enumerate(split.spelled, 1)}
    found: dict[tuple[int, ...], set[int]] = {}
    for item in range(len(items)):
        words = (split.codes[split.starts[item] : split.starts[item + 1]] + 1).tolist()
        for at in range(max(1, len(words) - window + 1) if words else 0):
            found.setdefault(tuple(words[at : at + window]), set()).add(item)
    tables, owners = [], []
    for _, same in groupby(sorted(found, key=len), len):
        rows = list(same)
        tables.append(np.array(rows, np.int64))
        counts = [len(found[r]) for r in rows]
        owners.append((np.concatenate([[0], np.cumsum(counts)]), np.array([i for r in rows for i in sorted(found[r])])))
    return Phrases(numbers, tables, owners, [name for name, _ in items])


def _passages(codes: np.ndarray, starts: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Stretches of at least ``least`` known words of one text, each followed by a 0, and their word positions."""
    texts = len(starts) - 1
    spread = np.zeros(len(codes) + texts, np.int64)
    places = np.arange(len(codes)) + np.repeat(np.arange(texts), np.diff(starts))
    spread[places] = codes
    words = np.full(len(spread), -1)
    words[places] = np.arange(len(codes))
    known = np.concatenate([[False], spread > 0, [False]])
    edges = np.flatnonzero(known[1:] != known[:-1]).reshape(-1, 2)
    edges = edges[edges[:, 1] - edges[:, 0] >= least]
    kept = np.zeros(len(spread) + 1, np.int64)
    kept[edges[:, 0]] += 1
    kept[edges[:, 1][edges[:, 1] < len(spread)] + 1] -= 1
    chosen = np.cumsum(kept)[:-1] > 0
    return spread[chosen], words[chosen]


def find_phrases(texts: pa.Array, phrases: Phrases) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(starts, hit, rows, items)``: where each text's words begin, which words lie in a phrase, and
    the distinct pairs of a text and an item that has a phrase in it."""
    split = split_words(texts, PLAIN)
    codes = np.array([phrases.numbers.get(w, 0) for w in split.spelled] + [0], np.int64)[split.codes]
    hit, pairs = np.zeros(len(codes) + 1, np.int64), [np.empty((0, 2), np.int64)]
    sequence, words = _passages(codes, split.starts, min((t.shape[1] for t in phrases.tables), default=1))
    if len(sequence) and phrases.tables:
        index = FMIndex(sequence)
        for table, (begins, owners) in zip(phrases.tables, phrases.owners):
            low, high = index.search(table)
            counts = high - low
            which = np.repeat(np.arange(len(table)), counts)
            rows = np.arange(len(which)) - np.repeat(np.cumsum(counts) - counts, counts) + low[which]
            at = words[index.locate(rows)]
            np.add.at(hit, at, 1)
            np.add.at(hit, at + table.shape[1], -1)
            text = np.searchsorted(split.starts, at, "right") - 1
            seen = np.unique(text * len(table) + which)
            text, which = seen // len(table), seen % len(table)
            shared = begins[which + 1] - begins[which]
            item = owners[np.arange(shared.sum()) - np.repeat(np.cumsum(shared) - shared - begins[which], shared)]
            pairs.append(np.stack([np.repeat(text, shared), item], 1))
    rows, items = np.unique(np.concatenate(pairs), axis=0).T
    return split.starts, np.cumsum(hit)[:-1] > 0, rows, items


def find_contamination(docs: DataFrame, benchmark: DataFrame, text: str = "text", keep: list[str] | None = None,
                       window: int = WINDOW, item_id: str = "item_id", item_text: str = "text",
                       pass_words: int = PASS_WORDS,
                       into: tuple[str, str, str] = ("n_words", "spans", "items")) -> DataFrame:
    """Every row's columns ``keep``, with the passages it shares with the test set.

    Adds ``n_words``, ``spans`` (merged ``[start, stop)`` ranges of shared words, in order) and ``items``
    (ids, as strings, of the test items with a phrase in the text). Words are runs of letters and digits,
    A-Z in lower case. Null and empty texts and items share nothing; a null item id counts towards the
    spans only. ``into`` names the new columns; kept columns of the same names are replaced. A test set of over ``pass_words`` words is
    looked for in several passes, so a task holds a bounded part of it.
    """
    keep = [c for c in (docs.columns if keep is None else keep) if c not in into]
    none = F.array().cast("array<struct<start: long, stop: long>>"), F.array().cast("array<string>")
    rows = docs.select(*keep, *(c.alias(name) for c, name in zip((F.col(text), *none), into)))
    parts, size = [[]], 0
    for item in benchmark.select(F.col(item_id).cast("string"), item_text).toLocalIterator():
        if size > pass_words:
            parts, size = [*parts, []], 0
        parts[-1].append(tuple(item))
        size += len((item[1] or "").split())
    for part in parts:
        rows = _one_pass(rows, keep, into, phrases_of(part, window), last=part is parts[-1])
    return rows


def _one_pass(rows: DataFrame, keep: list[str], into: tuple[str, str, str], phrases: Phrases, last: bool) -> DataFrame:
    """Add one part's passages. The first of the new columns holds the text until the last pass."""
    own_text, own_spans, own_items = into
    span = pa.struct([("start", pa.int64()), ("stop", pa.int64())])

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, own_text):
            starts, hit, texts, items = find_phrases(batch[own_text], phrases)
            earlier = batch[own_spans].to_pylist()
            names = batch[own_items].to_pylist()
            for row, spans in enumerate(earlier):
                for s in spans:
                    hit[starts[row] + s["start"] : starts[row] + s["stop"]] = True
            for row, item in zip(texts.tolist(), items.tolist()):
                if phrases.items[item] is not None and phrases.items[item] not in names[row]:
                    names[row].append(phrases.items[item])
            spans = []
            for row in range(len(batch)):
                own = np.concatenate([[False], hit[starts[row] : starts[row + 1]], [False]])
                edges = np.flatnonzero(own[1:] != own[:-1]).reshape(-1, 2).tolist() if own.any() else []
                spans.append([{"start": a, "stop": b} for a, b in edges])
            yield pa.record_batch(
                [*(batch[c] for c in keep), pa.array(np.diff(starts)) if last else batch[own_text],
                 pa.array(spans, pa.list_(span)), pa.array(names, pa.list_(pa.string()))],
                [*keep, *into])

    schema = rows.select(*keep).schema.add(own_text, "long" if last else "string")
    return rows.mapInArrow(work, schema.add(rows.schema[own_spans]).add(rows.schema[own_items]))
