"""Licence notices in texts, by exact phrases and by similarity to notice templates.

A block of text matches a template if it has a large enough part of the template's distinct
words. The match is exact and needs few comparisons: with all words in order of their frequency
in the corpus, rarest first, a matching block must share one of the template's first words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.llm.words import PLAIN, Words, split_words, slices

#: Phrases that name a licence by themselves.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: Notices as projects print them, with the licence they stand for.
TEMPLATES = [
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction"),
    ("apache-2", "Licensed under the Apache License, Version 2.0"),
    ("gpl-3", "Licensed under the GNU General Public License, version 3"),
    ("gpl-3", "you can redistribute it and/or modify it under the terms of the GNU General Public License as "
              "published by the Free Software Foundation, either version 3 of the License"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-nc", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("cc-by-sa", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met"),
    ("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
]
CONTAINMENT = 0.9
#: Words in a block. Blocks overlap by half, so a notice of up to half as many words lies whole in one.
BLOCK_WORDS = 80


class Template(NamedTuple):
    label: str
    ranks: list[int]  #: distinct words by corpus frequency, rarest first
    needed: int  #: how many of them a block must have


def _words(text: str) -> list[bytes]:
    return text.encode().translate(PLAIN).split()


def word_frequencies(docs: DataFrame, vocabulary: set[bytes], text: str = "text") -> dict[bytes, int]:
    """How often each word of a small vocabulary occurs in all texts."""
    order = sorted(vocabulary)
    number = {word: n for n, word in enumerate(order)}

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(order) + 1, np.int64)
        for batch in slices(batches, "text"):
            split = split_words(batch["text"], PLAIN)
            own = np.array([number.get(w, len(order)) for w in split.spelled], np.int64)
            np.add.at(total, own, np.bincount(split.codes, minlength=len(own)))
        yield pa.record_batch([pa.array(np.arange(len(order))), pa.array(total[:-1])], ["word", "n"])

    counted = docs.select(F.col(text).alias("text")).mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n"))
    return dict.fromkeys(order, 0) | {order[word]: n for word, n in counted.collect()}


def rank_templates(frequencies: dict[bytes, int], containment: float = CONTAINMENT,
                   templates: list[tuple[str, str]] = TEMPLATES) -> tuple[dict[bytes, int], list[Template]]:
    """The rank of each template word, rarest first, and the templates by rank."""
    ranks = {word: n for n, word in enumerate(sorted(frequencies, key=lambda w: (frequencies[w], w)))}
    ranked = []
    for label, notice in templates:
        own = sorted({ranks[w] for w in _words(notice)})
        ranked.append(Template(label, own, max(1, int(np.ceil(containment * len(own) - 1e-9)))))
    return ranks, ranked


def _matches(ranks: np.ndarray, templates: list[Template], firsts: dict[int, list[tuple[int, int]]],
             block_words: int) -> dict[str, float]:
    """Labels of the templates that a text's blocks contain, with the largest part found.

    ``ranks`` has a rank, or -1, for each word; ``firsts`` the templates by each of their first words,
    with its place there.
    """
    found: dict[str, float] = {}
    seeds = np.flatnonzero(np.isin(ranks, list(firsts)))
    half = block_words // 2
    for block in np.unique(np.concatenate([seeds // half, np.maximum(seeds // half - 1, 0)])).tolist():
        inside = ranks[block * half : (block + 2) * half]
        own = np.unique(inside[inside >= 0]).tolist()
        tried = set()
        for at, rank in enumerate(own):
            for number, place in firsts.get(rank, ()):
                template = templates[number]
                left = min(len(own) - at, len(template.ranks) - place)
                if number in tried or left < template.needed:  # too late in either list to share enough
                    continue
                tried.add(number)
                common = len(set(own).intersection(template.ranks))
                if common >= template.needed:
                    found[template.label] = max(found.get(template.label, 0), common / len(template.ranks))
    return found


def _phrase_places(split: Words, phrases: dict[str, str]) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Text, first word and label of every place where a phrase's words stand together."""
    number = {word: n for n, word in enumerate(split.spelled)}
    starts, labels = [np.empty(0, np.int64)], []
    for phrase, label in phrases.items():
        codes = [number.get(w, -1) for w in _words(phrase)]
        at = np.flatnonzero(split.codes == codes[0]) if min(codes) >= 0 else starts[0]
        text = np.searchsorted(split.starts, at, "right")
        at = at[at + len(codes) <= split.starts[np.minimum(text, len(split.starts) - 1)]]
        for step, code in enumerate(codes):
            at = at[split.codes[at + step] == code]
        starts.append(at)
        labels += [label] * len(at)
    places = np.concatenate(starts)
    text = np.searchsorted(split.starts, places, "right") - 1
    return text, places - split.starts[text], labels


def scan_licenses(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", phrases: dict[str, str] = PHRASES,
                  templates: list[tuple[str, str]] = TEMPLATES, containment: float = CONTAINMENT,
                  block_words: int = BLOCK_WORDS) -> DataFrame:
    """Licences named in each row's text.

    Returns ``doc_id``, ``n_words``; ``n_base``, ``first_word`` and ``last_word``, the number of places of a
    phrase and the least and largest word number at which one starts (null without one); ``base_labels`` and
    ``labels``, without and with those of matching templates, sorted and comma-joined; and ``score``, 1 for a
    phrase, else the largest part of a template found in a block that matches, else 0. Words are runs of
    letters and digits, A-Z in lower case. A null text has none. Templates are a fixed list, so every task
    has all of them; ``containment`` is the part of a template's distinct words that a block must have.
    """
    frequencies = word_frequencies(docs, {w for _, notice in templates for w in _words(notice)}, text)
    ranks, ranked = rank_templates(frequencies, containment, templates)
    firsts: dict[int, list[tuple[int, int]]] = {}
    for number, template in enumerate(ranked):
        for place, rank in enumerate(template.ranks[: len(template.ranks) - template.needed + 1]):
            firsts.setdefault(rank, []).append((number, place))

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            split = split_words(batch["text"], PLAIN)
            own = np.array([ranks.get(w, -1) for w in split.spelled] + [-1], np.int64)[split.codes]
            seeded = np.zeros(len(own) + 1, np.int64)
            seeded[1:] = np.cumsum(np.isin(own, list(firsts)))
            places: dict[int, list[int]] = {}
            labels: dict[int, set[str]] = {}
            for row, at, label in zip(*_phrase_places(split, phrases)):
                places.setdefault(int(row), []).append(int(at))
                labels.setdefault(int(row), set()).add(label)
            rows = []
            for row, (start, stop) in enumerate(zip(split.starts, split.starts[1:])):
                base, at = labels.get(row, set()), places.get(row, [])
                found = _matches(own[start:stop], ranked, firsts, block_words) if seeded[stop] > seeded[start] else {}
                rows.append((int(stop - start), len(at), min(at, default=None), max(at, default=None),
                             ",".join(sorted(base)), ",".join(sorted(base | set(found))),
                             1.0 if base else max(found.values(), default=0.0)))
            kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
            yield pa.record_batch([batch["doc_id"], *map(pa.array, zip(*rows), kinds)], ["doc_id", *_FOUND])

    source = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    schema = source.select("doc_id").schema
    for name, kind in _FOUND.items():
        schema = schema.add(name, kind)
    return source.mapInArrow(work, schema)


_FOUND = {"n_words": "long", "n_base": "long", "first_word": "long", "last_word": "long", "base_labels": "string",
          "labels": "string", "score": "double"}
