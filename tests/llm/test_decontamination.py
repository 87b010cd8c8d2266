"""The FM-index and the passages found with it, against plain search."""

import random
import re

import numpy as np
import pytest

from stockroom.llm import decontamination
from stockroom.llm.fm_index import FMIndex

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(texts, items, window=10):
    found = []
    for text in texts:
        own, hit, names = words(text), set(), set()
        for name, body in items:
            test = words(body)
            for at in range(max(1, len(test) - window + 1) if test else 0):
                phrase = test[at : at + window]
                for i in range(len(own) - len(phrase) + 1):
                    if own[i : i + len(phrase)] == phrase:
                        hit |= set(range(i, i + len(phrase)))
                        names.add(name)
        found.append((len(own), hit, names - {None}))
    return found


def test_index_finds_what_scanning_finds():
    rng = random.Random(5)
    for _ in range(60):
        text = np.array([rng.choice([0, 1, 2, 3, 1, 2]) for _ in range(rng.randint(1, 60))] + [0])
        size = rng.randint(1, 4)
        phrases = np.array([[rng.randint(1, 5) for _ in range(size)] for _ in range(20)])
        index = FMIndex(text)
        for phrase, low, high in zip(phrases, *index.search(phrases)):
            expected = [i for i in range(len(text) - size + 1) if (text[i : i + size] == phrase).all()]
            assert sorted(index.locate(np.arange(low, high)).tolist()) == expected


@pytest.mark.parametrize("pass_words", [10**6, 40])
def test_passages_match_plain_search(spark, odd_docs, odd_texts, pass_words):
    rng = random.Random(2)
    items = [(i, odd_texts[rng.randrange(60)]) for i in range(15)]
    items += [(20, odd_texts[-12]), (21, None), (22, ""), (23, "東京"), (None, odd_texts[3]), (20, odd_texts[4])]
    table = spark.createDataFrame(items, "item_id long, text string")
    rows = decontamination.find_contamination(odd_docs, table, keep=["doc_id", "spans"], pass_words=pass_words).collect()
    expected = plain_search(odd_texts, [(None if i is None else str(i), t) for i, t in items])
    assert len(rows) == len(odd_texts)
    for row in rows:
        hit = {w for s in row.spans for w in range(s.start, s.stop)}
        assert (row.n_words, hit, set(row["items"])) == expected[row.doc_id]
        assert len(row["items"]) == len(set(row["items"]))
        assert all(a.stop < b.start for a, b in zip(row.spans, row.spans[1:]))


def test_empty_tables(odd_docs, no_docs):
    none = no_docs.selectExpr("doc_id as item_id", "text")
    assert decontamination.find_contamination(no_docs, none).count() == 0
    assert decontamination.find_contamination(odd_docs, none).where("size(spans) > 0").count() == 0
