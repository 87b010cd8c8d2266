"""Removed passages against a dictionary of all windows."""

import random

import pytest

from stockroom.llm import repeats


def plain_removal(texts, window):
    seen, removed = {}, []
    for text in texts:
        words = (text or "").encode().split()
        gone = set()
        for at in range(len(words) - window + 1):
            if seen.setdefault(tuple(words[at : at + window]), None) is None:
                seen[tuple(words[at : at + window])] = True
            else:
                gone |= set(range(at, at + window))
        removed.append((len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode()))
    return removed


@pytest.mark.parametrize("window, seed", [(20, 6), (5, 2), (3, 3)])
def test_matches_all_windows(spark, odd_docs, odd_texts, window, seed):
    got = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in repeats.remove_repeats(odd_docs, window=window, seed=seed).collect()}
    assert got == dict(enumerate(plain_removal(odd_texts, window)))


def test_few_words_in_many_combinations(spark):
    rng = random.Random(9)
    texts = [" ".join(rng.choice("ab") for _ in range(rng.randint(0, 60))) for _ in range(80)] + ["a " * 300]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(7)
    got = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in repeats.remove_repeats(docs, window=8, seed=3).collect()}
    assert got == dict(enumerate(plain_removal(texts, 8)))


def test_empty_table(no_docs):
    assert repeats.remove_repeats(no_docs).collect() == []
