"""Small document tables with odd rows. All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import DataFrame, SparkSession

COMMON = "the of and to in is that for with was on are as it by this from at".split()


def prose(rng: random.Random, words: int) -> str:
    """Invented sentences over a small vocabulary, some of them on lines of their own."""
    out = []
    for _ in range(words):
        word = rng.choice(COMMON) if rng.random() < 0.4 else "".join(
            rng.choice(("ba", "ne", "tor", "li", "mu", "sha")) for _ in range(rng.randint(1, 4)))
        out.append(word.capitalize() + "," if rng.random() < 0.1 else word)
        out.append("\n" if rng.random() < 0.05 else " ")
    return "".join(out)


@pytest.fixture(scope="session")
def odd_texts() -> list[str | None]:
    """Nulls, empty and blank texts, repeats, near copies, shared passages, symbols and one long text."""
    rng = random.Random(7)
    plain = [prose(rng, rng.randint(1, 120)) for _ in range(60)]
    passage = prose(rng, 45)
    near = [p.replace("the", "a", 1) for p in plain[:10]]
    shared = [f"{prose(rng, 12)} {passage} {prose(rng, 9)}" for _ in range(12)]
    odd = [None, None, "", "", " \n\t ", "x", "!!! ??? 123", "Ünïcödé ßtraße é 東京 \x0b z", "a b", "A  B"]
    return [*plain, *plain[:15], *near, *shared, passage, *odd, prose(rng, 4000)]


@pytest.fixture(scope="session")
def odd_docs(spark: SparkSession, odd_texts: list[str | None]) -> DataFrame:
    """``odd_texts`` as a table whose other columns clash with names that the operators add."""
    order = list(enumerate(odd_texts))
    random.Random(1).shuffle(order)
    rows = [(i, t, "x", 1, None, 0.5) for i, t in order]
    return spark.createDataFrame(
        rows, "doc_id long, text string, fingerprint string, n_words int, spans string, score double").repartition(5)


@pytest.fixture(scope="session")
def no_docs(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
